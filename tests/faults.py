"""Fault injection helpers for testing job recovery after a restart."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from policylens.sources.store import Store
from policylens.sources.upserts import PENDING_SUFFIX


class InjectedFailure(RuntimeError):
    pass


@contextmanager
def failing_writes(table_name: str) -> Iterator[None]:
    """Simulate a lost connection by raising `InjectedFailure` right after `table_name` is staged."""
    original_stage = Store.stage

    def failing_stage(store, name, *args, **kwargs):
        staged = original_stage(store, name, *args, **kwargs)
        if name.removesuffix(PENDING_SUFFIX) == table_name:
            raise InjectedFailure(f"stopped at {name}")
        return staged

    with patch.object(Store, "stage", failing_stage):
        yield


@contextmanager
def stop_while_writing(
    table_name: str, raised: type[Exception] = InjectedFailure
) -> Iterator[None]:
    """Inject a failure with `failing_writes` and assert that it causes the block to raise."""
    with failing_writes(table_name), pytest.raises(raised, match="stopped at"):
        yield
