import json

import pytest

from policylens.catalog import discover_queries
from policylens.cli import main


@pytest.fixture
def run(spark, capsys):
    def run_command(*args) -> str:
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


def test_list_shows_every_query_with_description(run):
    lines = run("list").splitlines()
    assert [line.split()[0] for line in lines] == list(discover_queries())
    assert all(line.endswith(".") for line in lines)


def test_score_requires_previously_trained_model(run, small_dir, tmp_path):
    run("adopt", tmp_path, small_dir)
    with pytest.raises(SystemExit, match="no trained model"):
        run("score", tmp_path, "severity", "2026-01-01")
    assert (
        json.loads(run("train", tmp_path, "severity", "2025-07-01"))["labelled_rows"]
        > 0
    )
    assert "predicted_amount" in run("score", tmp_path, "severity", "2026-01-01")


def test_search_documents_ranks_matches_by_relevance(run, tmp_path):
    notes = {"weaker": "A leak, and much else", "stronger": "Leak leak", "none": "Dry"}
    for folder, text in notes.items():
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "note.txt").write_text(text)
    output = run("search-documents", tmp_path, "LEAK")
    assert output.index("stronger") < output.index("weaker") and "none" not in output
