import struct
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from policylens.llm.queries import WORD_TOKENIZER, token_shard_round_trip
from policylens.llm.token_shards import write_token_shards
from policylens.llm.tokenizing import resolve_tokenizer_path
from policylens.llm.wavelet import BitPlane, WaveletMatrix
from policylens.runtime import session_settings
from tests.llm import corpora
from tests.llm.corpora import frame, to_sorted_tuples

END = 2


def tokenize_rows(rows):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
    return [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids + [END])
        for doc_id, text in rows
    ]


@pytest.mark.parametrize("length", [0, 1, 511, 512, 513, 5000])
@pytest.mark.parametrize("symbols", [1, 7, 256, 100_000])
def test_wavelet_matrix_queries_match_source_array(length, symbols):
    values = np.random.default_rng(length).integers(0, symbols, length)
    serialized_planes = [plane.to_bytes() for plane in WaveletMatrix.of(values).planes]
    matrix = WaveletMatrix(
        [BitPlane.from_bytes(length, plane) for plane in serialized_planes]
    )
    assert (
        matrix.values().tolist()
        == matrix.access(np.arange(length)).tolist()
        == values.tolist()
    )
    for value in [-1, 0, 1, symbols, 2**20, *values[:5].tolist()]:
        positions = np.flatnonzero(values == value).tolist()
        assert matrix.occurrences(value).tolist() == positions
        assert matrix.count(value) == len(positions)


def test_edge_case_rows_are_written_in_order_and_searchable(spark, tmp_path):
    rows = corpora.make_edge_case_rows()[::-1]
    docs = corpora.with_conflicting_columns(frame(spark, rows))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        shards = write_token_shards(
            docs, str(tmp_path), resolve_tokenizer_path(WORD_TOKENIZER), END, 100
        )

    actual = sorted(shards.documents().collect(), key=lambda row: row.start)
    assert to_sorted_tuples(
        (row.doc_id, row.token_ids) for row in actual
    ) == to_sorted_tuples(tokenize_rows(rows))
    assert [row.doc_id for row in actual] == sorted(
        i for i, _ in rows if i is not None
    ) + [None] * 2
    stream = []
    for row in actual:
        assert (row.start, row.n_tokens) == (len(stream), len(row.token_ids))
        stream += row.token_ids
    assert len(list(tmp_path.glob("shards/*.parquet"))) == shards.files().count() > 4

    assert (
        sorted(shards.tokens_between(3, 200).collect())
        == list(enumerate(stream))[3:200]
    )
    assert shards.tokens_between(len(stream), len(stream) + 5).collect() == []
    query_ids = [END, stream[500], 49_000]
    assert dict(shards.counts(query_ids).collect()) == {
        token_id: stream.count(token_id) for token_id in query_ids
    }
    eos_positions = [
        (row.doc_id, row.n_tokens - 1, row.start + row.n_tokens - 1) for row in actual
    ]
    assert to_sorted_tuples(shards.occurrences(END)) == to_sorted_tuples(eos_positions)


def test_empty_corpus_round_trips(spark, tmp_path):
    docs = frame(spark, [])
    shards = write_token_shards(
        docs, str(tmp_path), resolve_tokenizer_path(WORD_TOKENIZER), END
    )
    assert shards.documents().collect() == []


def test_report_contains_offset_and_checksum_per_document(spark, small_dir):
    expected, start = [], 0
    for doc_id, ids in sorted(tokenize_rows(corpora.read_sample_rows(small_dir))):
        expected.append(
            (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        start += len(ids)
    assert sorted(token_shard_round_trip(spark, small_dir).collect()) == expected
