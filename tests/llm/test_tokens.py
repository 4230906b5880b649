"""Test encoding, decoding and token counts against the tokenizers library run on full texts."""

import hashlib
import json
import random
import re
import struct
from itertools import pairwise

import pytest
from tokenizers import Tokenizer

from policylens.llm import tokenizing
from policylens.llm.bpe import BytePairCodec, decode_documents, encode_documents
from policylens.llm.queries import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    bpe_round_trip,
    sentence_token_counts,
)
from policylens.llm.token_counts import (
    ALLOCATION_RULES,
    count_by_field,
    count_by_section,
)
from policylens.llm.tokenizing import read_tokenizer_json, resolve_tokenizer_path
from tests.llm import corpora
from tests.llm.corpora import frame, to_sorted_tuples

parametrize_tokenizers = pytest.mark.parametrize(
    "name", [WORD_TOKENIZER, BYTE_TOKENIZER]
)


def load_reference_tokenizer(name):
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def encode_with_reference_tokenizer(name, rows):
    tokenizer = load_reference_tokenizer(name)
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        yield doc_id, len(ids), ids, tokenizer.decode(ids, skip_special_tokens=False)


def generate_random_texts(count):
    rng = random.Random(0)
    fragments = [*"  \n\t\xa0\x1c\x85\0'sdt.,aaeÉΣİß1\u0301😀"]
    fragments += ["'ll", "the", "<|endoftext|>", "aaaaa"]
    for _ in range(count):
        random_char = chr(
            rng.choice([rng.randrange(0xD800), rng.randrange(0xE000, 0x20000)])
        )
        yield "".join(
            rng.choices([*fragments, random_char, random_char], k=rng.randrange(25))
        )


@parametrize_tokenizers
def test_codec_matches_reference_tokenizer_on_random_text(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MEMO_SLOTS", 8)
    monkeypatch.setattr(tokenizing, "_MEMO_NUMBERS", 500)
    codec = BytePairCodec(read_tokenizer_json(resolve_tokenizer_path(name)))
    for text, _, expected_ids, expected_text in encode_with_reference_tokenizer(
        name, ((t, t) for t in generate_random_texts(3000))
    ):
        _, actual_ids = codec.encode([" the", text])
        assert (actual_ids.tolist(), codec.decode(actual_ids)) == (
            expected_ids,
            expected_text,
        ), text


def test_text_is_not_split_when_tokenizer_does_not_split_on_spaces():
    spec = json.loads(read_tokenizer_json(resolve_tokenizer_path(BYTE_TOKENIZER)))
    spec["pre_tokenizer"]["use_regex"] = False
    assert tokenizing.make_word_splitter(Tokenizer.from_str(json.dumps(spec)))(
        b"a b c"
    ) == [b"a b c"]


def test_rejects_unsupported_tokenizer(spark, tmp_path):
    spec = json.loads(read_tokenizer_json(resolve_tokenizer_path(BYTE_TOKENIZER)))
    spec["model"]["byte_fallback"] = True
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="byte_fallback"):
        encode_documents(frame(spark, []), str(tmp_path / "other.json"))


@pytest.mark.parametrize("rows", [corpora.make_edge_case_rows(), []])
def test_encodes_edge_case_rows(spark, rows):
    docs = corpora.with_conflicting_columns(frame(spark, rows))
    actual_df = encode_documents(
        docs, resolve_tokenizer_path(WORD_TOKENIZER), decode=True
    )
    assert to_sorted_tuples(actual_df) == to_sorted_tuples(
        encode_with_reference_tokenizer(WORD_TOKENIZER, rows)
    )


@pytest.mark.parametrize("packed", [False, True])
def test_byte_level_ids_decode_to_original_text(spark, packed):
    rows = corpora.make_edge_case_rows()
    path = resolve_tokenizer_path(BYTE_TOKENIZER)
    decoded = decode_documents(encode_documents(frame(spark, rows), path, packed), path)
    assert to_sorted_tuples(decoded) == to_sorted_tuples(
        (doc_id, text or "") for doc_id, text in rows
    )


def test_null_and_unknown_ids_are_skipped(spark):
    rows = [(1, None), (2, [0, None, -1, 10**6, 1])]
    encoded = frame(spark, rows, "doc_id int, token_ids array<int>")
    decoded = decode_documents(encoded, resolve_tokenizer_path(BYTE_TOKENIZER))
    assert to_sorted_tuples(decoded) == [(1, ""), (2, '!"')]


def test_round_trip_report_hashes_token_ids_and_decoded_text(spark, small_dir):
    def sha256_hex(data):
        return hashlib.sha256(data).hexdigest()

    rows = corpora.read_sample_rows(small_dir)
    expected = [
        (doc_id, n, sha256_hex(struct.pack(f"<{n}I", *ids)), sha256_hex(text.encode()))
        for doc_id, n, ids, text in encode_with_reference_tokenizer(
            WORD_TOKENIZER, rows
        )
    ]
    assert to_sorted_tuples(bpe_round_trip(spark, small_dir)) == to_sorted_tuples(
        expected
    )


def compute_expected_chunks(name, rows, boundary_pattern, rule):
    tokenizer = load_reference_tokenizer(name)
    for doc_id, text in ((doc_id, text or "") for doc_id, text in rows):
        ends = sorted(
            {match.end() for match in re.finditer(boundary_pattern, text)} | {len(text)}
        )
        sections = [
            [doc_id, section_idx, a, b, 0, 0]
            for section_idx, (a, b) in enumerate(pairwise([0, *ends]))
        ]
        section_by_offset = [
            section_idx for _, section_idx, a, b, *_ in sections for _ in range(a, b)
        ]
        for start, end in tokenizer.encode(text, add_special_tokens=False).offsets:
            token_sections = section_by_offset[start:end]
            assigned_section = {
                "first": token_sections[0],
                "last": token_sections[-1],
                "majority": max(token_sections, key=token_sections.count),
            }[rule]
            sections[assigned_section][4] += 1
            sections[assigned_section][5] += token_sections[0] != token_sections[-1]
        yield from sections


@pytest.mark.parametrize(
    ("name", "rule"),
    [
        (WORD_TOKENIZER, "majority"),
        *((BYTE_TOKENIZER, rule) for rule in ALLOCATION_RULES),
    ],
)
def test_tokens_spanning_sections_follow_allocation_rule(spark, name, rule):
    rows = corpora.make_edge_case_rows() + list(enumerate(generate_random_texts(200)))
    mid_word_pattern = r"ta|\. |'|\n"
    docs = corpora.with_conflicting_columns(frame(spark, rows))
    expected = to_sorted_tuples(
        compute_expected_chunks(name, rows, mid_word_pattern, rule)
    )
    assert any(n_crossing for *_, n_crossing in expected)
    actual_df = count_by_section(
        docs, resolve_tokenizer_path(name), mid_word_pattern, rule
    )
    assert to_sorted_tuples(actual_df) == expected


def test_field_counts_use_concatenated_text(spark):
    schema = "doc_id int, a string, b string, text string"
    fields = ["a", "b", "text"]
    docs = frame(spark, [(1, "the inform", None, "ation is")], schema)
    counts = count_by_field(
        docs, fields, resolve_tokenizer_path(BYTE_TOKENIZER), separator=""
    )
    expected = [
        (1, "a", 0, 10, 2, 1),
        (1, "b", 10, 10, 0, 0),
        (1, "text", 10, 18, 1, 0),
    ]
    assert to_sorted_tuples(counts) == expected
    assert (
        count_by_field(
            docs.limit(0), fields, resolve_tokenizer_path(BYTE_TOKENIZER)
        ).collect()
        == []
    )


def test_sentence_token_counts_sum_to_document_totals(spark, small_dir):
    totals = sentence_token_counts(spark, small_dir).groupBy("doc_id").sum("n_tokens")
    reference_rows = encode_with_reference_tokenizer(
        BYTE_TOKENIZER, corpora.read_sample_rows(small_dir)
    )
    assert to_sorted_tuples(totals) == to_sorted_tuples(
        row[:2] for row in reference_rows
    )
