import random
import re

import pytest

from policylens.llm.corpus import read_table
from policylens.llm.decontamination import (
    BLOCK_BYTES,
    find_closest_passage,
    build_contamination_report,
    drop_contaminated,
    find_leaks,
)
from policylens.llm.queries import benchmark_contamination
from policylens.runtime import session_settings
from tests.llm import corpora
from tests.llm.corpora import frame, to_sorted_tuples, generate_prose

ITEM_SCHEMA = "item_id long, text string"


def reference_edit_distance(pattern, text):
    column = list(range(len(pattern) + 1))
    best_match = (len(pattern), 0)
    for end, text_token in enumerate(text, 1):
        prev_column, column = column, [0]
        for row, pattern_token in enumerate(pattern):
            gap_cost = min(prev_column[row + 1], column[-1]) + 1
            column.append(
                min(prev_column[row] + (text_token != pattern_token), gap_cost)
            )
        best_match = min(best_match, (column[-1], end))
    return best_match


def test_bit_parallel_edit_distance_matches_dp_reference():
    rng = random.Random(0)
    for _ in range(300):
        pattern, text = (
            rng.choices(range(3), k=rng.randrange(min_length, 90))
            for min_length in (1, 0)
        )
        assert find_closest_passage(pattern, text) == reference_edit_distance(
            pattern, text
        )


def test_finds_all_matches_within_max_edit_distance_across_blocks(spark):
    rng = random.Random(1)
    items = [rng.choices("abc", k=rng.randrange(5, 18)) for _ in range(25)]
    texts = [rng.choices("abcx", [5, 5, 5, 1], k=rng.randrange(70)) for _ in range(60)]
    for item in items * 2:
        edited = list(item)
        for _ in range(len(item) // 5):
            index = rng.randrange(len(edited))
            edited[index : index + 1] = rng.choice([[], ["x"], ["x", edited[index]]])
        texts.append(rng.choice(texts[:60])[:9] + edited)
    expected = [
        (doc_id, item_id, *best_match)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (best_match := reference_edit_distance(item, text))[0] <= len(item) // 5
    ]
    assert {distance for _, _, distance, _ in expected} == {0, 1, 2, 3}
    docs = frame(spark, enumerate(map(" ".join, texts)))
    leaks = find_leaks(
        docs,
        frame(spark, enumerate(map(" ".join, items)), ITEM_SCHEMA),
        block_bytes=200,
    )
    assert to_sorted_tuples(leaks.drop("text_hash")) == to_sorted_tuples(expected)


@pytest.mark.parametrize("size", [BLOCK_BYTES, 200])
def test_handles_edge_case_documents_and_benchmark_items(spark, size):
    uppercase_excerpt = "; ".join(generate_prose(2, 80).upper().split()[10:30])
    trailing_excerpt = " ".join(generate_prose(1, 70_000).split()[-20:])
    items = [
        (1, uppercase_excerpt),
        (1, uppercase_excerpt),
        (2, generate_prose(4, 25)),
        (3, trailing_excerpt),
    ]
    benchmark = frame(
        spark,
        items + [(4, None), (5, ""), (6, "one"), (None, generate_prose(5, 20))],
        ITEM_SCHEMA,
    )
    leaks_by_text = {
        generate_prose(2, 80): [1],
        generate_prose(4, 90): [2],
        generate_prose(1, 70_000): [3],
        generate_prose(5, 60): [],
    }
    rows = corpora.make_edge_case_rows()
    docs = corpora.with_conflicting_columns(frame(spark, rows))

    expected_report = [
        (
            doc_id,
            text in leaks_by_text,
            leaks_by_text.get(text, []),
            0 if text in leaks_by_text else None,
        )
        for doc_id, text in rows
    ]
    actual_report = build_contamination_report(docs, benchmark, block_bytes=size)
    assert to_sorted_tuples(actual_report) == to_sorted_tuples(expected_report)
    expected_clean_rows = [
        (*row, *corpora.CONFLICTING_COLUMNS)
        for row in rows
        if row[1] not in leaks_by_text
    ]
    assert to_sorted_tuples(
        drop_contaminated(docs, benchmark, block_bytes=size)
    ) == to_sorted_tuples(expected_clean_rows)


def test_text_is_not_shuffled_when_leaks_exceed_broadcast_threshold(
    spark, small_dir, capsys
):
    def get_shuffled_columns(df):
        df.explain("formatted")
        exchange_inputs = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
        return set(re.findall(r"(\w+)#", "".join(exchange_inputs)))

    tables = [read_table(spark, small_dir, name) for name in ("documents", "benchmark")]
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert not get_shuffled_columns(drop_contaminated(*tables))
        report_shuffled_columns = get_shuffled_columns(
            build_contamination_report(*tables)
        )
    assert (
        "identity" in report_shuffled_columns and "text" not in report_shuffled_columns
    )


def test_empty_tables(spark):
    rows = [(1, generate_prose(0, 30))]
    assert (
        to_sorted_tuples(
            drop_contaminated(frame(spark, rows), frame(spark, [], ITEM_SCHEMA))
        )
        == rows
    )
    assert (
        build_contamination_report(
            frame(spark, []), frame(spark, rows, ITEM_SCHEMA)
        ).collect()
        == []
    )


def test_report_flags_sample_documents_containing_benchmark_items(spark, medium_dir):
    def extract_four_grams(text):
        words = re.findall(r"\w+", text.casefold())
        return set(zip(words, words[1:], words[2:], words[3:]))

    items = dict(corpora.read_sample_rows(medium_dir, "benchmark", "item_id", "text"))
    item_ids_by_doc = dict(
        benchmark_contamination(spark, medium_dir)
        .select("doc_id", "item_ids")
        .collect()
    )
    assert any(item_ids_by_doc.values())
    for doc_id, text in corpora.read_sample_rows(medium_dir):
        assert {item_id for item_id, item in items.items() if item in text} <= set(
            item_ids_by_doc[doc_id]
        )
        assert all(
            len(extract_four_grams(items[item_id]) & extract_four_grams(text)) > 3
            for item_id in item_ids_by_doc[doc_id]
        )
