import pytest

import corpus_pipeline
from policylens.llm.corpus import materialize
from tests.compare import index_by_key
from tests.llm import corpora
from tests.llm.corpora import frame, generate_prose

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = generate_prose(900, 30)
# The password is fake test data.
PLANTED_DOCS = {
    400: generate_prose(400, 100).replace(" ", "### "),
    401: generate_prose(101, 100),
    402: generate_prose(102, 100) + " more",
    403: f"{generate_prose(403, 60)} {BENCHMARK_ITEM}",
    404: f"{generate_prose(404, 100)} password = hunter2hunter2",
}


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    texts = {n: generate_prose(n, 100) for n in range(100, 160)} | PLANTED_DOCS
    tables = {
        "documents": frame(
            spark, ((n, t, "en", None, len(t)) for n, t in texts.items()), DOCS_SCHEMA
        ),
        "labels": frame(
            spark, ((n, int(n != 400)) for n in texts), "doc_id long, quality int"
        ),
        "benchmark": frame(spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"),
    }
    data_dir = tmp_path_factory.mktemp("corpus")
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_pipeline_applies_every_stage(spark, corpus_dir):
    encoded = index_by_key(corpus_pipeline.run(spark, corpus_dir), "doc_id")
    assert encoded.keys() == {*range(100, 160), 404}
    assert "hunter" not in encoded[404]["decoded"].replace(" ", "")
    assert all(
        row["n_tokens"] == len(row["token_ids"]) > 100 for row in encoded.values()
    )


def test_redaction_recomputes_n_chars(spark, corpus_dir):
    docs = frame(spark, [(1, "token=made-up-word", None, None, 18)], DOCS_SCHEMA)
    (row,) = corpus_pipeline.redact(spark, docs, corpus_dir).collect()
    assert (row.text, row.n_chars) == ("token=[REDACTED]", 16)


@pytest.mark.parametrize(
    ("stage", "kept"), list(zip(corpus_pipeline.STAGES, [7, 14, 16, 16, 16]))
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, corpus_dir, stage, kept):
    _, transform = stage
    rows = [(*row, None, None, None) for row in corpora.make_edge_case_rows()]
    docs = corpora.with_conflicting_columns(frame(spark, rows, DOCS_SCHEMA))
    result = materialize(transform(spark, docs, corpus_dir))
    assert result.count() == kept
    assert result.dtypes == docs.dtypes or stage == corpus_pipeline.STAGES[-1]
    assert transform(spark, docs.limit(0), corpus_dir).collect() == []
