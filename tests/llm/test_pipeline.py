"""Corpus pipeline tests. All documents are synthetic, and the low-quality ones are deliberately corrupted."""

import pytest

import corpus_pipeline
from drivelake import session
from tests.llm.corpora import (
    collect_and_check_passthrough,
    make_text,
    table,
    with_conflicting_columns,
)

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
LEAK = make_text(500, 12)
FOOTER = "follow us for more stories like this one"
INTERNAL_COLUMNS = ("kept", "contaminated", "n_words", "n_exact_lines", "class_id")


@pytest.fixture
def data_set(spark, tmp_path):
    def write_dataset(texts) -> str:
        rows = [
            (doc_id, text, None, "web", text and len(text) or 0)
            for doc_id, text in texts
        ]
        labels = [(n, int(n < 20), 0) for n in range(40)] + [(100, None, None)]
        with_conflicting_columns(
            table(spark, rows, SCHEMA), *INTERNAL_COLUMNS
        ).write.parquet(f"{tmp_path}/documents.parquet")
        table(spark, labels, "doc_id BIGINT, quality INT, toxic INT").write.parquet(
            f"{tmp_path}/labels.parquet"
        )
        table(spark, [(1, LEAK)], "item_id BIGINT, text STRING").write.parquet(
            f"{tmp_path}/benchmark.parquet"
        )
        return str(tmp_path)

    return write_dataset


def test_pipeline_applies_every_stage_and_keeps_clean_documents(
    spark, data_set, tmp_path, monkeypatch
):
    monkeypatch.setattr(session, "shared_folder", lambda spark: f"{tmp_path}/shared")
    clean = {n: make_text(n, 150) for n in range(20)} | {
        None: make_text(50, 150),
        60: make_text(60, 30_000),
    }
    low_quality = {
        n: make_text(n, 150).upper().replace(" ", "!! ") for n in range(20, 45)
    }
    with_footer = {
        100: f"{make_text(100, 150)}\n{FOOTER}",
        101: f"{make_text(101, 150)}\n{FOOTER}s",
    }
    to_drop = {
        102: clean[2],
        103: f"{clean[3]} with a new ending",
        104: f"{make_text(104, 150)} {LEAK}",
        105: None,
        106: "",
    }
    texts = [*(clean | low_quality | with_footer | to_drop).items(), (1, clean[1])]
    actual = collect_and_check_passthrough(corpus_pipeline.run(spark, data_set(texts)))
    expected = clean | {100: with_footer[100], 101: make_text(101, 150)}
    assert (
        len(actual) == len(expected)
        and {row.doc_id: row.text for row in actual} == expected
    )
    assert all(
        row.n_chars == len(row.text) and row.n_tokens == len(row.token_ids) > 0
        for row in actual
    )
    assert all(row[name] == "mine" for row in actual for name in INTERNAL_COLUMNS)
    assert len(list((tmp_path / "shared").iterdir())) == 1


def test_stages_preserve_schema_of_empty_input(spark, data_set):
    data_dir = data_set([])
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    *filtered_dfs, tokenized_df = [
        stage(spark, docs, data_dir) for _, stage in corpus_pipeline.STAGES
    ]
    assert all(df.dtypes == docs.dtypes and not df.collect() for df in filtered_dfs)
    assert (
        tokenized_df.columns == [*docs.columns, "token_ids", "n_tokens"]
        and not tokenized_df.collect()
    )


def test_tokenize_overwrites_existing_output_columns(spark):
    docs = with_conflicting_columns(table(spark, [(1, "a b")]), "token_ids", "n_tokens")
    (row,) = collect_and_check_passthrough(corpus_pipeline.tokenize(spark, docs, ""))
    assert row.n_tokens == len(row.token_ids) == 2


def test_each_stage_handles_null_and_empty_texts(spark, data_set):
    data_dir = data_set([(200, None), (201, ""), (None, None)])
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    counts = {
        name: stage(spark, docs, data_dir).count()
        for name, stage in corpus_pipeline.STAGES
    }
    assert counts == dict.fromkeys(counts, 3) | {"near_dedup": 1}
