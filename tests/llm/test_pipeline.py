import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from kerbside.sources.tables import create_small_df
from tests.comparison import assert_same_rows
from tests.llm.corpora import collect_by_id, replace_random_words, make_random_text

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(
    spark, directory, texts: list[tuple], labels: list[tuple], benchmark: list[tuple]
) -> str:
    rows = [
        (doc_id, text, None, "web", text and len(text) or None)
        for doc_id, text in texts
    ]
    conflicting_columns = dict.fromkeys(
        ["toxicity", "component_id", "n_removed", "spans", "length"], F.lit("own")
    )
    create_small_df(spark, rows, DOCUMENT_SCHEMA).withColumns(
        conflicting_columns
    ).write.parquet(f"{directory}/documents.parquet")
    create_small_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{directory}/labels.parquet"
    )
    create_small_df(spark, benchmark, "item_id long, text string").write.parquet(
        f"{directory}/benchmark.parquet"
    )
    return str(directory)


def test_each_stage_removes_expected_documents_and_rerun_skips_completed_stages(
    spark, tmp_path, monkeypatch
):
    # Synthetic corpus with injected toxic text, duplicates, repeated passages and benchmark items.
    rng = random.Random(1)
    passage = make_random_text(rng, 60)
    benchmark_item = f"{make_random_text(rng, 25)}? {make_random_text(rng, 6)}."
    clean = {doc_id: make_random_text(rng, 100) for doc_id in range(60)} | {
        60: None,
        61: "",
        62: make_random_text(rng, 50_000),
    }
    clean[1] += f" {passage}"
    toxic = {
        doc_id: f"{make_random_text(rng, 50)} idiot {make_random_text(rng, 50)}"
        for doc_id in range(100, 130)
    }
    unique_text = make_random_text(rng, 80)
    injected = {
        200: clean[0],
        201: replace_random_words(rng, clean[0], 1),
        202: f"{unique_text} {passage}",
        203: passage,
    }
    injected[204] = f"{make_random_text(rng, 90)} {benchmark_item}"
    texts = [*(clean | toxic | injected).items(), (5, clean[5]), (None, "no id")]
    labels = [
        *((doc_id, 0) for doc_id in range(50)),
        *((doc_id, 1) for doc_id in range(100, 120)),
        (55, None),
    ]
    input_dir = write_tables(
        spark, tmp_path, texts, labels, [(1, benchmark_item), (2, None)]
    )

    pieces_df = corpus_pipeline.run(spark, input_dir, f"{input_dir}/out")
    stage_dfs = [
        spark.read.parquet(f"{input_dir}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    assert all(
        stage_df.dtypes == spark.read.parquet(f"{input_dir}/documents.parquet").dtypes
        for stage_df in stage_dfs[:-1]
    )
    ids_by_stage = [
        {row.doc_id for row in stage_df.collect()} for stage_df in stage_dfs
    ]
    assert all(ids >= clean.keys() for ids in ids_by_stage)
    assert [ids - clean.keys() for ids in ids_by_stage] == [
        {*injected, None},
        {202, 203, 204},
        {202, 204},
        {202},
        {202},
    ]
    final_docs = collect_by_id(stage_dfs[3])
    assert {doc_id: row.text for doc_id, row in final_docs.items()} == clean | {
        202: unique_text
    }
    assert (final_docs[202].n_chars, final_docs[202].n_removed) == (
        len(unique_text),
        "own",
    )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, pytest.fail) for name, _ in corpus_pipeline.STAGES],
    )
    assert_same_rows(
        corpus_pipeline.run(spark, input_dir, f"{input_dir}/out"), pieces_df
    )


def test_incomplete_stage_is_retried_in_new_directory(spark, tmp_path, monkeypatch):
    input_dir = write_tables(spark, tmp_path, [(1, "a")], [], [])
    partial_output = tmp_path / "out" / "first" / "part-0"
    partial_output.parent.mkdir(parents=True)
    partial_output.write_text("half a table")
    for stage in (lambda spark, docs, sf_dir: docs, pytest.fail):
        monkeypatch.setattr(corpus_pipeline, "STAGES", [("first", stage)])
        assert_same_rows(
            corpus_pipeline.run(spark, input_dir, f"{input_dir}/out").select(
                "doc_id", "text"
            ),
            [(1, "a")],
        )
    assert partial_output.exists()
    assert sorted(path.name for path in (tmp_path / "out").iterdir()) == [
        "first",
        "first-retry1",
    ]


def test_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [], [])).collect()
        == []
    )
