"""Tests that each corpus pipeline stage is applied to the output of the previous stage."""

import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lakeflume.scratch import materialize
from tests.llm.support import documents, generate_text, add_conflicting_columns
from tests.support import NO_BROADCAST_CONF, create_df, get_physical_plan, settings

FOOTER = "Subscribe to our made-up newsletter for more of the same"
BENCHMARK_ITEM = generate_text(100, 30, line_words=30)
ROWS = [
    (1, f"{generate_text(1, 200)}\n{FOOTER}"),
    (2, f"{generate_text(2, 200)}\n{FOOTER}!"),
    (3, generate_text(3, 200).upper()),
    (4, generate_text(1, 200)),
    (5, generate_text(2, 199, line_words=40)),
    (6, f"{generate_text(6, 100)} {BENCHMARK_ITEM} {generate_text(7, 100)}"),
    (7, generate_text(8, 20_000)),
    (8, None),
    (9, ""),
    (10, generate_text(10, 80)),
    (10, generate_text(10, 80)),
    (None, generate_text(11, 80)),
]


def write_dataset(spark, dataset_dir, rows) -> str:
    docs = documents(spark, rows).withColumns(
        {"lang": F.lit(None).cast("string"), "n_chars": F.length("text").cast("long")}
    )
    add_conflicting_columns(docs).write.parquet(f"{dataset_dir}/documents.parquet")
    benchmark_df = create_df(spark, "item_id long, text string", [(1, BENCHMARK_ITEM)])
    benchmark_df.write.parquet(f"{dataset_dir}/benchmark.parquet")
    return str(dataset_dir)


def test_each_stage_drops_expected_documents(spark, tmp_path):
    dataset_dir = write_dataset(spark, tmp_path, ROWS)
    docs = spark.read.parquet(f"{dataset_dir}/documents.parquet")
    input_dtypes, doc_ids_by_stage = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, dataset_dir), name)
        doc_ids_by_stage[name] = [
            row.doc_id for row in docs.orderBy("doc_id").collect()
        ]
        assert docs.dtypes == input_dtypes
    assert doc_ids_by_stage == {
        "quality_rules": [None, 1, 2, 4, 5, 6, 7, 10, 10],
        "line_dedup": [None, 1, 2, 5, 6, 7, 10, 10],
        "near_dedup": [None, 1, 2, 6, 7, 10],
        "decontamination": [None, 1, 2, 7, 10],
    }
    texts = {
        row.doc_id: row.text for row in docs.filter("n_chars = length(text)").collect()
    }
    assert (texts[1], texts[2]) == (ROWS[0][1], generate_text(2, 200))


@pytest.mark.parametrize(("rows", "packed"), [(ROWS, {None, 1, 2, 7, 10}), ([], set())])
def test_run_packs_documents_that_pass_all_filters(spark, tmp_path, rows, packed):
    pieces = corpus_pipeline.run(spark, write_dataset(spark, tmp_path, rows)).collect()
    assert {piece.doc_id for piece in pieces} == packed
    assert all(piece.offset + piece.length <= 1024 for piece in pieces)


def test_cli_writes_one_table_per_stage(spark, tmp_path):
    output_dir = tmp_path / "prepared"
    dataset_dir = write_dataset(spark, tmp_path, ROWS)
    corpus_pipeline.main(["--dataset", dataset_dir, "--output", str(output_dir)])
    stage_dfs = [spark.read.parquet(str(path)) for path in sorted(output_dir.iterdir())]
    assert [df.select("doc_id").distinct().count() for df in stage_dfs] == [
        8,
        7,
        6,
        5,
        5,
    ]


@pytest.mark.parametrize("name", ["line_dedup", "near_dedup"])
def test_final_job_of_stage_shuffles_text_once(spark, tmp_path, name):
    dataset_dir = write_dataset(spark, tmp_path, ROWS[:5])
    docs = spark.read.parquet(f"{dataset_dir}/documents.parquet").select(
        "doc_id", "text", "n_chars"
    )
    with settings(spark, NO_BROADCAST_CONF):
        deduped_df = dict(corpus_pipeline.STAGES)[name](spark, docs, dataset_dir)
        deduped_df.collect()
    final_plan = get_physical_plan(deduped_df).partition("Initial Plan")[0]
    plan_above_scan = final_plan.partition("FileScan parquet [doc_id")[0]
    assert final_plan.count("FileScan parquet [doc_id") == 1
    assert len(re.findall(r"\bExchange\b", plan_above_scan)) == 1
