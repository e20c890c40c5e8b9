"""Tests that a corpus job resumes after its last completed stage."""

import pytest
from pyspark.sql import functions as F

from lakeflume import scratch
from lakeflume.llm.stages import run_stages
from tests.llm.support import documents
from tests.support import assert_same_rows

ROWS = [(1, "one"), (2, "two"), (3, None)]


def with_text(spark, docs, dataset):
    return docs.dropna()


def shouted(spark, docs, dataset):
    return docs.withColumn("text", F.upper("text"))


def dies_while_writing(spark, docs, dataset):
    return docs.filter(F.assert_true(F.col("doc_id") < 2, "made-up failure").isNull())


def test_rerun_skips_completed_stage_and_retries_failed_stage(spark, tmp_path):
    docs = documents(spark, ROWS)
    output_dir = str(tmp_path)
    with pytest.raises(Exception, match="made-up failure"):
        run_stages(
            docs, [("filter", with_text), ("edit", dies_while_writing)], "", output_dir
        )
    assert not (tmp_path / "2_edit").exists()

    resumed_df = run_stages(
        docs, [("filter", dies_while_writing), ("edit", shouted)], "", output_dir
    )
    assert_same_rows(resumed_df, [(1, "ONE"), (2, "TWO")])


def test_missing_upstream_table_raises_and_preserves_downstream_table(spark, tmp_path):
    docs = documents(spark, ROWS)
    docs.write.parquet(f"{tmp_path}/2_edit")
    with pytest.raises(FileExistsError, match="1_filter"):
        run_stages(docs, [("filter", with_text), ("edit", shouted)], "", str(tmp_path))
    assert_same_rows(spark.read.parquet(f"{tmp_path}/2_edit"), ROWS)


def test_scratch_tables_are_deleted_before_next_stage(spark, tmp_path):
    scratch_files = []

    def materialize_docs(spark, docs, dataset):
        assert not any(scratch.exists(spark, file) for file in scratch_files)
        materialized_df = scratch.materialize(docs, "copy")
        scratch_files.extend(materialized_df.inputFiles())
        return materialized_df

    stages = [("one", materialize_docs), ("two", materialize_docs)]
    assert_same_rows(
        run_stages(documents(spark, ROWS), stages, "", str(tmp_path)), ROWS
    )
    assert scratch_files and not any(
        scratch.exists(spark, file) for file in scratch_files
    )


def test_handles_empty_stage_output(spark, tmp_path):
    stages = [("filter", with_text), ("edit", shouted)]
    assert (
        run_stages(documents(spark, ROWS[2:]), stages, "", str(tmp_path)).collect()
        == []
    )
