"""Tests that operators with shuffles return the same results after shuffle output is lost."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lakeflume.llm import queries
from lakeflume.llm.chat_format import format_conversations, compute_audit_digests
from lakeflume.llm.packing import MAX_SEQUENCE_LENGTH
from tests import datasets
from tests.support import assert_same_rows, losing_shuffles


def conversations_in_parts(spark, folder):
    turns_df = queries.read_table(spark, folder, "conversations")
    return compute_audit_digests(format_conversations(turns_df, part_turns=2))


def write_with_injected_failures(spark, query, output_path):
    with losing_shuffles(spark):
        query(spark, datasets.generated("sf0.01")).write.parquet(output_path)
    return spark.read.parquet(output_path)


@pytest.mark.parametrize(
    "query",
    [
        queries.url_verdicts,
        conversations_in_parts,
        queries.deduplicated_lines,
        queries.repeated_passages,
        queries.quality_scores,
        queries.near_duplicates,
    ],
)
def test_results_are_unchanged_after_shuffle_loss(spark, tmp_path, query):
    recovered_df = write_with_injected_failures(spark, query, f"{tmp_path}/rows")
    assert_same_rows(recovered_df, query(spark, datasets.generated("sf0.01")))


def test_pieces_are_packed_once_without_gaps_after_shuffle_loss(spark, tmp_path):
    packed_df = write_with_injected_failures(
        spark, queries.packing_plan, f"{tmp_path}/rows"
    )
    docs = queries.read_table(spark, datasets.generated("sf0.01"), "documents")
    pieces_df = queries.tokenize_with_checksums(docs).drop("ids")
    assert_same_rows(packed_df.select(pieces_df.columns), pieces_df)

    cumulative_length = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy("offset")
    )
    cumulative_df = packed_df.withColumn("filled", cumulative_length)
    assert cumulative_df.filter(
        f"filled != offset + length OR filled > {MAX_SEQUENCE_LENGTH}"
    ).isEmpty()
