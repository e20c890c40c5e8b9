"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the dataset directory. All but the
last preserve their input columns, including any extra ones. Documents with null or empty text are
dropped in the first stage, duplicate rows are removed in the third, and empty input produces empty
output. See each operator's docstring for other edge cases.

When run as a script, it saves each stage's output and resumes from the last completed stage:

    spark-submit corpus_pipeline.py --dataset corpus --output prepared
"""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeflume.llm.decontamination import drop_contaminated
from lakeflume.llm.line_dedup import dedup_lines
from lakeflume.llm.near_dedup import drop_near_duplicates
from lakeflume.llm.packing import pack_pieces
from lakeflume.llm.quality_rules import drop_low_quality
from lakeflume.llm.queries import tokenize_with_checksums, read_table
from lakeflume.llm.stages import run_stages
from lakeflume.scratch import create_scratch_folder


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule."""
    return drop_low_quality(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents left blank."""
    deduped_df = dedup_lines(docs.drop("n_chars"), counted=False).filter(
        F.col("text").rlike(r"\S")
    )
    return deduped_df.withColumn("n_chars", F.length("text")).to(
        docs.schema.toNullable()
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the dataset's benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids of each document chunk, with its assigned sequence and offset."""
    return pack_pieces(tokenize_with_checksums(docs))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, writing each output to shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    return run_stages(docs, STAGES, sf_dir, create_scratch_folder(spark, "corpus"))


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the CLI. The master and all Spark settings come from the launcher."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--dataset",
        required=True,
        help="folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="folder for one table per stage; use it again to resume",
    )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("lakeflume").setLevel(logging.INFO)
    spark = SparkSession.builder.appName("lakeflume corpus pipeline").getOrCreate()
    docs = read_table(spark, args.dataset, "documents")
    run_stages(docs, STAGES, args.dataset, args.output)


if __name__ == "__main__":
    main()
