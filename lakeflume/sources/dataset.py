"""Access to a dataset directory containing exports of all job inputs."""

from pyspark.sql import DataFrame, SparkSession

from lakeflume import scratch
from lakeflume.operators.cleaning import normalize_text, refine
from lakeflume.parallel import run_per_table
from lakeflume.schemas import ATHLETES, LINE_SCHEMA, RESULTS, TABLE_SCHEMAS
from lakeflume.sources.line_archive import write_landing_files
from lakeflume.sources.parquet import Layer
from lakeflume.sources.topics import FileTopic

LINE_ARCHIVES = {ATHLETES: "bio_csv_lines", RESULTS: "results_csv_lines"}
RESULT_TOPIC = "result_messages"
SUMMARY_TOPIC = "summary_messages"


class Dataset:
    """Two database tables, their CSV line archives and two topics, stored as ``<name>.parquet``.

    The dataset directory is read-only. Inputs needed in another format go to a scratch directory.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.layer = Layer(spark, str(folder), ".parquet")

    def raw(self, table_name: str) -> DataFrame:
        """Read an exported database table without transformations."""
        return self.layer.table(table_name, TABLE_SCHEMAS[table_name]).read()

    def raw_tables(self) -> dict[str, DataFrame]:
        """Return both raw tables, keyed by table name."""
        return {table_name: self.raw(table_name) for table_name in TABLE_SCHEMAS}

    def cleaned(self, table_name: str) -> DataFrame:
        """Return a table with normalized text, skipping deduplication to avoid a shuffle."""
        return normalize_text(self.raw(table_name))

    def silver(self, table_name: str) -> DataFrame:
        """Apply the silver transformations to a table, dropping the long athlete descriptions."""
        return refine(
            self.raw(table_name),
            discard=["description"] if table_name == ATHLETES else [],
        )

    def lines(self, table_name: str) -> DataFrame:
        """Read a table's CSV line archive."""
        return self.layer.table(LINE_ARCHIVES[table_name], LINE_SCHEMA).read()

    def landing_folder(self) -> str:
        """Create a landing directory with CSV files for both tables and return its path."""
        landing_dir = scratch.create_scratch_folder(self.spark, "landing")

        def write_table_files(table_name: str) -> None:
            write_landing_files(
                self.lines(table_name),
                TABLE_SCHEMAS[table_name],
                f"{landing_dir}/{table_name}",
            )

        run_per_table(self.spark, TABLE_SCHEMAS, write_table_files)
        return landing_dir

    def messages(self, topic_name: str) -> DataFrame:
        """Read all messages from a topic."""
        return self.topic(topic_name).read()

    def topic(self, topic_name: str) -> FileTopic:
        """Return the file-backed topic with the given name."""
        return FileTopic(self.spark, self.layer.path(topic_name))
