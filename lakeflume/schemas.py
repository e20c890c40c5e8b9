"""Names and schemas of the tables and messages shared between jobs."""

from collections.abc import Iterable

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def build_string_schema(names: Iterable[str]) -> StructType:
    """Build a schema with a string column for each name."""
    return StructType([StructField(name, StringType()) for name in names])


ATHLETES = "athlete_bio"
RESULTS = "athlete_event_results"
GOLD = "avg_stats"

# Placeholder athlete IDs shared by all unidentified entrants.
PLACEHOLDER_IDS = (1,)

MEASURES = ("height", "weight")
GROUP_KEYS = ("sport", "medal", "sex", "country_noc")
CONTEST_KEYS = ("edition_year", "result_id")
MESSAGE_POSITION = ("msg_partition", "msg_offset")
LINE_POSITION = ("file_id", "line_no")

ATHLETE_SCHEMA = _build_schema(
    athlete_id=LongType(),
    full_name=StringType(),
    sex=StringType(),
    born=StringType(),
    height=StringType(),
    weight=StringType(),
    country_noc=StringType(),
    description=StringType(),
)

RESULT_SCHEMA = _build_schema(
    result_id=LongType(),
    athlete_id=LongType(),
    sport=StringType(),
    medal=StringType(),
    country_noc=StringType(),
    edition_year=IntegerType(),
    event_name=StringType(),
    entrant=StringType(),
    pos=StringType(),
    is_team_sport=BooleanType(),
)

TABLE_SCHEMAS = {ATHLETES: ATHLETE_SCHEMA, RESULTS: RESULT_SCHEMA}

# Partition column for parallel reads of each database table.
SCAN_KEYS = {ATHLETES: "athlete_id", RESULTS: "result_id"}

LINE_SCHEMA = _build_schema(
    file_id=LongType(), line_no=LongType(), line_text=StringType()
)

MESSAGE_SCHEMA = _build_schema(
    msg_partition=LongType(),
    msg_offset=LongType(),
    msg_time=TimestampType(),
    msg_key=BinaryType(),
    msg_value=BinaryType(),
)

# Records which micro-batch processed each message.
LEDGER_SCHEMA = _build_schema(
    msg_partition=LongType(),
    msg_offset=LongType(),
    msg_time=TimestampType(),
    msg_key=StringType(),
    batch_no=LongType(),
)

RESULT_PAYLOAD_SCHEMA = _build_schema(
    athlete_id=LongType(), sport=StringType(), medal=StringType()
)

# A decoded result message with its partition and offset.
RESULT_WITH_POSITION_SCHEMA = StructType(
    [*(MESSAGE_SCHEMA[name] for name in MESSAGE_POSITION), *RESULT_PAYLOAD_SCHEMA]
)
# A raw result message with any fields that could be parsed and its validation status.
VALIDATED_RESULT_SCHEMA = StructType(
    [*MESSAGE_SCHEMA, *RESULT_PAYLOAD_SCHEMA, *build_string_schema(["status"])]
)

SUMMARY_PAYLOAD_SCHEMA = _build_schema(
    sport=StringType(),
    medal=StringType(),
    sex=StringType(),
    country_noc=StringType(),
    avg_height=DoubleType(),
    avg_weight=DoubleType(),
    timestamp=TimestampType(),
)

SNAPSHOT_SCHEMA = StructType(
    SUMMARY_PAYLOAD_SCHEMA.fields
    + _build_schema(pair_count=LongType(), batch_id=LongType()).fields
)
# A group's state after a step (a short offset range in one partition of the result topic).
JOURNAL_SCHEMA = StructType(
    SNAPSHOT_SCHEMA.fields
    + _build_schema(msg_partition=LongType(), step_offset=LongType()).fields
)
