"""DuckDB SQL fragments shared across query definitions."""

from pyspark.sql.types import StringType, StructType

from lakeflume.schemas import ATHLETE_SCHEMA, RESULT_SCHEMA

GROUP = "sport, medal, sex, country_noc"
IS_MEDAL = "coalesce(medal IN ('gold', 'silver', 'bronze'), false)"
IS_PLAUSIBLE = "height BETWEEN 100 AND 250 AND weight BETWEEN 25 AND 250"
MEANS = "avg(height) AS avg_height, avg(weight) AS avg_weight"
COUNT_AND_MEANS = f"count(*) AS pair_count, {MEANS}"
WHITESPACE_PATTERN = r"[ \t\n\v\f\r]*"
QUOTED_FIELD_PATTERN = r'"(?:[^"\\]|\\.)*"'


def clean(expr: str) -> str:
    """Return SQL that lowercases a string and trims leading and trailing spaces."""
    return f"trim(lower({expr}), ' ')"


def number(expr: str) -> str:
    """Return SQL that casts a string to a double, or null if it is not numeric."""
    number_pattern = r"[+-]?(?:\d+\.?\d*|\.\d+)(?:e[+-]?\d+)?|nan|[+-]?inf(?:inity)?"
    pattern = f"(?i)^{WHITESPACE_PATTERN}({number_pattern}){WHITESPACE_PATTERN}$"
    return f"TRY_CAST(regexp_extract({expr}, '{pattern}', 1) AS DOUBLE)"


def try_cast(expr: str, type_name: str) -> str:
    """Return SQL that casts a string to the named Spark type, or null if it is invalid."""
    if type_name == "string":
        return expr
    if type_name == "double":
        return number(expr)
    patterns = {"boolean": "(?i)true|false", "date": r"\d{4}-\d\d-\d\d"}
    pattern = patterns.get(type_name, r"[+-]?\d+")
    matches_pattern = f"regexp_full_match({expr}, '{pattern}')"
    return f"CASE WHEN {matches_pattern} THEN TRY_CAST({expr} AS {type_name}) END"


def cleaned(relation: str, schema: StructType) -> str:
    """Return a subquery that lowercases and trims every string column."""
    string_cols = (field.name for field in schema if field.dataType == StringType())
    return f"(SELECT * REPLACE ({', '.join(f'{clean(c)} AS {c}' for c in string_cols)}) FROM {relation})"


def clean_and_deduplicate(relation: str, schema: StructType) -> str:
    """Return a subquery that cleans string columns and then drops duplicate rows."""
    return f"(SELECT DISTINCT * FROM {cleaned(relation, schema)})"


def cast_measures(athletes: str) -> str:
    """Return a subquery that casts athlete height and weight to doubles."""
    measures = f"{number('height')} AS height, {number('weight')} AS weight"
    return f"(SELECT * REPLACE ({measures}) FROM {athletes})"


def filter_measured(athletes: str) -> str:
    """Return a subquery that selects athlete rows with numeric height and weight."""
    return f"(FROM {cast_measures(athletes)} WHERE height IS NOT NULL AND weight IS NOT NULL)"


def split_csv_fields(line: str) -> str:
    """Return SQL that splits a CSV line into a list of fields, preserving their quotes."""
    return f"regexp_extract_all({line} || ',', '({QUOTED_FIELD_PATTERN}|[^,]*),', 1)"


def parse_csv_records(lines: str, schema: StructType) -> str:
    """Return a subquery parsing CSV lines into typed records with ``file_id`` and ``line_no``."""
    string_cols = ", ".join(
        rf"""nullif(CASE WHEN f[{i}] LIKE '"%' THEN replace(f[{i}][2:-2], '\"', '"')
                         ELSE f[{i}] END, '') AS {name}"""
        for i, name in enumerate(schema.names, 1)
    )
    typed_cols = ", ".join(
        f"{try_cast(f.name, f.dataType.simpleString())} AS {f.name}" for f in schema
    )
    return f"""(
        SELECT file_id, line_no, {typed_cols}
        FROM (SELECT file_id, line_no, {string_cols}
              FROM (SELECT *, {split_csv_fields("line_text")} AS f FROM {lines}
                    WHERE line_no > 1 AND NOT regexp_full_match(line_text, '{WHITESPACE_PATTERN}'))))"""


def json_object(expr: str) -> str:
    """Return SQL that yields the string if it is a valid JSON object, or null otherwise."""
    is_object = f"CASE WHEN json_valid({expr}) THEN json_type({expr}) = 'OBJECT' END"
    return f"CASE WHEN {is_object} THEN {expr} END"


def extract_json_bodies(messages: str) -> str:
    """Return a subquery adding ``body``, the JSON payload without backslashes or outer quotes."""
    payload = (
        r"""regexp_replace(replace(decode(msg_value), '\', ''), '^"|"$', '', 'g')"""
    )
    return f"(SELECT *, {json_object('t')} AS body FROM (SELECT *, {payload} AS t FROM {messages}))"


def stream_pairs(results: str, athletes: str = "athlete_bio") -> str:
    """Return a subquery that joins decoded result messages to athlete rows with both measures."""
    return f"(FROM {results} JOIN {filter_measured(athletes)} USING (athlete_id))"


def _json_double(field: str) -> str:
    return f"""CASE WHEN json_type(body, '{field}') <> 'VARCHAR' OR (body->>'{field}') = 'NaN'
                    THEN TRY_CAST(body->>'{field}' AS DOUBLE) END AS {field}"""


CLEAN_ATHLETES = cleaned("athlete_bio", ATHLETE_SCHEMA)
CLEAN_RESULTS = cleaned("athlete_event_results", RESULT_SCHEMA)
SILVER_ATHLETES = clean_and_deduplicate("athlete_bio", ATHLETE_SCHEMA)
SILVER_RESULTS = clean_and_deduplicate("athlete_event_results", RESULT_SCHEMA)

LANDED_ATHLETES_WITH_POSITION = parse_csv_records("bio_csv_lines", ATHLETE_SCHEMA)
LANDED_ATHLETES = (
    f"(SELECT * EXCLUDE (file_id, line_no) FROM {LANDED_ATHLETES_WITH_POSITION})"
)
LANDED_RESULTS = f"""(
    SELECT * EXCLUDE (file_id, line_no) FROM {parse_csv_records("results_csv_lines", RESULT_SCHEMA)})"""
LATEST_LANDED_ATHLETES = f"""(
    SELECT * EXCLUDE (file_id, line_no) FROM {LANDED_ATHLETES_WITH_POSITION}
    WHERE athlete_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY athlete_id ORDER BY file_id DESC, line_no DESC) = 1)"""

ATHLETE_LOOKUP = f"""(
    SELECT athlete_id, bool_or(height IS NOT NULL AND weight IS NOT NULL) AS is_measured
    FROM {cast_measures("athlete_bio")} GROUP BY athlete_id)"""
JOIN_FAILURE_COUNTS = """
    count(*) FILTER (athlete_id IS NULL) AS no_id_count,
    count(*) FILTER (athlete_id IS NOT NULL AND is_measured IS NULL) AS unknown_count,
    count(*) FILTER (NOT is_measured) AS unmeasured_count"""


def batch_pairs(athletes: str = SILVER_ATHLETES, results: str = SILVER_RESULTS) -> str:
    """Return a subquery joining results to all matching athlete rows, with numeric measures."""
    return f"""(
        SELECT r.*, a.sex, a.height, a.weight, a.country_noc AS bio_country_noc
        FROM {results} r JOIN {cast_measures(athletes)} a USING (athlete_id))"""


FINITE_PAIRS = f"""(
    SELECT * REPLACE (CASE WHEN isfinite(height) THEN height END AS height,
                      CASE WHEN isfinite(weight) THEN weight END AS weight)
    FROM {batch_pairs()})"""
PAIR_VALUES = f"(UNPIVOT {FINITE_PAIRS} ON height, weight INTO NAME measure VALUE v)"

RESULT_FIELDS = """
    CASE WHEN json_type(body, 'athlete_id') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(body->>'athlete_id' AS BIGINT) END AS athlete_id,
    body->>'sport' AS sport, body->>'medal' AS medal"""
DECODED_RESULTS = f"""(
    SELECT msg_partition, msg_offset, timezone('UTC', msg_time) AS msg_time,
           decode(msg_key) AS msg_key, {RESULT_FIELDS}
    FROM {extract_json_bodies("result_messages")})"""
STREAM_PAIRS = stream_pairs(DECODED_RESULTS)
RESULTS_WITH_MAX_TIME = f"""(
    SELECT *, max(msg_time) OVER (PARTITION BY msg_partition ORDER BY msg_offset
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
    FROM {DECODED_RESULTS})"""
STRICT_DECODED_RESULTS = f"""(
    SELECT *, {RESULT_FIELDS}
    FROM (SELECT *, {json_object("u")} AS body
          FROM (SELECT *, CASE WHEN t NOT LIKE '"%' THEN t WHEN json_valid(t) THEN t->>'$' END AS u
                FROM (SELECT *, decode(msg_value) AS t FROM result_messages))))"""

DECODED_SUMMARIES = f"""(
    FROM (SELECT msg_partition, msg_offset, body->>'sport' AS sport, body->>'medal' AS medal,
                 body->>'sex' AS sex, body->>'country_noc' AS country_noc,
                 {_json_double("avg_height")}, {_json_double("avg_weight")},
                 TRY_CAST(body->>'timestamp' AS TIMESTAMP) AS "timestamp"
          FROM {extract_json_bodies("summary_messages")})
    WHERE "timestamp" IS NOT NULL)"""
