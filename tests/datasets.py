"""Small test datasets. All names, text and malformed messages are synthetic."""

import json
import os
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from lakeflume.schemas import ATHLETE_SCHEMA, LINE_SCHEMA, MESSAGE_SCHEMA, RESULT_SCHEMA

SCHEMAS = {
    "athlete_bio": ATHLETE_SCHEMA,
    "athlete_event_results": RESULT_SCHEMA,
    "bio_csv_lines": LINE_SCHEMA,
    "results_csv_lines": LINE_SCHEMA,
    "result_messages": MESSAGE_SCHEMA,
    "summary_messages": MESSAGE_SCHEMA,
}
START_TIME = datetime(2025, 3, 8, tzinfo=UTC)
SKEWED_ATHLETE_ID = 1

ATHLETE_IDS = [*range(2, 70), 0, -5, 2**31, 2**53 + 1, 2**63 - 1]
EDGE_CASE_SPORTS = ["Épée, Team", 'Ski "X"', "\tJudo", "", None]
SPORTS = ["Rowing", "Rowing", " ROWING ", "Judo", "Judo", *EDGE_CASE_SPORTS]
MEDALS = [
    None,
    None,
    None,
    None,
    "Gold",
    " GOLD",
    "Silver",
    "bronze",
    "Gold ",
    "",
    " ",
    "NA",
]
COUNTRIES = ["AAA", "AAA", "aaa ", "BBB", "CCC", "", None]
SEXES = ["Male", "Male", "Female", "Female", " MALE", "", None]
EDGE_CASE_HEIGHTS = [
    None,
    "",
    " ",
    " 180\t",
    "1.82",
    "1,75",
    "1.8e2",
    "180 CM",
    "0",
    "999",
    "250",
    "+.5",
]
NONSTANDARD_WEIGHTS = ["70-75", "70,5", "68, 72", "60.5-61.5kg"]
EDGE_CASE_WEIGHTS = [None, *NONSTANDARD_WEIGHTS, "NA", "-1", "25", "81.", "-NaN", "kg"]
DESCRIPTIONS = [None, None, "", 'Said "no", twice', "Long " * 900, "LONG " * 900]
NON_FINITE_MEASUREMENTS = [("NaN", "70"), ("180", "-inf"), ("Infinity", "nan")]
MALFORMED_PAYLOADS = [
    None,
    "",
    " \n",
    '"',
    '""',
    "heartbeat",
    "null",
    "{}",
    '{"athlete_id":2,"sport":"Ju',
    '{"athlete_id":2,"sport":"Judo"',
    '"{\\"athlete_id\\":2,\\"sport\\":\\"Judo\\"}',
    '[{"athlete_id":2}]',
    '{"athlete_id":"2","sport":"Judo"}',
    '{"athlete_id":2.0,"medal":"Gold"}',
    '{"Athlete_ID":2,"sport":"Judo"}',
    '{"athlete_id":9223372036854775808,"sport":"Judo"}',
    '{"desk":{"athlete_id":3,"tags":[1]},"athlete_id":2}',
    '{"sport":"Judo","avg_height":170.0,"timestamp":1741400000}',
    '{"sport":"Judo","avg_height":170.0,"timestamp":"soon"}',
]

# An example small enough to verify by hand, where batch and streaming rules give different results.
EXAMPLE_TABLES = {
    "athlete_bio": [
        "1,Ann,Male,,180,80,USA,",
        "2,Bo,Male,,190,90,USA,",
        "3,Cy,Female,,170,60-65,UKR,",
        "4,Di,Female,,,55,UKR,",
        "5,Ed,Male,,200,100,KEN,",
        "6,Flo,Female,,,,FRA,",
        "7,Gus,Male,,175,70,GER,",
    ],
    "athlete_event_results": [
        "10,1,Rowing,Gold,USA,2000",
        "10,1, ROWING ,Gold,USA,2000",
        "11,1,Rowing,Gold,USA,2000",
        "12,2,Rowing,Gold,USA,2004",
        "12,2,Rowing,Gold,USA,2004",
        "13,3,Judo,,UKR,2004",
        "14,4,Judo,,UKR,2004",
        "15,5,Athletics,,BRN,2004",
        "16,6,Fencing,Silver,FRA,2004",
        "17,99,Rowing,Gold,USA,",
        "18,,Rowing,Gold,USA,",
    ],
}
EXAMPLE_GOLD = [
    ("rowing", "gold", "male", "usa", 550 / 3, 250 / 3),
    ("judo", None, "female", "ukr", 170.0, 55.0),
    ("athletics", None, "male", "brn", 200.0, 100.0),
    ("fencing", "silver", "female", "fra", None, None),
]
EXAMPLE_LIVE = [
    ("Rowing", "Gold", "Male", "USA", 185.0, 85.0),
    (" ROWING ", "Gold", "Male", "USA", 180.0, 80.0),
    ("Athletics", None, "Male", "KEN", 200.0, 100.0),
]


def generated(name: str) -> str:
    """Return the path to one of the larger, generated datasets."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def write(output_dir: Path, **tables: list[dict]) -> str:
    """Write a dataset as Parquet. Omitted tables have no records, and missing fields are null."""
    output_dir.mkdir(exist_ok=True)
    tables.setdefault("bio_csv_lines", lines(ATHLETE_SCHEMA.names, []))
    tables.setdefault("results_csv_lines", lines(RESULT_SCHEMA.names, []))
    for name, schema in SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(schema)
        )
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")
    return str(output_dir)


def make_message(
    offset: int, value, minutes: float = 0, key: str | None = "1", partition: int = 0
) -> dict:
    """Build a message timestamped ``minutes`` after ``START_TIME``. Dicts are encoded as JSON."""
    payload = json.dumps(value) if isinstance(value, dict) else value
    return {
        "msg_partition": partition,
        "msg_offset": offset,
        "msg_time": START_TIME + timedelta(minutes=minutes),
        "msg_key": None if key is None else key.encode(),
        "msg_value": None if payload is None else payload.encode(),
    }


def lines(columns: list[str], *files: list[str]) -> list[dict]:
    """Build archived line records for CSV files, prepending a header to each file."""
    return [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for file_id, body in enumerate(files, 1)
        for line_no, text in enumerate([",".join(columns), *body], 1)
    ]


def result_messages(*events: tuple, first_offset: int = 0) -> list[dict]:
    """Build a Judo result message per ``(athlete_id, minutes)`` or ``(athlete_id, minutes, key)``."""
    return [
        make_message(offset, {"athlete_id": athlete_id, "sport": "Judo"}, *rest)
        for offset, (athlete_id, *rest) in enumerate(events, first_offset)
    ]


def write_landing_files(landing_dir: Path, **tables: list[str]) -> str:
    """Write each table's CSV lines to a new file in the landing directory."""
    for table, body in tables.items():
        table_dir = landing_dir / table
        table_dir.mkdir(parents=True, exist_ok=True)
        text = "\n".join([",".join(SCHEMAS[table].names), *body, ""])
        (table_dir / f"{len(list(table_dir.iterdir()))}.csv").write_text(text, "utf-8")
    return str(landing_dir)


def generate_dirty_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate tables with nulls, duplicates, case and whitespace variants, and malformed values.

    The results are skewed: about a third of them share one athlete ID.
    """
    rng = random.Random(seed)
    athletes = _add_duplicates(
        rng, [_generate_athlete(rng, ATHLETE_IDS[8:]) for _ in range(110)]
    )
    athletes += [
        {**_generate_athlete(rng, ATHLETE_IDS), "height": h, "weight": w}
        for h, w in NON_FINITE_MEASUREMENTS
    ]
    athletes += [
        {"athlete_id": SKEWED_ATHLETE_ID, "height": "175", "weight": str(w)}
        for w in (70, 71)
    ]
    results = _add_duplicates(
        rng, [_generate_result(rng, [2000, 2004, 2008, 2012, 2016]) for _ in range(600)]
    )
    results += [{}, {}]

    landed_athletes = [
        _generate_athlete(rng, ATHLETE_IDS[4:30]) for _ in range(40)
    ] + athletes[:5]
    landed_results = [_generate_result(rng, [2016, 2020]) for _ in range(120)]
    landed_results += [
        row for row in results if row.get("edition_year") in (2016, None)
    ][:40]
    return {
        "athlete_bio": athletes,
        "athlete_event_results": results,
        "bio_csv_lines": _generate_csv_lines(
            rng, ATHLETE_SCHEMA.names, landed_athletes
        ),
        "results_csv_lines": _generate_csv_lines(
            rng, RESULT_SCHEMA.names, _add_duplicates(rng, landed_results)
        ),
        "result_messages": _generate_result_messages(rng, results),
        "summary_messages": _generate_summary_messages(rng),
    }


def _generate_athlete(rng: random.Random, ids: list[int]) -> dict:
    return {
        "athlete_id": rng.choice([*ids, None]),
        "full_name": rng.choice(
            [*(f"Åke {n}" for n in range(25)), 'Яна "Z", jr', "", None]
        ),
        "sex": rng.choice(SEXES),
        "born": rng.choice(
            ["1984", "1984-03-07", "7 March 1984", "C. 1950", " ", None]
        ),
        "height": (
            rng.choice(EDGE_CASE_HEIGHTS)
            if rng.random() < 0.25
            else str(rng.randint(160, 200))
        ),
        "weight": (
            rng.choice(EDGE_CASE_WEIGHTS)
            if rng.random() < 0.25
            else str(rng.randint(110, 200) / 2)
        ),
        "country_noc": rng.choice(COUNTRIES),
        "description": rng.choice(DESCRIPTIONS),
    }


def _generate_result(rng: random.Random, years: list[int]) -> dict:
    return {
        "result_id": rng.choice([*range(1, 60), -3, 2**40, None]),
        "athlete_id": (
            SKEWED_ATHLETE_ID
            if rng.random() < 1 / 3
            else rng.choice([*ATHLETE_IDS, None])
        ),
        "sport": rng.choice(SPORTS),
        "medal": rng.choice(MEDALS),
        "country_noc": rng.choice(COUNTRIES),
        "edition_year": rng.choice([*years, None]),
        "event_name": rng.choice(["Sprint, Men", "#1", None]),
        "entrant": rng.choice(["Åke", None]),
        "pos": rng.choice(["4", "=3", "DNF", None]),
        "is_team_sport": rng.choice([True, False, None]),
    }


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    near_duplicates = [
        {
            name: f" {value.upper()}" if isinstance(value, str) else value
            for name, value in row.items()
        }
        for row in rng.sample(rows, len(rows) // 10)
    ]
    return rows + near_duplicates + rng.choices(rows, k=len(rows) // 10)


def _generate_csv_lines(
    rng: random.Random, columns: list[str], rows: list[dict]
) -> list[dict]:
    def format_field(value) -> str:
        text = "" if value is None else str(value)
        return (
            '"' + text.replace('"', '\\"') + '"' if "," in text or '"' in text else text
        )

    csv_lines = [
        ",".join(format_field(row.get(name)) for name in columns) for row in rows
    ]
    csv_lines += [
        "",
        "  ",
        "\t",
        "12,13,Judo",
        "#3,x,Male",
        '"14",15,"",Gold',
        "7.5,7.5,,,1e2,20x",
    ]
    csv_lines += [
        "9223372036854775808,+16,Judo,,AAA,2147483648,,,,yes",
        csv_lines[0] + ",checked,2",
    ]
    rng.shuffle(csv_lines)
    return lines(columns, csv_lines[:10], [], csv_lines[10:40], csv_lines[40:])


def _encode_payload(rng: random.Random, fields: dict) -> str:
    payload = {
        name: value
        for name, value in fields.items()
        if value is not None or rng.random() < 0.3
    }
    text = json.dumps(payload, ensure_ascii=rng.random() < 0.3)
    return json.dumps(text, ensure_ascii=False) if rng.random() < 0.2 else text


def _build_topic_log(rng: random.Random, events: list[tuple]) -> list[dict]:
    """Build messages from ``(value, minutes, key)`` tuples.

    Messages are spread across two partitions, with both small and large offset gaps.
    """
    offsets, messages = [100, 0], []
    for value, minutes, key in events:
        partition = rng.randrange(2)
        offsets[partition] += rng.choice([1] * 20 + [2, 7, 9000])
        messages.append(
            make_message(offsets[partition], value, minutes, key, partition)
        )
    return messages


def _generate_result_messages(rng: random.Random, results: list[dict]) -> list[dict]:
    events, minutes = [], 0
    for row in rng.choices(results, k=200):
        fields = {name: row.get(name) for name in ("athlete_id", "sport", "medal")}
        key = rng.choice([str(row.get("result_id") or 7)] * 9 + ["7", "007", None])
        for _ in range(rng.choice([1, 1, 2, 4])):
            minutes += rng.choice([0, 10, 30, 31])
            value, delay = _encode_payload(rng, fields), rng.choice(
                [0] * 9 + [20, 25.01, 2500]
            )
            events.append((value, minutes - delay, key))
    events += [(value, minutes, "7") for value in MALFORMED_PAYLOADS]
    return _build_topic_log(rng, events)


def _generate_summary_messages(rng: random.Random) -> list[dict]:
    groups = [
        ("Judo", None, "Male", "AAA"),
        ("Épée", "Gold", None, ""),
        (None, None, None, None),
    ]
    events = []
    for hours in [*range(0, 120, 4), 8, 116, 48]:
        timestamp = (START_TIME + timedelta(hours=hours)).strftime(
            "%Y-%m-%dT%H:%M:%S.800Z"
        )
        for group in rng.sample(groups, rng.choice([2, 3])):
            fields = dict(
                zip(("sport", "medal", "sex", "country_noc"), group),
                timestamp=timestamp,
            )
            fields["avg_height"] = (
                rng.choice([170.625] * 6 + [180.0, None]) if group[0] else "NaN"
            )
            fields["avg_weight"] = 60.0 if hours < 70 else None
            events.append((_encode_payload(rng, fields), hours * 60, None))
    return _build_topic_log(
        rng, events + [(value, 0, None) for value in MALFORMED_PAYLOADS]
    )
