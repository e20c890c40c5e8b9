"""Command-line interface. Each command is a function whose parameters define its options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from lakeflume.cli import batch, reports, streams
from lakeflume.cli.connections import Connections
from lakeflume.plans.medallion import STAGES
from lakeflume.streaming.runner import StreamSettings

COMMANDS = (*batch.COMMANDS, *streams.COMMANDS, *reports.COMMANDS)

_TABLE = "a Parquet folder or db:NAME"
_TOPIC = "a folder of messages or kafka:NAME"
_OPTIONS = {
    "landing": {"help": "folder with <table>.csv or <table>/ for each table"},
    "lake": {"help": "folder that holds bronze/, silver/ and gold/"},
    "declared": {
        "action": "store_true",
        "help": "use the known column types; infer none",
    },
    "quoting": {
        "choices": list(batch.CSV_DIALECTS),
        "help": "how a quote is written inside a field",
    },
    "start_at": {"choices": STAGES, "help": "resume at this stage"},
    "silver_results": {"help": "folder of the silver results table"},
    "file_rows": {"type": int, "help": "the number of rows that a file should have"},
    "table": {"help": _TABLE},
    "athletes": {"help": f"the athletes: {_TABLE}"},
    "results": {"help": f"the results: {_TABLE}"},
    "result_topic": {"help": _TOPIC},
    "summary_topic": {"help": _TOPIC},
    "summary_table": {"help": _TABLE},
    "output": {"help": "folder of the Parquet table that the job writes"},
    "quarantine": {"help": "folder of the Parquet table for rejected input"},
    "parking": {
        "help": "folder of the Parquet table for messages that wait for their athlete"
    },
    "checkpoint": {
        "help": "shared folder for offsets and state; use it again to resume"
    },
    "max_messages": {"type": int, "help": "the most messages per micro-batch"},
    "max_files": {"type": int, "help": "the most files per micro-batch"},
    "until_stopped": {"action": "store_true", "help": "keep waiting for new input"},
    "cache_athletes": {
        "action": "store_true",
        "help": "read the athletes only at the start",
    },
    "hot_athletes": {
        "type": int,
        "nargs": "+",
        "help": "ids that may hold much of the stream",
    },
    "count_once": {
        "action": "store_true",
        "help": "ignore messages that were sent before",
    },
    "name": {
        "choices": sorted(reports.QUERIES),
        "metavar": "NAME",
        "help": "one of %(choices)s",
    },
    "dataset": {
        "help": "folder with a Parquet export of the tables, landed lines and topics"
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. The master and all other Spark settings come from the launcher."""
    options = vars(_parser().parse_args(argv))
    command = options.pop("command")
    connections_path = options.pop("connections")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("lakeflume").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(
        f"lakeflume {_to_kebab_case(command.__name__)}"
    ).getOrCreate()
    command(Connections.load(spark, connections_path), **options)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lakeflume", description="Turn athlete records and results into summaries."
    )
    parser.add_argument(
        "--connections", help="TOML file with [database] and [kafka] settings"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        docstring = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            _to_kebab_case(command.__name__),
            help=docstring.splitlines()[0],
            description=docstring,
        )
        subparser.set_defaults(command=command)
        for name, is_required in _get_command_options(command).items():
            flag = f"--{_to_kebab_case(name)}"
            subparser.add_argument(
                flag, required=is_required, default=argparse.SUPPRESS, **_OPTIONS[name]
            )
    return parser


def _get_command_options(command: Callable) -> dict[str, bool]:
    """Map options to whether they are required, expanding ``**stream`` from ``StreamSettings``."""
    _, *parameters = inspect.signature(command).parameters.values()
    if parameters[-1].kind is inspect.Parameter.VAR_KEYWORD:
        parameters[-1:] = inspect.signature(StreamSettings).parameters.values()
    return {
        parameter.name: parameter.default is parameter.empty for parameter in parameters
    }


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
