"""Render conversations into training text with turn markers and loss spans."""

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby, pairwise
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakeflume.llm.frames import text_or_empty, get_column_type
from lakeflume.llm.templates import compile_template
from lakeflume.operators.joins import lookup_join
from lakeflume.scratch import materialize

# Conversations are split at every multiple of MAX_PART_TURNS, which distributes very long ones
# across tasks, and whenever a part reaches MAX_PART_CHARS characters.
MAX_PART_TURNS = 1024
MAX_PART_CHARS = 1 << 20

Row = dict[str, Any]


@dataclass(frozen=True)
class ChatFormat:
    """A chat template over ``messages`` (each with ``role`` and ``text``) and its constants.

    ``control`` lists the control strings that only the template may emit. In roles and texts they
    are escaped with a backslash after their first character, and backslashes are doubled.
    """

    template: str
    constants: Mapping[str, Any]
    control: tuple[str, ...]

    def __post_init__(self) -> None:
        if any(len(token) < 2 or "\\" in token for token in self.control):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )

    def escaper(self) -> Callable[[str], str]:
        """Return a function that escapes control strings and backslashes (see ``unescape``)."""
        patterns = (
            f"{re.escape(token[0])}(?={re.escape(token[1:])})" for token in self.control
        )
        return partial(re.compile("|".join([r"\\", *patterns])).sub, r"\g<0>\\")


INSTRUCT = ChatFormat(
    template=(
        "{{ bos }}{% for message in messages %}"
        "{% if message.role == 'user' %}[INST]{{ message.text }}[/INST]"
        "{% elif message.role == 'assistant' %}"
        "[ANSWER]{% generation %}{{ message.text }}{% endgeneration %}{{ eos }}"
        "{% else %}[ROLE]{{ message.role }}[SAYS]{{ message.text }}[/ROLE]{% endif %}"
        "{% endfor %}{% if add_generation_prompt %}[ANSWER]{% endif %}"
    ),
    constants={"bos": "<s>", "eos": "</s>", "add_generation_prompt": False},
    control=(
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "[ANSWER]",
        "[ROLE]",
        "[SAYS]",
        "[/ROLE]",
    ),
)
INSTRUCT_TURN_PATTERN = re.compile(
    r"\[INST\](?P<user>.*?)\[/INST\]|\[ANSWER\](?P<assistant>.*?)</s>"
    r"|\[ROLE\](?P<role>.*?)\[SAYS\](?P<other>.*?)\[/ROLE\]",
    re.DOTALL,
)


def unescape(text: str) -> str:
    """Restore an escaped role or text to its original value."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL) if "\\" in text else text


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield ``(role, text)`` for each turn of a text in the ``INSTRUCT`` format."""
    for match in INSTRUCT_TURN_PATTERN.finditer(formatted):
        role = match.lastgroup if match["role"] is None else unescape(match["role"])
        yield role, unescape(match[match.lastgroup])


def format_conversations(
    turns_df: DataFrame,
    chat_format: ChatFormat = INSTRUCT,
    part_turns: int = MAX_PART_TURNS,
    part_chars: int = MAX_PART_CHARS,
) -> DataFrame:
    """Apply a chat template to rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``part``, ``is_whole``, ``formatted`` and ``loss_spans`` (``start`` and
    ``end`` in code points). Most conversations produce one row with ``is_whole`` set. Very long
    ones are split at turn boundaries into parts that are rendered independently and can be ordered
    by ``part``; a single message is never split.

    Null roles and texts are treated as empty, null turns sort last, and null IDs form one
    conversation. Rows with duplicate turn numbers are all kept, ordered by role and text. Empty
    input produces no rows, and extra columns are ignored. An invalid template raises
    ``TemplateError`` eagerly.
    """
    render = compile_template(chat_format.template, chat_format.constants)
    escape = chat_format.escaper()
    section_key = itemgetter("conv_id", "section", "is_only")

    def format_sections(rows: Iterator[Row]) -> Iterator[Row]:
        for (conv_id, section, is_only_section), group in groupby(rows, section_key):
            messages = (
                {"role": escape(row["role"]), "text": escape(row["text"])}
                for row in group
            )
            parts = chain(_batch_rows(messages, part_chars), [None])
            for part_idx, (part, next_part) in enumerate(pairwise(parts)):
                rendered = render(messages=part)
                yield {
                    "conv_id": conv_id,
                    "part": (section, part_idx),
                    "is_whole": is_only_section and part_idx == 0 and next_part is None,
                    "formatted": rendered.text,
                    "loss_spans": rendered.generated,
                }

    partitioned_df = _assign_sections(turns_df, part_turns).repartition(
        "conv_id", "section"
    )
    sorted_df = partitioned_df.sortWithinPartitions("conv_id", "turn", "role", "text")
    fields_ddl = (
        "part struct<section: long, piece: int>, is_whole boolean, formatted string,"
        " loss_spans array<struct<start: long, end: long>>"
    )
    return _map_rows(sorted_df, format_sections, fields_ddl)


def compute_audit_digests(parts_df: DataFrame) -> DataFrame:
    """Compute per-conversation digests of ``INSTRUCT`` output to audit the formatting.

    ``turns_sha256`` hashes the newline-terminated role and text of all ``n_turns`` turns.
    ``loss_sha256`` hashes the ``loss_chars`` unescaped code points within the loss spans. Parts are
    streamed one at a time.
    """

    def hash_conversations(rows: Iterator[Row]) -> Iterator[Row]:
        for conv_id, group in groupby(rows, itemgetter("conv_id")):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
            for row in group:
                counts["formatted_chars"] += len(row["formatted"])
                for role, text in parse_turns(row["formatted"]):
                    turns_hash.update(f"{role}\n{text}\n".encode())
                    counts["n_turns"] += 1
                for span in row["loss_spans"]:
                    loss_text = unescape(row["formatted"][span["start"] : span["end"]])
                    loss_hash.update(loss_text.encode())
                    counts["loss_chars"] += len(loss_text)
            digests = {
                "turns_sha256": turns_hash.hexdigest(),
                "loss_sha256": loss_hash.hexdigest(),
            }
            yield {"conv_id": conv_id} | counts | digests

    fields_ddl = (
        "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,"
        " formatted_chars long"
    )
    split_df = parts_df.where(~F.col("is_whole")).repartition("conv_id")
    sorted_df = parts_df.where("is_whole").union(
        split_df.sortWithinPartitions("conv_id", "part")
    )
    return _map_rows(sorted_df.drop("part"), hash_conversations, fields_ddl)


def _assign_sections(turns_df: DataFrame, part_turns: int) -> DataFrame:
    """Fill nulls, add ``section``, and flag known single-section conversations as ``is_only``."""
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1))
    sectioned_df = turns_df.select(
        "conv_id",
        F.call_function("div", turn, F.lit(part_turns)).alias("section"),
        turn.alias("turn"),
        F.make_valid_utf8(F.coalesce("role", F.lit(""))).alias("role"),
        F.make_valid_utf8(text_or_empty()).alias("text"),
    )
    long_chats_df = sectioned_df.where(F.col("section") != 0).select(
        "conv_id", F.lit(False).alias("is_only")
    )
    flagged_df = lookup_join(
        sectioned_df,
        materialize(long_chats_df.distinct(), "long-chats"),
        ["conv_id"],
        "left",
    )
    return flagged_df.withColumn(
        "is_only", F.coalesce("is_only", F.col("conv_id").isNotNull())
    )


def _batch_rows(rows: Iterable[Row], target_chars: int) -> Iterator[list[Row]]:
    """Batch consecutive rows, flushing once their strings reach ``target_chars`` characters."""
    batch, batch_chars = [], 0
    for row in rows:
        batch.append(row)
        batch_chars += 1 + sum(
            len(value) for value in row.values() if isinstance(value, str)
        )
        if batch_chars >= target_chars:
            yield batch
            batch, batch_chars = [], 0
    if batch:
        yield batch


def _map_rows(
    df: DataFrame, func: Callable[[Iterator[Row]], Iterator[Row]], fields_ddl: str
) -> DataFrame:
    """Stream each partition through ``func``, which yields ``conv_id`` plus the given fields."""
    schema = StructType.fromDDL(
        f"conv_id {get_column_type(df, 'conv_id')}, {fields_ddl}"
    )
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = func(row for batch in batches for row in batch.to_pylist())
        for row_batch in _batch_rows(rows, MAX_PART_CHARS):
            yield pa.RecordBatch.from_pylist(row_batch, arrow_schema)

    return df.mapInArrow(map_partition, schema)
