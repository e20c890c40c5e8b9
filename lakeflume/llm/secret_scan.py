"""Secret scanning with regex patterns and an assignment-aware lexer.

The lexer parses assignments in source code and configuration files into a name and the literals
that make up its value, resolving variable references, concatenation and ``${NAME}`` interpolation
against earlier constants. A literal is a secret if it propagates to a sensitive name, even if it
was first assigned to a non-sensitive one.

In addition to ``=`` and ``:``, the lexer supports XML elements, name/value entries, ``#define`` and
``ENV`` directives, and setter calls.
"""

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeflume.llm.frames import apply_text_udf, spread

# Maps each kind to (regex, capture group containing the secret, minimum length of that group).
PATTERNS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.IGNORECASE | re.ASCII,
        ),
        2,
        6,
    ),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile("[0-9a-f]{24,}"), 0, 24),
}
KINDS = (*PATTERNS, "literal")
# Every pattern match and assignment contains one of these, so other texts can skip the full scan.
PREFILTER_PATTERN = r"""[:=]|</|\(["']|#define|ENV|AKIA|[0-9a-f]{24}"""

# Confidence that the words in a name indicate a secret. The first matching pattern applies.
NAME_WEIGHTS = (
    (
        re.compile(
            r"\b(public|pub)\b|\b(id|name|file|path|url|type|length|size|count|field)$"
        ),
        0.0,
    ),
    (re.compile(r"(password|passwd|passphrase|secret|credentials?)\b"), 1.0),
    (re.compile(r"\b(api|access|private|signing|encryption) ?key\b"), 1.0),
    (re.compile(r"(token|\bpwd|\bpass|\bauth|\bauthorization)\b"), 0.8),
    (re.compile(r"\b(key|salt|cookie|session)\b"), 0.55),
)
PLACEHOLDER_PATTERN = re.compile(
    r"<.*>|[$%{].*[})]|(.)\1*|change_?me|your\W?.*|redacted", re.IGNORECASE
)
MIN_SCORE = 0.5
MIN_LENGTH = 6
# A value with at least this many bits of entropy scores the full weight of its name.
FULL_SCORE_ENTROPY_BITS = 64
# Constants can double in length with each assignment, so they are truncated for scoring.
MAX_SCORED_CHARS = 256
MASK = "<redacted>"

# Each assignment form captures only the target name and ends where the value begins.
ASSIGNMENT_TARGET_PATTERN = re.compile(
    r"""(?<![\w.-]) (?:
            (?i: name | key ) ["']? [ \t]*+ [:=] [ \t]*+ ["']? (?P<entry>[\w.-]++) ["']? ,? \s*+
            ["']? (?i: value ) ["']? [ \t]*+ [:=] [ \t]*+
          | ^ (?: \#define | ENV ) [ \t]++ (?P<directive>\w++) [ \t]++ (?!=)
          | -* (?P<variable>[A-Za-z_][\w.-]*+) ["']? \]? [ \t]*+
            (?: :[ \t]*+ [A-Za-z][\w\[\]]*+ [ \t]++ (?==) )?  # a declared type
            (?: := | => | =(?!=) | :(?![:/]) ) [ \t]*+
        )
      | <name> (?P<property>[\w.-]++) </name> \s*+ <value>
      | < (?P<element>[\w.-]++) > (?= [^<\s]++ </ )
      | \b set (?P<setter>[A-Z_]\w*+) \( (?=["'])""",
    re.VERBOSE | re.MULTILINE,
)
OPERAND_PATTERN = re.compile(
    r"""[bfru]? (?P<fence>"{3}|'{3}) (?P<fenced>(?: (?!(?P=fence))[\s\S] )*+) (?P=fence)
      | [bfru]? (?P<quote>["'`]) (?P<quoted>(?: \\. | (?!(?P=quote))[^\\\n] )*+) (?P=quote)
      | (?P<bare>(?: \$\{\w+\} | (?!</)[^\s"'`,;&(){}\[\]] )++) (?![(\[])  # no call or lookup""",
    re.VERBOSE,
)
CONCATENATION_PATTERN = re.compile(r"[ \t]*+[+.][ \t]*+")
INTERPOLATION_PATTERN = re.compile(r"\$?\{(\w+)\}|\$(\w+)")
NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


@dataclass
class Constant:
    """A resolved value, with the spans of its literals and the constants it references."""

    value: str = ""
    literals: list[tuple[int, int]] = field(default_factory=list)
    sources: list["Constant"] = field(default_factory=list)

    def add_literal(self, text: str, start: int, end: int) -> None:
        """Append ``text[start:end]``."""
        if start < end:
            self.literals.append((start, end))
            self.value = (self.value + text[start:end])[:MAX_SCORED_CHARS]

    def add_constant(self, other: "Constant") -> None:
        """Append the value of an earlier constant."""
        self.sources.append(other)
        self.value = (self.value + other.value)[:MAX_SCORED_CHARS]

    def take_literals(self) -> Iterator[tuple[int, int]]:
        """Yield and clear the literal spans of this constant and its transitive sources."""
        stack = [self]
        while stack:
            constant = stack.pop()
            yield from constant.literals
            stack += constant.sources
            constant.literals, constant.sources = [], []


def iter_assignments(text: str) -> Iterator[tuple[str, Constant]]:
    """Yield the name and the constant part of the value for each assignment, in order."""
    symbol_table: dict[str, Constant] = {}
    unquoted_end = 0
    for target in ASSIGNMENT_TARGET_PATTERN.finditer(text):
        if target.start() < unquoted_end:
            continue
        constant, separator = Constant(), target
        while separator and (operand := OPERAND_PATTERN.match(text, separator.end())):
            _add_operand(constant, operand, symbol_table)
            unquoted_end = operand.end("bare")
            separator = CONCATENATION_PATTERN.match(text, operand.end())
        symbol_table[name := target[target.lastgroup]] = constant
        yield name, constant


def score(name: str, value: str) -> float:
    """Score an assignment from 0 to 1 by name sensitivity, discounting low-entropy values."""
    if (
        len(value) < MIN_LENGTH
        or value.count(" ") > 1
        or PLACEHOLDER_PATTERN.fullmatch(value)
    ):
        return 0.0
    words = " ".join(NAME_WORD_PATTERN.findall(name)).lower()
    weight = next(
        (weight for pattern, weight in NAME_WEIGHTS if pattern.search(words)), 0.0
    )
    entropy_bits = -sum(
        count * math.log2(count / len(value)) for count in Counter(value).values()
    )
    return weight * (1 + min(entropy_bits / FULL_SCORE_ENTROPY_BITS, 1)) / 2


def find_secrets(text: str, min_score: float = MIN_SCORE) -> list[tuple[str, int, int]]:
    """Return ``(kind, start, end)`` for each secret, sorted by start and then in ``KINDS`` order."""
    spans = [(kind, *match.span()) for kind, match, _ in _iter_pattern_matches(text)]
    is_matched = _build_coverage_mask(text, (span[1:] for span in spans))
    literals = _iter_sensitive_literals(text, min_score)
    spans += [
        ("literal", *span) for span in literals if not is_matched[slice(*span)].all()
    ]
    return sorted(set(spans), key=lambda span: (span[1], KINDS.index(span[0]), span[2]))


def redact(text: str, min_score: float = MIN_SCORE, mask: str = MASK) -> str:
    """Replace each run of secret characters with a single ``mask``, preserving variable names."""
    value_spans = (match.span(group) for _, match, group in _iter_pattern_matches(text))
    is_secret = _build_coverage_mask(
        text, chain(value_spans, _iter_sensitive_literals(text, min_score))
    )
    bounds = [
        0,
        *np.flatnonzero(np.diff(is_secret, prepend=False, append=False)),
        len(text),
    ]
    return mask.join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))


def scan_secrets(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and ``end`` of each finding.

    Offsets are in code points, and ``end`` is exclusive. Findings from ``PATTERNS`` span the full
    match. The lexer adds findings of kind ``literal`` for literals that score at least
    ``min_score`` and are not fully covered by pattern matches.

    Null and empty texts have no findings, and long texts are not truncated. Duplicate rows are
    scanned independently, and empty input produces empty output. Other columns pass through, but an
    existing ``secrets`` column is overwritten.
    """
    scan_fn = partial(_scan_batch, min_score=min_score)
    spans = apply_text_udf(
        scan_fn, "array<struct<kind: string, start: bigint, end: bigint>>"
    )
    return spread(docs).withColumn("secrets", spans)


def redact_secrets(
    docs: DataFrame, min_score: float = MIN_SCORE, mask: str = MASK
) -> DataFrame:
    """Replace the values that ``scan_secrets`` finds in the ``text`` column with ``mask``.

    Null text stays null. All rows and all other columns are preserved.
    """
    redacted = apply_text_udf(
        partial(_redact_batch, min_score=min_score, mask=mask), "string"
    )
    return spread(docs).withColumn("text", F.when(F.col("text").isNotNull(), redacted))


def _scan_batch(texts: pa.Array, min_score: float) -> pa.Array:
    flagged_texts = zip(
        texts, pc.match_substring_regex(texts, PREFILTER_PATTERN).to_pylist()
    )
    spans = [
        find_secrets(text.as_py(), min_score) if is_candidate else []
        for text, is_candidate in flagged_texts
    ]
    return pa.array(spans, SPANS_TYPE)


def _redact_batch(texts: pa.Array, min_score: float, mask: str) -> pa.Array:
    is_candidate = pc.match_substring_regex(texts, PREFILTER_PATTERN)
    redacted = [
        redact(text, min_score, mask) for text in texts.filter(is_candidate).to_pylist()
    ]
    return pc.replace_with_mask(texts, is_candidate, pa.array(redacted, texts.type))


def _iter_pattern_matches(text: str) -> Iterator[tuple[str, re.Match, int]]:
    """Yield the kind, match and secret capture group for each match meeting its minimum length."""
    for kind, (pattern, group, min_length) in PATTERNS.items():
        for match in pattern.finditer(text):
            if len(match[group]) >= min_length:
                yield kind, match, group


def _iter_sensitive_literals(text: str, min_score: float) -> Iterator[tuple[int, int]]:
    for name, constant in iter_assignments(text):
        if score(name, constant.value) >= min_score:
            yield from constant.take_literals()


def _build_coverage_mask(text: str, spans: Iterable[tuple[int, int]]) -> np.ndarray:
    is_covered = np.zeros(len(text), bool)
    for start, end in spans:
        is_covered[start:end] = True
    return is_covered


def _add_operand(
    constant: Constant, operand: re.Match, symbol_table: dict[str, Constant]
) -> None:
    if operand["bare"] in symbol_table:
        constant.add_constant(symbol_table[operand["bare"]])
        return
    start, end = max(map(operand.span, ("fenced", "quoted", "bare")))
    for reference in INTERPOLATION_PATTERN.finditer(operand.string, start, end):
        if source := symbol_table.get(reference[1] or reference[2]):
            constant.add_literal(operand.string, start, reference.start())
            constant.add_constant(source)
            start = reference.end()
    constant.add_literal(operand.string, start, end)
