"""Quality rules evaluated with short-circuiting, using only native Spark expressions.

Each rule is profiled on a sample to find its cost and the documents it rejects. The rules are then
chained as ``CASE`` branches in descending order of rejections per unit cost, so evaluation stops at
the first rule that rejects a document. Rule order affects only the runtime, never the result.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeflume.llm.frames import bind_once, spread, text_or_empty, with_struct_fields

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"

SAMPLE_ROWS = 256


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def _bind_words(func: Callable[[Column], Column]) -> Column:
    return bind_once(_words(text_or_empty()), func)


def _count_chars(strings: Column) -> Column:
    return F.length(F.array_join(strings, ""))


def _measure_duplicate_lines(
    text: Column, metric_fn: Callable[[Column], Column]
) -> Column:
    """Compute ``metric_fn`` for the non-blank lines that duplicate an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return bind_once(
        lines, lambda arr: metric_fn(arr) - metric_fn(F.array_distinct(arr))
    )


def _find_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items with a non-unique ``key``. Sorting the items must make equal keys adjacent."""

    def filter_duplicates(sorted_items: Column) -> Column:
        def has_duplicate_key(item: Column, index: Column) -> Column:
            prev_key, next_key = (
                key(F.get(sorted_items, index + offset)) for offset in (-1, 1)
            )
            return (key(item) == prev_key) | (key(item) == next_key)

        return F.filter(sorted_items, has_duplicate_key)

    return bind_once(F.sort_array(items), filter_duplicates)


def _count_repeated_trigram_words(words: Column) -> Column:
    """Count the words covered by trigrams that occur more than once.

    Trigrams are first sorted as longs, with the hash in the high 32 bits and the position in the
    low 32 bits. Only trigrams that share a hash are then compared as strings.
    """

    def encode_trigram(start: Column) -> Column:
        trigram_hash = F.hash(words[start], words[start + 1], words[start + 2])
        return F.shiftleft(trigram_hash.cast("long"), 32).bitwiseOR(start)

    def decode_trigram(code: Column) -> Column:
        start = code.bitwiseAND(2**32 - 1).cast("int")
        trigram = F.array_join(F.slice(words, start + 1, 3), " ")
        return F.struct(trigram.alias("words"), start.alias("start"))

    codes = F.transform(F.sequence(F.lit(0), F.size(words) - 3), encode_trigram)
    candidates = F.transform(
        _find_duplicates_by_key(codes, lambda code: F.shiftright(code, 32)),
        decode_trigram,
    )
    starts = _find_duplicates_by_key(candidates, lambda candidate: candidate["words"])[
        "start"
    ]
    positions = F.flatten(
        F.transform(starts, lambda pos: F.array(pos, pos + 1, pos + 2))
    )
    return F.when(F.size(words) > 3, F.size(F.array_distinct(positions))).otherwise(0)


TEXT_METRICS: dict[str, Callable[[Column], Column]] = {
    "text_chars": F.length,
    "n_symbols": lambda text: F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
    "n_capitals": lambda text: F.regexp_count(text, F.lit(r"\p{Lu}")),
    "n_digits": lambda text: F.regexp_count(text, F.lit("[0-9]")),
    "n_dup_lines": lambda text: _measure_duplicate_lines(text, F.size),
    "dup_line_chars": lambda text: _measure_duplicate_lines(text, _count_chars),
}
WORD_METRICS: dict[str, Callable[[Column], Column]] = {
    "n_words": F.size,
    "word_chars": _count_chars,
    "n_repeat_words": _count_repeated_trigram_words,
}


@dataclass(frozen=True)
class Rule:
    """A quality rule. The ``rejects`` predicate takes the metrics named in ``measures``, in order."""

    name: str
    measures: tuple[str, ...]
    rejects: Callable[..., Column]


def make_ratio_rule(
    name: str, numerator: str, denominator: str, max_percent: int
) -> Rule:
    """Build a rule that rejects documents where one metric exceeds ``max_percent`` of another."""
    return Rule(
        name,
        (numerator, denominator),
        lambda count, total: 100 * count > max_percent * total,
    )


BASE_RULES = (
    Rule("too_short", ("n_words",), lambda words: words < 50),
    make_ratio_rule("repeated_words", "n_repeat_words", "n_words", 50),
)
RULES = (
    *BASE_RULES,
    make_ratio_rule("symbols", "n_symbols", "text_chars", 4),
    make_ratio_rule("capitals", "n_capitals", "text_chars", 30),
    make_ratio_rule("digits", "n_digits", "text_chars", 40),
    make_ratio_rule("repeated_lines", "dup_line_chars", "text_chars", 30),
    Rule(
        "word_length",
        ("word_chars", "n_words"),
        lambda chars, words: bind_once(
            F.try_divide(chars, words), lambda mean: ~mean.between(2, 15)
        ),
    ),
)


def measure(name: str, words: Column | None = None) -> Column:
    """Compute a text or word metric on the ``text`` column, reusing ``words`` if provided."""
    if name in TEXT_METRICS:
        return TEXT_METRICS[name](text_or_empty()).cast("long")
    if words is None:
        return _bind_words(partial(measure, name))
    return WORD_METRICS[name](words).cast("long")


def fails_any(rules: Sequence[Rule], precomputed: Sequence[str] = ()) -> Column:
    """Return whether any rule rejects the row. Metrics in ``precomputed`` are read from its columns.

    Each text is split into words lazily and at most once, at the first rule that needs them.
    """

    def build_case_expr(start: int, words: Column | None) -> Column:
        case_expr = F.when(F.lit(False), False)
        for index, rule in enumerate(rules[start:], start):
            if words is None and (WORD_METRICS.keys() - precomputed) & set(
                rule.measures
            ):
                return case_expr.otherwise(_bind_words(partial(build_case_expr, index)))
            inputs = (
                F.col(m) if m in precomputed else measure(m, words)
                for m in rule.measures
            )
            case_expr = case_expr.when(rule.rejects(*inputs), True)
        return case_expr.otherwise(False)

    return build_case_expr(0, None)


def profile_rules(
    sample_df: DataFrame, rules: Sequence[Rule]
) -> dict[Rule, tuple[float, set[int]]]:
    """Return each rule's median cost in nanoseconds per character and the row IDs it rejects.

    Each rule is timed separately inside the task, so that neither job startup overhead nor work
    shared with another rule distorts the measurement.
    """
    nano_time = F.reflect(F.lit("java.lang.System"), F.lit("nanoTime")).cast("long")
    results = (
        F.when(F.col("rule") == index, fails_any([rule]))
        for index, rule in enumerate(rules)
    )
    timed_result = F.struct(
        nano_time.alias("start"),
        F.coalesce(*results).alias("fails"),
        nano_time.alias("end"),
    )
    profiles_df = (
        sample_df.select("text", F.monotonically_increasing_id().alias("row"))
        .withColumn("rule", F.explode(F.lit(list(range(len(rules))))))
        .select(
            "row",
            "rule",
            measure("text_chars").alias("chars"),
            F.inline(F.array(timed_result)),
        )
        .groupBy("rule")
        .agg(
            F.median((F.col("end") - F.col("start") + 1) / (F.col("chars") + 1)),
            F.collect_list(F.when(F.col("fails"), F.col("row"))),
        )
    )
    return {
        rules[index]: (cost, set(rejected))
        for index, cost, rejected in profiles_df.collect()
    }


def order_rules(profiles: dict[Rule, tuple[float, set[int]]]) -> list[Rule]:
    """Order rules greedily by rejections per unit cost, counting only rows not yet rejected."""
    pending, ordered, already_rejected = dict(profiles), [], set()

    def rejections_per_cost(rule: Rule) -> float:
        cost, rejected = pending[rule]
        # The 0.5 smoothing term ranks cheaper rules first among those that reject no sampled rows.
        return (len(rejected - already_rejected) + 0.5) / cost

    while pending:
        ordered.append(max(pending, key=rejections_per_cost))
        already_rejected |= pending.pop(ordered[-1])[1]
    return ordered


def plan_rule_order(
    docs: DataFrame, rules: Sequence[Rule], sample_rows: int
) -> Sequence[Rule]:
    """Optimize the rule order using a random sample of about ``sample_rows`` documents."""
    sample_df = docs.sample(sample_rows / max(docs.count(), sample_rows), seed=0)
    return order_rules(profile_rules(sample_df, rules)) or rules


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Add a ``kept`` flag and the metrics named in ``report`` to every row.

    Null text is treated as empty and is therefore too short. Long texts are not truncated.
    Duplicate rows are evaluated independently, and empty input produces empty output. Other columns
    pass through unchanged, including nulls, unless an added column has the same name.
    """
    metrics_struct = _bind_words(
        lambda words: F.struct(*(measure(m, words).alias(m) for m in report))
    )
    metrics_df = with_struct_fields(spread(docs), metrics_struct)
    return metrics_df.withColumn(
        "kept", ~fails_any(plan_rule_order(docs, rules, sample_rows), report)
    )


def drop_low_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` flags as ``kept``, with their columns unchanged."""
    return docs.filter(~fails_any(plan_rule_order(docs, rules, sample_rows)))
