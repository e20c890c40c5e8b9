"""Tests that quality metrics match a Python reference and rule order affects only cost."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakeflume.llm import quality_rules
from lakeflume.llm.quality_rules import RULES, Rule, evaluate_quality, drop_low_quality
from lakeflume.llm.queries import REPORTED_METRICS
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    documents,
    generate_text,
    add_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, get_physical_plan

# One synthetic low-quality text per rule.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(1, 49),
    "repeated_words": " ".join(words(2, 20) * 4),
    "symbols": " ## ".join(words(3, 80)),
    "capitals": generate_text(4, 80).upper(),
    "digits": " ".join(str(7919 * n) for n in range(80)),
    "repeated_lines": "\n".join(f"{word}\nadvertisement" for word in words(5, 80)),
    "word_length": " ".join(word * 5 for word in words(6, 80)),
}


def measures(text: str | None) -> tuple:
    tokens = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_python_reference(spark):
    rng, fragments = random.Random(1), ["é😀", *"ab#  \n\t\r\xa0\x1c"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(400)]
    rows = list(
        enumerate([*texts, None, "", "a a a", "a a a a", generate_text(1, 150_000)])
    )
    result_df = evaluate_quality(
        documents(spark, rows), report=REPORTED_METRICS, sample_rows=20
    )
    expected = [(doc_id, *measures(text)) for doc_id, text in rows]
    assert_same_rows(result_df.select("doc_id", *REPORTED_METRICS), expected)


def test_each_rule_rejects_only_its_low_quality_text(spark):
    docs = documents(
        spark,
        enumerate(
            [*(LOW_QUALITY_TEXTS[rule.name] for rule in RULES), generate_text(9, 50)]
        ),
    )
    profiles = quality_rules.profile_rules(docs.coalesce(1), RULES)
    assert [profiles[rule][1] for rule in RULES] == [{i} for i in range(len(RULES))]
    assert [row.doc_id for row in drop_low_quality(docs).collect()] == [len(RULES)]


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    expensive, broad, overlapping, narrow, never_rejects = RULES[:5]
    profiles = {
        expensive: (100.0, set(range(20))),
        broad: (1.0, set(range(8))),
        overlapping: (1.0, set(range(7))),
        narrow: (1.0, {8, 9}),
        never_rejects: (90.0, set()),
    }
    assert quality_rules.order_rules(profiles) == [
        broad,
        narrow,
        overlapping,
        expensive,
        never_rejects,
    ]


def test_profiling_orders_cheap_rule_before_expensive_rule(spark):
    cheap_rule = Rule("empty", ("text_chars",), lambda chars: chars == 0)
    docs = documents(spark, [(n, generate_text(n, 3000)) for n in range(20)])
    assert quality_rules.plan_rule_order(docs, [RULES[1], cheap_rule], 20) == [
        cheap_rule,
        RULES[1],
    ]


def test_rules_short_circuit_after_first_rejection(spark):
    raising_rule = Rule(
        "trap", ("n_words",), lambda count: F.assert_true(count >= 50).isNotNull()
    )
    docs = documents(spark, [(1, "short"), (2, generate_text(1, 60))])
    assert docs.filter(quality_rules.fails_any([RULES[0], raising_rule])).count() == 1
    with pytest.raises(Exception, match="is not true"):
        docs.filter(quality_rules.fails_any([raising_rule, RULES[0]])).count()


def test_rules_and_reported_metrics_tokenize_text_once(spark, tmp_path):
    documents(spark, [(1, generate_text(1, 60))]).write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    for result_df in (
        drop_low_quality(docs),
        evaluate_quality(docs, report=REPORTED_METRICS),
    ):
        plan_above_scan = get_physical_plan(result_df).partition("FileScan")[0]
        assert plan_above_scan.count(f"{quality_rules.WORD_PATTERN}, 0)") == 1


def test_handles_edge_cases_and_conflicting_columns(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, generate_text(1, 60)),
        (3, generate_text(2, 60)),
        (3, generate_text(2, 60)),
    ]
    filtered_df = drop_low_quality(add_conflicting_columns(documents(spark, rows)))
    assert_same_rows(filtered_df, [row + CONFLICTING_COLUMNS for row in rows[2:]])
    assert evaluate_quality(documents(spark, [])).collect() == []


def test_plan_has_no_python_udfs_or_shuffles(spark, tmp_path):
    documents(spark, [(1, generate_text(1, 60))]).write.parquet(f"{tmp_path}/docs")
    plan = get_physical_plan(
        evaluate_quality(
            spark.read.parquet(f"{tmp_path}/docs"), report=REPORTED_METRICS
        )
    )
    assert not re.search("Python|Arrow|Exchange", plan)
