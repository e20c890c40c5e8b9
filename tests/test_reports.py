"""Tests for reports on small synthetic inputs with hand-computed expected results."""

import pytest

from lakeflume.plans import networks, quality, rankings, topic_audits
from lakeflume.schemas import ATHLETE_SCHEMA, MESSAGE_SCHEMA, RESULT_SCHEMA
from tests import datasets
from tests.support import assert_same_rows, create_df


@pytest.fixture(scope="module")
def athletes(spark):
    rows = [
        (2, "male", "160", "60"),
        (3, "male", "190", "90"),
        (4, "female", "170", None),
    ]
    return create_df(
        spark, "athlete_id long, sex string, height string, weight string", rows
    )


def test_conflicting_entries_match_by_id_and_exclude_unidentified_entrants(spark):
    results = [
        (10, 1, "judo", None, "aaa", 2000, "open", "unidentified entrant", "5"),
        (10, 1, "judo", None, "bbb", 2000, "open", "unidentified entrant", "6"),
        (10, 2, "judo", None, "aaa", 2000, "open", None, "4"),
        (10, 2, "judo", "bronze", "aaa", 2000, "open", "bo", "3"),
        (10, 3, "judo", "gold", "aaa", 2000, "open", "cy", "1"),
        (10, 3, "judo", "gold", "aaa", 2000, "open", "cy", "1"),
        (11, 3, "judo", None, "aaa", 2004, "open", "cy", "9"),
    ]
    df = create_df(spark, RESULT_SCHEMA, results)
    assert_same_rows(
        quality.find_conflicting_entries(df), [(10, 2, 2, "medal,entrant,pos")]
    )
    assert_same_rows(
        quality.find_conflicting_entries(df, [2]), [(10, 1, 2, "country_noc,pos")]
    )


def test_audit_detects_duplicate_and_partial_snapshots(spark):
    sent = [
        ("Judo", 1),
        ("Golf", 1),
        ("Judo", 2),
        ("Judo", 1),
        ("Golf", 1),
        ("Judo", 1),
    ]
    payloads = [
        {"sport": sport, "timestamp": f"2025-03-0{day}T00:00:00.000Z"}
        for sport, day in sent
    ]
    messages = [
        datasets.make_message(offset, payload, 0)
        for offset, payload in enumerate([*payloads, "junk"])
    ]
    audit = topic_audits.audit_snapshot_deliveries(
        create_df(spark, MESSAGE_SCHEMA, messages)
    )
    assert [row[1:] for row in audit.orderBy("timestamp").collect()] == [
        (5, 2, 2),
        (1, 1, 0),
    ]


def test_strength_scores_propagate_from_entrants_to_medallists(spark):
    results = [
        (10, 2, "judo", "gold"),
        (10, 3),
        (10, 4),
        (11, 2),
        (11, 3, "judo", "gold"),
        (12, 4),
    ]
    # Contest 10 receives 1/2 + 1/2 + 1 and contest 11 receives 1/2 + 1/2, giving athlete scores of
    # 1.85, 1 and 0.15. In the second iteration, the contests receive 1.575 and 1.425.
    scores = networks.compute_strength_scores(
        create_df(spark, RESULT_SCHEMA, results), iterations=2
    )
    assert_same_rows(scores, [(2, 1, 1.48875), (3, 1, 1.36125), (4, 0, 0.15)])


def test_career_summary_counts_corrected_contest_once(spark):
    results = [
        (10, 2, "judo", "gold", "aaa", 2000),
        (10, 2, "judo", "silver", "aaa", 2000),
        (11, 2, "golf", None, "aaa", 2008),
        (12, 2, "golf", "na", "aaa", 2008),
        (None, 3, "", "gold"),
        (13, None, "judo", "gold", "aaa", 2000),
    ]
    expected = [(2, 2000, 2008, 2, 3, 1, "golf"), (3, None, None, 0, 0, 0, None)]
    assert_same_rows(
        rankings.summarize_careers(create_df(spark, RESULT_SCHEMA, results)), expected
    )


def test_batch_deduplication_uses_columns_omitted_from_report(spark):
    athletes = [
        (2, "Bo", "Male", None, "160", "60", "AAA", "Left-handed"),
        (2, " BO", "male", None, "160", "60", "aaa", "left-handed "),
        (2, "Bo", "Male", None, "160", "60", "AAA", None),
        (2, "Bo", "Male", None, "190", None, "AAA", None),
        (None, "No id", "Male", None, "200", "100", "AAA", None),
    ]
    names = [
        ("ab", "c"),
        ("a", "bc"),
        ('a","b', "c"),
        ("a", 'b","c'),
        ("a", None),
        (None, "a"),
    ]
    names += [("a", ""), ("a", "null"), (None, None)]
    duplicates = [(" AB", "C "), (None, None)]
    results = [(10, 2, "Judo", None, "AAA", 2000, *pair) for pair in names + duplicates]
    results += [
        (None, 2, "Judo", None, "AAA", 2000),
        (10, None, "Judo", None, "AAA", 2000),
    ]
    athletes_df = create_df(spark, ATHLETE_SCHEMA, athletes)
    results_df = create_df(spark, RESULT_SCHEMA, results)
    assert_same_rows(
        quality.compare_batch_and_stream(athletes_df, results_df),
        [("judo", None, "male", "aaa", 10 * 3, 12 * 3, 170.0, 160.0, 60.0, 60.0)],
    )
    assert_same_rows(
        quality.compare_batch_and_stream(athletes_df, results_df.limit(0)), []
    )
