"""URL filtering with a blocked Bloom filter before an exact join, using only Spark expressions.

Each URL is expanded into the few lookup keys that could match a rule or blocklist entry. The Bloom
filter lets most pages through without a shuffle. Only the remaining candidates are joined to the
lookup table, which eliminates the filter's false positives.
"""

import json
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeflume.llm.frames import bind_once, join_aggregates, unique_column_name

BITS_PER_KEY = 16
NUM_PROBES = 6
# The filter is serialized with every task, so it is capped at 4 MiB. A larger lookup table only
# sends more false positives to the join.
MAX_BLOCKS = 1 << 19

URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Tracking query parameters, which do not affect page content.
TRACKING_PARAMETER_PATTERN = r"^(utm_[a-z]+|fbclid|gclid|ref)(=|$)|^$"
UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

RULE_TAG, LISTING_TAG = "rule ", "listed "


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter that keeps all bits of a key in one 64-bit block, read with one lookup."""

    blocks: list[int]

    @classmethod
    def of(
        cls, keys: DataFrame, num_keys: int, max_blocks: int = MAX_BLOCKS
    ) -> "BlockedBloomFilter":
        """Build a filter from the ``key`` column, sized for ``num_keys`` keys."""
        num_blocks = min(num_keys * BITS_PER_KEY // 64 + 1, max_blocks)
        key_hash = F.xxhash64("key")
        block_masks = dict(
            keys.groupBy(_block(key_hash, num_blocks))
            .agg(F.bit_or(_bits(key_hash)))
            .collect()
        )
        return cls([block_masks.get(block, 0) for block in range(num_blocks)])

    def might_contain(self, key: Column) -> Column:
        """Test ``key`` for membership, with occasional false positives but no false negatives."""
        blocks = F.from_json(F.lit(json.dumps(self.blocks)), "array<bigint>")

        def has_all_bits(key_hash: Column) -> Column:
            unset_bits = F.bitwise_not(blocks[_block(key_hash, len(self.blocks))])
            return unset_bits.bitwiseAND(_bits(key_hash)) == 0

        return bind_once(F.xxhash64(key), has_all_bits)


def extract_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, ASCII-lowercased."""
    return _ascii_lower(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def canonicalize_url(url: Column) -> Column:
    """Strip the scheme, userinfo, port, ``www.``, trailing slash, tracking parameters and fragment.

    The remaining query parameters are sorted.
    """
    parameters = F.filter(
        F.split(_extract_url_part(url, 3), "&"),
        lambda p: ~p.rlike(TRACKING_PARAMETER_PATTERN),
    )
    query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    return F.concat_ws(
        "?",
        F.concat(_extract_canonical_host(url), F.rtrim(extract_path(url), F.lit("/"))),
        query,
    )


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocklist: DataFrame,
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Add ``host``, ``path``, the matched ``rule`` and the ``verdict`` to rows with a ``url``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). A rule matches its host and
    all subdomains by path prefix. The longest match takes precedence; ties prefer block, then
    alphabetical order. A page with no matching rule is blocked if its canonical URL equals that of
    a ``url`` in ``blocklist``, where a host-only entry covers all its pages and subdomains.

    A URL that is null or lacks ``://`` has an empty host and path, and is allowed. Rules with a
    null field and blocklist entries without a host are ignored. Duplicate pages are preserved, and
    empty input gives empty output. Other columns pass through unless an added column replaces them.
    """
    entries = _build_lookup_entries(rules, blocklist)
    num_entries, path_lengths, max_labels = entries.agg(
        F.count("*"), F.collect_set("path_length"), F.max("labels")
    ).first()
    bloom = BlockedBloomFilter.of(entries, num_entries, max_blocks)
    keys = _keys(F.col("url"), sorted(path_lengths), max_labels or 1)

    hits_col = unique_column_name(pages, "hits")
    probed = pages.drop("host", "path", "rule", "verdict").withColumns(
        {
            "host": extract_host(F.col("url")),
            "path": extract_path(F.col("url")),
            hits_col: F.filter(keys, lambda key: bloom.might_contain(key)),
        }
    )
    unmatched = probed.filter(F.size(hits_col) == 0)
    candidates = probed.filter(F.size(hits_col) > 0)

    # Pages with the same Bloom filter hits share one decision, so a hot host is looked up once.
    precedence = F.struct(
        F.col("rule").isNull(), -F.length("rule"), F.col("verdict") != "block"
    )
    decisions = (
        candidates.select(hits_col)
        .distinct()
        .withColumn("key", F.explode(hits_col))
        .join(entries.hint("shuffle_hash"), "key")
        .groupBy(hits_col)
        .agg(F.min(F.struct(precedence, "rule", "verdict")).alias("best"))
        .select(hits_col, "best.rule", "best.verdict")
    )
    return (
        unmatched.unionByName(
            join_aggregates(candidates, decisions, hits_col, "left"), True
        )
        .withColumn("verdict", F.coalesce("verdict", F.lit("allow")))
        .drop(hits_col)
    )


def _build_lookup_entries(rules: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Build a keyed table of rules and blocklist entries, with path lengths and label counts.

    The lengths and counts determine which lookup keys are generated for each page.
    """
    rule = F.concat(_ascii_lower(F.col("host")), "path")
    rule_entries = rules.dropna(subset=["host", "path", "verdict"]).select(
        F.concat(F.lit(RULE_TAG), rule).alias("key"),
        rule.alias("rule"),
        "verdict",
        F.length("path").alias("path_length"),
        F.size(_split_host_labels(F.col("host"))).alias("labels"),
    )
    blocklist_entries = blocklist.filter(
        _extract_canonical_host(F.col("url")) != ""
    ).select(
        F.concat(F.lit(LISTING_TAG), canonicalize_url(F.col("url"))).alias("key"),
        F.lit("block").alias("verdict"),
        F.size(_split_host_labels(_extract_canonical_host(F.col("url")))).alias(
            "labels"
        ),
    )
    return rule_entries.unionByName(blocklist_entries, allowMissingColumns=True)


def _keys(url: Column, path_lengths: list[int], max_labels: int) -> Column:
    """Return all lookup keys under which an entry could match ``url``."""

    def get_domain_suffixes(host: Column) -> Column:
        label_counts = F.sequence(
            F.lit(1), F.least(F.size(_split_host_labels(host)), F.lit(max_labels))
        )
        dot = F.lit(".")
        return F.transform(
            label_counts, lambda n: F.call_function("substring_index", host, dot, -n)
        )

    def build_rule_keys(path: Column) -> Column:
        lengths = F.filter(
            F.lit(path_lengths).cast("array<int>"), lambda n: n <= F.length(path)
        )

        def build_domain_keys(domain: Column) -> Column:
            key_prefix = F.concat(F.lit(RULE_TAG), domain)
            return F.transform(lengths, lambda n: F.concat(key_prefix, F.left(path, n)))

        return F.flatten(
            F.transform(
                bind_once(extract_host(url), get_domain_suffixes), build_domain_keys
            )
        )

    url_variants = F.array_append(
        bind_once(_extract_canonical_host(url), get_domain_suffixes),
        canonicalize_url(url),
    )
    blocklist_keys = F.transform(
        url_variants, lambda variant: F.concat(F.lit(LISTING_TAG), variant)
    )
    return F.concat(bind_once(extract_path(url), build_rule_keys), blocklist_keys)


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), URL_PARTS_PATTERN, group)


def _extract_canonical_host(url: Column) -> Column:
    return F.regexp_replace(extract_host(url), r"^(.*@)?(www\.)?|\.?(:[0-9]*)?$", "")


def _split_host_labels(host: Column) -> Column:
    return F.split(host, r"\.")


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, UPPER_CASE, UPPER_CASE.lower())


def _block(key_hash: Column, num_blocks: int) -> Column:
    return (F.shiftrightunsigned(key_hash, 6 * NUM_PROBES) % num_blocks).cast("int")


def _bits(key_hash: Column) -> Column:
    """Build a 64-bit mask, using the hash's lowest six-bit groups as bit positions."""
    positions = (
        F.shiftright(key_hash, 6 * probe).bitwiseAND(63).cast("int")
        for probe in range(NUM_PROBES)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in positions
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
