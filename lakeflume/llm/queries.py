"""Queries that run each operator on a full table of a dataset directory, with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeflume.llm import packing, quality_rules, secret_scan, url_filter
from lakeflume.llm.decontamination import find_leaks
from lakeflume.llm.line_dedup import dedup_lines
from lakeflume.llm.near_dedup import cluster_near_duplicates
from lakeflume.llm.quality_classifier import classify_quality
from lakeflume.llm.substring_dedup import remove_duplicate_substrings

# Crawl rules as (host, path prefix, verdict).
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
# Blocklist of gambling, spam, tracking and adult sites.
LISTED_URLS = (
    "https://ads-track.example.com/",
    "https://adult-x.example.com/",
    "https://casino-win.example.com/",
    "https://cheap-pills.example.com/",
    "https://free-bets.example.com/",
    "https://spam-farm.example.org/",
)
REPORTED_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
QUALITY_SCORE_THRESHOLD = 0.7
TOKENIZER_FILE = "byte_bpe_50k.json"


def read_table(spark: SparkSession, sf_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the dataset directory."""
    return spark.read.parquet(f"{sf_dir}/{table_name}.parquet")


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's allow/block verdict and matching rule."""
    single_row_df = spark.range(1, numPartitions=1)
    rule_structs = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    rules_df = single_row_df.select(F.inline(rule_structs)).toDF(
        "host", "path", "verdict"
    )
    blocklist_df = single_row_df.select(
        F.explode(F.lit(list(LISTED_URLS))).alias("url")
    )
    verdicts_df = url_filter.filter_urls(
        read_table(spark, sf_dir, "pages"), rules_df, blocklist_df
    )
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


URL_VERDICTS_SQL = f"""
WITH parsed AS (
         SELECT page_id, lower(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)) AS host,
                regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
         FROM pages),
     rules (domain, prefix, ruling) AS (VALUES {", ".join(map(str, URL_RULES))}),
     listed AS (SELECT split_part(unnest({list(LISTED_URLS)}), '/', 3) AS site)
SELECT page_id, host, path, domain || prefix AS rule,
       coalesce(ruling, (SELECT 'block' FROM listed WHERE ends_with('.' || host, '.' || site)),
                'allow') AS verdict
FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove document lines that duplicate an earlier line, exactly or within edit distance 3."""
    return dedup_lines(read_table(spark, sf_dir, "documents").select("doc_id", "text"))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's base metrics, whether it fails a base rule, and whether it is kept."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    base_failed = quality_rules.fails_any(quality_rules.BASE_RULES, REPORTED_METRICS)
    verdicts_df = quality_rules.evaluate_quality(docs, report=REPORTED_METRICS)
    return verdicts_df.select(
        "doc_id", *REPORTED_METRICS, base_failed.alias("base_failed"), "kept"
    )


BASE_METRICS_SQL = f"""
WITH split AS (
         SELECT doc_id, t, regexp_extract_all(t, '{quality_rules.WORD_PATTERN}') AS w,
                [x FOR x IN split(t, chr(10)) IF regexp_matches(x, '{quality_rules.WORD_PATTERN}')] AS lines
         FROM (SELECT doc_id, coalesce(text, '') AS t FROM documents)),
     windows AS (
         SELECT doc_id, place, word || ' ' || lead(word) OVER d || ' ' || lead(word, 2) OVER d AS x
         FROM (SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS place FROM split)
         WINDOW d AS (PARTITION BY doc_id ORDER BY place)),
     repeated AS (FROM windows QUALIFY count(x) OVER (PARTITION BY doc_id, x) > 1),
     covered AS (
         SELECT doc_id, count(DISTINCT place + step) AS n
         FROM repeated, range(3) AS steps (step) GROUP BY doc_id)
SELECT doc_id, len(w) AS n_words, length(coalesce(array_to_string(w, ''), '')) AS word_chars,
       len(regexp_extract_all(t, '{quality_rules.SYMBOL_PATTERN}')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove duplicate substrings of 400+ bytes; return per-document stats and a hash of the rest."""
    removed_bytes = F.aggregate(
        "removed", F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return remove_duplicate_substrings(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        removed_bytes.cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with a model trained without the labels of the 25% ``held_out`` split."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    train_labels_df = read_table(spark, sf_dir, "labels").filter(~held_out)
    return classify_quality(
        read_table(spark, sf_dir, "documents"), train_labels_df
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_SCORE_THRESHOLD).cast("int").alias("predicted"),
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return cluster_near_duplicates(read_table(spark, sf_dir, "documents"))


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's match count per pattern, a hash of those spans, and all spans found."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return secret_scan.scan_secrets(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.PATTERNS
        ),
        F.sha2(format_spans(filter_by_kind(*secret_scan.PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the benchmark items found in each document and their minimum edit distance."""
    docs, benchmark_df = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, benchmark_df).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("long").alias("n_items"),
        F.array_join(F.col("leaks.item_id").cast("array<string>"), ",").alias(
            "item_ids"
        ),
        F.array_min("leaks.edits").alias("min_edits"),
    )


def tokenize_with_checksums(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize into chunks and add ``ids_crc32``. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return packing.tokenize_and_split(docs, tokenizer_file).withColumn(
        "ids_crc32", F.crc32("ids")
    )


def packing_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document chunk in packed sequences of at most 1024 tokens."""
    chunks_df = tokenize_with_checksums(read_table(spark, sf_dir, "documents"))
    return packing.pack_pieces(chunks_df.drop("ids"))
