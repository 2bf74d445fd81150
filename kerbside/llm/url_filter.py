"""Allow or block web pages by host and path rules, using built-in expressions instead of joining pages to rules."""

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.cluster.scratch import pin
from kerbside.cluster.skew import broadcast_limit
from kerbside.llm.bloom_cascade import BYTES_PER_KEY, BloomCascade
from kerbside.llm.corpus import alias_passthrough_columns

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_RULE_MATCH_TYPE = "struct<length: int, place: int, key: string, allows: boolean>"
# Filters for this many rules are small enough to embed as plan literals, regardless of the broadcast limit.
_MIN_RULES_PER_PASS = 1000


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def parse_url_parts(url: Column) -> dict[str, Column]:
    """Extract ``host`` (ASCII-lowercased) and ``path`` after the first ``://``; both are empty if it is missing."""
    host, path = (
        F.coalesce(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group), F.lit(""))
        for group in (1, 2)
    )
    return {"host": _lower_ascii(host), "path": path}


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Match each page's ``url`` against ``rules`` (``action, host, path``) and add ``host, path, rule, verdict``.

    A rule matches its host and all subdomains when its path is a prefix of the page's path. The longest match wins,
    with ties going to the longer host. ``rule`` is the matching rule's host and path concatenated; if nothing
    matches, it is null and the verdict is ``default``.

    Each page gets one lookup key (host suffix plus path prefix) per rule shape, i.e. per distinct host label count
    and path length. The keys of all pages form the universe of a Bloom filter cascade, which makes lookups exact.
    Pages are therefore scanned three times and must not change between scans, but are never shuffled. If the filters
    would exceed the broadcast limit, the rules are hash-partitioned and applied in one pass per partition. Pages are
    materialised with their best match so far between passes.

    A null URL, or one without ``://``, has an empty host and path and matches no rule. Duplicate rows are each
    evaluated, and existing columns with the output names are overwritten. Rules without a host are ignored, a null
    path is treated as empty, and a rule blocks unless all its rows are ``allow``. Either input may be empty.
    """
    keyed_rules = rules.where("host <> ''").select(
        F.concat(_lower_ascii(F.col("host")), F.coalesce("path", F.lit(""))).alias(
            "key"
        ),
        F.struct(
            F.size(F.split("host", r"\.")), F.coalesce(F.length("path"), F.lit(0))
        ).alias("shape"),
        F.col("action").eqNullSafe(ALLOW).alias("allows"),
    )
    keyed_rules = pin(keyed_rules, "url-rules")
    shapes = sorted(
        tuple(row.shape)
        for row in keyed_rules.frame.select("shape").distinct().collect()
    )
    # Each pass needs two cascades: one tests whether a key is a rule, the other whether it is an allow rule.
    num_partitions = math.ceil(
        keyed_rules.rows
        / max(broadcast_limit(rules) // (2 * BYTES_PER_KEY), _MIN_RULES_PER_PASS)
    )

    pages, restore = alias_passthrough_columns(pages, "url")
    result_df = pages.withColumns(
        {**parse_url_parts(F.col("url")), "best": F.lit(None).cast(_RULE_MATCH_TYPE)}
    )
    keys = _keys(F.col("host"), F.col("path"), shapes)
    for partition_id in range(num_partitions):
        result_df = _apply_rule_partition(
            pin(result_df, "judged-urls").frame if partition_id else result_df,
            keys,
            keyed_rules.frame,
            partition_id,
            num_partitions,
        )
    best_match = F.col("best")
    verdict = (
        F.when(best_match["allows"], ALLOW)
        .when(best_match.isNotNull(), BLOCK)
        .otherwise(default)
    )
    return restore(
        result_df.withColumns({"rule": best_match["key"], "verdict": verdict}).drop(
            "best"
        )
    )


def _apply_rule_partition(
    pages: DataFrame,
    keys: Column,
    rules: DataFrame,
    partition_id: int,
    num_partitions: int,
) -> DataFrame:
    """Update each page's ``best`` match if this partition of the rules contains a better one."""

    def in_partition(key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(num_partitions)) == partition_id

    rules = rules.where(in_partition(F.col("key")))
    rule_filter = BloomCascade.build(
        rules,
        pages.select(F.explode(keys).alias("key")).where(in_partition(F.col("key"))),
    )
    allow_filter = BloomCascade.build(
        rules.groupBy("key").agg(F.every("allows").alias("allows")).where("allows"),
        rules,
    )

    def match_rule(key: Column, position: Column) -> Column:
        candidate = F.struct(
            F.length(key), position, key, allow_filter.contains(key)
        ).cast(_RULE_MATCH_TYPE)
        return F.when(in_partition(key) & rule_filter.contains(key), candidate)

    return pages.withColumn(
        "best", F.greatest("best", F.array_max(F.transform(keys, match_rule)))
    )


def _keys(host: Column, path: Column, shapes: list[tuple[int, int]]) -> Column:
    """Build one lookup key (host suffix plus path prefix) for each ``(host label count, path length)`` rule shape."""
    keys = [
        F.concat(
            F.substring_index(host, ".", -num_labels), F.substring(path, 1, path_length)
        )
        for num_labels, path_length in shapes
    ]
    return F.array(*keys).cast("array<string>")
