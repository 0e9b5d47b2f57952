"""Allow or block pages by host and path rules, using built-in Spark functions and avoiding a join on the pages.

Each page gets one candidate key per rule shape: a number of trailing host labels followed by a number of leading path
characters. A rule matches if and only if it equals one of these keys. The keys of all pages form the universe of a
Bloom filter cascade over the rules, so lookups are exact. A second cascade identifies the blocking rules.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.llm.bloom_cascade import BloomCascade
from hazecast.llm.frames import materialize

ALLOW, BLOCK = "allow", "block"
# This limit keeps a cascade below 32 MB, even for 10^13 keys.
MAX_CASCADE_RULES = 1 << 22
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    max_cascade_rules: int = MAX_CASCADE_RULES,
) -> DataFrame:
    """Return `page_id`, `host`, `path`, the best matching `rule` (or null), and the `verdict` for each row of `pages`.

    The host runs from the first `://` in `url` to the next `/`, `?` or `#`, with ASCII letters lowercased. The path
    runs from there to `?` or `#`. Both are empty if the URL is null or has no `://`. URL length is unlimited.
    Duplicate rows and null IDs are preserved, other columns are ignored, and empty input returns no rows.

    `rules` has `host`, `path` and `verdict` columns. A rule matches its host and all subdomains if its path is a prefix
    of the page's path; a null path is treated as empty. The longest rule takes precedence, with ties broken by host
    length. A rule listed with both verdicts blocks. Rules with no host, an unknown verdict, or a non-empty path without
    a leading `/` are ignored. Unmatched pages get the `default` verdict. Matching falls back to a join if there are
    more than `max_cascade_rules` rules.
    """
    unique_rules = materialize(_deduplicate_rules(rules))
    rule_stats = unique_rules.agg(
        F.count("*"), F.to_json(F.collect_set(F.struct("labels", "path_chars")))
    )
    num_rules, shapes = rule_stats.first()
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parsed = pages.select(
        "page_id", _ascii_lower(host).alias("host"), path.alias("path")
    )
    keyed = parsed.withColumn(
        "keys",
        _candidate_keys(
            F.from_json(F.lit(shapes), "ARRAY<STRUCT<labels INT, path_chars INT>>")
        ),
    )

    matched = (
        _match_by_cascade(keyed, unique_rules)
        if num_rules <= max_cascade_rules
        else _match_by_join(keyed, unique_rules)
    )
    verdict = (
        F.when(F.col("rule").isNull(), default)
        .when(F.col("blocks"), BLOCK)
        .otherwise(ALLOW)
    )
    return matched.select("page_id", "host", "path", "rule", verdict.alias("verdict"))


def _ascii_lower(text: Column | str) -> Column:
    return F.translate(text, _UPPER_CASE, _UPPER_CASE.lower())


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    path = F.coalesce("path", F.lit(""))
    is_well_formed = F.col("host").rlike(r"\A[^/]+\z") & path.rlike(r"\A(/|\z)")
    valid_rules = rules.where(is_well_formed & F.col("verdict").isin(ALLOW, BLOCK))
    return valid_rules.groupBy(
        F.concat(_ascii_lower("host"), path).alias("key"),
        F.size(F.split("host", r"\.")).alias("labels"),
        F.length(path).alias("path_chars"),
    ).agg(F.bool_or(F.col("verdict") == BLOCK).alias("blocks"))


def _candidate_keys(shapes: Column) -> Column:
    """Return a page's distinct candidate keys in descending order of precedence."""

    def build_ranked_key(shape: Column) -> Column:
        suffix = F.call_function(
            "substring_index", F.col("host"), F.lit("."), -shape.labels
        )
        key = F.concat(suffix, F.left("path", shape.path_chars))
        return F.struct(
            F.length(key).alias("chars"),
            F.length(suffix).alias("host_chars"),
            key.alias("key"),
        )

    return F.array_distinct(
        F.sort_array(F.transform(shapes, build_ranked_key), asc=False)["key"]
    )


def _first_matching_key(predicate: Callable[[Column], Column]) -> Column:
    return F.get(F.filter("keys", predicate), 0)


def _match_by_cascade(pages: DataFrame, rules: DataFrame) -> DataFrame:
    rule_filter = BloomCascade.of(
        rules, universe=pages.select(F.explode("keys").alias("key"))
    )
    # Only matched rules are looked up in the blocklist, so the rules are its entire universe.
    blocklist = BloomCascade.of(rules.where("blocks"), universe=rules)
    return pages.withColumn(
        "rule", _first_matching_key(rule_filter.contains)
    ).withColumn("blocks", blocklist.contains(F.col("rule")))


def _match_by_join(pages: DataFrame, rules: DataFrame) -> DataFrame:
    candidates = (
        pages.select("keys")
        .distinct()
        .select("keys", F.posexplode("keys").alias("rank", "key"))
    )
    best_rule = F.min_by(F.struct(F.col("key").alias("rule"), "blocks"), "rank").alias(
        "winner"
    )
    best_matches = materialize(
        candidates.join(rules, "key")
        .groupBy("keys")
        .agg(best_rule)
        .select("keys", "winner.*")
    )
    return pages.join(best_matches, "keys", "left")
