"""Tests that the Bloom cascade is exact over its key universe and that URLs use the longest matching rule."""

import random
import re
from collections import Counter

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hazecast.llm import queries, sql
from hazecast.llm.bloom_cascade import BloomCascade
from hazecast.llm.url_filter import MAX_CASCADE_RULES, apply_url_rules
from tests.llm.corpora import (
    make_df,
    get_executed_plan,
    tables,
    with_conflicting_columns,
)


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, rows, page_id=pa.int64(), url=pa.string(), host=pa.string())
    )


def make_rules_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, rows, host=pa.string(), path=pa.string(), verdict=pa.string())
    )


def compute_reference_verdict(page_id, url, rules):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
    ]
    best = max(
        matching_rules,
        key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2]),
        default=None,
    )
    return page_id, host, path, best and best[0] + best[1], best[2] if best else "allow"


def test_cascade_is_exact_despite_high_filter_error_rate(spark):
    universe_df = spark.range(20_000).select(
        "id", F.col("id").cast("string").alias("key")
    )
    cascade = BloomCascade.of(
        universe_df.where("id % 4 = 0"), universe_df, error_rate=1 / 8
    )
    assert len(cascade.levels) > 4
    assert (
        universe_df.where(
            cascade.contains(F.col("key")) != (F.col("id") % 4 == 0)
        ).count()
        == 0
    )


@pytest.mark.parametrize("max_cascade_rules", [MAX_CASCADE_RULES, 0])
def test_verdicts_match_brute_force(spark, max_cascade_rules):
    rng = random.Random(1)

    def generate_host():
        return ".".join(rng.choices(["a", "b", "ab", "net", "é"], k=rng.randint(1, 4)))

    def generate_path():
        return "".join(rng.choices(["/", "/x", "/xy", "/X"], k=rng.randint(0, 3)))

    rules = [
        (generate_host(), generate_path(), rng.choice(["allow", "block"]))
        for _ in range(400)
    ]
    suffixes = rng.choices(["", "?q=/x", "#/x"], k=3000)
    urls = [
        f"http://{rng.choice([str, str.upper])(generate_host())}{generate_path()}{suffix}"
        for suffix in suffixes
    ]
    urls += [
        None,
        "",
        "a.net/x",
        "://",
        "x?u=http://a/x://b",
        "http://a:80/",
        "http://a\n/x\n",
    ]
    urls.append("http://" + "a." * 50_000 + "b/x")
    rows = [*enumerate(urls), (None, urls[0]), (1, urls[1])]
    invalid_rules = [
        (None, "/", "block"),
        ("a", "/", None),
        ("a", "b", "block"),
        ("", "", "block"),
    ]
    verdicts_df = apply_url_rules(
        make_pages_df(spark, rows),
        make_rules_df(spark, rules + invalid_rules),
        max_cascade_rules=max_cascade_rules,
    )
    assert Counter(map(tuple, verdicts_df.collect())) == Counter(
        compute_reference_verdict(*row, rules) for row in rows
    )


def test_empty_tables(spark):
    assert (
        apply_url_rules(
            make_pages_df(spark, []), make_rules_df(spark, [("a", None, "block")])
        ).collect()
        == []
    )
    unmatched_df = apply_url_rules(
        make_pages_df(spark, [(1, "http://a/")]),
        make_rules_df(spark, []),
        default="block",
    )
    assert unmatched_df.collect() == [(1, "a", "/", None, "block")]


def test_url_verdicts_query_matches_sql_without_joins_or_python_udfs(spark):
    verdicts_df = queries.url_verdicts(spark, tables())
    with duckdb.connect() as connection:
        connection.read_parquet(f"{tables()}/pages.parquet").create_view("pages")
        assert Counter(map(tuple, verdicts_df.collect())) == Counter(
            connection.sql(sql.URL_VERDICTS_SQL).fetchall()
        )
    assert not any(
        keyword in get_executed_plan(verdicts_df)
        for keyword in ("Join", "Exchange", "Python", "Arrow", "html")
    )
