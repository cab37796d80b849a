"""Tests for the range join between URLs and rules against a brute-force reference."""

import re
from random import Random

import duckdb

from shelftide.llm.queries import URL_VERDICTS_SQL, url_verdicts
from shelftide.llm.url_filter import filter_urls
from tests.llm.corpus import (
    colliding_columns_preserved,
    create_df,
    with_colliding_columns,
)
from tests.support import assert_same_rows, collect_rows

RULES_SCHEMA = "host string, path string, verdict string"


def judge(url, rules):
    match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (re.sub("[A-Z]", lambda letter: letter[0].lower(), match[1]), match[2])
        if match
        else ("", "")
    )
    matching_rules = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
    ]
    best = max(
        matching_rules,
        key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2] == "block"),
        default=None,
    )
    return host, path, best and best[0] + best[1], best[2] if best else "allow"


def test_longest_matching_rule_applies_regardless_of_segment_boundaries(
    spark, tiny_segments
):
    rng = Random(1)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab", "a-b"], k=rng.randint(1, 3)))
        return host, "".join(
            ["/", *rng.choices("x/é\U0010ffff", k=3)][: rng.randint(0, 4)]
        )

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(120)
    ]
    urls = ["http://{}{}".format(*generate_host_and_path()) for _ in range(300)] + [
        f"https://b.a/x{n}?q=/x" for n in range(150)
    ]
    urls += [
        None,
        "",
        "a/x",
        "://",
        "HTTP://A.B/X#/x",
        "x://É.A",
        "http://a:80/x",
        "http://b?u=http://a/x",
    ] * 2
    urls.append("http://" + "a." * 20_000 + "b/" + "x" * 100_000)
    invalid_rules = [(None, "/", "block"), ("", "", "block"), ("a", "/", None)]
    pages = with_colliding_columns(
        create_df(spark, "url string", zip(urls)), "host", "rule", "verdict", "depth"
    )
    rows = collect_rows(
        filter_urls(
            pages, create_df(spark, RULES_SCHEMA, rules + rules[:9] + invalid_rules)
        )
    )
    assert sorted(map(str, urls)) == sorted(str(row["url"]) for row in rows)
    for row in rows:
        assert (row["host"], row["path"], row["rule"], row["verdict"]) == judge(
            row["url"], rules
        )
    assert colliding_columns_preserved(rows)


def test_empty_rules_use_default_and_empty_pages_return_no_rows(spark):
    pages = create_df(spark, "url string", [("http://a/x",)])
    rules = create_df(spark, RULES_SCHEMA, [("A", None, "allow")])
    assert filter_urls(pages, rules.limit(0), default="block").first()[-2:] == (
        None,
        "block",
    )
    assert filter_urls(pages, rules, default="block").first()[-2:] == ("a", "allow")
    assert filter_urls(pages.limit(0), rules).isEmpty()


def test_query_matches_reference_sql(spark, data_root):
    with duckdb.connect() as connection:
        connection.read_parquet(
            str(data_root / "sf0.01" / "pages.parquet")
        ).create_view("pages")
        result = connection.sql(URL_VERDICTS_SQL)
        expected = [dict(zip(result.columns, row)) for row in result.fetchall()]
    assert_same_rows(
        collect_rows(url_verdicts(spark, str(data_root / "sf0.01"))), expected
    )
