"""Tests for URL filter rules and the underlying Bloom filter cascade."""

from random import Random

from pyspark.sql import functions as F

from talkgauge.llm.cascade import build_cascade, cascade_contains, key_hashes
from talkgauge.llm.queries import URL_RULES
from talkgauge.llm.url_filter import apply_url_rules
from tests.llm import plain
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    assert_extra_columns_preserved,
    create_df,
    get_physical_plan,
)
from tests.support import assert_same_rows

RULES = [(rule["verdict"], rule["host"], rule["path"]) for rule in URL_RULES]


def run_url_filter(spark, urls, rules, **options):
    pages_df = create_df(spark, [(url,) for url in urls], "url string")
    extra_columns = (
        F.lit(name).alias(name)
        for name in (*CONFLICTING_COLUMN_NAMES, "host", "verdict")
    )
    return apply_url_rules(
        pages_df.select("*", *extra_columns),
        create_df(spark, rules, "verdict string, host string, path string"),
        **options,
    )


def assert_matches_brute_force(rows, urls, rules):
    actual = [(row.url, row.host, row.path, row.rule, row.verdict) for row in rows]
    assert_same_rows(
        actual, [(url, *plain.get_url_verdict(url, rules)) for url in urls]
    )


def test_cascade_is_exact_on_known_keys_despite_first_level_false_positives(spark):
    universe_df = spark.range(20_000).select("id", *key_hashes(F.col("id")))
    levels = build_cascade(
        universe_df.filter("id % 7 = 0"),
        universe_df.union(universe_df),
        20_000,
        min_probes=3,
    )
    keys = universe_df.toArrow()
    high = keys["high"].to_numpy()
    low = keys["low"].to_numpy()
    expected = keys["id"].to_numpy() % 7 == 0
    assert len(levels) > 3
    assert (cascade_contains(levels[:1], high, low) != expected).any()
    assert (cascade_contains(levels, high, low) == expected).all()
    assert sum(level.words.nbytes for level in levels) < 2 * expected.sum()


def test_handles_edge_case_urls(spark):
    urls = [
        None,
        "",
        "example.com/en/",
        "://",
        "http://example.com",
        "http://example.com?/en/",
        "http://COM/",
        "https://WWW.Example.com/en/a?b#c",
        "https://a.www.example.com/en/",
        "https://awww.example.com/en/",
        "https://example.com/EN/",
        "https://example.com/en",
        "https://example.com:80/en/",
        "https://ÉX.net/es/é",
        "x://internet/es/",
        "a://b.net/fr/x://c.com/",
        "//.net/fr/",
        "http://.net/fr/\n",
        "http://net./fr/",
        "http://" + "a." * 50_000 + "net/es/" + "b" * 100_000,
        "http://b.net/es/",
        "http://b.net/es/",
    ]
    result_df = run_url_filter(spark, urls, RULES)
    assert "Join" not in get_physical_plan(result_df)
    rows = result_df.collect()
    assert_matches_brute_force(rows, urls, RULES)
    assert_extra_columns_preserved(rows)


def test_large_rule_set_with_ties_is_applied_in_batches(spark):
    rng = Random(4)

    def generate_host():
        return ".".join(rng.choices("abcde", k=rng.randint(1, 4)))

    def generate_path():
        return "".join(rng.choices(["/x", "/y", "/"], k=rng.randrange(4)))

    rules = [
        (rng.choice(["allow", "block"]), generate_host(), generate_path())
        for _ in range(300)
    ]
    urls = [f"http://{generate_host()}{generate_path()}" for _ in range(3000)]
    assert_matches_brute_force(
        run_url_filter(spark, urls, rules, max_cascade_rules=200).collect(), urls, rules
    )


def test_invalid_rules_are_ignored_and_null_path_matches_any_path(spark):
    rules = [
        ("block", None, "/"),
        ("block", "", ""),
        ("ban", "a.org", "/"),
        (None, "a.org", "/"),
        ("block", "B.org", None),
    ]
    rows = run_url_filter(
        spark, ["http://a.org/", "http://b.org", None], rules
    ).collect()
    assert_same_rows(
        [(row.rule, row.verdict) for row in rows],
        [(None, "allow"), ("b.org", "block"), (None, "allow")],
    )


def test_handles_empty_inputs(spark):
    assert run_url_filter(spark, [], RULES).collect() == []
    assert (
        run_url_filter(spark, ["http://a.com/"], [], default="block").first().verdict
        == "block"
    )
