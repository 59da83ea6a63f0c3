import pytest
from pyspark.sql import functions as F

from barloom.llm import queries, queries_sql, url_filter
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.costs import cost_of
from tests.llm import corpus

RULE_SCHEMA = "host string, path string, verdict string"


def pages(spark, urls):
    return spark.createDataFrame([(url,) for url in urls], "url string")


def test_rules_match_hosts_subdomains_and_path_prefixes(spark):
    expected = [
        (
            "http://a.EXAMPLE.net/en/1?x=/de/",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/1", "example.net", "/EN/1", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("x://example.com/de/#://b", "example.com", "/de/", "example.com/de/", "block"),
        ("x://example.com/de/#://b", "example.com", "/de/", "example.com/de/", "block"),
        ("http://example.com/de", "example.com", "/de", None, "allow"),
        ("http://planet/", "planet", "/", None, "allow"),
        ("http://É.org/fr/", "É.org", "/fr/", "org/fr/", "allow"),
        ("http://a.net?q", "a.net", "", None, "block"),
        (
            "http://me@example.com.:80//de/",
            "me@example.com.:80",
            "//de/",
            None,
            "block",
        ),
        (
            "http://a.net/" + "x/" * 100_000,
            "a.net",
            "/" + "x/" * 100_000,
            "net/",
            "block",
        ),
        ("example.net/de/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    invalid_rules = [(None, "/", "block"), ("", "", "block"), ("com", "/", None)]
    rules_df = spark.createDataFrame([*queries.URL_RULES, *invalid_rules], RULE_SCHEMA)
    pages_df = corpus.with_conflicting_columns(
        pages(spark, [row[0] for row in expected])
    )
    classified_df = url_filter.classify_urls(
        pages_df.withColumn("Verdict", F.lit(1)), rules_df
    )
    assert_rows_equal(
        classified_df.select("url", "host", "path", "rule", "verdict"), expected
    )
    corpus.assert_conflicting_columns_preserved(corpus.records(classified_df))
    corpus.assert_no_python_udfs(classified_df)


def test_rule_ties_prefer_longer_host_then_block(spark):
    rules = [("a.org", "/", "allow"), ("org", "/xy", "block"), ("b.org", None, "allow")]
    rules = spark.createDataFrame([*rules, ("b.org", "", "block")], RULE_SCHEMA)
    classified_df = url_filter.classify_urls(
        pages(spark, ["h://a.org/xy", "h://b.org"]), rules
    )
    assert_rows_equal(
        classified_df.select("rule", "verdict"),
        [("a.org/", "allow"), ("b.org", "block")],
    )


@pytest.mark.parametrize("max_filter_bytes", [64, 1 << 20])
def test_large_blocklist_is_exact_even_with_saturated_bloom_filter(
    spark, max_filter_bytes
):
    blocklist_df = spark.range(0, 9000, 3).selectExpr(
        "concat(' Site', id, '.org:443//p') AS url"
    )
    pages_df = spark.range(9000).selectExpr(
        "id", "concat('https://www.site', id, '.org/page') url"
    )
    rules_df = url_filter.rules_from_urls(blocklist_df)
    actual = url_filter.classify_urls(
        pages_df, rules_df, max_filter_bytes=max_filter_bytes
    ).collect()
    assert len(actual) == 9000
    assert {row.id for row in actual if row.verdict == "block"} == set(
        range(0, 9000, 3)
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    entries_df = spark.range(100_000).select(
        F.col("id").cast("string").alias("entry"), "id"
    )
    num_blocks = 10_000 * 16 // 512
    bloom = url_filter.build_bloom_filter(entries_df.filter("id < 10000"), num_blocks)
    candidate_ids = [
        row.id
        for row in url_filter.filter_possible_hits(
            entries_df, bloom, num_blocks
        ).collect()
    ]
    assert set(range(10_000)) <= set(candidate_ids)
    assert len(candidate_ids) - 10_000 < 90_000 * 0.005


def test_pages_without_bloom_filter_hit_are_not_shuffled(spark):
    url_expr = "IF(id % 3 = 0, NULL, concat('https://site', id, '.org/page'))"
    pages_df = spark.range(30_000).selectExpr(
        "id", f"{url_expr} AS url", "rand(0) AS weight"
    )
    rules_df = spark.createDataFrame([("site7.org", "/", "block")], RULE_SCHEMA)
    classified_df = url_filter.classify_urls(pages_df, rules_df)
    with cost_of(spark) as cost:
        actual = classified_df.collect()
    assert sorted(row.id for row in actual) == list(range(30_000))
    assert [row.id for row in actual if row.verdict == "block"] == [7]
    assert cost.records_shuffled < 10
    assert (
        "bloom_words"
        not in classified_df._jdf.queryExecution().optimizedPlan().toString()
    )


def test_classify_urls_handles_empty_rules_and_pages(spark):
    empty_rules_df = spark.createDataFrame([], RULE_SCHEMA)
    classified_df = url_filter.classify_urls(
        pages(spark, ["http://a.net/"]), empty_rules_df, default="block"
    )
    assert_rows_equal(classified_df.select("rule", "verdict"), [(None, "block")])
    assert url_filter.classify_urls(pages(spark, []), empty_rules_df).collect() == []


def test_url_verdicts_query_matches_sql(spark, data_dir):
    assert_matches_sql(
        queries.url_verdicts(spark, data_dir), data_dir, queries_sql.URL_VERDICTS
    )
