import math
import random
from collections import Counter
from fractions import Fraction
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from barloom.llm import filter_audit, queries, queries_sql
from barloom.llm.shapley import shapley_values
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm import corpus


def reference_filter_audit(rows, names):
    """Audit (group, failed filters, is marked) rows by applying the filters in every order."""
    report, totals = [], Counter()
    for group in {row[0] for row in rows}:
        group_rows = [row for row in rows if row[0] == group]
        for order in permutations(names):
            remaining = group_rows
            for step, name in enumerate(order, 1):
                removed = [row for row in remaining if name in row[1]]
                remaining = [row for row in remaining if name not in row[1]]
                failing = [row[1] for row in group_rows if name in row[1]]
                counts = (len(remaining), len(removed), len(failing) - len(removed))
                counts += (failing.count([name]), sum(bool(row[2]) for row in removed))
                report.append((group, ">".join(order), step, *counts, name))
                totals[group, name] += len(removed)
    return [(*row[:-1], totals[row[0], row[-1]], row[-1]) for row in report]


@pytest.mark.parametrize("players", range(1, 7))
def test_shapley_values_equal_mean_marginal_contributions(players):
    rng = random.Random(players)
    coalition_values = [rng.randrange(10**18) for _ in range(1 << players)]
    contributions = Counter()
    for order in permutations(range(players)):
        for position, player in enumerate(order):
            coalition = sum(1 << predecessor for predecessor in order[:position])
            contributions[player] += (
                coalition_values[coalition | 1 << player] - coalition_values[coalition]
            )
    expected = [
        Fraction(contributions[player], math.factorial(players))
        for player in range(players)
    ]
    assert shapley_values(coalition_values) == expected


@pytest.mark.parametrize("names", [["only"], ["short", "loud", "copy", "never"]])
def test_audit_matches_sequential_filtering_in_every_order(spark, names):
    rng = random.Random(0)
    rows = [
        (
            rng.choice(["en", "en", "de", None]),
            [name for name in names[:3] if rng.random() < 0.4],
            rng.choice([True, False, None]),
        )
        for _ in range(500)
    ]
    df = spark.createDataFrame(
        rows, "part string, pattern array<string>, counts boolean"
    )
    # Each condition evaluates to null, not false, for rows that pass the filter.
    filters = {name: F.when(F.array_contains("pattern", name), True) for name in names}
    actual = filter_audit.audit(df, filters, F.col("part"), {"marked": F.col("counts")})
    assert_rows_equal(actual, reference_filter_audit(rows, names))


def test_filter_signals_on_edge_case_rows(spark):
    rows = [
        *corpus.make_edge_case_rows(),
        (None, ""),
        (1, "É a A a 😀|"),
        (9100, corpus.generate_text("twice", 75)),
    ]
    docs = corpus.with_conflicting_columns(corpus.documents(spark, rows))
    actual = corpus.records(
        filter_audit.compute_filter_signals(docs.withColumn("words", F.col("text")))
    )
    assert len(actual) == len(rows)
    for row in actual:
        words = corpus.split_words(row["words"])
        assert (row["n_words"], row["n_distinct_words"]) == (
            len(words),
            len(set(words)),
        )
    assert sorted(row["doc_id"] for row in actual if row["is_copy"]) == [9002, 9100]
    (symbol_row,) = (row for row in actual if row["has_symbols"])
    assert (symbol_row["doc_id"], symbol_row["n_chars"], symbol_row["n_capitals"]) == (
        1,
        10,
        1,
    )
    corpus.assert_conflicting_columns_preserved(actual)


def test_empty_corpus_returns_empty_report(spark):
    signals = filter_audit.compute_filter_signals(corpus.documents(spark, []))
    assert (
        filter_audit.audit(signals, {"E": F.col("is_copy")}, F.col("lang")).collect()
        == []
    )


def test_audit_rejects_invalid_arguments(spark):
    with pytest.raises(ValueError, match="filters"):
        filter_audit.audit(spark.range(1), {}, F.lit(""))
    with pytest.raises(ValueError, match="kept"):
        filter_audit.audit(
            spark.range(1), {"A": F.lit(True)}, F.lit(""), {"kept": F.lit(True)}
        )


def test_filter_interactions_query_matches_sql(spark, data_dir):
    actual = queries.filter_interactions(spark, data_dir)
    assert_matches_sql(actual, data_dir, queries_sql.FILTER_INTERACTIONS)


def test_filter_interactions_query_handles_edge_case_rows_and_labels(spark, tmp_path):
    rows = [
        *corpus.make_edge_case_rows(),
        (1, corpus.generate_text("twice", 75), ""),
        (2, "A! " * 200, "de"),
    ]
    corpus.documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    label_rows = [(9006, 1, 0), (9006, 1, 1), (None, 1, 1), (2, None, 1), (404, 1, 1)]
    labels = spark.createDataFrame(label_rows, "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    actual = queries.filter_interactions(spark, str(tmp_path))
    assert_matches_sql(actual, tmp_path, queries_sql.FILTER_INTERACTIONS)
