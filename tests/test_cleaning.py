from barloom.operators.cleaning import clean, quality_report, find_revisions
from barloom.operators.dedupe import first_arrival, union_by_priority
from barloom.operators.schema import conform_to_schema, with_ingested_at
from tests.builders import INF, MINUTES_SCHEMA, NAN, at, delivered, frame
from tests.compare import assert_rows_equal, collect_tuples

BLANK = (NAN,) * 4
CLEANING_CASES = [
    ((20.0, 22.0, 19.0, 21.0, 3.0), (20.0, 22.0, 19.0, 21.0, 3.0)),
    ((None, 22.0, 19.0, 21.0, 3.0), (NAN, 22.0, 19.0, 21.0, 3.0)),
    ((20.0, 18.0, 19.0, 21.0, 3.0), (*BLANK, 3.0)),
    ((20.0, 22.0, -1.0, 21.0, 3.0), (*BLANK, 3.0)),
    ((20.0, 22.0, 19.0, 21.0, -2.0), (20.0, 22.0, 19.0, 21.0, NAN)),
    ((20.0, INF, 19.0, 21.0, -INF), (20.0, NAN, 19.0, 21.0, NAN)),
    ((20.0, 22.0, None, 21.0, 3.0), (*BLANK, 3.0)),
    ((20.0, NAN, NAN, 21.0, 3.0), (20.0, NAN, NAN, 21.0, 3.0)),
    ((0.0, 22.0, 0.0, 30.0, 0.0), (0.0, 22.0, 0.0, 30.0, 0.0)),
]
DIRTY_ROWS = [("A", at(i), *dirty) for i, (dirty, _) in enumerate(CLEANING_CASES)]
CLEAN_ROWS = [("A", at(i), *cleaned) for i, (_, cleaned) in enumerate(CLEANING_CASES)]


def test_clean_applies_rules_and_is_idempotent(spark):
    cleaned = clean(frame(spark, MINUTES_SCHEMA, DIRTY_ROWS))
    assert_rows_equal(cleaned, CLEAN_ROWS)
    assert_rows_equal(clean(cleaned), CLEAN_ROWS)


def test_price_rules_are_skipped_when_price_columns_are_missing(spark):
    df = frame(
        spark, "low double, `a.b` double, n long", [(-1.0, INF, None), (None, -2.0, -1)]
    )
    assert_rows_equal(clean(df), [(-1.0, NAN, None), (NAN, -2.0, -1)])


def test_quality_report_checks_first_arrival_per_key(spark):
    rows = [delivered(row) for row in DIRTY_ROWS]
    rows += [rows[0], delivered(("A", at(2), *DIRTY_ROWS[0][2:]), at(days=1))]
    assert_rows_equal(
        quality_report(frame(spark, "exchange_bars", rows)),
        [("A", 11, 9, 1, 3, 3, 1, 2)],
    )


def test_find_revisions_flags_corrections_of_invalid_rows(spark):
    valid_ohlcv = (20.0, 25.0, 19.0, 24.0, 3.0)
    rows = [delivered(row) for row in DIRTY_ROWS]
    rows += [delivered(("A", at(i), *valid_ohlcv), at(days=1)) for i in (0, 2)]
    rows.append(delivered(DIRTY_ROWS[7], at(days=1)))
    expected = [("A", at(i), at(days=1), 21.0, 24.0, i == 2) for i in (0, 2)]
    assert_rows_equal(find_revisions(frame(spark, "exchange_bars", rows)), expected)


def test_first_arrival_preserves_entire_row(spark):
    schema = "symbol string, ts timestamp, a double, b string, ingested_at timestamp, position int"
    rows = [
        ("A", at(), 1.0, "late", at(2), 0),
        ("A", at(), 2.0, "second", at(1), 1),
        ("A", at(), None, None, at(1), 0),
        ("a", at(), 3.0, "other", at(3), 0),
    ]
    assert_rows_equal(first_arrival(frame(spark, schema, rows * 2)), rows[2:])


def test_union_by_priority_prefers_first_dataframe_on_duplicate_keys(spark):
    first_df = frame(spark, "symbol string, ts timestamp, a double", [("A", at(), NAN)])
    second_df = frame(
        spark,
        "symbol string, ts timestamp, b double, a double",
        [("A", at(), 1.0, 2.0), ("A", at(1), 3.0, 4.0)],
    )
    expected = [("A", at(), NAN, None), ("A", at(1), 4.0, 3.0)]
    assert_rows_equal(union_by_priority([first_df, second_df]), expected)


def test_conform_to_schema_casts_adds_and_drops_columns(spark):
    df = frame(spark, "extra string, n int", [("x", 1)])
    conformed = conform_to_schema(df, "`a b` struct<`c d`: int>, n double")
    assert conformed.dtypes == [("a b", "struct<c d:int>"), ("n", "double")]
    assert collect_tuples(conformed) == [(None, 1.0)]


def test_existing_ingested_at_is_preserved(spark):
    df = with_ingested_at(frame(spark, "n int", [(1,)]), at(1))
    assert collect_tuples(with_ingested_at(df, at(2))) == [(1, at(1))]
