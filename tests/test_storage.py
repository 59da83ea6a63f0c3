import shutil
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from barloom.operators import spans as spans_module
from barloom.operators.schema import SchemaConflictError
from barloom.operators.spans import Spans
from barloom.storage import Lake, Table, TableSpec, catalog
from barloom.storage import table as table_module
from barloom.storage.files import TableFiles
from barloom.storage.layout import (
    BY_MONTH,
    BY_SYMBOL_AND_MONTH,
    BY_YEAR,
    bucket_column_name,
)
from tests.builders import NAN, at, get_file_mtimes, frame
from tests.compare import assert_rows_equal

VALUES_SCHEMA = "symbol string, ts timestamp, value double"
SPEC = TableSpec("silver", "values", VALUES_SCHEMA, layout=BY_SYMBOL_AND_MONTH)
JANUARY, FEBRUARY = at(), at(days=40)
STORED_ROWS = [("A", JANUARY, 1.0), ("A", at(1), 2.0), ("B", JANUARY, 5.0)]
INCOMING_ROWS = [("A", at(1), NAN), ("A", FEBRUARY, 30.0), ("B", JANUARY, 5.0)]


@pytest.fixture(params=["by name", "by pruning"])
def table(request, spark, lake, monkeypatch, layout):
    """Return a populated table, read either by explicit partition paths or by partition pruning."""
    if request.param == "by pruning":
        monkeypatch.setattr(table_module, "MAX_NAMED_FOLDERS", 0)
        monkeypatch.setattr(spans_module, "NAMED_SPANS", 0)
    table = lake.table(replace(SPEC, layout=layout))
    table.insert_new(frame(spark, VALUES_SCHEMA, STORED_ROWS))
    return table


@pytest.fixture
def layout():
    return SPEC.layout


parametrize_layouts = pytest.mark.parametrize(
    "layout",
    [BY_SYMBOL_AND_MONTH, BY_MONTH, BY_YEAR, (*BY_MONTH, bucket_column_name(4))],
    ids="/".join,
)


def content(table: Table):
    return table.read().drop("year", "month")


@parametrize_layouts
def test_insert_does_not_modify_existing_rows(spark, table):
    mtimes_before = get_file_mtimes(table.path)
    inserted_df = table.insert_new(frame(spark, VALUES_SCHEMA, INCOMING_ROWS))
    assert_rows_equal(inserted_df, [("A", FEBRUARY, 30.0, 2024, 2)])
    assert_rows_equal(content(table), [*STORED_ROWS, INCOMING_ROWS[1]])

    mtimes_after = get_file_mtimes(table.path)
    assert mtimes_before.items() < mtimes_after.items()
    assert table.insert_new(frame(spark, VALUES_SCHEMA, INCOMING_ROWS)).isEmpty()
    assert get_file_mtimes(table.path) == mtimes_after


def test_upsert_rewrites_only_changed_partitions(spark, table):
    mtimes_before = get_file_mtimes(table.path)
    table.upsert(frame(spark, VALUES_SCHEMA, INCOMING_ROWS))
    assert_rows_equal(content(table), [STORED_ROWS[0], *INCOMING_ROWS])

    mtimes_after = get_file_mtimes(table.path)
    unchanged_partitions = [
        str(Path(name).parent) for name in mtimes_before.keys() & mtimes_after.keys()
    ]
    assert unchanged_partitions == ["symbol=B/year=2024/month=1"]
    table.upsert(frame(spark, VALUES_SCHEMA, INCOMING_ROWS))
    assert get_file_mtimes(table.path) == mtimes_after
    assert not list(Path(table.path, "_rewrites").iterdir())


@pytest.mark.parametrize("layout", [BY_MONTH])
def test_month_partition_rewrite_preserves_other_symbols(spark, table):
    table.insert_new(frame(spark, VALUES_SCHEMA, [("C", FEBRUARY, 0.0)]))
    mtimes_before = get_file_mtimes(table.path)
    table.upsert(frame(spark, VALUES_SCHEMA, INCOMING_ROWS[:2]))
    assert_rows_equal(
        content(table), [STORED_ROWS[0], *INCOMING_ROWS, ("C", FEBRUARY, 0.0)]
    )
    unchanged_partitions = [
        str(Path(name).parent)
        for name in mtimes_before.keys() & get_file_mtimes(table.path).keys()
    ]
    assert unchanged_partitions == ["year=2024/month=2"]


def test_upsert_skips_rows_that_differ_only_in_ignored_columns(spark, table):
    table.upsert(frame(spark, VALUES_SCHEMA, INCOMING_ROWS), ignoring=["value"])
    assert_rows_equal(content(table), [*STORED_ROWS, INCOMING_ROWS[1]])


def test_interrupted_partition_swap_loses_no_data(spark, table, monkeypatch):
    def fail_mid_swap(self, stage, schema):
        shutil.rmtree(Path(self.path, "symbol=A"))
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(TableFiles, "_swap_in", fail_mid_swap)
        table.upsert(frame(spark, VALUES_SCHEMA, INCOMING_ROWS))
    assert_rows_equal(
        content(table), [STORED_ROWS[0], INCOMING_ROWS[0], STORED_ROWS[2]]
    )

    table.upsert(frame(spark, VALUES_SCHEMA, [("A", JANUARY, 7.0), *INCOMING_ROWS]))
    expected = [("A", JANUARY, 7.0), *INCOMING_ROWS]
    assert_rows_equal(content(table), expected)
    assert_rows_equal(
        spark.read.parquet(table.path).select("symbol", "ts", "value"), expected
    )


def test_orphan_files_from_aborted_write_are_not_committed(spark, lake):
    table = lake.table(SPEC)
    table.insert_new(frame(spark, VALUES_SCHEMA, STORED_ROWS))
    partition = "symbol=B/year=2024/month=1"
    orphan_dir = Path(table.path, "_temporary/0/task_0_0000_m_000000", partition)
    orphan_dir.mkdir(parents=True)
    shutil.copy(
        next(Path(table.path, partition).glob("*.parquet")),
        orphan_dir / "part-x.parquet",
    )
    table.insert_new(frame(spark, VALUES_SCHEMA, INCOMING_ROWS))
    assert_rows_equal(content(table), [*STORED_ROWS, INCOMING_ROWS[1]])


@parametrize_layouts
def test_latest_finds_rows_regardless_of_age(spark, table):
    table.insert_new(
        frame(
            spark, VALUES_SCHEMA, [("A", at(i, days=400), float(i)) for i in range(3)]
        )
    )
    bounds = [(symbol, at(days=399), at(1, days=400)) for symbol in "ABC"]
    spans = Spans(frame(spark, "symbol string, start timestamp, end timestamp", bounds))
    latest_df = table.latest(2, spans).drop("year", "month")
    assert_rows_equal(latest_df, [("A", at(days=400), 0.0), *STORED_ROWS[1:]])


@pytest.mark.parametrize("layout", [BY_SYMBOL_AND_MONTH, BY_MONTH], ids="/".join)
def test_arbitrary_symbols_round_trip(spark, lake, layout):
    symbols = [
        "007",
        "7",
        "1e3",
        "a",
        "A",
        "",
        " a ",
        "a/b=c%20",
        "é☂",
        "a\n",
        "~41",
        "*",
        "{a,b}",
    ]
    symbols += ["__HIVE_DEFAULT_PARTITION__", "null", ".", "x._COPYING_"]
    rows = [(symbol, at(), 1.0) for symbol in symbols]
    schemaless_spec = TableSpec("silver", "odd", layout=layout)
    for _ in range(2):
        lake.table(schemaless_spec).insert_new(frame(spark, VALUES_SCHEMA, rows))
    reopened_table = Lake(spark, lake.root).find("silver", "odd")
    assert_rows_equal(content(reopened_table), rows)
    assert_rows_equal(
        reopened_table.scan(symbols[::2], columns=["symbol"]),
        [(s,) for s in symbols[::2]],
    )


def test_scan_reads_only_matching_partitions(spark, lake):
    table = lake.table(SPEC)
    table.insert_new(frame(spark, VALUES_SCHEMA, [*STORED_ROWS, INCOMING_ROWS[1]]))
    for name in get_file_mtimes(table.path):
        if not name.startswith("symbol=A/year=2024/month=1/"):
            # Corrupt the file so the scan fails unless its partition is pruned.
            Path(table.path, name).write_bytes(b"not parquet")
    actual_df = table.scan(["A", "NONE"], at(1), at(1), ["value", "unknown"])
    assert_rows_equal(actual_df, [(2.0,)])


def test_table_keeps_original_partition_layout(spark, lake):
    monthly_spec = replace(SPEC, layout=BY_MONTH)
    Lake(spark, lake.root, symbol_folders=True).table(monthly_spec).upsert(
        frame(spark, VALUES_SCHEMA, STORED_ROWS)
    )
    table = lake.table(monthly_spec)
    table.upsert(frame(spark, VALUES_SCHEMA, INCOMING_ROWS))
    assert_rows_equal(content(table), [STORED_ROWS[0], *INCOMING_ROWS])
    assert all(name.startswith("symbol=") for name in get_file_mtimes(table.path))


def test_missing_table_reads_as_empty(lake):
    assert lake.read(SPEC).columns == ["symbol", "ts", "value", "year", "month"]
    assert lake.table(SPEC).scan(["A"], at(), at(1)).isEmpty()
    assert lake.read(catalog.gold("none", "5m")).isEmpty()
    assert lake.summary().isEmpty()


def test_compaction_merges_small_files_within_partition(spark, table):
    extra_rows = [("A", at(2), 3.0), ("A", at(3), 4.0)]
    for row in extra_rows:
        table.insert_new(frame(spark, VALUES_SCHEMA, [row]))
    mtimes_before = get_file_mtimes(table.path)
    assert table.compact() == 1
    mtimes_after = get_file_mtimes(table.path)
    assert (
        len(mtimes_after) == table.file_count() == 2
        and len(mtimes_before.items() & mtimes_after.items()) == 1
    )
    assert_rows_equal(content(table), [*STORED_ROWS, *extra_rows])
    assert table.compact() == 0 and get_file_mtimes(table.path) == mtimes_after


def test_partition_over_target_size_compacts_into_multiple_files(spark, lake):
    table = lake.table(replace(SPEC, layout=BY_YEAR, bucketed=True))
    for start in range(0, 32_000, 4_000):
        batch_df = spark.range(start, start + 4_000).selectExpr(
            "'A'", "timestamp(id)", "sin(id)"
        )
        table.insert_new(batch_df.toDF("symbol", "ts", "value"))
    total_bytes = sum(
        Path(table.path, name).stat().st_size for name in get_file_mtimes(table.path)
    )
    assert table.compact(total_bytes * 2 // 5) == 1
    assert (table.file_count(), table.read().distinct().count()) == (3, 32_000)
    assert table.compact(total_bytes * 2 // 5) == 0


def make_large_bucket_rows(spark, start, stop):
    df = spark.range(start, stop).selectExpr(
        "'S' || id % 50", "timestamp(id)", "sin(id)"
    )
    return df.toDF("symbol", "ts", "value")


@pytest.mark.parametrize("named_folders", [table_module.MAX_NAMED_FOLDERS, 0])
def test_upsert_rewrites_only_affected_file_in_large_bucket(
    spark, tmp_path, monkeypatch, named_folders
):
    monkeypatch.setattr(table_module, "MAX_NAMED_FOLDERS", named_folders)
    table = Lake(spark, tmp_path, buckets=1).table(
        replace(SPEC, layout=BY_YEAR, bucketed=True)
    )
    table.upsert(make_large_bucket_rows(spark, 0, 300_000))
    mtimes_before = get_file_mtimes(table.path)
    table.upsert(make_large_bucket_rows(spark, 7, 8).withColumn("value", F.lit(9.0)))
    mtimes_after = get_file_mtimes(table.path)
    assert (
        len(mtimes_before) == len(mtimes_after) > 2
        and len(mtimes_before.items() - mtimes_after.items()) == 1
    )
    table.upsert(make_large_bucket_rows(spark, 299_999, 300_001))
    counts_df = spark.read.parquet(table.path).selectExpr(
        "count(*)", "count_if(value = 9)"
    )
    assert_rows_equal(counts_df, [(300_001, 1)])
    assert table.scan(["S7"]).count() == 6_000


def test_compaction_splits_appended_bucket_despite_interruption(
    spark, tmp_path, monkeypatch
):
    def fail_mid_swap(self, stage, schema):
        staged_partition = next(Path(stage.path).glob("*/bucket1=0_*"))
        shutil.copytree(
            staged_partition, Path(self.path, staged_partition.relative_to(stage.path))
        )
        raise InterruptedError

    table = Lake(spark, tmp_path, buckets=1).table(
        replace(SPEC, layout=BY_YEAR, bucketed=True)
    )
    for start in range(0, 9_000, 3_000):
        table.insert_new(make_large_bucket_rows(spark, start, start + 3_000))
    total_bytes = sum(
        Path(table.path, name).stat().st_size for name in get_file_mtimes(table.path)
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(TableFiles, "_swap_in", fail_mid_swap)
        table.compact(total_bytes // 4 + 1)
    assert table.read().count() == 9_000

    assert table.compact(total_bytes // 4 + 1) == 0
    mtimes_before = get_file_mtimes(table.path)
    assert len({Path(name).parent for name in mtimes_before}) == len(mtimes_before) == 4
    table.upsert(make_large_bucket_rows(spark, 7, 8).withColumn("value", F.lit(9.0)))
    assert len(mtimes_before.items() - get_file_mtimes(table.path).items()) == 1
    assert spark.read.parquet(table.path).count() == 9_000


def test_vendor_table_recovers_from_interrupted_parent_table_compaction(
    spark, lake, monkeypatch
):
    def fail_mid_swap(self, stage, schema):
        shutil.rmtree(Path(self.path, "vendor=broker"))
        raise InterruptedError

    close_schema = "symbol string, ts timestamp, close double"
    broker_table = lake.table(catalog.BRONZE_BROKER)
    for row in STORED_ROWS[:2]:
        broker_table.insert_new(frame(spark, close_schema, [row]))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(TableFiles, "_swap_in", fail_mid_swap)
        lake.table(catalog.BRONZE_QUOTES).compact()
    assert broker_table.read().count() == 2
    broker_table.insert_new(frame(spark, close_schema, STORED_ROWS))
    assert_rows_equal(
        spark.read.parquet(broker_table.path).select("symbol", "ts", "close"),
        STORED_ROWS,
    )


@pytest.mark.parametrize("write", [Table.insert_new, Table.upsert])
def test_write_merges_schema_and_rejects_type_changes(spark, lake, write):
    table = lake.table(TableSpec("gold", "shapes"))
    table.insert_new(frame(spark, VALUES_SCHEMA, STORED_ROWS[1:]))
    note_rows = [("A", at(1), "again"), ("C", at(), "new")]
    write(table, frame(spark, "symbol string, ts timestamp, note string", note_rows))
    mtimes_before = get_file_mtimes(table.path)
    with pytest.raises(
        SchemaConflictError, match="'value' is stored as double.* as bigint"
    ):
        write(
            table,
            frame(spark, "symbol string, ts timestamp, value long", [("D", at(), 1)]),
        )
    assert get_file_mtimes(table.path) == mtimes_before
    matched_values = (None, "again") if write is Table.upsert else (2.0, None)
    expected = [
        ("A", at(1), *matched_values),
        ("B", at(), 5.0, None),
        ("C", at(), None, "new"),
    ]
    assert_rows_equal(content(Lake(spark, lake.root).find("gold", "shapes")), expected)


def test_summary_lists_existing_tables(spark, lake):
    df = frame(spark, VALUES_SCHEMA, STORED_ROWS)
    lake.table(SPEC).insert_new(df)
    lake.table(catalog.gold("mine", "1h")).upsert(
        df.withColumn("ingested_at", F.col("ts"))
    )
    table_stats = (3, ["A", "B"])
    expected = [
        ("silver", "values", *table_stats, None),
        ("gold", "mine/1h", *table_stats, at(1)),
    ]
    assert_rows_equal(Lake(spark, lake.root).summary(), expected)
