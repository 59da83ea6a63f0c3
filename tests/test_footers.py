"""Tests for computing row counts and time ranges and finding small files from metadata alone."""

import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from barloom.storage import Lake, TableSpec, catalog, footers
from barloom.storage import table as table_module
from barloom.storage.files import TableFiles
from tests.builders import at, get_file_mtimes, frame, unreadable_files
from tests.compare import assert_rows_equal

INGESTED_SCHEMA = "symbol string, ts timestamp, ingested_at timestamp"
WRITE_BATCHES = [
    [("A", at(days=-40), at(5)), ("é", at(1), None)],
    [("A", at(days=400), None)],
    [("B", at(2), at(7))],
]
EXPECTED_STATS = [(4, at(days=-40), at(days=400), at(7))]


@pytest.fixture
def table(spark, tmp_path):
    table = Lake(spark, tmp_path / "a lake é%20").table(TableSpec("silver", "stamped"))
    for rows in WRITE_BATCHES:
        table.insert_new(frame(spark, INGESTED_SCHEMA, rows))
    return table


def corrupt_data_pages(table):
    for name in get_file_mtimes(table.path):
        file = Path(table.path, name)
        content = file.read_bytes()
        footer_size = int.from_bytes(content[-8:-4], "little") + 8
        # Deliberately zero out all pages so that any attempt to read a row fails.
        file.write_bytes(bytes(len(content) - footer_size) + content[-footer_size:])


def test_statistics_read_only_parquet_footers(spark, table):
    corrupt_data_pages(table)
    assert_rows_equal(footers.table_statistics(table), EXPECTED_STATS)
    lake = Lake(spark, Path(table.path).parents[1])
    assert_rows_equal(lake.inventory(), [("silver", "stamped", *EXPECTED_STATS[0])])


def test_falls_back_to_scan_on_spark_only_filesystem(table, monkeypatch):
    monkeypatch.setattr(type(table), "uri", "elsewhere://host/table")
    assert_rows_equal(footers.table_statistics(table), EXPECTED_STATS)
    assert_rows_equal(footers.table_symbols(table), zip("ABé"))


def test_statistics_are_correct_after_interrupted_rewrite(spark, table, monkeypatch):
    def fail_mid_swap(self, stage, schema):
        shutil.rmtree(Path(self.path, "year=2024"))
        raise InterruptedError

    monkeypatch.setattr(TableFiles, "_swap_in", fail_mid_swap)
    with pytest.raises(InterruptedError):
        table.upsert(frame(spark, INGESTED_SCHEMA, [("é", at(1), at(6))]))
    assert_rows_equal(footers.table_statistics(table), EXPECTED_STATS)
    assert_rows_equal(footers.table_symbols(table), zip("ABé"))


@pytest.mark.parametrize("symbol_folders", [False, True])
def test_summary_reads_no_pages_from_single_symbol_files(
    spark, tmp_path, symbol_folders
):
    lake = Lake(spark, tmp_path, symbol_folders=symbol_folders)
    symbols = ["", "007", "é/a=b"]
    table = lake.table(TableSpec("silver", "stamped"))
    rows = [(symbol, at(days=40 * n), at(n)) for n, symbol in enumerate(symbols)]
    table.insert_new(frame(spark, INGESTED_SCHEMA, rows))
    corrupt_data_pages(table)
    assert_rows_equal(lake.summary(), [("silver", "stamped", 3, symbols, at(2))])


def write_single_file_table(lake, n_rows, n_symbols):
    table = lake.table(TableSpec("silver", "many"))
    columns = f"'S' || id % {n_symbols} AS symbol", "timestamp_seconds(id) AS ts"
    table.insert_new(
        lake.spark.range(0, n_rows, 1, 1).selectExpr(*columns), laid_out=True
    )
    (file,) = (Path(table.path, name) for name in get_file_mtimes(table.path))
    return table, file, pq.read_metadata(file).row_group(0).column(0)


def test_symbols_are_read_from_dictionary_page_of_multi_symbol_file(lake):
    table, file, chunk = write_single_file_table(lake, 200_000, 500)
    content = file.read_bytes()
    end = chunk.dictionary_page_offset + chunk.total_compressed_size
    midpoint = (chunk.data_page_offset + end) // 2
    # Deliberately zero out the later pages of the symbol column.
    file.write_bytes(content[:midpoint] + bytes(end - midpoint) + content[end:])
    assert_rows_equal(footers.table_symbols(table), [(f"S{n}",) for n in range(500)])


def test_plain_encoded_symbols_fall_back_to_column_scan(lake):
    table, _, chunk = write_single_file_table(lake, 70_000, 70_000)
    assert "PLAIN" in chunk.encodings
    assert_rows_equal(footers.table_symbols(table), [(f"S{n}",) for n in range(70_000)])


def test_handles_dates_schema_evolution_and_missing_timestamp_statistics(spark, lake):
    curve_spec = catalog.SILVER_VEGETATION
    lake.table(curve_spec).insert_new(
        frame(spark, curve_spec.columns, [(1, date(2024, 1, 3), 0.5, 9)])
    )
    evolved_table = lake.table(TableSpec("bronze", "grown"))
    conf_key = "spark.sql.parquet.outputTimestampType"
    evolved_table.insert_new(
        frame(spark, "symbol string, ts timestamp", [("A", at(1))])
    )
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "INT96")
    try:
        evolved_table.insert_new(frame(spark, INGESTED_SCHEMA, WRITE_BATCHES[2]))
    finally:
        spark.conf.set(conf_key, original_value)
    expected = [("silver", "vegetation", 1, at(days=2), at(days=2), None)]
    assert_rows_equal(
        lake.inventory(), [*expected, ("bronze", "grown", 2, at(1), at(2), at(7))]
    )
    assert_rows_equal(lake.summary().select("symbols"), [([],), (["A", "B"],)])
    missing_table = lake.table(catalog.SILVER_GAS)
    assert_rows_equal(footers.table_statistics(missing_table), [(0, None, None, None)])


def test_compaction_reads_only_partitions_it_merges(spark, table, monkeypatch):
    monkeypatch.setattr(table_module, "FOLDERS_PER_MERGE", 1)
    table.insert_new(frame(spark, INGESTED_SCHEMA, [("B", at(days=400), None)]))
    with unreadable_files(Path(table.path, "year=2023")):
        assert table.compact() == 2
    with unreadable_files(table.path):
        assert (table.compact(), table.file_count()) == (0, 3)
    assert table.read().count() == 5


@pytest.mark.parametrize("end", [at(days=401), None], ids=["named months", "open end"])
def test_time_range_compaction_skips_older_fragmented_partitions(spark, table, end):
    table.insert_new(frame(spark, INGESTED_SCHEMA, [("B", at(days=400), None)]))
    with unreadable_files(Path(table.path, "year=2024")):
        assert table.compact(start=at(days=399), end=end) == 1
        assert table.compact(start=at(days=900), end=at(days=901)) == 0
    assert_rows_equal(
        table.files(at(days=399), end).select("folder"), [("year=2025/month=2",)]
    )
    assert (table.file_count(), table.read().count()) == (4, 5)
