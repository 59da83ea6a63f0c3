import base64
import gzip
import hashlib
import zlib
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.errors import AnalysisException

from barloom.llm import queries, warc
from tests.compare import assert_rows_equal
from tests.llm import corpus

SMALL_LAYOUT = warc.ArchiveLayout(shard_bytes=60_000, min_shards=1, file_bytes=8_000)


def pages(spark, rows, num_partitions=3):
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return df.repartition(num_partitions)


def make_crawl_rows(count):
    return [
        (7 * n - 300, f"http://a.org/{n}", corpus.generate_text(n % 150, 60))
        for n in range(count)
    ]


def sha1(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def read_file_contents(directory):
    return {
        file.name: file.read_bytes() for file in directory.iterdir() if file.is_file()
    }


def test_edge_case_pages_round_trip(spark, tmp_path):
    # Synthetic payload that mimics a WARC record boundary.
    fake_boundary = "é\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
    long_text = corpus.generate_text("long", 250_000)
    rows = [
        (5, "http://a/ü \r\nPage-ID: 9", fake_boundary),
        (3, "http://b/", fake_boundary),
        (None, "http://c/", fake_boundary),
        (None, "http://d/", "alone"),
        (7, None, None),
        (8, "", ""),
        (9, "http://e/", "twice"),
        (9, "http://e/", "twice"),
        (9, "http://e/", long_text),
    ]
    warc.write_warc(
        corpus.with_conflicting_columns(pages(spark, rows)), str(tmp_path), SMALL_LAYOUT
    )
    records_df = warc.read_warc(spark, str(tmp_path))
    records = corpus.records(records_df)
    payloads = {row["record_id"]: row["payload"] for row in records}
    assert len(payloads) == len(rows)
    restored = Counter()
    for row in records:
        html = payloads[row["refers_to_record"] or row["record_id"]].decode()
        assert row["payload_bytes"] == len(html.encode())
        assert row["payload_digest"] == f"sha1:{sha1(html)}"
        restored[
            row["page_id"], row["url"], html, row["record_type"], row["refers_to"]
        ] += 1
    assert restored == Counter(
        [
            (5, "http://a/%C3%BC%20%0D%0APage-ID:%209", fake_boundary, "revisit", 3),
            (3, "http://b/", fake_boundary, "response", None),
            (None, "http://c/", fake_boundary, "revisit", 3),
            (None, "http://d/", "alone", "response", None),
            (7, None, "", "response", None),
            (8, "", "", "revisit", 7),
            (9, "http://e/", "twice", "response", None),
            (9, "http://e/", "twice", "revisit", 9),
            (9, "http://e/", long_text, "response", None),
        ]
    )


def test_files_are_deterministic_sorted_rolled_by_size_and_listed_in_manifest(
    spark, tmp_path
):
    manifest_df = warc.write_warc(
        pages(spark, make_crawl_rows(400)), str(tmp_path / "a"), SMALL_LAYOUT
    )
    warc.write_warc(
        pages(spark, make_crawl_rows(400)[::-1], 7),
        f"file://{tmp_path}/b",
        SMALL_LAYOUT,
    )
    files = read_file_contents(tmp_path / "a")
    entries = manifest_df.orderBy("shard", "part").collect()
    assert files == read_file_contents(tmp_path / "b")
    assert sorted(files) == [entry.file for entry in entries]
    assert sum(entry.records for entry in entries) == 400
    assert (
        len({entry.shard for entry in entries})
        > 3
        < max(entry.part for entry in entries)
    )
    bounds = [
        bound
        for entry in entries
        for bound in (entry.first_page_id, entry.last_page_id)
    ]
    assert bounds == sorted(bounds)
    for entry in entries:
        remaining, num_members = files[entry.file], 0
        assert entry.bytes == len(remaining) <= SMALL_LAYOUT.file_bytes
        assert entry.sha256 == hashlib.sha256(remaining).hexdigest()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            assert decompressor.decompress(remaining).startswith(b"WARC/1.1\r\n")
            remaining = decompressor.unused_data
            num_members = num_members + 1
        assert num_members == entry.records + 1


def test_archive_is_committed_only_when_manifest_is_written(
    spark, tmp_path, monkeypatch
):
    def fail(*_):
        raise InterruptedError("stopped by the test")

    orphan_files = {
        ".lost.open": b"half a file",
        "000000-0000-0123456789abcdef.warc.gz": b"stale",
    }
    for name, content in orphan_files.items():
        (tmp_path / name).write_bytes(content)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(warc, "page_member", fail)
        warc.write_warc(pages(spark, make_crawl_rows(5)), str(tmp_path), SMALL_LAYOUT)
    with pytest.raises(AnalysisException):
        warc.read_warc(spark, str(tmp_path))
    warc.write_warc(pages(spark, make_crawl_rows(5)), str(tmp_path), SMALL_LAYOUT)
    assert warc.read_warc(spark, str(tmp_path)).count() == 5
    files_before = read_file_contents(tmp_path)
    with pytest.raises(FileExistsError):
        warc.write_warc(pages(spark, make_crawl_rows(9)), str(tmp_path), SMALL_LAYOUT)
    assert (
        orphan_files.items()
        <= files_before.items()
        == read_file_contents(tmp_path).items()
    )


def test_read_warc_raises_on_corrupt_record(spark, tmp_path):
    file = (
        tmp_path
        / warc.write_warc(pages(spark, [(1, "u", "hello")]), str(tmp_path)).first().file
    )
    # Corrupt the payload so that it no longer matches its digest.
    file.write_bytes(
        gzip.compress(gzip.decompress(file.read_bytes()).replace(b"hello", b"jello"))
    )
    with pytest.raises(Exception, match="damaged"):
        warc.read_warc(spark, str(tmp_path)).collect()


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    rows = [(1, "a", "xy"), (2, "b", "xy"), (3, "c", "xyz"), (4, "d", "xyz")]
    warc.write_warc(
        pages(spark, rows), str(tmp_path), replace(SMALL_LAYOUT, min_revisit_bytes=3)
    )
    result_df = warc.read_warc(spark, str(tmp_path)).select("page_id", "refers_to")
    assert_rows_equal(result_df, [(1, None), (2, None), (3, None), (4, 3)])


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert warc.write_warc(pages(spark, []), str(tmp_path)).collect() == []
    assert warc.read_warc(spark, str(tmp_path)).collect() == []


def test_warc_round_trip_query_matches_reference(spark, small_data_dir):
    pages_df = queries.read_table(spark, small_data_dir, "pages").orderBy("page_id")
    first_id_by_html = {}
    expected = []
    for page in pages_df.collect():
        original_id = first_id_by_html.setdefault(page.html, page.page_id)
        type_and_ref = (
            ("response", None)
            if original_id == page.page_id
            else ("revisit", original_id)
        )
        expected.append(
            (page.page_id, len(page.html.encode()), sha1(page.html), *type_and_ref)
        )
    assert_rows_equal(
        queries.warc_round_trip(spark, small_data_dir).drop("file"), expected
    )
