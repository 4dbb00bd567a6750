"""Tests for lossless WARC round trips and for capture index order against an in-memory sort."""

import gzip
import hashlib
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from playtrail.llm import capture_index, queries, warc
from tests.llm.samples import sort_rows, make_partitioned_df, values

SCHEMA = "page_id long, url string, html string, fetched timestamp, digest string, payload string"
START = datetime(2024, 3, 10, 6, 30, tzinfo=timezone.utc)
# The test pages are synthetic. This payload mimics a WARC record boundary.
TRICKY_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00" * 5


def pages(spark, rows):
    return make_partitioned_df(spark, [(*row, "x", "x") for row in rows], SCHEMA)


def test_pages_round_trip_with_duplicates_as_revisit_records(spark, tmp_path, address):
    html_by_id = {
        1: TRICKY_PAYLOAD,
        2: "é" * 50,
        3: "é" * 50,
        4: "x" * 99,
        5: "x" * 99,
        6: None,
        7: "",
        8: "long " * 3_500_000,
    }
    rows = [
        (page_id, f"http://example.org/{page_id}", html, None)
        for page_id, html in html_by_id.items()
    ]
    rows += [
        (9, None, TRICKY_PAYLOAD, None),
        (None, "http://example.org/a b\r\nü", TRICKY_PAYLOAD, None),
        rows[0],
        rows[2],
    ]
    output_dir = address(tmp_path / "new folder")
    warc.write_archives(pages(spark, rows), output_dir)

    expected = []
    for page_id, _, html, _ in rows:
        payload = (html or "").encode()
        original_id = {3: 2, 9: 1}.get(page_id)
        record_type, stored_payload = (
            ("revisit", None) if original_id else ("response", payload)
        )
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha256(payload).hexdigest(),
                record_type,
                original_id,
                stored_payload,
            )
        )
    records_df = warc.read_archives(warc.list_archives(spark, output_dir))
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert values(records_df, *columns) == sort_rows(expected)
    assert {("about:blank",), ("http://example.org/a%20b%0D%0A%C3%BC",)} < set(
        values(records_df, "url")
    )

    def read_headers(page_id: int) -> dict:
        archive, offset, length = values(
            records_df.filter(f"page_id = {page_id}"), "archive", "offset", "length"
        )[0]
        content = gzip.decompress(
            next(tmp_path.rglob(Path(archive).name)).read_bytes()[
                offset : offset + length
            ]
        )
        version, *fields = content.partition(b"\r\n\r\n")[0].decode().split("\r\n")
        assert version == "WARC/1.1" and content.endswith(b"\r\n\r\n")
        return dict(field.split(": ", 1) for field in fields)

    assert read_headers(3)["WARC-Refers-To"] == read_headers(2)["WARC-Record-ID"]
    with pytest.raises(FileExistsError):
        warc.write_archives(pages(spark, rows), output_dir)


def test_index_is_globally_sorted_when_url_spans_range_partitions(
    spark, tmp_path, address
):
    urls = ["https://www.Hot.example/#top", "http://hot.example:80"] + [
        f"http://s{n}.example/?b&a" for n in range(4)
    ]
    rows = [
        (n, urls[n % 6], f"page {n}", START + timedelta(minutes=n * 7 % 45))
        for n in range(300)
    ]
    archives_df = warc.write_archives(
        pages(spark, rows), address(tmp_path / "warc"), "fetched", archive_bytes=6000
    )
    assert archives_df.count() > 10
    index_df = capture_index.build_capture_index(
        archives_df, run_captures=7, range_captures=25
    )

    captures = sorted(
        (capture_index.url_key(url), captured_at, page_id)
        for page_id, url, _, captured_at in rows
    )
    keys = [key for key, _, _ in captures]
    expected = [
        (*row, i, i - keys.index(row[0]) + 1, keys.count(row[0]))
        for i, row in enumerate(captures)
    ]
    columns = (
        "url_key",
        "captured_at",
        "page_id",
        "index_position",
        "capture_number",
        "n_captures",
    )
    assert sorted(values(index_df, *columns)) == expected
    assert keys.count("example,hot)/") == 100


def test_empty_input_returns_no_captures(spark, tmp_path):
    assert capture_index.build_capture_index(
        warc.write_archives(pages(spark, []), str(tmp_path / "warc"))
    ).isEmpty()


def test_rejects_truncated_archive(tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(b"WARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n")[:-5]
    )
    with pytest.raises(ValueError, match="ends inside"):
        list(warc.scan_archive(str(tmp_path / "cut.warc.gz")))


@pytest.mark.parametrize(
    "url, key",
    [
        ("https://user@WWW2.Example.org:443/A?z=1&a=2#part", "org,example)/a?a=2&z=1"),
        ("http://m.example.org:8080", "org,example,m:8080)/"),
        ("http://example.org:port/", "http://example.org:port/"),
        ("about:blank", "about:blank"),
    ],
)
def test_url_keys(url, key):
    assert capture_index.url_key(url) == key


@given(st.lists(st.lists(st.integers(0, 20)).map(sorted), max_size=13))
def test_loser_tree_merges_sorted_runs(runs):
    assert list(capture_index.merge_runs(runs)) == sorted(
        element for run in runs for element in run
    )


def test_sample_pages_and_their_duplicates_round_trip(spark, sample_dir, tmp_path):
    source_df = queries.read_table(spark, sample_dir, "pages")
    source_df = source_df.union(
        source_df.selectExpr("page_id + 1000000", "url", "html")
    )
    source_df.write.parquet(str(tmp_path / "pages.parquet"))
    original_id_expr = "if(octet_length(html) >= 100, nullif(min(page_id) OVER (PARTITION BY html), page_id), NULL) AS first"
    metadata_df = source_df.selectExpr(
        "page_id",
        "octet_length(html) AS size",
        "sha2(html, 256) AS digest",
        original_id_expr,
    )
    expected_df = metadata_df.selectExpr(
        "* EXCEPT (first)", "nvl2(first, 'revisit', 'response') AS kind", "first"
    )
    result_df = queries.warc_captures(spark, str(tmp_path))
    assert values(result_df, *result_df.columns[:5]) == values(
        expected_df, *expected_df.columns
    )
