"""Tests for WARC files and their capture index. Pages, URLs and record corruption are synthetic."""

import base64
import gzip
import hashlib
import io
import random
import re
from datetime import UTC, datetime
from pathlib import Path

import pytest

from swipesieve.errors import TableExistsError
from swipesieve.llm import capture_index, warc_records, web_archive
from swipesieve.llm.capture_index import CaptureIndex
from swipesieve.llm.warc_records import CorruptRecordError, Record
from swipesieve.llm.web_archive import WebArchive
from swipesieve.operators.reshape import create_local_df
from tests.llm.support import (
    PAGE_COLUMNS,
    column,
    generate_text,
    with_conflicting_columns,
)
from tests.support import Interruption, assert_same_rows

HOSTS = ("a.example", "www.a.example", "ab.example", "b.test")
PAYLOADS = ("é" * 50, "x" * 99, "WARC/1.1\r\n\r\nContent-Length: 3\r\n\r\n" * 9)
ROWS = [
    (
        i - 5,
        "http://hot.test/same" if i % 3 == 0 else f"https://{HOSTS[i % 4]}/{i}?q#top",
        PAYLOADS[i % 7] if i % 7 < 3 else generate_text(i),
    )
    for i in range(300)
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(capture_index, "BLOCK_BYTES", 2500)
        patch.setattr(web_archive, "ARCHIVE_RECORDS", 40)
        return WebArchive.write(
            create_local_df(spark, ROWS, PAGE_COLUMNS),
            str(tmp_path_factory.mktemp("crawl") / "a b"),
        )


def list_archive_files(archive):
    return sorted(Path(archive.folder.path.removeprefix("file:")).glob("archives/*"))


def make_third_party_record(number, kind, url, block, **extra_fields):
    """Build a gzipped record in third-party crawler format: WARC 1.0, a UUID, and the URI in angle brackets."""
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:uuid:{number:032x}>",
        "WARC-Target-URI": f"<{url}>",
    }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "content-length": len(block),
    }
    fields |= {name.replace("_", "-"): value for name, value in extra_fields.items()}
    header = "".join(f"{name}:\t{value}\r\n" for name, value in fields.items())
    return gzip.compress(f"WARC/1.0\r\n{header}\r\n".encode() + block + b"\r\n\r\n")


def make_third_party_response(number, url, payload, digested=None):
    digest = (
        "sha1:" + base64.b32encode(hashlib.sha1(digested or payload).digest()).decode()
    )
    block = b"HTTP/1.1 200 OK\r\nServer: caf\xe9\r\n\r\n" + payload
    return make_third_party_record(
        number, "response", url, block, WARC_Payload_Digest=digest
    )


def test_pages_round_trip_and_duplicate_payloads_become_revisit_records(spark, archive):
    locations_df = archive.index.find_pages(create_local_df(spark, ROWS, PAGE_COLUMNS))
    assert_same_rows(archive.read_pages(locations_df), ROWS)
    expected = []
    for page_id, _, html in ROWS:
        original_id = min(
            other_id for other_id, _, other_html in ROWS if other_html == html
        )
        type_and_reference = (
            ("revisit", original_id)
            if len(html.encode()) >= 100 and original_id != page_id
            else ("response", None)
        )
        expected.append(
            (
                page_id,
                len(html.encode()),
                hashlib.sha256(html.encode()).hexdigest(),
                *type_and_reference,
            )
        )
    records_df = archive.read(locations_df).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
    assert_same_rows(records_df, expected)


def test_files_parse_sequentially_as_standard_warc(archive):
    record_types = []
    for file in list_archive_files(archive):
        remaining = gzip.decompress(file.read_bytes())
        assert remaining.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo")
        while remaining:
            header, remaining = remaining.split(b"\r\n\r\n", 1)
            fields = dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode()))
            assert header.startswith(b"WARC/1.1") and {
                "WARC-Record-ID",
                "WARC-Date",
            } <= set(fields)
            remaining = remaining[int(fields["Content-Length"]) + 4 :]
            record_types.append(fields["WARC-Type"])
    assert record_types.count("warcinfo") >= 8 and record_types.count(
        "response"
    ) + record_types.count("revisit") == len(ROWS)


@pytest.mark.parametrize(
    ("kind", "wanted", "pattern"),
    [
        ("url", ["https://HOT.test/same#x", "http://hot.test/same"], "hot"),
        (
            "url",
            ["http://b.test/7?q", "http://b.test/7", "http://a/", "http://zz/", None],
            r"/7\?",
        ),
        ("domain", ["A.example", "www.a.example", None], r"[/.]a\.example"),
        ("domain", ["test"], r"\.test/"),
    ],
)
def test_index_lookups_span_blocks_and_files(spark, archive, kind, wanted, pattern):
    index = WebArchive.open(spark, archive.folder.path).index
    matches_df = getattr(index, f"find_{kind}s")(
        create_local_df(spark, zip(wanted), f"{kind} string")
    )
    assert sorted(column(matches_df, "page_id")) == [
        page_id for page_id, url, _ in ROWS if re.search(pattern, url)
    ]


def test_retry_after_interrupted_write_does_not_duplicate_records(spark, tmp_path):
    def simulate_crash(*args):
        raise Interruption

    def write_archive():
        return WebArchive.write(
            create_local_df(spark, ROWS, PAGE_COLUMNS),
            str(tmp_path),
            datetime(2025, 1, 1, tzinfo=UTC),
        )

    with pytest.MonkeyPatch.context() as patch, pytest.raises(Interruption):
        patch.setattr(CaptureIndex, "build", simulate_crash)
        write_archive()
    files = list_archive_files(WebArchive.open(spark, str(tmp_path)))
    assert list_archive_files(write_archive()) == files
    with pytest.raises(TableExistsError):
        write_archive()


def test_rebuilt_index_returns_same_pages(spark, archive, tmp_path):
    rebuilt = WebArchive.adopt(spark, archive.folder.path, str(tmp_path))
    assert_same_rows(
        rebuilt.read_pages(
            rebuilt.index.find_pages(create_local_df(spark, ROWS, PAGE_COLUMNS))
        ),
        ROWS,
    )


def test_indexes_third_party_files_in_place(spark, tmp_path):
    revisit_fields = {
        "WARC_Refers_To": f"<urn:uuid:{2:032x}>",
        "WARC_Refers_To_Target_URI": "http://a.test/",
    }
    files = {
        "monday/0.warc.gz": [
            make_third_party_record(
                0, "response", "dns:a.test", b"192.0.2.1", Content_Type="text/dns"
            ),
            make_third_party_record(
                1, "request", "http://a.test/", b"GET / HTTP/1.1\r\n\r\n"
            ),
            make_third_party_response(2, "http://a.test/", b"<p>home"),
            make_third_party_response(3, "http://www.a.test/latin", b"caf\xe9"),
        ],
        "tuesday/0.warc.gz": [
            make_third_party_record(
                4, "revisit", "http://a.test/again", b"", **revisit_fields
            ),
            make_third_party_record(5, "revisit", "http://a.test/orphan", b""),
            make_third_party_response(6, "http://b.test/", b"elsewhere"),
        ],
        "tuesday/notes.txt": [b"no archive"],
    }
    for name, records in files.items():
        (tmp_path / "crawl" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "crawl" / name).write_bytes(b"".join(records))
    external_archive = WebArchive.adopt(
        spark, str(tmp_path / "crawl"), str(tmp_path / "adopted")
    )
    pages_df = external_archive.read_pages(
        external_archive.index.find_domains(
            create_local_df(spark, [("a.test",)], "domain string")
        )
    )
    expected = {
        "http://a.test/": "<p>home",
        "http://a.test/again": "<p>home",
        "http://a.test/orphan": None,
    }
    expected["http://www.a.test/latin"] = "caf\N{REPLACEMENT CHARACTER}"
    assert_same_rows(pages_df.select("url", "html"), expected.items())


def test_list_captures_returns_byte_ranges_for_records_of_any_size():
    payloads = [
        b"",
        random.Random(0).randbytes(300_000),
        bytes(5_000_000),
        b"x",
        bytes(65_536),
        b"\r\n\r\n",
    ]
    warc_bytes = b"".join(
        make_third_party_response(i, "http://a.test/", payload)
        for i, payload in enumerate(payloads)
    )
    byte_ranges = [
        byte_range
        for _, _, *byte_range in warc_records.list_captures(io.BytesIO(warc_bytes))
    ]
    assert [
        warc_records.decode(warc_bytes[offset : offset + length]).payload
        for offset, length in byte_ranges
    ] == payloads


def test_rejects_corrupt_file():
    warc_bytes = make_third_party_response(
        1, "http://a.test/", b"one"
    ) + make_third_party_response(2, "http://a.test/", b"two")
    for corrupted in (
        warc_bytes[:-3],
        warc_bytes + b"stray bytes",
        gzip.compress(gzip.decompress(warc_bytes)),
    ):
        with pytest.raises(CorruptRecordError):
            list(warc_records.list_captures(io.BytesIO(corrupted)))
    with pytest.raises(CorruptRecordError):
        warc_records.decode(
            make_third_party_response(1, "http://a.test/", b"one", digested=b"two")
        )


def test_rejects_corrupt_record():
    record = Record(
        1,
        "http://a.test/",
        "response",
        4,
        hashlib.sha256(b"text").hexdigest(),
        None,
        None,
        b"text",
    )
    uncompressed = gzip.decompress(warc_records.encode(record, "2025-01-01T00:00:00Z"))
    assert warc_records.decode(gzip.compress(uncompressed)) == record
    for corrupted in (
        uncompressed[:-6],
        uncompressed.replace(b"\r\ntext", b"\r\ntest"),
    ):
        with pytest.raises(CorruptRecordError):
            warc_records.decode(gzip.compress(corrupted))


def test_handles_edge_cases_and_empty_input(spark, tmp_path, as_if_huge):
    long_html = generate_text("long", 300_000)
    header_injection_url = "http://a.test/\r\nWARC-Type: x"
    rows = [
        (None, "http://a.test/", "x"),
        (1, None, None),
        (2, "", long_html),
        (3, header_injection_url, long_html),
    ]
    rows += [(4, "x", "a"), (4, "x", "b"), (4, "x", "b")]
    pages_df = with_conflicting_columns(create_local_df(spark, rows, PAGE_COLUMNS))
    edge_case_archive = WebArchive.write(pages_df, str(tmp_path / "odd"))
    empty_archive = WebArchive.write(pages_df.limit(0), str(tmp_path / "empty"))
    escaped_url = "http://a.test/%0D%0AWARC-Type:%20x"
    expected = [
        (1, "about:blank", ""),
        (2, "about:blank", long_html),
        (3, escaped_url, long_html),
        (4, "x", "b"),
    ]
    assert_same_rows(
        edge_case_archive.read_pages(edge_case_archive.index.find_urls(pages_df)),
        expected,
    )
    assert empty_archive.read(empty_archive.index.find_urls(pages_df)).collect() == []
