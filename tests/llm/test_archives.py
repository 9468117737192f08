"""Test ARC-to-WARC conversion and read-back using synthetic archives, some deliberately corrupted."""

import gzip
import hashlib
import uuid
import zlib

import pytest
from pyspark.sql import functions as F

from lotwatch.llm import archive_files
from lotwatch.llm.arc import read_arc
from lotwatch.llm.archive_files import write_gzip_members
from lotwatch.llm.warc import UNKNOWN_DATE, convert_arc, read_warc, resolve_revisits
from tests.support import collect_rows, collect_sorted_values

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"
# Every byte value, followed by lines that resemble record headers.
PAYLOAD = (
    bytes(range(256))
    + b"\nhttp://decoy.example/ 0.0.0.0 19990101000000 text/html 5\n\r\n\r\nWARC/1.1\r\n"
)


def record(line: str, block: bytes) -> bytes:
    return f"{line} {len(block)}\n".encode() + block + b"\n"


def make_capture_record(
    name: str, payload: bytes, date: str = "19990304050607", header_suffix: str = ""
) -> bytes:
    return record(
        f"http://a.example/{name} 192.0.2.1 {date} text/html{header_suffix}",
        HTTP_HEADER + payload,
    )


ARC_V1_HEADER = record(
    "filedesc://old.arc 0.0.0.0 19990101000000 text/plain",
    b"1 0 Test\nURL IP-address\n",
)
ARC_V2_HEADER = record(
    "filedesc://new.arc 0.0.0.0 20010101000000 text/plain 200 - - 0 new.arc",
    b"2 0 Test\nURL\n",
)


def split_gzip_members(data: bytes) -> list[bytes]:
    members = []
    while data:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(data))
        assert decompressor.eof
        data = decompressor.unused_data
    return members


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    root = tmp_path_factory.mktemp("archives")
    (root / "arc").mkdir()
    v1_records = [
        ARC_V1_HEADER,
        make_capture_record("later", PAYLOAD),
        make_capture_record("a b", b"", "19990304"),
    ]
    v1_records += [make_capture_record("never", b"", "19991399000000")]
    v1_records += [
        make_capture_record(f"{size}-{n}", b"x" * size, f"200{n}0101000000")
        for size in (99, 100)
        for n in (1, 2)
    ]
    v1_records += [record("dns:a.example 192.0.2.9 19990304050607 text/dns", PAYLOAD)]
    v2_records = [
        ARC_V2_HEADER,
        make_capture_record(
            "first",
            PAYLOAD,
            "19980101000000",
            "; charset=x 302 abc http://b.example/ 99 new.arc",
        ),
    ]
    (root / "arc" / "old.arc").write_bytes(b"".join(v1_records))
    (root / "arc" / "new.arc.gz").write_bytes(b"".join(map(gzip.compress, v2_records)))
    (root / "arc" / "empty.arc").touch()
    return root


@pytest.fixture(scope="module")
def converted(spark, folder):
    return collect_rows(convert_arc(spark, f"{folder}/arc", f"{folder}/warc"))


def test_parses_headers_according_to_arc_version(spark, folder):
    records = read_arc(spark, f"{folder}/arc").filter("url RLIKE 'first|later'")
    assert collect_sorted_values(
        records,
        "version",
        "offset",
        "content_type",
        "status",
        "location",
        "http_head",
        "payload",
    ) == [
        (1, len(ARC_V1_HEADER), "text/html", None, None, HTTP_HEADER, PAYLOAD),
        (
            2,
            len(ARC_V2_HEADER),
            "text/html; charset=x",
            "302",
            "http://b.example/",
            HTTP_HEADER,
            PAYLOAD,
        ),
    ]


@pytest.mark.parametrize("pattern", ["", "/a b%20/one.arc.gz", "/a*/*.gz"])
def test_streams_archive_exceeding_binary_file_limit(spark, tmp_path, pattern):
    (tmp_path / "a b%20").mkdir()
    captures = [
        gzip.compress(make_capture_record(str(n), bytes([n]) * 1_000_000), 0)
        for n in range(10)
    ]
    (tmp_path / "a b%20" / "one.arc.gz").write_bytes(b"".join(captures))
    session = spark.newSession()
    session.conf.set("spark.sql.sources.binaryFile.maxLength", "1000")
    digests = read_arc(session, f"file://{tmp_path}{pattern}").select(
        F.md5("payload").alias("md5")
    )
    assert collect_sorted_values(digests, "md5") == sorted(
        hashlib.md5(bytes([n]) * 1_000_000).hexdigest() for n in range(10)
    )


def test_spark_reader_fallback_matches_streamed_read(spark, folder, monkeypatch):
    streamed = read_arc(spark, f"{folder}/arc")
    monkeypatch.setattr(archive_files, "STREAMED_SCHEMES", ())
    assert collect_sorted_values(
        read_arc(spark, f"{folder}/arc"), *streamed.columns
    ) == collect_sorted_values(streamed, *streamed.columns)


def test_conversion_derives_record_types_dates_and_revisits(converted):
    by_name = {
        (row["url"] or "").removeprefix("http://a.example/"): row for row in converted
    }
    assert {
        name: row["record_type"]
        for name, row in by_name.items()
        if row["record_type"] != "response"
    } == {
        "": "warcinfo",
        "dns:a.example": "resource",
        "later": "revisit",
        "100-2": "revisit",
    }
    assert [by_name[name]["date"] for name in ("later", "a%20b", "never")] == [
        "1999-03-04T05:06:07Z",
        "1999-03-04T00:00:00Z",
        UNKNOWN_DATE,
    ]
    original = by_name["first"]
    revisit = by_name["later"]
    assert (revisit["refers_to"], revisit["refers_to_date"]) == (
        original["record_id"],
        original["date"],
    )
    assert (original["payload"], revisit["payload"], revisit["http_head"]) == (
        PAYLOAD,
        b"",
        HTTP_HEADER,
    )
    assert (
        original["payload_digest"]
        == revisit["payload_digest"]
        == f"sha256:{hashlib.sha256(PAYLOAD).hexdigest()}"
    )
    assert len(converted) == 11
    assert not any(row["problem"] for row in converted)


def test_record_ids_are_name_based_uuids(converted, folder):
    record_ids = {row["record_id"] for row in converted}
    assert len(record_ids) == len(converted)
    assert (
        f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'file:{folder}/arc/old.arc#0').urn}>"
        in record_ids
    )


def test_writes_one_valid_record_per_gzip_member(converted, folder):
    records = [
        member
        for path in folder.glob("warc/*.warc.gz")
        for member in split_gzip_members(path.read_bytes())
    ]
    assert len(records) == len(converted)
    for member in records:
        header, _, body = member.partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert (version, body[int(fields["Content-Length"]) :]) == (
            "WARC/1.1",
            b"\r\n\r\n",
        )
        assert (
            fields["WARC-Block-Digest"]
            == f"sha256:{hashlib.sha256(body[:-4]).hexdigest()}"
        )


def test_writes_record_over_16_mb_without_truncation(spark, tmp_path):
    write_gzip_members(
        spark.range(2, numPartitions=1),
        F.expr("binary(repeat('x', 1 + id * 17e6))"),
        f"{tmp_path}/out",
        "x",
    )
    (path,) = tmp_path.glob("out/*.x.gz")
    assert [len(member) for member in split_gzip_members(path.read_bytes())] == [
        1,
        17_000_001,
        0,
    ]


def test_reports_corruption_and_preserves_valid_records(spark, tmp_path):
    (tmp_path / "arc").mkdir()
    valid_arc = ARC_V1_HEADER + make_capture_record("one", b"1")
    (tmp_path / "arc" / "noise.arc").write_bytes(
        valid_arc + b"\xff noise\nmore noise\n" + make_capture_record("two", b"2")
    )
    (tmp_path / "arc" / "boasting.arc").write_bytes(
        valid_arc + b"http://a.example/ - 19990101 text/html 99999999999999\n"
    )
    (tmp_path / "arc" / "cut.arc.gz").write_bytes(
        gzip.compress(valid_arc) + gzip.compress(make_capture_record("x", PAYLOAD))[:99]
    )
    records = convert_arc(spark, f"{tmp_path}/arc", f"{tmp_path}/warc")
    assert (
        collect_sorted_values(records, "record_type")
        == ["metadata"] * 3 + ["response"] * 4 + ["warcinfo"] * 3
    )


def test_detects_modified_or_truncated_warc_records(spark, converted, folder, tmp_path):
    content = b"".join(
        gzip.decompress(path.read_bytes()) for path in folder.glob("warc/*.warc.gz")
    )
    (tmp_path / "plain.warc").write_bytes(
        content.replace(b"1 0 Test", b"1 0 Tost") + b"WARC/1.0\r\nWARC-Type: respo"
    )
    assert collect_sorted_values(
        read_warc(spark, str(tmp_path)).filter("problem IS NOT NULL"), "problem"
    ) == [
        "a record states no length",
        "the block doesn't match its digest",
    ]


def test_empty_input_directory_returns_no_records(spark, tmp_path):
    (tmp_path / "arc").mkdir()
    assert convert_arc(spark, f"{tmp_path}/arc", f"{tmp_path}/warc").collect() == []


def test_resolved_revisits_match_brute_force_payload_comparison(spark, tmp_path):
    payloads = [PAYLOAD[n % 3 :][: 97 + n % 7] for n in range(60)]
    (tmp_path / "pages.arc").write_bytes(
        ARC_V1_HEADER
        + b"".join(
            make_capture_record(str(n), payload) for n, payload in enumerate(payloads)
        )
    )
    expected = []
    for index, payload in enumerate(payloads):
        original_index = payloads.index(payload) if len(payload) >= 100 else index
        type_and_reference = (
            ("response", None)
            if original_index == index
            else ("revisit", original_index)
        )
        expected.append(
            (
                index,
                len(payload),
                hashlib.sha256(payload).hexdigest(),
                *type_and_reference,
            )
        )
    key = F.substring_index("url", "/", -1).try_cast("int")
    resolved = resolve_revisits(
        convert_arc(spark, f"{tmp_path}/pages.arc", f"{tmp_path}/warc", precedence=key),
        key,
    )
    assert collect_sorted_values(resolved, *resolved.columns) == expected
