import base64
import gzip
import hashlib
from datetime import datetime
from pathlib import Path

from slotcast.llm import warc
from slotcast.llm.queries import archived_pages
from slotcast.session import create_small_dataframe
from tests.llm import corpus
from tests.support import bag, rows_of

NOON = datetime(2026, 3, 1, 12)


def expected_captures(pages: list[tuple], min_revisit_bytes: int = 0) -> list[tuple]:
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    rows = []
    for page_id, payload in payloads:
        canonical_id = max(
            (
                other_id
                for other_id, other_payload in payloads
                if other_payload == payload and other_id is not None
            ),
            default=None,
        )
        type_and_ref = (
            ("revisit", canonical_id)
            if page_id != canonical_id and len(payload) >= min_revisit_bytes
            else ("response", None)
        )
        rows.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_ref,
            )
        )
    return rows


def round_trip(spark, pages: list[tuple], output_dir: Path, **options):
    pages_df = corpus.documents(spark, pages, "page_id long, url string, html string")
    warc.normalise_archives(
        warc.write_archives(pages_df, f"{output_dir}/streams", NOON, **options),
        f"{output_dir}/members",
    )
    return warc.read_records(warc.read_index(spark, f"{output_dir}/members"))


def test_edge_case_pages_round_trip_exactly(spark, tmp_path):
    pages = [
        (page_id, f"http://example.org/{page_id}", html)
        for page_id, html in corpus.make_edge_case_documents()
    ]
    # Synthetic values that mimic a WARC record boundary and an injected header.
    pages += [(1, None, "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n")]
    pages += [(2, "http://é/\r\nPage-ID: 3", "x"), (4, "", "x")]
    records_df = round_trip(spark, pages, tmp_path, file_bytes=2000)
    expected = expected_captures(pages)
    assert bag(warc.list_captures(records_df)) == bag(expected)
    expected_payloads = [
        (html or "").encode() if row[3] == "response" else b""
        for (_, _, html), row in zip(pages, expected)
    ]
    assert bag(records_df.select("payload")) == bag(zip(expected_payloads))


def test_small_payloads_are_never_revisits(spark, tmp_path):
    pages = [(1, "a", "tiny"), (2, "b", "tiny"), (3, "c", "large"), (4, "d", "large")]
    captures_df = warc.list_captures(
        round_trip(spark, pages, tmp_path, min_revisit_bytes=5)
    )
    assert bag(captures_df) == bag(expected_captures(pages, 5))


def test_skewed_payload_join_returns_expected_captures(spark, tmp_path, tiny_parts):
    pages = [
        (
            page_id,
            f"http://example.org/{page_id}",
            "same" if page_id % 4 else str(page_id),
        )
        for page_id in range(40)
    ]
    assert bag(warc.list_captures(round_trip(spark, pages, tmp_path))) == bag(
        expected_captures(pages)
    )


def test_empty_input_yields_no_records(spark, tmp_path):
    assert warc.list_captures(round_trip(spark, [], tmp_path)).count() == 0


def test_normalises_external_archives_to_one_gzip_member_per_record_and_reports_corruption(
    spark, tmp_path
):
    blocks = [
        " ".join(corpus.make_random_words(count, count)).encode()
        for count in (0, 10, 200_000, 5)
    ]
    header = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n urn:x\r\ncontent-length: %d\r\n\r\n"
    records = [header % len(block) + block + b"\r\n\r\n" for block in blocks]
    valid_archive = gzip.compress(b"".join(records))
    # The last three files are intentionally corrupt.
    contents = {
        "whole": valid_archive,
        "empty": b"",
        "cut": valid_archive[:-200_000],
        "plain": b"x",
        "other": gzip.compress(b"x"),
    }
    for name, content in contents.items():
        (tmp_path / f"{name}.warc.gz").write_bytes(content)
    paths = [(f"{tmp_path}/{name}.warc.gz",) for name in [*contents, "whole"]]
    sources_df = create_small_dataframe(spark, [*paths, (None,)], "archive string")
    output_dir = f"{tmp_path}/members"

    warc.normalise_archives(sources_df, output_dir)
    report = {
        Path(row["source"]).name.split(".")[0]: row
        for row in corpus.records(warc.normalise_archives(sources_df, output_dir))
    }
    assert [report[name]["records"] for name in contents] == [4, 0, 2, 0, 0]
    assert [name for name in contents if report[name]["error"]] == [
        "cut",
        "plain",
        "other",
    ]
    index = sorted(
        rows_of(
            warc.read_index(spark, output_dir).select("archive", "offset", "length")
        )
    )
    for row in report.values():
        content = Path(row["archive"]).read_bytes()
        members = [
            content[offset : offset + length]
            for archive, offset, length in index
            if archive == row["archive"]
        ]
        assert b"".join(members) == content
        assert list(map(gzip.decompress, members)) == records[: row["records"]]


def test_archived_pages_query_matches_reference_on_sample(spark, corpus_dir):
    expected = expected_captures(
        corpus.stored(corpus_dir, "pages", "page_id", "url", "html")
    )
    assert bag(archived_pages(spark, corpus_dir)) == bag(expected)
