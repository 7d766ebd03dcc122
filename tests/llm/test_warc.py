import base64
import gzip
import hashlib
import re
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tests.llm.corpus import EDGE_CASE_TEXTS, random_text
from tests.support import SimulatedCrash, assert_same_rows, collect_sorted_rows
from wattshed.llm import queries
from wattshed.llm.warc import read_warc, write_warc
from wattshed.sinks.folders import HadoopFolder

PAGES_SCHEMA = "page_id long, url string, html string"
# Synthetic pages, a third of which have the same payload.
SAMPLE_PAGES = [
    (n, f"https://example.org/{n}", random_text(60, n if n % 3 else 0))
    for n in range(600)
]


def read_warc_files(path):
    return {
        file.name: file.read_bytes() for file in sorted(Path(path).glob("*.warc.gz"))
    }


def test_sample_round_trip(spark, sample_dir, sample_rows):
    payloads = {
        page_id: html.encode()
        for page_id, html in sorted(sample_rows("pages", "page_id", "html"))
    }
    canonical_ids = {payload: page_id for page_id, payload in payloads.items()}
    expected = [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("response", None)
            if canonical_ids[payload] == page_id
            else ("revisit", canonical_ids[payload])
        )
        for page_id, payload in payloads.items()
    ]
    assert_same_rows(
        collect_sorted_rows(queries.warc_round_trip(spark, sample_dir)), expected
    )


def test_edge_case_payloads_round_trip_byte_for_byte(spark, frame, tmp_path):
    # Synthetic input that mimics WARC record and header delimiters.
    htmls = [
        *EDGE_CASE_TEXTS[2:],
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
        random_text(900_000, 1),
    ]
    rows = [
        (n, "http://é.example/a b\r\nWARC-Type: x", html)
        for n, html in enumerate(htmls)
    ]
    edge_case_rows = [
        (-2, None, None),
        (-1, "u", ""),
        (-1, "v", ""),
        (-3, "w", "one"),
        (-3, "w", "another"),
        (None, "x", "y"),
    ]
    pages_df = frame(
        [(*row, 0) for row in rows + edge_case_rows], f"{PAGES_SCHEMA}, refers_to long"
    )
    path = f"{tmp_path}/with space"
    write_warc(pages_df, path, min_revisit_bytes=1)
    assert_same_rows(
        collect_sorted_rows(
            read_warc(spark, path), "page_id", "url", "payload", "refers_to"
        ),
        [
            *[
                (
                    n,
                    "http://%C3%A9.example/a%20b%0D%0AWARC-Type:%20x",
                    html.encode(),
                    None,
                )
                for n, _, html in rows
            ],
            (-2, "urn:page:-2", b"", None),
            (-1, "v", b"", None),
            (-3, "w", None, 1),
            (-3, "w", b"another", None),
        ],
    )


def test_file_rollover_is_ordered_and_independent_of_partitioning(
    spark, frame, tmp_path
):
    manifest = (
        write_warc(
            frame(SAMPLE_PAGES, PAGES_SCHEMA, 2), f"{tmp_path}/a", file_bytes=50_000
        )
        .orderBy("file_name")
        .collect()
    )
    write_warc(
        frame(SAMPLE_PAGES[::-1], PAGES_SCHEMA, 7), f"{tmp_path}/b", file_bytes=50_000
    )
    files = read_warc_files(tmp_path / "a")
    assert len(files) > 4 and files == read_warc_files(tmp_path / "b")
    assert {entry.file_name: entry.sha256 for entry in manifest} == {
        name: hashlib.sha256(content).hexdigest() for name, content in files.items()
    }
    assert all(
        abs(a.n_bytes - 50_000) < 2000 and a.last_page_id + 1 == b.first_page_id
        for a, b in pairwise(manifest)
    )
    assert {path.name for path in (tmp_path / "a").iterdir()} == {"manifest", *files}

    decompressed = b"".join(map(gzip.decompress, files.values()))
    record_ids = re.findall(rb"WARC-Record-ID: (.*)", decompressed)
    assert [
        int(page_id) for page_id in re.findall(rb"\nPage-ID: (\d+)", decompressed)
    ] == list(range(600))
    assert len(set(record_ids)) == 600 + len(files) and set(
        re.findall(rb"WARC-Refers-To: (.*)", decompressed)
    ) < {*record_ids}
    revisits = collect_sorted_rows(
        read_warc(spark, f"{tmp_path}/a").filter("record_type = 'revisit'"),
        "page_id",
        "refers_to",
    )
    assert_same_rows(revisits, [(n, 597) for n in range(0, 597, 3)])


def test_uncommitted_write_is_invisible_and_committed_write_is_never_overwritten(
    spark, frame, output_dir, monkeypatch
):
    def crash_on_rename(folder, target):
        raise SimulatedCrash

    pages_df = frame(SAMPLE_PAGES[:20], PAGES_SCHEMA)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(HadoopFolder, "rename_to", crash_on_rename)
        write_warc(pages_df, output_dir)
    with pytest.raises(PySparkException, match="PATH_NOT_FOUND"):
        read_warc(spark, output_dir)
    uncommitted_files = read_warc_files(output_dir)
    write_warc(pages_df, output_dir)
    assert (
        read_warc_files(output_dir) == uncommitted_files
        and read_warc(spark, output_dir).count() == 20
    )
    with pytest.raises(FileExistsError):
        write_warc(pages_df, output_dir)


def test_corrupt_record_raises(spark, frame, output_dir):
    write_warc(frame([(1, "u", "payload")], PAGES_SCHEMA), output_dir)
    ((name, content),) = read_warc_files(output_dir).items()
    # Simulate corruption by changing one payload byte.
    Path(output_dir, name).write_bytes(
        gzip.compress(gzip.decompress(content).replace(b"\npayload", b"\npayl0ad"))
    )
    with pytest.raises(PySparkException, match="is damaged"):
        read_warc(spark, output_dir).collect()


def test_empty_input(spark, frame, output_dir):
    assert (
        write_warc(frame([], PAGES_SCHEMA), output_dir).isEmpty()
        and read_warc(spark, output_dir).isEmpty()
    )
