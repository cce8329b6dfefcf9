"""Manifest text files read into numbered lines and resolved against landings.

The manifest contents below are made up for the test."""

from __future__ import annotations

import datetime
import os
import tempfile

from callsift.operators.landing import manifest_entries
from callsift.sources.manifests import read_manifests


def test_manifest_lines_and_entries(spark):
    folder = tempfile.mkdtemp(prefix="run-manifest-")
    path = os.path.join(folder, "manifest_feed01_2024-03-02.txt")
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("https://x.invalid/a.csv\r\n  https://x.invalid/b.csv  \r\n\r\nhttps://x.invalid/a.csv\r\n")
    lines = read_manifests(spark, folder)
    got = [(r["line_no"], r["line"]) for r in lines.orderBy("line_no").collect()]
    assert got == [
        (1, "https://x.invalid/a.csv\r"),
        (2, "  https://x.invalid/b.csv  \r"),
        (3, "\r"),
        (4, "https://x.invalid/a.csv\r"),
    ]
    assert {r["batch_date"] for r in lines.collect()} == {datetime.date(2024, 3, 2)}
    landed = spark.createDataFrame(
        [(1, "landing/2024-03-02/a.csv", datetime.date(2024, 3, 2), datetime.datetime(2024, 3, 2), 1, "h", "https://x.invalid/a.csv")],
        "file_id bigint, source_path string, batch_date date, landed_at timestamp, size_bytes bigint, header_line string, source_url string",
    )
    entries = {r["entry"]: (r["first_line_no"], r["lines"], r["landed"]) for r in manifest_entries(lines, landed).collect()}
    assert entries == {"https://x.invalid/a.csv": (1, 2, True), "https://x.invalid/b.csv": (2, 1, False)}
