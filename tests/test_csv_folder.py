"""Uploads read from a folder of CSV files; all files are made up for the tests."""

from __future__ import annotations

import pathlib
import tempfile

import pytest
from gridmeter.sources.csv_folder import folder_lines, folder_uploads


@pytest.fixture
def folder():
    path = pathlib.Path(tempfile.mkdtemp(prefix="gridmeter-csv-"))
    files = {
        "1-long.csv": "".join(f"líne {i},{'x' * (i % 70)}\n" for i in range(5000)),
        "2-crlf.CSV": "a,b\r\n\r\n1,2\r\n",
        "3-no end.csv": "one\n\ntwo",
        "4-empty.csv": "",
        "5-packed.csv.gz": "plain text\n",
        "notes.csv": "no upload\n",
    }
    for name, text in files.items():
        (path / name).write_text(text, encoding="utf-8", newline="")
    return path, files


@pytest.mark.parametrize("split", ["128m", "10k"])
def test_lines_are_numbered_across_splits(spark, folder, split):
    path, files = folder
    settings = {"spark.sql.files.maxPartitionBytes": split, "spark.sql.files.openCostInBytes": "1k"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = {(r.file_id, r.line_no): r.line for r in folder_lines(spark, str(path)).collect()}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    expected = {}
    for number, name in ((1, "1-long.csv"), (2, "2-crlf.CSV"), (3, "3-no end.csv")):
        lines = files[name].removesuffix("\n").split("\n")
        expected.update({(number, i): line for i, line in enumerate(lines, 1)})
    assert found == expected
    assert {r.file_id: r.file_name for r in folder_uploads(spark, str(path)).collect()} == {
        1: "long.csv", 2: "crlf.CSV", 3: "no end.csv", 4: "empty.csv", 5: "packed.csv.gz"
    }
