"""Readings repaired by names that are alike."""

from __future__ import annotations

import tempfile

import pytest
from gridmeter.operators import repair


def test_names_are_repaired_only_if_one_fits(spark):
    # All names are made up for the test.
    names = spark.createDataFrame(
        [("Á", 1, False), ("Bær", 2, False), ("BÆR", 3, False), ("Straße", None, True), ("á ", None, True)],
        "heiti string, station_id long, is_owner boolean",
    )
    rows = [
        (1, " Á\t", " INNMÖTUN", "á", "STRASSE"),
        (2, "bær", "Framleiðsla ", "Á", None),
        (3, "BÆR", "other", "x", ""),
    ]
    readings = spark.createDataFrame(
        rows, "id long, eining_heiti string, tegund_maelingar string, sendandi_maelingar string, notandi_heiti string"
    )
    found = {r.id: tuple(r)[1:] for r in repair.repaired_readings(readings, names).collect()}
    assert found == {
        1: ("Á", "Innmötun", "Á", "Straße"),
        2: ("bær", "Framleiðsla", "á ", None),
        3: ("BÆR", "other", "x", ""),
    }
