"""JDBC option building (no database is started in tests)."""

from __future__ import annotations

from gridmeter.schemas import METER_READINGS
from gridmeter.sources import jdbc


def test_custom_schema_lists_declared_types():
    text = jdbc.custom_schema(METER_READINGS)
    assert text.startswith("id BIGINT, eining_heiti STRING")
    assert "timi TIMESTAMP_NTZ" in text and "gildi_kwh DOUBLE" in text


def test_range_partitioned_read_options():
    # Made-up connection settings for the test.
    opts = jdbc.read_options("jdbc:postgresql://db/metering", "meter_readings", {"user": "reader"}, (1, 1000), 8)
    assert opts["partitionColumn"] == "id"
    assert (opts["lowerBound"], opts["upperBound"], opts["numPartitions"]) == ("1", "1001", "8")
    assert opts["user"] == "reader" and "customSchema" in opts


def test_small_or_empty_tables_are_not_over_split():
    assert jdbc.read_options("jdbc:x", "plant_units", bounds=(5, 7), num_partitions=64)["numPartitions"] == "3"
    assert "partitionColumn" not in jdbc.read_options("jdbc:x", "plant_units", bounds=(None, None))
