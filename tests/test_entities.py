"""Entity phase of the migration against DuckDB SQL and hand-made edge rows."""

from __future__ import annotations

import pytest

from gridmeter import jobs
from gridmeter.operators import entities
from gridmeter.schemas import PLANT_UNITS, REGISTERED_USERS
from tests.oracle import compare, duck, rows_match

CASES = [
    ("station_install_date", entities.STATION_INSTALL_DATE_SQL),
    ("stations", entities.STATIONS_SQL),
    ("power_plants", entities.POWER_PLANTS_SQL),
    ("substations", entities.SUBSTATIONS_SQL),
    ("station_links", entities.STATION_LINKS_SQL),
    ("customers", entities.CUSTOMERS_SQL),
    ("entity_migration_quarantine", entities.ENTITY_MIGRATION_QUARANTINE_SQL),
    ("stations_wide", entities.STATIONS_WIDE_SQL),
    ("owner_relations", entities.OWNER_RELATIONS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
def test_entity_job_matches_sql(spark, sf001, odd_dir, name, sql):
    for d in (sf001, odd_dir):
        assert compare(getattr(jobs, name)(spark, d), d, sql) is None, name


def test_owner_names_and_ids(spark, sf001):
    df = jobs.owners(spark, sf001)
    rows = df.collect()
    assert len({r.id for r in rows}) == len(rows)
    expected = duck(sf001).execute(entities.OWNER_NAMES_SQL).fetchall()
    assert rows_match([(r.heiti,) for r in rows], expected) is None


def test_owner_upsert_keeps_ids_and_is_idempotent(spark, sf001):
    merged = {r.heiti: r.id for r in jobs.owner_upsert(spark, sf001).collect()}
    assert len(set(merged.values())) == len(merged)
    expected = {r[0] for r in duck(sf001).execute(entities.OWNER_NAMES_SQL).fetchall()}
    assert set(merged) == expected


def _units(spark, rows):
    return spark.createDataFrame(rows, PLANT_UNITS)


def test_install_date_rules(spark):
    rows = [
        (1, "a", "virkjun", "k", "o", 2020, 0, None, 1.0, 1.0, None),  # month 0, day null -> 1 Jan
        (2, "b", "virkjun", "k", "o", 2021, 2, 30, 1.0, 1.0, None),  # 30 February
        (3, "c", "virkjun", "k", "o", 2021, 13, 1, 1.0, 1.0, None),  # month 13
        (4, "d", "virkjun", "k", "o", None, 1, 1, 1.0, 1.0, None),  # no year
        (5, "e", "virkjun", "k", "o", 2021, 4, 31, 1.0, 1.0, None),  # 31 April
        (6, "f", "virkjun", "k", "o", -3, 1, 1, 1.0, 1.0, None),  # negative year
    ]
    out = {r.unit_id: (str(r.uppsetning) if r.uppsetning else None, r.valid) for r in entities.install_dates(_units(spark, rows)).collect()}
    assert out == {
        1: ("2020-01-01", True),
        2: (None, False),
        3: (None, False),
        4: (None, False),
        5: (None, False),
        6: (None, False),
    }


def test_duplicate_names_and_self_links(spark):
    rows = [
        (1, "S", "stod", "k", "o", 2000, 1, 1, 1.0, 1.0, "S"),  # links to its own name: self-link
        (2, "S", "stod", "k", "o", 2000, 1, 1, 1.0, 1.0, "S"),  # same name: resolves to unit 1
        (3, "P", "virkjun", "k", "o", 2000, 1, 1, 1.0, 1.0, "S "),  # trailing space: no target
        (4, "Q", "Virkjun", "k", "o", 2000, 1, 1, 1.0, 1.0, "S"),  # neither plant nor substation
        (5, "R", "virkjun", None, "o", 2000, 1, 1, 1.0, 1.0, "S"),  # refused: kind null
    ]
    units = _units(spark, rows)
    links = {(r.unit_id, r.linked_unit_id) for r in entities.station_links(units).collect()}
    assert links == {(2, 1), (4, 1)}
    users = spark.createDataFrame([], REGISTERED_USERS)
    q = {(r.source, r.source_id, r.reason) for r in entities.entity_quarantine(units, users).collect()}
    assert q == {("plant_units", 1, "self_link"), ("plant_units", 5, "kind_null")}
    assert {r.unit_id for r in entities.power_plants(units).collect()} == {3}
    assert {r.unit_id for r in entities.substations(units).collect()} == {1, 2}


def test_customer_rules(spark):
    rows = [
        (1, "A", "0000000001", "A", 2000, 1.0, 1.0),
        (2, "A", "0000000002", "A", 2000, 1.0, 1.0),  # name repeated
        (3, " A", "0000000001", "A", 2000, 1.0, 1.0),  # leading space: new name, number repeated
        (4, "B", "000000-0004", "B", 2000, 1.0, 1.0),  # hyphenated: 11 characters
        (5, "C", "0000000005", "x" * 101, 2000, 1.0, 1.0),  # owner name too long
        (6, "D", "0000000006", "D", None, 1.0, 1.0),  # no year
        (7, "E", "0000000007", "E", 2000, None, 1.0),  # no coordinates
    ]
    users = spark.createDataFrame(rows, REGISTERED_USERS)
    got = {r.id: r.reason for r in entities.customer_checks(users).collect()}
    assert got == {
        1: None,
        2: "name_repeated",
        3: "id_number_repeated",
        4: "id_number_length",
        5: "owner_unknown",
        6: "year_null",
        7: "coordinates",
    }
