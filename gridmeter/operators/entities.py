"""Entity phase of the legacy-to-normalised migration.

Builds the owner, station, power-plant, substation, station-link and
customer tables of the normalised store from the two legacy registers, and
the quarantine of refused register rows with the first rule each breaks.

Names are compared byte-exact.  The owner table holds every distinct
non-null owner name of at most 100 characters from *both* registers, so the
rule "owner name is a known owner" for a register row reduces to "its owner
name is present and short enough"; the owner ids are only needed when the
tables are written (see :mod:`gridmeter.plans.migration`).

Duplicate names are resolved to the smallest id with a ``groupBy(name)``
aggregate joined back, never with a window over the name, so a name shared
by a large share of rows is pre-aggregated map-side instead of landing whole
in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmeter.functions.dates import install_date
from gridmeter.functions.joins import lookup_join
from gridmeter.functions.text import char_length
from gridmeter.schemas import ID_NUMBER_MAX, KIND_MAX, KIND_PLANT, KIND_SUBSTATION, NAME_MAX


def _first_rule(rules: list[tuple[str, Column]]) -> Column:
    """Name of the first rule whose condition holds, else null."""
    expr = None
    for name, cond in reversed(rules):
        expr = F.when(cond, F.lit(name)) if expr is None else F.when(cond, F.lit(name)).otherwise(expr)
    return expr


def _known_owner(column: str) -> Column:
    # Equivalent to membership in the owner table (see module docstring).
    return F.col(column).isNotNull() & (char_length(column) <= NAME_MAX)


# --------------------------------------------------------------------- owners


def owner_names(units: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct non-null owner names of both registers, any length."""
    return (
        units.select(F.col("eigandi").alias("heiti"))
        .unionByName(users.select(F.col("eigandi").alias("heiti")))
        .where(F.col("heiti").isNotNull())
        .distinct()
    )


def owners(units: DataFrame, users: DataFrame) -> DataFrame:
    """The owner table: one row per distinct owner name of at most 100 characters.

    ``id`` is a surrogate key, unique but otherwise arbitrary; it is fixed
    once the table is written and every reference is resolved against the
    written table.
    """
    return owner_table(owner_names(units, users))


def owner_table(names: DataFrame) -> DataFrame:
    """Owner rows ``id, heiti`` from a ``heiti`` column: non-null, at most 100 characters, distinct."""
    names = (
        names.select("heiti")
        .where(F.col("heiti").isNotNull() & (char_length("heiti") <= NAME_MAX))
        .distinct()
    )
    # Sorting within each hash partition of the distinct names makes the
    # ids repeatable for the same input and partition count.
    return names.sortWithinPartitions("heiti").select(F.monotonically_increasing_id().alias("id"), "heiti")


def merge_owner_names(existing: DataFrame, incoming_names: DataFrame) -> DataFrame:
    """Rows to append so that ``existing`` holds every incoming owner name.

    ``incoming_names`` has a ``heiti`` column; nulls and names over 100
    characters are refused, repeats collapse.  Existing names keep their
    ids; each new name gets an id above every id in use, so an id is never
    reused.  Appending the result is idempotent: a second merge of the same
    names returns no rows.
    """
    new = (
        incoming_names.select("heiti")
        .where(F.col("heiti").isNotNull() & (char_length("heiti") <= NAME_MAX))
        .distinct()
        .join(existing.select("heiti"), "heiti", "left_anti")
    )
    top = existing.agg(F.max("id").alias("top")).first()["top"]
    start = 0 if top is None else int(top) + 1
    return new.select((F.lit(start) + F.monotonically_increasing_id()).alias("id"), "heiti")


# ------------------------------------------------------------------- stations


def install_dates(units: DataFrame) -> DataFrame:
    """Install date of each unit; ``valid`` tells whether it exists."""
    d = install_date("ar_uppsett", "manudir_uppsett", "dagur_uppsett")
    return units.select(
        F.col("id").alias("unit_id"),
        d.alias("uppsetning"),
        d.isNotNull().alias("valid"),
    )


def unit_checks(units: DataFrame) -> DataFrame:
    """Every unit with its install date and the first station rule it breaks.

    A frame that already carries these checks is returned unchanged, so a
    job can stage the checks once and pass them wherever the unit register
    is expected.
    """
    if {"reason", "uppsetning"} <= set(units.columns):
        return units
    d = install_date("ar_uppsett", "manudir_uppsett", "dagur_uppsett")
    rules = [
        ("name_length", char_length("heiti") > NAME_MAX),
        ("kind_null", F.col("tegund_stod").isNull()),
        ("kind_length", char_length("tegund_stod") > KIND_MAX),
        ("owner_unknown", ~_known_owner("eigandi")),
        ("install_date", d.isNull()),
        ("coordinates", F.col("x_hnit").isNull() | F.col("y_hnit").isNull()),
    ]
    return units.select(
        "id",
        "heiti",
        "tegund",
        "tegund_stod",
        "eigandi",
        "x_hnit",
        "y_hnit",
        "tengd_stod",
        d.alias("uppsetning"),
        _first_rule(rules).alias("reason"),
    )


def accepted_units(units: DataFrame) -> DataFrame:
    """Units that become stations, with their raw kind and link name."""
    return unit_checks(units).where(F.col("reason").isNull()).drop("reason")


def stations(units: DataFrame) -> DataFrame:
    """The normalised station table (one row per accepted unit)."""
    return accepted_units(units).select(
        F.col("id").alias("unit_id"),
        "heiti",
        "tegund_stod",
        F.col("eigandi").alias("owner_name"),
        "uppsetning",
        "x_hnit",
        "y_hnit",
        F.when(F.col("tegund").isin(KIND_PLANT, KIND_SUBSTATION), F.col("tegund")).alias("kind"),
    )


def power_plants(units: DataFrame) -> DataFrame:
    """Accepted stations whose own kind is exactly ``virkjun``."""
    return (
        accepted_units(units)
        .where(F.col("tegund") == F.lit(KIND_PLANT))
        .select(F.col("id").alias("unit_id"), "heiti")
    )


def substations(units: DataFrame) -> DataFrame:
    """Accepted stations whose own kind is exactly ``stod``."""
    return (
        accepted_units(units)
        .where(F.col("tegund") == F.lit(KIND_SUBSTATION))
        .select(F.col("id").alias("unit_id"), "heiti")
    )


def station_directory(units: DataFrame) -> DataFrame:
    """Name lookup of accepted stations: the smallest unit id per name and its kind.

    Columns ``heiti, station_id, station_kind`` (the raw ``tegund`` of the
    chosen unit).  ``min_by`` keeps the lookup a single partial aggregate.
    """
    return (
        accepted_units(units)
        .groupBy("heiti")
        .agg(
            F.min("id").alias("station_id"),
            F.min_by("tegund", "id").alias("station_kind"),
        )
    )


def resolved_links(units: DataFrame, unit_bound: int | None = None) -> DataFrame:
    """Each accepted station with a link name, resolved to the target station.

    Columns ``unit_id, linked_unit_id, linked_name``; ``linked_unit_id`` is
    null when no accepted station has that name.  Self-links are kept here.
    """
    targets = station_directory(units).select(
        F.col("heiti").alias("tengd_stod"),
        F.col("station_id").alias("linked_unit_id"),
    )
    links = accepted_units(units).where(F.col("tengd_stod").isNotNull())
    return lookup_join(links, targets, "tengd_stod", "left", unit_bound).select(
        F.col("id").alias("unit_id"),
        "heiti",
        "linked_unit_id",
        F.col("tengd_stod").alias("linked_name"),
    )


def station_links(units: DataFrame, unit_bound: int | None = None) -> DataFrame:
    """Links to an existing other station (self-links break the no-self-link rule)."""
    return resolved_links(units, unit_bound).where(
        F.col("linked_unit_id").isNotNull() & (F.col("linked_unit_id") != F.col("unit_id"))
    ).select("unit_id", "linked_unit_id", "linked_name")


# ------------------------------------------------------------------ customers


def _first_ids(users: DataFrame, column: str, alias: str) -> DataFrame:
    return users.groupBy(column).agg(F.min("id").alias(alias))


def customer_checks(users: DataFrame, user_bound: int | None = None) -> DataFrame:
    """Every legacy customer with the first customer rule it breaks.

    A frame that already carries the check is returned unchanged (see
    :func:`unit_checks`).
    """
    if "reason" in users.columns:
        return users
    checked = lookup_join(users, _first_ids(users, "heiti", "first_name_id"), "heiti", "left", user_bound)
    checked = lookup_join(
        checked, _first_ids(users, "kennitala", "first_number_id"), "kennitala", "left", user_bound
    )
    rules = [
        ("name_length", char_length("heiti") > NAME_MAX),
        ("name_repeated", F.col("first_name_id") < F.col("id")),
        ("id_number_length", char_length("kennitala") > ID_NUMBER_MAX),
        ("id_number_repeated", F.col("first_number_id") < F.col("id")),
        ("owner_unknown", ~_known_owner("eigandi")),
        ("year_null", F.col("ar_stofnad").isNull()),
        ("coordinates", F.col("x_hnit").isNull() | F.col("y_hnit").isNull()),
    ]
    return checked.select(
        "id",
        "heiti",
        "kennitala",
        "eigandi",
        "ar_stofnad",
        "x_hnit",
        "y_hnit",
        _first_rule(rules).alias("reason"),
    )


def customers(users: DataFrame, user_bound: int | None = None) -> DataFrame:
    """The normalised customer table (one row per accepted legacy customer)."""
    return (
        customer_checks(users, user_bound)
        .where(F.col("reason").isNull())
        .select(
            F.col("id").alias("user_id"),
            "heiti",
            "kennitala",
            F.col("eigandi").alias("owner_name"),
            "ar_stofnad",
            "x_hnit",
            "y_hnit",
        )
    )


# ----------------------------------------------------------------- quarantine


def entity_quarantine(
    units: DataFrame,
    users: DataFrame,
    unit_bound: int | None = None,
    user_bound: int | None = None,
) -> DataFrame:
    """Refused owner names, units and customers, each with its first failing rule."""
    long_owners = owner_names(units, users).where(char_length("heiti") > NAME_MAX).select(
        F.lit("owner").alias("source"),
        F.lit(None).cast("bigint").alias("source_id"),
        F.col("heiti").alias("value"),
        F.lit("name_length").alias("reason"),
    )
    refused_units = (
        unit_checks(units)
        .where(F.col("reason").isNotNull())
        .select(F.lit("plant_units").alias("source"), F.col("id").alias("source_id"), F.col("heiti").alias("value"), "reason")
    )
    self_links = (
        resolved_links(units, unit_bound)
        .where(F.col("linked_unit_id") == F.col("unit_id"))
        .select(
            F.lit("plant_units").alias("source"),
            F.col("unit_id").alias("source_id"),
            F.col("heiti").alias("value"),
            F.lit("self_link").alias("reason"),
        )
    )
    refused_users = (
        customer_checks(users, user_bound)
        .where(F.col("reason").isNotNull())
        .select(F.lit("registered_users").alias("source"), F.col("id").alias("source_id"), F.col("heiti").alias("value"), "reason")
    )
    return long_owners.unionByName(refused_units).unionByName(self_links).unionByName(refused_users)


# ------------------------------------------------------------- relations


def stations_wide(units: DataFrame, unit_bound: int | None = None) -> DataFrame:
    """Accepted stations with owner, subtype and resolved link, one row each."""
    s = accepted_units(units).select(
        F.col("id").alias("unit_id"),
        "heiti",
        "tegund_stod",
        F.col("eigandi").alias("owner_name"),
        "uppsetning",
        F.when(F.col("tegund") == F.lit(KIND_PLANT), F.lit("power_plant"))
        .when(F.col("tegund") == F.lit(KIND_SUBSTATION), F.lit("substation"))
        .alias("subtype"),
    )
    return lookup_join(s, station_links(units, unit_bound), "unit_id", "left", unit_bound)


def owner_relations(units: DataFrame, users: DataFrame, user_bound: int | None = None) -> DataFrame:
    """Per owner of the owner table: counts of its stations, plants, substations and customers."""
    per_station = accepted_units(units).groupBy(F.col("eigandi").alias("heiti")).agg(
        F.count(F.lit(1)).alias("stations"),
        F.count_if(F.col("tegund") == F.lit(KIND_PLANT)).alias("power_plants"),
        F.count_if(F.col("tegund") == F.lit(KIND_SUBSTATION)).alias("substations"),
    )
    per_customer = customers(users, user_bound).groupBy(F.col("owner_name").alias("heiti")).agg(
        F.count(F.lit(1)).alias("customers")
    )
    names = owners(units, users).select("heiti")
    joined = names.join(per_station, "heiti", "left").join(per_customer, "heiti", "left")
    return joined.select(
        F.col("heiti").alias("owner_name"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("stations", "power_plants", "substations", "customers")],
    )


# DuckDB SQL stating what the entity jobs return, over views named after the
# tables; tests compare the jobs with it.  Owner ids are arbitrary, so the
# owner queries are checked on names only.
_OWNERS_CTE = """
owner_names AS (
  SELECT DISTINCT eigandi AS heiti
  FROM (SELECT eigandi FROM plant_units UNION ALL SELECT eigandi FROM registered_users)
  WHERE eigandi IS NOT NULL AND length(eigandi) <= 100
)"""

_UNITS_CTE = """
units_dated AS (
  SELECT *,
         CASE WHEN ar_uppsett BETWEEN 1 AND 9999
              THEN try(make_date(ar_uppsett, coalesce(nullif(manudir_uppsett, 0), 1), coalesce(nullif(dagur_uppsett, 0), 1)))
         END AS install_day
  FROM plant_units
),
units_checked AS (
  SELECT *,
         CASE WHEN length(heiti) > 100 THEN 'name_length'
              WHEN tegund_stod IS NULL THEN 'kind_null'
              WHEN length(tegund_stod) > 100 THEN 'kind_length'
              WHEN eigandi IS NULL OR eigandi NOT IN (SELECT heiti FROM owner_names) THEN 'owner_unknown'
              WHEN install_day IS NULL THEN 'install_date'
              WHEN x_hnit IS NULL OR y_hnit IS NULL THEN 'coordinates'
         END AS reason
  FROM units_dated
),
accepted AS (SELECT * FROM units_checked WHERE reason IS NULL),
link_targets AS (SELECT heiti, min(id) AS target_id FROM accepted GROUP BY heiti),
resolved_links AS (
  SELECT a.id AS unit_id, a.heiti, t.target_id AS linked_unit_id, a.tengd_stod AS linked_name
  FROM accepted a JOIN link_targets t ON t.heiti = a.tengd_stod
)"""

_CUSTOMERS_CTE = """
customers_checked AS (
  SELECT *,
         CASE WHEN length(heiti) > 100 THEN 'name_length'
              WHEN min(id) OVER (PARTITION BY heiti) < id THEN 'name_repeated'
              WHEN length(kennitala) > 10 THEN 'id_number_length'
              WHEN min(id) OVER (PARTITION BY kennitala) < id THEN 'id_number_repeated'
              WHEN eigandi IS NULL OR eigandi NOT IN (SELECT heiti FROM owner_names) THEN 'owner_unknown'
              WHEN ar_stofnad IS NULL THEN 'year_null'
              WHEN x_hnit IS NULL OR y_hnit IS NULL THEN 'coordinates'
         END AS reason
  FROM registered_users
)"""

OWNER_NAMES_SQL = "WITH" + _OWNERS_CTE + "\nSELECT heiti FROM owner_names"

STATION_INSTALL_DATE_SQL = (
    "WITH" + _OWNERS_CTE + "," + _UNITS_CTE
    + "\nSELECT id AS unit_id, install_day AS uppsetning, install_day IS NOT NULL AS valid FROM units_dated"
)

STATIONS_SQL = (
    "WITH" + _OWNERS_CTE + "," + _UNITS_CTE
    + """
SELECT id AS unit_id, heiti, tegund_stod, eigandi AS owner_name, install_day AS uppsetning, x_hnit, y_hnit,
       CASE WHEN tegund IN ('virkjun', 'stod') THEN tegund END AS kind
FROM accepted"""
)

POWER_PLANTS_SQL = (
    "WITH" + _OWNERS_CTE + "," + _UNITS_CTE
    + "\nSELECT id AS unit_id, heiti FROM accepted WHERE tegund = 'virkjun'"
)

SUBSTATIONS_SQL = (
    "WITH" + _OWNERS_CTE + "," + _UNITS_CTE
    + "\nSELECT id AS unit_id, heiti FROM accepted WHERE tegund = 'stod'"
)

STATION_LINKS_SQL = (
    "WITH" + _OWNERS_CTE + "," + _UNITS_CTE
    + "\nSELECT unit_id, linked_unit_id, linked_name FROM resolved_links WHERE linked_unit_id <> unit_id"
)

CUSTOMERS_SQL = (
    "WITH" + _OWNERS_CTE + "," + _CUSTOMERS_CTE
    + """
SELECT id AS user_id, heiti, kennitala, eigandi AS owner_name, ar_stofnad, x_hnit, y_hnit
FROM customers_checked WHERE reason IS NULL"""
)

ENTITY_MIGRATION_QUARANTINE_SQL = (
    "WITH" + _OWNERS_CTE + "," + _UNITS_CTE + "," + _CUSTOMERS_CTE
    + """
SELECT 'owner' AS source, CAST(NULL AS BIGINT) AS source_id, heiti AS value, 'name_length' AS reason
FROM (SELECT DISTINCT eigandi AS heiti FROM (SELECT eigandi FROM plant_units UNION ALL SELECT eigandi FROM registered_users))
WHERE heiti IS NOT NULL AND length(heiti) > 100
UNION ALL
SELECT 'plant_units', id, heiti, reason FROM units_checked WHERE reason IS NOT NULL
UNION ALL
SELECT 'plant_units', unit_id, heiti, 'self_link' FROM resolved_links WHERE linked_unit_id = unit_id
UNION ALL
SELECT 'registered_users', id, heiti, reason FROM customers_checked WHERE reason IS NOT NULL"""
)

STATIONS_WIDE_SQL = (
    "WITH" + _OWNERS_CTE + "," + _UNITS_CTE
    + """
SELECT a.id AS unit_id, a.heiti, a.tegund_stod, a.eigandi AS owner_name, a.install_day AS uppsetning,
       CASE a.tegund WHEN 'virkjun' THEN 'power_plant' WHEN 'stod' THEN 'substation' END AS subtype,
       l.linked_unit_id, l.linked_name
FROM accepted a
LEFT JOIN (SELECT * FROM resolved_links WHERE linked_unit_id <> unit_id) l ON l.unit_id = a.id"""
)

OWNER_RELATIONS_SQL = (
    "WITH" + _OWNERS_CTE + "," + _UNITS_CTE + "," + _CUSTOMERS_CTE
    + """
SELECT o.heiti AS owner_name,
       CAST((SELECT count(*) FROM accepted a WHERE a.eigandi = o.heiti) AS BIGINT) AS stations,
       CAST((SELECT count(*) FROM accepted a WHERE a.eigandi = o.heiti AND a.tegund = 'virkjun') AS BIGINT) AS power_plants,
       CAST((SELECT count(*) FROM accepted a WHERE a.eigandi = o.heiti AND a.tegund = 'stod') AS BIGINT) AS substations,
       CAST((SELECT count(*) FROM customers_checked c WHERE c.reason IS NULL AND c.eigandi = o.heiti) AS BIGINT) AS customers
FROM owner_names o"""
)
