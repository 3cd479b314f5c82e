"""The legacy-to-normalised migration as one publishable run.

Entity phase first (owners, stations with owner ids and link ids, the two
subtype tables, customers with owner ids, entity quarantine), then the
measurement phase (base table, the three subtype tables with sender and
customer ids, measurement quarantine).  The entity tables are written into a
new store version; surrogate owner ids are fixed by writing the owner table
first, and every later lookup reads the written tables.  The readings are
classified once and the classification is written as a staging table, so the
five measurement tables are projections of stored rows rather than five
recomputations, and a lost executor costs one stage, not the phase.

The measurement tables are the ones that uploads append to as well (see
:mod:`gridmeter.operators.facts`).  A whole migration replaces the migrated
rows and leaves uploaded ones alone; an incremental one adds the readings that
are new.

With ``strict=True`` a non-empty quarantine fails the run before anything
is published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridmeter.functions.joins import lookup_join
from gridmeter.functions.lineage import materialize_required
from gridmeter.operators import entities, facts, measurements, repair
from gridmeter.plans.store import REPLACED, VersionedStore, counts_frame, new_batch_name
from gridmeter.schemas import METER_READINGS
from gridmeter.sources.tables import Tables

TARGETS = (
    "owners",
    "stations",
    "power_plants",
    "substations",
    "station_links",
    "customers",
    "measurements",
    "withdrawals",
    "feed_ins",
    "productions",
    "entity_quarantine",
    "measurement_quarantine",
)


class MigrationRefused(RuntimeError):
    """Raised in strict mode when any row is refused; nothing is published."""


def _owner_ids(owners: DataFrame, column: str, alias: str) -> DataFrame:
    return owners.select(F.col("heiti").alias(column), F.col("id").alias(alias))


def lasting_owner_ids(store: VersionedStore, names: DataFrame) -> DataFrame:
    """Every owner name that the store has ever published or now gets, with the one id it keeps.

    A name that has left the registers keeps its id too, so no other ever gets it.
    """
    known = store.current() and store.read("owner_ids")
    if not known:
        return entities.owner_table(names)
    return known.unionByName(entities.merge_owner_names(known, names))


def write_entities(store: VersionedStore, version: str, t: Tables) -> dict[str, DataFrame]:
    """Write the entity tables of ``version``; returns them read back.

    The unit and customer rule checks are staged once in the version folder;
    every entity table and the quarantine are projections of the staged rows.
    """
    unit_bound, user_bound = t.row_bound("plant_units"), t.row_bound("registered_users")
    units = store.write(version, "_unit_checks", entities.unit_checks(t.units))
    users = store.write(version, "_customer_checks", entities.customer_checks(t.users, user_bound))
    owner_bound = unit_bound + user_bound
    out: dict[str, DataFrame] = {}
    names = entities.owner_names(units, users)
    ids = store.write(version, "owner_ids", lasting_owner_ids(store, names))
    out["owners"] = store.write(version, "owners", lookup_join(ids, names, "heiti", "left_semi", owner_bound))
    links = entities.station_links(units, unit_bound).select("unit_id", F.col("linked_unit_id").alias("tengd_stod_id"))
    st = lookup_join(
        entities.stations(units), _owner_ids(out["owners"], "owner_name", "eigandi_id"), "owner_name", "left", owner_bound
    )
    st = lookup_join(st, links, "unit_id", "left", unit_bound)
    out["stations"] = store.write(version, "stations", st)
    out["power_plants"] = store.write(version, "power_plants", entities.power_plants(units))
    out["substations"] = store.write(version, "substations", entities.substations(units))
    out["station_links"] = store.write(version, "station_links", entities.station_links(units, unit_bound))
    cu = lookup_join(
        entities.customers(users, user_bound),
        _owner_ids(out["owners"], "owner_name", "eigandi_id"),
        "owner_name",
        "left",
        owner_bound,
    )
    out["customers"] = store.write(version, "customers", cu)
    out["entity_quarantine"] = store.write(
        version, "entity_quarantine", entities.entity_quarantine(units, users, unit_bound, user_bound)
    )
    return out


PARTITIONS = {name: ["year"] for name in facts.SCHEMAS}
MEASUREMENT_TABLES = facts.SCHEMAS | {
    "measurement_quarantine": T.StructType([*METER_READINGS.fields, T.StructField("reason", T.StringType())])
}


def stored_names(store: VersionedStore, version: str | None = None) -> tuple[DataFrame, int]:
    """The directory of the store's own stations and owners, and the most rows it can have."""
    stations, owners = store.read("stations", version), store.read("owners", version)
    return measurements.stored_directory(stations, owners), stations.count() + owners.count()


def measurement_tables(classified: DataFrame) -> dict[str, DataFrame]:
    """The measurement-phase tables of classified readings."""
    none = F.lit(None)
    rows = facts.measurement_rows(measurements.loaded_readings(classified), "kind", file_id=none, line_no=none)
    return facts.measurement_tables(rows) | {"measurement_quarantine": measurements.refused_readings(classified)}


def run_migration(spark: SparkSession, t: Tables, store_root: str, strict: bool = False) -> DataFrame:
    """Migrate everything into a new version of the store and publish it.

    Returns one ``target, row_count`` row per target table.
    """
    store = VersionedStore(spark, store_root)
    version = store.new_version()
    tables = write_entities(store, version, t)
    classified = store.write(
        version, "_classified", measurements.classify_by_names(t.readings, *stored_names(store, version))
    )
    store.write_batch(version, measurement_tables(classified), PARTITIONS, rebalance=False)
    for name, schema in MEASUREMENT_TABLES.items():
        tables[name] = store.read_batch(version, name, schema)
    counts = [(name, tables[name].count()) for name in TARGETS]
    refused = dict(counts)["entity_quarantine"] + dict(counts)["measurement_quarantine"]
    if strict and refused:
        raise MigrationRefused(f"{refused} rows refused; version {version} not published")
    store.publish(version, rows_in=version)
    return counts_frame(spark, counts)


# ----------------------------------------------------------- incremental


def pending_readings(store: VersionedStore, readings: DataFrame) -> DataFrame:
    """Readings that no committed batch has published yet: those whose id is in no published table."""
    if not (store.committed_count("_batches") or store.rows_in()):
        return readings
    base = store.read_batches("measurements", MEASUREMENT_TABLES["measurements"]).where(F.col("file_id").isNull())
    refused = store.read_batches("measurement_quarantine", MEASUREMENT_TABLES["measurement_quarantine"])
    published = base.select("id").unionByName(refused.select("id"))
    # Ids alone are compared; with few left, the readings themselves needn't be shuffled.
    new = store.write(store.new_version(), "_pending_ids", readings.select("id").join(published, "id", "left_anti"))
    return readings.join(new, readings["id"].eqNullSafe(new["id"]), "left_semi")


def add_new_readings(store: VersionedStore, readings: DataFrame, entity_version: str | None = None) -> None:
    """Migrate the readings that the store doesn't hold yet, as one atomically committed batch.

    A reading is published once its batch marker exists; a stopped run's
    batch has none and is ignored, so the next run loads those readings
    again, exactly once.  A run with nothing new writes nothing.
    """
    names, bound = stored_names(store, entity_version)
    pending = pending_readings(store, readings)
    # Parquet takes a fraction of a checkpoint's space.
    classified = store.write(store.new_version(), "_classified", measurements.classify_by_names(pending, names, bound))
    if not classified.isEmpty():
        batch = new_batch_name(store.committed_count("_batches"))
        tables = measurement_tables(classified)
        store.append_batch(batch, tables, partition_by=PARTITIONS, adds_to=store.rows_in(), rebalance=False)


def run_incremental_measurements(
    spark: SparkSession,
    t: Tables,
    store_root: str,
    entity_version: str | None = None,
) -> DataFrame:
    """Migrate only readings not yet published; the migrated rows that each target then holds."""
    store = VersionedStore(spark, store_root)
    add_new_readings(store, t.readings, entity_version)
    counts = []
    for name, schema in MEASUREMENT_TABLES.items():
        rows = store.read_batches(name, schema)
        counts.append((name, (rows.where(F.col("file_id").isNull()) if name in facts.SCHEMAS else rows).count()))
    return counts_frame(spark, counts)


REPAIRS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        *[
            T.StructField(c, T.StringType())
            for c in ("old_status", "new_status", "plant_name", "kind", "sender_name", "customer_name")
        ],
    ]
)


def unlinked_readings(store: VersionedStore) -> DataFrame:
    """Migrated readings that the store refused or holds without a subtype row, as they came, with their ``old_status``."""
    refused = store.read_batches("measurement_quarantine", MEASUREMENT_TABLES["measurement_quarantine"])
    base = store.read_batches("measurements", MEASUREMENT_TABLES["measurements"])
    base = base.where(F.col("file_id").isNull() & F.col("subtype").isNull()).select(
        "id",
        F.col("plant_name").alias("eining_heiti"),
        F.col("maeling_type").alias("tegund_maelingar"),
        F.col("sender_name").alias("sendandi_maelingar"),
        "timi",
        "gildi_kwh",
        F.col("customer_name").alias("notandi_heiti"),
        F.lit("base_only").alias("old_status"),
    )
    return base.unionByName(refused.drop("reason").withColumn("old_status", F.lit("refused")))


def repair_readings(store: VersionedStore) -> DataFrame:
    """Load what only the spelling of names kept out; every reading repaired so far.

    Repaired readings take the place of their base rows and leave the
    quarantine, in one committed batch.
    """
    names, bound = stored_names(store)
    risen = materialize_required(repair.risen_readings(unlinked_readings(store), names, bound))
    if not risen.isEmpty():
        repairs = risen.select(
            "id",
            "old_status",
            F.col("status").alias("new_status"),
            F.col("eining_heiti").alias("plant_name"),
            "kind",
            F.col("sendandi_maelingar").alias("sender_name"),
            F.col("notandi_heiti").alias("customer_name"),
        )
        tables = measurement_tables(risen) | {REPLACED: risen.select("id"), "repairs": repairs}
        # The base rows that are replaced leave the totals.
        base = store.read_batches("measurements", MEASUREMENT_TABLES["measurements"])
        before = facts.monthly_totals(base.join(risen.select("id"), "id", "left_semi"))
        counts = {c: -F.col(c) for c in ("measurements", "total_kwh")}
        tables["monthly_totals"] = tables["monthly_totals"].unionByName(before.withColumns(counts))
        batch = new_batch_name(store.committed_count("_batches"))
        store.append_batch(batch, tables, partition_by=PARTITIONS, adds_to=store.rows_in())
    return store.read_batches("repairs", REPAIRS)


def run_entity_phase(spark: SparkSession, t: Tables, store_root: str) -> str:
    """Write and publish the entity tables alone; returns the published version."""
    store = VersionedStore(spark, store_root)
    version = store.new_version()
    write_entities(store, version, t)
    store.publish(version, rows_in=store.rows_in())
    return version


def _count_sql(target: str, sql: str, where: str = "") -> str:
    return f"SELECT '{target}' AS target, CAST(count(*) AS BIGINT) AS row_count FROM ({sql}) t {where}"


# DuckDB SQL stating the row count per target of a complete migration, built
# from the statements of the single tables.
MIGRATION_COUNTS_SQL = "\nUNION ALL\n".join(
    [
        _count_sql("owners", entities.OWNER_NAMES_SQL),
        _count_sql("stations", entities.STATIONS_SQL),
        _count_sql("power_plants", entities.POWER_PLANTS_SQL),
        _count_sql("substations", entities.SUBSTATIONS_SQL),
        _count_sql("station_links", entities.STATION_LINKS_SQL),
        _count_sql("customers", entities.CUSTOMERS_SQL),
        _count_sql("measurements", measurements.MEASUREMENTS_BASE_SQL),
        _count_sql("withdrawals", measurements.WITHDRAWALS_SQL),
        _count_sql("feed_ins", measurements.FEED_INS_SQL),
        _count_sql("productions", measurements.PRODUCTIONS_SQL),
        _count_sql("entity_quarantine", entities.ENTITY_MIGRATION_QUARANTINE_SQL),
        _count_sql("measurement_quarantine", measurements.MEASUREMENT_MIGRATION_STATUS_SQL, "WHERE status = 'refused'"),
    ]
)

# The measurement targets of an incremental migration that has loaded everything.
INCREMENTAL_COUNTS_SQL = "\nUNION ALL\n".join(
    [
        _count_sql("measurements", measurements.MEASUREMENTS_BASE_SQL),
        _count_sql("withdrawals", measurements.WITHDRAWALS_SQL),
        _count_sql("feed_ins", measurements.FEED_INS_SQL),
        _count_sql("productions", measurements.PRODUCTIONS_SQL),
        _count_sql("measurement_quarantine", measurements.MEASUREMENT_MIGRATION_STATUS_SQL, "WHERE status = 'refused'"),
    ]
)
