"""Runnable jobs over a folder of tables.

Each function takes a ``SparkSession`` and the folder holding the tables
(``plant_units.parquet``, ``registered_users.parquet``,
``meter_readings.parquet``, ``upload_files.parquet``,
``upload_lines.parquet``) and returns a lazy DataFrame; keyword arguments
carry the job's parameters with their defaults.  Jobs that write (the
migration, the upload replay, the streaming jobs) write below a store folder
given as ``store_dir``, by default a fresh folder under the session's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmeter.functions.timerange import DEFAULT_FROM, DEFAULT_TO
from gridmeter.operators import (
    analytics,
    copies,
    entities,
    graph,
    ingest,
    measurements,
    paging,
    quality,
    reconcile,
    registers,
    reports,
    store_reports,
    test_uploads,
)
from gridmeter.plans import migration
from gridmeter.plans import owners as owner_plans
from gridmeter.plans import uploads as upload_plans
from gridmeter.plans.refresh import refresh_store
from gridmeter.plans.store import VersionedStore, default_root
from gridmeter.sources.tables import Tables
from gridmeter.sources.uploads import measurement_file_check
from gridmeter.streaming import flow as flow_stream
from gridmeter.streaming import uploads as upload_stream

def _tables(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


def _directory_bound(t: Tables) -> int:
    # The name directory holds station names and owner names; owner names
    # come from both registers, so both registers' rows bound it.
    return 2 * t.row_bound("plant_units") + t.row_bound("registered_users")


def _classified(t: Tables) -> DataFrame:
    return measurements.classify_readings(t.readings, t.units, t.users, _directory_bound(t))


# ------------------------------------------------------------ legacy reports


def monthly_energy_flow(spark, data_dir, from_ts=DEFAULT_FROM, to_ts=DEFAULT_TO) -> DataFrame:
    """Energy per plant, month and type over a closed range, from legacy readings."""
    return reports.energy_flow(reports.legacy_named(_tables(spark, data_dir).readings), from_ts, to_ts)


def monthly_company_usage(spark, data_dir, from_ts=DEFAULT_FROM, to_ts=DEFAULT_TO) -> DataFrame:
    """Withdrawn energy per plant, month and customer over a closed range."""
    return reports.company_usage(reports.legacy_named(_tables(spark, data_dir).readings), from_ts, to_ts)


def monthly_plant_losses(spark, data_dir) -> DataFrame:
    """Per plant and month: production, feed-in and withdrawal totals (whole table)."""
    return reports.plant_losses(reports.legacy_named(_tables(spark, data_dir).readings))


def monthly_plant_loss_ratios(spark, data_dir, from_ts=DEFAULT_FROM, to_ts=DEFAULT_TO) -> DataFrame:
    """Average monthly loss ratios per plant over the whole years of the range."""
    return reports.loss_ratios(reports.legacy_named(_tables(spark, data_dir).readings), from_ts, to_ts)


def monthly_plant_loss_ratio_series(spark, data_dir, from_ts=DEFAULT_FROM, to_ts=DEFAULT_TO) -> DataFrame:
    """Per plant-month totals and loss ratios over the whole years of the range."""
    return reports.loss_ratio_series(reports.legacy_named(_tables(spark, data_dir).readings), from_ts, to_ts)


def flow_by_calendar_year(spark, data_dir, year_value=2025) -> DataFrame:
    """The energy-flow report for one calendar year."""
    return reports.energy_flow_for_year(reports.legacy_named(_tables(spark, data_dir).readings), year_value)


def usage_by_calendar_year(spark, data_dir, year_value=2025) -> DataFrame:
    """The company-usage report for one calendar year."""
    return reports.company_usage_for_year(reports.legacy_named(_tables(spark, data_dir).readings), year_value)


def loss_by_calendar_year(spark, data_dir, year_value=2025) -> DataFrame:
    """The loss-ratio report for one calendar year."""
    return reports.loss_ratios_for_year(reports.legacy_named(_tables(spark, data_dir).readings), year_value)


def measurement_browse(
    spark,
    data_dir,
    from_ts="2025-01-01 00:00:00",
    to_ts="2025-01-02 00:00:00",
    eining=None,
    tegund=None,
    limit=1000,
    offset=0,
) -> DataFrame:
    """One page of legacy readings in a time range, ordered by time and id."""
    return reports.browse(_tables(spark, data_dir).readings, from_ts, to_ts, eining, tegund, limit, offset)


def measurement_page_index(spark, data_dir, page_size=1000) -> DataFrame:
    """First and last reading of every page of the measurement listing."""
    return paging.page_index(_tables(spark, data_dir).readings, page_size)


def unit_register(spark, data_dir) -> DataFrame:
    """The legacy unit register as stored."""
    return registers.unit_register(_tables(spark, data_dir).units)


def customer_register(spark, data_dir) -> DataFrame:
    """The legacy customer register as stored."""
    return registers.customer_register(_tables(spark, data_dir).users)


# ------------------------------------------------------------ entity phase


def owners(spark, data_dir) -> DataFrame:
    """The owner table built from both registers."""
    t = _tables(spark, data_dir)
    return entities.owners(t.units, t.users)


def station_install_date(spark, data_dir) -> DataFrame:
    """Install date of every legacy unit."""
    return entities.install_dates(_tables(spark, data_dir).units)


def stations(spark, data_dir) -> DataFrame:
    """The normalised station table."""
    return entities.stations(_tables(spark, data_dir).units)


def power_plants(spark, data_dir) -> DataFrame:
    """Accepted stations that are power plants."""
    return entities.power_plants(_tables(spark, data_dir).units)


def substations(spark, data_dir) -> DataFrame:
    """Accepted stations that are substations."""
    return entities.substations(_tables(spark, data_dir).units)


def station_links(spark, data_dir) -> DataFrame:
    """Resolved links between accepted stations."""
    t = _tables(spark, data_dir)
    return entities.station_links(t.units, t.row_bound("plant_units"))


def customers(spark, data_dir) -> DataFrame:
    """The normalised customer table."""
    t = _tables(spark, data_dir)
    return entities.customers(t.users, t.row_bound("registered_users"))


def entity_migration_quarantine(spark, data_dir) -> DataFrame:
    """Register rows and owner names the entity phase refuses, with the reason."""
    t = _tables(spark, data_dir)
    return entities.entity_quarantine(t.units, t.users, t.row_bound("plant_units"), t.row_bound("registered_users"))


# ------------------------------------------------------- measurement phase


def measurement_migration_status(spark, data_dir) -> DataFrame:
    """Status of every legacy reading in the migration."""
    return measurements.migration_status(_classified(_tables(spark, data_dir)))


def measurements_base(spark, data_dir) -> DataFrame:
    """The normalised base measurement table."""
    return measurements.base_measurements(_classified(_tables(spark, data_dir)))


def withdrawals(spark, data_dir) -> DataFrame:
    """The withdrawal subtype table."""
    return measurements.withdrawals(_classified(_tables(spark, data_dir)))


def feed_ins(spark, data_dir) -> DataFrame:
    """The feed-in subtype table."""
    return measurements.feed_ins(_classified(_tables(spark, data_dir)))


def productions(spark, data_dir) -> DataFrame:
    """The production subtype table."""
    return measurements.productions(_classified(_tables(spark, data_dir)))


def measurements_wide(spark, data_dir) -> DataFrame:
    """Base measurements with subtype, sender and customer in one row."""
    return measurements.measurements_wide(_classified(_tables(spark, data_dir)))


def all_measurements(spark, data_dir) -> DataFrame:
    """The all-measurements view of the normalised store."""
    return measurements.all_measurements(_classified(_tables(spark, data_dir)))


def orphan_measurements(spark, data_dir) -> DataFrame:
    """Base measurements without a subtype row, with the cause."""
    return measurements.orphan_measurements(_classified(_tables(spark, data_dir)))


def substation_monthly_flow(spark, data_dir) -> DataFrame:
    """Feed-in and withdrawal through each substation per month."""
    return measurements.substation_monthly_flow(_classified(_tables(spark, data_dir)))


def substation_loss_ratio(spark, data_dir) -> DataFrame:
    """Share of each substation's monthly feed-in that is not withdrawn from it."""
    return measurements.substation_loss_ratios(_classified(_tables(spark, data_dir)))


def owner_monthly_production(spark, data_dir) -> DataFrame:
    """Energy produced per reporting owner and month."""
    return measurements.owner_monthly_production(_classified(_tables(spark, data_dir)))


def missing_measurement_periods(spark, data_dir) -> DataFrame:
    """Months in which a plant lacks all measurements of a type, as periods."""
    return measurements.missing_periods(measurements.base_measurements(_classified(_tables(spark, data_dir))))


# ------------------------------------------------------- normalised reports


def _normalized(spark, data_dir) -> DataFrame:
    return measurements.normalized_named(_classified(_tables(spark, data_dir)))


def monthly_energy_flow_normalized(spark, data_dir, from_ts=DEFAULT_FROM, to_ts=DEFAULT_TO) -> DataFrame:
    """The flow report over the migrated store."""
    return reports.energy_flow(_normalized(spark, data_dir), from_ts, to_ts)


def monthly_company_usage_normalized(spark, data_dir, from_ts=DEFAULT_FROM, to_ts=DEFAULT_TO) -> DataFrame:
    """The usage report over the migrated withdrawals."""
    return reports.company_usage(_normalized(spark, data_dir), from_ts, to_ts)


def monthly_plant_losses_normalized(spark, data_dir) -> DataFrame:
    """Plant-month totals over the migrated store."""
    return reports.plant_losses(_normalized(spark, data_dir))


def monthly_plant_loss_ratios_normalized(spark, data_dir, from_ts=DEFAULT_FROM, to_ts=DEFAULT_TO) -> DataFrame:
    """Average loss ratios over the migrated store."""
    return reports.loss_ratios(_normalized(spark, data_dir), from_ts, to_ts)


def flow_reconciliation(spark, data_dir, from_ts=DEFAULT_FROM, to_ts=DEFAULT_TO) -> DataFrame:
    """Flow groups where the legacy and normalised reports differ."""
    return reconcile.reconcile_totals(
        monthly_energy_flow(spark, data_dir, from_ts, to_ts),
        monthly_energy_flow_normalized(spark, data_dir, from_ts, to_ts),
        ["power_plant_source", "year", "month", "measurement_type"],
    )


def usage_reconciliation(spark, data_dir, from_ts=DEFAULT_FROM, to_ts=DEFAULT_TO) -> DataFrame:
    """Usage groups where the legacy and normalised reports differ."""
    return reconcile.reconcile_totals(
        monthly_company_usage(spark, data_dir, from_ts, to_ts),
        monthly_company_usage_normalized(spark, data_dir, from_ts, to_ts),
        ["power_plant_source", "year", "month", "customer_name"],
    )


def loss_ratio_reconciliation(spark, data_dir, from_ts=DEFAULT_FROM, to_ts=DEFAULT_TO) -> DataFrame:
    """Plants whose legacy and normalised loss ratios differ."""
    return reconcile.reconcile_ratios(
        monthly_plant_loss_ratios(spark, data_dir, from_ts, to_ts),
        monthly_plant_loss_ratios_normalized(spark, data_dir, from_ts, to_ts),
    )


# ------------------------------------------------------------ data quality


def violations_unique(spark, data_dir) -> DataFrame:
    """Customer names and registration numbers held by several legacy rows."""
    return quality.violations_unique(_tables(spark, data_dir).users)


def violations_not_null(spark, data_dir) -> DataFrame:
    """Legacy nulls where the normalised store requires a value."""
    t = _tables(spark, data_dir)
    return quality.violations_not_null(t.units, t.users, t.readings)


def violations_fk(spark, data_dir) -> DataFrame:
    """Legacy name references to nothing of the right kind."""
    t = _tables(spark, data_dir)
    return quality.violations_fk(t.units, t.users, t.readings, _directory_bound(t))


def violations_check(spark, data_dir) -> DataFrame:
    """Legacy units linked to themselves."""
    t = _tables(spark, data_dir)
    return quality.violations_check(t.units, t.row_bound("plant_units"))


def violations_length(spark, data_dir) -> DataFrame:
    """Legacy text values over the normalised column limits."""
    t = _tables(spark, data_dir)
    return quality.violations_length(t.units, t.users, t.readings)


def duplicate_station_names(spark, data_dir) -> DataFrame:
    """Unit names used by more than one legacy unit."""
    return quality.duplicate_station_names(_tables(spark, data_dir).units)


def repeated_readings(spark, data_dir) -> DataFrame:
    """Legacy readings delivered more than once."""
    return quality.repeated_readings(_tables(spark, data_dir).readings)


def quality_summary(spark, data_dir) -> DataFrame:
    """Finding counts of every quality check over the legacy tables."""
    return quality.quality_summary(
        violations_unique(spark, data_dir),
        violations_not_null(spark, data_dir),
        violations_fk(spark, data_dir),
        violations_check(spark, data_dir),
        violations_length(spark, data_dir),
        duplicate_station_names(spark, data_dir),
        repeated_readings(spark, data_dir),
    )


# ----------------------------------------------------------------- uploads


def _checked(t: Tables) -> DataFrame:
    return measurement_file_check(t.upload_files, t.upload_lines, file_bound=t.row_bound("upload_files"))


def _resolved(t: Tables) -> DataFrame:
    bound = t.row_bound("upload_files")
    records = ingest.csv_records(_checked(t), t.upload_lines, bound)
    return ingest.resolve_records(records, t.units, t.users, _directory_bound(t))


def upload_file_check(spark, data_dir) -> DataFrame:
    """Verdict of every measurement upload by mode, file name and header."""
    return _checked(_tables(spark, data_dir)).select("file_id", "verdict", "records")


def csv_measurements(spark, data_dir) -> DataFrame:
    """Typed records of the accepted measurement uploads."""
    t = _tables(spark, data_dir)
    return ingest.csv_records(_checked(t), t.upload_lines, t.row_bound("upload_files")).drop("line")


def ingest_resolved(spark, data_dir) -> DataFrame:
    """Ingest status of every parsed upload record."""
    return _resolved(_tables(spark, data_dir)).select("file_id", "line_no", "status", "writes_base")


def _summary(spark, data_dir, mode) -> DataFrame:
    t = _tables(spark, data_dir)
    return ingest.mode_summary(_checked(t), _resolved(t), mode, t.row_bound("upload_files"))


def ingest_summary_single(spark, data_dir) -> DataFrame:
    """Per accepted upload, the response in single mode."""
    return _summary(spark, data_dir, "single")


def ingest_summary_bulk(spark, data_dir) -> DataFrame:
    """Per accepted upload, the response in bulk mode."""
    return _summary(spark, data_dir, "bulk")


def ingest_summary_fallback(spark, data_dir) -> DataFrame:
    """Per accepted upload, the response in fallback mode."""
    return _summary(spark, data_dir, "fallback")


def upload_responses(spark, data_dir) -> DataFrame:
    """Response of every measurement upload under its requested mode (no writes)."""
    t = _tables(spark, data_dir)
    return ingest.upload_responses(_checked(t), _resolved(t), t.row_bound("upload_files"))


def ingest_quarantine(spark, data_dir) -> DataFrame:
    """Upload records not fully loaded, with the raw line and status."""
    t = _tables(spark, data_dir)
    bound = t.row_bound("upload_files")
    resolved = _resolved(t)
    return ingest.ingest_quarantine(resolved, ingest.upload_responses(_checked(t), resolved, bound), bound)


def csv_test_measurements(spark, data_dir) -> DataFrame:
    """Rows the legacy parser reads from the test-measurement uploads."""
    t = _tables(spark, data_dir)
    return test_uploads.test_rows(t.upload_files, t.upload_lines, t.row_bound("upload_files"))


def test_measurement_responses(spark, data_dir) -> DataFrame:
    """Response of every test-measurement upload (no writes)."""
    t = _tables(spark, data_dir)
    bound = t.row_bound("upload_files")
    rows = test_uploads.test_rows(t.upload_files, t.upload_lines, bound)
    return test_uploads.test_upload_responses(t.upload_files, rows, bound)


def test_measurement_load(spark, data_dir, store_dir=None) -> DataFrame:
    """The test-measurement table after every test upload is applied to an empty table."""
    root = store_dir or default_root(spark, "test-uploads")
    upload_plans.replay_test_uploads(spark, _tables(spark, data_dir), root)
    return upload_plans.test_table(spark, root)


# --------------------------------------------------------------- analytics


def late_readings(spark, data_dir, max_delay=datetime.timedelta(hours=24)) -> DataFrame:
    """Readings that arrive more than ``max_delay`` behind newer ones (timedelta or seconds)."""
    return analytics.late_readings(_tables(spark, data_dir).readings, max_delay)


def approx_customers_per_plant_month(spark, data_dir) -> DataFrame:
    """Approximate distinct withdrawal customers per plant and month."""
    return analytics.approx_customers_per_plant_month(_tables(spark, data_dir).readings)


def approx_reading_quantiles(spark, data_dir) -> DataFrame:
    """Approximate median and 95th percentile of kWh per plant and type."""
    return analytics.approx_reading_quantiles(_tables(spark, data_dir).readings)


def reading_anomaly_scores(spark, data_dir) -> DataFrame:
    """Robust anomaly score of every reading against its plant and type."""
    return analytics.reading_anomaly_scores(_tables(spark, data_dir).readings)


def station_link_chains(spark, data_dir) -> DataFrame:
    """Top station, hop count and loop flag of every accepted station."""
    t = _tables(spark, data_dir)
    bound = t.row_bound("plant_units")
    return graph.link_chains(entities.stations(t.units), entities.station_links(t.units, bound), bound)


def grid_branch_losses(spark, data_dir) -> DataFrame:
    """Monthly energy and losses of all plants below each top station."""
    t = _tables(spark, data_dir)
    base = measurements.base_measurements(_classified(t))
    chains = station_link_chains(spark, data_dir)
    return graph.branch_losses(base, chains, entities.stations(t.units), t.row_bound("plant_units"))


def stations_wide(spark, data_dir) -> DataFrame:
    """Accepted stations with owner, subtype and linked station."""
    t = _tables(spark, data_dir)
    return entities.stations_wide(t.units, t.row_bound("plant_units"))


def owner_relations(spark, data_dir) -> DataFrame:
    """Per owner: its stations, power plants, substations and customers."""
    t = _tables(spark, data_dir)
    return entities.owner_relations(t.units, t.users, t.row_bound("registered_users"))


# ------------------------------------------------------------ writing jobs


def legacy_to_normalized_migration(spark, data_dir, strict=False, store_dir=None) -> DataFrame:
    """Run and publish the whole migration; row count per target table."""
    root = store_dir or default_root(spark, "migration")
    return migration.run_migration(spark, _tables(spark, data_dir), root, strict=strict)


def measurement_migration_incremental(spark, data_dir, store_dir=None) -> DataFrame:
    """Incremental measurement migration: publish entities, then load unpublished readings.

    The second run finds nothing new and changes nothing; the result is the
    row count per target after both runs.
    """
    root = store_dir or default_root(spark, "incremental")
    t = _tables(spark, data_dir)
    version = migration.run_entity_phase(spark, t, root)
    migration.run_incremental_measurements(spark, t, root, version)
    return migration.run_incremental_measurements(spark, t, root, version)


def migration_repair(spark, data_dir, store_dir=None) -> DataFrame:
    """Migrate, then load the readings that only the spelling of names kept out; what became of them."""
    root = store_dir or default_root(spark, "repair")
    store, t = VersionedStore(spark, root), _tables(spark, data_dir)
    migration.run_entity_phase(spark, t, root)
    migration.add_new_readings(store, t.readings)
    return migration.repair_readings(store)


def metering_store_refresh(spark, data_dir, store_dir=None) -> DataFrame:
    """Bring one store up to date from readings and uploads; its monthly energy and who wrote it."""
    root = store_dir or default_root(spark, "store")
    return store_reports.energy_by_writer(refresh_store(spark, _tables(spark, data_dir), root))


def monthly_totals_refresh(spark, data_dir, store_dir=None) -> DataFrame:
    """Fill a store batch by batch; the totals that each batch kept current."""
    root = store_dir or default_root(spark, "store")
    store, t = VersionedStore(spark, root), _tables(spark, data_dir)
    migration.run_entity_phase(spark, t, root)
    migration.add_new_readings(store, t.readings)
    upload_plans.add_uploads_by_month(store, t.upload_files, t.upload_lines)
    return store_reports.monthly_totals(store)


def double_counted_energy(spark, data_dir, store_dir=None) -> DataFrame:
    """What repeated deliveries and re-uploaded files add to each plant's monthly energy."""
    root = store_dir or default_root(spark, "store")
    return copies.double_counted_energy(store_reports.stored_measurements(refresh_store(spark, _tables(spark, data_dir), root)))


def owner_upsert(spark, data_dir, store_dir=None) -> DataFrame:
    """Owner table from the unit register, then merged with the customer register's owners (twice)."""
    t = _tables(spark, data_dir)
    path = f"{store_dir or default_root(spark, 'owners')}/owners"
    entities.owner_table(t.units.select(F.col("eigandi").alias("heiti"))).write.mode("ignore").parquet(path)
    incoming = t.users.select(F.col("eigandi").alias("heiti"))
    owner_plans.upsert_owners(spark, path, incoming)
    owner_plans.upsert_owners(spark, path, incoming)
    return spark.read.parquet(path)


def measurement_upload_ingest(spark, data_dir, store_dir=None) -> DataFrame:
    """Replay every measurement upload with its mode; the response of each request."""
    root = store_dir or default_root(spark, "uploads")
    return upload_plans.replay_measurement_uploads(spark, _tables(spark, data_dir), root)


def test_measurement_upload_ingest(spark, data_dir, store_dir=None) -> DataFrame:
    """Replay every test-measurement upload with its mode; the response of each request."""
    root = store_dir or default_root(spark, "test-uploads")
    return upload_plans.replay_test_uploads(spark, _tables(spark, data_dir), root)


# --------------------------------------------------------------- streaming


def _landing(spark, data_dir: str, table: str) -> tuple[str, str, bool]:
    """Folder, file pattern and recursion for streaming a table of ``data_dir``.

    A table stored as one file is picked up (with any later
    ``<table>*.parquet`` files) from the data folder; a table stored as a
    folder of part files is streamed from that folder.
    """
    path = f"{data_dir.rstrip('/')}/{table}.parquet"
    files = spark.read.parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(f"/{table}.parquet"):
        return data_dir, f"{table}*.parquet", False
    return path, "*.parquet", True


def streaming_monthly_energy_flow(spark, data_dir, store_dir=None) -> DataFrame:
    """Run the streaming flow over the readings in ``data_dir`` and return the current flow.

    The readings table is the landing zone: reading files added to it are
    picked up as they appear.
    """
    root = store_dir or default_root(spark, "stream-flow")
    folder, pattern, recursive = _landing(spark, data_dir, "meter_readings")
    stream = flow_stream.readings_stream(spark, folder, pattern, recursive=recursive)
    flow_stream.start_flow_stream(stream, f"{root}/result", f"{root}/checkpoint").awaitTermination()
    return flow_stream.flow_result(spark, f"{root}/result")


def incremental_upload_ingest(spark, data_dir, store_dir=None) -> DataFrame:
    """Run the incremental upload ingest over the upload requests in ``data_dir``; the responses."""
    root = store_dir or default_root(spark, "stream-uploads")
    folder, pattern, recursive = _landing(spark, data_dir, "upload_files")
    stream = upload_stream.uploads_stream(spark, folder, pattern, recursive=recursive)
    upload_stream.start_upload_stream(
        stream, _tables(spark, data_dir), f"{root}/store", f"{root}/checkpoint"
    ).awaitTermination()
    return upload_stream.ingest_responses(spark, f"{root}/store")
