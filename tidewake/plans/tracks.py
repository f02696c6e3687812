"""Jobs over vessel tracks: port calls, voyages, emission maps, and reports set against tracks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewake.operators import comparisons, ingest, tracks
from tidewake.plans.features import latest_voyage_reports, voyage_coverage
from tidewake.sources import sinks
from tidewake.sources.tables import read_table
from tidewake.streaming.jobs import ingest_encrypted_events_into
from tidewake.workspace import run_dir


def port_calls(spark: SparkSession, tables: str) -> DataFrame:
    """Every port call of every vessel, in the order of its track."""
    return tracks.port_calls(read_table(spark, tables, "ais_positions"), read_table(spark, tables, "ports"))


def ingested_positions_to_voyages(spark: SparkSession, tables: str) -> DataFrame:
    """Positions read back from the encrypted store, each with the voyage its vessel was on."""
    out = run_dir(spark, "ingested_voyages")
    keys_path = ingest.create_key_table(spark, f"{out}/keys")
    ingest_encrypted_events_into(spark, tables, out, keys_path)
    store = spark.read.schema(ingest.STORE_SCHEMA).parquet(f"{out}/store")
    positions = ingest.stored_positions(store, ingest.read_key_table(spark, keys_path))
    return tracks.on_voyage(positions, read_table(spark, tables, "ais_positions"))


def gridded_emission_inventory(spark: SparkSession, tables: str) -> DataFrame:
    """Reported CO2 per day and cell of the daily weather grid."""
    return tracks.emission_grid(latest_voyage_reports(spark, tables), read_table(spark, tables, "ais_positions"))


def voyages_between_port_calls(spark: SparkSession, tables: str) -> DataFrame:
    """Voyages from port to port, cut from the tracks alone; their pings are written for the voyage-day rollup."""
    voyages, pings = tracks.legs_between_calls(read_table(spark, tables, "ais_positions"), read_table(spark, tables, "ports"))
    path = f"{run_dir(spark, 'port_voyages')}/pings"
    sinks.write_parquet(pings, path)
    sailed = tracks.with_step_km(spark.read.parquet(path)).groupBy("imo", F.col("voyage_id").cast("long").alias("voyage_no")).agg(
        F.count("*").alias("pings"), (F.sum("step_km") / comparisons.KM_PER_NM).alias("track_nm")
    )
    return voyages.join(sailed, ["imo", "voyage_no"])


def emissions_by_port_pair(spark: SparkSession, tables: str) -> DataFrame:
    """CO2, distance and efficiency of reported voyages for each pair of ports."""
    return comparisons.emissions_by_port_pair(
        latest_voyage_reports(spark, tables), read_table(spark, tables, "ais_positions"), read_table(spark, tables, "ports")
    )


def estimate_unreported_emissions(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated CO2 of voyages that were tracked but never reported."""
    unreported = voyage_coverage(spark, tables).where("status = 'no_report'")
    return comparisons.unreported_emissions(unreported, latest_voyage_reports(spark, tables), read_table(spark, tables, "ais_positions"))


def rate_report_plausibility(spark: SparkSession, tables: str) -> DataFrame:
    """Each report's CO2 per mile against the vessel's other voyages; verifiers check the largest scores first."""
    return comparisons.report_plausibility(latest_voyage_reports(spark, tables))
