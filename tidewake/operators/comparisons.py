"""Reported emissions set against ports, tracks and the same vessel's other voyages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewake.functions.measures import eeoi
from tidewake.operators.lineage import cut_lineage
from tidewake.operators.nearby import with_nearest
from tidewake.operators.quantiles import exact_quantiles, grouped_exact_quantiles
from tidewake.operators.tracks import VOYAGE, voyage_tracks

KM_PER_NM = 1.852
#: Makes a median absolute deviation comparable with a standard deviation of normal values.
NORMAL_SPREAD = 1.4826


def emissions_by_port_pair(reports: DataFrame, pings: DataFrame, ports: DataFrame, max_km: float = 20.0) -> DataFrame:
    """Voyages, CO2, distance and efficiency for each pair of departure and arrival port.

    The ports are those nearest to the ends of a voyage's track, null where none
    is within ``max_km``. ``reports`` has one row per voyage; those without a
    located ping take no part.
    """
    ended = reports.join(voyage_tracks(pings), VOYAGE).select("co2_kg", "payload_tonnes", "distance_nm", "first", "last")
    for end, port in (("first", "from_port_id"), ("last", "to_port_id")):
        placed = ended.withColumns({"lat": F.col(f"{end}.lat"), "lon": F.col(f"{end}.lon")})
        near = with_nearest(placed, ports, ["port_id"], ["port_id"], max_km)
        ended = near.withColumn(port, F.col("near.port_id")).drop("near", "lat", "lon")
    work = F.col("payload_tonnes") * F.col("distance_nm")
    complete = F.col("co2_kg").isNotNull() & work.isNotNull()
    return ended.groupBy("from_port_id", "to_port_id").agg(
        F.count("*").alias("voyages"), F.sum("co2_kg").alias("co2_kg"), F.sum("distance_nm").alias("distance_nm"),
        eeoi(F.sum(F.when(complete, F.col("co2_kg"))), F.sum(F.when(complete, work)), F.lit(1.0)).alias("eeoi"),
    )


def unreported_emissions(unreported: DataFrame, reports: DataFrame, pings: DataFrame) -> DataFrame:
    """Estimate the CO2 of voyages (imo, voyage_id) without a report from the length of their tracks.

    A mile counts as much as on the vessel's reported voyages (basis ``vessel``),
    or as on those of all vessels where it has none (``fleet``).
    """
    wanted = unreported.select(*VOYAGE)
    sailed = voyage_tracks(pings.join(wanted, VOYAGE, "left_semi")).select(*VOYAGE, (F.col("km") / KM_PER_NM).alias("track_nm"))
    rate = F.try_divide(F.sum("co2_kg"), F.sum("distance_nm"))
    known = reports.where(F.col("co2_kg").isNotNull() & (F.col("distance_nm") > 0))
    fleet = F.lit(known.agg(rate).first()[0]).cast("double")
    own = known.groupBy("imo").agg(rate.alias("rate"))
    return wanted.join(sailed, VOYAGE, "left").join(own, "imo", "left").select(
        *VOYAGE, "track_nm",
        F.when(F.col("rate").isNotNull(), "vessel").when(fleet.isNotNull(), "fleet").alias("basis"),
        (F.col("track_nm") * F.coalesce("rate", fleet)).alias("est_co2_kg"),
    )


def report_plausibility(reports: DataFrame) -> DataFrame:
    """Score how far each report's CO2 per mile lies from the vessel's usual one.

    The usual value is the median of the logarithms over the vessel's reports;
    the score counts deviations in robust standard units of the whole fleet, above
    zero for more CO2 than usual. Vessels with a single usable report are left out.
    """
    finite = [(F.col(c) > 0) & (F.col(c) < float("inf")) for c in ("co2_kg", "distance_nm")]
    rated = reports.where(finite[0] & finite[1]).withColumn("x", F.ln(F.col("co2_kg") / F.col("distance_nm")))
    several = rated.groupBy("imo").count().where("count > 1").select("imo")
    usual = grouped_exact_quantiles(rated, ["imo"], "x", {"usual": 0.5}).join(several, "imo", "left_semi")
    compared = cut_lineage(rated.join(usual, "imo").withColumn("deviation", F.col("x") - F.col("usual")).withColumn("size", F.abs("deviation")))
    spread = exact_quantiles(compared, ["size"], [0.5])["size"].quantile(0.5)
    score = F.col("deviation") / (NORMAL_SPREAD * spread) if spread else F.lit(None).cast("double")
    return compared.select("report_id", *VOYAGE, "co2_kg", (F.col("distance_nm") * F.exp("usual")).alias("expected_co2_kg"), score.alias("score"))
