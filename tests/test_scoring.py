"""A saved scoring pipeline labels new days alike wherever, and beside whatever, they are scored."""

import datetime as dt
import random
import subprocess
import sys

import pytest
from pyspark.sql import functions as F
from tidewake.plans.scoring import NEW_FROM, SCORES, fit_past_days, score_days

FEATURES = """report_id long, imo long, voyage_id string, vdate date, co2_kg double, payload_tonnes double,
    avg_speed_knots double, precip_mm_per_h double, wind_speed_m_s double, eeoi double"""

OTHER_SESSION = """
import sys, tempfile
from pyspark.sql import SparkSession
from tidewake.plans.scoring import score_days
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
score_days(spark, sys.argv[1], sys.argv[2]).write.parquet(sys.argv[3])
"""


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    rng = random.Random(1)
    folder = str(tmp_path_factory.mktemp("scoring"))
    rows = []
    for i in range(900):
        ship = rng.choice([1, 5, 20])
        day = None if i % 50 == 0 else dt.date(2024, 1, 1) + dt.timedelta(days=rng.randrange(60))
        missing = rng.random() < 0.05
        rows.append((i, i % 30, "V", day, ship * rng.uniform(900, 1100), None if missing else ship * 10.0, ship + rng.random(), None, rng.random(), ship * rng.uniform(1, 1.2)))
    spark.createDataFrame(rows + rows[-3:], FEATURES).write.parquet(f"{folder}/features")
    fit_past_days(spark, f"{folder}/features", f"{folder}/pipeline")
    return folder, rows + rows[-3:]


def test_scores_follow_from_past_days_alone(spark, stored):
    folder, rows = stored
    got = score_days(spark, f"{folder}/features", f"{folder}/pipeline").collect()
    new = [r for r in rows if r[3] is not None and r[3] >= NEW_FROM]
    assert sorted(r["report_id"] for r in got) == sorted(r[0] for r in new)
    past = sorted(r[4] for r in rows if r[3] is not None and r[3] < NEW_FROM)
    at = 0.9 * (len(past) - 1)
    threshold = past[int(at)] + (at % 1) * (past[int(at) + 1] - past[int(at)])
    by_id = {r[0]: r for r in new}
    for r in got:
        row = by_id[r["report_id"]]
        assert r["surge"] == int(row[4] > threshold)
        assert r["cluster"] == (None if row[5] is None else {1: 0, 5: 1, 20: 2}[int(row[5] / 10)])


def test_leaving_days_out_changes_no_other(spark, stored):
    folder, _ = stored
    every = {tuple(r) for r in score_days(spark, f"{folder}/features", f"{folder}/pipeline").collect()}
    spark.read.parquet(f"{folder}/features").where((F.col("vdate") < F.lit(NEW_FROM)) | (F.col("imo") % 3 == 0)).write.parquet(f"{folder}/fewer")
    fit_past_days(spark, f"{folder}/fewer", f"{folder}/pipeline-2")
    fewer = {tuple(r) for r in score_days(spark, f"{folder}/fewer", f"{folder}/pipeline-2").collect()}
    assert fewer and fewer == {r for r in every if r[1] % 3 == 0}


def test_another_session_gives_equal_rows(spark, stored):
    folder, _ = stored
    subprocess.run([sys.executable, "-c", OTHER_SESSION, f"{folder}/features", f"{folder}/pipeline", f"{folder}/scores"], check=True, timeout=240)
    here = score_days(spark, f"{folder}/features", f"{folder}/pipeline")
    there = spark.read.parquet(f"{folder}/scores").select(*SCORES)
    assert here.exceptAll(there).isEmpty() and there.exceptAll(here).isEmpty()
