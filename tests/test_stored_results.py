"""Values of stored and summarized results, each compared with an independent computation."""

import csv
import glob
import json
import math
import os

import pytest

from tidewake.functions.geo import to_radians
from tidewake.operators.binning import BinSpec, apply_bins, specs_from_frame
from tidewake.plans.binning import save_bin_model
from tidewake.sources import sinks
from tidewake.sources.reports import read_reports_csv


def test_schema_as_a_table(spark, scratch):
    schema = spark.createDataFrame([], "imo BIGINT, vdate DATE, eeoi DOUBLE, tags ARRAY<STRING>").schema
    path = sinks.write_schema_json(spark, schema, os.path.join(scratch, "schema"))
    rows = [json.loads(line) for name in glob.glob(f"{path}/*.json") for line in open(name)]
    assert [(r["position"], r["name"], r["type"], r["nullable"]) for r in rows] == [
        (1, "imo", "bigint", True), (2, "vdate", "date", True), (3, "eeoi", "double", True), (4, "tags", "array<string>", True)]


def test_rules_csv_holds_sorted_json_and_full_numbers(spark, scratch):
    rules = spark.createDataFrame(
        [(["b=2", 'a="x", y'], ["ship_type=Öl"], 2 / 3, 1.25, 0.1)], "antecedent array<string>, consequent array<string>, confidence double, lift double, support double")
    path = sinks.write_rules_csv(rules, os.path.join(scratch, "rules"))
    (name,) = glob.glob(f"{path}/*.csv")
    with open(name, encoding="utf-8", newline="") as f:
        header, row = csv.reader(f)
    assert header == ["antecedent", "consequent", "confidence", "lift", "support"]
    assert json.loads(row[0]) == ['a="x", y', "b=2"] and json.loads(row[1]) == ["ship_type=Öl"]
    assert [float(x) for x in row[2:]] == [2 / 3, 1.25, 0.1]
    assert [tuple(r) for r in sinks.read_rules_csv(spark, path).collect()] == [tuple(row)]


def test_stored_bin_model_bins_as_before(spark, scratch):
    specs = [BinSpec("speed", "mdlp", 3.5, (1.0, 2.5)), BinSpec("wind", "quantile", None, (0.1,)), BinSpec("rain", "quantile", 0.0, ())]
    stored = save_bin_model(spark, specs, os.path.join(scratch, "model"))
    assert sorted(specs_from_frame(stored), key=lambda s: s.feature) == sorted(specs, key=lambda s: s.feature)
    rows = spark.createDataFrame([(1.0, 0.1, 5.0), (2.6, 0.0, None), (None, None, 1.0)], "speed double, wind double, rain double")
    got = [tuple(r)[3:] for r in apply_bins(rows, specs_from_frame(stored)).select("speed", "wind", "rain", "speed_bin", "wind_bin", "rain_bin").collect()]
    assert got == [(0, 1, 0), (2, 0, 0), (2, None, 0)]


def test_coordinates_in_radians(spark):
    row = to_radians(spark.createDataFrame([(90.0, -45.0)], "lat double, lon double")).first()
    assert (row["lat_rad"], row["lon_rad"]) == pytest.approx((math.pi / 2, -math.pi / 4))


def test_report_files_with_unlike_headers(spark, scratch):
    with open(os.path.join(scratch, "a.csv"), "w", encoding="utf-8") as f:
        f.write('Report_ID, IMO ,voyage_id,co2_kg,remarks\n1,9,V1,"1,5","two\nlines, ""quoted"""\n2,9,,,""\n')
    with open(os.path.join(scratch, "b.csv"), "w", encoding="utf-8") as f:
        f.write("CO2_kg,imo,REPORT_ID,voyage_id\n 7 ,8,3,V2\n")
    rows = read_reports_csv(spark, scratch).orderBy("report_id").select("report_id", "imo", "voyage_id", "co2_kg", "remarks").collect()
    assert [tuple(r) for r in rows] == [(1, 9, "V1", "1,5", 'two\nlines, "quoted"'), (2, 9, None, None, ""), (3, 8, "V2", " 7 ", None)]
