import datetime as dt

import pytest

from tidewake.sources.reports import latest_reports, normalize_columns, parse_measures, require_columns

RAW = "report_id BIGINT, imo BIGINT, voyage_id STRING, report_year INT, co2_kg STRING, payload_tonnes STRING, distance_nm STRING, fuel_type STRING, ship_type STRING, submitted_at TIMESTAMP"
T0 = dt.datetime(2024, 1, 2, 3, 4, 5)


def test_normalize_trims_and_lowercases(spark):
    df = spark.createDataFrame([(1, 2)], "` IMO ` INT, Voyage_ID INT")
    assert normalize_columns(df).columns == ["imo", "voyage_id"]


def test_normalize_rejects_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "`imo` INT, ` IMO` INT")
    with pytest.raises(ValueError, match="imo"):
        normalize_columns(df)


def test_require_names_first_missing(spark):
    df = spark.createDataFrame([(1,)], "imo INT")
    with pytest.raises(ValueError, match="voyage_id"):
        require_columns(df)


def test_parse_measures_splits_rows(spark):
    rows = [
        (1, 9, "V1", 2024, " 1.5e3 ", "10", "100.", "HFO", "Bulk", T0),
        (2, 9, "V2", 2024, "n/a", "10", "1", "HFO", "Bulk", T0),
        (3, 9, "V3", 2024, None, "-.5", "+2", "HFO", "Bulk", T0),
        (4, 9, "V4", 2024, "12,345.6", "", "1.2.3", "HFO", "Bulk", T0),
        (4, 9, "V4", 2024, "12,345.6", "", "1.2.3", "HFO", "Bulk", T0),
    ]
    df = spark.createDataFrame(rows, RAW)
    parsed, quarantine = parse_measures(df)
    got = {r["report_id"]: (r["co2_kg"], r["payload_tonnes"], r["distance_nm"]) for r in parsed.collect()}
    assert got == {1: (1500.0, 10.0, 100.0), 3: (None, -0.5, 2.0)}
    q = sorted((r["report_id"], tuple(r["failed_columns"])) for r in quarantine.collect())
    assert q == [(2, ("co2_kg",)), (4, ("co2_kg", "payload_tonnes", "distance_nm")),
                 (4, ("co2_kg", "payload_tonnes", "distance_nm"))]
    assert parsed.count() + quarantine.count() == df.count()


def test_latest_reports_ties_and_nulls(spark):
    later = T0 + dt.timedelta(days=1)
    rows = [
        (1, 9, "V1", 2024, "1", "1", "1", "HFO", "Bulk", T0),
        (2, 9, "V1", 2024, "2", "1", "1", "HFO", "Bulk", later),
        (3, 9, "V1", 2024, "3", "1", "1", "HFO", "Bulk", later),
        (4, 9, "v1", 2024, "4", "1", "1", "HFO", "Bulk", T0),
        (5, 9, None, 2024, "5", "1", "1", "HFO", "Bulk", T0),
    ]
    parsed, _ = parse_measures(spark.createDataFrame(rows, RAW))
    got = sorted((r["voyage_id"], r["report_id"]) for r in latest_reports(parsed).collect())
    assert got == [("V1", 3), ("v1", 4)]


def test_plans_stay_in_the_jvm(spark, tiny):
    from tidewake.plans.features import voyage_eeoi

    plan = voyage_eeoi(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_partitioned_features_prune_on_year(spark, tiny):
    from tidewake.plans.features import materialize_features, write_features_partitioned

    back = write_features_partitioned(spark, tiny)
    one_year = back.where("report_year = 2024")
    plan = one_year._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(report_year" in plan and "= 2024" in plan
    feats = materialize_features(spark, tiny)
    assert one_year.count() == feats.where("report_year = 2024").count() > 0
    cols = ["report_id", "imo", "voyage_id", "report_year", "ship_type", "vdate", "eeoi"]
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, feats.select(*cols).collect()))
