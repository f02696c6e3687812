import datetime as dt
import statistics

from tidewake.operators.rollup import voyage_day_rollup, with_ping_timestamp


def test_large_voyage_days_are_spread_with_equal_results(spark, tiny):
    pings = spark.read.parquet(f"{tiny}/ais_positions.parquet")
    whole = voyage_day_rollup(pings, with_mean_time=True)
    spread = voyage_day_rollup(pings, with_mean_time=True, one_task=20)
    assert spread.columns == whole.columns
    rows = [{tuple(r)[:3]: tuple(r)[3:] for r in df.collect()} for df in (whole, spread)]
    assert rows[0].keys() == rows[1].keys()
    for key, (speed, lat, lon, t) in rows[0].items():
        other = rows[1][key]
        assert other[1:] == (lat, lon, t)
        assert speed == other[0] or abs(speed - other[0]) < 1e-9


def test_rollup_by_hand(spark):
    day = dt.datetime(2024, 1, 1, 12)
    rows = [(1, "V", day, 50.0, 1.0, 10.0), (1, "V", day, 53.0, 2.0, None), (1, "V", day, None, 9.0, 102.3), (1, "V", day, 51.0, float("nan"), float("nan")),
            (1, "V", day + dt.timedelta(hours=12), 60.0, 5.0, 1.0), (None, "V", day, 1.0, 1.0, 1.0), (1, None, day, 1.0, 1.0, 1.0), (1, "V", None, 1.0, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "imo long, voyage_id string, timestamp timestamp, lat double, lon double, speed_over_ground double")
    for limit in (1, 100):
        got = sorted(tuple(r) for r in voyage_day_rollup(df, one_task=limit).collect())
        assert got == [(1, "V", day.date(), (10 + 102.3) / 2, 51.0, statistics.median([1.0, 2.0, 9.0])), (1, "V", dt.date(2024, 1, 2), 1.0, 60.0, 5.0)]


def test_timestamps_from_text(spark):
    rows = [("2024-01-05", "12:34:56.5"), ("2024-01-05", "00:00:00"), ("2024-01-05", "noon"), (None, "00:00:00"), ("2024-13-05", "00:00:00")]
    got = [r["timestamp"] for r in with_ping_timestamp(spark.createDataFrame(rows, "date string, time string")).selectExpr("cast(timestamp as string) as timestamp").collect()]
    assert got == ["2024-01-05 12:34:56.5", "2024-01-05 00:00:00", None, None, None]
