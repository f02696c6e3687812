import os

import pytest
from pyspark.sql import functions as F
from tidewake.operators.rollup import voyage_day_rollup
from tidewake.streaming.jobs import stream_voyage_day_rollup_into
from tidewake.streaming.reports import _commits, incremental_merge, merge_reports
from tidewake.sources import tables as readers
from tidewake.sources.reports import latest_reports, normalize_columns, parse_measures


@pytest.fixture(autouse=True)
def one_file_per_batch(monkeypatch):
    monkeypatch.setattr(readers, "BATCH_BYTES", 1)


def _split_by_arrival(spark, src, name, out, parts=4):
    """Write a table as several files in arrival order, so a stream sees several micro-batches."""
    df = spark.read.parquet(f"{src}/{name}.parquet")
    df.repartitionByRange(parts, "received_at").sortWithinPartitions("received_at").write.parquet(f"{out}/{name}.parquet")


def _rows(df):
    def norm(v):
        if isinstance(v, float):
            return "nan" if v != v else round(v, 9)
        return v

    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


def test_stream_rollup_equals_batch_and_restart_adds_nothing(spark, tiny, scratch):
    tables = os.path.join(scratch, "tables")
    _split_by_arrival(spark, tiny, "ais_positions", tables)
    out = os.path.join(scratch, "run")
    first = _rows(stream_voyage_day_rollup_into(spark, tables, out))
    again = _rows(stream_voyage_day_rollup_into(spark, tables, out))
    batch = _rows(voyage_day_rollup(spark.read.parquet(f"{tiny}/ais_positions.parquet")))
    assert first == batch and again == batch
    assert spark.read.parquet(f"{out}/rollup/commits").select("batch_id").distinct().count() >= 2


def test_incremental_merge_resumes_to_latest(spark, tiny, scratch):
    reports = spark.read.parquet(f"{tiny}/mrv_reports.parquet")
    partial = incremental_merge(spark, reports, scratch, max_batches=2).count()
    final = _rows(incremental_merge(spark, reports, scratch))
    assert _rows(incremental_merge(spark, reports, scratch)) == final
    parsed, _ = parse_measures(normalize_columns(reports))
    assert final == _rows(latest_reports(parsed)) and partial <= len(final)


def _latest(reports):
    return _rows(latest_reports(parse_measures(normalize_columns(reports))[0]))


def test_merge_takes_in_later_days_and_late_rows(spark, tiny, scratch):
    reports = spark.read.parquet(f"{tiny}/mrv_reports.parquet")
    days = [r[0] for r in reports.select(F.to_date("submitted_at").alias("d")).distinct().orderBy("d").collect()]
    early = reports.where(F.to_date("submitted_at") <= F.lit(days[2])).where("report_id % 2 = 0")
    assert _rows(incremental_merge(spark, early, scratch, part_rows=5)) == _latest(early)
    some = reports.where(F.to_date("submitted_at") <= F.lit(days[5]))
    assert _rows(incremental_merge(spark, some, scratch, part_rows=2)) == _latest(some)
    assert _rows(incremental_merge(spark, reports, scratch)) == _latest(reports)
    layouts = [r["of"] for r in _commits(spark, f"{scratch}/commits")]
    assert layouts == sorted(layouts) and layouts[-1] > layouts[0]


def test_merge_resumes_after_a_stop_within_the_commit_record(spark, tiny, scratch):
    reports = spark.read.parquet(f"{tiny}/mrv_reports.parquet")
    days = [r[0] for r in reports.select(F.to_date("submitted_at").alias("d")).distinct().orderBy("d").limit(2).collect()]
    reports = reports.where(F.to_date("submitted_at").isin(days))
    incremental_merge(spark, reports, scratch, max_batches=1)
    # What a stop leaves behind: the hidden file that would have become the record.
    with open(os.path.join(scratch, "commits", ".stopped"), "w") as f:
        f.write('{"seq": 1, "da')
    assert _rows(incremental_merge(spark, reports, scratch)) == _latest(reports)


def test_merge_resumes_after_a_stop_at_any_write(spark, tiny, scratch, monkeypatch):
    from tidewake.streaming import reports as merge

    reports = spark.read.parquet(f"{tiny}/mrv_reports.parquet")
    days = [r[0] for r in reports.select(F.to_date("submitted_at").alias("d")).distinct().orderBy("d").limit(3).collect()]
    reports = reports.where(F.to_date("submitted_at").isin(days))
    for stopped in ("parse_measures", "merge_reports", "write_text"):
        with monkeypatch.context() as m:
            whole, calls = getattr(merge, stopped), []

            def fail(*args, whole=whole, calls=calls):
                calls.append(1)
                if len(calls) == 2:
                    raise InterruptedError
                return whole(*args)

            m.setattr(merge, stopped, fail)
            with pytest.raises(InterruptedError):
                incremental_merge(spark, reports, f"{scratch}/{stopped}", part_rows=40)
        assert _rows(incremental_merge(spark, reports, f"{scratch}/{stopped}")) == _latest(reports)


def test_merge_rewrites_only_touched_parts(spark, tiny, scratch):
    from tidewake.streaming.reports import _commits

    one = spark.read.parquet(f"{tiny}/mrv_reports.parquet").where("voyage_id is not null").orderBy("report_id").limit(1)
    incremental_merge(spark, one, scratch)
    assert [len(c["parts"]) for c in _commits(spark, f"{scratch}/commits")] == [1]


def test_a_merge_shuffles_its_rows_once(spark, tiny):
    reports = parse_measures(spark.read.parquet(f"{tiny}/mrv_reports.parquet"))[0]
    part = F.pmod(F.xxhash64("imo", "voyage_id"), F.lit(8)).cast("int")
    merged = merge_reports(reports, reports, part, 8)
    assert _rows(merged.drop("_part")) == _rows(latest_reports(reports))
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
