import datetime as dt
import os

from pyspark.sql import functions as F

from occurisk.operators import quality
from occurisk.streaming import advice as advice_stream
from occurisk.streaming import common
from occurisk.streaming import curation as stream

from rows import frame, record

T0 = dt.datetime(2026, 1, 1, 1, 0)


def landed(hours):
    return T0 + dt.timedelta(hours=hours)


def batches(spark):
    """Three landed files of made-up rows: repeats, an invalid row, a late
    row and a record corrected later."""
    return [
        [record(record_id=1, landed_at=landed(0)), record(record_id=1, landed_at=landed(0)),
         record(record_id=2, landed_at=landed(0), automation_risk_score="1.5")],
        [record(record_id=3, landed_at=landed(60), surveyed_at=landed(0)),
         record(record_id=4, landed_at=landed(60), surveyed_at=landed(59), job_role="Plumber")],
        [record(record_id=1, landed_at=landed(70), surveyed_at=landed(69), automation_risk_score="0.9"),
         record(record_id=5, landed_at=landed(70), surveyed_at=landed(69), automation_risk_score=None)],
    ]


def land(spark, rows, folder, index):
    path = os.path.join(folder, f"{index:03d}")
    frame(spark, rows).coalesce(1).write.parquet(path)
    target = os.path.join(folder, "files")
    os.makedirs(target, exist_ok=True)
    for name in os.listdir(path):
        if name.endswith(".parquet"):
            os.link(os.path.join(path, name), os.path.join(target, f"{index:03d}-{name}"))
            os.utime(os.path.join(target, f"{index:03d}-{name}"), (1e9 + index, 1e9 + index))
    return target


def test_curation_stream_survives_restart(spark, tmp_dir):
    files = batches(spark)
    out, ckpt = os.path.join(tmp_dir, "out"), os.path.join(tmp_dir, "ckpt")
    landing = land(spark, files[0], tmp_dir, 0)
    common.run_until_caught_up(stream.start_curation(spark, landing, out, ckpt))
    common.run_until_caught_up(stream.start_curation(spark, landing, out, ckpt))
    land(spark, files[1], tmp_dir, 1)
    land(spark, files[2], tmp_dir, 2)
    common.run_until_caught_up(stream.start_curation(spark, landing, out, ckpt))
    everything = frame(spark, [r for f in files for r in f])
    cur, quar = quality.curate(everything)
    assert sorted(stream.curated_output(spark, out).collect()) == sorted(cur.collect())
    assert sorted(stream.quarantine_output(spark, out).collect()) == sorted(quar.collect())


def test_metrics_and_daily_risk_streams(spark, tmp_dir):
    files = batches(spark)
    landing = None
    for i, rows in enumerate(files):
        landing = land(spark, rows, tmp_dir, i)
    out = os.path.join(tmp_dir, "out")
    common.run_until_caught_up(stream.start_run_metrics(spark, landing, out, os.path.join(tmp_dir, "c1")))
    got = {r.landing_day: (r.rows_input, r.rows_curated, r.rows_quarantine) for r in
           stream.run_metrics_output(spark, out).collect()}
    assert got == {dt.date(2026, 1, 1): (3, 2, 1), dt.date(2026, 1, 3): (4, 3, 1)}
    common.run_until_caught_up(stream.start_domain_risk_daily(spark, landing, out, os.path.join(tmp_dir, "c2")))
    daily = {(r.survey_day, r.domain): (r.rows, r.mean_risk_pct) for r in
             stream.domain_risk_daily_output(spark, out).collect()}
    assert daily == {(dt.date(2026, 1, 1), "Healthcare"): (2, 45.0),
                     (dt.date(2026, 1, 3), "Engineering & Maintenance"): (1, 45.0),
                     (dt.date(2026, 1, 3), "Healthcare"): (1, 90.0)}
    late = {r.landing_day: r.late_rows for r in stream.late_rows_output(spark, out).collect()}
    assert late == {dt.date(2026, 1, 3): 1}


def test_advice_stream_keeps_newest_file(spark, tmp_dir):
    def files(rows):
        return spark.createDataFrame(rows, advice_stream.FILES_SCHEMA)
    old = '{"recommendations": "Entreprises\\nA : old"}'
    new = '{"recommendations": "Entreprises\\nB : new\\nC : new"}'
    t = dt.datetime(2026, 1, 2)
    first = files([(2, "p/all", 1, 1, t, new), (3, "q/all", 1, 1, t, old)])
    second = files([(1, "p/all", 1, 1, t - dt.timedelta(hours=1), old)])
    folder = os.path.join(tmp_dir, "files")
    for i, df in enumerate([first, second]):
        df.coalesce(1).write.parquet(os.path.join(folder, f"b{i}"))
    landing = os.path.join(tmp_dir, "landing")
    os.makedirs(landing)
    for i in range(2):
        src = os.path.join(folder, f"b{i}")
        for name in os.listdir(src):
            if name.endswith(".parquet"):
                os.link(os.path.join(src, name), os.path.join(landing, f"{i}-{name}"))
                os.utime(os.path.join(landing, f"{i}-{name}"), (1e9 + i, 1e9 + i))
    out = os.path.join(tmp_dir, "out")
    common.run_until_caught_up(advice_stream.start_advice_items(spark, landing, out, os.path.join(tmp_dir, "c")))
    got = sorted((r.path, r.item_no, r.job) for r in advice_stream.current_items(spark, out).collect())
    assert got == [("p/all", 1, "B"), ("p/all", 2, "C"), ("q/all", 1, "A")]
