import json
import os

import pytest
from pyspark.sql import functions as F

from occurisk import schema as S
from occurisk.operators import quality
from occurisk.plans import advising, curation
from occurisk.sources import advice_json, jobs_csv

from rows import frame, record

# Made-up values that are hard for CSV: quotes, commas, tabs, edge spaces,
# non-ASCII and line breaks.
TRICKY = ['He said "hi", ok', "  padded  ", "tab\tinside", "Ingénieur · Qualité", "two\nlines", ""]


def tricky_raw(spark):
    rows = [record(record_id=i, job_role=v or "x", industry=v or "y") for i, v in enumerate(TRICKY)]
    return frame(spark, rows)


def test_raw_csv_binds_by_header(spark, tmp_dir):
    raw = tricky_raw(spark).select([F.col(c).cast("string") for c in S.RAW_COLUMNS])
    cols = list(raw.columns)
    jobs_csv.write_csv(raw.where("record_id < 3").select(*cols).withColumn("note", F.lit("n")), f"{tmp_dir}/a")
    jobs_csv.write_csv(raw.where("record_id >= 3").select(*reversed(cols)), f"{tmp_dir}/b")
    back = jobs_csv.read_raw_jobs(spark, f"{tmp_dir}/*")
    assert back.columns == list(S.RAW_COLUMNS)
    assert sorted(back.collect()) == sorted(raw.collect())


def test_other_columns_and_escapes(spark, tmp_dir):
    # Made-up files: many columns, a doubled name, an empty file, backslash escapes.
    files = {"a/1.csv": "x,note,y,note\n1,\"say \\\"hi\\\", ok\",2,second\n", "a/2.csv": "y,x\n4,3\n", "a/3.csv": "",
             "a/4.csv": ",".join(f"c{i}" for i in range(200)) + ",y,x\n" + "v," * 200 + "6,5\n"}
    os.makedirs(f"{tmp_dir}/a")
    for name, text in files.items():
        with open(f"{tmp_dir}/{name}", "w", encoding="utf-8") as file:
            file.write(text)
    for multi_line in (True, False):
        back = jobs_csv.read_by_header(spark, f"{tmp_dir}/a", ("x", "y"), others=True, multi_line=multi_line, escape="\\")
        assert len(back.columns) == 203
        assert sorted((r.x, r.y, r.note or "", r.c199 or "") for r in back.collect()) == [
            ("1", "2", 'say "hi", ok', ""), ("3", "4", "", ""), ("5", "6", "", "v")]


def test_large_files_are_split_unless_values_hold_line_breaks(spark, tmp_dir):
    # Made-up texts: one file of rows on a line each, and files where a line alone would be read in another way.
    plain = 'x,y\n' + ''.join(f'{i},"a ""quoted"", text"\n' for i in range(20000))
    odd = {"break": 'x,y\n1,"two\nlines"\n', "return": "x,y\r\n1,a\rb\r\n", "blank": "x,y\n  \n1,2\n", "mark": 'x,y\n1,5" wide\n'}
    for name, text in {"plain": plain, "windows": 'x,y\r\n1,"a, b"\r\n\r\n', **odd}.items():
        os.makedirs(f"{tmp_dir}/{name}")
        with open(f"{tmp_dir}/{name}/1.csv", "w", encoding="utf-8", newline="") as file:
            file.write(text)
        assert jobs_csv.has_broken_rows(spark, f"{tmp_dir}/{name}", '"') == (name in odd)
    spark.conf.set("spark.sql.files.maxPartitionBytes", 100_000)
    try:
        back = jobs_csv.read_by_header(spark, f"{tmp_dir}/plain", ("x", "y"))
        assert back.rdd.getNumPartitions() > 3
        assert sorted(int(r.x) for r in back.filter(F.col("y") == 'a "quoted", text').collect()) == list(range(20000))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_curation_passes_other_columns_on(spark, tmp_dir):
    raw = frame(spark, [record(record_id=1), record(record_id=2, automation_risk_score="7")])
    text = raw.select([F.col(c).cast("string") for c in S.RAW_COLUMNS])
    jobs_csv.write_csv(text.withColumn("note", F.concat(F.lit("n"), "record_id")).withColumn("Risk_Level", F.lit("own")), f"{tmp_dir}/raw")
    curation.run_curation(spark, f"{tmp_dir}/raw", f"{tmp_dir}/curated", f"{tmp_dir}/quarantine")
    for folder, note in (("curated", "n1"), ("quarantine", "n2")):
        back = spark.read.option("header", True).csv(f"{tmp_dir}/{folder}")
        assert back.columns[-1] == "note" and [r.note for r in back.collect()] == [note]


def test_raw_csv_missing_column_fails(spark, tmp_dir):
    raw = tricky_raw(spark).drop("industry").select([F.col(c).cast("string") for c in S.RAW_COLUMNS if c != "industry"])
    jobs_csv.write_csv(raw, f"{tmp_dir}/a")
    with pytest.raises(Exception, match="industry"):
        jobs_csv.read_raw_jobs(spark, f"{tmp_dir}/a").collect()


def test_curated_round_trip_overwrites(spark, tmp_dir):
    cur, quar = quality.curate(tricky_raw(spark).union(frame(spark, [record(record_id=99, automation_risk_score="NaN")])))
    jobs_csv.write_curated_jobs(cur.limit(1).withColumn("record_id", F.lit(-1).cast("long")), tmp_dir)
    jobs_csv.write_curated_jobs(cur.repartition(3), tmp_dir)
    back = jobs_csv.read_curated_jobs(spark, tmp_dir)
    assert back.schema == cur.schema or [f.dataType for f in back.schema] == [f.dataType for f in cur.schema]
    normalise = lambda rows: sorted(tuple("" if v is None else v for v in r) for r in rows)
    assert normalise(back.collect()) == normalise(cur.collect())
    qdir = os.path.join(tmp_dir, "q")
    jobs_csv.write_quarantine_jobs(quar, qdir)
    qback = jobs_csv.read_quarantine_jobs(spark, qdir).collect()
    assert len(qback) == 1 and qback[0].automation_risk_score != qback[0].automation_risk_score


def test_empty_folder_is_an_error(spark, tmp_dir):
    with pytest.raises(FileNotFoundError):
        jobs_csv.read_curated_jobs(spark, tmp_dir)


def test_advice_docs(spark, tmp_dir):
    # Made-up stored advice files: indented, compact escaped, misspelled key,
    # null value and a cut-off file.
    files = {
        "genai/run-1/all/recommendations.json": json.dumps({"recommendations": "Entreprises\nA : é"}, indent=2, ensure_ascii=False),
        "genai/run-1/Data & Tech/recommendations.json": json.dumps({"recommendations": "Entreprises\nA : é"}),
        "genai/run-2/all/recommendations.json": json.dumps({"recommandations": "x"}),
        "genai/run-3/all/recommendations.json": json.dumps({"recommendations": None, "extra": 1}),
        "genai/run-4/all/recommendations.json": '{"recommendations": "cut',
    }
    for path, body in files.items():
        target = os.path.join(tmp_dir, path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8") as fh:
            fh.write(body)
    got = {r.path: r.recommendations for r in advice_json.read_advice_docs(spark, tmp_dir).collect()}
    assert got == {
        "genai/run-1/all/recommendations.json": "Entreprises\nA : é",
        "genai/run-1/Data & Tech/recommendations.json": "Entreprises\nA : é",
        "genai/run-2/all/recommendations.json": "",
        "genai/run-3/all/recommendations.json": "",
        "genai/run-4/all/recommendations.json": None,
    }
    items, invalid = advising.run_advice_items(spark, tmp_dir, os.path.join(tmp_dir, "..", os.path.basename(tmp_dir) + "-items"))
    assert invalid == 1
    assert sorted((r.path, r.job, r.advice) for r in items.collect()) == [
        ("genai/run-1/Data & Tech/recommendations.json", "A", "é"),
        ("genai/run-1/all/recommendations.json", "A", "é")]


def test_missing_advice_folder_gives_no_rows(spark, tmp_dir):
    assert advice_json.read_advice_docs(spark, os.path.join(tmp_dir, "absent")).count() == 0


def test_tasks_read_many_advice_files_each(spark, tmp_dir):
    for i in range(200):
        with open(os.path.join(tmp_dir, f"{i}.json"), "w") as fh:
            fh.write(json.dumps({"recommendations": str(i)}) if i else "")
    docs = advice_json.read_advice_docs(spark, tmp_dir)
    assert {r.path: r.recommendations for r in docs.collect()} == {f"{i}.json": str(i) if i else None for i in range(200)}
    assert len(docs.inputFiles()) <= spark.sparkContext.defaultParallelism


def test_folders_of_advice_files_share_tasks(spark, tmp_dir):
    for i in range(200):
        os.makedirs(os.path.join(tmp_dir, f"run {i}%2F/all"))
        for name in ("a.json", "_kept.json", ".a.json.crc"):
            with open(os.path.join(tmp_dir, f"run {i}%2F/all/{name}"), "w") as fh:
                fh.write(json.dumps({"recommendations": str(i)}) if i else "")
    spark.sparkContext.setJobGroup("advice folders", "advice folders")
    docs = advice_json.read_advice_docs(spark, tmp_dir)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    status = spark.sparkContext.statusTracker()
    stages = {s for j in status.getJobIdsForGroup("advice folders") for s in status.getJobInfo(j).stageIds}
    assert max(status.getStageInfo(s).numTasks for s in stages if status.getStageInfo(s)) < 200  # not one for each folder
    assert {r.path: r.recommendations for r in docs.collect()} == {f"run {i}%2F/all/a.json": str(i) if i else None for i in range(200)}
    assert sorted(docs.collect()) == sorted(advice_json._read_by_spark(spark, tmp_dir).collect())


def test_written_csv_files_are_bounded(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr(jobs_csv, "ROWS_PER_FILE", 2)
    curated, _ = quality.curate(frame(spark, [record(record_id=i) for i in range(9)]).coalesce(1))
    jobs_csv.write_curated_jobs(curated, tmp_dir)
    assert len([n for n in os.listdir(tmp_dir) if n.endswith(".csv")]) == 5
    assert sorted(r.record_id for r in jobs_csv.read_curated_jobs(spark, tmp_dir).collect()) == list(range(9))
