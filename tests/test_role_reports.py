"""Reports for planning and repair against plain Python over all curated rows."""

import math
from collections import defaultdict
from statistics import fmean

import numpy as np
import pytest

from occurisk import schema as S
from occurisk.operators import approx, quality, repair, reports
from occurisk.plans import curation, dashboard, reporting
from occurisk.sources import jobs_csv

from rows import frame, record

FACTORS = ["task_repetition_pct", "creativity_requirement_pct", "physical_labor_pct", "analytical_complexity_pct", "social_interaction_pct"]


@pytest.fixture(scope="module")
def curated(spark, data_root):
    return curation.curated(spark, f"{data_root}/sf0.001").persist()


@pytest.fixture(scope="module")
def rows(curated):
    return curated.collect()


def test_retraining_options_are_the_nearest_of_lower_risk(curated, rows):
    held = defaultdict(list)
    for row in rows:
        if row.domain != "Other":
            held[row.job_role.lower()].append(row)
    mean = {role: [fmean(r[c] for r in found) for c in [*FACTORS, "automation_risk_pct", "avg_salary_usd"]] for role, found in held.items()}
    expected = {}
    for role, own in mean.items():
        near = sorted((math.dist(own[:5], other[:5]), name) for name, other in mean.items() if other[5] < own[5])
        for rank, (distance, name) in enumerate(near[:3], 1):
            expected[role, rank] = (name, distance, own[5] - mean[name][5], mean[name][6] - own[6])
    found = {(r.job_role, r.rank): tuple(r)[2:] for r in reports.retraining_options(curated).collect()}
    assert found.keys() == expected.keys()
    for key, (name, *numbers) in expected.items():
        assert found[key][0] == name and found[key][1:] == pytest.approx(numbers)


def test_exposure_cube_has_all_subtotals(curated, rows):
    expected = defaultdict(list)
    for row in rows:
        for kept in range(8):
            key = tuple(v if kept >> i & 1 else None for i, v in enumerate((row.domain, row.industry, row.education_level)))
            expected[key].append(row)
    found = {tuple(r)[:3]: r for r in reports.exposure_cube(curated).collect()}
    assert found.keys() == expected.keys()
    for key, group in expected.items():
        assert (found[key]["rows"], found[key].high_risk_rows) == (len(group), sum(r.risk_level == "High" for r in group))
        assert found[key].mean_exposure_pct == pytest.approx(fmean(r.automation_exposure_pct for r in group))
        assert found[key].mean_salary_usd == pytest.approx(fmean(r.avg_salary_usd for r in group))


def test_risk_drivers_equal_least_squares(spark, curated, rows):
    found = {r.domain: r for r in approx.risk_drivers(curated).collect()}
    for domain in {r.domain for r in rows}:
        group = [r for r in rows if r.domain == domain]
        x = np.array([[1, *(r[c] for c in FACTORS)] for r in group])
        y = np.array([r.automation_risk_pct for r in group])
        weights, rest, rank, _ = np.linalg.lstsq(x, y, rcond=None)
        assert found[domain]["rows"] == len(group)
        if rank == 6:
            assert list(found[domain])[2:8] == pytest.approx(weights, rel=1e-6, abs=1e-6)
            assert found[domain].r_squared == pytest.approx(1 - ((y - x @ weights) ** 2).sum() / ((y - y.mean()) ** 2).sum(), abs=1e-8)
        else:
            assert found[domain].intercept is None
    few = quality.curate(frame(spark, [record(), record(automation_risk_score="0.5", task_repetition_level="0.7")]))[0]
    assert list(approx.risk_drivers(few).first())[1:] == [2] + [None] * 7


def test_quarantine_trend_compares_with_the_feeds_last_day(spark):
    import datetime as dt
    row = lambda day, feed, good: record(landed_at=dt.datetime(2026, 1, day, 23), source_file=feed, **({} if good else {"avg_salary_usd": "x"}))
    a, b = "landing/jobs/dt=1/hr-survey-0000.csv", "plain"
    rows = [row(1, a, True), row(1, a, False), row(5, a, False), row(5, "x/hr-survey-0100.csv", False), row(6, a, True), row(5, b, True)]
    found = sorted(((r.feed, r.landing_day.day), r.rows_input, r.rows_quarantine, r.ratio_change) for r in quality.quarantine_trend(frame(spark, rows)).collect())
    assert found == [(("hr-survey", 1), 2, 1, None), (("hr-survey", 5), 2, 2, 0.5), (("hr-survey", 6), 1, 0, -1.0), (("plain", 5), 1, 0, None)]


NUMBERS = [("85,000", 85000), (" $72000 ", 72000), ("64k", 64000), ("$64.5K", 64500), ("1,234,567.5", 1234567.5), ("0,5", 0.5), ("12,34", 12.34),
           ("085,000", 85), ("1,2,3", None), ("1,5.0", None), ("ten", None), ("$", None), ("k", None), ("", None), ("-1,000", -1000)]


def test_numbers_are_read_a_second_time(spark):
    found = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(NUMBERS)], "i int, t string").select("i", repair.reread_number("t").alias("x"))
    assert [r.x for r in found.orderBy("i").collect()] == [x for _, x in NUMBERS]


def test_repaired_records_move_from_quarantine_to_curated(spark, tmp_dir):
    rows = [record(record_id=1, avg_salary_usd="85,000", task_repetition_level="0,5"), record(record_id=2, avg_salary_usd="64k", job_role=""),
            record(record_id=3, training_hours_needed="1,200"), record(record_id=4, avg_salary_usd="$1")]
    found = {r.record_id: r for r in repair.recovered_rows(frame(spark, rows)).collect()}
    assert {k: (r.avg_salary_usd, r.task_repetition_pct, r.repaired) for k, r in found.items()} == {1: (85000, 50.0, ["avg_salary_usd", "task_repetition_level"])}
    jobs_csv.write_csv(frame(spark, rows), f"{tmp_dir}/raw")
    for _ in range(2):  # running it again changes nothing
        counts = curation.run_curation(spark, f"{tmp_dir}/raw", f"{tmp_dir}/curated", f"{tmp_dir}/quarantine", repair_numbers=True).first()
        assert (counts.rows_curated, counts.rows_quarantine) == (2, 2)
        back = {r.record_id: (r.repaired, r.training_hours_needed) for r in jobs_csv.read_curated_jobs(spark, f"{tmp_dir}/curated", others=True).collect()}
        assert back == {1: ("avg_salary_usd,task_repetition_level", 120), 3: (None, None)}


def test_dashboard_tables_equal_the_single_reports(spark, data_root, curated, tmp_dir):
    jobs_csv.write_curated_jobs(curated.repartition(3), f"{tmp_dir}/curated")
    for _ in range(2):
        found = dashboard.run_dashboard(spark, f"{tmp_dir}/curated", f"{tmp_dir}/tables").collect()
    assert len(found) == len({tuple(r)[:3] for r in found})
    for name in ("overall_risk", "risk_by_domain", "top_risk_roles", "factor_profile", "strategic_roles", "upskilling_roles", "experience_vs_risk", "salary_vs_risk"):
        single = getattr(reporting, name)(spark, f"{data_root}/sf0.001")
        expected = {tuple(r)[1:3]: r.value for r in dashboard.numbers(name, single).collect()}
        assert {tuple(r)[1:3]: r.value for r in found if r.dataset == name} == pytest.approx(expected), name
    with pytest.raises(ValueError, match="job_growth_rate"):
        dashboard.dashboard_tables(curated.drop("job_growth_rate"))


def test_older_curated_folders_are_taken_over(spark, tmp_dir):
    # Made-up texts with what the older form escapes.
    notes = ['say "hi", ok', "back\\slash\\\\", 'ends in \\"', "tab\tinside, é", "  padded\t", " "]
    rows = quality.curate(frame(spark, [record(record_id=i) for i in range(len(notes))]))[0]
    older = rows.join(spark.createDataFrame(list(enumerate(notes)), "record_id long, note string"), "record_id").drop(S.DOMAIN)
    older = older.withColumns({c: older[c].cast("string") for c in ("surveyed_at", "landed_at")})
    older.write.option("header", True).option("quoteAll", True).option("escape", "\\").csv(f"{tmp_dir}/older")
    before = sorted(spark.read.text(f"{tmp_dir}/older").collect())
    found = curation.run_import_older(spark, f"{tmp_dir}/older", f"{tmp_dir}/new")
    assert found.columns == [*S.CURATED_COLUMNS, "note"]
    assert {r.record_id: r.note for r in found.collect()} == {i: n.strip() or None for i, n in enumerate(notes)}
    assert {r.domain for r in found.collect()} == {"Health"}
    expected = rows.drop(S.DOMAIN)
    assert sorted(found.select(expected.columns).collect()) == sorted(expected.collect())
    assert sorted(spark.read.text(f"{tmp_dir}/older").collect()) == before
