"""Physical-plan properties that matter at scale."""

import contextlib
import io
import os

import pytest

from roadlog.plans import audits, cleaning, etl, reports
from roadlog.sources import landed

REPORTS = [
    "injuries_by_borough_month", "crashes_by_day_part", "top_contributing_factors",
    "vehicle_type_mix", "person_outcomes_by_type", "person_age_bands", "severity_by_vehicle_type",
    "persons_per_crash_histogram", "year_over_year_monthly", "rolling_injuries_28d",
    "weekday_hour_counts", "fatal_crash_persons", "pedestrian_actions", "borough_month_rollup",
    "driver_license_by_borough", "safety_equipment_outcomes", "zip_missing_coordinate_rates",
    "factor_pairs", "occupancy_check",
]


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.mark.parametrize("name", REPORTS)
def test_reports_stay_in_the_jvm_and_partitioned(spark, root, name):
    plan = plan_of(getattr(reports, name)(spark, root))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "CartesianProduct",
                "BroadcastNestedLoopJoin", "SinglePartition"):
        assert bad not in plan, bad


def test_scans_read_only_needed_columns(spark, root):
    plan = plan_of(reports.injuries_by_borough_month(spark, root))
    scan = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert "location" not in scan and "contributing_factor" not in scan
    assert "vehicle_type_code" not in scan


def test_keep_one_limits_before_the_shuffle(spark, root):
    plan = plan_of(cleaning.dedup_keep_first(spark, root))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_lookup_filter_reaches_the_scan(spark, root):
    etl_out = etl.etl_from_root(spark, root)
    df = spark.read.parquet(f"{etl_out.folder}/final_parquet").where("collision_id = '3876543'")
    plan = plan_of(df)
    assert "PushedFilters: [IsNotNull(collision_id), EqualTo(collision_id,3876543)]" in plan


def test_audit_has_no_python_and_no_cross_join(spark, root):
    for df in (audits.page_duplicate_counts(spark, root), audits.correction_diff(spark, root),
               audits.crash_child_counts(spark, root)):
        plan = plan_of(df)
        assert "Python" not in plan and "CartesianProduct" not in plan
    assert landed.crashes(spark, root).schema["_seq"].dataType.simpleString() == "bigint"
