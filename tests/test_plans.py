"""Physical-plan properties of the heavy jobs."""

import pytest

from apronflow.plans import queries as Q


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [Q.build_state_runs, Q.classify_movements, Q.build_departures, Q.nearest_target])
def test_no_cartesian_product(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    assert "CartesianProduct" not in text


def test_position_scan_is_pruned(spark, sf001):
    plan = Q.tag_zones(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "positions" in line]
    assert scans
    for line in scans:
        assert "heading" not in line and "mode_s" not in line and "ssr" not in line
