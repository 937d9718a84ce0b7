"""Surface-movement jobs against the reference SQL on the small tables."""

import pytest

from apronflow.plans import queries as Q
from apronflow.plans import reference_sql as R
from oracle import assert_same_rows

CASES = [
    ("ingest_positions", Q.ingest_positions, R.INGEST_POSITIONS_SQL),
    ("load_zone_catalogue", Q.load_zones, R.ZONE_CATALOGUE_SQL),
    ("polylines_to_zones", Q.red_zones, R.RED_ZONES_SQL),
    ("polyline_segments", Q.drawing_segments, R.POLYLINE_SEGMENTS_SQL),
    ("load_aircraft_types", Q.aircraft_types, R.AIRCRAFT_TYPES_SQL),
    ("tag_zones", Q.tag_zones, R.TAGGED_POSITIONS_SQL),
    ("runway_queues", Q.runway_queues, R.RUNWAY_QUEUES_SQL),
    ("build_state_runs", Q.build_state_runs, R.STATE_RUNS_SQL),
    ("classify_movements", Q.classify_movements, R.MOVEMENT_CLASSES_SQL),
    ("zone_dwell_times", Q.zone_dwell_times, R.DWELL_TIMES_SQL),
    ("mean_taxi_out_by_runway", Q.mean_taxi_out_by_runway, R.MEAN_TAXI_OUT_SQL),
    ("movement_census", Q.movement_census, R.MOVEMENT_CENSUS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


# A few hours of traffic hold no conflict, so these take a whole day.
DAY_CASES = [
    ("runway_conflicts", Q.runway_conflicts, R.RUNWAY_CONFLICTS_SQL),
    ("plan_gate_holds", Q.plan_gate_holds, R.PLAN_GATE_HOLDS_SQL),
]


@pytest.mark.parametrize("name,job,sql", DAY_CASES, ids=[c[0] for c in DAY_CASES])
def test_a_whole_day_matches_reference_sql(spark, sf01, name, job, sql):
    found = job(spark, sf01).cache()
    assert not found.isEmpty()
    assert_same_rows(found, sf01, sql)
