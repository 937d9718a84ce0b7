"""Named jobs over a folder of raw tables.

Every function here takes a session and the folder holding the raw tables and
returns the job's result as a DataFrame.  They compose the operators of this
package; shared stages are built once per call by ``DepartureStages``.
"""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apronflow.models import baselines as B
from apronflow.models import feedback as FB
from apronflow.operators import movements as MV
from apronflow.operators import quality as Q
from apronflow.operators.flights import departure_anchors
from apronflow.operators.queues import THRESHOLD_PATTERN
from apronflow.operators.training import build_training_set as training_set
from apronflow.plans import flights as FL
from apronflow.plans import surface as S
from apronflow.plans.departures import DepartureStages, forecasts, runway_plans
from apronflow.session import materialize, stage_path
from apronflow.sources.flight_log import rejected_line_counts
from apronflow.sources.positions import dedupe_positions, snapshot_at
from apronflow.sources.tables import read_table
from apronflow.sources.zones import load_zone_catalogue, polyline_segments, polylines_to_zones
from apronflow.functions.calendar import HOME_ZONE, local_calendar


# Sources -------------------------------------------------------------------

def ingest_positions(spark: SparkSession, base: str) -> DataFrame:
    return S.positions(spark, base)


def ingest_flight_log(spark: SparkSession, base: str) -> DataFrame:
    return FL.typed_log(spark, base)


def flight_log_rejects(spark: SparkSession, base: str) -> DataFrame:
    return rejected_line_counts(read_table(spark, base, "flight_log"))


def load_zones(spark: SparkSession, base: str) -> DataFrame:
    return load_zone_catalogue(read_table(spark, base, "zone_docs"))


def red_zones(spark: SparkSession, base: str) -> DataFrame:
    return polylines_to_zones(read_table(spark, base, "drawing_entities"))


def drawing_segments(spark: SparkSession, base: str) -> DataFrame:
    return polyline_segments(read_table(spark, base, "drawing_entities"))


def aircraft_types(spark: SparkSession, base: str) -> DataFrame:
    return FL.aircraft_types(spark, base)


# Surface movements ---------------------------------------------------------

def tag_zones(spark: SparkSession, base: str) -> DataFrame:
    return S.tagged_positions(spark, base).select("t", "f_id", "x", "y", "gs", "locs")


def runway_queues(spark: SparkSession, base: str) -> DataFrame:
    return S.queues(spark, base)


def build_state_runs(spark: SparkSession, base: str) -> DataFrame:
    return S.state_runs(spark, base)


def classify_movements(spark: SparkSession, base: str) -> DataFrame:
    return S.movement_classes(spark, base)


def zone_dwell_times(spark: SparkSession, base: str, outer_ramp: bool = False) -> DataFrame:
    """Seconds per zone and queue of each track; ``outer_ramp`` adds ``xramp``, the ramp outside all red zones."""
    return S.dwell_times(spark, base, outer_ramp)


def build_movements(spark: SparkSession, base: str) -> DataFrame:
    return S.movements(spark, base)


def mean_taxi_out_by_runway(spark: SparkSession, base: str) -> DataFrame:
    return S.taxi_out_by_runway(spark, base)


def taxi_routes(spark: SparkSession, base: str) -> DataFrame:
    return S.routes(spark, base)


def runway_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Every time that two targets were on the same runway at once."""
    from apronflow.operators.conflicts import runway_conflicts as conflicts
    return conflicts(S.materialized_state_runs(spark, base))


def plan_gate_holds(spark: SparkSession, base: str) -> DataFrame:
    """How long each departure could have waited at its stand instead of in the runway queue."""
    from apronflow.operators.gate_holds import plan_gate_holds as plan
    runs = S.materialized_state_runs(spark, base)
    return plan(runs, materialize(S.classify_movements(runs)))


def movement_census(spark: SparkSession, base: str) -> DataFrame:
    return Q.movement_census(S.movement_classes(spark, base))


def first_report_instant(spark: SparkSession, base: str):
    """The earliest report time of the table (used as the default instant)."""
    return S.positions(spark, base).agg(F.min("t")).first()[0]


def snapshot(spark: SparkSession, base: str, t=None, f_id: str | None = None) -> DataFrame:
    pos = S.positions(spark, base)
    if t is None:
        t = first_report_instant(spark, base)
    return snapshot_at(pos, t, f_id)


def nearest_target(spark: SparkSession, base: str, max_dist: float | None = None) -> DataFrame:
    from apronflow.operators.nearest import nearest_target as nearest
    return nearest(dedupe_positions(read_table(spark, base, "positions"), ["t", "f_id", "x", "y"]), max_dist)


# Flight plans -----------------------------------------------------------------

def clean_flight_log(spark: SparkSession, base: str) -> DataFrame:
    return FL.clean_log(spark, base)


def build_flight_versions(spark: SparkSession, base: str) -> DataFrame:
    return FL.flight_versions(spark, base)


def diff_tables(spark: SparkSession, base: str) -> DataFrame:
    return FL.newest_delivery_changes(spark, base)


def predict_open_departures(spark: SparkSession, base: str) -> DataFrame:
    from apronflow.models.open_departures import predict_open_departures as predict
    return predict(materialize(FL.clean_log(spark, base)), FL.aircraft_types(spark, base),
                   read_table(spark, base, "departure_history"))


def departure_anchors_job(spark: SparkSession, base: str) -> DataFrame:
    return departure_anchors(FL.flight_versions(spark, base))


def anchor_derivation_diff(spark: SparkSession, base: str) -> DataFrame:
    st = DepartureStages(spark, base)
    return Q.anchor_derivation_diff(st.versions, st.anchors)


def flight_timeline(spark: SparkSession, base: str) -> DataFrame:
    """Logged stand and runway times of each flight beside those seen by surveillance."""
    from apronflow.operators.timelines import flight_timeline as timeline
    st = DepartureStages(spark, base)
    return timeline(st.versions, st.movements)


def estimate_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """Errors of off-block and landing estimates, by how long before the event they are read."""
    from apronflow.operators.timelines import estimate_accuracy as accuracy
    return accuracy(FL.flight_versions(spark, base))


# Forecasts ------------------------------------------------------------------

def build_forecasts(spark: SparkSession, base: str) -> DataFrame:
    return forecasts(spark, base)


def build_runway_plans(spark: SparkSession, base: str) -> DataFrame:
    return runway_plans(spark, base)


# Departures -----------------------------------------------------------------

def match_tracks(spark: SparkSession, base: str) -> DataFrame:
    return DepartureStages(spark, base).matched


def horizon_probes(spark: SparkSession, base: str) -> DataFrame:
    return DepartureStages(spark, base).probes


def traffic_counts(spark: SparkSession, base: str) -> DataFrame:
    return DepartureStages(spark, base).traffic


def latest_weather(spark: SparkSession, base: str) -> DataFrame:
    return DepartureStages(spark, base).weather


def latest_runway_plan(spark: SparkSession, base: str) -> DataFrame:
    return DepartureStages(spark, base).runway


def build_departures(spark: SparkSession, base: str) -> DataFrame:
    return DepartureStages(spark, base).departures


def build_training_set(spark: SparkSession, base: str) -> DataFrame:
    return DepartureStages(spark, base).training


def match_funnel(spark: SparkSession, base: str) -> DataFrame:
    st = DepartureStages(spark, base)
    return Q.match_funnel(st.anchors, st.movements)


def runway_mismatches(spark: SparkSession, base: str) -> DataFrame:
    return Q.runway_mismatches(DepartureStages(spark, base).departures)


def horizon_coverage(spark: SparkSession, base: str) -> DataFrame:
    st = DepartureStages(spark, base)
    return Q.horizon_coverage(st.matched, st.probes)


def missing_enrichment(spark: SparkSession, base: str) -> DataFrame:
    return Q.missing_enrichment(DepartureStages(spark, base).departures)


def null_profile(spark: SparkSession, base: str) -> DataFrame:
    return Q.null_profile(DepartureStages(spark, base).departures)


def duplicate_keys(spark: SparkSession, base: str) -> DataFrame:
    st = DepartureStages(spark, base)
    checks = [
        Q.duplicate_keys_of(S.positions(spark, base), "ingest_positions", ["t", "f_id"]),
        Q.duplicate_keys_of(st.runs, "build_state_runs", ["f_id_sep", "t"]),
        Q.duplicate_keys_of(st.movements, "classify_movements", ["f_id_sep"]),
        Q.duplicate_keys_of(st.versions, "build_flight_versions", ["flt_sep_id", "t"]),
        Q.duplicate_keys_of(forecasts(spark, base), "build_forecasts", ["forecast_id", "t"]),
        Q.duplicate_keys_of(runway_plans(spark, base), "build_runway_plans", ["t_publish", "valid_from"]),
        Q.duplicate_keys_of(st.departures, "build_departures", ["flt_sep_id", "t_predict"]),
        Q.shared_flight_starts(st.versions),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def queue_names(spark: SparkSession, base: str) -> list[str]:
    """Queues seeded by the threshold zones of the catalogue (a short list)."""
    z = load_zone_catalogue(read_table(spark, base, "zone_docs"))
    rows = (z.filter(F.col("name").rlike(THRESHOLD_PATTERN))
            .select(F.regexp_extract("name", THRESHOLD_PATTERN, 1).alias("q")).distinct().collect())
    return sorted(r["q"] for r in rows)


def widen_dwell(spark: SparkSession, base: str, horizon: int = 0) -> DataFrame:
    d = DepartureStages(spark, base).departures.filter(F.col("horizon") == horizon)
    keys = [f"{q}_queue" for q in queue_names(spark, base)]
    return MV.widen_dwell(d, keys)


def own_queue_time(spark: SparkSession, base: str) -> DataFrame:
    return MV.own_queue_time(DepartureStages(spark, base).departures)


def queue_profile(spark: SparkSession, base: str, by: str = "month", year: int | None = None) -> DataFrame:
    d = DepartureStages(spark, base).departures
    return MV.queue_profile(MV.own_queue_time(d).join(
        d.select("flt_sep_id", "horizon", "t_taxi_end"), ["flt_sep_id", "horizon"]), by, year, HOME_ZONE)


# Baselines and evaluation -------------------------------------------------------

def mean_baseline(spark: SparkSession, base: str) -> DataFrame:
    return B.mean_baseline(DepartureStages(spark, base).training)


def backoff_means(spark: SparkSession, base: str) -> DataFrame:
    return B.backoff_means(DepartureStages(spark, base).training)


def rolling_backtest(spark: SparkSession, base: str) -> DataFrame:
    st = DepartureStages(spark, base)
    tr = st.training.join(st.departures.select("flt_sep_id", "horizon", "t_taxi_end"), ["flt_sep_id", "horizon"])
    return B.rolling_backtest(tr)


def summarize_folds(spark: SparkSession, base: str) -> DataFrame:
    return B.summarize_folds(rolling_backtest(spark, base))


def queue_effect(spark: SparkSession, base: str, window_min: int = 60) -> DataFrame:
    """Correlations of own and recent queue times with taxi times and back-off errors."""
    from apronflow.models.queue_effect import queue_effect as effect
    st = DepartureStages(spark, base)
    own = MV.own_queue_time(st.departures).join(
        st.departures.select("flt_sep_id", "horizon", "t_predict", "t_taxi_end"), ["flt_sep_id", "horizon"])
    return effect(B.backoff_means(materialize(st.training)), materialize(own), window_min)


def _scored_with_times(st: DepartureStages, horizon: int = 30) -> DataFrame:
    """Back-off predictions of one horizon with their prediction and taxi-end
    times; materialized because the feedback jobs read them many times."""
    scored = B.backoff_means(st.training).filter(F.col("horizon") == horizon)
    times = st.departures.select("flt_sep_id", "horizon", "t_predict", "t_taxi_end")
    return materialize(scored.join(times, ["flt_sep_id", "horizon"]))


def lookback_error_mean(spark: SparkSession, base: str, window_min: float = FB.FEEDBACK_TERMS[0][0]) -> DataFrame:
    return FB.lookback_error_mean(_scored_with_times(DepartureStages(spark, base)), window_min)


def feedback_correction(spark: SparkSession, base: str) -> DataFrame:
    return FB.feedback_correction(_scored_with_times(DepartureStages(spark, base))).select(
        "flt_sep_id", "horizon", "y", "y_hat", "y_hat_corr")


def tune_feedback(spark: SparkSession, base: str) -> DataFrame:
    return FB.tune_feedback(_scored_with_times(DepartureStages(spark, base)))


# Features and models ---------------------------------------------------------

def _training(spark: SparkSession, base: str) -> DataFrame:
    return materialize(DepartureStages(spark, base).training)


def _log(spark: SparkSession, log: str | None) -> str:
    """The evaluation log to append to: the one named, or a fresh one under the checkpoint root."""
    return log or stage_path(spark, "eval-log")


def quantile_encode(spark: SparkSession, base: str) -> DataFrame:
    from apronflow.models import features as FE
    tr = _training(spark, base)
    return FE.quantile_encode(tr, B.fit_rows(tr, 30))


def impute_and_scale(spark: SparkSession, base: str) -> DataFrame:
    from apronflow.models import features as FE
    tr = _training(spark, base)
    return FE.impute_and_scale(tr, B.fit_rows(tr, 30))


def one_hot_encode(spark: SparkSession, base: str) -> DataFrame:
    from apronflow.models import features as FE
    tr = _training(spark, base)
    return FE.one_hot_encode(tr, B.fit_rows(tr, 30))


def build_feature_vectors(spark: SparkSession, base: str) -> DataFrame:
    from apronflow.models import features as FE
    return FE.training_features(_training(spark, base), 30)


# Side lists of the audits and reject reports ----------------------------------

def forecast_rejects(spark: SparkSession, base: str) -> DataFrame:
    from apronflow.operators.forecasts import parse_forecast_meta, validate_forecasts
    return validate_forecasts(parse_forecast_meta(read_table(spark, base, "weather_meta")),
                              read_table(spark, base, "weather_values"))


def forecast_hour_mismatches(spark: SparkSession, base: str) -> DataFrame:
    from apronflow.operators.forecasts import hour_label_mismatches
    return hour_label_mismatches(read_table(spark, base, "weather_meta"), read_table(spark, base, "weather_values"))


def runway_period_rejects(spark: SparkSession, base: str) -> DataFrame:
    from apronflow.operators.runway_plans import rejected_periods
    return rejected_periods(read_table(spark, base, "runway_forms"))


def double_tracks(spark: SparkSession, base: str) -> DataFrame:
    return Q.double_tracks(S.movement_classes(spark, base))


def runway_mismatch_list(spark: SparkSession, base: str) -> DataFrame:
    return Q.runway_mismatch_list(DepartureStages(spark, base).departures)


def flights_without_estimate(spark: SparkSession, base: str) -> DataFrame:
    st = DepartureStages(spark, base)
    return Q.flights_without_estimate(st.matched, st.probes)


def missing_enrichment_rows(spark: SparkSession, base: str) -> DataFrame:
    return Q.missing_enrichment_rows(DepartureStages(spark, base).departures)
