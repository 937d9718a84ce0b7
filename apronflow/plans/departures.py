"""Departure jobs: from raw tables to the departures table and training set.

The shared stages are materialized once per call: flight versions (read by
anchors, probes and traffic counts), movements (read by matching and dwell)
and the probes (read by every enrichment).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from apronflow.operators import departures as D
from apronflow.operators.forecasts import build_forecasts
from apronflow.operators.flights import departure_anchors
from apronflow.operators.runway_plans import build_runway_plans
from apronflow.operators.training import build_training_set
from apronflow.plans import flights as FL
from apronflow.plans import surface as S
from apronflow.session import materialize
from apronflow.sources.tables import read_table


def forecasts(spark: SparkSession, base_dir: str) -> DataFrame:
    return build_forecasts(read_table(spark, base_dir, "weather_meta"),
                           read_table(spark, base_dir, "weather_values"))


def runway_plans(spark: SparkSession, base_dir: str) -> DataFrame:
    return build_runway_plans(read_table(spark, base_dir, "runway_forms"))


class DepartureStages:
    """Lazily built, materialized stages of the departures pipeline.

    Stages that are already stored can be given by name; they are not built again."""

    def __init__(self, spark: SparkSession, base_dir: str, **stored: DataFrame):
        self.spark, self.base_dir = spark, base_dir
        self._cache: dict[str, DataFrame] = stored

    def _get(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def versions(self) -> DataFrame:
        return self._get("versions", lambda: materialize(FL.flight_versions(self.spark, self.base_dir)))

    @property
    def anchors(self) -> DataFrame:
        return self._get("anchors", lambda: departure_anchors(self.versions))

    @property
    def runs(self) -> DataFrame:
        return self._get("runs", lambda: S.materialized_state_runs(self.spark, self.base_dir))

    @property
    def movements(self) -> DataFrame:
        from apronflow.operators.movements import classify_movements
        return self._get("movements", lambda: materialize(classify_movements(self.runs)))

    @property
    def dwell(self) -> DataFrame:
        from apronflow.operators.movements import zone_dwell_times
        return self._get("dwell", lambda: zone_dwell_times(self.runs))

    @property
    def matched(self) -> DataFrame:
        return self._get("matched", lambda: materialize(D.match_tracks(self.anchors, self.movements)))

    @property
    def probes(self) -> DataFrame:
        return self._get("probes", lambda: materialize(D.horizon_probes(self.matched, self.versions)))

    @property
    def types(self) -> DataFrame:
        return self._get("types", lambda: FL.aircraft_types(self.spark, self.base_dir))

    @property
    def traffic(self) -> DataFrame:
        return self._get("traffic", lambda: D.traffic_counts(self.probes, self.versions))

    @property
    def weather(self) -> DataFrame:
        return self._get("weather", lambda: D.latest_weather(
            self.probes, self._get("forecasts", lambda: forecasts(self.spark, self.base_dir))))

    @property
    def runway(self) -> DataFrame:
        return self._get("runway", lambda: D.latest_runway_plan(
            self.probes, self._get("runway_plans", lambda: runway_plans(self.spark, self.base_dir))))

    @property
    def departures(self) -> DataFrame:
        return self._get("departures", lambda: materialize(D.build_departures(
            self.matched, self.probes, self.dwell, self.traffic, self.weather, self.runway, self.types)))

    @property
    def training(self) -> DataFrame:
        return self._get("training", lambda: build_training_set(self.departures))
