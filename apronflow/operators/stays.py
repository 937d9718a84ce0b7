"""Raw reports shortened to stays: what a callsign reports while its zones and queue stay the same.

Runs begin where zones or queue change, so a target that stands for minutes needs one row
and not one a second.  Raw reports are dealt once, by a short stretch of time, and sorted.
One function then drops repeated deliveries, tags zones, links queues and keeps the
stays; only these are dealt again, by callsign and day.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apronflow.functions.instants import in_time_order, whole_instants
from apronflow.functions.shipping import ship_by_value
from apronflow.operators.queues import (BUCKET_SECONDS, QUEUE_RADIUS, QUEUE_SPEED, THRESHOLD_PATTERN, assign_queues, chain_labels,
                                        queue_sets)
from apronflow.operators.state_runs import TRACK_GAP
from apronflow.operators.zone_tags import AIR_SPEED, as_floats, sets_within, small_catalogue, tag_zones
from apronflow.sources.positions import dedupe_positions

POINTS = ["t", "f_id", "x", "y", "gs"]
STAYS = ("t timestamp, f_id string, x double, y double, gs long, locs array<string>, queue array<string>, last_ts long, "
         "missed long")
BATCH_ROWS = 50_000

ship_by_value(__name__)


def first_arrivals(reports: pa.Table) -> pa.Table:
    """One report per ``(t, f_id)``: the first of those side by side."""
    t = np.asarray(reports["t"].cast(pa.int64()))
    code = callsign_codes(reports)
    return reports.filter(pa.array(np.concatenate([[True], (t[1:] != t[:-1]) | (code[1:] != code[:-1])])))


def callsign_codes(reports: pa.Table) -> np.ndarray:
    return np.asarray(pc.dictionary_encode(reports["f_id"].combine_chunks(), null_encoding="encode").indices)


def queues_of(ts: np.ndarray, x: np.ndarray, y: np.ndarray, slow: np.ndarray, zone_sets: list[list[str]],
              zones: np.ndarray, radius: float) -> tuple[list[list[str]], np.ndarray]:
    """The sets of queues that occur, and which one each report has."""
    which = np.zeros(len(ts), dtype=np.int64)
    found = [[m[1] for m in (re.match(THRESHOLD_PATTERN, name) for name in names if name) if m] for names in zone_sets]
    seeding = slow & np.array([bool(f) for f in found])[zones]
    if not seeding.any():
        return [[]], which
    # Targets queue only within one second, so seconds without a seed have no queue.
    near = np.flatnonzero(slow & np.isin(ts, ts[seeding]))
    labels = chain_labels(ts[near], x[near], y[near], radius)
    at = np.flatnonzero(seeding[near])
    seeds = pd.Series([found[k] for k in zones[near][at]], index=at).explode()
    lists, which[near] = queue_sets(labels, seeds)
    return lists, which


def _stay_batches(rings: list[tuple[str, list[tuple[float, float]]]], gap: int, stretch: int, speed_max: int, radius: float, air_speed: int):
    sets = sets_within(rings)

    def run(batches):
        for reports in whole_instants(batches, "_ts", BATCH_ROWS):
            reports = first_arrivals(reports)
            ts, x, y = np.asarray(reports["_ts"]), as_floats(reports["x"]), as_floats(reports["y"])
            speed = as_floats(reports["gs"])
            names, zones = sets(x, y)
            queues, queue = queues_of(ts, x, y, speed <= speed_max, names, zones, radius)
            zones = zones + len(names) * (speed >= air_speed)
            names = names + [sorted({*n, "air"}) for n in names]

            code = callsign_codes(reports)
            order = np.argsort(code, kind="stable")
            c, s, z, q = code[order], ts[order], zones[order], queue[order]
            begins = ((c[1:] != c[:-1]) | (z[1:] != z[:-1]) | (q[1:] != q[:-1]) | (s[1:] - s[:-1] >= gap)
                      | (s[1:] // stretch != s[:-1] // stretch))
            first = np.flatnonzero(np.concatenate([[True], begins]))
            last = np.append(first[1:], len(order)) - 1
            strings = pa.list_(pa.string())
            yield from (reports.select(POINTS).take(pa.array(order[first]))
                        .append_column("locs", pa.array(names, strings).take(pa.array(z[first])))
                        .append_column("queue", pa.array(queues, strings).take(pa.array(q[first])))
                        .append_column("last_ts", pa.array(s[last]))
                        .append_column("missed", pa.array(s[last] - s[first] - (last - first)))
                        .combine_chunks().to_batches())
    return run


def stays(reports: DataFrame, zones: DataFrame, gap: int = TRACK_GAP, stretch: int = BUCKET_SECONDS, speed_max: int = QUEUE_SPEED,
          radius: float = QUEUE_RADIUS, air_speed: int = AIR_SPEED) -> DataFrame:
    """``STAYS`` of raw reports: the first report of each stay with its ``locs`` and ``queue``, the time of the last one
    (``last_ts``) and the seconds between without a report (``missed``).

    No stay goes on beyond a ``stretch`` of seconds, which must divide a day, or over a silence of ``gap`` seconds."""
    rings = small_catalogue(zones)
    if rings is None:
        points = assign_queues(tag_zones(dedupe_positions(reports, POINTS), zones, air_speed=air_speed), speed_max, radius, stretch)
        return points.select(*POINTS, "locs", "queue", F.unix_seconds("t").alias("last_ts"), F.lit(0).cast("long").alias("missed"))
    own = reports.select(F.unix_seconds("t").alias("_ts"), *POINTS, "src_file", "line_no")
    arrivals = in_time_order(own, "_ts", stretch, "t", "f_id", "src_file", "line_no")
    return arrivals.select("_ts", *POINTS).mapInArrow(_stay_batches(rings, gap, stretch, speed_max, radius, air_speed), STAYS)
