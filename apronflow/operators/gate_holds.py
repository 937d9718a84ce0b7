"""Gate holds: time that departures could have waited at the stand instead of in the runway queue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apronflow.functions.sequences import DAY_SECONDS, earlier_sums, with_neighbour


def queue_seconds(runs: DataFrame, departures: DataFrame, bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """``departures`` with ``s_queue``: seconds of taxiing spent in the queue of the runway that was used."""
    r = runs.select("f_id_sep", "queue", F.unix_seconds("t").alias("ts"))
    r = with_neighbour(r, ["f_id_sep"], "ts", [], "next", "n_", bucket_seconds).filter(F.size("queue") > 0)
    ends = departures.select("f_id_sep", F.split("rwy", "/").alias("ends"), F.unix_seconds("t_taxi_start").alias("_from"),
                             F.unix_seconds("t_taxi_end").alias("_to"))
    waits = r.join(ends, "f_id_sep").filter((F.col("ts") >= F.col("_from")) & (F.col("ts") < F.col("_to"))
                                            & F.arrays_overlap("queue", "ends"))
    spent = waits.groupBy("f_id_sep").agg(F.sum(F.col("n_ts") - F.col("ts")).alias("s_queue"))
    return departures.join(spent, "f_id_sep", "left").withColumn("s_queue", F.coalesce("s_queue", F.lit(0)).cast("long"))


def plan_gate_holds(runs: DataFrame, movements: DataFrame) -> DataFrame:
    """A release time from the stand for each departing track that keeps its observed runway entry.

    ``s_free`` is what a taxi without queueing takes: the mean of earlier departures between the same
    red zone and runway, whole seconds, NULL without any.  The track is held at its stand so that it would
    arrive just in time: ``s_saved`` of the ``s_held`` seconds replace queueing, ``s_late`` would have
    made it miss its slot."""
    deps = queue_seconds(runs, movements.filter("type = 'dep'").select(
        "f_id_sep", "rwy", "red_zone", "t_taxi_start", "t_taxi_end", "t_taxi"))
    pair, start, end = ["rwy", "red_zone"], F.unix_seconds("t_taxi_start"), F.unix_seconds("t_taxi_end")
    # One time line per runway and red zone: a departure counts from its runway entry and asks at its start.
    at = F.explode(F.array(F.struct(end.alias("ts"), (F.col("t_taxi") - F.col("s_queue")).alias("free"), F.lit(1).alias("n")),
                           F.struct(start.alias("ts"), F.lit(0).cast("long").alias("free"), F.lit(0).alias("n"))))
    line = deps.select("*", at.alias("_at")).select(*deps.columns, "_at.*")
    d = earlier_sums(line, pair, "ts", ["free", "n"]).filter("n = 0")
    d = d.withColumn("s_free", F.when(F.col("sum_n") > 0, F.floor(F.col("sum_free") / F.nullif("sum_n", F.lit(0)))))
    held = F.coalesce(F.greatest(F.lit(0), end - F.col("s_free") - start), F.lit(0))
    saved = F.least(held, F.col("s_queue"))
    return d.select("f_id_sep", *pair, "t_taxi_start", "t_taxi_end", "s_queue", "s_free",
                    F.timestamp_seconds(start + held).alias("t_release"), held.alias("s_held"), saved.alias("s_saved"),
                    (held - saved).alias("s_late"))
