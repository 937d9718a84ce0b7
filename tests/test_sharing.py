"""Shared copies: one-to-one pseudonyms that fit together and give the same matches."""

import hashlib
import hmac

import pytest
from pyspark.sql import functions as F

from apronflow.operators.departures import match_tracks
from apronflow.operators.flights import build_flight_versions
from apronflow.operators.movements import classify_movements
from apronflow.operators.sharing import remaining_identities, replace_identities
from apronflow.operators.state_runs import build_state_runs
from apronflow.operators.zone_tags import tag_zones


def test_pseudonyms_are_one_to_one_and_depend_on_the_secret(spark):
    # Made-up identities; the secrets are examples too.
    texts = ["KLM12", "klm12", " KLM12", "Zürich", "", None]
    numbers = [0, 1, -1, 2**63 - 1, -2**63, None]
    df = spark.createDataFrame(list(zip(texts, texts, numbers, numbers)), "acid string, reg string, sfplid long, mode_s long")
    one, again, other = (replace_identities(df, s).collect() for s in ("one", "one", "other"))
    assert one == again
    for c in df.columns:
        kept = 2 if c in ("acid", "reg") else 1
        values = [r[c] for r in one]
        assert len(set(values)) == 6 and values[-kept:] == [r[c] for r in df.collect()][-kept:]
        assert not {r[c] for r in other[:-kept]} & {*values, *texts, *numbers}
    assert all(r["acid"] != r["reg"] and r["sfplid"] != r["mode_s"] for r in one[:4])
    key = hashlib.sha256(b"callsign\0one").digest()
    assert one[3]["acid"] == hmac.new(key, "Zürich".encode(), "sha256").hexdigest()
    with pytest.raises(ValueError):
        replace_identities(df, "")


def test_numbers_stay_distinct_in_bulk(spark):
    ids = spark.range(200_000).select(F.col("id").alias("sfplid"))
    assert replace_identities(ids, "s").distinct().count() == 200_000


def test_an_identity_left_in_either_table_is_found(spark):
    log = spark.createDataFrame([("A", 1), ("", None)], "acid string, sfplid long")
    seen = spark.createDataFrame([("A", 1), ("B", 2)], "f_id string, mode_s long")
    copies = [replace_identities(t, "s") for t in (log, seen)]
    assert remaining_identities([log, seen], copies).isEmpty()
    leak = spark.createDataFrame([("B",)], "acid string")
    assert [tuple(r) for r in remaining_identities([log, seen], [*copies, leak]).collect()] == [("callsign", "B")]
