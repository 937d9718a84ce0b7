"""Not-modified revisit records of a web archive, resolved to full responses.

A revisit says that a page was fetched again and had not changed.  It is joined
to the latest earlier full response with the same canonical URL; its validators
must agree with that response's, and only the headers that a not-modified answer
may carry replace the stored ones.

The as-of join looks within one hour of one URL first.  Per URL and hour only the
last response goes on to later hours, so a URL that is fetched all day long never
meets in one task with its whole day or history.  Payloads join last.  The revisits of
one response are dealt into ``PARTS`` for that, and each part that has any takes a copy.

Records: record_id, record_type ('response' or 'revisit'), url, fetched_at,
headers (lower-case names), payload.  Each revisit gives one row.  ``state`` is
'resolved', 'changed' (a validator differs) or 'orphan' (no earlier response, or
no URL or time); only resolved rows have a payload.  At the same instant the
smaller record id counts as earlier.  Rows that are fully equal count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from apronflow.llm.stages import stored

#: Parts that the revisits of one response are dealt into at most.
PARTS = 1000
#: Headers that a not-modified answer may renew.
RENEWED = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")


def canonical_url(url: Column) -> Column:
    """Host in lower case without ``www.`` and default port, path and query without
    fragment, tracking parameters and final slash; the scheme does not count."""
    rest = F.regexp_replace(F.regexp_replace(F.trim(url), "^[A-Za-z][A-Za-z0-9+.-]*://", ""), "#.*$", "")
    host = F.regexp_replace(F.regexp_replace(F.lower(F.regexp_extract(rest, "^[^/?]*", 0)), "^www[.]", ""), ":(80|443)$", "")
    tail = F.regexp_replace(F.regexp_replace(rest, "^[^/?]*", ""), "(?<=[?&])(utm_[a-z]+|ref)=[^&]*&?", "")
    return F.concat(host, F.regexp_replace(tail, "[/?&]+$", ""))


def _agree(new: Column, old: Column) -> Column:
    """Entity tags decide where both have one, else the dates of the last change; without either nothing speaks against."""
    tag = lambda headers: F.regexp_replace(headers["etag"], "^W/", "")
    return F.coalesce(tag(new) == tag(old), new["last-modified"] == old["last-modified"], F.lit(True))


def by_hour(records: DataFrame) -> DataFrame:
    """The records without payload, with ``page`` and ``hour``, which together say what is searched at once."""
    headers = F.coalesce("headers", F.map_from_arrays(F.array().cast("array<string>"), F.array().cast("array<string>")))
    hour = F.floor(F.unix_seconds(F.col("fetched_at").cast("timestamp")) / 3600)
    return records.select("record_id", "record_type", "url", "fetched_at", headers.alias("headers"),
                          canonical_url(F.col("url")).alias("page"), hour.alias("hour"))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """record_id, url, fetched_at, referred_id, state, merged headers and payload of every revisit."""
    slim = by_hour(records)
    full = F.when((F.col("record_type") == "response") & F.col("page").isNotNull() & F.col("fetched_at").isNotNull(),
                  F.struct("fetched_at", "record_id", "headers"))
    # Repeated orphans without URL or time would share one key; they need no partner.
    known = slim.filter("page IS NOT NULL AND fetched_at IS NOT NULL")
    so_far = Window.partitionBy("page", "hour").orderBy("fetched_at", "record_id").rowsBetween(Window.unboundedPreceding, -1)
    same_hour = (known.withColumn("last", F.last(full, ignorenulls=True).over(so_far))
                .filter("record_type = 'revisit'"))
    hourly = known.filter("record_type = 'response'").groupBy("page", "hour").agg(
        F.max_by("headers", F.struct("fetched_at", "record_id")).alias("headers"),
        F.max(F.struct("fetched_at", "record_id")).alias("at"))
    hours = hourly.select("page", "hour", F.struct("at.fetched_at", "at.record_id", "headers").alias("found")).unionByName(
        same_hour.filter("last IS NULL").select("page", "hour").distinct(), allowMissingColumns=True)
    # One row an hour that has responses, and one an hour that lacks an early one.
    before = (hours.groupBy("page", "hour").agg(F.first("found", ignorenulls=True).alias("found"))
              .withColumn("earlier", F.last("found", ignorenulls=True).over(
                  Window.partitionBy("page").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)))
              .filter("earlier IS NOT NULL").select("page", "hour", "earlier"))
    placed = same_hour.join(before, ["page", "hour"], "left").withColumn("last", F.coalesce("last", "earlier"))
    lost = slim.filter("record_type = 'revisit' AND (page IS NULL OR fetched_at IS NULL)")
    placed = placed.select("record_id", "url", "fetched_at", "headers", "last").unionByName(
        lost.select("record_id", "url", "fetched_at", "headers"), allowMissingColumns=True)
    placed = (placed.withColumn("sent", F.array_sort(F.map_entries("headers")))
              .dropDuplicates(["record_id", "url", "fetched_at", "sent"]).drop("sent"))
    old = F.col("last.headers")
    renewed = F.map_filter("headers", lambda name, _: name.isin(*RENEWED))
    state = F.when(F.col("last").isNull(), "orphan").when(_agree(F.col("headers"), old), "resolved").otherwise("changed")
    merged = F.map_concat(F.map_filter(old, lambda name, _: ~F.array_contains(F.map_keys(renewed), name)), renewed)
    rows = placed.withColumn("state", state).select(
        "record_id", "url", "fetched_at", F.when(F.col("state") == "resolved", F.col("last.record_id")).alias("referred_id"),
        "state", F.when(F.col("state") == "resolved", merged).otherwise(F.col("headers")).alias("headers"))
    # Read twice: for the parts in use and for the rows themselves.
    rows = stored(rows.withColumn("part", F.pmod(F.xxhash64("record_id"), F.lit(PARTS))), "revisits")
    payloads = (records.filter("record_type = 'response'").select(F.col("record_id").alias("referred_id"), "payload")
                .dropDuplicates(["referred_id"])
                .join(rows.filter("referred_id IS NOT NULL").select("referred_id", "part").distinct(), "referred_id"))
    return rows.join(payloads, ["referred_id", "part"], "left").select(*[c for c in rows.columns if c != "part"], "payload")
