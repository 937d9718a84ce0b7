"""Tower flight-plan change log: raw ``;``-separated lines to typed rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The 51 fields of one change-log line, in file order.
FIELDS = (
    "t sfplid acid adep dest eobt actype wtc flightState etd retd atd eta ata aibt aobt eibt etot "
    "tsat ttot asrt sobt tobt slot firDelay trwy lrwy depGnr arrGnr sid ssr text as_corr_state "
    "as_airport_area as_presentation_area fpos_state ctot heli_ind engine_type nr_of_engine bat "
    "stack reg mtw edit mlut cdmfs rpark deicing_state center_crossing vlc"
).split()

# Kept fields by type: epoch-second times, 64-bit integers and strings.
TIME_FIELDS = ("t eobt etd retd atd eta ata aibt aobt eibt etot tsat ttot asrt sobt tobt slot ctot").split()
LONG_FIELDS = ("sfplid", "firDelay")
STRING_FIELDS = ("acid adep dest actype trwy lrwy depGnr arrGnr sid reg deicing_state stack "
                 "center_crossing").split()

# Output column order of the typed log.
LOG_COLUMNS = [
    "src_file", "line_no", "t", "sfplid", "acid", "adep", "dest", "eobt", "actype", "etd", "retd",
    "atd", "eta", "ata", "aibt", "aobt", "eibt", "etot", "tsat", "ttot", "asrt", "sobt", "tobt",
    "slot", "firDelay", "trwy", "lrwy", "depGnr", "arrGnr", "sid", "ctot", "stack", "reg",
    "deicing_state", "center_crossing",
]

SENTINEL_FLOOR = 31536000   # epochs inside the first year of 1970 mean "unknown"
MIN_SEPARATORS = len(FIELDS) - 1


def separator_count(line: Column) -> Column:
    return F.length(line) - F.length(F.replace(line, F.lit(";"), F.lit("")))


def _integer(field: Column) -> Column:
    return F.when(field.rlike(r"^-?[0-9]{1,18}$"), field.cast("long"))


def parse_time(seconds: Column, floor: int = SENTINEL_FLOOR) -> Column:
    """Epoch seconds to a timestamp; NULL or a sentinel gives NULL."""
    return F.when(seconds >= floor, F.timestamp_seconds(seconds))


def split_lines(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw lines into (kept, rejected); a kept line has at least 50 ';'."""
    counted = raw.withColumn("_seps", separator_count(F.col("line")))
    ok = F.coalesce(F.col("_seps") >= MIN_SEPARATORS, F.lit(False))
    return counted.filter(ok).drop("_seps"), counted.filter(~ok).drop("_seps")


def parse_lines(kept: DataFrame) -> DataFrame:
    """Typed log rows (33 kept fields plus ``src_file, line_no``)."""
    # In steps of their own, each line is split once and each number is checked once.  The time comes first and is cut off by
    # itself: Spark moves later filters on it to the raw lines, which they would otherwise split again.
    line = F.replace("line", F.lit(" "), F.lit(""))
    kept = kept.select("src_file", "line_no", F.substring_index(line, ";", 1).alias("_first"), F.split(line, ";").alias("_parts"))
    raw = {name: F.get("_parts", i) if i else F.col("_first") for i, name in enumerate(FIELDS)}
    fields = kept.select("src_file", "line_no", *[(raw[c] if c in STRING_FIELDS else _integer(raw[c])).alias(c) for c in LOG_COLUMNS[2:]])
    cols = {c: parse_time(F.col(c)) for c in TIME_FIELDS} | {c: F.when(F.col(c) != "", F.col(c)) for c in STRING_FIELDS}
    return fields.select("src_file", "line_no", *[cols.get(c, F.col(c)).alias(c) for c in LOG_COLUMNS[2:]])


def ingest_flight_log(raw: DataFrame) -> DataFrame:
    kept, _ = split_lines(raw)
    return parse_lines(kept)


def rejected_line_counts(raw: DataFrame) -> DataFrame:
    """Number of short (rejected) lines per source file."""
    _, rejected = split_lines(raw)
    return rejected.groupBy("src_file").agg(F.count("*").alias("n_rejected"))
