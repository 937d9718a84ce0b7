"""Copies of the flight log and positions that can be given away.

Callsigns, plan ids, registrations and airframe addresses are replaced by keyed
pseudonyms.  They depend on nothing but the value, its kind and the secret, so the tables
still fit together, and so do copies made on different days.  Without the secret nobody can
tell whose pseudonym it is, nor compute the one of a known callsign.

Query plans contain the key: keep the event logs of these jobs as private as the secret.
"""

from __future__ import annotations

from functools import reduce
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = {
    "callsign": ("acid", "f_id"),
    "plan": ("sfplid",),
    "registration": ("reg",),
    "airframe": ("mode_s",),
}
HALF = (1 << 32) - 1
ROUNDS = 4


def _keyed_hash(secret: str, kind: str, text: Column) -> Column:
    """HMAC-SHA256 in hexadecimal digits, under a key of its own for each kind."""
    key = sha256(f"{kind}\0{secret}".encode()).digest().ljust(64, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(text, "UTF-8")), 256))), 256)


def text_pseudonym(secret: str, kind: str, value: Column) -> Column:
    """64 hexadecimal digits for a text; NULL and empty texts stay."""
    return F.when(value == "", value).otherwise(_keyed_hash(secret, kind, value))


def number_pseudonym(secret: str, kind: str, value: Column) -> Column:
    """Another 64-bit number for each number; NULL stays.

    A Feistel network, hence one-to-one: each round mixes a hash of one half into the other."""
    start = F.struct(F.shiftrightunsigned(value, 32).alias("l"), value.bitwiseAND(F.lit(HALF)).alias("r"))

    def mix(halves: Column, turn: Column) -> Column:
        digits = _keyed_hash(secret, kind, F.concat_ws(":", turn.cast("string"), halves["r"].cast("string")))
        word = F.conv(F.substring(digits, 1, 8), 16, 10).cast("long")
        return F.struct(halves["r"].alias("l"), halves["l"].bitwiseXOR(word).alias("r"))
    mixed = F.reduce(F.array(*map(F.lit, range(ROUNDS))), start, mix,
                     lambda h: F.shiftleft(h["l"], 32).bitwiseOR(h["r"]))
    return F.when(value.isNotNull(), mixed)


def replace_identities(df: DataFrame, secret: str) -> DataFrame:
    """``df`` with every identity column replaced; rows, order of columns and all other values stay."""
    if not secret:
        raise ValueError("an empty secret protects nothing")
    numbers = {c for c, kind in df.dtypes if kind == "bigint"}
    return df.withColumns({
        c: (number_pseudonym if c in numbers else text_pseudonym)(secret, kind, F.col(c))
        for kind, columns in KINDS.items() for c in columns if c in df.columns})


def remaining_identities(originals: list[DataFrame], copies: list[DataFrame]) -> DataFrame:
    """``kind, value`` of every original identity that also occurs in the copies, in whichever table; empty if all is well."""
    def values(tables: list[DataFrame]) -> DataFrame:
        columns = [t.select(F.lit(kind).alias("kind"), F.col(c).cast("string").alias("value")).distinct()
                   for t in tables for kind, names in KINDS.items() for c in names if c in t.columns]
        return reduce(DataFrame.union, columns).filter("value <> ''").distinct()
    return values(originals).join(values(copies), ["kind", "value"], "left_semi")
