"""Personal data: patterns propose spans, checksums confirm them, context decides the doubtful ones.

Splitting a text at a pattern gives what lies between the matches, extracting
the pattern gives the matches; their running lengths are the offsets.  So spans
come from built-in functions alone, within one row, without a shuffle.

E-mail and IP addresses, cards and phone numbers with a country code are sure:
context only raises their score.  Account numbers (IBAN) have the length that
their country prescribes, so that words after them do not count, and need their
mod-97 checksum.  Each place where one may begin is tried, also within a
candidate that fails.  Phone numbers without a country code are spans only with a telling word
shortly before.

Offsets count code points, the end is exclusive.  A null text is an empty one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NAME = "[A-Za-z0-9._%+-]"
#: Length of an account number to the countries that prescribe it.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FK FI FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
_BY_COUNTRY = "|".join(
    rf"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}" for length, codes in IBAN_COUNTRIES.items())
_LISTED = "|".join(IBAN_COUNTRIES.values()).replace(" ", "|")
#: Kind to its pattern.  Possessive groups keep long runs off the regex engine's
#: stack.  The guard before the address lets a match begin at the
#: start of a run or right after the last match only; the spans are the same as
#: without it, but no run is scanned again from each of its characters.  The account
#: number is looked at ahead and only its first letter taken, so a candidate that
#: fails hides no other; country codes not listed may have any length.
PATTERNS = {
    "email": rf"(?:\G|(?<!{_NAME})){_NAME}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9]++(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "iban": rf"\b(?=[A-Z]{{2}}[0-9]{{2}})(?=((?:{_BY_COUNTRY}|(?!{_LISTED})[A-Z0-9]{{4}}(?: ?[A-Z0-9]){{11,30}})\b))[A-Z]",
    "local_phone": r"(?<![0-9+(])\(?0?[0-9]{2,4}\)?[ /-][0-9]{3,4}[ -]?[0-9]{3,5}(?![0-9])",
}
BASE = ("email", "ip", "card", "phone")
#: Words that raise a score when they stand within CONTEXT characters before a span.
CONTEXT = 30
CONTEXT_WORDS = {
    "email": "mail|contact|write", "ip": r"\bip\b|server|host|address",
    "card": "card|visa|credit|karte|carte|tarjeta|payment", "phone": r"phone|tel\b|tel\.|call|mobile|fax",
    "iban": "iban|account|konto|compte|cuenta|bank", "local_phone": r"phone|tel\b|tel\.|call|mobile|fax",
}
#: Score of a confirmed span before context; a span needs 0.5.
CONFIDENCE = {"email": 0.9, "ip": 0.7, "card": 0.8, "phone": 0.7, "iban": 0.9, "local_phone": 0.3}
CONTEXT_BONUS = 0.25
#: Matches whose lengths are added up at a time.
BLOCK = 256


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(match: Column) -> Column:
    digits = F.split(F.reverse(_digits(match)), "")
    total = F.aggregate(
        F.transform(F.filter(digits, lambda d: d != ""), lambda d, i: F.when(
            i % 2 == 0, d.cast("int")).otherwise((2 * d.cast("int")) % 10 + F.floor(d.cast("int") / 5).cast("int"))),
        F.lit(0), lambda a, b: a + b)
    return total % 10 == 0


def _mod97(match: Column) -> Column:
    """The country and check digits move to the end, letters count 10 to 35."""
    plain = F.regexp_replace(match, " ", "")
    moved = F.filter(F.split(F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4)), ""),
                     lambda c: c != "")
    rest = F.aggregate(moved, F.lit(0), lambda a, c: F.when(
        F.ascii(c) >= 65, (a * 100 + F.ascii(c) - 55) % 97).otherwise((a * 10 + F.ascii(c) - 48) % 97))
    return rest == 1


def _confirmed(kind: str, match: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(match, "[.]"), lambda part: F.length(F.regexp_replace(part, "^0+(?=[0-9])", "")).between(1, 3)
                        & (F.regexp_replace(part, "^0+(?=[0-9])", "").substr(1, 4).cast("int") <= 255))
    if kind == "card":
        return F.length(_digits(match)).between(13, 19) & _luhn(match)
    if kind in ("phone", "local_phone"):
        return F.length(_digits(match)).between(9, 15)
    return _mod97(match) if kind == "iban" else F.lit(True)


def _let(value: Column, then) -> Column:
    """``then(value)`` with the value computed once."""
    return F.transform(F.array(value), then)[0]


def running_ends(lengths: Column) -> Column:
    """Running sums of an array of lengths.  An array that grows in a fold is copied at each step, so sums are taken within
    blocks first and then over the blocks: a list of many thousand matches costs little more than its length."""
    def sums(values: Column) -> Column:
        return F.aggregate(values, F.array().cast("array<int>"), lambda out, x: F.concat(
            out, F.array(x + F.coalesce(F.try_element_at(out, F.lit(-1)), F.lit(0)))))

    starts = F.sequence(F.lit(1), F.greatest(F.size(lengths), F.lit(1)), F.lit(BLOCK))
    within = F.transform(starts, lambda at: sums(F.slice(lengths, at, BLOCK)))
    return _let(within, lambda blocks: F.flatten(F.zip_with(
        blocks, sums(F.transform(blocks, lambda block: F.coalesce(F.try_element_at(block, F.lit(-1)), F.lit(0)))),
        lambda block, end: F.transform(block, lambda x: x + end - F.element_at(block, -1)))))


def spans_of(kind: str, text: Column) -> Column:
    """array<struct<kind,start,end,score>> of the confirmed spans of one kind, in text order."""
    pattern, ahead = F.lit(PATTERNS[kind]), kind == "iban"
    empty = F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>")
    taken = lambda match: F.lit(1) if ahead else F.coalesce(F.char_length(match), F.lit(0))
    found = F.zip_with(F.split(text, PATTERNS[kind], -1), F.regexp_extract_all(text, pattern, F.lit(int(ahead))),
                       lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))
    start = _let(found, lambda found: F.filter(F.zip_with(
        found, running_ends(F.transform(found, lambda x: F.char_length(x["gap"]) + taken(x["match"]))),
        lambda x, end: F.struct((end - taken(x["match"])).alias("start"), F.right(x["gap"], F.lit(CONTEXT)).alias("gap"),
                                x["match"].alias("match"))), lambda x: x["match"].isNotNull()))
    scored = F.transform(
        F.filter(start, lambda x: _confirmed(kind, x["match"])),
        lambda x: F.struct(
            F.lit(kind).alias("kind"), x["start"].alias("start"), (x["start"] + F.char_length(x["match"])).alias("end"),
            (F.lit(CONFIDENCE[kind]) + F.when(F.lower(x["gap"]).rlike(CONTEXT_WORDS[kind]), CONTEXT_BONUS)
             .otherwise(0.0)).alias("score")))
    return F.when(text.rlike(PATTERNS[kind]), F.filter(scored, lambda x: x["score"] >= 0.5)).otherwise(empty)


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id and one array of spans for each kind; a further kind gives way to a base span it touches
    and to a span of its own kind that it begins in."""
    rows = docs.select(id_column, F.coalesce(F.col(text_column), F.lit("")).alias("_text"))
    rows = rows.select(id_column, *[spans_of(kind, F.col("_text")).alias(kind) for kind in PATTERNS])
    base = F.concat(*BASE)
    free = lambda kind: F.filter(kind, lambda x: ~F.exists("_base", lambda b: (b["start"] < x["end"]) & (x["start"] < b["end"]))
                                 & ~F.exists(kind, lambda b: (b["start"] < x["start"]) & (x["start"] < b["end"])))
    more = [kind for kind in PATTERNS if kind not in BASE]
    return (rows.withColumn("_base", base)
            .select(id_column, *BASE, *[free(kind).alias(kind) for kind in more]))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def personal_data_report(spark, folder: str) -> DataFrame:
    """Counts, digest and list of the personal data in every document."""
    found = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select(
        "doc_id", *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in BASE],
        F.sha2(_joined(F.concat(*BASE)), 256).alias("base_sha256"), _joined(F.concat(*PATTERNS)).alias("spans"))
