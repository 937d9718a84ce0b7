"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger keeps the measurements
and one bit per failed rule; a policy is a named, versioned mask over these
bits, so trying another policy, or asking what one rule alone removes, needs no
second look at the texts.

All measurements are array and string functions of one row: nothing is
shuffled, and a very long text costs what its length costs.  A null text has no
words, so it fails the base rules.  Equal rows give equal ledger rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\u000b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5

#: Rule name to its condition on the measurements.  The position in this list is
#: the rule's bit, so new rules go to the end.
RULES: dict[str, str] = {
    "few_words": "n_words < 10",
    "repeated_windows": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 25 * n_words",
}
BASE = ("few_words", "repeated_windows")
#: Policy version to the rules that reject a document.
POLICIES: dict[str, tuple[str, ...]] = {
    "base-1": BASE,
    "web-1": (*BASE, "many_symbols", "repeated_lines", "short_words", "long_words"),
}


def mask(rules: tuple[str, ...]) -> int:
    return sum(1 << list(RULES).index(rule) for rule in rules)


def _pairs(a: Column, b: Column) -> Column:
    return F.zip_with(a, b, lambda x, y: F.xxhash64(x, y))


def measure(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id and all measurements of each text."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    n = F.size("h")
    rows = docs.select(
        F.col(id_column), text.alias("t"),
        F.filter(F.split(text, "[ \\t-\\r]+"), lambda w: w != "").alias("w"),
        F.filter(F.split(text, "\n"), lambda line: F.translate(line, BLANKS, "") != "").alias("lines"))
    rows = rows.select(
        id_column,
        F.size("w").cast("long").alias("n_words"),
        F.char_length(F.translate("t", BLANKS, "")).cast("long").alias("word_chars"),
        (F.char_length("t") - F.char_length(F.translate("t", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("w", lambda w: F.xxhash64(w)).alias("h"))
    kept = [id_column, "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines"]
    # Windows of two, four and then five words, each from the one before.
    shorter = F.greatest(n - 1, F.lit(0))
    rows = rows.select(*kept, "h", _pairs(F.slice("h", 1, shorter), F.slice("h", 2, shorter)).alias("h2"))
    m = F.greatest(n - WINDOW + 1, F.lit(0))
    rows = rows.select(*kept, F.zip_with(
        _pairs(F.slice("h2", 1, m), F.slice("h2", 3, m)), F.slice("h", WINDOW, m), lambda x, y: F.xxhash64(x, y)).alias("windows"))
    repeated = F.size(F.array_distinct("windows")) < F.size("windows")
    rows = rows.select(*kept, F.when(repeated, F.array_sort(F.transform(
        "windows", lambda x, i: F.struct(x.alias("x"), i.alias("i"))))).alias("s"))
    # In sorted order equal windows are neighbours: keep those that equal the one before or after.
    size = F.size("s")
    before = F.concat(F.array(F.lit(None).cast("bigint")), F.slice("s.x", 1, size - 1))
    after = F.slice("s.x", 2, size - 1)
    rows = rows.select(*kept, F.when(F.col("s").isNotNull(), F.array_sort(F.filter(
        F.zip_with("s", F.arrays_zip(before.alias("b"), after.alias("a")),
                   lambda s, near: F.when((s["x"] == near["b"]) | (s["x"] == near["a"]), s["i"])),
        lambda i: i.isNotNull()))).alias("starts"))
    covered = F.aggregate(
        F.zip_with("starts", F.slice("starts", 2, F.greatest(F.size("starts") - 1, F.lit(0))),
                   lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW))),
        F.lit(0), lambda total, x: total + x)
    return rows.select(*kept, F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def ledger(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The measurements and ``failures``, one bit for each failed rule."""
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(RULES.values())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measure(docs, id_column, text_column).withColumn("failures", failures.cast("long"))


def passes(policy: str) -> Column:
    """Whether a ledger row passes a policy."""
    return F.col("failures").bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def ablation(entries: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that only it rejects.

    The ledger is first counted by its failure bits, so what follows has at most
    one row per combination of failed rules."""
    counts = entries.groupBy(F.col("failures").bitwiseAND(F.lit(mask(POLICIES[policy]))).alias("bits")).count()
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask((r,))).alias("bit"))
                                for r in POLICIES[policy]]))
    return (counts.select("bits", "count", rules.alias("r"))
            .groupBy("r.rule")
            .agg(F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("n_failed"),
                 F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("n_only")))


def keep_good(docs: DataFrame, policy: str = "web-1") -> DataFrame:
    """The rows of ``docs`` that pass a policy, columns unchanged.

    The verdict is an expression over each row, so nothing is joined back.  A
    row that fails becomes a null row first: a filter on the verdict itself would be
    moved below the measurements and repeat all of them for every rule."""
    rows = ledger(docs.select(F.struct(*docs.columns).alias("_row"), F.col("text").alias("_text")), "_row", "_text")
    return (rows.select(F.explode_outer(F.when(passes(policy), F.array("_row"))).alias("_row"))
            .filter(F.col("_row").isNotNull()).select("_row.*"))


def quality_verdicts(spark, folder: str) -> DataFrame:
    """Measurements and the verdict of the current web policy for every document."""
    entries = ledger(spark.read.parquet(f"{folder}/documents.parquet"))
    return entries.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("base-1")).alias("base_failed"), passes("web-1").alias("kept"), "failures")
