"""Language identification: a sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are counted over every training text.  The weights are fitted by
follow-the-regularised-leader with an elastic net on a bounded, hashed sample of
at most ``PER_LANGUAGE`` labelled texts a language; a fifth of the sample is left out to
find the temperature that makes the scores honest.  Whole texts are read, both
in training and in prediction.

A null text, or one without a letter, is ``und`` with score 0.  Rows map one to
one.  With no labelled row at all every text is ``und``.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apronflow.functions.shipping import ship_by_value

BUCKETS = 1 << 15
#: Most labelled texts of one language in the sample the weights are fitted on.
PER_LANGUAGE = 1500
#: Texts are hashed in pieces of this many characters, so memory stays bounded.
PIECE = 1 << 18
UNKNOWN = "und"


def held_out(doc_id: Column) -> Column:
    """One document in five, by its id; these never take part in training."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def ngram_counts(text: str) -> np.ndarray:
    """How often each hashed character 1-, 2- and 3-gram occurs in the lower-cased text."""
    counts = np.zeros(BUCKETS, np.int64)
    tail = ""
    for at in range(0, len(text), PIECE):
        piece = tail + text[at:at + PIECE].lower()
        c = np.frombuffer(piece.encode("utf-32-le"), np.uint32).astype(np.uint64)
        c = c * np.uint64(0x9E3779B97F4A7C15)
        old = len(tail)
        for n in (1, 2, 3):
            x = c[:len(c) - n + 1].copy() if len(c) >= n else c[:0]
            for i in range(1, n):
                x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9) + c[i:len(c) - n + 1 + i]
            x = x[max(0, old - n + 1):]  # those that lie in the piece before were counted with it
            counts += np.bincount(((x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB) >> np.uint64(49)).astype(np.int64),
                                  minlength=BUCKETS)
        tail = piece[-2:]
    return counts


def features(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket numbers and unit-length TF-IDF values."""
    counts = ngram_counts(text)
    at = np.flatnonzero(counts)
    values = (1 + np.log(counts[at])) * idf[at]
    return at, values / max(np.linalg.norm(values), 1e-12)


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def inverse_frequencies(docs: DataFrame) -> np.ndarray:
    """IDF of every bucket over all rows of ``docs``: each task sums its own texts, so Spark
    adds one row a bucket and task."""
    def count(batches):
        seen, n = np.zeros(BUCKETS, np.int64), 0
        for batch in batches:
            for text in batch.column(0):
                seen += ngram_counts(text.as_py() or "") > 0
                n += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, BUCKETS, dtype=np.int32)),
                                          pa.array(np.append(n, seen))], ["bucket", "n"])

    rows = docs.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    seen = np.zeros(BUCKETS + 1)
    seen[rows["bucket"] + 1] = rows["n"]
    return np.log((1 + seen[0]) / (1 + seen[1:])) + 1


def fit(rows: list[tuple[str, str]], idf: np.ndarray, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02,
        l2: float = 0.1, passes: int = 3) -> tuple[list[str], np.ndarray, float]:
    """Languages, their weights (bucket by language, mostly zeros) and the temperature."""
    langs = sorted({lang for _, lang in rows})
    data = [(*features(text, idf), langs.index(lang)) for text, lang in rows if has_letter(text)]
    z, n = np.zeros((BUCKETS, len(langs))), np.zeros((BUCKETS, len(langs)))

    def weights(at):
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    train = [x for i, x in enumerate(data) if i % 5]
    for _ in range(passes):
        for at, values, lang in train:
            w = weights(at)
            p = softmax(values @ w)
            p[lang] -= 1
            g = values[:, None] * p
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
            n[at] += g * g
    table = weights(slice(None)) if langs else z
    rest = [(values @ table[at], lang) for at, values, lang in data[::5]]
    loss = lambda t: -sum(np.log(softmax(x / t)[lang] + 1e-12) for x, lang in rest)
    return langs, table, min(np.geomspace(0.05, 5, 41), key=loss) if rest else 1.0


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max())
    return e / e.sum()


def training_rows(docs: DataFrame) -> DataFrame:
    return docs.filter(~held_out(F.col("doc_id")) & F.col("lang").isNotNull() & F.col("text").isNotNull())


def labelled_sample(docs: DataFrame, per_language: int = PER_LANGUAGE) -> list[tuple[str, str]]:
    """Training texts chosen by a hash of their id, about ``per_language`` for each language."""
    rows = training_rows(docs)
    share = {r["lang"]: min(1.0, per_language / r["count"]) for r in rows.groupBy("lang").count().collect()}
    if not share:
        return []
    place = F.pmod(F.xxhash64(F.col("doc_id"), F.lit("sample")), F.lit(1 << 30)) / (1 << 30)
    wanted = F.create_map(*[F.lit(x) for pair in share.items() for x in pair])[F.col("lang")]
    picked = rows.filter(place < wanted).select("doc_id", "text", "lang").collect()
    return [(r["text"], r["lang"]) for r in sorted(picked, key=lambda r: (r["doc_id"] is None, r["doc_id"] or 0))]


def identify(docs: DataFrame, training: DataFrame | None = None) -> DataFrame:
    """doc_id, held_out, lang_pred and score for every row, by a model trained on ``training`` (or ``docs``)."""
    source = docs if training is None else training
    idf = inverse_frequencies(training_rows(source))
    langs, table, temperature = fit(labelled_sample(source), idf)
    model = docs.sparkSession.sparkContext.broadcast((langs, table.astype(np.float32), temperature, idf))

    def predict(batches):
        langs, table, temperature, idf = model.value
        for batch in batches:
            names, scores = [], []
            for text in batch.column("text"):
                text = text.as_py()
                if langs and has_letter(text):
                    at, values = features(text, idf)
                    p = softmax(values @ table[at] / temperature)
                    names.append(langs[int(p.argmax())])
                    scores.append(float(p.max()))
                else:
                    names.append(UNKNOWN)
                    scores.append(0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                ["doc_id", "held_out", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text").mapInArrow(
        predict, f"doc_id {kind}, held_out boolean, lang_pred string, score double")


def predicted_languages(spark, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    return identify(spark.read.parquet(f"{folder}/documents.parquet"))


ship_by_value(__name__)
