"""Byte-level BPE encoding and decoding as a tree reduction.

A text is encoded by halves.  Two neighbouring halves are joined by encoding
anew a window around their border, which grows until no token outside it can
change:

* between a visible character and the blank or newline after it the split
  pattern always ends a piece, so tokens before and after are final;
* inside one long piece (a run without any such place) two tokens next to each
  other are final if the pair, encoded alone, gives the same two tokens.  Merges
  never cross a border that no neighbouring pair would merge across.

So the cost of a text grows in proportion to its length, also where a text is
one endless run, and the ids equal those of a single pass.

Null texts encode like empty ones (no ids).  Rows, repeated ones too, map one to
one; other columns of the input are never read.
"""

from __future__ import annotations

import base64
import os
import re
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apronflow.functions.shipping import ship_by_value

#: Splits a text into the pieces that are merged separately.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: White space as the split pattern's engine defines it.
BLANK = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LEAF_CHARS = 2048
LEAF_BYTES = 512


class TreeEncoder:
    """Encodes and decodes with one rank table."""

    def __init__(self, ranks: dict[bytes, int], leaf_chars: int = LEAF_CHARS, leaf_bytes: int = LEAF_BYTES):
        import tiktoken
        self.core = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.token = {i: b for b, i in ranks.items()}
        self.leaf_chars, self.leaf_bytes = leaf_chars, leaf_bytes
        self.border = re.compile(r"(?<=\S)[ \n]")
        self.pieces = None
        self.kept_apart: dict[tuple[int, int], bool] = {}

    def encode(self, text: str) -> list[int]:
        if len(text) <= self.leaf_chars:
            return self.core.encode_ordinary(text)
        middle = len(text) // 2
        left, right = self.encode(text[:middle]), self.encode(text[middle:])
        reach, start, end = 32, None, None
        while start is None or end is None:
            reach *= 2
            if start is None:
                low = max(0, middle - reach)
                last = None
                for last in self.border.finditer(text, low, middle):
                    pass
                start = last.start() if last else 0 if low == 0 else None
            if end is None:
                first = self.border.search(text, middle, middle + reach)
                end = first.start() if first else len(text) if middle + reach >= len(text) else None
        return (self._without(left, text[start:middle], last=True) + self._window(text[start:end])
                + self._without(right, text[middle:end], last=False))

    def _without(self, ids: list[int], text: str, last: bool) -> list[int]:
        """``ids`` less the tokens at one end that spell ``text``."""
        left, n = len(text.encode()), 0
        while left > 0:
            n += 1
            left -= len(self.token[ids[-n if last else n - 1]])
        return ids[:len(ids) - n] if last else ids[n:]

    def _window(self, text: str) -> list[int]:
        if len(text) <= self.leaf_chars:
            return self.core.encode_ordinary(text)
        if self.pieces is None:
            import regex
            self.pieces = regex.compile(SPLIT.replace(r"[^\s", f"[^{BLANK}").replace(r"\s", f"[{BLANK}]")
                                        .replace(r"\S", f"[^{BLANK}]"))
        return [i for m in self.pieces.finditer(text) for i in self._piece(m[0].encode())]

    def _piece(self, data: bytes) -> list[int]:
        if len(data) <= self.leaf_bytes:
            return self.core._encode_single_piece(data)
        left, right = self._piece(data[:len(data) // 2]), self._piece(data[len(data) // 2:])
        n = 4
        while True:
            low, high = max(0, len(left) - n), min(len(right), n)
            ids = self.core._encode_single_piece(self.decode(left[low:] + right[:high]))
            if ((low == 0 or self._apart(left[low - 1], ids[0]))
                    and (high == len(right) or self._apart(ids[-1], right[high]))):
                return left[:low] + ids + right[high:]
            n *= 2

    def _apart(self, a: int, b: int) -> bool:
        if (a, b) not in self.kept_apart:
            self.kept_apart[a, b] = self.core._encode_single_piece(self.token[a] + self.token[b]) == [a, b]
        return self.kept_apart[a, b]

    def decode(self, ids) -> bytes:
        """Concatenation up the tree."""
        if len(ids) <= self.leaf_chars:
            return b"".join(map(self.token.__getitem__, ids))
        return self.decode(ids[:len(ids) // 2]) + self.decode(ids[len(ids) // 2:])


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def default_ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


class BytePairs:
    """Column functions for one rank file, which is read where the plan is built
    and travels to the executors as one broadcast value of under 2 MB."""

    def __init__(self, spark, ranks_path: str | None = None):
        shared = spark.sparkContext.broadcast(read_ranks(ranks_path or default_ranks_path()))

        @F.arrow_udf("binary")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            coder = TreeEncoder(shared.value)
            for texts in batches:
                yield pa.array((np.array(coder.encode(t.as_py() or ""), "<u4").tobytes() for t in texts), pa.binary())

        @F.arrow_udf("binary")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            coder = TreeEncoder(shared.value)
            for packed in batches:
                yield pa.array((coder.decode(np.frombuffer(p.as_py() or b"", "<u4").tolist()) for p in packed), pa.binary())

        self._encode, self._decode = encode, decode

    def encode(self, text: Column) -> Column:
        """Token ids, packed as little-endian unsigned 32-bit integers."""
        return self._encode(text)

    def decode(self, ids: Column) -> Column:
        """The bytes that packed ids stand for."""
        return self._decode(ids)


def encode_documents(docs: DataFrame, ranks_path: str | None = None, columns: tuple[str, ...] = ()) -> DataFrame:
    """doc_id, the named columns, packed token ids, their number, the decoded
    bytes, and ``exact``: whether these are the text's own."""
    coder = BytePairs(docs.sparkSession, ranks_path)
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return (docs.select("doc_id", *columns, text.alias("_bytes"), coder.encode(F.col("text")).alias("ids"))
            .select("doc_id", *columns, "_bytes", "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                    coder.decode(F.col("ids")).alias("decoded"))
            .withColumn("exact", F.col("decoded") == F.col("_bytes")).drop("_bytes"))


def token_digests(spark, folder: str) -> DataFrame:
    """Token count and the SHA-256 of the ids and of the decoded bytes of every document."""
    coded = encode_documents(spark.read.parquet(f"{folder}/documents.parquet"))
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


ship_by_value(__name__)
