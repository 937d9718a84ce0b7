"""Words that differ by one letter, grouped under their most frequent spelling.

One edit changes the letter counts of a word by little: a replaced letter takes one from
a count and adds one to another, an inserted or deleted one moves a single count.  So the
counts of all near words lie within L1 distance two, and a k-d tree over the
count vectors finds them: a search follows a branch only if the edit can still
reach it.  For every pair of lengths the tree of the longer words is searched, then
the order of the letters decides.

The upper levels of the trees are chosen on about ``SAMPLE`` words and deal the vocabulary
to tasks: each word to one leaf, and as a query to every leaf that it can reach.  Within
a task the same tree goes on to small leaves.  The sample only balances the
leaves; the whole vocabulary is indexed and searched.

Words are runs of letters of ``WORD``, with A-Z lower-cased.  Null and empty texts
have none.  Rows that repeat count again.  A word without a near one has no form and is its own root.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apronflow.functions.shipping import ship_by_value
from apronflow.llm.stages import stored

WORD = "[A-Za-zÀ-ÿ]+"
MIN_LENGTH = 6
MIN_COUNT = 5
#: A near word this many times as frequent is the usual spelling.
RATIO = 5
#: One run in so many loses a letter, chosen by a hash, so that there are misspellings to find.
SLIP = 199
SAMPLE = 100_000
#: Words of a tree that one task indexes, and words of a leaf that are compared with all queries reaching it.
TASK_WORDS, LEAF_WORDS = 4000, 48
#: Distinct words that a task counts before it hands them to Spark, and characters read at a time.
HELD, PIECE = 400_000, 1 << 20

Tree = tuple | np.ndarray


def read_runs(text: str, pattern: re.Pattern) -> Iterator[list[str]]:
    """All runs of the lower-cased text, in lists that end between runs."""
    at = 0
    while at < len(text):
        end = at + PIECE
        while end < len(text) and pattern.match(text, end):
            end = pattern.match(text, end).end()
        yield pattern.findall(text[at:end].encode().lower().decode())
        at = end


def word_counts(docs: DataFrame, slip: int = SLIP) -> DataFrame:
    """word and n over all texts, with one run in ``slip`` misspelt (0: none)."""
    def count(batches):
        pattern, seen = re.compile(WORD), Counter()

        def found():
            out = pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])
            seen.clear()
            return out

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                before = crc32(f"{doc_id.as_py() or ''}:".encode())
                for runs in read_runs(text.as_py() or "", pattern):
                    for word, n in Counter(runs).items():
                        if len(word) >= MIN_LENGTH:
                            if slip and not (h := crc32(word.encode(), before)) % slip:
                                word = word[:h % len(word)] + word[h % len(word) + 1:]
                                if len(word) < MIN_LENGTH:
                                    continue
                            seen[word] += n
                    if len(seen) > HELD:
                        yield found()
        yield found()

    return (docs.select(F.col("doc_id").cast("string"), "text").mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def letters_of(words: list[str]) -> np.ndarray:
    """Words of one length as a matrix of letters."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """Letters by word: a-z, then the accented ones.  Counts over 250 stay 250, which keeps near ones near."""
    place = np.where(letters < 128, letters - 97, letters.astype(int) - 192 + 26)
    cells = np.arange(len(letters))[:, None] * 90 + place
    return np.minimum(np.bincount(cells.ravel(), minlength=90 * len(letters)), 250).astype(np.uint8).reshape(-1, 90)


def grow(counts: np.ndarray, size: int, members: np.ndarray | None = None) -> Tree:
    """A k-d tree: (letter, cut, fewer, more) or a leaf's members.  Words with equal counts stay together."""
    members = np.arange(len(counts)) if members is None else members
    if len(members) <= size:
        return members
    own = counts[members]
    cuts = own.mean(axis=0).astype(int) + 1
    share = (own >= cuts).mean(axis=0)
    letter = int(np.abs(share - 0.5).argmin())
    if not 0 < share[letter] < 1:
        return members
    more = own[:, letter] >= cuts[letter]
    return letter, int(cuts[letter]), grow(counts, size, members[~more]), grow(counts, size, members[more])


def visit(tree: Tree, counts: np.ndarray, add: bool, drop: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every leaf with the rows of ``counts`` that reach it if one letter may be added, one dropped, or both."""
    rows = np.arange(len(counts))
    stack = [(tree, rows, np.full(len(rows), add), np.full(len(rows), drop))]
    while stack:
        node, rows, add, drop = stack.pop()
        if not len(rows):
            continue
        if isinstance(node, np.ndarray):
            yield node, rows
            continue
        letter, cut, fewer, more = node
        own = counts[rows, letter]
        low, high = own < cut, own >= cut
        to = low | (drop & (own == cut))
        stack.append((fewer, rows[to], add[to], (drop & low)[to]))
        to = high | (add & (own == cut - 1))
        stack.append((more, rows[to], (add & high)[to], drop[to]))


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which rows of letters differ by one replaced letter, or by one more in ``b``."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    ahead = np.logical_and.accumulate(a == b[:, :-1], axis=1).sum(axis=1)
    behind = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return ahead + behind >= a.shape[1]


def near_pairs(queries: np.ndarray, words: np.ndarray, tree: Tree) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of a query and a word one edit apart; words are as long as queries or one letter longer."""
    same = queries.shape[1] == words.shape[1]
    kinds = [np.bitwise_or.reduce(np.uint64(1) << (x & 63).astype(np.uint64), axis=1) for x in (queries, words)]
    found = [(np.empty(0, int), np.empty(0, int))]
    for members, rows in visit(tree, letter_counts(queries), add=True, drop=same):
        for at in range(0, len(rows), 4096):
            block = rows[at:at + 4096]
            for start in range(0, len(members), 512):
                part = members[start:start + 512]
                q, w = np.nonzero(np.bitwise_count(kinds[0][block][:, None] ^ kinds[1][part]) <= (2 if same else 1))
                q, w = block[q], part[w]
                ok = one_edit(queries[q], words[w])
                found.append((q[ok], w[ok]))
    return tuple(map(np.concatenate, zip(*found)))


def upper_trees(vocabulary: DataFrame, sample: int = SAMPLE, task_words: int = TASK_WORDS) -> dict[int, Tree]:
    """For each length the levels above the tasks; leaves hold their own number."""
    total = vocabulary.count()
    share = int(min(1.0, sample / max(total, 1)) * (1 << 30))
    picked = vocabulary.filter(F.pmod(F.xxhash64("word"), F.lit(1 << 30)) < share)
    words = sorted(r["word"] for r in picked.select("word").collect())
    trees, leaves = {}, iter(range(1 << 40))

    def numbered(tree: Tree) -> Tree:
        return np.array([next(leaves)]) if isinstance(tree, np.ndarray) else (*tree[:2], *map(numbered, tree[2:]))

    for length in sorted(set(map(len, words))):
        own = [w for w in words if len(w) == length]
        trees[length] = numbered(grow(letter_counts(letters_of(own)), max(task_words * len(words) // max(total, 1), 1)))
    return trees


def deal(vocabulary: DataFrame, trees: dict[int, Tree]) -> DataFrame:
    """Every word at home in one leaf of its length, and as a guest in all others of its length and the next that it can reach."""
    def route(batches):
        for batch in batches:
            words, sizes = np.array(batch.column("word").to_pylist(), object), batch.column("n").to_numpy()
            lengths = np.array([len(w) for w in words], int)
            for length in np.unique(lengths):
                own = np.flatnonzero(lengths == length)
                counts = letter_counts(letters_of(words[own].tolist()))
                tree = lambda k: trees.get(k, np.array([-k]))
                home = np.empty(len(own), int)
                for leaf, rows in visit(tree(length), counts, False, False):
                    home[rows] = leaf[0]
                out = [(own, home, np.ones(len(own), bool))]
                for target in (length, length + 1):
                    for leaf, rows in visit(tree(target), counts, True, target == length):
                        rows = rows[home[rows] != leaf[0]]
                        out.append((own[rows], np.full(len(rows), leaf[0]), np.zeros(len(rows), bool)))
                rows, leaf, at_home = map(np.concatenate, zip(*out))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(leaf), pa.array(at_home), pa.array(words[rows], pa.string()), pa.array(sizes[rows])],
                    ["leaf", "home", "word", "n"])

    return vocabulary.select("word", "n").mapInArrow(route, "leaf long, home boolean, word string, n long")


def _leaf_neighbours(table: pa.Table) -> pa.Table:
    """For every word of one leaf and its guests: how many near ones it has here, and the most frequent."""
    words, n = np.array(table.column("word").to_pylist(), object), table.column("n").to_numpy()
    home, lengths = table.column("home").to_numpy(), np.array([len(w) for w in table.column("word").to_pylist()])
    found = [(np.empty(0, int), np.empty(0, int))]
    if home.any():
        length = lengths[home][0]
        own = np.flatnonzero(home)
        letters = letters_of(words[own].tolist())
        tree = grow(letter_counts(letters), LEAF_WORDS)
        same, shorter = np.flatnonzero(lengths == length), np.flatnonzero(lengths == length - 1)
        q, w = near_pairs(letters_of(words[same].tolist()), letters, tree)
        found.append((same[q], own[w]))
        if len(shorter):
            q, w = near_pairs(letters_of(words[shorter].tolist()), letters, tree)
            found += [(shorter[q], own[w]), (own[w], shorter[q])]
    a, b = map(np.concatenate, zip(*found))
    place = np.empty(len(words), int)
    place[np.argsort(words, kind="stable")] = np.arange(len(words))
    order = np.lexsort((place[b], -n[b], a))
    a, b = a[order], b[order]
    first = np.flatnonzero(np.append(True, a[1:] != a[:-1])[:len(a)])
    return pa.table({"word": pa.array(words[a[first]], pa.string()), "n_near": np.diff(np.append(first, len(a))),
                     "near": pa.array(words[b[first]], pa.string()), "near_n": n[b[first]]})


def spelling_forms(vocabulary: DataFrame, ratio: int = RATIO) -> DataFrame:
    """word, form, root, n, n_near and form_n for every row of ``vocabulary`` (distinct word, n)."""
    words = stored(vocabulary, "vocabulary")
    near = (deal(words, upper_trees(words)).groupBy("leaf")
            .applyInArrow(_leaf_neighbours, "word string, n_near long, near string, near_n long")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")))
    usual = -F.col("best.less") >= ratio * F.col("n")
    forms = stored(words.join(near, "word", "left").select(
        "word", F.when(usual, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, -F.col("best.less")).alias("form_n")), "forms")
    # Each form is ``ratio`` times as frequent as the one before, so the longest chain is known; every join doubles the reach.
    roots, reach = forms.filter("form IS NOT NULL").select("word", F.col("form").alias("root")), 1
    longest = np.log(max(forms.agg(F.max("n")).first()[0] or 1, 1)) / np.log(ratio)
    while reach < longest:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "roots")
        reach *= 2
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_report(spark, folder: str) -> DataFrame:
    """Every frequent word of the documents with its usual spelling."""
    return spelling_forms(word_counts(spark.read.parquet(f"{folder}/documents.parquet")).filter(F.col("n") >= MIN_COUNT))


ship_by_value(__name__)
