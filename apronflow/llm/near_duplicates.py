"""Near-duplicate documents by a chosen-path similarity join.

1. Documents with the same shingle set form a class at once; only its smallest
   id goes on, so thousands of copies cost one comparison partner.
2. Independent trees branch the classes: at a node each document follows the
   minwise tokens that the node selects, a little more than one on average, so
   that two sets at the threshold stay together on some path about as often at
   any depth.  A small node is compared exhaustively by signature; a large one
   branches on.  What stays large after the last level agrees on so many tokens
   that it is taken as one candidate group.
3. Candidate groups are joined over all trees.  Then full sets decide: every
   member is compared with its group's first.  Members left over may resemble
   any other one, but only one that differs from the first in the same places,
   so they are compared where rare differences are shared.  This loses no link
   between components, and no task ever holds a whole group.

Words are runs without ASCII white space, A-Z lower-cased.  A text of fewer than
``width`` words has one shingle, its whole sequence.  Null or blank texts have an
empty set and are linked with nothing.  Rows that repeat an id are one document
if their sets are equal; a null id is linked with nothing.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apronflow.functions.shipping import ship_by_value
from apronflow.llm.fingerprints import Fingerprints, scramble
from apronflow.llm.links import components
from apronflow.llm.stages import stored

#: Minwise tokens kept for each set.
TOKENS = 96
#: With 14 trees, two sets at the threshold miss each other with a chance under 1 in 10,000.
TREES = 14
#: Depth after each level of branching.
DEPTHS = (2, 5, 9)
#: Largest node that is compared exhaustively.
SMALL = 200
#: Signatures may fall short of the threshold by this much (over four standard deviations).
SLACK = 0.16


def shingle_sets(docs: DataFrame, width: int, with_sets: bool = False) -> DataFrame:
    """doc_id, n_shingles, the set's 128-bit name, and its minwise tokens or the set itself."""
    def read(batches):
        prints = Fingerprints()
        seeds = np.random.default_rng(11).integers(1, 1 << 63, TOKENS, dtype=np.uint64)
        for batch in batches:
            sizes, names, values = [], [], []
            for text in batch.column(1):
                found = np.unique(prints.word_windows(text.as_py(), width)[0])
                sizes.append(len(found))
                names.append(scramble(found).sum(dtype=np.uint64).tobytes() + scramble(~found).sum(dtype=np.uint64).tobytes())
                if with_sets:
                    values.append(found.view(np.int64))
                elif len(found):
                    low = np.full(TOKENS, np.iinfo(np.uint64).max, np.uint64)
                    for at in range(0, len(found), 4096):
                        x = (found[at:at + 4096, None] ^ seeds) * np.uint64(0x9E3779B97F4A7C15)
                        low = np.minimum(low, (x ^ (x >> np.uint64(32))).min(axis=0))
                    values.append((low & np.uint64(0xFFFFFFFF)).astype(np.uint32).tobytes())
                else:
                    values.append(b"")
            column = pa.array(values, pa.list_(pa.int64()) if with_sets else pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(names, pa.binary()), column],
                ["doc_id", "n_shingles", "name", "items"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        read, f"doc_id long, n_shingles long, name binary, items {'array<long>' if with_sets else 'binary'}")


def branch(rows: DataFrame, depth: int, threshold: float) -> DataFrame:
    """Follow the selected tokens ``depth`` levels down from each row's node (id, node, tokens)."""
    def walk(batches):
        extra = np.uint64(int((1 / threshold - 1) * (1 << 32)))  # chance of a second branch
        for batch in batches:
            tokens = np.stack([np.frombuffer(x.as_py(), np.uint32) for x in batch.column("tokens")]).astype(np.uint64) \
                if batch.num_rows else np.empty((0, TOKENS), np.uint64)
            row = np.arange(len(tokens))
            node = batch.column("node").to_numpy(zero_copy_only=False).view(np.uint64)
            for _ in range(depth):
                chosen = scramble(node)
                second = (chosen & np.uint64(0xFFFFFFFF)) < extra
                first = ((chosen >> np.uint64(32)) % np.uint64(TOKENS)).astype(int)
                more = (first[second] + 1 + (scramble(~node[second]) % np.uint64(TOKENS - 1)).astype(int)) % TOKENS
                at, use = np.append(row, row[second]), np.append(first, more)
                node = scramble(np.append(node, node[second]) * np.uint64(0x9E3779B97F4A7C15)
                                + (tokens[at, use] << np.uint64(8)) + use.astype(np.uint64))
                row = at
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(row)), pa.array(node.view(np.int64))], ["id", "node"])

    return rows.select("id", "node", "tokens").mapInArrow(walk, "id long, node long")


def _similar(threshold: float):
    def compare(table: pa.Table) -> pa.Table:
        """One row for each member that resembles another one of its node: the first of its group."""
        ids = table.column("id").to_numpy()
        order = np.argsort(ids)
        tokens = np.stack([np.frombuffer(x.as_py(), np.uint32) for x in table.column("tokens")])[order]
        ids, group = ids[order], np.arange(len(order))
        for i in range(len(ids) - 1):
            near = i + 1 + np.flatnonzero((tokens[i + 1:] == tokens[i]).mean(axis=1) >= threshold - SLACK)
            if len(near):
                met = np.unique(group[np.append(near, i)])
                group[np.isin(group, met)] = met[0]
        linked = group != np.arange(len(ids))
        return pa.table({"a": ids[linked], "b": ids[group[linked]]})
    return compare


def candidate_links(classes: DataFrame, threshold: float) -> DataFrame:
    """Links (a, b) whose components hold every pair of classes near the threshold."""
    trees = F.explode(F.transform(F.sequence(F.lit(1), F.lit(TREES)), lambda i: F.xxhash64(i))).alias("node")
    rows, found, depth = classes.select("id", "tokens", trees), [], 0
    for level in DEPTHS:
        nodes = stored(branch(rows, level - depth, threshold), "nodes")
        sizes = nodes.groupBy("node").agg(F.count("*").alias("n"), F.min("id").alias("first")).filter("n > 1")
        shared = stored(nodes.join(sizes, "node"), "shared")
        small = shared.filter(F.col("n") <= SMALL).join(classes, "id").select("node", "id", "tokens")
        found.append(small.groupBy("node").applyInArrow(_similar(threshold), "a long, b long"))
        large = shared.filter(F.col("n") > SMALL)
        rows, depth = large.join(classes, "id"), level
        if large.isEmpty():
            break
    else:
        found.append(large.select(F.col("id").alias("a"), F.col("first").alias("b")))
    links = found[0]
    for more in found[1:]:
        links = links.unionByName(more)
    return links


def _resemble(a: Column, b: Column, threshold: float) -> Column:
    both = F.size(F.array_intersect(a, b))
    return 100 * both >= round(100 * threshold) * (F.size(a) + F.size(b) - both)


def _shared_differences(compared: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a, b) that hold every link of members unlike their group's first.

    ``d`` shingles are in only one of a member and the first.  Two sets of n and m
    shingles link if at most ``k * (n + m)`` are in only one of them, k being
    (1 - threshold) / (1 + threshold), so they share over half of what they differ by,
    summed up.  Some difference they share is then among the first ones of either
    member, in any order; the rarest go first."""
    more, less = 100 + round(100 * threshold), 100 - round(100 * threshold)
    loose = compared.filter("NOT linked")
    there = loose.select("first", F.col("id").alias("b"), F.col("n").alias("m"), F.size("diff").alias("e"),
                         F.explode("diff").alias("item"))
    seen = there.groupBy("first", "item").agg(F.count("*").alias("seen"))
    ranked = (compared.join(loose.select("first").distinct(), "first", "left_semi")
              .select("first", "id", "name", "n", "n_first", F.size("diff").alias("d"), F.explode("diff").alias("item"))
              .join(seen, ["first", "item"], "left")
              .groupBy("first", "id", "name", "n", "n_first", "d")
              .agg(F.sort_array(F.collect_set(F.struct(F.coalesce("seen", F.lit(0)).alias("seen"), "item"))).alias("items"))
              .select("first", F.col("id").alias("a"), "n", "n_first", "d", F.posexplode("items").alias("rank", "x"))
              .filter((F.col("x.seen") > 0) & (more * (2 * F.col("rank") - F.col("d")) < less * (F.col("n") - F.col("n_first"))))
              .select("first", "a", "n", "d", "rank", F.col("x.item").alias("item")))
    return (ranked.join(there, ["first", "item"])
            .filter((F.col("a") != F.col("b"))
                    & (more * (2 * F.col("rank") - F.col("d") + F.col("e")) <= less * (F.col("n") + F.col("m"))))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def near_duplicates(docs: DataFrame, width: int = 5, threshold: float = 0.8) -> DataFrame:
    """doc_id, n_shingles, component_id and kept of every row."""
    sets = stored(shingle_sets(docs, width), "signatures")
    full = sets.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = stored(full.groupBy("name").agg(F.min("doc_id").alias("id"), F.first("items").alias("tokens")), "classes")
    groups = components(candidate_links(classes.select("id", "tokens"), threshold))
    # The sets of candidates only, read again from their texts.
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(
        groups.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
    members = stored(shingle_sets(texts, width, with_sets=True).select(F.col("doc_id").alias("id"), "name", F.col("items").alias("own"))
                     .join(groups, "id"), "members")
    firsts = members.filter("id = root").select("root", F.col("name").alias("first"), F.col("own").alias("other"))
    compared = stored(members.filter("id <> root").join(firsts, "root").select(
        "id", "name", "root", "first", F.size("own").alias("n"), F.size("other").alias("n_first"),
        _resemble(F.col("own"), F.col("other"), threshold).alias("linked"),
        F.concat(F.array_except("own", "other"), F.array_except("other", "own")).alias("diff")), "compared")
    pairs = stored(_shared_differences(compared, threshold), "pairs")
    own, other = members.select(F.col("id").alias("a"), "own"), members.select(F.col("id").alias("b"), F.col("own").alias("other"))
    links = (compared.filter("linked").select(F.col("id").alias("a"), F.col("root").alias("b"))
             .unionByName(pairs.join(own, "a").join(other, "b").filter(_resemble(F.col("own"), F.col("other"), threshold))
                          .select("a", "b")))
    roots = components(links)
    named = classes.join(roots, "id", "left").select("name", F.coalesce("root", "id").alias("component"))
    return (sets.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("name")).alias("name"))
            .join(named, "name", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def duplicate_groups(spark, folder: str) -> DataFrame:
    """Every document with its near-duplicate group, on sets of four-word shingles."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), width=4)


ship_by_value(__name__)
