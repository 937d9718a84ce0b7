"""A Merkle manifest of a dataset: one digest vouches for all rows, a short proof for each.

Every row is a leaf, every group (say, a source) a tree, and the trees' roots are
the leaves of one more tree.  A level is built by an equijoin of the nodes with
themselves: the first node of each run of ``fan_out`` siblings computes the
indices of the others (by XOR in a binary tree, by slot offsets in wider ones),
meets them in the join and emits the parent.  The key of the join holds the
index, so a group with a third of all rows is spread like any other.

Then the runs pass down what lies above them.  Once per run, not once per row, the
path to the root is put together; a row only adds its own siblings.

Digests are lowercase hex SHA-256 of the concatenated inputs.  A null value counts
as ``-`` and differs from an empty text; a null group is a group of its own and
comes first, a null id comes first in its group.  Rows that repeat are leaves of
their own, beside each other.  A table without rows has no root.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from apronflow.llm.stages import stored

FAN_OUT = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest_of_values(*values: Column) -> Column:
    """Digest of the values, each with its length in bytes before it, so that no two rows read alike."""
    parts = [F.coalesce(F.concat(F.octet_length(v.cast("string")), F.lit(":"), v.cast("string")), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts), 256)


def digest_of_digests(digests: Column) -> Column:
    return F.sha2(F.array_join(digests, ""), 256)


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``index``, the place within ``tree`` by ``order``, and ``size``, the tree's rows.

    Rows are sorted by range, so a tree may span many tasks; only the counts of
    trees per task, not the rows, go through a window."""
    placed = stored(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                    .withColumn("place", F.monotonically_increasing_id()), "leaves")
    part = F.shiftright("place", 33)
    parts = placed.groupBy("tree", part.alias("part")).agg(F.count("*").alias("n"), F.min("place").alias("first"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("tree", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"),
                         F.sum("n").over(tree).alias("size"))
    return (placed.withColumn("part", part).join(parts, ["tree", "part"])
            .withColumn("index", F.col("place") + F.col("shift")).drop("place", "part", "shift"))


def siblings(index: Column, fan_out: int) -> Column:
    """Indices of a run, computed from its first node's."""
    if fan_out == 2:
        return F.array(index, index.bitwiseXOR(F.lit(1)))
    return F.sequence(index, index + fan_out - 1)


def parents(nodes: DataFrame, fan_out: int) -> DataFrame:
    """One level up: tree, index, size, digest and the run's ``digests`` in order."""
    slot_zero = nodes.filter(F.col("index") % fan_out == 0).select(
        "tree", F.floor(F.col("index") / fan_out).alias("up"), F.ceil(F.col("size") / fan_out).alias("size"),
        F.explode(siblings(F.col("index"), fan_out)).alias("index"))
    run = F.transform(F.array_sort(F.collect_list(F.struct("index", "digest"))), lambda x: x["digest"])
    return (slot_zero.join(nodes.select("tree", "index", "digest"), ["tree", "index"])
            .groupBy("tree", F.col("up").alias("index"), "size").agg(run.alias("digests"))
            .withColumn("digest", digest_of_digests(F.col("digests"))))


def build_levels(leaves: DataFrame, fan_out: int = FAN_OUT) -> tuple[list[DataFrame], DataFrame]:
    """Runs of every level, lowest first, and the root (tree, digest) of every tree."""
    levels, nodes, roots = [], leaves, []
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while True:
        roots.append(nodes.filter("size = 1").select("tree", "digest"))
        if largest <= 1:
            return levels, reduce(DataFrame.unionByName, roots)
        nodes = stored(parents(nodes.filter("size > 1"), fan_out), "level")
        levels.append(nodes)
        largest = -(-largest // fan_out)


def with_paths(leaves: DataFrame, levels: list[DataFrame], above: DataFrame, fan_out: int = FAN_OUT) -> DataFrame:
    """``leaves`` with the columns of ``above`` (tree, path, ...) of their tree, ``path`` prolonged down to the leaf.

    A path lists the runs from the leaf to the root, each as the own slot and the run's digests."""
    extra = [c for c in above.columns if c not in ("tree", "path")]
    upper = None
    for nodes in [*reversed(levels), leaves]:
        placed = nodes.filter("size = 1").join(above, "tree")
        if upper is not None:
            runs = upper.select("tree", F.col("index").alias("up"), F.col("digests").alias("run"), "path", *extra)
            own = F.array(F.struct((F.col("index") % fan_out).cast("int").alias("slot"), F.col("run").alias("digests")))
            below = (nodes.filter("size > 1").withColumn("up", F.floor(F.col("index") / fan_out))
                     .join(runs, ["tree", "up"]).withColumn("path", F.concat(own, "path")))
            placed = placed.unionByName(below.select(*placed.columns))
        upper = placed
    return upper


def siblings_digest(path: Column) -> Column:
    """Digest of all siblings on the path, from the leaf up, left to right."""
    others = F.transform(path, lambda run: F.array_join(
        F.filter(run["digests"], lambda _, i: i != run["slot"]), ""))
    return digest_of_digests(others)


def fold(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to with the siblings of the path."""
    return F.aggregate(path, leaf, lambda below, run: digest_of_digests(
        F.transform(run["digests"], lambda d, i: F.when(i == run["slot"], below).otherwise(d))))


def manifest(rows: DataFrame, fan_out: int = FAN_OUT) -> DataFrame:
    """Leaf, subroot, root and path of every row of ``rows`` (group, id, leaf, ...); further columns stay."""
    # The prefix keeps a null group apart from an empty one, and before it.
    tree = F.coalesce(F.concat(F.lit("="), F.col("group")), F.lit(""))
    leaves = stored(numbered(rows.withColumn("tree", tree).withColumnRenamed("leaf", "digest"), "id", "digest"), "numbered")
    levels, subroots = build_levels(leaves, fan_out)
    tops = stored(numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("of"), "digest"), "of"), "subroots")
    top_levels, root = build_levels(tops, fan_out)
    path = F.array().cast("array<struct<slot:int,digests:array<string>>>")
    above = with_paths(tops, top_levels, root.select("tree", F.col("digest").alias("root"), path.alias("path")), fan_out)
    above = above.select(F.col("of").alias("tree"), F.col("digest").alias("subroot"), "root", "path")
    return with_paths(leaves, levels, stored(above, "above"), fan_out).withColumnRenamed("digest", "leaf").drop("tree", "index", "size")


def document_manifest(docs: DataFrame, fan_out: int = FAN_OUT) -> DataFrame:
    """doc_id, leaf, subroot, root, proof_sha256, folded_root and verified of every document.

    To show that tampering is noticed, one document in five (by its id) is checked
    with the A-Z of its text lower-cased; only texts without any still verify."""
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    checked = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0
    leaf = digest_of_values(*map(F.col, FIELDS))
    altered = F.when(checked, digest_of_values(*map(F.col, FIELDS[:-1]), lowered))
    found = manifest(docs.select(F.col("source").cast("string").alias("group"), F.col("doc_id").alias("id"),
                                 leaf.alias("leaf"), altered.alias("altered")), fan_out)
    folded = fold(F.coalesce("altered", "leaf"), F.col("path"))
    return found.select(F.col("id").alias("doc_id"), "leaf", "subroot", "root", siblings_digest(F.col("path")).alias("proof_sha256"),
                        folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def verified_documents(spark, folder: str) -> DataFrame:
    """Manifest, proof and check of every document."""
    return document_manifest(spark.read.parquet(f"{folder}/documents.parquet"))
