"""The manifest against a plain Merkle tree, on small made-up rows."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256
from zlib import crc32

import pytest

from apronflow.llm.manifest import document_manifest

SHAPE = "doc_id long, text string, source string, lang string, n_chars long, index string, tree string, path string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    values = (row["doc_id"], row["source"], row["lang"], row["n_chars"], text)
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes, fan_out):
    """The root, and for each node its runs as (slot, digests)."""
    at, paths = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        runs = [nodes[i:i + fan_out] for i in range(0, len(nodes), fan_out)]
        for i, k in enumerate(at):
            paths[i].append((k % fan_out, runs[k // fan_out]))
        at, nodes = [k // fan_out for k in at], [digest(*run) for run in runs]
    return nodes[0], paths


def expected(rows, fan_out):
    groups = defaultdict(list)
    for r in rows:
        groups[r["source"]].append(r)
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    tops = []
    for s in order:
        groups[s].sort(key=lambda r: (r["doc_id"], leaf(r, r["text"])))
        tops.append(climb([leaf(r, r["text"]) for r in groups[s]], fan_out))
    root, upper = climb([top for top, _ in tops], fan_out)
    out = []
    for s, (top, paths), above in zip(order, tops, upper):
        for r, path in zip(groups[s], paths):
            text = r["text"]
            if text is not None and crc32(str(r["doc_id"]).encode()) % 5 == 0:
                text = text.encode().lower().decode()
            folded = leaf(r, text)
            for slot, run in path + above:
                folded = digest(*run[:slot], folded, *run[slot + 1:])
            proof = digest(*(d for slot, run in path + above for i, d in enumerate(run) if i != slot))
            out.append((r["doc_id"], leaf(r, r["text"]), top, root, proof, folded, folded == root))
    return sorted(out)


@pytest.fixture(scope="module")
def table(spark):
    sources = [None, "", "a", "é", "one", *(f"s{i}" for i in range(14))]
    rows = [(i, [None, "", "lower", "UPPER É", "Text\n" * 3000][i % 5], sources[0] if i < 300 else sources[i % 19],
             None if i % 7 == 0 else "en", i % 11 or None, "x", "y", "z") for i in range(620)]
    return spark.createDataFrame(rows + rows[:3] + [(9999, "alone", "single", "en", 5, "", "", "")], SHAPE).repartition(5)


@pytest.mark.parametrize("fan_out", [16, 2])
def test_manifest_equals_a_plain_tree(table, fan_out):
    found = document_manifest(table, fan_out)
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    rows = sorted(map(tuple, found.collect()))
    assert rows == expected([r.asDict() for r in table.collect()], fan_out)
    assert {r[-1] for r in rows} == {True, False}


def test_one_row_is_its_own_root_and_no_row_has_none(table):
    one = document_manifest(table.filter("doc_id = 9999")).first()
    assert one["leaf"] == one["subroot"] == one["root"] and one["proof_sha256"] == digest("")
    assert document_manifest(table.filter("doc_id < 0")).count() == 0
