import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from wxetl.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, root string, place int"


def documents():
    """Made-up documents: sources of many sizes, odd fields, a repeated doc_id."""
    rows = []
    for source, n in [("web", 85), ("books", 27), ("é", 10), ("", 9), (None, 4), ("one", 1)]:
        for i in range(n):
            doc_id = len(rows) * 7 % 1000
            rows.append((doc_id, f"text {doc_id}\nof {source}", "en", source, doc_id))
    return rows + [(2000, None, None, "web", None), (2001, "", "", "web", 0), (2002, "x" * 300_000, "en", "web", 1), (5000, "a", "en", "web", 1), (5000, "b", "en", "web", 1)]


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, text, lang, source, n_chars):
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)])


def tree(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([sha(*levels[-1][i : i + 3]) for i in range(0, len(levels[-1]), 3)])
    return levels


def way(levels, i):
    path = []
    for nodes in levels[:-1]:
        start = i - i % 3
        path.append((nodes[start:i], nodes[i + 1 : start + 3]))
        i //= 3
    return path


def brute_force(rows, changed):
    """Every document's result; ``changed`` gives the text in which it is now found."""
    sources = defaultdict(list)
    for r in rows:
        sources[r[3]].append(r)
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    for s in order:
        sources[s].sort(key=lambda r: (r[0], leaf(*r)))
    trees = {s: tree([leaf(*r) for r in sources[s]]) for s in order}
    last = tree([trees[s][-1][0] for s in order])
    root, out = last[-1][0], []
    for k, s in enumerate(order):
        for i, r in enumerate(sources[s]):
            path = way(trees[s], i) + way(last, k)
            node = leaf(r[0], changed(r), *r[2:])
            for before, after in path:
                node = sha(*before, node, *after)
            proof = sha(*["".join(before + after) for before, after in path])
            out.append((r[0], leaf(*r), trees[s][-1][0], root, proof, node, node == root))
    return sorted(out)


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_folding_matches_hashing_the_whole_tree(spark, levels):
    rows = documents()
    docs = spark.createDataFrame([(*r, None, 5) for r in rows], SCHEMA)
    text = F.when(F.col("doc_id") % 3 == 0, F.upper("text")).otherwise(F.col("text"))
    leaves = docs.select("doc_id", "source", manifest.leaf().alias("leaf"), manifest.leaf(text=text).alias("claimed"))
    got = sorted(tuple(r) for r in manifest.verify(leaves, levels).collect())
    assert got == brute_force(rows, lambda r: r[1].upper() if r[1] and r[0] % 3 == 0 else r[1])


def test_one_document_is_its_own_root(spark):
    docs = spark.createDataFrame([(1, "a", "en", "web", 1, None, 0)], SCHEMA)
    row = manifest.manifest(docs).first()
    assert row.leaf == row.subroot == row.root == leaf(1, "a", "en", "web", 1)
    assert row.proof_sha256 == sha()


def test_no_documents(spark):
    assert manifest.manifest(spark.createDataFrame([], SCHEMA)).count() == 0
