import hashlib
import random
from collections import defaultdict

from wxetl.llm import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth int, n_convs string"


def chats():
    """Made-up conversations: branching, repeated, nested, odd and long ones."""
    rng = random.Random(3)
    rows = []
    for c in range(60):
        turns = [rng.choice("ab") for _ in range(rng.randrange(1, 7))]
        rows += [(c, i, "user" if i % 2 == 0 else "bot", t * (i + 1)) for i, t in enumerate(turns)]
    for c in range(60, 100):  # one very common conversation
        rows += [(c, 0, "user", "hi"), (c, 1, "bot", "é")]
    rows += [(100, 0, "user", "hi"), (100, 1, "bot", "é"), (100, 2, "user", "more")]
    rows += [(101, None, None, None), (101, 0, "", ""), (102, 5, None, ""), (102, 9, "", None)]
    rows += [(103, i, "user", f"turn {i % 3}") for i in range(300)]
    rows += [(200_000, 0, "user", "hi"), (-5, 0, "user", "hi")]
    rows += [(None, 0, "user", "lost")]
    return rows


def brute_force(rows, listed=()):
    convs = {c: () for c in listed}
    for c, turn, role, text in sorted(rows, key=lambda r: (r[0] or 0, r[1] is not None, r[1] or 0)):
        if c is not None:
            convs[c] = (*convs.get(c, ()), (role or "", text or ""))
    members = defaultdict(list)
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, convs_here in members.items():
        bytes_saved = (len(convs_here) - 1) * len(node[-1][1].encode()) if node else 0
        for d in range(len(node) + 1):
            saved[node[:d]] += bytes_saved
            leaves[node[:d]] += not children[node]
    out = []
    for node, here in members.items():
        ends = ",".join(str(c) for c in sorted(here) if convs[c] == node)
        parent = min(members[node[:-1]]) if node else None
        sha = hashlib.sha256(ends.encode()).hexdigest()
        out.append((min(here), len(node), parent, len(here), children[node], leaves[node], saved[node], sha))
    return out


def same(df, rows):
    return sorted(map(str, map(tuple, df.collect()))) == sorted(map(str, rows))


def test_nodes_match_a_trie_built_by_hand(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "HOT_PARENTS", 20)  # some parents are broadcast, others joined
    rows = chats()
    turns = spark.createDataFrame([(*r, 0, "x") for r in rows], SCHEMA)
    assert same(prefix_trie.prefix_trie(turns), brute_force(rows))


def test_conversations_without_turns_end_at_the_root(spark):
    rows = [(1, 0, "user", "hi"), (4, 0, "user", "hi")]
    turns = spark.createDataFrame([(*r, 0, "x") for r in rows], SCHEMA)
    listed = spark.createDataFrame([(0,), (1,), (3,), (3,), (None,)], "conv_id long")
    assert same(prefix_trie.prefix_trie(turns, listed), brute_force(rows, listed=[0, 1, 3]))


def test_only_conversations_without_turns(spark):
    listed = spark.createDataFrame([(7,), (8,)], "conv_id long")
    none = spark.createDataFrame([], SCHEMA)
    assert same(prefix_trie.prefix_trie(none, listed), brute_force([], listed=[7, 8]))


def test_no_conversations(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
