import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.corpus import WORD, frame, odd_texts
from wxetl.llm import exact_dedup, near_dedup, suffix_dedup, word_dedup
from wxetl.llm.fm_index import FMIndex
from wxetl.llm.suffix_dedup import SuffixLevels


def sha(data):
    return hashlib.sha256(data).hexdigest()


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_exact_copies_match_grouping_by_text(spark):
    texts = odd_texts()
    groups = defaultdict(list)
    for i, t in texts:
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), i))
    got = by_id(exact_dedup.mark_copies(frame(spark, texts), salts=3))
    assert len(got) == len(texts)
    for body, members in groups.items():
        keep = min(members)[1]
        for _, i in members:
            r = got[i]
            assert (r.keep_id, r.group_size, r.kept, r.text_sha256) == (keep, len(members), i == keep, sha(body.encode()))


def test_dropping_copies_keeps_all_columns(spark):
    docs = frame(spark, odd_texts())
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns
    assert left.count() == exact_dedup.copy_groups(docs).count()


def shingles(text, width):
    words = WORD.findall((text or "").lower())
    runs = {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}
    return runs or ({tuple(words)} if words else set())


def components(sets):
    """The smallest id that each set reaches over links of 80 % similarity, from all pairs."""
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = root(i), root(j)
                parent[max(a, b)] = min(a, b)
    return {i: root(i) for i in sets}


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates_match_all_pairs(spark, width):
    texts = odd_texts()
    sets = {i: shingles(t, width) for i, t in texts}
    roots = components(sets)
    got = by_id(near_dedup.near_duplicates(frame(spark, texts), width))
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {
        i: (len(s), roots[i], roots[i] == i) for i, s in sets.items()
    }


def test_a_large_group_of_edited_copies_is_one_component(spark):
    base = [f"w{i}" for i in range(300)]
    texts = [(i, " ".join(base[:i] + ["edit", str(i)] + base[i + 2 :])) for i in range(250)]
    got = near_dedup.near_duplicates(frame(spark, texts), width=2).collect()
    assert {r.component_id for r in got} == {0}


def test_versions_too_far_from_their_page_are_not_all_compared(spark, monkeypatch):
    rng = np.random.default_rng(6)
    page = [f"w{i}" for i in range(1500)]

    def edited(words, share):
        return [f"e{rng.integers(1 << 40)}" if rng.random() < share else w for w in words]

    versions = [edited(page, 0.08) for _ in range(300)]
    twins = [edited(v, 0.04) for v in versions[:60]]
    texts = list(enumerate(map(" ".join, [page, *versions, *twins])))
    compared, met = [], []
    measured, crowd_pairs = near_dedup._measured, near_dedup._crowd_pairs

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return measured(pairs, *rest)

    def joined(*args):
        pairs = crowd_pairs(*args)
        met.append(pairs.count())
        return pairs

    monkeypatch.setattr(near_dedup, "_measured", counted)
    monkeypatch.setattr(near_dedup, "_crowd_pairs", joined)
    got = by_id(near_dedup.near_duplicates(frame(spark, texts), width=2))
    assert all(got[301 + i].component_id == got[1 + i].component_id for i in range(60))
    assert len({r.component_id for r in got.values()}) > 200
    assert sum(compared) < 20 * len(texts)
    assert sum(met) < 100 * len(texts)


def test_members_of_a_crowd_keep_their_shared_changes_in_one_row(spark, monkeypatch):
    rng = random.Random(4)
    page = [f"w{i}" for i in range(300)]
    edits = [[(rng.randrange(300), f"e{rng.randrange(9)}") for _ in range(30)] for _ in range(40)]
    texts = [(0, " ".join(page))]
    for i in range(1, 121):
        words = list(page)
        for at, word in rng.choice(edits) + rng.choice(edits)[:5]:
            words[at] = word
        texts.append((i, " ".join(words)))
    rows, materialize = {}, near_dedup.materialize

    def counted(df, name="stage"):
        kept = materialize(df, name)
        rows[name] = kept.count()
        return kept

    monkeypatch.setattr(near_dedup, "materialize", counted)
    got = by_id(near_dedup.near_duplicates(frame(spark, texts), width=2))
    assert {i: r.component_id for i, r in got.items()} == components({i: shingles(t, 2) for i, t in texts})
    assert 0 < rows["near-shared-changes"] <= rows["near-changes"]


def test_no_link_is_lost_at_the_border_inside_a_crowd(spark):
    rng = random.Random(8)
    page = [f"w{i}" for i in range(400)]

    def edited(words, share):
        return [f"e{rng.getrandbits(40)}" if rng.random() < share else w for w in words]

    # Every version is a little too far from the page; its child is about as far from it.
    versions = [edited(page, 0.08) for _ in range(120)]
    children = [edited(v, rng.uniform(0.045, 0.06)) for v in versions]
    texts = list(enumerate(map(" ".join, [page, *versions, *children])))
    sets = {i: shingles(t, 2) for i, t in texts}
    roots = components(sets)
    near = [len(sets[i] & sets[i + 120]) / len(sets[i] | sets[i + 120]) for i in range(1, 121)]
    assert sum(0.8 <= s < 0.85 for s in near) > 40
    got = by_id(near_dedup.near_duplicates(frame(spark, texts), width=2))
    assert {i: r.component_id for i, r in got.items()} == roots


def test_parities_never_tell_linked_members_apart():
    rng = np.random.default_rng(9)
    for size, wanted in ((30, 0), (2000, 0), (2049, 1), (20_000, 4)):
        halvings = near_dedup._halvings(size)
        assert halvings == wanted
        for apart in (0, 1, size // 9, size // 5):
            both, own = (rng.integers(0, 1 << 64, n, dtype=np.uint64) for n in (size // 3, apart))
            a, b = (np.concatenate([both, own[i::2]]) for i in (0, 1))
            differing = near_dedup.parities(a, halvings) ^ near_dedup.parities(b, halvings)
            expected = apart / 2**halvings
            assert sum(int(x).bit_count() for x in differing.view(np.uint64)) <= expected + (6 * expected**0.5 if halvings else 0)


def test_repeated_bytes_match_every_window(spark):
    texts = odd_texts()[:-1]
    raw = {i: (t or "").encode() for i, t in texts}
    seen = Counter(b[j : j + 200] for b in raw.values() for j in range(len(b) - 199))
    got = by_id(suffix_dedup.remove_repeated_bytes(frame(spark, texts), per_shard=40, with_text=True))
    for i, b in raw.items():
        gone = np.zeros(len(b) + 1, dtype=bool)
        for j in range(len(b) - 199):
            if seen[b[j : j + 200]] > 1:
                gone[j : j + 200] = True
        kept = bytes(c for c, g in zip(b, gone) if not g)
        spans = int((gone[:-1] & ~np.concatenate([[False], gone[:-2]])[: len(b)]).sum()) if b else 0
        r = got[i]
        assert (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) == (len(b), int(gone.sum()), spans, kept)
        assert r.kept_sha256 == sha(kept)


def test_passages_of_earlier_documents_match_every_window(spark):
    texts = odd_texts()
    got = by_id(word_dedup.remove_earlier_passages(frame(spark, texts), per_shard=40, with_text=True))
    first = {}
    for i, t in texts:
        w = WORD.findall(t or "")
        gone = [False] * len(w)
        for j in range(len(w) - 12):
            if first.setdefault(tuple(w[j : j + 13]), i) < i:
                gone[j : j + 13] = [True] * 13
        kept = " ".join(x for x, g in zip(w, gone) if not g)
        r = got[i]
        assert (r.n_words, r.n_removed, r.kept, r.kept_sha256) == (len(w), sum(gone), kept, sha(kept.encode()))


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(3)
    symbols = np.append(rng.integers(1, 5, 499), 0)
    index = FMIndex(symbols, 4)
    patterns = np.array([symbols[i : i + 4] for i in range(0, 490, 7)] + [[1, 1, 1, 1], [4, 3, 2, 1]])
    low, high = index.search(patterns)
    for pattern, a, b in zip(patterns, low, high):
        where = [i for i in range(497) if (symbols[i : i + 4] == pattern).all()]
        assert sorted(index.suffixes[a:b]) == where


def test_levels_mark_every_repeated_suffix_and_double_in_size():
    prints = np.random.default_rng(4).integers(0, 900, 800).astype(np.uint64)
    family = SuffixLevels()
    for part in np.split(prints, 8):
        family.add(part, np.zeros(len(part), dtype=bool))
    counts = Counter(prints.tolist())
    assert family.repeated.tolist() == [counts[p] > 1 for p in prints.tolist()]
    assert [(rank, len(level)) for rank, level, _ in family.levels] == [(3, 800)]


@pytest.mark.parametrize(
    "operator",
    [exact_dedup.mark_copies, near_dedup.near_duplicates, suffix_dedup.remove_repeated_bytes, word_dedup.remove_earlier_passages],
)
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(frame(spark, [])).count() == 0
