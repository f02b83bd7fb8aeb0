import random
from collections import Counter

import numpy as np
import pyarrow as pa

from tests.llm.corpus import WORD, frame, odd_texts
from wxetl.llm import bigru, language, quality_model, quality_rules


def test_measurements_match_a_plain_count(spark):
    texts = odd_texts() + [(900, "a b c\nx #1 $\na b c\n\n \na b c"), (901, "SHOUT LOUD!! " * 20)]
    got = {r.doc_id: r for r in quality_rules.judge(frame(spark, texts)).collect()}
    for i, t in texts:
        t = t or ""
        w = WORD.findall(t)
        windows = [tuple(w[j : j + 8]) for j in range(len(w) - 7)]
        seen = Counter(windows)
        inside = {k for j, x in enumerate(windows) if seen[x] > 1 for k in range(j, j + 8)}
        lines = [x for x in t.split("\n") if WORD.search(x)]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(inside)
        )
        assert r.n_symbols == sum(c in "#*$%&|<>" for c in t)
        assert r.base_failed == (len(w) < 20 or 100 * len(inside) > 30 * len(w))
        assert not (r.kept and r.base_failed)
    assert not got[901].kept


def test_ablation_counts_what_each_rule_removes(spark):
    ledger = spark.createDataFrame([(1, 0), (2, 1), (3, 1), (4, 3), (5, 4)], "doc_id long, failures long")
    got = {r.rule: (r.failing, r.only_this) for r in quality_rules.ablate(ledger, "base").collect()}
    assert got == {"too_short": (3, 2), "repeated_passages": (1, 0)}


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = bigru.new_weights(3, 2)
    x, labels = rng.integers(0, 257, (5, 7)), rng.integers(0, 2, 7)
    _, grads = bigru.gradients(weights, x, labels)
    for name, grad in grads.items():
        at = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        losses = []
        for step in (0.01, -0.01):
            moved = {k: v.copy() for k, v in weights.items()}
            moved[name][at] += step
            losses.append(bigru.gradients(moved, x, labels)[0])
        assert abs((losses[0] - losses[1]) / 0.02 - grad[at]) < 1e-3


def test_languages_are_told_apart(spark):
    rng = random.Random(1)
    kinds = {"aa": "tion ing the er".split(), "bb": "über sch keit ß".split()}
    rows = [(i, " ".join("".join(rng.choices(kinds[k], k=2)) for _ in range(40)), k) for i in range(120) for k in [sorted(kinds)[i % 2]]]
    docs = frame(spark, [r[:2] for r in rows]).drop("lang").join(
        spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, lang string"), "doc_id"
    )
    model = language.train_language_model(docs.filter("doc_id < 60"), per_language=30)
    tested = frame(spark, [r[:2] for r in rows[60:]] + [(900, None), (901, ""), (902, "12 !?")])
    got = {r.doc_id: (r.lang_pred, r.score) for r in language.identify(tested, model).collect()}
    assert all(got[i][0] == k for i, _, k in rows[60:])
    assert [got[i] for i in (900, 901, 902)] == [("und", 0.0)] * 3
    assert language.train_language_model(docs.filter("doc_id < 0")) is None
    assert {r.lang_pred for r in language.identify(tested, None).collect()} == {"und"}


def test_writing_unlike_all_known_languages_goes(spark):
    rng = random.Random(4)
    kinds = {"aa": "tion ing the er".split(), "bb": "über sch keit ß".split()}

    def text(parts):
        return " ".join("".join(rng.choices(parts, k=2)) for _ in range(40))

    known = [(i, text(kinds[k]), k) for i in range(200) for k in [sorted(kinds)[i % 2]]]
    # A language that was not learnt, and letters without any order.
    unknown = [(900, text("Россия самым большим миром".split())), (901, text("qzx vkw pjq xzv".split())), (902, "?"), (903, None)]
    rows = known + [(i, t, None) for i, t in unknown]
    docs = spark.createDataFrame([(*r, 0.5) for r in rows], "doc_id long, text string, lang string, score double")
    assert {r.doc_id for r in language.drop_unidentified(docs).collect()} == set(range(200))


def test_quality_is_learnt_without_bad_labels():
    rng = random.Random(2)
    good = [" ".join(f"{rng.choice('abcde')}{rng.randrange(99)}" for _ in range(60)) for _ in range(900)]
    bad = [" ".join(f"###{rng.randrange(9)}" for _ in range(60)) for _ in range(150)]
    x_good, x_bad = (quality_model.features(pa.array(t)) for t in (good, bad))
    model = quality_model.fit_quality_model(x_good[:400], np.concatenate([x_good[400:700], x_bad[:100]]))
    assert abs(model.prior - 0.75) < 0.08
    assert (model.score(x_good[700:]) >= 0.3).mean() > 0.95
    assert (model.score(x_bad[100:]) < 0.3).mean() > 0.95


def test_every_text_gets_a_score(spark):
    docs = frame(spark, odd_texts())
    scores = quality_model.score_quality(docs, quality_model.train_quality_model(docs, docs)).collect()
    assert len(scores) == docs.count() and all(0 <= r.score <= 1 for r in scores)
    assert {r.score for r in quality_model.score_quality(docs, None).collect()} == {0.5}
