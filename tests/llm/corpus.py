"""Small made-up texts that the corpus tests share."""

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, kept boolean, score double, component_id string"


def frame(spark, texts, lang=None, source=None):
    """Documents with columns whose names clash with those of results."""
    rows = [(i, t, lang, source, None, None, "x") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


def prose(rng, n, words=400):
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


def odd_texts():
    """Texts with copies, near copies, shared passages, periods, nulls and one very long one."""
    rng = random.Random(5)
    texts = [prose(rng, rng.randrange(1, 220), 5000) for _ in range(60)]
    for i in range(0, 40, 4):
        words = texts[i].split()
        texts.append(texts[i])
        texts.append(" ".join(w if rng.random() > 0.04 else "edited" for w in words))
        texts.append(prose(rng, 30, 5000) + "\n" + " ".join(words[-80:]))
    texts += [None, "", "  \n\t", "one", "ONE", "one", "é—ü", "ab" * 300, "Ha " * 150, "x" * 230, prose(rng, 30_000, 5000)]
    return list(enumerate(texts, 1))
