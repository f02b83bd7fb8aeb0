"""Quality rules kept as a ledger of bits, so that a policy change never rereads the texts.

``rule_ledger`` measures every text once and sets one bit for each rule that it fails. A
policy is a set of rules (a bit mask); applying one, or asking what each rule removes on
its own, is arithmetic on the stored bits.

Results for odd rows: a null or empty text has no words, so it fails ``too_short``.
Repeated rows are judged one by one. An empty table gives an empty ledger. Columns other
than the id and the text are never read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 8

# A text fails a rule where its condition holds. The order gives the bit, so new rules go
# to the end.
RULES: dict[str, str] = {
    "too_short": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "symbols": "100 * n_symbols > 30 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "capitals": "2 * n_capitals > word_chars",
    "echoed_words": "100 * n_echoed > 30 * n_words",
}

BASE = ("too_short", "repeated_passages")

# Versioned policies: the rules that reject a document under each.
POLICIES: dict[str, tuple[str, ...]] = {"base": BASE, "v1": tuple(RULES)}


def mask_of(rules: tuple[str, ...]) -> int:
    """The bits of a set of rules."""
    names = list(RULES)
    return reduce(lambda mask, rule: mask | 1 << names.index(rule), rules, 0)


def _repeated_words(hashes: Column, tagged: str) -> Column:
    """Number of words inside windows that occur more than once. ``tagged`` names the
    column of (hash, position) pairs in sorted order, so equal windows are neighbours."""
    pairs = F.col(tagged)
    twice = F.filter(
        pairs,
        lambda x, i: F.coalesce(x["h"] == F.get(pairs, i - 1)["h"], F.lit(False))
        | F.coalesce(x["h"] == F.get(pairs, i + 1)["h"], F.lit(False)),
    )
    starts = F.sort_array(F.transform(twice, lambda x: x["at"]))
    covered = F.aggregate(
        starts,
        F.struct(F.lit(-WINDOW_WORDS).alias("last"), F.lit(0).alias("words")),
        lambda acc, at: F.struct(
            at.alias("last"), (acc["words"] + F.least(F.lit(WINDOW_WORDS), at - acc["last"])).alias("words")
        ),
    )["words"]
    return F.when(pairs.isNull(), 0).otherwise(covered)


def measure(docs: DataFrame) -> DataFrame:
    """doc_id and the measurements of each whole text that the rules read."""
    text = F.coalesce(F.col("text"), F.lit(""))
    words = docs.select(
        "doc_id",
        text.alias("text"),
        F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    counted = words.select(
        "doc_id",
        F.size("words").alias("n_words"),
        F.char_length(F.array_join("words", "")).alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).alias("n_symbols"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).alias("n_capitals"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("codes"),
    )
    # An echoed word equals the word before it.
    echoed = F.filter("codes", lambda w, i: F.coalesce(w == F.get("codes", i - 1), F.lit(False)))
    windows = counted.withColumn("n_echoed", F.size(echoed)).withColumn(
        "windows",
        F.when(
            F.size("codes") > WINDOW_WORDS,
            F.transform(
                F.sequence(F.lit(1), F.size("codes") - WINDOW_WORDS + 1),
                lambda i: F.xxhash64(F.slice("codes", i, WINDOW_WORDS)),
            ),
        ),
    ).drop("codes")
    # Only texts with a repeated window pay for sorting windows with their positions.
    tagged = windows.withColumn(
        "tagged",
        F.when(
            F.size(F.array_distinct("windows")) < F.size("windows"),
            F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("at")))),
        ),
    )
    whole = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_lines", "n_capitals", "n_echoed"]
    return tagged.select(
        "doc_id",
        *[F.col(c).cast("long").alias(c) for c in whole],
        _repeated_words(F.col("windows"), "tagged").cast("long").alias("n_repeat_words"),
    )


def rule_ledger(docs: DataFrame) -> DataFrame:
    """The measurements of every document and ``failures``, one bit for each failed rule."""
    bits = [F.when(F.expr(condition), 1 << bit).otherwise(0) for bit, condition in enumerate(RULES.values())]
    return measure(docs).withColumn("failures", reduce(lambda a, b: a.bitwiseOR(b), bits).cast("long"))


def apply_policy(ledger: DataFrame, policy: str = "v1") -> DataFrame:
    """The ledger with ``kept``: whether a document passes all rules of the policy."""
    return ledger.withColumn("kept", F.col("failures").bitwiseAND(F.lit(mask_of(POLICIES[policy]))) == 0)


def ablate(ledger: DataFrame, policy: str = "v1") -> DataFrame:
    """What each rule of a policy does: rule, failing (documents that fail it) and only_this
    (documents that would be kept without it).

    Documents are first counted by their bits, of which there are at most two to the number
    of rules, so the cost does not depend on how many policies are compared.
    """
    rules = POLICIES[policy]
    by_bits = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(mask_of(rules))).alias("bits")).count()
    named = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask_of((r,))).alias("bit")) for r in rules]))
    each = by_bits.select("bits", "count", named.alias("r")).select("bits", "count", "r.*")
    fails = F.col("bits").bitwiseAND(F.col("bit")) != 0
    return each.groupBy("rule").agg(
        F.sum(F.when(fails, F.col("count")).otherwise(0)).alias("failing"),
        F.sum(F.when(F.col("bits") == F.col("bit"), F.col("count")).otherwise(0)).alias("only_this"),
    )


def judge(docs: DataFrame, policy: str = "v1") -> DataFrame:
    """One row per document: its measurements, whether it fails the base rules, and the verdict.

    A document that fails the base rules is never kept, whatever the policy.
    """
    base = F.col("failures").bitwiseAND(F.lit(mask_of(BASE))) != 0
    return (
        apply_policy(rule_ledger(docs), policy)
        .withColumn("base_failed", base)
        .withColumn("kept", F.col("kept") & ~F.col("base_failed"))
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failures"
        )
    )
