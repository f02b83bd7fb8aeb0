"""URL filtering by rules and, where no rule fits, by how the link graph judges the host.

Rules name a host and the beginning of a path, like ``example.com/en/``. They fit the host
and all its subdomains; of several that fit, the longest decides.

Hosts that no rule decides are judged by propagation over links between hosts. Trust
starts at trusted hosts and follows links: who is linked from good pages is likely good.
Distrust starts at blocked hosts and follows links backwards: who links to bad pages is
likely bad. Both are personalised PageRank, computed together in rounds of one join and one
aggregation. A host is blocked when its share of all distrust is larger than its share
of all trust, and than an even share among the hosts that either reaches.

Results for odd rows: a null address, or one without ``://``, has an empty host and path,
fits no rule and is allowed; repeated rows are judged alike; a null page has no links; an
empty table gives an empty result. Extra columns are never read.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxetl.session import bounded_broadcast, materialize

# Most link rows of one source host that meet in one task.
SLICE = 100_000


@dataclass(frozen=True)
class Rule:
    verdict: str  # "allow" or "block"
    prefix: str  # a host, and the beginning of the paths below it

    @property
    def host(self) -> str:
        return self.prefix.partition("/")[0]

    @property
    def path(self) -> str:
        return self.prefix[len(self.host) :]


def _lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A-Z in lower case."""
    return _lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))


def path_of(url: Column) -> Column:
    """What follows the host, up to a query or fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _deciding(rules: list[Rule], host: Column, path: Column) -> Column:
    """The longest fitting rule as a struct of prefix and verdict; null if none fits."""
    decided = F.lit(None).cast("struct<prefix: string, verdict: string>")
    # Of equal prefixes the blocking one comes last here, so it decides.
    for rule in sorted(rules, key=lambda r: (len(r.prefix), r.host, r.verdict)):
        below = (host == rule.host) | F.endswith(host, F.lit("." + rule.host))
        fits = below & F.startswith(path, F.lit(rule.path))
        decided = F.when(fits, F.struct(F.lit(rule.prefix).alias("prefix"), F.lit(rule.verdict).alias("verdict"))).otherwise(decided)
    return decided


def apply_rules(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """page_id, host, path, and the rule and verdict that decide (null where none fits)."""
    placed = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    decided = placed.withColumn("decided", _deciding(rules, F.col("host"), F.col("path")))
    return decided.select("page_id", "host", "path", F.col("decided.prefix").alias("rule"), F.col("decided.verdict").alias("verdict"))


def page_links(pages: DataFrame) -> DataFrame:
    """src, dst and weight of links between different hosts, from the anchors of the pages."""
    address = r"""(?is)<a\s[^>]*?\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""
    targets = F.array_distinct(F.transform(F.regexp_extract_all("html", F.lit(address), F.lit(1)), _lower))
    links = pages.select(host_of(F.col("url")).alias("src"), F.explode(targets).alias("dst"))
    return links.filter("src <> '' and src <> dst").groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("weight"))


def site_links(hosts: DataFrame) -> DataFrame:
    """Links both ways between each host and the domains above it, down to two labels.

    Subdomains and their domain are run or let by one owner, and their start pages link to
    each other whether or not a crawl has seen it.
    """
    labels = F.split("host", r"\.")
    chain = F.transform(
        F.sequence(F.lit(1), F.size(labels) - 1), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    steps = (
        hosts.filter(F.size(labels) > 2)
        .select(F.posexplode(chain).alias("at", "below"), chain.alias("chain"))
        .filter(F.col("at") + 1 < F.size("chain"))
        .select("below", F.col("chain")[F.col("at") + 1].alias("above"))
        .distinct()
    )
    return steps.select(F.explode(F.array(F.struct(F.col("below").alias("src"), F.col("above").alias("dst")),
                                          F.struct(F.col("above").alias("src"), F.col("below").alias("dst")))).alias("l")).select(
        "l.*", F.lit(1.0).alias("weight")
    )


def propagate(links: DataFrame, seeds: DataFrame, damping: float = 0.85, rounds: int = 24, every: int = 8) -> DataFrame:
    """host, trust and distrust of every host that either reaches.

    ``links`` has src, dst and weight; ``seeds`` has host, trust and distrust, each at least
    0. The seeds of a kind share a mass of 1 by weight. After 24 rounds 2 % of the mass is
    still on its way. The shares are written out every few rounds, which keeps plans short
    and lets a lost executor repeat little.
    """
    both = links.select(F.lit("trust").alias("kind"), "src", "dst", "weight").unionByName(
        links.select(F.lit("distrust").alias("kind"), F.col("dst").alias("src"), F.col("src").alias("dst"), "weight")
    )
    # A host with very many links is cut into slices, and its share goes to each of them.
    out = both.groupBy("kind", "src").agg(
        F.sum("weight").alias("total"), F.ceil(F.count(F.lit(1)) / SLICE).cast("int").alias("slices")
    )
    sliced = both.join(out, ["kind", "src"]).select(
        "kind", "src", "dst", (F.col("weight") / F.col("total")).alias("part"), F.pmod(F.xxhash64("dst"), "slices").cast("int").alias("slice")
    )
    edges = materialize(sliced, "host-links")
    hubs = bounded_broadcast(out.filter("slices > 1").select("kind", F.col("src").alias("host"), "slices"))

    start = seeds.select(
        F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), "host", F.col(k).cast("double").alias("seed")) for k in ("trust", "distrust")])).alias("s")
    ).select("s.*").filter("seed > 0")
    mass = start.groupBy("kind").agg(F.sum("seed").alias("mass"))
    start = materialize(start.join(F.broadcast(mass), "kind").select("kind", "host", (F.col("seed") / F.col("mass")).alias("seed")), "host-seeds")

    shares = start.withColumnRenamed("seed", "share")
    for step in range(1, rounds + 1):
        spread = shares.join(hubs, ["kind", "host"], "left").select(
            "kind", F.col("host").alias("src"), "share", F.explode(F.sequence(F.lit(0), F.coalesce("slices", F.lit(1)) - 1)).alias("slice")
        )
        moved = edges.join(spread, ["kind", "src", "slice"]).select("kind", F.col("dst").alias("host"), (F.col("share") * F.col("part") * damping).alias("share"))
        fresh = start.select("kind", "host", (F.col("seed") * (1 - damping)).alias("share"))
        shares = moved.unionByName(fresh).groupBy("kind", "host").agg(F.sum("share").alias("share"))
        if step % every == 0 or step == rounds:
            shares = materialize(shares, "host-shares")
    return shares.groupBy("host").agg(
        *[F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("share"))), F.lit(0.0)).alias(k) for k in ("trust", "distrust")]
    )


def judge_urls(pages: DataFrame, rules: list[Rule], above_even: float = 1.0) -> DataFrame:
    """page_id, host, path, rule, verdict, trust and distrust of every page.

    Seeds are the hosts that rules decide for the most part: trusted ones where they allow
    over half of the pages, blocked ones where they block over half. ``above_even`` is how
    many even shares of all distrust a host must have to be blocked. Trust and distrust are
    the shares of the page's host.
    """
    ruled = apply_rules(pages, rules)
    share = [F.avg(F.when(F.col("verdict") == v, 1.0).otherwise(0.0)).alias(v) for v in ("allow", "block")]
    hosts = materialize(ruled.filter("host <> ''").groupBy("host").agg(*share), "hosts")
    seeds = hosts.select("host", (F.col("allow") > 0.5).cast("int").alias("trust"), (F.col("block") > 0.5).cast("int").alias("distrust"))
    links = reduce(DataFrame.unionByName, [page_links(pages), site_links(hosts)])
    reached = propagate(links, seeds)
    scores = materialize(hosts.select("host").join(reached, "host"), "host-scores")
    # Hosts without links keep nothing back, so the two kinds differ in what is left of them.
    known, trust, distrust = scores.agg(F.count(F.lit(1)), F.sum("trust"), F.sum("distrust")).first()
    scores = scores.withColumns({"trust": F.col("trust") / (trust or 1), "distrust": F.col("distrust") / (distrust or 1)})
    shunned = (F.col("distrust") > F.col("trust")) & (F.col("distrust") * known > above_even)
    scores = scores.withColumn("shunned", shunned)
    return ruled.join(bounded_broadcast(scores), "host", "left").select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("verdict", F.when(F.col("shunned"), "block").otherwise("allow")).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"),
        F.coalesce("distrust", F.lit(0.0)).alias("distrust"),
    )
