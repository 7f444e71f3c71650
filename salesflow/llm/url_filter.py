"""Judge urls by rules, and unknown hosts by the company they keep.

Rules allow or block a host with its subdomains, from a path on.  For urls
without a rule, trust and distrust spread over a graph of hosts: trust
follows links from hosts with allowed pages, distrust runs against the
links, from blocked pages back to those who point at them.  Both are
personalised PageRanks, computed by joins and sums over host edges.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.llm.common import stored

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` (allow or block) for ``host``, its subdomains, and paths from ``path`` on."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


# Defaults: commercial hosts are welcome, mirrored language sections are not.
DEFAULT_RULES = (
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters in lower case) and path; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, pattern, 1), _UPPER, _LOWER), F.regexp_extract(url, pattern, 2)


def matching_rule(host: Column, path: Column, rules: tuple[UrlRule, ...]) -> Column:
    """Struct of the longest rule that fits, or null."""
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: (len(str(r)), str(r))):
        fits = ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path)
        out = F.when(fits, F.struct(F.lit(str(r)).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(out)
    return out


def host_edges(pages: DataFrame) -> DataFrame:
    """``source, target, weight, tie``: links between hosts, and ties within a site.

    Links are the absolute ``href`` addresses in ``html``.  A host is also
    tied, both ways, to the domain above it if that has pages too, which
    suffixes under which anyone can register don't have.  Hosts of one site
    share trust that way; a section blocked on one host says nothing about
    the others.
    """
    host, _ = url_parts(F.col("url"))
    link = r"""(?i)href\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]+)"""
    linked = pages.select(
        host.alias("source"),
        F.explode(F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(link), F.lit(1))).alias("target"),
    ).withColumn("target", F.translate("target", _UPPER, _LOWER))
    links = linked.filter("source != '' and source != target").groupBy("source", "target").agg(
        F.count(F.lit(1)).cast("double").alias("weight")
    )
    hosts = stored(pages.select(host.alias("source")).filter("source != ''").distinct(), "hosts")
    above = hosts.withColumn("target", F.regexp_replace("source", r"^[^.]*\.", "")).filter("source != target")
    ties = above.join(hosts.select(F.col("source").alias("target")), "target", "left_semi").select(F.explode(F.array(
        F.struct("source", "target"), F.struct(F.col("target").alias("source"), F.col("source").alias("target"))
    )).alias("e")).select("e.source", "e.target", F.lit(1.0).alias("weight"), F.lit(True).alias("tie"))
    return links.withColumn("tie", F.lit(False)).unionByName(ties)


def spread_standing(edges: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-4) -> DataFrame:
    """Trust and distrust per host: ``host, trust, distrust``.

    ``seeds`` has ``host, trust, distrust`` with the weight from which each
    walk restarts.  One table carries both walks; distrust takes the links
    backwards and no ties.  A walk that finds no edge on ends.  Rounds go on
    until all ranks together change by less than ``tolerance``; every fourth
    is written to the shared work folder.
    """
    both = edges.select("tie", F.explode(F.array(
        F.struct(F.lit("trust").alias("kind"), F.col("source").alias("from"), F.col("target").alias("to"), "weight"),
        F.struct(F.lit("distrust").alias("kind"), F.col("target").alias("from"), F.col("source").alias("to"), "weight"),
    )).alias("e")).filter("e.kind = 'trust' or not tie").groupBy("e.kind", "e.from", "e.to").agg(F.sum("e.weight").alias("weight"))
    both = stored(both, "host-edges")
    totals = both.groupBy("kind", "from").agg(F.sum("weight").alias("total"))
    steps = stored(
        both.join(totals, ["kind", "from"]).select("kind", "from", "to", (F.col("weight") / F.col("total")).alias("share")),
        "host-steps",
    )
    start = seeds.select("host", F.explode(F.create_map(
        F.lit("trust"), "trust", F.lit("distrust"), "distrust")).alias("kind", "start")).filter("start > 0")
    start = stored(start, "host-seeds").select("kind", "host", "start")
    restarted = start.select("kind", "host", (F.col("start") * (1 - damping)).alias("rank"))
    ranks = restarted
    while True:
        before = ranks
        for _ in range(4):
            moved = steps.join(ranks.withColumnRenamed("host", "from"), ["kind", "from"]).select(
                "kind", F.col("to").alias("host"), (F.col("share") * F.col("rank") * damping).alias("rank")
            )
            ranks = moved.unionByName(restarted).groupBy("kind", "host").agg(F.sum("rank").alias("rank"))
        ranks = stored(ranks, "host-ranks")
        # Starting from the restarts alone, ranks only grow, so their sum tells how far they still moved.
        grown = [r.agg(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0] for r in (ranks, before)]
        if grown[0] - grown[1] < tolerance:
            break
    of = {kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("rank"))), F.lit(0.0)) for kind in ("trust", "distrust")}
    return ranks.groupBy("host").agg(*[c.alias(kind) for kind, c in of.items()])


def judge_urls(
    pages: DataFrame, rules: tuple[UrlRule, ...] = DEFAULT_RULES, max_distrust: float = 0.5, least_distrust: float = 0.1
) -> DataFrame:
    """Host, path, rule and verdict for every row of ``pages`` (``page_id, url, html``).

    A rule's verdict stands; of several that fit, the longest wins.  Other
    urls are judged by what reached their host from others: it is blocked
    if distrust makes up more than ``max_distrust`` of that, and is at least
    ``least_distrust`` of an even share for the host's number of pages.  A
    host's own blocked pages don't count against its other ones.  Hosts that
    nothing reached are allowed, as are urls without a host.

    Trust starts from hosts in proportion to their allowed pages; distrust
    from hosts with more than half of their pages blocked, in proportion to
    those.  Repeated rows are judged alike.
    """
    host, path = url_parts(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn(
        "fit", matching_rule(F.col("host"), F.col("path"), rules)
    )
    blocked = F.count(F.when(F.col("fit.verdict") == "block", 1))
    hosts = judged.filter("host != ''").groupBy("host").agg(
        F.count(F.when(F.col("fit.verdict") == "allow", 1)).alias("trusted"),
        F.when(2 * blocked > F.count(F.lit(1)), blocked).otherwise(0).alias("blocked"),
        F.count(F.lit(1)).alias("pages"),
    )
    hosts = stored(hosts, "host-pages")
    sums = hosts.agg(*[F.sum(c).alias(c) for c in ("trusted", "blocked", "pages")]).first()
    share = {c: F.col(c) / max(sums[c] or 0, 1) for c in ("trusted", "blocked", "pages")}
    seeds = hosts.select("host", share["trusted"].alias("trust"), share["blocked"].alias("distrust"), share["pages"].alias("pages"))
    damping = 0.85
    ranks = spread_standing(host_edges(pages), seeds, damping)
    own = seeds.select(F.col("host").alias("known_host"), *[(F.col(c) * (1 - damping)).alias(f"own_{c}") for c in ("trust", "distrust")], "pages")
    distrust = F.col("distrust") - F.col("own_distrust")
    standing = ranks.join(own, F.col("host") == F.col("known_host")).select(
        "known_host",
        ((distrust > max_distrust * (F.col("trust") + distrust)) & (distrust > least_distrust * F.col("pages"))).alias("distrusted"),
    )
    return judged.join(standing, F.col("host") == F.col("known_host"), "left").select(
        "page_id",
        "host",
        "path",
        F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", F.when(F.col("distrusted"), "block").otherwise("allow")).alias("verdict"),
    )
