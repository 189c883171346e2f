"""Judge web pages by url rules and, where none fits, by the company their host keeps."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velolake.plans.sizing import materialize

# Share of trust that a link passes on, and the share of its rank that a host may still gain once ranks count as settled.
DAMPING, SETTLED = 0.5, 1e-4
# A host is blocked once distrust makes up more than this share of what reaches it.
MOST_DISTRUST = 0.5
_LINK = r"""(?i)\bhref\s*=\s*["']?[a-z][a-z0-9+.-]*://([^/?#"'\s>]+)"""


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to the path, query or fragment, in lower case; empty without one."""
    return F.coalesce(_ascii_lower(F.regexp_extract(url, r"://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to the query or fragment; empty without one."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (``host/path``) for the host or a domain above it whose path starts the page's; else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, _, start = rule.partition("/")
        found = F.when(((host == domain) | host.endswith("." + domain)) & path.startswith("/" + start), rule).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """Weighted links between hosts: from the pages' own links, and between each host and the domain above it."""
    linked = pages.select(F.col("host").alias("a"), F.explode(F.regexp_extract_all("html", F.lit(_LINK), 1)).alias("b"))
    linked = linked.select("a", _ascii_lower(F.col("b")).alias("b")).where("a <> '' and a <> b").groupBy("a", "b").agg(F.count(F.lit(1)).cast("double").alias("weight"))
    labels = F.split("host", r"\.")
    hosts = pages.select("host").distinct().select(labels.alias("_l")).where(F.size("_l") > 2)
    # Down to the last two labels, where names are registered.
    above = hosts.select("_l", F.explode(F.sequence(F.lit(1), F.size("_l") - 2)).alias("_i"))
    name = lambda start: F.array_join(F.slice("_l", start, F.size("_l")), ".")
    family = above.select(name(F.col("_i")).alias("a"), name(F.col("_i") + 1).alias("b")).distinct()
    family = family.union(family.select("b", "a")).withColumn("weight", F.lit(1.0))
    return linked.union(family).groupBy("a", "b").agg(F.sum("weight").alias("weight"))


def host_trust(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """``trust`` and ``distrust`` of every host that either reaches from ``seeds`` (``host``, ``trust``, ``distrust``).

    Trust follows the links and starts from trusted seeds by their weight;
    distrust follows them backwards from blocked seeds, since who links to a
    blocked host is suspect. Both travel until they reach no new host and all
    ranks have settled, since a far host is judged by their ratio, however small they are.
    """
    both = links.select(F.lit("trust").alias("kind"), "a", "b", "weight").union(links.select(F.lit("distrust"), "b", "a", "weight"))
    out = both.groupBy("kind", "a").agg(F.sum("weight").alias("_all"))
    shares = materialize(both.join(out, ["kind", "a"]).select("kind", F.col("a").alias("host"), "b", (F.col("weight") / F.col("_all")).alias("share")))
    start = seeds.select("host", F.explode(F.create_map(F.lit("trust"), F.col("trust").cast("double"), F.lit("distrust"), F.col("distrust").cast("double"))).alias("kind", "n")).where("n > 0")
    total = start.groupBy("kind").agg(F.sum("n").alias("_n"))
    rank = F.col("n") / F.col("_n") * (1 - DAMPING)
    ranks = materialize(start.join(total, "kind").select("kind", "host", rank.alias("rank"), rank.alias("gain")))
    # A host reached for the first time has gained its whole rank.
    while not ranks.where(F.col("gain") > SETTLED * F.col("rank")).isEmpty():
        passed = ranks.where("gain > 0").join(shares, ["kind", "host"]).select("kind", F.col("b").alias("host"), F.lit(0.0).alias("rank"), (F.col("gain") * F.col("share") * DAMPING).alias("gain"))
        summed = passed.union(ranks.withColumn("gain", F.lit(0.0))).groupBy("kind", "host").agg(F.sum("rank").alias("rank"), F.sum("gain").alias("gain"))
        ranks = materialize(summed.withColumn("rank", F.col("rank") + F.col("gain")))
    of = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("rank")).otherwise(0.0)).alias(kind)
    return ranks.groupBy("host").agg(of("trust"), of("distrust"))


def judge_pages(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Each page with ``host``, ``path``, the ``rule`` that fits it and a ``verdict``, ``allow`` or ``block``.

    ``rules`` maps ``host/path`` to a verdict. Pages without a rule take their
    host's: allowed pages make their hosts trusted seeds, rules against a whole host
    make it a blocked seed (one against a section says nothing of the rest), trust
    and distrust spread over the host links, and more distrust than trust blocks.
    A host that neither reaches is allowed, as are pages without a host. Null pages
    have no links; repeated rows are judged alike.
    """
    placed = pages.select("page_id", "html", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    placed = placed.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    ruled = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        ruled = F.when(F.col("rule") == rule, verdict).otherwise(ruled)
    placed = placed.withColumn("_ruled", ruled)
    whole = F.col("rule").endswith("/") & (F.length("rule") == F.instr("rule", "/"))
    count = lambda pages: F.sum(F.when(pages, 1).otherwise(0))
    seeds = placed.where("rule is not null and host <> ''").groupBy("host").agg(
        count(F.col("_ruled") == "allow").alias("trust"), count((F.col("_ruled") == "block") & whole).alias("distrust")
    )
    scores = host_trust(host_links(placed), seeds)
    blocked = F.col("distrust") > MOST_DISTRUST * (F.col("trust") + F.col("distrust"))
    verdict = F.coalesce("_ruled", F.when(blocked, "block").otherwise("allow"))
    return placed.drop("html").join(scores, "host", "left").select("page_id", "host", "path", "rule", verdict.alias("verdict"), "trust", "distrust")
