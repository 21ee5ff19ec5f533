"""Allowing and blocking pages by rules on their urls and, where no rule fits, by the company their host keeps.

Trust starts at hosts that the rules allow and follows links: who is linked from good hosts is probably good.  Distrust starts at blocked hosts and
goes against links: who links to bad hosts is probably bad.  Both are personalised PageRanks over the links between hosts, with a host
and all domains above it linked both ways.  A host is blocked if distrust outweighs trust.

Everything here runs as DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import Scratch

DAMPING = 0.85
PASSES = 20
#: Passes between two stored results.
STORED_EVERY = 5
#: Domains whose subdomains belong to different owners: co.uk and the like, and the usual hosting services.
SHARED_DOMAIN = (r"^(?:(?:ac|co|com|edu|go|gob|gov|ltd|me|ne|net|nom|or|org|plc|sch)\.[a-z]{2}|(?:github|gitlab)\.io|(?:blogspot|wordpress|tumblr|substack|medium|weebly"
                 r"|wixsite|herokuapp|appspot|livejournal|typepad|myshopify|amazonaws)\.com|(?:netlify|vercel|web|fly)\.app|(?:pages|workers)\.dev|readthedocs\.io|neocities\.org)$")
LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


def url_host(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, in lower case; empty if there is no ://."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host, up to ? or #."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def _domains(host: Column) -> Column:
    """The host and all domains above it."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def host_links(pages: DataFrame) -> DataFrame:
    """(a, b): the host of a page links to another host, or one is a domain above the other, but neither a top-level nor a shared one."""
    hosts = pages.select(url_host(F.col("url")).alias("a"), F.regexp_extract_all(F.col("html"), F.lit(LINK), F.lit(1)).alias("to"))
    links = hosts.select("a", F.explode(F.array_distinct("to")).alias("b")).withColumn("b", F.lower("b")).distinct()
    known = hosts.select("a").union(links.select("b")).distinct()
    named = known.where(~F.col("a").rlike(r"^[\d.:]+$"))
    parents = named.select("a", F.explode(_domains(F.col("a"))).alias("b")).where(F.col("b").rlike(r"^.+\..+$") & ~F.col("b").rlike(SHARED_DOMAIN))
    return links.union(parents).union(parents.select("b", "a")).where("a <> '' and b <> '' and a <> b").distinct()


def spread(links: DataFrame, seeds: DataFrame, scratch: Scratch) -> DataFrame:
    """Personalised PageRank of several kinds at once, times the number of seeds of that kind.

    ``links`` (kind, a, b) carry rank from a to b; ``seeds`` (kind, host) are where it starts and restarts, with 1 for each.
    Returns (kind, host, rank); hosts that no rank reaches are absent.
    """
    degree = links.groupBy("kind", "a").agg(F.count("*").alias("degree"))
    shares = scratch.store(links.join(degree, ["kind", "a"]).select("kind", "a", "b", (F.lit(DAMPING) / F.col("degree")).alias("share")))
    start = scratch.store(seeds.select("kind", "host", F.lit(1.0).alias("rank")))
    restart = start.withColumn("rank", F.col("rank") * (1 - DAMPING))
    ranks = start
    for i in range(1, PASSES + 1):
        moved = (ranks.withColumnRenamed("host", "a").join(shares, ["kind", "a"])
                 .select("kind", F.col("b").alias("host"), (F.col("rank") * F.col("share")).alias("rank")))
        ranks = moved.union(restart).groupBy("kind", "host").agg(F.sum("rank").alias("rank"))
        if i % STORED_EVERY == 0:
            ranks = scratch.store(ranks)
    return ranks


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str, str]]) -> DataFrame:
    """Judge pages (page_id, url, html) by ``rules`` of (allow or block, host, path).

    A rule fits its host and all subdomains, for paths that start with its own; the longest wins.  Returns page_id, host,
    path, rule (host and path, or null), verdict, and the host's trust and distrust.

    A null url, or one without ://, has an empty host and path.  Hosts that neither trust nor distrust reaches are allowed.
    Null pages have no links, and pages of any length are read whole.  An empty table gives an empty one.  Repeated rows each get a row, and further columns are ignored.
    """
    spark = pages.sparkSession
    scratch = Scratch(spark, "url-filter")
    rules = spark.createDataFrame([(v, h, p, h + p) for v, h, p in rules], "verdict string, of string, starts string, rule string")
    seen = scratch.store(pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")))
    hosts = seen.select("host").distinct()
    of_host = (hosts.withColumn("of", F.explode(_domains(F.col("host")))).join(rules, "of").groupBy("host")
               .agg(F.sort_array(F.collect_list(F.struct(F.length("rule").alias("length"), "rule", "verdict", "starts")), False).alias("rules")))
    of_host = scratch.store(hosts.join(of_host, "host", "left"))
    fitting = F.filter("rules", lambda r: F.col("path").startswith(r["starts"]))
    ruled = scratch.store(seen.join(of_host, "host").withColumn("best", F.get(fitting, F.lit(0)))
                          .select("page_id", "host", "path", "best.rule", F.col("best.verdict").alias("ruled")))

    lean = ruled.where("host <> ''").groupBy("host").agg(F.sum(F.when(F.col("ruled") == "allow", 1).when(F.col("ruled") == "block", -1)).alias("lean"))
    seeds = lean.where("lean <> 0").select(F.when(F.col("lean") > 0, "trust").otherwise("distrust").alias("kind"), "host")
    links = scratch.store(host_links(pages))
    both_ways = links.select(F.lit("trust").alias("kind"), "a", "b").union(links.select(F.lit("distrust"), F.col("b"), F.col("a")))
    ranks = spread(both_ways, seeds, scratch)
    scores = ranks.groupBy("host").agg(*[F.sum(F.when(F.col("kind") == k, F.col("rank")).otherwise(0.0)).alias(k) for k in ("trust", "distrust")])
    scored = ruled.join(scores, "host", "left").fillna(0.0, ["trust", "distrust"])
    verdict = F.coalesce("ruled", F.when(F.col("distrust") > F.col("trust"), "block").otherwise("allow"))
    return scratch.result(scored.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "trust", "distrust"))
