"""URL filtering by rules, and by trust that spreads over the links between hosts.

Rules settle the urls that they fit.  For the rest, hosts pass trust on along their links and distrust back against
them: whoever links to blocked hosts becomes suspect.  Both are personalised PageRank sums whose restarts are the
shares of a host's pages that rules allow or block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm.text import materialise, table

#: Verdict, host and path. A rule fits its host and all subdomains where the url's path starts with the rule's.
RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))
DAMPING = 0.85
#: A host is blocked from this distrust on, if its trust is smaller.
BLOCK_FROM = 0.5
CLOSE_ENOUGH = 1e-4
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_of(url: Column) -> Column:
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _CAPITALS, _CAPITALS.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: str, path: str, rules: tuple[tuple[str, str, str], ...] = RULES) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, domain, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((F.col(host) == domain) | F.col(host).endswith(f".{domain}")) & F.col(path).startswith(start)
        found = F.when(fits, F.struct(F.lit(domain + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def host_links(pages: DataFrame, html: str = "html") -> DataFrame:
    """``(source, target, weight)``: the share of a host's links to other hosts that leads to each of them."""
    links = F.regexp_extract_all(html, F.lit(r"""(?i)<a\s[^>]*?href\s*=\s*["']?((?:https?:)?//[^"'\s>]+)"""), F.lit(1))
    target = host_of(F.when(F.col("link").startswith("//"), F.concat(F.lit("http:"), F.col("link"))).otherwise(F.col("link")))
    counted = (
        pages.select(F.col("host").alias("source"), F.explode(links).alias("link")).select("source", target.alias("target"))
        .where("source != target AND source != '' AND target != ''").groupBy("source", "target").agg(F.count(F.lit(1)).alias("n"))
    )
    out = counted.groupBy("source").agg(F.sum("n").alias("all"))
    return counted.join(out, "source").select("source", "target", (F.col("n") / F.col("all")).alias("weight"))


def spread(seeds: DataFrame, links: DataFrame, damping: float = DAMPING, most_passes: int = 50) -> DataFrame:
    """``(host, score)`` after scores have flowed from ``a`` to ``b`` over ``links`` ``(a, b, weight)`` until they settle.

    A host keeps its own seed and adds the damped scores that reach it; scores change by a factor of ``damping`` less
    in each pass, so ``most_passes`` only bounds the last digits.
    """
    scores, change = seeds.select("host", F.col("seed").alias("score")), None
    for _ in range(most_passes):
        got = scores.join(links, scores["host"] == links["a"]).groupBy("b").agg(F.sum(F.col("score") * F.col("weight")).alias("got"))
        new = seeds.join(got, seeds["host"] == got["b"], "full").select(
            F.coalesce("host", "b").alias("host"), (F.coalesce("seed", F.lit(0.0)) + damping * F.coalesce("got", F.lit(0.0))).alias("score")
        )
        new = materialise(new)
        before = scores.select("host", F.col("score").alias("before"))
        change = new.join(before, "host", "left").agg(F.max(F.abs(F.col("score") - F.coalesce("before", F.lit(0.0))))).first()[0] or 0.0
        scores = new
        if change < CLOSE_ENOUGH:
            break
    return scores


def filter_urls(pages: DataFrame, url: str = "url", html: str = "html", rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to every page.

    A url without ``://`` or a null one has an empty host and path, fits no rule and is allowed.  Hosts that neither
    rules nor links say anything about are allowed.  Repeated rows stay; an empty table gives an empty result.
    Columns of these names in ``pages`` are replaced.
    """
    kept = [F.col(f"`{c}`") for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    judged = pages.select(*kept, host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path")).withColumn("_found", rule_for("host", "path", rules))
    share = lambda verdict: F.avg((F.coalesce(F.col("_found.verdict"), F.lit("")) == verdict).cast("double"))
    seeds = materialise(judged.groupBy("host").agg(share("allow").alias("trusted"), share("block").alias("blocked")))
    links = materialise(host_links(judged, html))
    trust = spread(seeds.select("host", F.col("trusted").alias("seed")), links.select(F.col("source").alias("a"), F.col("target").alias("b"), "weight"))
    distrust = spread(seeds.select("host", F.col("blocked").alias("seed")), links.select(F.col("target").alias("a"), F.col("source").alias("b"), "weight"))
    suspects = (
        distrust.withColumnRenamed("score", "distrust").join(trust.withColumnRenamed("score", "trust"), "host", "left")
        .where((F.col("distrust") >= BLOCK_FROM) & (F.col("distrust") > F.coalesce("trust", F.lit(0.0)))).select("host", F.lit("block").alias("_host_verdict"))
    )
    return judged.join(suspects, "host", "left").select(
        *kept, "host", "path", F.col("_found.rule").alias("rule"),
        F.coalesce(F.col("_found.verdict"), "_host_verdict", F.lit("allow")).alias("verdict"),
    )


def judge_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url may be used, with the rule that says so."""
    pages = table(spark, folder, "pages").select("page_id", "url", "html")
    return filter_urls(pages).select("page_id", "host", "path", "rule", "verdict")
