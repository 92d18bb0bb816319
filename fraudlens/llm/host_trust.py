"""URL verdicts: explicit rules first, then trust and distrust spread over host links."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.storage import stored

PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""
#: Words for adult, gambling, drug, malware, piracy and advert sites that mark a host wherever they stand in its name.
BLOCKED_WORDS = (
    "adserver adult betting bingo casino cialis doubleclick escort gambling hentai jackpot keygen lottery malware phishing "
    "pills poker porn roulette spam spyware viagra warez xxx"
).split()
#: Words that other words contain; they mark a host only if no letter stands next to them.
BLOCKED_PARTS = "ads adverts bet bets banners crack cracks drugs nude nudes sex slots tracker trackers".split()


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://`` or for null."""
    text = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(text, PARTS, 1), ascii_uppercase, ascii_lowercase)
    return host, F.regexp_extract(text, PARTS, 2)


def _fits_host(host: Column, rule: str) -> Column:
    name = rule.partition("/")[0]
    return (host == name) | host.endswith("." + name)


def _rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Struct (rule, verdict) of the longest rule that fits; of equally long ones, block wins."""
    order = sorted(rules, key=lambda r: (-len(r[1]), r[0] != "block", r[1]))
    fits = [
        F.when(_fits_host(host, rule) & path.startswith("/" + rule.partition("/")[2]), F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")))
        for verdict, rule in order
    ]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string,verdict:string>"))


def host_links(pages: DataFrame) -> DataFrame:
    """(source, target, pages): how many pages of one host link to another host.

    ``pages`` has host and html. Links to the page's own host don't count.
    """
    to = F.explode(F.array_distinct(F.regexp_extract_all(F.translate("html", ascii_uppercase, ascii_lowercase), F.lit(LINK), F.lit(1))))
    links = pages.where("host <> '' and html like '%//%'").select(F.col("host").alias("source"), to.alias("target"))
    return links.where("source <> target").groupBy("source", "target").agg(F.count("*").alias("pages"))


def spread(links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-4, steps: int = 50) -> DataFrame:
    """(kind, host, score): trust spread along the links and distrust spread against them.

    ``seeds`` has kind (trust or distrust) and host; each keeps the score 1 - damping.
    Any other host gets the damped mean of its neighbours' scores, by pages with the
    link: distrust from the hosts it links to, trust from those that link to it. A score
    so depends on a host's own links only, however many others link to the same seed.
    Scores only grow; once their sum grows by less than ``tolerance`` of a seed's
    score, none of them has much to gain.
    """

    def shares(kind: str, a: str, b: str) -> DataFrame:
        total = links.groupBy(F.col(b).alias("to")).agg(F.sum("pages").alias("total"))
        way = links.select(F.col(a).alias("host"), F.col(b).alias("to"), "pages")
        return way.join(total, "to").select(F.lit(kind).alias("kind"), "host", "to", (damping * F.col("pages") / F.col("total")).alias("share"))

    start = stored(seeds.select("kind", "host", F.lit(1 - damping).alias("score")), "seeds")
    both = shares("trust", "source", "target").unionByName(shares("distrust", "target", "source"))
    ways = stored(both.join(start.select(F.col("host").alias("to")), "to", "left_anti"), "ways")
    now, before = start, start.agg(F.coalesce(F.sum("score"), F.lit(0.0))).first()[0]
    least = tolerance * (1 - damping)
    for _ in range(steps):
        passed = now.join(ways, ["kind", "host"]).select("kind", F.col("to").alias("host"), (F.col("score") * F.col("share")).alias("score"))
        now = stored(start.unionByName(passed).groupBy("kind", "host").agg(F.sum("score").alias("score")), "scores")
        total = now.agg(F.coalesce(F.sum("score"), F.lit(0.0))).first()[0]
        if total - before <= least:
            break
        before = total
    return now


def url_verdicts(
    pages: DataFrame,
    rules: Sequence[tuple[str, str]],
    blocked_words: Sequence[str] = BLOCKED_WORDS,
    blocked_parts: Sequence[str] = BLOCKED_PARTS,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    least_distrust: float = 0.02,
) -> DataFrame:
    """(id, host, path, rule, verdict) of every row of ``pages``, whatever its other columns.

    ``rules`` are pairs like ("block", "example.org/es/"). One fits its host and all
    subdomains if the page's path starts with the rule's; the longest decides. Pages
    without a rule get the verdict of their host. Hosts with a blocked word or part in
    their name, or blocked whole by a rule, are seeds of distrust; other hosts allowed whole
    are seeds of trust. A host is blocked if it is a seed of distrust, or if the
    distrust that reaches it is at least ``least_distrust`` and exceeds its trust.
    Pages with a null or odd URL have no host and are allowed.
    """
    host, path = host_and_path(F.col(url_col))
    read = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"), F.col(html_col).alias("html"))
    links = stored(host_links(read), "links")
    hosts = read.select("host").where("host <> ''").unionByName(links.select(F.explode(F.array("source", "target")).alias("host"))).distinct()
    whole = {v: [r for w, r in rules if w == v and r.endswith("/") and r.count("/") == 1] for v in ("allow", "block")}
    any_of = lambda tests: reduce(lambda a, b: a | b, tests, F.lit(False))
    named = [F.col("host").contains(w) for w in blocked_words]
    named += [F.col("host").rlike(f"(?<![a-z]){re.escape(w)}(?![a-z])") for w in blocked_parts]
    bad = any_of(named + [_fits_host(F.col("host"), r) for r in whole["block"]])
    good = any_of([_fits_host(F.col("host"), r) for r in whole["allow"]])
    seeds = stored(hosts.withColumn("kind", F.when(bad, "distrust").when(good, "trust")).where("kind is not null"), "host_seeds")

    scores = spread(links, seeds)
    sums = [F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("score"))), F.lit(0.0)).alias(k) for k in ("trust", "distrust")]
    judged = scores.groupBy("host").agg(*sums).join(seeds.withColumnRenamed("kind", "seed"), "host", "left")
    blocked = F.when(F.col("seed").isNotNull(), F.col("seed") == "distrust").otherwise(
        (F.col("distrust") >= least_distrust) & (F.col("distrust") > F.col("trust"))
    )
    verdicts = stored(judged.where(blocked).select("host", F.lit("block").alias("host_verdict")), "blocked_hosts")
    return (
        read.select("id", "host", "path", _rule(F.col("host"), F.col("path"), rules).alias("r"))
        .join(verdicts, "host", "left")
        .select("id", "host", "path", "r.rule", F.coalesce("r.verdict", "host_verdict", F.lit("allow")).alias("verdict"))
    )
