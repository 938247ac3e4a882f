"""URL filters: rules by host and path, and trust that spreads over links.

Rules block or allow a host with its subdomains below a path. Where no rule
fits, the host's place in the link graph decides. Trust spreads from allowed
hosts along links (personalised PageRank); distrust spreads from blocked hosts
against links, to those that point at them. What a host gets is the share of its
own links that lead there, however many other hosts link to the same place. A
host is blocked when its distrust is both noticeable and larger than its trust.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftline.operators.joins import join_small, materialize

DAMPING = 0.85
# The walk ends when later rounds can't add more than this to any host's score.
TOLERANCE = 0.0001
# Distrust from which a host can be blocked; a seed starts a round with 0.15.
MIN_DISTRUST = 0.01

_LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?((?:https?:)?//[^"'\s>]+)"""
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, ``?`` or ``#``, with A-Z
    in lower case; empty without ``://`` or for a null url."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _first_fitting(rules: Sequence[Rule], value: str) -> Column:
    """``value`` (rule or verdict) of the longest rule that fits host and path."""
    found = F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        host = (F.col("host") == r.host) | F.col("host").endswith("." + r.host)
        found = F.when(host & F.col("path").startswith(r.path), r.host + r.path if value == "rule" else r.verdict).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """Distinct ``source`` and ``target`` hosts of the pages' links to other hosts."""
    links = pages.select(
        host_of(F.col("url")).alias("source"), F.explode(F.regexp_extract_all("html", F.lit(_LINK), F.lit(1))).alias("link")
    )
    target = host_of(F.when(F.col("link").startswith("//"), F.concat(F.lit("http:"), "link")).otherwise(F.col("link")))
    return links.select("source", target.alias("target")).where("source != target and source != '' and target != ''").distinct()


def link_shares(links: DataFrame) -> DataFrame:
    """``links`` with the ``share`` of a score that each passes on, either way:
    its source's links have equal parts."""
    degrees = links.groupBy("source").agg(F.count(F.lit(1)).alias("n"))
    return links.join(degrees, "source").select("source", "target", (DAMPING / F.col("n")).alias("share"))


def spread(steps: DataFrame, seeds: DataFrame, meeting: Callable[[str], Column]) -> DataFrame:
    """``host`` and ``score`` of the hosts that ``seeds`` reach over ``steps``
    (``source``, ``target``, ``share``): random walks that restart at the seeds.

    ``meeting`` aggregates moving scores to the most that can meet at one host:
    their sum, or their maximum where the shares that a host gets add up to
    ``DAMPING`` at most."""
    scores = materialize(seeds.select("host").distinct().withColumn("score", F.lit(1 - DAMPING)))
    moving = scores
    while True:
        # What arrived in the last round moves on; the scores are the sum of all rounds.
        moving = moving.join(steps, F.col("host") == F.col("source")).groupBy("target").agg(F.sum(F.col("score") * F.col("share")).alias("score"))
        moving = materialize(moving.withColumnRenamed("target", "host"))
        left = moving.agg(meeting("score")).first()[0]
        if left is None:
            return scores
        scores = materialize(scores.unionByName(moving).groupBy("host").agg(F.sum("score").alias("score")))
        if left * DAMPING / (1 - DAMPING) <= TOLERANCE:
            return scores


def judge_urls(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or
    block) of every row of ``pages`` (``page_id``, ``url``, ``html``), with its
    host's ``trust`` and ``distrust``.

    A host is a trusted seed when rules allow pages of it and block none, and a
    blocked seed when they block most of its pages. Hosts that no link connects
    to a seed, and urls without a host, are allowed where no rule fits."""
    named = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    ruled = named.withColumns({"rule": _first_fitting(rules, "rule"), "ruling": _first_fitting(rules, "verdict")})
    hosts = materialize(
        ruled.where("host != ''").groupBy("host").agg(
            F.count(F.lit(1)).alias("n"), F.count_if(F.col("ruling") == "allow").alias("allowed"), F.count_if(F.col("ruling") == "block").alias("blocked")
        )
    )
    steps = materialize(link_shares(materialize(host_links(pages))))
    trust = spread(steps, hosts.where("allowed > 0 and blocked = 0"), F.sum)
    against = steps.select(F.col("target").alias("source"), F.col("source").alias("target"), "share")
    distrust = spread(against, hosts.where("2 * blocked > n"), F.max)
    scored = hosts.select("host").join(trust.withColumnRenamed("score", "trust"), "host", "left")
    scored = scored.join(distrust.withColumnRenamed("score", "distrust"), "host", "left").fillna(0.0)
    bad = (F.col("distrust") >= MIN_DISTRUST) & (F.col("distrust") > F.col("trust"))
    # Most hosts have no score, and one host may have most pages: only scored ones are joined.
    scored = scored.where("trust > 0 or distrust > 0")
    judged = join_small(ruled, scored, ["host"], salt_source=F.col("page_id")).fillna(0.0, ["trust", "distrust"])
    judged = judged.withColumn("method", F.when(bad, "block").otherwise("allow"))
    return judged.select(
        "page_id", "host", "path", "rule", F.coalesce("ruling", "method").alias("verdict"), "trust", "distrust"
    )
