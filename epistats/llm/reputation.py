"""Filters urls by written rules and by the reputation of their hosts.

A host's share of bad pages is estimated from its labelled pages, shrunk by a
beta-binomial prior towards the other hosts of its registered domain, which are
shrunk towards the suffix's other domains, and those towards other suffixes. A
host's own pages never count in its prior, so a lone host has that of the next
level. How strong priors are, the data say: the less the hosts of a domain
differ, the stronger. A host is blocked only if the lower bound of its posterior
is above a limit, so a few bad pages don't do it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epistats.session import shared_folder

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """``verdict`` (allow or block) for ``host`` and its subdomains, where the path starts with ``path``."""

    host: str
    path: str
    verdict: str


def host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    return F.translate(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), _UPPER, _LOWER)


def path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; else empty."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*(/[^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substr(url, at + 3)).otherwise("")


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """(rule, verdict) of the longest rule that fits, NULL if none does. ``rules`` are the few that a person has written."""
    fits = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        here = ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path)
        fits = F.when(here, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(fits)
    return fits


def domains(host: Column, suffixes: Sequence[str] = ()) -> tuple[Column, Column]:
    """(registered domain, suffix). The suffix is the longest of ``suffixes`` that fits, else the last label."""
    suffix = F.substring_index(host, ".", -1)
    for s in sorted(suffixes, key=len):
        suffix = F.when((host == s) | host.endswith(f".{s}"), F.lit(s)).otherwise(suffix)
    rest = F.left(host, F.greatest(F.length(host) - F.length(suffix) - 1, F.lit(0)))
    return F.when(rest == "", suffix).otherwise(F.concat_ws(".", F.substring_index(rest, ".", -1), suffix)), suffix


def _strength(groups: DataFrame) -> float | None:
    """How many labelled pages the prior counts for: from how far the groups (n, bad, expected) spread beyond chance. None if they are too few to say."""
    n, share = F.col("n"), F.col("bad") / F.col("n")
    s = groups.where("n > 0").agg(
        F.count("*").alias("k"), F.sum(n).alias("n"),
        F.sum(n * (share - F.col("expected")) ** 2).alias("between"), F.sum(n * share * (1 - share)).alias("within"),
    ).first()
    if s["k"] < 2 or s["n"] <= s["k"]:
        return None
    between, within, size = s["between"] / s["k"], s["within"] / (s["n"] - s["k"]), s["n"] / s["k"]
    alike = (between - within) / max(between + (size - 1) * within, 1e-12)
    return min(max(1 / max(alike, 1e-6) - 1, 1.0), 1000.0)


def host_reputation(outcomes: DataFrame, suffixes: Sequence[str] = ()) -> DataFrame:
    """(host, n, bad, alpha, beta, lower, upper) for each host of ``outcomes`` (host, bad).

    bad is 1 or 0, or NULL for a page without a label. alpha and beta are the
    posterior's, lower and upper its mean with 1.645 standard deviations less
    and more. Hosts without labels have their domain's prior. Pages are summed
    in each task first, so a host with most of the pages costs no more than others.
    """
    shared_folder(outcomes.sparkSession)
    domain, suffix = domains(F.col("host"), suffixes)
    hosts = outcomes.groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
    hosts = hosts.withColumns({"domain": domain, "suffix": suffix}).checkpoint()
    total = hosts.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).first()
    level = None
    for name, up in (("suffix", None), ("domain", "suffix"), ("host", "domain")):
        groups = hosts.groupBy(*(k for k in (name, up) if k)).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        if level is None:
            groups = groups.withColumns({"up_n": F.lit(total["n"] or 0), "up_bad": F.lit(total["bad"] or 0), "up_mean": F.lit(0.5), "up_strength": F.lit(10.0)})
        else:
            groups = groups.join(level, up)
        # the prior is that of the parent's other groups; without labels there, it is the parent's own prior
        others = F.col("up_n") - F.col("n")
        groups = groups.withColumn("expected", (F.col("up_bad") - F.col("bad") + F.col("up_strength") * F.col("up_mean")) / (others + F.col("up_strength")))
        own = F.lit(_strength(groups.where(others > 0))).cast("double")
        groups = groups.withColumn("strength", F.coalesce(F.when(others > 0, own), "up_strength"))
        level = groups.select(name, F.col("n").alias("up_n"), F.col("bad").alias("up_bad"), F.col("expected").alias("up_mean"), F.col("strength").alias("up_strength"))
    alpha = F.col("bad") + F.col("strength") * F.col("expected")
    beta = F.col("n") - F.col("bad") + F.col("strength") * (1 - F.col("expected"))
    groups = groups.withColumns({"alpha": alpha, "beta": beta})
    mean, count = F.col("alpha") / (F.col("alpha") + F.col("beta")), F.col("alpha") + F.col("beta")
    margin = 1.645 * F.sqrt(mean * (1 - mean) / (count + 1))
    return groups.select("host", "n", "bad", "alpha", "beta", (mean - margin).alias("lower"), (mean + margin).alias("upper"))


def judge_urls(pages: DataFrame, labels: DataFrame, rules: Sequence[Rule], suffixes: Sequence[str] = (), limit: float = 0.5, id: str = "page_id", url: str = "url") -> DataFrame:
    """(``id``, host, path, rule, verdict, lower) of every page.

    ``labels`` has (``id``, bad: 1 or 0) for some pages. The longest written
    rule that fits decides; without one, a page is blocked if ``lower``, the
    lower bound of its host's share of bad pages, is over ``limit``. A url that
    is NULL or has no ``://`` has an empty host and path; such pages share one
    reputation. Repeated labels count as often as they occur.
    """
    parsed = pages.select(F.col(id).alias("id"), host(F.col(url)).alias("host"), path(F.col(url)).alias("path"))
    parsed = parsed.withColumns({"host": F.coalesce("host", F.lit("")), "path": F.coalesce("path", F.lit(""))})
    known = labels.select(F.col(id).alias("id"), F.col("bad").cast("long"))
    reputation = host_reputation(parsed.select("id", "host").join(known, "id", "left").select("host", "bad"), suffixes)
    rule = longest_rule(F.col("host"), F.col("path"), rules)
    verdict = F.coalesce(F.col("fits.verdict"), F.when(F.col("lower") > limit, "block").otherwise("allow"))
    joined = parsed.join(reputation.select("host", "lower"), "host", "left").withColumn("fits", rule)
    return joined.select(F.col("id").alias(id), "host", "path", F.col("fits.rule").alias("rule"), verdict.alias("verdict"), "lower")
