"""URL filter by empirical-Bayes host reputation.

Every labelled page outcome (good or bad) counts for the page's host.  The
share of good pages of a host is estimated from its own outcomes and those of
its relatives: the whole corpus is the prior of a public suffix, the suffix of
a registered domain, the domain of a host.  No outcome counts twice: a host's prior
comes from the other hosts.  Each prior is a beta distribution.  Its weight
follows from how much the groups of a level differ (beta-binomial moments) and from how much
is known of the level above, so a host with few outcomes leans on its domain and one
with many stands alone.  A host is blocked when even the upper bound of its posterior
share of good pages is below a threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunestar.llm.common import free_name, stored

# Suffixes of two labels under which domains are registered.
TWO_LABEL_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "gov.uk", "com.au", "net.au", "org.au", "co.jp", "ne.jp",
                      "co.nz", "com.br", "com.cn", "com.mx", "co.in", "co.kr", "co.za")

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, in small letters; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), CAPITALS, SMALL)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def with_domain(df: DataFrame) -> DataFrame:
    """Add the ``domain`` and ``suffix`` of column ``host``.

    A host without a dot is its own domain and suffix.
    """
    last_two = F.substring_index("host", ".", -2)
    double = last_two.isin(*TWO_LABEL_SUFFIXES)
    return df.withColumns({
        "suffix": F.when(double, last_two).otherwise(F.substring_index("host", ".", -1)),
        "domain": F.when(double, F.substring_index("host", ".", -3)).otherwise(last_two),
    })


LEVELS = ("suffix", "domain", "host")


def _prior(level: str, doubt: dict[str, float]) -> tuple[Column, Column]:
    """Share of good pages and weight that a group of ``level`` has before its own outcomes.

    Columns n and k are the outcomes and good ones of the group, and ``n_<level>`` and
    ``k_<level>`` those of the levels above, from which the group's own are taken out.
    ``doubt`` is how much the groups of a level differ from what the level above lets expect.
    """
    share = (F.col("k_all") - F.col("k") + 1) / (F.col("n_all") - F.col("n") + 2)
    weight = F.col("n_all") - F.col("n") + 2.0
    for above in LEVELS[:LEVELS.index(level)]:
        weight = 1 / (doubt[above] + 1 / weight)
        others = F.col(f"n_{above}") - F.col("n")
        share = (weight * share + F.col(f"k_{above}") - F.col("k")) / (weight + others)
        weight = weight + others
    return share, weight


def _doubt(groups: DataFrame) -> float:
    """How much ``groups`` (n outcomes, k good) differ from their expected ``share``, beyond what its own ``weight`` explains.

    Beta-binomial moments: with prior weight w, the expected squared deviation of
    k from n*share is n*v + n*(n-1)*v/(w+1), v = share*(1-share).  Returns 1/w, less what is in
    doubt about the share itself.  1/w is at most 1/2, as a prior of less weight than 2 would
    expect only good or only bad groups.
    """
    n, v = F.col("n"), F.col("share") * (1 - F.col("share"))
    pairs = n * (n - 1) * v
    between = F.sum((F.col("k") - n * F.col("share")) ** 2 - n * v)
    found = groups.agg(F.try_divide(between, F.sum(pairs)).alias("part"), F.try_divide(F.sum(pairs / F.col("weight")), F.sum(pairs)).alias("known")).first()
    part = min(max(found["part"] or 0.0, 0.0), 1 / 3)
    return max(part / (1 - part) - (found["known"] or 0.0), 0.0)


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """Posterior share of good pages for every host, domain and suffix of ``outcomes`` (host, good).

    Returns ``level`` (host, domain, suffix or all), ``name``, ``n``, ``alpha``
    and ``beta`` of the posterior.  Rows with a null outcome or an empty host
    don't count.  The row of level "all" is always there, with a uniform prior
    when nothing is labelled.
    """
    counts = stored(
        with_domain(
            outcomes.where(F.col("good").isNotNull() & (F.col("host") != ""))
            .groupBy("host").agg(F.count("*").alias("n"), F.count_if("good").alias("k"))
        ),
        "reputation-counts",
    )
    n, k = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("k"), F.lit(0))).first()  # one row of two sums
    top = counts.sparkSession.range(1).select(
        F.lit("all").alias("level"), F.lit("").alias("name"), F.lit(n).cast("long").alias("n"), F.lit(1.0 + k).alias("alpha"), F.lit(1.0 + n - k).alias("beta"))
    sums, doubt, result = {}, {}, top
    for level in LEVELS:
        above = LEVELS[:LEVELS.index(level)]
        groups = counts.groupBy(level, *above).agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
        for wider in above:
            groups = groups.join(sums[wider], wider)
        share, weight = _prior(level, doubt)
        groups = stored(groups.withColumns({"n_all": F.lit(n), "k_all": F.lit(k)}).withColumns({"share": share, "weight": weight}), f"reputation-{level}")
        sums[level] = groups.select(level, F.col("n").alias(f"n_{level}"), F.col("k").alias(f"k_{level}"))
        doubt[level] = _doubt(groups)
        weight = 1 / (doubt[level] + 1 / F.col("weight"))
        result = result.unionByName(groups.select(
            F.lit(level).alias("level"), F.col(level).alias("name"), "n", (weight * F.col("share") + F.col("k")).alias("alpha"),
            (weight * (1 - F.col("share")) + F.col("n") - F.col("k")).alias("beta")))
    return stored(result, "reputation")


def posterior_bound(alpha: Column, beta: Column, z: float) -> Column:
    """Upper bound of a beta posterior: mean plus ``z`` standard deviations."""
    total = alpha + beta
    return F.least(F.lit(1.0), alpha / total + z * F.sqrt(alpha * beta / (total * total * (total + 1))))


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest of ``rules`` (pattern like ``example.com/en/``, verdict) that fits, as struct(rule, verdict).

    A rule fits its host and all subdomains when the path starts with the
    rule's path.  Null when none fits.
    """
    fit = F.lit(None).cast("struct<rule:string,verdict:string>")
    for pattern, verdict in sorted(rules, key=lambda r: len(r[0])):
        name, slash, rest = pattern.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        fit = F.when(fits, F.struct(F.lit(pattern).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fit)
    return fit


def judge_urls(pages: DataFrame, reputation: DataFrame, rules: Sequence[tuple[str, str]] = (),
               least_good: float = 0.5, z: float = 1.645) -> DataFrame:
    """Allow or block every row of ``pages`` by its ``url``.

    Keeps the columns of ``pages`` and adds ``verdict_on_url`` (with an underscore behind it
    where the name is taken): a struct of host, path, rule, verdict and ``good_bound`` (the posterior bound used).
    A rule decides where one fits.  Else the host's posterior does, or that of
    its domain, its suffix or the whole corpus, the nearest one with outcomes.
    Null urls and urls without ``://`` have an empty host and path and get the
    corpus-wide verdict.
    """
    url = F.col("url")
    parsed = pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("page"),
                          url_host(url).alias("host"), url_path(url).alias("path"))
    # One row per host meets the reputation of each level; the pages then join once.
    hosts = with_domain(pages.select(url_host(url).alias("host")).distinct())
    for level in ("host", "domain", "suffix"):
        known = reputation.where(F.col("level") == level).select(
            F.col("name").alias(level), posterior_bound(F.col("alpha"), F.col("beta"), z).alias(f"{level}_bound"))
        hosts = hosts.join(known, level, "left")
    hosts = stored(hosts.select("host", F.coalesce("host_bound", "domain_bound", "suffix_bound").alias("known_bound")),
                   "reputation-hosts")
    rest = reputation.where(F.col("level") == "all").select(posterior_bound(F.col("alpha"), F.col("beta"), z)).first()[0]
    bound = F.coalesce("known_bound", F.lit(rest))
    rule = rule_for(F.col("host"), F.col("path"), rules)
    verdict = F.coalesce(rule["verdict"], F.when(bound < least_good, "block").otherwise("allow"))
    return parsed.join(hosts, "host", "left").select("page.*", F.struct("host", "path", rule["rule"].alias("rule"), verdict.alias("verdict"),
                                            bound.alias("good_bound")).alias(free_name(pages, "verdict_on_url")))
