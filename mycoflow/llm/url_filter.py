"""Filter pages by url: a short list of rules first, then the reputation of the host.

A host's share of good pages is learned from labelled ones. Few hosts have many labels, so
each estimate starts from the level above: the suffix from all pages, the registered domain
from its suffix, the host from its domain. How much weight a level gives to the one above
follows from how much its members differ (an empirical beta-binomial prior). A host is blocked
if even the upper end of its estimate is low.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mycoflow.session import cut_lineage

#: A host is blocked if its share of good pages is below this one ...
LEAST_GOOD = 0.5
#: ... even at so many standard deviations above the estimate (95 %, one-sided).
DEVIATIONS = 1.645
#: Second labels under which country domains register names.
SECOND_LABELS = ("ac", "co", "com", "edu", "gov", "net", "org")


class Rule(NamedTuple):
    """A verdict for a host with its subdomains and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def with_address(pages: DataFrame) -> DataFrame:
    """``pages`` with ``host`` and ``path`` of ``url``; both are empty without a ``://``."""
    at = F.instr("url", "://")
    rest = F.when(at > 0, F.substr(F.col("url"), at + 3)).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    return (pages.withColumn("host", F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase))
            .withColumn("path", F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)))


def rule_for(rules: list[Rule]) -> Column:
    """The longest rule that fits ``host`` and ``path``, as (size, rule, verdict), or null."""
    found = [F.when(((F.col("host") == r.host) | F.col("host").endswith(f".{r.host}")) & F.col("path").startswith(r.path),
                    F.struct(F.lit(len(r.host) + len(r.path)).alias("size"), F.lit(r.host + r.path).alias("rule"),
                             F.lit(r.verdict).alias("verdict"))) for r in rules]
    none = F.lit(None).cast("struct<size:int,rule:string,verdict:string>")
    return F.greatest(*found, none, none)


def _levels(hosts: DataFrame) -> DataFrame:
    """``hosts`` with their registered ``domain`` and its ``suffix``; an address of digits is its own domain."""
    name = F.substring_index(F.substring_index("host", "@", -1), ":", 1)
    last, two, three = (F.substring_index(name, ".", -k) for k in (1, 2, 3))
    country = (F.length(last) == 2) & F.substring_index(two, ".", 1).isin(*SECOND_LABELS)
    number = name.rlike(r"^[0-9.]+$")
    return (hosts.withColumn("suffix", F.when(number, "").when(country, two).otherwise(last))
            .withColumn("domain", F.when(number, name).when(country, three).otherwise(two)))


def _weight(groups: DataFrame) -> float:
    """How many pages the level above counts for, given (n, good, above) of a level's members.

    The members' rates differ from the one above by chance and by nature; the moments of the
    beta-binomial tell the two apart.
    """
    spread = F.col("above") * (1 - F.col("above"))
    row = groups.where("n > 0 and above > 0 and above < 1").agg(
        F.sum(F.col("n") * F.pow(F.col("good") / F.col("n") - F.col("above"), 2) / spread), F.count("*"), F.sum(F.col("n") - 1)).first()
    if not row[2]:
        return 1.0
    likeness = min(max((row[0] - row[1]) / row[2], 1e-4), 0.5)
    return 1 / likeness - 1


def _estimate(weight: float) -> Column:
    return (F.col("good") + weight * F.col("above")) / (F.col("n") + weight)


def host_reputation(hosts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """(host, labelled, reputation, upper) for ``hosts`` (distinct ones) and every labelled host.

    ``outcomes`` holds (host, good), one row per labelled page, good being 0 or 1. ``reputation``
    is the expected share of good pages, ``upper`` the upper end of the estimate. Without any
    outcome it is 0.5 for all.
    """
    counts = outcomes.where("host is not null and good is not null").groupBy("host").agg(
        F.count("*").alias("n"), F.sum("good").alias("good"))
    members = cut_lineage(_levels(hosts.join(counts, "host", "full")).fillna(0, ["n", "good"]))
    total = members.agg(F.sum("n"), F.sum("good")).first()
    overall = ((total[1] or 0) + 1) / ((total[0] or 0) + 2)
    suffixes = (members.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
                .withColumn("above", F.lit(overall)))
    suffixes = suffixes.select("suffix", _estimate(_weight(suffixes)).alias("above"))
    domains = (members.groupBy("suffix", "domain").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
               .join(suffixes, "suffix"))
    domains = cut_lineage(domains.select("suffix", "domain", _estimate(_weight(domains)).alias("above")))
    members = members.join(domains, ["suffix", "domain"])
    weight = _weight(members)
    mean = _estimate(weight)
    deviation = F.sqrt(mean * (1 - mean) / (F.col("n") + weight + 1))
    return members.select("host", F.col("n").alias("labelled"), mean.alias("reputation"),
                          F.least(mean + DEVIATIONS * deviation, F.lit(1.0)).alias("upper"))


def judge_pages(pages: DataFrame, outcomes: DataFrame, rules: list[Rule]) -> DataFrame:
    """Every row of ``pages`` (url) with ``host``, ``path``, ``rule``, ``verdict`` and ``reputation``.

    ``outcomes`` holds (url, good) of labelled pages. The longest rule that fits decides; where
    none fits, ``rule`` is null and the host's reputation decides. Verdicts are allow and block.
    A null url, or one without ``://``, has an empty host and path and is judged like a host
    without labels. Repeated rows stay; columns named like a result are replaced. An empty table
    gives an empty result.
    """
    addressed = with_address(pages.drop("host", "path", "rule", "verdict", "reputation"))
    labelled = with_address(outcomes.select("url", "good")).where("host != ''").select("host", "good")
    known = host_reputation(addressed.select("host").distinct(), labelled)
    own = F.when(F.col("_upper") < LEAST_GOOD, "block").otherwise("allow")
    found = known.select("host", "reputation", F.col("upper").alias("_upper"))
    return (addressed.join(found, "host", "left").withColumn("_rule", rule_for(rules))
            .withColumn("rule", F.col("_rule.rule")).withColumn("verdict", F.coalesce("_rule.verdict", own))
            .drop("_rule", "_upper"))
