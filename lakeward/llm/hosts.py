"""URL filter: listed rules first, then the reputation of the page's host.

A host's share of bad pages is estimated from labelled pages by empirical Bayes: its counts
are added to a beta prior centred on its registered domain, whose own estimate leans on the
domain's public suffix, and that on all pages.  How strongly each level leans on the one
above is measured from the spread between its members (method of moments), so a host with few
or no labelled pages follows its neighbours and one with many speaks for itself.  A host is
blocked when even the lower bound of its bad share lies above a limit.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeward.session import cut_lineage

#: Second-level names under which countries register domains, as in co.uk.
SHARED_NAMES = ("ac", "co", "com", "edu", "gov", "net", "or", "org")


@dataclass(frozen=True)
class Rule:
    """``verdict`` for the urls of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def url_host(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?`` or ``#``, A-Z in lower case; empty without ``://`` or for null."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, ascii_uppercase, ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty without ``://`` or for null."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def suffix_and_domain(host: Column) -> dict[str, Column]:
    """Public suffix (``com``, ``co.uk``) and registered domain (one name more) of a host, without its port.

    A numeric address is a domain of its own under the empty suffix.
    """
    name = F.regexp_replace(host, r"^.*@|:\d*$", "")
    parts = F.split(name, r"\.")
    shared = (F.size(parts) > 2) & (F.length(F.element_at(parts, -1)) == 2) & F.try_element_at(parts, F.lit(-2)).isin(*SHARED_NAMES)
    address = name.rlike(r"^[\d.]*$|^\[")
    last = lambda names: F.substring_index(name, ".", -names)
    return {"suffix": F.when(address, "").when(shared, last(2)).otherwise(last(1)),
            "domain": F.when(address, name).when(shared, last(3)).otherwise(last(2))}


def _shrink(groups: DataFrame) -> DataFrame:
    """Add ``share`` and ``weight`` of the beta posterior to groups with counts ``pages``, ``bad`` and a ``prior`` share."""
    spread = F.col("prior") * (1 - F.col("prior"))
    error = F.col("pages") * (F.col("bad") / F.col("pages") - F.col("prior")) ** 2
    seen = groups.where("pages > 0").agg(F.sum(error - spread), F.sum(spread * (F.col("pages") - 1))).first()
    # Share of the variance that lies between groups; within these limits a prior counts as 1 to 1,000 pages.
    between = min(max(seen[0] / seen[1] if seen[1] else 0, 1 / 1001), 1 / 2)
    prior = 1 / between - 1
    return groups.withColumn("weight", F.col("pages") + prior).withColumn("share", (F.col("bad") + prior * F.col("prior")) / F.col("weight"))


def host_reputation(pages: DataFrame, outcomes: DataFrame, z: float = 1.645) -> DataFrame:
    """Every host of ``pages`` (page_id, url) with its labelled pages, bad ones, bad share and the lower bound of that share.

    ``outcomes`` has page_id and a boolean ``bad``; null outcomes and those of unknown pages
    don't count, and an outcome given twice counts twice.  Only sums reach the driver.
    """
    outcomes = outcomes.select("page_id", "bad").where("bad is not null")
    urls = pages.select("page_id", url_host(F.col("url")).alias("host")).join(outcomes, "page_id", "left")
    counts = [F.count("bad").alias("pages"), F.count_if("bad").alias("bad")]
    level = cut_lineage(urls.groupBy("host").agg(*counts).withColumns(suffix_and_domain(F.col("host"))), "hosts")
    total = level.agg(F.sum("bad"), F.sum("pages")).first()
    above = None
    sums = [F.sum(c).alias(c) for c in ("pages", "bad")]
    for keys in (["suffix"], ["suffix", "domain"], ["suffix", "domain", "host"]):
        groups = level.groupBy(*keys).agg(*sums)
        if above is None:
            groups = groups.withColumn("prior", F.lit(((total[0] or 0) + 0.5) / ((total[1] or 0) + 1)))
        else:
            groups = groups.join(above.select(*keys[:-1], F.col("share").alias("prior")), keys[:-1])
        above = _shrink(groups)
    deviation = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("weight") + 1))
    return above.select("host", "pages", "bad", "share", (F.col("share") - z * deviation).alias("bound"))


def url_verdicts(pages: DataFrame, outcomes: DataFrame, rules: list[Rule], limit: float = 0.5, z: float = 1.645) -> DataFrame:
    """Each url's host, path, deciding rule and verdict: page_id, host, path, rule, verdict, bad_share.

    The fitting rule with the longest text decides, the first listed of equally long ones;
    each rule is one condition, so the list should stay short.  Without a rule a page is
    blocked when its host's bad share exceeds ``limit`` with the certainty of ``z`` standard
    deviations.  One row per input row; urls without a host share one reputation.
    """
    listed = sorted(rules, key=lambda r: -len(r.host + r.path))
    fitting = [r.fits(F.col("host"), F.col("path")) for r in listed]
    first = lambda values: F.coalesce(*[F.when(fit, F.lit(v)) for fit, v in zip(fitting, values)], F.lit(None).cast("string"))
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    known = host_reputation(pages, outcomes, z).select("host", "share", (F.col("bound") > limit).alias("blocked"))
    return urls.join(known, "host", "left").select(
        "page_id", "host", "path", first([r.host + r.path for r in listed]).alias("rule"),
        F.coalesce(first([r.verdict for r in listed]), F.when(F.col("blocked"), "block").otherwise("allow")).alias("verdict"),
        F.col("share").alias("bad_share"))
