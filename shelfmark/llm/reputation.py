"""URL filter: fixed rules, then the reputation of the host.

A host's share of bad pages is shrunk towards its registered domain's, that
towards its suffix's, and that towards the share of all pages.  Each level is a
beta-binomial prior whose strength comes from how much the groups of that level
differ.  A host is blocked only if even the lower posterior bound of its bad share
is above the limit, so hosts with few labelled pages pass.

Suffixes are those of the Public Suffix List (``public_suffix_list.dat``, from
https://publicsuffix.org/list/, Mozilla Public License 2.0), its section of hosting
services included: sites under ``co.uk`` or ``github.io`` have owners of their own.
"""

from __future__ import annotations

from importlib import resources

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_host(url: str | Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    found = F.regexp_extract(url, r"^(?s).*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, CAPITALS, CAPITALS.lower()), F.lit(""))


def url_path(url: str | Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^(?s).*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` that fits: its host or a subdomain of it, and the start of the path."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def public_suffixes() -> pa.Table:
    """Each ``rule`` of the list: the end of a host that it fits, the number of ``labels`` of the suffix, and whether it is an exception."""
    found: dict[str, tuple[int, bool]] = {}
    for line in resources.files(__package__).joinpath("public_suffix_list.dat").read_text("utf-8").splitlines():
        if not line.strip() or line.startswith("//"):
            continue
        name = line.split()[0]
        exception, labels = name.startswith("!"), name.count(".") + 1
        name = name.removeprefix("!").removeprefix("*.")
        for form in {name, name.encode("idna").decode()}:
            found[form] = max(found.get(form, (0, False)), (labels - exception, exception))
    return pa.table({"rule": list(found), "labels": pa.array([x[0] for x in found.values()], pa.int32()),
                     "exception": [x[1] for x in found.values()]})


def with_domain(hosts: DataFrame) -> DataFrame:
    """Add the registered ``domain`` and the public ``suffix`` of each distinct ``host``, without its port.

    Numeric addresses are domains of their own with an empty suffix.
    """
    rules = public_suffixes()
    deepest = max(rule.count(".") for rule in rules["rule"].to_pylist()) + 1
    site = F.regexp_replace("host", r"\.?(:[0-9]*)?$", "")
    ends = F.transform(F.sequence(F.lit(1), F.least(F.size(F.split("site", r"\.")), F.lit(deepest))),
                       lambda n: F.call_function("substring_index", F.col("site"), F.lit("."), -n))
    fitting = (hosts.withColumn("site", site).withColumn("rule", F.explode(F.array_distinct(ends)))
               .join(F.broadcast(hosts.sparkSession.createDataFrame(rules)), "rule", "left"))
    labels = F.coalesce(F.max_by("labels", F.struct("exception", "labels")), F.lit(1))
    address = F.col("site").rlike(r"^[0-9.]+$|^\[")
    last = lambda n: F.when(address, F.col("site")).otherwise(F.call_function("substring_index", F.col("site"), F.lit("."), -n))
    return (fitting.groupBy(*hosts.columns, "site").agg(labels.alias("labels"))
            .withColumn("domain", last(F.col("labels") + 1))
            .withColumn("suffix", F.when(address, "").otherwise(last(F.col("labels")))).drop("site", "labels"))


def _with_strength(groups: DataFrame) -> DataFrame:
    """Add ``strength``: how many pages the prior of groups with ``bad`` and ``seen`` counts for."""
    spread = groups.agg(F.count("*").alias("n"), F.sum("seen").alias("all"), F.sum("bad").alias("all_bad"),
                        F.sum(F.pow("seen", F.lit(2))).alias("squares"),
                        F.sum(F.when(F.col("seen") > 0, F.col("bad") * F.col("bad") / F.col("seen"))).alias("parts"))
    mean = F.try_divide("all_bad", "all")
    noise = mean * (1 - mean)
    between = F.try_divide(F.col("parts") - F.col("all") * mean * mean - (F.col("n") - 1) * noise,
                           F.col("all") - F.try_divide("squares", "all"))
    strength = F.coalesce(F.least(F.greatest(F.try_divide(noise, F.greatest(between, F.lit(1e-6))) - 1, F.lit(1.0)),
                                  F.lit(1000.0)), F.lit(1.0))
    return groups.crossJoin(F.broadcast(spread.select(strength.alias("strength"))))  # one row


def _with_prior(groups: DataFrame, parents: DataFrame, level: str) -> DataFrame:
    """Add ``prior``: the posterior share of the parent without the group's own pages."""
    above = parents.select(level, F.struct("bad", "seen", "prior", "strength").alias("above"))
    return groups.join(above, level).withColumn("prior", F.expr(
        "(above.bad - bad + above.strength * above.prior) / (above.seen - seen + above.strength)")).drop("above")


def host_reputation(pages: DataFrame, limit: float = 0.5, deviations: float = 1.645) -> DataFrame:
    """Posterior of the bad share of every host.

    ``pages`` has ``host`` (not null) and ``bad`` (0, 1 or null where the outcome is
    unknown).  Returns ``host``, ``seen`` (labelled pages), ``bad_share`` (posterior
    mean), ``lower_bound`` and ``blocked``.
    """
    hosts = with_domain(pages.groupBy("host").agg(F.count("bad").alias("seen"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad")))
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("seen").alias("seen"), F.sum("bad").alias("bad"))
    suffixes = domains.groupBy("suffix").agg(F.sum("seen").alias("seen"), F.sum("bad").alias("bad"))
    every = suffixes.agg(((F.sum("bad") + 0.5) / (F.sum("seen") + 1)).alias("prior"))
    suffixes = _with_strength(suffixes.crossJoin(F.broadcast(every)))  # one row
    domains = _with_strength(_with_prior(domains, suffixes, "suffix"))
    hosts = _with_strength(_with_prior(hosts, domains, "domain"))
    weight = F.col("seen") + F.col("strength")
    share = (F.col("bad") + F.col("strength") * F.col("prior")) / weight
    bound = F.greatest(share - deviations * F.sqrt(share * (1 - share) / (weight + 1)), F.lit(0.0))
    return hosts.select("host", "seen", share.alias("bad_share"), bound.alias("lower_bound"), (bound > limit).alias("blocked"))


def judge_urls(pages: DataFrame, rules: dict[str, str], limit: float = 0.5) -> DataFrame:
    """Allow or block every page by its URL.

    ``pages`` has ``page_id``, ``url`` and ``bad`` (see :func:`host_reputation`).
    ``rules`` maps ``host/path`` to ``allow`` or ``block``; the longest that fits
    decides, else the host's reputation.  Returns ``page_id``, ``host``, ``path``,
    ``rule`` and ``verdict``.  Null URLs and URLs without ``://`` share the empty host.
    """
    named = pages.select("page_id", url_host("url").alias("host"), url_path("url").alias("path"), "bad")
    ruled = named.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    says = F.lit(None).cast("string")
    for rule, word in rules.items():
        says = F.when(F.col("rule") == rule, word).otherwise(says)
    return (ruled.join(host_reputation(named, limit).select("host", "blocked"), "host")
            .select("page_id", "host", "path", "rule",
                    F.coalesce(says, F.when(F.col("blocked"), "block").otherwise("allow")).alias("verdict")))
