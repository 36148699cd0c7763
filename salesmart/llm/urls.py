"""Filter page addresses by rules and by the reputation of their hosts.

A host with few labelled pages says little, so its share of bad pages is shrunk
towards that of its registered domain, that towards its suffix, and that towards
all pages. Each level's beta prior gets its strength from how much the groups
below it really differ. A host is blocked when its bad share is high beyond
reasonable doubt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.session import written

# (verdict, host, path). A rule holds for its host, all subdomains, and every path
# that begins with its own; the longest one that fits decides.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
# Suffixes of two labels under which domains are registered.
DOUBLE_SUFFIXES = ("ac.uk", "co.jp", "co.nz", "co.uk", "com.au", "com.br", "org.uk")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Bounds of a prior's strength, in pages.
WEAKEST, STRONGEST = 1.0, 1000.0


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return F.translate(host, UPPER, LOWER), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """The longest rule that fits, as text, and its verdict; null if none does."""
    text, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for says, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        text = F.when(fits, F.lit(rule_host + rule_path)).otherwise(text)
        verdict = F.when(fits, F.lit(says)).otherwise(verdict)
    return text, verdict


def domain_levels(host: Column) -> tuple[Column, Column]:
    """Registered domain and suffix of a host, without its port."""
    name = F.regexp_replace(host, r":\d*$", "")
    suffix = F.substring_index(name, ".", -2)
    double = suffix.isin(*DOUBLE_SUFFIXES)
    return (F.when(double, F.substring_index(name, ".", -3)).otherwise(suffix),
            F.when(double, suffix).otherwise(F.substring_index(name, ".", -1)))


def shrunk(groups: DataFrame, level: str, above: DataFrame | None, parent: str | None) -> DataFrame:
    """Posterior of each group of a level, with the level above as its prior.

    ``groups`` has the level's name, its parent's, ``n`` and ``bad``. Adds ``a`` and
    ``b`` of the posterior beta distribution and its mean ``rate``. The prior's strength
    comes from the variance between groups beyond that within them.
    """
    total = groups.agg(F.sum("n").alias("all_n"), F.sum("bad").alias("all_bad"), F.count("*").alias("g"),
                       F.sum(F.col("n") * F.col("n")).alias("squares"),
                       F.sum(F.col("bad") * F.col("bad") / F.col("n")).alias("between"))
    mean = F.col("all_bad") / F.col("all_n")
    among = (F.col("between") - F.col("all_bad") * mean) / F.nullif(F.col("g") - 1, F.lit(0))
    within = (F.col("all_bad") - F.col("between")) / F.nullif(F.col("all_n") - F.col("g"), F.lit(0))
    usual = (F.col("all_n") - F.col("squares") / F.col("all_n")) / F.nullif(F.col("g") - 1, F.lit(0))
    spread = among - within
    strength = F.when(spread > 0, usual * within / F.nullif(spread, F.lit(0.0))).otherwise(STRONGEST)
    total = total.select(mean.alias("all_rate"), F.least(F.lit(STRONGEST), F.greatest(
        F.lit(WEAKEST), F.coalesce(strength, F.lit(STRONGEST)))).alias("strength"))
    found = groups.join(F.broadcast(total))  # one row
    if above is None:
        prior = F.col("all_rate")
    else:
        found = found.join(above.select(parent, F.col("rate").alias("prior")), parent)
        prior = F.col("prior")
    a = F.col("bad") + F.col("strength") * prior
    b = F.col("n") - F.col("bad") + F.col("strength") * (1 - prior)
    return written(found.select(*groups.columns, a.alias("a"), b.alias("b"), (a / (a + b)).alias("rate")),
                   f"{level}-reputation")


def host_reputation(pages: DataFrame) -> DataFrame:
    """Beta posterior of the share of bad pages of each host that has labelled pages.

    ``pages`` has ``host`` and ``bad`` (null: not labelled). Returns ``host``, ``n``,
    ``bad``, ``a``, ``b`` and ``rate``.
    """
    domain, suffix = domain_levels(F.col("host"))
    hosts = written(pages.where("bad is not null").groupBy("host").agg(
        F.count("*").alias("n"), F.sum("bad").alias("bad")).select(
        "host", domain.alias("domain"), suffix.alias("suffix"), "n", "bad"), "host-outcomes")
    add = (F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    suffixes = shrunk(hosts.groupBy("suffix").agg(*add), "suffix", None, None)
    domains = shrunk(hosts.groupBy("suffix", "domain").agg(*add), "domain", suffixes, "suffix")
    return shrunk(hosts, "host", domains, "domain").select("host", "n", "bad", "a", "b", "rate")


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules=RULES,
               worst_share: float = 0.5, deviations: float = 1.64) -> DataFrame:
    """Allow or block every page address.

    ``pages`` has ``page_id`` and ``url``; ``outcomes`` has ``page_id`` and ``bad`` (0 or 1)
    for some of them. A fitting rule decides. Otherwise a page is blocked when even
    the lower bound of its host's bad share (mean less ``deviations`` standard
    deviations) exceeds ``worst_share``. Hosts without labelled pages are allowed.
    Null addresses and those without ``://`` have an empty host and path.
    """
    host, path = split_url(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    known = outcomes.groupBy("page_id").agg(F.max("bad").alias("bad"))
    posterior = host_reputation(parts.join(known, "page_id"))
    n = F.col("a") + F.col("b")
    bound = F.col("rate") - deviations * F.sqrt(F.col("rate") * (1 - F.col("rate")) / (n + 1))
    bounds = posterior.select("host", "rate", bound.alias("bound"))
    rule, verdict = fitting_rule(F.col("host"), F.col("path"), rules)
    by_host = F.when(F.col("bound") > worst_share, "block").otherwise("allow")
    return parts.join(bounds, "host", "left").select(
        "page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, by_host).alias("verdict"),
        F.col("rate").alias("host_bad_share"), F.col("bound").alias("host_bad_bound"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on every page; a page labelled toxic or of low quality counts as bad."""
    labels = spark.read.parquet(f"{root}/labels.parquet").select(
        F.col("doc_id").alias("page_id"),
        ((F.col("toxic") == 1) | (F.col("quality") == 0)).cast("int").alias("bad"))
    return judge_urls(spark.read.parquet(f"{root}/pages.parquet"), labels)
