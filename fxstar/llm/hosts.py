"""Page filtering by address: explicit rules first, then the reputation of the host.

A host's share of bad pages is estimated from labelled pages. As most hosts have few
labels, the estimate is drawn towards that of the registered domain, which is drawn
towards that of the suffix, by beta-binomial priors whose weight is itself estimated
from how much the shares differ. A page is blocked when even a cautious (low) bound of
its host's share of bad pages is too high.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxstar.llm.frames import pin

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Second-level labels under which names are registered, as in ``co.uk``.
SECOND_LEVELS = ["ac", "co", "com", "edu", "gov", "net", "org"]
LEVELS = ["suffix", "domain", "host"]


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host and path of a url; both are empty if it is null or has no ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), _UPPER, _LOWER), part(2)


def match_rules(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict. ``example.com/en/`` fits that host and
    its subdomains where the path starts with ``/en/``."""
    found, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")
        found, verdict = F.when(fits, rule).otherwise(found), F.when(fits, rules[rule]).otherwise(verdict)
    return found, verdict


def _domains(host: Column) -> tuple[Column, Column]:
    """Suffix and registered domain of a host."""
    labels = F.split(host, r"\.")
    n = F.when((F.size(labels) > 2) & (F.length(F.element_at(labels, -1)) == 2)
               & F.try_element_at(labels, F.lit(-2)).isin(SECOND_LEVELS), 2).otherwise(1)
    last = lambda k: F.substring_index(host, ".", -1) if k == 1 else F.substring_index(host, ".", -2)
    suffix = F.when(n == 2, last(2)).otherwise(last(1))
    return suffix, F.when(n == 2, F.substring_index(host, ".", -3)).otherwise(last(2))


def _spread(children: DataFrame) -> float:
    """Prior weight, in pages, that explains how far the children's shares of bad pages
    lie from their parents' (the method of moments)."""
    mean, n = F.col("prior"), F.col("pages")
    even = mean * (1 - mean)
    row = children.select(F.sum(n * (F.col("bad") / n - mean) ** 2 - even).alias("extra"),
                          F.sum(even * (n - 1)).alias("scale")).first()
    between = (row.extra or 0.0) / row.scale if row.scale else 0.0
    return 1 / min(max(between, 0.001), 0.5) - 1


def reputation(labelled: DataFrame, caution: float = 1.64) -> DataFrame:
    """For each host of ``labelled`` (``host``, and ``bad`` as 0 or 1): ``bad_share``, and
    ``bad_bound``, its lower posterior bound at ``caution`` standard deviations. Also one
    row per domain and suffix, and one for everything, for hosts without labels."""
    suffix, domain = _domains(F.col("host"))
    counts = pin(labelled.where("host is not null and bad is not null")
                 .groupBy(suffix.alias("suffix"), domain.alias("domain"), "host")
                 .agg(F.count("*").alias("pages"), F.sum("bad").alias("bad")))
    total = counts.agg(F.sum("bad").alias("bad"), F.sum("pages").alias("pages")).first()
    base = ((total.bad or 0) + 1) / ((total.pages or 0) + 2)
    bound = lambda mean, n: mean - caution * F.sqrt(mean * (1 - mean) / (n + 1))
    above = None
    levels = []
    for level in LEVELS:
        names = LEVELS[:LEVELS.index(level) + 1]
        own = counts.groupBy(*names).agg(F.sum("pages").alias("pages"), F.sum("bad").alias("bad"))
        own = own.withColumn("prior", F.lit(base)) if above is None else own.join(above, names[:-1])
        weight = _spread(own)
        n = F.col("pages") + weight
        own = own.withColumn("share", (F.col("bad") + weight * F.col("prior")) / n)
        levels.append(own.select(F.lit(level).alias("level"), F.col(level).alias("name"), F.col("share").alias("bad_share"),
                                 bound(F.col("share"), n).alias("bad_bound")))
        above = own.select(*names, F.col("share").alias("prior"))
    return levels[0].unionByName(levels[1]).unionByName(levels[2])


def judge(pages: DataFrame, labelled: DataFrame, rules: dict[str, str], max_bad: float = 0.5) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``bad_bound`` of every row of ``pages``.

    ``labelled`` holds ``url`` and ``bad``. A host without labels is judged by its domain,
    then its suffix; with no labels there either, or no host at all, its pages are allowed.
    """
    host, path = address_parts(F.col("url"))
    suffix, domain = _domains(F.col("host"))
    known = pin(reputation(labelled.select(host.alias("host"), F.col("bad").cast("int").alias("bad"))))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, verdict = match_rules(F.col("host"), F.col("path"), rules)
    # One row per host is joined, rather than each page, as one host may hold many pages.
    hosts = pages.groupBy("host").agg(F.count("*").alias("n")).select("host", suffix.alias("suffix"), domain.alias("domain"))
    for level in LEVELS:
        of = known.where(F.col("level") == level).select(F.col("name").alias(level), F.col("bad_bound").alias(f"{level}_bound"))
        hosts = hosts.join(of, level, "left")
    hosts = hosts.select("host", F.coalesce("host_bound", "domain_bound", "suffix_bound", F.lit(0.0)).alias("bad_bound"))
    return (pages.join(hosts, "host").withColumn("rule", rule)
            .withColumn("verdict", F.coalesce(verdict, F.when(F.col("bad_bound") > max_bad, "block").otherwise("allow")))
            .select("page_id", "host", "path", "rule", "verdict", "bad_bound"))
