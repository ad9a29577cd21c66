"""URL filtering by explicit rules and by each host's record of bad pages."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Public suffixes of two labels; every other suffix is taken to have one.
TWO_LABEL_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "co.jp", "co.nz", "com.br", "com.cn", "co.in", "co.za")


def ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """What follows the first `://` up to `/`, `?`, `#` or the end; empty without it."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1))


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """(rule, verdict) of the longest rule that fits, or null. A rule `host/path`
    fits its host and all subdomains where the url's path starts with its path."""
    found = []
    for rule, verdict in sorted(rules, key=lambda r: -len(r[0])):
        rule_host, slash, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rest)
        found.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*found) if found else F.lit(None).cast("struct<rule: string, verdict: string>")


def registered_domain(host: Column, suffixes: tuple[str, ...] = TWO_LABEL_SUFFIXES) -> Column:
    labels = F.when(F.substring_index(host, ".", -2).isin(*suffixes), 3).otherwise(2)
    parts = F.split(host, r"\.")
    return F.when(F.size(parts) <= labels, host).otherwise(
        F.array_join(F.slice(parts, F.size(parts) - labels + 1, labels), ".")
    )


def _pooled(counts: DataFrame, key: str, parent: str) -> DataFrame:
    """bad and seen summed by key, with `parent` carried along."""
    return counts.groupBy(key, parent).agg(F.sum("bad").alias("bad"), F.sum("seen").alias("seen"))


def _strength(counts: DataFrame, name: str) -> DataFrame:
    """How many pages a prior counts as: the size a + b of the beta
    distribution whose spread matches that of the groups' bad shares (method of
    moments), kept between 2 and 1,000. One row."""
    pages, groups, squares = F.sum("seen"), F.count(F.lit(1)), F.sum(F.col("seen") * F.col("seen"))
    mean = F.sum("bad") / pages
    around = F.sum(F.col("bad") * F.col("bad") / F.col("seen")) - mean * F.sum("bad")
    noise = mean * (1 - mean)
    between = (around - (groups - 1) * noise) / F.nullif(pages - squares / pages, F.lit(0.0))
    size = F.when(between > 0, noise / between - 1).otherwise(1000.0)
    return counts.agg(F.least(F.lit(1000.0), F.greatest(F.lit(2.0), F.coalesce(size, F.lit(1000.0)))).alias(name))


def host_reputation(outcomes: DataFrame, z: float = 1.645) -> DataFrame:
    """The posterior share of bad pages of every host.

    outcomes: columns host (string) and bad (boolean; null: not labelled).
    A host's labelled pages update a beta prior whose mean is the shrunk share of
    the other hosts of its registered domain; that one is shrunk towards the share
    of the other domains of its public suffix, and that towards the share of all
    pages. So a page counts as evidence for its host once. Returns host, seen,
    bad_share (posterior mean), low and high (the mean less and plus z posterior
    standard deviations), and all_share. Hosts without labelled pages get the prior
    alone. Only counts by host are shuffled.
    """
    pages = outcomes.select(F.coalesce("host", F.lit("")).alias("host"), F.col("bad").cast("double").alias("is_bad"))
    hosts = (
        pages.groupBy("host")
        .agg(F.coalesce(F.sum("is_bad"), F.lit(0.0)).alias("bad"), F.count("is_bad").cast("double").alias("seen"))
        .withColumn("domain", registered_domain(F.col("host")))
        .withColumn("suffix", F.expr("substring(domain, greatest(1, locate('.', domain) + 1))"))
    )
    domains = _pooled(hosts, "domain", "suffix")
    suffixes = domains.groupBy("suffix").agg(F.sum("bad").alias("suffix_bad"), F.sum("seen").alias("suffix_seen"))
    every = suffixes.agg(((F.sum("suffix_bad") + 1) / (F.sum("suffix_seen") + 2)).alias("all_share"))
    sizes = [
        _strength(hosts.filter("seen > 0"), "host_prior"),
        _strength(domains.filter("seen > 0"), "domain_prior"),
        _strength(suffixes.select(F.col("suffix_bad").alias("bad"), F.col("suffix_seen").alias("seen")).filter("seen > 0"), "suffix_prior"),
    ]
    # Each of these is a single row of totals.
    totals = reduce(lambda a, b: a.join(b, F.lit(True)), sizes, every)

    def shrunk(bad: Column, seen: Column, prior: str, mean: Column) -> Column:
        return (bad + F.col(prior) * mean) / (seen + F.col(prior))

    by_domain = domains.join(suffixes, "suffix").select("domain", F.col("bad").alias("domain_bad"), F.col("seen").alias("domain_seen"), "suffix_bad", "suffix_seen")
    known = hosts.join(by_domain, "domain").join(F.broadcast(totals), F.lit(True))
    other_domains = shrunk(F.col("suffix_bad") - F.col("domain_bad"), F.col("suffix_seen") - F.col("domain_seen"), "suffix_prior", F.col("all_share"))
    other_hosts = shrunk(F.col("domain_bad") - F.col("bad"), F.col("domain_seen") - F.col("seen"), "domain_prior", other_domains)
    mean = shrunk(F.col("bad"), F.col("seen"), "host_prior", other_hosts)
    spread = z * F.sqrt(mean * (1 - mean) / (F.col("seen") + F.col("host_prior") + 1))
    return known.select(
        "host",
        F.col("seen").cast("long").alias("seen"),
        mean.alias("bad_share"),
        F.greatest(F.lit(0.0), mean - spread).alias("low"),
        F.least(F.lit(1.0), mean + spread).alias("high"),
        "all_share",
    )


def visible_text(html: Column) -> Column:
    """A page's text without tags, scripts, styles and comments."""
    return F.regexp_replace(html, "(?s)<(script|style)\\b.*?</\\1>|<!--.*?-->|<[^>]*>", " ")


def filter_urls(pages: DataFrame, rules: list[tuple[str, str]], times: float = 2.0) -> DataFrame:
    """page_id, host, path, rule and verdict of every page.

    pages: columns page_id, url and bad (boolean label, null where unknown);
    others are ignored, and repeated rows are judged each. The longest rule that
    fits decides. Otherwise a page is blocked when its host's bad share is more than
    `times` that of all pages even at the lower end of its posterior, so a host with
    little evidence is not blocked. A null url, or one without `://`, has an empty host
    and path and is judged by the record of such pages.
    """
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "bad")
    blocked = host_reputation(parts).filter(F.col("low") > times * F.col("all_share")).select("host", F.lit("block").alias("by_host"))
    judged = parts.join(blocked, "host", "left").withColumn("hit", matching_rule(F.col("host"), F.col("path"), rules))
    return judged.select(
        "page_id",
        "host",
        "path",
        F.col("hit.rule").alias("rule"),
        F.coalesce("hit.verdict", "by_host", F.lit("allow")).alias("verdict"),
    )
