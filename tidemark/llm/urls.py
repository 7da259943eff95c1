"""Verdicts on urls from fixed rules and from the reputation of their hosts.

Labelled pages give each host a share of good pages. Few pages say little, so
the share is shrunk towards that of the registered domain, the domain's
towards that of its suffix, and the suffix's towards the overall share. How
strongly is read from the data: the less the members of a level differ beyond
chance, the more weight the level above gets. A host is blocked if even the
upper bound of its posterior share is too low.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.staging import staged

ALLOW, BLOCK = "allow", "block"

# Public suffixes of two labels that registrars sell names under.
TWO_LABEL_SUFFIXES = (
    "co.uk", "org.uk", "ac.uk", "gov.uk", "com.au", "net.au", "org.au", "co.nz",
    "co.jp", "ne.jp", "co.kr", "com.br", "com.mx", "com.ar", "com.cn", "com.tw",
    "com.hk", "com.sg", "com.tr", "co.in", "co.il", "co.za",
)


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty if it is null or has no ``://``."""
    rest = F.when(F.locate("://", url) > 0, F.substring(url, F.locate("://", url) + 3, F.length(url)))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    path = F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def registered_domain(host: Column) -> tuple[Column, Column]:
    """Registered domain and public suffix of a host; a bare suffix is its own domain."""
    double = F.substring_index(host, ".", -2)
    suffix = F.when(double.isin(*TWO_LABEL_SUFFIXES), double).otherwise(F.substring_index(host, ".", -1))
    stem = F.substring(host, F.lit(1), F.length(host) - F.length(suffix) - 1)
    return F.when(host == suffix, host).otherwise(F.concat_ws(".", F.substring_index(stem, ".", -1), suffix)), suffix


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null if none does.

    A rule is (verdict, host and path), like ``("block", "example.org/ads")``.
    It fits its host and all subdomains if the url's path starts with the
    rule's. Of equally long rules the one with the longer host counts.
    """
    order = sorted(rules, key=lambda rule: (-len(rule[1]), -rule[1].find("/")))
    name = verdict = F.lit(None).cast("string")
    for decision, rule in reversed(order):
        site, slash, rest = rule.partition("/")
        fits = ((host == site) | host.endswith("." + site)) & path.startswith(slash + rest)
        name = F.when(fits, rule).otherwise(name)
        verdict = F.when(fits, decision).otherwise(verdict)
    return name, verdict


def _prior_weight(level: DataFrame, mean: Column) -> float:
    """Pages that the level above is worth, by moments of the beta-binomial.

    ``level`` has ``n`` pages, ``good`` of them good, and ``mean``, the share
    that the level above expects.
    """
    chance = mean * (1 - mean)
    excess, room = level.agg(
        F.sum(F.col("n") * (F.col("good") / F.col("n") - mean) ** 2 - chance), F.sum((F.col("n") - 1) * chance)
    ).first()
    correlation = excess / room if room else 0.0
    return min(max(1 / max(correlation, 1e-9) - 1, 1.0), 1000.0)


def host_reputation(hosts: DataFrame, outcomes: DataFrame, z: float = 2.0) -> DataFrame:
    """(host, good_share, good_low, good_high) for each distinct ``host`` of ``hosts``.

    ``outcomes`` has a ``host`` and ``good`` (1 or 0) for each labelled page;
    other rows are left out. The bounds lie ``z`` posterior deviations from
    the share. Hosts without labelled pages get what their domain or suffix
    suggests; without any labels the share is one half.
    """
    domain, suffix = registered_domain(F.col("host"))
    per_host = staged(
        outcomes.where("good in (0, 1) and host is not null")
        .groupBy("host")
        .agg(F.count("*").alias("n"), F.sum("good").alias("good"))
        .select("host", domain.alias("domain"), suffix.alias("suffix"), "n", "good"),
        "url-hosts",
    )
    total, good = per_host.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("good"), F.lit(0))).first()
    overall = F.lit((good + 1) / (total + 2))

    def level(key: str, *more: str) -> DataFrame:
        return per_host.groupBy(key, *more).agg(F.sum("n").alias("n"), F.sum("good").alias("good"))

    def shrunk(rows: DataFrame, mean: Column, name: str) -> tuple[DataFrame, float]:
        weight = _prior_weight(rows, mean)
        share = (F.col("good") + weight * mean) / (F.col("n") + weight)
        return rows.withColumn(name, share).drop("n", "good"), weight

    suffixes, _ = shrunk(level("suffix"), overall, "suffix_share")
    from_suffix = F.coalesce("suffix_share", overall)
    domains, _ = shrunk(level("domain", "suffix").join(suffixes, "suffix", "left"), from_suffix, "domain_share")
    domains = domains.select("domain", "domain_share")
    from_domain = F.coalesce("domain_share", "suffix_share", overall)
    weight = _prior_weight(per_host.join(domains, "domain", "left").withColumn("suffix_share", overall), from_domain)

    good = F.coalesce("good", F.lit(0)) + weight * from_domain
    n = F.coalesce("n", F.lit(0)) + weight
    share = good / n
    spread = z * F.sqrt(share * (1 - share) / (n + 1))
    return (
        hosts.select("host")
        .distinct()
        .select("host", domain.alias("domain"), suffix.alias("suffix"))
        .join(per_host.select("host", "n", "good"), "host", "left")
        .join(domains, "domain", "left")
        .join(suffixes, "suffix", "left")
        .select(
            "host",
            share.alias("good_share"),
            F.greatest(F.lit(0.0), share - spread).alias("good_low"),
            F.least(F.lit(1.0), share + spread).alias("good_high"),
        )
    )


def judge_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[tuple[str, str]] = (),
    url: str = "url",
    min_good: float = 0.5,
) -> DataFrame:
    """One row per page: ``page`` (its columns as a struct), host, path, rule, verdict, good_share.

    The longest fitting rule decides. Without one, a host is blocked if its
    share of good pages is below ``min_good`` even at the upper bound of its
    posterior. Urls without a host are judged by the overall share. Pages may
    have columns of any name, and repeated pages are judged alike.
    """
    host, path = split_url(F.col(url))
    parts = pages.select(F.struct("*").alias("page"), host.alias("host"), path.alias("path"))
    # Stored, so that the join with it can be split at a host with very many pages.
    known = staged(host_reputation(parts, outcomes), "url-reputation")
    rule, decided = matching_rule(F.col("host"), F.col("path"), rules)
    judged = F.when(F.col("good_high") < min_good, BLOCK).otherwise(ALLOW)
    return parts.join(known, "host", "left").select(
        "page", "host", "path", rule.alias("rule"), F.coalesce(decided, judged).alias("verdict"), "good_share"
    )


def allowed_pages(pages: DataFrame, outcomes: DataFrame, **settings) -> DataFrame:
    """The pages whose url ``judge_urls`` allows, with their own columns."""
    return judge_urls(pages, outcomes, **settings).where(F.col("verdict") == ALLOW).select("page.*")
