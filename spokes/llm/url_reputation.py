"""Filtering pages by address: given rules first, then what labelled pages say about the host."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokes.llm.quality import judge_quality
from spokes.llm.scratch import stored

#: Verdict and address of each rule. It holds for the host, its subdomains and paths that start so.
RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
#: A host is blocked if its share of good pages lies below this with 95 % probability.
LEAST_GOOD = 0.5
CONFIDENCE_Z = 1.645

#: Names under which countries register domains, so `co.uk` is a suffix as `com` is.
COUNTRY_SECTIONS = ("ac", "co", "com", "edu", "gov", "net", "org")
#: Pages with fewer words than this say nothing about their host.
LEAST_WORDS = 50

_LEVELS = ("suffix", "domain", "host")


def host_of(url: Column) -> Column:
    """The host in small letters (ASCII): after the first `://` up to `/`, `?`, `#` or the end."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, ascii_uppercase, ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def suffix_of(host: Column) -> Column:
    """The part of a host under which domains are registered: its last name, or two as in `co.uk`."""
    return F.regexp_extract(host, rf"(?:^|\.)((?:{'|'.join(COUNTRY_SECTIONS)})\.[a-z]{{2}}|[^.]*)$", 1)


def domain_of(host: Column) -> Column:
    """The registered domain of a host: one name and the suffix."""
    return F.when(suffix_of(host).contains("."), F.substring_index(host, ".", -3)).otherwise(F.substring_index(host, ".", -2))


def _first_fit(host: Column, path: Column, rules: Sequence[tuple[str, str]], part: int) -> Column:
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda rule: len(rule[1])):
        name, slash, start = rule[1].partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        out = F.when(fits, F.lit(rule[part])).otherwise(out)
    return out


def _prior_strength(groups: DataFrame) -> float:
    """How many labelled pages the mean of all groups is worth, from how much their shares differ.

    This is the moment estimate for a beta-binomial distribution, kept between 2 and 1000 pages.
    `groups` has n, good and the expected share `mean` for each group.
    """
    share = F.col("good") / F.col("n")
    row = groups.filter("n > 0").agg(
        F.count("*").alias("groups"), F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("squares"),
        F.sum(F.col("n") * (share - F.col("mean")) ** 2).alias("between"), F.sum(F.col("n") * share * (1 - share)).alias("within"),
    ).first()
    if not row.groups or row.groups < 2 or row.n <= row.groups:
        return 10.0
    between, within = row.between / (row.groups - 1), row.within / (row.n - row.groups)
    typical = (row.n - row.squares / row.n) / (row.groups - 1)
    alike = (between - within) / max(between + (typical - 1) * within, 1e-9)
    return min(max(1 / alike - 1, 2.0), 1000.0) if alike > 0 else 1000.0


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """Reputation of each host from labelled pages: host, n, good_share and good_share_high.

    `outcomes` has a row for each page: host and good (true, false, or null if unlabelled). The
    share of good pages of a suffix is drawn towards that of all pages, the share of a registered
    domain towards its suffix, and the share of a host towards its domain. good_share_high is the
    upper bound of a host's share.
    """
    hosts = outcomes.groupBy("host").agg(F.count("good").alias("n"), F.count_if("good").alias("good"))
    hosts = hosts.withColumns({"suffix": suffix_of(F.col("host")), "domain": domain_of(F.col("host"))})
    hosts = stored(hosts)
    total = hosts.agg(F.sum("n").alias("n"), F.sum("good").alias("good")).first()
    means: DataFrame | None = None
    mean = F.lit(((total.good or 0) + 1) / ((total.n or 0) + 2))
    for level, name in enumerate(_LEVELS):
        above = _LEVELS[level - 1]
        keys = [name] if level == 0 else [name, above]
        groups = hosts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
        groups = groups.withColumn("mean", mean) if means is None else groups.join(means, above)
        groups = stored(groups)
        strength = _prior_strength(groups)
        good, bad = F.col("good") + strength * F.col("mean"), F.col("n") - F.col("good") + strength * (1 - F.col("mean"))
        share = good / (good + bad)
        if name != "host":
            means = groups.select(name, share.alias("mean"))
    high = share + CONFIDENCE_Z * F.sqrt(share * (1 - share) / (good + bad + 1))
    return groups.select("host", "n", share.alias("good_share"), F.least(high, F.lit(1.0)).alias("good_share_high"))


def page_outcomes(pages: DataFrame) -> DataFrame:
    """Whether the text of each page reads like good prose: page_id and good.

    The whole text between the tags is judged, as documents are. good is null for a page of few
    words, such as one with an empty or null html.
    """
    text = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*+>|<!--.*?-->|<[a-z/!?][^<>]*+>", " ")
    judged = judge_quality(pages.select(F.col("page_id").alias("doc_id"), F.replace(text, F.lit("&amp;"), F.lit("&")).alias("text")))
    return judged.select(F.col("doc_id").alias("page_id"), F.when(F.col("n_words") >= LEAST_WORDS, F.col("kept")).alias("good"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """Whether to keep each page: page_id, host, path, rule, verdict and good_share.

    The longest rule that fits decides (of equally long ones, the last given). Elsewhere the host's
    reputation does: it blocks only hosts that are bad beyond doubt. One without labelled pages is
    judged by its domain and suffix.
    `outcomes` says which pages are good (page_id and good), as `page_outcomes` finds them or people
    label them; pages that it lacks are unlabelled, and one with differing outcomes is bad. Without
    a `://`, or with a null url, host and path are empty, and all such pages share one reputation.
    Other columns are ignored.
    """
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"))
    outcomes = outcomes.groupBy("page_id").agg(F.bool_and("good").alias("good"))
    reputation = stored(host_reputation(pages.select("page_id", "host").join(outcomes, "page_id", "left")))
    fitting = pages.withColumns({"rule": _first_fit(F.col("host"), F.col("path"), rules, 1), "given": _first_fit(F.col("host"), F.col("path"), rules, 0)})
    own = F.when(F.col("good_share_high") < LEAST_GOOD, "block").otherwise("allow")
    return fitting.join(reputation, "host", "left").select("page_id", "host", "path", "rule", F.coalesce("given", own).alias("verdict"), "good_share")
