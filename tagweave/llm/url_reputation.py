"""Judging web pages by url rules and by the reputation of their hosts.

Labelled pages give each host a share of bad pages.  Hosts with few labelled
pages borrow from their registered domain, domains from their public suffix,
and suffixes from all pages: the beta-binomial posterior of a level's other
pages is the prior of the level below.  A host is blocked only where the
posterior is sure of it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import broadcast_if_small, read_table, staged

#: Labels below a country code under which names are registered.
SECOND_LEVELS = ("ac", "co", "com", "edu", "go", "gov", "mil", "ne", "net", "nhs", "or", "org", "sch")
#: Bounds of the estimated worth of a prior, in pages.
LEAST_STRENGTH, MOST_STRENGTH = 2.0, 100.0

#: Rules of the page filter as (verdict, host and path prefix).
PAGE_RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
              ("allow", "com/fr/"), ("block", "com/de/"))


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``; A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def public_suffix(suffixes: Sequence[str] | None = None) -> Column:
    """The suffix of ``host`` under which names are registered: the longest of ``suffixes``, else the last label.

    Without a list, country codes have second levels of their own, such as ``gov.uk``.
    """
    last, two = (F.substring_index("host", ".", -k) for k in (1, 2))
    if suffixes is None:
        return F.when(two.rlike(rf"^({'|'.join(SECOND_LEVELS)})\.[a-z]{{2}}\z"), two).otherwise(last)
    tails = [F.substring_index("host", ".", -k) for k in range(max((s.count(".") for s in suffixes), default=0) + 1, 0, -1)]
    return F.coalesce(*[F.when(tail.isin(*suffixes), tail) for tail in tails], last)


def prior_strength(outcomes: DataFrame) -> float:
    """How many pages the prior is worth, from how much more the hosts' shares differ than chance makes them.

    Estimated by moments of the beta-binomial distribution; between
    ``LEAST_STRENGTH`` and ``MOST_STRENGTH``, which also holds where nothing
    can be told.
    """
    pages = F.col("n_bad") + F.col("n_good")
    bad, n, hosts, squares, spread = outcomes.where(pages > 0).agg(
        F.sum("n_bad"), F.sum(pages), F.count("*"), F.sum((pages * pages).cast("double")),
        F.sum(F.col("n_bad") * F.col("n_bad") / pages)).first()
    chance = bad * (n - bad) / n ** 2 if n else 0.0
    room = n - squares / n - (hosts - 1) if n else 0.0
    if chance <= 0 or room <= 0:
        return MOST_STRENGTH
    alike = ((spread - bad ** 2 / n) / chance - (hosts - 1)) / room
    return min(max(1 / alike - 1, LEAST_STRENGTH), MOST_STRENGTH) if alike > 0 else MOST_STRENGTH


def host_reputation(outcomes: DataFrame, hosts: DataFrame, *, strength: float | None = None,
                    suffixes: Sequence[str] | None = None) -> DataFrame:
    """``host, bad_share, bad_low, n_labelled`` for every distinct ``host`` of ``hosts``.

    ``outcomes`` holds ``host, n_bad, n_good``: counts of labelled pages, one
    row per host at most.  A host's prior comes from the other hosts of its
    domain, theirs from the other domains of the suffix, and so on, so that
    each page counts once.  It is worth ``strength`` pages, estimated if not
    given.  ``bad_low`` is the posterior mean less two standard deviations, 0
    at least.  Without any labelled page the share is one half, known of
    nothing, and ``bad_low`` is below it.
    """
    strength = prior_strength(outcomes) if strength is None else strength
    labels = F.size(F.split("suffix", r"\.")) + 1
    known = (hosts.select("host").distinct().join(outcomes, "host", "left").na.fill(0, ["n_bad", "n_good"])
             .withColumn("suffix", public_suffix(suffixes))
             .withColumn("domain", F.call_function("substring_index", F.col("host"), F.lit("."), -labels)))

    def sums(level: str) -> list[Column]:
        return [F.sum("n_bad").alias(f"bad_{level}"), F.sum("n_good").alias(f"good_{level}")]

    # Each level is summed from the one below, so that a common suffix is never gathered by rows.
    domains = known.groupBy("suffix", "domain").agg(*sums("domain"))
    of_suffix = domains.groupBy("suffix").agg(F.sum("bad_domain").alias("bad_suffix"), F.sum("good_domain").alias("good_suffix"))
    bad, good = (count or 0 for count in outcomes.agg(F.sum("n_bad"), F.sum("n_good")).first())

    def others(bad_above: Column, good_above: Column, level: str, prior: Column | None) -> Column:
        """The share of bad pages above a level, without those of the level's own group."""
        n_bad, n_good = bad_above - F.col(f"bad_{level}"), good_above - F.col(f"good_{level}")
        if prior is None:
            return (n_bad + 0.5) / (n_bad + n_good + 1)
        return (n_bad + strength * prior) / (n_bad + n_good + strength)

    of_domain = domains.join(of_suffix, "suffix").select("domain", "bad_domain", "good_domain", others(
        F.col("bad_suffix"), F.col("good_suffix"), "domain", others(F.lit(bad), F.lit(good), "suffix", None)).alias("of_suffix"))
    prior = others(F.col("bad_domain"), F.col("good_domain"), "host", F.col("of_suffix"))
    pages = F.col("bad_host") + F.col("good_host") + strength
    share = (F.col("bad_host") + strength * prior) / pages
    return (known.withColumnsRenamed({"n_bad": "bad_host", "n_good": "good_host"}).join(of_domain, "domain").select(
        "host", share.alias("bad_share"),
        F.greatest(F.lit(0.0), share - 2 * F.sqrt(share * (1 - share) / (pages + 1))).alias("bad_low"),
        (F.col("bad_host") + F.col("good_host")).alias("n_labelled")))


def host_rules(hosts: DataFrame, rules: DataFrame, max_labels: int) -> DataFrame:
    """``host, rules``: the rules of each distinct host and of the domains above it.

    ``rules`` holds ``rule_host, rule_path, rule, verdict``; ``max_labels`` is
    the most labels that a rule's host has.
    """
    above = F.array_distinct(F.transform(F.sequence(F.lit(1), F.lit(max_labels)),
                                                         lambda k: F.call_function("substring_index", F.col("host"), F.lit("."), -k)))
    return (hosts.select("host").distinct().select("host", F.explode(above).alias("rule_host"))
            .join(rules, "rule_host")
            .groupBy("host").agg(F.collect_list(F.struct("rule_path", "rule", "verdict")).alias("rules")))


def judge_pages(pages: DataFrame, rules: Sequence[tuple[str, str]], outcomes: DataFrame | None = None, *,
                block_above: float = 0.5, suffixes: Sequence[str] | None = None) -> DataFrame:
    """``page_id, host, path, rule, verdict, bad_low`` for every row of ``pages``.

    A rule ``(verdict, host/path)`` fits its host and all subdomains if the
    url's path starts with the rule's path; the longest one wins, and of two
    equal ones ``block``.  Other pages get the verdict of their host's
    reputation: ``block`` where ``bad_low`` exceeds ``block_above``.
    ``suffixes`` may list all public suffixes.  ``outcomes`` are labelled pages as ``url, bad``; without them, the pages
    that rules decide are the labelled ones.  A null url or one without
    ``://`` has an empty host and path, repeated rows are kept, other columns
    are ignored, and an empty table gives an empty result.
    """
    spark = pages.sparkSession
    split = [(verdict, rule, *rule.partition("/")[::2]) for verdict, rule in rules]
    table = spark.createDataFrame([(host, "/" + path, rule, verdict) for verdict, rule, host, path in split],
                                  "rule_host string, rule_path string, rule string, verdict string")
    most_labels = max((host.count(".") + 1 for _, _, host, _ in split), default=1)

    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    hosts = staged(urls.groupBy("host").agg(F.count("*").alias("n")), "page-hosts")
    of_host = staged(host_rules(hosts, table, most_labels), "host-rules")
    fitting = F.filter(F.coalesce("rules", F.array().cast(of_host.schema["rules"].dataType)),
                       lambda r: F.col("path").startswith(r["rule_path"]))
    longest = F.array_max(F.transform(fitting, lambda r: F.struct(
        F.length(r["rule"]).alias("length"), r["verdict"].alias("verdict"), r["rule"].alias("rule"))))
    judged = (urls.join(broadcast_if_small(of_host), "host", "left").withColumn("_won", longest)
              .select("page_id", "host", "path", F.col("_won.rule").alias("rule"), F.col("_won.verdict").alias("_ruled")))

    if outcomes is None:
        labelled = judged.where(F.col("_ruled").isNotNull()).select("host", (F.col("_ruled") == "block").alias("bad"))
    else:
        labelled = outcomes.where(F.col("bad").isNotNull()).select(url_host(F.col("url")).alias("host"), "bad")
    counts = labelled.groupBy("host").agg(F.sum(F.col("bad").cast("long")).alias("n_bad"),
                                          F.sum((~F.col("bad")).cast("long")).alias("n_good"))
    reputation = staged(host_reputation(staged(counts, "host-outcomes"), hosts, suffixes=suffixes), "host-reputation")
    by_reputation = F.when(F.col("bad_low") > block_above, "block").otherwise("allow")
    return (judged.join(broadcast_if_small(reputation), "host", "left")
            .select("page_id", "host", "path", "rule", F.coalesce("_ruled", by_reputation).alias("verdict"), "bad_low"))


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """All pages under the page rules, the others by their host's reputation."""
    return judge_pages(read_table(spark, base_dir, "pages"), PAGE_RULES)
