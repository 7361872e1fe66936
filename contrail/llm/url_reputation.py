"""URL filtering by rules and by the reputation of hosts.

Where no rule fits a URL, its host's reputation decides: the share of bad pages among the
labelled ones. Most hosts have few labels, so an empirical-Bayes estimate shrinks each host
towards its registered domain, the domain towards its suffix, and the suffix towards all pages.
How strongly follows from the data: the less the members of a level differ, the more they
borrow. A URL is blocked only if even the lower bound of its host's estimate is too high.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from contrail.llm.frames import ascii_lower, packed, stored

#: (verdict, host, path)
Rule = tuple[str, str, str]

RULES: Sequence[Rule] = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

#: A host is blocked if more than this share of its pages is bad, with a confidence of about 95 %.
BAD_SHARE, DEVIATIONS = 0.5, 1.645
#: Limits of a prior's weight, in pages.
LEAST_WEIGHT, MOST_WEIGHT = 1.0, 10_000.0
#: Second-level names under which countries register domains, as in example.co.uk.
SHARED_SUFFIX = r"^(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}$"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A to Z lower-cased) and path of a URL; both are empty if it is null or has no ://."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), "^[^?#]*", 0)
    return ascii_lower(host), path


def ruling(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of rule and verdict, or null.

    A rule fits its host and all subdomains, where the path starts with the rule's.
    """
    out = F.when(F.lit(False), F.struct(F.lit("").alias("rule"), F.lit("").alias("verdict")))
    for verdict, of_host, start in sorted(rules, key=lambda r: -len(r[1] + r[2])):
        fits = ((host == of_host) | host.endswith("." + of_host)) & path.startswith(start)
        out = out.when(fits, F.struct(F.lit(of_host + start).alias("rule"), F.lit(verdict).alias("verdict")))
    return out


def domain_and_suffix(host: Column) -> tuple[Column, Column]:
    """The registered domain and the public suffix of a host name."""
    two = F.substring_index(host, ".", -2)
    suffix = F.when(two.rlike(SHARED_SUFFIX), two).otherwise(F.substring_index(host, ".", -1))
    labels = F.size(F.split(suffix, r"\."))
    return F.when(labels == 2, F.substring_index(host, ".", -3)).otherwise(two), suffix


def _weight(groups: DataFrame, bad: str, n: str, prior: str) -> float:
    """How many pages a prior counts for, by moments: how much the groups' shares differ beyond chance."""
    share, rows = F.col(bad) / F.col(n), groups.where(F.col(n) > 0)
    chance = F.col(prior) * (1 - F.col(prior))
    beyond, scale = rows.agg(
        F.sum(F.col(n) * (share - F.col(prior)) ** 2 - chance), F.sum((F.col(n) - 1) * chance)
    ).first()
    alike = beyond / scale if beyond and scale and beyond > 0 else 0.0
    return min(max(1 / alike - 1, LEAST_WEIGHT), MOST_WEIGHT) if alike else MOST_WEIGHT


def _shrunk(bad: str, n: str, prior: str, weight: float) -> Column:
    return (F.col(bad) + F.lit(weight) * F.col(prior)) / (F.col(n) + F.lit(weight))


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """For every host the estimated share of bad pages and its lower bound: host, bad_share, bad_at_least.

    `outcomes` has host and bad, null for pages without a label; hosts with no label get
    the estimate of their domain. Counts are summed before the shuffle, so a host with
    most of the pages costs one row for each task.
    """
    domain, suffix = domain_and_suffix(F.col("host"))
    hosts = stored(
        outcomes.groupBy("host").agg(F.count("bad").alias("n"), F.sum(F.coalesce(F.col("bad").cast("long"), F.lit(0))).alias("bad"))
        .withColumn("domain", domain).withColumn("suffix", suffix),
        "hosts",
    )
    total, bad = hosts.agg(F.sum("n"), F.sum("bad")).first()
    overall = ((bad or 0) + 0.5) / ((total or 0) + 1)
    suffixes = hosts.groupBy("suffix").agg(F.sum("n").alias("n_s"), F.sum("bad").alias("bad_s")).withColumn("prior_s", F.lit(overall))
    suffixes = suffixes.select("suffix", _shrunk("bad_s", "n_s", "prior_s", _weight(suffixes, "bad_s", "n_s", "prior_s")).alias("prior_d"))
    domains = hosts.groupBy("suffix", "domain").agg(F.sum("n").alias("n_d"), F.sum("bad").alias("bad_d")).join(suffixes, "suffix")
    domains = domains.select("domain", _shrunk("bad_d", "n_d", "prior_d", _weight(domains, "bad_d", "n_d", "prior_d")).alias("prior_h"))
    hosts = hosts.join(domains, "domain")
    weight = _weight(hosts, "bad", "n", "prior_h")
    share = _shrunk("bad", "n", "prior_h", weight)
    spread = F.sqrt(share * (1 - share) / (F.col("n") + weight + 1))
    return hosts.select("host", share.alias("bad_share"), F.greatest(share - DEVIATIONS * spread, F.lit(0.0)).alias("bad_at_least"))


def judged_urls(pages: DataFrame, labels: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """A verdict for every page: page_id, host, path, rule, verdict, bad_share, bad_at_least.

    `labels` tells for some pages (doc_id is the page's id) whether they are bad: of
    quality 0, or toxic. `rule` is null where no rule fits and the host's reputation
    decides. URLs that are null or have no host share one reputation, that of the empty
    host. Every row of `pages` comes back once; a page with several labels counts each.
    """
    host, path = host_and_path(F.col("url"))
    urls = packed(pages, page_id="page_id", url="url").select("page_id", host.alias("host"), path.alias("path"))
    marks = packed(labels, page_id="doc_id", quality="quality", toxic="toxic").select(
        "page_id", (F.coalesce(F.col("quality") == 0, F.lit(False)) | F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("bad")
    )
    known = host_reputation(urls.join(marks, "page_id", "left"))
    found = urls.join(known, "host").withColumn("ruling", ruling(F.col("host"), F.col("path"), rules))
    own = F.when(F.col("bad_at_least") > BAD_SHARE, "block").otherwise("allow")
    return found.select("page_id", "host", "path", F.col("ruling.rule").alias("rule"), F.coalesce("ruling.verdict", own).alias("verdict"), "bad_share", "bad_at_least")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL may be used, by the rules or by what is known of its host."""
    return judged_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))
