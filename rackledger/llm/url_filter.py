"""URL-based filtering of crawled pages, using only native Spark expressions.

A *rule* is a host plus a path prefix, such as ``example.net/en/``, with the verdict ``allow`` or ``block``. Rules
classify the pages they match. They also seed the link graph, whose per-host scores classify all remaining pages.
"""

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rackledger.llm.joins import lookup_join, split_by_keys
from rackledger.llm.link_graph import SIGNALS, compute_host_reputation
from rackledger.llm.staging import staged

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*+)([^?#]*+)"
# Captures anchor attributes. Comments, scripts and styles match with an empty capture, so anchors in them are skipped.
_ANCHOR_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|(script|style)\b.*?(?:</\1|\z)|a(\s[^>]*+))"
)
_HREF_HOST_PATTERN = r"""(?i)\shref\s*+=\s*+["']?+\s*+(?:https?:)?//([^/?#\s"']++)"""
# Matches the rel values that mark a link as not endorsed by the page.
_NOFOLLOW_PATTERN = r"""(?i)\srel\s*+=\s*+["']?+[\w\s]*\b(?:nofollow|sponsored|ugc)\b"""


def create_rules_df(spark: SparkSession, verdicts: Mapping[str, str]) -> DataFrame:
    """Build a DataFrame of ``rule`` and ``verdict`` from a small mapping. Read large rule lists from a file instead."""
    verdict_map = F.create_map(
        *(F.lit(text) for pair in verdicts.items() for text in pair)
    ).cast("map<string, string>")
    return spark.range(1, numPartitions=1).select(
        F.explode(verdict_map).alias("rule", "verdict")
    )


def classify_pages(
    pages: DataFrame, rules: DataFrame, threshold: float = 0.3, damping: float = 0.85
) -> DataFrame:
    """Classify each row of ``page_id``, ``url`` and ``html`` as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, and the host's ``trust`` and ``distrust`` scores.

    The host spans from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path continues
    up to ``?`` or ``#``. A rule matches its host and all subdomains when the path starts with the rule's prefix. The
    longest match takes precedence, and ``block`` wins ties. Rules with no host or an unknown verdict are ignored.

    A host's trust seed is the fraction of its pages that rules allow, and its distrust seed the fraction they block.
    A host that appears only as a link target is treated as having the single page ``/``. A page with no matching rule
    has a null ``rule`` and is blocked if its host's distrust exceeds its trust by more than ``threshold``; see
    ``compute_host_reputation``.

    A URL that is null or lacks ``://`` has an empty host and path and is allowed. Null HTML yields no links, and long
    HTML is not truncated. Duplicate rows and rows with null or duplicate IDs are classified like any other. Extra
    columns are ignored, and empty input produces empty output.
    """
    urls = staged(
        pages.select(
            "page_id",
            *_parse_host_and_path(),
            F.monotonically_increasing_id().alias("row_no")
        )
    )
    links = staged(extract_host_links(pages))
    host_counts = urls.select("host", F.lit(1).alias("count")).union(
        links.select("target", F.lit(0))
    )
    host_counts = staged(host_counts.groupBy("host").agg(F.sum("count").alias("count")))
    home_pages = host_counts.where("count = 0").select("host", F.lit("/").alias("path"))
    urls_with_rule = staged(
        _with_matching_rule(
            urls.unionByName(home_pages, allowMissingColumns=True), rules
        )
    )

    verdict = F.col("verdict")
    ratios = (F.count_if(verdict == label) / F.count("*") for label in (ALLOW, BLOCK))
    seeds = urls_with_rule.groupBy("host").agg(
        *(ratio.alias(signal) for ratio, signal in zip(ratios, SIGNALS))
    )
    reputation = staged(compute_host_reputation(links, seeds, damping))
    scored = lookup_join(
        urls_with_rule.dropna(subset="row_no"),
        reputation,
        ["host"],
        "left",
        spread="row_no",
        counts=host_counts,
    )
    graph_verdict = F.when(
        F.col("distrust") - F.col("trust") > threshold, BLOCK
    ).otherwise(ALLOW)
    return scored.fillna(0.0, list(SIGNALS)).select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce(verdict, graph_verdict).alias("verdict"),
        *SIGNALS
    )


def drop_blocked_pages(
    pages: DataFrame, rules: DataFrame, threshold: float = 0.3, damping: float = 0.85
) -> DataFrame:
    """Return the rows that ``classify_pages`` allows, with all input columns unchanged."""
    join_keys = ["host", "path"]
    classified = classify_pages(pages, rules, threshold, damping)
    blocked = staged(
        classified.where(F.col("verdict") == BLOCK).groupBy(join_keys).count()
    )
    keyed_pages = pages.select(
        F.struct("*").alias("row"), *_parse_host_and_path(), "page_id"
    )
    _, allowed = split_by_keys(
        keyed_pages,
        blocked.select(join_keys),
        join_keys,
        spread="page_id",
        counts=blocked,
    )
    return allowed.select("row.*")


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return distinct ``source`` to ``target`` edges between hosts, excluding nofollow, sponsored and UGC links."""
    host, _ = _parse_host_and_path()
    anchors = F.regexp_extract_all(
        F.col("html").cast("string"), F.lit(_ANCHOR_PATTERN), 2
    )
    return (
        pages.select(host.alias("source"), F.explode_outer(anchors).alias("anchor"))
        .where(~F.col("anchor").rlike(_NOFOLLOW_PATTERN))
        .select(
            "source",
            _lower_ascii(F.regexp_extract("anchor", _HREF_HOST_PATTERN, 1)).alias(
                "target"
            ),
        )
        .where("source != '' AND target NOT IN ('', source)")
        .distinct()
    )


def _with_matching_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the highest-priority ``rule`` matching ``host`` and ``path``, and its ``verdict``. Rows must be distinct.

    A blocklist may contain millions of paths for one host, so comparing a URL with every rule for its domains is too
    expensive. Instead, the path is truncated to each prefix length in those rules and the prefixes are equi-joined.
    """
    domain = _lower_ascii(F.substring_index("rule", "/", 1)).alias("domain")
    prefix = F.regexp_extract("rule", "(?s)/.*", 0).alias("prefix")
    valid_rules = rules.where(
        F.col("verdict").isin(ALLOW, BLOCK) & F.col("rule").rlike("^[^/]")
    )
    priority = F.struct(F.length("rule"), "verdict", "rule")
    rules = staged(
        valid_rules.groupBy(domain, prefix).agg(F.max(priority).alias("fit"))
    )
    prefix_lengths = staged(
        rules.select("domain", F.length("prefix").alias("length")).distinct()
    )

    # A host may have thousands of labels, so cap the expansion at the largest label count of any rule.
    max_labels = (
        prefix_lengths.agg(F.max(_count_domain_labels("domain"))).first()[0] or 1
    )
    depths = F.sequence(
        F.lit(1), F.least(_count_domain_labels("host"), F.lit(max_labels))
    )
    domains = urls.select(
        "*",
        F.xxhash64("host", "row_no").alias("spread"),
        F.explode(depths).alias("depth"),
    )
    domains = domains.withColumn("domain", F.expr("substring_index(host, '.', -depth)"))
    prefixes = lookup_join(domains, prefix_lengths, ["domain"], spread="spread").where(
        "length <= length(path)"
    )
    prefixes = prefixes.withColumn("prefix", F.left("path", "length"))
    matches = lookup_join(
        prefixes, rules, ["domain", "prefix"], spread="spread"
    ).select(*urls.columns, "fit")
    candidates = urls.unionByName(matches, allowMissingColumns=True).groupBy(
        urls.columns
    )
    return candidates.agg(F.max("fit").alias("fit")).select(
        *urls.columns, "fit.rule", "fit.verdict"
    )


def _parse_host_and_path() -> tuple[Column, Column]:
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return _lower_ascii(host).alias("host"), path.alias("path")


def _count_domain_labels(host: str) -> Column:
    return F.regexp_count(host, F.lit(r"\.")) + 1


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)
