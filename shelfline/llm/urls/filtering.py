"""Allow or block pages by URL."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from shelfline.llm.support.frames import join_lookup_table, stored
from shelfline.llm.urls.parts import (
    COMPOUND_SUFFIXES,
    extract_host,
    extract_path,
    normalize_host,
)
from shelfline.llm.urls.reputation import compute_host_reputation

ALLOW, BLOCK = "allow", "block"


def evaluate_urls(
    pages: DataFrame,
    labelled_pages: DataFrame,
    rules: Mapping[str, str] | None = None,
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    compound_suffixes: Collection[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Return each page's `page_id`, `host`, `path`, matching `rule`, `verdict`, `bad_rate` and `bad_rate_bound`.

    `rules` maps a host and path prefix, such as `example.org/es/`, to "allow" or "block". A rule also applies to
    subdomains. The longest matching rule takes precedence, with ties broken by the longer host. A page with no
    matching rule is blocked if its host's bad rate, estimated by `compute_host_reputation` from `labelled_pages`,
    exceeds `max_bad_rate` at the given `confidence`. A host without labels is scored from its domain and suffix.

    A URL that is null or lacks `://` has an empty host and path and no reputation, and is allowed. Duplicate rows
    and null `page_id` values are preserved, and other columns are ignored. Empty input produces empty output.
    """
    if not set((rules or {}).values()) <= {ALLOW, BLOCK}:
        raise ValueError('A rule must say "allow" or "block".')
    all_urls = labelled_pages.select("url", "bad").unionByName(
        pages.select("url"), allowMissingColumns=True
    )
    rate_columns = (
        F.round(name, 6).alias(name) for name in ("bad_rate", "bad_rate_bound")
    )
    reputation = stored(
        compute_host_reputation(all_urls, confidence, compound_suffixes).select(
            "site", *rate_columns
        )
    )

    urls = pages.select(
        "page_id",
        extract_host(col("url")).alias("host"),
        extract_path(col("url")).alias("path"),
    )
    urls = urls.withColumns(
        {"site": normalize_host(col("host")), "fit": _longest_prefix_match(rules or {})}
    )
    reputation_verdict = when(col("bad_rate_bound") > max_bad_rate, BLOCK).otherwise(
        ALLOW
    )
    return join_lookup_table(urls, reputation, ["site"], "left").select(
        "page_id",
        "host",
        "path",
        "fit.rule",
        coalesce("fit.verdict", reputation_verdict).alias("verdict"),
        "bad_rate",
        "bad_rate_bound",
    )


def _longest_prefix_match(rules: Mapping[str, str]) -> Column:
    matches = []
    for rule in sorted(
        rules, key=lambda rule: (-len(rule), -len(rule.partition("/")[0]))
    ):
        host, slash, path = rule.partition("/")
        host_matches = (col("host") == host) | col("host").endswith(f".{host}")
        rule_struct = struct(lit(rule).alias("rule"), lit(rules[rule]).alias("verdict"))
        matches.append(
            when(host_matches & col("path").startswith(slash + path), rule_struct)
        )
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))
