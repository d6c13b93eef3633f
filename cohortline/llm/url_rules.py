"""URL filtering with pattern rules indexed by their rarest literal token.

A pattern is a host, optionally followed by a path: ``example.net/en/``. It matches that host and
all its subdomains if the pattern's path is a prefix of the URL's path. ``*`` matches any text
within the host or the path, and ``^`` matches a token boundary, so ``*^casino^*`` matches
``my-casino.example`` but not ``casinos.example``. Tokens are runs of ASCII letters and digits.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    inline,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    struct,
    substring_index,
    when,
    zeroifnull,
)

from cohortline.llm.corpus import lower_ascii, fill_null_text
from cohortline.llm.grouping import join_lookup, aggregate_by_key
from cohortline.operators.joins import KeySet
from cohortline.sources.scratch import snapshot

ALLOW, BLOCK = "allow", "block"

_TOKEN_PATTERN = "[A-Za-z0-9]+"
_WHOLE_TOKEN_PATTERN = r"(?<![A-Za-z0-9*])[A-Za-z0-9]++(?!\*)"
_TOKEN_BOUNDARY = "(?:(?<![A-Za-z0-9])|(?![A-Za-z0-9]))"
# Added to every URL's tokens and used as the index key for patterns with no complete token.
_CATCH_ALL_TOKEN = ""


class UrlRule(NamedTuple):
    """A URL pattern and its verdict. Higher-priority rules take precedence."""

    pattern: str
    verdict: str
    priority: int = 0


def create_rule_table(spark: SparkSession, rules: Iterable[UrlRule]) -> DataFrame:
    """Create a DataFrame from a short list of rules. Prefer reading long lists from files."""
    rows = array(*(struct(*map(lit, rule)) for rule in rules))
    typed_rows = rows.cast(
        "array<struct<pattern: string, verdict: string, priority: int>>"
    )
    return spark.range(1, numPartitions=1).select(inline(typed_rows))


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return lower_ascii(regexp_extract(url, "://([^/?#]*)", 1))


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(url, "://[^/?#]*([^?#]*)", 1)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Match ``url`` against the rules, adding ``host``, ``path``, ``pattern`` and ``verdict``.

    ``rules`` has the columns of :class:`UrlRule` and may be of any size. Matching rules are ranked
    by highest priority, then longest pattern, then block over allow. If no rule matches, the
    pattern is null and the verdict is ``default``. A null URL, or one without ``://``, has an
    empty host and path. Rules with a null pattern or verdict are ignored.
    """
    host = extract_host(fill_null_text("url"))
    path = extract_path(fill_null_text("url"))
    target = concat(host, path)
    targets = pages.select(target.alias("target")).distinct()
    matches = find_candidate_rules(targets, rules).where(
        regexp_like("target", col("regex"))
    )
    rank = struct("priority", length("pattern"), "verdict", "pattern")
    best_matches = aggregate_by_key(matches, "target", F.max(rank)).drop("rows")
    return join_lookup(pages, target, best_matches, "pattern").withColumns(
        {
            "host": host,
            "path": path,
            "pattern": col("pattern.pattern"),
            "verdict": coalesce("pattern.verdict", lit(default)),
        }
    )


def find_candidate_rules(targets: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each ``target`` (host and path) to the rules indexed by one of its tokens."""
    tokens = targets.select(
        "target", explode(_extract_tokens(col("target"), _TOKEN_PATTERN)).alias("token")
    )
    index = index_rules(rules, tokens)
    indexed_tokens = KeySet.of(index.select("token"))
    if indexed_tokens.fits:
        return tokens.join(broadcast(index), "token")
    return indexed_tokens.narrow(tokens).join(index, "token")


def index_rules(rules: DataFrame, tokens: DataFrame) -> DataFrame:
    """Deduplicate the rules and add each one's ``regex`` and its rarest ``token`` in ``tokens``.

    A token is eligible only if every matching URL must contain it as a complete token. This
    excludes tokens next to a wildcard or at the end of the path prefix.
    """
    host = lower_ascii(substring_index("pattern", "/", 1))
    path = regexp_extract("pattern", "(?s)/.*", 0)
    regex = concat(
        lit(r"(?s)\A(?:[^/]*\.)?"),
        _pattern_to_regex(host, "[^/]*"),
        lit("(?![^/])"),
        _pattern_to_regex(path),
    )
    expanded_pattern = concat(
        host, when(path != "", concat(path, lit("*"))).otherwise("")
    )
    rule_tokens = rules.dropna(subset=["pattern", "verdict"]).select(
        "pattern",
        "verdict",
        zeroifnull("priority").alias("priority"),
        regex.alias("regex"),
        explode(_extract_tokens(expanded_pattern, _WHOLE_TOKEN_PATTERN)).alias("token"),
    )
    frequencies = aggregate_by_key(
        KeySet.of(rule_tokens.select("token")).narrow(tokens), "token"
    )
    token_rank = struct(zeroifnull("rows"), -length("token"), "token")
    index = (
        rule_tokens.join(frequencies, "token", "left")
        .groupBy(*UrlRule._fields, "regex")
        .agg(F.min(token_rank)["token"].alias("token"))
    )
    return snapshot(index, "url_rules")


def _extract_tokens(text: Column, token_pattern: str) -> Column:
    return array_union(
        regexp_extract_all(text, lit(token_pattern), 0), array(lit(_CATCH_ALL_TOKEN))
    )


def _pattern_to_regex(pattern: Column, wildcard: str = ".*") -> Column:
    escaped = regexp_replace(pattern, r"[\p{Punct}&&[^*^]]", r"\\$0")
    with_boundaries = replace(escaped, lit("^"), lit(_TOKEN_BOUNDARY))
    return replace(with_boundaries, lit("*"), lit(wildcard))
