"""Classify URLs against allowlists and blocklists of any size, without a cross join of rules and URLs.

A rule can only match a URL that contains all its literal tokens. Each rule is indexed by the token that occurs in the
fewest URLs. URLs are joined to this index by token, and only the candidate rules have their regexes evaluated. A rule
without a complete token, such as ``*casino*``, is indexed by its rarest token fragment (character n-gram) instead.

Rules are DataFrames created by `build_site_rules` and `build_pattern_rules` and combined with ``union``. They are
matched against a URL's *address*: its host, path and query, excluding the scheme and fragment.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitecorpus.llm.inputs import unique_column_name
from sitecorpus.runtime.skew import lookup_join, prefilter
from sitecorpus.runtime.staging import scratch_scope, stage, stage_with_totals

VERDICTS = ("allow", "block")

FRAGMENT_LENGTH = 3
"""Length of token fragments. Rules without a literal run this long use shorter fragments."""

_ALNUM = "A-Za-z0-9"
_BOUNDARY = f"(?>(?<![{_ALNUM}])|(?![{_ALNUM}]))"
_ANY_SUBDOMAIN = r"(?:[^/?]*?\.)??"
_URL = "://([^/?#]*)([^?#]*)([^#]*)"


def _ascii_lower_sql(text: str) -> str:
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


def _regex_escape_sql(text: str, but: str = "") -> str:
    return rf"regexp_replace({text}, r'[\p{{Punct}}&&[^ {but}]]', r'\\$0')"


def _tokens_sql(text: str) -> str:
    return (
        f"array_distinct(regexp_extract_all({_ascii_lower_sql(text)}, '[a-z0-9]+', 0))"
    )


def _fragments_sql(tokens: str, length: int | str) -> str:
    """Build SQL for the distinct character n-grams of ``tokens``, prefixed with ``*`` to distinguish them from tokens."""
    ngrams_sql = f"regexp_extract_all(array_join({tokens}, ' '), concat('(?=([a-z0-9]{{', {length}, '}}))'), 1)"
    return f"transform(array_distinct({ngrams_sql}), piece -> concat('*', piece))"


def build_site_rules(sites: DataFrame, priority: int = 1) -> DataFrame:
    """Build rules from ``host``, ``path`` and ``verdict``, naming each by its concatenated host and path.

    A rule matches its host and all subdomains case-insensitively, with ``path`` as a case-sensitive path prefix. A null
    path is treated as empty and matches every page. Rows with no host or a ``?`` in the path can never match and are
    dropped.
    """
    regex_sql = rf"concat(r'(?s)\A{_ANY_SUBDOMAIN}', {_regex_escape_sql('host')}, '(?![^/?])', {_regex_escape_sql('path')})"
    return (
        sites.selectExpr(
            f"{_ascii_lower_sql('host')} AS host",
            "coalesce(path, '') AS path",
            "verdict",
        )
        .filter(r"host RLIKE r'\A[^/?]+\z' AND NOT contains(path, '?')")
        .selectExpr(
            "concat(host, path) AS rule",
            "verdict",
            f"{priority} AS priority",
            "false AS host_only",
            f"{regex_sql} AS expression",
            "concat(host, ' ', path, '*') AS outline",
        )
    )


def build_pattern_rules(
    patterns: DataFrame, priority: int = 0, host_only: bool = False
) -> DataFrame:
    """Build rules from ``pattern`` and ``verdict`` that match anywhere in an address, or its host if ``host_only``.

    Matching is ASCII case-insensitive. ``*`` matches any sequence of characters and ``^`` matches a token boundary,
    where a token is a run of ASCII letters and digits. A leading ``||`` anchors the pattern to the start of the host or
    one of its labels, and a leading or trailing ``|`` anchors it to the start or end. All other characters are literal.
    Null and empty patterns are dropped.
    """
    # Wrap each segment between wildcards in an atomic group to prevent catastrophic backtracking.
    segments_sql = f"replace(regexp_replace({_regex_escape_sql('body', but='*^')}, '[*]+', ')(?>.*?'), '^', '{_BOUNDARY}')"
    prefix_sql = f"CASE opening WHEN '||' THEN r'{_ANY_SUBDOMAIN}' WHEN '|' THEN '' ELSE '.*?' END"
    return (
        patterns.filter("pattern != ''")
        .selectExpr(
            "pattern", "verdict", r"regexp_extract(pattern, r'\A\|{0,2}', 0) AS opening"
        )
        .selectExpr("*", "pattern != opening AND endswith(pattern, '|') AS closed")
        .selectExpr("*", r"regexp_replace(pattern, r'\A\|\|?|\|\z', '') AS body")
        .selectExpr(
            "pattern AS rule",
            "verdict",
            f"{priority} AS priority",
            f"{host_only} AS host_only",
            rf"concat(r'(?is)\A(?>', {prefix_sql}, {segments_sql}, IF(closed, r'\z)', ')')) AS expression",
            "concat(IF(opening = '', '*', ''), body, IF(closed, '', '*')) AS outline",
        )
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the best matching ``rule``, its ``priority`` and the ``verdict``.

    Matching rules are ranked by highest priority, then longest rule, then block before allow, then lexicographic order.
    Unmatched URLs get the ``default`` verdict. A verdict that is not in `VERDICTS` raises ``ValueError``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, includes the port and is ASCII-lowercased.
    Null URLs and URLs without ``://`` have an empty host and path. URLs are never truncated. Every row is classified,
    including duplicates, and empty input produces no rows. Rules are deduplicated. Other columns pass through unless
    overwritten by an output column of the same name.
    """
    if default not in VERDICTS:
        raise ValueError(f"Unknown verdict: {default}")
    host, path, query = (
        f"coalesce(regexp_extract(url, '{_URL}', {group}), '')" for group in (1, 2, 3)
    )
    address_col = unique_column_name(pages, "address")
    best_rule_col = unique_column_name(pages, "winner")
    parsed = pages.withColumns(
        {"host": F.expr(_ascii_lower_sql(host)), "path": F.expr(path)}
    )
    parsed = parsed.withColumn(address_col, F.expr(f"concat(host, path, {query})"))
    with scratch_scope(pages.sparkSession) as keep:
        matches = find_candidate_rules(
            stage(parsed.select(address_col).toDF("address").distinct()), rules
        ).filter(
            "regexp_like(IF(host_only, regexp_extract(address, '[^/?]*', 0), address), expression)"
        )
        best_rule_sql = "min(struct(-priority AS rank, -length(rule) AS brevity, verdict = 'allow' AS allows, rule, verdict))"
        best_rules = keep(
            matches.groupBy("address")
            .agg(F.expr(best_rule_sql))
            .toDF(address_col, best_rule_col)
        )
    result_columns = {
        "rule": F.col(best_rule_col)["rule"],
        "priority": -F.col(best_rule_col)["rank"],
        "verdict": F.coalesce(F.col(best_rule_col)["verdict"], F.lit(default)),
    }
    joined = lookup_join(
        parsed, best_rules, [address_col], "left", split_by="string(struct(*))"
    )
    return joined.withColumns(result_columns).drop(address_col, best_rule_col)


def find_candidate_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each ``address`` in a staged DataFrame to the rules indexed by one of its tokens or fragments."""
    whole_tokens_sql = f"array_distinct(regexp_extract_all({_ascii_lower_sql('outline')}, '(?<![a-z0-9*])[a-z0-9]++(?![*])', 0))"
    fragment_length_sql = f"least({FRAGMENT_LENGTH}, coalesce(array_max(transform(runs, run -> length(run))), 0))"
    tokenized_rules, totals = stage_with_totals(
        rules.distinct()
        .selectExpr(
            "* EXCEPT (outline)",
            f"{whole_tokens_sql} AS whole",
            f"{_tokens_sql('outline')} AS runs",
        )
        .selectExpr(
            "*", f"IF(size(whole) = 0, {fragment_length_sql}, NULL) AS fragment"
        )
        .withColumn(
            "tokens",
            F.expr(f"IF(size(whole) = 0, {_fragments_sql('runs', 'fragment')}, whole)"),
        )
        .drop("whole", "runs"),
        fragments="collect_set(fragment)",
        unknown=f"min(IF(verdict IN {VERDICTS}, NULL, coalesce(verdict, 'null')))",
    )
    if totals["unknown"] is not None:
        raise ValueError(f"Unknown verdict: {totals['unknown']}")
    address_tokens = _explode_address_tokens(addresses, totals["fragments"])
    index = stage(
        _index_by_rarest_token(tokenized_rules.drop("fragment"), address_tokens)
    )
    return lookup_join(address_tokens, index, ["token"], "inner", split_by="address")


def _explode_address_tokens(
    addresses: DataFrame, fragment_lengths: Sequence[int]
) -> DataFrame:
    array_exprs = [
        "tokens",
        *(_fragments_sql("tokens", length) for length in fragment_lengths),
    ]
    tokenized = addresses.selectExpr("address", f"{_tokens_sql('address')} AS tokens")
    return tokenized.selectExpr(
        "address", f"explode(concat({', '.join(array_exprs)})) AS token"
    )


def _index_by_rarest_token(rules: DataFrame, address_tokens: DataFrame) -> DataFrame:
    """Key each rule by the ``token`` in its ``tokens`` that occurs in the fewest addresses."""
    rule_tokens = rules.selectExpr("* EXCEPT (tokens)", "explode(tokens) AS token")
    token_counts = (
        prefilter(address_tokens, rule_tokens, "token")
        .groupBy("token")
        .agg(F.expr("count(*) AS holders"))
    )
    return (
        lookup_join(
            rule_tokens, stage(token_counts), ["token"], "left", split_by="rule"
        )
        .groupBy(*rules.drop("tokens").columns)
        .agg(F.expr("min(struct(coalesce(holders, 0), token)).token AS token"))
    )
