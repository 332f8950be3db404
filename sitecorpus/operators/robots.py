"""Parse ``robots.txt`` rules (RFC 9309) and evaluate URLs against them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecorpus.functions.text import WHITESPACE, strip
from sitecorpus.functions.urls import ORIGIN, request_target, url_origin
from sitecorpus.runtime.bloom import apply_bloom_filter
from sitecorpus.runtime.skew import is_broadcastable, lookup_join
from sitecorpus.runtime.staging import stage, stage_with_totals

AGENT_SETTING = "spark.sitecorpus.agent"
DEFAULT_AGENT = "sitebot"
IS_ROBOTS_FILE = (
    rf"(contains(url, '/robots.txt') AND url RLIKE r'{ORIGIN}/robots\.txt(#|\z)')"
)

MAX_INLINE_RULES = 32
"""Maximum number of rules per origin to scan linearly for each URL. Larger rule sets use a prefix lookup."""

_INLINE_WHITESPACE_PATTERN = rf"[{WHITESPACE}&&[^\r\n]]*+"
_DIRECTIVE_PATTERN = rf"(?i)(?<![^\r\n]){_INLINE_WHITESPACE_PATTERN}(user-agent|allow|disallow){_INLINE_WHITESPACE_PATTERN}:([^#\r\n]*)"

# Convert a wildcard pattern to a regex. Atomic groups match every segment but the last at its earliest position and
# never retry it, so a malicious pattern with many wildcards cannot cause catastrophic backtracking.
_RULE_REGEX_SQL = r"""
    concat(r'(?s)\A(?>', regexp_replace(
        regexp_replace(regexp_replace(pattern, r'\$\z', ''), r'[\p{Punct}&&[^*]]', r'\\$0'), '[*]+', ')(?>.*?'
    ), IF(endswith(pattern, '$'), r'\z)', ')'))"""

# The highest-precedence rule sorts first. A rule's prefix is the literal text that a target must start with.
_RULE_STRUCT_SQL = f"""struct(
    -length(pattern) AS brevity, NOT is_allow AS blocks, pattern,
    substring_index(regexp_replace(pattern, r'\\$\\z', ''), '*', 1) AS prefix,
    octet_length(translate(pattern, '*$', '')) AS least_bytes,
    IF(pattern RLIKE '[*$]', {_RULE_REGEX_SQL}, NULL) AS expression)"""
_FIRST_MATCH_SQL = """get(filter(rules, rule -> startswith(target, rule.prefix) AND octet_length(target) >= rule.least_bytes
    AND (rule.expression IS NULL OR regexp_like(target, rule.expression))), 0)"""


def get_user_agent(spark: SparkSession) -> str:
    return spark.conf.get(AGENT_SETTING, DEFAULT_AGENT)


def robots_rules(responses: DataFrame) -> DataFrame:
    """Extract the crawler's distinct ``(origin, is_allow, pattern)`` rules from each origin's first robots file.

    The user agent comes from the session's `AGENT_SETTING`. All windows and aggregations are scoped to one file, so
    they reuse the shuffle that selects the file.
    """
    user_agent = get_user_agent(responses.sparkSession)
    first_files = (
        responses.filter(IS_ROBOTS_FILE)
        .groupBy(url_origin("url").alias("origin"))
        .agg(
            F.expr(
                "min_by(IF(status BETWEEN 200 AND 299, body, NULL), fetch_id) AS body"
            )
        )
    )
    lines = first_files.selectExpr(
        "origin",
        f"posexplode(regexp_extract_all(body, r'{_DIRECTIVE_PATTERN}', 0)) AS (line_no, line)",
    )
    value = strip(F.expr("substr(line, instr(line, ':') + 1)"))
    directives = lines.withColumns(
        {
            "is_agent": F.expr(r"line RLIKE r'(?i)\A\W*user-agent'"),
            "is_allow": F.expr(r"line RLIKE r'(?i)\A\W*allow'"),
            "pattern": value,
            "names_agent": value.rlike(rf"(?i)\A\Q{user_agent}\E\z"),
        }
    )
    file_window = "PARTITION BY origin ORDER BY line_no"
    priority_sql = "CASE WHEN is_agent AND names_agent THEN 2 WHEN is_agent AND pattern = '*' THEN 1 END"
    return (
        directives.selectExpr(
            "*",
            f"is_agent AND NOT lag(is_agent, 1, false) OVER ({file_window}) AS opens_group",
        )
        .selectExpr("*", f"sum(int(opens_group)) OVER ({file_window}) AS group_no")
        .selectExpr(
            "*",
            f"max({priority_sql}) OVER (PARTITION BY origin, group_no) = max({priority_sql}) OVER (PARTITION BY origin) AS binds",
        )
        .filter("binds AND NOT is_agent AND pattern != ''")
        .select("origin", "is_allow", "pattern")
        .distinct()
    )


def with_robots_verdict(df: DataFrame, rules: DataFrame, split_by: str) -> DataFrame:
    """Add ``allowed`` and ``deciding_pattern`` for the ``url`` column. The longest match applies; ties go to allow.

    Each origin's rules are joined as one array in precedence order, so a URL matches a single row. Origins with more
    than `MAX_INLINE_RULES` rules use `match_rules_by_prefix`, which scans ``df`` a second time.
    """
    rule_lists, totals = stage_with_totals(
        group_rules_by_origin(rules), long=f"count_if(size(rules) > {MAX_INLINE_RULES})"
    )
    target = request_target("url")
    non_exempt_target = F.when(
        F.substring_index(target, "?", 1) != "/robots.txt", target
    )
    keyed = df.withColumns({"origin": url_origin("url"), "target": non_exempt_target})
    evaluated = lookup_join(
        keyed,
        rule_lists.filter(f"size(rules) <= {MAX_INLINE_RULES}"),
        ["origin"],
        "left",
        split_by=split_by,
    )
    evaluated = evaluated.withColumn("decider", F.expr(_FIRST_MATCH_SQL)).drop("rules")
    if totals["long"]:
        candidates = match_rules_by_prefix(
            keyed, rule_lists.filter(f"size(rules) > {MAX_INLINE_RULES}"), split_by
        )
        best_matches = candidates.groupBy("origin", "target").agg(
            F.expr(f"min({_FIRST_MATCH_SQL}) AS found")
        )
        evaluated = lookup_join(
            evaluated,
            stage(best_matches),
            ["origin", "target"],
            "left",
            split_by=split_by,
        )
        evaluated = evaluated.withColumn("decider", F.coalesce("decider", "found"))
    verdict_exprs = (
        "NOT coalesce(decider.blocks, false) AS allowed",
        "decider.pattern AS deciding_pattern",
    )
    return evaluated.selectExpr(*df.columns, *verdict_exprs)


def group_rules_by_origin(rules: DataFrame) -> DataFrame:
    """Collect the ``rules`` of each ``origin`` in precedence order. Each array is bounded by the size of one file."""
    return rules.groupBy("origin").agg(
        F.expr(f"sort_array(collect_list({_RULE_STRUCT_SQL})) AS rules")
    )


def match_rules_by_prefix(
    targets: DataFrame, rule_lists: DataFrame, split_by: str
) -> DataFrame:
    """Join each distinct ``origin`` and ``target`` to the ``rules`` whose literal prefix the target starts with.

    The staged output of `group_rules_by_origin` is indexed by prefix. A target is truncated to each prefix length used
    by its origin and looked up once per length, so the cost scales with URL length rather than the number of rules.
    """
    rules = rule_lists.selectExpr("origin", "explode(rules) AS rule")
    prefix_index = stage(
        rules.groupBy("origin", "rule.prefix").agg(
            F.expr("sort_array(collect_list(rule)) AS rules")
        )
    )
    prefix_lengths = stage(
        rule_lists.selectExpr(
            "origin",
            "array_distinct(transform(rules, it -> length(it.prefix))) AS lengths",
        )
    )
    matched_targets = lookup_join(
        targets, prefix_lengths.select("origin"), ["origin"], "inner", split_by=split_by
    )
    matched_targets = stage(matched_targets.select("origin", "target").distinct())
    prefixes_sql = "transform(filter(lengths, cut -> cut <= length(target)), cut -> left(target, cut))"
    probes = lookup_join(
        matched_targets, prefix_lengths, ["origin"], "inner", split_by="target"
    )
    probes = probes.selectExpr("origin", "target", f"explode({prefixes_sql}) AS prefix")
    # Most prefixes match no rule, so filter them out before the shuffle.
    probes = (
        probes
        if is_broadcastable(prefix_index)
        else apply_bloom_filter(probes, prefix_index, "origin", "prefix")
    )
    return lookup_join(
        probes, prefix_index, ["origin", "prefix"], "inner", split_by="target"
    )


def count_rule_decisions(responses: DataFrame) -> DataFrame:
    """For each rule from `robots_rules`, count the logged responses for which it is the deciding rule."""
    rules = stage(robots_rules(responses))
    verdicts = with_robots_verdict(
        responses.select("fetch_id", "url"), rules, "fetch_id"
    )
    decision_counts = verdicts.groupBy(
        url_origin("url"), "allowed", "deciding_pattern"
    ).count()
    return rules.join(
        decision_counts.toDF(*rules.columns, "decided_count"), rules.columns, "left"
    ).fillna(0)
