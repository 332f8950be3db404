"""Resolve each request to its final response: the first response, or the end of that response's redirect chain."""

from collections.abc import Sequence
from math import prod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitecorpus.functions.urls import request_key, resolve_url
from sitecorpus.runtime.skew import is_broadcastable, lookup_join
from sitecorpus.runtime.staging import stage, stage_with_totals
from sitecorpus.sources.responses import IS_REDIRECT, IS_SUCCESS_STATUS

_HOP_FACTORS = (5, 4)
MAX_HOPS = prod(_HOP_FACTORS)

RESPONSE_STATE_SQL = f"CASE WHEN {IS_REDIRECT} THEN 'redirect' WHEN {IS_SUCCESS_STATUS} THEN 'reached' ELSE 'failed' END"


def follow_chains(hops: DataFrame, scope_cols: Sequence[str] = ()) -> DataFrame:
    """Extend single hops to chains of at most `MAX_HOPS`, and count the ``hops``.

    ``hops`` is a staged table with one row per redirect: ``fetch_id`` and its target response, ``answer``, a struct
    with at least ``state`` and ``fetch_id``. A chain that still ends in the ``redirect`` state exceeds the hop limit,
    which includes all redirect loops. Five hops are joined into a segment and four segments into a chain, which takes
    seven joins instead of nineteen.
    """
    is_unresolved = "answer.state = 'redirect'"
    chains = hops.selectExpr(*scope_cols, "fetch_id", "1 AS hops", "answer")
    for factor in _HOP_FACTORS:
        segments = chains.selectExpr(
            *scope_cols, "fetch_id AS via", "hops AS more", "answer AS later"
        )
        is_broadcast = is_broadcastable(segments)
        for join_index in range(factor - 1):
            # Hot key detection scans the chains again, so stage them to avoid recomputing the earlier joins.
            chains = chains if is_broadcast or not join_index else stage(chains)
            # A resolved chain joins on its own ID; a null join key would skew all of them into one task.
            keyed = chains.selectExpr(
                "*", f"IF({is_unresolved}, answer.fetch_id, fetch_id) AS via"
            )
            chains = lookup_join(
                keyed, segments, [*scope_cols, "via"], "left", split_by="fetch_id"
            ).selectExpr(
                *scope_cols,
                "fetch_id",
                f"hops + IF({is_unresolved}, more, 0) AS hops",
                f"IF({is_unresolved}, later, answer) AS answer",
            )
        chains, totals = stage_with_totals(
            chains, unfinished=f"count_if({is_unresolved})"
        )
        if not totals["unfinished"]:
            break
    return chains


def _get_first_responses(responses: DataFrame) -> DataFrame:
    first_response = F.expr(
        f"min(struct(fetch_id, {RESPONSE_STATE_SQL} AS state, url, status)) AS answer"
    )
    return responses.groupBy(request_key("url").alias("request_key")).agg(
        first_response
    )


def _build_redirect_chains(
    responses: DataFrame, first_responses: DataFrame
) -> DataFrame:
    targets = responses.filter(IS_REDIRECT).select(
        "fetch_id", resolve_url("url", "location_header").alias("target")
    )
    keyed = targets.select("fetch_id", request_key("target").alias("request_key"))
    unfetched_sql = "struct(bigint(NULL) AS fetch_id, 'unfetched' AS state, request_key AS url, int(NULL) AS status)"
    hops = lookup_join(
        keyed, first_responses, ["request_key"], "left", split_by="fetch_id"
    )
    return follow_chains(
        stage(
            hops.selectExpr("fetch_id", f"coalesce(answer, {unfetched_sql}) AS answer")
        )
    )


def resolve_redirects(responses: DataFrame) -> DataFrame:
    """Return one row per redirect with its chain's outcome: ``resolved``, ``unfetched`` or ``too_many`` hops."""
    outcome_sql = "CASE answer.state WHEN 'redirect' THEN 'too_many' WHEN 'unfetched' THEN 'unfetched' ELSE 'resolved' END"
    return _build_redirect_chains(
        responses, _get_first_responses(responses)
    ).selectExpr(
        "fetch_id",
        f"{outcome_sql} AS outcome",
        "IF(answer.state = 'redirect', NULL, hops) AS hops",
        "IF(answer.state = 'redirect', NULL, answer.url) AS final_url",
        "IF(answer.state = 'redirect', NULL, answer.fetch_id) AS final_fetch_id",
    )


def resolve_final_responses(responses: DataFrame) -> DataFrame:
    """Return each fetched ``request_key`` with its ``first_fetch_id`` and its final response after all redirects.

    The final response is in ``answer``, a struct of ``fetch_id``, ``state``, ``url`` and ``status``.
    """
    first_responses = stage(_get_first_responses(responses))
    chains = _build_redirect_chains(responses, first_responses).selectExpr(
        "fetch_id", "answer AS final"
    )
    return (
        first_responses.selectExpr("*", "answer.fetch_id")
        .join(chains, "fetch_id", "left")
        .selectExpr(
            "request_key",
            "fetch_id AS first_fetch_id",
            "coalesce(final, answer) AS answer",
        )
    )
