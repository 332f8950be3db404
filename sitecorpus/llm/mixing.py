"""Domain mixing to target weights with soft domain assignments, using only DataFrame functions.

A naive Bayes classifier gives each document a posterior over the domains. A document sampled at ``rate`` contributes
``rate * tokens * posterior`` to each domain's expected token count. Projected gradient descent then fits a sampling
rate per document to minimise the squared error between those totals and the targets.
"""

import logging
from collections.abc import Iterable, Mapping, Sequence
from math import inf, log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitecorpus.llm.inputs import deduplicate_by_key, unique_column_name
from sitecorpus.runtime.staging import scratch_scope, stage, stage_with_totals

logger = logging.getLogger(__name__)

WORD_BUCKETS = 1 << 16
DOMAINS_PER_PASS = 40
"""Together with `WORD_BUCKETS`, this caps the broadcast model at 21 MB. More domains require more passes."""

_SMOOTHING = 0.5
_STEPS_PER_PLAN = 8


def compute_mixing_rates(
    docs: DataFrame,
    labelled: DataFrame,
    weights: Mapping[str, float] | None = None,
    total_tokens: float | None = None,
    max_rate: float = inf,
    tolerance: float = 1e-4,
    max_steps: int = 200,
    seed: int = 0,
) -> DataFrame:
    """Fit sampling rates, returning ``doc_id``, ``tokens``, domain ``posterior``, ``rate``, ``copies`` and ``settled``.

    ``labelled`` has ``text`` and ``domain`` columns, with any number of domains. ``total_tokens``, by default the token
    count of ``docs``, is allocated in proportion to ``weights``. An omitted domain gets a target of zero, and a weight
    for a domain with no labelled rows is an error. Weights default to the square root of each domain's current size.
    Rates are never negative. If ``max_rate`` makes a target infeasible, the least-squares solution is returned and each
    domain's shortfall is logged as a warning.

    The fit converges when a step changes the rates by less than ``tolerance`` relative to their mean. ``settled`` is
    false if ``max_steps`` is reached first. ``copies`` is the rate after unbiased stochastic rounding, using a hash of
    ``seed`` and ``doc_id``.

    The full text is tokenised on spaces and line feeds. A null or empty text has no tokens, the prior as its posterior
    and rate 0. Labelled rows with a null domain are ignored; if no rows remain, all documents form one domain named by
    the empty string. Rows with a null ``doc_id`` are dropped, and duplicate ids keep the text that sorts first.
    Identical texts get equal rates, other columns are ignored, and empty input gives empty output.
    """
    docs = deduplicate_by_key(docs.select("doc_id", "text"), "doc_id", "text")
    labelled = labelled.selectExpr("text", "string(domain) AS domain").filter(
        "domain IS NOT NULL"
    )
    label_counts = dict(sorted(labelled.groupBy("domain").count().collect())) or {"": 1}
    if weights is not None:
        _validate_inputs(label_counts, weights)
    with scratch_scope(docs.sparkSession) as keep_result:
        posteriors = stage(_compute_posteriors(docs, labelled, label_counts))
        sizes = _sum_elementwise(
            posteriors, "transform(shares, share -> tokens * share)", len(label_counts)
        )
        mix_weights = (
            [size**0.5 for size in sizes]
            if weights is None
            else [weights.get(name, 0.0) for name in label_counts]
        )
        scale = (sum(sizes) if total_tokens is None else total_tokens) / (
            sum(mix_weights) or 1
        )
        targets = [scale * weight for weight in mix_weights]
        rates, totals = _fit_rates(
            posteriors, sizes, targets, max_rate, tolerance, max_steps
        )
        if max_rate < inf and rates.selectExpr("max(rate)").first()[0] == max_rate:
            for name, target, total in zip(label_counts, targets, totals):
                if (shortfall := target - total) >= 1:
                    logger.warning(
                        "At max_rate %g, domain %r lacks %.0f of %.0f tokens",
                        max_rate,
                        name,
                        shortfall,
                        target,
                    )
        copies = F.expr(
            f"int(floor(rate + shiftrightunsigned(xxhash64({seed}L, doc_id), 11) / {1 << 53})) AS copies"
        )
        posterior = F.map_from_arrays(F.lit(list(label_counts)), "shares").alias(
            "posterior"
        )
        return keep_result(
            rates.select("doc_id", "tokens", posterior, "rate", copies, "settled")
        )


def resample(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """Repeat each document by its ``copies`` in ``rates``, numbering them from 1 in a new or replaced ``copy_no``.

    Rows with a null ``doc_id`` or no rate are dropped, and duplicate ids keep the text that sorts first. Other columns
    pass through, including nulls, and empty input gives empty output.
    """
    copies_col = unique_column_name(docs, "copies")
    copy_counts = rates.filter("copies > 0").selectExpr(
        "doc_id", f"copies AS {copies_col}"
    )
    sampled = deduplicate_by_key(docs, "doc_id", "text").join(copy_counts, "doc_id")
    return sampled.withColumn(
        "copy_no", F.explode(F.sequence(F.lit(1), copies_col))
    ).drop(copies_col)


def _validate_inputs(
    label_counts: Mapping[str, int], weights: Mapping[str, float]
) -> None:
    if unknown_domains := sorted(weights.keys() - label_counts.keys()):
        raise ValueError(
            f"No labelled rows for the domains {', '.join(unknown_domains)}"
        )
    if min(weights.values(), default=0) < 0 or not sum(weights.values()):
        raise ValueError("Weights must not be negative, nor all zero")


def _array_sql(values: Iterable[float]) -> str:
    return f"array({', '.join(f'{value}D' for value in values)})"


def _array_sum_sql(array_expr: str) -> str:
    return f"aggregate({array_expr}, 0D, (total, number) -> total + number)"


def _sum_elementwise(df: DataFrame, array_expr: str, length: int) -> list[float]:
    """Sum an SQL array expression element-wise over all rows."""
    sums_by_index = dict(
        df.selectExpr(f"posexplode({array_expr})").groupBy("pos").sum("col").collect()
    )
    return [sums_by_index.get(i, 0.0) for i in range(length)]


def _hash_words_to_buckets(df: DataFrame, key: str) -> DataFrame:
    """Return ``key`` and the hash ``bucket`` of every word. A text with no words gives one row with a null bucket."""
    words = F.array_remove(F.split(F.replace("text", F.lit("\n"), F.lit(" ")), " "), "")
    bucket_sql = f"IF(word IS NULL, NULL, hash(word) & {WORD_BUCKETS - 1}) AS bucket"
    return df.select(key, F.explode_outer(words).alias("word")).selectExpr(
        key, bucket_sql
    )


def _compute_posteriors(
    docs: DataFrame, labelled: DataFrame, label_counts: Mapping[str, int]
) -> DataFrame:
    """Return ``doc_id``, ``tokens`` and the domain posteriors (``shares``), in the order of ``label_counts``."""
    domains = list(label_counts.items())
    domain_batches = [
        dict(domains[i : i + DOMAINS_PER_PASS])
        for i in range(0, len(domains), DOMAINS_PER_PASS)
    ]
    scored = _compute_logits(docs, labelled, domain_batches[0])
    for batch in domain_batches[1:]:
        batch_logits = stage(
            _compute_logits(docs, labelled, batch).selectExpr(
                "doc_id", "logits AS further"
            )
        )
        scored = scored.join(batch_logits, "doc_id").selectExpr(
            "doc_id", "tokens", "concat(logits, further) AS logits"
        )
    # Softmax. With array_repeat, the maximum and the sum are computed once per row instead of once per domain.
    exp_sql = "zip_with(logits, array_repeat(array_max(logits), size(logits)), (logit, top) -> exp(logit - top))"
    softmax_sql = f"zip_with(odds, array_repeat({_array_sum_sql('odds')}, size(odds)), (own, total) -> own / total)"
    return scored.selectExpr("*", f"{exp_sql} AS odds").selectExpr(
        "doc_id", "tokens", f"{softmax_sql} AS shares"
    )


def _compute_logits(
    docs: DataFrame, labelled: DataFrame, label_counts: Mapping[str, int]
) -> DataFrame:
    """Return ``doc_id``, ``tokens`` and ``logits`` for a batch of domains, independently of the other domains.

    Words are strongly correlated, so the log-likelihood is divided by the square root of the word count. This avoids
    overconfident posteriors for short and mixed-domain documents. Out-of-vocabulary words add nothing to it.
    """
    domain_cols = [f"domain_{i}" for i in range(len(label_counts))]
    indexed = labelled.select(
        "text",
        (F.array_position(F.lit(list(label_counts)), F.col("domain")) - 1).alias(
            "domain"
        ),
    )
    counts, totals = stage_with_totals(
        _hash_words_to_buckets(indexed, "domain")
        .filter("bucket IS NOT NULL")
        .groupBy("bucket")
        .agg(
            *(
                F.expr(f"count_if(domain = {i}) + {_SMOOTHING}D AS {name}")
                for i, name in enumerate(domain_cols)
            )
        ),
        **{name: f"coalesce(sum({name}), 1)" for name in domain_cols},
    )
    model = counts.selectExpr(
        "bucket", *(f"ln({name} / {totals[name]}D) AS {name}" for name in domain_cols)
    )
    logits = (
        f"{log(num_examples)}D + coalesce(sum({name}), 0) / sqrt(greatest(count(bucket), 1))"
        for name, num_examples in zip(domain_cols, label_counts.values())
    )
    return (
        _hash_words_to_buckets(docs, "doc_id")
        .join(F.broadcast(model), "bucket", "left")
        .groupBy("doc_id")
        .agg(
            F.count("bucket").alias("tokens"),
            F.expr(f"array({', '.join(logits)}) AS logits"),
        )
    )


def _fit_rates(
    posteriors: DataFrame,
    sizes: Sequence[float],
    targets: Sequence[float],
    max_rate: float,
    tolerance: float,
    max_steps: int,
) -> tuple[DataFrame, list[float]]:
    """Add the ``rate`` that minimises the sum of ``(total - target) ** 2 / size``, and also return the domain totals.

    Under the token-weighted norm on rates, the curvature is at most 1, so a step size of 1 is safe. Nesterov momentum
    speeds up convergence when domains overlap. Each step runs one aggregation that yields one value per domain.
    """
    initial_rate = min(
        sum(target for size, target in zip(sizes, targets) if size) / (sum(sizes) or 1),
        max_rate,
    )
    rates = posteriors.selectExpr(
        "*", f"IF(tokens > 0, {initial_rate}D, 0D) AS rate", "rate AS before"
    )
    totals = prev_totals = [initial_rate * size for size in sizes]
    for step in range(max_steps):
        momentum = step / (step + 3)
        lookahead = (
            total + momentum * (total - prev_total)
            for total, prev_total in zip(totals, prev_totals)
        )
        residuals = _array_sql(
            size and (total - target) / size
            for total, target, size in zip(lookahead, targets, sizes)
        )
        gradient = _array_sum_sql(
            f"zip_with(shares, {residuals}, (share, slope) -> share * slope)"
        )
        updated_rate = f"rate + {momentum}D * (rate - before) - {gradient}"
        projected_rate = f"IF(tokens > 0, least(greatest({updated_rate}, 0D), double('{max_rate}')), 0D)"
        rates = rates.withColumns(
            {"rate": F.expr(projected_rate), "before": F.col("rate")}
        )
        if (step + 1) % _STEPS_PER_PLAN == 0:
            rates = stage(rates)
        metrics_sql = "array_prepend(transform(shares, share -> tokens * rate * share), tokens * abs(rate - before))"
        prev_totals, (delta, *totals) = totals, _sum_elementwise(
            rates, metrics_sql, 1 + len(sizes)
        )
        if delta <= tolerance * sum(totals):
            return rates.withColumn("settled", F.lit(True)), totals
    logger.warning("The mixing rates had not settled after %d steps", max_steps)
    return rates.withColumn("settled", F.lit(False)), totals
