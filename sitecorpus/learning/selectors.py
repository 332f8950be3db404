"""Propose content selectors for pages that match no rule, using a model trained on the pages that do.

The model uses only an element's structural features, never its tag name or classes, so it generalizes to new layouts.
"""

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from sitecorpus.functions.markup import Document, Selector
from sitecorpus.learning.linear import LinearModel
from sitecorpus.operators.routing import REJECTION_REASON_SQL, route_to_sources
from sitecorpus.runtime.ranking import first_per_group
from sitecorpus.runtime.shipping import register_module_by_value
from sitecorpus.runtime.skew import spread
from sitecorpus.runtime.staging import stage, stage_with_totals
from sitecorpus.sources.responses import VALID_UTF8_BODY
from sitecorpus.sources.rules import validate_sources

register_module_by_value(__name__)

_CONTAINER_TAGS = ("main", "article", "section", "div")
_COUNTED_TAGS = {
    "headings": ("h1",),
    "paragraphs": ("p",),
    "links": ("a",),
    "frames": ("nav", "header", "footer", "aside"),
}
_CONTAINER_TYPE = pa.struct(
    {
        "selector": pa.string(),
        "is_content": pa.bool_(),
        **dict.fromkeys(
            (
                "element",
                "characters",
                "inner_characters",
                "page_characters",
                *_COUNTED_TAGS,
            ),
            pa.int32(),
        ),
    }
)
_OUTLINE_TYPE = pa.struct(
    {"matched": pa.bool_(), "containers": pa.list_(_CONTAINER_TYPE)}
)

# Ratios are rounded to one decimal so that any number of pages aggregates to a bounded table of weighted examples.
_FEATURES = {
    "text_share": "round(characters / page_characters, 1)",
    "link_share": "round(links / (links + paragraphs + 1), 1)",
    "has_heading": "int(headings > 0)",
    "has_paragraphs": "int(paragraphs > 0)",
    "has_navigation": "int(frames > 0)",
    "is_wrapper": "int(inner_characters >= 0.98 * characters)",
}


def _iter_selectable_containers(document: Document) -> Iterator[tuple[int, str]]:
    """Yield ``(element, selector)`` for each container that is the first match for its tag plus classes, role or id."""
    seen_by_part = defaultdict(list)
    for element in sorted(
        element for tag in _CONTAINER_TAGS for element in document.elements(tag)
    ):
        tag, attributes = document.tags[element], document.attributes(element)
        qualifiers = [f".{name}" for name in attributes.get("class", "").split()]
        qualifiers = qualifiers or [
            f'[{name}="{attributes[name]}"]'
            for name in ("role", "id")
            if name in attributes
        ]
        qualifiers = {
            qualifier
            for qualifier in qualifiers
            if re.fullmatch(r'\.[\w-]+|\[\w+="[\w-]+"\]', qualifier)
        }
        parts = {tag, *qualifiers}
        if not any(
            parts <= seen_parts
            for seen_parts in min((seen_by_part[part] for part in parts), key=len)
        ):
            for part in parts:
                seen_by_part[part].append(parts)
            yield element, tag + "".join(sorted(qualifiers))


def _build_outline(document: Document, rules: list[Selector]) -> dict:
    """Return whether a rule matched, and the character and tag counts of each selectable container that has text."""
    content_element = next(
        (matches[0] for rule in rules if (matches := document.select(rule))), None
    )
    offsets = [0, *accumulate(len(text.strip()) for text in document.texts)]
    containers, ancestors = [], []
    for element, selector in _iter_selectable_containers(document):
        end = document.ends[element]
        container = {
            name: sum(
                bisect_left(indices, end) - bisect_left(indices, element)
                for indices in map(document.elements, tags)
            )
            for name, tags in _COUNTED_TAGS.items()
        }
        container.update(
            selector=selector, element=element, is_content=element == content_element
        )
        container.update(
            characters=offsets[end] - offsets[element],
            inner_characters=0,
            page_characters=offsets[-1],
        )
        while ancestors and document.ends[ancestors[-1]["element"]] <= element:
            ancestors.pop()
        if ancestors:
            ancestors[-1]["inner_characters"] = max(
                ancestors[-1]["inner_characters"], container["characters"]
            )
        ancestors.append(container)
        containers.append(container)
    return {
        "matched": content_element is not None,
        "containers": [entry for entry in containers if entry["characters"]],
    }


def _build_outlines(bodies: pa.Array, selectors: pa.Array) -> pa.Array:
    row_selectors = [tuple(filter(None, css)) for css in selectors.to_pylist()]
    rules = {css: list(map(Selector, css)) for css in set(row_selectors)}
    return pa.array(
        [
            _build_outline(Document(body or ""), rules[css])
            for body, css in zip(bodies.to_pylist(), row_selectors)
        ],
        _OUTLINE_TYPE,
    )


def extract_containers(responses: DataFrame, sources: DataFrame) -> DataFrame:
    """Materialize one row per HTML response and candidate element, with its ``selector``, features and ``is_content``.

    A response with no candidates produces a single row with null candidate columns.
    """
    validate_sources(sources)
    pages = route_to_sources(spread(responses, "fetch_id"), sources).where(
        f"{REJECTION_REASON_SQL} IS NULL"
    )
    outline_udf = F.arrow_udf(
        _build_outlines, from_arrow_type(_OUTLINE_TYPE)
    ).asNondeterministic()
    page_cols = ("source_name", "fetch_id", "url")
    feature_exprs = [f"{sql} AS {name}" for name, sql in _FEATURES.items()]
    return stage(
        pages.select(
            *page_cols,
            outline_udf(F.expr(VALID_UTF8_BODY), "content_selectors").alias("outline"),
        )
        .selectExpr(*page_cols, "outline.matched", "inline_outer(outline.containers)")
        .selectExpr(
            *page_cols, "matched", "selector", "element", "is_content", *feature_exprs
        )
    )


def train_selector_model(candidates: DataFrame) -> LinearModel:
    """Fit a logistic regression for the log odds that a container is the content node.

    With fewer than two distinct labels, falls back to weights that favor text share and penalize navigation.
    """
    labeled = candidates.where("matched AND selector IS NOT NULL")
    grouped = labeled.groupBy(*_FEATURES, F.expr("double(is_content) AS label")).count()
    examples, totals = stage_with_totals(grouped, varied="min(label) < max(label)")
    if not totals["varied"]:
        return LinearModel({"text_share": 1.0, "has_navigation": -1.0}, -1.0)
    return LinearModel.fit(
        LogisticRegression(weightCol="count", regParam=0.001, tol=1e-4),
        examples,
        list(_FEATURES),
    )


def propose_selectors(candidates: DataFrame, model: LinearModel) -> DataFrame:
    """Return the most likely ``proposed_selector`` and its ``confidence`` for each page from `extract_containers`.

    Both are null for a page with no candidates.
    """
    scored = candidates.selectExpr(
        "*", f"1 / (1 + exp(-({model.score}))) AS confidence"
    )
    return first_per_group(
        scored, ["source_name", "fetch_id"], ["confidence DESC", "element"]
    ).selectExpr(
        "source_name", "fetch_id", "url", "selector AS proposed_selector", "confidence"
    )
