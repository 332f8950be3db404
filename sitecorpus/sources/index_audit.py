"""Check that a stored index is consistent with a full rebuild.

An updated index is correct only if all its deletion vectors and signed deltas are. A lost file or a partially restored
backup fails silently: searches return deleted pages or weight terms incorrectly. The audit derives each term's expected
state from the indexed pages and compares checksums. It therefore needs no text analysis, and even a term that occurs
in every page is aggregated to one row per task before the shuffle.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitecorpus.operators.indexing import postings, tf_saturation_sql
from sitecorpus.sources.index_store import StoredIndex, fingerprint_pages
from sitecorpus.sources.segments import read_segments

_POSTINGS_CHECKSUM = "struct(count(*) AS postings, bit_xor(xxhash64(page_id, source_system, tf, doc_len)) AS digest)"
_ROUNDING_TOLERANCE = "1E-9"


def audit_index(index: StoredIndex, pages: DataFrame) -> DataFrame:
    """Return each ``fault`` in the index of ``pages`` with its ``subject``. A valid, up-to-date index yields no rows.

    The result is the union of `find_stale_pages`, `find_invalid_terms` and `find_invalid_totals`.
    """
    return reduce(
        DataFrame.union,
        (
            find_stale_pages(index, pages),
            find_invalid_terms(index),
            find_invalid_totals(index),
        ),
    )


def find_stale_pages(index: StoredIndex, pages: DataFrame) -> DataFrame:
    """The id of each ``missing page``, ``withdrawn page`` and ``outdated page``. An update of the index mends these."""
    expected_df = fingerprint_pages(pages).selectExpr(
        "page_id", "fingerprint AS wanted"
    )
    checks = {
        "missing page": "fingerprint IS NULL",
        "withdrawn page": "wanted IS NULL",
        "outdated page": "fingerprint != wanted",
    }
    return _report_violations(
        index.pages.join(expected_df, "page_id", "full"), "page_id", checks
    )


def find_invalid_terms(index: StoredIndex) -> DataFrame:
    """Each term with ``wrong postings``, ``wrong statistics`` or a ``low ceiling``. These call for a new load.

    Postings are read as a search reads them, through the deletion vectors. A ceiling below a term's best score would
    make a pruned search lose hits.
    """
    expected_df = (
        postings(index.pages)
        .groupBy("term")
        .agg(
            F.expr(f"{_POSTINGS_CHECKSUM} AS expected"),
            F.expr("sum(tf) AS occurrences"),
            F.expr(f"max({tf_saturation_sql(index.avg_len)}) AS best"),
        )
    )
    all_terms_df = read_segments(index.commit, "postings", index.segments).select(
        "term"
    )
    actual_df = (
        index.table("postings", all_terms_df)
        .groupBy("term")
        .agg(F.expr(f"{_POSTINGS_CHECKSUM} AS found"))
    )
    checks = {
        "wrong postings": "NOT found <=> expected",
        "wrong statistics": "NOT (df <=> expected.postings AND total_tf <=> occurrences)",
        "low ceiling": f"ceiling < best - {_ROUNDING_TOLERANCE}",
    }
    return _report_violations(
        expected_df.join(actual_df, "term", "full").join(
            index.table("bounds"), "term", "full"
        ),
        "term",
        checks,
    )


def find_invalid_totals(index: StoredIndex) -> DataFrame:
    """Report ``n_docs`` or ``total_len`` as a ``wrong total`` if its committed value does not match the pages."""
    totals_sql = f"stack(2, 'n_docs', pages, {index.n_docs}L, 'total_len', tokens, {index.total_len}L)"
    counts_df = index.pages.selectExpr(
        "count(*) AS pages", "coalesce(sum(doc_len), 0) AS tokens"
    )
    return _report_violations(
        counts_df.selectExpr(f"{totals_sql} AS (total, found, said)"),
        "total",
        {"wrong total": "found != said"},
    )


def _report_violations(
    df: DataFrame, subject_col: str, checks: dict[str, str]
) -> DataFrame:
    """Return one row for each failure condition in ``checks`` that an input row matches."""
    violations = F.array_compact(
        F.array(
            *(F.when(F.expr(condition), label) for label, condition in checks.items())
        )
    )
    return df.select(
        F.explode(violations).alias("fault"), F.col(subject_col).alias("subject")
    )
