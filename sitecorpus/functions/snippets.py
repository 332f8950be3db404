"""Snippet extraction for search results."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sitecorpus.functions.binding import let
from sitecorpus.functions.text import WHITESPACE, lower_case

SNIPPET_LENGTH = 220


def split_query(query: Column | str) -> Column:
    """Lowercase the raw query and split it on whitespace."""
    return F.regexp_extract_all(lower_case(query), F.lit(f"[^{WHITESPACE}]+"), 0)


def first_match_offset(lowercase_text: Column | str, words: Column | str) -> Column:
    """Return the zero-based code point offset of the first literal match of any word, or null if none matches."""
    positions = let(
        lowercase_text,
        lambda text: F.transform(words, lambda word: F.instr(text, word)),
    )
    return F.array_min(F.array_remove(positions, 0)) - 1


def extract_snippet(
    text: Column | str, offset: Column, length: int = SNIPPET_LENGTH
) -> Column:
    """Extract a snippet around ``offset`` from whitespace-normalized text, adding ellipses where it is truncated.

    If ``offset`` is null, return the start of the text.
    """
    start = F.greatest(offset - length // 2, F.lit(0))
    leading_ellipsis = F.when(start > 0, "...")
    trailing_ellipsis = F.when(F.substring(text, start + (length + 1), 1) != "", "...")
    snippet = F.concat_ws(
        "",
        leading_ellipsis,
        F.trim(F.substring(text, start + 1, length)),
        trailing_ellipsis,
    )
    return F.when(offset.isNull(), F.substring(text, 1, length)).otherwise(snippet)
