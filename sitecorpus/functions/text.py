"""Text normalization for titles and Markdown."""

import html
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from sitecorpus.runtime.shipping import register_module_by_value

register_module_by_value(__name__)

_WHITESPACE_CHARS = "".join(filter(str.isspace, map(chr, range(0x3001))))
WHITESPACE = r"[\t\n\x0b\f\r\x1c\x1d\x1e\x1f \x85\xa0[\x{1680}-\x{3000}&&\p{Z}]]"
"""Matches Unicode separators and whitespace control characters. Java's built-in whitespace class misses several."""

_LINE_BREAK_CHARS = r"[\n\r\x0b\f\x1c\x1d\x1e\x85\x{2028}-\x{2029}]"
_LINE_BREAK = rf"\r\n|{_LINE_BREAK_CHARS}"

UNNORMALIZED_LINE_BREAK = (
    rf"{_LINE_BREAK_CHARS}(?:(?<!\n)|(?<=[{WHITESPACE}&&[^\n]]\n)|\n\n)"
)
"""Matches a line break that `tidy_markdown` would change: non-LF, after trailing whitespace, or before two more LFs."""

_UPPERCASE_LETTERS = "".join(
    char for char in map(chr, range(0x20000)) if char.lower() != char
)
_LOWERCASE_LETTERS = "".join(char.lower()[0] for char in _UPPERCASE_LETTERS)

# Eight significant digits already exceed the Unicode range, and Python's int() rejects thousands of digits.
_OVERLONG_NUMERIC_ENTITY = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


def lower_case(text: Column | str) -> Column:
    """Lowercase each character individually, preserving offsets and ignoring context and locale."""
    return F.translate(text, _UPPERCASE_LETTERS, _LOWERCASE_LETTERS)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return F.btrim(text, F.lit(_WHITESPACE_CHARS))


def squash(text: Column | str) -> Column:
    """Collapse each run of whitespace to a single space and trim the result."""
    return F.trim(F.regexp_replace(text, rf"{WHITESPACE}(?:{WHITESPACE}+|(?<! ))", " "))


def unescape(text: str) -> str:
    """Decode the HTML entities in a string."""
    return (
        html.unescape(_OVERLONG_NUMERIC_ENTITY.sub(r"&#\1", text))
        if "&" in text
        else text
    )


def _unescape_and_normalize(texts: pa.Array) -> pa.Array:
    return pa.array(
        [text and " ".join(unescape(text).split()) for text in texts.to_pylist()],
        texts.type,
    )


def normalize_text(text: Column | str) -> Column:
    """Decode HTML entities once and collapse whitespace. Only values with an ampersand are sent to the Python UDF."""
    escaped = F.when(F.contains(text, F.lit("&")), F.make_valid_utf8(text))
    return F.coalesce(
        F.arrow_udf(_unescape_and_normalize, "string")(escaped), squash(text)
    )


def tidy_markdown(markdown: Column | str) -> Column:
    """Normalize line breaks, trailing whitespace and repeated blank lines so they don't affect the content hash."""
    lines = F.transform(
        F.split(markdown, _LINE_BREAK),
        lambda line: F.rtrim(line, F.lit(_WHITESPACE_CHARS)),
    )
    return strip(F.regexp_replace(F.array_join(lines, "\n"), "\n\n\n+", "\n\n"))


def plain_text(markdown: Column | str) -> Column:
    """Flatten Markdown to one line for indexing and snippets. Removes ``#`` but keeps emphasis and link targets."""
    return normalize_text(F.replace(markdown, F.lit("#"), F.lit(" ")))


def content_hash(markdown: Column | str) -> Column:
    return F.sha2(markdown, 256)
