"""Render `sitecorpus.functions.outline` blocks as Markdown: escaping, inline marks, fences, tables and prefixes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sitecorpus.functions.binding import let
from sitecorpus.functions.outline import MAX_NESTING
from sitecorpus.functions.text import UNNORMALIZED_LINE_BREAK, tidy_markdown


def _collapse_whitespace_sql(text: str) -> str:
    """Return SQL that collapses each whitespace run to a newline if it contains one, and to a space otherwise."""
    collapsed = rf"regexp_replace(regexp_replace({text}, r'[ \t]{{2,}}|\t', ' '), r' ?[\r\n][ \r\n]*', '\n')"
    needs_collapse = " OR ".join(
        f"contains({text}, '{whitespace}')"
        for whitespace in (r"\n", "  ", r"\t", r"\r")
    )
    return f"IF({needs_collapse}, {collapsed}, {text})"


def _code_fence_sql(code: str, min_length: int) -> str:
    """Return SQL for a code fence longer than the longest run of backticks in ``code``."""
    return f"repeat('`', greatest({min_length}, 1 + length(array_max(regexp_extract_all({code}, '`+', 0)))))"


def _target(target_expr: str) -> str:
    title = rf"""IF({target_expr}.title = '', '', concat(' "', replace({target_expr}.title, '"', r'\"'), '"'))"""
    return f"concat('(', {target_expr}.url, {title}, ')')"


def _mark_delimiters_sql(marks: str, link_delimiter: str) -> str:
    """Return SQL that replaces mark letters with Markdown delimiters.

    Code spans add their own delimiters. Links are replaced last because their delimiters can contain mark letters.
    """
    for letter, delimiter in (
        ("c", "''"),
        ("b", "'**'"),
        ("i", "'*'"),
        ("s", "'~~'"),
        ("a", link_delimiter),
    ):
        marks = f"replace({marks}, '{letter}', {delimiter})"
    return f"IF(run.marks = '', '', {marks})"


def _indent_sql(markers: str) -> str:
    """Return SQL for the prefix that replaces ``markers`` on a container's continuation lines."""
    return f"regexp_replace(array_join({markers}, ''), '[^>]', ' ')"


# These SQL fragments reference ``run``, the element at index ``i`` of ``runs``.
_OPENED_MARKS = "substr(run.marks, run.kept + 1)"
_CLOSED_MARKS = "reverse(substr(run.marks, coalesce(get(runs, i + 1).kept, 0) + 1))"
_IS_BARE_LINK = f"""(run.text = run.link.url AND run.link.title = '' AND run.image IS NULL
    AND endswith({_OPENED_MARKS}, 'a') AND {_CLOSED_MARKS} != '')"""
_IMAGE = f"concat('![', run.text, ']', {_target('run.image')})"
_CODE_PADDING = "IF(contains(run.text, '`'), ' ', '')"
_RENDERED_RUN = rf"""concat(
    {_collapse_whitespace_sql("run.space")},
    {_mark_delimiters_sql(_OPENED_MARKS, f"IF({_IS_BARE_LINK}, '<', '[')")},
    CASE WHEN run.image IS NOT NULL THEN {_IMAGE}
         WHEN {_IS_BARE_LINK} THEN run.text
         WHEN endswith(run.marks, 'c')
         THEN concat_ws({_CODE_PADDING}, {_code_fence_sql("run.text", 1)}, {_collapse_whitespace_sql("run.text")}, {_code_fence_sql("run.text", 1)})
         ELSE replace(replace({_collapse_whitespace_sql("run.text")}, '*', r'\*'), '_', r'\_') END,
    {_mark_delimiters_sql(_CLOSED_MARKS, f"IF({_IS_BARE_LINK}, '>', concat_ws('', ']', {_target('run.link')}))")})"""

# These SQL fragments reference ``block`` as produced by the parser.
_CELL_TEXTS = f"""transform(block.cells, runs -> array_join(transform(runs, (run, i) ->
    IF(block.tag = 'pre', concat(run.space, coalesce({_IMAGE}, run.text)), {_RENDERED_RUN})), ''))"""
_CONTAINER_MARKERS = """transform(block.containers, it -> CASE
    WHEN it.tag = 'blockquote' THEN '> '
    WHEN it.number IS NOT NULL THEN concat(it.number, '. ')
    ELSE elt((it.depth - 1) % 3 + 1, '* ', '+ ', '- ') END)"""
_RENDERED_BLOCK = f"struct(block.tag, block.gap, block.continued, block.columns, {_CONTAINER_MARKERS} AS markers, {_CELL_TEXTS} AS texts)"

# These reference the rendered ``block``: first with its ``markers`` and cell ``texts``, then with its full ``body``.
_TABLE_ROW = r"""concat(
    '| ', array_join(transform(block.texts, cell -> replace(replace(cell, '|', r'\|'), '\n', ' ')), ' | '), ' |',
    coalesce(concat(repeat('  |', block.columns - size(block.texts)), '\n|', repeat(' --- |', block.columns)), ''))"""
_BLOCK_BODY = rf"""CASE block.tag
    WHEN 'p' THEN block.texts[0]
    WHEN 'tr' THEN {_TABLE_ROW}
    WHEN 'hr' THEN '---'
    WHEN 'pre' THEN concat_ws('\n', {_code_fence_sql("block.texts[0]", 3)}, block.texts[0], {_code_fence_sql("block.texts[0]", 3)})
    ELSE concat(repeat('#', int(substr(block.tag, 2))), ' ', replace(block.texts[0], '\n', ' ')) END"""
_BLOCK_LINES = rf"""IF(size(block.markers) = 0, concat(repeat('\n', block.gap), block.body), concat(
    repeat(concat('\n', {_indent_sql("slice(block.markers, 1, block.continued)")}), block.gap),
    array_join(slice(block.markers, block.continued + 1, {MAX_NESTING}), ''),
    replace(block.body, '\n', concat('\n', {_indent_sql("block.markers")}))))"""


def render_markdown(blocks_col: str) -> Column:
    """Render ``blocks_col`` as normalized Markdown. Return an empty string for no blocks and null for null input."""
    rendered_blocks = f"transform({blocks_col}, block -> {_RENDERED_BLOCK})"
    block_with_body = f"struct(IF(number = 0, 0, block.gap) AS gap, block.continued, block.markers, {_BLOCK_BODY} AS body)"
    raw_markdown = F.expr(
        f"array_join(transform(transform({rendered_blocks}, (block, number) -> {block_with_body}), block -> {_BLOCK_LINES}), '')"
    )
    # Text runs are already trimmed, so most pages can skip normalization.
    return let(
        raw_markdown,
        lambda text: F.when(
            text.rlike(UNNORMALIZED_LINE_BREAK), tidy_markdown(text)
        ).otherwise(text),
    )
