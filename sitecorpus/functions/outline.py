"""Parse a content node into blocks and their text runs. The extraction job calls this for each page.

This module is independent of Markdown; `sitecorpus.functions.markdown` renders the blocks in Spark.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import pyarrow as pa

from sitecorpus.functions.markup import Document
from sitecorpus.functions.text import unescape
from sitecorpus.runtime.shipping import register_module_by_value

register_module_by_value(__name__)

MAX_NESTING = 12
"""Blockquote and list nesting is capped at this depth, so that output size stays proportional to page size."""

_LINK_TARGET_TYPE = pa.struct({"url": pa.string(), "title": pa.string()})
_RUN_FIELDS = {
    "space": pa.string(),  # leading whitespace
    "text": pa.string(),
    "marks": pa.string(),  # one letter per enclosing inline element, outermost first
    "kept": pa.int32(),  # number of leading marks shared with the previous run
    "link": _LINK_TARGET_TYPE,
    "image": _LINK_TARGET_TYPE,
}
_BLOCK_FIELDS = {
    "tag": pa.string(),  # p, h1 to h6, pre, hr or tr
    "gap": pa.int32(),  # number of preceding line breaks
    "containers": pa.list_(
        pa.struct({"tag": pa.string(), "depth": pa.int32(), "number": pa.string()})
    ),
    "continued": pa.int32(),  # number of containers (blockquotes and list items) that contain an earlier block
    "columns": pa.int32(),  # cell count of the table's widest row; set on the first row only
    "cells": pa.list_(
        pa.list_(pa.struct(_RUN_FIELDS))
    ),  # only table rows have more than one cell
}
BLOCKS_TYPE = pa.list_(pa.struct(_BLOCK_FIELDS))

_CELL_TAGS = frozenset({"td", "th"})
_LEAF_TAGS = _CELL_TAGS | frozenset("h1 h2 h3 h4 h5 h6 pre".split())
_LINE_TAGS = frozenset("li tr thead tbody tfoot".split())
_LANDMARK_TAGS = frozenset(
    "main aside header footer nav address figure details summary fieldset form".split()
)
_PARAGRAPH_TAGS = _LANDMARK_TAGS | frozenset(
    "p div article section figcaption caption dl dt dd".split()
)
_BLOCK_TAGS = (
    _PARAGRAPH_TAGS
    | _LEAF_TAGS
    | _LINE_TAGS
    | frozenset("blockquote hr ul ol table".split())
)
_LINK, _CODE = "a", "c"
_MARK_BY_TAG = {
    "b": "b",
    "strong": "b",
    "i": "i",
    "em": "i",
    "del": "s",
    "s": "s",
    "strike": "s",
    "a": _LINK,
}
_MARK_BY_TAG |= dict.fromkeys(("code", "kbd", "samp"), _CODE)

# Blocks that each start tag implicitly closes if their end tag is omitted. Any block also closes an open paragraph.
_ROW_TAGS = _CELL_TAGS | {"tr"}
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": _CELL_TAGS,
    "th": _CELL_TAGS,
    "tr": _ROW_TAGS,
}
_IMPLIED_END_TAGS |= dict.fromkeys(("tbody", "tfoot"), _ROW_TAGS | {"thead", "tbody"})

_NEW_LINE, _NEW_BLOCK = 1, 2


@dataclass(slots=True)
class _OpenBlock:
    """An open block element and its inherited state. Inside a ``leaf``, nested blocks act only as word separators."""

    tag: str
    end: int
    rows: list[dict]
    leaf: str | None = None
    in_pre: bool = False
    in_item: bool = False
    depth: int = 0
    numbers: Iterator[int] | None = None


class OutlineParser:
    """Single-pass parser for a node. Inline elements can span blocks; those without an end tag end with their block."""

    def __init__(self, document: Document):
        self._document = document
        self._open = [_OpenBlock("", -1, [])]
        self._inline: dict[str, list[int]] = {}  # open inline elements, keyed by mark
        self._containers, self._continued = [], 0
        self._blocks = []
        self._runs = None
        self._last_marks = []
        self._gap, self._space = 0, ""

    def blocks(self, node: int) -> list[dict]:
        """Parse the node into a list of blocks matching `BLOCKS_TYPE`."""
        tags = self._document.tags
        texts = self._document.texts
        ends = self._document.ends
        for index in range(node, max(ends[node], node + 1)):
            tag, leaf = tags[index], self._open[-1].leaf
            if tag[0] == "/":
                self._end_marks(index)
                while self._open[-1].end == index:
                    self._end_block()
            elif tag in _BLOCK_TAGS:
                self._start_block(tag, index)
            elif (
                tag in _MARK_BY_TAG
                and ends[index] > index
                and (tag != "a" or self._target(index, "href")["url"])
            ):
                self._inline.setdefault(_MARK_BY_TAG[tag], []).append(index)
            elif tag == "br" and leaf:
                self._space += "\n"
            elif tag == "br":
                self._separate(min(self._gap + 1, _NEW_BLOCK))
            elif tag == "img" and leaf in (None, "pre"):
                self._add_run(
                    self._document.attributes(index).get("alt", ""),
                    self._target(index, "src"),
                )
            elif tag == "img":
                self._add_text(self._document.attributes(index).get("alt", ""))
            if texts[index] and index < ends[node]:
                self._add_text(unescape(texts[index]))
        for run in (
            run for block in self._blocks for runs in block["cells"] for run in runs
        ):
            run["text"] = "".join(run["text"])
        return self._blocks

    def _target(self, element: int, url_attribute: str) -> dict:
        attributes = self._document.attributes(element)
        return {
            "url": attributes.get(url_attribute, ""),
            "title": attributes.get("title", ""),
        }

    def _add_text(self, text: str) -> None:
        left_trimmed = text.lstrip()
        self._space += text[: len(text) - len(left_trimmed)]
        if trimmed := left_trimmed.rstrip():
            self._add_run(trimmed)
            self._space = left_trimmed[len(trimmed) :]

    def _add_run(self, text: str, image: dict | None = None) -> None:
        parent, space, self._space = self._open[-1], self._space, ""
        if self._runs is None or self._gap == _NEW_BLOCK:
            self._runs = []
            self._add_block(parent.leaf or "p", [self._runs])
        if not self._runs:
            space, self._last_marks = (
                space.rpartition("\n")[2] if parent.leaf == "pre" else ""
            ), []
        elif self._gap:
            space, self._gap = "\n", 0
        marks, num_shared = self._marks(parent), 0
        for mark, prev_mark in zip(marks, self._last_marks):
            # Merge adjacent inline elements of the same type, except links.
            if mark != prev_mark and (
                space or mark[1] != prev_mark[1] or mark[1] == _LINK
            ):
                break
            num_shared += 1
        if (
            self._runs
            and num_shared == len(marks) == len(self._last_marks)
            and not (image or self._runs[-1]["image"])
        ):
            self._runs[-1]["text"] += space, text
        else:
            letters = "".join([letter for _, letter in marks])
            link = (
                self._target(self._inline[_LINK][-1], "href")
                if _LINK in letters
                else None
            )
            self._runs.append(
                dict(
                    space=space,
                    text=[text],
                    marks=letters,
                    kept=num_shared,
                    link=link,
                    image=image,
                )
            )
        self._last_marks = marks

    def _marks(self, parent: _OpenBlock) -> list[tuple[int, str]]:
        """Return the active ``(element, mark)`` pairs.

        Nested links use the innermost element, and other marks use the outermost. Marks inside code are ignored.
        """
        if parent.leaf == "pre" or not (self._inline or parent.in_pre):
            return []
        marks = sorted(
            (elements[-(mark == _LINK)], mark)
            for mark, elements in self._inline.items()
        )
        if _CODE in self._inline:
            return [mark for mark in marks if mark[0] <= self._inline[_CODE][0]]
        return [*marks, (-1, _CODE)] if parent.in_pre else marks

    def _end_marks(self, index: int | None) -> None:
        """Close the inline elements that end at token ``index``, or those with no end tag if ``index`` is None."""
        for mark, elements in list(self._inline.items()):
            while elements and self._ends_here(elements[-1], index):
                elements.pop()
            if not elements:
                del self._inline[mark]

    def _ends_here(self, element: int, index: int | None) -> bool:
        tags = self._document.tags
        end = self._document.ends[element]
        return (
            tags[end : end + 1] != [f"/{tags[element]}"]
            if index is None
            else end == index
        )

    def _separate(self, gap: int) -> None:
        if self._continued == len(self._containers):
            self._gap = max(self._gap, gap)

    def _add_block(self, tag: str, cells: list) -> dict:
        depth = len(self._containers)
        capped_containers = (
            self._containers[: min(depth, MAX_NESTING) - 1] + self._containers[-1:]
        )
        continued = min(
            self._continued, len(capped_containers) - (self._continued < depth)
        )
        block = dict(
            tag=tag,
            gap=self._gap or _NEW_LINE,
            containers=capped_containers,
            continued=continued,
            cells=cells,
        )
        self._blocks.append(block)
        self._gap, self._continued = 0, depth
        return block

    def _boundary(self, tag: str) -> None:
        parent = self._open[-1]
        self._end_marks(None)
        if parent.leaf:
            self._space += "\n"
            return
        self._runs, self._space = None, ""
        if tag not in _CELL_TAGS:
            self._separate(
                _NEW_LINE
                if tag in _LINE_TAGS or tag in ("ul", "ol") and parent.in_item
                else _NEW_BLOCK
            )

    def _start_block(self, tag: str, element: int) -> None:
        while self._open[-1].tag == "p" or self._open[-1].tag in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._end_block()
        self._boundary(tag)
        parent = self._open[-1]
        end = self._document.ends[element]
        leaf = parent.leaf or (tag if tag in _LEAF_TAGS else None)
        in_pre = parent.in_pre or tag == "pre"
        self._open.append(
            _OpenBlock(
                tag,
                end,
                parent.rows,
                leaf,
                in_pre,
                parent.in_item,
                parent.depth,
                parent.numbers,
            )
        )
        if not parent.leaf and tag not in _PARAGRAPH_TAGS:
            self._note_structure(self._open[-1], element)
        if end == element:
            self._end_block()

    def _end_block(self) -> None:
        tag = self._open.pop().tag
        self._boundary(tag)
        if tag in ("li", "blockquote") and not self._open[-1].leaf:
            self._containers.pop()
            if self._continued > len(self._containers):
                self._continued, self._gap = len(self._containers), (
                    _NEW_LINE if tag == "li" else self._gap
                )

    def _note_structure(self, block: _OpenBlock, element: int) -> None:
        def parse_int_attribute(name: str, pattern: str) -> int:
            match = re.match(
                rf"\s*({pattern})(?![0-9])",
                self._document.attributes(element).get(name, ""),
            )
            return int(match[1]) if match else 1

        if block.tag == "li":
            block.in_item, item_number = True, block.numbers and str(
                next(block.numbers)
            )
            self._containers.append(
                {"tag": "li", "depth": max(block.depth, 1), "number": item_number}
            )
        elif block.tag == "blockquote":
            self._containers.append({"tag": "blockquote"})
        elif block.tag == "ul":
            block.numbers, block.depth = None, block.depth + 1
        elif block.tag == "ol":
            block.numbers = count(parse_int_attribute("start", "[+-]?[0-9]{1,50}"))
        elif block.tag == "table":
            block.rows = []
        elif block.tag == "hr":
            self._add_block("hr", [])
        elif block.tag in _CELL_TAGS:
            if self._gap or not block.rows or block.rows[-1] is not self._blocks[-1]:
                block.rows.append(self._add_block("tr", []))
            spanned_cells = [
                [] for _ in range(parse_int_attribute("colspan", "[1-9][0-9]?"))
            ]
            block.rows[-1]["cells"] += spanned_cells
            block.rows[0]["columns"] = max(
                block.rows[0].get("columns", 0), len(block.rows[-1]["cells"])
            )
            self._runs = spanned_cells[0]
