"""HTML parsing and CSS selector matching, run per page by the extraction job.

An end tag closes all open descendants of its element, an unmatched end tag is ignored, and any remaining elements
are closed at the end of the input. The contents of comments, scripts and styles are skipped.
"""

import re
from bisect import bisect_left
from collections import defaultdict
from html.entities import html5
from itertools import accumulate

from sitecorpus.functions.text import unescape
from sitecorpus.runtime.shipping import register_module_by_value

register_module_by_value(__name__)

# Supported CSS selectors: tag, class, attribute equality and descendant. The regexes work the same in Java and Python.
_IDENTIFIER = r"(?:[A-Za-z0-9_-]|[^\x00-\xa0])+"
_CLASS_OR_ATTRIBUTE_SELECTOR = rf"""\.({_IDENTIFIER})|\[ *({_IDENTIFIER}) *= *(?:"([^"\\]*)"|'([^'\\]*)'|({_IDENTIFIER})) *\]"""
_COMPOUND_SELECTOR = (
    rf"(?![ \t\n:]|$)(\*|{_IDENTIFIER})?+((?:{_CLASS_OR_ATTRIBUTE_SELECTOR})*+)"
)
_DESCENDANT_SELECTOR = rf"[ \t\n]*{_COMPOUND_SELECTOR}(?:[ \t\n]+{_COMPOUND_SELECTOR})*"
ELEMENT_SELECTOR = rf"\A{_DESCENDANT_SELECTOR}[ \t\n]*$"
VALUE_SELECTOR = rf"\A{_DESCENDANT_SELECTOR}::(?:text|attr\({_IDENTIFIER}\))[ \t\n]*$"

# Matches a tag (including the contents of a script or style), a comment, a truncated tag, or a declaration.
_MARKUP_PATTERN = re.compile(
    r"""<(?: (?:(?=(script|style)[\s/>]))? (/?[a-z][^\s/>]*+) ((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+) >
             (?(1) .*? (?=</\1[\s/>]|\Z))
           | !(?=--) .*? (?:-->|\Z)
           | /?[a-z] .*
           | [!?/] [^>]*+ >? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_ATTRIBUTE_ENTITY_PATTERN = re.compile(
    r"&(?:#\w+;?|([A-Za-z0-9]++(?:;|(?!=))))", re.ASCII
)
_SELF_CLOSING_SUFFIXES = ("/", " /", "\n/", "\t/", '"/', "'/")
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_COMMENT, _STRAY = "!", "/"


class Selector:
    """A parsed CSS selector: one ``(tag, classes, attribute values)`` step per level, plus any attribute to extract."""

    def __init__(self, text: str):
        if not (re.match(ELEMENT_SELECTOR, text) or re.match(VALUE_SELECTOR, text)):
            raise ValueError(f"Unsupported selector: {text}")
        path, attribute = re.fullmatch(
            r"(?s)(.*?)(?:::text|::attr\(([^()]*)\))?", text.strip()
        ).groups()
        self.attribute = attribute and attribute.lower()
        self.steps = []
        for step in re.finditer(_COMPOUND_SELECTOR, path):
            predicates = re.findall(_CLASS_OR_ATTRIBUTE_SELECTOR, step[2])
            classes = {name for name, *_ in predicates if name}
            attrs = {
                (name.lower(), "".join(value)) for _, name, *value in predicates if name
            }
            self.steps.append(((step[1] or "*").lower(), classes, attrs))


class Document:
    """A tokenized HTML body in parallel lists: token ``i`` is the tag ``tags[i]`` followed by raw text ``texts[i]``.

    An element is identified by the index of its start tag and spans the tokens up to ``ends[element]``.
    """

    def __init__(self, body: str):
        parts = _MARKUP_PATTERN.split(body)
        self.tags = tags = [tag.lower() if tag else _COMMENT for tag in parts[2::4]]
        self.texts = parts[4::4]
        self.ends = ends = [len(tags)] * len(tags)
        self._raw_attributes = raw_attributes = parts[3::4]
        self._by_tag = by_tag = defaultdict(list)
        open_elements, open_counts = [], defaultdict(int)
        for index, tag in enumerate(tags):
            if tag[0] == "/":
                name, closed_tag = tag[1:], None
                if not open_counts[name]:
                    tags[index] = _STRAY
                    continue
                while closed_tag != name:
                    element = open_elements.pop()
                    ends[element], closed_tag = index, tags[element]
                    open_counts[closed_tag] -= 1
            elif tag != _COMMENT:
                by_tag[tag].append(index)
                if (
                    tag in _VOID_ELEMENTS
                    or raw_attributes[index][-2:] in _SELF_CLOSING_SUFFIXES
                ):
                    ends[index] = index
                else:
                    open_elements.append(index)
                    open_counts[tag] += 1

    def attributes(self, element: int) -> dict[str, str]:
        """Return an element's attributes with entities decoded. For duplicate names, the first value is kept."""
        matches = reversed(_ATTRIBUTE_PATTERN.findall(self._raw_attributes[element]))
        return {
            name.lower(): _decode_attribute(double_quoted or single_quoted or unquoted)
            for name, double_quoted, single_quoted, unquoted in matches
        }

    def elements(self, tag: str = "*") -> list[int]:
        if tag == "*":
            return sorted(
                element for elements in self._by_tag.values() for element in elements
            )
        return self._by_tag.get(tag, [])

    def select(self, selector: Selector) -> list[int]:
        """Return the matching elements in document order."""
        matches = None
        for tag, classes, attrs in selector.steps:
            candidates = self.elements(tag)
            if matches is not None:
                max_ends = [
                    0,
                    *accumulate((self.ends[match] for match in matches), max),
                ]
                candidates = [
                    element
                    for element in candidates
                    if max_ends[bisect_left(matches, element)] > element
                ]
            if classes:
                candidates = [
                    e
                    for e in candidates
                    if classes.issubset(self.attributes(e).get("class", "").split())
                ]
            matches = (
                [e for e in candidates if attrs <= self.attributes(e).items()]
                if attrs
                else candidates
            )
        return matches

    def values(self, selector: Selector) -> list[str]:
        """Return the values extracted by a ``::attr(name)`` or ``::text`` selector, in document order."""
        matches = self.select(selector)
        if selector.attribute:
            attr_values = (
                self.attributes(element).get(selector.attribute) for element in matches
            )
            return [value for value in attr_values if value is not None]
        # Collect direct text children: skip child elements, and merge text across unmatched end tags.
        text_nodes = defaultdict(str)
        for element in matches:
            index = node = element
            while index < self.ends[element]:
                if index > element and self.tags[index] != _STRAY:
                    index = node = (
                        index if self.tags[index] == _COMMENT else self.ends[index]
                    )
                if index < self.ends[element]:
                    text_nodes[node] += self.texts[index]
                index += 1
        return [unescape(text) for _, text in sorted(text_nodes.items()) if text]

    def text(self, element: int) -> str:
        """Return all text inside an element, with entities decoded."""
        return "".join(map(unescape, self.texts[element : self.ends[element]]))


def _decode_attribute(value: str) -> str:
    """Decode entities. Named entities must match in full and not precede ``=``, so ``?a=1&copy=2`` is preserved."""
    if "&" not in value:
        return value
    return _ATTRIBUTE_ENTITY_PATTERN.sub(
        lambda match: (
            unescape(match[0]) if not match[1] or match[1] in html5 else match[0]
        ),
        value,
    )
