"""Minimal DOM tree with CSS selector matching, built on the standard library's HTML parser."""

import re
from html.parser import HTMLParser

VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)


class Node:
    def __init__(self, tag, attributes, parent):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent

    def lineage(self):
        node = self
        while node.parent:
            yield node
            node = node.parent

    def fits(self, selector):
        tag = re.match(r"[\w-]*", selector)[0].lower()
        required_attrs = re.findall(r'\[([\w-]+)="([^"]*)"\]', selector)
        classes = re.findall(r"\.([\w-]+)", re.sub(r"\[.*?\]", "", selector))
        return (
            tag in ("", self.tag)
            and all(
                name in self.attributes.get("class", "").split() for name in classes
            )
            and all(
                self.attributes.get(name.lower()) == value
                for name, value in required_attrs
            )
        )


class Tree(HTMLParser):
    def __init__(self, body):
        super().__init__()
        self.current = Node("", {}, None)
        self.elements = []
        self.texts = []
        self.in_text = False
        self.feed(body)
        self.close()

    def handle_starttag(self, tag, attrs):
        node = Node(
            tag, {name: value or "" for name, value in reversed(attrs)}, self.current
        )
        self.elements.append(node)
        self.current, self.in_text = self.current if tag in VOID_TAGS else node, False

    def handle_endtag(self, tag):
        for node in self.current.lineage():
            if node.tag == tag:
                self.current, self.in_text = node.parent, False
                return

    def handle_comment(self, data):
        self.in_text = False

    def handle_data(self, data):
        if self.current.tag not in ("script", "style"):
            previous_text = self.texts.pop()[1] if self.in_text else ""
            self.texts.append((self.current, previous_text + data))
            self.in_text = True

    def select(self, selector):
        *ancestor_selectors, target_selector = selector.partition("::")[0].split()
        matches = []
        for element in self.elements:
            if element.fits(target_selector):
                unmatched_selectors = list(ancestor_selectors)
                for ancestor in element.parent.lineage():
                    if unmatched_selectors and ancestor.fits(unmatched_selectors[-1]):
                        unmatched_selectors.pop()
                if not unmatched_selectors:
                    matches.append(element)
        return matches

    def values(self, selector):
        matches = self.select(selector)
        if selector.endswith("::text"):
            return [text for parent, text in self.texts if parent in matches]
        name = re.search(r"::attr\((.*)\)", selector)[1].lower()
        return [node.attributes[name] for node in matches if name in node.attributes]

    def text(self, node):
        return "".join(text for parent, text in self.texts if node in parent.lineage())
