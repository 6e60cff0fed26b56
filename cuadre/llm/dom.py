"""A small, forgiving HTML tree with what main-text extraction needs of each node."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

_TOKEN = re.compile(r"<!--.*?(?:-->|$)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>|[^<]+|<", re.S)
_ATTRIBUTE = re.compile(r"(?:^|\s)(class|id|role|hidden|style)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?", re.I)
_WORDS = re.compile(r"[a-z]+")
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not page text.
SILENT = frozenset("script style noscript template textarea select option button title svg math iframe object canvas "
                   "audio video".split())
#: Those of them that may hold blocks.
HOLDS_BLOCKS = frozenset("noscript template object canvas audio video".split())
#: Elements whose content is no markup either.
RAW = frozenset("script style textarea title iframe".split())
#: Elements that stand within a line of text.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
_NO_BLOCK = INLINE | SILENT | VOID
#: An opening tag that ends an open element of these kinds, up to the named ancestor.
ENDS = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}


@dataclass(slots=True)
class Node:
    """A block element. ``runs`` holds its own text runs and child blocks in order."""

    tag: str
    parent: int
    depth: int
    names: frozenset[str]
    hidden: bool
    runs: list = field(default_factory=list)
    linked: int = 0


def parse(page: str) -> list[Node]:
    """The block elements of a page in order, the root first. Inline elements
    belong to their block; a run is a list of pieces of text."""
    nodes = [Node("root", -1, 0, frozenset(), False)]
    stack: list[tuple[str, int]] = [("root", 0)]
    links = at = 0
    run: list[str] = []
    while match := _TOKEN.match(page, at):
        at = match.end()
        tag = match[2]
        if tag is None:
            text = match[0]
            if text[0] != "<" or text == "<":
                if not run:
                    nodes[stack[-1][1]].runs.append(run)
                run.append(html.unescape(text) if "&" in text else text)
                if links:
                    nodes[stack[-1][1]].linked += len(text)
            continue
        tag = tag.lower()
        if tag == "head":  # holds silent elements only, and anything else ends it
            continue
        if tag not in INLINE:
            run = []
        elif tag == "br" and run:
            run.append(" ")
        if match[1]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if depth:
                links -= sum(name == "a" for name, _ in stack[depth:])
                del stack[depth:]
            continue
        if tag in SILENT:
            if tag in RAW:
                end = re.compile(f"</{re.escape(tag)}[^>]*>", re.I).search(page, at)
                at = end.end() if end else _end_of(page, tag, at, stack)
            elif not match[3].endswith("/"):
                at = _end_of(page, tag, at, stack)
            continue
        if tag in VOID:
            continue
        if tag in INLINE:
            stack.append((tag, stack[-1][1]))
            links += tag == "a"
            continue
        ends, within = ENDS.get(tag, ({"p"}, {"div", "td", "th", "li", "article", "section", "root", "body", "blockquote"}))
        for i in range(len(stack) - 1, 0, -1):
            if stack[i][0] in ends:
                links -= sum(name == "a" for name, _ in stack[i:])
                del stack[i:]
                break
            if stack[i][0] in within:
                break
        names, hidden = "", False
        if match[3]:
            for name, *values in _ATTRIBUTE.findall(match[3]):
                value = "".join(values).lower()
                if name.lower() in ("class", "id", "role"):
                    names += " " + value
                else:
                    hidden |= name.lower() == "hidden" or "display:none" in value.replace(" ", "")
        above = stack[-1][1]
        nodes.append(Node(tag, above, len(stack), frozenset(_WORDS.findall(names)), hidden))
        nodes[above].runs.append(len(nodes) - 1)
        stack.append((tag, len(nodes) - 1))
    return nodes


def _end_of(page: str, tag: str, at: int, stack: list[tuple[str, int]]) -> int:
    """The end of a silent element, which may hold others. Without a closing tag it
    ends with its parent. It ends at the first block before that if it cannot hold
    blocks, or if its parent is the page itself, whose text would be lost."""
    above = {name for name, _ in stack} | {"head", "body", "html"}
    inner: list[str] = []
    block = None
    while match := _TOKEN.match(page, at):
        start, at = match.start(), match.end()
        if match[2] is None:
            continue
        name = match[2].lower()
        if not match[1]:
            if block is None and name not in _NO_BLOCK:
                block = start
            if name == "body" or name == tag and tag in ("button", "option", "select"):
                return start if block is None else block
            if name in RAW:
                end = re.compile(f"</{re.escape(name)}[^>]*>", re.I).search(page, at)
                at = end.end() if end else at
            elif name not in VOID and not match[3].endswith("/"):
                inner.append(name)
        elif name == tag and tag not in inner:
            return at
        elif name in inner:
            del inner[len(inner) - 1 - inner[::-1].index(name):]
        elif name in above:
            whole = tag in HOLDS_BLOCKS and stack[-1][0] not in ("root", "html", "body")
            return start if whole or block is None else block
    return len(page) if block is None else block


def block_text(run: list[str]) -> str:
    """A run's text with white space as single spaces."""
    return " ".join("".join(run).split())
