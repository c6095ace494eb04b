"""Leaf blocks of HTML pages: runs of text between block-level tags, with their ancestors."""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape

# Elements whose begin and end separate blocks of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hr html label legend li main menu nav ol option p pre section select summary "
    "table tbody td tfoot th thead title tr ul".split()
)
# Elements without an end tag.
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
# An element that begins closes an open one of these, unless the container stands between them.
CLOSED_BY_NEXT = {"li": "ul ol menu", "dt": "dl", "dd": "dl", "tr": "table", "td": "tr table", "th": "tr table", "option": "select"}
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|svg|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?/][^>]*>",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile(r"[a-z]+")


@dataclass
class Block:
    """One leaf block: its text, the marks of its ancestors, its own tag, and how much of it is links."""

    text: str
    ancestors: tuple[str, ...]
    tag: str
    linked: float


def _marks(name: str, attributes: str) -> tuple[str, ...]:
    """The tag, and the words of its class, id and role without a plural s."""
    found = [name]
    if attributes:
        for groups in _NAMES.findall(attributes):
            found += ["." + w.rstrip("s") for w in _WORD.findall("".join(groups).lower())]
    return tuple(found)


def leaf_blocks(html: str) -> list[Block]:
    """All non-empty blocks in page order, white space folded and character references decoded.

    Scripts, styles, comments and other content that isn't shown are left out. Unclosed and stray tags are
    treated as browsers do in the common cases.
    """
    blocks: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    links, linked, end = 0, 0, 0

    def flush() -> None:
        nonlocal parts, linked
        text = " ".join(unescape("".join(parts)).split()) if parts else ""
        if text:
            tag = next((n for n, _ in reversed(stack) if n in BLOCK_TAGS), "")
            blocks.append(Block(text, stack[-1][1] if stack else (), tag, min(1.0, linked / len(text))))
        parts, linked = [], 0

    def close(name: str, until: str = "") -> None:
        nonlocal links
        for at in range(len(stack) - 1, -1, -1):
            if stack[at][0] == name:
                links -= sum(n == "a" for n, _ in stack[at:])
                del stack[at:]
                return
            if stack[at][0] in until.split():
                return

    for found in _MARKUP.finditer(html):
        if found.start() > end:
            parts.append(html[end : found.start()])
            linked += (found.start() - end) * (links > 0)
        end = found.end()
        name = found[3]
        if not name:
            continue
        name = name.lower()
        if name in BLOCK_TAGS:
            flush()
        elif name == "br":
            parts.append(" ")
        if found[2]:
            close(name)
        elif name not in VOID_TAGS and not found[4].endswith("/"):
            if name in BLOCK_TAGS:
                close("p", "button table td th")
            if name in CLOSED_BY_NEXT:
                close(name, CLOSED_BY_NEXT[name])
            above = stack[-1][1] if stack else ()
            stack.append((name, above + _marks(name, found[4])))
            links += name == "a"
    parts.append(html[end:])
    flush()
    return blocks
