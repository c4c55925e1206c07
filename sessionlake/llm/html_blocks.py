"""Cut a page into its leaf blocks of text, each with what encloses it."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

#: Elements whose content is not text of the page.
UNSEEN = frozenset("script style template noscript textarea select title svg iframe object".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr "
    "math maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms "
    "mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr mlabeledtr munder munderover none semantics annotation "
    "annotation-xml".split())
#: A new element of these closes an open one of the same kind.
_SAME = frozenset("li dt dd tr td th option".split())
#: A tag up to its end, or as far as it could be one: the last group tells whether it ends.  Quotes enclose values only.
_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/<>]*)((?:[^=<>]|=\s*+(?:"[^"]*"|'[^']*')?)*+)(>?)""")
#: The same without regard to quotes.
_BARE_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/<>]*)([^<>]*)(>?)")
#: Words that make a class tell a page's state, such as ``has-sidebar`` or ``comments-open``, not what an element is.
_STATES = frozenset("has no with without is enabled disabled open opened closed collapsed expanded fixed sticky".split())
#: Elements that hold the whole page; their classes say nothing about a part of it.
_WHOLE = frozenset(("html", "body"))
_NAMED = re.compile(r"""(?:^|[\s"'])(class|id|role|hidden|style)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)
_WORD = re.compile(r"[a-z]+")


@dataclass
class Block:
    text: str
    inside: tuple[str, ...]
    """Names of the enclosing elements, and ``.word`` for each word of their classes, ids and roles."""
    linked: float
    """Share of the characters that are in links."""


def _marks(name: str, attributes: str) -> list[str]:
    marks = [name]
    for m in _NAMED.finditer(attributes) if attributes else ():
        value = (m[2] or m[3] or m[4] or "").lower()
        if m[1].lower() == "hidden" or m[1].lower() == "style" and re.search(r"display\s*:\s*none", value):
            marks.append(".hidden")
        elif m[1].lower() != "style" and name not in _WHOLE:
            for part in value.split():
                words = _WORD.findall(part)
                marks += ["." + w for w in words] if _STATES.isdisjoint(words) else []
    return marks


def blocks(html: str) -> list[Block]:
    """Blocks in page order, references decoded and white space turned into single spaces; empty ones are left out.

    What encloses a ``main`` element doesn't count as enclosing its blocks: a
    page's main part belongs to no menu, form or sidebar around it.
    """
    found: list[Block] = []
    open_: list[tuple[str, list[str], Counter[str] | None]] = []
    inside: Counter[str] = Counter()
    parts: list[tuple[str, bool]] = []

    def flush() -> None:
        text = " ".join(unescape("".join(p for p, _ in parts)).split())
        if text:
            linked = sum(len(p) for p, link in parts if link) / sum(len(p) for p, _ in parts)
            found.append(Block(text, tuple(m for m, n in inside.items() if n), linked))
        parts.clear()

    def close(name: str) -> None:
        nonlocal inside
        while True:
            last, marks, around = open_.pop()
            if around is None:
                inside.subtract(marks)
            else:
                inside = around
            if last == name:
                return

    at, size, again = 0, len(html), 0
    while at < size:
        begin = html.find("<", at)
        if begin < 0:
            begin = size
        if begin > at:
            parts.append((html[at:begin], inside["a"] > 0))
        if begin == size:
            break
        if html.startswith("<!--", begin):
            end = html.find("-->", begin + 4)
            at = size if end < 0 else end + 3
            continue
        if html[begin + 1:begin + 2] in ("!", "?"):
            end = html.find(">", begin)
            at = size if end < 0 else end + 1
            continue
        # text such as "i <n" is read again after a tag that doesn't end, so quotes count only while little is
        tag = (_TAG if again <= size else _BARE_TAG).match(html, begin)
        if not tag or not tag[4]:
            again += tag.end() - begin if tag else 0
            parts.append(("<", inside["a"] > 0))
            at = begin + 1
            continue
        at, name = tag.end(), tag[2].lower()
        if name not in INLINE:
            if name == "br":
                parts.append((" ", inside["a"] > 0))
                continue
            flush()
        if tag[1]:
            if inside[name] > 0:
                close(name)
        elif name in UNSEEN:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(html, at)
            at = end.end() if end else size
        elif name not in VOID:
            if name not in INLINE and inside["p"] > 0:
                close("p")
            if name in _SAME and open_ and open_[-1][0] == name:
                close(name)
            marks = _marks(name, tag[3])
            if name == "main":
                open_.append((name, marks, inside))
                inside = Counter(marks)
            else:
                open_.append((name, marks, None))
                inside.update(marks)
    flush()
    return found
