"""Cuts an HTML page into text blocks, each with the path of elements that leads to it."""

from __future__ import annotations

import re
from html import unescape

_INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup "
                    "time tt u var wbr".split())
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose end tag may be left out: the next one of the same group ends them.
_SELF_ENDING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
                "option": {"option"}}
_SPACED = frozenset(("br", "img", "wbr"))

# A quote opens a value only after an equals sign; elsewhere it is a character like any other.
# A value that is never closed does not count as one, so that the tag ends at the next sign for it.
_ATTRIBUTES = r"(?:=\s*+(?:\"[^\"]*+\"|'[^']*+')|[^>])*+"
# A comment, script, style or frame without an end goes on to the end of the page.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|(?P<open_comment>\Z))|<(?P<script>script|style|iframe)(?=[\s/>]).*?(?:</(?P=script)\s*>|(?P<open_script>\Z))"
    rf"|<(?P<hidden>noscript|template|svg|math|object)(?=[\s/>])(?P<inside>{_ATTRIBUTES})>"
    rf"|<(?P<closing>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>{_ATTRIBUTES})>|<[!?][^>]*>", re.S | re.I)
_HIDDEN_END = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in ("noscript", "template", "svg", "math", "object")}
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
# Words of a name such as "postBody", "site-header" or "col-md-8".
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]{1,2}(?![0-9])")


def _labels(tag: str, attributes: str) -> tuple[str, ...]:
    """The element's name and the words in its class, id and role."""
    if "=" not in attributes:
        return (tag,)
    return (tag, *(f".{part.lower()}" for m in _NAMES.finditer(attributes) for part in _PART.findall(m[1] or m[2] or m[3] or "")))


def page_blocks(html: str) -> list[tuple[tuple[str, ...], str, float]]:
    """``(path, text, share of the text in links)`` for each non-empty block, in page order.

    Inline elements do not end a block. Character references are decoded and white space
    becomes one space. Scripts, styles and comments are no text, nor is what stands in a
    drawing, formula or embedded object; of one that is never closed only the tag is left out.
    """
    blocks: list[tuple[tuple[str, ...], str, float]] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    path: tuple[str, ...] = ()
    parts: list[str] = []
    linked, in_link, at = 0, False, 0
    never_closed: set[str] = set()

    def flush() -> None:
        nonlocal linked
        if parts and (text := " ".join(unescape("".join(parts)).split())):
            blocks.append((path, text, min(1.0, linked / len(text))))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            parts.append(text)
            linked += len(text) * in_link

    # Behind the last closing sign there is no markup; looking for its end there would take long.
    last = html.rfind(">") + 1
    while m := _MARKUP.search(html, at, last):
        add(html[at:m.start()])
        at = m.end()
        if m["open_comment"] is not None or m["open_script"] is not None:
            at = len(html)
            break
        if m["hidden"]:
            hidden = m["hidden"].lower()
            if hidden not in never_closed and not (hidden in ("svg", "math") and m["inside"].endswith("/")):
                if end := _HIDDEN_END[hidden].search(html, at):
                    at = end.end()
                else:
                    never_closed.add(hidden)
        if not m["tag"]:
            continue
        tag, closing = m["tag"].lower(), bool(m["closing"])
        if tag in _INLINE:
            in_link = not closing if tag == "a" else in_link
            if tag in _SPACED:
                parts.append(" ")
            continue
        flush()
        in_link = False
        if closing:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == tag:
                    path = stack[depth][1]
                    del stack[depth:]
                    break
        elif tag not in _EMPTY:
            while stack and stack[-1][0] in _SELF_ENDING.get(tag, ()):
                path = stack.pop()[1]
            stack.append((tag, path))
            path = (*path, *_labels(tag, m["attributes"]))
    add(html[at:])
    flush()
    return blocks
