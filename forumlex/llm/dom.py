"""A lenient HTML parser that builds a tree of block elements and their text runs."""

import re
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

# Block elements end a text run; void elements have no content or end tag.
BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p
    pre section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not rendered as text.
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    "p": BLOCK_TAGS,
}
_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
      | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
      | [!?][^>]*(?:>|\Z))""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(slots=True, eq=False)
class Element:
    """A block element. ``names`` holds its classes, id and role, lowercased with digits removed."""

    tag: str
    names: str
    parent: "Element | None"
    children: list["Element"] = field(default_factory=list)


@dataclass(slots=True)
class Block:
    """A text run directly inside ``element``. ``linked`` counts the characters inside links."""

    element: Element
    text: str
    linked: int


class Page:
    """A parsed page with ``elements`` (root first) and text ``blocks``, both in document order."""

    def __init__(self, html: str):
        self.elements = [Element("body", "", None)]
        self.blocks = []
        self._current = self.elements[0]
        self._open = dict.fromkeys(BLOCK_TAGS, 0)
        self._texts = []
        self._linked = 0
        self._in_link = False
        self._unshown = None
        self._unshown_depth = 0
        self._unshown_blocks = 0
        parts = iter(_MARKUP_PATTERN.split(html.removeprefix("\ufeff")))
        self._add_text(next(parts))
        for _, closing, tag, attributes, text in zip(*[parts] * 5):
            if tag:
                self._add_tag(tag.lower(), bool(closing), attributes)
            if text and not self._unshown_depth:
                self._add_text(text)
        self._end_block()

    def _add_tag(self, tag: str, is_closing: bool, attributes: str) -> None:
        if self._unshown_depth and self._skips(tag, is_closing):
            return
        names, is_hidden = _read_attributes(attributes) if attributes else ("", False)
        if (
            (is_hidden or tag in _NON_TEXT_TAGS)
            and not is_closing
            and tag not in BLOCK_TAGS
        ):
            has_content = tag not in _VOID_TAGS and not attributes.endswith("/")
            self._unshown, self._unshown_depth, self._unshown_blocks = (
                tag,
                int(has_content),
                0,
            )
        elif tag in BLOCK_TAGS:
            self._end_block()
            if is_closing:
                self._close(tag)
            elif tag not in _VOID_TAGS:
                self._begin(tag, "hidden" if is_hidden else names)
        elif tag == "a":
            self._in_link = not is_closing and "href" in attributes.lower()
        elif tag == "br":
            self._texts.append(" ")

    def _skips(self, tag: str, is_closing: bool) -> bool:
        """Track nesting inside a non-rendered element and return whether to skip ``tag``.

        An unclosed element ends with its enclosing block.
        """
        depth_delta = -1 if is_closing else 1
        self._unshown_depth += depth_delta * (tag == self._unshown)
        self._unshown_blocks += depth_delta * (tag in BLOCK_TAGS)
        if self._unshown_blocks < 0:
            self._unshown_depth = 0
        return self._unshown_blocks >= 0

    def _begin(self, tag: str, names: str) -> None:
        while tag in _CLOSED_BY.get(self._current.tag, ()):
            self._close(self._current.tag)
        element = Element(tag, names, self._current)
        self._current.children.append(element)
        self.elements.append(element)
        self._current = element
        self._open[tag] += 1

    def _close(self, tag: str) -> None:
        target_depth = max(self._open[tag] - 1, 0)
        while self._open[tag] > target_depth:
            self._open[self._current.tag] -= 1
            self._current = self._current.parent
        self._in_link = False

    def _add_text(self, text: str) -> None:
        self._texts.append(unescape(text))
        if self._in_link:
            self._linked += len(self._texts[-1])

    def _end_block(self) -> None:
        if self._texts:
            if text := " ".join("".join(self._texts).split()):
                self.blocks.append(
                    Block(self._current, text, min(self._linked, len(text)))
                )
            self._texts, self._linked = [], 0


@lru_cache(maxsize=1024)
def _read_attributes(source: str) -> tuple[str, bool]:
    """Return an element's normalized class, id and role names, and whether it is hidden."""
    attributes = {
        name: "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(source.lower())
    }
    names = " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
    is_hidden = "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )
    return " ".join(re.sub(r"\d+", "", names).split()), is_hidden
