"""Parse real-world HTML into a tree of its visible content.

The builder follows the HTML standard wherever it affects the extracted text: implied start and end tags, unmatched
end tags, and misplaced table content (foster parenting). It does not reopen implicitly closed formatting elements.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html import unescape

from twinlane.llm.html_style import StyleSheet

# As in browsers, elements nested deeper than this are flattened into siblings. Text and visibility are preserved.
MAX_DEPTH = 100

# Element categories from the HTML standard's parsing rules.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form
    header hgroup hr legend li listing main menu nav ol p pre search section summary table ul xmp""".split()
)
CELL_TAGS = frozenset(["td", "th"])
ROW_GROUP_TAGS = frozenset(["thead", "tbody", "tfoot"])
_TABLE_CONTAINER_TAGS = ROW_GROUP_TAGS | {"table", "tr"}
_TABLE_PART_TAGS = ROW_GROUP_TAGS | CELL_TAGS | {"tr", "caption"}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
_SCOPE_TAGS = CELL_TAGS | {
    "table",
    "caption",
    "template",
    "object",
    "marquee",
    "applet",
}
_PREFORMATTED_TAGS = frozenset(["pre", "listing", "textarea", "xmp"])
# <head> can be ignored: its valid children are never rendered anyway, and any other content belongs to the body.
_IGNORED_TAGS = frozenset(["html", "head", "body", "colgroup"])

# Start tag -> (tags it implicitly closes, container tags that prevent this if opened more recently).
_IMPLIED_END_TAGS = {
    "li": (["li"], ["ul", "ol", "menu", "dir"]),
    "dt": (["dt", "dd"], ["dl"]),
    "dd": (["dt", "dd"], ["dl"]),
    "option": (["option"], ["select", "datalist"]),
    "optgroup": (["optgroup"], ["select"]),
    "rt": (["rt", "rp"], ["ruby"]),
    "rp": (["rt", "rp"], ["ruby"]),
    "button": (["button"], []),
}

_MARKUP = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+ (?: "[^"]*+"? | '[^']*+'? )? )*+) >?
           | !-- (?: -?> | .*?--!?> | .* )
           | [!?/] [^>]*+ >? )""",
    re.VERBOSE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?""", re.ASCII
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE | re.ASCII)
    for tag in _RAW_TEXT_TAGS
}
_OVERLONG_REFERENCE = re.compile(r"&#([0-9]{8,})")

_TEXT, _START, _END = range(3)


@dataclass(slots=True)
class Element:
    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)
    display: str = ""
    visible: bool = True
    preformatted: bool = False


def build_tree(html: str) -> Element:
    """Parse a page into a tree of rendered elements and visible text, in linear time."""
    html = (
        html.removeprefix("﻿")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    tokens = list(_tokenize(html))
    builder = _TreeBuilder(
        StyleSheet(
            value for kind, tag, value in tokens if kind == _TEXT and tag == "style"
        )
    )
    for kind, tag, value in tokens:
        if kind == _TEXT:
            builder.add_text(value)
        elif tag in _IGNORED_TAGS:
            continue
        elif kind == _START or tag == "br":
            builder.start(tag, value)
        else:
            builder.end(tag)
    return builder.root


def _tokenize(html: str) -> Iterator[tuple[int, str, str]]:
    """Yield ``(kind, tag, value)`` tokens. A tag's value is its attribute string; raw text carries its enclosing tag."""
    position = 0
    while match := _MARKUP.search(html, position):
        if match.start() > position:
            yield _TEXT, "", _decode_entities(html[position : match.start()])
        (slash, name, attributes), position = match.groups(), match.end()
        if not name:
            continue
        tag = name.lower()
        yield _END if slash else _START, tag, attributes
        if not slash and tag in _PREFORMATTED_TAGS and html.startswith("\n", position):
            position += 1
        if not slash and tag in _RAW_TEXT_TAGS:
            end = _RAW_TEXT_ENDS[tag].search(html, position).start()
            if tag != "style" or _parse_attributes(attributes).get(
                "media", ""
            ).lower() in ("", "all", "screen"):
                yield _TEXT, tag, (
                    _decode_entities(html[position:end])
                    if tag == "textarea"
                    else html[position:end]
                )
            position = end
    if position < len(html):
        yield _TEXT, "", _decode_entities(html[position:])


def _decode_entities(text: str) -> str:
    """Decode HTML character references.

    Decimal references are truncated to eight significant digits, which is already outside the Unicode range,
    because integers with thousands of digits fail to parse.
    """
    if "&" not in text:
        return text
    return unescape(
        _OVERLONG_REFERENCE.sub(lambda match: f"&#0{match[1].lstrip('0')[:8]}", text)
    )


def _parse_attributes(text: str) -> dict[str, str]:
    return {
        name.lower(): "".join(values)
        for name, *values in reversed(_ATTRIBUTE.findall(text))
    }


class _TreeBuilder:
    """Builds the tree using a stack of open elements. Depths are indexed by tag to avoid scanning the stack."""

    def __init__(self, stylesheet: StyleSheet):
        self.root = Element("body")
        self._styles = stylesheet
        self._open = [self.root]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._scope_depths, self._block_depths = [0], [0]

    def add_text(self, text: str) -> None:
        parent = self._open[-1]
        if parent.tag in _TABLE_CONTAINER_TAGS and text.isspace():
            return
        if self._shows(parent, ""):
            self._attach(
                text if parent.visible else " ",
                misplaced=parent.tag in _TABLE_CONTAINER_TAGS,
            )

    def start(self, tag: str, attributes: str) -> None:
        if tag in _TABLE_PART_TAGS:
            if not self._depths["table"]:
                return
            self._make_room_in_table(tag)
        elif (
            tag == "a" or tag == "table" and self._open[-1].tag in _TABLE_CONTAINER_TAGS
        ):
            self.end(tag)
        elif tag in _IMPLIED_END_TAGS:
            tags_to_close, container_tags = _IMPLIED_END_TAGS[tag]
            self._close(
                tags_to_close,
                above=max(self._depth(container_tags), self._scope_depths[-1]),
            )
        if tag in BLOCK_TAGS:
            self._close(["p"], above=self._scope_depths[-1])
            if tag in HEADING_TAGS and self._open[-1].tag in HEADING_TAGS:
                self._pop()
        self._push(tag, _parse_attributes(attributes) if attributes else {})
        if (
            tag in _VOID_TAGS
            or attributes.endswith("/")
            and self._depth(["svg", "math"])
        ):
            self._pop()

    def end(self, tag: str) -> None:
        if tag in _TABLE_PART_TAGS:
            self._close([tag], above=self._depth(["table"]))
        elif tag in _SCOPE_TAGS:
            self._close([tag], above=0)
        elif tag not in BLOCK_TAGS:
            self._close_inline(tag)
        elif (
            not self._close(
                HEADING_TAGS if tag in HEADING_TAGS else [tag],
                above=self._scope_depths[-1],
            )
            and tag == "p"
        ):
            self._push(tag, {})
            self._pop()

    def _close_inline(self, tag: str) -> None:
        """Close an inline element unless it contains an open block. A hidden element closes along with such blocks."""
        element = self._open[self._depth([tag])]
        is_hidden = element.display == "none" or not element.visible
        self._close(
            [tag], above=(self._scope_depths if is_hidden else self._block_depths)[-1]
        )

    def _make_room_in_table(self, tag: str) -> None:
        parent_tags = (
            _TABLE_CONTAINER_TAGS
            if tag in CELL_TAGS
            else ROW_GROUP_TAGS | {"table"} if tag == "tr" else ["table"]
        )
        self._pop_to(self._depth(parent_tags))
        if tag in CELL_TAGS and self._open[-1].tag != "tr":
            self._push("tr", {})

    def _push(self, tag: str, attributes: dict[str, str]) -> None:
        parent, depth = self._open[-1], len(self._open)
        style = self._styles.declarations(tag, attributes)
        white_space = style.get(
            "white-space",
            "pre" if parent.preformatted or tag in _PREFORMATTED_TAGS else "",
        )
        element = Element(
            tag,
            attributes,
            display=style.get("display", "") if self._shows(parent, tag) else "none",
            visible={"hidden": False, "collapse": False, "visible": True}.get(
                style.get("visibility"), parent.visible
            ),
            preformatted=white_space.startswith(("pre", "break")),
        )
        if element.display != "none":
            self._attach(
                element,
                misplaced=parent.tag in _TABLE_CONTAINER_TAGS
                and tag not in _TABLE_PART_TAGS,
            )
        self._open.append(element)
        self._depths[tag].append(depth)
        self._scope_depths.append(
            depth if tag in _SCOPE_TAGS else self._scope_depths[-1]
        )
        self._block_depths.append(
            depth if tag in _SCOPE_TAGS or tag in BLOCK_TAGS else self._block_depths[-1]
        )

    @staticmethod
    def _shows(parent: Element, tag: str) -> bool:
        is_collapsed = (
            parent.tag == "details"
            and "open" not in parent.attributes
            and tag != "summary"
        )
        return parent.display != "none" and not is_collapsed

    def _attach(self, node: Element | str, misplaced: bool) -> None:
        if len(self._open) > MAX_DEPTH:
            if isinstance(node, str):
                self._open[MAX_DEPTH].children.append(node)
            else:
                self._separate(node)
        elif misplaced:
            self._open[self._depth(["table"]) - 1].children.insert(-1, node)
        else:
            self._open[-1].children.append(node)

    def _separate(self, element: Element) -> None:
        """Insert a line break in place of a line-breaking element nested deeper than ``MAX_DEPTH``."""
        if element.display != "none" and (
            element.tag in BLOCK_TAGS
            or element.tag in _TABLE_PART_TAGS
            or element.tag == "br"
        ):
            self._open[MAX_DEPTH].children.append(Element("div"))

    def _depth(self, tags: Iterable[str]) -> int:
        """Return the depth of the innermost open element matching any of ``tags``, or 0 if there is none."""
        return max(
            [depths[-1] for tag in tags if (depths := self._depths[tag])], default=0
        )

    def _close(self, tags: Iterable[str], above: int) -> bool:
        depth = self._depth(tags)
        if depth > above:
            self._pop_to(depth - 1)
        return depth > above

    def _pop_to(self, depth: int) -> None:
        while len(self._open) > depth + 1:
            self._pop()

    def _pop(self) -> None:
        element = self._open.pop()
        self._depths[element.tag].pop()
        self._scope_depths.pop()
        self._block_depths.pop()
        if len(self._open) > MAX_DEPTH:
            self._separate(element)
