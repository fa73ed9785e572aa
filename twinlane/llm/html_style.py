"""Parse and resolve the subset of CSS that controls text visibility and layout."""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

# Elements that a browser with scripting enabled does not render as text.
_UNRENDERED_TAGS = frozenset(
    """audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style template title
    video""".split()
)

_COMMENT = re.compile(r"/\*(?:.*?\*/|.*)", re.DOTALL)
_UP_TO_BRACE = re.compile(r"([^{}]*+)([{}]|\Z)")
_SELECTOR = re.compile(r"[\w-]*+(?:[.#][\w-]++)*+")
_SELECTOR_PART = re.compile(r"[.#]?[\w-]+")
_DECLARATION = re.compile(
    r"(?:^|;)\s*+(display|visibility|white-space)\s*+:\s*+([\w-]++)\s*+(!\s*+important)?"
)
_INLINE_SPECIFICITY = (float("inf"),)


class StyleSheet:
    """A page's CSS rules for ``display``, ``visibility`` and ``white-space``.

    Supports compound selectors made of a tag, classes and an id. Selectors with combinators and rules nested in
    at-rules such as ``@media`` are ignored because they depend on context beyond the element itself.
    """

    def __init__(self, sources: Iterable[str]):
        self._rules: dict[str, dict[frozenset[str], dict]] = defaultdict(dict)
        rules = (rule for source in sources for rule in _parse_top_level_rules(source))
        for source_order, (selectors, body) in enumerate(rules):
            declarations = _declared(body)
            for selector in map(
                str.strip, selectors.split(",") if declarations else ()
            ):
                if selector and _SELECTOR.fullmatch(selector):
                    parts = [
                        part if part[0] in ".#" else part.lower()
                        for part in _SELECTOR_PART.findall(selector)
                    ]
                    priority = (
                        selector.count("#"),
                        selector.count("."),
                        len(parts),
                        source_order,
                    )
                    merged_declarations = self._rules[parts[-1]].setdefault(
                        frozenset(parts), {}
                    )
                    merged_declarations.update(
                        {key: (priority, value) for key, value in declarations.items()}
                    )

    def declarations(self, tag: str, attributes: dict[str, str]) -> dict[str, str]:
        """Resolve an element's property values from browser defaults, stylesheet rules and its inline ``style``."""
        if tag in _UNRENDERED_TAGS:
            return {"display": "none"}
        style = (
            {"display": "none"}
            if "hidden" in attributes or tag == "dialog" and "open" not in attributes
            else {}
        )
        if self._rules or "style" in attributes:
            classes = (f".{name}" for name in attributes.get("class", "").split())
            element_selectors = {tag, f"#{attributes.get('id', '')}", *classes}
            candidates = [
                (key, (_INLINE_SPECIFICITY, value))
                for key, value in _declared(attributes.get("style", "")).items()
            ]
            for selector in element_selectors & self._rules.keys():
                for parts, declarations in self._rules[selector].items():
                    candidates += (
                        declarations.items() if parts <= element_selectors else ()
                    )
            cascade = sorted(
                (important, priority, name, value)
                for (important, name), (priority, value) in candidates
            )
            style.update((name, value) for _, _, name, value in cascade)
        return style


def _declared(body: str) -> dict[tuple[bool, str], str]:
    """Parse a declaration block into a mapping from ``(is_important, property)`` to value."""
    return {
        (bool(important), name): value
        for name, value, important in _DECLARATION.findall(body.lower())
    }


def _parse_top_level_rules(source: str) -> Iterator[tuple[str, str]]:
    depth, selectors = 0, ""
    for text, brace in _UP_TO_BRACE.findall(_COMMENT.sub("", source)):
        if brace == "{":
            selectors = "" if depth else text.rpartition(";")[2]
            depth += 1
        elif depth:
            depth -= 1
            yield selectors, text
