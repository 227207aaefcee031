"""Determine which elements are hidden by a page's embedded stylesheets.

Only unconditional rules with a simple selector (tag, class, id, tag.class or tag#id) can hide an element. Rules that
depend on context, such as an ancestor, hover state or viewport width, can only prevent an element from being hidden.
"""

import re
from collections.abc import Iterator, Mapping
from typing import NamedTuple

_HIDING_VALUES = ("collapse", "hidden", "none")
_COMMENT_OR_STRING = re.compile(
    r"""/\*.*?(?:\*/|\Z)|"[^"\n]*+"?|'[^'\n]*+'?""", re.DOTALL
)
_UP_TO_BRACE = re.compile(r"([^{}]*+)([{}]|\Z)")
_DECLARATION = re.compile(
    r"(?:^|;)\s*+(display|visibility)\s*+:\s*+([a-z-]++)(\s*+!\s*+important)?"
)
_BRACKETED = re.compile(r"\([^()]*+\)|\[[^\[\]]*+\]")
_SIMPLE_SELECTOR = re.compile(r"([\w-]*+)((?:[.#](?:[\w-]|\\.)++)?)")


class _CascadeValue(NamedTuple):
    """A CSS property value, ordered by cascade precedence. The greatest value applies."""

    is_important: bool
    specificity: tuple[int, int, int]
    order: int
    value: str


def _parse_rules(css: str) -> Iterator[tuple[str, str, bool]]:
    """Yield each rule's selectors, declarations, and whether it is nested in a block such as a media query."""
    preludes = []
    for text, brace in _UP_TO_BRACE.findall(_COMMENT_OR_STRING.sub("", css)):
        if brace == "{":
            preludes.append(text.rpartition(";")[2])
        elif preludes:
            yield _BRACKETED.sub(":", preludes.pop()), text.lower(), bool(preludes)


class StyleSheets:
    """``display`` and ``visibility`` rules, indexed by selector to avoid scanning every rule for each element."""

    def __init__(self) -> None:
        self.hide_anything = False
        self._settings: dict[str, dict[str, _CascadeValue]] = {
            "display": {},
            "visibility": {},
        }
        self._order = 0

    def add(self, css: str, media: str = "") -> None:
        """Parse and index a stylesheet with the given ``media`` attribute. Call in document order."""
        is_screen_media = media.strip().lower() in ("", "all", "screen")
        for selectors, declarations, is_nested in _parse_rules(css):
            self._order += 1
            values = {
                (prop, bool(important)): value
                for prop, value, important in _DECLARATION.findall(declarations)
            }
            for selector in selectors.split(",") if values else []:
                self._file(
                    selector.strip(),
                    values,
                    is_screen_media and not is_nested and "(" not in selectors,
                )

    def _file(
        self,
        selector: str,
        values: Mapping[tuple[str, bool], str],
        is_unconditional: bool,
    ) -> None:
        compounds = re.split(r"[\s>+~]+", selector)
        subject = _SIMPLE_SELECTOR.match(compounds[-1])
        key = subject[1].lower() + subject[2].replace("\\", "")
        always_applies = is_unconditional and key and subject[0] == selector
        num_tags = sum(compound[:1].isalpha() for compound in compounds)
        specificity = (
            selector.count("#"),
            selector.count(".") + selector.count(":"),
            num_tags,
        )
        for (prop, is_important), value in values.items():
            if always_applies or value not in _HIDING_VALUES:
                candidate = _CascadeValue(is_important, specificity, self._order, value)
                rules = self._settings[prop]
                rules[key] = max(candidate, rules.get(key, candidate))
                self.hide_anything |= value in _HIDING_VALUES

    def style_of(self, tag: str, attributes: Mapping[str, str]) -> dict[str, str]:
        """Return the declarations that hide an element or make it visible inside a hidden ancestor."""
        selectors = [
            "",
            f"#{attributes.get('id', '')}",
            *(f".{name}" for name in attributes.get("class", "").split()),
        ]
        keys = [*selectors, *(tag + selector for selector in selectors)]
        style = {}
        for prop, rules in self._settings.items():
            cascaded = max((rules[key] for key in keys if key in rules), default=None)
            if cascaded and cascaded.value in (*_HIDING_VALUES, "visible"):
                style[prop] = cascaded.value
        return style
