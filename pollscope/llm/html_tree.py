"""Parse HTML into an element tree, following the browser rules that affect text: implied tags and hidden content."""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

from pollscope.llm.html_styles import StyleSheets

# As in browsers, elements nested deeper than this become siblings of their parent. Their text is preserved.
MAX_DEPTH = 120


def _tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories used by the HTML standard's parsing and rendering rules.
HEADINGS = _tag_set("h1 h2 h3 h4 h5 h6")
LISTS = _tag_set("dir menu ol ul")
CELLS = _tag_set("td th")
ROW_GROUPS = _tag_set("tbody tfoot thead")
PREFORMATTED = _tag_set("listing plaintext pre textarea xmp")
PARAGRAPHS = (
    HEADINGS
    | LISTS
    | _tag_set("blockquote dl figure hr listing p plaintext pre table xmp")
)
BLOCKS = PARAGRAPHS | _tag_set(
    """address article aside center dd details dialog div dt fieldset figcaption footer form header hgroup legend li
    main nav search section summary"""
)
_VOID_TAGS = _tag_set(
    "area base basefont br col embed frame hr img input keygen link meta param source track wbr"
)
_NON_RENDERED_TAGS = _tag_set(
    "audio canvas datalist iframe noembed noframes noscript rp script style svg template title video"
)
_RAW_TEXT_TAGS = _tag_set(
    "iframe noembed noframes noscript script style textarea title xmp"
)
_FORMATTING_TAGS = _tag_set("a b big code em font i nobr s small strike strong tt u")
_TABLE_PARTS = CELLS | ROW_GROUPS | _tag_set("caption colgroup tr")
_TABLE_SCOPE = _tag_set("table template")
_SCOPE = _TABLE_SCOPE | CELLS | _tag_set("applet button caption marquee object")
_ITEM_SCOPE = (_SCOPE | BLOCKS) - _tag_set("address div p")
_TABLE_CONTAINERS = ROW_GROUPS | _tag_set("colgroup table tr")

# Maps a start tag to (open tags it implicitly closes, scope boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "li": (_tag_set("li"), _ITEM_SCOPE),
    **dict.fromkeys(["dd", "dt"], (_tag_set("dd dt"), _ITEM_SCOPE)),
    **dict.fromkeys(["rp", "rt"], (_tag_set("rp rt"), _SCOPE | {"ruby"})),
    **dict.fromkeys(["optgroup", "option"], (_tag_set("option"), _SCOPE | {"select"})),
    **dict.fromkeys(HEADINGS, (HEADINGS, _SCOPE | BLOCKS)),
}

# Every branch accepts end of input, so an unclosed construct is scanned once rather than from each "<" in it.
_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)(>?)"""
    r"""|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_DECLARATION = re.compile(
    r"(?:^|;)\s*+(display|visibility|white-space)\s*:\s*([a-z-]+)"
)


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element with its attributes, layout-related CSS properties, and child elements and text nodes."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    style: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)

    def is_displayed(self) -> bool:
        """Return whether the element participates in layout."""
        if (
            self.tag in _NON_RENDERED_TAGS
            or self.tag == "dialog"
            and "open" not in self.attributes
        ):
            return False
        return (
            self.style.get("display", "none" if "hidden" in self.attributes else "")
            != "none"
        )


def _parse_element(tag: str, raw_attributes: str) -> Element:
    if not raw_attributes:
        return Element(tag)
    attributes = {
        name.lower(): "".join(values)
        for name, *values in reversed(_ATTRIBUTE.findall(raw_attributes))
    }
    return Element(
        tag, attributes, dict(_DECLARATION.findall(attributes.get("style", "").lower()))
    )


def _unescape_text(text: str) -> str:
    # Python rejects integer strings with thousands of digits; a character reference that long is out of range anyway.
    return unescape(re.sub(r"&#\d{100,};?", "�", text)) if "&" in text else text


def _tokenize(page: str) -> Iterator[tuple[str, str, str]]:
    """Yield (token type, tag, content) for text, start tags and end tags, skipping comments and declarations."""
    pos = 0
    while match := _MARKUP.search(page, pos):
        if match.start() > pos:
            yield "text", "", _unescape_text(page[pos : match.start()])
        pos, (slash, tag, attributes, closing_bracket) = match.end(), match.groups()
        if not closing_bracket:
            continue
        tag = tag.lower()
        yield "end" if slash else "start", tag, attributes
        if tag in _RAW_TEXT_TAGS and not slash:
            end = (
                re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE)
                .search(page, pos)
                .start()
            )
            yield "text", "", (
                _unescape_text(page[pos:end])
                if tag in ("textarea", "title")
                else page[pos:end]
            )
            pos = end
        elif tag in ("math", "svg") and attributes.endswith("/"):
            yield "end", tag, ""
    if pos < len(page):
        yield "text", "", _unescape_text(page[pos:])


class _TreeBuilder:
    def __init__(self) -> None:
        self.open = [Element("body")]
        self.title: str | None = None
        self.sheets = StyleSheets()
        # Implicitly closed formatting elements, to be reopened around subsequent content.
        self._interrupted: list[Element] = []

    def _depth_of(
        self, tags: frozenset[str] | tuple[str, ...], scope: frozenset[str]
    ) -> int:
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.open[depth].tag
            if tag in tags:
                return depth
            if tag in scope:
                break
        return 0

    def _close(
        self, tags: frozenset[str] | tuple[str, ...], scope: frozenset[str]
    ) -> bool:
        if depth := self._depth_of(tags, scope):
            open_formatting = [
                element
                for element in self.open[depth + 1 :]
                if element.tag in _FORMATTING_TAGS
            ]
            clears_formatting = (
                self.open[depth].tag in _SCOPE or self.open[depth].tag in _TABLE_PARTS
            )
            self._interrupted = (
                [] if clears_formatting else (open_formatting + self._interrupted)[-3:]
            )
            del self.open[depth:]
        return depth > 0

    def _attach(self, node: Element | str, is_table_part: bool = False) -> None:
        parent = self.open[-1]
        if parent.tag in _TABLE_CONTAINERS and not is_table_part:
            # Foster parenting: content between table cells is inserted before the table.
            siblings = self.open[
                max(self._depth_of(("table",), frozenset()) - 1, 0)
            ].children
            siblings.insert(len(siblings) - 1, node)
        else:
            parent.children.append(node)

    def _push(self, element: Element) -> None:
        if len(self.open) > MAX_DEPTH:
            self.open.pop()
        self._attach(element, element.tag in _TABLE_PARTS)
        if element.tag not in _VOID_TAGS:
            self.open.append(element)

    def _resume_formatting(self) -> None:
        while self._interrupted:
            element = self._interrupted.pop(0)
            self._push(Element(element.tag, element.attributes, element.style))

    def _start_table_part(self, element: Element) -> None:
        if not self._depth_of(("table",), _TABLE_SCOPE):
            return
        parent_tags = (
            ("table", *ROW_GROUPS, "tr")
            if element.tag in CELLS
            else ("table", *ROW_GROUPS)
        )
        parent_tags = (
            parent_tags if element.tag in CELLS or element.tag == "tr" else ("table",)
        )
        del self.open[self._depth_of(parent_tags, _TABLE_SCOPE) + 1 :]
        self._interrupted = []
        if element.tag in CELLS and self.open[-1].tag != "tr":
            self._push(Element("tr"))
        self._push(element)

    def start(self, tag: str, attributes: str) -> None:
        if tag in _TABLE_PARTS:
            self._start_table_part(_parse_element(tag, attributes))
        elif tag not in ("body", "head", "html"):
            if tag in _IMPLIED_END_TAGS:
                self._close(*_IMPLIED_END_TAGS[tag])
            elif tag in ("a", "button"):
                self.end(tag, "")
            if tag in BLOCKS:
                self._close(("p", "svg"), _SCOPE)
            else:
                self._resume_formatting()
            self._push(_parse_element(tag, attributes))

    def end(self, tag: str, _: str) -> None:
        if tag == self.open[-1].tag and len(self.open) > 1 and not self._interrupted:
            self.open.pop()
        elif tag in _TABLE_PARTS or tag == "table":
            self._close((tag,), _TABLE_SCOPE)
        elif tag in BLOCKS or tag in _SCOPE or tag in _NON_RENDERED_TAGS or tag == "br":
            scope = (
                frozenset()
                if tag == "template"
                else _SCOPE | LISTS if tag == "li" else _SCOPE
            )
            if not self._close(
                HEADINGS if tag in HEADINGS else (tag,), scope
            ) and tag in ("br", "p"):
                self._attach(Element(tag))
        elif any(element.tag == tag for element in self._interrupted):
            self._interrupted = [
                element for element in self._interrupted if element.tag != tag
            ]
        elif not self._close((tag,), _SCOPE | BLOCKS) and tag in _FORMATTING_TAGS:
            self._end_across_blocks(tag)

    def _end_across_blocks(self, tag: str) -> None:
        """Close a misnested formatting element, as in ``<b><p>one</b> two``.

        Move the block out of the formatting element and wrap the block's existing content in a copy of that element.
        """
        if depth := self._depth_of((tag,), _SCOPE):
            formatting = self.open.pop(depth)
            block = self.open[depth]
            formatting.children.remove(block)
            self.open[depth - 1].children.append(block)
            open_children = block.children[-1:] if block is not self.open[-1] else []
            closed_children = block.children[: len(block.children) - len(open_children)]
            block.children[:] = [
                Element(tag, formatting.attributes, formatting.style, closed_children),
                *open_children,
            ]

    def text(self, _: str, text: str) -> None:
        parent_tag = self.open[-1].tag
        if (
            parent_tag == "title"
            and self.title is None
            and not self._depth_of(("svg",), frozenset())
        ):
            self.title = " ".join(text.split())
        elif parent_tag == "style" and not self._depth_of(("template",), frozenset()):
            self.sheets.add(text, self.open[-1].attributes.get("media", ""))
        if not (parent_tag in _TABLE_CONTAINERS and text.isspace()):
            self._resume_formatting()
            self._attach(text)


def _apply_stylesheets(body: Element, stylesheets: StyleSheets) -> None:
    """Apply stylesheet rules to every element in the body. Inline styles take precedence."""
    stack = list(body.children)
    while stack:
        if not isinstance(element := stack.pop(), str):
            element.style = (
                stylesheets.style_of(element.tag, element.attributes) | element.style
            )
            stack += element.children


def parse(page: str) -> tuple[Element, str | None]:
    """Parse any string as HTML and return its body element and title (None if absent)."""
    builder = _TreeBuilder()
    handlers = {"start": builder.start, "end": builder.end, "text": builder.text}
    page = (
        page.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    for token_type, tag, content in _tokenize(page):
        handlers[token_type](tag, content)
    if builder.sheets.hide_anything:
        _apply_stylesheets(builder.open[0], builder.sheets)
    return builder.open[0], builder.title
