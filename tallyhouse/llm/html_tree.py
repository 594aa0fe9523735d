"""Parse real-world HTML into an element tree, inferring omitted tags.

This follows the main tree construction rules of the HTML standard. Formatting elements are not
reopened after a block closes them, which does not affect the extracted text.
"""

import re
from html import unescape

# As in browsers, elements nested beyond this depth become siblings instead of children.
MAX_DEPTH = 150


def _tags(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories from the HTML standard.
HEADINGS = _tags("h1 h2 h3 h4 h5 h6")
LISTS = _tags("dir menu ol ul")
CELLS = _tags("td th")
ROW_GROUPS = _tags("tbody tfoot thead")
BLOCKS = (
    HEADINGS
    | LISTS
    | _tags(
        "address article aside blockquote center dd details dialog div dl dt fieldset figcaption "
        "figure footer form header hgroup hr legend li main nav p pre search section summary table xmp"
    )
)
_VOID = _tags("area base br col embed hr img input link meta param source track wbr")
_RAW_TEXT = _tags("iframe noembed noframes noscript script style textarea title xmp")
_HEAD_CONTENT = _tags("base link meta noscript script style template title")
_TABLE_CONTAINERS = ROW_GROUPS | _tags("table tr")
_TABLE_PARTS = ROW_GROUPS | CELLS | _tags("caption tr")
_FOREIGN = _tags("math svg")
_SCOPE = CELLS | _tags("button caption object table template")
_TABLE_SCOPE = _tags("table template")

# Maps a start tag to (tags it closes, scope boundaries). Only the nearest match in scope is closed.
_IMPLIED_END_TAGS = {
    "li": (_tags("li"), _SCOPE | LISTS),
    "a": (_tags("a"), _SCOPE | BLOCKS),
    "tr": (_tags("tr caption"), _TABLE_SCOPE),
    **dict.fromkeys(("dd", "dt"), (_tags("dd dt"), _SCOPE | {"dl"})),
    **dict.fromkeys(("option", "optgroup"), (_tags("option"), _tags("select"))),
    **dict.fromkeys(CELLS, (CELLS | {"caption"}, _TABLE_SCOPE)),
    **dict.fromkeys(ROW_GROUPS | {"caption"}, (ROW_GROUPS | {"caption"}, _TABLE_SCOPE)),
}

_MARKUP = re.compile(
    r"""<(?:(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+(?:>|\Z))",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT
}
_DECIMAL_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Element:
    """An HTML element with its tag, attributes, parent and children (elements or text)."""

    __slots__ = ("tag", "attributes", "parent", "children")

    def __init__(self, tag: str, source: str = ""):
        self.tag = tag
        self.parent: Element | None = None
        self.children: list[Element | str] = []
        pairs = reversed(_ATTRIBUTE.findall(source)) if source else ()
        self.attributes = {
            name.lower(): _decode_entities("".join(value)) for name, *value in pairs
        }


def parse_html(html: str) -> tuple[Element, str]:
    """Parse HTML and return the root element and concatenated style sheets. Accepts any string."""
    builder, stylesheets, pos = _TreeBuilder(), [], 0
    html = (
        html.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    while markup := _MARKUP.search(html, pos):
        if markup.start() > pos:
            builder.add_text(_decode_entities(html[pos : markup.start()]))
        (is_end_tag, tag, source), pos = markup.groups(), markup.end()
        if tag is None:
            continue
        tag = tag.lower()
        if is_end_tag:
            builder.end(tag)
            continue
        builder.start(tag, source)
        if tag in _RAW_TEXT and builder.open[-1].tag == tag:
            raw_text = html[pos : _RAW_TEXT_END[tag].search(html, pos).start()]
            pos += len(raw_text)
            builder.add_text(
                _decode_entities(raw_text) if tag == "textarea" else raw_text
            )
            if tag == "style" and _is_screen_media(builder.open[-1]):
                stylesheets.append(raw_text)
    builder.add_text(_decode_entities(html[pos:]))
    return builder.open[0], "\n".join(stylesheets)


def _is_screen_media(style: Element) -> bool:
    media_queries = style.attributes.get("media", "").lower().split(",")
    return any(
        query.strip() in ("", "all", "screen", "only screen") for query in media_queries
    )


def _decode_entities(text: str) -> str:
    # Truncate decimal references to stay within Python's integer conversion limit. Eight digits
    # are already outside the Unicode range.
    return unescape(_DECIMAL_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text


class _TreeBuilder:
    def __init__(self) -> None:
        self.open = [Element("body")]
        self.open[0].parent = Element("html")

    def add_text(self, text: str) -> None:
        if text.strip(" \t\n\f"):
            self._leave_head()
        elif self.open[-1].tag in _TABLE_CONTAINERS:
            return
        self._attach(text)

    def start(self, tag: str, source: str = "") -> None:
        if tag not in _HEAD_CONTENT:
            self._leave_head()
        if tag in ("html", "body"):
            implied_element = self.open[0] if tag == "body" else self.open[0].parent
            for name, value in Element(tag, source).attributes.items():
                implied_element.attributes.setdefault(name, value)
            return
        if tag == "colgroup" or tag == "head" and len(self.open) > 1:
            return
        if tag in _TABLE_PARTS and not self._nearest({"table"}, _TABLE_SCOPE):
            return
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCKS:
            self._close({"p"}, _SCOPE)
        if tag in HEADINGS and self.open[-1].tag in HEADINGS:
            self.open.pop()
        if tag in CELLS and self.open[-1].tag != "tr":
            self.start("tr")
        if tag == "tr" and self.open[-1].tag not in ROW_GROUPS:
            self.start("tbody")
        if tag in _TABLE_PARTS:
            del self.open[self._nearest(_TABLE_CONTAINERS, ()) + 1 :]

        del self.open[MAX_DEPTH:]
        element = Element(tag, source)
        self._attach(element, tag in _TABLE_PARTS)
        self.open.append(element)
        if tag in _VOID or source.endswith("/") and self._nearest(_FOREIGN, ()):
            self.open.pop()

    def end(self, tag: str) -> None:
        if tag == self.open[-1].tag and len(self.open) > 1:
            self.open.pop()
        elif tag == "br":
            self.start(tag)
        elif tag == "p":
            if not self._close({"p"}, _SCOPE):
                self._attach(Element("p"))
        elif tag in _TABLE_PARTS or tag == "table":
            self._close({tag}, _TABLE_SCOPE)
        elif tag == "template":
            self._close({tag}, ())
        elif tag in BLOCKS or tag in _SCOPE:
            self._close(
                HEADINGS if tag in HEADINGS else {tag},
                _SCOPE | LISTS if tag == "li" else _SCOPE,
            )
        elif not self._close({tag}, _SCOPE | BLOCKS) and (
            depth := self._nearest({tag}, _SCOPE)
        ):
            # Close the inline element but leave its nested block elements open.
            del self.open[depth]

    def _attach(self, node: Element | str, is_table_part: bool = False) -> None:
        parent = self.open[-1]
        is_misnested = not is_table_part and parent.tag in _TABLE_CONTAINERS
        if is_misnested and (table_depth := self._nearest({"table"}, ())):
            # Foster parenting: content outside a table's cells is inserted before the table.
            parent = self.open[table_depth].parent
            parent.children.insert(-1, node)
        else:
            parent.children.append(node)
        if isinstance(node, Element):
            node.parent = parent

    def _leave_head(self) -> None:
        if self.open[-1].tag == "head":
            self.open.pop()

    def _nearest(self, tags, scope_boundaries) -> int:
        """Return the depth of the innermost open element in ``tags``, or 0 if none is in scope."""
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in tags:
                return depth
            if self.open[depth].tag in scope_boundaries:
                break
        return 0

    def _close(self, tags, scope_boundaries) -> bool:
        if depth := self._nearest(tags, scope_boundaries):
            del self.open[depth:]
        return bool(depth)
