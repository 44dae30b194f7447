"""Parse HTML into an element tree, handling implied tags and visibility rules.

The parser follows the HTML standard where it affects visible text and never fails on malformed markup.
Attributes, inline styles and embedded style sheets are applied; external style sheets and scripts are not.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Set
from dataclasses import dataclass, field
from html import unescape

from adstitch.llm.html_styles import Styles


def _tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories from the HTML standard.
HEADING_TAGS = _tag_set("h1 h2 h3 h4 h5 h6")
LIST_TAGS = _tag_set("dir menu ol ul")
CELL_TAGS = _tag_set("td th")
TABLE_SECTION_TAGS = _tag_set("tbody tfoot thead")
BLOCK_TAGS = (HEADING_TAGS | LIST_TAGS) | _tag_set(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup hr legend li listing main nav p pre search section summary table xmp"
)
_VOID_TAGS = _tag_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_RAW_TEXT_TAGS = _tag_set(
    "iframe noembed noframes noscript script style textarea title xmp"
)
_NON_RENDERED_TAGS = (_RAW_TEXT_TAGS - {"textarea", "xmp"}) | _tag_set(
    "audio canvas datalist defs desc metadata rp template video"
)
_PREFORMATTED_TAGS = _tag_set("listing pre textarea xmp")
_FORMATTING_TAGS = _tag_set(
    "a b big code em font i nobr s small span strike strong tt u"
)
_FOREIGN_TAGS = _tag_set("math svg")
# These elements are implied when omitted, so their start and end tags are ignored.
_STRUCTURAL_TAGS = _tag_set("body colgroup head html")

_TABLE_SCOPE = _tag_set("table template")
_SCOPE = _TABLE_SCOPE | CELL_TAGS | _tag_set("button caption object")
_INLINE_SCOPE = _SCOPE | BLOCK_TAGS
_TABLE_PART_TAGS = CELL_TAGS | TABLE_SECTION_TAGS | _tag_set("caption tr")
_NO_TEXT_TAGS = TABLE_SECTION_TAGS | _tag_set("table tr")
# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search for them).
_IMPLIED_END_TAGS = {
    "a": (_tag_set("a"), _INLINE_SCOPE),
    "li": (_tag_set("li"), _SCOPE | LIST_TAGS),
    "tr": (_tag_set("caption tr"), _TABLE_SCOPE),
    **dict.fromkeys(["dd", "dt"], (_tag_set("dd dt"), _SCOPE | {"dl"})),
    **dict.fromkeys(["optgroup", "option"], (_tag_set("option"), _SCOPE | {"select"})),
    **dict.fromkeys(["rp", "rt"], (_tag_set("rp rt"), _SCOPE | {"ruby"})),
    **dict.fromkeys(HEADING_TAGS, (HEADING_TAGS, _INLINE_SCOPE)),
    **dict.fromkeys(CELL_TAGS, (CELL_TAGS | {"caption"}, _TABLE_SCOPE)),
    **dict.fromkeys(
        TABLE_SECTION_TAGS | {"caption"},
        (TABLE_SECTION_TAGS | {"caption"}, _TABLE_SCOPE),
    ),
}
# As in browsers, elements nested deeper than this become siblings. Their text and visibility are preserved.
_MAX_DEPTH = 128

_MARKUP_RE = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<end>/?)(?P<tag>[A-Za-z][^\s/>]*+)(?P<attributes>(?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>])*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_STYLE_PROPERTIES = ("display", "visibility", "white-space")


@dataclass(slots=True)
class Element:
    """An HTML element. `displayed=False` hides its whole subtree; `visible=False` hides only its own text."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)
    is_block: bool = False
    displayed: bool = True
    visible: bool = True
    preformatted: bool = False

    def folds(self, tag: str | None = None) -> bool:
        """Return whether this is a closed `details` that hides a `tag` child, or its own text if `tag` is None."""
        return (
            self.tag == "details" and "open" not in self.attributes and tag != "summary"
        )

    def child(
        self, tag: str, attributes: dict[str, str], style: dict[str, str]
    ) -> "Element":
        is_hidden = "hidden" in attributes or (
            tag == "dialog" and "open" not in attributes
        )
        display = style.get(
            "display",
            "none" if is_hidden else "block" if tag in BLOCK_TAGS else "inline",
        )
        white_space = style.get(
            "white-space",
            "pre" if self.preformatted or tag in _PREFORMATTED_TAGS else "normal",
        )
        return Element(
            tag,
            attributes,
            is_block=tag == "option" or not display.startswith(("inline", "contents")),
            displayed=self.displayed
            and display != "none"
            and tag not in _NON_RENDERED_TAGS
            and not self.folds(tag),
            visible={"visible": True, "hidden": False, "collapse": False}.get(
                style.get("visibility"), self.visible
            ),
            preformatted=white_space.startswith("pre"),
        )


class _TreeBuilder:
    def __init__(self, styles: Styles):
        self.styles = styles
        self.open = [Element("body")]
        self.open_tags: dict[str, list[int]] = defaultdict(
            list
        )  # tag -> indices in the `open` stack, innermost last

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in _TABLE_PART_TAGS and not self.open_tags["table"]:
            self.text(" ")
            return
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCK_TAGS:
            self._close({"p"}, _SCOPE)
        if tag == "table" and self.open[-1].tag in _NO_TEXT_TAGS:
            self.end("table")
        if tag in _TABLE_PART_TAGS:
            while self.open[-1].tag not in _NO_TEXT_TAGS | _TABLE_SCOPE:
                self._pop()
            if tag in CELL_TAGS and self.open[-1].tag != "tr":
                self.start("tr", {})
            elif tag == "tr" and self.open[-1].tag == "table":
                self.start("tbody", {})
        element = self.open[-1].child(tag, attributes, self.styles.of(tag, attributes))
        if element.displayed:
            self._insert(element, is_table_part=tag in _TABLE_PART_TAGS)
        if tag not in _VOID_TAGS:
            self.open_tags[tag].append(len(self.open))
            self.open.append(element)

    def end(self, tag: str) -> None:
        if tag == "br" or (tag == "p" and not self.open_tags["p"]):
            self.start(tag, {})
        if tag in _TABLE_PART_TAGS or tag in _TABLE_SCOPE:
            self._close({tag}, _TABLE_SCOPE)
        elif tag in _FORMATTING_TAGS:
            self._close({tag}, _INLINE_SCOPE)
        else:
            self._close(HEADING_TAGS if tag in HEADING_TAGS else {tag}, _SCOPE)

    def text(self, text: str) -> None:
        parent = self.open[-1]
        if parent.tag in _PREFORMATTED_TAGS and not parent.children:
            text = text.removeprefix("\n")
        is_table_whitespace = parent.tag in _NO_TEXT_TAGS and text.isspace()
        if text and parent.displayed and not parent.folds() and not is_table_whitespace:
            self._insert(text if parent.visible else " ", is_table_part=False)

    def _insert(self, node: Element | str, is_table_part: bool) -> None:
        if len(self.open) > _MAX_DEPTH:
            self.open[_MAX_DEPTH].children.extend(
                [" ", node] if is_table_part else [node]
            )
        else:
            self.open[-1].children.append(node)

    def _close(self, tags: Set[str], scope: Set[str]) -> None:
        """Close the innermost open element in `tags` and its descendants, unless a `scope` element is open inside it."""
        index = self._innermost(tags)
        if index and (index == len(self.open) - 1 or index >= self._innermost(scope)):
            while len(self.open) > index:
                self._pop()

    def _innermost(self, tags: Set[str]) -> int:
        """Return the stack index of the innermost open element in `tags`, or 0 (the body) if there is none."""
        innermost = 0
        for indices in filter(None, map(self.open_tags.get, tags)):
            innermost = max(innermost, indices[-1])
        return innermost

    def _pop(self) -> None:
        self.open_tags[self.open.pop().tag].pop()


def parse(html: str) -> Element:
    """Parse a page and return its body element, containing only displayed content."""
    html = re.sub(r"\r\n?", "\n", html).replace("\0", "").removeprefix("\ufeff")
    builder = _TreeBuilder(_parse_style_sheets(html))
    for tag, raw_attrs, text in _tokenize(html):
        is_element = tag and tag not in _STRUCTURAL_TAGS
        if is_element and raw_attrs is None:
            builder.end(tag)
        elif is_element:
            builder.start(tag, _parse_attributes(raw_attrs))
            if (
                raw_attrs.endswith("/")
                and tag not in _VOID_TAGS
                and any(map(builder.open_tags.get, _FOREIGN_TAGS))
            ):
                builder.end(tag)
        if text:
            builder.text(text)
    return builder.open[0]


def _tokenize(html: str) -> Iterator[tuple[str, str | None, str]]:
    """Yield (tag, raw attributes, following text). Attributes are None for end tags; the tag is empty for comments."""
    tag = ""
    raw_attrs = None
    pos = 0
    foreign_depth = 0
    while True:
        is_self_closing = (
            raw_attrs is not None
            and raw_attrs.endswith("/")
            and (foreign_depth > 0 or tag in _FOREIGN_TAGS)
        )
        if tag in _FOREIGN_TAGS and not is_self_closing:
            foreign_depth = max(0, foreign_depth + (-1 if raw_attrs is None else 1))
        is_raw_text = (
            tag in _RAW_TEXT_TAGS and raw_attrs is not None and not is_self_closing
        )
        search_start = (
            re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE).search(html, pos).start()
            if is_raw_text
            else pos
        )
        markup = _MARKUP_RE.search(html, search_start)
        text = html[pos : markup.start() if markup else None]
        yield tag, raw_attrs, (
            text if is_raw_text and tag != "textarea" else _unescape_entities(text)
        )
        if not markup:
            return
        pos = markup.end()
        tag = (markup["tag"] or "").lower()
        raw_attrs = None if markup["end"] else markup["attributes"]


def _parse_attributes(raw_attrs: str) -> dict[str, str]:
    return {
        name.lower(): "".join(value)
        for name, *value in reversed(_ATTRIBUTE_RE.findall(raw_attrs))
    }


def _parse_style_sheets(html: str) -> Styles:
    """Parse the style sheets outside templates. This runs first because they also apply to preceding elements."""
    styles = Styles()
    template_depth = 0
    html_lower = html.lower()
    start = html_lower.find("<style")
    end = html_lower.rfind("</style")
    if start < 0 or not any(
        name in html_lower[start:end] for name in _STYLE_PROPERTIES
    ):
        return styles
    for tag, raw_attrs, text in _tokenize(html):
        if tag == "template":
            template_depth = max(0, template_depth + (-1 if raw_attrs is None else 1))
        elif tag == "style" and raw_attrs is not None and not template_depth:
            styles.add(
                text, _parse_attributes(raw_attrs).get("media", "").strip().lower()
            )
    return styles


def _unescape_entities(text: str) -> str:
    # Truncate numeric references to avoid Python's integer digit limit. Any over seven digits decode to U+FFFD anyway.
    return (
        unescape(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text))
        if "&" in text
        else text
    )
