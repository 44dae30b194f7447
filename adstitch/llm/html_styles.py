"""Resolve the CSS properties that control visibility and layout on a web page.

A rule from an embedded stylesheet applies if its selector consists only of a tag, classes and an id, such
as `div.menu`. Other rules are conditional on ancestors, state or the device. They can prevent a stylesheet
from hiding an element but never hide one themselves, so potentially visible text is preserved.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

_COMMENT_RE = re.compile(r"/\*.*?(?:\*/|\Z)|<!--|-->", re.DOTALL)
_STRING_RE = re.compile(r""""[^"\n]*+"?|'[^'\n]*+'?""")
_DECLARATION_RE = re.compile(
    r"(?:^|;)\s*+(display|visibility|white-space)\s*+:\s*+([a-z-]++)[^;!]*+(!\s*+important)?"
)
_SELECTOR_NAME_RE = re.compile(r"[.#]?[\w-]++")
_PLAIN_SELECTOR_RE = re.compile(rf"(?:{_SELECTOR_NAME_RE.pattern})++")
_SELECTOR_CONDITION_RE = re.compile(r"\([^)]*+\)?|\[[^\]]*+\]?|:++[\w-]*+")
_HIDDEN_STYLES = {
    ("display", "none"),
    ("visibility", "hidden"),
    ("visibility", "collapse"),
}


class _Declaration(NamedTuple):
    """A CSS declaration in cascade order: for the same property, the greater tuple takes precedence."""

    is_important: bool
    specificity: tuple[int, int, int]
    number: int
    value: str


class Styles:
    """The stylesheet rules of one page, indexed by the last tag, class or id in each selector."""

    def __init__(self):
        self.certain: dict[str, dict[tuple[frozenset[str], str], _Declaration]] = (
            defaultdict(dict)
        )
        self.may_show: dict[str, set[tuple[frozenset[str], str]]] = defaultdict(set)
        self.numbers = count()

    def add(self, stylesheet: str, media: str = "") -> None:
        """Add the rules from a `style` element, given its text and `media` attribute."""
        for selector, body, is_nested in _parse_rules(stylesheet):
            subject = re.split(r"[\s>+~]", _SELECTOR_CONDITION_RE.sub("", selector))[-1]
            selector_parts = [
                name if name[0] in ".#" else name.lower()
                for name in _SELECTOR_NAME_RE.findall(subject)
            ] or ["*"]
            is_unconditional = (
                _PLAIN_SELECTOR_RE.fullmatch(selector)
                and not is_nested
                and media in ("", "all", "screen")
            )
            specificity = (
                selector.count("#"),
                selector.count("."),
                len(selector_parts),
            )
            for prop, value, important in _DECLARATION_RE.findall(body.lower()):
                key = (frozenset(selector_parts), prop)
                declaration = _Declaration(
                    bool(important), specificity, next(self.numbers), value
                )
                if is_unconditional:
                    declarations = self.certain[selector_parts[-1]]
                    declarations[key] = max(
                        declaration, declarations.get(key, declaration)
                    )
                elif (prop, value) not in _HIDDEN_STYLES:
                    self.may_show[selector_parts[-1]].add(key)

    def of(self, tag: str, attributes: dict[str, str]) -> dict[str, str]:
        """Resolve an element's properties. Inline styles override stylesheet rules unless only the rule is `!important`."""
        cascaded = self._winners(tag, attributes) if self.certain else {}
        style = {prop: declaration.value for prop, declaration in cascaded.items()}
        for prop, value, important in _DECLARATION_RE.findall(
            attributes.get("style", "").lower()
        ):
            if important or prop not in cascaded or not cascaded[prop].is_important:
                style[prop] = value
        return style

    def _winners(self, tag: str, attributes: dict[str, str]) -> dict[str, _Declaration]:
        element_selectors = {
            "*",
            tag,
            f"#{attributes.get('id', '')}",
            *(f".{name}" for name in attributes.get("class", "").split()),
        }
        conditional_props = {
            prop
            for key in element_selectors
            for parts, prop in self.may_show.get(key, ())
            if parts <= element_selectors
        }
        candidates = (
            entry
            for key in element_selectors
            for entry in self.certain.get(key, {}).items()
        )
        cascaded = dict(
            sorted(
                (prop, declaration)
                for (parts, prop), declaration in candidates
                if parts <= element_selectors
            )
        )
        return {
            prop: declaration
            for prop, declaration in cascaded.items()
            if prop not in conditional_props
            or (prop, declaration.value) not in _HIDDEN_STYLES
        }


def _parse_rules(stylesheet: str) -> Iterator[tuple[str, str, bool]]:
    """Yield each selector, its declarations, and whether it is nested in another rule such as `@media`."""
    prelude_stack = []
    for text, brace in re.findall(
        r"([^{}]*+)([{}]|\Z)", _STRING_RE.sub("", _COMMENT_RE.sub(" ", stylesheet))
    ):
        if brace == "{":
            prelude_stack.append(text.rpartition(";")[2])
        elif (
            prelude_stack
            and not (prelude := prelude_stack.pop().strip()).startswith("@")
            and _DECLARATION_RE.search(text.lower())
        ):
            yield from (
                (selector.strip(), text, bool(prelude_stack))
                for selector in prelude.split(",")
            )
