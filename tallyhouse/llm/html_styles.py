"""Resolve element visibility and display type from browser defaults and the page's CSS."""

import re
from collections import defaultdict
from typing import NamedTuple

from tallyhouse.llm.html_tree import BLOCKS, CELLS, Element

# Elements whose content is not rendered as text in a browser with scripting and media support.
_HIDDEN_TAGS = (
    "audio canvas datalist defs desc head iframe metadata noembed noframes noscript rp script "
    "style template title video"
).split()
_DEFAULT_STYLES = {
    **dict.fromkeys([*BLOCKS, *CELLS, "caption", "option", "tr"], {"display": "block"}),
    **dict.fromkeys(
        ["pre", "textarea", "xmp"], {"display": "block", "white-space": "pre"}
    ),
    **dict.fromkeys(_HIDDEN_TAGS, {"display": "none"}),
}

_DECLARATION = re.compile(
    r"(?:^|;)\s*+(display|visibility|white-space|text-align)\s*+:\s*+([a-z-]++)"
    r"(\s*+!\s*+important)?"
)
_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_UP_TO_BRACE = re.compile(r"([^{}]*+)([{}]|\Z)")
_COMPOUND = r"(?:\*|[.#]?[\w-]++)(?:[.#][\w-]++)*+"
_SELECTOR = re.compile(rf"{_COMPOUND}(?:(?:\s*+>\s*+|\s++){_COMPOUND})*+")
_SELECTOR_STEP = re.compile(rf"({_COMPOUND})\s*+(>?)")
_NAME = re.compile(r"[.#]?[\w-]+")
# Specificity is a count of (ids, classes, tags). Inline styles outrank any selector.
_INLINE_SPECIFICITY = (float("inf"),)


class _SelectorStep(NamedTuple):
    """A compound selector: its simple selectors, and whether a child combinator follows it."""

    names: frozenset[str]
    is_parent: bool


class StyleSheet:
    """A page's CSS rules using tag, class and id selectors with descendant or child combinators.

    Rules with other selectors, and those inside at-rules, are ignored.
    """

    def __init__(self, css: str):
        # Each rule is indexed by one simple selector from its rightmost compound selector.
        self._rules: dict[str, list[tuple]] = defaultdict(list)
        depth, selectors = 0, ""
        for order, (text, brace) in enumerate(
            _UP_TO_BRACE.findall(_COMMENT.sub("", css))
        ):
            if brace == "{":
                depth, selectors = depth + 1, "" if depth else text.rpartition(";")[2]
            elif depth:
                if declarations := _DECLARATION.findall(text.lower()):
                    for selector in map(str.strip, selectors.split(",")):
                        self._add(selector, order, declarations)
                depth, selectors = depth - 1, ""

    def of(self, element: Element) -> dict[str, str]:
        """Resolve the element's own properties by importance, specificity, then source order."""
        tag, attributes = element.tag, element.attributes
        style = _DEFAULT_STYLES.get(tag, {})
        if "hidden" in attributes or tag == "dialog" and "open" not in attributes:
            return {"display": "none"}
        if style.get("display") == "none" or not attributes and not self._rules:
            return style
        if "align" in attributes:
            style = style | {"text-align": attributes["align"].lower()}
        matched = _rank_declarations(
            _DECLARATION.findall(attributes.get("style", "").lower()),
            _INLINE_SPECIFICITY,
            0,
        )
        for name in (*_simple_selectors(element), "*") if self._rules else ():
            for steps, declarations in self._rules.get(name, ()):
                if _matches_selector(element, steps):
                    matched += declarations
        return style | {name: value for _, name, value in sorted(matched)}

    def _add(self, selector: str, order: int, declarations: list[tuple]) -> None:
        if not _SELECTOR.fullmatch(selector):
            return
        steps = [
            _SelectorStep(
                frozenset(map(_normalize_selector_case, _NAME.findall(compound))),
                combinator == ">",
            )
            for compound, combinator in _SELECTOR_STEP.findall(selector)
        ]
        num_ids, num_classes = selector.count("#"), selector.count(".")
        specificity = (
            num_ids,
            num_classes,
            len(_NAME.findall(selector)) - num_ids - num_classes,
        )
        index_key = min(steps[-1].names, default="*")
        self._rules[index_key].append(
            (steps, _rank_declarations(declarations, specificity, order))
        )


def _rank_declarations(
    declarations: list[tuple], specificity: tuple, order: int
) -> list[tuple]:
    """Return a (cascade rank, property, value) tuple for each declaration."""
    return [
        ((bool(important), specificity, order, position), name, value)
        for position, (name, value, important) in enumerate(declarations)
    ]


def _normalize_selector_case(name: str) -> str:
    return name if name.startswith((".", "#")) else name.lower()


def _simple_selectors(element: Element) -> set[str]:
    classes = (f".{name}" for name in element.attributes.get("class", "").split())
    return {element.tag, f"#{element.attributes.get('id', '')}", *classes}


def _matches_selector(element: Element, steps: list[_SelectorStep]) -> bool:
    """Match a selector right to left against the element and its ancestors in a single pass."""
    if not steps[-1].names <= _simple_selectors(element):
        return False
    pending_steps = {len(steps) - 2}
    while pending_steps and -1 not in pending_steps and (element := element.parent):
        names = _simple_selectors(element)
        next_steps = {i - 1 for i in pending_steps if steps[i].names <= names}
        pending_steps = next_steps | {
            i for i in pending_steps if not steps[i].is_parent
        }
    return -1 in pending_steps
