"""Resolve the subset of a page's embedded and inline CSS that controls visibility and spacing.

Supports tag, class and id selectors with descendant and child combinators. The page is assumed to be static on a wide
screen, so print rules, narrow-screen rules and rules with any other kind of selector are ignored.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

from plaudit.llm.html_tree import Element

DECLARATION = re.compile(
    r"(?:^|;)\s*+(display|visibility|white-space|list-style)(?:-type)?\s*+:\s*+([\w-]++)([^;]*+)"
)
COMMENT_OR_STRING = re.compile(
    r"""/\*.*?(?:\*/|\Z)|"[^"\n]*+"|'[^'\n]*+'|<!--|-->""", re.DOTALL
)
WIDE_SCREEN_QUERY = re.compile(r"(?:\s|only|screen|all|and|\(\s*+min-width[^()]*+\))*+")
SELECTOR = re.compile(r"(?:[.#]?[\w-]++|[*>\s])++")
SELECTOR_STEP = re.compile(r"(>\s*+)?([^\s>]++)")
SIMPLE_SELECTOR = re.compile(r"[.#]?[\w-]+|\*")


class CssRule(NamedTuple):
    """A parsed CSS rule. Each entry in `steps` holds a child-combinator flag and the simple selectors to match."""

    specificity: tuple[int, int, int]
    place: int
    steps: list[tuple[bool, list[str]]]
    normal: dict[str, str]
    important: dict[str, str]


def apply_styles(root: Element) -> None:
    """Set each element's `style` by applying the CSS cascade to `<style>` rules and inline styles."""
    rule_index = defaultdict(list)
    for rule in _parse_rules(root):
        rule_index[rule.steps[-1][1][-1]].append(rule)
    # Bit n of a simple selector's mask is set while the open element at depth n matches it.
    depth_masks: dict[str, int] = defaultdict(int)

    def visit(element: Element, depth_bit: int) -> None:
        selectors = _element_selectors(element) if rule_index else ()
        for selector in selectors:
            depth_masks[selector] |= depth_bit
        matching = [
            rule
            for selector in selectors
            for rule in rule_index.get(selector, ())
            if _match_depth_mask(rule, depth_masks) & depth_bit
        ]
        if matching or "style" in element.attributes:
            matching.sort(key=lambda rule: (rule.specificity, rule.place))
            layers = [(rule.normal, rule.important) for rule in matching]
            normal, important = zip(
                *layers,
                _parse_declarations(element.attributes.get("style", "")),
                strict=True,
            )
            element.style = {
                name: value
                for layer in normal + important
                for name, value in layer.items()
            }
        for child in _child_elements(element):
            visit(child, depth_bit << 1)
        for selector in selectors:
            depth_masks[selector] ^= depth_bit

    for top_element in _child_elements(root):
        visit(top_element, 1)


def _child_elements(parent: Element) -> list[Element]:
    return [child for child in parent.children if not isinstance(child, str)]


def _element_selectors(element: Element) -> set[str]:
    classes = element.attributes.get("class", "").split()
    return {
        "*",
        element.tag,
        f"#{element.attributes.get('id', '')}",
        *(f".{name}" for name in classes),
    }


def _match_depth_mask(rule: CssRule, depth_masks: dict[str, int]) -> int:
    """Return a bitmask of the depths at which an open element matches the rule."""
    mask = -1
    for index, (is_child, selectors) in enumerate(rule.steps):
        if index:
            mask = (mask if is_child else mask | -mask) << 1
        for selector in selectors:
            mask &= depth_masks[selector]
    return mask


def _parse_declarations(block: str) -> tuple[dict[str, str], dict[str, str]]:
    """Parse supported properties into normal and `!important` declarations, keeping the first word of each value."""
    normal, important = {}, {}
    for name, value, rest in DECLARATION.findall(block.lower()):
        (important if "important" in rest else normal)[name] = value
    return normal, important


def _matches_wide_screen(media: str) -> bool:
    return any(WIDE_SCREEN_QUERY.fullmatch(query) for query in media.lower().split(","))


def _iter_stylesheets(parent: Element) -> Iterator[str]:
    for element in _child_elements(parent):
        if element.tag == "style" and _matches_wide_screen(
            element.attributes.get("media", "")
        ):
            yield element.children[0] if element.children else ""
        elif element.tag != "template":
            yield from _iter_stylesheets(element)


def _iter_active_blocks(stylesheet: str) -> Iterator[tuple[str, str]]:
    """Yield the selectors and declarations of each block that is top-level or inside a matching `@media` rule."""
    parts = re.split(r"([{}])", COMMENT_OR_STRING.sub("", stylesheet))
    stack: list[tuple[str, bool]] = []
    is_active = True
    for text, brace in zip(parts[::2], parts[1::2], strict=False):
        if brace == "{":
            prelude = text.rpartition(";")[2].strip()
            stack.append((prelude, is_active))
            is_active = (
                is_active
                and prelude.startswith("@media")
                and _matches_wide_screen(prelude.removeprefix("@media"))
            )
        elif stack:
            prelude, is_active = stack.pop()
            if is_active and not prelude.startswith("@"):
                yield prelude, text


def _parse_rules(root: Element) -> Iterator[CssRule]:
    for source_order, (selectors, block) in enumerate(
        block
        for sheet in _iter_stylesheets(root)
        for block in _iter_active_blocks(sheet)
    ):
        declarations = _parse_declarations(block)
        if not any(declarations):
            continue
        # Commas inside parentheses do not separate selectors.
        for selector in filter(
            SELECTOR.fullmatch, re.sub(r"\([^()]*+\)", "()", selectors).split(",")
        ):
            steps = [
                (bool(combinator), _parse_compound_selector(compound))
                for combinator, compound in SELECTOR_STEP.findall(selector)
            ]
            prefixes = [name[0] for _, names in steps for name in names if name != "*"]
            if steps:
                yield CssRule(
                    (prefixes.count("#"), prefixes.count("."), len(prefixes)),
                    source_order,
                    steps,
                    *declarations,
                )


def _parse_compound_selector(compound: str) -> list[str]:
    return [
        selector if selector[0] in ".#" else selector.lower()
        for selector in SIMPLE_SELECTOR.findall(compound)
    ]
