"""A lenient HTML tree builder that infers omitted optional tags."""

import re
from dataclasses import dataclass, field
from html import unescape

MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))
        |(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
        |[!?/][^>]*+>?)""",
    re.DOTALL | re.VERBOSE,
)
ATTRIBUTE = re.compile(r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""")
# Elements nested deeper than this become siblings, as they do in browsers.
MAX_DEPTH = 150

# Element categories, based on the HTML standard.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = set(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = set("dir menu ol ul".split())
CELLS = {"td", "th"}
ROW_GROUPS = {"tbody", "tfoot", "thead"}
TABLE_PART_TAGS = {"caption", "colgroup", "tr"} | CELLS | ROW_GROUPS
BLOCK_TAGS = {
    *"address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer".split(),
    *"form header hgroup hr legend li main nav p pre search section summary table xmp".split(),
    *HEADING_TAGS,
    *LIST_TAGS,
}
FOREIGN_TAGS = {"math", "svg"}
# Scope boundaries: the search for an open element to close stops at these tags.
SCOPE_TAGS = {"button", "caption", "object", "table", "template"} | CELLS
TABLE_SCOPE_TAGS = {"table", "template"}
# Maps a start tag to the open elements it implicitly closes and the scope boundaries for that search.
IMPLIED_END_TAGS = {
    "a": ({"a"}, SCOPE_TAGS | BLOCK_TAGS),
    "li": ({"li"}, SCOPE_TAGS | LIST_TAGS),
    "option": ({"option"}, SCOPE_TAGS | {"select"}),
    "optgroup": ({"optgroup", "option"}, SCOPE_TAGS | {"select"}),
    "tr": (TABLE_PART_TAGS - ROW_GROUPS, TABLE_SCOPE_TAGS),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, SCOPE_TAGS | {"dl"})),
    **dict.fromkeys(CELLS, ({"caption", "colgroup"} | CELLS, TABLE_SCOPE_TAGS)),
    **dict.fromkeys(
        {"caption", "colgroup"} | ROW_GROUPS, (TABLE_PART_TAGS, TABLE_SCOPE_TAGS)
    ),
}


@dataclass
class Element:
    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)
    style: dict[str, str] = field(default_factory=dict)


def parse_html(html: str) -> Element:
    """Parse any string into an element tree in linear time. Comments and declarations are skipped."""
    html = (
        html.replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
        .removeprefix("\ufeff")
    )
    stack, position = [Element("")], 0
    while match := MARKUP.search(html, position):
        if match.start() > position:
            stack[-1].children.append(_decode_entities(html[position : match.start()]))
        position = match.end()
        is_end_tag, tag, attribute_text = match.groups()
        if not tag:
            continue
        tag = tag.lower()
        if is_end_tag:
            _handle_end_tag(stack, tag)
        elif _handle_start_tag(stack, tag, attribute_text) and tag in RAW_TEXT_TAGS:
            end = (
                re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
                .search(html, position)
                .start()
            )
            stack[-1].children.append(
                _decode_entities(html[position:end])
                if tag == "textarea"
                else html[position:end]
            )
            position = end
    stack[-1].children.append(_decode_entities(html[position:]))
    return stack[0]


def _decode_entities(text: str) -> str:
    # Python rejects integer strings with thousands of digits, and no number that large is a valid code point.
    return unescape(re.sub(r"&#\d{100,};?", "\ufffd", text)) if "&" in text else text


def _find_outermost_in_scope(
    stack: list[Element], tags: set[str], scope: set[str]
) -> int:
    """Return the depth of the outermost open element in `tags` within the innermost scope, or `len(stack)` if none."""
    match_depth = len(stack)
    for depth in range(len(stack) - 1, 0, -1):
        if stack[depth].tag in tags:
            match_depth = depth
        elif stack[depth].tag in scope:
            break
    return match_depth


def _handle_start_tag(stack: list[Element], tag: str, attribute_text: str = "") -> bool:
    """Apply any implied start and end tags, insert the element, and return whether it remains open."""
    # Skip <head>: its contents are already hidden by their own tags, and an unclosed head must not hide the page.
    if (
        tag == "head"
        or tag in TABLE_PART_TAGS
        and not any(element.tag == "table" for element in stack)
    ):
        return False
    if tag in IMPLIED_END_TAGS:
        del stack[_find_outermost_in_scope(stack, *IMPLIED_END_TAGS[tag]) :]
    if tag in BLOCK_TAGS:
        del stack[_find_outermost_in_scope(stack, {"p"}, SCOPE_TAGS) :]
    if tag in HEADING_TAGS and stack[-1].tag in HEADING_TAGS:
        stack.pop()
    if tag in CELLS and _find_outermost_in_scope(
        stack, {"tr"}, TABLE_SCOPE_TAGS
    ) == len(stack):
        _handle_start_tag(stack, "tr")
    if tag == "tr" and stack[-1].tag == "table":
        _handle_start_tag(stack, "tbody")
    del stack[MAX_DEPTH:]

    attributes = {
        name.lower(): "".join(value)
        for name, *value in reversed(ATTRIBUTE.findall(attribute_text))
    }
    element = Element(tag, attributes)
    stack[-1].children.append(element)
    if (
        tag in VOID_TAGS
        or attribute_text.endswith("/")
        and any(node.tag in FOREIGN_TAGS for node in (*stack, element))
    ):
        return False
    stack.append(element)
    return True


def _handle_end_tag(stack: list[Element], tag: str) -> None:
    if tag in ("body", "html"):
        return
    is_structural = tag in BLOCK_TAGS or tag in TABLE_PART_TAGS or tag in SCOPE_TAGS
    scope = (
        set()
        if tag == "template"
        else (
            TABLE_SCOPE_TAGS if tag == "table" or tag in TABLE_PART_TAGS else SCOPE_TAGS
        )
    )
    for depth in range(len(stack) - 1, 0, -1):
        open_tag = stack[depth].tag
        if open_tag == tag or open_tag in HEADING_TAGS and tag in HEADING_TAGS:
            # Closing an inline element does not close the block elements opened inside it.
            stack[depth:] = (
                []
                if is_structural
                else [inner for inner in stack[depth:] if inner.tag in BLOCK_TAGS]
            )
            return
        if open_tag in scope or tag == "li" and open_tag in LIST_TAGS:
            break
    if tag in ("br", "p"):
        stack[-1].children.append(Element(tag))
