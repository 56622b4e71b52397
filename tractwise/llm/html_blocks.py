"""Split an HTML page into text blocks annotated with markup features. Accepts any string, including malformed HTML."""

import html
import re
import zlib
from collections import Counter
from typing import NamedTuple

_MARKUP = re.compile(
    r"""<(?:(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|[!?/][^>]*>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_LONG_NUMERIC_ENTITY = re.compile(r"&#([0-9]{8,})")

# HTML tags grouped by how they are handled.
_UNRENDERED_END_PATTERNS = {
    name: re.compile(rf"</{name}[\s/>]|\Z", re.IGNORECASE)
    for name in "iframe noembed noframes noscript script style textarea title".split()
}
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_PROSE_TAGS = set(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
_BLOCK_TAGS = _PROSE_TAGS | set(
    "address article aside body center details dialog div dl fieldset figure footer form header hgroup hr html legend "
    "main menu nav ol section summary table tr ul".split()
)
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
# Keywords in a class, id or role that indicate boilerplate. Layout modifiers like "has-sidebar" are ignored.
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog footer masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related replies share sidebar social sponsor sponsored subscribe toolbar".split()
)
_LAYOUT_NAME = re.compile(r"\S*\b(?:category|has|no|tag|with|without)[-_]\S*")

PAGE, MAIN, ARTICLE = range(3)


class ElementContext(NamedTuple):
    """Parser state inside an element.

    ``slot`` is a hash of the layout path: the tag, class, id and role names of the element and its ancestors.
    ``furniture`` flags boilerplate.
    """

    tag: str = ""
    slot: int = 0
    region: int = PAGE
    furniture: bool = False
    in_form: bool = False
    in_link: bool = False
    prose: bool = False


class Block(NamedTuple):
    text: str
    slot: int
    region: int
    furniture: bool
    prose: bool
    only_links: bool


def split_blocks(page: str) -> list[Block]:
    """Return the page's visible text blocks in order, with entities decoded and whitespace collapsed."""
    blocks = []
    fragments = []
    stack = [ElementContext()]
    open_tags = Counter()

    def close_tag(tag: str) -> None:
        while open_tags[tag]:
            closed_tag = stack.pop().tag
            open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    position = 0
    while match := _MARKUP.search(page, position):
        if match.start() > position:
            fragments.append((page[position : match.start()], stack[-1]))
        position, (closing_slash, tag, attributes) = match.end(), match.groups("")
        tag = tag.lower()
        if tag in _BLOCK_TAGS and fragments:
            blocks += _build_blocks(fragments)
            fragments = []
        if tag == "br":
            fragments.append((" ", stack[-1]))
        elif closing_slash:
            close_tag(tag)
        elif tag in _UNRENDERED_END_PATTERNS and not attributes.endswith("/"):
            position = _UNRENDERED_END_PATTERNS[tag].search(page, position).start()
        elif tag:
            if tag in _BLOCK_TAGS:
                close_tag("p")
            if tag == "a" or tag == stack[-1].tag and tag in _PROSE_TAGS:
                close_tag(tag)
            if tag not in _VOID_TAGS and (tag == "a" or not attributes.endswith("/")):
                stack.append(_inside(stack[-1], tag, attributes))
                open_tags[tag] += 1
    return blocks + _build_blocks([*fragments, (page[position:], stack[-1])])


def _inside(parent: ElementContext, tag: str, attribute_text: str) -> ElementContext:
    _, slot, region, is_boilerplate, in_form, in_link, is_prose = parent
    attributes = {
        name: "".join(value)
        for name, *value in _ATTRIBUTE.findall(attribute_text.lower())
    }
    names = " ".join(
        attributes[key] for key in ("class", "id", "role") if key in attributes
    )
    words = [
        word
        for name in names.split()
        if not _LAYOUT_NAME.match(name)
        for word in re.findall("[a-z]+", name)
    ]
    if tag in _BLOCK_TAGS:
        is_prose = tag in _PROSE_TAGS
        slot = zlib.crc32(" ".join([tag, *words]).encode(), slot) if words else slot
    if tag == "main" or attributes.get("role") == "main":
        return ElementContext(tag, slot, max(region, MAIN))
    if tag == "article" or attributes.get("itemprop") == "articlebody":
        region, in_form = ARTICLE, False
    if tag not in ("html", "body"):
        is_boilerplate |= (
            tag in _BOILERPLATE_TAGS or not _BOILERPLATE_KEYWORDS.isdisjoint(words)
        )
        is_boilerplate |= region == PAGE and (tag == "header" or "header" in words)
        is_boilerplate |= "hidden" in attributes or "display:none" in attributes.get(
            "style", ""
        ).replace(" ", "")
    return ElementContext(
        tag,
        slot,
        region,
        is_boilerplate,
        in_form or tag == "form",
        in_link or tag == "a",
        is_prose,
    )


def _build_blocks(fragments: list[tuple[str, ElementContext]]) -> list[Block]:
    """Merge inline fragments into a content block, plus a separate block for any boilerplate such as a button."""
    blocks = []
    for is_boilerplate in (False, True):
        selected = [
            (text, context)
            for text, context in fragments
            if is_boilerplate == (context.furniture or context.in_form)
        ]
        if selected and (
            text := " ".join(
                "".join(_decode_entities(text) for text, _ in selected).split()
            )
        ):
            contexts = [context for text, context in selected if text.strip()]
            only_links = all(context.in_link for context in contexts)
            blocks.append(
                Block(
                    text,
                    contexts[0].slot,
                    contexts[0].region,
                    is_boilerplate,
                    contexts[0].prose,
                    only_links,
                )
            )
    return blocks


def _decode_entities(text: str) -> str:
    # Truncate long numeric entities: ``int`` rejects thousands of digits, and eight already exceed the Unicode range.
    return html.unescape(
        _LONG_NUMERIC_ENTITY.sub(lambda match: "&#0" + match[1].lstrip("0")[:8], text)
    )
