"""Parse HTML pages into trees of block elements, with blocks of visible text as leaf nodes."""

import re
from collections import defaultdict
from html import unescape
from typing import NamedTuple

# Block-level tags, grouped by semantic role.
TAG_GROUPS = {
    "paragraph": "p",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "ul ol dl",
    "item": "li dt dd",
    "table": "table thead tbody tfoot tr",
    "cell": "td th caption",
    "quotation": "blockquote pre figure figcaption details summary",
    "division": "div center hgroup",
    "section": "section",
    "article": "article",
    "main": "main",
    "header": "header",
    "margin": "nav menu aside footer address dialog",
    "form": "form fieldset legend search",
}

# Keywords in class, id, role, aria-label and itemprop attributes, grouped by the content type they indicate.
HINT_GROUPS = {
    "content_hint": "article content main post entry story body text prose blog",
    "title_hint": "title headline heading lead intro caption",
    "layout_hint": "wrapper wrap container page layout row col column grid inner has with no",
    "header_hint": "header head masthead top topbar logo brand",
    "menu_hint": "nav navbar navigation menu breadcrumb crumb pagination pager toolbar skip link toc",
    "footer_hint": "footer foot bottom copyright legal contentinfo colophon",
    "sidebar_hint": "sidebar side aside rail widget complementary related recommended popular trending teaser more",
    "notice_hint": "notice cookie consent gdpr banner alert popup modal overlay dialog paywall disclaimer",
    "advert_hint": "ad adv advert advertisement advertising adsbygoogle sponsor sponsored promo promotion",
    "form_hint": "form newsletter subscribe signup login search cta",
    "comment_hint": "comment reply replies respond response discussion disqus thread feedback reader",
    "meta_hint": "share sharing social byline meta author tag date",
}

# Raw text elements (not parsed as markup), elements with no visible prose, void elements, and form controls.
RAW_TEXT_TAGS = "script style title textarea noscript iframe noembed noframes".split()
IGNORED_TAGS = frozenset(
    "template svg select button label object canvas audio video datalist".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr html head body".split()
)
CONTROL_TAGS = frozenset("input select button textarea label".split())

# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(("dt", "dd"), {"dt", "dd"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(("tbody", "tfoot"), {"td", "th", "tr", "thead", "tbody"}),
}

TRAITS = {
    name: 1 << bit for bit, name in enumerate(["text", *TAG_GROUPS, *HINT_GROUPS])
}
TAG_TRAITS = {
    tag: TRAITS[name] for name, tags in TAG_GROUPS.items() for tag in tags.split()
}
HINT_TRAITS = {
    word: TRAITS[name] for name, words in HINT_GROUPS.items() for word in words.split()
}

MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)""",
    re.DOTALL,
)
RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in RAW_TEXT_TAGS
}
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
ATTRIBUTE_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
NUMERIC_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Node(NamedTuple):
    """A block element, or a text leaf if ``text`` is set. ``inherited`` is the bitmask of all ancestor traits."""

    parent: int
    depth: int
    traits: int
    inherited: int
    text: str = ""
    link_chars: int = 0


class _OpenElement(NamedTuple):
    """A parser stack entry: the element's nearest block (possibly itself) and the state applied to its text."""

    tag: str
    block_tag: str
    node: int
    linked: bool
    hidden: bool
    inline_traits: int


def _parse_attributes(attributes: str) -> tuple[int, bool]:
    """Return the trait bitmask for an element's attributes and whether they hide the element."""
    traits, hidden = 0, False
    for name, value in ATTRIBUTE_PATTERN.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role", "aria-label", "itemprop"):
            for word in map(str.lower, ATTRIBUTE_WORD_PATTERN.findall(value)):
                traits |= HINT_TRAITS.get(word) or HINT_TRAITS.get(
                    word.removesuffix("s"), 0
                )
        hidden |= name == "hidden" or (
            name == "style" and bool(HIDDEN_STYLE_PATTERN.search(value))
        )
    return traits, hidden


class PageTree:
    """A parsed page: ``nodes`` in document order (root first) and the node index of each form control in ``controls``.

    Accepts any string: missing end tags are inferred and unmatched ones are ignored. Parsing is non-recursive.
    """

    def __init__(self, html: str) -> None:
        self.nodes = [Node(0, 0, 0, 0)]
        self.controls: list[int] = []
        self._stack = [_OpenElement("", "", 0, False, False, 0)]
        self._places: dict[str, list[int]] = defaultdict(list)
        self._pending: list[tuple[str, _OpenElement]] = []
        pos = 0
        while match := MARKUP_PATTERN.search(html, pos):
            if match.start() > pos:
                self._text(html[pos : match.start()])
            pos = match.end()
            closing, tag, attributes = match.groups()
            if closing:
                self._end(tag.lower())
            elif tag:
                self._start(tag := tag.lower(), attributes)
                if tag in RAW_TEXT_END_PATTERNS and not attributes.endswith("/"):
                    pos = RAW_TEXT_END_PATTERNS[tag].search(html, pos).end()
        self._text(html[pos:])
        self._end_text()

    def _add(
        self, parent: int, traits: int, text: str = "", link_chars: int = 0
    ) -> int:
        parent_node = self.nodes[parent]
        self.nodes.append(
            Node(
                parent,
                parent_node.depth + 1,
                traits,
                parent_node.inherited | parent_node.traits,
                text,
                link_chars,
            )
        )
        return len(self.nodes) - 1

    def _text(self, raw_text: str) -> None:
        if not self._stack[-1].hidden:
            # Truncate numeric references to avoid Python's int conversion limit; eight digits are already out of range.
            text = (
                unescape(NUMERIC_CHAR_REF_PATTERN.sub(r"&#\1", raw_text))
                if "&" in raw_text
                else raw_text
            )
            self._pending.append((text, self._stack[-1]))

    def _end_text(self) -> None:
        """Flush text buffered since the last block boundary into a leaf with the traits common to all its fragments."""
        if self._pending:
            if text := " ".join(
                "".join([fragment for fragment, _ in self._pending]).split()
            ):
                traits, link_chars = -1, 0
                for fragment, element in self._pending:
                    if fragment := fragment.strip():
                        traits &= element.inline_traits
                        link_chars += element.linked * len(fragment)
                self._add(
                    self._pending[0][1].node,
                    traits | TRAITS["text"],
                    text,
                    min(link_chars, len(text)),
                )
            self._pending = []

    def _start(self, tag: str, attributes: str) -> None:
        if tag in CONTROL_TAGS:
            self.controls.append(self._stack[-1].node)
        if tag == "br":
            self._text(" ")
        elif tag == "hr":
            self._end_text()
        if (
            tag in VOID_TAGS
            or tag in RAW_TEXT_END_PATTERNS
            or (tag in IGNORED_TAGS and attributes.endswith("/"))
        ):
            return
        hints, hidden = _parse_attributes(attributes) if attributes else (0, False)
        if tag in TAG_TRAITS:
            self._end_text()
            while (
                open_block := self._stack[-1].block_tag
            ) == "p" or open_block in IMPLIED_END_TAGS.get(tag, ()):
                self._end(open_block)
            parent = self._stack[-1]
            node = self._add(
                parent.node, TAG_TRAITS[tag] | hints | parent.inline_traits
            )
            element = _OpenElement(
                tag, tag, node, parent.linked, parent.hidden or hidden, 0
            )
        else:
            _, block_tag, node, linked, parent_hidden, traits = self._stack[-1]
            hidden = hidden or parent_hidden or tag in IGNORED_TAGS
            element = _OpenElement(
                tag, block_tag, node, linked or tag == "a", hidden, traits | hints
            )
        self._places[tag].append(len(self._stack))
        self._stack.append(element)

    def _end(self, tag: str) -> None:
        """Close the innermost open ``tag`` and its descendants. An inline end tag never closes a block element."""
        if tag in TAG_TRAITS:
            self._end_text()
        stack_indices = self._places[tag]
        if stack_indices and (
            tag in TAG_TRAITS
            or self._stack[stack_indices[-1]].node == self._stack[-1].node
        ):
            for _ in range(len(self._stack) - stack_indices[-1]):
                self._places[self._stack.pop().tag].pop()
