"""Lenient HTML parser that builds an element tree and flags likely boilerplate based on the markup."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser

# HTML tag categories.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset("blockquote dl figure ol p pre table ul".split())
CONTAINER_TAGS = frozenset("article body center div form main section td".split())
_OTHER_BLOCK_TAGS = "address aside caption dd details dialog dt fieldset figcaption footer header hgroup hr li menu nav"
BLOCK_TAGS = (
    PROSE_TAGS
    | CONTAINER_TAGS
    | frozenset(f"{_OTHER_BLOCK_TAGS} summary tbody tfoot th thead tr".split())
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())

# Start tag -> (tags it implicitly closes, scope tags). An element stays open if a scope tag is open inside it.
_IMPLIED_END_TAGS = {
    "a": (["a"], []),
    "li": (["li"], ["menu", "ol", "ul"]),
    "tr": (["tr"], ["table"]),
    **dict.fromkeys(["dd", "dt"], (["dd", "dt"], ["dl"])),
    **dict.fromkeys(["td", "th"], (["td", "th"], ["table"])),
}

# Keywords in a class, id or role. Topic words suggest boilerplate too, but may just describe the article's subject.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts aside banner breadcrumb breadcrumbs comment comments complementary
    contentinfo cookie cookies footer gdpr header login masthead menu modal nav navbar newsletter overlay pager
    pagination popup promo replies reply sidebar signup sponsor sponsored subscribe toolbar topbar widget""".split()
)
_TOPIC_WORDS = frozenset(
    """advertising alert announcement consent copyright dialog discussion feedback navigation notice related search
    share sharing social""".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())

# Modifier classes such as "has-sidebar" or "tag-social" do not describe the element's own role.
_MODIFIER_PATTERN = re.compile(r"(?<!\S)(?:category|has|no|tag|with|without)[-_]\S*")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. ``measure`` populates its subtree statistics, and ``is_furniture`` flags likely boilerplate."""

    tag: str
    parent: Element | None = None
    classes: str = ""
    is_furniture: bool = False
    may_be_topic: bool = False
    children: list[Element | str] = field(default_factory=list)
    chars: int = 0
    tags: int = 0
    link_chars: int = 0
    links: int = 0

    def elements(self) -> list[Element]:
        return [child for child in self.children if isinstance(child, Element)]

    def loose_chars(self) -> int:
        """Return the number of characters in this element's direct text nodes."""
        return self.chars - sum(child.chars for child in self.elements())

    def is_prose(self) -> bool:
        """Return whether most non-boilerplate text is direct text, or non-link text in prose or inline children."""
        prose_chars = self.loose_chars()
        total_chars = prose_chars + sum(
            child.chars for child in self.elements() if not child.is_furniture
        )
        for child in self.elements():
            if not child.is_furniture and (
                child.tag in PROSE_TAGS or child.tag not in BLOCK_TAGS
            ):
                prose_chars += child.chars - child.link_chars
        return 2 * prose_chars > total_chars

    def path(self) -> list[Element]:
        """Return this element and its ancestors, up to the body."""
        path = [self]
        while path[-1].parent:
            path.append(path[-1].parent)
        return path

    def measure(self) -> list[Element]:
        """Compute subtree statistics and return this element and its descendants in breadth-first order."""
        subtree = [self]
        for element in subtree:
            subtree.extend(element.elements())
        for element in reversed(subtree):
            element.chars = element.tags = element.link_chars = element.links = 0
            for child in element.children:
                if isinstance(child, str):
                    element.chars += len(child.strip())
                else:
                    element.chars += child.chars
                    element.tags += child.tags + 1
                    element.link_chars += child.link_chars
                    element.links += child.links
            if element.tag == "a":
                element.link_chars, element.links = element.chars, 1
        return subtree


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.body = Element("body")
        self._open = [self.body]
        self._depths: dict[str, list[int]] = defaultdict(lambda: [0])

    def _depth(self, tags: list[str]) -> int:
        """Return the depth of the innermost open element with one of these tags, or 0 if there is none."""
        return max((self._depths[tag][-1] for tag in tags), default=0)

    def _end(self, depth: int) -> None:
        while 0 < depth < len(self._open):
            self._depths[self._open.pop().tag].pop()

    def _hints(self, tag: str, attributes: dict[str, str]) -> tuple[bool, bool]:
        """Return whether the markup suggests boilerplate, and whether the only signal is a topic word in the id.

        Such an id is weak evidence because it may have been generated from a heading.
        """
        if tag == "article" and self._depth(["article"]):
            return (
                True,
                False,
            )  # A nested <article> is the standard markup for a comment
        if (not attributes and tag not in _BOILERPLATE_TAGS) or self._depth(
            ["pre", "code"]
        ):
            return (
                False,
                False,
            )  # Classes inside code blocks are for syntax highlighting

        def get_words(*names: str) -> set[str]:
            values = _MODIFIER_PATTERN.sub(
                "", " ".join(attributes.get(name, "") for name in names)
            )
            return {word.lower() for word in _NAME_WORD_PATTERN.findall(values)}

        class_words = get_words("class", "role")
        id_words = get_words("id") if tag in BLOCK_TAGS - HEADING_TAGS else set()
        is_in_article = (class_words | id_words) & _ARTICLE_WORDS or self._depth(
            ["article", "main"]
        )
        allowed_words = {"header"} if is_in_article else set()
        if (
            class_words & (_BOILERPLATE_WORDS | _TOPIC_WORDS)
            | {tag} & _BOILERPLATE_TAGS
        ) - allowed_words:
            return True, False
        if id_words & _BOILERPLATE_WORDS - allowed_words:
            return True, False
        return (bool(id_words & _TOPIC_WORDS),) * 2

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in BLOCK_TAGS and self._depths["p"][-1] > self._depth(
            ["button", "noscript", "object", "template"]
        ):
            self._end(self._depths["p"][-1])
        if tag in _IMPLIED_END_TAGS:
            close_depth, scope_depth = map(self._depth, _IMPLIED_END_TAGS[tag])
            self._end(close_depth if close_depth > scope_depth else 0)
        attributes = {name: value or "" for name, value in attrs}
        element = Element(
            tag,
            self._open[-1],
            attributes.get("class", ""),
            *self._hints(tag, attributes),
        )
        if not (
            tag in _SKIPPED_TAGS
            or "hidden" in attributes
            or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        ):
            element.parent.children.append(element)
        if tag not in _VOID_TAGS:
            self._depths[tag].append(len(self._open))
            self._open.append(element)

    def handle_endtag(self, tag: str) -> None:
        self._end(self._depths[tag][-1])

    def handle_data(self, data: str) -> None:
        self._open[-1].children.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![`` as a comment, as browsers do. The base class raises on unknown keywords."""
        return self.parse_bogus_comment(i)


def parse_page(html: str) -> list[Element]:
    """Parse a page and return its elements with subtree statistics, in breadth-first order from the body.

    Scripts and hidden elements are excluded. The boilerplate flag is cleared on inline elements within running text,
    and on prose whose id may just describe its topic.
    """
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    elements = builder.body.measure()
    for element in reversed(elements):
        if flagged_children := [
            child for child in element.elements() if child.is_furniture
        ]:
            is_running_text = element.tag not in CONTAINER_TAGS or element.loose_chars()
            for child in flagged_children:
                if (is_running_text and child.tag not in BLOCK_TAGS) or (
                    child.may_be_topic and child.is_prose()
                ):
                    child.is_furniture = False
    return elements
