"""Parse possibly malformed HTML into a sequence of block element and text tokens.

A token's key is a hash of its DOM path and, for text tokens, its content. The same tag at a
different path therefore gets a different key.
"""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

from xxhash import xxh64_intdigest

CONTAINER_TAGS = frozenset(
    "article aside center div footer form header main nav section td".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = CONTAINER_TAGS.union(
    HEADING_TAGS,
    "address blockquote caption dd details dialog dl dt fieldset figcaption figure li menu".split(),
    "ol p pre summary table th tr ul".split(),
)
_BREAK_TAGS = frozenset(["br", "hr"])
_VOID_TAGS = frozenset(
    "area base col embed img input link meta source track wbr".split()
)
_CONTROL_TAGS = frozenset(
    "audio button canvas label object select svg template video".split()
)
# Open elements that a start tag implicitly closes, since HTML makes their end tags optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_ATTRIBUTES_PATTERN = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*"""
_MARKUP_PATTERN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|noscript|iframe)(?![^\s/>]).*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][^\s/>]*)({_ATTRIBUTES_PATTERN})(?:>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
_NAMING_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I
)
_SERIAL_NUMBER_PATTERN = re.compile(r"\d{3}")
# Modifier classes such as `has-sidebar` or `category-social` do not identify an element.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)((category|has|no|tag|with)[-_]|\S*layout(?!\S))\S*", re.I
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_PATTERN = re.compile(
    r"""\shidden(?=[\s=]|$)|aria-hidden=["']?true|display\s*:\s*none""", re.I
)

# Tags, and keywords in a class, id or role, that indicate boilerplate around the main content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies discussion footer header masthead menu modal
    nav navbar navigation newsletter notice pagination popup promo related replies reply share
    sidebar social sponsor sponsored subscribe widget""".split()
)


@dataclass(eq=False, slots=True)
class Token:
    """A block element spanning the positions up to `end`, or a text node with no tag."""

    key: int
    position: int
    parent: "Token | None"
    tag: str = ""
    is_named: bool = False
    is_furniture: bool = False
    end: int = 0
    text: str = ""
    # Number of non-link characters in a text token.
    prose: int = 0
    # Whether the element is between two sibling paragraphs.
    amid_prose: bool = False

    def ancestry(self) -> Iterator["Token"]:
        """Yield this token and its ancestors, innermost first."""
        token = self
        while token:
            yield token
            token = token.parent


def _token_key(parent: Token, description: str) -> int:
    return xxh64_intdigest(description.encode(), parent.key) >> 1


def _classify_element(tag: str, attributes: str) -> tuple[str, bool]:
    """Return the name that distinguishes an element from its siblings, and a boilerplate flag.

    Section ids and classes with serial numbers are content-specific, so the name omits them.
    Such classes are used only if the element has no others.
    """
    naming_attrs = {
        key.lower(): value.strip("'\"")
        for key, value in _NAMING_ATTRIBUTE_PATTERN.findall(attributes)
    }
    classes = naming_attrs.get("class", "").split()
    stable_classes = [
        name for name in classes if not _SERIAL_NUMBER_PATTERN.search(name)
    ] or classes
    name = " ".join(stable_classes[:2]) or (
        "" if tag == "section" else naming_attrs.get("id", "")
    )
    words = map(
        str.lower,
        _NAME_WORD_PATTERN.findall(
            _MODIFIER_CLASS_PATTERN.sub("", " ".join(naming_attrs.values()))
        ),
    )
    is_boilerplate = tag not in HEADING_TAGS and not _BOILERPLATE_WORDS.isdisjoint(
        words
    )
    return name, is_boilerplate or bool(_HIDDEN_PATTERN.search(attributes))


class _PageParser:
    def __init__(self) -> None:
        self.tokens = [Token(0, 0, None, "body")]
        self._open = self.tokens[:]
        self._open_tags = Counter()
        self._parts = []
        self._linked_chars = 0
        self._in_link = False
        # Tag, nesting depth and enclosing block of the inline element whose text is being skipped.
        self._muted_tag = ""
        self._muted_depth = 0
        self._muted_in = None
        self._since_paragraph: dict[Token, list[Token]] = {}

    def text(self, raw: str) -> None:
        if not self._muted_depth:
            self._parts.append(part := html.unescape(raw))
            self._linked_chars += len(part) * self._in_link

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._start_block(tag, attributes)
        elif tag in _BREAK_TAGS:
            self._end_text()
        elif self._muted_depth:
            self._muted_depth += tag == self._muted_tag
        elif self._is_muted(tag, attributes):
            self._muted_tag, self._muted_depth, self._muted_in = tag, 1, self._open[-1]
        elif tag == "a":
            self._in_link = "href" in attributes.lower()

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_text()
            if self._open_tags[tag]:
                while self._close() != tag:
                    pass
        elif self._muted_depth:
            self._muted_depth -= tag == self._muted_tag
        elif tag == "a":
            self._in_link = False

    def finish(self) -> list[Token]:
        self._end_text()
        while self._open:
            self._close()
        return self.tokens

    @staticmethod
    def _is_muted(tag: str, attributes: str) -> bool:
        if tag in _VOID_TAGS or tag in ("html", "body") or attributes.endswith("/"):
            return False
        return tag in _CONTROL_TAGS or bool(_HIDDEN_PATTERN.search(attributes))

    def _start_block(self, tag: str, attributes: str) -> None:
        self._end_text()
        tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
        while (
            (open_tag := self._open[-1].tag) == "p"
            or open_tag in HEADING_TAGS
            or open_tag in tags_to_close
        ):
            self._close()
        name, has_boilerplate_attrs = (
            _classify_element(tag, attributes) if attributes else ("", False)
        )
        parent = self._open[-1]
        is_boilerplate = has_boilerplate_attrs or tag in _BOILERPLATE_TAGS
        key = _token_key(parent, f"<{tag} {name}")
        self.tokens.append(
            Token(key, len(self.tokens), parent, tag, bool(name), is_boilerplate)
        )
        self._open.append(self.tokens[-1])
        self._open_tags[tag] += 1
        self._place_among_paragraphs(self.tokens[-1])

    def _place_among_paragraphs(self, element: Token) -> None:
        if element.tag == "p":
            for sibling in self._since_paragraph.get(element.parent, ()):
                sibling.amid_prose = True
            self._since_paragraph[element.parent] = []
        elif element.parent in self._since_paragraph:
            self._since_paragraph[element.parent].append(element)

    def _close(self) -> str:
        element = self._open.pop()
        element.end, self._in_link = len(self.tokens), False
        self._open_tags[element.tag] -= 1
        if element is self._muted_in:
            self._muted_depth = 0
        return element.tag

    def _end_text(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            parent = self._open[-1]
            non_link_chars = max(0, len(text) - self._linked_chars)
            token = Token(
                _token_key(parent, text),
                len(self.tokens),
                parent,
                text=text,
                prose=non_link_chars,
            )
            self.tokens.append(token)
        self._parts, self._linked_chars = [], 0


def parse_page(markup: str) -> list[Token]:
    """Return a page's tokens in document order, root first. Scripts and comments are skipped."""
    parser, position = _PageParser(), 0
    for match in _MARKUP_PATTERN.finditer(markup):
        if match.start() > position:
            parser.text(markup[position : match.start()])
        position = match.end()
        _, is_end, tag, attributes = match.groups()
        if is_end:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
    parser.text(markup[position:])
    return parser.finish()
