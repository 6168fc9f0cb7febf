"""Match a site's nested equivalence classes against a page to find its content slots."""

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

from kilowatch.llm.web.page import CONTAINER_TAGS, Token


class TokenRole(NamedTuple):
    """A token's equivalence class, and its mean position and text length across a site's pages.

    `prose` counts non-link characters directly in the token, and `paragraph_prose` those in its
    child paragraphs. `amid_prose` is true if the token is between two paragraphs on any page.
    """

    class_id: int
    pages: int
    repeats: bool
    position: float
    prose: float
    paragraph_prose: float
    amid_prose: bool


Template = dict[int, TokenRole]


@dataclass
class TokenStats:
    """A token's first position, occurrence counts and non-link text lengths on a single page."""

    position: int
    times: int = 0
    prose: int = 0
    paragraph_prose: int = 0
    times_amid_prose: int = 0


def compute_token_stats(page: list[Token]) -> dict[int, TokenStats]:
    """Aggregate a page's token statistics by key."""
    stats_by_key = {}
    for token in page:
        stats = stats_by_key.setdefault(token.key, TokenStats(token.position))
        stats.times += 1
        stats.times_amid_prose += token.amid_prose
        if token.prose:
            stats_by_key[token.parent.key].prose += token.prose
            if token.parent.tag == "p" and not token.parent.is_furniture:
                stats_by_key[token.parent.parent.key].paragraph_prose += token.prose
    return stats_by_key


def _longest_ordered_subsequence(
    tokens: list[Token], expected_order: list[int]
) -> list[Token]:
    """Return the longest subsequence of distinct tokens that follows the expected key order."""
    rank = {key: i for i, key in enumerate(expected_order)}
    tail_ranks, chains = [], []
    for token in tokens:
        length = bisect_left(tail_ranks, rank[token.key])
        chain = token, chains[length - 1] if length else None
        tail_ranks[length : length + 1], chains[length : length + 1] = [
            rank[token.key]
        ], [chain]
    subsequence, chain = [], chains[-1]
    while chain:
        token, chain = chain
        subsequence.append(token)
    return subsequence[::-1]


def _ordered_occurrences(tokens: list[Token], template: Template) -> list[list[Token]]:
    """Split an equivalence class's tokens into occurrences that each follow the class order.

    Tokens that share a frequency by coincidence do not repeat in a fixed order, so each becomes
    a separate occurrence.
    """
    keys = list(dict.fromkeys(token.key for token in tokens))
    if len(keys) == len(tokens):
        expected_order = sorted(
            keys, key=lambda key: template[key].position if key in template else 0
        )
        return [_longest_ordered_subsequence(tokens, expected_order)]
    if [token.key for token in tokens] == keys * (len(tokens) // len(keys)):
        return [
            tokens[offset : offset + len(keys)]
            for offset in range(0, len(tokens), len(keys))
        ]
    return [[token] for token in tokens]


def valid_occurrences(page: list[Token], template: Template) -> Iterator[list[Token]]:
    """Yield the occurrences of valid equivalence classes on a page, outermost first.

    A class is valid if its tokens are in order and each occurrence is nested within a single gap
    between tokens of the enclosing classes. Occurrences that span several gaps are split. Elements
    missing from the site template are grouped by their counts on this page alone.
    """
    counts = Counter(token.key for token in page)
    classes = defaultdict(list)
    for token in page:
        role = template.get(token.key)
        if role or token.tag:
            page_count, class_id = (role.pages, role.class_id) if role else (0, 0)
            classes[counts[token.key], -page_count, class_id].append(token)
    boundaries: list[int] = []
    for _, tokens in sorted(classes.items()):
        occurrences = _ordered_occurrences(tokens, template)
        for occurrence in occurrences:
            for _, nested in groupby(
                occurrence, lambda token: bisect_left(boundaries, token.position)
            ):
                yield list(nested)
        boundaries = sorted(
            boundaries + [token.position for group in occurrences for token in group]
        )


class Layout:
    """The structure of a page, derived from its site template.

    Attributes:
        fixed: Tokens generated by the template: elements of valid classes, and text tokens that
            share a class with a container or named element. Other text classes are content that
            is duplicated across the site.
        embedded: Elements whose key appears between paragraphs, such as quotations and listings.
        records: Non-embedded elements that start a repeating multi-token group, such as a comment.
        slot_of: Mapping from each token to its innermost template container.
        knows_texts: Whether any of the site's template text was matched on the page.
    """

    def __init__(self, page: list[Token], template: Template) -> None:
        counts = Counter(token.key for token in page)
        self._template = template
        self._repeating = {key for key, count in counts.items() if count > 1}
        self._repeating.update(
            key for key in counts if key in template and template[key].repeats
        )
        self.fixed: set[Token] = set()
        self.records: set[Token] = set()
        for occurrence in valid_occurrences(page, template):
            is_structural = any(
                t.is_named or t.tag in CONTAINER_TAGS or not t.parent
                for t in occurrence
            )
            self.fixed.update(
                token for token in occurrence if token.tag or is_structural
            )
            if len(occurrence) > 1 and occurrence[0].key in self._repeating:
                self.records.add(occurrence[0])
        embedded_keys = {
            token.key for token in page if template.get(token.key, token).amid_prose
        }
        self.embedded = {token for token in page if token.key in embedded_keys}
        self.records -= self.embedded
        self.knows_texts = any(token.text for token in self.fixed)
        self.slot_of = {page[0]: page[0]}
        for token in page[1:]:
            self.slot_of[token] = (
                token if self._opens_slot(token) else self.slot_of[token.parent]
            )

    def _opens_slot(self, token: Token) -> bool:
        """Return whether the token starts a content slot.

        A repeating or unknown container with a single text token is treated as a paragraph.
        """
        is_list_record = token.tag == "li" and token.is_named and token in self.records
        if (
            not (token.tag in CONTAINER_TAGS or is_list_record)
            or token not in self.fixed
        ):
            return False
        is_known = token.is_named or token.key in self._template
        return (
            is_known and token.key not in self._repeating
        ) or token.end - token.position > 2
