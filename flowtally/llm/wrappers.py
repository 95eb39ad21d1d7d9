"""Wrapper induction: infer union-free regular expressions over block tags by alignment.

An expression is a sequence of terms: elements, text slots and groups, each of which may be optional
or repeated. There is no alternation. Aligning one expression with another generalises it to match
both: at a mismatch, a subsequence that repeats its neighbour becomes a repeated group, and any
other subsequence becomes optional.
"""

from collections.abc import Callable, Iterator, Sequence
from difflib import SequenceMatcher
from operator import attrgetter

import xxhash

from flowtally.llm.html_blocks import NUMBER_PLACEHOLDER, OPEN, TEXT, iter_block_tokens

ROOT, SLOT, GROUP = "body", "#text", "#group"
MAX_GROUP_TERMS = 4

# When unnamed or only numbered, these tags say nothing about their content. Such siblings count as
# repeats only if they have the same structure, and are numerous or vary in count.
LAYOUT_TAGS = frozenset({"center", "div", "section", "table", "tbody", "td", "tr"})
MANY_REPEATS = 6


class Term:
    """An element, text slot or group. `members` holds the occurrences aligned with it so far."""

    def __init__(self, label: str, children: list["Term"], members: list):
        self.label = label
        self.children = children
        self.members = members
        self.optional = self.repeated = False
        self.build = label
        tag, *name_tokens = label.split(".")
        only_numbered = NUMBER_PLACEHOLDER in name_tokens and len(name_tokens) <= 2
        self.is_anonymous = tag in LAYOUT_TAGS and (only_numbered or not name_tokens)
        if self.is_anonymous or label == GROUP:
            child_signatures = " ".join(
                child.build + "+" * child.repeated for child in children
            )
            self.build += xxhash.xxh3_64_hexdigest(child_signatures.encode())

    def walk(self) -> Iterator["Term"]:
        """Yield this term and its descendants in document order."""
        stack = [self]
        while stack:
            yield (term := stack.pop())
            stack.extend(reversed(term.children))

    def absorb(self, other: "Term") -> None:
        """Merge `other` into this term so it matches both. `other` must not be reused."""
        self.members += other.members
        self.optional |= other.optional
        self.repeated |= other.repeated
        if self.children or other.children:
            self.children = _align_terms(self.children, other.children)

    def to_lists(self) -> list:
        return [
            self.label,
            self._quantifier(),
            *(child.to_lists() for child in self.children),
        ]

    @classmethod
    def from_lists(cls, serialised: list) -> "Term":
        label, quantifier, *children = serialised
        term = cls(label, [cls.from_lists(child) for child in children], [])
        term.optional, term.repeated = quantifier in ("?", "*"), quantifier in (
            "+",
            "*",
        )
        return term

    def __str__(self) -> str:
        pattern = "".join(map(str, self.children))
        quantifier = self._quantifier()
        if self.label != GROUP:
            pattern = SLOT if self.label == SLOT else f"<{self.label}>{pattern}</>"
        return f"({pattern}){quantifier}" if quantifier else pattern

    def _quantifier(self) -> str:
        return ("", "?", "+", "*")[self.optional + 2 * self.repeated]


def read_page(page: str) -> tuple[Term, list[tuple[str, int]]]:
    """Parse a page into its expression and a list of (text, link character count) blocks.

    A slot's members are its block indices; an element has one member per occurrence.
    """

    def is_unambiguous_repeat(run: Sequence[Term]) -> bool:
        return len(run) >= MANY_REPEATS or not any(term.is_anonymous for term in run)

    blocks, open_elements, children = [], [], []
    for token_type, *content in iter_block_tokens(page):
        if token_type == TEXT:
            children.append(Term(SLOT, [], [len(blocks)]))
            blocks.append(tuple(content))
        elif token_type == OPEN:
            open_elements.append((content[0], children))
            children = []
        else:
            label, siblings = open_elements.pop()
            siblings.append(
                Term(label, _collapse_repeats(children, is_unambiguous_repeat), [None])
            )
            children = siblings
    return (
        Term(ROOT, _collapse_repeats(children, is_unambiguous_repeat), [None]),
        blocks,
    )


def _collapse_repeats(
    terms: list[Term], is_repeat: Callable[[Sequence[Term]], bool]
) -> list[Term]:
    """Collapse consecutive repeats of a subsequence into one term, shortest period first."""
    for period in range(1, MAX_GROUP_TERMS + 1):
        if len(terms) < 2 * period:
            break
        signatures = [term.build for term in terms]
        collapsed = []
        start = 0
        while start < len(terms):
            stop = start + period
            while (
                signatures[stop : stop + period] == signatures[start : start + period]
            ):
                stop += period
            if stop > start + period and is_repeat(terms[start:stop]):
                collapsed.append(_build_repeated_term(terms[start:stop], period))
                start = stop
            else:
                collapsed.append(terms[start])
                start += 1
        terms = collapsed
    return terms


def _build_repeated_term(run: list[Term], period: int) -> Term:
    body = run[:period]
    optional = all(term.optional for term in run)
    for index in range(period, len(run)):
        body[index % period].absorb(run[index])
    term = body[0] if period == 1 else Term(GROUP, body, [])
    term.optional, term.repeated = optional, True
    return term


def _align_terms(left: list[Term], right: list[Term]) -> list[Term]:
    if [term.build for term in left] == [term.build for term in right]:
        for left_term, right_term in zip(left, right):
            left_term.absorb(right_term)
        return left
    mismatches: set[Term] = set()
    left, right = _wrap_matching_groups(left, right), _wrap_matching_groups(right, left)
    merged = list(_merged(left, right, ("build", "label"), mismatches))
    for term in mismatches:
        term.optional = True
    return _collapse_repeats(merged, lambda run: not mismatches.isdisjoint(run))


def _merged(
    left: list[Term], right: list[Term], keys: Sequence[str], mismatches: set[Term]
) -> Iterator[Term]:
    """Merge terms on the first key, then gaps on the next; add unmatched terms to `mismatches`."""
    if not (left and right and keys):
        mismatches.update(left, right)
        yield from (*left, *right)
        return
    key = attrgetter(keys[0])
    matcher = SequenceMatcher(None, list(map(key, left)), list(map(key, right)))
    for opcode, left_start, left_stop, right_start, right_stop in matcher.get_opcodes():
        left_slice = left[left_start:left_stop]
        right_slice = right[right_start:right_stop]
        if opcode == "equal":
            for left_term, right_term in zip(left_slice, right_slice):
                left_term.absorb(right_term)
            yield from left_slice
        else:
            yield from _merged(left_slice, right_slice, keys[1:], mismatches)


def _wrap_matching_groups(terms: list[Term], reference: list[Term]) -> list[Term]:
    """Wrap each subsequence that matches a group in `reference`, so the two can be aligned."""
    bodies = {
        tuple(t.label for t in group.children)
        for group in reference
        if group.label == GROUP
    }
    labels, grouped, start = tuple(term.label for term in terms), [], 0
    lengths = sorted(set(map(len, bodies)), reverse=True)
    while start < len(terms):
        length = next((n for n in lengths if labels[start : start + n] in bodies), 0)
        grouped.append(
            Term(GROUP, terms[start : start + length], []) if length else terms[start]
        )
        start += length or 1
    return grouped
