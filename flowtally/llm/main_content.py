"""Select the text slots of a page's main content, using per-term statistics from a host wrapper."""

import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from flowtally.llm.wrappers import GROUP, SLOT, Term

# Tags and class, id or role keywords that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
COMMENT_WORDS = frozenset(
    "comment comments discussion disqus replies reply respond".split()
)
BOILERPLATE_WORDS = COMMENT_WORDS | frozenset(
    """ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs
    complementary consent contentinfo cookie cookies copyright dialog foot footer gdpr header hidden
    login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo
    related search share sharing side sidebar signup social sponsor sponsored subscribe toolbar
    topbar widget""".split()
)
# A boilerplate keyword with a location prefix or container suffix, e.g. `sitefooter`, `commentlist`.
COMPOUND_BOILERPLATE_PATTERN = re.compile(
    "(?:bottom|left|main|page|right|site|top|user)?"
    f"({'|'.join(sorted(BOILERPLATE_WORDS))})"
    "(?:area|bar|block|box|container|form|links|list|section|wrap|wrapper)?"
)
# Tags and keywords that indicate the main content.
ARTICLE_WORDS = frozenset("article content entry main post story".split())

SUBHEADING_TAGS = frozenset("h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = SUBHEADING_TAGS | frozenset("blockquote h1 p pre".split())
LIST_TAGS = frozenset("dd dl dt figcaption figure li ol ul".split())
TABLE_TAGS = frozenset("table tbody td tfoot th thead tr".split())
RUNNING_TEXT_TAGS = PARAGRAPH_TAGS | TABLE_TAGS

TEMPLATE_WEIGHT = 0.02
HINT_FACTOR = 3
MENU_LINK_DENSITY = 0.7
# Pages with less varying text are duplicates of one article, so no template can be inferred.
MIN_VARYING_FRACTION = 0.2


@dataclass(frozen=True)
class Evidence:
    """Statistics of the content aligned with a wrapper term, summed over the `pages` it is on."""

    pages: int
    occurrences: int
    chars: int
    link_chars: int
    constant: bool


def _stem(word: str) -> str:
    """Strip trailing digits from a name token and reduce boilerplate compounds to their keyword."""
    word = word.rstrip(string.digits)
    return match[1] if (match := COMPOUND_BOILERPLATE_PATTERN.fullmatch(word)) else word


class _Node:
    """A term in a page's expression tree. Groups are flattened; their terms count as repeated."""

    def __init__(
        self,
        term: Term,
        parent: "_Node | None",
        numbered: Iterator[tuple[int, Evidence]],
    ):
        self.number, self.seen = next(numbered)
        self.label = term.label
        self.parent = parent
        self.is_slot = term.label == SLOT
        self.tag, *words = term.label.split(".")
        self.words = list(map(_stem, words))
        self.is_named = bool(words) and not term.is_anonymous
        self.children = []
        for child in term.children:
            node = _Node(child, parent if term.label == GROUP else self, numbered)
            self.children += node.children if child.label == GROUP else [node]
        self.tags_within = {self.tag}.union(
            *(child.tags_within for child in self.children)
        )
        own_text_length = (self.seen.chars - self.seen.link_chars) / self.seen.pages
        self.text = own_text_length + sum(child.text for child in self.children)
        self.paragraphs = [
            child
            for child in self.children
            if child.tag in ("p", SLOT) or (child.is_text_box and not child.words)
        ]
        self.paragraph_text = sum(child.text for child in self.paragraphs)
        self.is_text_box = self.tag == "div" and all(
            child.is_slot for child in self.children
        )
        self.repeats = max(self.seen.occurrences / self.seen.pages, 1)

    def descendants(self, tag: str) -> Iterator["_Node"]:
        for child in self.children:
            if child.tag == tag:
                yield child
            elif tag in child.tags_within:
                yield from child.descendants(tag)

    def lineage(self) -> Iterator["_Node"]:
        node = self
        while node:
            yield node
            node = node.parent


def main_slots(root_term: Term, evidence: Sequence[Evidence]) -> list[int]:
    """Return the indices of the article's slots. Term indices and `evidence` are in page order."""
    return _Page(_Node(root_term, None, enumerate(evidence))).main_slots()


class _Page:
    def __init__(self, root: _Node):
        self.root = root
        self.content = list(self._without_furniture(root))
        slots = [node for node in self.content if node.is_slot]
        varying_length = sum(slot.text for slot in slots if not slot.seen.constant)
        self.shows_template = varying_length > MIN_VARYING_FRACTION * sum(
            slot.text for slot in slots
        )

    def main_slots(self) -> list[int]:
        body = self._body()
        headline = self._headline(body)
        article = self._widened(body, headline)
        body_path = set(body.lineage())
        siblings = article.parent.children if article.is_named else [article]
        sections = [section for section in siblings if section.label == article.label]
        slots = {
            slot
            for section in sections
            for slot in self._slots(section, article, body_path)
        }
        if headline:
            slots.update(self._slots(headline, article, body_path))
        return sorted(slot.number for slot in slots)

    def _without_furniture(self, node: _Node) -> Iterator[_Node]:
        yield node
        for child in node.children:
            if not self._is_furniture(child):
                yield from self._without_furniture(child)

    def _is_furniture(self, node: _Node) -> bool:
        """Check for boilerplate, excluding containers around the article such as `with-sidebar`."""
        if node.tag in BOILERPLATE_TAGS:
            return not node.tags_within & {"main"} and not node.tags_within >= {
                "article",
                "h1",
            }
        if node.tag == "article" and self._is_reply(node):
            return True
        if node.tag != "form" and BOILERPLATE_WORDS.isdisjoint(node.words):
            return False
        if "main" in node.tags_within or node.tags_within >= {"article", "h1"}:
            return False
        has_article_hint = not ARTICLE_WORDS.isdisjoint(
            [*node.words, *node.tags_within]
        )
        may_contain_article = "h1" in node.tags_within or (
            has_article_hint and COMMENT_WORDS.isdisjoint(node.words)
        )
        return not (may_contain_article and 2 * node.text > self.root.text)

    def _is_reply(self, article: _Node) -> bool:
        """Check whether an article has no heading and is nested in another or in a titled list."""
        if "h1" in article.tags_within or not SUBHEADING_TAGS.isdisjoint(
            article.tags_within
        ):
            return False
        if any(
            node.tag == "article" and node.paragraphs
            for node in article.parent.lineage()
        ):
            return True
        has_sibling_heading = any(
            sibling.tag in SUBHEADING_TAGS for sibling in article.parent.children
        )
        return (
            has_sibling_heading
            and "h1" in self.root.tags_within
            and article.repeats > 1
        )

    def _is_template(self, slot: _Node) -> bool:
        return self.shows_template and slot.seen.constant

    def _is_prose(self, node: _Node) -> bool:
        """Check for a text slot, a paragraph, a list, or one of several similar text-only divs."""
        if node.is_slot or node.tag in PARAGRAPH_TAGS or node.tag in LIST_TAGS:
            return True
        if not node.is_text_box:
            return False
        return node.repeats > 1 or (not node.words and len(node.parent.paragraphs) > 1)

    def _prose_text(self, node: _Node) -> float:
        """Return the weighted length of the non-link prose directly inside a container.

        Template text is weighted by TEMPLATE_WEIGHT and lists by 0.5.
        """
        if node.is_slot:
            return node.text * (TEMPLATE_WEIGHT if self._is_template(node) else 1)
        prose_children = (
            c for c in node.children if self._is_prose(c) and not self._is_furniture(c)
        )
        return sum(map(self._prose_text, prose_children)) * (
            0.5 if node.tag in ("ul", "ol") else 1
        )

    def _score(self, container: _Node) -> float:
        """Score by prose length per occurrence, so many comments do not outscore the article."""
        has_article_hint = any(
            ARTICLE_WORDS.intersection([n.tag, *n.words]) for n in container.lineage()
        )
        return (
            (HINT_FACTOR if has_article_hint else 1)
            * self._prose_text(container)
            / container.repeats
        )

    def _body(self) -> _Node:
        """Return the top-scoring container, or an earlier comparable one after the headline."""
        scores = {
            node: self._score(node) for node in self.content if not self._is_prose(node)
        }
        best = max(scores, key=lambda node: (scores[node], node.tag == "article"))
        for headline in filter(self._is_headline, self.root.descendants("h1")):
            for node, score in scores.items():
                follows_headline = (
                    node is headline.parent or node.number > headline.number
                )
                if (
                    follows_headline
                    and score * HINT_FACTOR > scores[best]
                    and node is not self.root
                ):
                    return node
        return best

    def _is_headline(self, heading: _Node) -> bool:
        """Check whether a heading can be the article's headline.

        A heading in header boilerplate must vary across pages, as it may be the site name.
        """
        slots = [child for child in heading.children if child.is_slot]
        boilerplate_ancestors = [
            node for node in heading.lineage() if self._is_furniture(node)
        ]
        if not boilerplate_ancestors:
            return not all(map(self._is_template, slots))
        in_header = all(
            "header" in (node.tag, *node.words) for node in boilerplate_ancestors
        )
        return in_header and any(
            slot.seen.pages > 1 and not slot.seen.constant for slot in slots
        )

    def _headline(self, body: _Node) -> _Node | None:
        """Return the last headline before the body, or None if the body has its own."""
        if "h1" in body.tags_within or body is self.root:
            return None
        sibling_headings = [node for node in body.parent.children if node.tag == "h2"]
        preceding_headings = [
            h
            for h in (*sibling_headings, *self.root.descendants("h1"))
            if h.number < body.number
        ]
        return next(filter(self._is_headline, reversed(preceding_headings)), None)

    def _widened(self, body: _Node, headline: _Node | None) -> _Node:
        """Return the element containing the whole article, as the body may be only one section."""
        if article_elements := [
            node for node in body.lineage() if node.tag == "article"
        ]:
            return article_elements[0]
        article = body
        while article.parent and article.repeats > 1:
            article = article.parent
        if article.parent not in (None, self.root) and self._is_fragment(article):
            article = article.parent
        if (
            headline
            and article.parent is not self.root
            and article.parent in headline.lineage()
        ):
            article = article.parent
        return article

    def _is_fragment(self, node: _Node) -> bool:
        """Check for a plain section, a headline-only div, or a text-only div next to other prose."""
        if node.label == "section":
            return True
        if node.tag != "div" or ARTICLE_WORDS.intersection(node.words):
            return False
        has_prose_sibling = any(
            sibling.tag in RUNNING_TEXT_TAGS for sibling in node.parent.children
        )
        return [child.tag for child in node.children] == ["h1"] or (
            node.is_text_box and has_prose_sibling
        )

    def _slots(
        self, node: _Node, article: _Node, body_path: set[_Node]
    ) -> Iterator[_Node]:
        """Yield slots in `node`, excluding boilerplate, link lists, template text and comments."""
        for child in node.children:
            if child.is_slot:
                if not self._is_noise(child, article):
                    yield child
            elif self._is_furniture(child):
                if "header" in (child.tag, *child.words) and article is not self.root:
                    for heading in child.descendants("h1"):
                        yield from self._slots(heading, article, body_path)
            elif child in body_path:
                yield from self._slots(child, article, body_path)
            elif not self._is_inset(child, body_path):
                content_slots = list(self._slots(child, article, body_path))
                if not self._is_bare_title(child, content_slots):
                    yield from content_slots

    def _is_bare_title(self, node: _Node, content_slots: list[_Node]) -> bool:
        """Check whether only a heading remains after filtering, e.g. of a link or comment list."""
        if node.tag not in ("div", "section") or ARTICLE_WORDS.intersection(node.words):
            return False
        if any(slot.parent.tag not in SUBHEADING_TAGS for slot in content_slots):
            return False
        return len(content_slots) < len(list(node.descendants(SLOT))) or all(
            map(self._is_template, content_slots)
        )

    def _is_inset(self, node: _Node, body_path: set[_Node]) -> bool:
        """Check whether a container is embedded in the article but not part of it.

        This covers named plain-text containers among paragraphs, and repeated containers with
        fields, such as comments.
        """
        has_article_hint = (
            ARTICLE_WORDS.intersection(node.words) or "h1" in node.tags_within
        )
        matches_body_path = node.is_named and any(
            node.label == ancestor.label for ancestor in body_path
        )
        if node.tag not in ("article", "div") or has_article_hint or matches_body_path:
            return False
        has_fields = any(
            child.words or not self._is_prose(child) for child in node.children
        )
        if node.repeats > node.parent.repeats and has_fields and len(node.children) > 1:
            return True
        is_plain_text = node.tags_within <= {"div", "p", SLOT}
        return (
            node.is_named and is_plain_text and node.text < node.parent.paragraph_text
        )

    def _is_noise(self, slot: _Node, article: _Node) -> bool:
        parent, evidence = slot.parent, slot.seen
        if parent.tag == "h1":
            return False
        if (
            parent.tag not in RUNNING_TEXT_TAGS
            and evidence.link_chars > MENU_LINK_DENSITY * evidence.chars
        ):
            return True
        # Duplicate articles also have identical paragraphs, but only on some of the host's pages.
        min_pages = (
            max(article.seen.pages, 3)
            if parent.label in PARAGRAPH_TAGS
            else article.seen.pages / 2
        )
        return self._is_template(slot) and evidence.pages >= min_pages
