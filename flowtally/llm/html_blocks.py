"""Tokenise possibly malformed HTML into a stream of balanced block tags and text blocks."""

import html
import re
from collections.abc import Iterator

OPEN, CLOSE, TEXT = range(3)
MAX_DEPTH = 100
LINE_BREAK = "\u2028"

BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre
    section summary table tbody td tfoot th thead tr ul""".split()
)
# Inline elements that contain controls or media rather than text.
CONTROL_TAGS = frozenset("audio button canvas object select svg video".split())
# Words in an inline element's class, id or role that mark it as hidden or as an ad.
IGNORED_NAME_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement hidden sponsored".split()
)
# Maps a start tag to the open siblings it implicitly closes and the ancestors that stop the search.
IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}

ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
MARKUP = re.compile(
    rf"""<(?:
        !--(?:-?>|.*?(?:-->|\Z))
      | (script|style|title|textarea|noscript|template|iframe)(?=[\s/>]){ATTRIBUTES}
        (?:(?<=/)>|>.*?(?:</\1(?=[\s/>])[^>]*+>?|\Z))
      | (?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{ATTRIBUTES})(?:>|\Z)
      | [!?/][^>]*+(?:>|\Z)
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
NAME_WORD = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+(?![a-z])|#")
# Numbers that identify an instance rather than an element type. Normalised to NUMBER_PLACEHOLDER.
SERIAL_NUMBERS = {"id": re.compile(r"\d+"), "class": re.compile(r"\b\d{3,}\b")}
NUMBER_PLACEHOLDER = "#"
# Python rejects very long integer strings, and no code point has more than seven decimal digits.
LONG_CHAR_REFERENCE = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


def iter_block_tokens(page: str) -> Iterator[tuple]:
    """Yield (OPEN, label), (CLOSE,) and (TEXT, text, link character count) tokens in page order.

    Inline markup, inline ads, comments, scripts and controls are stripped. Text is decoded and
    trimmed, with each run of whitespace collapsed to one space. A single line break also becomes a
    space, but two in a row end the text block. Missing end tags are inserted and unmatched ones are
    ignored. Elements nested deeper than MAX_DEPTH still separate text blocks, but yield no tags.
    """
    open_tags: list[str] = []
    for tag, attributes, text, link_chars in _iter_block_tags(page):
        if text:
            yield TEXT, text, link_chars
        for _ in range(_count_closed_elements(tag, attributes is not None, open_tags)):
            if len(open_tags) <= MAX_DEPTH:
                yield (CLOSE,)
            open_tags.pop()
        if attributes is not None and tag in BLOCK_TAGS:
            open_tags.append(tag)
            if len(open_tags) <= MAX_DEPTH:
                yield OPEN, (
                    ".".join([tag, *_extract_name_words(attributes)])
                    if attributes
                    else tag
                )


def _iter_block_tags(page: str) -> Iterator[tuple[str | None, str | None, str, int]]:
    """Yield (tag, attributes, preceding text, link character count) for each block tag.

    Attributes are None for end tags. A final end tag with a name of None marks the end of the page.
    """
    parts = []
    link_chars = 0
    in_link = False
    ignored_tags = []
    position = 0
    for markup in MARKUP.finditer(page):
        start, end = markup.span()
        if start > position and not ignored_tags:
            parts.append(_decode_entities(page[position:start]))
            link_chars += len(parts[-1].strip()) if in_link else 0
        position = end
        _, slash, tag, attributes = markup.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if (
            tag in BLOCK_TAGS
            or tag == "hr"
            or (tag == "br" and _ends_with_break(parts))
        ):
            text = " ".join("".join(parts).split()) if parts else ""
            yield tag, None if slash else attributes, text, min(link_chars, len(text))
            parts, link_chars, ignored_tags = [], 0, []
            in_link = in_link and not slash
        elif ignored_tags:
            if tag == ignored_tags[0] and slash:
                ignored_tags.pop()
            elif tag == ignored_tags[0] and not attributes.endswith("/"):
                ignored_tags.append(tag)
        elif tag == "a":
            in_link = not slash and "href" in attributes.lower()
        elif tag == "br":
            parts.append(LINE_BREAK)
        elif not (slash or attributes.endswith("/")) and _is_ignored_element(
            tag, attributes
        ):
            ignored_tags = [tag]
    text = " ".join(
        "".join(
            [*parts, "" if ignored_tags else _decode_entities(page[position:])]
        ).split()
    )
    yield None, None, text, min(link_chars, len(text))


def _is_ignored_element(tag: str, attributes: str) -> bool:
    if tag in ("ins", "span"):
        return not IGNORED_NAME_WORDS.isdisjoint(_extract_name_words(attributes))
    return tag in CONTROL_TAGS


def _ends_with_break(parts: list[str]) -> bool:
    return LINE_BREAK in parts[-2:] and parts[-1].isspace()


def _decode_entities(text: str) -> str:
    return (
        html.unescape(LONG_CHAR_REFERENCE.sub(r"&#\1", text)) if "&" in text else text
    )


def _extract_name_words(attributes: str) -> list[str]:
    """Return the sorted words in an element's class, id and role, plus `hidden` if not visible."""
    words = set()
    for name, value in ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role"):
            value = (
                SERIAL_NUMBERS[name].sub(NUMBER_PLACEHOLDER, value)
                if name in SERIAL_NUMBERS
                else value
            )
            words.update(word.lower() for word in NAME_WORD.findall(value))
        elif name == "hidden" or (name == "style" and INVISIBLE_STYLE.search(value)):
            words.add("hidden")
    return sorted(words)


def _count_closed_elements(
    tag: str | None, is_start: bool, open_tags: list[str]
) -> int:
    """Return the number of open elements that a tag closes, explicitly or implicitly."""
    if tag is None:
        return len(open_tags)
    target_tags, boundary_tags = (
        IMPLIED_END_TAGS.get(tag, ((), ())) if is_start else ((tag,), ())
    )
    for depth in range(1, min(len(open_tags), MAX_DEPTH) + 1 if target_tags else 0):
        if open_tags[-depth] in target_tags:
            return depth
        if open_tags[-depth] in boundary_tags:
            break
    return int(is_start and tag != "br" and open_tags[-1:] == ["p"])
