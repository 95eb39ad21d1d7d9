"""Translate Perl-style regular expressions to behave the same in Java and the `regex` package."""

import re

# Unicode-aware character class definitions. Whitespace matches the word-count tokenizer.
_POSIX_CLASSES = {
    "alnum": r"\p{IsAlphabetic}\p{Nd}",
    "alpha": r"\p{IsAlphabetic}",
    "ascii": r"\x00-\x7f",
    "blank": r"\p{Zs}\t",
    "cntrl": r"\p{Cc}",
    "digit": r"\p{Nd}",
    "graph": r"\p{L}\p{M}\p{N}\p{P}\p{S}\p{Cf}\p{Co}",
    "lower": r"\p{IsLowercase}",
    "print": r"\p{L}\p{M}\p{N}\p{P}\p{S}\p{Cf}\p{Co}\p{Zs}",
    "punct": r"\p{P}\$\+\<\=\>\^\`\|\~",
    "space": r"\p{IsWhite_Space}\x1c-\x1f",
    "upper": r"\p{IsUppercase}",
    "word": r"\p{L}\p{N}_",
    "xdigit": "0-9A-Fa-f",
}
_SHORTHANDS = {
    "d": _POSIX_CLASSES["digit"],
    "h": _POSIX_CLASSES["blank"],
    "s": _POSIX_CLASSES["space"],
    "v": r"\n\x0b\f\r\x85\u2028\u2029",
    "w": _POSIX_CLASSES["word"],
}
_WORD = f"[{_SHORTHANDS['w']}]"
_SHORTHAND_CLASSES = {
    **{rf"\{letter}": f"[{members}]" for letter, members in _SHORTHANDS.items()},
    **{
        rf"\{letter.upper()}": f"[^{members}]"
        for letter, members in _SHORTHANDS.items()
    },
    **{f"[:{name}:]": f"[{members}]" for name, members in _POSIX_CLASSES.items()},
    **{f"[:^{name}:]": f"[^{members}]" for name, members in _POSIX_CLASSES.items()},
}
_TOP_LEVEL_REPLACEMENTS = {
    r"\b": f"(?:(?<={_WORD})(?!{_WORD})|(?<!{_WORD})(?={_WORD}))",
    r"\B": f"(?:(?<={_WORD})(?={_WORD})|(?<!{_WORD})(?!{_WORD}))",
    r"\z": "(?!(?s:.))",
    "{": r"\{",
}

_ESCAPE = r"\\[pPNx]\{[^}]*\}|\\x[0-9A-Fa-f]{2}|\\[pP]?."
_MEMBER = rf"\[:\^?[a-z]+:\]|{_ESCAPE}|."
_RANGE = re.compile(rf"({_MEMBER})(?:-({_MEMBER}))?", re.DOTALL)
_TOKEN = re.compile(
    rf"""\\Q(?P<literal>.*?)(?:\\E|\Z)
    | \[(?P<negation>\^?+)(?P<members>\]?+(?:(?!\])(?:{_MEMBER}))*+)\]
    | \{{(?P<bounds>\d+,?\d*|,\d+)\}}
    | {_ESCAPE} | .""",
    re.DOTALL | re.VERBOSE,
)


def to_portable_regex(pattern: str) -> str:
    """Rewrite character classes, boundaries, quoting and lenient syntax in an explicit form."""
    return _TOKEN.sub(_translate_token, pattern)


def has_quantified_group(pattern: str) -> bool:
    """Return whether any group is followed by a `*`, `+` or `{m,n}`-style quantifier."""
    tokens = list(_TOKEN.finditer(pattern))
    return any(
        prev_token[0] == ")" and (token[0] in ("*", "+") or token["bounds"] is not None)
        for prev_token, token in zip(tokens, tokens[1:])
    )


def _translate_token(token: re.Match) -> str:
    if token["literal"] is not None:
        return "".join(map(_translate_member, token["literal"]))
    if token["members"] is not None:
        return f"[{token['negation']}{_RANGE.sub(_translate_range, token['members'])}]"
    if token["bounds"] is not None:
        return token[0].replace("{,", "{0,")
    return _TOP_LEVEL_REPLACEMENTS.get(token[0]) or (
        _translate_member(token[0]) if len(token[0]) > 1 else token[0]
    )


def _translate_range(ends: re.Match) -> str:
    members = [endpoint for endpoint in ends.groups() if endpoint is not None]
    # A hyphen next to a character class is a literal, not a range operator.
    hyphen = r"\-" if any(member in _SHORTHAND_CLASSES for member in members) else "-"
    return hyphen.join(
        r"\x08" if member == r"\b" else _translate_member(member) for member in members
    )


def _translate_member(text: str) -> str:
    """Translate one character or escape, escaping punctuation so it cannot form a set operator."""
    if text.startswith(r"\x{"):
        text = chr(int(text[3:-1], 16))
    if len(text) == 1 and text.isascii() and not text.isalnum():
        return rf"\x{ord(text):02x}"
    return _SHORTHAND_CLASSES.get(text, text)
