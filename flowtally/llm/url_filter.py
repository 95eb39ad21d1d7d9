"""Classify URLs by host and path rules, falling back to a weighted term blocklist."""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtally.llm.columns import ascii_lower

ALLOW, BLOCK = "allow", "block"

HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
SEPARATORS_TO_SPACES = str.maketrans("-_+", "   ")


@dataclass(frozen=True)
class UrlRule:
    """Matches URLs on `host` or any of its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A rule must {ALLOW} or {BLOCK}, not {self.verdict!r}.")

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class TermBlocklist:
    """Blocks a URL with any `strict` term, or with two or more distinct `soft` terms whose weights
    sum to at least `soft_limit`. Words in a term may be separated by a space, `-`, `_` or `+`.
    """

    strict: Sequence[str]
    soft: Mapping[str, float]
    soft_limit: float = 2.0


def _assign_weight(weight: float, terms: str) -> dict[str, float]:
    return dict.fromkeys(terms.split(), weight)


# Terms that indicate adult, gambling, spam and piracy sites. Soft terms that are more prone to
# false positives have lower weights.
DEFAULT_BLOCKLIST = TermBlocklist(
    strict=(
        "porn",
        "porno",
        "xxx",
        "hentai",
        "camgirls",
        "warez",
        "keygen",
        "online casino",
    ),
    soft={
        **_assign_weight(
            1.5, "bets casino casinos cialis erotic escort escorts gambling nude nudes"
        ),
        **_assign_weight(1.5, "nulled pills sportsbook viagra"),
        **_assign_weight(
            1.0, "backlinks bet betting blackjack crack cracked fetish hookup jackpot"
        ),
        **_assign_weight(
            1.0, "loans lottery payday poker replica roulette sex sexy slots spam"
        ),
        **_assign_weight(1.0, "torrent torrents webcam"),
        **_assign_weight(0.5, "adult bonus cheap dating free pharmacy win"),
    },
)


def classify_urls(
    pages_df: DataFrame,
    rules: Sequence[UrlRule] = (),
    vocabulary: TermBlocklist = DEFAULT_BLOCKLIST,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `strict_hits`, `soft_terms`, `soft_weight` and `verdict`.

    The host follows the first `://` in `url` and is ASCII-lowercased; the path runs from there
    to `?` or `#`. The longest matching rule applies, with ties broken by rule order. If none
    matches, `rule` is null and `vocabulary` determines the verdict. Terms are matched
    case-insensitively against the whole percent-decoded URL, and only when not adjacent to a
    letter, so `sex` does not match `sussex`.

    Rows are classified independently, without a shuffle, so duplicates are preserved. A null URL,
    or one without `://`, has an empty host and path. Existing columns with the output names are
    overwritten. Long URLs are not truncated, and empty input returns no rows.
    """
    url = F.coalesce("url", F.lit(""))
    hits = _make_term_counter(vocabulary)(url)
    parsed_df = pages_df.withColumns(
        {
            "host": ascii_lower(F.regexp_extract(url, HOST_AND_PATH, 1)),
            "path": F.regexp_extract(url, HOST_AND_PATH, 2),
            **{
                name: hits[name]
                for name in ("strict_hits", "soft_terms", "soft_weight")
            },
        }
    )
    rule = _match_longest_rule(rules)
    soft_blocked = (F.col("soft_terms") > 1) & (
        F.col("soft_weight") >= vocabulary.soft_limit
    )
    term_verdict = F.when((F.col("strict_hits") > 0) | soft_blocked, BLOCK).otherwise(
        ALLOW
    )
    return parsed_df.withColumns(
        {"rule": rule["name"], "verdict": F.coalesce(rule["verdict"], term_verdict)}
    )


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    dotted_host = F.concat(F.lit("."), "host")
    match_exprs = [
        F.when(
            dotted_host.endswith(ascii_lower(F.lit(f".{rule.host}")))
            & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return F.coalesce(
        *match_exprs, F.lit(None).cast("struct<name: string, verdict: string>")
    )


def _make_term_counter(vocabulary: TermBlocklist):
    """Build an Arrow UDF that counts term matches, with one Aho-Corasick automaton per task."""
    strict = {_normalise_text(term) for term in vocabulary.strict}
    soft = {_normalise_text(term): weight for term, weight in vocabulary.soft.items()}
    result_type = pa.struct(
        {
            "strict_hits": pa.int64(),
            "soft_terms": pa.int64(),
            "soft_weight": pa.float64(),
        }
    )

    def summarise(counts: Counter) -> tuple[int, int, float]:
        weights = [soft[term] for term in counts if term in soft]
        return (
            sum(counts[term] for term in counts if term in strict),
            len(weights),
            sum(weights),
        )

    @F.arrow_udf("strict_hits long, soft_terms long, soft_weight double")
    def count_term_hits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for term in strict | soft.keys():
            automaton.add_word(term, term)
        automaton.make_automaton()
        for urls in batches:
            yield pa.array(
                [summarise(_count_terms(url, automaton)) for url in urls.to_pylist()],
                result_type,
            )

    return count_term_hits


def _normalise_text(text: str) -> str:
    return unquote(text).lower().translate(SEPARATORS_TO_SPACES)


def _count_terms(url: str, automaton: ahocorasick.Automaton) -> Counter:
    if not len(automaton):
        return Counter()
    text = f"/{_normalise_text(url)}/"
    return Counter(
        term
        for end_index, term in automaton.iter(text, 1, len(text) - 1)
        if not (text[end_index - len(term)].isalpha() or text[end_index + 1].isalpha())
    )
