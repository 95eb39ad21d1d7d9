"""Synthetic test corpora and pure-Python reference implementations of the operators."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

from flowtally.frames import create_small_dataframe

STOP_WORDS = ("the", "of", "and", "to", "in", "a")
SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va wé xö".split()
# Column names that the operators also use internally for intermediate results.
CONFLICTING_COLUMNS = "row document size words node family bucket start key item spans bytes rank group".split()


def generate_text(seed, num_words):
    """Generate sentences of synthetic words. Texts from different seeds share no long substring."""
    rng = random.Random(seed)

    def generate_word():
        if rng.random() < 0.3:
            return rng.choice(STOP_WORDS)
        return "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) + rng.choice(
            [""] * 9 + ["."]
        )

    return " ".join(generate_word() for _ in range(num_words))


def mutate_text(text, seed, num_edits):
    """Apply `num_edits` random edits, each of which replaces, deletes or duplicates a word."""
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[], [f"x{rng.randrange(5)}"], [words[index]] * 2]
        )
    return " ".join(words)


def make_documents_df(spark, rows, num_partitions=3):
    """Build a repartitioned (doc_id, text) DataFrame with extra columns to test name collisions."""
    schema = ", ".join(
        ["doc_id long, text string", *(f"`{name}` int" for name in CONFLICTING_COLUMNS)]
    )
    return create_small_dataframe(
        spark, ((*row, *[7] * len(CONFLICTING_COLUMNS)) for row in rows), schema
    ).repartition(num_partitions)


def find_component_ids(ids, edges):
    """Return the minimum non-null ID in each node's connected component. Edges index into `ids`."""
    components = {node: {node} for node in range(len(ids))}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= (merged_nodes := components[dst])
            components.update(dict.fromkeys(merged_nodes, components[src]))
    return [
        min(
            (ids[member] for member in components[node] if ids[member] is not None),
            default=None,
        )
        for node in range(len(ids))
    ]


def brute_force_jaccard_components(rows, shingle_size, threshold_pct):
    """Return (doc_id, n_shingles, component_id, n_links) rows from all-pairs Jaccard similarity."""
    shingle_sets = []
    inverted_index = defaultdict(list)
    for row_index, (_, text) in enumerate(rows):
        lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
        starts = range(max(len(words) - shingle_size, 0) + 1) if words else ()
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
        for shingle in shingle_sets[-1]:
            inverted_index[shingle].append(row_index)
    overlaps = Counter(
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    )
    edges = [
        (src, dst)
        for (src, dst), overlap in overlaps.items()
        if 100 * overlap
        >= threshold_pct * (len(shingle_sets[src]) + len(shingle_sets[dst]) - overlap)
    ]
    ids = [row[0] for row in rows]
    degrees = Counter(node for edge in edges for node in edge)
    component_ids = find_component_ids(ids, edges)
    return [
        (ids[i], len(shingle_sets[i]), component_ids[i], degrees[i])
        for i in range(len(rows))
    ]


def find_repeated_byte_spans(texts, window_size):
    """Brute-force each text's maximal byte spans covered by windows that repeat in the corpus."""
    encoded_texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[i : i + window_size]
        for data in encoded_texts
        for i in range(len(data) - window_size + 1)
    )
    result = []
    for data in encoded_texts:
        spans = []
        for start in range(len(data) - window_size + 1):
            if window_counts[data[start : start + window_size]] > 1:
                span_start = (
                    spans.pop()[0] if spans and spans[-1][1] >= start else start
                )
                spans.append((span_start, start + window_size))
        result.append(spans)
    return result


def get_segments_outside_spans(text, spans):
    """Return the byte segments of `text` that are not covered by `spans`."""
    data = (text or "").encode()
    offsets = [0, *(offset for span in spans for offset in span), len(data)]
    return [data[start:stop] for start, stop in zip(offsets[::2], offsets[1::2])]
