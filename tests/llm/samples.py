"""Synthetic test documents: pseudo-language prose, low-quality text and edge-case rows."""

import base64
import random

from tests.helpers import frame

SYLLABLES = {
    "de": "sch ein ung keit ver ge ich zu ach tz ü en er".split(),
    "nl": "sch ijk aan heid ver ge oe uit aar ij ee en er".split(),
    "es": "ción os as que ado rr ll ue ñ mente ar es la".split(),
    "pt": "ção os as que ado nh lh ão õe mente ar em da".split(),
}

# Null and empty texts, null ids, a duplicate row, a duplicate id with different texts, and 64-bit and negative ids.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (9004, "12 34 !!"),
    (9005, "One"),
    (9006, "ÉCOLE Straße İstanbul ΟΔΟΣ 日本語 😀 a b c é \x00"),
    (None, "a text without an id"),
    (None, None),
    (9007, "the very same row twice"),
    (9007, "the very same row twice"),
    (9008, "one id, first text"),
    (9008, "one id, second text"),
    (1 << 40, "a large id"),
    (-5, "a negative id"),
]


def make_documents_df(spark, rows):
    return frame(spark, rows, "doc_id long, text string")


def make_prose(seed, n_words=80, language="de"):
    """Generate sentences with Zipf-like word frequencies, a few sentences per line."""
    vocab_rng = random.Random(language)
    vocabulary = [
        "".join(vocab_rng.choices(SYLLABLES[language], k=vocab_rng.randint(1, 3)))
        for _ in range(400)
    ]
    rng = random.Random(f"{language} {seed}")
    words = rng.choices(vocabulary, [1 / (rank + 3) for rank in range(400)], k=n_words)
    sentences = [
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    ]
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


def make_low_quality_text(seed, n_words=80):
    """Generate prose and corrupt it in one of three ways, selected by ``seed``."""
    corrupt = [
        lambda word: f"{word}###",
        lambda word: f"{word.upper()}!!",
        lambda word: f"{word} |",
    ][seed % 3]
    return "\n".join(
        " ".join(map(corrupt, line.split()))
        for line in make_prose(seed, n_words).split("\n")
    )


def noise(seed, length=1000):
    """Generate random text that shares no passage with other samples and is incompressible in a shuffle."""
    return base64.b85encode(random.Random(seed).randbytes(length)).decode()[:length]


def find_component_ids(ids, has_edge):
    """Return the smallest non-null id in each index's connected component, with edges given by ``has_edge(i, j)``."""
    labels, unvisited = {}, set(range(len(ids)))
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            neighbours = {other for other in unvisited if has_edge(node, other)}
            unvisited -= neighbours
            component += neighbours
        labels |= dict.fromkeys(
            component,
            min(
                (ids[node] for node in component if ids[node] is not None), default=None
            ),
        )
    return [labels[index] for index in range(len(ids))]
