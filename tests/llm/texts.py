"""Synthetic test text and edge-case rows that every operator must handle."""

import random

DOC_SCHEMA = "doc_id bigint, text string"
SYLLABLES = "ba ke li mo nu ra se ti vo za den pol".split()
FUNCTION_WORDS = "the of and to in is".split()


def generate_text(seed, n_words, syllables=SYLLABLES, function_words=FUNCTION_WORDS):
    """Generate a mix of random-syllable words and function words, deterministic for a given seed."""
    rng = random.Random(seed)

    def generate_word():
        if rng.random() < 0.3:
            return rng.choice(function_words)
        return "".join(rng.choices(syllables, k=rng.randint(2, 4))) + rng.choice(
            ["", "", "", "", ",", "."]
        )

    return " ".join(generate_word() for _ in range(n_words))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t",
    "?!",
    "x",
    "\x00",
    "é\u00a0€ 😀 İ",
    "y" * 100_000,
    generate_text("long", 200_000),
]
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS, start=9000),
    (None, "no id"),
    (9100, "twice"),
    (9100, "twice"),
]
