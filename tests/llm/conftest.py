"""Documents built by the tests, odd rows included."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, row string"


def prose(words: int, seed: int) -> str:
    """Made-up sentences of random syllables, about twelve words to a line."""
    rng = random.Random(seed)
    out = ["".join(rng.choice(("ka", "lo", "mi", "ter", "un", "sa", "ve")) for _ in range(rng.randint(1, 5))) for _ in range(words)]
    return "\n".join(" ".join(out[i:i + 12]) for i in range(0, words, 12))


def odd_texts() -> list[str | None]:
    """Null, empty, blank, short, repeated, wide and very long texts."""
    base = prose(120, 1)
    return [None, "", " \n\t ", "one", "one two", "a b c d e f g h i j", base, base, base.replace("ka", "KA"), base + " end",
            "word " * 3000, "same line here\n" * 40, "äöü ßé ñ 漢字 \U0001f600 " * 12, "x" * 50_000, prose(20_000, 2), "!!! ??? 123 456"]


@pytest.fixture(scope="session")
def docs_of(spark):
    """Build documents from texts; two extra columns share names with what the operators add."""
    def build(texts, langs=None, sources=None, ids=None):
        n = len(texts)
        rows = [(ids[i] if ids else i, texts[i], (langs or ["en"] * n)[i], (sources or ["a"] * n)[i],
                 len(texts[i] or ""), 0.5, "r") for i in range(n)]
        return spark.createDataFrame(rows, SCHEMA)

    return build


@pytest.fixture(scope="session")
def odd(docs_of):
    """Odd texts with null ids, languages and sources, and a row that occurs twice."""
    texts = odd_texts()
    n = len(texts)
    return docs_of([*texts, texts[-1], texts[6]], [None, "en", "de"] * 6, [None, "a", "b"] * 6, [*range(n), n - 1, None])
