"""Measurements of whole texts shared by the quality rules and the quality classifier."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from hapstats.llm.words import RUN_BASE, WORDS_BASE, Words, blocks, mix, repeated, span_hash, word_table

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
#: Classes of bytes: a text's code points are all bytes but continuation bytes.
SPACE, LOWER, UPPER, DIGIT, SYMBOL, PUNCTUATION, WIDE, CONTINUATION, OTHER = range(9)
FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_upper", "n_lower", "n_digits", "n_punctuation", "n_wide", "n_distinct_words")


def _byte_classes() -> np.ndarray:
    table = np.full(256, OTHER, np.uint8)
    table[33:127] = PUNCTUATION
    table[ord("a"):ord("z") + 1], table[ord("A"):ord("Z") + 1], table[ord("0"):ord("9") + 1] = LOWER, UPPER, DIGIT
    table[np.frombuffer(SYMBOLS, np.uint8)] = SYMBOL
    table[9:14], table[32] = SPACE, SPACE
    table[0x80:0xC0], table[0xC0:] = CONTINUATION, WIDE
    return table


BYTE_CLASSES = _byte_classes()


def _distinct(keys: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """Distinct keys per text."""
    _, at = np.unique(mix(keys + text.astype(np.uint64) * np.uint64(RUN_BASE)), return_index=True)
    return np.bincount(text[at], minlength=texts)


def _lines_with_words(w: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text of every line that holds a word; lines end at a line feed or with the text."""
    feeds = np.flatnonzero(w.data == 10)
    start = np.union1d(feeds + 1, w.offsets[:-1])
    start = start[start < len(w.data)]
    # A line ends before the next line feed or text, whichever comes first.
    feed = np.append(feeds, len(w.data))[np.searchsorted(feeds, start)]
    text = np.searchsorted(w.offsets, start, side="right") - 1
    end = np.minimum(feed, w.offsets[text + 1])
    held = np.searchsorted(w.start, end) > np.searchsorted(w.start, start)
    return span_hash(w.prefix, start[held], end[held], WORDS_BASE), text[held]


def _words_in_repeats(w: Words, text: np.ndarray) -> np.ndarray:
    """Words per text that lie in a window of eight words found at least twice in that text."""
    at, runs = w.runs(REPEAT_WINDOW)
    at = at[repeated(mix(runs + text[at].astype(np.uint64) * np.uint64(RUN_BASE)))]
    edge = np.zeros(len(w.hash) + 1, np.int32)
    np.add.at(edge, at, 1)
    np.add.at(edge, at + REPEAT_WINDOW, -1)
    return np.bincount(text[np.cumsum(edge[:-1]) > 0], minlength=w.texts)


def _block(texts: pa.Array) -> np.ndarray:
    w = word_table(texts)
    n = w.texts
    text = w.text_of_word()
    where = np.repeat(np.arange(n, dtype=np.int64) * 16, np.diff(w.offsets))
    chars = np.bincount(where + BYTE_CLASSES[w.data], minlength=16 * n).reshape(n, 16)
    lines, line_text = _lines_with_words(w)
    n_lines = np.bincount(line_text, minlength=n)
    return np.stack([
        np.diff(w.first),
        chars.sum(axis=1) - chars[:, SPACE] - chars[:, CONTINUATION],
        chars[:, SYMBOL],
        n_lines - _distinct(lines, line_text, n),
        _words_in_repeats(w, text),
        n_lines, chars[:, UPPER], chars[:, LOWER], chars[:, DIGIT], chars[:, PUNCTUATION], chars[:, WIDE],
        _distinct(w.hash, text, n),
    ], axis=1).astype(np.int64)


def measure(texts: pa.Array) -> np.ndarray:
    """One row of :data:`FIELDS` per text; a null text measures like an empty one."""
    parts = [_block(texts.slice(a, b - a)) for a, b in blocks(texts)]
    return np.concatenate(parts) if parts else np.zeros((0, len(FIELDS)), np.int64)
