"""Benchmark items inside training documents, by containment search with size-partitioned MinHash.

Every item becomes a set of five-word shingles.  Items are partitioned by set
size, and an item's sketch is its lowest shingle hashes, as many as its
partition needs: an item of which ``threshold`` is contained can miss only the
remaining share of its shingles, so a sketch one larger than that share always
has a hash in the document.  A long document is thus searched by looking up its
own hashes among the sketches, however short the item.  A partition also says how many
shingles a document needs to hold any of its items, which prunes long items for short
documents.  Candidates are then verified by exact containment of all their shingles.

Words are runs of letters and digits without regard to case.  Items of fewer than
five words are matched as a whole; null and wordless items match nothing.  The
items are searched in blocks of ``block_items``, so the tables sent to executors
stay bounded, and each block reads the documents once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hapstats.llm.words import ascii_lower, blocks, word_table

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BLOCK_ITEMS = 20_000
NOT_WORDS = bytes(b for b in range(128) if not chr(b).isalnum())


def _table(texts: pa.Array):
    return word_table(texts, ascii_lower(), np.isin(np.arange(256), np.frombuffer(NOT_WORDS, np.uint8)))


class ItemIndex:
    """Shingles and sketches of a block of benchmark items."""

    def __init__(self, texts: list[str | None], threshold: float):
        w = _table(pa.array(texts, pa.string()))
        words = np.diff(w.first)
        self.threshold = threshold
        self.shingles: list[np.ndarray] = [np.zeros(0, np.uint64)] * len(texts)
        self.lengths = sorted({int(n) for n in np.minimum(words, SHINGLE_WORDS) if n})
        text = w.text_of_word()
        for length in self.lengths:
            at, runs = w.runs(length)
            for i in np.flatnonzero(np.minimum(words, SHINGLE_WORDS) == length):
                a, b = np.searchsorted(text[at], [i, i + 1])
                self.shingles[i] = np.unique(runs[a:b])
        #: Largest set of each item's size partition, the next power of two.
        largest = [1 << max(0, len(s) - 1).bit_length() for s in self.shingles]
        sketch = [(h, i) for i, s in enumerate(self.shingles) for h in s[:int((1 - threshold) * largest[i] + 1e-9) + 1]]
        sketch.sort()
        self.hashes = np.array([h for h, _ in sketch], np.uint64)
        self.items = np.array([i for _, i in sketch], np.int64)
        #: Shingles that a document needs for the smallest set of the partition.
        self.needs = np.array([threshold * (largest[i] // 2 + 1) - 1e-9 for i in self.items], np.float64)
        self.seen = np.zeros(1 << 16, bool)
        self.seen[self.hashes >> np.uint64(48)] = True

    def matches(self, texts: pa.Array) -> list[list[dict]]:
        """Items contained in each text, with the share of their shingles found there."""
        w = _table(texts)
        text = w.text_of_word()
        found: list[list[dict]] = [[] for _ in range(w.texts)]
        runs = [w.runs(length) for length in self.lengths]
        candidates = set()
        for at, hashes in runs:
            held_by = np.bincount(text[at], minlength=w.texts)
            near = np.flatnonzero(self.seen[hashes >> np.uint64(48)])
            first = np.searchsorted(self.hashes, hashes[near], side="left")
            last = np.searchsorted(self.hashes, hashes[near], side="right")
            for k in np.flatnonzero(last > first):
                t = int(text[at[near[k]]])
                sketches = slice(first[k], last[k])
                candidates.update((t, int(i)) for i in self.items[sketches][self.needs[sketches] <= held_by[t]])
        held: dict[int, np.ndarray] = {}
        for t, i in sorted(candidates):
            if t not in held:
                held[t] = np.concatenate([h[slice(*np.searchsorted(text[at], [t, t + 1]))] for at, h in runs])
            share = float(np.isin(self.shingles[i], held[t]).mean())
            if share >= self.threshold:
                found[t].append({"item": i, "containment": share})
        return found


def _searches(items: DataFrame, threshold: float, block_items: int) -> Iterator[tuple[list, Column]]:
    """For each block of items: their ids, and the matches of the column ``text``."""
    items = items.select("item_id", "text").distinct()
    n_blocks = max(1, -(-items.count() // block_items))
    for block in range(n_blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block).orderBy("item_id", "text").toPandas()
        index = ItemIndex([t if isinstance(t, str) else None for t in rows["text"]], threshold)

        @F.arrow_udf("array<struct<item:int,containment:double>>")
        def matches(texts: pa.Array) -> pa.Array:
            kind = pa.list_(pa.struct([("item", pa.int32()), ("containment", pa.float64())]))
            return pa.array((m for a, b in blocks(texts) for m in index.matches(texts.slice(a, b - a))), kind)

        yield [None if x != x else x for x in rows["item_id"].tolist()], matches.asNondeterministic()("text")


def contaminated(docs: DataFrame, items: DataFrame, threshold: float = THRESHOLD, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """One row per document and benchmark item that it contains: doc_id, item_id, containment."""
    def hits(item_ids: list, matches: Column) -> DataFrame:
        ids = docs.sparkSession.createDataFrame(
            list(enumerate(item_ids)), f"item int, item_id {items.schema['item_id'].dataType.simpleString()}")
        found = docs.select("doc_id", F.explode(matches).alias("m")).select("doc_id", "m.*")
        return found.join(F.broadcast(ids), "item").select("doc_id", "item_id", "containment")

    return reduce(DataFrame.unionByName, (hits(*search) for search in _searches(items, threshold, block_items)))


def without_benchmark(docs: DataFrame, items: DataFrame, threshold: float = THRESHOLD, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """The documents that contain no benchmark item, each judged by its own text."""
    for _, matches in _searches(items, threshold, block_items):
        docs = docs.filter(F.size(matches) == 0)
    return docs
