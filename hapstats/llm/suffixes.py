"""Repeated passages across a corpus, found with a sparse suffix array.

Only suffixes at content-selected positions are kept: a position is an anchor if
the hash of the ``SEED_WORDS`` words that start there is the lowest in some window
of neighbouring positions.  Equal passages select equal anchors, and every passage
of at least ``MIN_WORDS`` words holds one whose seed lies inside it.  The anchors
whose seed occurs once are dropped.  The others are sorted by the seed and the words
after it, and again by the seed and the words before it.  Suffixes that share a
number of words are then next to each other, which gives the longest match on each
side, and the longest one with an earlier place.  The matches on both sides of a seed
make a repeated run, which counts if it has at least ``MIN_WORDS`` words.  Overlapping
runs of a document form one passage, and overlapping runs with earlier places its
removable parts.

The sort is a range partitioning over the words and their place, so a passage that
a third of all documents share is spread over many tasks.  Sorted rows are compared
in stretches; what a stretch shares with those around it follows from its two outer
rows.  Words are compared by 64-bit hashes of the seed and 32-bit hashes of the
words around it.

Null, empty and short texts have no passages.  Rows that share a doc_id count as
one document; rows without one are left out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hapstats.llm.lineage import cut
from hapstats.llm.words import Words, blocks, word_table

MIN_WORDS = 50
SEED_WORDS = 32
#: Words on each side of a seed in which a match may end before the next anchor takes over.
REACH = MIN_WORDS - SEED_WORDS
#: Sorted rows that are compared at once.
STRETCH_ROWS = 1 << 17
ORDER = ("ahead", "seed", "words", "doc_id", "start")


def _slide(pick: np.ufunc, x: np.ndarray, width: int) -> np.ndarray:
    """Minimum or maximum of each run of ``width`` values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        x = pick(x[:-step], x[step:])
        done += step
    return x


def anchors(w: Words) -> tuple[np.ndarray, np.ndarray]:
    """Word number and seed hash of each anchor of a block of texts."""
    at, seeds = w.runs(SEED_WORDS)
    width = REACH + 1
    if len(at) < width:
        return at[:0], seeds[:0]
    lowest = _slide(np.minimum, seeds, width)
    # Runs of one text have consecutive word numbers; a window over two texts selects nothing.
    lowest[at[width - 1:] - at[:len(lowest)] != width - 1] = 0
    reached = _slide(np.maximum, np.pad(lowest, width - 1), width)
    chosen = seeds == reached
    return at[chosen], seeds[chosen]


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts = batch.column("doc_id"), batch.column("text")
        for a, b in blocks(texts):
            w = word_table(texts.slice(a, b - a))
            at, seeds = anchors(w)
            text = np.searchsorted(w.first, at, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(a + text)), pa.array((at - w.first[text]).astype(np.int32)), pa.array(seeds.view(np.int64))],
                names=["doc_id", "start", "seed"])


def _context_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Two rows for each given start: the seed with the words after it (ahead), and with those before it."""
    for batch in batches:
        ids, texts, starts = (batch.column(c) for c in ("doc_id", "text", "starts"))
        for a, b in blocks(texts):
            w = word_table(texts.slice(a, b - a))
            rows = starts.slice(a, b - a)
            text = np.repeat(np.arange(b - a), rows.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64))
            at = w.first[text] + rows.flatten().to_numpy(zero_copy_only=False)
            held = at + SEED_WORDS <= w.first[text + 1]
            text, at = text[held], at[held]
            run_at, runs = w.runs(SEED_WORDS)
            seeds = runs[np.searchsorted(run_at, at)]
            # Zero marks "no word here" and never matches.
            words = np.append((w.hash >> np.uint64(32)).astype(np.uint32) | np.uint32(1), np.uint32(0))

            def around(offsets: np.ndarray) -> pa.Array:
                k = at[:, None] + offsets
                inside = (k >= w.first[text][:, None]) & (k < w.first[text + 1][:, None])
                data = np.ascontiguousarray(words[np.where(inside, k, len(words) - 1)])
                return pa.FixedSizeBinaryArray.from_buffers(pa.binary(4 * REACH), len(at), [None, pa.py_buffer(data)]).cast(pa.binary())

            reach = np.arange(REACH)
            for ahead, offsets in ((True, SEED_WORDS + reach), (False, -1 - reach)):
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(a + text)), pa.array((at - w.first[text]).astype(np.int32)), pa.array(np.full(len(at), ahead)),
                     pa.array(seeds.view(np.int64)), around(offsets)],
                    names=["doc_id", "start", "ahead", "seed", "words"])


def _words_around(column: pa.Array) -> np.ndarray:
    fixed = column.cast(pa.binary(4 * REACH))
    return np.frombuffer(fixed.buffers()[1], np.uint32)[fixed.offset * REACH:(fixed.offset + len(fixed)) * REACH].reshape(-1, REACH)


def _levels(ahead: np.ndarray, seed: np.ndarray, words: np.ndarray) -> np.ndarray:
    """What each row shares with the next one: 0 for nothing, 1 for the seed, and 1 more for each word next to it."""
    same = (ahead[1:] == ahead[:-1]) & (seed[1:] == seed[:-1])
    shared = np.cumprod((words[1:] == words[:-1]) & (words[1:] != 0), axis=1, dtype=np.int8).sum(axis=1)
    return np.where(same, 1 + shared, 0)


def _compare(rows: pa.RecordBatch, stretch: int) -> pa.RecordBatch:
    """Levels that each row of a stretch shares with any other, with an earlier place, and with the first and last row."""
    n = len(rows)
    ahead, seed = rows.column("ahead").to_numpy(zero_copy_only=False), rows.column("seed").to_numpy()
    level = _levels(ahead, seed, _words_around(rows.column("words")))
    place = pa.compute.rank(rows.column("doc_id"), tiebreaker="dense").to_numpy().astype(np.int64) << 32 | rows.column("start").to_numpy()
    earlier = np.zeros(n, np.int32)
    for k in range(1, level.max(initial=0) + 1):
        # Rows that share level k stand together.
        first = np.append(0, np.flatnonzero(level < k) + 1)
        earlier += place > np.repeat(np.minimum.reduceat(place, first), np.diff(np.append(first, n)))
    outer = np.zeros(n, bool)
    outer[[0, -1]] = True
    keep = pa.array(outer)
    to_first = np.minimum.accumulate(np.append(LEVELS, level))
    to_last = np.minimum.accumulate(np.append(LEVELS, level[::-1]))[::-1]
    counts = np.maximum(np.append(0, level), np.append(level, 0)), earlier, to_first, to_last
    return pa.RecordBatch.from_arrays(
        [rows.column("doc_id"), rows.column("start"), rows.column("ahead"), pa.array(np.full(n, stretch)), pa.array(np.arange(n, dtype=np.int32)),
         *[pa.array(c.astype(np.int32)) for c in counts],
         pa.compute.if_else(keep, rows.column("seed"), None), pa.compute.if_else(keep, rows.column("words"), None)],
        names=["doc_id", "start", "ahead", "stretch", "at", "any", "earlier", "to_first", "to_last", "seed", "words"])


MATCH = "start int, ahead boolean, stretch long, at int, any int, earlier int, to_first int, to_last int, seed long, words binary"
#: The seed and all words next to it.
LEVELS = 1 + REACH


def _matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the sorted rows of a partition in stretches, numbered in sort order."""
    stretch, held = TaskContext.get().partitionId() << 32, []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= STRETCH_ROWS:
            yield _compare(pa.Table.from_batches(held).combine_chunks().to_batches()[0], stretch)
            stretch, held = stretch + 1, []
    if sum(map(len, held)):
        yield _compare(pa.Table.from_batches(held).combine_chunks().to_batches()[0], stretch)


def _beyond(matches: DataFrame) -> DataFrame:
    """Per stretch and level: the earliest place before it that its first row shares, and the earliest after it that its last row shares."""
    place = F.struct("doc_id", "start")
    least = [F.array(*[F.min(F.when(F.col(to) >= k, place)) for k in range(1, LEVELS + 1)]).alias(to) for to in ("to_first", "to_last")]
    outer = F.sort_array(F.collect_list(F.when(F.col("seed").isNotNull(), F.struct("at", "ahead", "seed", "words", "to_first"))))
    # One row for each stretch of many thousand.
    rows = matches.groupBy("stretch").agg(*least, outer.alias("outer")).orderBy("stretch").collect()
    ends = [r.outer[i] for r in rows for i in (0, -1)]
    words = np.frombuffer(b"".join(bytes(e.words) for e in ends), np.uint32).reshape(-1, REACH)
    level = _levels(np.array([e.ahead for e in ends]), np.array([e.seed for e in ends]), words)[1::2]

    def carried(order: range, far: str, border: Callable[[int], int]) -> list[list]:
        """Pass the earliest places on from stretch to stretch."""
        out: list[list] = [[None] * LEVELS for _ in rows]
        for before, i in zip(order, order[1:]):
            across = rows[before].outer[-1].to_first
            for k in range(border(i)):
                known = [rows[before][far][k], out[before][k] if k < across else None]
                out[i][k] = min((x for x in known if x is not None), default=None)
        return out

    n = len(rows)
    left = carried(range(n), "to_last", lambda i: level[i - 1])
    right = carried(range(n - 1, -1, -1), "to_first", lambda i: level[i])
    kind = f"array<struct<doc_id:{matches.schema['doc_id'].dataType.simpleString()},start:int>>"
    return matches.sparkSession.createDataFrame([(r.stretch, a, b) for r, a, b in zip(rows, left, right)], f"stretch long, left {kind}, right {kind}")


def _merged(spans: list[tuple[int, int]]) -> list[list[int]]:
    """Overlapping and touching spans as one, if it has the length of a passage."""
    out: list[list[int]] = []
    for begin, end in sorted(spans):
        if out and begin <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([begin, end])
    return [x for x in out if x[1] - x[0] >= MIN_WORDS]


def parts(spans: list[tuple[int, int]], earlier: list[tuple[int, int]]) -> list[tuple[int, int, bool]]:
    """Passages of a document, split where text with an earlier copy begins and ends."""
    out, copies = [], _merged(earlier)
    for begin, end in _merged(spans):
        for a, b in copies:
            if begin <= a and b <= end:
                out += [(begin, a, False)] * (begin < a) + [(a, b, True)]
                begin = b
        out += [(begin, end, False)] * (begin < end)
    return out


def spans_of(starts: np.ndarray, ahead: np.ndarray, levels: np.ndarray) -> list[tuple[int, int]]:
    """Repeated runs around the anchors of a document.

    Each anchor has a level ahead and one behind: 1 for the seed and 1 more for each
    word shared on that side.  A run shorter than a passage does not count, so that
    short repeats that stand side by side never add up to one.
    """
    order = np.lexsort((ahead, starts))
    at, shared = starts[order].reshape(-1, 2)[:, 0], levels[order].reshape(-1, 2) - 1
    long = (shared >= 0).all(axis=1) & (shared.sum(axis=1) >= REACH)
    return list(zip((at - shared[:, 0])[long].tolist(), (at + SEED_WORDS + shared[:, 1])[long].tolist()))


def _part_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, found = batch.column("doc_id"), batch.column("levels")
        ends = np.cumsum(found.value_lengths().to_numpy(zero_copy_only=False)).tolist()
        start, ahead, any_other, earlier = (x.to_numpy(zero_copy_only=False) for x in found.flatten().flatten())
        rows = []
        for i, (a, b) in enumerate(zip([0, *ends], ends)):
            runs = (spans_of(start[a:b], ahead[a:b], level[a:b]) for level in (any_other, earlier))
            rows += [(i, *part) for part in parts(*runs)]
        at, begins, stops, removable = zip(*rows) if rows else ([], [], [], [])
        yield pa.RecordBatch.from_arrays(
            [ids.take(pa.array(at, pa.int64())), pa.array(begins, pa.int32()), pa.array(stops, pa.int32()), pa.array(removable, pa.bool_())],
            names=["doc_id", "begin_word", "end_word", "removable"])


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages of at least 50 words that occur more than once: doc_id, begin_word, end_word, removable.

    Words are counted from zero and ``end_word`` is the first word after the
    passage.  A passage is split where it changes between text that has an earlier
    copy of at least 50 words, which is ``removable``, and text that has none, so
    removing all removable parts leaves one copy of everything.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", "text").filter("doc_id IS NOT NULL AND text IS NOT NULL")
    found = docs.mapInArrow(_anchor_rows, f"doc_id {kind}, start int, seed long")
    # Stored, so that the join below shuffles both sides anew and Spark can split the rows of a very common passage.
    seeds = cut(found.groupBy("seed").agg(F.count("*").alias("n")).filter("n > 1").select("seed"))
    starts = found.join(seeds, "seed").groupBy("doc_id").agg(F.collect_list("start").alias("starts"))
    suffixes = docs.join(starts, "doc_id").mapInArrow(_context_rows, f"doc_id {kind}, start int, ahead boolean, seed long, words binary")
    matches = cut(suffixes.repartitionByRange(*ORDER).sortWithinPartitions(*ORDER).mapInArrow(_matches, f"doc_id {kind}, {MATCH}"))

    def shared(places: str, to: str) -> Column:
        return F.slice(places, F.lit(1), F.col(to))

    def count(places: Column, earlier: bool) -> Column:
        own = F.struct("doc_id", "start")
        return F.size(F.filter(places, lambda x: x.isNotNull() & (x < own) if earlier else x.isNotNull()))

    around = shared("left", "to_first"), shared("right", "to_last")
    level = F.struct("start", "ahead", F.greatest("any", *[count(x, False) for x in around]).alias("any"),
                     F.greatest("earlier", *[count(x, True) for x in around]).alias("earlier"))
    return (matches.join(F.broadcast(_beyond(matches)), "stretch")
            .groupBy("doc_id").agg(F.collect_list(level).alias("levels"))
            .mapInArrow(_part_rows, f"doc_id {kind}, begin_word int, end_word int, removable boolean"))
