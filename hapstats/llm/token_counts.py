"""Token counts of whole texts, equal to those of the tokenizer's own library.

A text is cut at white space into pre-tokens, which the tokenizer never merges across.
The token count of a pre-token is looked up in two tiers inside the task that reads the
text, so that no pre-token is ever shuffled:

1. a broadcast hash table with the ``FREQUENT`` most frequent pre-tokens of all documents;
2. a cache in each Python worker, which encodes a pre-token the first time it is seen.

The first table only saves work: counts are exact whatever it holds.  Every task lists its
most frequent pre-tokens, and these lists, of bounded length, are merged in a tree.

Every row is kept, repeated rows and ids included.  A null text counts as empty: no bytes
and no tokens.  A text of any length is counted whole.  Special strings of the tokenizer
inside a text count as the library treats them by default.  The input's columns are
returned as the struct ``row``, so they cannot clash with the new ones.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

FREQUENT = 16_384
#: Distinct pre-tokens that a task counts, or a worker remembers, before it starts to forget.
REMEMBERED = 524_288
#: Longer pre-tokens are encoded each time, so that the tables stay small.
LONGEST_REMEMBERED = 64
#: Before a single space that separates two words.
BEFORE_SPACE = re.compile(rb"(?<=\S)(?=\s\S)")


def pre_tokens(tokenizer: Tokenizer) -> Callable[[bytes], list[bytes]]:
    """The function that cuts a UTF-8 text where this tokenizer never merges.

    Some tokenizers drop white space; others join the space to the word behind it.
    """
    def ids(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    if ids("so it, is") != ids("so") + ids(" it,") + ids(" is"):
        raise ValueError("this tokenizer's tokens cannot be counted word by word")
    return BEFORE_SPACE.split if ids(" \n") else bytes.split


class TokenLengths(dict):
    """Number of tokens by pre-token: the frequent ones, and any other once it was asked for."""

    def __init__(self, tokenizer: Tokenizer, frequent: dict[bytes, int]):
        super().__init__(frequent)
        self.tokenizer, self.frequent = tokenizer, frequent

    def __missing__(self, piece: bytes) -> int:
        n = len(self.tokenizer.encode(piece.decode(), add_special_tokens=False).ids)
        if len(piece) <= LONGEST_REMEMBERED:
            if len(self) >= len(self.frequent) + REMEMBERED:
                self.clear()
                self.update(self.frequent)
            self[piece] = n
        return n


def most_frequent(counts: Counter, size: int) -> Counter:
    """The ``size`` most frequent entries; the smaller pre-token first among equals."""
    if len(counts) <= size:
        return counts
    return Counter(dict(sorted(counts.items(), key=lambda c: (-c[1], c[0]))[:size]))


def without_rare(counts: Counter, size: int) -> Counter:
    """Forget the rarest entries until at most ``size`` are left."""
    floor = 1
    while len(counts) > size:
        counts = Counter({p: n for p, n in counts.items() if n > floor})
        floor *= 2
    return counts


def frequent_pre_tokens(docs: DataFrame, text: str, tokenizer: str) -> list[bytes]:
    """The most frequent pre-tokens of all documents, up to what the tasks forget on the way."""
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cut, counts = pre_tokens(Tokenizer.from_str(tokenizer)), Counter()
        for batch in batches:
            for value in batch.column(0):
                counts.update(cut(value.as_py()))
                if len(counts) > REMEMBERED:
                    counts = without_rare(counts, REMEMBERED // 2)
        top = most_frequent(Counter({p: n for p, n in counts.items() if len(p) <= LONGEST_REMEMBERED}), FREQUENT)
        yield pa.RecordBatch.from_pydict({"piece": [list(top)], "n": [list(top.values())]}, schema=pa.schema(
            [("piece", pa.list_(pa.binary())), ("n", pa.list_(pa.int64()))]))

    lists = (docs.select(F.col(text).cast("binary").alias("text")).where(F.col("text").isNotNull())
             .mapInArrow(listed, "piece array<binary>, n array<long>").rdd)
    merged = lists.map(lambda r: Counter(dict(zip(map(bytes, r.piece), r.n)))).treeAggregate(
        Counter(), lambda a, b: most_frequent(a + b, FREQUENT), lambda a, b: most_frequent(a + b, FREQUENT), depth=3)
    return list(merged)


@lru_cache(maxsize=1)
def _worker_tables(shared: Broadcast) -> tuple[Callable[[bytes], list[bytes]], TokenLengths]:
    """The tables of this Python worker; they outlive a task."""
    tokenizer = Tokenizer.from_str(shared.value[0])
    return pre_tokens(tokenizer), TokenLengths(tokenizer, shared.value[1])


def token_counts(docs: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """``row``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every document.

    ``tokenizer_file`` is a ``.json`` file of the ``tokenizers`` library.  Begin, end and
    other added special tokens are not counted.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        source = f.read()
    tokenizer = Tokenizer.from_str(source)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    source = tokenizer.to_str()
    frequent = frequent_pre_tokens(docs, text, source)
    encoded = tokenizer.encode_batch([p.decode() for p in frequent], add_special_tokens=False)
    shared = docs.sparkSession.sparkContext.broadcast((source, {p: len(e.ids) for p, e in zip(frequent, encoded)}))

    @F.arrow_udf("long")
    def counted(texts: pa.Array) -> pa.Array:
        cut, lengths = _worker_tables(shared)
        return pa.array([sum(map(lengths.__getitem__, cut(t.as_py() or b""))) for t in texts], pa.int64())

    return docs.select(
        F.struct("*").alias("row"),
        F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
        counted(F.col(text).cast("binary")).alias("n_tokens"))
