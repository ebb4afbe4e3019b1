"""Packing documents into training sequences of several permitted lengths, by variable-capacity best fit.

Pieces are placed from the longest to the shortest, each into the open sequence
that it fills best.  If none has room, a new sequence opens with the permitted
length that costs least per token it can still be filled with; at the end every
sequence shrinks to the smallest permitted length that holds its contents.

Documents longer than the largest sequence are cut into pieces.  Packing runs in
independent shards of bounded size, so no task ever sees the whole corpus; a shard
wastes at most part of its last few sequences.  Every sequence holds its tokens, so
it can be trained on without the documents.  Null and empty documents hold only their
end token and are packed like all others, as are documents without doc_id and
repeated rows.  Pieces of equal length are placed by doc_id, start and contents;
pieces equal in all of these are interchangeable.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CAPACITIES = (2048, 4096, 8192, 16384)
#: Greatest number of pieces and of token bytes in a shard, on average.
SHARD_PIECES = 4000
SHARD_BYTES = 16 << 20
#: Ends every text of byte tokens; no UTF-8 text holds this byte.
END = b"\xff"
BINS = "bin long, capacity int, used int, segments array<struct<doc_id:{id},start:long,length:int>>, tokens binary"


def sequence_cost(capacity: int) -> float:
    """Relative cost of training on one sequence: a fixed part, its tokens, and attention over them."""
    return 256 + capacity + capacity * capacity / 65536


def best_fit(lengths: Sequence[int], capacities: Sequence[int] = CAPACITIES) -> list[tuple[int, list[int]]]:
    """Capacity and piece numbers of each sequence; no piece may exceed the largest capacity."""
    capacities = sorted(capacities)
    order = sorted(range(len(lengths)), key=lambda i: -lengths[i])
    waiting = sum(lengths)
    bins: list[tuple[int, list[int]]] = []
    room: list[int] = []                                   # distinct free spaces, ascending
    free: dict[int, list[int]] = defaultdict(list)         # sequences by free space
    for i in order:
        size = lengths[i]
        at = bisect_left(room, size)
        if at < len(room):
            space = room[at]
            k = free[space].pop()
            if not free[space]:
                del room[at]
        else:
            space = min((c for c in capacities if c >= size), key=lambda c: sequence_cost(c) / min(c, waiting))
            k = len(bins)
            bins.append((space, []))
        bins[k][1].append(i)
        waiting -= size
        if left := space - size:
            if not free[left]:
                insort(room, left)
            free[left].append(k)
    return [(next(c for c in capacities if c >= sum(lengths[i] for i in held)), held) for _, held in bins]


def pack(docs: DataFrame, tokens: Column, capacities: Sequence[int] = CAPACITIES, width: int = 1) -> DataFrame:
    """Sequences as rows: bin, capacity, used, segments (doc_id, start, length), and the tokens themselves.

    ``tokens`` is a document's binary column of token ids, ``width`` bytes each, end token
    included (see :func:`byte_tokens`).  Every token of every document lies in exactly one
    segment; the segments' tokens follow one another in ``tokens``.
    """
    largest = max(capacities) * width

    @F.arrow_udf("array<binary>")
    def cut(values: pa.Array) -> pa.Array:
        whole = (v.as_py() for v in values)
        return pa.array(([v[at:at + largest] for at in range(0, len(v), largest)] for v in whole), pa.list_(pa.binary()))

    size = F.octet_length(tokens)
    n_pieces, n_bytes = docs.agg(F.sum(F.ceil(size / largest)), F.sum(size)).first()
    shards = max(1, -(-int(n_pieces or 0) // SHARD_PIECES), -(-int(n_bytes or 0) // SHARD_BYTES))

    def one_shard(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows["length"] = rows["piece"].map(len) // width
        rows = rows.sort_values(["length", "doc_id", "start", "piece"], ascending=[False, True, True, True]).reset_index(drop=True)
        places = rows[["doc_id", "start", "length"]].astype(object)
        segments = places.where(places.notna(), None).to_dict("records")
        pieces = rows["piece"].tolist()
        packed = best_fit(rows["length"].tolist(), capacities)
        return pd.DataFrame({
            "bin": [key[0] * (1 << 32) + i for i in range(len(packed))],
            "capacity": [c for c, _ in packed],
            "used": [sum(segments[i]["length"] for i in held) for _, held in packed],
            "segments": [[segments[i] for i in held] for _, held in packed],
            "tokens": [b"".join(pieces[i] for i in held) for _, held in packed],
        })

    pieces = docs.select("doc_id", F.posexplode(cut(tokens)).alias("number", "piece"))
    placed = pieces.select("doc_id", (F.col("number").cast("long") * max(capacities)).alias("start"), "piece",
                           F.pmod(F.xxhash64("doc_id", "number", "piece"), F.lit(shards)).alias("shard"))
    return placed.groupBy("shard").applyInPandas(one_shard, BINS.format(id=docs.schema["doc_id"].dataType.simpleString()))


def byte_tokens(text: str = "text") -> Column:
    """Tokens of a byte-level model: the text's UTF-8 bytes and one end token."""
    return F.concat(F.coalesce(F.col(text).cast("binary"), F.lit(b"")), F.lit(END))
