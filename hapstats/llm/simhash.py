"""Near-duplicate documents by 64-bit SimHash, with candidates found by pigeonring filtering.

Equal fingerprints are collapsed first, so exact copies cost one row.  A
fingerprint is cut into segments that form a ring.  If two fingerprints differ
in at most d bits, then from some segment on every chain of l consecutive
segments differs in at most l * d / segments bits.  The first few segments of
that chain must therefore be equal, which gives the lookup keys, and the growing
chain prunes candidates before the full comparison.  More fingerprints are cut into
more segments: that makes the keys longer, so that few fingerprints share one by chance.

Keys shared by many fingerprints (a large family of near copies) are never
paired up.  Fingerprints at distance two or less have a common point at distance
one or less, so each member of such a family names those points and members that
meet at a point are linked to the smallest of them.  That is as exact as pairs,
with rows in proportion to the family.  It holds for up to two bits, the most that
``max_bits`` allows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hapstats.llm.components import connected_components
from hapstats.llm.lineage import cut

#: Fewest and most segments of the ring.  With two bits, keys have 27 and 30 bits.
SEGMENTS = 7, 31
PAIRED_KEY_SIZE = 64
SEED = 42
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def _majority(hashes: np.ndarray) -> int:
    """Number whose bits are set in over half of the hashes."""
    n = len(hashes)
    padded = np.zeros(-(-n // 255) * 255, "<u8")
    padded[:n] = hashes
    bits = np.unpackbits(padded.view(np.uint8), bitorder="little").reshape(-1, 255, 64)
    counts = bits.sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<i8")[0])


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of a whole text as a signed 64-bit number; zero for a text without words."""
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) > shingle_words else [b" ".join(words)]
    return _majority(np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64))


def fingerprints(docs: DataFrame, text: str = "text", shingle_words: int = 3) -> DataFrame:
    """Every document with all its columns in ``row``, and its ``fingerprint``."""
    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array((fingerprint(t.as_py(), shingle_words) for t in texts), pa.int64())

    return docs.select(F.struct("*").alias("row"), of.asNondeterministic()(F.col(text)).alias("fingerprint"))


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _ring(segments: int) -> list[int]:
    """Bit mask of each segment."""
    at = [64 * i // segments for i in range(segments + 1)]
    return [((1 << (b - a)) - 1) << a for a, b in zip(at, at[1:])]


def _equal(segments: int, max_bits: int) -> int:
    """Segments at the start of a chain whose budget is below one bit."""
    return -(-segments // max_bits) - 1


def segments_for(fingerprints: int, max_bits: int) -> int:
    """Fewest segments whose keys can take more values than there are fingerprints, or the most."""
    fewest, most = SEGMENTS
    return next((n for n in range(fewest, most, 2) if 1 << (64 * _equal(n, max_bits) // n) > fingerprints), most)


def _chain(ring: list[int], start: int, length: int) -> Column:
    return F.lit(_signed(sum(ring[(start + i) % len(ring)] for i in range(length)))).cast("long")


def _keys(prints: DataFrame, ring: list[int], equal: int) -> DataFrame:
    """One row per fingerprint and start of a chain, with the bits that must be equal."""
    starts = F.array(*[F.struct(F.lit(i).alias("start"), F.col("fingerprint").bitwiseAND(_chain(ring, i, equal)).alias("key"))
                       for i in range(len(ring))])
    return prints.select("fingerprint", F.explode(starts).alias("k")).select("fingerprint", "k.*")


def _within_budget(ring: list[int], max_bits: int) -> Column:
    """Do the differences of fingerprints x and y keep to the budget of every longer chain?

    Differences add up along a chain, so the longest chain of each budget stands for the shorter ones.
    """
    differ = F.col("x.fingerprint").bitwiseXOR(F.col("y.fingerprint"))
    kept = F.lit(False)
    for start in range(len(ring)):
        chain = F.col("start") == start
        for bits in range(1, max_bits + 1):
            longest = min(len(ring), _equal((bits + 1) * len(ring), max_bits))
            chain &= F.bit_count(differ.bitwiseAND(_chain(ring, start, longest))) <= bits
        kept |= chain
    return kept


def _meeting_points(family: DataFrame) -> DataFrame:
    """Links between the members of large families at distance two or less."""
    flips = F.transform(
        F.filter(F.sequence(F.lit(0), F.lit(63)), lambda i: F.getbit(F.col("varying"), i) == 1),
        lambda i: F.col("fingerprint").bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), i)))
    points = family.select("fingerprint", F.explode(F.concat(F.array("fingerprint"), flips)).alias("point"))
    least = points.groupBy("point").agg(F.min("fingerprint").alias("least"), F.count("*").alias("n")).filter("n > 1")
    return points.join(least, "point").filter("fingerprint != least").select("fingerprint", "least")


def fingerprint_links(prints: DataFrame, max_bits: int = 2, segments: int | None = None) -> DataFrame:
    """Links that join all distinct fingerprints within ``max_bits`` of each other, directly or through others.

    The number of ``segments`` follows the number of fingerprints if it is not given.
    """
    if not 1 <= max_bits <= 2:
        raise ValueError("max_bits is 1 or 2")
    ring = _ring(segments or segments_for(prints.count(), max_bits))
    keys = _keys(prints, ring, _equal(len(ring), max_bits))
    sizes = (keys.groupBy("start", "key")
             .agg(F.count("*").alias("n"), F.expr("bit_or(fingerprint) ^ bit_and(fingerprint)").alias("varying")).filter("n > 1"))
    shared = cut(keys.join(sizes, ["start", "key"]))
    few = shared.filter(F.col("n") <= PAIRED_KEY_SIZE).select("start", "key", "fingerprint")
    pairs = (few.alias("x").join(few.alias("y"), ["start", "key"])
             .filter("x.fingerprint < y.fingerprint").filter(_within_budget(ring, max_bits))
             .select(F.col("x.fingerprint").alias("a"), F.col("y.fingerprint").alias("b")))
    family = shared.filter(F.col("n") > PAIRED_KEY_SIZE).groupBy("fingerprint").agg(F.expr("bit_or(varying)").alias("varying"))
    return pairs.union(_meeting_points(family))


def _with_root(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Distinct fingerprints with the ``root`` of their group."""
    roots = connected_components(fingerprint_links(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    return distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))


def near_duplicates(docs: DataFrame, max_bits: int = 2, shingle_words: int = 3) -> DataFrame:
    """One row per document: doc_id, fingerprint, and the smallest doc_id that links of at most ``max_bits`` reach.

    Texts without words have fingerprint zero and are linked like any other.
    Rows without doc_id are kept; a component of only such rows has no id.
    """
    prints = cut(fingerprints(docs, shingle_words=shingle_words).select("row.doc_id", "fingerprint"))
    distinct = cut(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    group = _with_root(distinct, max_bits)
    least = group.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return (prints.join(group.join(least, "root").select("fingerprint", "component_id"), "fingerprint")
            .select("doc_id", "fingerprint", "component_id"))


def one_per_group(docs: DataFrame, max_bits: int = 2, shingle_words: int = 3) -> DataFrame:
    """One row of each group of near duplicates: one with the smallest id, or any if none has an id."""
    # Stored, so that a row keeps its number.
    rows = cut(fingerprints(docs, shingle_words=shingle_words).withColumn("number", F.monotonically_increasing_id()))
    place = F.struct(F.col("row.doc_id").isNull().alias("no_id"), F.col("row.doc_id").alias("doc_id"), "number")
    distinct = cut(rows.select("fingerprint", place.alias("place")).groupBy("fingerprint").agg(F.min("place").alias("first")))
    kept = _with_root(distinct, max_bits).groupBy("root").agg(F.min("first").alias("first")).select("first.number")
    return rows.join(kept, "number", "left_semi").select("row.*")
