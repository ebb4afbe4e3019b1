"""Scoring texts with two language models trained on the corpus itself.

``score`` is the log10 probability of a text under prediction by partial matching:
a trie of byte contexts of up to four bytes.  A byte that its context has not seen is
reached by an escape, whose probability is estimated from the number of distinct
bytes seen there, and the shorter context then excludes the symbols already ruled
out.  Sequences of all training bytes are counted in Spark, and every context counts,
however rare.  Contexts above a fixed share of all bytes, at most ``CONTEXTS`` of each
length, travel with the tasks; all others stay in a table that is joined.

``base_score`` is a smoothed word model.  Word counts grow with the corpus and are
never gathered in one place: words above a fixed share of all tokens, at most
``COMMON_WORDS`` of them, travel with the tasks; all others are joined by hash.
Words are compared by 64-bit hashes.

Texts are lower-cased (A-Z).  A null text counts as empty and has only its end token.
Rows are kept one to one, repeated rows and ids included.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hapstats.llm.lineage import cut
from hapstats.llm.words import Words, ascii_lower, blocks, mix, word_table

COMMON_WORDS = 500_000
HELD_ROWS = 2_000_000
END_TOKEN = 1
CONTEXT_BYTES = 4
CONTEXTS = 500_000
BYTES = 256


def _lower_words(texts: pa.Array) -> Words:
    return word_table(texts, ascii_lower())


def byte_codes(w: Words) -> tuple[np.ndarray, np.ndarray]:
    """Every byte and the text's end with the four bytes before it as one number, and where each text starts.

    Byte 0 stands for the text's beginning and end.
    """
    n, sizes = np.arange(w.texts), np.diff(w.offsets)
    padded = np.zeros(len(w.data) + (CONTEXT_BYTES + 1) * w.texts, np.int64)
    padded[np.arange(len(w.data)) + np.repeat((CONTEXT_BYTES + 1) * n + CONTEXT_BYTES, sizes)] = w.data
    windows = len(padded) - CONTEXT_BYTES
    code = padded[:windows].copy()
    for i in range(1, CONTEXT_BYTES + 1):
        code <<= 8
        code |= padded[i:windows + i]
    # A text of k bytes has k + 1 codes; the windows after them reach into the next text.
    return code[np.arange(len(w.data) + w.texts) + np.repeat(CONTEXT_BYTES * n, sizes + 1)], w.offsets[:-1] + n


def _last_bytes(n: int) -> int:
    """Mask of the last n bytes of a code."""
    return (1 << 8 * n) - 1


def _find(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Values at the wanted keys, 0 where there is none; the last key is larger than any wanted one."""
    at = np.searchsorted(keys, wanted)
    return np.where(keys[at] == wanted, values[..., at], 0)


@dataclass
class ByteTrie:
    """Counts of byte sequences by the length of their context, from none to four bytes.

    A level holds its sequences and their counts, and its contexts with three figures:
    uses, distinct next bytes, and how often the next shorter context saw these bytes.
    """

    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]

    @classmethod
    def build(cls, level: np.ndarray, key: np.ndarray, n: np.ndarray) -> "ByteTrie":
        levels: list[tuple] = []
        last = np.iinfo(np.int64).max
        for length in range(CONTEXT_BYTES + 1):
            own = np.flatnonzero(level == length)
            own = own[np.argsort(key[own])]
            keys, counts = key[own], n[own]
            contexts, at = np.unique(keys >> 8, return_inverse=True)
            shorter = _find(*levels[-1][:2], keys & _last_bytes(length)) if length else np.zeros(len(keys))
            figures = np.stack([np.bincount(at, x, len(contexts)) for x in (counts, np.ones(len(keys)), shorter)])
            levels.append((np.append(keys, last), np.append(counts, 0), np.append(contexts, last), np.pad(figures, ((0, 0), (0, 1)))))
        return cls(levels)

    def known(self, codes: np.ndarray) -> np.ndarray:
        """Length of the longest context of each code that the trie holds, -1 if it holds none."""
        longest = np.full(len(codes), -1)
        for length, (_, _, contexts, _) in enumerate(self.levels):
            wanted = (codes & _last_bytes(length + 1)) >> 8
            longest[contexts[np.searchsorted(contexts, wanted)] == wanted] = length
        return longest

    def log10_probability(self, codes: np.ndarray, rarer: np.ndarray | None = None) -> np.ndarray:
        """log10 probability of the last byte of each code after the bytes before it.

        ``rarer`` has, by length and for each code, the three figures of a context that the
        trie does not hold, and the count of the code's sequence there.
        """
        out = np.zeros(len(codes))
        waiting = np.arange(len(codes))
        # What the longer context has ruled out: uses and number of its symbols.
        ruled_uses, ruled_symbols = np.zeros(len(codes)), np.zeros(len(codes))
        for length in range(CONTEXT_BYTES, -1, -1):
            keys, counts, contexts, figures = self.levels[length]
            sequence = codes[waiting] & _last_bytes(length + 1)
            found = np.vstack([_find(contexts, figures, sequence >> 8), _find(keys, counts, sequence)])
            uses, symbols, shorter, seen = found if rarer is None else found + rarer[length][:, waiting]
            left = symbols - ruled_symbols
            total = uses - ruled_uses + left
            # A context that is unknown, or has no symbol left, leaves the choice to the shorter one.
            out[waiting] += np.log10(np.where(total > 0, np.where(seen > 0, seen, left) / np.maximum(total, 1), 1))
            unseen = seen == 0
            waiting, ruled_uses, ruled_symbols = waiting[unseen], shorter[unseen], symbols[unseen]
        out[waiting] -= np.log10(BYTES - ruled_symbols)
        return out


def _counted(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distinct, at = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(at, counts, len(distinct)).astype(np.int64)


def _count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of byte sequences and of words, combined over a task as far as memory allows."""
    held: dict[bool, list] = {True: [], False: []}
    texts_seen = 0

    def rows(is_word: bool, k: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(k), is_word)), pa.array(k.view(np.int64)), pa.array(n.astype(np.int64))],
                                          names=["is_word", "key", "n"])

    def combined(parts: list) -> tuple[np.ndarray, np.ndarray]:
        return _counted(*(np.concatenate(x) for x in zip(*parts)))

    for batch in batches:
        texts = batch.column(0)
        for a, b in blocks(texts):
            w = _lower_words(texts.slice(a, b - a))
            texts_seen += b - a
            for is_word, found in ((True, w.hash), (False, byte_codes(w)[0])):
                held[is_word].append(np.unique(found, return_counts=True))
                if sum(len(k) for k, _ in held[is_word]) > HELD_ROWS:
                    held[is_word] = [combined(held[is_word])]
                    if len(held[is_word][0][0]) > HELD_ROWS // 2:
                        yield rows(is_word, *held[is_word].pop())
    for is_word, parts in held.items():
        if parts:
            yield rows(is_word, *combined(parts))
    if texts_seen:
        yield rows(True, np.array([END_TOKEN]), np.array([texts_seen]))


def _contexts(sequences: DataFrame) -> DataFrame:
    """Every context of the counted five-byte sequences (key, n): level, context, its three figures, and counts by next byte."""
    def last(n: int) -> Column:
        return F.col("key").bitwiseAND(F.lit(_last_bytes(n)).cast("long"))

    levels = F.explode(F.array(*[F.struct(F.lit(i).alias("level"), last(i + 1).alias("key"), last(i).alias("shorter")) for i in range(CONTEXT_BYTES + 1)]))
    nodes = sequences.select("n", levels.alias("l")).groupBy("l.level", "l.key", "l.shorter").agg(F.sum("n").alias("n"))
    # A sequence is preceded by at most 256 different bytes, and a context has at most 256 next bytes.
    nodes = nodes.withColumn("shorter", F.sum("n").over(Window.partitionBy("level", "shorter")))
    return nodes.groupBy("level", F.shiftright("key", 8).alias("context")).agg(
        F.sum("n").alias("uses"), F.count("*").alias("symbols"), F.sum("shorter").alias("shorter"),
        F.map_from_entries(F.collect_list(F.struct(F.col("key").bitwiseAND(F.lit(255).cast("long")), "n"))).alias("next"))


def _trie(contexts: DataFrame) -> ByteTrie:
    """The trie of the given contexts."""
    nodes = contexts.select("level", "context", F.explode("next").alias("byte", "n"))
    kept = nodes.select("level", (F.col("context") * 256 + F.col("byte")).alias("key"), "n").toPandas()
    return ByteTrie.build(*(kept[c].to_numpy(np.int64) for c in ("level", "key", "n")))


def _rarer_codes(docs: DataFrame, contexts: DataFrame, trie: ByteTrie) -> DataFrame:
    """log10 probability (value) of each code of the texts whose longest context is not in the trie; key is the code's complement."""
    def unknown(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0)
            for a, b in blocks(texts):
                codes = np.unique(byte_codes(_lower_words(texts.slice(a, b - a)))[0])
                known = trie.known(codes)
                rare = known < CONTEXT_BYTES
                yield pa.RecordBatch.from_arrays([pa.array(codes[rare]), pa.array(known[rare].astype(np.int32))], names=["code", "known"])

    def valued(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, found = batch.column("code").to_numpy(), batch.column("found")
            at = np.repeat(np.arange(len(codes)), found.value_lengths().to_numpy(zero_copy_only=False))
            figures = found.flatten().flatten()
            rarer = np.zeros((CONTEXT_BYTES + 1, len(figures) - 1, len(codes)))
            for i, figure in enumerate(figures[1:]):
                rarer[figures[0].to_numpy(), i, at] = figure.to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(~codes), pa.array(trie.log10_probability(codes, rarer))], names=["key", "value"])

    codes = docs.select("text").mapInArrow(unknown, "code long, known int").distinct()
    sequence = F.col("code").bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), 8 * (F.col("level") + 1)) - 1)
    wanted = (codes.select("code", F.explode(F.sequence(F.col("known") + 1, F.lit(CONTEXT_BYTES))).alias("level"))
              .withColumn("context", F.shiftright(sequence, 8)))
    seen = F.col("next")[F.col("code").bitwiseAND(F.lit(255).cast("long"))]
    figures = [F.coalesce(c, F.lit(0)).cast("long").alias(name)
               for name, c in (("uses", F.col("uses")), ("symbols", F.col("symbols")), ("shorter", F.col("shorter")), ("seen", seen))]
    return (wanted.join(contexts, ["level", "context"], "left")
            .groupBy("code").agg(F.collect_list(F.struct("level", *figures)).alias("found"))
            .mapInArrow(valued, "key long, value double"))


def score(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Per document: doc_id, n_tokens, n_known, train_tokens, base_score and score (both log10).

    Both models learn from all texts of ``training``.
    """
    counts = cut(training.select("text").mapInArrow(_count_rows, "is_word boolean, key long, n long")
                 .groupBy("is_word", "key").agg(F.sum("n").alias("n")))
    words = counts.filter("is_word").select("key", F.col("n").alias("seen"))
    total, distinct = (int(x or 0) for x in words.agg(F.sum("seen"), F.count("*")).first())
    # Fewer than COMMON_WORDS words can each have that share of all tokens.  The end token always
    # travels along: in a corpus of very long texts it is rare, but no text lists it as a word.
    common = words.filter((F.col("seen") > total // COMMON_WORDS) | (F.col("key") == END_TOKEN)).toPandas().sort_values("key")
    contexts = cut(_contexts(counts.filter("NOT is_word").select("key", "n")))
    frequent = F.col("uses") > int(contexts.filter("level = 0").agg(F.sum("uses")).first()[0] or 0) // CONTEXTS
    trie = _trie(contexts.filter(frequent))
    values = (words.select("key", "seen", F.lit(None).cast("double").alias("value"))
              .unionByName(_rarer_codes(docs, contexts.filter(~frequent), trie), allowMissingColumns=True))
    known = common["key"].to_numpy(np.int64), common["seen"].to_numpy(np.float64)
    below = total + 0.5 * (distinct + 1)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per document with all that common words and bytes give, and one per document and rarer word or code."""
        keys, seen = known
        keys, seen = np.append(keys, np.iinfo(np.int64).max), np.append(seen, 0)
        end_seen = float(seen[keys == END_TOKEN].sum())
        for batch in batches:
            ids, doc_ids, texts = (batch.column(c) for c in ("row", "doc_id", "text"))
            for a, b in blocks(texts):
                w = _lower_words(texts.slice(a, b - a))
                own = ids.slice(a, b - a)
                code, first = byte_codes(w)
                distinct, at = np.unique(code, return_inverse=True)
                local = trie.known(distinct) == CONTEXT_BYTES
                value = np.zeros(len(distinct))
                value[local] = trie.log10_probability(distinct[local])
                bytes_score = np.add.reduceat(value[at], first)
                rarer = np.flatnonzero(~local[at])
                text, words_here = w.text_of_word(), w.hash.view(np.int64)
                at = np.searchsorted(keys, words_here)
                hit = (keys[at] == words_here) & (seen[at] > 0)
                value = np.log10((seen[at[hit]] + 0.5) / below)
                rows = np.arange(w.texts, dtype=np.uint64)
                yield pa.RecordBatch.from_arrays([
                    own, doc_ids.slice(a, b - a), pa.array(mix(rows + np.uint64(a) + np.uint64(own[0].as_py())).view(np.int64)), pa.array(np.zeros(w.texts, np.int32)), pa.array(np.zeros(w.texts, np.int32)),
                    pa.array(np.diff(w.first) + 1), pa.array(np.bincount(text[hit], minlength=w.texts) + int(end_seen > 0)),
                    pa.array(np.bincount(text[hit], value, w.texts) + np.log10((end_seen + 0.5) / below)), pa.array(bytes_score)],
                    names=["row", "doc_id", "key", "times", "codes", "tokens", "known", "base", "bytes"])
                rare_text, rare = text[~hit], w.hash[~hit]
                _, pick, times = np.unique(mix(rare + rare_text.astype(np.uint64) * np.uint64(0xA0761D6478BD642F)), return_index=True, return_counts=True)
                # A code has 40 bits, and a block has far fewer than 2**23 texts.
                pairs, uses = np.unique((np.searchsorted(first, rarer, side="right") - 1) << 40 | code[rarer], return_counts=True)
                for text_of, key, words_there, codes_there in (
                        (rare_text[pick], rare[pick].view(np.int64), times, np.zeros(len(pick))),
                        (pairs >> 40, ~(pairs & _last_bytes(5)), np.zeros(len(pairs)), uses)):
                    none = pa.nulls(len(key), pa.int64())
                    yield pa.RecordBatch.from_arrays(
                        [own.take(pa.array(text_of)), pa.nulls(len(key), doc_ids.type), pa.array(key), pa.array(words_there.astype(np.int32)),
                         pa.array(codes_there.astype(np.int32)), none, none, none.cast(pa.float64()), none.cast(pa.float64())],
                        names=["row", "doc_id", "key", "times", "codes", "tokens", "known", "base", "bytes"])

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    parts = numbered.mapInArrow(
        scored, f"row long, doc_id {kind}, key long, times int, codes int, tokens long, known long, base double, bytes double")
    seen = F.coalesce("seen", F.lit(0))
    sums = (parts.join(values, "key", "left").groupBy("row").agg(
        F.max("doc_id").alias("doc_id"),
        F.sum("tokens").alias("n_tokens"),
        (F.sum("known") + F.sum(F.when(seen > 0, F.col("times")).otherwise(0))).alias("n_known"),
        (F.sum("base") + F.sum(F.col("times") * F.log10((seen + 0.5) / F.lit(below)))).alias("base_score"),
        (F.sum("bytes") + F.sum(F.col("codes") * F.coalesce("value", F.lit(0.0)))).alias("score")))
    return sums.select("doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
