"""Operators across documents against brute-force versions, on odd rows and families of copies."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from hapstats.llm import components, decontamination, language_model, line_dedup, simhash, suffixes
from tests.llm.conftest import odd_texts, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def plain_fingerprint(text):
    words = WORD.findall(lower(text))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(links, nodes):
    """Smallest node reachable from each node."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_fingerprints_equal_plain_python():
    for text in odd_texts()[:14]:
        assert simhash.fingerprint(text) & (2**64 - 1) == plain_fingerprint(text)


def test_fingerprint_links_reach_all_pairs_within_two_bits(spark):
    # One large family around a center, beyond what is compared in pairs, and a few chains.
    rng = np.random.default_rng(0)
    center = 0x123456789ABCDEF0
    prints = {center} | {center ^ (1 << int(a)) ^ (1 << int(b)) for a, b in rng.integers(0, 40, (400, 2))}
    start = 0x7FFFFFFF00000000
    prints |= {start, start ^ 3, start ^ 3 ^ 12, start ^ (7 << 50), 0, 1 << 62}
    df = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    near = [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 2]
    for segments in (None, 15, 31):
        found = [(r.a, r.b) for r in simhash.fingerprint_links(df, segments=segments).collect()]
        assert groups(found, prints) == groups(near, prints)


def test_every_near_pair_alone_is_linked_at_any_number_of_segments(spark):
    # Pairs far from all others, so that each link must come from the pair's own keys.
    rng = np.random.default_rng(1)
    firsts = [int(x) for x in rng.integers(0, 2**63, 300)]
    pairs = {(a, a ^ (1 << int(i))) if i == j else (a, a ^ (1 << int(i)) ^ (1 << int(j))) for a, (i, j) in zip(firsts, rng.integers(0, 63, (300, 2)))}
    df = spark.createDataFrame([(x,) for pair in pairs for x in pair], "fingerprint long")
    for segments in (7, 19, 31):
        found = {(r.a, r.b) for r in simhash.fingerprint_links(df, segments=segments).collect()}
        assert found == {tuple(sorted(pair)) for pair in pairs}


def test_keys_grow_with_the_number_of_fingerprints():
    sizes = [simhash.segments_for(n, 2) for n in (0, 10**6, 2**28, 2**29, 2**40)]
    assert sizes[0] == sizes[1] == 7 and sizes == sorted(sizes) and sizes[2] > 7 and sizes[-1] == 31
    assert simhash.segments_for(2**40, 1) == 7


def test_near_duplicates_name_the_smallest_id(odd):
    rows = simhash.near_duplicates(odd).collect()
    assert len(rows) == odd.count()
    prints = {r.fingerprint & (2**64 - 1) for r in rows}
    root = groups([(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 2], prints)
    least = defaultdict(lambda: math.inf)
    for r in rows:
        if r.doc_id is not None:
            k = root[r.fingerprint & (2**64 - 1)]
            least[k] = min(least[k], r.doc_id)
    assert all(r.component_id == least[root[r.fingerprint & (2**64 - 1)]] for r in rows)
    assert simhash.near_duplicates(odd.limit(0)).count() == 0
    assert simhash.one_per_group(odd).columns == odd.columns


def test_one_row_of_each_group_stays(docs_of):
    a, b, c = (prose(100, i) for i in (111, 112, 113))
    docs = docs_of([a, a, a, b, b, c, a], ids=[1, 1, 2, None, None, 3, None])
    assert sorted((r.doc_id or 0, r.text) for r in simhash.one_per_group(docs).collect()) == [(0, b), (1, a), (3, c)]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (200, 201), (201, 200)]
    rows = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    nodes = {n for link in links for n in link}
    want = groups(links, nodes)
    assert {r.node: r.root for r in rows} == {n: r for n, r in want.items() if n != r}


def test_boilerplate_goes_from_all_pages_but_one(docs_of, odd):
    texts = [f"menu\nown text {i}\n footer \n\nfooter" for i in range(10)] + ["menu\nother site"]
    docs = docs_of(texts, sources=["a"] * 10 + ["b"])
    rows = {r.id: r.text for r in line_dedup.drop_boilerplate(docs).selectExpr("row.doc_id id", "text").collect()}
    assert rows[0] == texts[0] and rows[10] == texts[10]
    assert all(rows[i] == f"own text {i}\n" for i in range(1, 10))
    cleaned = line_dedup.without_boilerplate(odd)
    assert cleaned.columns == odd.columns and cleaned.count() == odd.count()
    assert cleaned.filter("text IS NULL").count() == odd.filter("text IS NULL").count()
    assert line_dedup.without_boilerplate(odd.limit(0)).count() == 0


def test_small_sites_are_cleaned(docs_of):
    docs = docs_of(["menu\none", "menu\ntwo", "menu\nthree\nnews", "four\nnews", "menu\nalone"], sources=["a"] * 4 + ["b"])
    rows = {r.doc_id: r.text for r in line_dedup.without_boilerplate(docs).collect()}
    assert rows == {0: "menu\none", 1: "two", 2: "three\nnews", 3: "four\nnews", 4: "menu\nalone"}


def test_copies_of_a_page_count_once(docs_of):
    docs = docs_of(["the same page\nagain"] * 20 + [f"page {i}" for i in range(3)])
    assert line_dedup.boilerplate_lines(docs).count() == 0


def test_short_items_are_found_inside_long_documents(spark, docs_of, odd):
    long_text = prose(5000, 3)
    item = prose(14, 4)
    half = " ".join(item.split()[:7])
    texts = [long_text + " " + item.upper().replace("\n", " - ") + ". " + prose(3000, 5), long_text, half, None, "", "tiny item", item]
    items = spark.createDataFrame([(1, item), (1, item), (2, None), (3, ""), (4, "Tiny item!"), (5, prose(40, 6))], "item_id int, text string")
    for block_items in (20_000, 2):
        rows = decontamination.contaminated(docs_of(texts), items, block_items=block_items).collect()
        assert sorted((r.doc_id, r.item_id, r.containment) for r in rows) == [(0, 1, 1.0), (5, 4, 1.0), (6, 1, 1.0)]
    assert decontamination.contaminated(odd, items.limit(0)).count() == 0
    kept = decontamination.without_benchmark(docs_of(texts), items)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 3, 4]


def test_leaks_go_from_documents_without_id(spark, docs_of):
    first, second = prose(20, 121), prose(20, 122)
    docs = docs_of([first, second, prose(50, 123), None, f"see {second}"], ids=[None, None, None, None, 4])
    items = spark.createDataFrame([(1, first), (2, second)], "item_id int, text string")
    for block_items in (20_000, 1):
        kept = decontamination.without_benchmark(docs, items, block_items=block_items).collect()
        assert {r.text for r in kept} == {prose(50, 123), None}


def test_containment_equals_brute_force(spark, docs_of):
    words = prose(400, 7).split()
    items = [" ".join(words[i:i + 20 + i % 30]) for i in range(0, 300, 10)]
    texts = [" ".join(words[i:i + 10 + i % 51]) for i in range(0, 340, 3)]
    docs, table = docs_of(texts), spark.createDataFrame(list(enumerate(items)), "item_id int, text string")

    def shingles(text):
        w = text.split()
        return {tuple(w[i:i + 5]) for i in range(len(w) - 4)}

    want = {(d, i) for d, t in enumerate(texts) for i, q in enumerate(items)
            if len(shingles(q) & shingles(t)) >= 0.8 * len(shingles(q))}
    got = {(r.doc_id, r.item_id) for r in decontamination.contaminated(docs, table).collect()}
    assert got == want and want


def test_repeated_passages_cover_every_long_repeat(docs_of, odd):
    passage = prose(55, 8).replace("\n", " ")
    texts = [prose(90, 10 + i) + " " + passage + " " + prose(70, 50 + i) for i in range(12)] + [passage, prose(300, 9), None, ""]
    texts += [texts[0], prose(40, 1), prose(40, 1)]
    rows = suffixes.repeated_passages(docs_of(texts)).collect()
    words = [(t or "").split() for t in texts]
    count = Counter(tuple(w[i:i + 50]) for w in words for i in range(len(w) - 49))
    covered = {(d, k) for d, w in enumerate(words) for i in range(len(w) - 49) if count[tuple(w[i:i + 50])] > 1 for k in range(i, i + 50)}
    assert {(r.doc_id, k) for r in rows for k in range(r.begin_word, r.end_word)} == covered
    assert not next(r for r in rows if r.doc_id == 0).removable and next(r for r in rows if r.doc_id == 5).removable
    assert suffixes.repeated_passages(odd).filter("begin_word < 0").count() == 0
    assert suffixes.repeated_passages(odd.limit(0)).count() == 0


def test_later_copies_are_removable_next_to_first_occurrences(docs_of):
    licence, body = prose(80, 101).split(), prose(90, 102).split()
    texts = [licence, licence + body, licence + body]
    rows = suffixes.repeated_passages(docs_of([" ".join(t) for t in texts])).collect()
    assert sorted((r.doc_id, r.begin_word, r.end_word, r.removable) for r in rows) == [
        (0, 0, 80, False), (1, 0, 80, True), (1, 80, 170, False), (2, 0, 170, True)]


def test_repeats_around_a_very_common_passage_are_whole(spark, docs_of):
    common = prose(45, 103).split()
    texts = []
    for i in range(600):
        # Two documents each share the ten words before the common passage, and no others do.
        texts.append(" ".join([f"own{i}", *(f"pair{i % 300}x{k}" for k in range(10)), *common, *(f"rest{i}x{k}" for k in range(30))]))
    docs = docs_of(texts).repartition(5)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = suffixes.repeated_passages(docs).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted((r.doc_id, r.begin_word, r.end_word, r.removable) for r in rows) == [(i, 1, 56, i >= 300) for i in range(600)]


def test_short_repeats_side_by_side_are_no_passage(docs_of):
    """Two repeats of 48 words, each shared with another document, stand next to each other."""
    first, second = ([prose(48, 200 + 100 * k + i).split() for i in range(20)] for k in (0, 1))
    texts = [[*a, *b] for a, b in zip(first, second)]
    texts += [[f"x{i}", *a, f"y{i}"] for i, a in enumerate(first)] + [[f"v{i}", *b, f"w{i}"] for i, b in enumerate(second)]
    assert suffixes.repeated_passages(docs_of([" ".join(t) for t in texts])).count() == 0


@pytest.mark.parametrize("sent", [language_model.COMMON_WORDS, 1])
def test_word_model_equals_plain_counts(odd, monkeypatch, sent):
    # However few words travel with the tasks, the end of a text and the rarer words count as well.
    monkeypatch.setattr(language_model, "COMMON_WORDS", sent)
    training = odd.filter("doc_id % 3 != 1")
    seen = Counter()
    for r in training.collect():
        seen.update([*WORD.findall(lower(r.text)), None])
    total, distinct = sum(seen.values()), len(seen)
    want = []
    for r in odd.collect():
        tokens = [*WORD.findall(lower(r.text)), None]
        want.append((len(tokens), sum(seen[t] > 0 for t in tokens), total,
                     sum(math.log10((seen[t] + 0.5) / (total + 0.5 * (distinct + 1))) for t in tokens)))
    got = sorted((r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in language_model.score(odd, training).collect())
    assert all(a[:3] == b[:3] and math.isclose(a[3], b[3], rel_tol=1e-9) for a, b in zip(got, sorted(want), strict=True))
    assert language_model.score(odd.limit(0), training).count() == 0
    assert language_model.score(odd, training.limit(0)).filter("n_known > 0 OR score > 0").count() == 0


@pytest.mark.parametrize("sent", [language_model.CONTEXTS, 40, 1])
def test_byte_model_equals_plain_partial_matching(odd, monkeypatch, sent):
    # However few contexts travel with the tasks, the rarer ones count as well.
    monkeypatch.setattr(language_model, "CONTEXTS", sent)
    training = odd.filter("doc_id % 3 != 1")
    seen = defaultdict(Counter)
    for r in training.collect():
        data = bytes(4) + lower(r.text).encode() + bytes(1)
        for i in range(4, len(data)):
            for length in range(5):
                seen[data[i - length:i]][data[i]] += 1

    def probability(context: bytes, symbol: int) -> float:
        excluded, p = set(), 1.0
        for length in range(4, -1, -1):
            after = seen[context[4 - length:]]
            left = {s: n for s, n in after.items() if s not in excluded}
            below = sum(left.values()) + len(left)
            if symbol in left:
                return p * left[symbol] / below
            p *= len(left) / below if left else 1
            excluded |= set(after)
        return p / (256 - len(excluded))

    assert all(math.isclose(sum(probability(c, s) for s in range(256)), 1) for c in (b"kalo", b"\0\0\0\0", b"q#zu", b"word"))
    want = []
    for r in odd.collect():
        data = bytes(4) + lower(r.text).encode() + bytes(1)
        want.append(sum(math.log10(probability(data[i - 4:i], data[i])) for i in range(4, len(data))))
    got = sorted(r.score for r in language_model.score(odd, training).collect())
    assert all(math.isclose(a, b, rel_tol=1e-9) for a, b in zip(got, sorted(want), strict=True))


def test_byte_model_prefers_its_language(docs_of):
    docs = docs_of([prose(200, i) for i in range(20)] + ["zq " * 300])
    rows = {r.doc_id: r.score / r.n_tokens for r in language_model.score(docs, docs.filter("doc_id < 15")).collect()}
    assert rows[20] < 0 and all(rows[i] < 0 for i in range(20))
    known = language_model.score(docs_of(["kaloter", "xqzjwvy"]), docs.filter("doc_id < 15")).collect()
    assert {r.doc_id: r.score for r in known}[0] > {r.doc_id: r.score for r in known}[1]
