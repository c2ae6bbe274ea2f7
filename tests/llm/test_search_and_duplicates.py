"""Top-k search, near-duplicates and repeated passages against brute force."""

import random
from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import functions as F

from llm.odd_rows import frame, rows, sentence
from reelrank.llm import components, simhash, suffix_dedup, top_k


def test_top_k_equals_all_scores(spark):
    draw = random.Random(3)
    data = [(i, [draw.choice([0.0, 0.0, 0.1, -0.4, 0.7]) for _ in range(6)]) for i in range(60)]
    data += [(60, None), (61, [0.1, None, 0.2]), (62, [float("nan")] * 6), (63, [float("inf")] * 6), (None, [0.5] * 6), data[5], (64, [0.7, 0.7])]
    vectors = spark.createDataFrame(data, "vec_id long, v array<float>").withColumn("weights", top_k.integer_weights(F.col("v"), 64))
    found = top_k.top_k(vectors, F.col("vec_id") % 5 == 0, k=7).collect()
    whole = {i: [int(np.floor(64 * float(np.float32(x)))) for x in v] for i, v in data[:60] + data[-1:]}
    expected = []
    for query in (i for i in whole if i % 5 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], w)), i) for i, w in whole.items() if i != query)
        expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:7], 1)]
    assert sorted(map(tuple, found)) == sorted(expected)
    assert top_k.top_k(vectors.limit(0), F.lit(True), k=3).count() == 0
    assert top_k.top_k(vectors.where("vec_id < 3").withColumn("rank", F.lit(1)), F.lit(True), k=9).count() == 6


def brute_components(nodes, linked):
    low = {node: node for node in nodes}
    for _ in nodes:
        for a, b in combinations(nodes, 2):
            if linked(a, b):
                low[a] = low[b] = min(low[a], low[b])
    return low


def test_connected_components(spark):
    draw = random.Random(5)
    links = [(draw.randrange(80), draw.randrange(80)) for _ in range(55)] + [(100 + i, 101 + i) for i in range(20)] + [(7, 7), (None, 3)]
    found = dict(components.connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    pairs = {frozenset(x) for x in links if None not in x}
    nodes = sorted({x for a, b in links if a is not None and a != b for x in (a, b)})
    assert found == brute_components(nodes, lambda a, b: frozenset((a, b)) in pairs)
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_bk_trees_connect_what_the_radius_connects(spark):
    draw = random.Random(8)
    seeds = [draw.getrandbits(64) for _ in range(12)]
    values = sorted({seed ^ sum(1 << bit for bit in draw.sample(range(64), draw.randrange(7))) for seed in seeds for _ in range(12)})
    linked = lambda a, b: (a ^ b).bit_count() <= 4
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    prints = spark.createDataFrame([(v,) for v in signed], "print long")
    for tree_size in (5, 4096):
        links = simhash.fingerprint_links(prints, 4, tree_size)
        pairs = [(a % 2**64, b % 2**64) for a, b in links.collect()]
        assert all(linked(a, b) for a, b in pairs)
        known = {frozenset(pair) for pair in pairs}
        assert brute_components(values, lambda a, b: frozenset((a, b)) in known) == brute_components(values, linked)


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(x, 42) for x in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates_of_odd_rows(spark):
    found = simhash.near_duplicates(frame(spark)).collect()
    prints = {row[0]: plain_fingerprint(row[1]) for row in rows()}
    low = brute_components(sorted(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    assert sorted(map(tuple, found)) == sorted((row[0], f"{prints[row[0]]:016x}", low[row[0]]) for row in rows())
    assert simhash.near_duplicates(frame(spark, [])).count() == 0


def plain_cut(texts, size):
    """The bytes that stay of each ``(id, text)``, in id order."""
    seen, kept = set(), []
    for _, text in texts:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - size + 1):
            if data[i:i + size] in seen:
                gone[i:i + size] = b"\1" * size
            seen.add(data[i:i + size])
        kept.append(bytes(c for c, cut in zip(data, gone) if not cut))
    return kept


def test_repeated_passages_equal_plain_search(spark):
    draw = random.Random(2)
    passages = [sentence(i, 12) for i in range(6)]
    texts = [(i, " ".join(draw.choice(passages) if draw.random() < 0.5 else sentence(draw.randrange(10**6), 3) for _ in range(12))) for i in range(60)]
    texts += [(60, "ab" * 700), (61, "b" + "ab" * 80), (62, None), (63, ""), (64, "é" * 120), (65, "x" * 99), (66, "x" * 100)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").withColumn("kept", F.lit(1)).repartition(5)
    found = {row.doc_id: bytes(row.kept) for row in suffix_dedup.remove_repeated_passages(docs, 100).collect()}
    assert [found[i] for i, _ in texts] == plain_cut(texts, 100)


def test_repeated_passages_of_odd_rows(spark):
    cut = suffix_dedup.remove_repeated_passages(frame(spark), 100, "doc_id", "text", "source", "score")
    found = {row.doc_id: row for row in cut.collect()}
    assert cut.count() == len(rows())
    assert found[5].kept == b"" and found[4].n_removed == 0 and found[5].n_spans == 1
    assert found[0].n_bytes == 0 and found[4].source == "s4"
    assert suffix_dedup.remove_repeated_passages(frame(spark, [])).count() == 0


def test_suffixes_are_sorted_and_equals_are_grouped():
    strings = np.random.default_rng(1).integers(97, 99, (800, 60), np.uint8)
    strings[:, :50] = 97
    strings[100:200] = strings[:100]
    order, group = suffix_dedup.sort_suffixes(strings)
    text = [strings[i].tobytes() for i in order]
    assert text == sorted(text)
    assert (np.diff(group) == [a != b for a, b in zip(text, text[1:])]).all()


def test_rest_of_a_cut_character_goes(spark):
    """The texts share the passage and the first byte of the letter after it."""
    passage = "".join(chr(97 + i * i % 23) for i in range(150))
    docs = spark.createDataFrame([(1, passage + "é"), (2, passage + "è")], "doc_id long, text string")
    for whole, rest in ((False, b"\xa8"), (True, b"")):
        cut = suffix_dedup.remove_repeated_passages(docs, 100, whole_characters=whole).where("doc_id = 2").first()
        assert (cut.n_removed, bytes(cut.kept)) == (151, rest)
