"""Finding benchmark passages in documents, also with small edits.

By the q-gram lemma, a passage with at most e edits still shares
``m - q + 1 - q e`` of an item's q-grams, and they lie within e of one
diagonal. So shared q-grams are counted in overlapping diagonal bands, bands
with enough of them are kept, and those regions are verified by a banded
alignment. Texts are compared in lower case with single spaces.

The benchmark is sent to every task in slices of bounded size, however large it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from reelrank.session import ship_package

GRAM = 8
# Characters of benchmark text in a slice.
SLICE_CHARACTERS = 8 << 20
# Characters of documents whose grams are looked up together.
CHARACTERS_AT_ONCE = 1 << 19
# Hits held at once.
HITS_AT_ONCE = 1 << 20
FILTER_BITS = 22
# Regions aligned together.
ALIGNED_AT_ONCE = 512
# Keeps diagonals positive.
OFFSET = 1 << 32
# A character that no text has, for places outside a document.
NOWHERE = np.uint32(0xFFFFFFFF)


def normal(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


def gram_hashes(text: np.ndarray) -> np.ndarray:
    """A hash of the GRAM characters from each position."""
    hashes = text * np.uint32(2654435761)
    step = 1
    while step < GRAM and len(hashes) > step:
        hashes = hashes[:-step] * np.uint32(2246822519) + hashes[step:]
        hashes ^= hashes >> np.uint32(15)
        step *= 2
    return hashes if step == GRAM else hashes[:0]


def edit_budget(length: int, edit_share: float) -> int:
    """The edits allowed in a passage: a share of its length, and so few that the lemma still asks for a shared gram."""
    return max(0, min(int(length * edit_share), (length - GRAM) // GRAM))


def least_edits(items: np.ndarray, lengths: np.ndarray, regions: np.ndarray, budgets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item (rows of characters) the fewest edits to a part of its region, and where that part ends.

    All rows are aligned together. Cell ``j`` of a line stands for the region's character that many places right of
    the item's, so only the band that the region's surplus over the item allows is filled. Rows that exceed their budget are given up
    and report one edit more.
    """
    width = regions.shape[1] - items.shape[1]
    line = np.zeros((len(items), width), np.int16)
    places = np.arange(width, dtype=np.int16)
    edits, ends, rows = budgets + 1, np.zeros(len(items), np.int64), np.arange(len(items))
    for i in range(items.shape[1]):
        if i % 16 == 0:
            going = (line.min(1) <= budgets) & (lengths > i)
            rows, line, items, lengths, budgets, regions = (x[going] for x in (rows, line, items, lengths, budgets, regions))
        new = line + (regions[:, i:i + width] != items[:, i, None])
        new[:, :-1] = np.minimum(new[:, :-1], line[:, 1:] + 1)
        # An inserted character costs one for each step to the right.
        line = np.minimum.accumulate(new - places, axis=1) + places
        done = np.flatnonzero(lengths == i + 1)
        best = line[done].argmin(1)
        edits[rows[done]], ends[rows[done]] = line[done, best], i + 1 + best
    return edits, ends


class Passages:
    """A slice of the benchmark with an index of its grams."""

    def __init__(self, items: list[tuple[int, str]], edit_share: float) -> None:
        self.items = items
        lengths = np.array([len(text) for _, text in items])
        self.budgets = np.array([edit_budget(n, edit_share) for n in lengths])
        self.least = lengths - GRAM + 1 - GRAM * self.budgets
        # A passage's grams lie on 2 * budget + 1 neighbouring diagonals. Bands are twice as wide and overlap by half.
        self.half = 2 * self.budgets + 1
        self.letters = np.zeros((len(items), int(lengths.max())), np.uint32)
        for row, (_, text) in zip(self.letters, items):
            row[:len(text)] = codes(text)
        self.lengths = lengths
        grams = [gram_hashes(codes(text)) for _, text in items]
        owner = np.repeat(np.arange(len(items)), [len(x) for x in grams])
        place = np.concatenate([np.arange(len(x)) for x in grams])
        grams = np.concatenate(grams)
        by = np.argsort(grams, kind="stable")
        self.owner, self.place = owner[by], place[by]
        self.grams, self.first, self.count = np.unique(grams[by], return_index=True, return_counts=True)
        self.seen = np.zeros(1 << FILTER_BITS, bool)
        self.seen[grams & np.uint32((1 << FILTER_BITS) - 1)] = True

    def regions(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Items, and the first diagonals of bands, that share enough grams for an allowed passage."""
        hashes = gram_hashes(text)
        at = np.flatnonzero(self.seen[hashes & np.uint32((1 << FILTER_BITS) - 1)])
        gram = np.minimum(np.searchsorted(self.grams, hashes[at]), len(self.grams) - 1)
        true = self.grams[gram] == hashes[at]
        at, gram = at[true], gram[true]
        hits = np.cumsum(self.count[gram])
        # Counts of parts of the hits are added up, so repetitive texts need no more memory.
        cuts = np.searchsorted(hits, np.arange(HITS_AT_ONCE, hits[-1], HITS_AT_ONCE)) if len(hits) else []
        found = [np.zeros((2, 0), np.int64)]
        for part in np.split(np.arange(len(at)), cuts):
            times = self.count[gram[part]]
            own = np.repeat(self.first[gram[part]] - np.cumsum(times) + times, times) + np.arange(times.sum())
            item = self.owner[own]
            band = (np.repeat(at[part], times) - self.place[own] + OFFSET) // self.half[item]
            found.append(np.stack(np.unique(np.concatenate([item << 40 | band, item << 40 | band - 1]), return_counts=True)))
        keys, shared = np.concatenate(found, axis=1)
        keys, own = np.unique(keys, return_inverse=True)
        keys = keys[np.bincount(own, shared, len(keys)) >= self.least[keys >> 40]]
        item = keys >> 40
        return item, (keys & (1 << 40) - 1) * self.half[item] - OFFSET

    def find(self, texts: list[str]) -> dict[tuple[int, int], tuple[int, int]]:
        """``{(text, item): (fewest edits, where that passage ends)}`` for a list of texts."""
        ends = np.cumsum([len(text) + 1 for text in texts])
        # No text holds the line feed between them.
        joined = codes("\n".join(texts) + "\n")
        item, start = self.regions(joined)
        found: dict[tuple[int, int], tuple[int, int]] = {}
        by = np.argsort(self.lengths[item], kind="stable")
        for part in (by[low:low + ALIGNED_AT_ONCE] for low in range(0, len(by), ALIGNED_AT_ONCE)):
            own, lengths, budgets = item[part], self.lengths[item[part]], self.budgets[item[part]]
            begin, longest = start[part] - budgets, int(lengths.max())
            width = int((2 * self.half[own] + 2 * budgets).max())
            text = np.searchsorted(ends, np.clip(begin + (2 * self.half[own] + 2 * budgets + lengths) // 2, 0, len(joined) - 1), "right")
            places = begin[:, None] + np.arange(longest + width)
            inside = (places >= (ends[text] - [len(texts[i]) + 1 for i in text])[:, None]) & (places < ends[text][:, None] - 1)
            regions = np.where(inside, joined[np.clip(places, 0, len(joined) - 1)], NOWHERE)
            edits, stops = least_edits(self.letters[own, :longest], lengths, regions, budgets)
            stops += begin - ends[text] + [len(texts[i]) + 1 for i in text]
            for i in np.flatnonzero(edits <= budgets).tolist():
                key = int(text[i]), int(own[i])
                found[key] = min(found.get(key, (1 << 30, 0)), (int(edits[i]), int(stops[i])))
        return found


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                       item_text_col: str = "text", edit_share: float = 0.1) -> DataFrame:
    """``(id, item, edits, passage_end)``: every document with every benchmark item of which it holds a whole passage.

    A passage may differ from its item in ``edit_share`` of the item's
    characters. ``passage_end`` counts characters of the text in lower case with
    single spaces. Items of fewer than GRAM characters are too short to tell a
    passage by: they match only documents that hold nothing else. Null texts and
    items without characters match nothing. Repeated documents are each
    returned, repeated items once for each id. Further columns are ignored.
    """
    ship_package(docs.sparkSession)
    items = (benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).alias("text"))
             .where("item is not null").distinct()
             .withColumn("size", F.length("text")).where(F.col("size") > 0))
    total = items.agg(F.sum("size")).first()[0] or 0
    slices = -(-total // SLICE_CHARACTERS)
    schema = f"{id_col} {docs.select(id_col).schema[0].dataType.simpleString()}, {item_col} long, edits int, passage_end long"
    texts = docs.select(id_col, text_col)
    parts = []
    for n in range(slices):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(slices)) == n).select("item", "text").orderBy("item", "text").toLocalIterator()
        own = [(item, text) for item, text in ((row.item, normal(row.text)) for row in rows) if text]
        if own:
            parts.append(texts.mapInArrow(_searcher(docs, own, edit_share, id_col, text_col, item_col), schema))
    return reduce(DataFrame.union, parts) if parts else docs.sparkSession.createDataFrame([], schema)


def _searcher(docs: DataFrame, items: list[tuple[int, str]], edit_share: float, id_col: str, text_col: str, item_col: str):
    sent = docs.sparkSession.sparkContext.broadcast(items)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        long = [item for item in sent.value if len(item[1]) >= GRAM]
        passages = Passages(long, edit_share) if long else None
        short: dict[str, list[int]] = {}
        for item, text in sent.value:
            if len(text) < GRAM:
                short.setdefault(text, []).append(item)
        for batch in batches:
            rows: list[tuple[int, int, int, int]] = []
            first, texts, size = 0, [], 0
            for row, text in enumerate(batch[text_col]):
                texts.append(normal(text.as_py()))
                size += len(texts[-1])
                rows += [(row, item, 0, len(texts[-1])) for item in short.get(texts[-1], ())]
                if size >= CHARACTERS_AT_ONCE or row == len(batch) - 1:
                    if passages:
                        rows += [(first + at, passages.items[i][0], *found) for (at, i), found in passages.find(texts).items()]
                    first, texts, size = row + 1, [], 0
            row, item, edits, end = zip(*rows) if rows else ((), (), (), ())
            yield pa.record_batch([batch[id_col].take(pa.array(row, pa.int64())), pa.array(item, pa.int64()), pa.array(edits, pa.int32()),
                                   pa.array(end, pa.int64())], names=[id_col, item_col, "edits", "passage_end"])

    return search
