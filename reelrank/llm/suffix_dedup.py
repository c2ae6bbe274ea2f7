"""Removing long passages that occur earlier in the corpus, by sorting suffixes.

A byte goes when a string of ``min_bytes`` bytes around it also starts earlier:
in a document with a smaller id, or further up in its own. Only suffixes that
can repeat are sorted:

1. *Anchors.* The rarest-looking gram in each window of ``min_bytes`` bytes, by
   hash, is the window's anchor. Equal windows have equal anchors, so windows
   whose anchors are unique need no further look. Neighbouring windows with
   the same anchor make one run.
2. *Equal runs.* A run whose whole content occurs earlier repeats it entirely.
3. *Sorted suffixes.* Where one anchor occurs in different runs, such as at the
   edge of a shared passage, the runs' suffixes are sorted: a multikey
   quicksort down to a shallow depth, then blind tries for the groups that
   still agree, which skip to the next byte that tells members apart. Equal
   suffixes are then neighbours, and all but the earliest are marked. They
   travel in strips of a few neighbours, dealt by what the strip's suffixes
   have in common, so a task gets only strips that differ in their outer bytes.

Before each shuffle a task keeps only the earliest copy of what it has seen
and marks the others, so a passage in very many documents is no hot key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from reelrank.session import ship_package, written

# Bytes whose windows are looked at together; longer texts are cut, with overlaps.
BYTES_AT_ONCE = 2 << 20
# Neighbouring suffixes that travel in one strip.
STRIP = 4
# Suffixes are compared this deep by quicksort, in steps of 8 bytes.
SHALLOW_BYTES = 24
# What a run row says.
FRESH, REPEATED, MIXED, WITNESS = 0, 1, 2, 3


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ x >> np.uint64(29)


def gram_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` bytes that start at each position."""
    hashes, size = _mixed(data.astype(np.uint64) + np.uint64(1)), 1
    while size < length:
        step = min(size, length - size)
        hashes, size = _mixed(hashes[:-step] * np.uint64(0xD6E8FEB86659FD93) + hashes[step:]), size + step
    return hashes


def window_minima(keys: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while size < width:
        step = min(size, width - size)
        keys, size = np.minimum(keys[:-step], keys[step:]), size + step
    return keys


def window_runs(pieces: list[bytes], min_bytes: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: piece, first start in it, anchor's distance from there, number of windows, anchor hash, content hash."""
    gram = max(1, 2 * min_bytes // 5)
    lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
    begins = np.cumsum(lengths) - lengths
    data = np.frombuffer(b"".join(pieces), np.uint8)
    if len(data) < min_bytes:
        return tuple(np.zeros(0, kind) for kind in (np.int64, np.int64, np.int64, np.int64, np.uint64, np.uint64))
    hashes = gram_hashes(data, gram)
    # The hash's upper half decides, then the place: of equal grams the first is the anchor.
    keys = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(len(hashes), dtype=np.uint64)
    anchors = (window_minima(keys, min_bytes - gram + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    edges = np.zeros(len(anchors) + 1, np.int8)
    inside = lengths >= min_bytes
    edges[begins[inside]] += 1
    edges[begins[inside] + lengths[inside] - min_bytes + 1] -= 1
    whole = np.cumsum(edges[:-1]) > 0
    new = whole.copy()
    new[1:] &= (anchors[1:] != anchors[:-1]) | ~whole[:-1]
    new[begins[inside]] = True
    starts = np.flatnonzero(new)
    piece = np.searchsorted(begins, starts, "right") - 1
    ends = np.minimum(np.append(starts[1:], len(data)), begins[piece] + lengths[piece] - min_bytes + 1)
    counts = ends - starts
    content = _mixed(counts.astype(np.uint64))
    last = starts + counts - 1 + min_bytes - gram
    for offset in range(0, 2 * min_bytes, gram):
        content = _mixed(content * np.uint64(0xD6E8FEB86659FD93) + hashes[np.minimum(starts + offset, last)])
    return piece, starts - begins[piece], anchors[starts] - starts, counts, hashes[anchors[starts]], content


def sort_suffixes(rows: np.ndarray, shallow_bytes: int = SHALLOW_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """Sort equally long byte strings; returns their order and, in that order, a number for each distinct string."""
    n, width = rows.shape
    order, group = np.arange(n), np.zeros(n, np.int64)

    def split(places: np.ndarray, keys: np.ndarray) -> None:
        """Sort the members at ``places`` by key within their groups, and cut the groups where keys change."""
        by = np.lexsort((keys, group[places]))
        order[places], keys = order[places[by]], keys[by]
        cut = np.zeros(n, np.int64)
        cut[places[1:]] = (keys[1:] != keys[:-1]) & (group[places[1:]] == group[places[:-1]])
        group[:] = group + np.cumsum(cut)

    def shared() -> np.ndarray:
        """Places of members whose group has others."""
        same = group[1:] == group[:-1]
        return np.flatnonzero(np.append(same, False) | np.append(False, same))

    # Multikey quicksort with characters of eight bytes, on groups that are still tied.
    shallow = min(width, shallow_bytes) // 8 * 8
    words = np.ascontiguousarray(rows[:, :shallow]).view(">u8").astype(np.uint64)
    for column in range(words.shape[1]):
        if len(places := shared()):
            split(places, words[order[places], column])
    # Blind tries, level by level: a node skips to the first byte in which any member differs from its first one.
    places = shared()
    while len(places):
        members, groups = rows[order[places], shallow:], group[places]
        first = np.flatnonzero(np.append(True, groups[1:] != groups[:-1]))
        sizes = np.diff(np.append(first, len(places)))
        differs = members != members[np.repeat(first, sizes)]
        depth = np.where(differs.any(1), differs.argmax(1), width)
        node = np.repeat(np.minimum.reduceat(depth, first), sizes)
        open_ = node < width
        places, members, node = places[open_], members[open_], node[open_]
        if len(places):
            split(places, members[np.arange(len(places)), node])
            alive = group[places]
            same = alive[1:] == alive[:-1]
            places = places[np.append(same, False) | np.append(False, same)]
    return order, group


def later_copies(rows: np.ndarray, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which byte strings equal one with a smaller ``(id, start)``."""
    order, group = sort_suffixes(rows)
    return _later(group[np.argsort(order)], ids, starts)


def _later(same: np.ndarray, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which members of each set of equals come after its earliest one."""
    by = np.lexsort((starts, ids, same))
    new = np.append(True, same[by][1:] != same[by][:-1])[:len(by)]
    lead = by[np.maximum.accumulate(np.where(new, np.arange(len(by)), 0))] if len(by) else by
    later = np.zeros(len(by), bool)
    later[by] = (ids[by] != ids[lead]) | (starts[by] != starts[lead])
    return later


RUNS = "key long, anchor long, content long, id long, tag int, first int, lead int, windows int, state int"


def find_runs(batches: Iterator[pa.RecordBatch], min_bytes: int) -> Iterator[pa.RecordBatch]:
    """Runs of each batch of ``(id, tag, text)``: the earliest of equal ones as they are, the others as repeated."""
    for batch in batches:
        ids, tags = batch["id"].to_numpy(), batch["tag"].to_numpy()
        found, pieces, places, size = [], [], [], 0

        def close() -> None:
            piece, start, *rest = window_runs(pieces, min_bytes)
            row, offset = np.array(places, np.int64).reshape(-1, 2)[piece].T
            found.append((row, start + offset, *rest))

        for row, text in enumerate(batch["text"]):
            text = text.as_buffer()
            for at in range(0, max(1, text.size - min_bytes + 1), BYTES_AT_ONCE):
                pieces.append(text.slice(at, min(text.size - at, BYTES_AT_ONCE + min_bytes - 1)).to_pybytes())
                places.append((row, at))
                size += len(pieces[-1])
                if size >= BYTES_AT_ONCE:
                    close()
                    pieces, places, size = [], [], 0
        close()
        row, start, lead, windows, anchor, content = map(np.concatenate, zip(*found))
        _, same = np.unique(content ^ _mixed(anchor), return_inverse=True)
        later = _later(same, ids[row], start)
        state = np.where(later, REPEATED, FRESH)
        # An anchor with several contents here is known to be mixed; one witness tells the other tasks.
        fresh = np.flatnonzero(~later)
        fresh = fresh[np.argsort(anchor[fresh], kind="stable")]
        new = np.append(True, anchor[fresh][1:] != anchor[fresh][:-1])[:len(fresh)]
        twin = ~new | np.append(~new[1:], False)[:len(fresh)]
        state[fresh[twin]] = MIXED
        state[fresh[twin & new]] = WITNESS
        key = np.where(state % 3 == 0, anchor, anchor + ids[row].astype(np.uint64) + start.astype(np.uint64)).view(np.int64)
        yield pa.record_batch([key, anchor.view(np.int64), content.view(np.int64), ids[row], tags[row], start.astype(np.int32), lead.astype(np.int32),
                               windows.astype(np.int32), state.astype(np.int32)],
                              names=[x.split()[0] for x in RUNS.split(", ")])


def judge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of runs that met by anchor, those that repeat an earlier one and those whose suffixes must be sorted."""
    batches = list(batches)
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    anchor, content, ids, first, state = (table[x].to_numpy() for x in ("anchor", "content", "id", "first", "state"))
    state = state.copy()
    open_ = np.flatnonzero(state % 3 == 0)
    if len(open_):
        by = open_[np.lexsort((content[open_], anchor[open_]))]
        new_anchor = np.append(True, anchor[by][1:] != anchor[by][:-1])
        new_content = new_anchor | np.append(True, content[by][1:] != content[by][:-1])
        later = _later(np.cumsum(new_content), ids[by], first[by])
        number = np.cumsum(new_anchor) - 1
        mixed = (np.bincount(number, new_content) > 1) | (np.bincount(number, state[by] == WITNESS) > 0)
        state[by] = np.where(later, REPEATED, np.where(mixed[number], MIXED, FRESH))
    kept = table.append_column("judged", pa.array(state)).filter(pa.array(state != FRESH))
    yield from kept.select(["id", "tag", "first", "lead", "windows", "judged"]).to_batches()


STRIPS = "key long, id long, tag int, first int, windows int, strip binary"


def list_strips(batches: Iterator[pa.RecordBatch], min_bytes: int) -> Iterator[pa.RecordBatch]:
    """The suffixes of mixed runs in strips: the earliest of equal strips with text, the others without."""
    width = min_bytes + STRIP - 1
    weights = np.random.default_rng(0).integers(1, 2**63, -(-min_bytes // 8), np.uint64) | np.uint64(1)
    for batch in batches:
        runs = batch["runs"]
        row = np.repeat(np.arange(len(batch)), runs.value_lengths().to_numpy(zero_copy_only=False))
        first, lead, windows = (runs.flatten().field(x).to_numpy().astype(np.int64) for x in ("first", "lead", "windows"))
        # Strips are cut at distances from the anchor, so equal suffixes lie in like strips.
        high, low = lead // STRIP, (lead - windows + 1) // STRIP
        strips = high - low + 1
        own = np.repeat(np.arange(len(row)), strips)
        block = high[own] - (np.arange(len(own)) - np.repeat(np.cumsum(strips) - strips, strips))
        anchor = first[own] + lead[own]
        start = np.maximum(first[own], anchor - block * STRIP - STRIP + 1)
        count = np.minimum(first[own] + windows[own] - 1, anchor - block * STRIP) - start + 1
        core, row = anchor - block * STRIP, row[own]
        ids, tags = batch["id"].to_numpy(), batch["tag"].to_numpy()
        for at in range(0, len(row), 1 << 17):
            part = slice(at, at + (1 << 17))
            rows, begin, size = row[part], start[part], count[part]
            text = np.zeros((len(rows), width + 1), np.uint8)
            common = np.zeros((len(rows), 8 * len(weights)), np.uint8)
            for i in np.unique(rows).tolist():
                of = slice(*np.searchsorted(rows, [i, i + 1]))
                data = np.frombuffer(batch["text"][i].as_buffer(), np.uint8)
                views = np.lib.stride_tricks.sliding_window_view(np.append(data, np.zeros(2 * STRIP, np.uint8)), width)
                text[of, :width] = views[begin[of]]
                common[of, :min_bytes - STRIP + 1] = views[core[part][of], :min_bytes - STRIP + 1]
            text[:, :width][np.arange(width) >= (min_bytes + size - 1)[:, None]] = 0
            text[:, width] = size
            later = later_copies(text, ids[rows], begin)
            key = np.where(later, begin.astype(np.uint64), _mixed(common.view("<u8") @ weights))
            buffer = pa.py_buffer(np.ascontiguousarray(text[:, :width]))
            texts = pa.FixedSizeBinaryArray.from_buffers(pa.binary(width), len(rows), [None, buffer]).cast(pa.binary())
            yield pa.record_batch([key.view(np.int64), ids[rows], tags[rows], begin.astype(np.int32), size.astype(np.int32),
                                   pc.if_else(pa.array(later), pa.scalar(None, pa.binary()), texts)],
                                  names=[x.split()[0] for x in STRIPS.split(", ")])


def judge_strips(batches: Iterator[pa.RecordBatch], min_bytes: int) -> Iterator[pa.RecordBatch]:
    """Of the suffixes whose strips met, those that equal an earlier one."""
    batches = list(batches)
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    known = table["strip"].is_null()
    yield from table.filter(known).select(["id", "tag", "first", "windows"]).to_batches()
    table = table.filter(pc.invert(known)).combine_chunks()
    if len(table):
        ids, tags, first, windows = (table[x].to_numpy() for x in ("id", "tag", "first", "windows"))
        text = np.frombuffer(b"".join(table["strip"].to_pylist()), np.uint8).reshape(len(table), -1)
        strip, offset = np.nonzero(np.arange(STRIP) < windows[:, None])
        suffixes = np.lib.stride_tricks.sliding_window_view(text, min_bytes, axis=1)[strip, offset]
        later = later_copies(suffixes, ids[strip], first[strip] + offset)
        strip, offset = strip[later], offset[later]
        yield pa.record_batch([ids[strip], tags[strip], (first[strip] + offset).astype(np.int32), np.ones(len(strip), np.int32)],
                              names=["id", "tag", "first", "windows"])


def without_runs(text: bytes, first: np.ndarray, windows: np.ndarray, min_bytes: int) -> tuple[int, int, bytes]:
    """How many bytes the windows cover, in how many stretches, and the rest of the text."""
    edges = np.zeros(len(text) + 1, np.int64)
    np.add.at(edges, first, 1)
    np.add.at(edges, first + windows + min_bytes - 1, -1)
    gone = np.cumsum(edges[:-1]) > 0
    spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()) if len(gone) else 0
    return int(gone.sum()), spans, np.frombuffer(text, np.uint8)[~gone].tobytes()


def remove_repeated_passages(docs: DataFrame, min_bytes: int = 100, id_col: str = "doc_id", text_col: str = "text",
                             *along: str, whole_characters: bool = False) -> DataFrame:
    """``(id, n_bytes, n_removed, n_spans, kept, *along)`` for every document; ``kept`` is what stays of its UTF-8 bytes.

    With ``whole_characters`` the rest of a character that was cut goes too, so
    that ``kept`` can be cast to a string.

    Strings are judged on the texts as given, not on what is left of them. Null
    texts are empty; texts shorter than ``min_bytes`` stay whole. A null id
    comes before all others. Rows that repeat an id are at the same place, so
    neither removes the other's text at the same position. No documents give
    no rows. The columns ``along`` are passed on; others are ignored.
    """
    ship_package(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    # The tag tells rows apart that share an id but not a text.
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-2**63)).alias("id"), F.hash(text).alias("tag"), text.cast("binary").alias("text"),
                        *([F.struct(*along).alias("along")] if along else []))
    runs = texts.select("id", "tag", "text").mapInArrow(lambda batches: find_runs(batches, min_bytes), RUNS)
    judged = written(runs.repartition("key").mapInArrow(judge_runs, "id long, tag int, first int, lead int, windows int, judged int"), "runs")

    def per_document(rows: DataFrame, *columns: str) -> DataFrame:
        return rows.groupBy("id", "tag").agg(F.collect_list(F.struct(*columns)).alias("runs"))

    mixed = texts.join(per_document(judged.where(F.col("judged") == MIXED), "first", "lead", "windows"), ["id", "tag"])
    strips = mixed.mapInArrow(lambda batches: list_strips(batches, min_bytes), STRIPS)
    equal = strips.repartition("key").mapInArrow(lambda batches: judge_strips(batches, min_bytes), "id long, tag int, first int, windows int")
    # Written, so that the strips, which are larger than the texts, are gone before the texts are dealt again.
    repeated = judged.where(F.col("judged") == REPEATED).select(equal.columns).unionByName(written(equal, "equal-suffixes"))

    @F.pandas_udf("n_removed long, n_spans long, kept binary")
    def remove(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
        none = np.zeros(0, np.int64)
        rows = [without_runs(text, *((np.array([run[x] for run in found], np.int64) for x in ("first", "windows"))
                                     if found is not None else (none, none)), min_bytes) for text, found in zip(texts, runs)]
        found = pd.DataFrame(rows, columns=["n_removed", "n_spans", "kept"])
        if whole_characters:
            found["kept"] = [kept.decode("utf-8", "ignore").encode() for kept in found["kept"]]
        return found

    # Else a filter on the result would be moved below it and run the function twice.
    remove = remove.asNondeterministic()
    return (texts.join(per_document(repeated, "first", "windows"), ["id", "tag"], "left")
            .select(F.nullif("id", F.lit(-2**63)).alias(id_col), F.octet_length("text").cast("long").alias("n_bytes"), remove("text", "runs").alias("found"), *(["along"] if along else []))
            .select(id_col, "n_bytes", "found.*", *(["along.*"] if along else [])))
