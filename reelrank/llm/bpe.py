"""Byte-level BPE over a corpus: every distinct word is encoded once.

1. Documents are dealt into blocks of bounded size, packed for the way. Each
   block lists its distinct pre-tokens, bucketed by hash.
2. The buckets of all blocks are shuffled by word, so every copy of a word
   meets in one task, which encodes it once and sends the ids back.
3. Each block joins the ids to its pre-tokens and lines them up by position.

A word travels once per block rather than once per occurrence, so the words
of a corpus are no hot keys and positions never leave their block. Decoding
joins ids with the table of token bytes, whose size is the vocabulary's.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import zstandard
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_type

from reelrank.llm.tables import shuffle_partitions, text_blocks
from reelrank.session import ship_package

BLOCK_BYTES = 8 << 20
# Partitions of blocks; beyond, a partition holds several blocks, one after the other.
MOST_PARTITIONS = 20_000
# Words that a task remembers. One that meets more forgets them and encodes later copies again.
WORDS_REMEMBERED = 1 << 20
# A byte that no UTF-8 text holds separates packed words.
BREAK = b"\xff"


@lru_cache(maxsize=2)
def _ranks(table: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, table.splitlines())}


@lru_cache(maxsize=2)
def _word_encoder(table: bytes) -> tiktoken.Encoding:
    """Encodes whatever it is given as one piece."""
    return tiktoken.Encoding("words", pat_str=r"(?s:.+)", mergeable_ranks=_ranks(table), special_tokens={})


@lru_cache(maxsize=2)
def _token_bytes(table: bytes) -> dict[int, bytes]:
    return {rank: token for token, rank in _ranks(table).items()}


def _pack(parts: list[bytes]) -> bytes:
    return zstandard.compress(BREAK.join(parts), 3)


def _pack_ids(words: list[np.ndarray], kind: str) -> bytes:
    lengths = np.fromiter(map(len, words), "<u4", len(words)).tobytes()
    return zstandard.compress(len(words).to_bytes(4, "little") + lengths + np.concatenate(words).astype(kind).tobytes(), 3)


def _unpack_ids(packed: bytes, kind: str) -> Iterator[bytes]:
    """The ids of each word as little-endian unsigned 32-bit integers."""
    data = zstandard.decompress(packed)
    n = int.from_bytes(data[:4], "little")
    ids = np.frombuffer(data, kind, offset=4 * (n + 1)).astype("<u4").tobytes()
    start = 0
    for end in (4 * np.cumsum(np.frombuffer(data, "<u4", n, 4), dtype=np.int64)).tolist():
        yield ids[start:end]
        start = end


def _pack_table(table: pa.Table) -> bytes:
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, table.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3))) as stream:
        stream.write_table(table)
    return out.getvalue().to_pybytes()


def _texts(blocks: pa.Table) -> Iterator[pa.Table]:
    """The documents of a block, one packed part after the other."""
    for part in blocks["docs"]:
        yield pa.ipc.open_stream(part.as_buffer()).read_all()


def _decoded(ids: bytes, table: bytes) -> bytes:
    return b"".join(map(_token_bytes(table).__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode(docs: DataFrame, rank_table: bytes, split_pattern: str, id_col: str = "doc_id", text_col: str = "text",
           decoded_col: str | None = None, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``(id, ids)``: each text's token ids as little-endian unsigned 32-bit integers, one after the other.

    ``rank_table`` is the content of a rank file: a base64 token and its rank
    per line. Every match of ``split_pattern`` is encoded by itself; there are
    no special tokens. Null and empty texts have no ids. Repeated rows are each
    returned; no documents give no rows; further columns are ignored. With
    ``decoded_col``, the same tasks also add what :func:`decode` gives.
    """
    ship_package(docs.sparkSession)
    blocks = text_blocks(docs, text_col, block_bytes)
    buckets = shuffle_partitions(docs.sparkSession)
    texts = (docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
             .withColumn("block", F.pmod(F.xxhash64("id", F.octet_length("text")), F.lit(blocks)).cast("int")))
    pretokens, kind = regex.compile(split_pattern), "<u2" if len(_ranks(rank_table)) <= 1 << 16 else "<u4"

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.take(pa.array(np.argsort(batch["block"].to_numpy(), kind="stable")))
            numbers, first = np.unique(batch["block"].to_numpy(), return_index=True)
            cuts = [*first.tolist(), len(batch)]
            for number, low, high in zip(numbers.tolist(), cuts, cuts[1:]):
                docs = _pack_table(pa.Table.from_batches([batch.slice(low, high - low).select(["id", "text"])]))
                yield pa.record_batch([pa.array([number], pa.int32()), pa.array([docs], pa.binary())], names=["block", "docs"])

    dealt = texts.mapInArrow(pack_blocks, "block int, docs binary").repartition(min(max(blocks, buckets), MOST_PARTITIONS), "block")

    def distinct_words(block: pa.Table) -> pa.Table:
        words: set[str] = set()
        for docs in _texts(block):
            for text in docs["text"]:
                words.update(pretokens.findall(text.as_py()))
        dealt_words: list[list[bytes]] = [[] for _ in range(buckets)]
        for word in sorted(words):
            word = word.encode()
            dealt_words[crc32(word) % buckets].append(word)
        used = [n for n, part in enumerate(dealt_words) if part]
        return pa.table({"block": pa.array([block["block"][0].as_py()] * len(used), pa.int32()), "bucket": pa.array(used, pa.int32()),
                         "words": pa.array([_pack(dealt_words[n]) for n in used], pa.binary())})

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, known = _word_encoder(rank_table), {}
        for batch in batches:
            out = []
            for packed in batch["words"].to_pylist():
                words = zstandard.decompress(packed).split(BREAK)
                if len(known) > WORDS_REMEMBERED:
                    known.clear()
                for word in words:
                    if word not in known:
                        known[word] = np.array(encoder.encode_ordinary(word.decode()), "<u4")
                out.append(_pack_ids([known[word] for word in words], kind))
            yield pa.record_batch([batch["block"], batch["words"], pa.array(out, pa.binary())], names=["block", "words", "ids"])

    id_type = docs.select(id_col).schema[0].dataType
    columns = pa.schema([("id", to_arrow_type(id_type)), ("ids", pa.binary()), *([("decoded", pa.binary())] if decoded_col else [])])

    def line_up(block: pa.Table, words: pa.Table) -> pa.Table:
        known: dict[str, bytes] = {}
        for packed, ids in zip(words["words"], words["ids"]):
            known.update(zip(map(bytes.decode, zstandard.decompress(packed.as_py()).split(BREAK)), _unpack_ids(ids.as_py(), kind)))
        parts = []
        for docs in _texts(block):
            ids = [b"".join(map(known.__getitem__, pretokens.findall(text.as_py()))) for text in docs["text"]]
            found = [docs["id"].combine_chunks(), pa.array(ids, pa.binary())]
            if decoded_col:
                found.append(pa.array([_decoded(x, rank_table) for x in ids], pa.binary()))
            parts.append(pa.table(found, schema=columns))
        return pa.concat_tables(parts) if parts else columns.empty_table()

    encoded = (dealt.groupBy("block").applyInArrow(distinct_words, "block int, bucket int, words binary")
               .repartition("bucket").select("block", "words")
               .mapInArrow(encode_words, "block int, words binary, ids binary"))
    found = (dealt.groupBy("block").cogroup(encoded.groupBy("block"))
             .applyInArrow(line_up, f"id {id_type.simpleString()}, ids binary" + ", decoded binary" * bool(decoded_col)))
    return found.toDF(id_col, "ids", *([decoded_col] if decoded_col else []))


def decode(tokens: DataFrame, rank_table: bytes, ids_col: str = "ids", bytes_col: str = "decoded") -> DataFrame:
    """``tokens`` with the bytes that its token ids stand for; null ids give null, no ids give no bytes."""

    ship_package(tokens.sparkSession)

    @F.pandas_udf("binary")
    def to_bytes(ids):
        return ids.map(lambda x: None if x is None else _decoded(x, rank_table))

    return tokens.withColumn(bytes_col, to_bytes(F.col(ids_col)))
