"""Token-id files for training: document after document in id order, with Elias-Fano boundaries.

A file holds, in this order (all numbers little-endian):

* the ids of its documents, one after the other, 2 bytes each for
  vocabularies up to 65,536 and else 4;
* an Elias-Fano code of where each document starts, ended by the file's number of ids;
* the lengths of these two parts as 64-bit integers, the bytes of an id as a
  64-bit integer, and the mark ``TOKENEF1``.

A manifest table names the files in order with their first document's
position, their number of documents and the ids before them, and holds the
document ids as another Elias-Fano code. A task writes a file under a new name and reports
it when it is whole; what a lost task leaves is never named.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, Window, functions as F
from tokenizers import Tokenizer

from reelrank.llm.elias_fano import EliasFano
from reelrank.session import ship_package, written

TAIL = "<QQQ8s"
MARK = b"TOKENEF1"
# Words whose ids a task remembers before it starts afresh.
REMEMBERED_WORDS = 800_000
# Bytes of text encoded together; a longer text is encoded by itself.
TEXT_AT_ONCE = 4 << 20
# Ids and documents read at once; a longer document is read by itself.
IDS_AT_ONCE = 1 << 20
DOCS_AT_ONCE = 8192


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder or file, and the path in it."""
    if uri.startswith("file:/") and not uri.startswith("file:///"):
        uri = uri.removeprefix("file:")
    return (fs.LocalFileSystem(), uri) if uri.startswith("/") else fs.FileSystem.from_uri(uri)


class WordTokenizer:
    """Ids of texts from a tokenizer whose words end at spaces, encoding each word once.

    It suits tokenizers that drop white space and the case of letters, and split
    at spaces before merging: the ids of a text are then those of its parts between spaces.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        # Where a sign after a letter or digit is a word of its own, peeling it off leaves far fewer different words.
        cut = self.tokenizer.pre_tokenizer
        self.peels = cut is not None and all(len(cut.pre_tokenize_str(word)) == 2 for word in ("a,", "a.", "9,", "9."))
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.lengths, self.ids = np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def numbers(self, words: list[str]) -> np.ndarray:
        """The place of each distinct word among those known, after encoding the new ones."""
        if len(self.known) > REMEMBERED_WORDS:
            self.forget()
        new = [word for word in words if word not in self.known]
        if new:
            found = [x.ids for low in range(0, len(new), 10_000)
                     for x in self.tokenizer.encode_batch_fast(new[low:low + 10_000], add_special_tokens=False)]
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.lengths = np.append(self.lengths, np.fromiter(map(len, found), np.int64, len(found)))
            self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(found), np.uint32))
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and how many each has."""
        texts = pc.ascii_lower(texts)
        if self.peels:
            texts = pc.replace_substring_regex(texts, r"([a-z0-9])([,.])[ \n]", r"\1 \2 ")
        split = pc.split_pattern(texts, " ")
        words = split.flatten().dictionary_encode()
        word = self.numbers(words.dictionary.to_pylist())[words.indices.to_numpy()]
        lengths = self.lengths[word]
        ends = np.cumsum(lengths)
        ids = self.ids[np.repeat((np.cumsum(self.lengths) - self.lengths)[word] - ends + lengths, lengths) + np.arange(lengths.sum())]
        last = np.cumsum(split.value_lengths().to_numpy(zero_copy_only=False))
        return ids, np.diff(np.append(0, ends)[last], prepend=0)


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Write the ids of all texts below ``folder`` in id order; return the manifest table.

    ``tokenizer`` is the JSON definition of a :class:`WordTokenizer`.
    ``end_id`` follows every document, so null and empty texts are that id
    alone. Documents with a null id have no place in the order and are left
    out. Repeated ids keep all their rows, in order of text. No documents give
    an empty manifest.
    """
    ship_package(docs.sparkSession)
    width = 2 if max(end_id + 1, Tokenizer.from_str(tokenizer).get_vocab_size()) <= 1 << 16 else 4
    ordered = (docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
               .where("id is not null").repartitionByRange("id").sortWithinPartitions("id", "text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _tokenizer(tokenizer)
        store, root = file_system(folder)
        store.create_dir(root, recursive=True)
        path, ids, lengths = f"{root}/{uuid.uuid4().hex}.tokens", [], []
        with store.open_output_stream(path) as out:
            for batch in batches:
                ids.append(batch["id"].to_numpy())
                size = np.cumsum(pc.binary_length(batch["text"]).to_numpy())
                low = 0
                while low < len(batch):
                    high = max(low + 1, int(np.searchsorted(size, (size[low - 1] if low else 0) + TEXT_AT_ONCE, "right")))
                    tokens, counts = encoder.encode(batch["text"].slice(low, high - low))
                    out.write(np.insert(tokens, np.cumsum(counts), end_id).astype(f"<u{width}").tobytes())
                    lengths.append(counts + 1)
                    low = high
            ids = np.concatenate(ids) if ids else np.zeros(0, np.int64)
            bounds = np.concatenate(([0], np.cumsum(np.concatenate(lengths)))) if lengths else np.zeros(1, np.int64)
            code = EliasFano.of(bounds).to_bytes()
            out.write(code + struct.pack(TAIL, width * int(bounds[-1]), len(code), width, MARK))
        if not len(ids):
            store.delete_file(path)
            return
        rest = EliasFano.of(ids - ids[0]).to_bytes()
        yield pa.record_batch([[path.removeprefix(root + "/")], [int(ids[0])], [len(ids)], [int(bounds[-1])], [rest]],
                              names=["file", "first_id", "n_docs", "n_ids", "doc_ids"])

    files = written(ordered.mapInArrow(write, "file string, first_id long, n_docs long, n_ids long, doc_ids binary"), "token-manifest")
    # One short row per file, each made by one task: this order is over files, not documents, and goes without their ids.
    before = Window.orderBy("first_id", "file").rowsBetween(Window.unboundedPreceding, -1)
    sums = (files.select("file", "first_id", "n_docs", "n_ids")
            .select("file", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("ids_before"),
                    F.coalesce(F.sum("n_docs").over(before), F.lit(0)).alias("docs_before")))
    return files.join(sums, "file")


class TokenFile:
    """Random access to one file."""

    def __init__(self, source: pa.NativeFile) -> None:
        self.source = source
        size = source.size()
        source.seek(size - struct.calcsize(TAIL))
        n_bytes, n_code, self.width, mark = struct.unpack(TAIL, source.read(struct.calcsize(TAIL)))
        if mark != MARK:
            raise ValueError("not a token file")
        source.seek(n_bytes)
        self.bounds = EliasFano.from_bytes(source.read(n_code))

    def __len__(self) -> int:
        return self.bounds.n - 1

    def documents(self, first: int, count: int) -> tuple[np.ndarray, np.ndarray]:
        """The starts of documents ``first`` and after, with the last one's end, and their ids."""
        bounds = self.bounds.select(first, count + 1)
        self.source.seek(int(bounds[0]) * self.width)
        ids = np.frombuffer(self.source.read(int(bounds[-1] - bounds[0]) * self.width), f"<u{self.width}")
        return bounds, ids.astype("<u4")


def read_token_files(manifest: DataFrame, folder: str, id_col: str = "doc_id") -> DataFrame:
    """``(id, start, ids)`` of every document in the files: ids as unsigned 32-bit integers, and how many come before."""

    ship_package(manifest.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = file_system(folder)
        for row in (row for batch in batches for row in batch.to_pylist()):
            doc_ids = EliasFano.from_bytes(row["doc_ids"])
            with store.open_input_file(f"{root}/{row['file']}") as source:
                file, first = TokenFile(source), 0
                while first < len(file):
                    bounds = file.bounds.select(first, min(DOCS_AT_ONCE, len(file) - first) + 1)
                    end = first + max(1, int(np.searchsorted(bounds, bounds[0] + IDS_AT_ONCE, "right")) - 1)
                    at, ids = file.documents(first, end - first)
                    cuts = (at - at[0]).tolist()
                    yield pa.record_batch([doc_ids.select(first, end - first) + row["first_id"], at[:-1] + row["ids_before"],
                                           pa.array([ids[i:j].tobytes() for i, j in zip(cuts, cuts[1:])], pa.binary())],
                                          names=["id", "start", "ids"])
                    first = end

    # About one file a task, however small the manifest is.
    return (manifest.repartition(max(1, manifest.count()), "file").mapInArrow(read, "id long, start long, ids binary").withColumnRenamed("id", id_col))
