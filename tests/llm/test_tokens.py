"""Token ids against the tokenizer libraries on whole texts, and exact round trips."""

import os

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer
from tokenizers.models import WordLevel
from tokenizers.pre_tokenizers import WhitespaceSplit

from llm.odd_rows import frame, rows
from reelrank.llm import bpe, jobs, token_files
from reelrank.llm.elias_fano import SAMPLE, EliasFano
from reelrank.session import new_work_dir

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no folder")


def test_byte_bpe_equals_library_and_decodes(spark):
    table = jobs.tokenizer_file("byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("whole", pat_str=jobs.SPLIT_PATTERN, mergeable_ranks=bpe._ranks(table), special_tokens={})
    for block_bytes in (1000, 1 << 24):
        found = bpe.decode(bpe.encode(frame(spark), table, jobs.SPLIT_PATTERN, block_bytes=block_bytes), table).collect()
        got = sorted((row.doc_id, np.frombuffer(row.ids, "<u4").tolist(), bytes(row.decoded).decode()) for row in found)
        assert got == sorted((row[0], library.encode_ordinary(row[1] or ""), row[1] or "") for row in rows())
    both = bpe.encode(frame(spark), table, jobs.SPLIT_PATTERN, decoded_col="bytes")
    assert sorted((row.doc_id, bytes(row.bytes).decode()) for row in both.collect()) == sorted((row[0], row[1] or "") for row in rows())
    assert bpe.encode(frame(spark, []), table, jobs.SPLIT_PATTERN).count() == 0


def test_bounded_partitions_and_memory_give_the_same_ids(spark, monkeypatch):
    table = jobs.tokenizer_file("byte_bpe_50k.tiktoken")
    ids = lambda: sorted((row.doc_id, bytes(row.ids)) for row in bpe.encode(frame(spark), table, jobs.SPLIT_PATTERN, block_bytes=1000).collect())
    want = ids()
    monkeypatch.setattr(bpe, "MOST_PARTITIONS", 3)
    monkeypatch.setattr(bpe, "WORDS_REMEMBERED", 5)
    assert ids() == want


def test_split_pattern_agrees_with_library_on_every_character():
    import regex
    table = jobs.tokenizer_file("byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("whole", pat_str=jobs.SPLIT_PATTERN, mergeable_ranks=bpe._ranks(table), special_tokens={})
    pieces = regex.compile(jobs.SPLIT_PATTERN)
    for low in range(0, 0x30000, 64):
        text = "".join(f"a{chr(c)}1" for c in range(low, low + 64) if not 0xD800 <= c < 0xE000)
        split = [i for piece in pieces.findall(text) for i in bpe._word_encoder(table).encode_ordinary(piece)]
        assert split == library.encode_ordinary(text), hex(low)


def test_token_files_round_trip(spark):
    definition = jobs.tokenizer_file("word_bpe_49k.json").decode()
    library = Tokenizer.from_str(definition)
    library.encode_special_tokens = True
    folder = new_work_dir(spark, "tokens")
    manifest = token_files.write_token_files(frame(spark), folder, definition, end_id=1)
    found = token_files.read_token_files(manifest, folder).orderBy("start").collect()
    start = 0
    for row, (doc_id, text, *_) in zip(found, sorted(rows(), key=lambda row: (row[0], row[1] or "")), strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        assert (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist()) == (doc_id, start, ids)
        start += len(ids)
    empty = token_files.write_token_files(frame(spark, []), folder, definition, end_id=1)
    assert token_files.read_token_files(empty, folder).count() == 0


def test_running_sums_over_files_go_without_document_ids(spark):
    definition = Tokenizer(WordLevel({"end": 0, "other": 1, "a": 2}, unk_token="other"))
    definition.pre_tokenizer = WhitespaceSplit()
    docs = spark.createDataFrame([(i, "a b " * (i % 5)) for i in range(400)], "doc_id long, text string")
    manifest = token_files.write_token_files(docs, new_work_dir(spark, "tokens"), definition.to_str(), end_id=0)
    assert manifest.columns == ["file", "first_id", "n_docs", "n_ids", "doc_ids", "ids_before", "docs_before"]
    n_docs = n_ids = 0
    for row in manifest.orderBy("first_id").collect():
        assert (row.docs_before, row.ids_before) == (n_docs, n_ids)
        n_docs, n_ids = n_docs + row.n_docs, n_ids + row.n_ids
    assert (n_docs, n_ids) == (400, 400 + sum(2 * (i % 5) for i in range(400)))
    plan = manifest._jdf.queryExecution().optimizedPlan().toString().splitlines()
    below = plan[next(i for i, line in enumerate(plan) if "Window [" in line) + 1]
    assert "n_ids" in below and "doc_ids" not in below


def test_elias_fano_selects_any_value():
    draw = np.random.default_rng(4)
    for n, top in ((0, 0), (1, 0), (1, 999), (5, 0), (3 * SAMPLE + 7, 50), (4000, 10**12), (2 * SAMPLE, 10**6)):
        values = np.sort(draw.integers(0, top + 1, n))
        code = EliasFano.from_bytes(EliasFano.of(values).to_bytes())
        assert code.select(0, n).tolist() == values.tolist()
        for first in draw.integers(0, n, 40) if n else []:
            count = int(draw.integers(1, n - first + 1))
            assert code.select(int(first), count).tolist() == values[first:first + count].tolist()
        with pytest.raises(IndexError):
            code.select(n, 1)
    assert len(EliasFano.of(np.arange(0, 10**6, 100)).to_bytes()) < 10**4 * 10 / 8
