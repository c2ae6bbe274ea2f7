"""The operations of this subpackage applied to the tables of a data folder.

Every job takes ``(spark, folder)`` and returns one row per document, page or
answer.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from reelrank.llm import bpe, decontaminate, language, licenses, mixing, page_text, quality, simhash, suffix_dedup, token_files, top_k
from reelrank.llm.tables import read
from reelrank.session import new_work_dir

# How the byte-level vocabularies split a text before merging: English contractions,
# then letters, numbers and other signs with a space before them, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file of ``folder``, by default the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 most similar vectors, by inner product in 64ths, for every 20th vector id."""
    vectors = read(spark, folder, "embeddings")
    vectors = vectors.withColumn("weights", top_k.integer_weights(F.col("embedding"), 64))
    return top_k.top_k(vectors, F.col("vec_id") % 20 == 0, k=20)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and its component of near-duplicates."""
    return simhash.near_duplicates(read(spark, folder, "documents"), shingle_words=4, max_bits=4)


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's byte-level BPE ids and of the bytes that they decode to."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    tokens = bpe.encode(read(spark, folder, "documents"), ranks, SPLIT_PATTERN, decoded_col="decoded")
    return tokens.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                         F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to files, read them back and return their places and checksums."""
    target = new_work_dir(spark, "token-files")
    manifest = token_files.write_token_files(read(spark, folder, "documents"), target,
                                             tokenizer_file("word_bpe_49k.json").decode(), end_id=1)
    return (token_files.read_token_files(manifest, target)
            .select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")))


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document without the 100-byte strings that occur earlier, as counts and a digest."""
    kept = suffix_dedup.remove_repeated_passages(read(spark, folder, "documents"), min_bytes=100)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document; a quarter of them, by a checksum of the id, are kept out of training."""
    docs = read(spark, folder, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    model = language.learn(docs.where("not held_out"))
    return (docs.select("doc_id", "held_out", language.identify(model, F.col("text")).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of each document; a fifth of the labels, by a checksum of the id, are kept out of training."""
    docs = read(spark, folder, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
    labels = read(spark, folder, "labels").where(F.crc32(F.col("doc_id").cast("string")) % 5 != 0)
    scored = quality.score_quality(docs, quality.learn(docs, labels), "text", "doc_id", "held_out")
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    pages = page_text.main_text(read(spark, folder, "pages"), page_text.learn(spark), "html", "page_id", "url")
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that documents state."""
    return licenses.find_licenses(read(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, and which."""
    return decontaminate.benchmark_passages(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix takes of each document when sources weigh 5, 2, 1 and so on, and scraps of under 100 words count less."""
    liked = F.least(F.col("size"), F.lit(100)) / 100
    return mixing.mix(read(spark, folder, "documents"), weights=[5, 2, 1], most_times=3, preference=liked)
