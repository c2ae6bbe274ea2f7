"""From raw documents to token ids: a pipeline that prepares a corpus for training a language model.

:data:`STAGES` lists the steps in order. Each takes ``(spark, docs, folder)``,
where ``docs`` is what the step before it kept and ``folder`` holds the other
tables. All but the last return the columns of ``docs``. :func:`run` writes what each
step returns and reads it for the next one, so a lost executor never costs
more than the step at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from reelrank.llm import bpe, decontaminate, jobs, quality, simhash, suffix_dedup
from reelrank.llm.tables import read
from reelrank.session import written


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose quality score is 0.3 or more."""
    model = quality.learn(docs, read(spark, folder, "labels"))
    scored = quality.score_quality(docs.select("text", F.struct("*").alias("document")), model, "text", "document")
    return scored.where("score >= 0.3").select("document.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates; of rows that repeat it, one."""
    groups = simhash.near_duplicates(docs, shingle_words=4, max_bits=4).select("doc_id", "component_id")
    groups = written(groups.groupBy("doc_id", "component_id").count().where("count > 1 or doc_id <> component_id"), "near-duplicates")
    kept = docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti")
    repeated = groups.where("count > 1 and doc_id = component_id").select("doc_id")
    if not repeated.isEmpty():
        once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
        kept = kept.join(repeated, "doc_id", "left_anti").unionByName(once)
    return kept.select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages of 100 bytes or more that occur earlier; those of which nothing is left go."""
    # The other columns travel as one, so that none can clash with what the operation returns.
    others = F.struct("doc_id", *[F.col(name) for name in docs.columns if name not in ("doc_id", "text")]).alias("document")
    cut = suffix_dedup.remove_repeated_passages(docs.select("doc_id", "text", others), 100, "doc_id", "text", "document", whole_characters=True)
    text = F.col("kept").cast("string")
    new = {"text": text} | ({"n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {})
    return (cut.where("n_removed = 0 or n_removed < n_bytes")
            .select(*[new.get(name, F.col("document")[name]).alias(name) for name in docs.columns]))


def keep_benchmark_out(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    leaks = decontaminate.benchmark_passages(docs, read(spark, folder, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def to_token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's byte-level BPE ids, as unsigned 32-bit integers, and the text that they decode to."""
    ranks = jobs.tokenizer_file("byte_bpe_50k.tiktoken")
    tokens = bpe.encode(docs, ranks, jobs.SPLIT_PATTERN, decoded_col="decoded")
    return tokens.select("doc_id", "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("quality", keep_good_texts),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark", keep_benchmark_out),
    ("token ids", to_token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The token ids of the corpus in ``folder``."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
