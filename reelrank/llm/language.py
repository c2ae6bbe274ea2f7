"""Language identification: the nearest of several centroids per language.

Texts become normalised TF-IDF vectors of hashed character 1- to 3-grams.
Each language's training vectors are clustered by cosine, so a language has a
centroid for each way its texts look. A text gets the language of the most
similar centroid, and is rejected when it is farther from that centroid than
its members usually are.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from reelrank.session import ship_package

FEATURES = 1 << 12
# Characters turned into grams at once, whatever a text's length.
CHARACTERS_AT_ONCE = 1 << 20


def gram_counts(text: str) -> np.ndarray:
    """How often each hashed gram of letters and word edges occurs in the whole text."""
    counts = np.zeros(FEATURES, np.int64)
    for at in range(0, len(text), CHARACTERS_AT_ONCE):
        part = text[at:at + CHARACTERS_AT_ONCE + 2].lower()
        codes = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), "<u4").copy()
        codes[(codes < 128) & ((codes < 97) | (codes > 122))] = 32
        grams = codes
        for size in (1, 2, 3):
            own = grams[:CHARACTERS_AT_ONCE]
            counts += np.bincount((own * np.uint32(2654435761) >> np.uint32(20)).astype(np.intp), minlength=FEATURES)
            if size < 3:
                grams = grams[:-1] * np.uint32(40503) + codes[size:] + np.uint32(size)
    return counts


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


@dataclass(frozen=True)
class LanguageModel:
    """Unit centroids (rows), the language of each, and the similarity below which each rejects."""

    languages: list[str]
    centroids: np.ndarray
    least: np.ndarray
    weights: np.ndarray

    def nearest(self, text: str) -> tuple[str, float, bool]:
        vector = np.log1p(gram_counts(text)) * self.weights
        similar = self.centroids @ vector / (np.linalg.norm(vector) or 1)
        best = int(similar.argmax())
        return self.languages[best], float(np.clip(similar[best], 0, 1)), bool(similar[best] >= self.least[best])


def cluster(vectors: np.ndarray, clusters: int, steps: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Unit centroids of unit vectors by cosine k-means, and each vector's similarity to its own."""
    chosen = [0]
    for _ in range(min(clusters, len(vectors)) - 1):
        chosen.append(int((vectors @ vectors[chosen].T).max(1).argmin()))
    centroids = vectors[chosen]
    for _ in range(steps):
        own = (vectors @ centroids.T).argmax(1)
        sums = np.stack([vectors[own == i].sum(0) for i in range(len(centroids))])
        norms = np.linalg.norm(sums, axis=1)
        centroids = sums[norms > 0] / norms[norms > 0, None]
    return centroids, vectors @ centroids.T


def learn(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id", rows_per_language: int = 500,
          clusters: int = 4, reject_below: float = 0.5) -> LanguageModel | None:
    """Fit a model on rows with a text and a language; None if there are none.

    About ``rows_per_language`` rows of each language are used, chosen by a
    hash of the id. A centroid rejects texts whose similarity is under
    ``reject_below`` times its members' median.
    """
    ship_package(docs.sparkSession)
    known = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"),
                        F.pmod(F.xxhash64(id_col), F.lit(1 << 20)).alias("draw")).where("lang is not null and text is not null")
    sizes = dict(known.groupBy("lang").count().collect())
    if not sizes:
        return None
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, int((1 << 20) * rows_per_language / n) + 1)])

    @F.pandas_udf("binary")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: np.log1p(gram_counts(text)).astype("<f2").tobytes())

    rows = known.where(F.col("draw") < share[F.col("lang")]).select("lang", features("text").alias("grams")).collect()
    vectors = np.stack([np.frombuffer(row.grams, "<f2") for row in rows]).astype(np.float32)
    names = np.array([row.lang for row in rows])
    weights = (1 + np.log((1 + len(vectors)) / (1 + (vectors > 0).sum(0)))).astype(np.float32)
    vectors *= weights
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    languages, centroids, least = [], [], []
    for name in sorted(set(names)):
        found, similar = cluster(vectors[names == name], clusters)
        own = similar.argmax(1)
        languages += [str(name)] * len(found)
        centroids.append(found)
        least += [reject_below * float(np.median(similar[own == i, i])) if (own == i).any() else 0.0 for i in range(len(found))]
    return LanguageModel(languages, np.concatenate(centroids), np.array(least), weights)


def identify(model: LanguageModel | None, text: Column) -> Column:
    """A struct ``(lang, score, accepted)`` for a text column.

    ``score`` is the cosine with the nearest centroid, from 0 to 1; ``accepted`` is
    false for texts too far from it. Null texts, texts without letters and, without
    a model, all texts are ``und`` with score 0 and not accepted.
    """

    @F.pandas_udf("lang string, score double, accepted boolean")
    def of_batch(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.nearest(text) if model and has_letter(text) else ("und", 0.0, False) for text in texts],
                            columns=["lang", "score", "accepted"])

    return of_batch(text)
