"""Language identification by the nearest of several centroids for each language.

A text's vector counts its character pairs and triples, hashed into a fixed number
of places, dampened, weighted by inverse document frequency and normalised. A
language has several clustered centroids, as prose, lists and headlines differ.
The centroid of largest cosine names the language; a text that is far from all of
them is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakemart.llm.memo import used_by
from lakemart.llm.shipping import ship_package

#: Bits of a place in the vectors.
PLACES = 13
#: Labelled texts of each language that the centroids are fitted on, at most.
SAMPLE_PER_LANGUAGE = 300
CENTROIDS_PER_LANGUAGE = 3
#: A text is rejected if its cosine is below this share of what nearly all training texts of that centroid reach ...
REJECTION_SHARE = 0.5
#: ... and less for a short text, whose vector says little: half of it for one of so many characters.
HALF_CHARS = 200
UNKNOWN = "und"

_LETTER = regex.compile(r"\p{L}")
#: ASCII letters as they are, all other ASCII as a gap.
_ASCII = np.array([i if chr(i).isalpha() else 0 for i in range(128)], np.uint32)


def counts(text: str) -> np.ndarray:
    """How often each place occurs in the whole text."""
    code = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    code = np.where(code < 128, _ASCII[code & 127], code)
    pairs = code[:-1] * np.uint32(0x9E3779B1) + code[1:] * np.uint32(0x85EBCA77)
    triples = pairs[:-1] * np.uint32(0xC2B2AE3D) + code[2:] * np.uint32(0x27D4EB2F)
    shift = np.uint32(32 - PLACES)
    return (np.bincount(pairs >> shift, minlength=1 << PLACES)
            + np.bincount(triples >> shift, minlength=1 << PLACES))


@dataclass
class LanguageModel:
    weights: np.ndarray  # inverse document frequency by place
    centroids: np.ndarray  # one row each, of length 1
    languages: list[str]  # of the centroids
    least: np.ndarray  # cosine under which a centroid rejects a text

    def vector(self, text: str) -> np.ndarray:
        vector = np.sqrt(counts(text)) * self.weights
        return vector / (np.linalg.norm(vector) or 1)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """The language, the cosine to its centroid and whether the text is rejected."""
        if not text or not _LETTER.search(text) or not self.languages:
            return UNKNOWN, 0.0, True
        cosines = self.centroids @ self.vector(text)
        best = int(cosines.argmax())
        score = float(min(1.0, max(0.0, cosines[best])))
        return self.languages[best], score, bool(score < self.least[best] * len(text) / (len(text) + HALF_CHARS))


def fit_centroids(texts: list[str], languages: list[str]) -> LanguageModel:
    """Cluster each language's vectors by cosine, from centres that lie far apart."""
    if not texts:
        return LanguageModel(np.ones(1 << PLACES), np.zeros((0, 1 << PLACES)), [], np.zeros(0))
    tf = np.sqrt(np.array([counts(text) for text in texts], np.float64))
    weights = np.log((1 + len(texts)) / (1 + (tf > 0).sum(0))) + 1
    vectors = tf * weights
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
    centroids, names, least = [], [], []
    labels = np.array(languages, object)
    for language in sorted(set(languages)):
        own = vectors[labels == language]
        centres = own.mean(0, keepdims=True)
        while len(centres) < min(CENTROIDS_PER_LANGUAGE, len(own)):
            centres = np.vstack([centres, own[(own @ centres.T).max(1).argmin()]])
        for _ in range(20):
            nearest = (own @ centres.T).argmax(1)
            centres = np.array([own[nearest == i].mean(0) if (nearest == i).any() else c for i, c in enumerate(centres)])
            centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)
        cosines = own @ centres.T
        usual = np.quantile(cosines.max(1), 0.01)
        for centre in centres:
            centroids.append(centre)
            names.append(language)
            least.append(REJECTION_SHARE * usual)
    return LanguageModel(weights, np.array(centroids), names, np.array(least))


def fit(labelled: DataFrame, sample: int = SAMPLE_PER_LANGUAGE, text: str = "text",
        language: str = "lang", key: str = "doc_id") -> LanguageModel:
    """Fit on at most ``sample`` texts of each language, picked by a hash of the key.

    Rows without text or language are left out. Only the sample reaches the driver.
    """
    usable = labelled.where(F.col(f"`{text}`").isNotNull() & F.col(f"`{language}`").isNotNull())
    order = Window.partitionBy("language").orderBy(F.xxhash64("key"), "key")
    picked = (usable.select(F.col(f"`{language}`").alias("language"), F.col(f"`{key}`").alias("key"))
              .withColumn("place", F.row_number().over(order)).where(F.col("place") <= sample))
    rows = (usable.select(F.col(f"`{key}`").alias("key"), F.col(f"`{language}`").alias("language"),
                          F.col(f"`{text}`").alias("text"))
            # at most ``sample`` keys of each language
            .join(F.broadcast(picked.select("key", "language").distinct()), ["key", "language"], "left_semi")
            .orderBy("language", "key", "text").collect())
    return fit_centroids([x["text"] for x in rows], [x["language"] for x in rows])


def with_language(docs: DataFrame, model: LanguageModel, text: str = "text", prefix: str = "lang_") -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` (cosine, 0 to 1) and ``lang_rejected`` to every row.

    A text that is null or has no letter is ``und`` with score 0 and rejected.
    Columns that have these names already are replaced.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("pred string, score double, rejected boolean")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        used_by("language")
        for texts in batches:
            yield pd.DataFrame([shared.value.predict(x) for x in texts], columns=["pred", "score", "rejected"])

    found = docs.withColumn("_language", predict(F.col(f"`{text}`").cast("string")))
    return found.withColumns({prefix + x: F.col(f"_language.{x}") for x in ("pred", "score", "rejected")}).drop("_language")
