"""Language identification by multinomial logistic regression on character n-grams.

A text is described by how often its pairs and triples of characters occur,
weighted down where many texts have them (TF-IDF) and hashed into a fixed
number of buckets. The weights are learned one text at a time by the
follow-the-regularised-leader rule with an elastic-net penalty, which leaves
most of them at exactly zero. A temperature fitted on texts kept aside turns
the model's outputs into honest probabilities.

Document frequencies are counted over all texts where they lie; only the
weights are learned from a bounded sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.columns import bounded_sample, stored

BUCKET_BITS = 13
BUCKETS = 1 << BUCKET_BITS
# Upper bound of texts the weights are learned from.
MAX_SAMPLE = 4_000
UNDETERMINED = "und"
# Characters hashed at a time; bounds the memory of very long texts.
CHUNK = 1 << 20


def ngram_counts(text: str) -> np.ndarray:
    """Counts of a text's character pairs and triples by bucket."""
    letters = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype="<u4")
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for start in range(0, len(letters), CHUNK):
        part = letters[start : start + CHUNK + 2]
        # Multiplicative hashing: the upper bits of the 32-bit product pick the bucket.
        pairs = part[:-1] * np.uint32(0x9E3779B1) + part[1:] * np.uint32(0x85EBCA6B)
        triples = pairs[:-1] * np.uint32(0xC2B2AE35) + part[2:] * np.uint32(0x27D4EB2F)
        for hashed in (pairs[:CHUNK], triples[:CHUNK]):
            counts += np.bincount(hashed >> np.uint32(32 - BUCKET_BITS), minlength=BUCKETS)
    return counts


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, text: str) -> np.ndarray:
        at, values = weighted(ngram_counts(text), self.idf)
        return values @ self.weights[at] + self.weights[-1]

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability."""
        if not text or not self.languages or not (text.isalpha() or any(map(str.isalpha, text))):
            return UNDETERMINED, 0.0
        p = softmax(self.logits(text) / self.temperature)
        best = int(p.argmax())
        return self.languages[best], float(p[best])


def weighted(counts: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets in use and their TF-IDF values, scaled to unit length."""
    at = np.flatnonzero(counts)
    values = np.log1p(counts[at]) * idf[at]
    return at, values / max(np.sqrt(values @ values), 1e-12)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def document_frequencies(texts: DataFrame) -> np.ndarray:
    """In how many texts of column ``text`` each bucket occurs; the last value counts the texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(BUCKETS + 1, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0):
                seen[:-1] += ngram_counts(text.as_py()) > 0
                seen[-1] += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS + 1)), pa.array(seen)], ["bucket", "n"])

    found = texts.select("text").where("text IS NOT NULL").mapInArrow(count, "bucket long, n long")
    total = np.zeros(BUCKETS + 1)
    for row in found.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row["bucket"]] = row["n"]
    return total


def follow_the_leader(
    rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, n_classes: int,
    rate: float = 0.5, l1: float = 0.02, l2: float = 0.02, passes: int = 3,
) -> np.ndarray:
    """FTRL-proximal weights of sparse rows; the last row of weights is the intercept."""
    z = np.zeros((BUCKETS + 1, n_classes))
    n = np.zeros_like(z)

    def weights(at: np.ndarray) -> np.ndarray:
        active = np.abs(z[at]) > l1
        return np.where(active, -(z[at] - np.sign(z[at]) * l1) / ((1 + np.sqrt(n[at])) / rate + l2), 0.0)

    for _ in range(passes):
        for (at, values), label in zip(rows, labels):
            at, values = np.r_[at, BUCKETS], np.r_[values, 1.0]
            w = weights(at)
            error = softmax(values @ w)
            error[label] -= 1
            gradient = values[:, None] * error
            z[at] += gradient - (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / rate * w
            n[at] += gradient**2
    return weights(np.arange(BUCKETS + 1))


def best_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature under which the labels are likeliest."""
    grid = np.geomspace(0.05, 10, 80)
    loss = [-np.log(softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in grid]
    return float(grid[int(np.argmin(loss))])


def fit_language_model(docs: DataFrame, text_col: str = "text", label_col: str = "lang", id_col: str = "doc_id", max_sample: int = MAX_SAMPLE) -> LanguageModel:
    """Learn from the documents whose text and language are known.

    Without any, the model answers ``und`` for every text.
    """
    known = docs.select(
        F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.col(label_col).alias("label")
    ).where(F.col("text").isNotNull() & F.col("label").isNotNull())
    seen = document_frequencies(known)
    idf = np.log((1 + seen[-1]) / (1 + seen[:-1])) + 1

    @F.pandas_udf("struct<at: binary, value: binary>")
    def sparse(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = [weighted(ngram_counts(t), idf) for t in texts]
            yield pd.DataFrame({"at": [a.astype("<u2").tobytes() for a, _ in rows], "value": [v.astype("<f4").tobytes() for _, v in rows]})

    sample = stored(
        bounded_sample(known, "doc_id", max_sample).select("doc_id", "label", sparse("text").alias("x")), "language_sample"
    ).select("doc_id", "label", "x.*").orderBy(F.xxhash64("doc_id")).toPandas()
    languages = sorted(sample.label.unique())
    if not languages:
        return LanguageModel([], idf, np.zeros((BUCKETS + 1, 1)))
    labels = sample.label.map({name: i for i, name in enumerate(languages)}).to_numpy()
    rows = [(np.frombuffer(a, "<u2").astype(np.int64), np.frombuffer(v, "<f4").astype(float)) for a, v in zip(sample["at"], sample.value)]
    aside = np.arange(len(rows)) % 5 == 0
    kept = np.flatnonzero(~aside) if len(rows) > 5 else np.arange(len(rows))
    weights = follow_the_leader([rows[i] for i in kept], labels[kept], len(languages))
    logits = np.array([rows[i][1] @ weights[rows[i][0]] + weights[-1] for i in np.flatnonzero(aside)])
    return LanguageModel(languages, idf, weights, best_temperature(logits, labels[aside]))


def identify_language(text: Column, model: LanguageModel) -> Column:
    """Struct (lang, score) of a text: its likeliest language and the probability.

    Null texts and texts without a letter give ``und`` and 0.
    """

    @F.pandas_udf("lang string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score"])

    return identify(text)
