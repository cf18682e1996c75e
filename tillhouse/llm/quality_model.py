"""A quality score learned from document statistics with random Fourier features.

A few statistics describe each whole text. Random cosines of them stand in
for a Gaussian kernel, so a linear fit can draw curved boundaries. The fit
needs only two sums over the labelled documents, which every task adds up on
its own. Isotonic regression on documents kept aside then maps the fitted
values to probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.columns import stored

SYMBOLS = "#*$%&|<>{}=_~^"
N_STATISTICS = 11
N_FEATURES = 160
KERNEL_WIDTH = 3.0
RIDGE = 1.0
CALIBRATION_BINS = 1000


def text_statistics(text: str | None) -> list[float]:
    """Numbers that describe a text's form, all zero if it has no words."""
    words = (text or "").split()
    if not words:
        return [0.0] * N_STATISTICS
    n, chars = len(words), sum(map(len, words))
    lines = [x for x in text.split("\n") if x and not x.isspace()]
    windows = len(set(zip(words, words[1:], words[2:])))
    return [
        np.log1p(n),
        chars / n,
        len(set(words)) / n**0.9,
        windows / max(1, n - 2),
        len(set(lines)) / max(1, len(lines)),
        np.log1p(n / max(1, len(lines))),
        np.log1p(100 * sum(map(text.count, SYMBOLS)) / chars),
        np.log1p(100 * sum(map(text.count, "0123456789")) / chars),
        np.log1p(100 * text.count("!") / chars),
        np.log1p(100 * (text.count(".") + text.count(",")) / chars),
        sum(map(str.isupper, words)) / n,
    ]


def statistics(text: Column) -> Column:
    """The statistics of a text column as an array of doubles."""

    @F.pandas_udf("array<double>")
    def describe(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([text_statistics(t) for t in texts])

    return describe(text)


@dataclass
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    # Fitted values and the share of good documents there, both ascending.
    fitted: np.ndarray
    share: np.ndarray

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return fourier_features(stats, self.mean, self.scale) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(stats), self.fitted, self.share)


def fourier_features(stats: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Cosines at random frequencies and phases, with a constant as the last column."""
    rng = np.random.default_rng(7)
    frequencies = rng.normal(size=(N_STATISTICS, N_FEATURES)) / KERNEL_WIDTH
    phases = rng.uniform(0, 2 * np.pi, N_FEATURES)
    x = np.clip((stats - mean) / scale, -8, 8)
    return np.column_stack([np.sqrt(2 / N_FEATURES) * np.cos(x @ frequencies + phases), np.ones(len(x))])


def as_matrix(column: pa.Array | pd.Series) -> np.ndarray:
    if isinstance(column, pa.Array):
        return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, N_STATISTICS)
    return np.array(column.tolist(), dtype=float).reshape(-1, N_STATISTICS)


def normal_equations(rows: DataFrame, mean: np.ndarray, scale: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of feature products and of features times labels over rows (stats, label)."""
    size = N_FEATURES + 1

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size + 1))
        for batch in batches:
            z = fourier_features(as_matrix(batch.column(0)), mean, scale)
            total += z.T @ np.column_stack([z, batch.column(1).to_numpy(zero_copy_only=False)])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"])

    cells = rows.select("stats", F.col("label").cast("double")).mapInArrow(add_up, "cell long, value double")
    total = np.zeros(size * (size + 1))
    for row in cells.groupBy("cell").agg(F.sum("value").alias("value")).collect():
        total[row["cell"]] = row["value"]
    total = total.reshape(size, size + 1)
    return total[:, :-1], total[:, -1]


def rising_means(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence nearest to ``values``: neighbours that fall are pooled."""
    pools: list[list[float]] = []
    for value, weight in zip(values, weights):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            v, w, n = pools.pop()
            u = pools[-1]
            u[0], u[1], u[2] = (u[0] * u[1] + v * w) / (u[1] + w), u[1] + w, u[2] + n
    return np.repeat([p[0] for p in pools], [int(p[2]) for p in pools])


def fit_quality_model(described: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id") -> QualityModel:
    """Learn from all labelled documents; ``described`` holds (doc_id, stats) of all documents.

    Every fourth labelled document is kept aside for the calibration. Without
    labelled documents every text scores one half.
    """
    known = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("int").alias("label")).where(F.col(label_col).isNotNull())
    rows = stored(described.join(known.dropDuplicates(["doc_id"]), "doc_id").select("doc_id", "stats", "label"), "labelled_statistics")
    moments = rows.agg(*[f(F.get("stats", F.lit(i))) for f in (F.avg, F.stddev_pop) for i in range(N_STATISTICS)]).first()
    if moments[0] is None:
        flat = np.zeros(N_STATISTICS)
        return QualityModel(flat, flat + 1, np.zeros(N_FEATURES + 1), np.zeros(1), np.full(1, 0.5))
    mean, scale = np.array(moments[:N_STATISTICS]), np.maximum(moments[N_STATISTICS:], 1e-3)
    aside = F.pmod(F.xxhash64("doc_id", F.lit("aside")), F.lit(4)) == 0
    products, targets = normal_equations(rows.where(~aside), mean, scale)
    penalty = RIDGE * np.eye(N_FEATURES + 1) / N_FEATURES
    penalty[-1, -1] = 1e-6
    model = QualityModel(mean, scale, np.linalg.solve(products + penalty, targets), np.zeros(1), np.full(1, 0.5))

    @F.pandas_udf("double")
    def raw(stats: pd.Series) -> pd.Series:
        return pd.Series(model.raw(as_matrix(stats)))

    bins = (
        rows.where(aside)
        .select(F.greatest(F.lit(-0.5), F.least(F.lit(1.5), raw("stats"))).alias("raw"), "label")
        .groupBy(F.floor(F.col("raw") * CALIBRATION_BINS / 2).alias("bin"))
        .agg(F.avg("raw").alias("raw"), F.avg("label").alias("share"), F.count(F.lit(1)).alias("n"))
        .toPandas()
        .sort_values("bin")
    )
    if len(bins):
        model.fitted, model.share = bins.raw.to_numpy(), rising_means(bins.share.to_numpy(), bins.n.to_numpy())
    return model


def quality_score(stats: Column, model: QualityModel) -> Column:
    """Probability from 0 to 1 that a document with these statistics is good."""

    @F.pandas_udf("double")
    def score(batch: pd.Series) -> pd.Series:
        return pd.Series(model.score(as_matrix(batch)))

    return score(stats)
