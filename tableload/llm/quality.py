"""Quality scores for texts: a kernel classifier over statistics of the whole text.

Random Fourier features turn a ridge regression into an approximation of one
with a Gaussian kernel.  The normal equations are summed per partition and then
by Spark, so only a matrix of fixed size reaches the driver.  Isotonic
calibration, on rows that the regression did not see, turns its output into a
probability that the text is of good quality.

Defined results: a null text counts as empty; empty texts get a score like any
other; labels that are null, or whose text is absent, are ignored.  Without any
usable label nothing speaks against a text and every score is 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LETTERS = [*range(65, 91), *range(97, 123)]
_PROSE_MARKS = [ord(c) for c in ".,;:'\"?-()"]
_SYMBOLS = [b for b in range(33, 127) if not chr(b).isalnum() and b not in _PROSE_MARKS]
STATISTICS = 13


def text_statistics(text: str) -> list[float]:
    """Length, letter case, symbols and repetition of a whole text, as ``STATISTICS`` numbers."""
    raw = text.encode("utf-8", "replace")
    words = raw.split()
    lines = raw.split(b"\n")
    bytes_seen = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    size, n = max(1, len(raw)), max(1, len(words))
    letters = max(1, int(bytes_seen[_LETTERS].sum()))
    return [
        np.log1p(len(raw)),
        np.log1p(len(words)),
        min(len(raw) / n, 50.0),
        float(bytes_seen[65:91].sum()) / letters,
        float(bytes_seen[48:58].sum()) / size,
        float(bytes_seen[_PROSE_MARKS].sum()) / n,
        min(float(bytes_seen[_SYMBOLS].sum()) / n, 5.0),
        float(bytes_seen[128:].sum()) / size,
        len(set(words)) / n,
        sum(map(eq, words, words[1:])) / n,
        1 - len(set(lines)) / len(lines),
        np.log1p(len(words) / len(lines)),
        min(float(bytes_seen[ord(".")]) / n, 1.0),
    ]


def _statistics_matrix(texts: pd.Series) -> np.ndarray:
    return np.array([text_statistics(t or "") for t in texts], float).reshape(-1, STATISTICS)


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier; ``knots`` and ``levels`` are the calibration curve."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    coefficients: np.ndarray
    knots: np.ndarray
    levels: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Random Fourier features, with a constant one in front."""
        standard = np.clip((statistics - self.mean) / self.scale, -8, 8)
        waves = np.cos(standard @ self.directions + self.phases)
        return np.column_stack([np.ones(len(waves)), waves * np.sqrt(2 / len(self.phases))])

    def raw_scores(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.coefficients

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.raw_scores(statistics), self.knots, self.levels)


def isotonic_levels(positives: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The non-decreasing rates closest to ``positives / counts`` (pool adjacent violators)."""
    blocks: list[list[float]] = []
    for good, n in zip(positives, counts):
        blocks.append([float(good), float(n), 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    return np.concatenate([np.full(int(k), good / n) for good, n, k in blocks])


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_labelled: int = 50_000,
    features: int = 256,
    kernel_width: float = 3.0,
    ridge: float = 1e-3,
    seed: int = 17,
) -> QualityModel | None:
    """Learn from the labelled texts, or return None where there are none.

    At most about ``max_labelled`` labels, picked by a hash of their id, take
    part; that bounds the joined side, which may then be broadcast.
    """
    usable = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).dropna()
    usable = usable.groupBy("id").agg(F.max("label").cast("double").alias("label"))
    share = max_labelled / max(1, usable.count())
    picked = usable.where(F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1_000_000)) < share * 1_000_000)
    statistics = F.pandas_udf(
        lambda texts: pd.Series(list(_statistics_matrix(texts))), "array<double>"
    )
    rows = (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .join(F.broadcast(picked), "id")
        .select(
            "label",
            statistics("text").alias("statistics"),
            (F.pmod(F.xxhash64("id", F.lit(seed + 1)), F.lit(4)) == 0).alias("calibrates"),
        )
        .persist()
    )
    columns = [F.col("statistics")[i] for i in range(STATISTICS)]
    moments = rows.agg(
        F.count("*"), *(F.avg(c) for c in columns), *(F.stddev_pop(c) for c in columns)
    ).first()
    if not moments[0]:
        rows.unpersist()
        return None

    rng = np.random.default_rng(seed)
    spread = np.array(moments[1 + STATISTICS :], float)
    model = QualityModel(
        mean=np.array(moments[1 : 1 + STATISTICS], float),
        scale=np.where(spread > 1e-9, spread, 1.0),
        directions=rng.normal(size=(STATISTICS, features)) / kernel_width,
        phases=rng.uniform(0, 2 * np.pi, features),
        coefficients=np.zeros(features + 1),
        knots=np.array([0.0, 1.0]),
        levels=np.array([0.0, 1.0]),
    )
    model = _with(model, coefficients=_ridge_coefficients(rows, model, ridge))
    model = _calibrated(rows, model)
    rows.unpersist()
    return model


def _with(model: QualityModel, **changes) -> QualityModel:
    return QualityModel(**{**model.__dict__, **changes})


def _ridge_coefficients(rows: DataFrame, model: QualityModel, ridge: float) -> np.ndarray:
    size = len(model.phases) + 1

    def partition_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size + 1))
        for batch in batches:
            if len(batch):
                z = model.features(np.stack(batch["statistics"]))
                total += z.T @ np.column_stack([z, batch["label"]])
        i, j = np.nonzero(total)
        yield pd.DataFrame({"i": i, "j": j, "value": total[i, j]})

    sums = (
        rows.where("NOT calibrates")
        .select("label", "statistics")
        .mapInPandas(partition_sums, "i int, j int, value double")
        .groupBy("i", "j")
        .agg(F.sum("value").alias("value"))
        .toPandas()
    )
    total = np.zeros((size, size + 1))
    total[sums["i"], sums["j"]] = sums["value"]
    penalty = ridge * max(1.0, total[0, 0]) * np.eye(size)
    penalty[0, 0] = 1e-9
    return np.linalg.solve(total[:, :size] + penalty, total[:, size])


def _calibrated(rows: DataFrame, model: QualityModel) -> QualityModel:
    """Fit the calibration curve on raw scores rounded to a thousandth, so its size is bounded."""
    raw = F.pandas_udf(
        lambda s: pd.Series(np.round(np.clip(model.raw_scores(np.stack(s)), -1, 2), 3)), "double"
    )
    held = rows.where("calibrates")
    if held.isEmpty():
        held = rows
    curve = (
        held.groupBy(raw("statistics").alias("raw"))
        .agg(F.sum("label").alias("good"), F.count("*").alias("n"))
        .orderBy("raw")
        .toPandas()
    )
    levels = isotonic_levels(curve["good"].to_numpy(), curve["n"].to_numpy())
    return _with(model, knots=curve["raw"].to_numpy(float), levels=np.clip(levels, 0, 1))


def quality_score(model: QualityModel | None, text: str | Column) -> Column:
    """The probability, from 0 to 1, that a text is of good quality."""
    if model is None:
        return F.lit(1.0)
    score = F.pandas_udf(lambda texts: pd.Series(model.scores(_statistics_matrix(texts))), "double")
    return score(text)
