"""Quality grades of texts by ordinal cumulative-link regression.

P(grade > k) = sigmoid(w . x - t_k) with one weight vector over hashed words and
ordered thresholds t_1 < t_2 < ... for graded ratings.  x marks the hashed words a text has.
Two models are fitted on the halves of a bounded sample, and every whole text is
graded by the one that has not seen it, so wrong ratings are not learnt by heart.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.running import unit_random
from shelfmark.llm.textbytes import small_batches, text_data, text_slices, word_hashes
from shelfmark.session import materialize

WORD_BITS = 18


class GradeModel(NamedTuple):
    weights: np.ndarray
    thresholds: np.ndarray


def word_marks(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct hashed words of each text."""
    hashes, bounds = word_hashes(*text_data(texts))
    codes = (hashes >> np.uint64(64 - WORD_BITS)).astype(np.int32)
    for first, last in zip(bounds[:-1], bounds[1:]):
        yield np.unique(codes[first:last])


def _marks(text: str) -> Column:
    @F.arrow_udf("array<int>")
    def mark(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in arrays:
            parts = text_slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text")
            yield pa.array([m for part in parts for m in word_marks(part.column(0))], pa.list_(pa.int32()))

    return mark(text)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_ordinal(marks: list[np.ndarray], grades: np.ndarray, levels: int, penalty: float = 1e-3,
                least_texts: int = 8, steps: int = 150) -> GradeModel:
    """Maximise the penalised likelihood with Adam.  Grades are 0 to ``levels`` - 1.

    Hashed words of fewer than ``least_texts`` texts get no weight.
    """
    sizes, codes = np.array([len(m) for m in marks]), np.concatenate([*marks, np.zeros(0, np.int32)])
    rows = np.repeat(np.arange(len(marks)), sizes)
    seen = np.bincount(codes, minlength=1 << WORD_BITS) >= least_texts
    used = seen[codes]
    rows, codes = rows[used], codes[used]
    index = np.cumsum(seen) - 1
    columns, words = index[codes], int(seen.sum())
    above = (grades[:, None] > np.arange(levels - 1)).mean(axis=0).clip(1e-3, 1 - 1e-3)
    point = np.concatenate([np.zeros(words), np.minimum.accumulate(np.log(above / (1 - above))) * -1])
    first, second = np.zeros_like(point), np.zeros_like(point)
    for step in range(1, steps + 1):
        line = np.bincount(rows, point[columns], len(marks))
        edges = np.concatenate([[-np.inf], point[words:], [np.inf]])
        low, high = _sigmoid(line - edges[grades]), _sigmoid(line - edges[grades + 1])  # P(grade >= g), P(grade > g)
        chance = np.maximum(low - high, 1e-9)
        from_low, from_high = low * (1 - low) / chance, high * (1 - high) / chance
        slope = np.empty_like(point)
        slope[:words] = np.bincount(columns, (from_high - from_low)[rows], words) / len(marks) + penalty * point[:words]
        for k in range(levels - 1):
            slope[words + k] = (from_low[grades == k + 1].sum() - from_high[grades == k].sum()) / len(marks)
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        point -= 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        point[words:] = np.maximum.accumulate(point[words:] + 1e-6 * np.arange(levels - 1))
    weights = np.zeros(1 << WORD_BITS, np.float32)
    weights[seen] = point[:words]
    return GradeModel(weights, point[words:])


def _half(text: str | Column) -> Column:
    """0 or 1; equal texts share a half."""
    return F.coalesce(F.pmod(F.xxhash64(F.lit(43), text), F.lit(2)), F.lit(0)).cast("int")


def fit_grades(documents: DataFrame, ratings: DataFrame, levels: int, sample_rows: int = 10_000,
               sample_bytes: int = 64 << 20) -> list[GradeModel]:
    """Fit on a sample of the rated texts, drawn by hash: about ``sample_rows`` texts or ``sample_bytes``, whichever is less.

    ``documents`` has ``doc_id`` and ``text``, ``ratings`` has ``doc_id`` and ``grade`` (0 to ``levels`` - 1).
    Returns a model for each half of the texts, learnt from the other half.  Rows
    without text or grade are skipped, and copies of a text count once, with their
    most frequent grade.  Without any rated row all texts get the
    middle of the scale.

    Texts meet their ratings as hashes; only the words of drawn texts leave their tasks.
    """
    small_batches(documents.sparkSession)
    texts = documents.select("doc_id", "text", unit_random(41, "text").alias("order")).filter("text IS NOT NULL")
    rated = materialize(texts.select("doc_id", "order", F.octet_length("text").alias("n_bytes"))
                        .join(ratings.select("doc_id", F.col("grade").cast("int").alias("grade")).filter("grade IS NOT NULL"), "doc_id")
                        .groupBy("order").agg(F.min("doc_id").alias("doc_id"), F.first("n_bytes").alias("n_bytes"), F.mode("grade", True).alias("grade")),
                        "rated")
    n_texts, n_bytes = rated.agg(F.count("*"), F.sum("n_bytes")).first()
    share = min(sample_rows / max(1, n_texts), sample_bytes / max(1, n_bytes or 0))
    drawn = rated.filter(F.col("order") < share).select("doc_id", "order", "grade")
    sample = (texts.join(F.broadcast(drawn), ["doc_id", "order"])  # no more rows than are drawn
              .select("grade", "order", _half("text").alias("half"), _marks("text").alias("marks"))
              .dropDuplicates(["order"]).toPandas().sort_values("order"))
    models = []
    for half in (0, 1):
        rows = sample[sample["half"] != half]
        models.append(fit_ordinal(list(rows["marks"]), rows["grade"].to_numpy(np.int64), levels) if len(rows) else
                      GradeModel(np.zeros(1 << WORD_BITS, np.float32), np.linspace(-1, 1, levels - 1)))
    return models


def grade_texts(text: str | Column, models: list[GradeModel]) -> Column:
    """A struct for each text: ``expected`` grade and ``above``, the chance of exceeding each grade but the last.

    Null and empty texts have no words and get what the thresholds alone say.
    """
    weights, thresholds = (np.stack(x) for x in zip(*models))

    @F.arrow_udf("expected double, above array<double>")
    def grade(arrays: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, halves in arrays:
            halves = halves.to_numpy()
            parts = text_slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text")
            marks = (m for part in parts for m in word_marks(part.column(0)))
            lines = [weights[half, m].sum(dtype=np.float64) for half, m in zip(halves, marks)]
            above = _sigmoid(np.array(lines).reshape(-1, 1) - thresholds[halves])
            yield pa.StructArray.from_arrays(
                [pa.array(above.sum(axis=1)), pa.array(list(above), pa.list_(pa.float64()))], ["expected", "above"])

    return grade(text, _half(text))
