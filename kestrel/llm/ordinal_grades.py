"""Quality classifier: ordinal regression on graded ratings.

Ratings are ordered (harmful, poor, good), so one score per text is enough: the
shared weights of its hashed text features. Ordered thresholds on that score
give the probability of each grade (a cumulative-link model with logistic
links), and from them the expected grade and the chance of the top grade, by
which documents are selected.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.sources.tables import load

DIMENSIONS = 1 << 18
# Rated texts that the model is fitted on, picked by hash of their id.
TRAINING_TEXTS = 10_000
# Words whose features a task remembers.
REMEMBERED = 500_000
RUNS = re.compile(r"(.)\1+")
LETTERS, DIGITS = re.compile(r"[^\W\d_]+"), re.compile(r"\d+")
EDGES = ".,;:!?\"'()[]{}<>*#$%&|"


def _of_word(word: str) -> tuple[int, int]:
    """Hashes of a word without its edges and of its make-up (letters, digits and marks, case)."""
    case = "A" if word.isupper() and len(word) > 1 else "a"
    shape = RUNS.sub(r"\1+", DIGITS.sub("9", LETTERS.sub(case, word)))
    return zlib.crc32(word.strip(EDGES).lower().encode("utf-8", "replace")) % DIMENSIONS, zlib.crc32(f"shape {shape[:12]}".encode("utf-8", "replace")) % DIMENSIONS


def text_features(text: str | None, memory: dict | None = None) -> np.ndarray:
    """Distinct hashed features of a whole text: words, their make-up, and how
    often neighbouring words repeat. Empty for a text without words."""
    memory = {} if memory is None else memory
    words = (text or "").split()
    if len(memory) > REMEMBERED:
        memory.clear()
    found = set()
    for w in set(words):
        pair = memory.get(w)
        if pair is None:
            pair = memory[w] = _of_word(w)
        found.update(pair)
    if words:
        again = sum(map(str.__eq__, words, words[1:]))
        found.add(zlib.crc32(f"again {min(9, 20 * again // len(words))}".encode()) % DIMENSIONS)
        found.add(zlib.crc32(f"fresh {10 * len(set(words)) // len(words) if len(words) < 200 else 'long'}".encode()) % DIMENSIONS)
    return np.fromiter(found, np.int32, len(found))


class GradeModel:
    """Weights of the features and thresholds between the grades 0, 1, ..."""

    def __init__(self, weights: np.ndarray, thresholds: np.ndarray):
        self.weights, self.thresholds = weights, thresholds

    def chances(self, scores: np.ndarray) -> np.ndarray:
        """``[text, k]``: probability of a grade above k."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -30, 30)))


def fit(features: list[np.ndarray], grades: np.ndarray, rounds: int = 500, sparsity: float = 2e-4, rate: float = 0.1) -> GradeModel:
    """Maximum likelihood with a penalty that sets the weights of chance
    features to zero, so long texts don't collect noise. Rare grades count as
    much as frequent ones. Thresholds stay in order, as gaps above the first."""
    top = max(int(grades.max(initial=0)), 1)
    weights, first, gaps = np.zeros(DIMENSIONS), np.zeros(1), np.zeros(top - 1)
    if not len(grades):
        return GradeModel(weights, np.arange(top, dtype=float))
    at = np.concatenate(features).astype(np.int64) if features else np.empty(0, np.int64)
    row = np.repeat(np.arange(len(features)), [len(f) for f in features])
    share = np.bincount(grades, minlength=top + 1)
    importance = (1 / np.sqrt(share[grades])) / (1 / np.sqrt(share[grades])).sum()
    power, edge_power = np.full(DIMENSIONS, 1e-8), np.full(top, 1e-8)
    for done in range(rounds):
        pace = rate * (1 - done / rounds)  # smaller and smaller steps, so that it settles
        thresholds = np.concatenate([first, first + np.cumsum(np.exp(gaps))])
        score = np.bincount(row, weights[at], len(features))
        above = np.column_stack([np.ones(len(grades)), 1 / (1 + np.exp(np.clip(thresholds - score[:, None], -30, 30))), np.zeros(len(grades))])
        upper, lower = above[np.arange(len(grades)), grades], above[np.arange(len(grades)), grades + 1]
        # Derivatives of log(upper - lower), the likelihood of the given grade.
        chance = np.maximum(upper - lower, 1e-9)
        rise, fall = upper * (1 - upper) / chance * importance, lower * (1 - lower) / chance * importance
        slope = np.bincount(at, (fall - rise)[row], DIMENSIONS)
        edges = np.array([rise[grades == k + 1].sum() - fall[grades == k].sum() for k in range(top)])
        power, edge_power = 0.95 * power + 0.05 * slope**2, 0.95 * edge_power + 0.05 * edges**2
        step = pace / (np.sqrt(power) + 1e-3)
        weights -= step * slope
        weights = np.sign(weights) * np.maximum(np.abs(weights) - step * sparsity, 0)
        move = pace * edges / (np.sqrt(edge_power) + 1e-3)
        first -= 0.3 * move.sum()
        gaps = np.clip(gaps - 0.3 * np.cumsum(move[::-1])[::-1][1:], -5, 5)
    return GradeModel(weights, np.concatenate([first, first + np.cumsum(np.exp(gaps))]))


def fit_on(rated: DataFrame, text_col: str = "text", grade_col: str = "grade", id_col: str = "doc_id", training_texts: int = TRAINING_TEXTS) -> GradeModel:
    """Model from at most ``training_texts`` rated rows; rows without text or grade are left out."""

    @F.pandas_udf("array<int>")
    def features(texts: pd.Series) -> pd.Series:
        memory: dict = {}
        return texts.map(lambda t: text_features(t, memory))

    known = rated.filter(F.col(f"`{text_col}`").isNotNull() & F.col(f"`{grade_col}`").isNotNull())
    sample = known.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"), F.col(f"`{grade_col}`").cast("int").alias("grade"))
    rows = sample.orderBy(F.xxhash64("id"), "id").limit(training_texts).select("grade", features("text").alias("features")).toArrow()
    lists = rows["features"].combine_chunks()
    flat, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
    return fit([flat[a:b] for a, b in zip(ends, ends[1:])], rows["grade"].to_numpy().astype(np.int64))


def graded(docs: DataFrame, model: GradeModel, text_col: str = "text", least: float = 0.5) -> DataFrame:
    """``docs`` with a column ``grading``: ``expected_grade``, ``top_chance``
    (probability of the top grade) and ``kept`` (at least ``least``). A text
    without words is graded by the thresholds alone."""

    @F.pandas_udf("expected_grade double, top_chance double, kept boolean")
    def grade(texts: pd.Series) -> pd.DataFrame:
        memory: dict = {}
        above = model.chances(np.array([model.weights[text_features(t, memory)].sum() for t in texts]).reshape(-1))
        return pd.DataFrame({"expected_grade": above.sum(axis=1), "top_chance": above[:, -1], "kept": above[:, -1] >= least})

    return docs.withColumn("grading", grade(F.col(f"`{text_col}`")))


def rating(quality: Column, toxic: Column) -> Column:
    """Harmful 0, poor 1, good 2; null if either judgement is missing."""
    return F.when(toxic == 1, 0).when((toxic == 0) & quality.isNotNull(), quality + 1)


def graded_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected grade and selection of every document."""
    docs, labels = load(spark, tables_dir, "documents").select("doc_id", "text"), load(spark, tables_dir, "labels")
    grades = labels.groupBy("doc_id").agg(F.min(rating(F.col("quality"), F.col("toxic"))).alias("grade")).filter("grade is not null")
    sample = grades.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_TEXTS)
    return graded(docs, fit_on(docs.join(F.broadcast(sample), "doc_id"))).select("doc_id", "grading.*")
