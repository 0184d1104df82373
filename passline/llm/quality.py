"""Quality scores of texts from learned vectors of words and of the letter groups in them."""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from passline.llm.languages import held_out
from passline.llm.mixing import averages, dealt, met, summed, times
from passline.llm.words import Known

#: Hashed features; the last bucket is for a word that repeats the one before it.
BUCKETS = 1 << 18
REPEAT = BUCKETS - 1
#: Numbers in a vector.
SIZE = 8
#: Labelled documents for each task that learns.
TASK_TEXTS = 8_000
#: With up to so many usable documents for each labelled one, all of them are sent to the tasks that learn.
MOST_UNLABELLED = 10
#: Features of the texts that a task learns from at a time; each takes eight bytes.
HELD_FEATURES = 8_000_000


def subwords(word: str) -> np.ndarray:
    """Hashed features of a word: the word, and its groups of 3 and 4 characters with its edges marked."""
    marked = f"<{word}>"
    groups = [marked, *(marked[i:i + n] for n in (3, 4) for i in range(len(marked) - n + 1))]
    return np.fromiter((crc32(g.encode("utf-8", "replace")) % REPEAT for g in groups), np.int64, len(groups))


def repeats(words: list[str]) -> int:
    return sum(map(eq, words, words[1:]))


@dataclass
class QualityModel:
    """A vector for each feature and a layer from a text's mean vector to the two classes."""

    vectors: np.ndarray
    layer: np.ndarray
    bias: np.ndarray

    @classmethod
    def fresh(cls, size: int = SIZE, seed: int = 3) -> QualityModel:
        """Where all learning starts. Models that start alike can be averaged."""
        rng = np.random.default_rng(seed)
        return cls(rng.uniform(-1, 1, (BUCKETS, size)).astype(np.float32) / size, rng.normal(0, 0.5, (size, 2)), np.zeros(2))

    @classmethod
    def fitted(cls, texts: list[tuple[np.ndarray, np.ndarray]], labels: list[int], weights: np.ndarray, rate: float = 0.5, seed: int = 3) -> QualityModel:
        """Stochastic gradient descent over texts given as features and their shares. Steps shrink to nothing over the rounds.

        ``weights`` are those of the two classes. Few texts are gone through more often than many.
        """
        model, rng = cls.fresh(), np.random.default_rng(seed)
        rounds, done = min(max(30_000 // max(len(texts), 1), 3), 12), 0
        for _ in range(rounds):
            for i in rng.permutation(len(texts)):
                features, shares = texts[i]
                step = rate * (1 - done / (rounds * len(texts)))
                done += 1
                rows = model.vectors.take(features, axis=0)
                mean = shares @ rows
                output = np.exp((z := mean @ model.layer + model.bias) - z.max())
                wrong = weights[labels[i]] * (np.eye(2)[labels[i]] - output / output.sum())
                back = model.layer @ wrong
                model.layer += step * np.outer(mean, wrong)
                model.bias += 0.1 * step * wrong
                if len(features):
                    # A text's shares are small; scaled to length one, its features learn at one pace in short and long texts.
                    model.vectors[features] = rows + np.outer(shares, back * (step / np.sqrt(shares @ shares)))
        return model

    def found(self, texts: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Weights and the number of texts behind them, to be added to those of other models: vectors, then the layer, then the bias."""
        counts = np.full(BUCKETS + SIZE + 1, len(texts))
        counts[:BUCKETS] = 0
        for features, _ in texts:
            counts[features] += 1
        rest = np.zeros((SIZE + 1, SIZE))
        rest[:, :2] = np.vstack([self.layer, self.bias])
        return np.column_stack([counts, times(np.vstack([self.vectors, rest]), counts)])

    @classmethod
    def averaged(cls, sums: np.ndarray) -> QualityModel:
        """The model from the sum of what models found. Features that no text had keep the vectors they started with."""
        counts, weights = sums[:, 0], averages(sums[:, 1:], sums[:, 0])
        vectors = np.where(counts[:BUCKETS, None] > 0, weights[:BUCKETS], cls.fresh().vectors)
        return cls(vectors, weights[BUCKETS:-1, :2], weights[-1, :2])


class Scorer:
    """Scores whole texts. A word's part of the score is worked out once and kept, up to a fixed number of words."""

    def __init__(self, model: QualityModel):
        self.model = model
        self.parts = model.vectors @ (model.layer[:, 1] - model.layer[:, 0])
        self.bias = float(model.bias[1] - model.bias[0])
        self.words = Known(self._word)

    def _word(self, word: str) -> complex:
        """The sum over the word's features, and as imaginary part their number, so that one addition adds up both."""
        features = subwords(word)
        return complex(self.parts[features].sum(), len(features))

    def score(self, text: str | None) -> float:
        words = (text or "").split()
        again = repeats(words)
        total = sum(map(self.words.__getitem__, words), complex(again * self.parts[REPEAT], again))
        return float(1 / (1 + np.exp(-np.clip(total.real / max(total.imag, 1) + self.bias, -50, 50))))


def trained(docs: DataFrame, labels: DataFrame, usable: Column, id_col: str = "doc_id", text_col: str = "text",
            label_col: str = "quality") -> QualityModel:
    """Learns from all labelled documents that are ``usable``, a condition on the id column.

    Every task learns from its share of them, some thousand texts at a time, and the models are averaged: a feature's vector
    by the number of texts that had it. Both classes weigh the same, whatever their share of the texts. A rerun learns the
    same. Without labels every score is one half.
    """
    known = labels.where(usable & F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).select(id_col, F.col(label_col).cast("int").alias("label"))
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    if not sizes:
        return QualityModel(np.zeros((BUCKETS, 1)), np.zeros((1, 2)), np.zeros(2))
    weights = np.array([sum(sizes.values()) / (2 * sizes.get(label, 1)) for label in (0, 1)])

    def learn(batches):
        of_word = Known(lambda word: subwords(word).astype(np.int32).tobytes(), 200_000)
        again = np.int32(REPEAT).tobytes()
        texts, classes, held = [], [], 0
        for batch in batches:
            for text, label in zip(batch.column("text"), batch.column("label").to_pylist()):
                words = (text.as_py() or "").split()
                found = np.frombuffer(b"".join(map(of_word.__getitem__, words)) + again * repeats(words), np.int32)
                features, counts = np.unique(found, return_counts=True)
                texts.append((features, (counts / max(len(found), 1)).astype(np.float32)))
                classes.append(label)
                held += len(features)
                if held > HELD_FEATURES:
                    yield QualityModel.fitted(texts, classes, weights).found(texts)
                    texts, classes, held = [], [], 0
        if texts:
            yield QualityModel.fitted(texts, classes, weights).found(texts)

    texts = docs.where(usable & F.col(id_col).isNotNull()).select(id_col, F.col(text_col).alias("text"))
    labelled = sum(sizes.values())
    # Few labelled texts among many are found first and then dealt out. Otherwise it costs less to move every text once.
    if texts.count() > MOST_UNLABELLED * labelled:
        lessons = dealt(texts.join(known, id_col), labelled / TASK_TEXTS)
    else:
        lessons = met(texts, known, id_col, labelled / TASK_TEXTS)
    return QualityModel.averaged(summed(lessons, learn, BUCKETS + SIZE + 1, SIZE + 1))


# The scorer of the model in use, by the model's identity, which the scorer keeps alive.
_scorers: dict[int, Scorer] = {}


def quality(text: Column, model: QualityModel, spark: SparkSession) -> Column:
    """The probability (0 to 1) that a whole text is of the better class. Null and empty texts get the model's prior."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        key = id(shared.value)
        if key not in _scorers:
            _scorers.clear()
            _scorers[key] = Scorer(shared.value)
        return texts.map(_scorers[key].score).astype("float64")

    return scored(text)


def run_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones that aren't held out."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "labels"))
    scored = docs.select("doc_id", held_out().alias("held_out"), quality(F.col("text"), trained(docs, labels, ~held_out()), spark).alias("score"))
    return scored.select("*", (F.col("score") >= 0.5).cast("int").alias("predicted"))
