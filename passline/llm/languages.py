"""Languages of texts whose words may switch between them: a linear-chain conditional random field labels every word."""

from __future__ import annotations

import itertools
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from passline.llm.mixing import averages, dealt, summed, times

BUCKETS = 1 << 18
#: Words that are learned from in one go.
LESSON_WORDS = 1 << 16
#: Bytes of text for each task that learns.
TASK_BYTES = 32_000_000
#: A feature is known if it is in one of so many words of a language, or in any if there are fewer.
KNOWN_IN = 100_000
_STEP = 256


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _hashed(keys: np.ndarray, kind: int) -> np.ndarray:
    """Keys mixed down to a bucket each; every kind of feature is mixed in its own way."""
    keys = (keys ^ np.uint64(kind * 0x1B873593CC9E2D51)) * np.uint64(0x9E3779B97F4A7C15)
    keys = (keys ^ keys >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return (keys >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int32)


def word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of many words, and the place of the word that each belongs to.

    A word's features are itself (the lexicon), its beginnings and ends, and its letter pairs and triples. Anything around
    its first and last letter is ignored, and so is case. A word without a letter has no features.
    """
    codes = np.frombuffer((" ".join(words).lower() + "   ").encode("utf-32-le", "surrogatepass"), np.uint32)
    letters, ends = np.flatnonzero(_letters()[codes]), np.flatnonzero(codes == 32)[:len(words)]
    starts = np.concatenate([[0], ends[:-1] + 1])[:len(words)]
    before, until = np.searchsorted(letters, starts), np.searchsorted(letters, ends)
    worded = np.flatnonzero(until > before)
    if not len(worded):
        return np.zeros(0, np.int64), np.zeros(0, np.int32)
    first, last = letters[before[worded]], letters[until[worded] - 1]
    size, codes = last - first + 1, codes.astype(np.uint64)
    place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    at, left, owner = np.repeat(first, size) + place, np.repeat(size, size) - place, np.repeat(worded, size)

    def joined(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
        return a | b << np.uint64(21) | c << np.uint64(42)

    powers = np.cumprod(np.full(size.max(), 0x5851F42D4C957F2D, np.uint64))
    found = [(worded, _hashed(np.add.reduceat(codes[at] * powers[place], np.cumsum(size) - size), 1))]
    for kind, edge, step in ((2, first, 1), (3, last, -1)):
        a, b, c = codes[edge], codes[edge + step * (size > 1)] * (size > 1), codes[edge + 2 * step * (size > 2)] * (size > 2)
        found += [(worded, _hashed(keys, kind)) for keys in (a, joined(a, b, 0 * c), joined(a, b, c))]
    pairs, triples = at[left > 1], at[left > 2]
    found.append((owner[left > 1], _hashed(codes[pairs] | codes[pairs + 1] << np.uint64(21), 4)))
    found.append((owner[left > 2], _hashed(joined(codes[triples], codes[triples + 1], codes[triples + 2]), 5)))
    return np.concatenate([owner for owner, _ in found]), np.concatenate([keys for _, keys in found])


@dataclass
class Chain:
    """What forward-backward finds for each word: its labels' probabilities, and expected label changes in all."""

    words: np.ndarray
    changes: np.ndarray


def forward_backward(scores: np.ndarray, first: np.ndarray, transitions: np.ndarray) -> Chain:
    """Exact marginals of many chains laid end to end; ``first`` marks where each one begins.

    The line of words is cut into equal stretches that advance side by side. Each stretch is first summed up as one
    matrix from its entry to its exit; passing vectors through these gives every stretch its true start and end, however
    long a chain is.
    """
    n, labels = scores.shape
    stretches = -(-n // _STEP)
    e = np.ones((stretches * _STEP, labels))
    e[:n] = np.exp(scores - scores.max(axis=1, keepdims=True))
    e = e.reshape(stretches, _STEP, labels)
    new = np.ones(stretches * _STEP, bool)  # what fills up the last stretch tells nothing about the words before it
    new[:n] = first
    new = new.reshape(stretches, _STEP)
    t = np.exp(transitions - transitions.max())

    whole = np.repeat(np.eye(labels)[None], stretches, axis=0)
    for s in range(0 if new[:, 0].all() else _STEP):  # nothing passes between stretches if each begins a chain
        moved = (whole.reshape(-1, labels) @ t).reshape(whole.shape)
        if new[:, s].any():
            moved[new[:, s]] = whole[new[:, s]].sum(axis=2, keepdims=True)
        whole = moved * e[:, s, None]
        whole /= whole.sum(axis=(1, 2), keepdims=True)
    enter, leave = np.full((stretches, labels), 1 / labels), np.full((stretches, labels), 1 / labels)
    for b in range(1, stretches):
        enter[b] = enter[b - 1] @ whole[b - 1]
        enter[b] /= enter[b].sum()
    for b in range(stretches - 2, -1, -1):
        leave[b] = whole[b + 1] @ leave[b + 1]
        leave[b] /= leave[b].sum()

    ahead, back = np.empty_like(e), np.empty_like(e)
    for s in range(_STEP):
        moved = np.where(new[:, s, None], enter.sum(axis=1, keepdims=True), enter @ t)
        enter = moved * e[:, s]
        enter /= enter.sum(axis=1, keepdims=True)
        ahead[:, s] = enter
    for s in range(_STEP - 1, -1, -1):
        back[:, s] = leave
        seen = e[:, s] * leave
        leave = np.where(new[:, s, None], seen.sum(axis=1, keepdims=True), seen @ t.T)
        leave /= leave.sum(axis=1, keepdims=True)
    ahead, back, e = (x.reshape(-1, labels)[:n] for x in (ahead, back, e))
    words = ahead * back
    words /= words.sum(axis=1, keepdims=True)
    inner = np.flatnonzero(~first[1:]) + 1
    seen = e[inner] * back[inner]
    seen /= ((ahead[inner - 1] @ t) * seen).sum(axis=1, keepdims=True)
    return Chain(words, t * (ahead[inner - 1].T @ seen))


@dataclass
class LanguageModel:
    """Learned weights; their size depends on the number of languages only."""

    languages: list[str]
    features: np.ndarray  # hashed feature x language
    transitions: np.ndarray
    known: np.ndarray  # whether a hashed feature is usual in any language

    @classmethod
    def averaged(cls, languages: list[str], sums: np.ndarray) -> LanguageModel:
        """The model from the sum of what learners found."""
        n = len(languages)
        counts, weights = sums[:, :n], averages(sums[:, n:], sums[:, :n].sum(axis=1))
        words = counts[BUCKETS:].sum(axis=1)
        return cls(languages, weights[:BUCKETS], weights[BUCKETS:], (counts[:BUCKETS] >= np.maximum(words / KNOWN_IN, 1)).any(axis=1))

    @classmethod
    def fitted(cls, texts: list[str], languages: list[str]) -> LanguageModel:
        """Learns from a few texts of known language, without Spark."""
        names = sorted(set(languages))
        learner = Learner(len(names))
        for text, language in zip(texts, languages):
            learner.add(text, names.index(language))
        return cls.averaged(names, learner.found())


@dataclass
class Lesson:
    """Words in a line, as places in a list of distinct words, with their true labels, and the features of the distinct words."""

    line: np.ndarray
    truth: np.ndarray
    distinct: int
    owner: np.ndarray
    flat: np.ndarray


class Learner:
    """Learns from texts as they come, by gradients of the likelihood with a step per weight.

    The texts of a lesson are cut into stretches of 5 to 60 words and shuffled into one line, which shows the model
    code-switched text with a known label for every word. Memory doesn't grow with the number of texts.
    """

    def __init__(self, labels: int, least_steps: int = 25, seed: int = 5):
        self.labels, self.least_steps, self.rng = labels, least_steps, np.random.default_rng(seed)
        self.features, self.transitions = np.zeros((BUCKETS, labels)), np.zeros((labels, labels))
        self.square, self.square_t = np.full_like(self.features, 1e-8), np.full_like(self.transitions, 1e-8)
        #: Words of each label with a feature, and then of each label.
        self.counts = np.zeros((BUCKETS + labels, labels), np.int64)
        self.words: list[str] = []
        self.texts: list[tuple[int, int]] = []
        self.steps, self.lessons = 0, []

    def add(self, text: str, label: int) -> None:
        words = text.split()
        for at in range(0, len(words), LESSON_WORDS):
            part = words[at:at + LESSON_WORDS]
            self.words += part
            self.texts.append((len(part), label))
            if len(self.words) >= LESSON_WORDS:
                self._learn()

    def _learn(self) -> None:
        """Counts and learns from the words that wait, and keeps them as long as there are few."""
        place = {word: i for i, word in enumerate(dict.fromkeys(self.words))}
        owner, flat = word_features(list(place))
        line = np.fromiter(map(place.__getitem__, self.words), np.int32, len(self.words))
        lengths, labels = np.array(self.texts).T
        cut = np.zeros(len(line), bool)
        cut[np.cumsum(lengths) - lengths] = True
        cuts = np.cumsum(self.rng.integers(5, 61, len(line) // 5 + 1))
        cut[cuts[cuts < len(line)]] = True
        stretch = np.cumsum(cut) - 1
        order = np.argsort(self.rng.permutation(stretch[-1] + 1)[stretch], kind="stable")
        order = order[np.bincount(owner, minlength=len(place))[line[order]] > 0]
        self.words, self.texts = [], []
        if not len(order):
            return
        lesson = Lesson(line[order], np.repeat(labels, lengths)[order], len(place), owner, flat)
        for label in range(self.labels):
            seen = np.bincount(lesson.line[lesson.truth == label], minlength=len(place))
            self.counts[:BUCKETS, label] += np.bincount(flat, seen[owner], BUCKETS).astype(np.int64)
            self.counts[BUCKETS + label, label] += seen.sum()
        self._step(lesson)
        self.lessons = [*self.lessons, lesson] if self.steps < self.least_steps else []

    def _step(self, lesson: Lesson) -> None:
        line, truth, words, owner, flat = lesson.line, lesson.truth, lesson.distinct, lesson.owner, lesson.flat
        scores = np.stack([np.bincount(owner, self.features[flat, label], words) for label in range(self.labels)], axis=1)
        first = np.arange(len(line)) % _STEP == 0
        chain = forward_backward(scores[line], first, self.transitions)
        for label in range(self.labels):
            missing = np.bincount(line, (truth == label) - chain.words[:, label], words)
            gradient = np.bincount(flat, missing[owner], BUCKETS) - 0.1 * self.features[:, label]
            self.square[:, label] += gradient ** 2
            self.features[:, label] += 0.2 * gradient / np.sqrt(self.square[:, label])
        inner = np.flatnonzero(~first)
        changes = np.bincount(truth[inner - 1] * self.labels + truth[inner], minlength=self.labels ** 2).reshape(self.transitions.shape) - chain.changes
        self.square_t += changes ** 2
        self.transitions += 0.5 * changes / np.sqrt(self.square_t)
        self.steps += 1

    def found(self) -> np.ndarray:
        """Counts and weights, to be added to those of other learners. Few texts are learned from several times."""
        if self.words:
            self._learn()
        while self.lessons and self.steps < self.least_steps:
            for lesson in self.lessons:
                self._step(lesson)
        return np.hstack([self.counts, times(np.vstack([self.features, self.transitions]), self.counts.sum(axis=1))])


class Labeller:
    """Labels texts with a model; scores of words seen before are kept, up to a fixed number."""

    def __init__(self, model: LanguageModel, most_words: int = 600_000):
        self.model, self.most_words = model, most_words
        # A last row counts the features that are known.
        self.weights = np.vstack([model.features.T, model.known])
        self._start()

    def _start(self) -> None:
        self.rows: dict[str, int] = {}
        self.scores = np.zeros((1024, len(self.model.languages)), np.float32)
        self.worded, self.known = np.zeros(1024, bool), np.zeros(1024, bool)

    def _add(self, chunks: list[str]) -> None:
        """Scores words that were not seen before."""
        owner, flat = word_features(chunks)
        sizes = np.bincount(owner, minlength=len(chunks))
        sums = np.stack([np.bincount(owner, column[flat], len(chunks)) for column in self.weights], axis=1)
        first, end = len(self.rows), len(self.rows) + len(chunks)
        while end > len(self.scores):
            self.scores, self.worded, self.known = (np.concatenate([x, np.zeros_like(x)]) for x in (self.scores, self.worded, self.known))
        self.scores[first:end], self.worded[first:end], self.known[first:end] = sums[:, :-1], sizes > 0, 2 * sums[:, -1] > sizes
        self.rows.update(zip(chunks, range(first, end)))

    def shares(self, texts: list[str]) -> np.ndarray:
        """Each text's expected share of words in each language, and last its share of words that look like learned ones.

        A word does if most of its features are known. A text without a letter has zeros.
        """
        if len(self.rows) > self.most_words:
            self._start()
        chunks = [t.split() for t in texts]
        new = [c for c in dict.fromkeys(itertools.chain.from_iterable(chunks)) if c not in self.rows]
        for at in range(0, len(new), 5000):
            self._add(new[at:at + 5000])
        lines = [np.fromiter(map(self.rows.__getitem__, c), np.int64, len(c)) for c in chunks]
        lines = [line[self.worded[line]] for line in lines]
        sizes = np.array([len(line) for line in lines])
        out = np.zeros((len(texts), len(self.model.languages) + 1))
        if sizes.sum():
            some = sizes > 0
            starts = np.cumsum(sizes[some]) - sizes[some]
            first = np.zeros(sizes.sum(), bool)
            first[starts] = True
            line = np.concatenate(lines)
            words = forward_backward(self.scores[line].astype(np.float64), first, self.model.transitions).words
            out[some, :-1] = np.add.reduceat(words, starts, axis=0) / sizes[some, None]
            out[some, -1] = np.add.reduceat(self.known[line].astype(int), starts) / sizes[some]
        return out

    def labelled(self, texts: list[str | None]) -> list[tuple[str, float, float]]:
        """The language with the largest share, that share, and the share of words in known languages. ``und`` and zeros for texts without a letter."""
        found: list[tuple[str, float, float]] = []
        part: list[str] = []
        chars = 0
        for text in [*texts, None]:
            if part and (chars > 2_000_000 or len(found) + len(part) == len(texts)):
                for *share, known in self.shares(part).tolist() if self.model.languages else [(0.0, 0.0)] * len(part):
                    best = max(share)
                    found.append((self.model.languages[share.index(best)], min(best, 1.0), known) if best > 0 else ("und", 0.0, 0.0))
                part, chars = [], 0
            part.append(text or "")
            chars += len(part[-1])
        return found


def trained(docs: DataFrame, usable: Column, id_col: str = "doc_id", text_col: str = "text", language_col: str = "lang") -> LanguageModel:
    """Learns from the whole texts of all documents of known language that are ``usable``.

    Every task learns from its share of them. A feature's weights are averaged over the tasks by how often each saw it, so
    that a rare language is not outvoted by tasks without it. A rerun learns the same.
    """
    known = docs.where(usable & F.col(language_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(language_col).alias("lang"))
    sizes = {r.lang: r.bytes or 0 for r in known.groupBy("lang").agg(F.sum(F.octet_length("text")).alias("bytes")).collect()}
    names = sorted(sizes)
    if not names:
        return LanguageModel.fitted([], [])

    def learn(batches):
        learner, labels = Learner(len(names)), {name: n for n, name in enumerate(names)}
        for batch in batches:
            for text, language in zip(batch.column("text"), batch.column("lang").to_pylist()):
                learner.add(text.as_py(), labels[language])
        yield learner.found()

    lessons = dealt(known.where("text is not null"), sum(sizes.values()) / TASK_BYTES)
    return LanguageModel.averaged(names, summed(lessons, learn, BUCKETS + len(names), 2 * len(names)))


# The labeller of the model in use, by the model's identity, which the labeller keeps alive.
_labellers: dict[int, Labeller] = {}


def language(text: Column, model: LanguageModel, spark: SparkSession) -> Column:
    """A struct of ``lang``, ``score`` and ``known`` (0 to 1) for each whole text, by ``Labeller.labelled``."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, known double")
    def labelled(texts: pd.Series) -> pd.DataFrame:
        key = id(shared.value)
        if key not in _labellers:
            _labellers.clear()
            _labellers[key] = Labeller(shared.value)
        return pd.DataFrame(_labellers[key].labelled(texts.tolist()), columns=["lang", "score", "known"])

    return labelled(text)


def held_out(id_col: str = "doc_id") -> Column:
    """True for the third of documents that no model learns from; their ids' checksums decide."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % 3 == 1


def run_document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, and how much of its text is in it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = docs.select("doc_id", held_out().alias("held_out"), language(F.col("text"), trained(docs, ~held_out()), spark).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
