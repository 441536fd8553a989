"""Toxicity scores from a small convolutional text classifier.

A word's embedding is the sum of hashed vectors of the word and of its
beginnings, so unseen forms of a known stem are recognised.  Filters over one,
two and three words are pooled by their maximum over the whole text: one toxic
passage in a long document counts as much as in a short one.

Every labelled document teaches the classifier.  Tasks train on documents of
their own side by side, and after each pass Spark averages what they learned.
"""

from __future__ import annotations

import copy
import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.llm.languages import TrigramModel
from tidings.sources import storage

# Documents that call for one more task that trains, and the most such tasks; each sends its whole model after a pass.
DOCS_PER_TRAINER = 5_000
MOST_TRAINERS = 64

# Labels joined to the texts by broadcast; more are joined by a shuffle.
BROADCAST_LABELS = 1_000_000

BUCKETS = 1 << 16
DIMENSIONS = 8
FILTERS = 4  # of each width
WIDTHS = (1, 2, 3)

# Lengths of the word beginnings that are hashed beside the whole word.
STEMS = (5, 7)

EPOCHS = 6
BATCH = 32
RATE = 0.2

# Texts whose score is this close to their label teach next to nothing more, so a pass leaves the model as it is.
SETTLED = 0.01

# Part of the labelled documents that is kept apart to set thresholds.
CALIBRATION_PART = 0.2

# Languages with fewer toxic calibration documents share the common threshold.
LEAST_CALIBRATION = 10

# Score that every language's threshold is moved to.
THRESHOLD = 0.3

# Values of a model that are added up together, and the steps of a whole number they are rounded to.
BLOCK = 1 << 14
STEPS = 1 << 20

# Words one worker remembers before it starts afresh; about 400 bytes each.
MEMO_WORDS = 400_000

_WORDS = re.compile(r"[^\W\d_]+")


def words_of(text: str | None) -> list[str]:
    """Lower-cased runs of letters."""
    return _WORDS.findall((text or "").lower())


def word_buckets(words: list[str]) -> np.ndarray:
    """For each word, the buckets of the word and of its beginnings."""
    crc = zlib.crc32
    found = []
    for word in words:
        found += [crc(word.encode()), *[crc(word[:n].encode(), n) for n in STEMS]]
    return (np.array(found, dtype=np.int64) % BUCKETS).reshape(-1, 1 + len(STEMS))


@dataclass
class ToxicityModel:
    """`embeddings` by bucket; `filters[i]` has shape (WIDTHS[i], DIMENSIONS, FILTERS)."""

    embeddings: np.ndarray
    filters: list[np.ndarray]
    biases: np.ndarray
    weights: np.ndarray
    bias: np.ndarray  # one value
    thresholds: dict[str, float] = field(default_factory=dict)

    def responses(self, buckets: np.ndarray) -> np.ndarray:
        """What each word adds to each filter at each of its places."""
        vectors = self.embeddings[buckets].sum(axis=1)
        return vectors @ np.concatenate([f for stack in self.filters for f in stack], axis=1)

    def pooled(self, responses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's maximum over the text, at least 0, and the word where it starts."""
        values, places = [], []
        at = 0
        for width in WIDTHS:
            n = len(responses) - width + 1
            if n > 0:
                total = sum(responses[j : j + n, at + j * FILTERS : at + (j + 1) * FILTERS] for j in range(width))
                place = total.argmax(axis=0)
                values.append(total[place, np.arange(FILTERS)])
            else:
                place = np.full(FILTERS, -1)
                values.append(np.full(FILTERS, -np.inf))
            places.append(place)
            at += width * FILTERS
        return np.maximum(np.concatenate(values) + self.biases, 0.0), np.concatenate(places)

    def probability(self, pooled: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(pooled @ self.weights + self.bias[0], -30, 30))))

    def score(self, responses: np.ndarray) -> float:
        """Probability that the text is toxic; a text without words has that of the bias alone."""
        return self.probability(self.pooled(responses)[0] if len(responses) else np.zeros(len(self.weights)))

    def values(self) -> list[np.ndarray]:
        """The arrays that training changes."""
        return [self.embeddings, *self.filters, self.biases, self.weights, self.bias]

    def learn(self, docs: list[np.ndarray], toxic: np.ndarray, balance: np.ndarray, rate: float) -> None:
        """One step of gradient descent on the log loss; `balance` weighs clean and toxic documents."""
        steps = []
        for buckets, label in zip(docs, toxic):
            if len(buckets):
                pooled, places = self.pooled(self.responses(buckets))
                error = self.probability(pooled) - label
                if abs(error) > SETTLED:
                    steps.append((buckets, pooled, places, error * balance[int(label)] / BATCH))
        for buckets, pooled, places, error in steps:
            slopes = error * self.weights * (pooled > 0)
            self.weights -= rate * error * pooled
            self.bias -= rate * error
            self.biases -= rate * slopes
            for f in np.flatnonzero(slopes):
                stack, column = self.filters[f // FILTERS], f % FILTERS
                for j in range(len(stack)):
                    word = buckets[places[f] + j]
                    vector = self.embeddings[word].sum(axis=0)
                    self.embeddings[word] -= rate * slopes[f] * stack[j, :, column]
                    stack[j, :, column] -= rate * slopes[f] * vector


def _gathered(docs: DataFrame, length: int, work: Callable[[Iterator[pa.RecordBatch]], np.ndarray], mean: bool = False) -> np.ndarray:
    """The sum of the `length` whole numbers that `work` makes of each task's rows; or their mean over the tasks where they are not 0."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = work(batches).astype("<i4")
        parts = [found[i : i + BLOCK].tobytes() for i in range(0, length, BLOCK)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.binary())], ["block", "numbers"])

    def added(table: pa.Table) -> pa.Table:
        total, n = 0, 0
        for part in table.column("numbers"):
            numbers = np.frombuffer(part.as_py(), dtype="<i4")
            total, n = total + numbers.astype(np.int64), n + (numbers != 0)
        total = total / np.maximum(n, 1) if mean else total.astype(float)
        return pa.table({"block": table.column("block")[:1], "numbers": pa.array([total.tobytes()], pa.binary())})

    sums = docs.mapInArrow(blocks, "block int, numbers binary").groupBy("block").applyInArrow(added, "block int, numbers binary")
    found = {row.block: np.frombuffer(row.numbers) for row in sums.collect()}  # of fixed size
    return np.concatenate([found[i] for i in sorted(found)]) if found else np.zeros(length)


def _read(batch: pa.RecordBatch) -> tuple[list[np.ndarray], np.ndarray]:
    """The word buckets of a batch of documents, and whether each is toxic."""
    docs = [np.frombuffer(b.as_py(), dtype="<u2").reshape(-1, 1 + len(STEMS)) for b in batch.column("buckets")]
    return docs, batch.column("toxic").to_numpy(zero_copy_only=False).astype(bool)


def _label_counts(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """How many clean and toxic documents hold each bucket, and how many there are."""

    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros((2, BUCKETS + 1), dtype=np.int64)
        for batch in batches:
            for buckets, label in zip(*_read(batch)):
                counts[int(label), np.unique(buckets)] += 1
                counts[int(label), BUCKETS] += 1
        return counts.ravel()

    counts = _gathered(docs, 2 * (BUCKETS + 1), count).reshape(2, -1)
    return counts[:, :BUCKETS], counts[:, BUCKETS]


def _train(docs: DataFrame, seed: int) -> ToxicityModel:
    """Stochastic gradient descent in several tasks, with both labels weighing the same.

    The first dimension of the embeddings starts as the buckets' smoothed
    log-odds of toxicity, and each filter starts by adding it up.  Otherwise the
    maximum over a long text would pick words at random.
    """
    counts, totals = _label_counts(docs)
    shares = (counts + 1) / (totals[:, None] + 2)  # rare buckets stay near zero
    random = np.random.default_rng(seed)
    embeddings = random.normal(0, 0.05, (BUCKETS, DIMENSIONS)).astype(np.float32)
    embeddings[:, 0] = np.log(shares[1] / shares[0]) / (1 + len(STEMS))
    filters = [random.normal(0, 0.1, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS]
    for stack in filters:
        stack[:, 0] += 1 / len(stack)
    n_filters = FILTERS * len(WIDTHS)
    model = ToxicityModel(embeddings, filters, np.full(n_filters, -1.0), np.full(n_filters, 0.1), np.array([-2.0]))
    balance = totals.sum() / (2 * np.maximum(totals, 1))
    length = sum(v.size for v in model.values())

    for epoch in range(EPOCHS):
        rate = RATE * (1 - epoch / EPOCHS)
        shared = docs.sparkSession.sparkContext.broadcast(model)  # of fixed size

        def train(batches: Iterator[pa.RecordBatch], shared=shared, rate=rate, epoch=epoch) -> np.ndarray:
            own, random = copy.deepcopy(shared.value), np.random.default_rng((seed, epoch))
            for batch in batches:
                texts, toxic = _read(batch)
                order = random.permutation(len(texts))
                for start in range(0, len(order), BATCH):
                    chosen = order[start : start + BATCH]
                    own.learn([texts[i] for i in chosen], toxic[chosen], balance, rate)
            moved = [(after - before).ravel() for after, before in zip(own.values(), shared.value.values())]
            return np.rint(np.concatenate(moved) * STEPS)

        moved, at = _gathered(docs, length, train, mean=True) / STEPS, 0
        for value in model.values():
            value += moved[at : at + value.size].reshape(value.shape).astype(value.dtype)
            at += value.size
    return model


def _best_threshold(scores: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> float:
    """The middle of the gap that separates the labels with the fewest errors, both labels weighing the same.

    `toxic` and `clean` count the documents of each of the distinct `scores`.
    """
    order = np.argsort(scores)
    missed = np.concatenate([[0], np.cumsum(toxic[order])]) / max(toxic.sum(), 1)
    wrong = (clean.sum() - np.concatenate([[0], np.cumsum(clean[order])])) / max(clean.sum(), 1)
    ends = np.concatenate([[0.0], scores[order], [1.0]])
    least = np.flatnonzero(np.isclose(missed + wrong, (missed + wrong).min()))
    widest = least[np.argmax(ends[least + 1] - ends[least])]
    return float(np.clip((ends[widest] + ends[widest + 1]) / 2, 0.02, 0.98))


def _thresholds(docs: DataFrame, model: ToxicityModel) -> dict[str, float]:
    """The best threshold of each language with enough toxic documents, and that of all documents as ""."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # of fixed size

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [round(shared.value.score(shared.value.responses(d)), 4) for d in _read(batch)[0]]
            yield pa.RecordBatch.from_arrays([batch.column("language"), batch.column("toxic"), pa.array(scores, pa.float64())], ["language", "toxic", "score"])

    def best(table: pa.Table) -> pa.Table:
        threshold = _best_threshold(*(table.column(c).to_numpy() for c in ("score", "n_toxic", "n_clean")))
        return pa.table({"language": table.column("language")[:1], "threshold": [threshold], "n_toxic": [sum(table.column("n_toxic").to_pylist())]})

    scored = docs.select("language", "toxic", "buckets").mapInArrow(score, "language string, toxic boolean, score double")
    scored = scored.select(F.explode(F.array_distinct(F.array("language", F.lit("")))).alias("language"), "toxic", "score")
    counts = scored.groupBy("language", "score").agg(F.count_if("toxic").alias("n_toxic"), F.count_if(~F.col("toxic")).alias("n_clean"))
    found = counts.groupBy("language").applyInArrow(best, "language string, threshold double, n_toxic long").collect()  # a row for each language
    return {"": 0.5} | {r.language: r.threshold for r in found if r.n_toxic >= (LEAST_CALIBRATION if r.language else 1)}


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    language_col: str = "lang",
    label_col: str = "toxic",
    seed: int = 0,
) -> ToxicityModel:
    """Train on the whole texts of all labelled documents.

    Thresholds are set for each language on documents kept apart from
    training; the key "" holds the common one.  A document is toxic if any of
    its labels says so; null labels and ids are left out, null texts are empty.
    Without labels every score is the same.
    """
    judged = labels.groupBy(F.col(id_col).alias("id")).agg((F.max(label_col) > 0).alias("toxic")).where("id IS NOT NULL AND toxic IS NOT NULL")
    few = judged.limit(BROADCAST_LABELS + 1).count() <= BROADCAST_LABELS
    texts = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.col(language_col).cast("string"), F.lit("")).alias("language"),
        F.col(text_col).alias("text"),
    )
    known = texts.join(F.broadcast(judged) if few else judged, "id").withColumn("draw", F.xxhash64("id", F.lit(seed)))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, bytes] = {}
        for batch in batches:
            buckets = []
            for text in batch.column("text"):
                words = words_of(text.as_py())
                if len(known) > MEMO_WORDS:
                    known = {}
                new = [w for w in set(words) if w not in known]
                known.update(zip(new, map(bytes, word_buckets(new).astype("<u2"))))
                buckets.append(b"".join(map(known.__getitem__, words)))
            columns = [batch.column("toxic"), batch.column("language"), batch.column("draw"), pa.array(buckets, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["toxic", "language", "draw", "buckets"])

    read = known.select("toxic", "language", "draw", "text").mapInArrow(hashed, "toxic boolean, language string, draw long, buckets binary")
    # Dealt and put in order by the draw, so that each task trains on a mixture, and on the same one every time.
    read = storage.stored(read.repartition("draw").sortWithinPartitions("draw", "buckets"), "labelled_words")
    apart = F.pmod("draw", F.lit(1000)) < 1000 * CALIBRATION_PART
    training = read.where(~apart).select("toxic", "buckets")
    trainers = min(training.count() // DOCS_PER_TRAINER + 1, MOST_TRAINERS)
    model = _train(training.coalesce(trainers), seed)
    model.thresholds = _thresholds(read.where(apart), model)
    return model


def calibrated(score: float, threshold: float) -> float:
    """Move a score's log-odds so that `threshold` becomes `THRESHOLD`."""
    odds = score / (1 - score) * (1 - threshold) / threshold * THRESHOLD / (1 - THRESHOLD)
    return odds / (1 + odds)


class Scorer:
    """Scores whole texts in one task and remembers the words it has met."""

    def __init__(self, model: ToxicityModel):
        self.model = model
        self._forget()

    def _forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.table = np.zeros((1024, sum(WIDTHS) * FILTERS), dtype=np.float32)

    def _learn(self, words: list[str]) -> None:
        first, n = len(self.numbers), len(self.numbers) + len(words)
        if n > len(self.table):
            self.table = np.concatenate([self.table, np.zeros((max(n, 2 * len(self.table)) - len(self.table), self.table.shape[1]), np.float32)])
        self.table[first:n] = self.model.responses(word_buckets(words))
        self.numbers.update(zip(words, range(first, n)))

    def score(self, text: str | None) -> float:
        words = words_of(text)
        try:
            numbers = list(map(self.numbers.__getitem__, words))
        except KeyError:
            distinct = set(words)
            if len(self.numbers) + len(distinct) > MEMO_WORDS:
                self._forget()
            self._learn([w for w in distinct if w not in self.numbers])
            numbers = list(map(self.numbers.__getitem__, words))
        return self.model.score(self.table[numbers])


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, languages: TrigramModel | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: its id and `score`, from the whole text alone.

    A score of `THRESHOLD` or more means toxic.  `languages` finds each text's
    language, whose threshold is then used; else the common one is.  Null and
    empty texts are scored as texts without words.  Every row gives one row.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast((model, languages))  # of fixed size

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, languages = shared.value
        scorer, thresholds = Scorer(model), model.thresholds
        for batch in batches:
            scores = []
            for value in batch.column(1):
                text = value.as_py()
                language = languages.best(text) if languages else ""
                scores.append(calibrated(scorer.score(text), thresholds.get(language, thresholds[""])))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["id", "score"])

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(score, f"id {id_type}, score double").withColumnRenamed("id", id_col)
