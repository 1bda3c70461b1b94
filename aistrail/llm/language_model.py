"""Score texts with a log-bilinear language model.

Every word seen often enough has vectors of its own, up to a number that keeps the model in a task's memory; rarer words
share one symbol, and the end of a text has its own.  The model predicts the next symbol from the two before it, in two levels:
first its class, then the symbol within the class.  A rare word has its share of the rare words' corpus counts.  All
parts are normalised, so scores are true log-probabilities.  Training is noise-contrastive estimation over all training
texts: tasks learn from their own texts at the same time, and their changes are averaged after every round.

Texts are never shuffled.  Tasks send word counts, changes to the model, and the rare words of each text, whose counts are
looked up by a join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aistrail.config import brief_shuffles
from aistrail.llm.text import documents, small_batches
from aistrail.sources.tables import stored

SMOOTHING = 0.1
LEAST_COUNT, MOST_WORDS = 10, 200_000
RARE, END = 0, 1
SIZE, NOISE, BATCH, RATE = 16, 32, 512, 0.1
ROUNDS, MOST_PASSES, FEW_TOKENS, TASK_TOKENS = 4, 8, 4_000_000, 6_000_000
SCORED_TOKENS, COUNTED_WORDS = 500_000, 300_000
SENT_ROWS = 4096


def words_of(text: str | None) -> list[bytes]:
    """The words of a text between white space, with A to Z in lower case."""
    return (text or "").encode("utf-8", "replace").lower().split()


def path_of(words: list[bytes], numbers: dict[bytes, int]) -> np.ndarray:
    """The symbols of a text's words."""
    return np.fromiter(map(numbers.get, words, repeat(RARE)), np.int32, len(words))


class WordModel:
    """Vectors of all symbols, which are numbered by falling count after ``RARE`` and ``END``.

    ``counts`` says how often each symbol occurs in training.  Neighbours in number form classes, about as many as each
    has members.  ``weights`` stacks the vectors of symbols and of classes as predictions, those of symbols as context,
    and the weights of the two places before a word; the last column holds the biases.
    """

    def __init__(self, counts: np.ndarray, seed: int = 7):
        self.symbols = len(counts)
        self.width = int(np.ceil(np.sqrt(self.symbols)))
        share = (counts + 1.0) / (counts + 1.0).sum()
        self.shares = share, np.add.reduceat(share, np.arange(0, self.symbols, self.width))
        self.context = self.symbols + len(self.shares[1])
        rows = self.context + self.symbols + 2
        self.weights = np.random.default_rng(seed).normal(0, 0.1, (rows, SIZE + 1)).astype(np.float32)
        self.weights[: self.context, -1] = np.log(np.concatenate(self.shares))
        self.weights[-2:] = 1

    def predicted(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The vectors that two symbols lead to; their last column is 1, for the bias."""
        context = self.weights[self.context :]
        vectors = context.take(first, axis=0) * self.weights[-2]
        vectors += context.take(second, axis=0) * self.weights[-1]
        vectors[:, -1] = 1
        return vectors

    def learn(self, first: np.ndarray, second: np.ndarray, target: np.ndarray, rate: float, seed: int) -> np.ndarray:
        """Go once over all places in random order; gives how much each row of ``weights`` was trained.

        Equal places are learned together, weighted by their number.  Training tells the symbol and the class that follow from noise drawn by frequency, and never sums over all.
        """
        rng = np.random.default_rng(seed)
        squares = np.ones_like(self.weights)
        places = first.astype(np.int64)  # one number a place, since separate ones for all of them take much memory
        for symbols in (second, target):
            places *= self.symbols
            places += symbols
        places.sort()
        starts = np.flatnonzero(np.concatenate(([True], places[1:] != places[:-1])))
        times = np.diff(starts, append=len(places)).astype(np.float32)
        places = places[starts]
        del starts

        def descend(rows: np.ndarray, slopes: np.ndarray) -> None:
            order = np.argsort(rows, kind="stable")
            rows = rows.take(order)
            starts = np.flatnonzero(np.concatenate(([True], rows[1:] != rows[:-1])))
            rows, slopes = rows.take(starts), np.add.reduceat(slopes.take(order, axis=0), starts)
            seen = squares.take(rows, axis=0) + slopes**2
            squares[rows] = seen
            self.weights[rows] = self.weights.take(rows, axis=0) - rate * slopes / np.sqrt(seen)

        levels = []
        for start, width, share in zip((0, self.symbols), (1, self.width), self.shares):
            levels.append((start, width, np.cumsum(share), np.log(NOISE * share).astype(np.float32)))
        order = rng.permutation(len(places))
        for start in range(0, len(order), BATCH):
            at = order[start : start + BATCH]
            pairs, target = np.divmod(places.take(at), self.symbols)
            left, right = np.divmod(pairs, self.symbols)
            weight = times.take(at)
            vectors, back = self.predicted(left, right), 0
            changes = []
            for offset, width, by_share, expected in levels:
                seen = target // width
                noise = np.searchsorted(by_share, rng.random(NOISE)).clip(max=len(by_share) - 1)
                of_seen, of_noise = self.weights.take(offset + seen, axis=0), self.weights.take(offset + noise, axis=0)
                miss = -weight / (1 + np.exp(np.einsum("ij,ij->i", vectors, of_seen) - expected[seen]))
                false = weight[:, None] / (1 + np.exp(expected[noise] - vectors @ of_noise.T))
                back = back + miss[:, None] * of_seen + false @ of_noise
                changes.append((offset + np.concatenate((seen, noise)), np.concatenate((miss[:, None] * vectors, false.T @ vectors))))
            back[:, -1] = 0
            context = self.weights[self.context :]
            both = np.stack([np.einsum("ij,ij->j", back, context.take(side, axis=0)) for side in (left, right)])
            changes.append((self.context + np.concatenate((left, right)), np.concatenate((back * self.weights[-2], back * self.weights[-1]))))
            changes.append((len(self.weights) - 2 + np.arange(2), both))
            descend(*map(np.concatenate, zip(*changes)))  # no two of these changes share a row
        return squares.sum(axis=1) - squares.shape[1]

    def log_probabilities(self, first: np.ndarray, second: np.ndarray, target: np.ndarray) -> np.ndarray:
        """The natural log-probability of every target after its two symbols."""
        pairs, pair = np.unique(first.astype(np.int64) * self.symbols + second, return_inverse=True)
        vectors, number = self.predicted(*np.divmod(pairs, self.symbols)), target // self.width
        classes = self.weights[self.symbols : self.context]
        found = -log_totals(vectors, classes)[pair].astype(np.float64)
        order = np.argsort(number.astype(np.int64) * len(pairs) + pair)  # by class, then by what comes before
        ends = np.searchsorted(number[order], np.arange(len(classes) + 1))
        for class_, (start, end) in enumerate(zip(ends[:-1], ends[1:])):
            rows = order[start:end]
            low = class_ * self.width
            members = self.weights[low : min(low + self.width, self.symbols)]
            before = pair[rows]
            new = np.diff(before, prepend=-1) != 0  # places after the same two symbols share their total
            totals = log_totals(vectors.take(before[new], axis=0), members)[np.cumsum(new) - 1]
            chosen = members.take(target[rows] - low, axis=0) + classes[class_]
            found[rows] += np.einsum("ij,ij->i", vectors.take(before, axis=0), chosen) - totals
        return found


def log_totals(vectors: np.ndarray, table: np.ndarray) -> np.ndarray:
    """For every vector the logarithm of the summed exponentials of its products with all rows of the table."""
    found = np.zeros(len(vectors), np.float32)
    columns, ones = np.ascontiguousarray(table.T), np.ones(len(table), np.float32)
    for start in range(0, len(vectors), 128):
        part = slice(start, start + 128)
        scores = vectors[part] @ columns
        with np.errstate(over="ignore"):
            totals = np.exp(scores) @ ones
        most = 0.0
        if not (totals.min() > 1e-20 and totals.max() < 1e30):  # too small or large to be exact: take out the largest first
            most = scores.max(axis=1)
            totals = np.exp(scores - most[:, None]) @ ones
        found[part] = most + np.log(totals)
    return found


def steps_of(paths: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All places of texts given as symbols: the two symbols before, and the one there.  Each text ends with ``END``."""
    padded = np.concatenate([part for path in paths for part in ((END, END), path, (END,))]).astype(np.int32)
    starts = np.cumsum([0] + [len(path) + 3 for path in paths[:-1]])
    inside = np.ones(len(padded), bool)
    inside[starts] = inside[starts + 1] = False
    inside = inside[2:]
    return padded[:-2][inside], padded[1:-1][inside], padded[2:][inside]


def train_word_model(texts: DataFrame, vocabulary: list[bytes], counts: np.ndarray) -> WordModel:
    """A model of these words, trained on every place of all texts (``doc_id``, ``text``) at least once.

    Small corpora are gone over several times.  A round takes its part of the texts; a row of weights moves by the
    mean of what the tasks changed in it, each counting as much as it trained the row.
    """
    model, tokens = WordModel(counts), int(counts.sum())
    passes = min(MOST_PASSES, max(1, FEW_TOKENS // max(tokens, 1)))
    rounds = max(ROUNDS, passes) if tokens else 0
    tasks = tokens * passes // max(rounds, 1) // TASK_TOKENS + 1

    for round_ in range(rounds):
        rate = RATE * (1 - round_ / rounds)

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            numbers = {word: number for number, word in enumerate(vocabulary, END + 1)}
            before, trained = model.weights.copy(), np.zeros(len(model.weights), np.float32)
            own, size = [], 0

            def flush() -> None:
                nonlocal trained
                trained += model.learn(*steps_of(own), rate, round_)
                own.clear()

            for batch in batches:
                for text in batch.column(0):
                    own.append(path_of(words_of(text.as_py()), numbers))
                    size += len(own[-1])
                    if size > TASK_TOKENS:
                        flush()
                        size = 0
            if own:
                flush()
            for start in range(0, len(trained), SENT_ROWS):
                part = slice(start, start + SENT_ROWS)
                if trained[part].any():
                    change = (model.weights[part] - before[part]).astype(np.float16)
                    columns = [[start], [change.tobytes()], [trained[part].tobytes()]]
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["start", "change", "trained"])

        def add(changes: pa.Table) -> pa.Table:
            total, weight = 0.0, 0.0
            for change, trained in zip(changes["change"], changes["trained"]):
                own = np.frombuffer(trained.as_py(), np.float32)[:, None]
                total = total + own * np.frombuffer(change.as_py(), np.float16).reshape(-1, SIZE + 1)
                weight = weight + own
            mean = (total / np.maximum(weight, 1e-9)).astype(np.float16)
            return pa.table({"start": changes["start"][:1], "change": pa.array([mean.tobytes()])})

        part = texts.where(F.pmod(F.xxhash64("doc_id") + round_, F.lit(rounds)) < passes).select("text")
        changes = part.coalesce(tasks).mapInArrow(learn, "start long, change binary, trained binary")
        means = changes.groupBy("start").applyInArrow(add, "start long, change binary").toArrow()  # no larger than the model
        for start, mean in zip(means["start"].to_pylist(), means["change"]):
            change = np.frombuffer(mean.as_buffer(), np.float16).reshape(-1, SIZE + 1)
            model.weights[start : start + len(change)] += change
    return model


def held_out() -> Column:
    """A tenth of the documents, by a checksum of their id, from which nothing is learned."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))


def word_counts(texts: DataFrame) -> DataFrame:
    """How often each ``word`` occurs in the texts (``total``); tasks count before they send."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()

        def sent() -> pa.RecordBatch:
            columns = [pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())]
            found.clear()
            return pa.RecordBatch.from_arrays(columns, names=["word", "uses"])

        for batch in batches:
            for text in batch.column(0):
                found.update(words_of(text.as_py()))
                if len(found) > COUNTED_WORDS:
                    yield sent()
        yield sent()

    rows = texts.select("text").mapInArrow(count, "word binary, uses long")
    return rows.groupBy("word").agg(F.sum("uses").alias("total"))


def frequent_words(counts: DataFrame) -> tuple[int, pa.Table]:
    """The least count of a word with vectors of its own, and these words by falling count.

    The least count doubles until at most ``MOST_WORDS`` words reach it, so the model fits a task at any corpus size.
    """
    least = LEAST_COUNT
    while counts.where(F.col("total") >= least).count() > MOST_WORDS:
        least *= 2
    return least, counts.where(F.col("total") >= least).orderBy(F.desc("total"), "word").toArrow()


def partly_scored(docs: DataFrame, model: WordModel, often: pa.Table) -> DataFrame:
    """Per document what the model and the frequent words' counts say, and its rare words with their uses.

    ``steps`` is the model's log10 probability with all rare words as one symbol; ``seen`` adds up the logarithms of the
    smoothed counts of the frequent words.
    """
    vocabulary = often["word"].to_pylist()
    seen_of = np.concatenate(([0.0, 0.0], np.log10(often["total"].to_numpy() + SMOOTHING)))
    schema = "doc_id {}, held_out boolean, words long, frequent long, steps double, seen double, rare array<struct<word: binary, uses: long>>"
    names = ["doc_id", "held_out", "words", "frequent", "steps", "seen", "rare"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = {word: number for number, word in enumerate(vocabulary, END + 1)}
        waiting: list[tuple] = []

        def scored() -> pa.RecordBatch:
            paths = [path for *_, path, _ in waiting]
            steps = model.log_probabilities(*steps_of(paths)) / np.log(10)
            by_text = np.add.reduceat(steps, np.cumsum([0] + [len(path) + 1 for path in paths[:-1]]))
            rows = [
                (doc_id, held, len(path), int((path != RARE).sum()), float(score), float(seen_of[path].sum()))
                for (doc_id, held, path, _), score in zip(waiting, by_text)
            ]
            rare = [words for *_, words in waiting]
            waiting.clear()
            columns = [pa.array(column) for column in zip(*rows)]
            columns[0] = columns[0].cast(id_type)
            words = pa.array([word for words in rare for word in words], pa.binary())
            uses = pa.array([uses for words in rare for uses in words.values()], pa.int64())
            ends = pa.array(np.cumsum([0, *map(len, rare)]), pa.int32())
            rare_words = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays([words, uses], names=["word", "uses"]))
            return pa.RecordBatch.from_arrays([*columns, rare_words], names=names)

        size = 0
        for batch in batches:
            id_type = batch.schema.field(0).type
            for doc_id, held, text in zip(*(column.to_pylist() for column in batch.columns)):
                words = words_of(text)
                path = path_of(words, numbers)
                waiting.append((doc_id, held, path, Counter(words[at] for at in np.flatnonzero(path == RARE))))
                size += len(words) + 1
                if size > SCORED_TOKENS:
                    yield scored()
                    size = 0
        if waiting:
            yield scored()

    rows = docs.select("doc_id", held_out().alias("held_out"), "text")
    return rows.mapInArrow(score, schema.format(dict(docs.dtypes)["doc_id"]))


def score_documents(docs: DataFrame) -> DataFrame:
    """One row per document with its log10 probability under a smoothed word count and under the model.

    The end of a text counts as one more token, so a null or empty text has one.  ``n_known`` counts tokens seen
    in training, ``train_tokens`` all training tokens.  With nothing to train on, every token is unknown.  A very long
    text is scored as a whole.  Repeated rows count as often as they occur; other columns are ignored.
    """
    small_batches(docs.sparkSession)
    training = docs.where(~held_out())
    with brief_shuffles(docs.sparkSession):
        counts = stored(word_counts(training), "word-counts")
        least, often = frequent_words(counts)
        rare = counts.where(F.col("total") < least)
        rare_words, rare_tokens = rare.agg(F.count("*"), F.coalesce(F.sum("total"), F.lit(0))).first()
        ends = training.count()
        symbol_counts = np.concatenate(([rare_tokens, ends], often["total"].to_numpy()))
        tokens = int(symbol_counts.sum())
        model = train_word_model(training, often["word"].to_pylist(), symbol_counts)
    base_rest = float(np.log10(tokens + SMOOTHING * (rare_words + len(often) + (ends > 0) + 1)))
    rare_rest = float(np.log10(rare_tokens + SMOOTHING * (rare_words + 1)))
    end_seen = float(np.log10(ends + SMOOTHING))

    partly = partly_scored(docs, model, often).withColumn("row", F.monotonically_increasing_id())
    partly = stored(partly, "partly-scored")
    uses = partly.select("row", F.explode("rare").alias("rare")).select("row", "rare.word", "rare.uses")
    total = F.coalesce("total", F.lit(0))
    of_rare = uses.join(rare, "word", "left").groupBy("row").agg(
        F.sum(F.col("uses") * F.log10(total + SMOOTHING)).alias("rare_seen"),
        F.sum(F.when(total > 0, F.col("uses")).otherwise(0)).alias("rare_known"),
    )
    rare_seen, rare_known = F.coalesce("rare_seen", F.lit(0.0)), F.coalesce("rare_known", F.lit(0))
    n_rare, n_tokens = F.col("words") - F.col("frequent"), F.col("words") + 1
    return partly.drop("rare").join(of_rare, "row", "left").select(
        "doc_id", "held_out", n_tokens.alias("n_tokens"),
        (F.col("frequent") + rare_known + int(ends > 0)).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("seen") + rare_seen + end_seen - n_tokens * base_rest).alias("base_score"),
        (F.col("steps") + rare_seen - n_rare * rare_rest).alias("score"),
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How probable every document is, to find texts unlike the rest of the corpus."""
    return score_documents(documents(spark, tables_dir))
