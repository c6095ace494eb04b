"""Toxicity of texts: a convolutional classifier over hashed words, trained on all labelled texts.

A word's embedding is the sum of two rows of one table, picked by the hash of the word and the hash
of its first bytes. Filters of one, two and three words slide over the whole text, each keeps its
largest value, and a logistic unit weighs those. Embeddings start from how much more often a word
stands in toxic texts than in others.

Labelled texts are spread over tasks. In each pass, every task goes on from the same classifier over its own texts, and what
the tasks changed is averaged; a word's row counts only the tasks that met the word. The classifier has a fixed size, so
neither a task nor the driver holds more when there are more texts.

The threshold is chosen for each language on texts that training didn't see, and scores are bent so
that it lies at `THRESHOLD` everywhere. The language is told from the text's own common words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.membership import maybe_among
from tillroll.llm.rows import row_key
from tillroll.llm.words import pieces, text_bytes, word_hashes

THRESHOLD = 0.3
PASSES, LEAST_PASSES = 12, 4  # over all texts to learn from: many texts need fewer passes for as many steps
TASK_TEXTS, MOST_TASKS = 4000, 64  # texts of a task, until there are so many tasks; from then on each has more
LEVELS = 10_000  # steps of a score in which thresholds are chosen
BUCKETS = 1 << 16
PREFIX_BYTES = 4
WIDTHS, FILTERS, DEPTH = (1, 2, 3), 6, 8
UNIT = 2.0**40  # changes are added up as whole numbers of this fraction, so that their order doesn't matter
# Common short words that tell languages apart.
COMMON_WORDS = {
    "en": "the of and to is that for with was this are",
    "de": "der die und das den von ist des dem ein nicht",
    "fr": "le les et des du une est dans pour qui pas",
    "es": "el los y las del que por con para una se",
}
_PAD = 2 * BUCKETS
_SHAPES = {
    **{f"filters{n}": (width, DEPTH, FILTERS) for n, width in enumerate(WIDTHS)},
    "bias": (len(WIDTHS) * FILTERS,), "weight": (len(WIDTHS) * FILTERS,), "offset": (1,),
}
_ROWS = _PAD + 1 + -(-sum(map(math.prod, _SHAPES.values())) // DEPTH)


@dataclass
class Texts:
    """Hashed words of several texts: word and prefix rows, padded behind each text, and where texts begin."""

    word: np.ndarray
    prefix: np.ndarray
    begin: np.ndarray
    language: np.ndarray

    def part(self, first: int, last: int) -> Texts:
        """The texts from `first` to before `last`."""
        low, high = np.append(self.begin, len(self.word))[[first, last]]
        return Texts(self.word[low:high], self.prefix[low:high], self.begin[first:last] - low, self.language[first:last])


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(48)).astype(np.int64)


@lru_cache(maxsize=1)
def _languages() -> np.ndarray:
    """The language, from 1, that each hashed common word tells of."""
    table = np.zeros(BUCKETS, np.int64)
    for number, words in enumerate(COMMON_WORDS.values(), 1):
        table[_bucket(word_hashes(next(pieces(pa.array(words.split())))[1])[0])] = number
    return table


def _buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each word and of its prefix, and the bounds of each text's words."""
    words, bounds = word_hashes(texts)
    return np.column_stack((_bucket(words), _bucket(word_hashes(texts, PREFIX_BYTES)[0]))), bounds


def _padded(buckets: np.ndarray, bounds: np.ndarray) -> Texts:
    size, pad = np.diff(bounds), max(WIDTHS) - 1
    begin = bounds[:-1] + pad * np.arange(len(size))
    doc = np.repeat(np.arange(len(size)), size)
    at = np.arange(len(buckets)) + pad * doc
    word, prefix = (np.full(len(buckets) + pad * len(size), _PAD, np.int32) for _ in range(2))
    word[at], prefix[at] = buckets[:, 0], buckets[:, 1].astype(np.int32) + BUCKETS
    known = _languages()[word[at]]
    kinds = len(COMMON_WORDS) + 1
    votes = np.bincount(doc * kinds + known, minlength=kinds * len(size)).reshape(-1, kinds)
    votes[:, 0] = 0
    return Texts(word, prefix, begin, votes.argmax(axis=1))


def hashed(texts: pa.Array) -> Texts:
    """Features of a slice from `pieces`; punctuation at either end of a word belongs to it."""
    return _padded(*_buckets(texts))


def _parts(table: np.ndarray) -> dict[str, np.ndarray]:
    """What a classifier's `table` holds, as views: a row for each word and prefix, then the rest of the network."""
    flat, parts, at = table[_PAD + 1 :].reshape(-1), {"embedding": table[: _PAD + 1]}, 0
    for name, shape in _SHAPES.items():
        parts[name] = flat[at : at + math.prod(shape)].reshape(shape)
        at += math.prod(shape)
    return parts


class Classifier:
    """The network and its thresholds. `squares` holds what training has seen of each number's gradients."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.table = np.zeros((_ROWS, DEPTH), np.float32)
        self.squares = np.full_like(self.table, 1e-3)
        parts = _parts(self.table)
        parts["embedding"][:_PAD] = rng.normal(0, 0.05, (_PAD + 1, DEPTH))[:_PAD]
        for number, width in enumerate(WIDTHS):
            parts[f"filters{number}"][:] = rng.normal(0, 0.2, (width, DEPTH, FILTERS))
        parts["weight"][:] = 1 / len(parts["weight"])
        parts["offset"][:] = -1
        self.thresholds = np.full(len(COMMON_WORDS) + 1, 0.5)

    def _responses(self, texts: Texts) -> np.ndarray:
        """Every filter's values, a row with one for each place."""
        own = _parts(self.table)
        words = own["embedding"][texts.word] + own["embedding"][texts.prefix]
        parts = np.concatenate([f for number in range(len(WIDTHS)) for f in own[f"filters{number}"]], axis=1).T @ words.T
        out, column = np.repeat(own["bias"][:, None], len(words), axis=1), 0
        for number, width in enumerate(WIDTHS):
            here = slice(number * FILTERS, (number + 1) * FILTERS)
            for shift in range(width):
                out[here, : len(words) - shift] += parts[column : column + FILTERS, shift:]
                column += FILTERS
        return out

    def raw_scores(self, texts: Texts) -> np.ndarray:
        if not len(texts.begin):
            return np.zeros(0)
        own = _parts(self.table)
        pooled = np.maximum(np.maximum.reduceat(self._responses(texts), texts.begin, axis=1), 0)
        return 1 / (1 + np.exp(-(own["weight"] @ pooled + own["offset"]).astype(np.float64)))

    def scores(self, texts: Texts) -> np.ndarray:
        """Scores from 0 to 1; the language's own threshold becomes THRESHOLD."""
        raw, own = self.raw_scores(texts), self.thresholds[texts.language]
        below = THRESHOLD * raw / own
        above = THRESHOLD + (1 - THRESHOLD) * (raw - own) / (1 - own)
        return np.clip(np.where(raw < own, below, above), 0, 1)

    def start_from(self, seen: np.ndarray, texts: np.ndarray) -> None:
        """First embedding column: log-odds of a row in toxic texts; first filters read it.

        `seen` says how many clean and toxic texts hold each row, `texts` how many there are.
        """
        parts, share = _parts(self.table), (seen + 1) / (texts[:, None] + 2)
        parts["embedding"][:_PAD, 0] = 0.3 * np.log(share[1] / share[0])[:_PAD]
        for number, width in enumerate(WIDTHS):
            parts[f"filters{number}"][:, 0] = 1 / width

    def fit(self, texts: Texts, toxic: np.ndarray, rng: np.random.Generator, batch: int = 32, rate: float = 0.05) -> None:
        """One pass of Adagrad on the cross-entropy; only the places that won the pooling pass gradients on."""
        own, squares = _parts(self.table), _parts(self.squares)

        def step(name: str, grad: np.ndarray, rows=slice(None)) -> None:
            squares[name][rows] += grad * grad
            own[name][rows] -= rate * grad / np.sqrt(squares[name][rows])

        bounds = np.linspace(0, len(toxic), max(1, len(toxic) // batch) + 1).astype(int)
        for chosen in rng.permutation(len(bounds) - 1):
            some, labels = texts.part(*bounds[chosen : chosen + 2]), toxic[bounds[chosen] : bounds[chosen + 1]]
            response = self._responses(some)
            ends = np.append(some.begin[1:], len(some.word))
            best = np.array([a + response[:, a:b].argmax(axis=1) for a, b in zip(some.begin, ends)])
            pooled = np.maximum(response[np.arange(len(own["bias"])), best], 0)
            guess = 1 / (1 + np.exp(-(pooled @ own["weight"] + own["offset"])))
            error = ((guess - labels) / len(labels)).astype(np.float32)
            back = error[:, None] * own["weight"] * (pooled > 0)
            rows, grads = [], []
            for number, width in enumerate(WIDTHS):
                here, filters = slice(number * FILTERS, (number + 1) * FILTERS), own[f"filters{number}"]
                change = np.empty_like(filters)
                for shift in range(width):
                    at = np.minimum(best[:, here] + shift, len(some.word) - 1)
                    held = own["embedding"][some.word[at]] + own["embedding"][some.prefix[at]]
                    change[shift] = np.einsum("nfd,nf->df", held, back[:, here])
                    grad = (back[:, here, None] * filters[shift].T).reshape(-1, DEPTH)
                    rows += [some.word[at].ravel(), some.prefix[at].ravel()]
                    grads += [grad, grad]
                step(f"filters{number}", change)
            rows, which = np.unique(np.concatenate(rows), return_inverse=True)
            total = np.zeros((len(rows), DEPTH), np.float32)
            np.add.at(total, which, np.concatenate(grads))
            total[rows == _PAD] = 0
            step("embedding", total, rows)
            step("weight", pooled.T @ error)
            step("bias", back.sum(axis=0))
            own["offset"] -= np.float32(rate * error.sum())

    def calibrate(self, counts: np.ndarray) -> None:
        """Each language's threshold with the best F1; languages with few toxic texts share one.

        `counts` has the number of texts by language, label and level of their raw score.
        """

        def best(clean: np.ndarray, toxic: np.ndarray) -> float:
            levels = np.flatnonzero(clean + toxic)[::-1]
            hits, wrong = np.cumsum(toxic[levels]), np.cumsum(clean[levels])
            at = int((2 * hits / (hits + wrong + toxic.sum())).argmax())
            return float(np.clip((levels[at] + levels[min(at + 1, len(levels) - 1)]) / 2 / LEVELS, 0.02, 0.98))

        self.thresholds[:] = best(*counts.sum(axis=0))
        for language, own in enumerate(counts):
            if own[1].sum() >= 10:
                self.thresholds[language] = best(*own)


def _coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts, the first column, as the buckets of their words: two bytes for a word and two for its prefix."""
    for batch in batches:
        for first, texts in pieces(batch.column(0)):
            buckets, bounds = _buckets(texts)
            data = [None, pa.py_buffer((4 * bounds).astype(np.int32)), pa.py_buffer(buckets.astype(np.uint16).tobytes())]
            words = pa.Array.from_buffers(pa.binary(), len(texts), data)
            rest = [column.slice(first, len(texts)) for column in batch.columns[1:]]
            yield pa.RecordBatch.from_arrays([words, *rest], ["words", *batch.schema.names[1:]])


def _decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Texts, np.ndarray]]:
    """Texts and labels of rows (`words`, `toxic`)."""
    for batch in batches:
        if len(batch):
            raw, bounds = text_bytes(batch.column(0).cast(pa.large_binary()))
            yield _padded(raw.view(np.uint16).reshape(-1, 2), bounds // 4), batch.column(1).to_numpy()


def _texts_with_rows(texts: DataFrame) -> np.ndarray:
    """How many clean and toxic texts hold each word and prefix."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(2 * _ROWS, np.int64)
        for some, toxic in _decoded(batches):
            doc = np.repeat(np.arange(len(toxic)), np.diff(np.append(some.begin, len(some.word))))
            held = np.unique(np.concatenate((doc * _ROWS + some.word, doc * _ROWS + some.prefix)))
            seen += np.bincount(toxic[held // _ROWS] * _ROWS + held % _ROWS, minlength=len(seen))
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(seen[at])], ["at", "n"])

    found = texts.mapInArrow(count, "at bigint, n bigint").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    seen = np.zeros(2 * _ROWS, np.int64)
    seen[found["at"].to_numpy()] = found["n"].to_numpy()
    return seen.reshape(2, -1)


def _improve(model: Classifier, texts: DataFrame, number: int, passes: int = 1) -> None:
    """Each task changes a copy of `model` on its own `texts`, and `model` takes the mean change.

    Texts are held in memory only for several `passes`.
    """
    shared = texts.sparkSession.sparkContext.broadcast((model.table, model.squares))
    names = [f"c{n}" for n in range(2 * DEPTH)]

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, rng = Classifier(), np.random.default_rng(number)
        own.table, own.squares = (part.copy() for part in shared.value)
        mine = _decoded(batches) if passes == 1 else list(_decoded(batches))
        for _ in range(passes):
            for some, toxic in mine:
                own.fit(some, toxic, rng)
        change = np.hstack((own.table, own.squares)).astype(np.float64) - np.hstack(shared.value)
        rows = np.flatnonzero(change.any(axis=1))
        columns = np.rint(change[rows] * UNIT).astype(np.int64).T
        yield pa.RecordBatch.from_arrays([pa.array(rows), *map(pa.array, columns)], ["row", *names])

    changes = texts.mapInArrow(learn, f"row bigint, {', '.join(f'{name} bigint' for name in names)}")
    mean = changes.groupBy("row").agg(*((F.sum(name) / F.count("*") / UNIT).cast("float").alias(name) for name in names)).toArrow()
    change = np.column_stack([mean[name].to_numpy() for name in names])
    rows = mean["row"].to_numpy()
    model.table[rows] += change[:, :DEPTH]
    model.squares[rows] += change[:, DEPTH:]
    shared.unpersist()


def _score_levels(model: Classifier, texts: DataFrame) -> np.ndarray:
    """Number of `texts` by language, label and level of the raw score."""
    shared = texts.sparkSession.sparkContext.broadcast(model)
    shape = len(COMMON_WORDS) + 1, 2, LEVELS + 1

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some, toxic in _decoded(batches):
            level = np.rint(shared.value.raw_scores(some) * LEVELS).astype(np.int64)
            at = np.ravel_multi_index((some.language, toxic, level), shape)
            yield pa.RecordBatch.from_arrays([pa.array(at)], ["at"])

    found = texts.mapInArrow(rate, "at bigint").groupBy("at").count().toArrow()
    counts = np.zeros(math.prod(shape), np.int64)
    counts[found["at"].to_numpy()] = found["count"].to_numpy()
    return counts.reshape(shape)


def labelled_words(docs: DataFrame, labels: DataFrame, tasks: int) -> DataFrame:
    """`words`, `toxic` and `place`, a hash of the id, of all `docs` with a label, dealt to `tasks` partitions.

    Nearly all texts without a label are dropped where they are read. The others are shuffled once, as buckets of words.
    """
    has_label = maybe_among(labels.select(F.col("doc_id").cast("string").alias("id")), "id")
    known = docs.where(has_label(F.col("doc_id").cast("string"))).select("text", "doc_id")
    schema = T.StructType([T.StructField("words", T.BinaryType()), docs.schema["doc_id"]])
    rows = known.mapInArrow(_coded, schema).unionByName(labels, allowMissingColumns=True).where("doc_id is not null")
    dealt = rows.withColumn("place", F.xxhash64("doc_id")).repartition(tasks, "place")
    found = dealt.withColumn("found", F.collect_list("toxic").over(Window.partitionBy("place", "doc_id")))
    return found.where("words is not null").select("words", F.explode("found").alias("toxic"), "place")


def train(docs: DataFrame, labels: DataFrame) -> Classifier:
    """Learn from all `labels` (`doc_id`, `toxic` 0 or 1) of `docs`.

    A fifth of the texts, picked by a hash of the id, sets the thresholds, or all of them where that leaves fewer than two
    of a kind. Labels that are null or without a document are left out. With texts of one kind only there is nothing to
    learn, and the classifier stays as it starts.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)")
    tasks = max(1, min(MOST_TASKS, -(-labels.count() // TASK_TEXTS)))
    texts = labelled_words(docs, labels, tasks).sortWithinPartitions("place", "toxic", "words")
    texts = texts.withColumn("held", F.pmod("place", F.lit(5)) == 4).persist()
    sizes = np.zeros((2, 2), np.int64)
    for held, toxic, n in texts.groupBy("held", "toxic").count().collect():
        sizes[int(held), toxic] = n
    model = Classifier()
    if sizes.sum(axis=0).all():
        apart = sizes.min() >= 2
        learned, held = ((texts.where(rows) if apart else texts).select("words", "toxic") for rows in ("not held", "held"))
        model.start_from(_texts_with_rows(learned), sizes[0] if apart else sizes.sum(axis=0))
        if tasks == 1:  # nothing to average in between
            _improve(model, learned, 0, PASSES)
        else:
            for number in range(max(LEAST_PASSES, -(-PASSES // tasks))):
                _improve(model, learned, number)
        model.calibrate(_score_levels(model, held))
    texts.unpersist()
    return model


def score(docs: DataFrame, model: Classifier) -> DataFrame:
    """`doc_id` and `score` of every row: the classifier over its whole text.

    A null or empty text gets the score of a text without any telling word, below the threshold.
    Rows are scored one by one, so repeated ids and texts give repeated rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in pieces(batch.column(1)):
                values = shared.value.scores(hashed(texts))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), pa.array(values, pa.float64())], ["doc_id", "score"]
                )

    schema = T.StructType([docs.schema["doc_id"], T.StructField("score", T.DoubleType())])
    return docs.select("doc_id", "text").mapInArrow(apply, schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of all documents, by a checksum of their id, whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on the labels of documents that aren't held out, and score every document.

    Columns: `doc_id`, `held_out`, `score` and `predicted` (1 from THRESHOLD on).
    """
    scored = score(docs, train(docs, labels.where(~held_out())))
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """`docs` without the rows whose text is predicted to be toxic."""
    model = train(docs, labels.where(~held_out()))
    toxic = score(docs.select(row_key().alias("doc_id"), "text"), model).where(F.col("score") >= THRESHOLD)
    return docs.join(toxic.select(F.col("doc_id").alias("own_key")), row_key() == F.col("own_key"), "left_anti")
