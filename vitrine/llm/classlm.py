"""Text scoring with a class-based n-gram model.

Words are grouped into classes by exchange clustering: each word in turn
moves to the class that raises the likelihood of the class bigrams most. The
probability of a word is then

    share * P(its class | class before) * P(word | its class)
    + (1 - share) * P(word)

The ``FREQUENT_WORDS`` most frequent words are clustered against each other.
Every other word that training texts hold at least twice then joins the class
whose usual neighbours fit its own neighbours best. Words seen once share a
class with words never seen, which have the probability mass that words seen
once have, by the Good-Turing estimate. All unseen words are one kind of word.

Counts cover all training texts. Only what is bounded leaves the executors:
the frequent words, and counts between them and classes. All other words stay
a table. Texts are numbered in chunks, each with its own list of words, so a
word is looked up once for each chunk and not for each place.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.scratch import Scratch

FREQUENT_WORDS = 8192
CLASSES = 64
ROUNDS = 6
#: Weight of the class model against plain word frequencies.
CLASS_SHARE = 0.9
#: Added to each count of one class after another.
TRANSITION_PRIOR = 0.5
#: Stands for the end of a text; no word contains a space.
END = b" "
#: Words counted in a task before it passes the counts on.
COUNTED_WORDS = 500_000
#: Texts are gathered to chunks of about this many tokens.
CHUNK_TOKENS = 1_000_000
#: Classes of the end of a text, and of words seen once or never.
END_CLASS, REST_CLASS = CLASSES, CLASSES + 1
ALL_CLASSES = CLASSES + 2


def words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return (text or "").encode().lower().split()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[bytes] = Counter()

    def passed() -> pa.RecordBatch:
        columns = [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["word", "n"])

    for batch in batches:
        for text in batch.column(0):
            counts.update(words(text.as_py()))
            counts[END] += 1
            if len(counts) > COUNTED_WORDS:
                yield passed()
                counts.clear()
    if counts:
        yield passed()


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange(classes: np.ndarray, after: np.ndarray, before: np.ndarray, table: np.ndarray) -> np.ndarray:
    """One round of exchange: classes after every word has moved to its best.

    ``after[w, c]`` and ``before[w, c]`` count how often word ``w`` is
    followed and preceded by class ``c``; ``table[c, d]`` counts class ``d``
    after ``c``. Words see the classes of their neighbours as of the start of
    the round, and ``table`` as the words before them have left it. Equal
    gains go to the lower class.
    """
    classes, table = classes.copy(), table.astype(float)
    for word in np.argsort(-after.sum(axis=1), kind="stable"):
        out, into = after[word].astype(float), before[word].astype(float)
        old = classes[word]
        table[old] = np.maximum(table[old] - out, 0)
        table[:, old] = np.maximum(table[:, old] - into, 0)
        first, second = table.sum(axis=1), table.sum(axis=0)
        gain = (_xlogx(table + out) - _xlogx(table)).sum(axis=1)
        gain += (_xlogx(table + into[:, None]) - _xlogx(table)).sum(axis=0)
        gain -= _xlogx(first + out.sum()) - _xlogx(first) + _xlogx(second + into.sum()) - _xlogx(second)
        new = int(np.argmax(gain))
        table[new] += out
        table[:, new] += into
        classes[word] = new
    return classes


def _frequent_pairs(texts: DataFrame, ids: dict[bytes, int]) -> DataFrame:
    """``(a, b, n)``: how often id ``b`` follows id ``a``; rare words share
    the id ``len(ids)``. Texts follow an end."""
    size = len(ids) + 1
    sent = texts.sparkSession.sparkContext.broadcast(ids)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, end = sent.value, sent.value[END]
        stream, held = [end], 0

        def passed() -> pa.RecordBatch:
            row = np.array(stream, dtype=np.int64)
            pairs, n = np.unique(row[:-1] * size + row[1:], return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(pairs // size), pa.array(pairs % size), pa.array(n)], ["a", "b", "n"])

        for batch in batches:
            for text in batch.column(0):
                stream += [known.get(w, size - 1) for w in words(text.as_py())]
                stream.append(end)
                if len(stream) > 4_000_000:
                    yield passed()
                    stream = [end]
        if len(stream) > 1:
            yield passed()

    return texts.mapInArrow(count, "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))


def _cluster(pairs: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Classes of the ids and the counts of one class after another. The last
    id, of the rare words, and the end of a text, id 0, keep their own."""
    spark = pairs.sparkSession
    fixed = {0: END_CLASS, size - 1: REST_CLASS}
    classes = np.arange(size) % CLASSES
    for at, class_ in fixed.items():
        classes[at] = class_

    def counted(key: str, other: str) -> np.ndarray:
        named = spark.createDataFrame(pd.DataFrame({other: np.arange(size), "class": classes}))
        rows = pairs.join(F.broadcast(named), other).groupBy(key, "class").agg(F.sum("n").alias("n")).toPandas()
        counts = np.zeros((size, ALL_CLASSES), dtype=np.int64)
        counts[rows[key].to_numpy(dtype=int), rows["class"].to_numpy(dtype=int)] = rows["n"]
        return counts

    def between(after: np.ndarray) -> np.ndarray:
        table = np.zeros((ALL_CLASSES, ALL_CLASSES), dtype=np.int64)
        np.add.at(table, classes, after)
        return table

    for turn in range(ROUNDS):
        after, before = counted("a", "b"), counted("b", "a")
        free = np.array([i for i in range(size) if i not in fixed], dtype=int)
        if not len(free):
            break
        # Every other word moves in a round, so that two words that follow
        # each other do not keep changing places.
        free = free[free % 2 == turn % 2]
        table = between(after)
        moved = exchange(classes[free], after[free], before[free], table)
        classes[free] = np.where(moved < CLASSES, moved, classes[free])
    return classes, between(counted("a", "b"))


def _number_texts(rows: DataFrame, ids: dict[bytes, int], classes: np.ndarray) -> DataFrame:
    """Texts as numbers, in chunks, and the words behind these numbers.

    A chunk is one row with the ``ids``, ``held_out`` flags and ``lengths`` of
    its texts and their ``tokens``. Frequent words have their own number; all
    others are numbered within the chunk, and each has a row with its number
    ``at``, the ``word`` and ``near``: a byte for the class before and one for
    the class after it, for each of its places in training texts.
    """
    sent = rows.sparkSession.sparkContext.broadcast((ids, classes))
    id_type = rows.schema["id"].dataType.simpleString()
    schema = (f"chunk long, ids array<{id_type}>, held_out array<boolean>, lengths array<int>, tokens binary, "
              "at int, word binary, near binary")

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, frequent_classes = sent.value
        size = len(frequent)
        chunk = TaskContext.get().partitionId() << 32
        known, tokens, lengths, texts_ids, held = dict(frequent), [], [], [], []

        def passed() -> Iterator[pa.RecordBatch]:
            stream = np.array(tokens, dtype=np.int32)
            names = list(known)[size:]
            near_class = np.r_[END_CLASS, frequent_classes[np.minimum(stream, size)], END_CLASS].astype(np.uint8)
            places = np.flatnonzero((stream >= size) & ~np.repeat(np.array(held), lengths))
            places = places[np.argsort(stream[places], kind="stable")]
            near = np.stack([near_class[places], near_class[places + 2]], axis=1)
            ends = 2 * np.cumsum(np.bincount(stream[places] - size, minlength=len(names)))
            offsets = pa.py_buffer(np.r_[0, ends].astype(np.int32).tobytes())
            bound = pa.array([0, len(lengths)], pa.int32())
            columns = {
                "ids": pa.ListArray.from_arrays(bound, pa.concat_arrays(texts_ids)),
                "held_out": pa.array([held], pa.list_(pa.bool_())),
                "lengths": pa.array([lengths], pa.list_(pa.int32())),
                "tokens": pa.array([stream.tobytes()], pa.binary()),
            }
            words_of = {
                "at": pa.array(np.arange(len(names), dtype=np.int32)),
                "word": pa.array(names, pa.binary()),
                "near": pa.Array.from_buffers(pa.binary(), len(names), [None, offsets, pa.py_buffer(near.tobytes())]),
            }
            for part, rows_ in ((columns, 1), (words_of, len(names))):
                filled = {k: part.get(k, pa.nulls(rows_, v.type)) for k, v in (columns | words_of).items()}
                yield pa.RecordBatch.from_pydict({"chunk": pa.array([chunk] * rows_, pa.int64()), **filled})

        for batch in batches:
            start = 0
            for i, text in enumerate(batch.column(2)):
                found = [known.setdefault(w, len(known)) for w in words(text.as_py())]
                tokens += found
                tokens.append(0)
                lengths.append(len(found) + 1)
                held.append(batch.column(1)[i].as_py())
                if len(tokens) >= CHUNK_TOKENS or i == len(batch.column(2)) - 1:
                    texts_ids.append(batch.column(0).slice(start, i + 1 - start))
                    start = i + 1
                if len(tokens) >= CHUNK_TOKENS:
                    yield from passed()
                    chunk += 1
                    known, tokens, lengths, texts_ids, held = dict(frequent), [], [], [], []
        if tokens:
            yield from passed()

    return rows.select("id", "held_out", "text").mapInArrow(number, schema)


def best_classes(neighbours: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The class that fits each word's neighbours best.

    ``neighbours[w]`` counts the classes before word ``w``, then those after
    it; ``table[c, d]`` counts class ``d`` after ``c``. A class fits by the
    probability of these neighbours around its words. Equal fits go to the
    lower class."""
    smooth = table + TRANSITION_PRIOR
    before = np.log(smooth / smooth.sum(axis=0))[:, :CLASSES]
    after = np.log(smooth / smooth.sum(axis=1, keepdims=True))[:CLASSES].T
    return np.argmax(neighbours @ np.r_[before, after], axis=1)


def _place_words(found: DataFrame, table: np.ndarray) -> DataFrame:
    """For each chunk, the ``places`` of its words that are not among the
    frequent ones, and beside them ``kinds``: training count * 128 + class.

    The rows of a word follow each other in one partition. That stays small,
    as there are thousands of words with more places each; what waits until a
    word's class is known is one number for each chunk that holds the word."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, held, waiting = None, np.zeros(2 * ALL_CLASSES, dtype=np.int64), []

        def kinds(counts: np.ndarray) -> np.ndarray:
            n = counts[:, :ALL_CLASSES].sum(axis=1)
            return n * 128 + np.where(n > 1, best_classes(counts, table), REST_CLASS)

        def waited() -> Iterator[pa.RecordBatch]:
            kind = kinds(held[None])[0]
            for chunk, at in waiting:
                yield pa.RecordBatch.from_arrays([pa.array(chunk), pa.array(at), pa.array(np.full(len(at), kind))], ["chunk", "at", "kind"])

        for batch in batches:
            if not batch.num_rows:
                continue
            runs = batch.column("word").dictionary_encode()
            names, run = runs.dictionary.to_pylist(), runs.indices.to_numpy()
            chunk, at = batch.column("chunk").to_numpy(), batch.column("at").to_numpy()
            near = batch.column("near").to_pylist()
            pairs = np.frombuffer(b"".join(near), dtype=np.uint8).reshape(-1, 2).astype(np.int64)
            row = np.repeat(run, [len(n) // 2 for n in near]).astype(np.int64) * 2 * ALL_CLASSES
            size = len(names) * 2 * ALL_CLASSES
            counts = np.bincount(row + pairs[:, 0], minlength=size) + np.bincount(row + ALL_CLASSES + pairs[:, 1], minlength=size)
            counts = counts.reshape(len(names), -1)
            if last == names[0]:
                counts[0] += held
                held = counts[0]
            if last != names[0] or len(names) > 1:
                yield from waited()
                waiting = []
            done = np.searchsorted(run, len(names) - 1)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(chunk[:done]), pa.array(at[:done]), pa.array(kinds(counts)[run[:done]])], ["chunk", "at", "kind"])
            last, held = names[-1], counts[-1].copy()
            waiting.append((chunk[done:].copy(), at[done:].copy()))
        yield from waited()

    rows = found.select("word", "chunk", "at", "near").repartition("word").sortWithinPartitions("word")
    placed = rows.mapInArrow(place, "chunk long, at int, kind long")
    # Neither column is ever NULL, so both lists keep the same order.
    return placed.groupBy("chunk").agg(F.collect_list("at").alias("places"), F.collect_list("kind").alias("kinds"))


def _read_chunk(batch: pa.RecordBatch, i: int, classes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Class before, class and training count of every token of a chunk, and
    the lengths of its texts."""
    tokens = np.frombuffer(batch.column("tokens")[i].as_py(), dtype=np.int32)
    places, kinds = (np.array(batch.column(c)[i].values or [], dtype=np.int64) for c in ("places", "kinds"))
    class_of = np.r_[classes[: len(counts)], np.zeros(len(places), dtype=np.int64)]
    count_of = np.r_[counts, np.zeros(len(places), dtype=np.int64)]
    class_of[len(counts) + places], count_of[len(counts) + places] = kinds % 128, kinds // 128
    own = class_of[tokens]
    return np.r_[END_CLASS, own[:-1]], own, count_of[tokens], batch.column("lengths")[i].values.to_numpy()


def _class_pairs(chunks: DataFrame, classes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How often one class follows another in training texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(ALL_CLASSES**2, dtype=np.int64)
        for batch in batches:
            for i in range(batch.num_rows):
                before, own, _, lengths = _read_chunk(batch, i, classes, counts)
                learnt = ~np.repeat(np.array(batch.column("held_out")[i].as_py()), lengths)
                table += np.bincount((before * ALL_CLASSES + own)[learnt], minlength=len(table))
        pair = np.flatnonzero(table)
        yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(table[pair])], ["pair", "n"])

    table = np.zeros(ALL_CLASSES**2, dtype=np.int64)
    for row in chunks.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect():
        table[row["pair"]] = row["n"]
    return table.reshape(ALL_CLASSES, ALL_CLASSES)


def score_texts(
    docs: DataFrame, held_out: Column, scratch: Scratch, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Score every row of ``docs`` with a model of those not ``held_out``.

    Returns ``id_col``, ``held_out``, ``n_tokens`` (words and one end),
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (log10 probability by smoothed word frequency), ``score`` (log10
    probability by the class model) and ``perplexity`` per token.

    A NULL text is empty and consists of its end. A NULL ``held_out`` counts
    as false. If nothing is left to learn from, all words are unseen. Repeated
    rows count and are scored each time. A very long text is scored whole and
    is a chunk of its own. Other columns are not read.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text_col).alias("text"))
    training = rows.where(~F.col("held_out")).select("text")
    counted_work, numbered_work, work = Scratch(spark), Scratch(spark), Scratch(spark)
    vocabulary = counted_work.table(training.mapInArrow(_count_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")))
    tokens, kinds, once = vocabulary.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1)), F.count(F.when(F.col("n") == 1, 1))
    ).first()
    once = max(once, 1)
    top = vocabulary.where(F.col("word") != END).orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS - 1).collect()
    ends = vocabulary.where(F.col("word") == END).first()
    known = [(END, ends["n"] if ends else 0), *[(bytes(r["word"]), r["n"]) for r in top]]
    ids = {word: i for i, (word, _) in enumerate(known)}
    counts = np.array([n for _, n in known], dtype=np.int64)

    classes, table = _cluster(counted_work.table(_frequent_pairs(training, ids)), len(ids) + 1)
    counted_work.drop()
    numbered = numbered_work.table(_number_texts(rows, ids, classes))
    found = numbered.where(F.col("word").isNotNull())
    listed = numbered_work.table(_place_words(found, table))
    chunks = work.table(
        numbered.where(F.col("ids").isNotNull()).select("chunk", "ids", "held_out", "lengths", "tokens").join(listed, "chunk", "left")
    )
    numbered_work.drop()

    pairs = _class_pairs(chunks, classes, counts)
    # Every token follows another or an end, so columns add up to the tokens
    # of each class. Unseen words weigh as much as all words seen once.
    totals = pairs.sum(axis=0)
    totals[REST_CLASS] += once
    transitions = pairs + TRANSITION_PRIOR
    transitions /= transitions.sum(axis=1, keepdims=True)
    base_total = float(np.log10(tokens + 0.5 * (kinds + 1)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                before, own, n, lengths = _read_chunk(batch, i, classes, counts)
                weight = np.where(n > 0, n, once)
                mixed = CLASS_SHARE * transitions[before, own] * weight / np.maximum(totals[own], 1)
                mixed += (1 - CLASS_SHARE) * weight / (tokens + once)
                starts = np.cumsum(lengths) - lengths
                total = np.add.reduceat(np.log10(mixed), starts)
                yield pa.RecordBatch.from_pydict({
                    id_col: batch.column("ids")[i].values,
                    "held_out": batch.column("held_out")[i].values,
                    "n_tokens": pa.array(lengths.astype(np.int64)),
                    "n_known": pa.array(np.add.reduceat((n > 0).astype(np.int64), starts)),
                    "train_tokens": pa.array(np.full(len(lengths), tokens, dtype=np.int64)),
                    "base_score": pa.array(np.add.reduceat(np.log10(n + 0.5), starts) - lengths * base_total),
                    "score": pa.array(total),
                    "perplexity": pa.array(10 ** (-total / lengths)),
                })

    kind = docs.schema[id_col].dataType.simpleString()
    result = scratch.table(chunks.mapInArrow(
        score,
        f"`{id_col}` {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, perplexity double",
    ))
    work.drop()
    return result


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document scored by a model of four fifths of them, chosen by the
    checksum of their ids."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 5 == 1, Scratch(spark))
