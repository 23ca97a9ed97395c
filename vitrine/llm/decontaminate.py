"""Documents that contain passages of a benchmark.

Benchmark items are cut into overlapping windows of ``WINDOW`` characters. A
document contains a window if some stretch of its text matches it with at
most ``len(window) * EDIT_SHARE`` edits.

Candidates come from the q-gram lemma: such a stretch shares at least
``len + 1 - q * (edits + 1)`` q-grams with the window, all of them within a
few neighbouring diagonals (text position less window position). So shared
q-grams are counted in diagonal bands that overlap by the edit budget, and
only bands that reach the bound are aligned. The alignment is banded and runs
for all candidates of a chunk of text at once.

The benchmark is read in blocks of at most ``BLOCK_CHARS`` characters; each
is sent to the executors and held against all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GRAM = 10
WINDOW = 80
EDIT_SHARE = 0.08
#: Width of a diagonal band without its overlap.
BAND = 16
BLOCK_CHARS = 4_000_000
#: Characters of text searched at a time, which bounds the memory of a task.
CHUNK_CHARS = 1 << 17


def normalised(text: str) -> str:
    """Lower case, with every run of white space as one space."""
    return " ".join(text.lower().split())


def _points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")


def _grams(points: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of ``GRAM`` characters."""
    count = max(0, len(points) - GRAM + 1)
    grams = np.zeros(count, dtype=np.uint64)
    for k in range(GRAM):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + points[k : k + count]
    return grams ^ (grams >> np.uint64(29))


def _index(windows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The q-grams of all windows in order, with their window, place and
    weight.

    A q-gram that a window repeats closely, as a row of dashes does, is not
    listed at each place but once every ``BAND`` places from its first to its
    last, so that it still meets every band that it can lie in. Each time it
    weighs as much as all its places, which may bring a window to be compared in
    vain but never hides one."""
    grams = np.concatenate(windows)
    owners = np.repeat(np.arange(len(windows)), [len(w) for w in windows])
    places = np.concatenate([np.arange(len(w)) for w in windows])
    order = np.lexsort((places, owners, grams))
    grams, owners, places = grams[order], owners[order], places[order]
    starts = np.flatnonzero(np.r_[True, (grams[1:] != grams[:-1]) | (owners[1:] != owners[:-1])])
    sizes = np.diff(np.r_[starts, len(grams)])
    weights = np.repeat(sizes, sizes)
    kept = weights == 1
    for start, size in zip(starts[sizes > 1].tolist(), sizes[sizes > 1].tolist(), strict=True):
        first, last = places[start], places[start + size - 1]
        spread = [*range(first, last, BAND), last]
        if len(spread) < size:
            places[start : start + len(spread)] = spread
            kept[start : start + len(spread)] = True
        else:
            weights[start : start + size] = 1
            kept[start : start + size] = True
    return grams[kept], owners[kept], places[kept], weights[kept]


@dataclass
class Windows:
    """The searched windows and an index from q-gram to its places in them."""

    items: np.ndarray
    texts: np.ndarray  # one padded row of characters each
    lengths: np.ndarray
    budgets: np.ndarray
    grams: np.ndarray  # sorted
    owners: np.ndarray
    places: np.ndarray
    weights: np.ndarray
    sieve: np.ndarray  # one bit for each slot, eight a byte

    @classmethod
    def of(cls, items: list[tuple[int, str]]) -> Windows | None:
        items_of, rows = [], []
        for item, text in items:
            points = _points(normalised(text))
            last = len(points) - WINDOW
            starts = [*range(0, last, WINDOW // 2), last] if last > 0 else [0]
            for start in starts if len(points) >= GRAM else []:
                items_of.append(item)
                rows.append(points[start : start + WINDOW])
        if not rows:
            return None
        lengths = np.array([len(r) for r in rows])
        texts = np.zeros((len(rows), WINDOW), dtype=np.uint32)
        for row, points in zip(texts, rows, strict=True):
            row[: len(points)] = points
        grams, owners, places, weights = _index([_grams(r) for r in rows])
        slots = 1 << max(16, int(len(grams) * 64).bit_length())
        sieve = np.zeros(slots // 8, dtype=np.uint8)
        slot = grams & np.uint64(slots - 1)
        np.bitwise_or.at(sieve, slot >> np.uint64(3), np.uint8(1) << (slot & np.uint64(7)).astype(np.uint8))
        return cls(
            items=np.array(items_of),
            texts=texts,
            lengths=lengths,
            budgets=np.minimum((lengths * EDIT_SHARE).astype(int), lengths // GRAM - 1),
            grams=grams,
            owners=owners,
            places=places,
            weights=weights,
            sieve=sieve,
        )

    def search(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Windows found in the text, about where the middle of each lies, and
        its edits."""
        grams = _grams(points)
        slot = grams & np.uint64(8 * len(self.sieve) - 1)
        at = np.flatnonzero(self.sieve[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1)
        first = np.searchsorted(self.grams, grams[at], "left")
        counts = np.searchsorted(self.grams, grams[at], "right") - first
        hit = np.repeat(first - np.r_[0, np.cumsum(counts)[:-1]], counts) + np.arange(counts.sum())
        owner = self.owners[hit]
        diagonal = np.repeat(at, counts) - self.places[hit] + WINDOW
        # A diagonal near the start of a band also belongs to the band before.
        band = diagonal // BAND
        early = diagonal % BAND < self.budgets[owner]
        span = (len(points) + 2 * WINDOW) // BAND + 2
        keys = np.r_[owner * span + band + 1, owner[early] * span + band[early]]
        keys, which = np.unique(keys, return_inverse=True)
        weights = self.weights[hit]
        shared = np.bincount(which, np.r_[weights, weights[early]], len(keys))
        owner, band = keys // span, keys % span - 1
        bound = self.lengths[owner] + 1 - GRAM * (self.budgets[owner] + 1)
        owner, band = owner[shared >= bound], band[shared >= bound]
        edits, ends = self._aligned(points, owner, band * BAND - WINDOW)
        fits = edits <= self.budgets[owner]
        # Edits move either end of a match, but never its middle, past the end
        # of the document it lies in.
        return owner[fits], (ends - self.lengths[owner] // 2)[fits], edits[fits]

    def _aligned(self, points: np.ndarray, owner: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Fewest edits that turn each window into a stretch of text whose
        path stays within the edit budget of the window's band, and where that
        stretch ends."""
        slack = int(self.budgets.max())
        width = BAND + 3 * slack
        padded = np.r_[np.zeros(2 * WINDOW, np.uint32), points, np.zeros(3 * WINDOW + width, np.uint32)]
        columns = np.arange(width)
        origin = (start - slack + 2 * WINDOW)[:, None] + columns
        cost = np.zeros((len(owner), width), dtype=np.int32)
        best = np.zeros(len(owner), dtype=np.int32)
        last = np.zeros(len(owner), dtype=np.int64)
        for i in range(WINDOW):
            step = cost + (padded[origin + i] != self.texts[owner, i][:, None])
            step[:, :-1] = np.minimum(step[:, :-1], cost[:, 1:] + 1)
            cost = np.minimum.accumulate(step - columns, axis=1) + columns
            ends = self.lengths[owner] == i + 1
            best[ends] = cost[ends].min(axis=1)
            last[ends] = start[ends] - slack + cost[ends].argmin(axis=1) + i + 1
        return best, last


def _pieces(texts: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Chunks of normalised text, with the row and the first position of each
    of their parts. Parts are divided by a character that no window has; long
    texts are cut into parts that overlap by two windows."""
    parts: list[str] = []
    rows, offsets, size = [], [], 0

    def chunk() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        starts = np.cumsum([0] + [len(p) + 1 for p in parts[:-1]])
        return _points("\0".join(parts)), np.array(rows), np.c_[starts, offsets]

    for row, text in enumerate(texts):
        text = normalised(text)
        for start in range(0, max(1, len(text) - 2 * WINDOW), CHUNK_CHARS):
            part = text[start : start + CHUNK_CHARS + 2 * WINDOW]
            parts.append(part)
            rows.append(row)
            offsets.append(start)
            size += len(part)
            if size >= CHUNK_CHARS:
                yield chunk()
                parts, rows, offsets, size = [], [], [], 0
    if parts:
        yield chunk()


def _blocks(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[list[tuple[int, str]]]:
    block, size = [], 0
    for item, text in benchmark.where(F.col(text_col).isNotNull()).select(item_col, text_col).toLocalIterator():
        if block and size + len(text) > BLOCK_CHARS:
            yield block
            block, size = [], 0
        block.append((item, text))
        size += len(text)
    if block:
        yield block


def benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
) -> DataFrame:
    """``(id_col, item_col, windows, start, edits)`` for every row of ``docs``
    and benchmark item of which it has a passage: how many of the item's
    windows were found, about where in the normalised text the first one
    starts, and the fewest edits of any.

    Case and white space do not matter. Items shorter than a q-gram are too
    short to be told from ordinary text and match nothing, and neither do NULL
    or empty texts. Repeated rows each get their results. Items with a NULL id
    count as one. Other columns are not read.
    """
    spark = docs.sparkSession
    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = (
        f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, "
        f"`{item_col}` {benchmark.schema[item_col].dataType.simpleString()}, windows long, start long, edits int"
    )
    found = spark.createDataFrame([], schema)
    for block in _blocks(benchmark, item_col, "text"):
        windows = Windows.of(block)
        if windows is None:
            continue
        sent = spark.sparkContext.broadcast(windows)

        def search(batches: Iterator[pd.DataFrame], sent=sent) -> Iterator[pd.DataFrame]:
            held = sent.value
            for batch in batches:
                hits = []
                for points, rows, places in _pieces(batch["text"]):
                    owner, middle, edits = held.search(points)
                    part = np.searchsorted(places[:, 0], middle, "right") - 1
                    start = middle - (held.lengths[owner] + 1) // 2
                    hits.append(
                        pd.DataFrame({
                            "row": rows[part],
                            "item": held.items[owner],
                            "window": owner,
                            "start": np.maximum(start - places[part, 0], 0) + places[part, 1],
                            "edits": edits,
                        })
                    )
                if not hits or not sum(map(len, hits)):
                    continue
                found = pd.concat(hits).groupby(["row", "item"], dropna=False, as_index=False).agg(
                    windows=("window", "nunique"), start=("start", "min"), edits=("edits", "min")
                )
                found.insert(0, id_col, batch["id"].to_numpy()[found.pop("row")])
                yield found.set_axis([id_col, item_col, "windows", "start", "edits"], axis=1)

        found = found.union(texts.mapInPandas(search, schema))
    return found


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document that has a passage of a benchmark item, with the item."""
    return benchmark_passages(
        spark.read.parquet(f"{source_dir}/documents.parquet"), spark.read.parquet(f"{source_dir}/benchmark.parquet")
    )
