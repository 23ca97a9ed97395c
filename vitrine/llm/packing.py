"""Packing of documents into training sequences of bounded length.

Documents follow each other in table order. Dynamic programming chooses where
one sequence ends and the next begins: at the end of a document or sentence,
so that padding plus a penalty for each divided document is smallest. The
best start for a sequence ending at a boundary is the minimum over a sliding
window of earlier boundaries, which a monotone queue yields in constant time,
so the work is linear in the number of sentences.

Every task packs the documents it reads, without a shuffle, in stretches of
``STRETCH`` sequences. Only a task's last sequence may be short.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tokens import KNOWN_WORDS, WordTokenizer, word_tokenizer

SEQUENCE_TOKENS = 2048
END_ID = 1
#: Cost, in padding tokens, of a cut between two sentences of a document, and
#: of one inside a sentence.
SENTENCE_CUT = 4
WORD_CUT = 16
#: Sentences longer than this may be cut inside, once every so many tokens.
LONG_SENTENCE = 64
#: Sequences whose cuts are chosen together.
STRETCH = 256
#: Bytes of text tokenized at a time; a longer text is taken whole.
CHUNK_BYTES = 1 << 22
ID_BYTES = 4

#: Words that end a sentence; a line break counts as a word.
_SENTENCE_END = r"[.!?]$|^\n$"


def choose_cuts(ends: list[int], penalties: list[int], limit: int, final: bool) -> tuple[list[int], int]:
    """Ends of the sequences that cost least, as positions in ``ends``, and
    their cost.

    ``ends`` are the increasing token counts at which a cut may be made, at
    most ``limit`` apart, and ``penalties`` what a cut there costs. A sequence
    costs its padding and the penalty at its end. If ``final``, the last
    sequence ends at the last boundary; otherwise at the cheapest of those
    within ``limit`` of it, which leaves the rest for later documents.
    """
    costs, previous = [], []
    queue = deque([(0, -1, 0)])  # increasing cost + tokens of a sequence's start
    for at, (end, penalty) in enumerate(zip(ends, penalties, strict=True)):
        while end - queue[0][2] > limit:
            queue.popleft()
        value, start, _ = queue[0]
        cost = value + limit - end + penalty
        costs.append(cost)
        previous.append(start)
        value = cost + end
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, at, end))
    last = len(ends) - 1
    if not final:
        near = [i for i in range(len(ends) - 1, -1, -1) if ends[i] > ends[-1] - limit]
        last = min(near, key=lambda i: (costs[i], -i))
    cuts, at = [], last
    while at >= 0:
        cuts.append(at)
        at = previous[at]
    return cuts[::-1], costs[last]


def _chunks(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Runs of texts of bounded size, each with the position of its first."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(int(np.searchsorted(ends, before + CHUNK_BYTES, side="right")), start + 1)
        yield start, texts[start:stop]
        start = stop


def _tokenized(texts: pa.Array, words: WordTokenizer) -> Iterator[tuple[bytes, list[int]]]:
    """For each text its token ids and how many there are up to the end of
    each sentence."""
    split = pc.split_pattern(pc.replace_substring(texts, "\n", " \n "), " ")
    held = split.flatten().dictionary_encode()
    _, offsets, ids = words.encode(held).buffers()
    ends = np.frombuffer(offsets, dtype=np.int32, offset=4, count=len(held))
    closes = pc.match_substring_regex(held.dictionary, _SENTENCE_END).to_numpy(zero_copy_only=False)
    last = split.offsets.to_numpy()[1:] - 1  # every text has a word, be it an empty one
    closing = closes[held.indices.to_numpy()]
    closing[last] = True
    closing = np.flatnonzero(closing)
    first = begin = 0
    for until, end in zip(np.searchsorted(closing, last, side="right").tolist(), ends[last].tolist(), strict=True):
        yield ids[begin:end].to_pybytes(), ((ends[closing[first:until]] - begin) // ID_BYTES).tolist()
        first, begin = until, end


class Packer:
    """Packs a stream of tokenized documents, remembering at most about one
    stretch of them."""

    def __init__(self, limit: int):
        self._limit = limit
        self._docs: deque[tuple[object, bytes, int]] = deque()  # id, all token ids, first unpacked token
        self._ends: list[int] = []
        self._penalties: list[int] = []
        self._sequence = 0

    def add(self, doc: object, ids: bytes, sentence_ends: list[int]) -> Iterator[tuple]:
        """Take a document; yields the pieces that are decided by now."""
        begin = at = self._ends[-1] if self._ends else 0
        for end in sentence_ends:
            end += begin
            while end - at > LONG_SENTENCE:
                at += LONG_SENTENCE
                self._ends.append(at)
                self._penalties.append(WORD_CUT)
            if end > at:
                self._ends.append(at := end)
                self._penalties.append(SENTENCE_CUT)
        self._penalties[-1] = 0
        self._docs.append((doc, ids, 0))
        if at >= STRETCH * self._limit:
            yield from self._pack(final=False)

    def finish(self) -> Iterator[tuple]:
        if self._ends:
            yield from self._pack(final=True)

    def _pack(self, final: bool) -> Iterator[tuple]:
        cuts, _ = choose_cuts(self._ends, self._penalties, self._limit, final)
        begin = 0
        for cut in cuts:
            end = self._ends[cut]
            offset = 0
            while offset < end - begin:
                doc, ids, start = self._docs.popleft()
                total = len(ids) // ID_BYTES
                length = min(total - start, end - begin - offset)
                yield doc, start, length, total, self._sequence, offset, ids[start * ID_BYTES : (start + length) * ID_BYTES]
                offset += length
                if start + length < total:
                    self._docs.appendleft((doc, ids, start + length))
            self._sequence += 1
            begin = end
        self._ends = [end - begin for end in self._ends[cuts[-1] + 1 :]]
        self._penalties = self._penalties[cuts[-1] + 1 :]


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    sequence_tokens: int = SEQUENCE_TOKENS,
    known_words: int = KNOWN_WORDS,
) -> DataFrame:
    """One row per piece of a document that lies in one sequence: ``id_col``,
    ``start`` and ``length`` in the document's tokens, ``doc_tokens``,
    ``sequence_id``, ``offset`` in the sequence, and ``ids``, the piece's
    token ids as little-endian 32-bit integers.

    ``tokenizer`` is a tokenizer file that every executor can read, of a kind
    that drops white space. Each document ends with the id ``END_ID``, so a
    NULL or empty text is that one token. Repeated rows are packed each time,
    NULL ids are kept, and other columns are not read. Each task remembers the
    ids of about ``known_words`` words; fewer take less memory and more time.
    """
    kind = docs.schema[id_col].dataType
    chosen = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    schema = (
        f"`{id_col}` {kind.simpleString()}, start long, length long, doc_tokens long, "
        "sequence_id long, offset long, ids binary"
    )
    end = END_ID.to_bytes(ID_BYTES, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(tokenizer, known_words)
        packer = Packer(sequence_tokens)
        first_sequence = TaskContext.get().partitionId() << 32
        id_type = None

        def rows(pieces: list[tuple]) -> pa.RecordBatch:
            doc, start, length, total, sequence, offset, ids = zip(*pieces, strict=True)
            numbers = [pa.array(x, pa.int64()) for x in (start, length, total, [first_sequence + s for s in sequence], offset)]
            return pa.RecordBatch.from_arrays(
                [pa.array(doc, id_type), *numbers, pa.array(ids, pa.binary())],
                [id_col, "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
            )

        for batch in batches:
            id_type = batch.schema.field("id").type
            for first, texts in _chunks(batch.column(1)):
                pieces = []
                for at, (ids, sentence_ends) in enumerate(_tokenized(texts, words), first):
                    sentence_ends.append(len(ids) // ID_BYTES + 1)
                    pieces += packer.add(batch.column(0)[at].as_py(), ids + end, sentence_ends)
                if pieces:
                    yield rows(pieces)
        words.forget()
        if pieces := list(packer.finish()):
            yield rows(pieces)

    return chosen.mapInArrow(pack, schema)


def packed_sequences(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each document's tokens lie in the packed sequences, with a
    checksum of the ids instead of the ids themselves."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    packed = pack_documents(
        spark.read.parquet(f"{source_dir}/documents.parquet"), os.path.join(folder, "word_bpe_49k.json")
    )
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
