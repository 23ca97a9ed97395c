"""Token ids of whole texts, with each distinct word encoded once."""

from __future__ import annotations

import os
import string
from functools import cache

import numpy as np
import pyarrow as pa

#: Words whose ids a task remembers.
KNOWN_WORDS = 800_000
#: Words encoded as one text.
GROUP_WORDS = 256
#: What the tokenizer puts at the end of each of its units.
UNIT_END = "</w>"


def _units(word: str) -> int:
    """How many units the tokenizer makes of a word, if that is letters and
    perhaps punctuation after them; else 0."""
    if word.isalpha():
        return 1
    return 2 if word.rstrip(string.punctuation).isalpha() else 0


class WordTokenizer:
    """Encodes with a tokenizer that drops white space and never joins words,
    so a text's ids are those of its words, one after the other."""

    def __init__(self, path: str, known_words: int = KNOWN_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        self._encode = tokenizer.encode_batch_fast
        self._ends_unit = np.zeros(tokenizer.get_vocab_size(), dtype=bool)
        self._ends_unit[[i for token, i in tokenizer.get_vocab().items() if token.endswith(UNIT_END)]] = True
        self._known: dict[str, bytes] = {}
        self._known_words = known_words

    def _learn(self, words: list[str]) -> None:
        """Encode the words not met before. Plain words are encoded many at a
        time and told apart by their units."""
        if len(self._known) > self._known_words:
            self.forget()
        plain: list[str] = []
        units: list[int] = []
        other: list[str] = []
        for word in set(words).difference(self._known):
            if count := _units(word):
                plain.append(word)
                units.append(count)
            else:
                other.append(word)
        starts = range(0, len(plain), GROUP_WORDS)
        groups = [plain[at : at + GROUP_WORDS] for at in starts]
        for at, group, encoded in zip(
            starts, groups, self._encode([" ".join(g) for g in groups], add_special_tokens=False), strict=True
        ):
            ids = np.array(encoded.ids, dtype="<u4")
            ends = np.flatnonzero(self._ends_unit[ids]) + 1
            last = np.cumsum(units[at : at + GROUP_WORDS])
            if len(ends) != last[-1]:  # a letter that becomes several in lower case
                other += group
                continue
            cuts = (ends[last - 1] * 4).tolist()
            data = ids.tobytes()
            self._known.update(zip(group, [data[i:j] for i, j in zip([0, *cuts], cuts)]))
        for word, encoded in zip(other, self._encode(other, add_special_tokens=False), strict=True):
            self._known[word] = np.array(encoded.ids, dtype="<u4").tobytes()

    def forget(self) -> None:
        """Free the memory; Python workers outlive their tasks."""
        self._known.clear()
        pa.default_memory_pool().release_unused()

    def encode(self, words: pa.DictionaryArray) -> pa.BinaryArray:
        """The little-endian 32-bit ids of each word."""
        distinct = words.dictionary.to_pylist()
        self._learn(distinct)
        return pa.array(map(self._known.__getitem__, distinct), pa.binary(), size=len(distinct)).take(words.indices)


@cache
def word_tokenizer(path: str, known_words: int = KNOWN_WORDS) -> WordTokenizer:
    """The worker's tokenizer for this file."""
    return WordTokenizer(path, known_words)
