"""Token ids of whole texts, from a tokenizer file, for many texts at a time.

The tokenizer must work word by word and ignore the case of A-Z: white space
separates its pieces, and so does a letter followed by punctuation. A text's ids
are then those of its words in a row, and each distinct word is encoded once per
worker and looked up after that. A tokenizer of another kind is refused.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Timer

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from commentflow.llm.hash_index import HashIndex
from commentflow.llm.words import Words, row_chunks, text_buffers, words_of

_AT_ONCE = 4096
_kept: dict[str, tuple[WordTokenizer, Timer]] = {}  # by definition, while no task uses them
_PROBE = "The word-list, it's \tHERE (12).\n<A> b"
_PROBE_PARTS = ["the", "word", "-list", ",", "it's", "here", "(12).", "<a", ">", "b"]


class WordTokenizer:
    """Encodes words and keeps up to ``max_words`` of them; then it starts afresh."""

    def __init__(self, definition: str, max_words: int = 1_000_000) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._max_words = max_words
        added = self._tokenizer.get_added_tokens_decoder().values()
        self._special = [token.content.lower().encode() for token in added]
        if self._ids_of(_PROBE) != [i for part in _PROBE_PARTS for i in self._ids_of(part)]:
            raise ValueError("this tokenizer does not work word by word, ignoring case")
        self._reset()

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _reset(self) -> None:
        self._index = HashIndex()
        self._ids = np.zeros(1 << 16, np.uint32)
        self._start = np.zeros(1 << 16, np.int64)  # start[i + 1] ends word i

    def _learn(self, words: Words, new: np.ndarray) -> None:
        data = words.data.tobytes()
        texts = [
            data[a:b].decode("utf-8", "replace")
            for a, b in zip(words.start[new].tolist(), words.end[new].tolist(), strict=True)
        ]
        # A few at a time: an encoding takes far more memory than its ids.
        found = [
            e.ids
            for i in range(0, len(texts), _AT_ONCE)
            for e in self._tokenizer.encode_batch_fast(texts[i : i + _AT_ONCE], add_special_tokens=False)
        ]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        n, total = self._index.size, int(lengths.sum())
        used = int(self._start[n])
        while len(self._start) < n + len(new) + 1:
            self._start = np.concatenate([self._start, np.zeros_like(self._start)])
        while len(self._ids) < used + total:
            self._ids = np.concatenate([self._ids, np.zeros_like(self._ids)])
        self._ids[used : used + total] = np.fromiter(
            (i for ids in found for i in ids), np.uint32, total
        )
        self._start[n + 1 : n + len(new) + 1] = used + np.cumsum(lengths)
        self._index.add(words.hash[new])

    def encode(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(first row, ids of a run of rows, bounds of each row's ids), run after run."""
        # Special tokens are case-sensitive: texts that may hold one are not folded.
        data, offsets = text_buffers(column)
        lower = not any(
            token in part
            for first, last in row_chunks(offsets)
            for part in [data[offsets[first] : offsets[last]].tobytes().lower()]
            for token in self._special
        )
        del data, offsets
        for words in words_of(column, lower, cut_marks=True):
            if self._index.size > self._max_words:
                self._reset()
            row = self._index.find(words.hash)
            missing = np.flatnonzero(row < 0)
            if len(missing):
                _, first = np.unique(words.hash[missing], return_index=True)
                self._learn(words, missing[first])
                row[missing] = self._index.find(words.hash[missing])
            start = self._start[row]
            length = self._start[row + 1] - start
            ends = np.concatenate([[0], np.cumsum(length)])
            at = np.arange(ends[-1]) + np.repeat(start - ends[:-1], length)
            yield words.first_row, self._ids[at], ends[words.bounds]


def _give_up(definition: str) -> None:
    _kept.pop(definition, None)
    pa.default_memory_pool().release_unused()


@contextmanager
def word_tokenizer(definition: str, keep_seconds: float = 5) -> Iterator[WordTokenizer]:
    """The worker's tokenizer for a definition, with the words it knows from earlier tasks.

    It is given up if no task asks for it again within ``keep_seconds``: Spark keeps the
    worker for later jobs, which need the memory.
    """
    encoder, timer = _kept.pop(definition, (None, None))
    if timer:
        timer.cancel()
    encoder = encoder or WordTokenizer(definition)
    try:
        yield encoder
    finally:
        timer = Timer(keep_seconds, _give_up, [definition])
        timer.daemon = True
        _kept[definition] = encoder, timer
        timer.start()
