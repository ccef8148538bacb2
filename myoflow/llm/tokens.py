"""Token ids of whole texts for vocabularies that ignore case and white space.

Corpora repeat their words, so each distinct word is encoded once per process.
Plain words go through `tiktoken`, which applies the vocabulary's merges several
times faster; all others go through `tokenizers`. The ids are the same as those
of `tokenizers` for the whole text.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: Distinct words a process remembers before it starts afresh.
REMEMBERED = 150_000
#: Ends each word for `tiktoken`, in place of the vocabulary's own word end.
_END = "\0"
_WORD_END = "</w>"


def _byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for:
    printable Latin-1 characters for themselves, those from 256 on for the rest."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _merger(vocabulary: str) -> tuple[tiktoken.Encoding, np.ndarray, np.ndarray]:
    """The merges of a `tokenizers` file for `tiktoken`, the vocabulary's id for
    each of its ranks, and which ranks end a word."""
    with open(vocabulary, encoding="utf-8") as file:
        model = json.load(file)["model"]
    alphabet = _byte_alphabet()
    pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    singles = list(alphabet)
    names = singles + [c + _WORD_END for c in singles] + ["".join(p).replace(_WORD_END, "") + _WORD_END * p[1].endswith(_WORD_END)
                                                         for p in pairs]
    ranks = {}
    for rank, name in enumerate(names):
        stem = name.removesuffix(_WORD_END)
        ranks[bytes(alphabet[c] for c in stem) + _END.encode() * (stem != name)] = rank
    encoding = tiktoken.Encoding("merges", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})
    return (encoding, np.array([model["vocab"][n] for n in names], np.uint32),
            np.array([n.endswith(_WORD_END) for n in names]))


class Numbers(dict):
    """Numbers words in the order in which they are first looked up."""

    def __init__(self, words: Iterable[str | bytes] = ()):
        self.new: list[str | bytes] = []
        for word in words:
            self[word]

    def __missing__(self, word: str | bytes) -> int:
        self[word] = n = len(self)
        self.new.append(word)
        return n


class WordTokenizer:
    """Encodes texts word by word. Words are parted at blanks and line feeds; a
    null text has no ids."""

    def __init__(self, vocabulary: str):
        self._tokenizer = Tokenizer.from_file(vocabulary)
        self._merger, self._own_ids, self._ends_word = _merger(vocabulary)
        self._forget()

    def _forget(self) -> None:
        self._numbers = Numbers()
        self._starts = np.zeros(1, np.int64)  # where each word's ids start, and where the last ones end
        self._ids = np.zeros(0, np.uint32)

    def _learn(self) -> None:
        """Encode the words that were looked up for the first time."""
        words, self._numbers.new = self._numbers.new, []
        joined, parts, others = [], np.zeros(len(words), np.int64), {}
        for i, word in enumerate(words):
            stem = word[:-1] if word[-1:] in (".", ",") else word
            lower = stem.lower()
            if lower.isalpha() and "Σ" not in stem and (stem.isascii() or is_normalized("NFC", stem)):
                joined.append(lower)
                if stem != word:
                    joined.append(word[-1])
                parts[i] = 1 + (stem != word)
            else:
                others[i] = np.array(self._tokenizer.encode(word, add_special_tokens=False).ids, np.uint32)
        ranks = np.array(self._merger.encode_ordinary("".join([w + _END for w in joined])), np.int64)
        ends = np.concatenate([[0], np.flatnonzero(self._ends_word[ranks]) + 1]) if joined else np.zeros(1, np.int64)
        bounds = ends[np.concatenate([[0], np.cumsum(parts)])]
        lengths, ids = np.diff(bounds), self._own_ids[ranks]
        if others:
            at = bounds[list(others)]
            ids = np.insert(ids, np.repeat(at, [len(x) for x in others.values()]), np.concatenate(list(others.values())))
            lengths[list(others)] = [len(x) for x in others.values()]
        self._starts = np.concatenate([self._starts, self._starts[-1] + np.cumsum(lengths)])
        self._ids = np.concatenate([self._ids, ids])

    def encode(self, texts: Sequence[str | None]) -> list[np.ndarray]:
        """The ids of each text."""
        if len(self._numbers) > REMEMBERED:
            self._forget()
        find = self._numbers.__getitem__
        numbers = [np.fromiter(map(find, words), np.int64, len(words))
                   for words in ((t or "").replace("\n", " ").split(" ") for t in texts)]
        if self._numbers.new:
            self._learn()
        return [self._gather(n) for n in numbers]

    def _gather(self, numbers: np.ndarray) -> np.ndarray:
        starts = self._starts[numbers]
        lengths = self._starts[numbers + 1] - starts
        ends = np.cumsum(lengths)
        return self._ids[np.arange(ends[-1]) + np.repeat(starts - ends + lengths, lengths)]


@lru_cache(maxsize=1)
def word_tokenizer(vocabulary: str) -> WordTokenizer:
    """The process's tokenizer, which keeps what it has learnt between tasks."""
    return WordTokenizer(vocabulary)
