"""Token ids of whole texts, with each distinct word encoded once per batch of work."""

from __future__ import annotations

import string
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

#: Letters after which punctuation is encoded on its own.
LETTERS = frozenset(c for c in map(chr, range(0x250)) if c.isalpha())


class WordEncoder:
    """Ids of a byte-level BPE tokenizer, as little-endian unsigned 32-bit integers.

    Such a tokenizer splits a text before every space or line break that has a
    visible character on either side, so the words between can be encoded on
    their own and looked up from then on.  It also splits between a letter and
    punctuation, so a word is encoded once for all punctuation that follows it.  A
    text with other white space next to a space or line break is encoded as a whole.
    """

    #: Words kept for later batches: the first so many, none longer than this.
    KEPT_WORDS, KEPT_LENGTH = 700_000, 40
    #: New words that are encoded together, as lines of one text.
    LINES = 200

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[str, bytes] = {}
        self.line_break = self.tokenizer.encode("\n", add_special_tokens=False).ids[0]

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _lines(self, words: list[str]) -> Iterator[bytes]:
        """Ids of words without white space, but for a line break that they may start with."""
        own = [w[0] == "\n" for w in words]
        lines = [w if at_start else "\n " + w for w, at_start in zip(words, own)]
        texts, own = ["".join(lines[at:at + self.LINES]) for at in range(0, len(lines), self.LINES)], iter(own)
        for encoded in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False):
            ids = np.array(encoded.ids, "<u4")
            data, starts = ids.tobytes(), (4 * np.flatnonzero(ids == self.line_break)).tolist()
            for start, stop in zip(starts, [*starts[1:], len(data)]):
                yield data[start if next(own) else start + 4:stop]

    def _learn(self, new: list[str]) -> None:
        heads = [w.rstrip(string.punctuation) for w in new]
        heads = [head if head[-1:] in LETTERS else w for head, w in zip(heads, new)]
        lines, others = [], []
        for w in set(heads).difference(self.known):
            (lines if w.strip("\n") and w.strip("\n").isprintable() else others).append(w)
        ids = dict(zip(lines, self._lines(lines)))
        ids.update(zip(others, self._ids([w if w[:1] == "\n" else " " + w for w in others])))
        tails = [w[len(head):] for head, w in zip(heads, new)]
        after = dict(zip(few := list(set(tails)), self._ids(few)))
        self.known.update([(w, (ids.get(head) or self.known[head]) + after[tail]) for w, head, tail in zip(new, heads, tails)])

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [t.replace("\n", " \n").split(" ") for t in texts]
        firsts = self._ids([words.pop(0) for words in split])
        new = list(set().union(*split).difference(self.known))
        room = self.KEPT_WORDS - len(self.known)
        self._learn(new)
        # These are never kept, so they are new in every batch.
        unsafe = {w for w in new if not w or (w[0].isspace() and (w[0] != "\n" or not w[1:] or w[1].isspace()))}
        find = self.known.__getitem__
        out = [self._ids([text])[0] if unsafe and not unsafe.isdisjoint(words) else first + b"".join(map(find, words))
               for text, words, first in zip(texts, split, firsts)]
        for i, w in enumerate(new):
            if i >= room or len(w) > self.KEPT_LENGTH or w in unsafe:
                del self.known[w]
        return out


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """One encoder per Python worker, kept from task to task."""
    return WordEncoder(path)


@lru_cache(maxsize=8)
def vocabulary_size(path: str) -> int:
    return Tokenizer.from_file(path).get_vocab_size()
