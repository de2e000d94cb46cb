"""Token counts under a unigram tokenizer, without building the tokens.

For each word, an Aho-Corasick automaton lists every vocabulary piece in it by
its end.  Going through the ends, only the best score and its number of pieces
are carried.  Ties go to the piece that starts first, as in the tokenizers
library, so counts equal the length of its output.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
#: Below the lowest score of the vocabulary: what a character that no piece covers costs.
UNKNOWN_PENALTY = 10.0


def vocabulary(model: str) -> list[tuple[str, float]]:
    """Pieces and scores of a sentencepiece model file, without its control, unknown and byte pieces."""
    m = SentencePieceProcessor(model_file=model)
    return [(m.id_to_piece(i), m.get_score(i)) for i in range(m.get_piece_size())
            if not (m.is_control(i) or m.is_unknown(i) or m.is_byte(i) or m.is_unused(i))]


class PieceCounter:
    KEPT_WORDS = 1_000_000

    def __init__(self, pieces: Sequence[tuple[str, float]]):
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
        self.known: dict[str, int] = {}

    def word(self, word: str) -> int:
        """Pieces on the best path over ``word``; unknown characters in a row count once."""
        n = len(word)
        ending: list[list] = [[] for _ in range(n + 1)]
        for last, (length, score) in self.automaton.iter(word):
            ending[last + 1].append((last + 1 - length, score))
        scores, counts, unknown = [0.0] * (n + 1), [0] * (n + 1), [False] * (n + 1)
        for end in range(1, n + 1):
            best, start_at, whole = None, end - 1, False
            for start, score in sorted(ending[end]):
                whole = whole or start == end - 1
                total = score + scores[start]
                if best is None or total > best:
                    best, start_at = total, start
            if not whole and (best is None or self.unknown + scores[end - 1] > best):
                scores[end], unknown[end] = self.unknown + scores[end - 1], True
                counts[end] = counts[end - 1] + (not unknown[end - 1])
            else:
                scores[end], counts[end] = best, counts[start_at] + 1
        return counts[n]

    def text(self, text: str | None) -> int:
        """Pieces of a whole text; every space starts a new word."""
        if not text:
            return 0
        words = text.replace(SPACE, " ").removeprefix(" ").split(" ")
        known, total = self.known, 0
        for w in words:
            n = known.get(w)
            if n is None:
                n = self.word(SPACE + w)
                if len(w) <= 40:
                    known[w] = n
            total += n
        if len(known) > self.KEPT_WORDS:
            known.clear()
        return total


@lru_cache(maxsize=1)
def piece_counter(model: str) -> PieceCounter:
    """One counter per Python worker, kept from task to task."""
    return PieceCounter(vocabulary(model))


def count_tokens(docs: DataFrame, model: str, text: str = "text") -> DataFrame:
    """``row`` (all input columns) and ``n_tokens``; a null or empty text has 0.

    ``model`` is a sentencepiece model file that every executor has; its pieces
    and scores are used as a unigram vocabulary.
    """
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = piece_counter(model)
        for texts in batches:
            yield pd.Series([counter.text(t) for t in texts], dtype="int64")

    counted = F.pandas_udf(run, "long")
    return docs.select(F.struct("*").alias("row"), counted(F.coalesce(F.col(text), F.lit(""))).alias("n_tokens"))
