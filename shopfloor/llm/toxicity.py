"""Toxicity scores from a weighted lexicon, matched after undoing letter disguises.

Text is folded first: upper case, look-alike letters of other alphabets and
digits inside words become the plain letters they stand for.  The lexicon
holds word beginnings and whole words with weights; an Aho-Corasick automaton
finds them all in one pass over the text.  Exception phrases are found in the
same pass and cover the entries inside them.  The weights found are divided by
the text's length.  Entries, exceptions and the cutoff are learned from
labelled documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored

#: Letters of other alphabets that look like Latin ones, and the digits and signs written for letters.
DISGUISED, PLAIN = "аеорсухіјѕԁοαεικνρτυ0134578@", "aeopcyxijsdoaeiknptuoieastba"
LOOKALIKES = str.maketrans(DISGUISED, PLAIN)
WORD = re.compile(r"\w+")
#: Beginnings of a word that may become entries; a whole word ends with END.
STEM_LENGTHS = range(3, 9)
END = "$"


@dataclass(frozen=True)
class Lexicon:
    """Entries with weights, exception phrases, and the weight per length at which a text counts as toxic."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = ()
    cutoff: float = 1.0


def fold(text: str) -> str:
    return text.lower().translate(LOOKALIKES)


class Matcher:
    """Total weight of a lexicon's entries in a text, and the words that they are in."""

    #: Words added to a text's length, so that one match in a very short text isn't everything.
    SMOOTH = 20

    def __init__(self, lexicon: Lexicon):
        self.lexicon = lexicon
        self.automaton = ahocorasick.Automaton()
        for entry, weight in lexicon.weights.items():
            word = entry.removesuffix(END)
            known = self.automaton.get(word, (0, [], False))
            self.automaton.add_word(word, (len(word), known[1] + [(weight, entry.endswith(END))], False))
        for phrase in lexicon.exceptions:
            known = self.automaton.get(phrase, (0, [], False))
            self.automaton.add_word(phrase, (len(phrase), known[1], True))
        self.automaton.make_automaton()

    def matches(self, folded: str) -> Iterator[tuple[int, float]]:
        """Start and weight of each matched word outside exception phrases."""
        if not self.lexicon.weights:
            return
        found, covered = {}, []
        for last, (length, entries, exception) in self.automaton.iter(folded):
            start, ends = last - length + 1, not folded[last + 1:last + 2].isalnum()
            if start and folded[start - 1].isalnum():
                continue
            if exception and ends:
                covered.append((start, last))
            for weight, whole in entries:
                if ends or not whole:
                    found[start] = max(found.get(start, 0.0), weight)
        for start, weight in found.items():
            if not any(a <= start <= b for a, b in covered):
                yield start, weight

    def rate(self, text: str | None) -> float:
        """Weight of all matches per 100 words."""
        folded = fold(text or "")
        total = sum(weight for _, weight in self.matches(folded))
        return 100 * total / (len(folded.split()) + self.SMOOTH) if total else 0.0


def stem_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """In how many toxic and clean documents of this task each possible entry occurs."""
    counts = {0: Counter(), 1: Counter()}
    for batch in batches:
        for text, toxic in zip(batch.text, batch.toxic):
            stems = set()
            for word in set(WORD.findall(fold(text or ""))):
                stems.update(word[:n] for n in STEM_LENGTHS if n <= len(word))
                if len(word) <= 30:
                    stems.add(word + END)
            counts[int(toxic)].update(stems)
    toxic = counts[1]
    yield pd.DataFrame({"stem": list(toxic), "toxic": list(toxic.values()), "clean": 0}, columns=["stem", "toxic", "clean"])
    clean = counts[0]
    yield pd.DataFrame({"stem": list(clean), "toxic": 0, "clean": list(clean.values())}, columns=["stem", "toxic", "clean"])


def choose_entries(found: list[tuple[str, int, int]], toxic: int, clean: int) -> dict[str, float]:
    """Entries with their log odds: the longest beginnings that lose no support, none inside another."""
    longest = max(STEM_LENGTHS)
    extended: Counter = Counter()  # the best support of any entry that is one step longer
    for stem, n, _ in found:
        word = stem.removesuffix(END)
        shorter = word[:longest] if stem.endswith(END) else word[:-1]
        extended[shorter] = max(extended[shorter], n)
    weights: dict[str, float] = {}
    for stem, n, other in sorted(found, key=lambda x: (-x[1], -len(x[0]), x[0])):
        word = stem.removesuffix(END)
        taken = any(word.startswith(e.removesuffix(END)) or e.startswith(word) for e in weights)
        if not taken and (stem.endswith(END) or extended[stem] < 0.9 * n):
            weights[stem] = math.log((n + 0.5) / (toxic + 1)) - math.log((other + 0.5) / (clean + 1))
    return weights


def learn(docs: DataFrame, labels: DataFrame, rows_per_class: int = 6000, min_share: float = 0.01,
          min_log_odds: float = 4.0) -> Lexicon:
    """A lexicon from labelled documents (``labels``: ``doc_id``, ``toxic`` 1 or 0).

    Uses at most ``rows_per_class`` documents of each class, chosen by hash of
    the id.  Of documents whose whole folded texts are equal but for white
    space, one is used: else words of a copied text would look like entries.  An entry occurs in ``min_share`` of the toxic documents at least.
    Without toxic documents the lexicon is empty.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    ids = (known.where("toxic = 1").orderBy(*order).limit(rows_per_class)
           .unionByName(known.where("toxic = 0").orderBy(*order).limit(rows_per_class)))
    sample = stored(
        docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id")
        .withColumn("print", F.sha2(F.trim(F.regexp_replace(F.translate(F.lower("text"), DISGUISED, PLAIN), r"\s+", " ")), 256))
        .groupBy("print", "toxic").agg(F.min("text").alias("text")), "toxicity-sample")
    size = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if not size.get(1):
        return Lexicon({})
    least = max(3, math.ceil(min_share * size[1]))
    counts = (sample.select("text", "toxic").mapInPandas(stem_counts, "stem string, toxic long, clean long")
              .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where(F.col("toxic") >= least))
    odds = F.log((F.col("toxic") + 0.5) / (size[1] + 1)) - F.log((F.col("clean") + 0.5) / (size.get(0, 0) + 1))
    # At most 1 / min_share entries of each length fit one document's words, times its number of words.
    rows = counts.where(odds >= min_log_odds).orderBy(F.desc("toxic"), "stem").limit(20_000).collect()
    weights = choose_entries([(r.stem, r.toxic, r.clean) for r in rows], size[1], size.get(0, 0))
    matcher = Matcher(Lexicon(weights))

    def evidence(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text, toxic in zip(batch.text, batch.toxic):
                folded = fold(text or "")
                phrases = [" ".join(folded[start:start + 200].split()[:2]).strip(".,;:!?")
                           for start, _ in matcher.matches(folded)]
                out.append((int(toxic), matcher.rate(text), phrases))
            yield pd.DataFrame(out, columns=["toxic", "rate", "phrases"])

    seen = stored(sample.select("text", "toxic").mapInPandas(evidence, "toxic int, rate double, phrases array<string>"),
                  "toxicity-evidence")
    phrases = (seen.select("toxic", F.explode(F.array_distinct("phrases")).alias("phrase")).groupBy("phrase")
               .agg(F.count_if(F.col("toxic") == 0).alias("clean"), F.count_if(F.col("toxic") == 1).alias("toxic"))
               .where("clean >= 3 and clean > 2 * toxic").orderBy(F.desc("clean"), "phrase").limit(1000))
    exceptions = tuple(r.phrase for r in phrases.collect())
    return Lexicon(weights, exceptions, best_cutoff([(r.rate, r.toxic) for r in seen.select("rate", "toxic").collect()]))


def best_cutoff(rates: list[tuple[float, int]]) -> float:
    """The rate that tells the two classes apart best, each class weighing the same."""
    toxic = sum(t for _, t in rates)
    clean = len(rates) - toxic
    best, cutoff, missed, passed = -1.0, 1.0, 0, 0
    ordered = sorted(rates)
    for (rate, t), (following, _) in zip(ordered, [*ordered[1:], (2 * ordered[-1][0] + 1, 0)]):
        missed, passed = missed + t, passed + (1 - t)
        gain = passed / max(clean, 1) - missed / max(toxic, 1)
        if following > rate and gain > best:
            best, cutoff = gain, (rate + following) / 2
    return cutoff


def score(docs: DataFrame, lexicon: Lexicon, text: str = "text") -> DataFrame:
    """``row`` (all input columns) and ``score``: 0 without matches, 0.5 at the lexicon's cutoff, below 1.

    A null or empty text scores 0.
    """
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        matcher = Matcher(lexicon)
        for texts in batches:
            rates = texts.map(matcher.rate, na_action=None)
            yield rates / (rates + lexicon.cutoff)

    scored = F.pandas_udf(run, "double")
    return docs.select(F.struct("*").alias("row"), scored(F.coalesce(F.col(text), F.lit(""))).alias("score"))
