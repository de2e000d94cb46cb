"""Quality rules whose cutoffs are chosen on labelled documents under a bound on false rejections.

Base rules drop documents that are very short or repeat themselves.  For the
rest, each rule compares one statistic with a cutoff.  Which cutoff, is decided
per stratum (language) on all labelled documents: a cutoff may be used only if an
exact binomial test shows, corrected for the number of cutoffs tried, that it
rejects at most a stated share of good documents.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .groups import perhaps_among

BREAKS = " \t\n\x0b\x0c\r"
BREAK_PATTERN = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"


@dataclass(frozen=True)
class Rule:
    """Reject a document whose ``value`` (SQL over the statistics) exceeds the chosen cutoff."""

    name: str
    value: str
    cutoffs: tuple[float, ...]


RULES = (
    Rule("symbols_per_word", "try_divide(stats.n_symbols, stats.n_words)", (0.05, 0.1, 0.2, 0.5, 1.0)),
    Rule("marks_per_word", "try_divide(stats.n_marks, stats.n_words)", (0.2, 0.5, 1.0, 1.5)),
    Rule("repeated_line_share", "try_divide(stats.n_dup_lines, stats.n_lines)", (0.1, 0.2, 0.3, 0.5)),
    Rule("word_length", "try_divide(stats.word_chars, stats.n_words)", (10, 12, 15, 20)),
)


def statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``row`` (all input columns) and ``stats``: counts over the whole text of each document.

    Words are runs without white space.  ``n_repeat_words`` counts the words
    covered by any window of five words that occurs twice or more in the text.
    A null text has no words, and all counts are 0.  Everything is computed
    inside the row, so no document is shuffled.
    """
    size = F.size
    df = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text), F.lit("")).alias("t"))
    df = df.withColumns({
        "words": F.array_remove(F.split("t", BREAK_PATTERN), ""),
        "lines": F.filter(F.split("t", "\n"), lambda x: F.btrim(x, F.lit(BREAKS)) != ""),
        "n_symbols": F.regexp_count("t", F.lit(SYMBOLS)).cast("long"),
        "n_marks": F.regexp_count("t", F.lit("[!?]")).cast("long"),
    })
    df = df.withColumns({
        "w1": F.transform("words", lambda w: F.xxhash64(w)),
        "n_words": size("words"),
        "word_chars": F.length(F.array_join("words", "")).cast("long"),
        "n_lines": size("lines").cast("long"),
        "n_dup_lines": (size("lines") - size(F.array_distinct("lines"))).cast("long"),
    })

    def joined(a: str, b: str, shift: int) -> Column:
        return F.zip_with(a, F.slice(b, shift + 1, F.col("n_words")), lambda x, y: F.xxhash64(x, y))

    df = df.withColumn("w2", joined("w1", "w1", 1)).withColumn("w4", joined("w2", "w2", 2))
    df = df.withColumn("w5", F.slice(joined("w4", "w1", 4), 1, F.greatest(F.col("n_words") - 4, F.lit(0))))
    # Few documents repeat a window, so only those are sorted by window.
    df = df.withColumn("placed", F.when(
        size(F.array_distinct("w5")) < size("w5"),
        F.sort_array(F.transform("w5", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    df = df.withColumn("starts", F.sort_array(F.array_distinct(F.flatten(F.filter(
        F.zip_with("placed", F.slice("placed", 2, F.col("n_words")),
                   lambda x, y: F.when(x.h == y.h, F.array(x.i, y.i))), lambda x: x.isNotNull())))))
    covered = F.aggregate(
        F.zip_with("starts", F.slice("starts", 2, F.col("n_words")),
                   lambda x, y: F.least(F.lit(5), F.coalesce(y - x, F.lit(5)))),
        F.lit(0).cast("long"), lambda total, x: total + x)
    df = df.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long")))
    # explode() of one struct keeps filters on the statistics above their computation.
    return df.select("row", F.explode(F.array(F.struct(
        F.col("n_words").cast("long").alias("n_words"), "word_chars", "n_symbols", "n_marks", "n_lines",
        "n_dup_lines", "n_repeat_words",
        ((F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))).alias("base_failed"),
    ))).alias("stats"))


def binomial_tail(n: Column, k: Column, share: float) -> Column:
    """Exact P(X <= k) for X ~ Binomial(n, ``share``), summed from the largest term down.

    Terms are taken relative to P(X = k), whose logarithm is summed, so that
    large ``n`` don't underflow.
    """
    odds = share / (1 - share)
    steps = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<long>"))
    log_top = F.aggregate(
        steps, n * F.log(F.lit(1 - share)), lambda total, j: total + F.log((n - j + 1) / j * odds))
    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total"))

    def add(s: Column, j: Column) -> Column:
        term = s.term * (k - j + 1) / ((n - k + j) * odds)
        return F.struct(term.alias("term"), (s.total + term).alias("total"))

    return F.least(F.lit(1.0), F.exp(log_top) * F.aggregate(steps, start, add).total)


def exceeds(rule: Rule, cutoff: Column) -> Column:
    """Whether a document's statistic is above ``cutoff``; false where either is missing."""
    return F.coalesce(F.expr(rule.value) > cutoff, F.lit(False))


def safe_cutoffs(stats: DataFrame, rules: Sequence[Rule] = RULES, false_rejections: float = 0.04,
                 error: float = 0.05, good_weight: float = 5.0) -> DataFrame:
    """``stratum``, ``rule``, ``cutoff``: the best cutoff of each rule that passes the test.

    ``stats`` has ``stratum``, ``good`` (1 or 0) and ``stats``.  With
    probability 1 - ``error``, all chosen cutoffs together reject at most
    ``false_rejections`` of a stratum's good documents: each rule gets an equal
    part of that share, and each (stratum, rule, cutoff) tried an equal part of
    ``error``.  Among cutoffs that pass, the one is taken that rejects the most
    bad documents, less ``good_weight`` times the good ones; of equals, the
    highest.  A stratum with too few labels gets no cutoff, so its documents stay.
    """
    tried = F.explode(F.array(*[
        F.struct(F.lit(r.name).alias("rule"), F.lit(float(c)).alias("cutoff"), exceeds(r, F.lit(c)).alias("hit"))
        for r in rules for c in r.cutoffs]))
    good = F.col("good") == 1
    counts = (stats.where("not stats.base_failed").select("stratum", "good", tried.alias("x"))
              .groupBy("stratum", "x.rule", "x.cutoff")
              .agg(F.count_if(good).alias("n"), F.count_if(good & F.col("x.hit")).alias("k"),
                   F.count_if(~good).alias("bad"), F.count_if(~good & F.col("x.hit")).alias("bad_hit")))
    counts = counts.withColumn("tests", F.count("*").over(Window.partitionBy()))
    gain = F.col("bad_hit") / F.greatest("bad", F.lit(1)) - good_weight * F.col("k") / F.greatest("n", F.lit(1))
    # A cutoff that rejects more than the allowed share can't pass; its tail isn't summed.
    tail = F.when(F.col("k") < F.col("n") * (false_rejections / len(rules)),
                  binomial_tail(F.col("n"), F.col("k"), false_rejections / len(rules))).otherwise(1.0)
    return (counts.withColumn("gain", gain).where((F.col("gain") > 0) & (tail <= error / F.col("tests")))
            .groupBy("stratum", "rule").agg(F.max(F.struct("gain", "cutoff")).cutoff.alias("cutoff")))


def judge(docs: DataFrame, labels: DataFrame, rules: Sequence[Rule] = RULES, stratum: str = "lang") -> DataFrame:
    """``row``, ``stats``, ``kept``: every document with the verdict of all rules.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad).  Cutoffs
    are chosen on all labelled documents, so that rare strata get theirs too;
    only statistics are joined with the labels, not texts.  Several labels of
    one document count as good if any is.  A document whose stratum is null is judged with the others of null stratum.
    """
    known = (labels.where("doc_id is not null and quality is not null")
             .groupBy(F.col("doc_id").cast("string").alias("id")).agg(F.max("quality").alias("good")))
    texts = docs.select(F.col("doc_id").cast("string").alias("id"), F.col(stratum).alias("stratum"), "text")
    held = statistics(perhaps_among(texts, "id", known)).select("row.id", "row.stratum", "stats").join(known, "id")
    cutoffs = safe_cutoffs(held.select("stratum", "good", "stats"), rules)
    # One row per stratum with a cutoff, which takes hundreds of labels each.
    by_stratum = (cutoffs.groupBy("stratum").pivot("rule", [r.name for r in rules]).agg(F.first("cutoff"))
                  .select(F.col("stratum"), F.struct(*[r.name for r in rules]).alias("cutoffs")))
    judged = statistics(docs).join(F.broadcast(by_stratum), F.col(f"row.{stratum}").eqNullSafe(F.col("stratum")), "left")
    failed = F.lit(False)
    for r in rules:
        failed = failed | exceeds(r, F.col(f"cutoffs.{r.name}"))
    return judged.select("row", "stats", (~F.col("stats.base_failed") & ~failed).alias("kept"))
