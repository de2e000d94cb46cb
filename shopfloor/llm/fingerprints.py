"""Fingerprints of texts from their most improbable passages, comparable by the bits they share.

Every window of ``WINDOW`` bytes has an entropy.  How rare that entropy is
among all windows of the corpus ranks the windows; in every run of ``RUN``
windows, the rarest is a feature.  Features depend on the bytes around them
only, so an edit leaves those elsewhere as they are.  They are put into Bloom
filters in order of place, ``FEATURES`` to each, and the chain of filters is the
fingerprint.  Its size follows the text's length.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 16
RUN = 32
#: Bits of a filter, features that fill one, and bits that each feature sets.
BITS, FEATURES, HASHES = 2048, 160, 5
#: Entropies are told apart in steps of 4 bits (the most that 16 bytes have) / LEVELS.
LEVELS = 1000
#: Windows below this level (2 bits) hold little but repeats, and are never features.
PLAIN = 500

#: Share of a window's entropy, in 2 ** -32, that the n-th byte of one kind takes away.
_STEPS = np.diff(np.round([n * np.log2(n) * 2 ** 32 / WINDOW if n else 0 for n in range(WINDOW + 2)])).astype(np.int64)


#: Divisors that cut a 64-bit hash into ``HASHES`` places in a filter.
_PLACES = np.uint64(BITS) ** np.arange(HASHES, dtype=np.uint64)


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """Level (0 to ``LEVELS``) of the entropy of every window of ``data`` (bytes), by its first byte."""
    n = len(data)
    if n < WINDOW:
        return np.empty(0, np.int64)
    # Places by byte value: what lies near in this order and in the text is the same byte within one window.
    key = (data.astype(np.int64) << 40) + np.arange(n)
    key = key[np.argsort(data, kind="stable")]
    place, order = key & ((1 << 40) - 1), np.arange(n)
    before, after = np.empty(n, np.int64), np.empty(n, np.int64)
    before[place] = order - np.searchsorted(key, key - (WINDOW - 1))
    after[place] = np.searchsorted(key, key + (WINDOW - 1), side="right") - order - 1
    taken = np.cumsum(_STEPS[np.minimum(before, np.arange(n))][:WINDOW])[-1]
    moved = np.cumsum(_STEPS[before[WINDOW:]] - _STEPS[after[:n - WINDOW]])
    lost = np.append(taken, taken + moved)
    return ((np.log2(WINDOW) * 2 ** 32 - lost) * (LEVELS / np.log2(WINDOW) / 2 ** 32) + 0.5).astype(np.int64)


def features(text: bytes, ranks: np.ndarray) -> list[bytes]:
    """The text's features in order of place, each once; the text itself if it has none but isn't empty."""
    levels = entropy_levels(np.frombuffer(text, np.uint8))
    rank = np.where(levels >= PLAIN, ranks[levels], LEVELS + 1)
    # The rarest window of each run, the first of equal ones: smallest of rank and place together.
    key = (rank << 40) + np.arange(len(rank))
    run = min(RUN, len(key))
    if run:
        whole = np.append(key, np.full(-len(key) % run, np.iinfo(np.int64).max)).reshape(-1, run)
        from_start = np.minimum.accumulate(whole, 1).ravel()
        to_end = np.minimum.accumulate(whole[:, ::-1], 1)[:, ::-1].ravel()
        key = np.unique(np.minimum(to_end[:len(key) - run + 1], from_start[run - 1:len(key)]))
        key = key[key >> 40 <= LEVELS] & ((1 << 40) - 1)
        key.sort()
    found = dict.fromkeys(text[at:at + WINDOW] for at in key.tolist())
    return list(found) or ([text] if text else [])


def fingerprint(text: bytes, ranks: np.ndarray) -> str:
    """Number of features, ``:``, and the chain of filters in base64."""
    found = features(text, ranks)
    hashes = np.array([xxhash.xxh3_64_intdigest(f) for f in found], np.uint64)[:, None] // _PLACES % BITS
    bits = np.zeros(-(-len(found) // FEATURES) * BITS, np.uint8)
    bits[np.repeat(np.arange(len(found)) // FEATURES * BITS, HASHES) + hashes.ravel().astype(np.int64)] = 1
    return f"{len(found)}:{base64.b64encode(np.packbits(bits)).decode()}"


def _filters(fingerprint: str) -> tuple[int, np.ndarray, np.ndarray]:
    count, _, filters = fingerprint.partition(":")
    words = np.frombuffer(base64.b64decode(filters), np.uint64).reshape(-1, BITS // 64)
    return int(count), words, np.bitwise_count(words).sum(1, dtype=np.int64)


def compare(one: str, other: str) -> float:
    """Likeness of two fingerprints, from 0 to 1.

    Each filter of the smaller one is held against every filter of the other:
    the bits that both have, beyond those that they would share by chance, over
    the most that they could, and 0 where that is within chance.  The best of these counts, by features.
    """
    if one == other:
        return 1.0
    (n, small, size), (_, large, sizes) = sorted([_filters(one), _filters(other)], key=lambda f: f[0])
    if not n:
        return 0.0
    total = 0.0
    for k, (bits, own) in enumerate(zip(small, size)):
        filled = sizes / BITS
        chance, most = own * filled, np.minimum(own, sizes)
        more = np.bitwise_count(bits & large).sum(1, dtype=np.int64) - chance
        # Less than three standard deviations above chance is no likeness.
        share = np.where(more > 3 * np.sqrt(chance * (1 - filled)), more / np.maximum(most - chance, 1), 0)
        total += min(FEATURES, n - k * FEATURES) * max(0.0, float(share.max()))
    return min(total / n, 1.0)


def level_ranks(texts: DataFrame, column: str = "text") -> list[int]:
    """Rank of every entropy level: 0 for the one that the fewest windows of all texts have."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(LEVELS + 1, np.int64)
        for batch in batches:
            for text in batch.iloc[:, 0]:
                total += np.bincount(entropy_levels(np.frombuffer(text, np.uint8)), minlength=LEVELS + 1)
        yield pd.DataFrame({"level": np.arange(LEVELS + 1), "windows": total})

    counted = texts.where(F.col(column).isNotNull()).select(F.col(column).cast("binary")).mapInPandas(count, "level int, windows long")
    windows = np.zeros(LEVELS + 1, np.int64)
    for level, n in counted.groupBy("level").agg(F.sum("windows")).collect():
        windows[level] = n
    return np.argsort(np.argsort(windows, kind="stable"), kind="stable").tolist()


def with_fingerprints(df: DataFrame, columns: dict[str, str], ranks: list[int], alike: dict[str, tuple[str, str]] = {}) -> DataFrame:
    """``df`` with a fingerprint for each text column: ``columns`` maps new names to those of the texts.

    ``alike`` maps further new names to two of the fingerprints, whose likeness they hold.

    A null text counts as empty.  An empty text has no features; its fingerprint
    equals that of empty texts only.  A column that already has a new name is
    replaced; all others stay, and so do repeated rows.
    """
    table = np.array(ranks, np.int64)

    def of_texts(*texts: pd.Series) -> pd.DataFrame:
        # Neighbouring rows and columns often hold the same text.
        known = lru_cache(maxsize=64)(lambda text: fingerprint(text, table))
        made = pd.DataFrame([[known(text or b"") for text in row] for row in zip(*texts)], columns=list(columns))
        for name, (one, other) in alike.items():
            made[name] = [compare(a, b) for a, b in zip(made[one], made[other])]
        return made

    made = F.pandas_udf(of_texts, ", ".join([f"`{name}` string" for name in columns] + [f"`{name}` double" for name in alike]))
    return (df.withColumn("_made", made(*[F.col(text).cast("binary") for text in columns.values()]))
            .withColumns({name: F.col(f"_made.`{name}`") for name in [*columns, *alike]}).drop("_made"))
