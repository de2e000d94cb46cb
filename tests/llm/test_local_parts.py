"""Encoders, files, archives and plans that run inside one task, against the libraries and round trips."""

from __future__ import annotations

import gzip
import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import fs

from shopfloor.llm import packing, token_count, token_files, tokens, toxicity, warc

BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = st.text(alphabet="ab Z1,.'!é中\n\t\r ▁😀", max_size=40)


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXTS, min_size=1, max_size=5))
def test_words_encode_as_whole_texts(texts):
    encoder = tokens.word_encoder(BPE)
    whole = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == [e.ids for e in whole]


def test_many_new_words_encode_as_whole_texts():
    """More words than are encoded together, with punctuation, other scripts and odd white space between and inside them."""
    rng, encoder = random.Random(3), tokens.WordEncoder(BPE)
    parts = [" ", " ", " ", "\n", "\t", "\r", "\u00a0", "\u3000", "\x85", "\x00", "\u200b", "a", "Word", "é", "ß", "ª", "ʰ", "Ω", "я", "中", "1", "²",
             "'s", "'ll", "'", "’", ".", ",", "##", "_", "-", "😀", "\u0301", "<|endoftext|>"]
    for _ in range(30):
        texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(200)]
        whole = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == [e.ids for e in whole]


@settings(deadline=None, max_examples=200)
@given(TEXTS)
def test_counts_equal_the_unigram_tokenizer(text):
    from tokenizers import Tokenizer, models, pre_tokenizers
    vocabulary = [("<unk>", 0.0), ("▁", -2.0), ("a", -3.0), ("b", -3.0), ("ab", -6.0), ("▁a", -5.0), ("ba", -4.5), ("é", -4.0)]
    library = Tokenizer(models.Unigram(vocabulary, 0, False))
    library.pre_tokenizer = pre_tokenizers.Metaspace(replacement="▁", prepend_scheme="always")
    # The unknown piece takes part in the lowest score only.
    counter = token_count.PieceCounter(vocabulary[1:])
    assert counter.text(text) == len(library.encode(text, add_special_tokens=False).ids)


def test_model_file_gives_pieces_with_scores():
    pieces = dict(token_count.vocabulary(PIECES))
    assert len(pieces) > 30_000 and "▁the" in pieces and "<s>" not in pieces


@settings(deadline=None)
@given(st.integers(1, 32), st.integers(0, 50), st.randoms())
def test_packed_ids_unpack(bits, count, random):
    ids = np.array([random.getrandbits(bits) for _ in range(count)], "<u4")
    data = token_files.pack(ids, bits)
    assert len(data) == -(-bits * count // 8)
    assert token_files.unpack(data, bits, count).tolist() == ids.tolist()


@pytest.mark.parametrize("bits", [16, 17])
def test_token_file_reads_anywhere(tmp_path, bits):
    random_ids = np.random.default_rng(1).integers(0, 1 << bits, 3 * token_files.BLOCK + 77).astype("<u4")
    cuts = [0, 0, 5, token_files.BLOCK + 1, len(random_ids)]
    path = str(tmp_path / "a.tokens")
    writer = token_files.TokenWriter(fs.LocalFileSystem().open_output_stream(path), bits)
    for name, a, b in zip([None, -3, 4, 9], cuts[:-1], cuts[1:]):
        writer.add(name, random_ids[a:b])
    writer.close()
    reader = token_files.TokenReader(path)
    assert [(n, s, ids.tolist()) for n, s, ids in reader.documents()] == [
        (n, a, random_ids[a:b].tolist()) for n, a, b in zip([None, -3, 4, 9], cuts[:-1], cuts[1:])]
    for start, stop in [(0, 1), (token_files.BLOCK - 1, token_files.BLOCK + 1), (len(random_ids) - 1, len(random_ids))]:
        assert reader.ids(start, stop).tolist() == random_ids[start:stop].tolist()


def archive(data: bytes, tmp_path) -> list:
    path = tmp_path / "a.warc.gz"
    path.write_bytes(data)
    with fs.LocalFileSystem().open_input_file(str(path)) as f:
        return list(warc.Archive(f).records())


def test_reader_recovers_after_damage(tmp_path):
    """Records that are damaged on purpose become gaps; all others are read."""
    records = [warc.record(i, f"http://a/{i}", random.Random(i).randbytes(3000), None, "2020-01-01T00:00:00Z") for i in range(6)]
    plain = gzip.decompress(records[3])
    broken = bytearray(records[1])
    broken[200] ^= 255
    parts = [records[0], bytes(broken), b"stray bytes", records[2], plain, plain.replace(b"WARC/1.1", b"WARX/1.1"),
             records[4], records[5][:-9]]
    found = archive(b"".join(parts), tmp_path)
    starts = np.cumsum([0, *map(len, parts)]).tolist()
    assert [head["warc-record-id"] for _, _, head, _, gap in found if gap is None] == [f"<urn:page:{i}>" for i in (0, 2, 3, 4)]
    assert [(a, b) for a, b, _, _, gap in found if gap is not None] == [
        (starts[1], starts[3]), (starts[5], starts[6]), (starts[7], starts[8])]


def test_plan_places_every_piece_without_overflow():
    histogram = {1: 1000, 7: 31, 100: 55, 128: 9, 156: 50, 200: 3, 256: 12}
    plan = packing.plan(histogram)
    room = np.zeros(plan.sequence.max() + 2000, int)
    for step, count in histogram.items():
        rows = plan[plan.step == step].sort_values("first")
        assert rows["first"].tolist() == [0, *rows["until"].tolist()[:-1]] and rows["until"].iloc[-1] == count
        for r in rows.itertuples():
            for k in range(r.first, r.until):
                room[r.sequence + (k - r.first) // r.per] += step
    assert room.max() <= packing.STEPS
    full = sum(k * n for k, n in histogram.items()) / packing.STEPS
    assert np.count_nonzero(room) <= full + 2


def test_least_squares_meets_the_optimality_conditions():
    rng = np.random.default_rng(3)
    a, b = rng.random((12, 40)), rng.random(12) * 9
    x = packing.non_negative_least_squares(a, b)
    slope = a.T @ (b - a @ x)
    assert (x >= 0).all() and slope.max() < 1e-6 and abs(slope[x > 0]).max() < 1e-6


def test_matcher_folds_disguises_and_keeps_exceptions():
    """Made-up insults, some written with look-alike letters and digits."""
    matcher = toxicity.Matcher(toxicity.Lexicon({"idiot$": 5.0, "vequ": 4.0}, ("vequa bird",)))
    weight = lambda text: sum(w for _, w in matcher.matches(toxicity.fold(text)))
    assert weight("You 1d10t!") == weight("іdіоt") == 5.0
    assert weight("idiots") == weight("an anidiot") == weight("a vequa bird") == weight("") == 0
    assert weight("vequish idiot") == 9.0
    assert matcher.rate("idiot " * 3) > matcher.rate("idiot " * 3 + "word " * 300) > 0 == matcher.rate(None)
