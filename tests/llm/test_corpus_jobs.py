"""Corpus jobs over small made-up tables, against brute force; with nulls, repeats, ties and empty tables."""

from __future__ import annotations

import collections
import os
import random
import re
import zlib
from itertools import combinations

import numpy as np
import pytest

import corpus_pipeline
from shopfloor.llm import mixing, near_dedup, packing, quality, queries, token_files, toxicity, url_filter, vectors, warc

SCHEMA = "doc_id long, text string, lang string, source string, kept boolean, score double, component_id string"
BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def prose(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Texts with copies, edited copies, repeats, one long text, and odd rows; extra columns clash with result names."""
    rng = random.Random(5)
    texts = []
    for _ in range(25):
        words = prose(rng, rng.randint(12, 90))
        texts.append(" ".join(words))
        for _ in range(rng.randint(0, 4)):
            edited = list(words)
            for _ in range(rng.randint(0, 3)):
                edited[rng.randrange(len(edited))] = "new"
            texts.append(" ".join(edited).title())
    texts += [None, "", "   ", "one", "two words", "a b c\nd e", " ".join(prose(rng, 12_000)), "x y z w v " * 9,
              "line one here\nline one here\n\n \nother", "é|# 中 *&%$<>", "tie", "tie"]
    out = [(i, t, rng.choice(["en", "de", None]), rng.choice(["src0", "src1", None]), None, 0.5, "x")
           for i, t in enumerate(texts)]
    return [*out, out[3], (None, "tie", None, None, None, None, None), (7, "another text for seven", "en", "a", True, 0.0, "")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def as_set(text: str | None, n: int) -> frozenset:
    words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))) if words else frozenset()


def test_text_statistics(docs, rows):
    for r in quality.statistics(docs).select("row.text", "stats.*").collect():
        words = WORDS.findall(r.text or "")
        windows = collections.Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        covered = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(5)}
        lines = [x for x in (r.text or "").split("\n") if WORDS.search(x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines, r.n_symbols) == (
            len(words), sum(map(len, words)), len(covered), len(lines) - len(set(lines)), len(re.findall("[#*$%&|<>]", r.text or "")))


def test_binomial_tail(spark):
    from math import comb
    cases = [(n, k) for n in (1, 5, 40) for k in range(min(n, 6))] + [(200_000, 1900)]
    df = spark.createDataFrame(cases, "n long, k long")
    from pyspark.sql import functions as F
    for r in df.select("n", "k", quality.binomial_tail(F.col("n"), F.col("k"), 0.01).alias("p")).collect():
        if r.n < 100:
            assert r.p == pytest.approx(sum(comb(r.n, i) * 0.01**i * 0.99**(r.n - i) for i in range(r.k + 1)))
        else:  # 2.25 standard deviations below the mean
            assert 0.01 < r.p < 0.015


def test_cutoffs_reject_bad_documents_only_if_labels_suffice(spark):
    texts = [(i, " ".join(["word%d" % (i * 31 + k) for k in range(15)]) + (" ####" * 5 if i % 4 == 0 else ""), "en") for i in range(2800)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i, *_ in texts], "doc_id long, quality int")
    assert {r.row.doc_id for r in quality.judge(docs, labels).where("not kept").collect()} == set(range(0, 2800, 4))
    assert quality.judge(docs, labels.where("doc_id < 200")).where("not kept").count() == 0


def test_rare_languages_get_cutoffs_from_all_their_labels(spark):
    docs = spark.range(41_000).selectExpr(
        "id doc_id", "if(id < 1000, 'xx', 'en') lang",
        "array_join(transform(sequence(0, 14), k -> concat('word', id * 31 + k)), ' ') || if(id % 4 = 0, repeat(' ####', 5), '') text")
    judged = quality.judge(docs, docs.selectExpr("doc_id", "int(doc_id % 4 > 0) quality"))
    assert judged.where("row.lang = 'xx' and not kept").count() == 250


def test_near_duplicates(docs, rows):
    sets = collections.defaultdict(list)
    for i, text, *_ in rows:
        if i is not None:
            sets[i].append(as_set(text, 4))
    root = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        if any(x and y and 100 * len(x & y) >= 80 * len(x | y) for x in sets[a] for y in sets[b]) and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    got = near_dedup.near_duplicates(docs, words=4).collect()
    assert len(got) == len(rows)
    assert {(r.doc_id, r.component_id) for r in got} == {*root.items(), (None, None)}
    assert sorted(r.n_shingles for r in got) == sorted(len(as_set(t, 4)) for _, t, *_ in rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_near_vectors(spark):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((30, 12))
    rows = [(i, (base[i % 30] + rng.standard_normal(12) * 0.25 * (i % 5)).tolist(), int(i % 3)) for i in range(240)]
    rows += [(240, None, 1), (241, [0.0] * 12, 1), (242, [float("nan")] * 12, 1), (243, [None] * 12, 1), (244, rows[0][1], None),
             (245, [1.0, 2.0], 0), (246, [2.0, 4.0], 0), (247, [5.0], 0), (248, [], 0)]
    df = spark.createDataFrame(rows + rows[:2] + [(None, rows[0][1], 0)], "vec_id long, embedding array<double>, label int")
    unit = {i: np.array(v, float) / np.linalg.norm(v) for i, v, _ in rows if v and None not in v and np.isfinite(v).all() and any(v)}
    label = {i: l for i, _, l in rows}
    links = {(a, b) for a, b in combinations(unit, 2) if label[a] is not None and label[a] == label[b]
             and len(unit[a]) == len(unit[b]) and unit[a] @ unit[b] >= 0.93}
    count = collections.Counter(x for pair in links for x in pair)
    got = vectors.near_vectors(df).collect()
    assert len(got) == len(rows) + 3 and len(links) > 100
    assert {r.vec_id: r.n_links for r in got} == {None: 0} | {i: count[i] for i, *_ in rows}


def test_mixture_meets_its_targets(spark):
    rng = random.Random(1)
    rows = [(i, "word " * rng.randint(1, 9), rng.choice(["en", "en", "de"]), rng.choice(["a", "b", "b", "b"])) for i in range(4000)]
    targets = {"source": {"a": 0.4}, "lang": {"en": 0.5, "xx": 0.0}}
    df = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), targets)
    got = df.selectExpr("sum(n_tokens * probability) t", "sum(if(source = 'a', n_tokens * probability, 0)) a",
                        "sum(if(lang = 'en', n_tokens * probability, 0)) e", "max(probability) m").first()
    assert (got.a / got.t, got.e / got.t, got.m) == pytest.approx((0.4, 0.5, 1.0), abs=1e-6)
    drawn = df.where("drawn").selectExpr("avg(if(source = 'a', n_tokens, 0)) / avg(n_tokens) a").first()
    assert drawn.a == pytest.approx(0.4, abs=0.05)


def test_large_sources_of_any_name_are_cut_back_and_even_ones_kept(spark):
    def mixed(sources):
        rows = [(i, "five words in each text", "en", s) for i, s in enumerate(sources)]
        return mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))

    even = [f"src{i % 10}" for i in range(1000)]
    assert mixed(even).where("drawn").count() == 1000
    assert mixed([*even, "tiny"]).where("drawn").count() > 980
    hot = mixed([*even, *["src7"] * 1000]).selectExpr(
        "sum(if(source = 'src7', probability, 0)) / sum(probability) hot", "min(if(source = 'src7', 1, probability)) others").first()
    assert hot.hot < 0.4 and hot.others == pytest.approx(1.0)


def test_toxicity_learns_entries_and_scores_unseen_documents(spark):
    """Made-up insults: one whole word and one word beginning with many endings."""
    rng = random.Random(4)
    rows = []
    for i in range(1500):
        words, toxic = prose(rng, rng.randint(5, 60)), i % 5 == 0
        if toxic:
            words.insert(rng.randrange(len(words)), "zonkard" if i % 2 else "quarv" + "".join(rng.choices("aeiou", k=3)))
        rows.append((i, " ".join(words), int(toxic)))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    lexicon = toxicity.learn(df.select("doc_id", "text"), df.where("doc_id < 1000").select("doc_id", "toxic"))
    got = toxicity.score(df.where("doc_id >= 1000"), lexicon).selectExpr("avg(int((score >= 0.5) = (row.toxic = 1))) a").first()
    assert got.a > 0.98
    assert toxicity.learn(df.select("doc_id", "text"), df.where("toxic = 0")).weights == {}


def test_toxic_texts_that_share_common_words_are_all_learned_from(spark):
    """Made-up insults, in different texts that all hold the same common words."""
    rng, insults = random.Random(6), ["zonkard", "quarvic", "blimptor", "frundle"]
    common = prose(rng, 40)
    rows = [(i, " ".join([*common, *prose(rng, 10), *([insults[i // 5 % 4]] if i % 5 == 0 else [])]), int(i % 5 == 0)) for i in range(600)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    matcher = toxicity.Matcher(toxicity.learn(df.select("doc_id", "text"), df.select("doc_id", "toxic")))
    assert all(matcher.rate(word) > 0 for word in insults)


def test_tokens_pack_and_read_back(docs, rows):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(BPE)
    tokenizer.encode_special_tokens = True
    ids = {(i, t): tokenizer.encode(t or "", add_special_tokens=False).ids for i, t, *_ in rows}
    crc = lambda x: zlib.crc32(np.array(x, "<u4").tobytes())
    got = token_files.read_token_files(token_files.write_token_files(docs, BPE)).orderBy("start").collect()
    order = sorted(((i is not None, i or 0, t or "", (i, t)) for i, t, *_ in rows), key=lambda x: x[:3])
    assert [(r.doc_id, r.ids_crc32) for r in got] == [(key[0], crc(ids[key] + [0])) for *_, key in order]
    assert [r.start for r in got] == np.cumsum([0] + [r.n_tokens for r in got])[:-1].tolist()

    pieces = packing.pack(packing.token_pieces(docs, BPE)).collect()
    assert collections.Counter((r.doc_id, r.start, r.length, r.doc_tokens, bytes(r.ids)) for r in pieces) == collections.Counter(
        (i, a, min(2048, len(x) - a), len(x), np.array(x[a:a + 2048], "<u4").tobytes())
        for i, t, *_ in rows for x in [ids[i, t] + [1]] for a in range(0, len(x), 2048))
    sequences = collections.defaultdict(list)
    for r in pieces:
        sequences[r.sequence_id].append((r.offset, r.length))
    for found in sequences.values():
        ends = np.cumsum([0] + [n for _, n in sorted(found)]).tolist()
        assert [a for a, _ in sorted(found)] == ends[:-1] and ends[-1] <= 2048


@pytest.mark.parametrize("window", [100, 1001])
def test_sequences_hold_at_most_their_window(spark, window):
    lengths = [1 + (i * i) % window for i in range(1500)] + [window] * 3 + [-(-window // 2)] * 500
    packed = packing.pack(spark.createDataFrame(list(enumerate(lengths)), "piece long, length long"), window).collect()
    assert sorted((r.piece, r.length) for r in packed) == list(enumerate(lengths))
    filled = collections.Counter()
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= window


def test_pages_read_back_from_archives(spark):
    pages = [(1, "http://a/", "same"), (2, "http://b/\n", "same"), (3, None, None), (4, "u", "é"), (5, "u", ""), (5, "u", ""),
             (None, "u", "same"), (None, "u", "alone"), (None, "u", "alone")]
    files = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"))
    got = warc.read_archives(files)
    number = lambda urn: urn and urn[10:-1]
    assert got.where("gap is not null").count() == 0
    assert collections.Counter((number(r.record_id), r.record_type, number(r.refers_to), r.payload_bytes) for r in got.collect()) == (
        collections.Counter([("1", "revisit", "2", 4), ("2", "response", None, 4), ("3", "revisit", "5", 0), ("4", "response", None, 2),
                             ("5", "response", None, 0), ("5", "response", None, 0), ("", "revisit", "2", 4),
                             ("", "response", None, 5), ("", "response", None, 5)]))


def test_urls(spark):
    pages = [(0, "HTTP://A.Example.NET/en/x?q", "net/.."), (1, "http://x.net", ""), (2, "http://x.net/", ""), (3, None, None), (4, "no host", ""),
             (5, "http://b.org/fr/1#a", '<a href="http://spam.net/x">'), (6, "http://good.com/", ""),
             (7, "http://linker.com/", '<a href="//x.net/a"> <a href=http://x.net/b>'), (8, "http://é.com?x=://y/", "")]
    got = url_filter.judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), queries.URL_RULES)
    assert {r.row.page_id: (r.host, r.path, r.rule, r.verdict) for r in got.collect()} == {
        0: ("a.example.net", "/en/x", "example.net/en/", "allow"), 1: ("x.net", "", None, "block"), 2: ("x.net", "/", "net/", "block"),
        3: ("", "", None, "allow"), 4: ("", "", None, "allow"), 5: ("b.org", "/fr/1", "org/fr/", "allow"),
        6: ("good.com", "/", None, "allow"), 7: ("linker.com", "/", None, "block"), 8: ("é.com", "", None, "allow")}


def blocked(spark, pages: dict[str, int], rules) -> set[str]:
    """Hosts without a blocking rule for ``/``, of which that page is blocked; ``pages`` has the number of pages below ``/de/`` of each host."""
    rows = [(k, f"http://{host}/{'de/' if k < n else ''}", "") for host, n in pages.items() for k in range(max(n, 0) + 1)]
    got = url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'x' as host", "1 as rule"), rules)
    return {r.host for r in got.where("rule is null and verdict = 'block'").collect()}


def test_distrust_reaches_hosts_over_domains_without_pages(spark):
    hosts = {**{f"s{k}.x.site.com": 40 for k in range(6)}, "s9.x.site.com": 0, "b.y.other.com": 0, "10.0.7.1": 9, "10.9.7.1": 0}
    rules = [url_filter.UrlRule("block", "site.com", "/de/"), url_filter.UrlRule("block", "10.0.7.1", "/de/")]
    assert blocked(spark, hosts, rules) == set(hosts) - {"b.y.other.com", "10.9.7.1"}


def test_one_bad_page_or_site_leaves_others_allowed(spark):
    pages = [(k, f"http://w{k % 3}.large.com/{k}", "") for k in range(500)] + [(500, "http://w1.large.com/de/", "")]
    pages += [(600 + k, f"http://{host}/", "") for k, host in enumerate(["spam.co.uk", "honest.co.uk", "news.co.uk"])]
    rules = [url_filter.UrlRule("block", "large.com", "/de/"), url_filter.UrlRule("block", "spam.co.uk")]
    got = url_filter.judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), rules)
    assert {r.row.page_id for r in got.where("verdict = 'block'").collect()} == {500, 600}


def test_scores_equal_a_plain_pagerank(spark):
    rng = random.Random(8)
    edges = {(f"h{rng.randrange(12)}", f"h{rng.randrange(12)}"): float(rng.randint(1, 4)) for _ in range(40)}
    seeds = {(kind, f"h{k}"): rng.random() for kind in ("trust", "distrust") for k in range(6)}
    want = {}
    for kind in ("trust", "distrust"):
        steps = {((a, b) if kind == "trust" else (b, a)): n for (a, b), n in edges.items()}
        start = {host: score for (k, host), score in seeds.items() if k == kind}
        scores = dict(start)
        for _ in range(8):
            moved = collections.Counter({host: 0.15 * score for host, score in start.items()})
            for (a, b), n in steps.items():
                moved[b] += 0.85 * scores.get(a, 0) * n / sum(m for (c, _), m in steps.items() if c == a)
            scores = moved
        want |= {(kind, host): pytest.approx(score) for host, score in scores.items() if score}
    got = url_filter.propagate(spark.createDataFrame([(*e, n) for e, n in edges.items()], "source string, target string, n double"),
                               spark.createDataFrame([(*s, v, 1.0) for s, v in seeds.items()], "kind string, host string, score double, most double"))
    assert {(r.kind, r.host): r.score for r in got.where("score > 0").collect()} == want


def test_languages_without_a_target_keep_their_share(spark):
    rows = [(k, f"word {k} and more", lang, f"s{k % 4}") for k, lang in enumerate(["en"] * 300 + ["de"] * 90 + ["fr"] * 80 + ["es"] * 70 + ["it"] * 40 + [None] * 20)]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    own = mixed.selectExpr("sum(if(lang = 'other', probability * n_tokens, 0)) / sum(probability * n_tokens)", "min(probability)").first()
    assert own[0] == pytest.approx(0.1, abs=0.005) and own[1] > 0


def test_an_id_with_an_empty_text_and_near_copies(spark):
    """Made-up copies: one text with a changed word, whose id also names an empty text."""
    text = [f"w{k}" for k in range(200)]
    rows = [(1, " ".join(text)), (2, " ".join([*text[:-1], "other"])), (2, ""), (2, None), (3, "apart from all others here")]
    got = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.component_id) for r in got} == {(1, 1), (2, 1), (3, 3)} and len(got) == 5


def test_pipeline_over_odd_and_empty_documents(spark, docs, tmp_path):
    labels = spark.createDataFrame([(1, 1, 0), (2, 0, 1), (2, 1, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    for name, df in (("some", docs), ("none", docs.limit(0))):
        base = str(tmp_path / name)
        df.write.parquet(f"{base}/documents.parquet")
        (labels if name == "some" else labels.limit(0)).write.parquet(f"{base}/labels.parquet")
        kept = df
        for _, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, kept, base)
            assert kept.columns == df.columns
        packed = corpus_pipeline.run(spark, base)
        assert packed.select("doc_id").distinct().count() <= df.count() and (name == "some" or packed.count() == 0)


def test_jobs_accept_empty_tables(spark, tmp_path):
    base = str(tmp_path)
    for name, schema in (("documents", SCHEMA), ("labels", "doc_id long, quality int, toxic int"), ("pages", "page_id long, url string, html string"),
                         ("embeddings", "vec_id long, embedding array<float>, label int")):
        spark.createDataFrame([], schema).write.parquet(f"{base}/{name}.parquet")
    for job in (queries.quality_verdicts, queries.archived_pages, queries.near_duplicate_vectors, queries.source_mixture,
                queries.near_duplicate_documents, queries.toxicity_scores, queries.packed_documents, queries.url_verdicts,
                queries.token_counts, queries.token_id_files):
        assert job(spark, base).count() == 0, job.__name__
