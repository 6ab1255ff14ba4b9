"""Corpus operators against plain versions over small made-up rows: nulls, empty and repeated texts, clashing columns."""

import itertools
import os
import random
import re
import time
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starloom.llm import (
    components, decontamination, language, near_duplicates, neighbours, packing, page_text, sequences, suffix_tree,
    toxicity, url_filter, word_contexts, words,
)
from starloom.llm.tokens import encoder

WORD = re.compile(r"[^\x20\x09-\x0D]+")
NAMES = [a + b + c for a in "bdfglm" for b in ("a", "e", "ou", "É") for c in ("n", "st", "r")]


def made_up(rng, n):
    return " ".join(rng.choice(NAMES) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Random texts with copies, edited copies, nulls, blanks and very short ones."""
    rng = random.Random(3)
    rows = [made_up(rng, rng.randint(30, 90)) for _ in range(40)]
    for k in range(60):
        own = rows[k % 20].split()
        for _ in range(k % 5):
            own[rng.randrange(len(own))] = "new"
        rows.append(" ".join(own))
    return [*rows, None, "", " \n ", "one", "one", "One two", "x" * 5000]


@pytest.fixture
def documents(spark, texts):
    return spark.createDataFrame([(k, t, "kept") for k, t in enumerate(texts)], "doc_id bigint, text string, score string")


def fold(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_words_are_found_and_hashed_like_strings(texts):
    seen = {}
    for first, _, data, offsets in words.text_blocks(pa.array(texts), block_bytes=500):
        found = words.find_words(data, offsets)
        for k in range(len(offsets) - 1):
            own = found.hash[found.bounds[k] : found.bounds[k + 1]].tolist()
            expected = WORD.findall(fold(texts[first + k]))
            assert len(own) == len(expected)
            assert all(seen.setdefault(w, h) == h for w, h in zip(expected, own))
    assert len(set(seen.values())) == len(seen)


def test_piecewise_token_ids_equal_whole_texts(vocabulary, texts):
    odd = ["a  b ", "x \n y\n\n  z ", "foo  <|endoftext|> bar", "'s 't it's", " lead", "tail\n", "  é　 x"]
    own = encoder(vocabulary)
    expected = [e.ids for e in own.tokenizer.encode_batch([t or "" for t in odd + texts], add_special_tokens=False)]
    got = [ids[bounds[k] : bounds[k + 1]].tolist() for f, l, ids, bounds in own.encode(pa.array(odd + texts)) for k in range(l - f)]
    assert got == expected


def test_near_duplicates_match_all_pairs(spark, documents, texts):
    sets = []
    for t in texts:
        w = WORD.findall(fold(t))
        sets.append({tuple(w[k : k + 4]) for k in range(max(1, len(w) - 3))} if w else set())
    root = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    found = near_duplicates.near_duplicates(spark, documents, size=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {k: (len(s), root[k]) for k, s in enumerate(sets)}
    assert near_duplicates.near_duplicates(spark, documents.limit(0)).count() == 0


def test_near_copies_are_linked_beside_longer_documents_with_their_passage(spark):
    """Made-up texts: in every band that two near copies share, a longer document with their passage comes first."""
    rng = random.Random(8)
    passage = [f"s{k}" for k in range(100)]
    copies = [" ".join([*passage, "end"]), " ".join([*passage, "other", "end"])]
    longer = [" ".join(passage + [f"w{rng.randrange(10**9)}" for _ in range(75)]) for _ in range(12000)]
    sets = list(near_duplicates.shingle_sets(pa.array(copies + longer), 5))
    sketches = np.array([near_duplicates.registers(s) for s in sets])
    bands = sketches.reshape(len(sets), near_duplicates.BANDS, -1)
    agree = (bands == bands[0]).all(axis=2)
    sizes = np.array([len(s) for s in sets], float)
    agree &= (near_duplicates.similarity(sketches, sketches[:1], sizes, sizes[:1]) < 0.6)[:, None] | (np.arange(len(sets)) < 2)[:, None]
    shared = np.flatnonzero(agree[1])
    assert agree[2:, shared].any(axis=0).all()
    first = sorted({int(k) for k in agree[2:, shared].argmax(axis=0)})
    rows = [*enumerate(longer[k] for k in first), (1000, copies[0]), (1001, copies[1])]
    found = near_duplicates.near_duplicates(spark, spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {k: min(k, 1000) for k, _ in rows}


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(10, 40)] + [(100, k) for k in range(101, 130)] + [(5, 5)]
    found = {r.node: r.component for r in components.components(spark, spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {k: 10 for k in range(10, 41)} | {k: 100 for k in range(100, 130)}


def test_decontamination_matches_every_window(spark, documents, texts):
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    own = [split.findall(fold(t)) for t in texts]
    items = [" ".join(own[3][5:25]).upper().replace("É", "é"), "One!", None, "--", " ".join(own[8][:10])]
    windows = {}
    for k, item in enumerate(items):
        w = split.findall(fold(item))
        for a in range(max(1, len(w) - 9)) if w else ():
            windows.setdefault(tuple(w[a : a + 10]), set()).add(str(k))
    expected = {}
    for k, w in enumerate(own):
        hit, found = set(), set()
        for a in range(len(w)):
            for size in {len(x) for x in windows}:
                if a + size <= len(w) and tuple(w[a : a + size]) in windows:
                    hit |= set(range(a, a + size))
                    found |= windows[tuple(w[a : a + size])]
        expected[k] = (len(hit), sorted(found))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    rows = decontamination.contamination(spark, documents, benchmark).collect()
    assert {r.doc_id: (r.n_hit, r.items) for r in rows} == expected
    assert sum(n > 0 for n, _ in expected.values()) > 3


@pytest.mark.parametrize("capacity", [64, 1024])
def test_packing_places_every_id_once(spark, documents, texts, vocabulary, capacity):
    rows = packing.pack(spark, documents, vocabulary, capacity=capacity, least=8).toPandas()
    ids = {k: [*e.ids, 0] for k, e in enumerate(encoder(vocabulary).tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False))}
    for doc_id, own in rows.sort_values("start").groupby("doc_id"):
        assert own["start"].tolist() == [0, *own["length"].cumsum()[:-1]] and own["length"].sum() == len(ids[doc_id])
        for r in own.itertuples():
            assert r.ids_crc32 == zlib.crc32(np.array(ids[doc_id][r.start : r.start + r.length], "<u4").tobytes())
    assert set(rows["doc_id"]) == set(ids)
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]] and own["length"].sum() <= capacity


def test_stored_matrices_give_the_documents_back(spark, documents, texts, vocabulary, scratch):
    sequences.write_sequences(documents, f"{scratch}/ids", vocabulary, capacity=128, window_ids=3000)
    found = {}
    for r in spark.read.parquet(f"{scratch}/ids").collect():
        ids, positions = np.frombuffer(r.input_ids, "<u4"), np.frombuffer(r.position_ids, "<u4")
        for doc_id, start, a, b in zip(r.doc_ids, r.starts, r.cu_seqlens[:-1], r.cu_seqlens[1:]):
            found.setdefault(doc_id, []).append((start, ids[a:b].tolist()))
            assert positions[a:b].tolist() == list(range(b - a))
    encoded = encoder(vocabulary).tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert {k: sum((p for _, p in sorted(v)), []) for k, v in found.items()} == {k: [*e.ids, 0] for k, e in enumerate(encoded)}


def test_best_fit_takes_the_least_sufficient_room():
    lengths = np.array([60, 50, 40, 38, 10, 2])
    sequence, offset = sequences.best_fit_decreasing(lengths, 100)
    assert sequence.tolist() == [0, 1, 0, 1, 1, 1] and offset.tolist() == [0, 0, 60, 50, 88, 98]


def test_language_and_toxicity_on_held_out_texts(spark):
    """Two made-up languages, and insults that are made up too."""
    rng = random.Random(5)
    rows = []
    for k in range(600):
        body = [rng.choice("ka ki ko ta ti".split() if k % 2 else "sch ung ein ber".split()) * rng.randint(1, 3) for _ in range(30)]
        if k % 3 == 0:
            body[rng.randrange(30)] = rng.choice(["grumbler", "wretch"])
        rows.append((k, " ".join(body), "aa" if k % 2 else "bb", int(k % 3 == 0)))
    rows += [(1000, None, "aa", 0), (1001, "12 %%", "bb", 0)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, toxic int")
    test = table.where("doc_id >= 500")
    guessed = language.with_language(spark, test, language.train(table.where("doc_id < 500"))).collect()
    assert all(r.lang_pred == (r.lang if r.doc_id < 1000 else "und") and 0 <= r.score <= 1 for r in guessed)
    scored = toxicity.with_toxicity(spark, test, toxicity.train(table.where("doc_id < 500"))).collect()
    assert all(r.predicted == r.toxic for r in scored)
    assert language.with_language(spark, test, language.train(table.limit(0))).where("lang_pred <> 'und'").count() == 0


def test_languages_match_plain_naive_bayes_in_any_company():
    """Made-up texts; a text's answer must not depend on its neighbours in a batch."""
    rng = random.Random(6)
    syllables = {"aa": "ka ki ko ta ti".split(), "bb": "ka sch ung ein ber".split()}
    known = [(lang, " ".join("".join(rng.choices(own, k=3)) for _ in range(8))) for lang, own in syllables.items() for _ in range(20)]
    asked = [None, "", "a", "k", "B", "12", "é ñ", "ß", *("".join(rng.choices("akitscheunrbo  1", k=rng.randint(1, 12))) for _ in range(200))]

    def grams(text):
        plain = "  " + re.sub(r"[\W\d_]", " ", (text or "").lower()) + " "
        ends = [k for k in range(2, len(plain)) if plain[k] != " " or plain[k - 1] != " "]
        return [(size, plain[k - size + 1 : k + 1]) for k in ends for size in (1, 2, 3)]

    buckets = 1 << 15
    counts = {lang: {} for lang in syllables}
    for lang, text in known:
        for g in grams(text):
            counts[lang][g] = counts[lang].get(g, 0) + 1
    weights = np.zeros((2, buckets))
    for k, name in enumerate(syllables):
        for _, found, _ in language.gram_buckets([t for lang, t in known if lang == name], 3, buckets):
            weights[k] += sum(np.bincount(g, minlength=buckets) for g in found)
    totals = [sum(c.values()) for c in counts.values()]
    assert weights.sum(axis=1).tolist() == totals
    chances = np.log((weights + 0.5) / (weights + 0.5).sum(axis=1, keepdims=True))
    model = language.LanguageModel(["aa", "bb"], chances.astype(np.float32), np.log([0.5, 0.5]), 3)
    together = language.identify(asked, model)
    for k, text in enumerate(asked):
        alone = language.identify([text], model)
        assert (alone[0][0], alone[1][0]) == (together[0][k], pytest.approx(together[1][k]))
        own = [sum(np.log((counts[lang].get(g, 0) + 0.5) / (t + 0.5 * buckets)) for g in grams(text)) for lang, t in zip(counts, totals)]
        if not grams(text):
            assert alone == (["und"], [0])
        elif abs(own[0] - own[1]) > 0.5:  # hashed n-grams may share a bucket, which moves scores a little
            assert alone[0] == ["aa" if own[0] > own[1] else "bb"], text


def test_text_scores_use_exact_counts(spark, documents, texts):
    learn = F.col("doc_id") % 4 != 0
    rows = suffix_tree.score_documents(spark, documents.withColumn("learn", learn), frequent_share=0.02).collect()
    tokens = [[*WORD.findall(fold(t)), None] for t in texts]
    counts = {}
    for k, own in enumerate(tokens):
        for w in own if k % 4 else ():
            counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    assert len(rows) == len(texts)
    for r in rows:
        own = tokens[r.doc_id]
        base = sum(np.log10((counts.get(w, 0) + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert r.base_score == pytest.approx(base) and -1e9 < r.score < 0


def test_word_contexts_tell_word_order(spark):
    """Made-up texts in which every word fixes the next one."""
    rows = [(k, " ".join("red green blue".split() * 20), True) for k in range(20)]
    rows += [(100, "red green blue red green blue", False), (101, "green red blue blue green red", False), (102, None, False)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, learn boolean")
    score = {r.doc_id: r.score for r in suffix_tree.score_documents(spark, table).collect()}
    assert score[100] > score[101] + 2 and len(score) == 23


def test_memory_of_counting_ngrams_is_bounded():
    """Made-up keys that never repeat, so that nothing can be summed."""
    ones = np.ones(100_000, np.int64)
    tracemalloc.start()
    parts = ((np.arange(k, k + len(ones)), ones, ones, ones) for k in range(0, 4_000_000, len(ones)))
    rows = sum(b.num_rows for b in word_contexts.combined(parts, ("key", "context", "shorter", "n")))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == 4_000_000 and most < 130e6


def test_contexts_predict_as_a_plain_suffix_tree(spark):
    """Made-up texts; the plain version keeps counts in dictionaries and predicts word by word."""
    rng, closing, least, divergence = random.Random(8), -1, 3, 0.3
    follows = {w: rng.sample("abcdefg", 3) for w in "abcdefg"}
    texts = [[rng.choice("abcdefg")] for _ in range(60)] + [[]]
    for own in texts[:-1]:
        for _ in range(rng.randint(0, 25)):
            own.append(rng.choice(follows[own[-1]]) if rng.random() < 0.8 else rng.choice("abcdefg"))
    ends = [[None, *own, None] for own in texts]
    grams = {k: {} for k in (1, 2, 3)}
    for own in ends:
        for i in range(1, len(own)):
            for k in (1, 2, 3):
                if i + 1 >= k:
                    gram = tuple(own[i + 1 - k:i + 1])
                    grams[k][gram] = grams[k].get(gram, 0) + 1
    total = sum(grams[1].values())

    def expected(context, word):
        if not context:
            return grams[1][(word,)] / total
        shorter, k = expected(context[1:], word), len(context) + 1
        listed = {g[-1]: n for g, n in grams[k].items() if g[:-1] == context and n >= least}
        seen = grams[k - 1].get(context, 0)
        covered = sum(expected(context[1:], w) for w in listed)
        rest = seen - sum(listed.values())
        gain = sum(n * np.log(n / seen / expected(context[1:], w)) for w, n in listed.items())
        gain += rest * np.log(rest / seen / max(1e-12, 1 - covered)) if rest else 0
        if not listed or gain < divergence * len(listed):
            return shorter
        return (listed.get(word, 0) + (rest + len(listed)) * shorter) / (seen + len(listed))

    keys = {(w,): int(words.find_words(*next(words.text_blocks(pa.array([w])))[2:]).hash.view(np.int64)[0]) for w in "abcdefg"} | {(None,): closing}
    table = spark.createDataFrame([(keys[w], n, float(np.log10(n / total))) for w, n in grams[1].items()], "key bigint, n bigint, chance double")
    column = [" ".join(own) for own in texts]
    after, longer = word_contexts.fit_contexts(
        spark, spark.createDataFrame([(t,) for t in column], "text string"), table, closing, least, divergence)
    gains = {r.key: r.gain for r in longer.collect()}
    after = {r.key: r.gain for r in after.collect()}
    assert after and len(gains) > 20
    for own, text in zip(ends, column):
        found = word_contexts.NGrams.of(words.find_words(*next(words.text_blocks(pa.array([text])))[2:]), closing)
        change = sum(after.get(k, 0) for k in found.one.tolist())
        change += sum(gains.get(k, 0) for k in [*found.two.tolist(), *found.three[found.inside].tolist()])
        plain = sum(np.log10(expected(tuple(own[max(0, i - 2):i]), own[i]) / expected((), own[i])) for i in range(1, len(own)))
        assert change == pytest.approx(plain, abs=1e-9)
    for context in [("a",), (None,), (None, "b"), ("a", follows["a"][0])]:
        assert sum(expected(context, w) for (w,) in grams[1]) == pytest.approx(1)


def test_joined_and_broadcast_contexts_give_the_same_scores(spark, texts):
    table = spark.createDataFrame([(k, t, k % 4 > 0) for k, t in enumerate(texts)], "doc_id bigint, text string, learn boolean")
    listed, joined = ({r.doc_id: r.score for r in suffix_tree.score_documents(spark, table, frequent_share=s).collect()} for s in (1e-9, 1.0))
    assert listed == pytest.approx(joined) and len(listed) == len(texts)


def test_nearest_vectors_reach_the_true_ones(spark):
    rng = np.random.default_rng(2)
    vectors = np.concatenate([rng.standard_normal((900, 16)), np.ones((60, 16))])
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(2000, None), (2001, [0.0] * 16), (2002, [None] * 16), (2003, [float("nan")] * 16)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = neighbours.nearest_vectors(table, F.col("vec_id") % 20 == 0, count=10).toPandas()
    hits = 0
    for q in range(0, 960, 20):
        scores = (vectors * vectors[q]).sum(axis=1)
        best = [k for k in np.lexsort((np.arange(960), -scores)) if k != q][:10]
        own = found[found["query_id"] == q].sort_values("rank")
        hits += len(set(best) & set(own["vec_id"]))
        assert np.allclose(own["score"], scores[own["vec_id"]]) and own["rank"].tolist() == list(range(1, 11))
    assert hits >= 0.9 * 480


def test_urls_get_the_longest_rule(spark):
    rules = {"net/": "block", "example.net/en/": "allow"}
    urls = ["http://A.Example.NET/en/1?x#y", "https://example.net/de", "http://net/", "http://fishnet/en/", "x", None, "http://b.org#f"]
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    found = [(r.host, r.path, r.rule, r.verdict) for r in url_filter.judge(rows, rules).orderBy("page_id").collect()]
    assert found[:3] == [("a.example.net", "/en/1", "example.net/en/", "allow"), ("example.net", "/de", "net/", "block"), ("net", "/", "net/", "block")]
    assert [f[:3] for f in found[3:]] == [("fishnet", "/en/", None), ("", "", None), ("", "", None), ("b.org", "", None)]


def test_mined_url_rules_hold_over_urls_without_a_verdict(spark):
    urls = [f"http://a.com/{part}/{k}" for part in ("de", "fr") for k in range(40)] + [f"http://b.com/ads/{k}" for k in range(40)] + ["http://c.org/ads/1"]
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    judged = url_filter.judge(rows, {"a.com/de/": "block", "b.com/ads/": "block"}).collect()
    assert {r.url for r in judged if r.verdict == "allow"} == {u for u in urls if "/fr/" in u}


def test_page_text_beside_copies_without_an_article_element(spark):
    """Made-up pages: a run of copies and near copies between two other pages of the site."""
    body = [f"Paragraph {k} tells a part of the long story." for k in range(8)]
    texts = [["A short note on something else, which is a text of its own."], *[body] * 3, *[[*body[:7], f"End {k}."] for k in range(12)], *[body] * 3]
    page = "<body><div>Site name</div>{}<div>Imprint</div></body>"
    rows = [(k, f"http://a/{k:02}", page.format("".join(f"<p>{p}</p>" for p in t))) for k, t in enumerate(texts)]
    rows += [(100 + k, f"http://b/{k}", "".join(f"<p>{p}</p>" for p in t)) for k, t in enumerate(texts[3:6])]
    table = spark.createDataFrame(rows, "page_id bigint, url string, html string").coalesce(1)
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    found = {r.page_id: r.text.split("\n\n") for r in page_text.main_texts(table).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert found == dict(enumerate(texts)) | {100 + k: t for k, t in enumerate(texts[3:6])}


def test_page_text_without_surroundings(spark):
    page = (
        "<html><head><title>T</title></head><body><nav>Menu</nav><div class='ad'>Buy</div><article><h1>A &amp; B</h1>"
        "<p>One<br>two <b>three</b><script>var p='<p>';</script><p>Four<div class=\"comments\"><p>Nice</div></article><footer>F</footer>"
    )
    plain = "<body><div>Site name</div><p>{}</p><div>Imprint</div></body>"
    rows = [(1, "http://a/1", page), (2, "http://b/1", plain.format("first")), (3, "http://b/2", plain.format("second")), (4, None, None)]
    found = {r.page_id: r.text for r in page_text.main_texts(spark.createDataFrame(rows, "page_id bigint, url string, html string").coalesce(1)).collect()}
    assert found[1] == "A & B\n\nOne two three\n\nFour"
    assert (found[2], found[3]) == ("first", "second")
    assert found[4] == ""
    assert page_text.common_lines(list("abcbd"), list("acbd")) == {0, 2, 3, 4}
    assert page_text.without_template(["Site", "first", "End"], [["Site", "second", "End"]]) == ["first"]


def test_page_text_outside_of_an_article_element(spark):
    """Made-up pages of one site: differences decide on lines around the article, and quoted lines in it stay."""
    page = "<body><div>Site name</div><h1>{0}</h1><article><p>A quoted passage.</p><p>{0} is told here at some length.</p></article><div>Imprint</div>"
    rows = [(k, f"http://a/{k}", page.format(title)) for k, title in enumerate(["First", "Second", "Third"])]
    rows.append((9, "http://b/1", page.format("Alone")))  # no other page tells what its template is
    found = {r.page_id: r.text for r in page_text.main_texts(spark.createDataFrame(rows, "page_id bigint, url string, html string").coalesce(1)).collect()}
    text = "A quoted passage.\n\n{0} is told here at some length."
    assert found == {k: f"{t}\n\n{text.format(t)}" for k, t in enumerate(["First", "Second", "Third"])} | {9: text.format("Alone")}


@pytest.mark.parametrize("page, expected", [
    ("<article><p>One</p><p class=notice>Cookies<p>Two</p><p>Three</p></article>", ["One", "Two", "Three"]),
    ("<article><p class=share-price>12<p class=no-ads>b<ul><li class=ad>buy<li>c</ul><div class='cookie-bar'>d<div>e</div></div>f</article>", ["12", "b", "c", "f"]),
    ("<main><table><tr><td class=promo>a<td>b<tr><td>c</table><dl><dt>d<dd class='x ad'>e<dt>f</dl></main>", ["b", "c", "d", "f"]),
    ("<p title='a>b'>it's 3 < 4<!-- <p>no</p> --> &amp; more</p><script>'<p>'</script>", ["it's 3 < 4 & more"]),
    ("<article><span class=ad><span>a</span>b</span>c</article><p>d", ["c"]),
])
def test_blocks_of_pages_with_left_out_tags(page, expected):
    assert page_text.lines_of(page)[0] == expected


@pytest.mark.parametrize("broken", ["<p ", "<a b=\"x' ", "<a b='>", "<!--", "<div><b class=ad>", "<script><title>", "<li>a<b x=\">", "< a='"])
def test_time_of_broken_pages_grows_with_their_length(broken):
    """Markup broken on purpose, a megabyte of it."""
    start = time.process_time()
    page_text.lines_of(broken * (1_000_000 // len(broken)))
    assert time.process_time() - start < 20
