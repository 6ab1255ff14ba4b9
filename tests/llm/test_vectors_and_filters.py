"""Vector codes, exact inner products and the filter audit against plain versions over small made-up rows."""

import hashlib
import itertools
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm import filter_audit, fixed_point, inner_products, vector_codes

ODD = [None, [], [None] * 16, [float("nan")] * 16, [float("inf")] + [0.0] * 15]


@pytest.fixture(scope="module")
def vectors():
    """Random vectors, many copies of one, ties, a zero vector and very large components."""
    rng = random.Random(4)
    rows = [[rng.gauss(0, 0.2) for _ in range(16)] for _ in range(300)]
    rows += [rows[0]] * 60 + [[0.0] * 16, [1e200] + [0.0] * 15] + [[round(x, 1) for x in r] for r in rows[:80]]
    return rows


def whole(vector, scale):
    limit = math.floor(2**30 / math.sqrt(len(vector)))
    return [math.floor(max(-limit, min(limit, x * scale))) for x in vector]


def table(spark, vectors):
    rows = [(k, v, k % 3 or None, "x") for k, v in enumerate([*vectors, *ODD[:1], *ODD[2:]])]
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int, score string")


def test_highest_products_match_all_pairs(spark, vectors, monkeypatch):
    monkeypatch.setattr(inner_products, "BLOCK_VECTORS", 100)
    monkeypatch.setattr(inner_products, "BLOCK_QUERIES", 10)
    rows = inner_products.highest_products(table(spark, vectors), F.col("vec_id") % 20 == 0, count=7).collect()
    own = [whole(v, 64) for v in vectors]
    expected = set()
    for q in range(0, len(own), 20):
        scored = sorted((-sum(a * b for a, b in zip(own[q], v)), k) for k, v in enumerate(own) if k != q)[:7]
        expected |= {(q, rank, k, -score) for rank, (score, k) in enumerate(scored, 1)}
    assert {tuple(r) for r in rows} == expected and len(rows) == len(expected)


def test_highest_products_of_few_and_repeated_rows(spark):
    rows = [(0, [1.0, 2.0]), (0, [1.0, 2.0]), (20, [0.0, 0.0]), (3, [1.0, 0.0]), (40, [1.0, 1.0, 1.0]), (None, [1.0, 1.0]), (60, [])]
    few = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    found = [tuple(r) for r in inner_products.highest_products(few, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect()]
    assert found == [(0, 1, 3, 4096), (0, 2, 20, 0), (20, 1, 0, 0), (20, 2, 3, 0)]
    assert inner_products.highest_products(few.limit(0), F.lit(True)).count() == 0


def plain_codes(vectors, parts, entries, rounds):
    """Codebooks by comparing every part with every entry."""
    width = len(vectors[0]) // parts
    pieces = [[v[k * width : (k + 1) * width] for v in vectors] for k in range(parts)]

    def nearest(piece, book):
        return min((sum((a - b) ** 2 for a, b in zip(piece, e)), k) for k, e in enumerate(book))

    codes, numbers = [""] * len(vectors), []
    errors = [0] * len(vectors)
    for own in pieces:
        book = own[:entries]
        for _ in range(rounds):
            groups = {}
            for piece in own:
                groups.setdefault(nearest(piece, book)[1], []).append(piece)
            book = [[sum(c) // len(c) for c in zip(*groups[k])] if k in groups else e for k, e in enumerate(book)]
        for k, piece in enumerate(own):
            error, entry = nearest(piece, book)
            codes[k] += f"{entry:02x}"
            errors[k] += error
        numbers += [str(x) for e in book for x in e]
    return codes, errors, hashlib.sha256(",".join(numbers).encode()).hexdigest()


def test_vector_codes_match_plain_rounds(spark, vectors):
    found = vector_codes.vector_codes(spark, table(spark, vectors), rounds=3).collect()
    codes, errors, digest = plain_codes([whole(v, 4096) for v in vectors], 8, 16, 3)
    by_label = {}
    for k, e in enumerate(errors):
        by_label[k % 3] = by_label.get(k % 3, 0) + e
    expected = {(k, k % 3 or None, codes[k], errors[k], by_label[k % 3], digest) for k in range(len(vectors))}
    assert {tuple(r) for r in found} == expected and len(found) == len(vectors)


def test_vector_codes_of_few_rows(spark):
    rows = [(2, [1.0, 2.0, 3.0], None), (1, [0.0, 2.0, 3.0], 1), (3, [1.0], 1), (4, None, 1), (1, [0.0, 2.0, 3.0], 1)]
    few = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")
    found = vector_codes.vector_codes(spark, few, parts=2).orderBy("vec_id").collect()
    assert [(r.vec_id, r.error, r.label_error) for r in found] == [(1, 0, 0), (1, 0, 0), (2, 0, 0)]
    assert vector_codes.vector_codes(spark, few.limit(0)).count() == 0


def test_entry_tree_finds_the_lowest_of_equal_entries_and_skips_groups(monkeypatch):
    rng = np.random.default_rng(1)
    book = np.concatenate([rng.integers(-5, 5, (20, 3)) + 100 * k for k in range(5)])
    points = np.concatenate([book, book + rng.integers(-3, 4, book.shape)])
    compared = []
    plain = vector_codes.square_distances
    tree = vector_codes.EntryTree(book)
    monkeypatch.setattr(vector_codes, "square_distances", lambda p, e: compared.append(len(p)) or plain(p, e))
    entry, error = tree.nearest(points)
    all_pairs = ((points[:, None] - book[None]) ** 2).sum(axis=2)
    assert (entry == all_pairs.argmin(axis=1)).all() and (error == all_pairs.min(axis=1)).all()
    assert sum(compared) < all_pairs.size / 2


def test_filter_audit_matches_each_order(spark):
    rng = random.Random(9)
    words = [f"w{k}" for k in range(400)]
    made = []
    for k in range(120):
        text = " ".join(rng.sample(words, 250) if k % 3 else rng.choices(words[:60], k=rng.choice([50, 250])))
        text += rng.choice(["", " &", " É", " ABCDEFGHIJKLMNOPQRSTUVWXYZABCDEFGHIJKLMNOPQRSTUVWXYZ"])
        made.append(text)
    made += made[:30] + [None, "", " \n ", None]
    rows = [(k, t, rng.choice(["de", "en", None, ""]), 1) for k, t in enumerate(made)]
    labels = [(k, rng.choice([0, 1, None]), rng.choice([0, 1])) for k in range(0, 150, 2)] + [(0, None, None), (9999, 1, 1)]
    good, toxic = {k for k, q, _ in labels if q == 1}, {k for k, _, t in labels if t == 1}
    fails, seen = {}, set()
    for k, text, lang, _ in rows:
        text = text or ""
        own = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = [len(own) < 200, 100 * len(set(own)) < 50 * len(own), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
                 bool(re.search(r"[#$%&*|]", text)), text in seen]
        seen.add(text)
        fails[k] = {letter for letter, failed in zip("ABCDE", tests) if failed}
    expected, totals = {}, {}
    for part in ("de", "en", ""):
        inside = [k for k, _, lang, _ in rows if (lang or "") == part]
        for order in map("".join, itertools.permutations("ABCDE")):
            left = set(inside)
            for step, letter in enumerate(order, 1):
                failing = {k for k in inside if letter in fails[k]}
                removed = left & failing
                alone = sum(fails[k] == {letter} for k in inside)
                expected[part, order, step] = (len(left - removed), len(removed), len(failing - left), alone,
                                               len(removed & good), len(removed & toxic))
                totals[part, letter] = totals.get((part, letter), 0) + len(removed)
                left -= removed
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, good int")
    labels = spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")
    found = filter_audit.filter_interactions(spark, documents, labels).collect()
    assert len(found) == len(expected) == 1800
    for r in found:
        assert tuple(r)[3:9] == expected[r.part, r.filter_order, r.step]
        assert r.shapley == totals[r.part, r.filter_order[r.step - 1]]
    assert filter_audit.filter_interactions(spark, documents.limit(0), labels).count() == 0
