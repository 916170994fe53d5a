"""Vector searches against brute force over all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from facturo.llm import exact_search, pivot_search, vectors

SCHEMA = "vec_id long, embedding array<float>, label int, id string, score string"


@pytest.fixture(scope="module")
def rows():
    draw = np.random.default_rng(2)
    found = [(i, v.astype(np.float32).tolist()) for i, v in enumerate(draw.normal(size=(900, 16)) / 4)]
    hot = found[17][1]
    found += [(i, hot) for i in range(900, 1300)]
    # Made up for the test: vectors that take no part, or only in one of the searches.
    odd = [None, [], [0.0] * 16, [None, *hot[1:]], [math.nan, *hot[1:]], [math.inf, *hot[1:]], hot[:5]]
    found += [(i, v) for i, v in enumerate(odd, start=2000)]
    return [*found, (40, found[40][1]), (None, hot)]


def frame(spark, rows):
    return spark.createDataFrame([(i, v, 1, "a", "b") for i, v in rows], SCHEMA)


def brute_force(rows, every, k, change, zero):
    good = {i: np.array([*map(change, v), *[0] * (16 - len(v))], float) for i, v in rows
            if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v) and (zero or any(v))}
    ids, matrix = np.array(list(good)), np.stack(list(good.values()))
    out = {}
    for q in ids[ids % every == 0].tolist():
        scores = (matrix * good[q]).sum(1)
        order = [j for j in np.lexsort((ids, -scores)) if ids[j] != q][:k]
        out[q] = [(r, int(ids[j]), float(scores[j])) for r, j in enumerate(order, start=1)]
    return out


def by_query(result):
    out = {}
    for r in result.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    return out


def test_exact_search_equals_brute_force(spark, rows, monkeypatch):
    monkeypatch.setattr(exact_search, "BINS", 16)
    monkeypatch.setattr(vectors, "QUERY_ROWS", 7)
    once = [r for n, r in enumerate(rows) if r not in rows[:n]]
    got = by_query(exact_search.best_scores(frame(spark, once), "vec_id", "embedding", F.col("id") % 50 == 0, 10))
    assert got == brute_force(once, 50, 10, lambda x: math.floor(1024 * x), True)


def test_exact_search_of_few_or_no_rows(spark, rows):
    few = frame(spark, rows[:3])
    assert len(by_query(exact_search.best_scores(few, "vec_id", "embedding", F.col("id") == 0, 10))[0]) == 2
    for search in (exact_search.best_scores, pivot_search.nearest):
        assert search(frame(spark, []), "vec_id", "embedding", F.col("id") == 0, 10).count() == 0


def test_permutation_index_recall_and_scores(spark, rows):
    expected = brute_force(rows, 20, 20, float, False)
    got = by_query(pivot_search.nearest(frame(spark, rows[:-2]), "vec_id", "embedding", F.col("id") % 20 == 0, 20))
    assert got.keys() == expected.keys()
    found = total = 0
    for query, best in expected.items():
        assert [r for r, _, _ in got[query]] == list(range(1, 21))
        least = best[-1][2] - 1e-12
        found += sum(s >= least for _, _, s in got[query])
        total += len(best)
    assert found / total >= 0.95


def test_permutation_index_compares_all_of_a_small_table(spark, rows):
    small = rows[:300]
    got = by_query(pivot_search.nearest(frame(spark, small), "vec_id", "embedding", F.col("id") % 20 == 0, 20))
    expected = brute_force(small, 20, 20, float, False)
    assert {q: [i for _, i, _ in b] for q, b in got.items()} == {q: [i for _, i, _ in b] for q, b in expected.items()}


def test_permutation_index_keeps_the_first_of_many_copies(spark):
    draw = np.random.default_rng(4)
    copied = draw.normal(size=16).tolist()
    small = [(i, copied if i % 3 == 0 else v.tolist()) for i, v in enumerate(draw.normal(size=(2400, 16)) / 9)]
    for layout in (small, small[::-1]):
        got = by_query(pivot_search.nearest(frame(spark, layout).coalesce(1), "vec_id", "embedding", F.col("id") % 600 == 0, 20))
        assert {q: [i for _, i, _ in b] for q, b in got.items()} == {q: [i for i in range(0, 66, 3) if i != q][:20] for q in range(0, 2400, 600)}
