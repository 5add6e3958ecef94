"""Search over stored vectors against brute force, also with many cells and after changes."""

from __future__ import annotations

import numpy as np
import pytest

from trendlake.operators import vectors
from trendlake.plans import retrieval

SCHEMA = "vec_id bigint, embedding array<float>"


def brute_force(entries: dict[int, np.ndarray], query: int, k: int = 10) -> list[float]:
    """Scores of the closest entries of the same length."""
    q = entries[query].astype(float)
    scores = [
        q @ v.astype(float) / np.linalg.norm(q) / np.linalg.norm(v.astype(float))
        for i, v in entries.items() if i != query and len(v) == len(q)
    ]
    return sorted(scores, reverse=True)[:k]


def check(rows, entries: dict[int, np.ndarray], queries) -> float:
    """Assert that scores are exact and neighbours distinct; returns the recall."""
    found: dict = {}
    for r in sorted(rows, key=lambda r: (r.vec_id, r.rank)):
        found.setdefault(r.vec_id, []).append(r)
    recalls = []
    for q in queries:
        got, want = found.get(q, []), brute_force(entries, q)
        assert [r.rank for r in got] == list(range(1, len(got) + 1)) and q not in {r.neighbour_id for r in got}
        assert len({r.neighbour_id for r in got}) == len(got)
        for r in got:
            a, b = entries[q].astype(float), entries[r.neighbour_id].astype(float)
            assert abs(r.score - a @ b / np.linalg.norm(a) / np.linalg.norm(b)) < 1e-5
        if want:
            recalls.append(sum(r.score >= want[-1] - 1e-6 for r in got) / len(want))
    return float(np.mean(recalls))


def test_stored_embeddings(spark, data_dir, lake):
    root = f"{data_dir}/sf0.01"
    entries = {r.vec_id: np.array(r.embedding) for r in spark.read.parquet(f"{root}/embeddings.parquet").collect()}
    assert check(retrieval.embedding_search(spark, root, lake=lake).collect(), entries, entries) == 1


@pytest.mark.parametrize("spread", [0.1, 3.0])
def test_recall_above_ten_thousand_vectors_in_many_cells(spark, lake, monkeypatch, spread):
    """Made-up vectors in clear groups and almost without any."""
    monkeypatch.setattr(vectors, "CELL_ROWS", 256)
    monkeypatch.setattr(vectors, "BLOCK_ELEMENTS", 4000)
    monkeypatch.setattr(vectors, "QUERY_SLICE", 7)
    rng = np.random.default_rng(1)
    groups = rng.normal(size=(60, 16))
    points = (groups[rng.integers(60, size=12_000)] + spread * rng.normal(size=(12_000, 16))).astype(np.float32)
    entries = dict(enumerate(points))
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in entries.items()], SCHEMA)
    retrieval.create_vector_index(lake, frame)
    cells, looked_at = lake.read("index", "vector_cells").count(), lake.read("index", "vector_search").first().cells
    assert 20 < cells < 90 and looked_at <= (12 if spread < 1 else cells)
    queries = range(0, 12_000, 60)
    rows = retrieval.search_vector_index(lake, frame.filter("vec_id % 60 = 0")).collect()
    assert check(rows, entries, queries) >= 0.9


def test_changes_without_a_rebuild_and_odd_vectors(spark, lake):
    rng = np.random.default_rng(2)
    good = {i: rng.normal(size=4 if i % 5 else 3).astype(np.float32) for i in range(40)}
    odd = {100: None, 101: [], 102: [1.0, None], 103: [float("nan"), 1.0], 104: [float("inf"), 1.0], 105: [0.0, 0.0, 0.0]}
    rows = [(i, v.tolist()) for i, v in good.items()] + list(odd.items())
    frame = spark.createDataFrame(rows, SCHEMA)
    retrieval.create_vector_index(lake, frame)
    first = retrieval.search_vector_index(lake, frame).collect()
    assert check(first, good, good) == 1 and not {r.vec_id for r in first} & set(odd)
    # Scaling changes nothing, even far outside the range of squares.
    scaled = spark.createDataFrame([(i, (v * np.float32(1e30)).tolist()) for i, v in good.items()], SCHEMA)
    again = {(r.vec_id, r.rank): r.score for r in retrieval.search_vector_index(lake, scaled).collect()}
    assert all(abs(again[r.vec_id, r.rank] - r.score) < 1e-6 for r in first)

    changed = {1: good[2] * 2, 50: good[3] * 3, 4: None}
    deleted = spark.createDataFrame([(6,), (7,)], "vec_id bigint")
    update = spark.createDataFrame([(i, None if v is None else v.tolist()) for i, v in changed.items()], SCHEMA)
    retrieval.update_vector_index(lake, update, deleted)
    now = {i: v for i, v in (good | changed).items() if v is not None and i not in (6, 7)}
    asked = spark.createDataFrame([(i, v.tolist()) for i, v in now.items()], SCHEMA)
    assert check(retrieval.search_vector_index(lake, asked).collect(), now, now) == 1
    retrieval.update_vector_index(lake, spark.createDataFrame([(6, good[6].tolist())], SCHEMA))
    now[6] = good[6]
    assert check(retrieval.search_vector_index(lake, asked).collect(), now, set(now) - {6}) == 1
