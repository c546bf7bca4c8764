"""Compressed vectors against plain k-means over all parts and entries."""

import hashlib
import math
import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tracefold.llm import jobs, vector_codes


def _plain(rows, rounds=2):
    """Code, error and codebooks from all distances."""
    kept = sorted((row for row in rows if row[1] and all(x is not None and math.isfinite(x) for x in row[1])), key=lambda row: (row[0], row[1]))
    parts = np.array([np.split(np.floor(np.array(v, np.float64) * 256).astype(np.int64), 16) for _, v, _ in kept])
    books = parts[:64].transpose(1, 0, 2).copy()
    for k in range(rounds + 1):
        distance = ((parts[:, :, None] - books[None]) ** 2).sum(3)
        nearest = distance.argmin(2)
        if k < rounds:
            for p, entry in np.ndindex(16, books.shape[1]):
                mine = parts[nearest[:, p] == entry, p]
                if len(mine):
                    books[p, entry] = mine.sum(0) // len(mine)
    error = distance.min(2).sum(1)
    by_label = defaultdict(int)
    for row, e in zip(kept, error):
        by_label[row[2]] += int(e)
    digest = hashlib.sha256(",".join(str(x) for x in books.ravel()).encode()).hexdigest()
    return sorted(((row[0], "".join(f"{c:02x}" for c in code), int(e), by_label[row[2]], digest) for row, code, e in zip(kept, nearest, error)), key=str)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.1", "odd"])
def test_whole_table(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    rows = [(r["vec_id"], r["embedding"], r["label"]) for r in spark.read.parquet(f"{tables}/embeddings.parquet").collect()]
    assert sorted(map(tuple, jobs.compressed_embeddings(spark, tables).collect()), key=str) == _plain(rows)


def test_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(vector_codes, "CHUNK", 70)
    rng = np.random.default_rng(8)
    rows = [(k, rng.choice([-1.0, 0.0, 0.5], 32).tolist(), k % 3 or None) for k in range(300)]
    odd = [(-1, None, 1), (-2, [], 1), (-3, [float("nan")] * 32, 1), (-4, [None] * 32, 1), (-5, [math.inf] * 32, 1), (7, rows[7][1], 1), (400, [1e9] * 32, 2), (401, [1.0] * 16, 2)]
    frame = spark.createDataFrame(rows + odd, "vec_id int, embedding array<double>, label int").withColumns({name: F.lit("x") for name in ("row", "vector", "order")})
    codes, books = vector_codes.compress(frame)
    found = {(r["vec_id"], r["code"], r["error"]) for r in codes.collect()}
    assert found == {row[:3] for row in _plain(rows + odd[:-2])} and codes.count() == 301 and set(frame.columns) - {"embedding"} < set(codes.columns)
    empty, books = vector_codes.compress(frame.limit(0))
    assert empty.count() == 0 and books.size == 0


def test_neighbours_on_the_curve_are_neighbours_in_space():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    path = grid[np.argsort(vector_codes.hilbert_keys(grid))]
    assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()
