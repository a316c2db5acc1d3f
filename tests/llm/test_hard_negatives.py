"""Hard negatives against all scores, and the curve that orders the rows."""

import numpy as np
import pytest

from starhouse.llm import hard_negatives
from starhouse.llm.hard_negatives import hilbert_keys, mine_hard_negatives

SCHEMA = "id long, label int, vector array<float>"


def by_all_scores(rows, percent):
    rows = sorted({(i, label, tuple(np.floor(np.float64(v) * 256))) for i, label, v in rows if None not in (i, label, v) and all(x is not None and np.isfinite(x) for x in v)})
    out = []
    for a, label, v in (r for r in rows if r[0] % 10 == 0):
        score = lambda r: int(sum(x * y for x, y in zip(v, r[2])))
        order = sorted((r for r in rows if r[0] != a), key=lambda r: (-score(r), r[0]))
        for p in [r for r in order if r[1] == label][:3]:
            fits = [r for r in order if r[1] != label and percent * score(p) <= 100 * score(r) <= 100 * score(p)][:4]
            out += [(a, p[0], rank, r[0], score(p), score(r)) for rank, r in enumerate(fits, 1)]
    return sorted(out)


@pytest.mark.parametrize("batch_bytes", [1 << 20, 2000])
def test_negatives_equal_all_scores(spark, monkeypatch, batch_bytes):
    monkeypatch.setattr(hard_negatives, "BATCH_BYTES", batch_bytes)
    draw = np.random.default_rng(4)
    # Made up for the test: three clusters, many copies of one vector, and rows that take no part.
    vectors = (draw.normal(size=(3, 6))[draw.integers(0, 3, 400)] + draw.normal(size=(400, 6)) / 3).astype(np.float32).tolist()
    rows = [(i, int(draw.integers(0, 4)), v) for i, v in enumerate(vectors)] + [(1000 + i, i % 2, vectors[0]) for i in range(60)]
    rows += [rows[20], rows[21], (2000, 1, vectors[3][:4]), (2010, 2, []), (2020, None, vectors[1]), (2030, 1, None), (None, 1, vectors[1])]
    rows += [(2040, 1, [float("nan")] * 6), (2050, 1, [float("inf")] * 6), (2060, 1, [None, 1.0])]
    table = spark.createDataFrame(rows, SCHEMA)
    found = mine_hard_negatives(table.repartition(3), "id % 10 = 0", positives=3, negatives=4, least_percent=70).collect()
    assert sorted(map(tuple, found)) == by_all_scores(rows, 70)


def test_no_rows_have_no_negatives(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(none, "id % 100 = 0").count() == 0
    assert mine_hard_negatives(spark.createDataFrame([(1, 1, [1.0])], SCHEMA), "id % 100 = 0").count() == 0


@pytest.mark.parametrize("dims,bits", [(2, 4), (3, 3), (5, 2)])
def test_neighbours_on_the_curve_touch(dims, bits):
    cells = np.indices((1 << bits,) * dims).reshape(dims, -1).T
    keys = hilbert_keys(cells, bits)
    assert len(set(keys)) == len(cells)
    walk = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert (np.abs(np.diff(walk, axis=0)).sum(1) == 1).all()
