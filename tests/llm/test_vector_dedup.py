import numpy as np
import pytest

from tessera.llm.vector_dedup import bounded_links, exact_links, quantise, vector_groups


@pytest.mark.parametrize("size", [24, 4096])
def test_bounds_decide_like_double_precision(size):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, size))
    x = np.repeat(centres, 12, 0) + rng.normal(size=(480, size)) * rng.choice([0.05, 0.3, 0.34, 0.45], (480, 1))
    x[::5] *= 1e-30
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    codes = quantise(x)[1:]
    sure, maybe = bounded_links(codes, codes, 0.9)
    assert maybe.any() and not (sure & ~near).any() and not (near & ~sure & ~maybe).any()
    assert ((sure | exact_links(x, x, maybe, 0.9)) == near).all()


@pytest.mark.parametrize("tile_rows", [4096, 17])
def test_groups_match_brute_force(spark, tile_rows):
    rng = np.random.default_rng(2)
    x = np.repeat(rng.normal(size=(12, 8)), 10, 0) + 0.35 * rng.normal(size=(120, 8))
    x[5] = x[90]
    vectors = [list(map(float, v)) for v in x] + [list(map(float, x[7]))] * 4
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [float("inf")] + [1.0] * 7, [None] + [1.0] * 7]
    rows = [(i, v, "x") for i, v in enumerate(vectors)] + [(1000 + i, v, None) for i, v in enumerate(odd)] + [(2000, [1.0], ""), (2001, [2.0], "")]
    got = {r.vec_id: r for r in vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>, kept string"), tile_rows=tile_rows).collect()}
    assert len(got) == len(rows)
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    low = np.arange(len(vectors))
    for _ in vectors:
        low = np.where(near, low, len(vectors)).min(1)
    for i in range(len(vectors)):
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (near[i].sum() - 1, low[i], low[i] == i)
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in range(1000, 1006))
    assert (got[2001].n_links, got[2001].component_id) == (1, 2000)


def test_empty_table(spark):
    assert vector_groups(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
