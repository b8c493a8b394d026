"""Vector codes against a search that measures every entry."""

import numpy as np

from faregrid.llm import vector_codes


def measured(parts, books):
    away = ((parts[:, :, None] - books[None]) ** 2).sum(axis=3)
    return away.argmin(axis=2), away.min(axis=2)


def test_pruned_search_equals_full_search():
    draw = np.random.default_rng(3)
    for spread in (2, 300, 1 << 26):  # few values bring many ties
        parts = draw.integers(-spread, spread, (500, 4, 5))
        books = draw.integers(-spread, spread, (4, 33, 5))
        pivots = vector_codes.choose_pivots(books, 4)
        got = vector_codes.nearest(parts, vector_codes.to_pivots(parts, pivots), books, pivots)
        assert all((g == w).all() for g, w in zip(got, measured(parts, books)))


def test_codes_equal_plain_rounds(spark):
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=(150, 7)).round(1)
    rows = [(i, f"own{i}", [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(200, "", None), (201, "", []), (202, "", [None] * 7), (203, "", [float("nan")] * 7),
           (204, "", [float("inf")] + [0.0] * 6), (205, "", [1.0] * 6)]
    df = spark.createDataFrame(odd + rows[::-1] + rows[:5], "vec_id long, Code string, embedding array<float>")
    coded, books = vector_codes.compress(df, parts=3, entries=8)
    want = np.floor(np.array([r[2] for r in rows + rows[:5]], np.float32).astype(float) * 256).astype(int)
    want = np.pad(want, ((0, 0), (0, 2))).reshape(-1, 3, 3)
    first = [0, 0, 1, 1, 2, 2, 3, 3]
    plain = want[first].transpose(1, 0, 2).copy()
    for _ in range(vector_codes.ROUNDS):
        codes, _ = measured(want, plain)
        for p in range(3):
            for k in range(8):
                mine = want[codes[:, p] == k, p]
                if len(mine):
                    plain[p, k] = mine.sum(axis=0) // len(mine)
    assert (books == plain).all()
    codes, errors = measured(want, plain)
    got = sorted((r.vec_id, r.code, r.error) for r in coded.collect())
    assert got == sorted((i % 150, c.tolist(), e.sum()) for i, (c, e) in enumerate(zip(codes, errors)))


def test_no_vectors_give_no_codes(spark):
    df = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert vector_codes.compress(df)[0].count() == 0
    assert vector_codes.compress(df.limit(0))[0].count() == 0
