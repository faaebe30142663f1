"""The following row in the order of ids, against a plain sort."""

import random

from shoplake.llm.following import range_ends, with_following


def plain(rows):
    order = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0), r[1] or ""))
    return sorted(((*r, after[1]) for r, after in zip(order, order[1:] + order[:1])), key=str)


def test_following_rows_equal_a_plain_sort(spark):
    rng = random.Random(1)
    uneven = [*range(1, 300), 10**12, 2**62, 2**62 + 1, -5]
    cases = [uneven, uneven + [None], [4], [None], [7, 7, 3, 3, 3, 9], [rng.randrange(-2**63, 2**63) for _ in range(200)]]
    for ids in cases:
        rows = [(x, f"t{i:03}", i) for i, x in enumerate(ids)]
        table = spark.createDataFrame(rng.sample(rows, len(rows)), "id long, text string, _part int")
        found = with_following(table, "id", ["text"], rows_per_range=10)
        assert found.columns == ["id", "text", "_part", "next_text"]
        expected = plain(rows) if ids != [None] else [(None, "t000", 0, None)]
        assert sorted(map(tuple, found.collect()), key=str) == expected
    assert with_following(spark.createDataFrame([], "id long, text string"), "id", ["text"]).collect() == []


def test_ranges_hold_similar_numbers_of_rows(spark):
    ids = [*range(1, 2001), 10**12]
    ends = range_ends(spark.createDataFrame([(i,) for i in ids], "id long"), rows_per_range=100)
    sizes = [sum(low < i <= high for i in ids) for low, high in zip([0, *ends], ends)]
    assert ends[-1] == 10**12 and sum(sizes) == len(ids) and max(sizes) <= 200
