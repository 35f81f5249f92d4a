"""The as-of join against a search through all rows."""

import random

from tickmart.operators.asof import asof_join


def test_asof_join_equals_full_search(spark):
    rng = random.Random(4)
    trades = [(rng.choice("ab"), rng.choice([rng.randint(0, 60), rng.randint(400, 420)]), rng.choice([None, 1, 2, 3]), float(i)) for i in range(80)]
    quotes = [(i, rng.choice("abc"), rng.randint(0, 1000)) for i in range(60)] + [(98, None, 5), (99, "a", None)]
    left = spark.createDataFrame(quotes, "quote int, pair string, ms long")
    right = spark.createDataFrame([*trades, (None, 1, 1, 0.0), ("a", None, 1, 0.0)], "pair string, ms long, id int, price double")

    def newest(pair, ms):
        before = [t for t in trades if ms is not None and t[0] == pair and t[1] <= ms]
        return max(before, key=lambda t: (t[1], t[2] or 0, t[3]), default=None)

    expected = {i: (t[1:] if (t := newest(pair, ms)) else None) for i, pair, ms in quotes}
    for width in (7, 10_000):
        found = asof_join(left, right, ["pair"], "ms", ["id"], range_ms=width).collect()
        assert len(found) == len(quotes)
        assert {r.quote: tuple(r.last) if r.last else None for r in found} == expected
    assert asof_join(left.limit(0), right, ["pair"], "ms").isEmpty()
    assert asof_join(left, right.limit(0), ["pair"], "ms").where("last is not null").isEmpty()
