"""Product bundles against a search through all sets."""

from __future__ import annotations

import collections
import itertools
import random

from basketry.operators.bundles import frequent_bundles


def plain_bundles(baskets, least):
    counts = collections.Counter(
        s for b in baskets for size in range(3, len(b) + 1) for s in itertools.combinations(sorted(b), size))
    frequent = {s: n for s, n in counts.items() if n >= least}
    larger = {(part, n) for s, n in frequent.items() if len(s) > 3 for part in itertools.combinations(s, len(s) - 1)}
    return sorted((list(s), n) for s, n in frequent.items() if (s, n) not in larger)


def test_bundles_match_all_sets(spark):
    pick = random.Random(12)
    # Made-up baskets: a hot product, groups bought together, repeated and large baskets.
    names = [f"p{n}" for n in range(12)] + ["é", "P1", "p 1"]
    baskets = [{names[int(15 * pick.random() ** 2)] for _ in range(pick.randint(1, 9))} for _ in range(150)]
    baskets += [{"p9", "p10", "p11", "é"}] * 3 + [set(names[:11])] * 2
    rows = [(f"s{n}", sorted(b)) for n, b in enumerate(baskets)] + [(None, ["x", "y", "z"])] * 5
    table = spark.createDataFrame(rows, "session_id string, products array<string>").repartition(3)
    for least in (2, 5, 12):
        got = sorted((r.products, r["count"]) for r in frequent_bundles(table, least).collect())
        assert got == plain_bundles(baskets, least)
        assert got
    assert frequent_bundles(table.limit(0), 2).count() == 0


def test_large_equal_baskets_give_one_bundle(spark):
    products = sorted(f"p{n}" for n in range(300))
    table = spark.createDataFrame([("a", products), ("b", products)], "session_id string, products array<string>")
    assert [tuple(r) for r in frequent_bundles(table, 2).collect()] == [(products, 2)]
