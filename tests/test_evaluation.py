"""Recommendation backtests against a plain Python version."""

from __future__ import annotations

import collections
import itertools
import random
from datetime import datetime, timedelta, timezone

from basketry.operators.evaluation import backtest_recommendations

CUTOFF = datetime(2026, 12, 1, tzinfo=timezone.utc)
WEIGHT = {"view": 1, "cart": 3, "purchase": 5}


def plain_backtest(rows, k):
    scores, baskets, bought = collections.defaultdict(collections.Counter), collections.defaultdict(set), set()
    for session, user, product, event, at in rows:
        if at is None or product is None:
            continue
        if at < CUTOFF:
            if user and event in WEIGHT:
                scores[user][product] += WEIGHT[event]
            if event == "purchase" and session:
                baskets[session].add(product)
        elif event == "purchase" and user:
            bought.add((user, product))
    best = lambda counts: [p for p, _ in sorted(counts.items(), key=lambda item: (-item[1], item[0]))[:k]]
    top = {user: best(own) for user, own in scores.items()}
    partners = collections.defaultdict(collections.Counter)
    for basket in baskets.values():
        for a, b in itertools.permutations(basket, 2):
            partners[a][b] += 1
    popular = best(collections.Counter(p for own in top.values() for p in own))
    bought = {pair for pair in bought if pair[0] in top}
    lists = {"profile": top.get, "bought_together": lambda u: best(partners[top[u][0]]), "popular": lambda u: popular}
    hits = {name: sum(p in of(u) for u, p in bought) for name, of in lists.items()}
    return {name: (len({u for u, _ in bought}), len(bought), n, n / len(bought) if bought else None)
            for name, n in hits.items()}


def test_backtest_matches_plain_python(spark):
    pick = random.Random(9)
    # Made-up events around the cutoff, some without user, product, session or time.
    some = lambda name, n: pick.choice([None, *(f"{name}{i}" for i in range(n))] if pick.random() < 0.2
                                       else [f"{name}{int(n * pick.random() ** 2)}"])
    rows = [(some("s", 60), some("u", 25), some("p", 30), pick.choice([*WEIGHT, "purchase", "View"]),
             pick.choice([None] + [CUTOFF + timedelta(hours=pick.randint(-90, 40))] * 20)) for _ in range(900)]
    rows += [("s1", "u1", "p1", "purchase", CUTOFF), ("s1", "u1", "p1", "purchase", CUTOFF)]
    schema = "session_id string, user_id string, product_id string, event_type string, event_time timestamp"
    log = spark.createDataFrame(rows, schema)
    for k in (2, 5):
        got = {r.strategy: tuple(r)[1:] for r in backtest_recommendations(log, CUTOFF, k).collect()}
        assert got == plain_backtest(rows, k)
        assert all(hits for _, _, hits, _ in got.values())
    nothing = backtest_recommendations(log.limit(0), CUTOFF).collect()
    assert sorted(tuple(r)[1:] for r in nothing) == [(0, 0, 0, None)] * 3
