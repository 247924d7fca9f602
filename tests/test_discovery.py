"""Walk recommendations against a dense matrix, purchase orders against a plain search."""

from __future__ import annotations

import collections
import random
from datetime import datetime, timedelta, timezone

import numpy as np

from basketry.operators.sequences import dated_purchases, frequent_sequences


def followed(purchases, longest):
    """All sequences that one user's ``(time, product)`` purchases follow."""
    found, grown = set(), {((), None)}
    for _ in range(longest):
        grown = {(s + (p,), t) for s, at in grown for t, p in purchases if at is None or t > at}
        found |= {s for s, _ in grown}
    return found


def test_sequences_match_a_plain_search(spark):
    pick = random.Random(8)
    start = datetime(2026, 10, 1, tzinfo=timezone.utc)
    # Made-up purchases: repeated rows, products bought again, several at one time, missing values.
    rows = [(pick.choice(["", None] + [f"u{n}" for n in range(25)]), pick.choice(["", None, "a", "a", "b", "c", "d", "é"]),
             pick.choice(["purchase", "purchase", "Purchase", "view"]),
             pick.choice([None] + [start + timedelta(days=n) for n in range(12)])) for _ in range(500)]
    log = spark.createDataFrame(rows + rows[:50], "user_id string, product_id string, event_type string, event_time timestamp")
    users = collections.defaultdict(set)
    for user, product, event, at in rows:
        if user and product and at and event == "purchase":
            users[user].add((at, product))
    counts = collections.Counter(s for held in users.values() for s in followed(held, 7))
    for least, longest in ((3, 4), (9, 2)):
        want = sorted((list(s), n) for s, n in counts.items() if len(s) > 1 and n >= least)
        got = sorted((r.products, r.users) for r in frequent_sequences(dated_purchases(log), least).collect())
        assert got == want
        assert max(len(s) for s, _ in got) >= longest
    assert frequent_sequences(dated_purchases(log.limit(0)), 3).count() == 0
