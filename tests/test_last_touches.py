"""The last touch before each purchase against a search through all events."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

from basketry.operators.behaviour import last_touches


def test_last_touches_match_all_events(spark):
    pick = random.Random(4)
    start = datetime(2026, 10, 1, tzinfo=timezone.utc)
    # Made-up events: few users and products, many at the same time, weeks apart, or without a time.
    rows = [(pick.choice(["u1", "u1", "u2", None]), pick.choice(["a", "b", None]),
             pick.choice(["view", "cart", "purchase", "Cart", None]),
             None if pick.random() < 0.05 else start + timedelta(hours=12 * pick.choice([pick.randint(0, 9), 70])))
            for _ in range(400)]
    rows += [("u3", "a", "purchase", start), ("u3", "a", "view", start), ("u4", "b", "view", start)]
    schema = "user_id string, product_id string, event_type string, event_time timestamp"
    log = spark.createDataFrame(rows, schema).repartition(3)
    want = set()
    for user, product, event, at in rows:
        if event == "purchase" and user and product and at:
            touches = [(t, e == "cart", e) for u, p, e, t in rows
                       if (u, p) == (user, product) and e in ("view", "cart") and t and t < at]
            touched, _, kind = max(touches, default=(None, None, None))
            want.add((user, product, at.timestamp(), kind, touched and touched.timestamp()))
    got = [(r.user_id, r.product_id, r.purchased_at.timestamp(), r.touch_type, r.touched_at and r.touched_at.timestamp())
           for r in last_touches(log).collect()]
    assert sorted(map(str, got)) == sorted(map(str, want))
    assert last_touches(log.limit(0)).count() == 0
