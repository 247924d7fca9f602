"""Incremental jobs: fed in rounds, stopped and resumed, they end where the batch jobs do."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from basketry.operators import affinity as A
from basketry.operators import baskets as B
from basketry.operators import recovery as V
from basketry.sources.event_log import event_log_from
from basketry.streaming import (
    current_campaign,
    current_favourites,
    current_open_carts,
    current_pair_counts,
    current_profiles,
    current_scores,
    run_expiring_recovery_stream,
    run_favourites_stream,
    run_pair_stream,
    run_profile_stream,
    run_recovery_stream,
    run_score_stream,
)
from basketry.streaming.affinity import DELTA_SCHEMA, _changed_scores
from basketry.streaming.common import LOG_SCHEMA, write_batch

T0 = datetime(2026, 10, 1)

# Made-up arrivals. The purchase for s2 arrives in the last round, after its
# carts; s1's basket grows with a late purchase; rows repeat; ids are odd.
ROUNDS = [
    [("s1", "u1", "A", "purchase"), ("s1", "u1", "B", "purchase"), ("s2", "u2", "C", "cart"),
     ("s2", "u2", "C", "cart"), ("s3", "u1", "A", "cart"), ("s4", "u3", "D", "view")],
    [("s1", "u1", "C", "purchase"), ("s3", "u1", "E", "cart"), ("s5", "u2", "A", "purchase"),
     ("s5", "u2", "B", "purchase"), (None, "u4", "A", "purchase"), ("s6", "u1", "A ", "view"),
     ("s4", "u3", "D", "view")],
    [("s2", None, None, "purchase"), ("s5", "u2", "C", "purchase"), ("s7", "u3", "D", "cart"),
     ("s1", "u1", "A", "purchase"), ("s3", "u1", "E", "View")],
]


def _frame(spark, rows, start):
    stamped = [(s, u, p, e, None, start + timedelta(minutes=i), start + timedelta(minutes=i), None)
               for i, (s, u, p, e) in enumerate(rows)]
    return spark.createDataFrame(stamped, LOG_SCHEMA)


def _feed(spark, source, index):
    _frame(spark, ROUNDS[index], T0 + timedelta(days=index)).coalesce(1).write.mode("overwrite") \
        .parquet(f"{source}/round={index}")


@pytest.fixture(scope="module")
def whole_log(spark):
    rows = [r for batch in ROUNDS for r in batch]
    return event_log_from(_frame(spark, rows, T0))


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("kind", ["scores", "profiles", "pairs", "campaign"])
def test_stream_in_rounds_equals_batch(spark, tmp_path, whole_log, kind):
    source, state = str(tmp_path / "in"), str(tmp_path / "state")
    run = {"scores": run_score_stream, "profiles": run_profile_stream,
           "pairs": run_pair_stream, "campaign": run_recovery_stream}[kind]
    for index in range(len(ROUNDS)):
        _feed(spark, source, index)
        run(spark, source, state)
    run(spark, source, state)

    profiles = spark.createDataFrame([("u1", [("E", 3)]), ("u2", [("C", 1)])],
                                     "user_id string, top_products array<struct<product_id:string,score:bigint>>")
    if kind == "scores":
        got, want = current_scores(spark, state), A.affinity_scores(
            A.valid_events(A.weight_events(whole_log)))
    elif kind == "profiles":
        got, want = current_profiles(spark, state), A.profiles_from_log(whole_log)
    elif kind == "pairs":
        got = current_pair_counts(spark, state)
        want = B.pair_counts(B.session_baskets(B.purchase_events(whole_log)))
    else:
        got = current_campaign(spark, state, profiles)
        want = V.classify_abandoners(V.unique_abandonments(V.abandoned_carts(whole_log)), profiles)
    assert _sorted(got.select(*want.columns)) == _sorted(want)


def test_changed_totals_take_one_pass_over_the_batches(spark, tmp_path):
    # Made-up score changes; those of the last batch were not there yet when batch 1 was first written.
    for batch, rows in enumerate([[("u1", "A", 3), ("u1", "B", 1), ("u2", "A", 5)], [("u1", "A", 1), ("u3", "C", 1)],
                                  [("u1", "A", 9)]]):
        write_batch(spark.createDataFrame(rows, DELTA_SCHEMA), str(tmp_path), batch)
    changed = _changed_scores(spark, str(tmp_path), 1)
    assert _sorted(changed) == [("u1", "A", 4), ("u3", "C", 1)]
    assert "Join" not in changed._jdf.queryExecution().executedPlan().toString()


def test_sessions_are_forgotten_after_four_days(spark, tmp_path):
    source, state = str(tmp_path / "in"), str(tmp_path / "state")
    # Made-up arrivals, in hours. s1 buys in time, s2 exactly 96 hours after its cart, s3 an hour too
    # late, s4 before its cart; s5 never. Some rows repeat, also across batches.
    rounds = [
        [(0, "s1", "u1", "A", "cart"), (0, "s1", "u1", "A", "cart"), (1, "s2", "u1", "B", "cart"),
         (2, "s3", "u1", "C", "cart"), (2, "s5", "u2", "A", "cart"), (3, "s4", None, None, "purchase")],
        [(3, "s5", "u2", "A", "cart"), (50, "s1", None, "Z", "purchase"), (50, "s1", "u1", "A", "cart"),
         (90, "s4", "u3", "D", "cart"), (97, "s2", "u9", None, "purchase"), (99, "s3", "u1", "C", "purchase")],
        [(99, "s3", "u1", "C", "purchase"), (100, "s4", "u3", "E", "cart"), (300, "s6", "u4", "A", "cart")],
        [(600, "s7", "u4", "B", "view"), (600, "s7", "u4", "B", "cart")],
    ]
    seen, held = [], []
    for index, rows in enumerate(rounds):
        stamped = [(s, u, p, e, None, None, T0 + timedelta(hours=at), None) for at, s, u, p, e in reversed(rows)]
        spark.createDataFrame(stamped, LOG_SCHEMA).coalesce(1).write.parquet(f"{source}/round={index}")
        held.append(run_expiring_recovery_stream(spark, source, state))
        seen.append(_sorted(current_open_carts(spark, state)))
    assert seen[0] == [("u1", "A"), ("u1", "B"), ("u1", "C"), ("u2", "A")]
    assert seen[1] == [("u1", "C"), ("u2", "A")]
    assert seen[2] == [("u1", "C"), ("u2", "A"), ("u3", "E"), ("u4", "A")]
    assert seen[3] == [("u1", "C"), ("u2", "A"), ("u3", "E"), ("u4", "A"), ("u4", "B")]
    assert held[0] == 5 and held[-1] == 1  # only the newest session is left in state


def test_days_close_three_days_after_their_end(spark, tmp_path):
    source, state = str(tmp_path / "in"), str(tmp_path / "state")
    # Made-up arrivals: hour of arrival, hour of the event, user, product, type. One is exactly 72 hours
    # late, one later than that; rows repeat within and across batches; some name no user, product or time.
    rounds = [
        [(1, 1, "u1", "B", "view"), (1, 1, "u1", "B", "view"), (2, 2, "u1", "B", "cart"), (3, 3, "u1", "A", "view"),
         (3, 3, None, "A", "view"), (3, 3, "u2", "", "view"), (3, None, "u2", "A", "view"), (3, 3, "u2", "C", "refund")],
        [(20, 3, "u1", "A", "view"), (25, 24, "u1", "A", "view"), (73, 1, "u2", "B", "purchase"),
         (74, 1, "u3", "A", "view")],
        [(300, 300, "u4", "A", "view")],
        [(600, 600, "u5", "A", "view"), (600, 5, "u5", "A", "view")],
    ]
    seen, held = [], []
    for index, rows in enumerate(rounds):
        hour = lambda at: None if at is None else T0 + timedelta(hours=at)
        stamped = [("s", u, p, e, None, hour(happened), hour(at), None) for at, happened, u, p, e in rows]
        spark.createDataFrame(stamped, LOG_SCHEMA).coalesce(1).write.parquet(f"{source}/round={index}")
        held.append(run_favourites_stream(spark, source, state))
        seen.append([((r.day - T0.date()).days, *r[1:]) for r in current_favourites(spark, state).collect()])
    assert sorted(seen[0]) == [(0, 1, "A", 1), (0, 2, "B", 1)]
    assert sorted(seen[1]) == [(0, 1, "B", 2), (0, 2, "A", 1), (1, 1, "A", 1)]
    assert sorted(seen[3]) == [*sorted(seen[1]), (12, 1, "A", 1), (25, 1, "A", 1)]
    assert held[0] == 1 and held[-1] == 1  # only the newest day is left in state
    late = spark.read.parquet(f"{state}/too_late").select("user_id", "product_id").collect()
    assert sorted(map(tuple, late)) == [("u3", "A"), ("u5", "A")]


@pytest.mark.parametrize("run", [run_pair_stream, run_recovery_stream, run_expiring_recovery_stream,
                                 run_favourites_stream, run_score_stream, run_profile_stream])
def test_all_arrived_files_make_one_batch(spark, tmp_path, run):
    source, state = tmp_path / "in", tmp_path / "state"
    _frame(spark, [row for batch in ROUNDS for row in batch], T0).repartition(9).write.parquet(str(source))
    assert len(list(source.glob("*.parquet"))) > 1
    run(spark, str(source), str(state))
    assert len(list(state.glob("checkpoints/*/commits/[0-9]*"))) == 1
