"""NULL, repeat and tie behaviour on a small hand-written log."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from basketry.operators import affinity as A
from basketry.operators import baskets as B
from basketry.operators import recommend as R
from basketry.operators import recovery as V
from basketry.operators.behaviour import inactivity_sessions
from basketry.plans.baskets import pair_counts
from basketry.sources.event_log import event_log_from

# Made up for the test: 23 events covering NULL sessions and users, repeats,
# unknown and wrongly cased event types.
ROWS = [
    ("s1", "u1", "A", "view"), ("s1", "u1", "A", "cart"), ("s1", "u1", "A", "purchase"),
    ("s1", "u1", "A", "purchase"), ("s1", "u1", "B", "purchase"), ("s1", "u1", "C", "purchase"),
    ("s1", "u1", "D", "cart"), ("s2", "u2", "A", "purchase"), ("s2", "u2", "B", "purchase"),
    ("s3", "u1", "E", "cart"), ("s3", "u1", "E", "cart"), ("s3", "u1", "F", "cart"),
    ("s3", "u1", "G", "view"), ("s4", "u2", "C", "purchase"), ("s5", "u2", "A", "cart"),
    ("s6", "u3", "A", "cart"), ("s6", "", "", "purchase"), ("", "u4", "A", "purchase"),
    ("", "u5", "C", "purchase"), ("", "u4", "B", "cart"), ("s7", "u6", "A", "refund"),
    ("s7", "u6", "B", "Purchase"), ("s8", "", "A", "cart"),
]


@pytest.fixture(scope="module")
def log(spark):
    raw = spark.createDataFrame(ROWS, "session_id string, user_id string, product_id string, "
                                      "event_type string")
    return event_log_from(raw)


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_baskets(log):
    baskets = B.session_baskets(B.purchase_events(log))
    got = {r["session_id"]: list(r["products"]) for r in baskets.collect()}
    assert got == {"s1": ["A", "B", "C"], "s2": ["A", "B"], None: ["A", "C"]}


def test_product_frequency_counts_null_basket(log):
    freq = B.product_frequency(B.session_baskets(B.purchase_events(log)))
    assert _rows(freq, "product_id", "count") == [("A", 3), ("B", 2), ("C", 2)]


def test_pair_counts_skip_null_basket(log):
    counts = B.pair_counts(B.session_baskets(B.purchase_events(log)))
    assert _rows(counts, "product_1", "product_2", "count") == [
        ("A", "B", 2), ("A", "C", 1), ("B", "C", 1)]


def test_valid_events(log):
    assert A.valid_events(A.weight_events(log)).count() == 19


def test_ranked_scores_break_ties_by_id(log):
    ranked = A.rank_products(A.affinity_scores(A.valid_events(A.weight_events(log))))
    got = {}
    for r in ranked.orderBy("user_id", "rank").collect():
        got.setdefault(r["user_id"], []).append((r["product_id"], r["score"]))
    assert got == {
        "u1": [("A", 14), ("E", 6), ("B", 5), ("C", 5), ("D", 3), ("F", 3), ("G", 1)],
        "u2": [("A", 8), ("B", 5), ("C", 5)],
        "u3": [("A", 3)],
        "u4": [("A", 5), ("B", 3)],
        "u5": [("C", 5)],
    }


def test_abandoned_carts_keep_repeats(log):
    abandoned = V.abandoned_carts(log)
    assert _rows(abandoned, "session_id", "user_id", "product_id") == [
        ("s3", "u1", "E"), ("s3", "u1", "E"), ("s3", "u1", "F"), ("s5", "u2", "A")]


def test_campaign_uses_tie_break(log):
    profiles = A.profiles_from_log(log)
    campaign = V.classify_abandoners(V.unique_abandonments(V.abandoned_carts(log)), profiles)
    assert _rows(campaign, "user_id", "product_id", "campaign_flag") == [
        ("u1", "E", "High_Discount"), ("u1", "F", "Standard_Reminder"),
        ("u2", "A", "High_Discount")]


def test_missing_profile_defaults_in_batch_but_not_on_lookup(spark, log):
    profiles = A.profiles_from_log(log).where(F.col("user_id") != "u2")
    campaign = V.classify_abandoners(V.unique_abandonments(V.abandoned_carts(log)), profiles)
    flags = {(r["user_id"], r["product_id"]): r["campaign_flag"] for r in campaign.collect()}
    assert flags[("u2", "A")] == "Standard_Reminder"
    requests = spark.createDataFrame([(1, "u2", "A"), (2, "u1", "A"), (3, "u1", "Z"), (4, "u1", None)],
                                     "request_id long, user_id string, product_id string")
    verdicts = {r["request_id"]: r["campaign_flag"]
                for r in R.discount_eligibility(profiles, requests).collect()}
    assert verdicts == {1: None, 2: "High_Discount", 3: "Standard_Reminder", 4: None}


def test_stats_on_empty_log(spark):
    empty = event_log_from(spark.createDataFrame(
        [], "session_id string, user_id string, product_id string, event_type string"))
    row = B.basket_stats(empty).first()
    assert (row["total_rows"], row["purchase_events"], row["multi_item_sessions"]) == (0, 0, 0)
    summary = A.affinity_summary(empty).first()
    assert summary["total_rows_processed"] == 0 and summary["valid_pct"] is None
    assert summary["avg_top_products_per_user"] is None and summary["top_10_products"] == []
    campaign = V.classify_abandoners(V.unique_abandonments(V.abandoned_carts(empty)),
                                     A.profiles_from_log(empty))
    totals = V.campaign_summary(campaign).first()
    assert totals["total"] == 0 and totals["high_discount_pct"] is None


def test_sessions_split_after_more_than_the_gap(spark):
    # Made up for the test: pauses of exactly 30 minutes and of one second more.
    rows = [("u", "2026-10-01 10:10:00", "view", "A"), ("u", "2026-10-01 10:40:00", "purchase", "B"),
            ("u", "2026-10-01 11:10:01", "purchase", "C"), (None, "2026-10-01 10:00:00", "purchase", "D")]
    log = spark.createDataFrame(rows, "user_id string, t string, event_type string, product_id string").selectExpr(
        "user_id", "null as session_id", "'' as user_agent", "event_type", "product_id",
        "cast(t as timestamp) as event_time", "cast(null as timestamp) as received_at")
    got = _rows(inactivity_sessions(log).fillna("-", ["visitor"]), "visitor_kind", "visitor", "events", "products")
    assert got == [("none", "-", 1, ["D"]), ("user", "u", 1, ["C"]), ("user", "u", 2, ["B"])]


def test_filters_follow_the_product_column_name(spark, tmp_path):
    rows = spark.createDataFrame(ROWS, "session_id string, user_id string, item_id string, event_type string")
    rows.write.parquet(str(tmp_path / "shop_log.parquet"))
    assert _rows(pair_counts(spark, str(tmp_path)), "product_1", "product_2", "count") == [
        ("A", "B", 2), ("A", "C", 1), ("B", "C", 1)]
