"""Recommendation lookups over a table folder, with the SQL that states their results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import affinity as A
from basketry.operators import baskets as B
from basketry.operators import recommend as R
from basketry.plans.affinity import _SCORES
from basketry.plans.baskets import _PURCHASES
from basketry.plans.recovery import PARTNERS_FROM_LOG_SQL
from basketry.plans.common import (
    PURCHASES,
    SCORED,
    LATEST_PROFILE_SQL,
    lookup_requests,
    pair_rows,
    product_catalog,
    shop_log,
    stored_profiles,
)
from basketry.sources.pairs import read_pair_export
from basketry.sources.sinks import unique_on

_REQUESTS = """
WITH requests AS (SELECT *, lower(trim(kind)) AS k FROM lookup_requests),
""" + LATEST_PROFILE_SQL + """,
pairs AS (
  SELECT product_1 AS item_a, product_2 AS item_b, trim(count)::BIGINT AS count FROM pair_rows
  WHERE coalesce(product_1, '') <> '' AND coalesce(product_2, '') <> ''),
directed AS (
  SELECT item_a AS product_id, item_b AS other_product, count FROM pairs
  UNION ALL SELECT item_b, item_a, count FROM pairs),
partners AS (
  SELECT * FROM (
    SELECT *, (row_number() OVER (PARTITION BY product_id ORDER BY count DESC, other_product))::INTEGER AS rank
    FROM directed) WHERE rank <= 5),
holders AS (
  SELECT e.product_id AS product_id, user_id, max(e.score) AS score
  FROM (SELECT user_id, unnest(top_products) AS e FROM latest)
  WHERE e.product_id IS NOT NULL GROUP BY ALL),
top_holders AS (
  SELECT * FROM (
    SELECT *, (row_number() OVER (PARTITION BY product_id ORDER BY score DESC NULLS LAST, user_id))::INTEGER AS rank
    FROM holders) WHERE rank <= 5),
kept AS (
  SELECT user_id, list_filter(top_products, lambda e: e.product_id IS NOT NULL) AS entries FROM latest)
"""

USER_RECOMMENDATIONS_SQL = _REQUESTS + """
SELECT r.request_id, r.user_id, u.pos::INTEGER AS rank, u.e.product_id AS product_id, u.e.score AS score
FROM requests r JOIN (
  SELECT user_id, unnest(top_products) AS e, unnest(range(1, len(top_products) + 1)) AS pos
  FROM latest) u ON r.user_id = u.user_id
WHERE r.k = 'recommend'
"""
DISCOUNT_ELIGIBILITY_SQL = _REQUESTS + """
SELECT r.request_id, r.user_id, r.product_id,
       CASE WHEN l.user_id IS NULL OR r.product_id IS NULL THEN NULL
            WHEN list_contains(list_transform(list_filter(l.top_products, lambda e: e.product_id IS NOT NULL),
                                              lambda e: e.product_id), r.product_id)
            THEN 'High_Discount' ELSE 'Standard_Reminder' END AS campaign_flag
FROM requests r LEFT JOIN latest l ON r.user_id = l.user_id
WHERE r.k = 'discount'
"""
BOUGHT_TOGETHER_SQL = _REQUESTS + """
SELECT r.request_id, r.product_id, p.rank, p.other_product, p.count
FROM requests r JOIN partners p ON r.product_id = p.product_id
WHERE r.k = 'bought_together'
"""
INTERESTED_USERS_SQL = _REQUESTS + """
SELECT r.request_id, r.product_id, t.rank, t.user_id, t.score
FROM requests r JOIN top_holders t ON r.product_id = t.product_id
WHERE r.k = 'interested_users'
"""
RECOMMENDATION_LOOKUP_JOB_SQL = _REQUESTS + """
SELECT r.request_id, u.pos::INTEGER AS rank, u.e.product_id AS answer, u.e.score AS value,
       NULL::VARCHAR AS campaign_flag
FROM requests r JOIN (
  SELECT user_id, unnest(entries) AS e, unnest(range(1, len(entries) + 1)) AS pos FROM kept) u
  ON r.user_id = u.user_id
WHERE r.k = 'recommend'
UNION ALL
SELECT r.request_id, 1, r.product_id, NULL::BIGINT,
       CASE WHEN k.user_id IS NULL OR r.product_id IS NULL THEN NULL
            WHEN list_contains(list_transform(k.entries, lambda e: e.product_id), r.product_id)
            THEN 'High_Discount' ELSE 'Standard_Reminder' END
FROM requests r LEFT JOIN kept k ON r.user_id = k.user_id
WHERE r.k = 'discount'
UNION ALL
SELECT r.request_id, p.rank, p.other_product, p.count, NULL
FROM requests r JOIN partners p ON r.product_id = p.product_id WHERE r.k = 'bought_together'
UNION ALL
SELECT r.request_id, t.rank, t.user_id, t.score, NULL
FROM requests r JOIN top_holders t ON r.product_id = t.product_id WHERE r.k = 'interested_users'
"""
CATALOG_BOUGHT_TOGETHER_SQL = _PURCHASES + PARTNERS_FROM_LOG_SQL + """
SELECT p.product_id, p.rank, p.other_product, p.count
FROM partners p WHERE p.product_id IN (SELECT product_id FROM product_catalog)
"""
CATALOG_INTERESTED_USERS_SQL = _SCORES + """
SELECT * FROM (
  SELECT product_id,
         (row_number() OVER (PARTITION BY product_id ORDER BY score DESC, user_id))::INTEGER AS rank,
         user_id, score
  FROM top5 WHERE product_id IN (SELECT product_id FROM product_catalog))
WHERE rank <= 5
"""
STORED_PROFILE_DRIFT_SQL = _SCORES + """,
fresh AS (SELECT user_id, list(DISTINCT product_id) AS f FROM top5 GROUP BY user_id),
""" + LATEST_PROFILE_SQL + """,
stored AS (
  SELECT user_id, list_distinct(list_transform(
    list_filter(top_products, lambda e: e.product_id IS NOT NULL), lambda e: e.product_id)) AS s
  FROM latest),
diff AS (
  SELECT user_id,
         list_sort(list_filter(s, lambda x: NOT list_contains(f, x))) AS stored_only,
         list_sort(list_filter(f, lambda x: NOT list_contains(s, x))) AS fresh_only
  FROM stored JOIN fresh USING (user_id))
SELECT user_id, stored_only, fresh_only FROM diff
WHERE len(stored_only) > 0 OR len(fresh_only) > 0
"""


def stored_partners(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Top partners from the exported pair counts; a repeated pair fails the job."""
    pairs = unique_on(read_pair_export(pair_rows(spark, folder)), ["item_a", "item_b"], "pair")
    return B.top_partners(pairs, k, a="item_a", b="item_b")


def user_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Each recommend request's stored profile, entry by entry."""
    reqs = R.requests_of_kind(lookup_requests(spark, folder), "recommend")
    return R.user_recommendations(stored_profiles(spark, folder), reqs)


def discount_eligibility(spark: SparkSession, folder: str) -> DataFrame:
    """A campaign verdict for each discount request."""
    reqs = R.requests_of_kind(lookup_requests(spark, folder), "discount")
    return R.discount_eligibility(stored_profiles(spark, folder), reqs)


def bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """The five products most bought with each requested product."""
    reqs = R.requests_of_kind(lookup_requests(spark, folder), "bought_together")
    return R.bought_together(stored_partners(spark, folder), reqs)


def interested_users(spark: SparkSession, folder: str) -> DataFrame:
    """Up to five users holding each requested product, best score first."""
    reqs = R.requests_of_kind(lookup_requests(spark, folder), "interested_users")
    return R.interested_users(stored_profiles(spark, folder), reqs)


def recommendation_lookup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every request of the table answered in one run, all four kinds together."""
    pairs = read_pair_export(pair_rows(spark, folder))
    partners = B.top_partners(pairs, 5, a="item_a", b="item_b")
    return R.lookup_answers(stored_profiles(spark, folder), partners,
                            lookup_requests(spark, folder))


def catalog_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Top partners of every catalog product, from the log's pair counts."""
    log = shop_log(spark, folder, *PURCHASES)
    partners = B.top_partners(B.pair_counts(B.session_baskets(B.purchase_events(log))), 5)
    return R.catalog_partners(product_catalog(spark, folder), partners)


def catalog_interested_users(spark: SparkSession, folder: str) -> DataFrame:
    """For every catalog product, up to five users ranking it in their top five."""
    log = shop_log(spark, folder, *SCORED)
    top = A.top_products_per_user(A.affinity_scores(A.valid_events(A.weight_events(log))), 5)
    return R.catalog_top_holders(product_catalog(spark, folder), top, 5)


def stored_profile_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Users whose stored top products differ from the fresh ones built from the log."""
    fresh = A.profiles_from_log(shop_log(spark, folder, *SCORED))
    return R.profile_drift(stored_profiles(spark, folder), fresh)
