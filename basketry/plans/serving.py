"""Serving recommendations from the stored tables.

The log's profiles and pair counts are published together with two short lists for
each product, its partners and its fans, all laid out by the id they are asked for.
Requests then read only the parts of the tables that hold their ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.functions.columns import normalized_kind
from basketry.operators import affinity as A
from basketry.operators import baskets as B
from basketry.operators import recommend as R
from basketry.plans.affinity import _SCORES
from basketry.plans.baskets import _PURCHASES
from basketry.plans.common import LOG_SQL, PURCHASES, SCORED, lookup_requests, shop_log
from basketry.plans.lookups import _REQUESTS, RECOMMENDATION_LOOKUP_JOB_SQL
from basketry.plans.recovery import PARTNERS_FROM_LOG_SQL
from basketry.session import written_once
from basketry.sources.store_layout import PART_ROWS, StoredTables

PUBLISH_AND_LOOKUP_JOB_SQL = _SCORES + _PURCHASES.removeprefix(LOG_SQL) + PARTNERS_FROM_LOG_SQL + """,
requests AS (SELECT *, lower(trim(kind)) AS k FROM lookup_requests),
kept AS (
  SELECT user_id, list({'product_id': product_id, 'score': score} ORDER BY rank) AS entries
  FROM top5 GROUP BY user_id),
top_holders AS (
  SELECT * FROM (
    SELECT product_id, user_id, score,
           (row_number() OVER (PARTITION BY product_id ORDER BY score DESC, user_id))::INTEGER AS rank
    FROM top5) WHERE rank <= 5)
""" + RECOMMENDATION_LOOKUP_JOB_SQL.removeprefix(_REQUESTS)

LOOKUPS = {"user_profiles": "user_id", "product_partners": "product_id", "product_fans": "product_id"}


def publish_serving_tables(spark: SparkSession, purchases: DataFrame, scored: DataFrame,
                           store: str | None = None, part_rows: int = PART_ROWS) -> dict[str, int]:
    """Replace all stored tables with those of a log; return the rows stored in each.

    ``purchases`` and ``scored`` are the log, or its rows that count for baskets
    and for affinity.
    """
    top = written_once(A.top_products_per_user(A.affinity_scores(A.valid_events(A.weight_events(scored)))), "top-five")
    pairs = written_once(B.pair_counts(B.session_baskets(B.purchase_events(purchases))), "pair-counts")
    return StoredTables(spark, store).publish({
        "user_profiles": A.user_profiles(top),
        "cooccurrence": pairs.toDF("item_a", "item_b", "count"),
        "product_partners": B.top_partners(pairs),
        "product_fans": R.top_holders(top),
    }, lookups=LOOKUPS, part_rows=part_rows)


def answers_from_store(spark: SparkSession, requests: DataFrame, store: str | None = None) -> DataFrame:
    """Answer requests of all kinds from the stored tables, opening only what they ask for."""
    tables = StoredTables(spark, store)
    kind = normalized_kind("kind")
    asked = lambda column, *kinds: requests.where(kind.isin(*kinds)).select(column)
    return R.lookup_answers(
        tables.holding("user_profiles", asked("user_id", "recommend", "discount")),
        tables.holding("product_partners", asked("product_id", "bought_together")),
        requests, fans=tables.holding("product_fans", asked("product_id", "interested_users")))


def publish_and_lookup_job(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Publish the log's tables to the lasting store, then answer every request from it."""
    publish_serving_tables(spark, shop_log(spark, folder, *PURCHASES), shop_log(spark, folder, *SCORED), store)
    return answers_from_store(spark, lookup_requests(spark, folder), store)
