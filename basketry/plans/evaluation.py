"""Evaluating recommendations over a table folder, with the SQL that states the result."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from basketry.operators.evaluation import backtest_recommendations
from basketry.plans.affinity import _SCORES
from basketry.plans.baskets import _PURCHASES
from basketry.plans.common import LOG_SQL, shop_log
from basketry.plans.recovery import PARTNERS_FROM_LOG_SQL

# The last of the log's three months is what the recommendations have to foresee.
CUTOFF = datetime(2026, 12, 1, tzinfo=timezone.utc)

RECOMMENDATION_BACKTEST_JOB_SQL = (_SCORES + _PURCHASES.removeprefix(LOG_SQL) + PARTNERS_FROM_LOG_SQL).replace(
    "FROM shop_log)", "FROM shop_log WHERE event_time < TIMESTAMP '2026-12-01')", 1) + """,
bought AS (
  SELECT DISTINCT user_id, product_id FROM shop_log
  WHERE event_time >= TIMESTAMP '2026-12-01' AND event_type = 'purchase' AND product_id <> ''
    AND user_id IN (SELECT user_id FROM top5)),
recommended AS (
  SELECT 'profile' AS strategy, user_id, product_id FROM top5
  UNION ALL
  SELECT 'bought_together', t.user_id, p.other_product FROM top5 t JOIN partners p USING (product_id) WHERE t.rank = 1
  UNION ALL
  SELECT 'popular', user_id, product_id FROM (SELECT DISTINCT user_id FROM top5), (
    SELECT product_id FROM profile_counts ORDER BY count DESC, product_id LIMIT 5))
SELECT s.strategy, (SELECT count(DISTINCT user_id) FROM bought)::BIGINT AS users,
       (SELECT count(*) FROM bought)::BIGINT AS purchases, count(b.user_id)::BIGINT AS hits,
       count(b.user_id) / nullif((SELECT count(*) FROM bought), 0)::DOUBLE AS hit_rate
FROM (VALUES ('profile'), ('bought_together'), ('popular')) s(strategy)
LEFT JOIN recommended r ON r.strategy = s.strategy
LEFT JOIN bought b ON b.user_id = r.user_id AND b.product_id = r.product_id
GROUP BY s.strategy
"""


def recommendation_backtest_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many purchases after the cutoff each kind of recommendation foresaw."""
    return backtest_recommendations(shop_log(spark, folder, ("view", "cart", "purchase")), CUTOFF)
