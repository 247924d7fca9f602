"""Clickstream analytics for an online shop, built on Spark DataFrames.

From a log of view, cart and purchase events the package finds products bought
together, scores each user's product affinities, flags abandoned carts for
recovery campaigns and answers recommendation requests for whole tables of
users or products at once.

Subpackages:

- ``functions``: column expressions shared by the operators (weights, flags).
- ``sources``: readers and writers for logs, profile exports and stored tables.
- ``operators``: DataFrame-to-DataFrame building blocks.
- ``plans``: whole jobs and the per-query entry points taking a table folder.
- ``streaming``: incremental versions of the batch jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
