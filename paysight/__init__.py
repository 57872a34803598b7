"""paysight: campus-card payment analytics on Apache Spark.

Change-data-capture messages of card payments are decoded, validated,
routed to a channel (canteen or supermarket) and to a segment of the local
day (breakfast, lunch, dinner or all-day supermarket), and turned into exact
distinct-visitor counts, running histories, periodic snapshots and the
dashboard's JSON board.  The same DataFrame transformations serve batch
tables and Structured Streaming jobs.
"""

from paysight.config import DEFAULT_RULES, BoardRules

__all__ = ["BoardRules", "DEFAULT_RULES"]
