"""encore: repeat-purchase analytics for marketplace orders, built on Spark.

The package loads raw order exports and change feeds incrementally, derives
first-order features and a repeat label per person, trains and publishes a
random-forest model, scores customers, and produces sales reports, data
quality checks and cancellation monitoring, in batch and as streams.

Modules:

- ``sources``    declared table schemas and readers.
- ``functions``  column expressions shared by the jobs (UTC dates, flags, segments).
- ``operators``  reusable DataFrame operators (latest row per key, skew-safe
                 lookups, salted rank counts, the order merge, tick counts).
- ``plans``      the jobs themselves, one function per query.
- ``streaming``  Structured Streaming versions of the load and the monitors.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
