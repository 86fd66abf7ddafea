"""farewatch: fare-alert dataflow on Apache Spark.

Users subscribe to a route and travel date; flight offers arrive on a feed.
For every route, travel date and 60-second event-time window the engine keeps
the distinct offers seen so far and publishes them, together with everyone
subscribed at that moment, as an alert.  The same logic runs as a
deterministic batch replay over stored tables and as checkpointed
Structured Streaming jobs.

Sub-packages:

* ``functions`` - column expressions: route keys, time buckets, JSON codec.
* ``sources``   - table and message-dump readers, message publishing.
* ``operators`` - DataFrame-in, DataFrame-out building blocks and reports.
* ``plans``     - end-to-end jobs taking ``(spark, folder)``.
* ``streaming`` - Structured Streaming jobs with checkpoints.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
