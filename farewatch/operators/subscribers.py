"""Subscriber side: subscriptions grouped per route key.

Subscriptions never expire and repeats change nothing, so the subscriber
table is the set of distinct ``(route_key, user)`` pairs, each with the
arrival of its first subscription.  A null user is a member of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farewatch.functions.keys import floor_time, route_key
from farewatch.functions.sets import catalog_of, members_until, sorted_members, wrap
from farewatch.operators.skew import lookup_join


def requests_by_route(subscriptions: DataFrame) -> DataFrame:
    """Subscriptions re-keyed by route and travel date, one row per subscription_id."""
    return subscriptions.select(
        "subscription_id", route_key().alias("route_key"), "user", "arrival_ts").distinct()


def subscriber_pairs(subscriptions: DataFrame) -> DataFrame:
    """Distinct ``(route_key, user)`` with ``first_arrival``.

    Grouping by the pair spreads a hot route over its users, and partial
    aggregation removes repeats before the shuffle.
    """
    return (subscriptions.select(route_key().alias("route_key"), "user", "arrival_ts")
            .groupBy("route_key", "user")
            .agg(F.min("arrival_ts").alias("first_arrival")))


def subscriber_catalog(pairs: DataFrame) -> DataFrame:
    """One row per route key: ``user_catalog`` of ``(user, first arrival)``."""
    return pairs.groupBy("route_key").agg(
        catalog_of("user", "first_arrival").alias("user_catalog"))


def subscriber_blocks(pairs: DataFrame, most_users: int) -> DataFrame:
    """Each route key's ``users`` in order of first arrival, in rows of at most ``most_users``.

    ``firsts`` holds their first arrivals, so those known at some moment lead every row.
    Users without any arrival time are never known and are left out.
    """
    place = F.row_number().over(Window.partitionBy("route_key").orderBy("first_arrival", "user"))
    entries = F.sort_array(F.collect_list(F.struct("first_arrival", "user")))
    return (pairs.where(F.col("first_arrival").isNotNull())
            .withColumn("block", F.floor((place - 1) / most_users))
            .groupBy("route_key", "block").agg(entries.alias("entries"))
            .select("route_key", F.col("entries.user").alias("users"),
                    F.col("entries.first_arrival").alias("firsts")))


def subscribers_by_route(subscriptions: DataFrame) -> DataFrame:
    """All distinct users per route key, sorted with a null user first."""
    pairs = subscriber_pairs(subscriptions)
    return (pairs.groupBy("route_key").agg(F.collect_list(wrap("user")).alias("_u"))
            .select("route_key", sorted_members("_u").alias("users"))
            .withColumn("user_count", F.size("users").cast("bigint")))


def subscribers_as_of(subscriptions: DataFrame, as_of) -> DataFrame:
    """Subscribers per route key counting only subscriptions that arrived before ``as_of``."""
    return subscribers_by_route(subscriptions.where(F.col("arrival_ts") < F.lit(as_of)))


def subscriber_updates(subscriptions: DataFrame) -> DataFrame:
    """Change stream of the subscriber table: one row per distinct subscription.

    Subscriptions are processed in ``(arrival_ts, subscription_id)`` order;
    ``users`` is the route key's whole user set up to and including this one.
    """
    rows = subscriptions.select(
        "subscription_id", route_key().alias("route_key"), "user",
        F.struct("arrival_ts", "subscription_id").alias("position")).distinct()
    firsts = rows.groupBy("route_key", "user").agg(F.min("position").alias("first"),
                                                   F.count(F.lit(1)).alias("_n"))
    catalog = firsts.groupBy("route_key").agg(catalog_of("user", "first").alias("user_catalog"),
                                              F.sum("_n").alias("_rows"))
    return lookup_join(rows, catalog.drop("_rows"), ["route_key"], ["subscription_id"],
                       F.size("user_catalog"), catalog.select("route_key", "_rows")).select(
        "subscription_id", "route_key",
        members_until("user_catalog", F.col("position")).alias("users"))


def approx_subscribers_by_route(subscriptions: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct non-null users per route key (HyperLogLog sketch).

    The sketch merges partially on every executor, so the cost stays flat on
    unbounded history and on hot routes.  Small sets are counted almost exactly.
    """
    return (subscriptions.select(route_key().alias("route_key"), "user")
            .groupBy("route_key")
            .agg(F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("user", lg_k)), F.lit(0))
                 .cast("double").alias("users_estimate")))


def subscriber_growth(subscriptions: DataFrame) -> DataFrame:
    """Hourly subscriptions, new ``(route_key, user)`` pairs and running total of pairs."""
    hourly = (subscriptions.select("subscription_id", "arrival_ts").distinct()
              .groupBy(floor_time("arrival_ts", 3600).alias("hour_start"))
              .agg(F.count(F.lit(1)).alias("subscriptions")))
    new_pairs = (subscriber_pairs(subscriptions)
                 .groupBy(floor_time("first_arrival", 3600).alias("hour_start"))
                 .agg(F.count(F.lit(1)).alias("new_pairs")))
    # One row per hour: the running total is computed over a table whose size
    # is bounded by the time span, not by the data volume.
    running = Window.orderBy("hour_start").rowsBetween(Window.unboundedPreceding, 0)
    return (hourly.join(new_pairs, "hour_start", "left")
            .select("hour_start", "subscriptions",
                    F.coalesce("new_pairs", F.lit(0)).cast("bigint").alias("new_pairs"))
            .withColumn("total_pairs", F.sum("new_pairs").over(running).cast("bigint")))
