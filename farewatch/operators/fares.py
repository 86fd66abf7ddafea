"""Fares over time: the current price of each airline, new lows, and alert freshness."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farewatch.functions.keys import floor_time, route_key
from farewatch.operators import offers as offer_ops
from farewatch.operators import subscribers as sub_ops
from farewatch.operators.alerts import attach_users


def current_fares(offers: DataFrame) -> DataFrame:
    """Latest price of each airline per route key, marking the cheapest.

    The offer with the greatest event time counts, then the later arrival, then
    the greater id; offers without a price are ignored.  A null airline is one
    of its own.
    """
    fares = (offers.where("price IS NOT NULL")
             .select(route_key().alias("route_key"), "airline", "price",
                     F.struct("ts", "arrival_ts", "offer_id", "price").alias("offer"))
             .groupBy("route_key", "airline")
             .agg(F.max("offer").alias("last"), F.min("price").alias("lowest_price")))
    # One row per airline is left, so a route's group stays small.
    lowest = F.min("last.price").over(Window.partitionBy("route_key"))
    return fares.select("route_key", "airline", F.col("last.price").alias("price"),
                        F.col("last.ts").alias("offer_ts"), "lowest_price",
                        (F.col("last.price") == lowest).alias("cheapest"))


def fare_points(offers: DataFrame) -> DataFrame:
    """The offer that counts at each event time of a route key and airline: the last to arrive."""
    return (offers.where("price IS NOT NULL")
            .groupBy(route_key().alias("route_key"), "airline", "ts")
            .agg(F.max(F.struct("arrival_ts", "offer_id", "price")).alias("offer")))


def fare_periods(points: DataFrame) -> DataFrame:
    """Periods of equal price from :func:`fare_points`; the last one of each airline is open."""
    in_time = Window.partitionBy("route_key", "airline").orderBy("ts")
    changes = (points.select("route_key", "airline", "ts", F.col("offer.price").alias("price"))
               .withColumn("before", F.lag("price").over(in_time))
               .where("before IS NULL OR before != price"))
    return changes.select("route_key", "airline", F.col("ts").alias("valid_from"),
                          F.lead("ts").over(in_time).alias("valid_to"), "price")


def subscription_welcome(offers: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Each subscriber's first message: the fares on their route when they first subscribed.

    ``fares`` has the current price of each airline, from offers that arrived
    before.  It is worked out once for all who subscribed to a route at one
    moment.  Who finds no fare yet gets no row.
    """
    pairs = sub_ops.subscriber_pairs(subscriptions)
    priced = (offers.where("price IS NOT NULL").groupBy(route_key().alias("route_key"), "airline", "arrival_ts")
              .agg(F.max(F.struct("ts", "arrival_ts", "offer_id", "price")).alias("offer")))
    asked = (pairs.select("route_key", F.col("first_arrival").alias("arrival_ts")).distinct()
             .join(priced.select("route_key", "airline").distinct(), "route_key"))
    # A question comes before the offers that arrive at its own moment.
    so_far = (Window.partitionBy("route_key", "airline").orderBy("arrival_ts", "is_offer")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    fares = (priced.withColumn("is_offer", F.lit(True))
             .unionByName(asked.withColumn("is_offer", F.lit(False)), allowMissingColumns=True)
             .withColumn("last", F.max("offer").over(so_far)).where("NOT is_offer AND last IS NOT NULL")
             .groupBy("route_key", F.col("arrival_ts").alias("first_arrival"))
             .agg(F.sort_array(F.collect_list(F.struct("airline", "last.price"))).alias("fares")))
    return pairs.join(fares, ["route_key", "first_arrival"]).select(
        "route_key", "user", F.col("first_arrival").alias("subscribed_at"), "fares")


def fare_drop_alerts(offers: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Offers below every earlier price of their route key, with the users subscribed before.

    Prices are reduced to a low per minute first; only these are ordered over a
    route's whole history, so a busy route's offers are spread by minute.
    """
    priced = offers.where("price IS NOT NULL").select(
        "offer_id", route_key().alias("route_key"), "airline", "price", "arrival_ts",
        floor_time("arrival_ts", 60).alias("minute")).distinct()
    history = Window.partitionBy("route_key").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    lows = priced.groupBy("route_key", "minute").agg(F.min("price").alias("low")).select(
        "route_key", "minute", F.min("low").over(history).alias("before"))
    own = (Window.partitionBy("route_key", "minute").orderBy("arrival_ts", "offer_id")
           .rowsBetween(Window.unboundedPreceding, -1))
    drops = (priced.withColumn("within", F.min("price").over(own)).join(lows, ["route_key", "minute"])
             .withColumn("previous_low", F.least("before", "within")).where("price < previous_low"))
    catalog = sub_ops.subscriber_catalog(sub_ops.subscriber_pairs(subscriptions))
    return attach_users(drops, catalog, F.col("arrival_ts"), spread_by=["offer_id"]).select(
        "offer_id", "route_key", "airline", "price", "previous_low", "arrival_ts", "users")


def alert_delivery_lag(offers: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Seconds from an offer's arrival to the alert that published it, per route key and hour.

    An offer leaves with its own tick if the route had a subscriber by then,
    else with its window's next update after the first subscription.  Offers
    that no alert published are left out.
    """
    first = subscriptions.groupBy(route_key().alias("route_key")).agg(F.min("arrival_ts").alias("subscribed"))
    keyed = (offer_ops.key_offers(offers).select("offer_id", *offer_ops.GROUP, "emit_ts", "arrival_ts")
             .join(first, "route_key"))
    in_time = F.col("emit_ts") > F.col("subscribed")
    following = keyed.where(in_time).groupBy(*offer_ops.GROUP).agg(F.min("emit_ts").alias("published"))
    waited = keyed.where(~in_time).join(following, offer_ops.GROUP)
    sent = keyed.where(in_time).withColumn("published", F.col("emit_ts")).unionByName(waited)
    micros = F.unix_micros("published") - F.unix_micros("arrival_ts")
    return (sent.select("offer_id", "route_key", floor_time("arrival_ts", 3600).alias("hour_start"),
                        micros.alias("micros")).distinct()
            .groupBy("route_key", "hour_start")
            .agg(F.count(F.lit(1)).alias("offers"),
                 (F.sum("micros") / F.count(F.lit(1)) / 1e6).alias("avg_delay_s"),
                 (F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY micros)") / 1e6).alias("p95_delay_s"),
                 (F.max("micros") / 1e6).alias("max_delay_s")))
