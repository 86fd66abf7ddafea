"""What each subscriber receives, found without building any alert.

An alert reaches everybody who subscribed to its route before it left.  So the
alerts of a subscriber are those from one moment on, the end of the commit tick in
which they subscribed.  All who subscribed to a route in one tick share what
follows, which is worked out once for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from farewatch.config import TICK_SECONDS, WINDOW_SECONDS
from farewatch.functions.keys import floor_time, tick_end
from farewatch.operators import offers as offer_ops
from farewatch.operators import subscribers as sub_ops


def _joined_ticks(subscriptions: DataFrame, tick_seconds: int) -> DataFrame:
    """Each route key and user with the first ``emit_ts`` whose alerts reach them."""
    return sub_ops.subscriber_pairs(subscriptions).select(
        "route_key", "user", tick_end("first_arrival", tick_seconds).alias("emit_ts"))


def notifications_per_user(offers: DataFrame, subscriptions: DataFrame, window_seconds: int = WINDOW_SECONDS,
                           tick_seconds: int = TICK_SECONDS) -> DataFrame:
    """Alerts, routes and first and last emit time per user.

    Window updates are counted per route and tick, and summed from the last tick
    back to the one in which somebody subscribed.
    """
    updates = (offer_ops.key_offers(offers, window_seconds, tick_seconds).select(*offer_ops.GROUP, "emit_ts").distinct()
               .groupBy("route_key", "emit_ts").agg(F.count(F.lit(1)).alias("n")))
    pairs = _joined_ticks(subscriptions, tick_seconds)
    moments = pairs.select("route_key", "emit_ts").distinct().withColumn("n", F.lit(0).cast("long"))
    onward = Window.partitionBy("route_key").orderBy(F.desc("emit_ts")).rowsBetween(Window.unboundedPreceding, 0)
    sent = F.when(F.col("n") > 0, F.col("emit_ts"))
    ahead = (updates.unionByName(moments).groupBy("route_key", "emit_ts").agg(F.sum("n").alias("n"))
             .select("route_key", "emit_ts", F.sum("n").over(onward).alias("alerts"),
                     F.min(sent).over(onward).alias("first_emit"), F.max(sent).over(onward).alias("last_emit")))
    return (pairs.join(ahead, ["route_key", "emit_ts"]).where("alerts > 0").groupBy("user")
            .agg(F.sum("alerts").alias("alerts"), F.count(F.lit(1)).alias("routes"),
                 F.min("first_emit").alias("first_emit"), F.max("last_emit").alias("last_emit")))


def user_digest(offers: DataFrame, subscriptions: DataFrame, window_seconds: int = WINDOW_SECONDS,
                tick_seconds: int = TICK_SECONDS, digest_seconds: int = 3600) -> DataFrame:
    """Per user and hour, the flights that they are first told of in it, over all their routes.

    Of the alerts that name a flight in an hour, only the last matters: who
    subscribed up to then, but after the last one of earlier hours, is first told
    of the flight in this hour.
    """
    keyed = offer_ops.key_offers(offers, window_seconds, tick_seconds)
    firsts = keyed.groupBy(*offer_ops.GROUP, "flight").agg(F.min("emit_ts").alias("first"))
    hour = floor_time("emit_ts", digest_seconds).alias("hour_start")
    lasts = keyed.groupBy(*offer_ops.GROUP, hour).agg(F.max("emit_ts").alias("until"))
    named = (lasts.join(firsts, offer_ops.GROUP).where("until >= first")
             .groupBy("route_key", "flight", "hour_start").agg(F.max("until").alias("until")))
    earlier = F.lag("until").over(Window.partitionBy("route_key", "flight").orderBy("hour_start"))
    news = (named.withColumn("after", earlier).groupBy("route_key", "hour_start")
            .agg(F.collect_list(F.struct("flight", "after", "until")).alias("news")))

    joined = F.col("emit_ts")
    told = F.filter("news", lambda n: (joined <= n["until"]) & (n["after"].isNull() | (joined > n["after"])))
    return (_joined_ticks(subscriptions, tick_seconds).join(news, "route_key")
            .select("user", "hour_start", F.transform(told, lambda n: n["flight"]).alias("flights"))
            .where(F.size("flights") > 0).groupBy("user", "hour_start")
            .agg(F.sort_array(F.flatten(F.collect_list("flights"))).alias("flights")))
