"""Alerts: window updates joined to the subscribers known when they leave.

An update of route key ``k`` leaving at ``emit_ts`` reaches every user of
``k`` whose first subscription arrived before ``emit_ts``; an update that
finds nobody is dropped by the inner join.  Users come from a per-route
catalog of ``(first arrival, user)`` filtered at the update's time, so the
join is a one-to-one equi-join on the route key rather than a pairing of
updates with subscriptions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farewatch.config import TICK_SECONDS, WINDOW_SECONDS
from farewatch.functions.keys import tick_end
from farewatch.functions.sets import members_until
from farewatch.operators import offers as offer_ops
from farewatch.operators import subscribers as sub_ops
from farewatch.operators.skew import lookup_join, row_counts

ALERT_COLUMNS = ["route_key", "window_start", "emit_ts", "users", "flights"]


def attach_users(rows: DataFrame, user_catalog: DataFrame, bound: Column,
                 spread_by: list[str] | None = None, counts: DataFrame | None = None,
                 entries_per_split: int | None = None) -> DataFrame:
    """Add ``users``: the route key's users whose first arrival is before ``bound``.

    Rows without any such user are dropped.
    ``spread_by`` names row columns that spread a route with a large
    audience over several tasks (default: window start and emit time);
    ``counts`` are the rows per route key, when the caller has them.
    """
    joined = lookup_join(rows, user_catalog, ["route_key"],
                         spread_by or ["window_start", "emit_ts"], F.size("user_catalog"), counts,
                         "inner", entries_per_split)
    return _known_users(joined, bound)


def _known_users(joined: DataFrame, bound: Column) -> DataFrame:
    """Turn ``user_catalog`` into the ``users`` known before ``bound``; rows without any are dropped."""
    # Looking for one user first spares building the set twice, for the filter and for the row.
    return (joined.where(F.exists("user_catalog", lambda c: c["first"] < bound))
            .withColumn("users", members_until("user_catalog", bound, strict=True)).drop("user_catalog"))


def update_counts(keyed_offers: DataFrame) -> DataFrame:
    """Coalesced updates per route key, from a narrow pass over the offers."""
    return row_counts(keyed_offers.select("route_key", "window_start", "emit_ts").distinct(),
                      ["route_key"])


def alerts_from_keyed(keyed_offers: DataFrame, subscriptions: DataFrame, replaced: bool = False) -> DataFrame:
    """Alerts from offers already keyed by :func:`offers.key_offers`.

    Subscribers join whole windows, and only then does a window become its
    updates.  So each offer is shuffled once, not with every later update.
    ``replaced`` adds ``replaced_at``, when the window's next alert leaves (null for
    its last).  Audiences are built only for rows that a filter on it lets pass.
    """
    windows = _with_subscribers(offer_ops.window_catalogs(keyed_offers), keyed_offers, subscriptions)
    return _known_users(offer_ops.updates_of(windows), F.col("emit_ts")).select(
        *ALERT_COLUMNS, *(["replaced_at"] if replaced else []))


def _with_subscribers(windows: DataFrame, keyed_offers: DataFrame, subscriptions: DataFrame) -> DataFrame:
    catalog = sub_ops.subscriber_catalog(sub_ops.subscriber_pairs(subscriptions))
    return lookup_join(windows, catalog, ["route_key"], ["window_start"], F.size("user_catalog"),
                       update_counts(keyed_offers))


def _alerts_in_blocks(keyed_offers: DataFrame, subscriptions: DataFrame, block_users: int) -> DataFrame:
    blocks = sub_ops.subscriber_blocks(sub_ops.subscriber_pairs(subscriptions), block_users)
    tasks = int(keyed_offers.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    windows = lookup_join(offer_ops.window_catalogs(keyed_offers), blocks, ["route_key"], ["window_start"],
                          F.size("users"), update_counts(keyed_offers), tasks=tasks)
    bound = F.col("emit_ts")
    known = F.size(F.filter("firsts", lambda first: first < bound))
    # Most blocks are known as a whole, and are then passed on as they are.
    users = F.when(F.element_at("firsts", -1) < bound, F.col("users")).otherwise(F.slice("users", 1, known))
    return (offer_ops.updates_of(windows).where(F.get("firsts", F.lit(0)) < bound)
            .withColumn("users", users).select(*ALERT_COLUMNS))


def numbered_alerts(offers: DataFrame, subscriptions: DataFrame, numbers: DataFrame,
                    window_seconds: int = WINDOW_SECONDS, tick_seconds: int = TICK_SECONDS) -> DataFrame:
    """The alerts of :func:`price_alerts` that ``numbers`` lists, each with its ``message_no``.

    ``numbers`` holds route key, window, emit time and number.  They join whole
    windows, so that no alert is shuffled to receive its number.
    """
    keyed = offer_ops.key_offers(offers, window_seconds, tick_seconds)
    listed = numbers.groupBy(*offer_ops.GROUP).agg(
        F.map_from_entries(F.collect_list(F.struct("emit_ts", "message_no"))).alias("numbers"))
    windows = (offer_ops.window_catalogs(keyed).drop("ticks").join(listed, offer_ops.GROUP)
               .withColumn("ticks", F.map_keys("numbers")))
    updates = offer_ops.updates_of(_with_subscribers(windows, keyed, subscriptions))
    return _known_users(updates.withColumn("message_no", F.col("numbers")[F.col("emit_ts")]),
                        F.col("emit_ts")).select(*ALERT_COLUMNS, "message_no")


def price_alerts(offers: DataFrame, subscriptions: DataFrame,
                 window_seconds: int = WINDOW_SECONDS,
                 tick_seconds: int = TICK_SECONDS, replaced: bool = False,
                 block_users: int | None = None) -> DataFrame:
    """Deterministic replay of the alert dataflow over stored tables.

    One row per route key, window and commit tick in which an offer of that
    key and window arrives, provided the key had a subscriber before the
    tick ended.  ``flights``: distinct offers of the window that arrived
    before ``emit_ts``; ``users``: distinct users subscribed before
    ``emit_ts``.  Late offers update their old window; nothing expires.
    ``replaced`` is that of :func:`alerts_from_keyed`.

    With ``block_users``, an alert comes as several rows that share out its users,
    in order of first arrival and at most that many in each; all repeat its flights.
    """
    keyed = offer_ops.key_offers(offers, window_seconds, tick_seconds)
    if block_users:
        return _alerts_in_blocks(keyed, subscriptions, block_users)
    return alerts_from_keyed(keyed, subscriptions, replaced)


def update_sizes(offers: DataFrame, subscriptions: DataFrame,
                 window_seconds: int = WINDOW_SECONDS,
                 tick_seconds: int = TICK_SECONDS) -> DataFrame:
    """Numbers of ``users`` and ``flights`` of every coalesced update, without building either.

    Both sets only grow, so their sizes are running totals of new members per
    tick.  An update with no users yet sends no alert.
    """
    keyed = offer_ops.key_offers(offers, window_seconds, tick_seconds)
    group = offer_ops.GROUP
    new_flights = keyed.groupBy(*group, "flight").agg(F.min("emit_ts").alias("emit_ts")).select(
        *group, "emit_ts", F.lit(1).alias("n"))
    ticks = keyed.select(*group, "emit_ts").distinct().withColumn("n", F.lit(0))
    updates = _running_total(new_flights.unionByName(ticks), group, "flights")

    new_users = sub_ops.subscriber_pairs(subscriptions).select(
        "route_key", tick_end("first_arrival", tick_seconds).alias("emit_ts"), F.lit(1).alias("n"))
    moments = updates.select("route_key", "emit_ts").distinct().withColumn("n", F.lit(0))
    audience = _running_total(new_users.unionByName(moments), ["route_key"], "users")
    return updates.join(audience, ["route_key", "emit_ts"]).select(*group, "emit_ts", "users", "flights")


def _running_total(rows: DataFrame, group: list[str], name: str) -> DataFrame:
    """Sum of ``n`` up to each ``emit_ts`` of a group; one row per tick is ordered."""
    so_far = Window.partitionBy(*group).orderBy("emit_ts").rowsBetween(Window.unboundedPreceding, 0)
    return (rows.groupBy(*group, "emit_ts").agg(F.sum("n").alias("n"))
            .select(*group, "emit_ts", F.sum("n").over(so_far).alias(name)))


def dropped_updates(offers: DataFrame, subscriptions: DataFrame,
                    window_seconds: int = WINDOW_SECONDS,
                    tick_seconds: int = TICK_SECONDS) -> DataFrame:
    """Updates the inner join drops because no one had subscribed yet."""
    return (update_sizes(offers, subscriptions, window_seconds, tick_seconds).where("users = 0")
            .select("route_key", "window_start", "emit_ts", F.col("flights").alias("flight_count")))


def flights_join_subscribers(offers: DataFrame, subscriptions: DataFrame,
                             window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Per-offer alerts without coalescing.

    Each distinct offer carries its window's distinct offers up to and
    including itself in ``(arrival_ts, offer_id)`` order, and the users
    whose first subscription arrived strictly before it.  Subscribers join
    whole windows, which become single offers only then.
    """
    keyed = offer_ops.key_offers(offers, window_seconds)
    catalog = sub_ops.subscriber_catalog(sub_ops.subscriber_pairs(subscriptions))
    per_route = row_counts(keyed.select("route_key", "offer_id").distinct(), ["route_key"])
    windows = lookup_join(offer_ops.offer_catalogs(keyed), catalog, ["route_key"], ["window_start"],
                          F.size("user_catalog"), per_route)
    updates = windows.withColumn("position", F.explode("offers")).drop("offers").withColumn(
        "flights", members_until("catalog", F.col("position"))).drop("catalog")
    return _known_users(updates, F.col("position.arrival_ts")).select(
        "position.offer_id", "route_key", "window_start", "users", "flights")


def alert_assemble(offers: DataFrame, subscriptions: DataFrame,
                   window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Final alert per route key and window: every distinct offer of the
    window with every user the route key ever had."""
    windows = offer_ops.window_sets(offer_ops.key_offers(offers, window_seconds))
    users = sub_ops.subscribers_by_route(subscriptions).select("route_key", "users")
    # Every window of a route carries the route's whole audience, so a popular
    # route's windows are spread over several tasks.
    joined = lookup_join(windows, users, ["route_key"], ["window_start"], F.size("users"),
                         row_counts(windows, ["route_key"]))
    return joined.select("route_key", "window_start", "users", "flights")
