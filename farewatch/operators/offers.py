"""Offer side of the dataflow: re-keying and windowed distinct-offer sets.

The cumulative sets are built from a *catalog*: every distinct offer of a
route key and window appears once, with the position (commit tick, or
arrival order) at which it was first seen.  An update at a later position
holds exactly the catalog entries not after it, which a filter over the
catalog array yields.  The catalog is built by partial aggregation, so a
hot route collapses to its distinct offers before any shuffle, and joining
it to the updates is an equi-join with one catalog row per group, which
adaptive execution can split when one group is skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farewatch.config import TICK_SECONDS, WINDOW_SECONDS
from farewatch.functions.keys import (
    flight_struct,
    route_key,
    shift_seconds,
    tick_end,
    window_start,
)
from farewatch.functions.sets import catalog_of, members_until
from farewatch.operators.skew import lookup_join

GROUP = ["route_key", "window_start"]


def flights_by_route(offers: DataFrame) -> DataFrame:
    """Offers re-keyed by route and travel date, one row per distinct offer_id.

    Rows sharing an offer_id are exact copies, so ``distinct`` over the
    projected row (which keeps the id) leaves each offer once.
    """
    return offers.select("offer_id", route_key().alias("route_key"), "airline", "price", "ts",
                         "arrival_ts").distinct()


def key_offers(offers: DataFrame, window_seconds: int = WINDOW_SECONDS,
               tick_seconds: int = TICK_SECONDS) -> DataFrame:
    """Add ``route_key``, ``window_start``, ``emit_ts`` and the ``flight`` payload."""
    return offers.select(
        "*",
        route_key().alias("route_key"),
        window_start("ts", window_seconds).alias("window_start"),
        tick_end("arrival_ts", tick_seconds).alias("emit_ts"),
        flight_struct().alias("flight"),
    )


def flight_catalog(keyed: DataFrame, first: str = "emit_ts") -> DataFrame:
    """One row per route key and window: ``catalog`` of ``(flight, first)``.

    ``first`` is the smallest value of the ordering column over the copies
    of that flight in the window.
    """
    firsts = keyed.groupBy(*GROUP, "flight").agg(F.min(first).alias("first"))
    return firsts.groupBy(*GROUP).agg(catalog_of("flight", "first").alias("catalog"))


def flights_by_window(offers: DataFrame, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Distinct offers per route key and tumbling window, with the offer count."""
    # Copies go by id first; offers of equal payload are then counted before sets are built.
    keyed = key_offers(offers, window_seconds).select("offer_id", *GROUP, "flight").distinct()
    counted = keyed.groupBy(*GROUP, "flight").agg(F.count(F.lit(1)).alias("n"))
    return counted.groupBy(*GROUP).agg(
        F.sort_array(F.collect_list("flight")).alias("flights"),
        F.sum("n").alias("offer_count"),
    ).select("route_key", "window_start",
             shift_seconds("window_start", window_seconds).alias("window_end"),
             "flights", "offer_count")


def window_sets(keyed: DataFrame) -> DataFrame:
    """Distinct offers per route key and window, without counts."""
    return keyed.groupBy(*GROUP).agg(F.sort_array(F.collect_set("flight")).alias("flights"))


def coalesced_updates(keyed: DataFrame) -> DataFrame:
    """Window updates coalesced per commit tick.

    One row per route key, window and tick in which an offer of that key and
    window arrives; ``flights`` holds the window's distinct offers that
    arrived before ``emit_ts``.  An update repeats an unchanged set when only
    copies of known offers arrived.
    """
    return updates_of(window_catalogs(keyed)).drop("replaced_at")


def window_catalogs(keyed: DataFrame) -> DataFrame:
    """One row per route key and window: the ``ticks`` of its updates and its ``catalog``.

    Both come from one set of flights and ticks, so that offers are shuffled once.
    """
    seen = F.sort_array(F.collect_set(F.struct(F.col("flight").alias("value"), F.col("emit_ts").alias("first"))))
    windows = keyed.groupBy(*GROUP).agg(seen.alias("seen"))
    # In this order, a flight's first tick is where it differs from the entry before.
    new = F.filter("seen", lambda entry, at: ~F.get("seen", at - 1)["value"].eqNullSafe(entry["value"]))
    return windows.select(*GROUP, F.array_sort(F.array_distinct("seen.first")).alias("ticks"), new.alias("catalog"))


def updates_of(windows: DataFrame) -> DataFrame:
    """Coalesced updates of windows with their ``ticks`` and ``catalog``; other columns are kept.

    ``replaced_at`` is the emit time of the window's next update, null for its last.
    """
    updates = windows.withColumn("emit_ts", F.explode("ticks"))
    later = F.filter("ticks", lambda tick: tick > F.col("emit_ts"))
    return (updates.withColumn("replaced_at", F.array_min(later)).drop("ticks")
            .withColumn("flights", members_until("catalog", F.col("emit_ts"))).drop("catalog"))


def updates_from_firsts(ticks: DataFrame, firsts: DataFrame) -> DataFrame:
    """Coalesced updates from ``ticks`` (route key, window, array of emit
    ticks) and ``firsts`` (route key, window, flight, first emit tick)."""
    catalog = firsts.groupBy(*GROUP).agg(catalog_of("flight", "first").alias("catalog"))
    return updates_of(ticks.join(catalog, GROUP)).drop("replaced_at")


def offer_catalogs(keyed: DataFrame) -> DataFrame:
    """One row per route key and window: its ``catalog``, and the ``offers`` in it by their positions.

    A position is ``(arrival_ts, offer_id)``, the order in which offers are processed.
    """
    position = F.struct("arrival_ts", "offer_id")
    flights = keyed.groupBy(*GROUP, "flight").agg(F.collect_set(position).alias("offers"))
    return flights.groupBy(*GROUP).agg(catalog_of("flight", F.array_min("offers")).alias("catalog"),
                                       F.flatten(F.collect_list("offers")).alias("offers"))


def per_offer_updates(keyed: DataFrame) -> DataFrame:
    """Uncoalesced updates: one row per distinct offer_id.

    Offers are processed in ``(arrival_ts, offer_id)`` order; ``flights``
    holds the distinct offers of the same key and window up to and including
    this one.
    """
    distinct_offers = keyed.select(
        "offer_id", *GROUP, "flight",
        F.struct("arrival_ts", "offer_id").alias("position")).distinct()
    firsts = distinct_offers.groupBy(*GROUP, "flight").agg(
        F.min("position").alias("first"), F.count(F.lit(1)).alias("_n"))
    catalog = firsts.groupBy(*GROUP).agg(catalog_of("flight", "first").alias("catalog"),
                                         F.sum("_n").alias("_rows"))
    counts = catalog.select(*GROUP, "_rows")
    return (lookup_join(distinct_offers, catalog.drop("_rows"), GROUP, ["offer_id"],
                        F.size("catalog"), counts)
            .select("offer_id", *GROUP, "position",
                    members_until("catalog", F.col("position"))
                    .alias("flights")))


def window_key_drop(updates: DataFrame) -> DataFrame:
    """Key window updates by route key alone, the window start kept as a column."""
    return updates.select(F.col("route_key").alias("key"), "window_start", "emit_ts", "flights")
