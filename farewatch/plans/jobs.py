"""Batch jobs over the stored tables of one folder."""

from __future__ import annotations

import uuid

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farewatch.config import DEFAULT_FIRST_START, new_work_dir
from farewatch.functions import codec
from farewatch.functions.keys import route_key
from farewatch.operators import alerts as alert_ops
from farewatch.operators import audiences, fares, lateness
from farewatch.operators import offers as offer_ops
from farewatch.operators import recipients, reports, suggestions
from farewatch.operators import subscribers as sub_ops
from farewatch.operators import validation
from farewatch.sources import messages as msg
from farewatch.sources import publish
from farewatch.sources.tables import read_table

UTC = dt.timezone.utc
# Moment of the default subscriber snapshot.
DEFAULT_AS_OF = dt.datetime(2025, 6, 2, 12, 0, 0, tzinfo=UTC)
# Users that one row of an alert holds before it becomes single deliveries.
DELIVERY_BLOCK = 1000


def _offers(spark, folder):
    return read_table(spark, folder, "offers")


def _subs(spark, folder):
    return read_table(spark, folder, "subscriptions")


def _alerts(spark, folder):
    return alert_ops.price_alerts(_offers(spark, folder), _subs(spark, folder))


def _alert_sizes(spark, folder):
    return alert_ops.update_sizes(_offers(spark, folder), _subs(spark, folder)).where("users > 0")


# ------------------------------------------------------------------ keys and sets

def route_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Route key of every distinct offer and subscription."""
    # Rows with the same id are exact copies, so equal projected rows are one record.
    offers = _offers(spark, folder).select(
        F.lit("offer").alias("kind"), F.col("offer_id").alias("id"),
        route_key().alias("route_key")).distinct()
    subs = _subs(spark, folder).select(
        F.lit("subscription").alias("kind"), F.col("subscription_id").alias("id"),
        route_key().alias("route_key")).distinct()
    return offers.unionByName(subs)


def requests_by_route(spark: SparkSession, folder: str) -> DataFrame:
    """Subscriptions re-keyed by route and travel date, one row per subscription."""
    return sub_ops.requests_by_route(_subs(spark, folder))


def flights_by_route(spark: SparkSession, folder: str) -> DataFrame:
    """Offers re-keyed by route and travel date, one row per offer."""
    return offer_ops.flights_by_route(_offers(spark, folder))


def subscribers_by_route(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct subscriber of each route key; a null user is one member."""
    return sub_ops.subscribers_by_route(_subs(spark, folder))


def subscribers_as_of(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Subscribers per route key counting only subscriptions that arrived before ``as_of``."""
    return sub_ops.subscribers_as_of(_subs(spark, folder), as_of)


def subscriber_updates(spark: SparkSession, folder: str) -> DataFrame:
    """After each subscription, the route key's whole user set so far."""
    return sub_ops.subscriber_updates(_subs(spark, folder))


def approx_subscribers_by_route(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct non-null subscribers per route key."""
    return sub_ops.approx_subscribers_by_route(_subs(spark, folder))


def subscriber_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly subscriptions, new subscriber pairs and their running total."""
    return sub_ops.subscriber_growth(_subs(spark, folder))


def flights_by_window(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct offers and offer count per route key and 60-second window."""
    return offer_ops.flights_by_window(_offers(spark, folder))


def flight_updates(spark: SparkSession, folder: str) -> DataFrame:
    """After each offer, its window's distinct offers so far."""
    keyed = offer_ops.key_offers(_offers(spark, folder))
    return offer_ops.per_offer_updates(keyed).select("offer_id", "route_key", "window_start",
                                                     "flights")


def flight_updates_coalesced(spark: SparkSession, folder: str) -> DataFrame:
    """Window updates coalesced per 10-second commit tick."""
    return offer_ops.coalesced_updates(offer_ops.key_offers(_offers(spark, folder)))


def window_key_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Coalesced window updates keyed by route key alone."""
    return offer_ops.window_key_drop(flight_updates_coalesced(spark, folder))


# ------------------------------------------------------------------------ alerts

def price_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship replay: alerts from stored offers and subscriptions."""
    return _alerts(spark, folder)


def price_alerts_retained(spark: SparkSession, folder: str) -> DataFrame:
    """Replay with one-day retention: expired offers join no set and cause no row."""
    kept = lateness.retained_offers(_offers(spark, folder))
    return alert_ops.price_alerts(kept, _subs(spark, folder))


def flights_join_subscribers(spark: SparkSession, folder: str) -> DataFrame:
    """Per-offer alerts: each offer's window set with the users subscribed before it."""
    return alert_ops.flights_join_subscribers(_offers(spark, folder), _subs(spark, folder))


def alert_assemble(spark: SparkSession, folder: str) -> DataFrame:
    """Final alert per window with every user the route key ever had."""
    return alert_ops.alert_assemble(_offers(spark, folder), _subs(spark, folder))


def dropped_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Updates that found no subscriber yet and so sent no alert."""
    return alert_ops.dropped_updates(_offers(spark, folder), _subs(spark, folder))


def late_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Each offer as on time, late or expired against one-day retention."""
    return lateness.late_flights(_offers(spark, folder))


def late_offer_report(spark: SparkSession, folder: str) -> DataFrame:
    """Offers per hour of arrival and lateness status."""
    return lateness.late_offer_report(_offers(spark, folder))


# ------------------------------------------------------------------------- fares

def current_fares(spark: SparkSession, folder: str) -> DataFrame:
    """Current fare of every airline per route and travel date, marking the cheapest."""
    return fares.current_fares(_offers(spark, folder))


def subscription_welcome(spark: SparkSession, folder: str) -> DataFrame:
    """The fares then current on their route, for each new subscriber."""
    return fares.subscription_welcome(_offers(spark, folder), _subs(spark, folder))


def route_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Five further routes for each subscriber, most watched by those who share a route with them."""
    return suggestions.route_suggestions(_subs(spark, folder))


def fare_drop_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Offers that undercut every earlier price of their route, with its subscribers."""
    return fares.fare_drop_alerts(_offers(spark, folder), _subs(spark, folder))


def alert_delivery_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Delay from an offer's arrival to its alert, per route key and hour."""
    return fares.alert_delivery_lag(_offers(spark, folder), _subs(spark, folder))


# ----------------------------------------------------------------------- reports

def user_notifications(spark: SparkSession, folder: str) -> DataFrame:
    """One delivery row per alert and subscriber."""
    return reports.user_notifications(alert_ops.price_alerts(
        _offers(spark, folder), _subs(spark, folder), block_users=DELIVERY_BLOCK))


def notifications_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts, routes and first and last emit time per subscriber."""
    return recipients.notifications_per_user(_offers(spark, folder), _subs(spark, folder))


def user_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly digest per subscriber, of flights that they were not told of before."""
    return recipients.user_digest(_offers(spark, folder), _subs(spark, folder))


def alert_volume_by_route(spark: SparkSession, folder: str) -> DataFrame:
    """Alert and notification volume per route key, with the largest alert sizes."""
    return reports.alert_volume_by_route(_alert_sizes(spark, folder))


def top_routes_by_notifications(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty route keys causing the most notifications."""
    return reports.top_routes_by_notifications(_alert_sizes(spark, folder))


def approx_alert_fanout_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and tail sizes of alerts, in users and in flights."""
    return reports.approx_alert_fanout_quantiles(_alert_sizes(spark, folder))


def route_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Offers and windows against subscribers per route key, either side possibly empty."""
    return reports.route_demand(_offers(spark, folder), _subs(spark, folder))


def updates_observe(spark: SparkSession, folder: str) -> DataFrame:
    """Per-tick counts of records, window updates and alerts."""
    offers, subs = _offers(spark, folder), _subs(spark, folder)
    return reports.updates_observe(offers, subs, alert_ops.update_sizes(offers, subs))


# ---------------------------------------------------------------------- messages

def _classified(spark, folder, dump, topic):
    return validation.classify(read_table(spark, folder, dump), topic,
                               read_table(spark, folder, "cities"),
                               read_table(spark, folder, "airlines"))


def records_validate(spark: SparkSession, folder: str, quarantine: bool = True,
                     quarantine_dir: str | None = None) -> DataFrame:
    """Invalid records of both input topics, each with its first reason.

    The records are written to ``quarantine_dir`` (by default a fresh folder
    under the checkpoint root) and returned from there.  With ``quarantine``
    off, the job fails on the first invalid record instead.
    """
    both = _classified(spark, folder, "offer_messages", "flights").unionByName(
        _classified(spark, folder, "subscription_messages", "requests"),
        allowMissingColumns=True)
    if not quarantine:
        both = validation.fail_on_invalid(both)
    bad = validation.invalid_records(both)
    quarantine_dir = quarantine_dir or f"{new_work_dir(spark, 'records_validate')}/quarantine"
    bad.write.mode("overwrite").partitionBy("topic").parquet(quarantine_dir)
    # With the schema given, a feed without invalid records reads back as no rows.
    return (spark.read.schema(bad.schema).parquet(quarantine_dir)
            .select("topic", "topic_partition", "msg_offset", "msg_key", "value", "reason"))


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Bad input records per topic, reason and hour of arrival."""
    both = _classified(spark, folder, "offer_messages", "flights").unionByName(
        _classified(spark, folder, "subscription_messages", "requests"),
        allowMissingColumns=True)
    return validation.quarantine_summary(validation.invalid_records(both))


def unknown_codes(spark: SparkSession, folder: str) -> DataFrame:
    """City and airline codes in the feeds that are missing from the code lists."""
    cities, airlines = read_table(spark, folder, "cities"), read_table(spark, folder, "airlines")
    parts = []
    for dump, topic in [("offer_messages", "flights"), ("subscription_messages", "requests")]:
        positions = msg.dedup_positions(
            read_table(spark, folder, dump).select("topic_partition", "msg_offset", "value"))
        parts.append(validation.unknown_codes(positions, topic, cities, airlines))
    return parts[0].unionByName(parts[1])


def _ingest(spark, folder, dump, topic, output_dir, quarantine_dir, staging_dir):
    classified = validation.stage(spark, _classified(spark, folder, dump, topic), staging_dir)
    typed = (validation.valid_offers(classified) if topic == "flights"
             else validation.valid_requests(classified))
    validation.invalid_records(classified).write.mode("overwrite").parquet(quarantine_dir)
    typed.write.mode("overwrite").parquet(output_dir)
    return spark.read.parquet(output_dir)


def flights_ingest(spark: SparkSession, folder: str, output_dir: str | None = None,
                   quarantine_dir: str | None = None) -> DataFrame:
    """Offer topic to the typed offer table; invalid records set aside.

    Without explicit folders the typed table and the quarantine are written
    below a fresh work folder.
    """
    work = new_work_dir(spark, "flights_ingest")
    return _ingest(spark, folder, "offer_messages", "flights", output_dir or f"{work}/offers",
                   quarantine_dir or f"{work}/quarantine", f"{work}/staged")


def requests_ingest(spark: SparkSession, folder: str, output_dir: str | None = None,
                    quarantine_dir: str | None = None) -> DataFrame:
    """Subscription topic to the typed subscription table; invalid records set aside."""
    work = new_work_dir(spark, "requests_ingest")
    return _ingest(spark, folder, "subscription_messages", "requests",
                   output_dir or f"{work}/subscriptions", quarantine_dir or f"{work}/quarantine",
                   f"{work}/staged")


def message_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The offer dump with copies of a log position removed."""
    return msg.dedup_positions(read_table(spark, folder, "offer_messages")).select(
        *msg.MESSAGE_COLUMNS)


def partition_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Offset ranges, gaps and copies per topic partition of all three dumps."""
    dumps = ["offer_messages", "subscription_messages", "alert_messages"]
    return msg.partition_offsets(msg.read_topics(
        spark, folder, dumps, ["topic_partition", "msg_offset", "received_ts"]))


def message_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly delay between record time and log arrival per topic."""
    dumps = ["offer_messages", "subscription_messages", "alert_messages"]
    return msg.message_lag(msg.read_topics(
        spark, folder, dumps, ["topic_partition", "msg_offset", "msg_ts", "received_ts"]))


def ingest_from_offset(spark: SparkSession, folder: str, state_dir: str | None = None,
                       first_start=DEFAULT_FIRST_START) -> DataFrame:
    """Offer records from the log end as of the first start, resuming from
    saved positions on later runs.  Returns the rows of this run only, so a
    restart with nothing new returns none.  Positions are committed once the
    rows are written; a run that stops before that is read again in full."""
    state_dir = state_dir or new_work_dir(spark, "ingest_from_offset")
    messages = read_table(spark, folder, "offer_messages")
    run, offsets = msg.start_positions(spark, messages, state_dir, first_start)
    rows = msg.read_from_offsets(messages, offsets)
    out = f"{state_dir}/rows/{run}-{uuid.uuid4().hex}"
    rows.write.parquet(out)
    written = spark.read.schema(rows.schema).parquet(out)
    msg.commit_offsets(written, offsets, state_dir, run + 1)
    return written.select("topic_partition", "msg_offset", "msg_key", "value", "msg_ts",
                          "received_ts")


def alerts_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The archived alert topic decoded into a nested table."""
    return reports.decode_alert_messages(read_table(spark, folder, "alert_messages"))


def alert_history_by_user(spark: SparkSession, folder: str) -> DataFrame:
    """Per user of the alert archive: alerts, routes, first and last emit time."""
    return reports.alert_history_by_user(alerts_ingest(spark, folder))


def alert_archive_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per route key of the alert archive: alerts, largest audience, distinct offers."""
    return reports.alert_archive_summary(alerts_ingest(spark, folder))


# -------------------------------------------------------------------- publishing

def _publish(spark, messages, job, target, topic=None, options=None):
    """Write messages to a folder, or to ``topic`` of the Kafka servers that ``target`` lists.

    ``options`` are those of a folder's files.
    """
    if topic:
        publish.write_messages(messages, target, fmt="kafka", topic=topic)
        return messages
    target = target or f"{new_work_dir(spark, job)}/messages"
    publish.write_messages(messages, target, options=options)
    return spark.read.parquet(target)


def flights_publish(spark: SparkSession, folder: str, target: str | None = None,
                    topic: str | None = None) -> DataFrame:
    """Offers as JSON messages keyed by airline, written to the folder ``target`` or to ``topic``."""
    return _publish(spark, publish.offer_messages(_offers(spark, folder)), "flights_publish",
                    target, topic)


def requests_publish(spark: SparkSession, folder: str, target: str | None = None,
                     topic: str | None = None) -> DataFrame:
    """Subscriptions as JSON messages keyed by user, written like offers."""
    return _publish(spark, publish.request_messages(_subs(spark, folder)), "requests_publish",
                    target, topic)


def alerts_publish(spark: SparkSession, folder: str, target: str | None = None,
                   topic: str | None = None) -> DataFrame:
    """Alerts as JSON messages keyed by route key, written like offers."""
    return _publish(spark, publish.alert_messages(_alerts(spark, folder)), "alerts_publish",
                    target, topic)


def hot_route_alert_split(spark: SparkSession, folder: str, target: str | None = None,
                          topic: str | None = None, most_users: int = 100) -> DataFrame:
    """Alerts as messages of at most ``most_users`` users, so none grows with a route's audience.

    Returns the messages as a reader decodes them.
    """
    parts = audiences.alerts_in_parts(_offers(spark, folder), _subs(spark, folder), most_users)
    sent = _publish(spark, publish.part_messages(parts), "hot_route_alert_split", target, topic,
                    publish.PART_ROWS)
    value = F.from_json("value", f"users array<string>, flights array<{codec.FLIGHT_SCHEMA}>")
    return sent.withColumn("value", value).select(
        "msg_key", "window_start", "emit_ts", "part", "parts", "value.users", "value.flights")


def price_alerts_from_messages(spark: SparkSession, folder: str, target: str | None = None,
                               quarantine: bool = True) -> DataFrame:
    """The whole job from raw topic dumps to published alert messages.

    Both dumps are decoded and validated; invalid records are written to a
    quarantine folder (or fail the job when ``quarantine`` is off), valid
    ones become offers and subscriptions, and the alerts are published
    keyed by route key.
    """
    work = new_work_dir(spark, "price_alerts_from_messages")
    offers_c = _classified(spark, folder, "offer_messages", "flights")
    subs_c = _classified(spark, folder, "subscription_messages", "requests")
    if not quarantine:
        offers_c, subs_c = validation.fail_on_invalid(offers_c), validation.fail_on_invalid(subs_c)
    offers_c = validation.stage(spark, offers_c, f"{work}/staged/offers")
    subs_c = validation.stage(spark, subs_c, f"{work}/staged/requests")
    if quarantine:
        bad = validation.invalid_records(offers_c).unionByName(validation.invalid_records(subs_c))
        bad.write.mode("overwrite").partitionBy("topic").parquet(f"{work}/quarantine")
    # Copies of a record change no alert (sets and ticks are distinct), so the
    # replay reads the valid rows without removing copies first.
    offers = validation.valid_offers(offers_c, distinct=False)
    subs = validation.valid_requests(subs_c, distinct=False)
    alerts = alert_ops.price_alerts(offers, subs)
    return _publish(spark, publish.alert_messages(alerts), "price_alerts_from_messages",
                    target or f"{work}/alerts")
