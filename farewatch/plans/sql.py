"""Reference SQL (DuckDB dialect) stating what some jobs return.

The tables are registered as views under their own names.  Tests compare the
Spark jobs with these statements on small folders.
"""

def sorted_flights(list_expr: str) -> str:
    """DuckDB expression sorting a list of flight structs ascending with nulls
    first, also for null fields inside a flight."""
    key = ", ".join(f"'{n}0': f.{n} IS NOT NULL, '{n}': f.{n}"
                    for n in ["airline", "src", "dest", "date", "price"])
    return (f"list_transform(list_sort(list_transform({list_expr}, "
            f"lambda f: {{'k': {{{key}}}, 'f': f}})), lambda x: x.f)")


# Route key, window start (60 s) and commit tick end (10 s) of every offer.
_KEYED_OFFERS = """
  SELECT src || '::' || dest || '::' || strftime(date, '%Y-%m-%d') AS route_key,
         to_timestamp((epoch_us(ts) // 60000000) * 60) AS window_start,
         to_timestamp((epoch_us(arrival_ts) // 10000000) * 10 + 10) AS emit_ts,
         {'airline': airline, 'src': src, 'dest': dest, 'date': date, 'price': price} AS flight
  FROM offers
"""

# Alerts of the replay: one row per route key, window and tick with an
# offer, when the key had a subscriber before the tick ended.
_SORTED_WINDOW_FLIGHTS = sorted_flights("list(DISTINCT o.flight)")

PRICE_ALERTS = f"""
WITH o AS ({_KEYED_OFFERS}),
u AS (SELECT DISTINCT route_key, window_start, emit_ts FROM o),
f AS (SELECT u.route_key, u.window_start, u.emit_ts,
             {_SORTED_WINDOW_FLIGHTS} AS flights
      FROM u JOIN o ON o.route_key = u.route_key AND o.window_start = u.window_start
                   AND o.emit_ts <= u.emit_ts
      GROUP BY ALL),
s AS (SELECT src || '::' || dest || '::' || strftime(date, '%Y-%m-%d') AS route_key,
             user AS u, min(arrival_ts) AS first_arrival
      FROM subscriptions GROUP BY ALL),
a AS (SELECT f.route_key, f.window_start, f.emit_ts,
             list_sort(list(s.u), 'ASC', 'NULLS FIRST') AS users, any_value(f.flights) AS flights
      FROM f JOIN s ON s.route_key = f.route_key AND s.first_arrival < f.emit_ts
      GROUP BY ALL)
SELECT route_key, window_start, emit_ts, users, flights FROM a
"""

# Distinct offers per route key and 60-second window.
FLIGHTS_BY_WINDOW = f"""
WITH o AS ({_KEYED_OFFERS}), c AS (SELECT DISTINCT offer_id,
  src || '::' || dest || '::' || strftime(date, '%Y-%m-%d') AS route_key,
  to_timestamp((epoch_us(ts) // 60000000) * 60) AS window_start FROM offers)
SELECT o.route_key, o.window_start, o.window_start + INTERVAL 60 SECOND AS window_end,
       {_SORTED_WINDOW_FLIGHTS} AS flights,
       (SELECT count(*) FROM c WHERE c.route_key = o.route_key
          AND c.window_start = o.window_start) AS offer_count
FROM o GROUP BY o.route_key, o.window_start
"""

# Distinct users per route key; a null user is one member.
SUBSCRIBERS_BY_ROUTE = """
WITH p AS (SELECT DISTINCT src || '::' || dest || '::' || strftime(date, '%Y-%m-%d') AS route_key,
                  user AS u FROM subscriptions)
SELECT route_key, list_sort(list(u), 'ASC', 'NULLS FIRST') AS users, count(*) AS user_count
FROM p GROUP BY route_key
"""

# Copies of a log position removed from the offer dump.
MESSAGE_DEDUP = """
SELECT DISTINCT topic_partition, msg_offset, msg_key, value, msg_ts, received_ts
FROM offer_messages
"""

# Offset ranges, gaps and copies per topic partition.
PARTITION_OFFSETS = """
WITH m AS (SELECT 'flights' AS topic, * FROM offer_messages
           UNION ALL SELECT 'requests', * FROM subscription_messages
           UNION ALL SELECT 'alerts', * FROM alert_messages)
SELECT topic, topic_partition, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(DISTINCT msg_offset) AS records,
       max(msg_offset) - min(msg_offset) + 1 - count(DISTINCT msg_offset) AS missing,
       count(*) - count(DISTINCT msg_offset) AS copies, max(received_ts) AS max_received_ts
FROM m GROUP BY topic, topic_partition
"""

# Subscriber growth per hour of arrival.
SUBSCRIBER_GROWTH = """
WITH s AS (SELECT DISTINCT subscription_id, user AS u, arrival_ts,
             src || '::' || dest || '::' || strftime(date, '%Y-%m-%d') AS route_key
           FROM subscriptions),
h AS (SELECT to_timestamp((epoch_us(arrival_ts) // 3600000000) * 3600) AS hour_start,
             count(*) AS subscriptions FROM s GROUP BY 1),
p AS (SELECT route_key, u, min(arrival_ts) AS first FROM s GROUP BY ALL),
n AS (SELECT to_timestamp((epoch_us(first) // 3600000000) * 3600) AS hour_start,
             count(*) AS new_pairs FROM p GROUP BY 1)
SELECT h.hour_start, h.subscriptions, coalesce(n.new_pairs, 0) AS new_pairs,
       sum(coalesce(n.new_pairs, 0)) OVER (ORDER BY h.hour_start) AS total_pairs
FROM h LEFT JOIN n USING (hour_start)
"""


_RK = "src || '::' || dest || '::' || strftime(date, '%Y-%m-%d')"
_FLIGHT = "{'airline': airline, 'src': src, 'dest': dest, 'date': date, 'price': price}"
_HOUR = "to_timestamp((epoch_us({c}) // 3600000000) * 3600)"

# Coalesced window updates: one row per route key, window and commit tick
# with an offer; flights are the window's offers that arrived before the tick ended.
_UPDATES = f"""
o AS ({_KEYED_OFFERS}),
u AS (SELECT DISTINCT route_key, window_start, emit_ts FROM o),
f AS (SELECT u.route_key, u.window_start, u.emit_ts, {_SORTED_WINDOW_FLIGHTS} AS flights
      FROM u JOIN o ON o.route_key = u.route_key AND o.window_start = u.window_start
                   AND o.emit_ts <= u.emit_ts
      GROUP BY ALL)
"""

_PAIRS = f"""
s AS (SELECT {_RK} AS route_key, user AS u, min(arrival_ts) AS first_arrival
      FROM subscriptions GROUP BY ALL)
"""

FLIGHT_UPDATES_COALESCED = f"WITH {_UPDATES} SELECT * FROM f"

WINDOW_KEY_DROP = f"WITH {_UPDATES} SELECT route_key AS key, window_start, emit_ts, flights FROM f"

DROPPED_UPDATES = f"""
WITH {_UPDATES}, {_PAIRS}
SELECT route_key, window_start, emit_ts, len(flights) AS flight_count FROM f
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.route_key = f.route_key
                  AND s.first_arrival < f.emit_ts)
"""

ROUTE_KEY = f"""
SELECT DISTINCT 'offer' AS kind, offer_id AS id, {_RK} AS route_key FROM offers
UNION ALL
SELECT DISTINCT 'subscription', subscription_id, {_RK} FROM subscriptions
"""

REQUESTS_BY_ROUTE = f"""
SELECT DISTINCT subscription_id, {_RK} AS route_key, user, arrival_ts FROM subscriptions
"""

FLIGHTS_BY_ROUTE = f"""
SELECT DISTINCT offer_id, {_RK} AS route_key, airline, price, ts, arrival_ts FROM offers
"""

ALERT_ASSEMBLE = f"""
WITH o AS ({_KEYED_OFFERS}),
w AS (SELECT route_key, window_start, {_SORTED_WINDOW_FLIGHTS} AS flights FROM o GROUP BY ALL),
p AS (SELECT DISTINCT {_RK} AS route_key, user AS u FROM subscriptions),
r AS (SELECT route_key, list_sort(list(u), 'ASC', 'NULLS FIRST') AS users FROM p GROUP BY ALL)
SELECT w.route_key, w.window_start, r.users, w.flights FROM w JOIN r USING (route_key)
"""

SUBSCRIBERS_AS_OF = f"""
WITH p AS (SELECT DISTINCT {_RK} AS route_key, user AS u FROM subscriptions
           WHERE arrival_ts < TIMESTAMPTZ '2025-06-02 12:00:00+00')
SELECT route_key, list_sort(list(u), 'ASC', 'NULLS FIRST') AS users, count(*) AS user_count
FROM p GROUP BY route_key
"""

SUBSCRIBERS_LIVE = f"WITH {_PAIRS} SELECT route_key, u AS user, first_arrival FROM s"

SUBSCRIBERS_MERGE = f"""
WITH d AS (SELECT DISTINCT subscription_id, {_RK} AS route_key, user AS u, arrival_ts
           FROM subscriptions)
SELECT route_key, u AS user, min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival,
       count(*) AS requests
FROM d GROUP BY ALL
"""

# Status of every distinct offer against the one-day retention.
_STATUS = f"""
d AS (SELECT DISTINCT * FROM offers),
k AS (SELECT *, {_RK} AS route_key,
             to_timestamp((epoch_us(ts) // 60000000) * 60) AS window_start,
             (epoch_us(arrival_ts) // 10000000) * 10000000 AS tick FROM d),
t AS (SELECT tick, max(epoch_us(ts)) AS m FROM k GROUP BY tick),
c AS (SELECT tick, max(m) OVER (ORDER BY tick ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
             AS st FROM t),
st AS (SELECT k.*, CASE WHEN st IS NULL THEN 'on_time'
            WHEN epoch_us(window_start) + 60000000 <= st - 86400000000 THEN 'expired'
            WHEN epoch_us(window_start) + 60000000 <= st THEN 'late'
            ELSE 'on_time' END AS status
       FROM k JOIN c USING (tick))
"""

LATE_FLIGHTS = f"WITH {_STATUS} SELECT offer_id, route_key, window_start, status FROM st"

LATE_OFFER_REPORT = f"""
WITH {_STATUS}
SELECT {_HOUR.format(c="arrival_ts")} AS hour_start, status, count(*) AS offers
FROM st GROUP BY ALL
"""

FLIGHT_WINDOWS_LIVE = f"""
WITH {_STATUS},
o AS (SELECT route_key, window_start, {_FLIGHT} AS flight FROM st WHERE status <> 'expired')
SELECT route_key, window_start, {_SORTED_WINDOW_FLIGHTS} AS flights FROM o GROUP BY ALL
"""

PRICE_ALERTS_RETAINED = PRICE_ALERTS.replace(
    "WITH o AS (", f"WITH {_STATUS}, kept AS (SELECT * EXCLUDE (route_key, window_start, tick, "
    f"status) FROM st WHERE status <> 'expired'), o AS (", 1).replace(
    "FROM offers\n", "FROM kept\n", 1)

_ALERTS = f"alerts AS ({PRICE_ALERTS})"

USER_NOTIFICATIONS = f"""
WITH {_ALERTS}
SELECT unnest(users) AS user, route_key, window_start, emit_ts, len(flights) AS flight_count
FROM alerts
"""

NOTIFICATIONS_PER_USER = f"""
WITH {_ALERTS}, n AS (SELECT unnest(users) AS u, route_key, emit_ts FROM alerts)
SELECT u AS user, count(*) AS alerts, count(DISTINCT route_key) AS routes,
       min(emit_ts) AS first_emit, max(emit_ts) AS last_emit
FROM n GROUP BY u
"""

USER_DIGEST = f"""
WITH {_ALERTS}, n AS (SELECT unnest(users) AS u, flights, emit_ts FROM alerts),
told AS (
    SELECT u, flight, min(emit_ts) AS t FROM (SELECT u, emit_ts, unnest(flights) AS flight FROM n) GROUP BY u, flight
)
SELECT u AS user, {_HOUR.format(c="t")} AS hour_start, {sorted_flights("list(flight)")} AS flights
FROM told GROUP BY u, hour_start
"""

ALERT_VOLUME_BY_ROUTE = f"""
WITH {_ALERTS}
SELECT route_key, count(*) AS alerts, count(DISTINCT window_start) AS windows,
       sum(len(users)) AS notifications, max(len(users)) AS max_users,
       max(len(flights)) AS max_flights
FROM alerts GROUP BY route_key
"""

TOP_ROUTES_BY_NOTIFICATIONS = f"""
WITH {_ALERTS},
r AS (SELECT route_key, sum(len(users)) AS notifications, count(*) AS alerts
      FROM alerts GROUP BY route_key)
SELECT CAST(row_number() OVER (ORDER BY notifications DESC, route_key ASC) AS INTEGER) AS rank,
       route_key, notifications, alerts
FROM r ORDER BY notifications DESC, route_key ASC LIMIT 20
"""

ALERTS_UPSERT = f"""
WITH {_ALERTS}
SELECT route_key, window_start, max(emit_ts) AS emit_ts,
       arg_max(users, emit_ts) AS users, arg_max(flights, emit_ts) AS flights
FROM alerts GROUP BY route_key, window_start
"""

ROUTE_DEMAND = f"""
WITH o AS (SELECT {_RK} AS route_key, count(DISTINCT offer_id) AS offers,
                  count(DISTINCT epoch_us(ts) // 60000000) AS windows
           FROM offers GROUP BY 1),
p AS (SELECT DISTINCT {_RK} AS route_key, user AS u FROM subscriptions),
s AS (SELECT route_key, count(*) AS subscribers FROM p GROUP BY 1)
SELECT coalesce(o.route_key, s.route_key) AS route_key, coalesce(offers, 0) AS offers,
       coalesce(windows, 0) AS windows, coalesce(subscribers, 0) AS subscribers,
       coalesce(offers, 0) > 0 AND coalesce(subscribers, 0) > 0 AS matched
FROM o FULL JOIN s ON o.route_key = s.route_key
"""

SUBSCRIBER_UPDATES = f"""
WITH d AS (SELECT DISTINCT subscription_id, {_RK} AS route_key, user AS u, arrival_ts
           FROM subscriptions)
SELECT a.subscription_id, a.route_key,
       list_sort(list(DISTINCT b.u), 'ASC', 'NULLS FIRST') AS users
FROM d a JOIN d b ON a.route_key = b.route_key
  AND (b.arrival_ts < a.arrival_ts OR (b.arrival_ts = a.arrival_ts
                                       AND b.subscription_id <= a.subscription_id))
GROUP BY a.subscription_id, a.route_key
"""

_PER_OFFER = f"""
d AS (SELECT DISTINCT offer_id, {_RK} AS route_key,
             to_timestamp((epoch_us(ts) // 60000000) * 60) AS window_start,
             arrival_ts, {_FLIGHT} AS flight FROM offers),
po AS (SELECT a.offer_id, a.route_key, a.window_start, a.arrival_ts,
              {sorted_flights("list(DISTINCT b.flight)")} AS flights
       FROM d a JOIN d b ON a.route_key = b.route_key AND a.window_start = b.window_start
         AND (b.arrival_ts < a.arrival_ts OR (b.arrival_ts = a.arrival_ts
                                              AND b.offer_id <= a.offer_id))
       GROUP BY ALL)
"""

FLIGHT_UPDATES = f"WITH {_PER_OFFER} SELECT offer_id, route_key, window_start, flights FROM po"

FLIGHTS_JOIN_SUBSCRIBERS = f"""
WITH {_PER_OFFER}, {_PAIRS}
SELECT po.offer_id, po.route_key, po.window_start,
       list_sort(list(s.u), 'ASC', 'NULLS FIRST') AS users, any_value(po.flights) AS flights
FROM po JOIN s ON s.route_key = po.route_key AND s.first_arrival < po.arrival_ts
GROUP BY po.offer_id, po.route_key, po.window_start
"""

UPDATES_OBSERVE = f"""
WITH {_UPDATES}, {_ALERTS},
r AS (SELECT to_timestamp((epoch_us(arrival_ts) // 10000000) * 10 + 10) AS emit_ts,
             count(*) AS request_records FROM subscriptions GROUP BY 1),
fl AS (SELECT to_timestamp((epoch_us(arrival_ts) // 10000000) * 10 + 10) AS emit_ts,
              count(*) AS flight_records FROM offers GROUP BY 1),
up AS (SELECT emit_ts, count(*) AS updates FROM f GROUP BY 1),
al AS (SELECT emit_ts, count(*) AS alerts FROM alerts GROUP BY 1),
ticks AS (SELECT emit_ts FROM r UNION SELECT emit_ts FROM fl)
SELECT ticks.emit_ts, coalesce(request_records, 0) AS request_records,
       coalesce(flight_records, 0) AS flight_records, coalesce(updates, 0) AS updates,
       coalesce(alerts, 0) AS alerts
FROM ticks LEFT JOIN r USING (emit_ts) LEFT JOIN fl USING (emit_ts)
     LEFT JOIN up USING (emit_ts) LEFT JOIN al USING (emit_ts)
"""

MESSAGE_LAG = """
WITH m AS (SELECT DISTINCT 'flights' AS topic, topic_partition, msg_offset, msg_ts, received_ts
           FROM offer_messages
           UNION SELECT DISTINCT 'requests', topic_partition, msg_offset, msg_ts, received_ts
           FROM subscription_messages
           UNION SELECT DISTINCT 'alerts', topic_partition, msg_offset, msg_ts, received_ts
           FROM alert_messages),
l AS (SELECT topic, to_timestamp((epoch_us(received_ts) // 3600000000) * 3600) AS hour_start,
             (epoch_us(received_ts) - epoch_us(msg_ts)) / 1e6 AS lag FROM m)
SELECT topic, hour_start, count(*) AS records, count(*) FILTER (WHERE lag > 90) AS late_90s,
       count(*) FILTER (WHERE lag >= 86400) AS late_1d, count(*) FILTER (WHERE lag < 0) AS ahead,
       max(lag) AS max_lag_s
FROM l GROUP BY ALL
"""

INGEST_FROM_OFFSET = """
WITH m AS (SELECT DISTINCT * FROM offer_messages),
s AS (SELECT topic_partition, min(msg_offset) AS start_offset FROM m
      WHERE received_ts >= TIMESTAMPTZ '2025-06-02 12:00:00+00' GROUP BY 1)
SELECT m.topic_partition, m.msg_offset, msg_key, value, msg_ts, received_ts
FROM m JOIN s ON m.topic_partition = s.topic_partition AND m.msg_offset >= s.start_offset
"""


# Every distinct record of both input topics with its decoded fields and its
# reason (null when valid).  DuckDB's JSON reader also accepts trailing commas,
# NaN and repeated keys, which the job rejects; on inputs without those, both
# classify every record alike.
_CLASSIFIED = """
m AS (SELECT DISTINCT 'flights' AS topic, * FROM offer_messages
      UNION SELECT DISTINCT 'requests', * FROM subscription_messages),
p AS (SELECT *, coalesce(try(json_type(value)) = 'OBJECT', false) AS obj FROM m),
t AS (SELECT *,
   try(json_type(value, '$.src')) AS src_t, try(json_type(value, '$.dest')) AS dest_t,
   try(json_type(value, '$.date')) AS date_t, try(json_type(value, '$.airline')) AS airline_t,
   try(json_type(value, '$.price')) AS price_t, try(json_type(value, '$.user')) AS user_t,
   try(json_extract_string(value, '$.src')) AS src_s,
   try(json_extract_string(value, '$.dest')) AS dest_s,
   try(json_extract_string(value, '$.date')) AS date_s,
   try(json_extract_string(value, '$.airline')) AS airline_s,
   try(json_extract_string(value, '$.price')) AS price_s,
   try(json_extract_string(value, '$.user')) AS user_s
   FROM p),
r AS (SELECT *, CASE
  WHEN value IS NULL THEN 'null_value'
  WHEN NOT obj THEN 'malformed'
  WHEN topic = 'flights' AND coalesce(airline_t, 'NULL') NOT IN ('NULL', 'VARCHAR') THEN 'malformed'
  WHEN topic = 'requests' AND coalesce(user_t, 'NULL') NOT IN ('NULL', 'VARCHAR') THEN 'malformed'
  WHEN topic = 'flights' AND coalesce(price_t, 'NULL') NOT IN ('NULL', 'UBIGINT', 'BIGINT')
    THEN 'malformed'
  WHEN topic = 'flights' AND price_t IN ('UBIGINT', 'BIGINT')
    AND TRY_CAST(price_s AS HUGEINT) NOT BETWEEN -2147483648 AND 2147483647 THEN 'malformed'
  WHEN coalesce(date_t, 'NULL') NOT IN ('NULL', 'VARCHAR') THEN 'malformed'
  WHEN date_t = 'VARCHAR' AND (NOT regexp_full_match(date_s, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                               OR try_strptime(date_s, '%Y-%m-%d') IS NULL) THEN 'malformed'
  WHEN coalesce(src_t, 'NULL') <> 'NULL'
    AND (src_t <> 'VARCHAR' OR src_s NOT IN (SELECT city_code FROM cities)) THEN 'unknown_enum'
  WHEN coalesce(dest_t, 'NULL') <> 'NULL'
    AND (dest_t <> 'VARCHAR' OR dest_s NOT IN (SELECT city_code FROM cities)) THEN 'unknown_enum'
  WHEN topic = 'flights' AND airline_t = 'VARCHAR'
    AND airline_s NOT IN (SELECT airline_code FROM airlines) THEN 'unknown_enum'
  WHEN coalesce(src_t, 'NULL') = 'NULL' OR coalesce(dest_t, 'NULL') = 'NULL'
    OR coalesce(date_t, 'NULL') = 'NULL' THEN 'missing_key_field'
  END AS reason FROM t)
"""

RECORDS_VALIDATE = f"""
WITH {_CLASSIFIED}
SELECT topic, topic_partition, msg_offset, msg_key, value, reason FROM r WHERE reason IS NOT NULL
"""

QUARANTINE_SUMMARY = f"""
WITH {_CLASSIFIED}
SELECT topic, reason, {_HOUR.format(c="received_ts")} AS hour_start, count(*) AS records
FROM r WHERE reason IS NOT NULL GROUP BY ALL
"""

FLIGHTS_INGEST = f"""
WITH {_CLASSIFIED}
SELECT topic_partition, msg_offset, airline_s AS airline, src_s AS src, dest_s AS dest,
       CAST(date_s AS DATE) AS date, CAST(price_s AS INTEGER) AS price, msg_ts AS ts,
       received_ts AS arrival_ts
FROM r WHERE topic = 'flights' AND reason IS NULL
"""

REQUESTS_INGEST = f"""
WITH {_CLASSIFIED}
SELECT topic_partition, msg_offset, user_s AS user, src_s AS src, dest_s AS dest,
       CAST(date_s AS DATE) AS date, msg_ts AS ts, received_ts AS arrival_ts
FROM r WHERE topic = 'requests' AND reason IS NULL
"""

UNKNOWN_CODES = f"""
WITH {_CLASSIFIED},
c AS (SELECT topic, 'src' AS field, src_s AS code FROM r WHERE obj AND src_t = 'VARCHAR'
      UNION ALL SELECT topic, 'dest', dest_s FROM r WHERE obj AND dest_t = 'VARCHAR'
      UNION ALL SELECT topic, 'airline', airline_s FROM r
      WHERE obj AND topic = 'flights' AND airline_t = 'VARCHAR')
SELECT topic, field, code, count(*) AS records FROM c
WHERE (field = 'airline' AND code NOT IN (SELECT airline_code FROM airlines))
   OR (field <> 'airline' AND code NOT IN (SELECT city_code FROM cities))
GROUP BY ALL
"""


# Valid archived alerts, each position once, users and flights made distinct
# and sorted with nulls first.
_FLIGHT_ELEMENT_OK = """(json_type(f) = 'OBJECT'
  AND coalesce(json_type(f, '$.airline'), 'NULL') IN ('NULL', 'VARCHAR')
  AND coalesce(json_type(f, '$.src'), 'NULL') IN ('NULL', 'VARCHAR')
  AND coalesce(json_type(f, '$.dest'), 'NULL') IN ('NULL', 'VARCHAR')
  AND (coalesce(json_type(f, '$.date'), 'NULL') = 'NULL' OR (json_type(f, '$.date') = 'VARCHAR'
       AND regexp_full_match(json_extract_string(f, '$.date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       AND try_strptime(json_extract_string(f, '$.date'), '%Y-%m-%d') IS NOT NULL))
  AND (coalesce(json_type(f, '$.price'), 'NULL') = 'NULL'
       OR (json_type(f, '$.price') IN ('UBIGINT', 'BIGINT') AND TRY_CAST(json_extract_string(
           f, '$.price') AS HUGEINT) BETWEEN -2147483648 AND 2147483647)))"""

_ARCHIVE = f"""
m AS (SELECT DISTINCT * FROM alert_messages),
p AS (SELECT *, coalesce(try(json_type(value)) = 'OBJECT', false) AS obj FROM m),
j AS (SELECT *, try(json_extract(value, '$.users[*]')) AS us,
             try(json_extract(value, '$.flights[*]')) AS fs
      FROM p WHERE obj AND try(json_type(value, '$.users')) = 'ARRAY'
                   AND try(json_type(value, '$.flights')) = 'ARRAY'),
v AS (SELECT * FROM j
      WHERE coalesce(list_bool_and(list_transform(us, lambda x: json_type(x) IN ('VARCHAR', 'NULL'))),
                     true)
        AND coalesce(list_bool_and(list_transform(fs, lambda f: {_FLIGHT_ELEMENT_OK})), true)),
d AS (SELECT topic_partition, msg_offset, msg_key AS route_key, msg_ts AS emit_ts,
             list_transform(us, lambda x: json_extract_string(x, '$')) AS ul,
             list_transform(fs, lambda f: {{'airline': json_extract_string(f, '$.airline'),
                'src': json_extract_string(f, '$.src'), 'dest': json_extract_string(f, '$.dest'),
                'date': CAST(json_extract_string(f, '$.date') AS DATE),
                'price': CAST(json_extract_string(f, '$.price') AS INTEGER)}}) AS fl
      FROM v),
archive AS (SELECT topic_partition, msg_offset, route_key, emit_ts,
      CASE WHEN len(list_filter(ul, lambda x: x IS NULL)) > 0
           THEN list_prepend(NULL, list_sort(list_distinct(ul)))
           ELSE list_sort(list_distinct(ul)) END AS users,
      {sorted_flights("list_distinct(fl)")} AS flights
      FROM d)
"""

ALERTS_INGEST = f"WITH {_ARCHIVE} SELECT * FROM archive"

ALERT_HISTORY_BY_USER = f"""
WITH {_ARCHIVE}, n AS (SELECT unnest(users) AS u, route_key, emit_ts FROM archive)
SELECT u AS user, count(*) AS alerts, count(DISTINCT route_key) AS routes,
       min(emit_ts) AS first_emit, max(emit_ts) AS last_emit
FROM n GROUP BY u
"""

ALERT_ARCHIVE_SUMMARY = f"""
WITH {_ARCHIVE},
a AS (SELECT route_key, count(*) AS alerts, max(len(users)) AS max_users,
             min(emit_ts) AS first_emit, max(emit_ts) AS last_emit FROM archive GROUP BY 1),
f AS (SELECT route_key, count(DISTINCT fl) AS distinct_flights
      FROM (SELECT route_key, unnest(flights) AS fl FROM archive) GROUP BY 1)
SELECT a.route_key, alerts, max_users, coalesce(distinct_flights, 0) AS distinct_flights,
       first_emit, last_emit
FROM a LEFT JOIN f USING (route_key)
"""

FLIGHTS_PUBLISH = """
SELECT DISTINCT offer_id, airline AS msg_key,
       to_json({'airline': airline, 'src': src, 'dest': dest, 'date': date, 'price': price})::VARCHAR
       AS value
FROM offers
"""

REQUESTS_PUBLISH = """
SELECT DISTINCT subscription_id, user AS msg_key,
       to_json({'user': user, 'src': src, 'dest': dest, 'date': date})::VARCHAR AS value
FROM subscriptions
"""

ALERTS_PUBLISH = f"""
WITH {_ALERTS}
SELECT route_key AS msg_key, window_start, emit_ts,
       to_json({{'users': users, 'flights': flights}})::VARCHAR AS value
FROM alerts
"""

ALERTS_OUTBOX = f"""
WITH {_ALERTS}
SELECT route_key AS msg_key, window_start, emit_ts,
       row_number() OVER (PARTITION BY route_key ORDER BY emit_ts, window_start) AS message_no,
       to_json({{'users': users, 'flights': flights}})::VARCHAR AS value
FROM alerts
"""

HOT_ROUTE_ALERT_SPLIT = f"""
WITH {_ALERTS}, p AS (SELECT *, ((len(users) + 99) // 100)::INTEGER AS parts FROM alerts),
n AS (SELECT *, unnest(range(1, parts + 1))::INTEGER AS part FROM p)
SELECT route_key AS msg_key, window_start, emit_ts, part, parts,
       users[(part - 1) * 100 + 1 : part * 100] AS users, flights
FROM n
"""


# The whole job from dumps: valid messages become offers and subscriptions,
# whose alerts are published keyed by route key.
PRICE_ALERTS_FROM_MESSAGES = f"""
WITH {_CLASSIFIED},
offers AS (SELECT airline_s AS airline, src_s AS src, dest_s AS dest, CAST(date_s AS DATE) AS date,
                  CAST(price_s AS INTEGER) AS price, msg_ts AS ts, received_ts AS arrival_ts
           FROM r WHERE topic = 'flights' AND reason IS NULL),
subscriptions AS (SELECT user_s AS user, src_s AS src, dest_s AS dest,
                         CAST(date_s AS DATE) AS date, msg_ts AS ts, received_ts AS arrival_ts
                  FROM r WHERE topic = 'requests' AND reason IS NULL),
{_ALERTS}
SELECT route_key AS msg_key, window_start, emit_ts,
       to_json({{'users': users, 'flights': flights}})::VARCHAR AS value
FROM alerts
"""

# The same from the first start on: each partition of both topics is read from the
# first record received then, and expired offers are dropped.
ALERTS_FROM_FIRST_START = f"""
WITH {_CLASSIFIED},
starts AS (SELECT topic, topic_partition, min(msg_offset) AS start_offset FROM m
           WHERE received_ts >= TIMESTAMPTZ '2025-06-02 12:00:00+00' GROUP BY ALL),
v AS (SELECT r.* FROM r JOIN starts USING (topic, topic_partition)
      WHERE msg_offset >= start_offset AND reason IS NULL),
offers AS (SELECT airline_s AS airline, src_s AS src, dest_s AS dest, CAST(date_s AS DATE) AS date,
                  CAST(price_s AS INTEGER) AS price, msg_ts AS ts, received_ts AS arrival_ts
           FROM v WHERE topic = 'flights'),
subscriptions AS (SELECT user_s AS user, src_s AS src, dest_s AS dest,
                         CAST(date_s AS DATE) AS date, msg_ts AS ts, received_ts AS arrival_ts
                  FROM v WHERE topic = 'requests')
SELECT * FROM ({PRICE_ALERTS_RETAINED})
"""

# Records valid by the first code lists, or else by the revised ones.
_RECLASSIFIED = _CLASSIFIED.replace("FROM cities)", "FROM cities_revised)").replace(
    "FROM airlines)", "FROM airlines_revised)")
QUARANTINE_REPLAY = f"""
SELECT topic, topic_partition, msg_offset, CASE WHEN topic = 'flights' THEN airline_s END AS airline,
       CASE WHEN topic = 'requests' THEN user_s END AS user, src_s AS src, dest_s AS dest,
       CAST(date_s AS DATE) AS date, CASE WHEN topic = 'flights' THEN CAST(price_s AS INTEGER) END AS price,
       msg_ts AS ts, received_ts AS arrival_ts, o.reason IS NOT NULL AS replayed
FROM (WITH {_CLASSIFIED} SELECT * FROM r) o
JOIN (WITH {_RECLASSIFIED} SELECT topic, topic_partition, msg_offset, reason AS later FROM r) n
USING (topic, topic_partition, msg_offset)
WHERE o.reason IS NULL OR n.later IS NULL
"""

# The subscriber, window and alert tables together, one row per store and key.
STORE_COMPACTION = f"""
SELECT 'subscribers' AS store, * FROM ({SUBSCRIBERS_LIVE})
UNION ALL BY NAME SELECT 'windows' AS store, * FROM ({FLIGHT_WINDOWS_LIVE})
UNION ALL BY NAME SELECT 'alerts' AS store, * FROM ({ALERTS_UPSERT})
"""

# Latest price per route key and airline, and whether no airline's is lower.
CURRENT_FARES = f"""
WITH c AS (SELECT {_RK} AS route_key, airline, min(price) AS lowest_price,
                  max({{'t': ts, 'a': arrival_ts, 'i': offer_id, 'p': price}}) AS o
           FROM offers WHERE price IS NOT NULL GROUP BY ALL)
SELECT route_key, airline, o.p AS price, o.t AS offer_ts, lowest_price,
       o.p = min(o.p) OVER (PARTITION BY route_key) AS cheapest FROM c
"""

# Up to five unwatched routes per user, by pairs of a watched route and another user who watches both.
ROUTE_SUGGESTIONS = """
WITH w AS (SELECT DISTINCT user AS u, src, dest FROM subscriptions WHERE user IS NOT NULL),
c AS (SELECT a.u, o.src, o.dest, count(*) AS score
      FROM w a JOIN w b ON b.src = a.src AND b.dest = a.dest AND b.u != a.u JOIN w o ON o.u = b.u
      WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.u = a.u AND w.src = o.src AND w.dest = o.dest)
      GROUP BY ALL)
SELECT u AS user, row_number() OVER (PARTITION BY u ORDER BY score DESC, src, dest) AS rank, src, dest, score
FROM c QUALIFY rank <= 5
"""

# Periods of equal price per route key and airline; the last is open.
FARE_HISTORY = f"""
WITH p AS (SELECT {_RK} AS route_key, airline, ts,
                  max({{'a': arrival_ts, 'i': offer_id, 'p': price}}).p AS price
           FROM offers WHERE price IS NOT NULL GROUP BY ALL),
c AS (SELECT *, lag(price) OVER (PARTITION BY route_key, airline ORDER BY ts) AS before FROM p)
SELECT route_key, airline, ts AS valid_from,
       lead(ts) OVER (PARTITION BY route_key, airline ORDER BY ts) AS valid_to, price
FROM c WHERE before IS DISTINCT FROM price
"""

# Price of each airline on a subscriber's route when they first subscribed.
SUBSCRIPTION_WELCOME = f"""
WITH {_PAIRS}, c AS (
  SELECT s.route_key, s.u, s.first_arrival, o.airline,
         max({{'t': o.ts, 'a': o.arrival_ts, 'i': o.offer_id, 'p': o.price}}).p AS price
  FROM s JOIN (SELECT *, {_RK} AS route_key FROM offers WHERE price IS NOT NULL) o
    ON o.route_key = s.route_key AND o.arrival_ts < s.first_arrival GROUP BY ALL)
SELECT route_key, u AS user, first_arrival AS subscribed_at,
       list({{'airline': airline, 'price': price}} ORDER BY airline NULLS FIRST) AS fares
FROM c GROUP BY ALL
"""

# Offers below all earlier prices of their route key, with earlier subscribers.
FARE_DROP_ALERTS = f"""
WITH {_PAIRS}, d AS (SELECT DISTINCT offer_id, {_RK} AS route_key, airline, price, arrival_ts
                     FROM offers WHERE price IS NOT NULL),
p AS (SELECT *, min(price) OVER (PARTITION BY route_key ORDER BY arrival_ts, offer_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_low FROM d)
SELECT offer_id, p.route_key, airline, price, previous_low, arrival_ts,
       list_sort(list(s.u), 'ASC', 'NULLS FIRST') AS users
FROM p JOIN s ON s.route_key = p.route_key AND s.first_arrival < p.arrival_ts
WHERE price < previous_low GROUP BY ALL
"""

# Delay from arrival to the earliest alert of the offer's window that left later.
ALERT_DELIVERY_LAG = f"""
WITH {_ALERTS}, d AS (SELECT DISTINCT offer_id, {_RK} AS route_key, arrival_ts,
                             to_timestamp((epoch_us(ts) // 60000000) * 60) AS window_start FROM offers),
p AS (SELECT offer_id, d.route_key, arrival_ts, min(epoch_us(emit_ts) - epoch_us(arrival_ts)) AS delay
      FROM d JOIN alerts a ON a.route_key = d.route_key AND a.window_start = d.window_start
                          AND a.emit_ts > d.arrival_ts GROUP BY ALL)
SELECT route_key, {_HOUR.format(c="arrival_ts")} AS hour_start, count(*) AS offers,
       sum(delay) / count(*) / 1e6 AS avg_delay_s, quantile_disc(delay, 0.95) / 1e6 AS p95_delay_s,
       max(delay) / 1e6 AS max_delay_s
FROM p GROUP BY ALL
"""
