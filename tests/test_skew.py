"""Hot keys split across tasks give the same rows as a plain join."""

from pyspark.sql import functions as F

from farewatch.operators import alerts as alert_ops
from farewatch.operators import offers as offer_ops
from farewatch.operators import subscribers as sub_ops
from farewatch.operators.skew import MOST_SPLITS, hot_keys, lookup_join, row_counts
from farewatch.sources.tables import read_table
from tests.helpers import norm


def test_lookup_join_equals_plain_join(spark):
    rows = spark.range(1000).select((F.col("id") % 3).alias("k"), F.col("id").alias("v"))
    # Key 0 is made hot by adding many extra rows; key 7 has no catalog row.
    rows = rows.unionByName(spark.range(5000).select(F.lit(0).cast("bigint").alias("k"),
                                                     (F.col("id") + 10_000).alias("v")))
    rows = rows.unionByName(spark.createDataFrame([(7, -1)], "k BIGINT, v BIGINT"))
    catalog = spark.createDataFrame([(0, "zero"), (1, "one"), (2, "two")], "k BIGINT, name STRING")
    width = F.length("name")
    assert hot_keys(row_counts(rows, ["k"]), catalog, ["k"], width, 100).where(
        "k = 0").first()._splits > 1
    for how in ["inner", "left"]:
        plain = sorted(map(tuple, rows.join(catalog, ["k"], how).collect()), key=str)
        salted = sorted(map(tuple, lookup_join(rows, catalog, ["k"], ["v"], width, None, how,
                                               100).collect()), key=str)
        assert salted == plain


def test_copies_of_a_catalog_row_are_bounded(spark):
    counts = spark.createDataFrame([(0, 10_000_000)], "k INT, _rows BIGINT")
    catalog = spark.createDataFrame([(0, 1_000_000)], "k INT, width INT")
    assert hot_keys(counts, catalog, ["k"], F.col("width"), 1000).first()._splits == MOST_SPLITS


def test_lookup_reads_rows_beside_their_catalog_entry(spark):
    rows = spark.createDataFrame([(0, 1), (0, 2)], "k INT, v INT")
    catalog = spark.createDataFrame([(0, "zero")], "k INT, name STRING")
    joined = lookup_join(rows, catalog, ["k"], ["v"], F.length("name"))
    # The outermost join is the lookup itself; small tables would otherwise be hashed.
    plan = joined._jdf.queryExecution().sparkPlan().toString()
    assert next(line for line in plan.splitlines() if "Join" in line).lstrip(" +-:").startswith("SortMergeJoin")


def test_alerts_with_small_splits_equal_default(spark, root):
    folder = f"{root}/sf0.001"
    offers, subs = read_table(spark, folder, "offers"), read_table(spark, folder, "subscriptions")
    keyed = offer_ops.key_offers(offers)
    updates = offer_ops.coalesced_updates(keyed)
    catalog = sub_ops.subscriber_catalog(sub_ops.subscriber_pairs(subs))
    default = alert_ops.attach_users(updates, catalog, F.col("emit_ts"))
    split = alert_ops.attach_users(updates, catalog, F.col("emit_ts"), entries_per_split=50)
    assert hot_keys(row_counts(updates, ["route_key"]), catalog, ["route_key"],
                    F.size("user_catalog"), 50).count() > 0
    assert sorted(map(norm, default.collect())) == sorted(map(norm, split.collect()))


def test_split_per_offer_and_subscriber_lookups_equal_default(spark, root, monkeypatch):
    from farewatch.operators import skew
    folder = f"{root}/sf0.001"
    offers, subs = read_table(spark, folder, "offers"), read_table(spark, folder, "subscriptions")
    default_offers = sorted(map(norm, alert_ops.flights_join_subscribers(offers, subs).collect()))
    default_subs = sorted(map(norm, sub_ops.subscriber_updates(subs).collect()))
    default_alerts = sorted(map(norm, alert_ops.price_alerts(offers, subs).collect()))
    default_final = sorted(map(norm, alert_ops.alert_assemble(offers, subs).collect()))
    # Tiny buckets force every lookup to split its keys.
    monkeypatch.setattr(skew, "DEFAULT_ENTRIES_PER_SPLIT", 20)
    keyed = offer_ops.key_offers(offers)
    assert skew.hot_keys(alert_ops.update_counts(keyed), sub_ops.subscriber_catalog(
        sub_ops.subscriber_pairs(subs)), ["route_key"], F.size("user_catalog"), 20).count() > 0
    assert sorted(map(norm, alert_ops.flights_join_subscribers(offers, subs).collect())) == \
        default_offers
    assert sorted(map(norm, sub_ops.subscriber_updates(subs).collect())) == default_subs
    assert sorted(map(norm, alert_ops.price_alerts(offers, subs).collect())) == default_alerts
    assert sorted(map(norm, alert_ops.alert_assemble(offers, subs).collect())) == default_final
