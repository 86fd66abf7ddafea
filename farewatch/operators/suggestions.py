"""Further routes for subscribers, from what others who share a route with them watch."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def route_suggestions(subscriptions: DataFrame, most: int = 5) -> DataFrame:
    """Up to ``most`` routes for each user that they don't watch yet, best first.

    ``score`` counts, over the routes that the user watches, the others who watch
    both that route and the suggested one.  Users are counted per pair of routes
    first; that table grows with the number of routes, not of users, and goes to
    every task.  So a user's scores are added up and ranked where the user is, and
    never shuffled.  Users without a name are left out.
    """
    named = subscriptions.where("user IS NOT NULL")
    # Numbers follow the order of the routes, so that they also settle ties.
    routes = named.select("src", "dest").distinct().withColumn(
        "route", F.row_number().over(Window.orderBy("src", "dest")))
    tasks = int(subscriptions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    watched = (named.select("user", "src", "dest").distinct().join(F.broadcast(routes), ["src", "dest"])
               .select("user", "route").repartition(tasks, "user"))
    pairs = (watched.join(watched.withColumnRenamed("route", "other"), "user").where("route <= other")
             .groupBy("route", "other").agg(F.count(F.lit(1)).alias("n")))
    both = F.array(F.struct("route", "other", "n"), F.struct(F.col("other").alias("route"), F.col("route").alias("other"), "n"))
    shared = (pairs.select(F.explode(both).alias("p")).groupBy(F.col("p.route").alias("route"))
              .agg(F.collect_list(F.struct("p.other", "p.n")).alias("others")))
    # A route is paired with itself too, which marks those that the user watches.
    scores = (watched.join(F.broadcast(shared), "route").select("user", "route", F.inline("others"))
              .groupBy("user", "other").agg(F.sum("n").alias("score"), F.max(F.expr("route = other")).alias("watches"))
              .where("not watches"))
    best = Window.partitionBy("user").orderBy(F.desc("score"), "other")
    found = scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    return (found.join(F.broadcast(routes), F.col("other") == F.col("route"))
            .select("user", "rank", "src", "dest", "score"))
