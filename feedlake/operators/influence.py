"""Influence of users in a follow graph (PageRank)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.session import stored

DAMPING = 0.85


def follow_influence(edges: DataFrame, fan: str = "fan_id", followed: str = "up_id", precision: float = 0.01) -> DataFrame:
    """``user_id``, ``followers`` and ``influence`` of every user at either
    end of a follow edge.

    Influence is the share of visits of a walk that follows a random edge with
    probability 0.85 and otherwise jumps to any user, as it always does from
    users who follow nobody. Steps are repeated until no value can be off by
    more than ``precision`` of itself. Edges with a null or empty end and those
    from a user to themselves don't count; a repeated edge counts once."""
    ends = [F.nullif(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((fan, "fan"), (followed, "followed"))]
    links = stored(edges.select(*ends).where("fan <> followed").distinct(), "follows")
    out = links.groupBy("fan").agg(F.count("*").alias("n")).withColumnRenamed("fan", "user_id")
    fans = links.groupBy("followed").agg(F.count("*").alias("followers")).withColumnRenamed("followed", "user_id")
    users = stored(out.join(fans, "user_id", "full").select("user_id", "n", F.coalesce("followers", F.lit(0)).alias("followers")), "users")
    size = users.count()
    if not size:
        return users.select("user_id", "followers", F.lit(0.0).alias("influence"))
    ranks, change, idle = users.withColumn("influence", F.lit(1.0 / size)), 1.0, None
    # The sum of all errors is at most the last change times 0.85 / 0.15, and
    # no value is under 0.15 / size.
    while change * DAMPING / (1 - DAMPING) > precision * (1 - DAMPING) / size:
        idle = ranks.where("n is null").agg(F.coalesce(F.sum("influence"), F.lit(0.0))).first()[0]
        given = (links.join(ranks.select(F.col("user_id").alias("fan"), (F.col("influence") / F.col("n")).alias("share")), "fan")
                 .groupBy("followed").agg(F.sum("share").alias("given")))
        new = (1 - DAMPING) / size + DAMPING * (F.coalesce("given", F.lit(0.0)) + idle / size)
        ranks = stored(ranks.join(given, F.col("user_id") == F.col("followed"), "left")
                       .select("user_id", "n", "followers", new.alias("influence"), F.abs(new - F.col("influence")).alias("change")), "influence")
        change = ranks.agg(F.sum("change")).first()[0]
    return ranks.select("user_id", "followers", "influence")
