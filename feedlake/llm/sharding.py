"""Shards of equal row counts that keep linked documents together.

Balanced label propagation: documents start spread evenly; in each round a
document wishes to be in the shard where most of its group is. Wishes are
granted only as far as as many documents go the other way, either by wish or
because they have no links and don't care. Shard sizes thus never change,
while fewer and fewer groups are cut."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.rows import named, stored
from feedlake.operators.common import ordinal

#: Blocks in which rows are numbered, so that no task sorts a whole shard.
BLOCKS = 1024
INDIFFERENT = -1


def numbered(rows: DataFrame, partition: list[str], name: str) -> DataFrame:
    """Number the rows of each partition from 0, without gaps."""
    block = F.pmod(F.xxhash64("id", "text_crc32", F.lit(name)), F.lit(BLOCKS))
    # ordinal() starts at 1.
    return ordinal(rows, ["id", "text_crc32"], [block], name, partition).withColumn(name, F.col(name) - 1)


def exchanges(flows: dict[tuple[int, int], int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Moves that leave all shard sizes as they are, from the number of
    documents by (shard, wished shard).

    Each move is (shard, wish, first, end, to): of the documents of a shard
    with one wish, numbered from 0, those from ``first`` up to ``end`` go to
    ``to``."""
    moves = []
    for j in range(shards):
        back = {i: flows.get((j, i), 0) for i in range(shards)}
        excess = {i: max(0, flows.get((i, j), 0) - back[i]) for i in range(shards) if i != j}
        free, asked, used = flows.get((j, INDIFFERENT), 0), sum(excess.values()), 0
        for i, more in excess.items():
            swapped = min(flows.get((i, j), 0), back[i])
            filled = more * min(free, asked) // asked if asked else 0
            if swapped + filled:
                moves.append((i, j, 0, swapped + filled, j))
            if filled:
                moves.append((j, INDIFFERENT, used, used + filled, i))
                used += filled
    return moves


def assign_shards(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shards: int = 8,
                  max_rounds: int = 6) -> DataFrame:
    """One row per input row: ``id``, ``size`` (UTF-8 bytes of the text plus
    1), ``text_crc32``, ``shard`` and ``slot``, its place in the shard.

    Row counts of shards differ by one at most. Documents with equal texts
    are linked; a group larger than a shard is spread over as few as there is
    room for. A null text has no bytes and forms a group with other null
    texts. Repeated rows are placed one by one; an empty table gives no
    rows."""
    spark = docs.sparkSession
    raw = F.encode(F.coalesce(named(text_col), F.lit("")), "UTF-8")
    rows = docs.select(named(id_col).alias("id"), (F.length(raw) + 1).cast("long").alias("size"),
                       F.crc32(raw).alias("text_crc32"), F.xxhash64(named(text_col)).alias("group"))
    start = numbered(rows, [], "start").withColumn("shard", (F.col("start") % shards).cast("int")).drop("start")
    linked = rows.groupBy("group").count().where("count > 1").select("group", F.lit(True).alias("linked"))
    state = stored(start.join(linked, "group", "left"), "shards")
    for _ in range(max_rounds):
        counts = state.where("linked").groupBy("group", "shard").count()
        # Shards that hold equally many of a group are chosen evenly.
        wishes = counts.groupBy("group").agg(
            F.max_by("shard", F.struct("count", F.xxhash64("group", "shard"))).alias("wish"))
        wishing = state.join(wishes, "group", "left").withColumn("wish", F.coalesce("wish", F.lit(INDIFFERENT)))
        flows = {(r.shard, r.wish): r["count"] for r in wishing.groupBy("shard", "wish").count().collect()}
        moves = exchanges(flows, shards)
        if not moves:
            break
        table = F.broadcast(spark.createDataFrame(moves, "shard int, wish int, first long, end long, to int"))
        ranked = numbered(wishing, ["shard", "wish"], "rank").alias("r")
        moved = ranked.join(table.alias("m"), (F.col("r.shard") == F.col("m.shard")) & (F.col("r.wish") == F.col("m.wish"))
                            & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("end")), "left")
        state = stored(moved.select("id", "size", "text_crc32", "group", "linked",
                                    F.coalesce("to", "r.shard").alias("shard")), "shards")
    return numbered(state.select("id", "size", "text_crc32", "shard"), ["shard"], "slot")
