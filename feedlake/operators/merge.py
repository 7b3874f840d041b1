"""Keeping stored tables current: keyed upserts with last-write-wins,
first-write-fixes-the-row, guarded inserts and field-level document patches.

Each upsert is one set-based plan: the batch is reduced to one write per key
with map-side combined ``max_by``/``min_by`` aggregates, then joined to the
target once. A supplied null overwrites (no per-column ``coalesce``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.operators import dy, xhs
from feedlake.sources.captures import audit_ms

POST_COLUMNS = ["post_id", "platform", "user_id", "nickname", "title", "desc", "create_time",
                "liked_count", "comment_count", "share_count", "ip_location", "note_url",
                "source_keyword", "add_ts", "last_modify_ts"]
DY_SUPPLIED = ["user_id", "nickname", "title", "desc", "create_time", "liked_count", "comment_count",
               "share_count", "ip_location", "source_keyword", "last_modify_ts"]
XHS_MUTABLE = ["liked_count", "comment_count", "share_count", "last_modify_ts"]


def dy_detail_writes(captures: DataFrame) -> DataFrame:
    """One write per dy detail capture, with the supplied post columns."""
    a = F.col("a")
    s = a["statistics"]
    return dy.detail_posts(captures).select(
        a["aweme_id"].alias("post_id"), "capture_id", audit_ms().alias("_at"),
        a["author"]["uid"].alias("user_id"), a["author"]["nickname"].alias("nickname"),
        a["desc"].alias("title"), a["desc"].alias("desc"),
        a["create_time"].try_cast("bigint").alias("create_time"),
        s["digg_count"].alias("liked_count"), s["comment_count"].alias("comment_count"),
        s["share_count"].alias("share_count"), a["ip_label"].alias("ip_location"),
        "source_keyword", audit_ms().alias("last_modify_ts")).where(F.col("post_id").isNotNull())


def upsert_rows(target: DataFrame, writes: DataFrame, supplied: list[str], key: str = "post_id",
                platform: str | None = None, keep_known: bool = False) -> DataFrame:
    """Last write (largest capture_id) wins for every supplied column,
    nulls included; other columns and ``add_ts`` stay. New keys become one
    row with ``add_ts`` from their first write.

    With ``keep_known``, a null in a write leaves the stored value, and a
    write older than the stored row's ``last_modify_ts`` changes nothing."""
    keys = [key] if isinstance(key, str) else list(key)
    per_key = writes.groupBy(*keys).agg(
        F.max_by(F.struct(*supplied), F.col("capture_id")).alias("_last"),
        F.min_by(F.col("_at"), F.col("capture_id")).alias("_first_at"))
    return _apply_writes(target, per_key, supplied, keys, platform, keep_known=keep_known)


def upsert_guarded(target: DataFrame, writes: DataFrame, supplied: list[str], key: str = "post_id",
                   platform: str | None = None) -> DataFrame:
    """Existing keys take every write; a new key is inserted at its first
    write with a non-empty title (earlier writes are ignored, later ones
    apply), so its values are the last write's and ``add_ts`` is the
    inserting write's. Keys never written with a title are not inserted."""
    titled = F.coalesce(F.col("title"), F.lit("")) != ""
    per_key = writes.groupBy(key).agg(
        F.max_by(F.struct(*supplied), F.col("capture_id")).alias("_last"),
        F.min_by(F.when(titled, F.col("_at")), F.when(titled, F.col("capture_id"))).alias("_first_at"))
    return _apply_writes(target, per_key, supplied, key, platform, insert_if=F.col("_first_at").isNotNull())


def _apply_writes(target: DataFrame, per_key: DataFrame, supplied: list[str], key: str,
                  platform: str | None, insert_if=None, keep_known: bool = False) -> DataFrame:
    """Join one write per key (``_last``, ``_first_at``) to the target:
    matched rows take the supplied columns, unmatched keys are inserted."""
    keys = [key] if isinstance(key, str) else list(key)
    t = target.join(per_key, keys, "left")
    applies = F.col("_last").isNotNull()
    if keep_known:
        applies &= F.coalesce(F.col("_last.last_modify_ts") >= F.col("last_modify_ts"), F.lit(True))
    cols = [F.when(applies, F.coalesce(f"_last.{c}", c) if keep_known else F.col(f"_last.{c}")).otherwise(F.col(c)).alias(c)
            if c in supplied else F.col(c) for c in target.columns]
    updated = t.select(*cols)
    new = per_key.join(target.select(*keys).distinct(), keys, "left_anti")
    if insert_if is not None:
        new = new.where(insert_if)
    types = dict(target.dtypes)
    new_cols = []
    for c in target.columns:
        if c in keys:
            new_cols.append(F.col(c))
        elif c in supplied:
            new_cols.append(F.col(f"_last.{c}").cast(types[c]).alias(c))
        elif c == "add_ts":
            new_cols.append(F.col("_first_at").alias("add_ts"))
        elif c == "platform" and platform:
            new_cols.append(F.lit(platform).alias("platform"))
        else:
            new_cols.append(F.lit(None).cast(types[c]).alias(c))
    return updated.unionByName(new.select(*new_cols))


def xhs_detail_writes(captures: DataFrame) -> DataFrame:
    n = F.col("n")
    ii = n["interact_info"]
    return xhs.note_cards(captures).select(
        n["note_id"].alias("post_id"), "capture_id", audit_ms().alias("_at"),
        n["user"]["user_id"].alias("user_id"), n["user"]["nickname"].alias("nickname"),
        xhs.title_or_desc(n["title"], n["desc"]).alias("title"), n["desc"].alias("desc"),
        n["time"].try_cast("bigint").alias("create_time"), n["ip_location"].alias("ip_location"),
        "source_keyword", ii["liked_count"].alias("liked_count"),
        ii["comment_count"].alias("comment_count"), ii["share_count"].alias("share_count"),
        audit_ms().alias("last_modify_ts")).where(F.col("post_id").isNotNull())


def upsert_columns(target: DataFrame, writes: DataFrame, mutable: list[str], key: str = "post_id",
                   platform: str | None = None) -> DataFrame:
    """The first write fixes a new row; later writes (and writes to keys
    already stored) change only the mutable columns."""
    fixed = [c for c in writes.columns if c not in mutable and c not in (key, "capture_id", "_at")]
    per_key = writes.groupBy(key).agg(
        F.min_by(F.struct(*fixed, "_at"), F.col("capture_id")).alias("_first"),
        F.max_by(F.struct(*mutable), F.col("capture_id")).alias("_last"))
    t = target.join(per_key, key, "left")
    cols = [F.when(F.col("_last").isNotNull(), F.col(f"_last.{c}")).otherwise(F.col(c)).alias(c)
            if c in mutable else F.col(c) for c in target.columns]
    updated = t.select(*cols)
    new = per_key.join(target.select(key).distinct(), key, "left_anti")
    types = dict(target.dtypes)
    new_cols = []
    for c in target.columns:
        if c == key:
            new_cols.append(F.col(key))
        elif c in mutable:
            new_cols.append(F.col(f"_last.{c}").cast(types[c]).alias(c))
        elif c in fixed:
            new_cols.append(F.col(f"_first.{c}").cast(types[c]).alias(c))
        elif c == "add_ts":
            new_cols.append(F.col("_first._at").alias("add_ts"))
        elif c == "platform" and platform:
            new_cols.append(F.lit(platform).alias("platform"))
        else:
            new_cols.append(F.lit(None).cast(types[c]).alias(c))
    return updated.unionByName(new.select(*new_cols))


def upsert_documents(documents: DataFrame, patches: DataFrame, key: str = "post_id") -> DataFrame:
    """Field-level patching: ``documents`` and ``patches`` are
    ``(key, fields map, order)``; absent fields stay, explicit nulls
    overwrite, new fields are added. Later ``order`` wins."""
    entries = documents.unionByName(patches).select(
        key, "order", F.explode_outer("fields").alias("field", "value"))
    per_field = (entries.where(F.col("field").isNotNull())
                 .groupBy(key, "field").agg(F.max_by("value", "order").alias("value")))
    keys = documents.select(key).unionByName(patches.select(key)).distinct()
    # A document has a bounded number of fields, so this group is small.
    merged = per_field.groupBy(key).agg(
        F.map_from_entries(F.collect_list(F.struct("field", "value"))).alias("fields"))
    return keys.join(merged, key, "left").select(
        key, F.coalesce(F.col("fields"), F.create_map().cast("map<string,string>")).alias("fields"))


def row_documents(rows: DataFrame, key: str, order: str) -> DataFrame:
    """Each row as a map of its non-null columns to text; the row with the
    largest ``order`` per key."""
    latest = rows.groupBy(key).agg(F.max_by(F.struct(*rows.columns), F.col(order)).alias("r")).select("r.*")
    m = F.create_map(*[x for c in rows.columns for x in (F.lit(c), F.col(c).cast("string"))])
    return latest.select(key, F.map_filter(m, lambda k, v: v.isNotNull()).alias("fields"),
                         F.struct(F.lit(0).alias("side"), F.lit(0).cast("bigint").alias("seq")).alias("order"))


def xhs_note_patches(captures: DataFrame) -> DataFrame:
    """Top-level members of each xhs detail's note card as text patches."""
    c = captures.transform(lambda d: xhs.note_cards(d))
    raw = F.try_element_at(F.from_json(F.col("body"), "data STRUCT<items: ARRAY<STRUCT<note_card: STRING>>>")
                           ["data"]["items"], F.lit(1))["note_card"]
    fields = F.from_json(raw, "MAP<STRING, STRING>")
    return c.select(F.col("n.note_id").alias("post_id"), fields.alias("fields"),
                    F.struct(F.lit(1).alias("side"), F.col("capture_id").alias("seq")).alias("order")) \
        .where(F.col("post_id").isNotNull())
