"""Jobs over the stored comment table: cleaning, location, adverts, reports.

Each job takes a session and the folder holding the tables and returns a
DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions.text import clean_text
from feedlake.operators import curate
from feedlake.sources.tables import Tables


def _comments(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).comment_store


def drop_bot_mentions(spark: SparkSession, root: str) -> DataFrame:
    c = _comments(spark, root).select("comment_id", "platform", "post_id", "content")
    return curate.drop_bot_mentions(c)


def normalize_text(spark: SparkSession, root: str) -> DataFrame:
    c = _comments(spark, root)
    return c.select("comment_id", "platform", "content", clean_text(F.col("content")).alias("clean"))


def drop_empty_text(spark: SparkSession, root: str) -> DataFrame:
    c = curate.with_clean(_comments(spark, root))
    return curate.drop_empty_text(c).select("comment_id", "platform", "clean")


def drop_filler(spark: SparkSession, root: str) -> DataFrame:
    c = curate.drop_empty_text(curate.with_clean(_comments(spark, root)))
    return curate.drop_filler(c).select("comment_id", "platform", "clean")


def split_by_location(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    c = t.comment_store.select("comment_id", "platform", "ip_location")
    return curate.split_by_location(c, t.region_map)


def attach_region(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    c = t.comment_store.select("comment_id", "platform", "ip_location")
    return curate.attach_region(c, t.region_map)


def tag_ads(spark: SparkSession, root: str) -> DataFrame:
    c = _comments(spark, root).select("comment_id", "platform", "content")
    return curate.tag_ads(c)


def dedupe_content(spark: SparkSession, root: str) -> DataFrame:
    return curate.dedupe_content(_comments(spark, root)).select(
        "platform", "post_id", "content", "comment_id", "add_ts")


def clean_report(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return curate.clean_report(t.comment_store, t.region_map)


def region_distribution(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return curate.region_distribution(t.comment_store, t.region_map)


def ad_report(spark: SparkSession, root: str) -> DataFrame:
    return curate.ad_report(_comments(spark, root))


def top_ad_signals(spark: SparkSession, root: str) -> DataFrame:
    return curate.top_ad_signals(_comments(spark, root), k=20)


def write_report(report: DataFrame, path: str) -> None:
    """Write a one-row report as a single JSON document."""
    report.coalesce(1).write.mode("overwrite").option("ignoreNullFields", "false").json(path)


# ---- DuckDB statements of the same results (used by the tests) -------------
# Unicode white space spelled out for RE2, which reads \s as ASCII only.
_WS_CHARS = (r"\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
             r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}")
_WS = f"[{_WS_CHARS}]"
_EMOJI = r"[\x{1F1E6}-\x{1F1FF}\x{1F300}-\x{1F64F}\x{1F680}-\x{1FAFF}\x{2600}-\x{27BF}\x{FE0F}]"


def _sql_trim(col: str) -> str:
    return f"regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g')"


def _sql_clean(col: str) -> str:
    s = f"regexp_replace({col}, '[@＠]{_WS}*[^{_WS_CHARS}@＠,，。！？!?：:；;]+', '', 'g')"
    s = f"regexp_replace({s}, '[@＠]', '', 'g')"
    s = f"regexp_replace({s}, '\\[[^\\]\\r\\n]+\\]', '', 'g')"
    s = f"regexp_replace({s}, '{_EMOJI}', '', 'g')"
    return f"trim(regexp_replace({s}, '{_WS}+', ' ', 'g'))"


def _sql_bot(col: str) -> str:
    return f"coalesce(regexp_matches({col}, '[@＠]{_WS}*豆包'), false)"


def _sql_filler(clean: str) -> str:
    body = (f"(?:[1１]+|[6６]+|扣{_WS}*[1１一]|(?:(?:已|一键){_WS}*三连|三连)[了啦]?)"
            f"{_WS}*[!！。,.，~～…]*")
    return f"coalesce(regexp_full_match({_sql_trim(clean)}, '{body}'), false)"


_SQL_AD_RULES = [
    ("contact_wechat", f"加{_WS}*[微v]|微信|vx|v{_WS}*[:：]"),
    ("contact_qq", "qq|q群"),
    ("contact_link", r"https?://|www\.|链接|网址"),
    ("contact_private", "私信|主页|进群|扫码|二维码"),
    ("conversion", "下单|咨询|代理|返利|带货|资料领取|加群|联系我|加我"),
]


def _sql_ad_hits(col: str) -> str:
    parts = [f"CASE WHEN regexp_matches(coalesce({col}, ''), '(?i)(?:{p})') THEN '{n}' END"
             for n, p in _SQL_AD_RULES]
    return f"concat_ws('|', {', '.join(parts)})"


def _sql_is_ad(col: str) -> str:
    pattern = "|".join(p for n, p in _SQL_AD_RULES if n.startswith("contact_"))
    return f"regexp_matches(coalesce({col}, ''), '(?i)(?:{pattern})')"


NORMALIZE_TEXT_SQL = f"SELECT comment_id, platform, content, {_sql_clean('content')} AS clean FROM comment_store"

DROP_BOT_MENTIONS_SQL = (f"SELECT comment_id, platform, post_id, content FROM comment_store "
                         f"WHERE NOT {_sql_bot('content')}")

DROP_EMPTY_TEXT_SQL = (f"SELECT comment_id, platform, clean FROM ({NORMALIZE_TEXT_SQL}) "
                       f"WHERE clean IS NOT NULL AND clean <> ''")

DROP_FILLER_SQL = f"SELECT * FROM ({DROP_EMPTY_TEXT_SQL}) WHERE NOT {_sql_filler('clean')}"

_LOCATED = (f"SELECT c.*, {_sql_trim('c.ip_location')} AS loc, r.region AS found FROM comment_store c "
            f"LEFT JOIN region_map r ON r.location = {_sql_trim('c.ip_location')}")

SPLIT_BY_LOCATION_SQL = (f"SELECT comment_id, platform, ip_location, "
                         f"CASE WHEN found IS NOT NULL THEN 'kept' ELSE 'other' END AS side, "
                         f"coalesce(loc = 'IP未知', false) AS unknown FROM ({_LOCATED})")

ATTACH_REGION_SQL = (f"SELECT comment_id, platform, ip_location, coalesce(found, '') AS region "
                     f"FROM ({_LOCATED})")

TAG_ADS_SQL = (f"SELECT comment_id, platform, content, {_sql_is_ad('content')} AS is_ad_promo, "
               f"{_sql_ad_hits('content')} AS ad_hit_keywords FROM comment_store")

DEDUPE_CONTENT_SQL = ("SELECT platform, post_id, content, comment_id, add_ts FROM ("
                      "SELECT *, row_number() OVER (PARTITION BY platform, post_id, content "
                      "ORDER BY add_ts, comment_id) AS rn FROM comment_store) WHERE rn = 1")

_OUTCOMES = (f"SELECT *, CASE WHEN {_sql_bot('content')} THEN 'bot' "
             f"WHEN clean IS NULL OR clean = '' THEN 'empty' "
             f"WHEN {_sql_filler('clean')} THEN 'filler' "
             f"WHEN found IS NOT NULL THEN 'kept' ELSE 'other' END AS outcome "
             f"FROM (SELECT *, {_sql_clean('content')} AS clean FROM ({_LOCATED}))")

CLEAN_REPORT_SQL = ("SELECT count(*) AS total, count(*) FILTER (outcome = 'bot') AS bot, "
                    "count(*) FILTER (outcome = 'empty') AS empty, count(*) FILTER (outcome = 'filler') AS filler, "
                    "count(*) FILTER (outcome = 'kept') AS kept, count(*) FILTER (outcome = 'other') AS other, "
                    "count(*) FILTER (outcome <> 'bot' AND content IS NOT NULL AND content <> clean) AS changed, "
                    "count(*) FILTER (outcome = 'other' AND loc = 'IP未知') AS unknown_ip "
                    f"FROM ({_OUTCOMES})")

REGION_DISTRIBUTION_SQL = (f"SELECT found AS region, count(*) AS comments FROM ({_OUTCOMES}) "
                           f"WHERE outcome = 'kept' GROUP BY found")

AD_REPORT_SQL = (f"SELECT sum(n) AS before, sum(n) - count(*) AS removed, count(*) AS after, "
                 f"count(*) FILTER ({_sql_is_ad('content')}) AS flagged FROM ("
                 f"SELECT platform, post_id, content, count(*) AS n FROM comment_store "
                 f"GROUP BY platform, post_id, content)")

TOP_AD_SIGNALS_SQL = ("SELECT CAST(row_number() OVER (ORDER BY rows DESC, ad_hit_keywords) AS INTEGER) AS rank, "
                      "ad_hit_keywords, rows FROM (SELECT ad_hit_keywords, count(*) AS rows FROM "
                      f"({TAG_ADS_SQL}) WHERE is_ad_promo GROUP BY ad_hit_keywords) "
                      "ORDER BY rows DESC, ad_hit_keywords LIMIT 20")
