"""Column expressions for comment text: cleaning, filler, adverts, markup.

All of these are built-in Spark expressions (chained ``regexp_replace`` and
``rlike``), so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.isspace() sees it: Java's White_Space
# property plus the information separators U+001C..U+001F.
WS = r"[\s\x{1C}-\x{1F}]"
U = "(?U)"

# Characters that end a mention besides white space and at-signs.
MENTION_STOPS = ",，。！？!?：:；;"
MENTION = U + r"[@＠]" + WS + r"*[^\s\x{1C}-\x{1F}@＠" + MENTION_STOPS + r"]+"
AT_SIGNS = r"[@＠]"
STICKER = r"\[[^\]\r\n]+\]"
# Emoji blocks removed by cleaning; U+200D (zero-width joiner) is kept.
EMOJI = r"[\x{1F1E6}-\x{1F1FF}\x{1F300}-\x{1F64F}\x{1F680}-\x{1FAFF}\x{2600}-\x{27BF}\x{FE0F}]"
WS_RUN = U + WS + "+"

BOT_MENTION = U + r"[@＠]" + WS + r"*豆包"

# Whole-text filler: runs of 1 or 6, "扣1", "已三连" and friends, with
# optional trailing white space and punctuation.
FILLER = (U + r"^(?:[1１]+|[6６]+|扣" + WS + r"*[1１一]|(?:(?:已|一键)" + WS
          + r"*三连|三连)[了啦]?)" + WS + r"*[!！。,.，~～…]*$")

# Advert rules in reporting order: (name, case-insensitive pattern).
AD_RULES = [
    ("contact_wechat", r"加" + WS + r"*[微v]|微信|vx|v" + WS + r"*[:：]"),
    ("contact_qq", r"qq|q群"),
    ("contact_link", r"https?://|www\.|链接|网址"),
    ("contact_private", r"私信|主页|进群|扫码|二维码"),
    ("conversion", r"下单|咨询|代理|返利|带货|资料领取|加群|联系我|加我"),
]


def trim_ws(col: Column) -> Column:
    """Trim Unicode white space (U+3000, tabs, ...) at both ends."""
    return F.regexp_replace(col, U + "^" + WS + "+|" + WS + "+$", "")


def clean_text(col: Column) -> Column:
    """The five cleaning steps, in order: mentions, remaining at-signs,
    bracket stickers, emoji, white-space collapse and trim. Null stays null."""
    out = F.regexp_replace(col, MENTION, "")
    out = F.regexp_replace(out, AT_SIGNS, "")
    out = F.regexp_replace(out, STICKER, "")
    out = F.regexp_replace(out, EMOJI, "")
    out = F.regexp_replace(out, WS_RUN, " ")
    return F.trim(out)


def mentions_bot(col: Column) -> Column:
    """True when the raw text addresses the assistant by at-mention."""
    return F.coalesce(col.rlike(BOT_MENTION), F.lit(False))


def is_filler(clean: Column) -> Column:
    """True when cleaned text is nothing but filler."""
    return F.coalesce(trim_ws(clean).rlike(FILLER), F.lit(False))


def ad_hits(col: Column) -> Column:
    """``|``-joined names of the advert rules whose signals occur."""
    text = F.coalesce(col, F.lit(""))
    parts = [F.when(text.rlike("(?iU)" + pattern), F.lit(name))
             for name, pattern in AD_RULES]
    return F.concat_ws("|", *parts)


def is_advert(col: Column) -> Column:
    """True when any contact rule hits; conversion alone does not flag."""
    text = F.coalesce(col, F.lit(""))
    pattern = "|".join(p for name, p in AD_RULES if name.startswith("contact_"))
    return text.rlike("(?iU)" + pattern)


def html_to_text(col: Column) -> Column:
    """Drop lower-case script and style blocks, then every tag, then trim.
    Entities are left as they are."""
    out = F.regexp_replace(col, r"(?s)<script[^>]*>.*?</script>", "")
    out = F.regexp_replace(out, r"(?s)<style[^>]*>.*?</style>", "")
    out = F.regexp_replace(out, r"<[^>]+>", "")
    return trim_ws(out)


def strip_inline_tags(col: Column) -> Column:
    """Remove tags that do not span a line; entities stay."""
    return F.regexp_replace(col, r"(?d)<.*?>", "")


def log_level(line: Column) -> Column:
    """Level of a crawl log line, first match wins, any case: error (ERROR
    or FAILED), warning (WARN), success (SUCCESS, 完成 or 成功), debug
    (DEBUG), else info."""
    u = F.upper(line)
    return (F.when(u.contains("ERROR") | u.contains("FAILED"), "error")
            .when(u.contains("WARN"), "warning")
            .when(u.contains("SUCCESS") | line.contains("完成") | line.contains("成功"), "success")
            .when(u.contains("DEBUG"), "debug")
            .otherwise("info"))
