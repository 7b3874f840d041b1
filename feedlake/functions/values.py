"""Column expressions for epochs, local times, counters and JSON text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlake.functions.text import trim_ws

CHINA_TZ = "Asia/Shanghai"
MS_THRESHOLD = 10 ** 12


# ---- epochs -------------------------------------------------------------

def epoch_seconds(col: Column) -> Column:
    """Epoch seconds from seconds or milliseconds (values above 10^12 are
    milliseconds, divided and rounded down)."""
    c = col.cast("bigint")
    return F.when(c > MS_THRESHOLD, F.floor(c / 1000)).otherwise(c).cast("bigint")


def epoch_to_timestamp(col: Column) -> Column:
    return F.timestamp_seconds(epoch_seconds(col))


def local_text(ts: Column, pattern: str, tz: str = CHINA_TZ) -> Column:
    """Render an instant as wall-clock text in ``tz``."""
    return F.date_format(F.from_utc_timestamp(ts, tz), pattern)


def ts_millis(ts: Column) -> Column:
    """Epoch milliseconds of a timestamp (audit columns)."""
    return F.unix_millis(ts)


# ---- parsed times -------------------------------------------------------

def parse_offset_time(col: Column) -> Column:
    """``EEE MMM dd HH:mm:ss Z yyyy`` (English names) to a timestamp, the
    numeric offset honoured. Spark cannot parse ``EEE``, so the weekday is
    cut off first; text that does not parse gives null."""
    rest = F.regexp_extract(col, r"^\s*[A-Za-z]{3}\s+(.*?)\s*$", 1)
    return F.try_to_timestamp(rest, F.lit("MMM dd HH:mm:ss Z yyyy"))


def china_offset_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss+08:00`` of an instant."""
    return F.concat(local_text(ts, "yyyy-MM-dd HH:mm:ss"), F.lit("+08:00"))


def parse_local_time(col: Column, tz: str = CHINA_TZ,
                     pattern: str = "yyyy-M-d H:mm") -> Column:
    """Local wall-clock text to epoch seconds; 0 when it does not parse."""
    local = F.try_to_timestamp(trim_ws(col), F.lit(pattern))
    return F.coalesce(F.unix_seconds(F.to_utc_timestamp(local, tz)), F.lit(0)).cast("bigint")


# ---- counters -----------------------------------------------------------

def first_digits(col: Column) -> Column:
    """First run of ASCII digits as a number, 0 when there is none.
    Units are ignored: ``1.2万`` gives 1."""
    digits = F.regexp_extract(col, r"[0-9]+", 0)
    return F.coalesce(digits.try_cast("bigint"), F.lit(0)).cast("bigint")


def compact_count(col: Column, missing: int | None = None) -> Column:
    """The first number of a counter with its unit: ``1.2万`` gives 12000,
    ``10+`` gives 10; ``missing`` when there is no ASCII digit."""
    pattern = r"([0-9]+(?:\.[0-9]+)?)(万|亿)?"
    unit = F.regexp_extract(col, pattern, 2)
    factor = F.when(unit == "万", 10_000).when(unit == "亿", 100_000_000).otherwise(1)
    number = F.regexp_extract(col, pattern, 1).try_cast("decimal(28,9)")
    return F.coalesce(F.floor(number * factor).try_cast("bigint"), F.lit(missing).cast("bigint"))


def strict_bigint(col: Column) -> Column:
    """Optional sign and ASCII digits only (after trimming), else null."""
    t = trim_ws(col)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint"))


# ---- JSON text ----------------------------------------------------------

def strip_bom_trim(col: Column) -> Column:
    """Remove a leading byte-order mark and surrounding white space."""
    return trim_ws(F.regexp_replace(col, "^﻿", ""))


def is_json_object(col: Column) -> Column:
    """True when the whole text is one JSON object (no trailing text).

    Wrapping the text in an array with a sentinel element makes any
    trailing, truncated or second value invalid, so one parse checks the
    whole text; the value is an object when its first non-blank character
    is an opening brace."""
    wrapped = F.json_array_length(F.concat(F.lit("["), col, F.lit(",0]")))
    return F.coalesce((wrapped == 2) & col.rlike(r"^[ \t\n\r]*\{"), F.lit(False))


def has_key(body: Column, key: str) -> Column:
    return F.coalesce(F.array_contains(F.json_object_keys(body), key), F.lit(False))
