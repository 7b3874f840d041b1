"""Pseudonyms for personal data that keep its format.

Card numbers, telephone numbers, social security numbers, IPv4 addresses,
dates and the local parts of e-mail addresses are found, validated, and
permuted with a key among the values of their own format (a Feistel network
over their digits and letters). Equal values get equal pseudonyms in all
documents, different values different ones. A pseudonym passes the same
validation as its original: card numbers have a right check digit, dates
exist. Everything here is a Spark expression."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.llm.rows import named

ROUNDS = 8
EMAIL = r"[A-Za-z0-9][A-Za-z0-9._%+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"
DATE = r"(?:1[5-9]|20)\d{2}[-/.]\d{1,2}[-/.]\d{1,2}|\d{1,2}[-/.]\d{1,2}[-/.](?:1[5-9]|20)\d{2}"
SSN = r"\d{3}-\d{2}-\d{4}"
ADDRESS = r"\d{1,3}(?:\.\d{1,3}){3}"
PHONE = r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4}"
CARD = r"\d(?:[ -]?\d){12,18}"
#: Of patterns that begin at one place, the first that matches counts.
ANY = rf"{EMAIL}|(?<![\w.+-])(?:{SSN}|{DATE}|{ADDRESS}|{PHONE}|{CARD})(?![\w-]|\.\d)"


def _is(value: Column, pattern: str) -> Column:
    return value.rlike(f"^(?:{pattern})$")


def characters(text: Column) -> Column:
    return F.filter(F.split(text, ""), lambda c: c != "")


def permuted(symbols: Column, sizes: Column, key: str, tweak: Column) -> Column:
    """Permute an array of numbers, each below the one in ``sizes``.

    In each round one half is shifted by amounts that depend on the other
    half, the key and the tweak; shifting back undoes it, so no two arrays
    become one."""
    half = F.floor(F.size(symbols) / 2).cast("int")

    def turn(state: Column, i: Column) -> Column:
        first = i % 2 == 0
        fixed = F.when(first, F.slice(state, half + 1, F.size(state) - half)).otherwise(F.slice(state, F.lit(1), half))
        seed = F.concat_ws("|", F.lit(key), tweak, i.cast("string"), F.array_join(fixed.cast("array<string>"), ","))
        return F.transform(state, lambda x, j: F.when(
            (j < half) == first,
            F.pmod(x + F.conv(F.substring(F.sha2(F.concat_ws("#", seed, j.cast("string")), 256), 1, 12), 16, 10).cast("long"),
                   F.greatest(F.get(sizes, j), F.lit(1)).cast("long"))).otherwise(x))

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), symbols.cast("array<bigint>"), turn)


def permuted_text(text: Column, key: str, tweak: Column) -> Column:
    """``text`` with its digits and ASCII letters permuted, each within its
    kind; letters count as lower case and keep their case."""
    chars = characters(text)
    code = lambda c: F.ascii(F.lower(c))
    digit, letter = (lambda c: c.rlike("^[0-9]$")), (lambda c: c.rlike("^[A-Za-z]$"))
    symbols = F.transform(chars, lambda c: F.when(digit(c), code(c) - 48).when(letter(c), code(c) - 97).otherwise(F.lit(0)))
    sizes = F.transform(chars, lambda c: F.when(digit(c), F.lit(10)).when(letter(c), F.lit(26)).otherwise(F.lit(1)))
    return F.array_join(F.zip_with(chars, permuted(symbols, sizes, key, tweak), lambda c, x: (
        F.when(digit(c), x.cast("string")).when(c.rlike("^[a-z]$"), F.char(x + 97)).when(c.rlike("^[A-Z]$"), F.char(x + 65)).otherwise(c))), "")


def digits_of(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def in_layout(digits: Column, layout: Column) -> Column:
    """``digits`` set in place of the digits of ``layout``."""
    places = F.transform(characters(layout), lambda c, i: F.struct(c.alias("c"), F.length(digits_of(F.substring(layout, F.lit(1), i + 1))).alias("n")))
    return F.array_join(F.transform(places, lambda p: F.when(p["c"].rlike(r"^\d$"), F.substring(digits, p["n"], F.lit(1))).otherwise(p["c"])), "")


def luhn_sum(digits: Column) -> Column:
    """Sum by which card numbers are checked: from the right, every second
    digit counts double, less 9 where that is over 9."""
    def term(d: Column, i: Column) -> Column:
        d = d.cast("int")
        return F.when(i % 2 == 0, d).otherwise(d * 2 - F.when(d > 4, F.lit(9)).otherwise(F.lit(0)))

    return F.aggregate(F.transform(characters(F.reverse(digits)), term), F.lit(0), lambda a, b: a + b)


def card(value: Column, key: str) -> Column:
    """Permute all digits but the last, which becomes the right check digit."""
    digits = digits_of(value)
    body = permuted_text(F.substring(digits, F.lit(1), F.length(digits) - 1), key, F.lit("card"))
    check = F.pmod(-luhn_sum(F.concat(body, F.lit("0"))), F.lit(10))
    valid = F.pmod(luhn_sum(digits), F.lit(10)) == 0
    return F.when(valid, in_layout(F.concat(body, check.cast("string")), value))


def telephone(value: Column, key: str) -> Column:
    """North American numbers keep the country code and begin area and
    exchange codes with 2 to 9; others keep their first two digits."""
    digits = digits_of(value)
    american = ((F.length(digits) == 11) & value.startswith("+1")) | ((F.length(digits) == 10) & ~value.startswith("+"))
    national = F.substring(digits, F.length(digits) - 9, F.lit(10))
    low = F.array(*[F.lit(2 if i in (0, 3) else 0) for i in range(10)])
    sizes = F.array(*[F.lit(8 if i in (0, 3) else 10) for i in range(10)])
    symbols = F.zip_with(characters(national), low, lambda c, x: c.cast("int") - x)
    mixed = F.array_join(F.zip_with(permuted(symbols, sizes, key, F.lit("phone")), low, lambda x, y: (x + y).cast("string")), "")
    known = american & national.rlike(r"^[2-9]\d\d[2-9]")
    kept = F.substring(digits, F.lit(1), F.length(digits) - 10)
    other = F.concat(F.substring(digits, 1, 2), permuted_text(F.substring(digits, F.lit(3), F.length(digits)), key, F.substring(digits, 1, 2)))
    long_enough = F.length(digits).between(8, 15)
    return F.when(known, in_layout(F.concat(kept, mixed), value)).when(long_enough, in_layout(other, value))


def social_security(value: Column, key: str) -> Column:
    """Areas 001 to 899 but 666, groups 01 to 99, serials 0001 to 9999."""
    area, group, serial = (F.split_part(value, F.lit("-"), F.lit(i)).cast("int") for i in (1, 2, 3))
    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    symbols = F.array(area - F.when(area > 666, F.lit(2)).otherwise(F.lit(1)), group - 1, serial - 1)
    mixed = permuted(symbols, F.array(F.lit(898), F.lit(99), F.lit(9999)), key, F.lit("ssn"))
    new_area = F.get(mixed, F.lit(0)) + 1
    return F.when(valid, F.format_string("%03d-%02d-%04d", new_area + F.when(new_area >= 666, F.lit(1)).otherwise(F.lit(0)),
                                         F.get(mixed, F.lit(1)) + 1, F.get(mixed, F.lit(2)) + 1))


def address(value: Column, key: str) -> Column:
    parts = F.split(value, r"\.").cast("array<int>")
    mixed = permuted(parts, F.array(*[F.lit(256)] * 4), key, F.lit("ipv4"))
    return F.when(F.array_max(parts) < 256, F.array_join(mixed.cast("array<string>"), "."))


def date(value: Column, key: str) -> Column:
    """Dates are permuted within their century, which has 36,524 days, or
    36,525 where its first year is a leap year. Dates with the year last have
    the day first with dots, else the month, if there is such a month."""
    parts = F.split(value, "[-/.]")
    number = lambda i: F.get(parts, F.lit(i)).cast("int")
    year_first = value.rlike(r"^\d{4}")
    day_first = value.contains(".") | (number(0) > 12)
    order = [F.when(year_first, number(0)).otherwise(number(2)),
             F.when(year_first, number(1)).when(day_first, number(1)).otherwise(number(0)),
             F.when(year_first, number(2)).when(day_first, number(0)).otherwise(number(1))]
    day = F.try_to_date(F.format_string("%04d-%02d-%02d", *order), "yyyy-MM-dd")
    century = F.floor(order[0] / 100).cast("int")
    start = F.make_date(century * 100, F.lit(1), F.lit(1))
    long_one = century % 4 == 0
    rows, width = F.when(long_one, F.lit(75)).otherwise(F.lit(92)), F.when(long_one, F.lit(487)).otherwise(F.lit(397))
    index = F.datediff(day, start)
    mixed = permuted(F.array(F.floor(index / width).cast("int"), index % width), F.array(rows, width), key, century.cast("string"))
    new = F.date_add(start, (F.get(mixed, F.lit(0)) * width + F.get(mixed, F.lit(1))).cast("int"))
    text = F.date_format(new, "yyyyMMdd")
    y, m, d = F.substring(text, 1, 4), F.substring(text, 5, 2), F.substring(text, 7, 2)
    mark = F.regexp_extract(value, r"\d([-/.])\d", 1)
    written = (F.when(year_first, F.concat_ws("-", y, m, d)).when(day_first, F.concat_ws("-", d, m, y)).otherwise(F.concat_ws("-", m, d, y)))
    return F.when(day.isNotNull(), F.regexp_replace(written, "-", mark))


def email(value: Column, key: str) -> Column:
    local, domain = F.split_part(value, F.lit("@"), F.lit(1)), F.split_part(value, F.lit("@"), F.lit(2))
    return F.concat(permuted_text(local, key, F.lower(domain)), F.lit("@"), domain)


KINDS = [(EMAIL, email), (SSN, social_security), (DATE, date), (ADDRESS, address), (CARD, card), (PHONE, telephone)]


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of a value that ``ANY`` found; the value itself when it
    fails its validation."""
    found = reduce(lambda rest, kind: F.when(_is(value, kind[0]), kind[1](value, key)).otherwise(rest), reversed(KINDS), F.lit(None).cast("string"))
    return F.coalesce(found, value)


def pseudonymised(text: Column, key: str) -> Column:
    """``text`` with pseudonyms in place of personal data: the text between
    the findings, and the findings' pseudonyms, joined in turn."""
    found = F.transform(F.regexp_extract_all(text, F.lit(ANY), F.lit(0)), lambda v: pseudonym(v, key))
    between = F.split(text, ANY, -1)
    joined = F.array_join(F.zip_with(between, found, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    return F.when(text.rlike("[0-9@]"), joined).otherwise(text)


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with pseudonyms in its text column. Null and empty texts stay
    as they are; so do all other columns."""
    return docs.withColumn(text_col, pseudonymised(named(text_col), key))
