"""Web pages as WARC archives: writing, and reading with segments joined.

A record too long for one piece is written as a first segment and
continuation records. The reader groups these by the identifier of their
origin, orders them by segment number, checks the total length and decodes
the chunked transfer framing of the response."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.rows import named, stored
from feedlake.session import ship_package

CRLF = "\r\n"
BLANK = b"\r\n\r\n"
#: Characters of a record before it continues in another, and of a chunk.
SEGMENT, CHUNK = 16_384, 4_096
#: Records of an archive file; with SEGMENT this bounds its size.
FILE_RECORDS = 2_048
#: Bytes of records that are handed on at once.
BATCH_BYTES = 8 << 20
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = ("record_id string, type string, refers_to string, digest string, origin string, segment int, "
          "total_length long, block binary")


def base32_sha1(data: Column) -> Column:
    """Base-32 text of the SHA-1 digest: four groups of 40 bits, each with
    eight characters."""
    def groups(hexed: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: F.conv(F.substring(hexed, 1 + 10 * i, F.lit(10)), 16, 10).cast("long"))

    def characters(group: Column) -> Column:
        return F.concat(*[F.substring(F.lit(BASE32), F.shiftright(group, shift).bitwiseAND(31).cast("int") + 1, F.lit(1))
                          for shift in range(35, -1, -5)])

    # The digest is an array's only item, so that it is computed once.
    return F.get(F.transform(F.array(F.sha1(data)), lambda hexed: F.array_join(F.transform(groups(hexed), characters), "")), F.lit(0))


def pieces(text: Column, size: int) -> Column:
    """``text`` cut into pieces of ``size`` characters; one empty piece for
    an empty text."""
    last = F.greatest(F.ceil(F.length(text) / size).cast("int") - 1, F.lit(0))
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.substring(text, i * size + 1, F.lit(size)))


def header(*fields: tuple[str, Column | str]) -> Column:
    """Header lines; a field with a null value is left out."""
    lines = [F.coalesce(F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value.cast("string"), F.lit(CRLF)), F.lit(""))
             for name, value in fields]
    return F.concat(F.lit("WARC/1.1" + CRLF), *lines, F.lit(CRLF))


def octets(text: Column) -> Column:
    return F.octet_length(text)


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Write one record per page to gzipped WARC files under ``path``.

    Of pages with equal payloads, the one with the largest id becomes a
    response and the others revisit records that refer to it. Null payloads
    count as empty. Pages without id are revisits of pages with one; without
    any such, they are all responses. A null URL is left out."""
    payload = F.coalesce(named(html_col), F.lit(""))
    keyed = pages.select(named(id_col).alias("id"), F.sha1(payload.cast("binary")).alias("sha1"))
    originals = keyed.groupBy("sha1").agg(F.max("id").alias("original"), F.count("*").alias("n")).where("n > 1")
    # Only pages that repeat another are joined to the page texts.
    repeats = stored(keyed.join(originals, "sha1").where(~F.col("id").eqNullSafe(F.col("original")))
                     .select(F.struct("id", "sha1").alias("page"), "original").dropDuplicates(["page"]), "revisits")
    rows = pages.select(named(id_col).alias("id"), named(url_col).alias("url"), payload.alias("html"))
    rows = rows.withColumn("page", F.struct("id", F.sha1(F.col("html").cast("binary")).alias("sha1"))).join(repeats, "page", "left")

    def record_id(page: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(":"), F.col("page.sha1"), F.lit(">"))

    revisit = F.col("original").isNotNull()
    chunks = F.array_join(F.transform(pieces(F.col("html"), CHUNK), lambda c: F.when(c == "", "").otherwise(
        F.concat(F.lower(F.hex(octets(c))), F.lit(CRLF), c, F.lit(CRLF)))), "")
    http = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    block = F.when(revisit, F.concat(F.lit(http + "Content-Length: "), octets(F.col("html")).cast("string"), F.lit(CRLF * 2))).otherwise(
        F.concat(F.lit(http + "Transfer-Encoding: chunked" + CRLF * 2), chunks, F.lit("0" + CRLF * 2)))
    # Parts of a record refer to the block more than once.
    rows = rows.withColumn("block", block).select(
        record_id(F.col("id")).alias("record_id"), F.when(revisit, record_id(F.col("original"))).alias("refers_to"),
        F.regexp_replace("url", r"[\x00-\x20\x7f]", "%20").alias("url"),
        base32_sha1(F.col("html").cast("binary")).alias("digest"), octets(F.col("block")).alias("total"),
        F.length("block").alias("chars"), F.posexplode(pieces(F.col("block"), SEGMENT)).alias("no", "piece"))
    first, many = F.col("no") == 0, F.col("chars") > SEGMENT
    last = (F.col("no") + 1) * SEGMENT >= F.col("chars")
    name = F.when(first, F.col("record_id")).otherwise(F.concat(F.expr("left(record_id, length(record_id) - 1)"), F.lit(":"), F.col("no") + 1, F.lit(">")))
    record = F.concat(header(
        ("WARC-Type", F.when(~first, "continuation").when(F.col("refers_to").isNotNull(), "revisit").otherwise("response")),
        ("WARC-Record-ID", name),
        ("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        ("WARC-Target-URI", F.col("url")),
        ("WARC-Payload-Digest", F.when(first, F.concat(F.lit("sha1:"), "digest"))),
        ("WARC-Profile", F.when(F.col("refers_to").isNotNull(), REVISIT)),
        ("WARC-Refers-To", F.col("refers_to")),
        ("WARC-Segment-Origin-ID", F.when(~first, F.col("record_id"))),
        ("WARC-Segment-Number", F.when(many, F.col("no") + 1)),
        ("WARC-Segment-Total-Length", F.when(many & last, F.col("total"))),
        ("Content-Type", F.when(first, "application/http; msgtype=response")),
        ("Content-Length", octets(F.col("piece")))), F.col("piece"))
    (rows.select(record.alias("value")).write.option("maxRecordsPerFile", FILE_RECORDS)
     .option("lineSep", CRLF * 2).option("compression", "gzip").text(path))


def parse_records(runs: Iterable[bytes]) -> Iterator[tuple]:
    """The records of an uncompressed archive as tuples of ``RECORD``. The
    archive comes as the runs of bytes between its blank lines, and only one
    record is held at a time."""
    runs = iter(runs)
    head = next(runs, None)
    while head is not None:
        lines = head.decode("utf-8", "replace").split(CRLF)
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"no record at {head[:40]!r}")
        fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}
        name, length = fields["warc-record-id"], int(fields["content-length"])
        held, size = [], -len(BLANK)
        while size < length:
            run = next(runs, None)
            if run is None:
                raise ValueError(f"record {name} is cut off")
            held.append(run)
            size += len(BLANK) + len(run)
        data = BLANK.join(held)
        number = {k: int(v) if (v := fields.get(f"warc-segment-{k}")) else None for k in ("number", "total-length")}
        yield (name, fields["warc-type"], fields.get("warc-refers-to"), fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
               fields.get("warc-segment-origin-id", name), number["number"], number["total-length"], data[:length])
        # After a block that ends in a line break, the blank line is found one
        # break early, and the next header is in the same run.
        head = data[length + len(BLANK):] or next(runs, None)


def http_payload(message: bytes) -> tuple[bytes, int]:
    """Body of an HTTP response without its chunked framing, and the length
    of the full body, which a revisit record only states."""
    head, _, body = message.partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(b":") for x in head.split(b"\r\n")[1:])}
    if fields.get(b"transfer-encoding", b"").lower() != b"chunked":
        return body, int(fields.get(b"content-length", len(body)))
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].partition(b";")[0], 16)
        if not size:
            break
        parts.append(body[end + 2:end + 2 + size])
        if len(parts[-1]) < size:
            raise ValueError("a chunk is cut off")
        at = end + 2 + size + 2
    payload = b"".join(parts)
    return payload, len(payload)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of all gzipped WARC files under ``path``: ``record_id``,
    ``type``, ``refers_to``, ``digest``, ``payload`` and ``payload_length``.

    Reading fails when segments are missing or their length isn't the stated
    total, or when a record or chunk is cut off. Segments may lie in different
    files; records that occur twice are returned twice."""
    ship_package(spark)

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [x.split()[0] for x in RECORD.split(", ")]

        def frame(rows: list[tuple]) -> pd.DataFrame:
            return pd.DataFrame(rows, columns=names).astype({"segment": "Int32", "total_length": "Int64"})

        runs = (run for batch in batches for run in zip(batch["file"], batch["value"]))
        for _, archive in itertools.groupby(runs, lambda run: run[0]):
            rows, size = [], 0
            for record in parse_records(value for _, value in archive):
                rows.append(record)
                size += len(record[-1])
                if len(rows) == 500 or size > BATCH_BYTES:
                    yield frame(rows)
                    rows, size = [], 0
            yield frame(rows)

    @F.pandas_udf("struct<payload:binary,payload_length:long>")
    def payload(blocks: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([http_payload(b"".join(b)) for b in blocks], columns=["payload", "payload_length"])

    # Spark unpacks a file as it goes and hands over its runs in order.
    records = (spark.read.option("pathGlobFilter", "*.gz").text(path, lineSep=CRLF * 2)
               .select(F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary")).mapInPandas(parse, RECORD))
    whole = records.where("segment is null").select("record_id", "type", "refers_to", "digest", F.array("block").alias("blocks"))
    parts = F.array_sort(F.collect_set(F.struct("segment", "block")))
    joined = (records.where("segment is not null").groupBy("origin").agg(
        parts.alias("parts"), F.max("total_length").alias("total"), F.count_if(F.col("segment") == 1).alias("copies"),
        *(F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c) for c in ("type", "refers_to", "digest"))))
    length = F.aggregate("parts", F.lit(0).cast("long"), lambda n, p: n + F.length(p["block"]))
    right = (length == F.col("total")) & (F.size("parts") == F.array_max("parts.segment"))
    joined = (joined.withColumn("blocks", F.when(right, F.col("parts.block")).otherwise(
        F.raise_error(F.concat(F.lit("segments are missing: "), "origin"))))
        .select(F.col("origin").alias("record_id"), "type", "refers_to", "digest", "blocks", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
        .drop("col"))
    return (whole.unionByName(joined).withColumn("p", payload("blocks"))
            .select("record_id", "type", "refers_to", "digest", "p.*"))
