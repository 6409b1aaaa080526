"""Convert legacy web archives to WARC files, and read those.

An ARC file starts with a version block that names the fields of its record
headers. A record is one header line, whose last field declares the length of
the document after it. Each becomes a WARC record with an identifier, a
timestamp, a type and digests made from what the old header holds. Records
that repeat the payload of an earlier capture become revisits of it.

Both formats are read as lines from gzip files, so that a task streams whole
archives and holds one record at a time.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Callable, Iterator
from datetime import datetime
from itertools import groupby

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termweights.llm.storage import BATCH_BYTES, bound_batches

#: Fields of a record header after the URL, by the version that an archive's first block states.
ARC_FIELDS = {
    1: ("ip", "date", "content_type", "length"),
    2: ("ip", "date", "content_type", "result_code", "checksum", "location", "offset", "file_name", "length"),
}
RECORD_END = "\r\n\r\n"
RECORD_TYPE = (
    "record_id string, record_type string, url string, date string, ip string, content_type string, "
    "refers_to string, http_head binary, payload binary, payload_bytes long, payload_digest string, problem string"
)
#: What a record header starts with, and how it states a length.
URL, LENGTH = re.compile(rb"[A-Za-z][A-Za-z0-9+.-]*:\S"), re.compile(rb"[0-9]{1,18}")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class _Stream:
    """Bytes of a file that arrives line by line."""

    def __init__(self, lines: Iterator[bytes]) -> None:
        self.lines, self.rest, self.at = lines, b"", 0

    def line(self) -> bytes | None:
        """The next line without its break; None at the end."""
        if not self.rest:
            found = next(self.lines, None)
            if found is None:
                return None
            self.at += len(found) + 1
            return found
        found, self.rest = self.rest[:-1], b""
        self.at += len(found) + 1
        return found

    def read(self, size: int) -> bytes:
        """The next `size` bytes, or what is left."""
        parts, missing = [], size
        while missing > 0:
            if not self.rest:
                found = next(self.lines, None)
                if found is None:
                    break
                self.rest = found + b"\n"
            parts.append(self.rest[:missing])
            self.rest = self.rest[missing:]
            missing -= len(parts[-1])
        found = b"".join(parts)
        self.at += len(found)
        return found


def _split_http(content: bytes) -> tuple[bytes, bytes]:
    """The header of an HTTP response with its blank line, and the payload."""
    if not content.startswith(b"HTTP/"):
        return b"", content
    ends = [(i, i + len(gap)) for gap in (b"\r\n\r\n", b"\n\n") if (i := content.find(gap)) >= 0]
    end = min(ends)[1] if ends else len(content)
    return content[:end], content[end:]


def _record(
    record_id: str, kind: str, url: str, date: str | None, ip: str, content_type: str, content: bytes,
    refers_to: str | None = None, digest: str | None = None, problem: str | None = None,
) -> tuple:
    head, payload = _split_http(content)
    return record_id, kind, url, date, ip, content_type, refers_to, head, payload, len(payload), digest or hashlib.sha256(payload).hexdigest(), problem


def _legacy_header(line: bytes, fields: tuple[str, ...]) -> tuple[dict[str, str], str | None, str | None]:
    """The fields of a header line with its URL, its date as WARC writes it, and what is wrong with the line, if anything."""
    # Counted from the end, as URLs in old archives may hold spaces.
    url, *values = line.rsplit(b" ", len(fields))
    header = {name: value.decode("utf-8", "replace") for name, value in zip(("url", *fields), (url, *values))}
    if len(values) < len(fields) or not URL.match(url):
        return header, None, "no record header"
    if not LENGTH.fullmatch(values[-1]):
        return header, None, "no length"
    try:
        return header, datetime.strptime(header["date"][:14].ljust(14, "0"), "%Y%m%d%H%M%S").strftime("%Y-%m-%dT%H:%M:%SZ"), None
    except ValueError:
        return header, None, "no date"


def _legacy_records(file: int, stream: _Stream) -> Iterator[tuple]:
    fields, lost = ARC_FIELDS[1], False
    while (line := stream.line()) is not None:
        if not (line := line.rstrip()):
            continue
        start = stream.at
        # The version block: its own header is of the first version, its first line states the file's.
        is_block = line.startswith(b"filedesc://")
        header, date, problem = _legacy_header(line, ARC_FIELDS[1] if is_block else fields)
        if lost and problem:
            continue
        # Without a length, the lines up to the next sound header belong to this record.
        lost = problem in ("no record header", "no length")
        content = b"" if lost else stream.read(int(header["length"]))
        kind = "response" if content.startswith(b"HTTP/") else "resource"
        if is_block and not lost:
            version = content.split(b" ", 1)[0].decode("utf-8", "replace")
            stated = {str(number): names for number, names in ARC_FIELDS.items()}.get(version)
            kind, fields, problem = "warcinfo", stated or fields, problem if stated else "unknown version"
        record_id = uuid.uuid5(uuid.NAMESPACE_URL, f"{file} {start} {date} {header['url']}").urn
        ip, content_type = ("", "text/plain") if is_block else (header.get("ip", ""), header.get("content_type", ""))
        yield _record(record_id, "invalid" if problem else kind, header["url"], date, ip, content_type, content, problem=problem)


def _records(_: int, stream: _Stream) -> Iterator[tuple]:
    while (line := stream.line()) is not None:
        if not line.startswith(b"WARC/"):
            continue
        header = {}
        while line := (stream.line() or b"").strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            header[name.lower()] = value.strip()
        get, plain = (lambda name: header.get(name, "")), (lambda name: header.get(name, "").strip("<>"))
        digest = get("warc-payload-digest").removeprefix("sha256:") if get("warc-type") == "revisit" else None
        yield _record(
            plain("warc-record-id"), get("warc-type"), get("warc-target-uri"), get("warc-date"), get("warc-ip-address"), get("content-type"),
            stream.read(int(get("content-length") or 0)), plain("warc-refers-to") or None, digest,
        )


def _batched(records: Iterator[tuple], names: list[str]) -> Iterator[pd.DataFrame]:
    """The records in frames that hold a bounded number of bytes."""
    rows, size = [], 0
    for record in records:
        rows.append(record)
        size += 1000 + record[names.index("payload_bytes")]
        if size > BATCH_BYTES:
            yield pd.DataFrame(rows, columns=names)
            rows, size = [], 0
    if rows:
        yield pd.DataFrame(rows, columns=names)


def _read(spark: SparkSession, folder: str, parse: Callable[[int, _Stream], Iterator[tuple]]) -> DataFrame:
    bound_batches(spark)
    names = [field.split()[0] for field in RECORD_TYPE.split(", ")]

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        rows = (row for batch in batches for row in zip(batch["file"], batch["start"], batch["line"]))
        for file, own in groupby(rows, key=lambda row: row[0]):
            def lines(own=own) -> Iterator[bytes]:
                for _, start, line in own:
                    if start:
                        raise ValueError("archives must be gzip files, which one task reads whole")
                    yield bytes(line)

            yield from parse(file, _Stream(lines()))

    lines = spark.read.option("lineSep", "\n").text(folder).select(
        F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), F.col("value").cast("binary").alias("line")
    )
    return lines.mapInPandas(lambda batches: _batched(records(batches), names), RECORD_TYPE)


def read_legacy_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of gzip-compressed ARC files as RECORD_TYPE, version blocks (`warcinfo`) included.

    `payload` is the document without its HTTP header. A record cut short by
    the end of its file holds what there is. Records that can't be read are
    `invalid`, and `problem` says why: `no record header`, `no length` (both
    without payload; reading goes on at the next sound header), `no date` or
    `unknown version`.
    """
    return _read(spark, folder, _legacy_records)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of gzip-compressed WARC files as RECORD_TYPE. Payloads are digested anew; revisits have none, so theirs is as stated."""
    return _read(spark, folder, _records)


def http_field(name: str) -> Column:
    """A field of the HTTP header, null if it has none."""
    value = F.regexp_extract(F.decode("http_head", "iso-8859-1"), rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1)
    return F.when(value != "", value)


def mark_revisits(records: DataFrame, order: Column, least_bytes: int = 100) -> DataFrame:
    """Make responses revisits if an earlier one, by `order`, has the same payload of at least `least_bytes`."""
    place = F.struct(order.alias("order"), F.col("record_id"))
    large = (F.col("record_type") == "response") & (F.col("payload_bytes") >= least_bytes)
    firsts = records.where(large).groupBy("payload_digest").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    later = large & F.col("first").isNotNull() & (F.col("first.record_id") != F.col("record_id"))
    return (
        records.join(firsts.drop("n"), "payload_digest", "left")
        .withColumns({"refers_to": F.when(later, F.col("first.record_id")), "record_type": F.when(later, "revisit").otherwise(F.col("record_type"))})
        .select(records.columns)
    )


def write_archives(records: DataFrame, folder: str) -> None:
    """Write RECORD_TYPE rows as gzip-compressed WARC files, one for each partition. Revisits keep their HTTP header only; invalid records are left out."""
    revisit, response = F.col("record_type") == "revisit", F.length("http_head") > 0
    block = F.when(revisit, F.col("http_head")).otherwise(F.concat("http_head", "payload"))

    def line(name: str, value: Column) -> Column:
        return F.when(F.coalesce(value, F.lit("")) != "", F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))).otherwise("")

    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.col("record_type")),
        line("WARC-Record-ID", F.concat(F.lit("<"), "record_id", F.lit(">"))),
        line("WARC-Date", F.col("date")),
        line("WARC-Target-URI", F.when(F.col("record_type") != "warcinfo", F.col("url"))),
        line("WARC-IP-Address", F.col("ip")),
        line("WARC-Refers-To", F.concat(F.lit("<"), "refers_to", F.lit(">"))),
        line("WARC-Profile", F.when(revisit, F.lit(REVISIT_PROFILE))),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "payload_digest")),
        line("WARC-Block-Digest", F.concat(F.lit("sha256:"), F.sha2(block, 256))),
        line("Content-Type", F.when(response, F.lit("application/http;msgtype=response")).otherwise(F.col("content_type"))),
        F.lit("Content-Length: "), F.length(block).cast("string"), F.lit(RECORD_END),
    )
    # The text writer puts bytes down as they are, and ends each record as the format asks.
    text = F.concat(header.cast("binary"), block).cast("string")
    records.where("problem is null").select(text.alias("value")).write.option("lineSep", RECORD_END).option("compression", "gzip").text(folder)
