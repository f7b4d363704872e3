"""WARC archives of web pages: a writer that stores equal payloads once, and a reader that survives damage.

Archives are gzip files with one member per record, so that any record can be read alone.  They are written through
Spark's own file writer, hence to any store that Spark can write to and safely under retries.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BREAK = b"\r\n"
#: An empty gzip member.  Spark's text writer puts it between records, where it adds nothing to the content.
EMPTY_MEMBER = gzip.compress(b"", mtime=0)
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_START = re.compile(rb"\x1f\x8b\x08|WARC/[01]\.\d\r?\n")
CHUNK = 1 << 16

RECORDS = ("archive string, offset long, length long, record_type string, record_id string, uri string, payload_bytes long, "
           "payload_digest string, refers_to string, payload binary, problem string")


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def page_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member: the whole response, or only its HTTP head if it revisits an equal payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": f"sha1:{digest_of(payload)}",
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else SAME_PAYLOAD,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in head.items() if value is not None), "", ""]
    return gzip.compress("\r\n".join(lines).encode() + block + 2 * BREAK, 6, mtime=0)


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z",
                   records_per_file: int = 4000) -> None:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``) to gzip archives in the new folder ``path``.

    Of records with equal payloads of at least ``least_bytes``, that with the largest ``page_id`` holds the payload and the
    others refer to it.  Null html is an empty payload; a null url is left out.  Rows that repeat a page's id and
    payload are written as often as they occur.  Other columns are not used.
    """
    rows = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "utf-8").alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    repeated = rows.where(F.octet_length("payload") >= least_bytes).groupBy("digest").agg(
        F.max("page_id").alias("holder"), F.count("*").alias("times")).where("times > 1").drop("times")

    @F.pandas_udf("binary")
    def record(page_ids: pd.Series, urls: pd.Series, payloads: pd.Series, refers_to: pd.Series) -> pd.Series:
        optional = [[None if pd.isna(x) else int(x) for x in ids] for ids in (page_ids, refers_to)]
        return pd.Series([page_record(i, url, payload, other, date)
                          for i, url, payload, other in zip(optional[0], urls, payloads, optional[1])], dtype=object)

    other = F.when(F.col("holder") != F.col("page_id"), F.col("holder"))
    records = rows.join(repeated, "digest", "left").select(record("page_id", "url", "payload", other).cast("string"))
    records.write.options(lineSep=EMPTY_MEMBER.decode("latin-1"), encoding="ISO-8859-1",
                          maxRecordsPerFile=records_per_file).text(path)


def member_at(data: memoryview, start: int) -> tuple[bytes, int]:
    """Content and end of the gzip member at ``start``; zlib.error if it is damaged or cut off."""
    reader, parts, at = zlib.decompressobj(31), [], start
    while not reader.eof:
        if at >= len(data):
            raise zlib.error("cut off")
        parts.append(reader.decompress(data[at:at + CHUNK]))
        at += CHUNK
    return b"".join(parts), min(at, len(data)) - len(reader.unused_data)


def record_at(data: bytes, start: int) -> tuple[dict, int]:
    """The record whose version line is at ``start``, and its end; ValueError if a check fails."""
    body = data.find(2 * BREAK, start) + 4
    if body < 4 or not RECORD_START.match(data, start):
        raise ValueError("no record head")
    lines = data[start:body - 4].decode("utf-8", "replace").split("\r\n")[1:]
    head = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    if not head.get("content-length", "").isdecimal():
        raise ValueError("no content length")
    end = body + int(head["content-length"])
    if data[end:end + 4] != 2 * BREAK:
        raise ValueError("wrong content length")
    block = data[body:end]
    http, _, payload = block.partition(2 * BREAK) if block.startswith(b"HTTP/") else (b"", b"", block)
    digest = head.get("warc-payload-digest", "").removeprefix("sha1:")
    kind = head.get("warc-type", "")
    size = len(payload)
    if kind == "revisit":
        payload = None
        length = re.search(rb"(?im)^content-length:\s*(\d+)", http)
        size = int(length[1]) if length else None
    elif digest and digest != digest_of(payload):
        raise ValueError("wrong payload digest")
    return {"record_type": kind, "record_id": head.get("warc-record-id"), "uri": head.get("warc-target-uri"),
            "payload_bytes": size, "payload_digest": digest or digest_of(payload or b""),
            "refers_to": head.get("warc-refers-to"), "payload": payload}, end + 4


def salvage(data: bytes) -> Iterator[dict]:
    """All readable records of an archive, gzipped or plain, and a ``damaged`` entry for each gap between them.

    When a record or member fails a check, reading goes on at the next place that starts a member or has a version line
    and passes its own checks.  The bytes in between are one gap, given by ``offset`` and ``length``.
    """
    view, at, gap, problem = memoryview(data), 0, None, ""
    while at < len(data):
        try:
            if data[at:at + 2] == b"\x1f\x8b":
                content, end = member_at(view, at)
                found, inner = [], 0
                while inner < len(content):
                    record, inner = record_at(content, inner)
                    found.append(record)
            else:
                record, end = record_at(data, at)
                found = [record]
        except (ValueError, zlib.error) as error:
            if gap is None:
                gap, problem = at, str(error)
            following = RECORD_START.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if gap is not None:
            yield {"record_type": "damaged", "offset": gap, "length": at - gap, "problem": problem}
            gap = None
        for record in found:
            yield record | {"offset": at, "length": end - at}
        at = end
    if gap is not None:
        yield {"record_type": "damaged", "offset": gap, "length": at - gap, "problem": problem}


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Records of the archives in ``path``, and their damaged gaps (``record_type`` is ``damaged``, ``problem`` says why).

    A revisit has no payload; its size and digest are those of the payload it refers to.  Without ``payloads`` that
    column stays null.  An empty archive gives no rows.
    """
    names = [part.split()[0] for part in RECORDS.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive, content in zip(batch["path"], batch["content"]):
                rows = [record | {"archive": archive} | ({} if payloads else {"payload": None}) for record in salvage(content)]
                table = pd.DataFrame(rows, columns=names, dtype=object)
                yield table.astype({"offset": "Int64", "length": "Int64", "payload_bytes": "Int64"})

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInPandas(read, RECORDS)
