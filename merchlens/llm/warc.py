"""WARC archives: write pages as records, and read them back with segments reassembled.

Archives are written by Spark's text writer, whose line end is the blank line that closes a
record, so they land on any file system Spark can reach and a lost task leaves no half
archive. Long records are split: continuation records name the first one's id, carry a
segment number, and the last tells the total length. Each archive holds so many records at
most that one task can read it whole.
"""

from __future__ import annotations

import re
import uuid

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchlens.functions.shipping import ship_with_udfs
from merchlens.llm.common import stored

ship_with_udfs(__name__)

SEGMENT_BYTES = 16 * 1024
ARCHIVE_RECORDS = 2000
LEAST_REVISIT_BYTES = 1000
CHUNK_BYTES = 8 * 1024
END = b"\r\n\r\n"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked" + END
RECORD = ("record_type string, record_id string, page_id long, refers_to long, payload_digest string, "
          "origin string, segment int, total_length long, block binary")


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """``payload`` in HTTP chunked transfer framing."""
    parts = [payload[i:i + size] for i in range(0, len(payload), size)]
    return b"".join(b"%x\r\n%s\r\n" % (len(p), p) for p in parts) + b"0" + END


def dechunked(body: bytes) -> bytes | None:
    """The payload of a chunked ``body``; None if the framing is broken or cut off."""
    parts, at = [], 0
    while True:
        line = body.find(b"\r\n", at)
        size = body[at:line].split(b";")[0].strip() if line >= 0 else b""
        if not re.fullmatch(rb"[0-9A-Fa-f]+", size):
            return None
        length, at = int(size, 16), line + 2
        if length == 0:
            return b"".join(parts)
        if body[at + length:at + length + 2] != b"\r\n":
            return None
        parts.append(body[at:at + length])
        at += length + 2


def http_payload(block: bytes) -> bytes | None:
    """The payload of an HTTP response, with chunked framing decoded."""
    head, blank, body = block.partition(END)
    if not blank:
        return None
    return dechunked(body) if re.search(rb"\r\ntransfer-encoding:\s*chunked", head, re.I) else body


def _record(block: bytes, **headers) -> bytes:
    lines = [f"{name.replace('_', '-')}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode("utf-8", "replace") + END + block


def page_records(page_id, url, payload: bytes, digest: str, refers_to, date: str, segment_bytes: int = SEGMENT_BYTES) -> list[bytes]:
    """The records of one page, each without the blank line that ends it."""
    def new_id():
        return f"<urn:uuid:{uuid.uuid4()}>"

    origin = new_id()
    uri = None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    common = {"WARC_Date": date, "WARC_Target_URI": uri, "WARC_Page_ID": page_id, "WARC_Payload_Digest": f"sha1:{digest}"}
    if refers_to is not None:
        return [_record(b"", WARC_Type="revisit", WARC_Record_ID=origin, WARC_Refers_To_Page_ID=refers_to,
                        WARC_Profile="http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", **common)]
    block = HTTP_HEAD + chunked(payload)
    parts = [block[i:i + segment_bytes] for i in range(0, len(block), segment_bytes)]
    kind = {"Content_Type": "application/http; msgtype=response"}
    if len(parts) == 1:
        return [_record(block, WARC_Type="response", WARC_Record_ID=origin, **common, **kind)]
    first = _record(parts[0], WARC_Type="response", WARC_Record_ID=origin, WARC_Segment_Number=1, **common, **kind)
    return [first] + [
        _record(part, WARC_Type="continuation", WARC_Record_ID=new_id(), WARC_Date=date, WARC_Segment_Origin_ID=origin,
                WARC_Segment_Number=n, WARC_Segment_Total_Length=len(block) if n == len(parts) else None)
        for n, part in enumerate(parts[1:], 2)]


def write_warc(pages: DataFrame, path: str, date: str = "2024-01-01T00:00:00Z", compression: str = "gzip") -> None:
    """Write a record for every row of ``pages`` (page_id, url, html) to archives in the new folder ``path``.

    The payload is the html in UTF-8 (null: empty). Of pages with equal payloads of at least
    1000 bytes, those with the largest page_id become responses and the others revisits of
    it. Null ids come before all others; where all are null, all are responses.
    """
    rows = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    shared = (rows.where(F.octet_length("payload") >= LEAST_REVISIT_BYTES).groupBy("digest")
              .agg(F.max("page_id").alias("response"), F.count("*").alias("n")).where("n > 1 AND response IS NOT NULL").drop("n"))
    rows = rows.join(stored(shared, "shared-payloads"), "digest", "left").select(
        "page_id", "url", "digest", F.when(~F.col("page_id").eqNullSafe(F.col("response")), F.col("response")).alias("refers_to"),
        "payload")
    rows = rows.withColumn("payload", F.when(F.col("refers_to").isNull(), F.col("payload")))

    def records(batches):
        import pyarrow as pa
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                found = [r for page_id, url, digest, refers_to, payload in zip(*[c.to_pylist() for c in batch.slice(at, 256).columns])
                         for r in page_records(page_id, url, payload or b"", digest, refers_to, date)]
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], names=["record"])

    written = rows.mapInArrow(records, "record binary").select(F.col("record").cast("string").alias("value"))
    (written.write.option("lineSep", END.decode()).option("compression", compression)
     .option("maxRecordsPerFile", ARCHIVE_RECORDS).text(path))


def parse_archive(content: bytes):
    """The records of one archive as tuples of RECORD."""
    if content[:2] == b"\x1f\x8b":
        import gzip
        content = gzip.decompress(content)
    at = 0
    while (at := content.find(b"WARC/", at)) >= 0:
        head_end = content.index(END, at)
        head = dict(re.findall(r"^([^:\r\n]+):[ \t]*([^\r\n]*)", content[at:head_end].decode("utf-8", "replace"), re.M))
        head = {name.lower(): value for name, value in head.items()}

        def number(name, head=head):
            return int(head[name]) if name in head else None

        start = head_end + len(END)
        end = start + number("content-length")
        yield (head["warc-type"], head["warc-record-id"], number("warc-page-id"), number("warc-refers-to-page-id"),
               head.get("warc-payload-digest", "").removeprefix("sha1:"), head.get("warc-segment-origin-id"),
               number("warc-segment-number"), number("warc-segment-total-length"), content[start:end])
        at = end + len(END)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """One row per page record: record_type, page_id, refers_to, payload_digest and payload.

    Segments are put together by origin and number. The payload is null for revisits, and
    for records with a missing segment, a wrong total length or broken chunks.
    """
    def parse(batches):
        for batch in batches:
            for content in batch["content"]:
                records = list(parse_archive(content))
                for i in range(0, len(records), 500):
                    frame = pd.DataFrame(records[i:i + 500], columns=[f.split()[0] for f in RECORD.split(", ")])
                    for name in ("page_id", "refers_to", "segment", "total_length"):
                        frame[name] = frame[name].astype("Int64")
                    yield frame

    @F.pandas_udf("binary")
    def payloads(blocks: pd.Series) -> pd.Series:
        return pd.Series([None if b is None else http_payload(b) for b in blocks], dtype=object)

    @F.pandas_udf("binary")
    def joined(blocks: pd.Series) -> pd.Series:
        return pd.Series([http_payload(b"".join(parts)) for parts in blocks], dtype=object)

    records = stored(spark.read.format("binaryFile").load(path).select("content").mapInPandas(parse, RECORD), "warc-records")
    result = ["record_type", "page_id", "refers_to", "payload_digest"]
    whole = records.where("segment IS NULL").select(
        *result, payloads(F.when(F.col("record_type") == "response", F.col("block"))).alias("payload"))
    ordered = F.sort_array(F.collect_list(F.struct("segment", "block")))
    segments = records.where("segment IS NOT NULL").groupBy(F.coalesce("origin", "record_id").alias("id")).agg(
        *[F.first(F.when(F.col("segment") == 1, F.col(c)), ignorenulls=True).alias(c) for c in result],
        F.max("total_length").alias("expected"), F.sum(F.octet_length("block")).alias("found"),
        F.max("segment").alias("last"), F.count("*").alias("n"), ordered.alias("parts"))
    complete = (F.col("expected") == F.col("found")) & (F.col("last") == F.col("n"))
    together = segments.select(*result, F.coalesce(complete, F.lit(False)).alias("complete"), joined("parts.block").alias("payload"))
    return whole.union(together.select(*result, F.when(F.col("complete"), F.col("payload"))))


def archived_pages(pages: DataFrame, path: str) -> DataFrame:
    """Write ``pages`` to archives in ``path``, read them back, and tell size and digest of every payload.

    Size and digest come from the bytes read. A revisit has those of the payload it refers to.
    """
    write_warc(pages, path)
    back = read_warc(pages.sparkSession, path)
    rows = stored(back.select("page_id", "record_type", "refers_to", "payload_digest", F.octet_length("payload").cast("long").alias("bytes"),
                              F.sha1("payload").alias("digest")), "archived-pages")
    targets = rows.where("record_type = 'response' AND bytes IS NOT NULL").select(
        F.col("digest").alias("payload_digest"), F.col("bytes").alias("target_bytes")).distinct()
    visits = rows.where("record_type = 'revisit'").join(targets, "payload_digest", "left").select(
        "page_id", F.col("target_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to")
    responses = rows.where("record_type = 'response'").select(
        "page_id", F.col("bytes").alias("payload_bytes"), F.col("digest").alias("payload_digest"), "record_type", "refers_to")
    return responses.union(visits)
