"""Web pages in WARC archives, and their payloads put together again.

Writing: a page is a `response` record with a chunked HTTP body, or, when an
earlier page has the same payload, a `revisit` that refers to it. Records
longer than a segment go on in `continuation` records. Spark's text sink
writes the archives (gzip), with the end of a record as its line separator.

Reading: the archives are split where records begin, records are grouped by
the record they continue and ordered by segment number, lengths are verified
and the chunked framing is removed.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes of a record's block before it goes on in a continuation, and of an HTTP chunk.
SEGMENT, CHUNK = 65_536, 16_384
#: Payloads shorter than this are always written in full.
LEAST_REVISITED = 100
_BEGIN, _END = "WARC/1.1\r\n", "\r\n\r\n"
#: Between two records of either version; the end of the first keeps all but its last character.
_BETWEEN = "\nWARC/1."
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"


def _cut(data: bytes, size: int) -> Iterator[bytes]:
    """Pieces of at most `size` bytes that end with whole UTF-8 characters."""
    at = 0
    while at < len(data):
        end = min(at + size, len(data))
        while end < len(data) and data[end] & 0xC0 == 0x80:
            end -= 1
        yield data[at:end]
        at = end


def chunked(payload: bytes, size: int = CHUNK) -> bytes:
    """HTTP chunks; a payload that spells the beginning of a record is cut inside it."""
    parts = re.split(rb"(?<=WARC)(?=/1\.)", payload)
    chunks = [c for part in parts for c in _cut(part, size)]
    return b"".join(b"%x\r\n%b\r\n" % (len(c), c) for c in chunks) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes | None:
    """The payload of a chunked body; None if its framing is broken."""
    out, at = [], 0
    while True:
        line = body.find(b"\r\n", at)
        size = re.match(rb"[0-9a-fA-F]+", body[at:line]) if line >= 0 else None
        if not size:
            return None
        n, at = int(size[0], 16), line + 2
        if n == 0:
            return b"".join(out)
        if body[at + n : at + n + 2] != b"\r\n":
            return None
        out.append(body[at : at + n])
        at += n + 2


def _records(segment: int, date: str):
    def record(kind: str, name: str, block: bytes, **more: str) -> str:
        fields = {"WARC-Type": kind, "WARC-Record-ID": f"<{name}>", "WARC-Date": date, **more, "Content-Length": str(len(block))}
        return _BEGIN + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n" + block.decode()

    def write(name: str, url: str | None, payload: str, digest: str, refers_to: str | None) -> Iterator[str]:
        more = {"WARC-Payload-Digest": f"sha256:{digest}"}
        if url:
            more["WARC-Target-URI"] = re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", url)
        data = payload.encode()
        if refers_to is not None:
            block = f"{_HTTP}Content-Length: {len(data)}\r\n\r\n".encode()
            profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
            yield record("revisit", name, block, **more, **{"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": profile})
            return
        block = f"{_HTTP}Transfer-Encoding: chunked\r\n\r\n".encode() + chunked(data)
        parts = list(_cut(block, segment))
        for k, part in enumerate(parts, 1):
            own = {"WARC-Segment-Number": str(k)} if len(parts) > 1 else {}
            if k > 1:
                own["WARC-Segment-Origin-ID"] = f"<{name}>"
                if k == len(parts):
                    own["WARC-Segment-Total-Length"] = str(len(block))
            more = more if k == 1 else {}
            yield record("response" if k == 1 else "continuation", name if k == 1 else f"{name}:{k}", part, **more, **own)

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [r for row in zip(*(c.to_pylist() for c in batch.columns)) for r in write(*row)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], names=["value"])

    return archive


def write_archives(
    pages: DataFrame, path: str, key: str = "page_id", url: str = "url", html: str = "html",
    segment: int = SEGMENT, date: str = "2024-01-01T00:00:00Z",
) -> None:
    """Write a record for every row of `pages` to new archives in the folder `path`.

    A null payload is empty. Of equal payloads of 100 bytes or more the row
    with the smallest key is the response. A row that repeats a key has a
    record of its own; a null key is smaller than any other.
    """
    body = F.coalesce(F.col(f"`{html}`"), F.lit(""))
    rows = pages.select(
        F.struct(F.col(f"`{key}`").cast("long").alias("key"), F.monotonically_increasing_id().alias("row")).alias("_at"),
        F.col(f"`{url}`").alias("_url"), body.alias("_payload"), F.sha2(body, 256).alias("_digest"),
    )
    name = lambda at: F.concat(F.lit("urn:page:"), F.coalesce(at["key"].cast("string"), F.lit("")), F.lit(":"), at["row"].cast("string"))
    # only payloads that repeat are looked up
    first = (
        rows.where(F.octet_length("_payload") >= LEAST_REVISITED)
        .groupBy(F.col("_digest").alias("_same")).agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
        .where("_n > 1").drop("_n")
    )
    refers = F.when((F.octet_length("_payload") >= LEAST_REVISITED) & (F.col("_first") != F.col("_at")), name(F.col("_first")))
    placed = rows.join(first, F.col("_digest") == F.col("_same"), "left").select(
        name(F.col("_at")).alias("name"), "_url", "_payload", "_digest", refers.alias("refers_to")
    )
    records = placed.mapInArrow(_records(segment, date), "value string")
    records.write.option("lineSep", _END).option("compression", "gzip").text(path)


def _assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["record_id", "record_type", "target_uri", "refers_to", "payload", "payload_bytes", "payload_digest", "complete"]
    kinds = [pa.string()] * 4 + [pa.binary(), pa.int64(), pa.string(), pa.bool_()]
    held: list[tuple[dict[str, str], bytes]] = []

    def close() -> tuple:
        fields = held[0][0]
        block = b"".join(b for _, b in held)
        total = held[-1][0].get("warc-segment-total-length")
        numbers = [int(f.get("warc-segment-number", 1)) for f, _ in held]
        sound = all(len(b) == int(f.get("content-length", -1)) for f, b in held) and numbers == list(range(1, len(held) + 1))
        # a first segment names its number; without the last one the total is unknown
        sound &= total is None if "warc-segment-number" not in fields else total == str(len(block))
        head, _, body = block.partition(b"\r\n\r\n")
        payload: bytes | None = body
        if re.search(rb"(?im)^transfer-encoding:\s*chunked", head):
            payload = unchunked(body)
        size, digest = (None, None) if payload is None else (len(payload), hashlib.sha256(payload).hexdigest())
        if fields.get("warc-type") == "revisit":
            length = re.search(rb"(?im)^content-length:\s*(\d+)", head)
            payload, size = None, int(length[1]) if length else None
            digest = fields.get("warc-payload-digest", "").removeprefix("sha256:") or None
        plain = lambda n: fields[n].strip("<>") if n in fields else None
        return (
            plain("warc-record-id"), fields.get("warc-type"), plain("warc-target-uri"), plain("warc-refers-to"),
            payload, size, digest, bool(sound and digest is not None),
        )

    for batch in batches:
        rows, origins = [], batch.column(0).to_pylist()
        for origin, text in zip(origins, batch.column(1)):
            head, _, block = text.as_py().removesuffix(b"\n").removesuffix(b"\r\n\r").partition(_END.encode())
            fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode().split("\r\n"))}
            if held and origin != held[0][0]["origin"]:
                rows.append(close())
                held = []
            held.append((fields | {"origin": origin}, block))
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names=names)
    if held:
        row = close()
        yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], names=names)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per response or revisit in the archives of a folder, of WARC version 1.0 or 1.1.

    Columns: record_id, record_type, target_uri, refers_to, payload (null for
    revisits), payload_bytes, payload_digest (hex SHA-256) and complete: all
    segments are there, every length is as stated and the framing is whole.
    Records of other kinds come along as they are.
    """
    lines = spark.read.option("lineSep", _BETWEEN).text(path).where(F.length("value") > 0)
    head = F.substring_index("value", _END, 1)
    field = lambda name: F.regexp_extract(head, rf"(?im)^{name}:\s*<([^>\r]*)>", 1)
    origin = F.when(field("WARC-Segment-Origin-ID") != "", field("WARC-Segment-Origin-ID")).otherwise(field("WARC-Record-ID"))
    number = F.regexp_extract(head, r"(?im)^WARC-Segment-Number:\s*(\d+)", 1)
    return (
        lines.select(origin.alias("_origin"), F.coalesce(number.try_cast("long"), F.lit(1)).alias("_number"), F.col("value").cast("binary").alias("_record"))
        .repartition("_origin").sortWithinPartitions("_origin", "_number").select("_origin", "_record")
        .mapInArrow(
            _assemble,
            "record_id string, record_type string, target_uri string, refers_to string, payload binary, payload_bytes long, payload_digest string, complete boolean",
        )
    )
