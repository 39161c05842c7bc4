"""Web archives (WARC): writing pages and reading them back.

Every page becomes an HTTP response in chunked transfer framing.  A payload
that several pages share is stored once; the others are revisit records that
refer to it.  A long record is split into segments, so a file of a given
number of records has a bounded size.  Reading groups the segments by the
record they continue, orders them, and checks length and digest.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tidepool.llm.arrays import slices
from tidepool.llm.workspace import Workspace

CRLF = b"\r\n"
#: Bytes of a record's block beyond which it is split.
SEGMENT = 32 << 10
#: Bytes of a chunk in the transfer framing.
CHUNK = 8 << 10
#: Records in a file, so that it stays below 128 MB.
RECORDS = 4000
READ = ("record_id string, target_uri string, record_type string, refers_to string, "
        "payload_bytes long, payload_digest string, payload binary, intact boolean")


def digest(payload: bytes) -> str:
    """SHA-1 in base 32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(kind: str, name: str, block: bytes, date: str, **more: object) -> bytes:
    """One WARC record without the two line ends after it."""
    fields = {"WARC-Type": kind, "WARC-Record-ID": f"<{name}>", "WARC-Date": date} | {
        "WARC-" + k.replace("_", "-"): v for k, v in more.items() if v is not None} | {"Content-Length": len(block)}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode() + CRLF + block


def chunked(payload: bytes) -> bytes:
    parts = [payload[i:i + CHUNK] for i in range(0, len(payload), CHUNK)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """Undo chunked transfer framing; raises ValueError if it is broken."""
    out, at = [], 0
    while True:
        end = body.index(CRLF, at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(out)
        out.append(body[end + 2:end + 2 + size])
        at = end + 4 + size
        if at > len(body):
            raise ValueError("a chunk is cut short")


def page_records(name: str, url: str | None, payload: bytes, response: str, date: str) -> Iterator[bytes]:
    """The records of one page; ``response`` names the record that stores
    the payload."""
    uri = quote(url, safe="%:/?#[]@!$&'()*+,;=~") if url else name
    shared = {"Target_URI": uri, "Payload_Digest": f"sha1:{digest(payload)}"}
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if response != name:
        yield record("revisit", name, head + b"Content-Length: %d\r\n\r\n" % len(payload), date, Refers_To=f"<{response}>",
                     Profile="http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", **shared)
        return
    block = head + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    parts = [block[i:i + SEGMENT] for i in range(0, len(block), SEGMENT)]
    yield record("response", name, parts[0], date, Segment_Number=1 if len(parts) > 1 else None, **shared)
    for i, part in enumerate(parts[1:], 2):
        yield record("continuation", f"{name}:segment:{i}", part, date, Segment_Number=i, Segment_Origin_ID=f"<{name}>",
                     Segment_Total_Length=len(block) if i == len(parts) else None, Target_URI=uri)


def write_archives(pages: DataFrame, path: str, least_shared: int = 0, date: dt.datetime | None = None) -> None:
    """Write ``pages`` (page_id, url, html) as gzip-compressed WARC files.

    ``path`` must not exist.  Of pages with equal payloads of at least
    ``least_shared`` bytes, the one with the largest page_id is stored.  A
    null html is an empty payload, a null url is replaced by the record's
    own name; a page_id names a page, so a repeated row is the same record.
    """
    work = Workspace(pages.sparkSession, "warc")
    when = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select("page_id", "url", html.alias("html"))
    own = F.when(F.length("html") >= least_shared, F.sha1("html")).otherwise(F.concat(F.lit("page"), F.col("page_id")))
    keyed = rows.withColumn("payload", own)
    stored = work.keep(keyed.groupBy("payload").agg(F.max("page_id").alias("stored")), "stored")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            out = [r for p in batch.to_pylist() for r in page_records(
                f"urn:page:{p['page_id']}", p["url"], p["html"], f"urn:page:{p['stored']}", when)]
            yield pa.record_batch({"value": pa.array(out, pa.binary()).view(pa.string())})

    found = keyed.join(stored, "payload").select("page_id", "url", "html", "stored").mapInArrow(records, "value string")
    with work.clean_shuffles():
        found.write.option("lineSep", "\r\n\r\n").option("compression", "gzip") \
            .option("maxRecordsPerFile", RECORDS).text(path)


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Fields and block of each record of a file, compressed or not."""
    plain = []
    while data[:2] == b"\x1f\x8b":
        member = zlib.decompressobj(31)
        plain.append(member.decompress(data))
        data = member.unused_data
    data, at = b"".join(plain) or data, 0
    while (at := data.find(b"WARC/", at)) >= 0:
        end = data.index(CRLF + CRLF, at)
        fields = dict(line.split(": ", 1) for line in data[at:end].decode("utf-8", "replace").split("\r\n")[1:])
        at = end + 4 + int(fields["Content-Length"])
        yield fields, data[end + 4:at]


def _restore(segments: list[dict], payloads: bool) -> dict:
    """One row of the reader from the segments of a record."""
    segments = [s for _, s in sorted({s["segment"]: s for s in segments}.items())]
    first, block = segments[0], b"".join(s["block"] for s in segments)
    whole = [s["segment"] for s in segments] == list(range(1, len(segments) + 1)) and (
        len(segments) == 1 and not first["split"] or segments[-1]["total"] == len(block))
    head, _, body = block.partition(CRLF + CRLF)
    sent = dict(line.lower().split(b": ", 1) for line in head.split(CRLF)[1:] if b": " in line)
    out = {k: first[k] for k in ("target_uri", "record_type", "refers_to")} | {"payload": None}
    if first["record_type"] == "revisit":
        return out | {"payload_bytes": int(sent.get(b"content-length", 0)), "payload_digest": first["digest"], "intact": whole}
    try:
        payload = unchunked(body) if sent.get(b"transfer-encoding") == b"chunked" else body
    except ValueError:
        return out | {"payload_bytes": None, "payload_digest": None, "intact": False}
    return out | {"payload_bytes": len(payload), "payload_digest": (d := digest(payload)),
                  "intact": whole and first["digest"] in (None, d), "payload": payload if payloads else None}


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row for each response or revisit record below ``path``; a record
    that is there twice counts once.

    Columns: record_id, target_uri, record_type, refers_to, payload_bytes,
    payload_digest, payload (null for a revisit, or if not asked for) and
    intact: all segments are there, the total length is right, and the
    payload has the digest that the record names.  A payload whose framing
    is broken is null, with its length and digest.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("record_id", pa.string()), ("segment", pa.int32()), ("split", pa.bool_()),
                            ("total", pa.int64()), ("target_uri", pa.string()), ("record_type", pa.string()),
                            ("refers_to", pa.string()), ("digest", pa.string()), ("block", pa.binary())])
        for content in (c.as_buffer() for b in batches for c in b.column("content")):
            rows, held = [], 0
            for f, block in parse_records(content.to_pybytes() if content else b""):
                if f["WARC-Type"] in ("response", "revisit", "continuation"):
                    name = lambda k: f[k].strip("<>") if k in f else None
                    rows.append({
                        "record_id": name("WARC-Segment-Origin-ID") or name("WARC-Record-ID"),
                        "segment": int(f.get("WARC-Segment-Number", 1)), "split": "WARC-Segment-Number" in f,
                        "total": int(f["WARC-Segment-Total-Length"]) if "WARC-Segment-Total-Length" in f else None,
                        "target_uri": f.get("WARC-Target-URI"), "record_type": f["WARC-Type"], "refers_to": name("WARC-Refers-To"),
                        "digest": f["WARC-Payload-Digest"].split(":")[-1] if "WARC-Payload-Digest" in f else None, "block": block})
                    held += len(block)
                if held > 8 << 20:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("record_id", pa.string()), ("target_uri", pa.string()), ("record_type", pa.string()),
                            ("refers_to", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                            ("payload", pa.binary()), ("intact", pa.bool_())])
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                yield pa.RecordBatch.from_pylist([{"record_id": r["record_id"]} | _restore(r["segments"], payloads)
                                                  for r in batch.slice(start, 256).to_pylist()], schema)

    parts = spark.read.format("binaryFile").load(path).select("content").mapInArrow(
        parse, "record_id string, segment int, split boolean, total long, target_uri string, record_type string, "
               "refers_to string, digest string, block binary")
    fields = [c for c in parts.columns if c != "record_id"]
    return parts.groupBy("record_id").agg(F.collect_list(F.struct(*fields)).alias("segments")).mapInArrow(restore, READ)
