"""Web archives (WARC): writing captures, and reading them back as transactions.

A capture is a request, a response and a metadata record, tied together by
``WARC-Concurrent-To``. Equal payloads are stored once: the other captures of
a payload are ``revisit`` records that refer to the stored one.
"""

from __future__ import annotations

import base64
import hashlib
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.tables import staged

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
END = "\r\n\r\n"
MARK = "WARC/1."
RECORD = ("record_id string, type string, target_uri string, concurrent_to string, refers_to string, "
          "payload_digest string, payload_bytes long, payload binary, fields map<string,string>")


def payload_digest(payload: Column) -> Column:
    """Upper-case base32 SHA-1 of a binary column, as archives write payload digests."""
    digits = F.sha1(payload)
    letters = []
    for at in range(0, 40, 5):  # five hexadecimal digits make four letters
        twenty = F.conv(F.substring(digits, at + 1, 5), 16, 10).cast("int")
        letters += [F.substring(F.lit(BASE32), F.shiftright(twenty, shift).bitwiseAND(F.lit(31)) + 1, F.lit(1)) for shift in (15, 10, 5, 0)]
    return F.concat(*letters)


def _record(kind: Column | str, record_id: Column, fields: list[tuple[str, Column]], content: Column) -> Column:
    """A record's text up to its closing blank lines; fields that are null are left out."""
    kind = F.lit(kind) if isinstance(kind, str) else kind
    head = [("WARC-Type", kind), ("WARC-Record-ID", record_id), *fields,
            ("Content-Length", F.octet_length(content).cast("string"))]
    lines = F.concat_ws("\r\n", F.lit(MARK + "1"), *[F.concat(F.lit(f"{name}: "), value) for name, value in head])
    return F.concat(lines, F.lit(END), content)


def write_archive(captures: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Writes (capture_id, url, payload) as compressed archives under ``path``, three records each.

    A null payload is empty. Of the captures that share a payload of at least
    ``least_bytes`` bytes, the one with the largest id is stored as a response and
    the others revisit it; smaller payloads are always stored.
    """
    line = lambda text: F.regexp_replace(text, r"[\r\n]+", " ")  # a field is one line
    payload = F.coalesce(F.col("payload").cast("binary"), F.lit(b""))
    rows = (captures.select("capture_id", line(F.col("url")).alias("url"), payload.alias("payload"))
            .withColumn("digest", payload_digest(F.col("payload"))))
    shared = staged(rows.where(F.octet_length("payload") >= least_bytes).groupBy("digest")
                    .agg(F.max("capture_id").alias("stored"), F.count("*").alias("n")).where("n > 1").drop("n"), "payloads")
    rows = rows.join(shared, "digest", "left")
    revisit = (F.octet_length("payload") >= least_bytes) & (F.col("capture_id") < F.col("stored"))

    def name(part: str, capture: str = "capture_id") -> Column:
        return F.concat(F.lit("<urn:capture:"), F.col(capture).cast("string"), F.lit(f":{part}>"))

    date = ("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"))
    target, main = ("WARC-Target-URI", F.col("url")), ("WARC-Concurrent-To", name("response"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("payload").cast("string"), F.lit(END))
    response = _record(
        F.when(revisit, "revisit").otherwise("response"), name("response"),
        [date, target, ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
         ("WARC-Refers-To", F.when(revisit, name("response", "stored"))),
         ("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
         ("Content-Type", F.lit("application/http; msgtype=response"))],
        F.when(revisit, http).otherwise(F.concat(http, F.col("payload").cast("string"))))
    request = _record("request", name("request"), [date, target, main, ("Content-Type", F.lit("application/http; msgtype=request"))],
                      F.concat(F.lit("GET "), F.coalesce("url", F.lit("/")), F.lit(" HTTP/1.1" + END)))
    metadata = _record("metadata", name("metadata"), [date, target, main, ("Content-Type", F.lit("application/warc-fields"))],
                       F.concat(F.lit("capture-id: "), F.coalesce(F.col("capture_id").cast("string"), F.lit("")), F.lit("\r\n")))
    (rows.select(F.explode(F.array(request, response, metadata)).alias("value"))
     .write.option("lineSep", END).option("compression", "gzip").text(path))


def _fields(head: bytes) -> dict[str, str]:
    """Header lines as a map of lower-case names to values; folded lines join the one before."""
    lines = re.sub(rb"\r?\n[ \t]+", b" ", head).decode("utf-8", "replace").split("\r\n")
    return {name.strip().lower(): value.strip() for name, colon, value in (line.partition(":") for line in lines) if colon}


def parse_record(text: bytes) -> dict | None:
    """A record from the text after its version mark; None while content is missing."""
    head, _, content = text.partition(b"\r\n\r\n")
    fields = _fields(head)
    length = int(fields.get("content-length", 0) or 0)
    if len(content) < length:
        return None
    content = content[:length]
    kind, inner, payload = fields.get("warc-type"), {}, content
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = content.partition(b"\r\n\r\n")
        inner = _fields(http.partition(b"\r\n")[2])  # without the request or status line
    elif kind == "metadata":
        inner = _fields(content)
    digest, size = fields.get("warc-payload-digest", "").rpartition(":")[2] or None, len(payload)
    if kind == "revisit":
        size = int(inner.get("content-length", 0) or 0)
    elif kind == "response":
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return {"record_id": fields.get("warc-record-id"), "type": kind, "target_uri": fields.get("warc-target-uri"),
            "concurrent_to": fields.get("warc-concurrent-to"), "refers_to": fields.get("warc-refers-to"),
            "payload_digest": digest, "payload_bytes": size, "payload": payload, "fields": list(inner.items())}


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives under ``path``.

    Files are streamed, never held whole. They are cut at version marks, and a
    record whose content quotes such a mark is put together again by its length.
    A record that its file ends in the middle of is left out. Compressed archives
    are best: one that is not may be split where a payload quotes a mark.
    """
    schema = pa.schema([("record_id", pa.string()), ("type", pa.string()), ("target_uri", pa.string()), ("concurrent_to", pa.string()),
                        ("refers_to", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload", pa.binary()), ("fields", pa.map_(pa.string(), pa.string()))])

    def parse(batches):
        held, file = None, None
        for batch in batches:
            found = []
            for text, at in zip(batch["value"].to_pylist(), batch["file"].to_pylist()):
                if at != file:
                    held, file = None, at
                text = text if held is None else held + MARK.encode() + text
                record = parse_record(text) if text.strip() else None
                held = text if record is None and text.strip() else None
                if record:
                    found.append(record)
            yield pa.RecordBatch.from_pylist(found, schema)

    pieces = spark.read.option("lineSep", MARK).text(path).select(F.col("value").cast("binary").alias("value"), F.col("_metadata.file_path").alias("file"))
    return pieces.mapInArrow(parse, RECORD)


def transactions(records: DataFrame) -> DataFrame:
    """One nested row per capture: its response or revisit, with the request and the metadata concurrent to it.

    The parts are structs; a part that the archives lack is null. Records that
    repeat an id count once, as do further requests or metadata of one response.
    """
    main = records.where(F.col("type").isin("response", "revisit")).dropDuplicates(["record_id"])

    def part(kind: str) -> DataFrame:
        own = records.where((F.col("type") == kind) & F.col("concurrent_to").isNotNull())
        return own.groupBy(F.col("concurrent_to").alias("record_id")).agg(
            F.min_by(F.struct(F.col("record_id").alias("id"), "target_uri", "fields"), "record_id").alias(kind))

    response = F.struct("type", "target_uri", "refers_to", "payload_digest", "payload_bytes", "payload", "fields").alias("response")
    whole = main.join(part("request"), "record_id", "left").join(part("metadata"), "record_id", "left")
    return whole.select("record_id", response, "request", "metadata")  # payloads that nobody asks for are not shuffled
