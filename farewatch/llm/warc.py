"""Web archives: a writer that stores equal payloads once, and a sequential reader.

Archives are gzip files with one member per record.  The reader inflates a
member piece by piece, takes as many bytes as the record's Content-Length says
and checks them against its digests, so it needs memory for one record at most.
Files are opened through Arrow's file systems, which reach the same shared
stores as Spark.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote
from uuid import uuid4

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, functions as F

from farewatch.config import new_work_dir
from farewatch.llm.tables import saved, small_batches

_READ = 1 << 16
#: Compressed bytes after which a task begins its next archive.
ARCHIVE_BYTES = 8 << 20
RECORD = ("path string, position long, record_type string, record_id string, target_uri string, refers_to string, "
          "payload binary, payload_length long, payload_sha1 string, intact boolean")


def _sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_bytes(record_id: str, uri: str | None, payload: bytes, digest: str, refers_to: str | None,
                 date: str) -> bytes:
    """One record with its HTTP response; a revisit has only the response's head."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = head.encode() + (b"" if refers_to else payload)
    fields = [("WARC-Type", "revisit" if refers_to else "response"), ("WARC-Record-ID", f"<{record_id}>"),
              ("WARC-Date", date), ("Content-Type", "application/http;msgtype=response"),
              ("WARC-Payload-Digest", digest), ("WARC-Block-Digest", _sha1(block)), ("Content-Length", len(block))]
    if uri is not None:
        fields.append(("WARC-Target-URI", quote(uri, safe="".join(map(chr, range(33, 127))))))
    if refers_to:
        fields += [("WARC-Refers-To", f"<{refers_to}>"),
                   ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str | None = None, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", revisit_bytes: int = 1000) -> DataFrame:
    """Write a record for each page; returns ``path`` and ``records`` of each archive.

    Of pages whose payloads are equal and have ``revisit_bytes`` at least, the
    one with the largest id is stored and the others revisit it.  A null page is
    an empty payload.  Rows that repeat that id and payload are each stored, as
    are pages with a null id that equal no page with one.

    A task that is run again writes files of new names, and only those of the
    attempt that ended are returned.
    """
    small_batches()
    spark = pages.sparkSession
    folder = folder or new_work_dir(spark, "archives")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    kept = (rows.where(F.length("payload") >= revisit_bytes).groupBy("digest")
            .agg(F.max("id").alias("keep"), F.count("*").alias("n")).where("n > 1").select("digest", "keep"))
    rows = rows.join(saved(kept, "equal-payloads"), "digest", "left")
    rows = rows.select(F.col("id").cast("string"), "url", "payload",
                       F.when(F.col("id").eqNullSafe(F.col("keep")), None).otherwise(F.col("keep"))
                       .cast("string").alias("refers_to"))

    def written(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        name, out, size, count = "", None, 0, 0
        for batch in batches:
            for row in batch.itertuples():
                if out is None:
                    name, size, count = f"{uuid4().hex}.warc.gz", 0, 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                record = record_bytes(_uri(row.id), row.url, row.payload, _sha1(row.payload),
                                      None if row.refers_to is None else _uri(row.refers_to), date)
                packer = zlib.compressobj(6, wbits=31)
                member = packer.compress(record) + packer.flush()
                out.write(member)
                size, count = size + len(member), count + 1
                if size >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pd.DataFrame({"path": [f"{folder}/{name}"], "records": [count]})
        if out is not None:
            out.close()
            yield pd.DataFrame({"path": [f"{folder}/{name}"], "records": [count]})

    return saved(rows.mapInPandas(written, "path string, records long"), "archive-list")


def _uri(record: str | None) -> str:
    return f"urn:page:{'' if record is None else quote(record)}"


class Member:
    """One gzip member of a stream, inflated as far as it is read."""

    def __init__(self, stream, waiting: bytes):
        self.stream, self.raw, self.plain = stream, waiting, b""
        self.inflater = zlib.decompressobj(wbits=31)

    def more(self) -> bool:
        """Inflate some more; False at the end of the member."""
        if self.inflater.eof:
            return False
        self.raw = self.raw or self.stream.read(_READ)
        inflated = self.inflater.decompress(self.raw, _READ)
        if not (self.raw or inflated or self.inflater.eof):
            raise EOFError("the archive ends inside a record")
        self.plain += inflated
        self.raw = self.inflater.unused_data if self.inflater.eof else self.inflater.unconsumed_tail
        return True

    def until(self, mark: bytes) -> bytes:
        searched = 0
        while (at := self.plain.find(mark, searched)) < 0:
            searched = max(0, len(self.plain) - len(mark) + 1)
            if not self.more():
                raise ValueError("a record's header has no end")
        found, self.plain = self.plain[:at], self.plain[at + len(mark):]
        return found

    def exactly(self, size: int) -> bytes:
        parts, left = [], size
        while left:
            if not self.plain and not self.more():
                raise ValueError("a record is shorter than its Content-Length")
            parts.append(self.plain[:left])
            self.plain = self.plain[left:]
            left -= len(parts[-1])
        return b"".join(parts)


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def read_records(stream) -> Iterator[dict]:
    """Records of one archive in order, each with whether its digests hold."""
    waiting, position = stream.read(_READ), 0
    while waiting:
        member = Member(stream, waiting)
        fields = _fields(member.until(b"\r\n\r\n"))
        block = member.exactly(int(fields["content-length"]))
        while member.more():
            if len(member.plain) > 4:
                raise ValueError("a record is longer than its Content-Length")
        if member.plain != b"\r\n\r\n":
            raise ValueError("a record doesn't end with two line ends")
        waiting = member.raw or stream.read(_READ)
        kind, http = fields["warc-type"], fields.get("content-type", "").startswith("application/http")
        head, payload = block.split(b"\r\n\r\n", 1) if http else (b"", block)
        digest, length = fields.get("warc-payload-digest"), len(payload)
        intact = fields.get("warc-block-digest") in (None, _sha1(block))
        if kind == "revisit":
            length, payload = int(_fields(head).get("content-length", 0)), None
        else:
            intact &= digest in (None, _sha1(payload))
            digest = _sha1(payload)
        plain = lambda name: (fields.get(name) or "").strip("<>") or None
        yield {"position": position, "record_type": kind, "record_id": plain("warc-record-id"),
               "target_uri": fields.get("warc-target-uri"), "refers_to": plain("warc-refers-to"), "payload": payload,
               "payload_length": length, "intact": intact,
               "payload_sha1": digest and base64.b32decode(re.sub("^sha1:", "", digest)).hex()}
        position += 1


def read_archives(spark: SparkSession, archives: DataFrame) -> DataFrame:
    """All records of the archives that column ``path`` names; a broken one ends the job."""
    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (path for batch in batches for path in batch["path"]):
            store, place = fs.FileSystem.from_uri(path)
            with store.open_input_stream(place, compression=None) as stream:
                held, size = [], 0
                for record in read_records(stream):
                    held.append({"path": path} | record)
                    size += len(record["payload"] or b"") + 500
                    if size > 4 << 20:
                        yield pd.DataFrame(held)
                        held, size = [], 0
                if held:
                    yield pd.DataFrame(held)

    # An archive is read by one task; they are small and dealt out evenly.
    tasks = max(1, archives.count())
    return archives.select("path").repartitionByRange(tasks, "path").mapInPandas(records, RECORD)
