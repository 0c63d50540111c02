"""Web archives: written with an index, read back by byte ranges.

Records go into WARC files with one gzip member each. The index names every
record's archive, offset, length, URL and payload digest, so that selected
records can be read without the rest: their ranges are sorted, and
neighbouring ones share one read.
"""

from __future__ import annotations

import base64
import datetime
import gzip
import os
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exposcore.llm.words import whole_text
from exposcore.sources.tables import job_dir, materialize, table_path

#: Size at which a task starts a new archive.
ARCHIVE_BYTES = 1 << 30
#: Ranges this close share a read of at most READ_BYTES (or one record).
GAP_BYTES, READ_BYTES = 1 << 16, 1 << 23
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "page_id long, url string, digest string, record_type string, archive string, offset long, length long"
RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload string"


def _record(row: dict, digest: str, date: str) -> bytes:
    """One WARC record. A revisit has no payload, only that of the record it refers to."""
    fields = {"WARC-Type": row["record_type"], "WARC-Record-ID": f"<urn:page:{'' if row['page_id'] is None else row['page_id']}>", "WARC-Date": date, "WARC-Payload-Digest": f"sha1:{digest}", "WARC-Payload-Length": row["bytes"]}
    if row["url"] is not None:
        fields["WARC-Target-URI"] = row["url"].replace("\r", "%0D").replace("\n", "%0A")
    payload = (row["html"] or "").encode()
    if row["record_type"] == "revisit":
        fields |= {"WARC-Profile": REVISIT, "WARC-Refers-To": f"<urn:page:{row['first']}>"}
        payload = b""
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + f"Content-Length: {len(payload)}\r\n\r\n"
    return head.encode() + payload + b"\r\n\r\n"


def _parsed(record: bytes) -> dict:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    number = lambda name: int(v) if (v := fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")) else None
    return {
        "page_id": number("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"], "refers_to": number("WARC-Refers-To"),
        "payload_bytes": int(fields["WARC-Payload-Length"]), "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "payload": rest[: int(fields["Content-Length"])].decode(),
    }


def write_archives(pages: DataFrame, folder: str, captured: datetime.datetime | None = None) -> DataFrame:
    """Write one record per row of ``pages`` (page_id, url, html) below ``folder``; returns the index.

    ``captured`` is when the pages were fetched, in UTC; by default it is now.

    Of records with equal payloads the one with the smallest page_id is the
    response and the others revisit it. A null html is an empty payload.
    Repeated rows get records of their own; rows without an id revisit one
    with an id, or are responses where there is none. A task that is run
    again writes new archives, and the index names only those of the run that
    counts. An empty table gives an empty index.
    """
    date = (captured or datetime.datetime.now(datetime.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = whole_text("html")
    rows = pages.select(F.col("page_id").cast("long"), "url", html.alias("html"), F.sha1(html).alias("sha1"), F.octet_length(html).cast("long").alias("bytes"))
    first = rows.groupBy("sha1", "bytes").agg(F.min("page_id").alias("first"))
    again = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    rows = rows.join(first, ["sha1", "bytes"]).withColumn("record_type", F.when(again, "revisit").otherwise("response"))
    rows = rows.withColumn("html", F.when(~again, F.col("html")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        out, name, at = None, "", 0
        for batch in batches:
            index = []
            for row in batch.to_pylist():
                if out is None or at >= ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    name, at = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{base}/{name}", compression=None)
                digest = base64.b32encode(bytes.fromhex(row["sha1"])).decode()
                member = gzip.compress(_record(row, digest, date), 6, mtime=0)
                out.write(member)
                index.append({"page_id": row["page_id"], "url": row["url"], "digest": digest, "record_type": row["record_type"], "archive": name, "offset": at, "length": len(member)})
                at += len(member)
            yield pa.RecordBatch.from_pylist(index, INDEX_SCHEMA)
        if out is not None:
            out.close()

    return materialize(rows.mapInArrow(write, INDEX))


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that rows of an index name, read by sorted and merged byte ranges."""
    rows = index.select("archive", "offset", "length").repartitionByRange("archive", "offset").sortWithinPartitions("archive", "offset")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        for batch in batches:
            runs: list[list[dict]] = []
            for row in batch.to_pylist():
                last = runs[-1][-1] if runs else None
                near = last and last["archive"] == row["archive"] and row["offset"] - last["offset"] - last["length"] <= GAP_BYTES
                if near and row["offset"] + row["length"] - runs[-1][0]["offset"] <= READ_BYTES:
                    runs[-1].append(row)
                else:
                    runs.append([row])
            for run in runs:
                start = run[0]["offset"]
                with store.open_input_file(f"{base}/{run[0]['archive']}") as f:
                    data = f.read_at(run[-1]["offset"] + run[-1]["length"] - start, start)
                members = (data[r["offset"] - start : r["offset"] - start + r["length"]] for r in run)
                yield pa.RecordBatch.from_pylist([_parsed(zlib.decompress(m, 31)) for m in members], RECORD_SCHEMA)

    return rows.mapInArrow(read, RECORD)


_KINDS = {"long": pa.int64(), "string": pa.string()}
INDEX_SCHEMA, RECORD_SCHEMA = (pa.schema([(n, _KINDS[k]) for n, k in (f.split() for f in s.split(", "))]) for s in (INDEX, RECORD))


def archive_pages(spark: SparkSession, src_dir: str, out_dir: str | None = None) -> DataFrame:
    """Archive the ``pages`` table and list its records as read back from the archives."""
    folder = os.path.join(out_dir or job_dir(spark, "archives"), "warc")
    index = write_archives(spark.read.parquet(table_path(src_dir, "pages")), folder)
    return read_records(index, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
