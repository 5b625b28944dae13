"""Web archives: writing WARC files, a two-level capture index, and reading records back.

Every task writes one archive, each record compressed on its own, so that a byte range is
enough to read it. Pages with equal payloads are stored once: the page with the smallest id
is a ``response``, the others are ``revisit`` records that name it.

The index sorts captures by URL key (host labels reversed) over the whole collection and
packs them into compressed blocks. A sparse directory holds the first and last key of each
block, its file and its byte range. A lookup picks blocks by the directory, searches them by
bisection, and then reads just the ranges of the matching records.

Files go to a folder that all executors reach, through ``pyarrow.fs``. File names are unique
to each attempt and only those of finished tasks enter the index, so a repeated task does no harm.
"""

from __future__ import annotations

import bisect
import json
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CAPTURES = "url_key string, page_id long, file string, offset long, length long"
DIRECTORY = "first_key string, last_key string, file string, offset long, length long"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
BLOCK_LINES = 3000
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def url_key(url: str | None) -> str:
    """Sortable key of a URL: ``http://www.example.com/a`` gives ``com,example,www)/a``."""
    rest = (url or "").partition("://")[2]
    cut = min((i for c in "/?#" if (i := rest.find(c)) >= 0), default=len(rest))
    return ",".join(reversed(rest[:cut].lower().split("."))) + ")" + rest[cut:]


def _record(page: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    block = _HTTP if refers_to is not None else _HTTP + payload
    target = "".join(c if c > " " else f"%{ord(c):02X}" for c in url or "")
    head = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{'' if page is None else page}>",
            "WARC-Date": date, "WARC-Target-URI": target, "WARC-Payload-Digest": f"sha256:{digest}",
            "X-Payload-Length": len(payload)}
    if refers_to is not None:
        head |= {"WARC-Refers-To": f"<urn:page:{refers_to}>",
                 "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    head |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n") + pack.flush()


def parse_record(raw: bytes) -> dict:
    """One compressed record as a row of RECORDS; a revisit has no payload of its own."""
    head, _, block = zlib.decompress(raw, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    number = lambda name: int(v) if (v := fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")) else None
    response = fields["WARC-Type"] == "response"
    return {"page_id": number("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
            "refers_to": number("WARC-Refers-To"), "payload_bytes": int(fields["X-Payload-Length"]),
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
            "payload": block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")[2] if response else None}


def _writer(folder: str, ending: str):
    """(path of a new file, its stream)."""
    system, path = pa.fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{ending}"
    return f"{folder}/{name}", system.open_output_stream(f"{path}/{name}", compression=None)


def _ranges(rows: Iterator[tuple[str, int, int]]) -> Iterator[bytes]:
    """Bytes of each (file, offset, length); a file stays open while its ranges follow each other."""
    name, source = None, None
    for file, offset, length in rows:
        if file != name:
            system, path = pa.fs.FileSystem.from_uri(file)
            name, source = file, system.open_input_file(path)
        yield source.read_at(length, offset)


def _as_uri(folder: str) -> str:
    return folder if "://" in folder else f"file://{folder.removeprefix('file:')}"


def write_archives(pages: DataFrame, folder: str, smallest_shared: int = 100, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one record for each row of ``pages(page_id, url, html)`` below ``folder`` and index them.

    Returns the directory of the index. Null html is an empty payload, a null URL an empty one. Payloads under
    ``smallest_shared`` bytes are always stored. Rows with the smallest id of their payload are
    responses, also when that id repeats. An empty table gives an empty directory.
    """
    spark, folder = pages.sparkSession, _as_uri(folder)
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    shared = rows.where(F.octet_length("payload") >= smallest_shared).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first")
    rows = rows.join(shared, "digest", "left").select(
        "page_id", "url", "payload", "digest", F.expr("CASE WHEN page_id <> first THEN first END").alias("refers_to"))

    def write(batches):
        file, out, at = None, None, 0
        for batch in batches:
            found = []
            for page, url, payload, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    file, out = _writer(f"{folder}/archives", ".warc.gz")
                record = _record(page, url, payload, digest, refers_to, date)
                out.write(record)
                found.append({"url_key": url_key(url), "page_id": page, "file": file, "offset": at, "length": len(record)})
                at += len(record)
            yield pa.RecordBatch.from_pylist(found, _schema(CAPTURES))
        if out is not None:
            out.close()

    rows.mapInArrow(write, CAPTURES).write.parquet(f"{folder}/captures")
    ordered = spark.read.parquet(f"{folder}/captures").repartitionByRange("url_key", "page_id").sortWithinPartitions("url_key", "page_id")

    def pack(batches):
        file, out, at = None, None, 0
        for batch in batches:
            rows, found = batch.to_pylist(), []
            for i in range(0, len(rows), BLOCK_LINES):
                block = rows[i:i + BLOCK_LINES]
                if out is None:
                    file, out = _writer(f"{folder}/index", ".cdx.z")
                packed = zlib.compress("\n".join(json.dumps(list(r.values())) for r in block).encode())
                out.write(packed)
                found.append({"first_key": block[0]["url_key"], "last_key": block[-1]["url_key"], "file": file, "offset": at, "length": len(packed)})
                at += len(packed)
            yield pa.RecordBatch.from_pylist(found, _schema(DIRECTORY))
        if out is not None:
            out.close()

    ordered.mapInArrow(pack, DIRECTORY).write.parquet(f"{folder}/directory")
    return spark.read.parquet(f"{folder}/directory")


def _schema(ddl: str) -> pa.Schema:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in ddl.split(", "))])


def captures(directory: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Index entries of the blocks of ``directory``: all of them, or those with the given URL keys."""
    def run(batches):
        for batch in batches:
            found = []
            for packed in _ranges(zip(*(batch.column(k).to_pylist() for k in ("file", "offset", "length")))):
                rows = [json.loads(line) for line in zlib.decompress(packed).decode().split("\n")]
                for key in keys if keys is not None else [None]:
                    low, high = (0, len(rows)) if key is None else (
                        f(rows, key, key=lambda r: r[0]) for f in (bisect.bisect_left, bisect.bisect_right))
                    found += [dict(zip(("url_key", "page_id", "file", "offset", "length"), r)) for r in rows[low:high]]
            yield pa.RecordBatch.from_pylist(found, _schema(CAPTURES))
    return directory.mapInArrow(run, CAPTURES)


def read_records(entries: DataFrame) -> DataFrame:
    """The records (see RECORDS) of index entries, read file by file in the order of their places."""
    def run(batches):
        for batch in batches:
            places = list(zip(*(batch.column(k).to_pylist() for k in ("file", "offset", "length"))))
            for i in range(0, len(places), 500):
                yield pa.RecordBatch.from_pylist([parse_record(raw) for raw in _ranges(places[i:i + 500])], _schema(RECORDS))
    return entries.repartition("file").sortWithinPartitions("file", "offset").mapInArrow(run, RECORDS)


def lookup(spark: SparkSession, folder: str, urls: list[str]) -> DataFrame:
    """Records of the given URLs (a short list) in the collection below ``folder``."""
    keys = sorted({url_key(u) for u in urls})
    held = F.lit(False)
    for key in keys:
        held = held | F.lit(key).between(F.col("first_key"), F.col("last_key"))
    return read_records(captures(spark.read.parquet(f"{_as_uri(folder)}/directory").where(held), keys))
