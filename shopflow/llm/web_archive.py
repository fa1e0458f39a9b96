"""Web archives (WARC 1.1) with a two-level capture index.

Pages are written as gzip-compressed records, each readable on its own. A payload that another record
already holds is not stored again: its record is a revisit that refers to the one response.

The index lists every capture by its URL with the host reversed (``com,example)/path``), so a site's
pages lie together. Sorted entries are compressed in blocks of a few thousand; a sparse directory at
the end of each index file holds every block's first key. To find a URL, the file, then the block and
then the entry are found by binary search, and only the record's own bytes are read.

Tasks name their files freshly on every attempt; tables written last list those of the successful ones.
"""

from __future__ import annotations

import base64
import bisect
import gzip
import hashlib
import json
import re
import struct
import zlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.inputs import keep
from shopflow.llm.shared_files import new_file, open_storage
from shopflow.sources.storage import new_run_dir
from shopflow.sources.tables import table_path

LEAST_REVISIT_BYTES = 1000  # smaller payloads are stored again: a reference would save little
FILE_BYTES = 1 << 30
BLOCK_ENTRIES = 3000
READ_BYTES = 8 << 20  # neighbouring records are read together up to this size
RECORD_ID = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def url_key(url: str | None) -> str:
    """Sort key of a URL: reversed host, then path and query; scheme, port, ``www.`` and fragment go."""
    if not url:
        return ""
    try:
        parts = urlsplit(url if "//" in url else f"//{url}")
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return url
    query = f"?{parts.query}" if parts.query else ""
    return ",".join(reversed(host.split("."))) + ")" + (parts.path or "/") + query


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, response_id: int | None, written: str) -> bytes:
    revisit = response_id is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{RECORD_ID}{'' if page_id is None else page_id}>",
        "WARC-Date": written,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or ""),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
    }
    if revisit:
        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<{RECORD_ID}{response_id}>"}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def _parse(record: bytes) -> dict:
    """The page that a record stands for; a response's payload is checked against its digest."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = int(next(x for x in http.decode().split("\r\n") if x.startswith("Content-Length: ")).split(": ")[1])
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and (len(payload) != length or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    number = lambda field: int(n) if (n := fields[field].removeprefix(f"<{RECORD_ID}").rstrip(">")) else None
    return {
        "page_id": number("WARC-Record-ID"),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": number("WARC-Refers-To") if revisit else None,
        "payload_bytes": length,
        "payload_digest": digest,
        "payload": None if revisit else payload,
    }


PAGE_SCHEMA = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
CAPTURE_SCHEMA = "key string, file string, at long, size long"


def _pages(rows: list[dict]) -> pa.RecordBatch:
    types = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(n, types[t]) for n, t in (c.split() for c in PAGE_SCHEMA.split(", "))])
    return pa.RecordBatch.from_pylist(rows, schema)


def _archiver(folder: str, written: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream, name, at = None, "", 0
        for batch in batches:
            captures = {"key": [], "file": [], "at": [], "size": []}
            for page_id, url, html, digest, response_id in zip(*batch.columns, strict=True):
                if stream is None or at >= FILE_BYTES:
                    if stream is not None:
                        stream.close()
                    (name, storage, path), at = new_file(folder, ".warc.gz"), 0
                    stream = storage.open_output_stream(path, compression=None)
                payload = html.as_buffer().to_pybytes() if html.is_valid else b""
                record = _record(page_id.as_py(), url.as_py(), payload, digest.as_py(), response_id.as_py(), written)
                data = gzip.compress(record, 6, mtime=0)
                stream.write(data)
                for column, value in zip(captures.values(), (url_key(url.as_py()), name, at, len(data)), strict=True):
                    column.append(value)
                at += len(data)
            yield pa.RecordBatch.from_pydict(captures)
        if stream is not None:
            stream.close()

    return write


def _indexer(folder: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream, name, at, directory, held = None, "", 0, [], []

        def flush(rows: list[tuple]) -> None:
            nonlocal at
            data = zlib.compress("\n".join(json.dumps(r) for r in rows).encode())
            stream.write(data)
            directory.append((rows[0][0], at, len(data)))
            at += len(data)

        for batch in batches:
            if batch.num_rows and stream is None:
                name, storage, path = new_file(folder, ".index")
                stream = storage.open_output_stream(path, compression=None)
            held += zip(*(c.to_pylist() for c in batch.columns), strict=True)
            while len(held) >= BLOCK_ENTRIES:
                flush(held[:BLOCK_ENTRIES])
                held = held[BLOCK_ENTRIES:]
        if stream is None:
            return
        if held:
            flush(held)
        data = zlib.compress(json.dumps(directory).encode())
        stream.write(data + struct.pack("<Q", len(data)))
        stream.close()
        yield pa.RecordBatch.from_pydict({"first_key": [directory[0][0]], "index_file": [name], "blocks": pa.array([len(directory)], pa.int64())})

    return write


def _directory(file: pa.NativeFile) -> list[tuple[str, int, int]]:
    end = file.size() - 8
    (size,) = struct.unpack("<Q", file.read_at(8, end))
    return json.loads(zlib.decompress(file.read_at(size, end - size)))


def _entries(file: pa.NativeFile, at: int, size: int) -> list[list]:
    return [json.loads(line) for line in zlib.decompress(file.read_at(size, at)).split(b"\n")]


def write_archive(spark: SparkSession, pages: DataFrame, folder: str | None = None, written: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages(page_id, url, html)`` below ``folder`` (a fresh one by default), with their index.

    Returns the table of index files in key order: ``(folder, first_key, index_file, blocks)``. Of
    pages with an equal payload of at least 1,000 bytes, that with the largest id is the response and
    the others revisit it; rows that repeat this id hold the same capture and are responses too. A null
    html is an empty payload, a null url has an empty key, and a null id stays null. An empty table
    gives no file. Other columns are ignored. ``written`` is the date put into the records.
    """
    folder = folder or new_run_dir(spark, "web-archive")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", F.sha1(payload).alias("digest"))
    large = F.octet_length("html") >= LEAST_REVISIT_BYTES
    repeated = hashed.filter(large).groupBy("digest").agg(F.max("page_id").alias("response_id"), F.count("*").alias("n")).filter("n > 1")
    first = F.col("page_id").eqNullSafe(F.col("response_id"))
    known = hashed.join(repeated.drop("n"), "digest", "left").select(
        "page_id", "url", "html", "digest", F.when(~first, F.col("response_id")).alias("response_id")
    )
    captures = keep(known.mapInArrow(_archiver(folder, written), CAPTURE_SCHEMA), spark, "captures")
    ordered = captures.repartitionByRange("key", "file", "at").sortWithinPartitions("key", "file", "at")
    index = keep(ordered.mapInArrow(_indexer(folder), "first_key string, index_file string, blocks long"), spark, "capture-index")
    return index.select(F.lit(folder).alias("folder"), "first_key", "index_file", "blocks")


def _read_blocks(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rows:
        for row in batch.to_pylist():
            storage, path = open_storage(row["folder"])
            with storage.open_input_file(f"{path}/{row['index_file']}") as file:
                _, at, size = _directory(file)[row["block"]]
                columns = zip(*_entries(file, at, size), strict=True)
                found = dict(zip(("key", "file", "at", "size"), columns, strict=True))
            yield pa.RecordBatch.from_pydict({"folder": [row["folder"]] * len(found["key"])} | found)


def _read_records(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read captures sorted by file and place; records that touch are fetched together."""
    for batch in rows:
        wanted = batch.to_pylist()
        start = 0
        while start < len(wanted):
            end, first = start + 1, wanted[start]
            size = first["size"]
            while end < len(wanted) and size < READ_BYTES and wanted[end]["file"] == first["file"] and wanted[end]["at"] == first["at"] + size:
                size += wanted[end]["size"]
                end += 1
            storage, path = open_storage(first["folder"])
            with storage.open_input_file(f"{path}/{first['file']}") as file:
                data = memoryview(file.read_at(size, first["at"]))
            offsets = [(r["at"] - first["at"], r["size"]) for r in wanted[start:end]]
            yield _pages([_parse(gzip.decompress(data[at : at + n])) for at, n in offsets])
            start = end


def read_archive(index: DataFrame) -> DataFrame:
    """Every page of an archive, read back through its index: ``(page_id, url, record_type, refers_to,
    payload_bytes, payload_digest, payload)``. A revisit has no payload of its own."""
    block = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    blocks = index.select("folder", "index_file", block.alias("block")).repartition("index_file", "block")
    captures = blocks.mapInArrow(_read_blocks, f"folder string, {CAPTURE_SCHEMA}")
    # Stretches of a file go to one task, so records are read in the order in which they lie.
    stretch = F.floor(F.col("at") / (32 << 20))
    return captures.repartition("file", stretch).sortWithinPartitions("file", "at").mapInArrow(_read_records, PAGE_SCHEMA)


def _finder(files: list[tuple[str, str, str]]):
    firsts = [f[0] for f in files]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key in {url_key(u) for u in batch.column("url").to_pylist()}:
                # The file before the first one that starts at or after the key may end with it.
                for _, folder, name in files[max(0, bisect.bisect_left(firsts, key) - 1) : bisect.bisect_right(firsts, key)]:
                    storage, path = open_storage(folder)
                    with storage.open_input_file(f"{path}/{name}") as file:
                        directory = _directory(file)
                        keys = [d[0] for d in directory]
                        blocks = directory[max(0, bisect.bisect_left(keys, key) - 1) : bisect.bisect_right(keys, key)]
                        entries = [e for _, at, size in blocks for e in _entries(file, at, size)]
                    own = entries[bisect.bisect_left(entries, key, key=lambda e: e[0]) : bisect.bisect_right(entries, key, key=lambda e: e[0])]
                    if own:
                        columns = dict(zip(("key", "file", "at", "size"), zip(*own, strict=True), strict=True))
                        yield from _read_records([pa.RecordBatch.from_pydict({"folder": [folder] * len(own)} | columns)])

    return find


def find_pages(index: DataFrame, urls: DataFrame) -> DataFrame:
    """The captures of the wanted ``urls(url)``, found by binary search; columns as in ``read_archive``."""
    # One row per index file, each of which holds a task's share of all captures.
    files = [tuple(r) for r in index.orderBy("first_key").select("first_key", "folder", "index_file").collect()]
    return urls.select("url").distinct().mapInArrow(_finder(files), PAGE_SCHEMA)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives, read them back and tell how each one is stored."""
    index = write_archive(spark, spark.read.parquet(table_path(folder, "pages")))
    return read_archive(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
