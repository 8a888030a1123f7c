"""Web archives: one gzip member per WARC record, written in parallel and read by byte ranges.

The reader needs no index.  Each task gets a byte range of an archive, looks for gzip's first bytes
there, and takes a place for a record if the member that begins there decodes to a WARC header.
It owns the records that start inside its range and reads past the end to finish the last one.
Damaged members are passed over, and the search goes on behind them.

Archives are reached through ``pyarrow.fs``, so they can lie in any store that it can open.

Defined results for odd input: a null payload is written as an empty one; a null URL or record id
leaves its header out and is read back as null; repeated rows are separate records; an empty table writes no archive and reads back as
an empty table.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_dir
from ..sources.tables import table
from .stored import stored

MAGIC = b"\x1f\x8b\x08"
ARCHIVE_BYTES = 1 << 30
RANGE_BYTES = 16 << 20
#: Ranges are dealt evenly over as many tasks as there are ranges, up to this many.
MOST_TASKS = 20_000
CHUNK_BYTES = 1 << 20
#: Smaller payloads are always stored again rather than referred to.
REVISIT_BYTES = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD = pa.schema([
    ("archive", pa.string()), ("start", pa.int64()), ("record_type", pa.string()), ("record_id", pa.string()),
    ("refers_to", pa.string()), ("url", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
    ("payload", pa.binary())])


def _record(record_id: str | None, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to else http + payload
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    headers = {
        "WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": record_id and f"<{record_id}>", "WARC-Date": date,
        "WARC-Target-URI": url and "".join(url.splitlines()), "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": refers_to and f"<{refers_to}>", "WARC-Profile": refers_to and REVISIT_PROFILE,
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None) + "\r\n"
    packer = zlib.compressobj(6, wbits=31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write (record_id, url, payload, refers_to) as archives; returns (archive, bytes), stored.

    A row with ``refers_to`` becomes a revisit without payload.  Only archives of finished tasks are
    listed, so the files of tasks that were lost or repeated are never read.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        out, name, size = None, "", 0

        def closed() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_pydict({"archive": [name], "bytes": [size]})

        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("record_id", "url", "payload", "refers_to"))):
                record_id, url, payload, refers_to = (x.as_py() for x in row)
                if out is None:
                    name, size = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                member = _record(record_id, url, payload or b"", refers_to, date)
                out.write(member)
                size += len(member)
                if size >= ARCHIVE_BYTES:
                    yield closed()
                    out = None
        if out is not None:
            yield closed()

    return stored(pages.select("record_id", "url", "payload", "refers_to").mapInArrow(write, "archive string, bytes bigint"),
                  "archives-written")


class _Range:
    """The bytes of an open file from a moving place on, read in chunks."""

    def __init__(self, file, at: int):
        self.file, self.at, self.held = file, at, b""
        file.seek(at)

    def more(self) -> bool:
        chunk = self.file.read(CHUNK_BYTES)
        self.held += chunk
        return bool(chunk)

    def skip(self, n: int) -> None:
        self.at, self.held = self.at + n, self.held[n:]

    def find_magic(self, before: int) -> bool:
        """Move to the next possible start of a gzip member before the given place."""
        while self.at < before:
            found = self.held.find(MAGIC)
            if found >= 0:
                self.skip(found)
                return self.at < before
            self.skip(max(0, len(self.held) - len(MAGIC) + 1))
            if not self.more():
                return False
        return False

    def member(self) -> tuple[bytes, int] | None:
        """Content and length of the member that begins here, if it is a whole WARC record."""
        unpack, parts, used, checked = zlib.decompressobj(31), [], 0, False
        try:
            while not unpack.eof:
                if used == len(self.held) and not self.more():
                    return None
                parts.append(unpack.decompress(self.held[used : used + CHUNK_BYTES]))
                used = min(len(self.held), used + CHUNK_BYTES)
                if not checked and (checked := sum(map(len, parts)) >= 5) and not b"".join(parts).startswith(b"WARC/"):
                    return None
        except zlib.error:
            return None
        return b"".join(parts), used - len(unpack.unused_data)


def _parse(content: bytes) -> dict | None:
    head, found, rest = content.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    if not found or not version.startswith("WARC/") or not headers.get("content-length", "").isdigit():
        return None
    http, _, payload = rest[: int(headers["content-length"])].partition(b"\r\n\r\n")
    kind, digest = headers.get("warc-type"), headers.get("warc-payload-digest", "").removeprefix("sha1:")
    length = len(payload)
    if kind == "revisit":
        sizes = [line.split(b":")[1] for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
        length, payload = int(sizes[0]) if sizes else None, None
        digest = base64.b32decode(digest).hex() if digest else None
    else:
        digest = hashlib.sha1(payload).hexdigest()
    clean = lambda x: x and x.strip("<>")
    return {"record_type": kind, "record_id": clean(headers.get("warc-record-id")), "refers_to": clean(headers.get("warc-refers-to")),
            "url": headers.get("warc-target-uri"), "payload_digest": digest, "payload_bytes": length, "payload": payload}


def records_in_range(file, start: int, end: int) -> Iterator[tuple[int, dict]]:
    """Place and fields of each record that starts in [start, end) of an open archive."""
    here = _Range(file, start)
    while here.find_magic(end):
        member = here.member()
        record = member and _parse(member[0])
        if record:
            yield here.at, record
            here.skip(member[1])
        else:
            here.skip(1)


def read_archives(archives: DataFrame, folder: str, columns: list[str] | None = None, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Records of the listed archives (archive, bytes); ``columns`` picks from RECORD's fields."""
    wanted = pa.schema([f for f in RECORD if columns is None or f.name in columns])

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = FileSystem.from_uri(folder)
        rows, held = [], 0
        for batch in batches:
            for name, start in zip(batch.column("archive").to_pylist(), batch.column("start").to_pylist()):
                with store.open_input_file(f"{root}/{name}") as file:
                    for at, record in records_in_range(file, start, start + range_bytes):
                        record |= {"archive": name, "start": at}
                        rows.append({f: record[f] for f in wanted.names})
                        held += len(record["payload"] or b"") if "payload" in wanted.names else 100
                        if held >= CHUNK_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, wanted)
                            rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, wanted)

    kinds = {"string": "string", "int64": "bigint", "binary": "binary"}
    ranges = archives.select("archive", F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("bytes") - 1, F.lit(0)),
                                                             F.lit(range_bytes).cast("long"))).alias("start"))
    # A fixed number of tasks: the list of ranges is tiny, so Spark would otherwise merge it into one.
    tasks = min(max(1, ranges.count()), MOST_TASKS)
    return ranges.repartition(tasks).mapInArrow(read, ", ".join(f"{f.name} {kinds[str(f.type)]}" for f in wanted))


def with_revisits(pages: DataFrame, key: str, payload: str) -> DataFrame:
    """Add ``refers_to``: the largest key with the same payload, on rows whose own key is smaller.

    Rows without a key refer to none.
    """
    digest = F.when(F.octet_length(payload) >= REVISIT_BYTES, F.sha1(F.col(payload).cast("binary")))
    originals = (pages.select(key, digest.alias("__digest")).where("__digest is not null")
                 .groupBy("__digest").agg(F.max(key).alias("__largest"), F.min(key).alias("__smallest"))
                 .where("__smallest < __largest"))
    older = (pages.select(key, digest.alias("__digest")).join(originals, "__digest").where(F.col(key) < F.col("__largest"))
             .select(F.col(key).alias("__key"), F.col("__digest").alias("__same"), F.col("__largest").alias("refers_to")).distinct())
    return (pages.join(older, (F.col(key) == F.col("__key")) & (digest == F.col("__same")), "left")
            .drop("__key", "__same"))


def archive_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive every page, storing equal payloads once, and read the archives back."""
    pages = table(spark, sf_dir, "pages").select("page_id", "url", "html")
    urn = lambda c: F.concat(F.lit("urn:page:"), F.col(c).cast("string"))
    records = with_revisits(pages, "page_id", "html").select(
        urn("page_id").alias("record_id"), "url", F.col("html").cast("binary").alias("payload"), urn("refers_to").alias("refers_to"))
    folder = fresh_dir(spark, "archives")
    read = read_archives(write_archives(records, folder), folder,
                         ["record_type", "record_id", "refers_to", "url", "payload_digest", "payload_bytes"])
    number = lambda c: F.substring_index(c, ":", -1).cast("long")
    return read.select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                       number("refers_to").alias("refers_to"), "url")
