"""Web archives (WARC) with a two-level capture index.

Archives hold one gzip member for each record, so a record can be read by its
offset alone.  The index is sorted by reversed-host URL keys and cut into
compressed blocks; a sparse directory keeps the first key of each block.  A
lookup searches the directory by bisection, reads the few blocks that can hold
the key, and then only the bytes of the records found there.

Files are written by Spark's text writer, so they appear only when a task has
succeeded, on any file system Spark can write to.  Byte ranges are read
through ``pyarrow.fs``, which knows local, HDFS and object stores.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from bisect import bisect_left, bisect_right
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.session import fresh_work_path, keep

BLOCK_CAPTURES = 1000
#: Blocks grow with the archive so that the directory never has more entries than this.
MOST_BLOCKS = 100_000


def url_key(url: str | None) -> str:
    """The URL with its host reversed, so that a domain's pages sort together; no scheme, port or fragment."""
    try:
        parts = urlsplit((url or "").strip())
        host = ",".join(reversed((parts.hostname or "").split(".")))
    except ValueError:  # not a URL: it is its own key
        return " ".join((url or "").split())
    query = f"?{parts.query}" if parts.query else ""
    return "".join(f"{host}){parts.path or '/'}{query}".split())


def _member(content: bytes) -> bytes:
    """A gzip member, without its last byte, which is zero and which the writer adds.

    The last bytes are the content's length, whose highest byte is zero below
    16 MB; behind longer contents an empty member is put, which ends so too.
    """
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    out = pack.compress(content) + pack.flush()
    return (out if out[-1] == 0 else out + zlib.compress(b"", wbits=31))[:-1]


def _write_members(members: DataFrame, path: str) -> None:
    """Writes a binary column as files of gzip members."""
    members.select(F.col(members.columns[0]).cast("string")).write.option("lineSep", "\0").text(path)


def _files(spark: SparkSession, path: str) -> DataFrame:
    """A row for each file of a folder; many files go to many tasks."""
    listed = spark.read.format("binaryFile").load(path).where("length > 0").select("path")
    return listed.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "path")


def _open(path: str):
    system, inner = fs.FileSystem.from_uri(path)
    return system.open_input_file(inner)


def _members(path: str):
    """(offset, length, content) of each gzip member; empty ones belong to the member before them."""
    with _open(path) as source:
        at, data, end = 0, b"", False
        held = None
        while True:
            unpack, content, size = zlib.decompressobj(31), [], 0
            while not unpack.eof:
                if not data:
                    data = source.read(1 << 20)
                    end = not data
                    if end:
                        break
                content.append(unpack.decompress(data))
                size += len(data) - len(unpack.unused_data)
                data = unpack.unused_data
            if end:
                break
            content = b"".join(content)
            if content:
                if held:
                    yield held
                held = (at, size, content)
            elif held:
                held = (held[0], held[1] + size, held[2])
            at += size
        if held:
            yield held


def _record(page_id: int, url: str | None, payload: bytes, digest: str, size: int, refers_to: int | None) -> bytes:
    kind = "response" if refers_to is None else "revisit"
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{page_id}>",
             f"WARC-Target-URI: {' '.join((url or '').split())}", "WARC-Date: 1970-01-01T00:00:00Z",
             f"WARC-Payload-Digest: sha1:{digest}", f"X-Payload-Length: {size}", "Content-Type: text/html; charset=utf-8"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
        payload = b""
    head = "\r\n".join([*lines, f"Content-Length: {len(payload)}", "", ""])
    return head.encode() + payload + b"\r\n\r\n"


def _headers(record: bytes) -> tuple[dict[str, str], bytes]:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)
    return fields, rest[:int(fields["Content-Length"])]


def _page_number(urn: str) -> int:
    return int(urn.removeprefix("<urn:page:").removesuffix(">"))


def write_archive(pages: DataFrame, path: str) -> None:
    """Writes a record for each page (``page_id``, ``url``, ``html``) to archives under ``path``.

    Of pages with equal payloads the one with the largest id is a response,
    the others revisit it.  A null html is an empty payload.  Rows without a
    page id cannot be named and are left out.
    """
    rows = pages.where("page_id is not null").select(
        F.col("page_id").cast("bigint").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    prints = rows.select("page_id", F.sha1("html").alias("digest"), F.octet_length("html").alias("size"))
    latest = prints.groupBy("digest").agg(F.max("page_id").alias("latest"), F.first("size").alias("size"))
    # Joined on the size as well, so that the rows of a frequent payload can be split over tasks.
    named = prints.join(latest, ["digest", "size"]).select("page_id", "digest", "latest").distinct()

    def records(batches):
        for batch in batches:
            made = []
            for row in batch.to_pylist():
                digest = base64.b32encode(bytes.fromhex(row["digest"])).decode()
                body = row["html"].encode()
                made.append(_member(_record(row["page_id"], row["url"], body, digest, len(body),
                                            None if row["latest"] == row["page_id"] else row["latest"])))
            yield pa.RecordBatch.from_pydict({"member": pa.array(made, pa.binary())})

    rows = rows.withColumn("digest", F.sha1("html"))
    _write_members(rows.join(named, ["page_id", "digest"]).mapInArrow(records, "member binary"), path)


def index_archive(spark: SparkSession, archive: str, path: str) -> DataFrame:
    """Writes the sorted index blocks of all archives under ``archive``; returns the directory of blocks."""
    def captures(batches):
        for batch in batches:
            for file in batch["path"].to_pylist():
                found = [(url_key((h := _headers(record)[0]).get("WARC-Target-URI")), _page_number(h["WARC-Record-ID"]),
                          file, at, size) for at, size, record in _members(file)]
                yield pa.RecordBatch.from_pydict(dict(zip(("key", "page_id", "file", "at", "size"), zip(*found))),
                                                 schema=pa.schema([("key", pa.string()), ("page_id", pa.int64()),
                                                                   ("file", pa.string()), ("at", pa.int64()), ("size", pa.int64())]))

    entries = keep(_files(spark, archive).mapInArrow(
        captures, "key string, page_id bigint, file string, at bigint, size bigint"), "captures")
    per_block = max(BLOCK_CAPTURES, -(-entries.count() // MOST_BLOCKS))

    def blocks(batches):
        lines: list[str] = []
        for batch in batches:
            lines += ["\t".join(map(str, row.values())) for row in batch.to_pylist()]
            while len(lines) >= per_block:
                yield pa.RecordBatch.from_pydict({"member": [_member("\n".join(lines[:per_block]).encode())]})
                del lines[:per_block]
        if lines:
            yield pa.RecordBatch.from_pydict({"member": [_member("\n".join(lines).encode())]})

    _write_members(entries.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
                   .mapInArrow(blocks, "member binary"), path)

    def directory(batches):
        for batch in batches:
            for file in batch["path"].to_pylist():
                for at, size, block in _members(file):
                    first, last = block.split(b"\n", 1)[0], block.rsplit(b"\n", 1)[-1]
                    yield pa.RecordBatch.from_pydict({
                        "first": [first.split(b"\t")[0].decode()], "last": [last.split(b"\t")[0].decode()],
                        "file": [file], "at": [at], "size": [size]})

    return _files(spark, path).mapInArrow(directory, "first string, last string, file string, at bigint, size bigint")


def read_captures(urls: DataFrame, directory: DataFrame) -> DataFrame:
    """The records of all captures of the given ``url`` values.

    Returns ``page_id``, ``url``, ``payload`` (null for a revisit), ``payload_bytes``,
    ``payload_digest``, ``record_type`` and ``refers_to``.
    """
    blocks = sorted(map(tuple, directory.collect()))  # at most MOST_BLOCKS and one for each task
    firsts, lasts = [b[0] for b in blocks], [b[1] for b in blocks]

    def find(batches):
        seen, lines = None, {}
        for batch in batches:
            out = []
            for key in batch["key"].to_pylist():
                for i in range(bisect_left(lasts, key), bisect_right(firsts, key)):
                    if seen != i:
                        seen, lines = i, {}
                        with _open(blocks[i][2]) as source:
                            content = zlib.decompress(source.read_at(blocks[i][4], blocks[i][3]), wbits=31)
                        for line in content.decode().split("\n"):
                            own, _, file, at, size = line.split("\t")
                            lines.setdefault(own, []).append((file, int(at), int(size)))
                    out += lines.get(key, [])
            yield pa.RecordBatch.from_pydict({
                "file": pa.array([o[0] for o in out], pa.string()), "at": pa.array([o[1] for o in out], pa.int64()),
                "size": pa.array([o[2] for o in out], pa.int64())})

    def fetch(batches):
        name, source = None, None
        for batch in batches:
            rows = []
            for place in batch.to_pylist():
                if place["file"] != name:
                    name, source = place["file"], _open(place["file"])
                fields, body = _headers(zlib.decompress(source.read_at(place["size"], place["at"]), wbits=31))
                revisit = fields["WARC-Type"] == "revisit"
                if not revisit:
                    digest, size = base64.b32encode(hashlib.sha1(body).digest()).decode(), len(body)
                else:
                    digest, size = fields["WARC-Payload-Digest"].removeprefix("sha1:"), int(fields["X-Payload-Length"])
                rows.append({"page_id": _page_number(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"),
                             "payload": None if revisit else body, "payload_bytes": size, "payload_digest": digest,
                             "record_type": fields["WARC-Type"],
                             "refers_to": _page_number(fields["WARC-Refers-To"]) if revisit else None})
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                ("page_id", pa.int64()), ("url", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
                ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]))

    key = F.udf(url_key)
    places = (urls.select(key(F.regexp_replace(F.trim(F.coalesce("url", F.lit(""))), r"\s+", " ")).alias("key")).distinct()
              .repartitionByRange("key").sortWithinPartitions("key")
              .mapInArrow(find, "file string, at bigint, size bigint"))
    return (places.repartitionByRange("file", "at").sortWithinPartitions("file", "at").mapInArrow(
        fetch, "page_id bigint, url string, payload binary, payload_bytes bigint, payload_digest string, "
               "record_type string, refers_to bigint"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives every row of ``pages`` and reads each one back through the capture index."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    archive, index = fresh_work_path(spark, "archive"), fresh_work_path(spark, "archive-index")
    write_archive(pages, archive)
    return read_captures(pages, index_archive(spark, archive, index)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
