"""WARC archives of web pages with a two-level index of captures.

Every record is a gzip member of its own, so one read of the right range yields it. The
captures, sorted by URL keys with the host reversed, lie in compressed blocks; each index
file ends with a directory of its blocks' first keys. A lookup searches that directory,
reads the blocks that can hold the key, and then only the records they name.

Files are written by tasks under names of their own. They count only once the table that
names them is complete, so those of a lost executor are never read.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import math
import struct
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from urllib.parse import quote, urlsplit

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.llm.storage import stored

REVISIT_BYTES = 1000
BLOCK_LINES = 1000
FILE_BYTES = 1 << 30
READ_SPAN = 16 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
CAPTURES = "key string, page_id long, file string, at long, length long"


def target_uri(url: Column, page_id: Column) -> Column:
    """The page's URL, or a name made of its id where it has none."""
    return F.coalesce(url, F.concat(F.lit("urn:page:"), page_id.cast("string")))


def url_key(url: str) -> str:
    """Sort key with the host's labels reversed: ``com,example,www)/path?query``."""
    try:
        parts = urlsplit(url)
        host = parts.hostname
    except ValueError:
        host = None
    if not host:
        return url
    query = f"?{parts.query}" if parts.query else ""
    return ",".join(reversed(host.split("."))) + ")" + (parts.path or "/") + query


def _open(path: str):
    return fs.FileSystem.from_uri(path)


class _Output:
    """A file that this task makes; ``add`` returns where the bytes went."""

    def __init__(self, folder: str, ending: str):
        self.name = f"{uuid.uuid4().hex}{ending}"
        store, path = _open(folder)
        store.create_dir(path, recursive=True)
        self.stream, self.at = store.open_output_stream(f"{path}/{self.name}", compression=None), 0

    def add(self, data: bytes) -> int:
        self.stream.write(data)
        self.at += len(data)
        return self.at - len(data)


class _Input:
    """Reads ranges of the files of one folder, keeping the last file open."""

    def __init__(self, folder: str):
        self.store, self.path = _open(folder)
        self.name = self.file = None

    def use(self, name: str):
        if name != self.name:
            self.name, self.file = name, self.store.open_input_file(f"{self.path}/{name}")
        return self.file


def make_record(page_id: int, uri: str, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record: the payload in an HTTP response, or for a revisit its headers alone."""
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{page_id}>",
              "WARC-Date": date, "WARC-Target-URI": quote(uri, safe="%/:=&?~#+!$,;'@()*[]|"),
              "WARC-Payload-Digest": f"sha1:{digest}", "WARC-Payload-Length": str(len(payload)),
              "Content-Type": "application/http; msgtype=response"}
    block = HTTP_HEAD % len(payload)
    if refers_to is None:
        block += payload
    else:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": PROFILE}
    fields["Content-Length"] = str(len(block))
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 3, mtime=0)


def parse_record(data: bytes) -> dict:
    """Header fields and payload of one compressed record; a revisit has no payload."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    body = block.partition(b"\r\n\r\n")[2] if fields["WARC-Type"] == "response" else None
    return {"fields": fields, "payload": body}


def write_archives(pages: DataFrame, folder: str, date: str, revisit_bytes: int = REVISIT_BYTES) -> DataFrame:
    """Write a record for each page and return the captures: key, page, file and byte range.

    Of equal payloads of at least ``revisit_bytes``, the page with the largest id gets the
    full response and the others revisit it. Null html is an empty payload.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", target_uri(F.col("url"), F.col("page_id")).alias("uri"), payload.alias("payload"),
                        F.sha1(payload).alias("digest"))
    first = (rows.where(F.octet_length("payload") >= revisit_bytes).groupBy("digest")
             .agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n"))
    rows = rows.join(first, "digest", "left").withColumn(
        "refers_to", F.when(F.col("refers_to") != F.col("page_id"), F.col("refers_to")))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out = None
        for part in batches:
            found = []
            for page, uri, data, digest, refers in part[["page_id", "uri", "payload", "digest", "refers_to"]].itertuples(
                    index=False):
                if out is None or out.at >= FILE_BYTES:
                    if out:
                        out.stream.close()
                    out = _Output(folder, ".warc.gz")
                record = make_record(page, uri, data, digest, None if pd.isna(refers) else int(refers), date)
                found.append((url_key(uri), page, out.name, out.add(record), len(record)))
            yield pd.DataFrame(found, columns=["key", "page_id", "file", "at", "length"])
        if out:
            out.stream.close()

    return stored(rows.mapInPandas(run, CAPTURES), "captures")


def write_index(captures: DataFrame, folder: str, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Write the sorted captures as compressed blocks; return each index file's first and last key."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out, directory, lines, last = None, [], [], ""

        def close_block() -> None:
            data = zlib.compress("\n".join(map(json.dumps, lines)).encode())
            directory.append((lines[0][0], out.add(data), len(data)))
            lines.clear()

        for part in batches:
            for line in part.itertuples(index=False, name=None):
                out = out or _Output(folder, ".idx")
                lines.append(line)
                last = line[0]
                if len(lines) == block_lines:
                    close_block()
        if out:
            if lines:
                close_block()
            data = zlib.compress(json.dumps(directory).encode())
            out.add(data + struct.pack("<Q", len(data)))
            out.stream.close()
            yield pd.DataFrame({"file": [out.name], "first": [directory[0][0]], "last": [last]})

    ordered = captures.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    return stored(ordered.mapInPandas(run, "file string, first string, last string"), "index-files")


def find_captures(uris: DataFrame, index_files: DataFrame, folder: str) -> DataFrame:
    """All captures of the URLs in ``uris(uri)``, each capture once.

    The driver reads one row per index file, of which there are as many as tasks wrote.
    """
    files = sorted((r["first"], r["last"], r["file"]) for r in index_files.collect())
    firsts, lasts = [f[0] for f in files], [f[1] for f in files]

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            yield pd.DataFrame({"key": [url_key(u) for u in part["uri"]]})

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        source, name, starts, directory = _Input(folder), None, [], []
        for part in batches:
            found = []
            for key in part["key"]:
                for _, _, wanted in files[bisect_left(lasts, key):bisect_right(firsts, key)]:
                    if wanted != name:
                        name, file = wanted, source.use(wanted)
                        size = struct.unpack("<Q", file.read_at(8, file.size() - 8))[0]
                        directory = json.loads(zlib.decompress(file.read_at(size, file.size() - 8 - size)))
                        starts = [d[0] for d in directory]
                    for _, at, length in directory[max(0, bisect_left(starts, key) - 1):bisect_right(starts, key)]:
                        found.append((key, wanted, at, length))
            yield pd.DataFrame(found, columns=["key", "file", "at", "length"])

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        source, current, lines = _Input(folder), None, {}
        for part in batches:
            found = []
            for key, name, at, length in part[["key", "file", "at", "length"]].itertuples(index=False):
                if (name, at) != current:
                    current, lines = (name, at), {}
                    for row in zlib.decompress(source.use(name).read_at(length, at)).decode().split("\n"):
                        line = json.loads(row)
                        lines.setdefault(line[0], []).append(line)
                found += lines.get(key, [])
            yield pd.DataFrame(found, columns=["key", "page_id", "file", "at", "length"])

    wanted = uris.select("uri").mapInPandas(keys, "key string").distinct()
    blocks = (wanted.repartitionByRange("key").sortWithinPartitions("key")
              .mapInPandas(search, "key string, file string, at long, length long"))
    return blocks.repartition("file", "at").sortWithinPartitions("file", "at").mapInPandas(read, CAPTURES)


def read_records(captures: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """Read each capture's range: ``page_id, payload_bytes, payload_digest, record_type, refers_to[, payload]``.

    Size and digest of a response are those of the bytes read; a revisit states them.
    """
    page = lambda field: int(field.removeprefix("<urn:page:").removesuffix(">"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        source = _Input(folder)
        for part in batches:
            rows = []
            for name, at, length in part[["file", "at", "length"]].itertuples(index=False):
                record = parse_record(source.use(name).read_at(length, at))
                fields, body = record["fields"], record["payload"]
                known = body is None
                rows.append((page(fields["WARC-Record-ID"]), int(fields["WARC-Payload-Length"]) if known else len(body),
                             fields["WARC-Payload-Digest"].removeprefix("sha1:") if known else hashlib.sha1(body).hexdigest(),
                             fields["WARC-Type"], page(fields["WARC-Refers-To"]) if known else None,
                             body if payloads else None))
            found = pd.DataFrame(rows, columns=["page_id", "payload_bytes", "payload_digest", "record_type",
                                                "refers_to", "payload"]).astype({"refers_to": "Int64"})
            yield found if payloads else found.drop(columns="payload")

    # The rows are tiny next to the records they point to, so their own size must not decide the number of tasks.
    captures = stored(captures, "captures")
    tasks = math.ceil((captures.agg(F.sum("length")).first()[0] or 1) / READ_SPAN)
    span = F.floor(F.col("at") / READ_SPAN)
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    return (captures.repartition(tasks, "file", span).sortWithinPartitions("file", "at")
            .mapInPandas(run, schema + (", payload binary" if payloads else "")))


def archive_and_read(spark: SparkSession, pages: DataFrame, folder: str, date: str) -> DataFrame:
    """Archive all pages, index them, look every URL up and read its records back without payloads."""
    captures = write_archives(pages, f"{folder}/records", date)
    files = write_index(captures, f"{folder}/index")
    uris = pages.select(target_uri(F.col("url"), F.col("page_id")).alias("uri")).distinct()
    return read_records(find_captures(uris, files, f"{folder}/index"), f"{folder}/records", payloads=False)
