"""WARC records in ZIP packages: written by tasks, read by byte range.

Each task packs its pages into one ZIP with two stored (uncompressed) members:
the WARC file, one gzip member per record, and a CDXJ capture index of their places.
A reader never extracts an archive. It finds the central directory from the end of
the file (ZIP64 too), takes the ranges of the index members, and then reads
single records wherever they lie. Records, not archives, are dealt to tasks, so
one huge archive is read by many.

Packages made elsewhere may hold any number of WARC files, compressed or not, under
any names. Files that no index names are walked record by record in one task.

Paths are URIs that Arrow's file systems open (local, HDFS, S3, GCS).
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.common import if_small, settled
from kestrel.session import checkpoint_dir
from kestrel.sources.tables import load

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
CHUNK = 1 << 20
# Smaller payloads are stored again rather than referred to.
REVISIT_BYTES = 1000


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri) if "://" in uri or uri.startswith("file:") else (fs.LocalFileSystem(), uri)


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record. A revisit keeps the headers and digest of its payload, not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {name(page_id)}", f"WARC-Date: {date}",
        f"WARC-Target-URI: {' '.join((url or '').split())}", f"WARC-Payload-Digest: sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head += [f"WARC-Refers-To: {name(refers_to)}", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def with_revisits(pages: DataFrame) -> DataFrame:
    """``pages(page_id, url, html)`` with ``refers_to``: for payloads of at least
    REVISIT_BYTES that occur again, the largest page id that has them. Repeated
    rows of that page all stay without one."""
    digest = F.when(F.octet_length("html") >= REVISIT_BYTES, F.sha1(F.encode("html", "UTF-8")))
    rows = pages.select("page_id", "url", "html", digest.alias("digest"))
    latest = rows.filter("digest is not null").groupBy("digest").agg(F.max("page_id").alias("latest"), F.count("*").alias("n")).filter("n > 1").drop("n")
    # If the list of repeated payloads is short, it travels and the pages stay where they are.
    return rows.join(if_small(settled(latest)), "digest", "left").withColumn("refers_to", F.when(F.col("latest") != F.col("page_id"), F.col("latest"))).drop("digest", "latest")


def _capture(url: str | None, date: str, start: int, length: int) -> str:
    """A line of the capture index: sort key (host from its top domain down, then path), time, place."""
    url = " ".join((url or "").split())
    try:
        parts = urlsplit(url)
        key = f"{','.join(reversed((parts.hostname or '').split('.')))}){parts.path or '/'}{'?' + parts.query if parts.query else ''}".lower().replace(" ", "%20")
    except ValueError:  # not a URL
        key = url.replace(" ", "%20")
    place = {"url": url, "filename": DATA.rpartition("/")[2], "offset": str(start), "length": str(length)}
    return f"{key} {re.sub('[^0-9]', '', date)} {json.dumps(place)}\n"


def write_archives(pages: DataFrame, folder: str, date: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """Writes ``pages(page_id, url, html, refers_to)`` below ``folder`` and
    returns the ``archive`` paths. A task that runs twice leaves a second file
    that the result doesn't name. Null pages have an empty payload."""

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path, package, index, at = f"{folder.rstrip('/')}/{uuid.uuid4().hex}.zip", None, [], 0
        for batch in batches:
            if package is None and len(batch):
                system, name = _open(path)
                system.create_dir(name.rpartition("/")[0])
                out = system.open_output_stream(name)
                package = zipfile.ZipFile(out, "w", zipfile.ZIP_STORED, allowZip64=True)
                data = package.open(DATA, "w", force_zip64=True)
            for page, url, html, refers in zip(batch["page_id"], batch["url"], batch["html"], batch["refers_to"]):
                packer = zlib.compressobj(3, wbits=31)
                raw = packer.compress(record(_whole(page), url, (html or "").encode("utf-8", "replace"), _whole(refers), date)) + packer.flush()
                data.write(raw)
                index.append(_capture(url, date, at, len(raw)))
                at += len(raw)
        if package is not None:
            data.close()
            package.writestr(INDEX, "".join(sorted(index)))
            package.close()
            out.close()
            yield pd.DataFrame({"archive": [path]})

    return settled(pages.select("page_id", "url", "html", "refers_to").mapInPandas(write, "archive string"))


def _whole(number) -> int | None:
    return None if pd.isna(number) else int(number)


def members(file, size: int) -> dict[str, tuple[int, int]]:
    """Start and length of each stored member, from the central directory."""

    def read(at: int, length: int) -> bytes:
        file.seek(at)
        return file.read(length)

    tail_at = max(0, size - (1 << 16) - 22)
    tail = read(tail_at, size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no ZIP directory")
    count, length, start = struct.unpack("<H2I", tail[end + 10:end + 20])
    if (locator := read(max(0, tail_at + end - 20), 20)).startswith(b"PK\x06\x07") and (count == 0xFFFF or 0xFFFFFFFF in (length, start)):
        count, length, start = struct.unpack("<3Q", read(struct.unpack("<Q", locator[8:16])[0] + 32, 24))
    directory, at, found = read(start, length), 0, {}
    for _ in range(count):
        method, packed, whole, name_len, extra_len, note_len, local = struct.unpack("<10xH8x2I3H8xI", directory[at:at + 46])
        name, extra = directory[at + 46:at + 46 + name_len].decode("utf-8", "replace"), directory[at + 46 + name_len:at + 46 + name_len + extra_len]
        while extra:
            kind, n = struct.unpack("<2H", extra[:4])
            if kind == 1:  # 64-bit values, present only for those that the short fields can't hold
                long = iter(struct.unpack(f"<{n // 8}Q", extra[4:4 + n // 8 * 8]))
                whole, packed, local = (next(long) if v == 0xFFFFFFFF else v for v in (whole, packed, local))
            extra = extra[4 + n:]
        if method == 0:
            names = struct.unpack("<2H", read(local + 26, 4))
            found[name] = local + 30 + sum(names), packed
        at += 46 + name_len + extra_len + note_len
    return found


def parsed(raw: bytes) -> tuple:
    """``(page_id, url, record_type, refers_to, payload_bytes, payload_digest, record_id, payload)``
    of a record. Page numbers are null for records written elsewhere. The payload is what follows
    the HTTP headers, or the whole block of a record that isn't HTTP, as it was stored."""
    head, _, block = (zlib.decompress(raw, 31) if raw[:2] == b"\x1f\x8b" else raw).partition(b"\r\n\r\n")
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    fields = {name.strip().lower(): value.strip() for name, _, value in lines}
    http, payload = b"", block[:int(fields["content-length"])]
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
    page = lambda name: int(n[1]) if (n := re.fullmatch("<urn:page:([0-9-]+)>", fields.get(name, ""))) else None
    if fields["warc-type"] == "revisit":
        length = re.search(rb"(?im)^content-length:\s*([0-9]+)", http)
        kind, _, digest = fields.get("warc-payload-digest", "").rpartition(":")
        digest = base64.b32decode(digest).hex() if kind == "sha1" and len(digest) == 32 else digest or None
        size, payload = int(length[1]) if length else None, None
    else:
        size, digest = len(payload), hashlib.sha1(payload).hexdigest()
    return page("warc-record-id"), fields.get("warc-target-uri"), fields["warc-type"], page("warc-refers-to"), size, digest, fields.get("warc-record-id"), payload


def _indexed(lines: str) -> Iterator[tuple[str, int, int]]:
    """File name, offset and length of each capture that a CDXJ index lists."""
    for line in lines.splitlines():
        if "{" in line and not line.startswith("!"):
            entry = json.loads(line[line.index("{"):])
            if {"filename", "offset", "length"} <= entry.keys():
                yield entry["filename"].rpartition("/")[2], int(entry["offset"]), int(entry["length"])


def _walked(file, start: int, end: int) -> Iterator[tuple[int, int]]:
    """Offset and length of each record of a WARC file between two places. A record cut off at the end is left out."""
    file.seek(start)
    at, left, packed = start, b"", file.read(2) == b"\x1f\x8b"
    file.seek(start)
    while packed:
        begin, record_end = at, zlib.decompressobj(31)
        while not record_end.eof:
            left = left or file.read(min(CHUNK, end - at))
            if not left:
                return
            record_end.decompress(left, CHUNK)
            rest = record_end.unused_data if record_end.eof else record_end.unconsumed_tail
            at, left = at + len(left) - len(rest), rest
        yield begin - start, at - begin
    while at < end:
        file.seek(at)
        head = b""
        while b"\r\n\r\n" not in head:
            if not (more := file.read(min(4096, end - at - len(head)))):
                return
            head += more
        head = head[:head.index(b"\r\n\r\n") + 4]
        length = len(head) + int(re.search(rb"(?im)^content-length:\s*([0-9]+)", head)[1]) + 4
        if at + length > end:
            return
        yield at - start, length
        at += length


def record_places(archives: DataFrame) -> DataFrame:
    """``(archive, start, length)`` of every record, from the archives' capture indexes."""

    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["archive"]:
                system, name = _open(path)
                with system.open_input_file(name) as file:
                    inside = members(file, file.size())
                    data = {n.rpartition("/")[2]: place for n, place in inside.items() if n.lower().endswith((".warc", ".warc.gz"))}
                    rows, listed = set(), set()
                    for index, (start, length) in inside.items():
                        if index.lower().endswith((".cdxj", ".cdxj.gz", ".cdx", ".cdx.gz")):
                            file.seek(start)
                            raw = file.read(length)
                            for warc, offset, size in _indexed((gzip.decompress(raw) if index.lower().endswith(".gz") else raw).decode()):
                                if warc in data:
                                    listed.add(warc)
                                    rows.add((data[warc][0] + offset, size))
                    for warc in data.keys() - listed:
                        start, length = data[warc]
                        rows.update((start + offset, size) for offset, size in _walked(file, start, start + length))
                yield pd.DataFrame({"archive": path, "start": [a for a, _ in rows], "length": [n for _, n in rows]})

    return archives.mapInPandas(places, "archive string, start long, length long")


def read_records(archives: DataFrame, stretch: int = 1 << 20, payloads: bool = True) -> DataFrame:
    """All records of ``archives(archive)``, without the ``payload`` column if
    only its size and digest are wanted. Tasks get stretches of about
    ``stretch`` bytes of the archives and read only those."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, rows in batch.groupby("archive", sort=False):
                system, name = _open(path)
                with system.open_input_file(name) as file:
                    out = []
                    for start, length in zip(rows["start"], rows["length"]):
                        file.seek(start)
                        out.append(parsed(file.read(length))[:len(names)])
                        if len(out) == 1000:
                            yield pd.DataFrame(out, columns=names, dtype=object)
                            out = []
                    yield pd.DataFrame(out, columns=names, dtype=object)

    columns = ["page_id long", "url string", "record_type string", "refers_to long", "payload_bytes long", "payload_digest string", "record_id string", "payload binary"]
    columns = columns if payloads else columns[:-1]
    names = [c.split()[0] for c in columns]
    # A fixed number of partitions: the places are small, but what they point to is not.
    tasks = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    places = record_places(archives).repartition(tasks, "archive", F.floor(F.col("start") / stretch)).sortWithinPartitions("archive", "start")
    return places.mapInPandas(read, ", ".join(columns))


def archived_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to archives in the shared folder and read back."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/archives-{uuid.uuid4().hex}"
    archives = write_archives(with_revisits(load(spark, tables_dir, "pages")), folder)
    return read_records(archives, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
