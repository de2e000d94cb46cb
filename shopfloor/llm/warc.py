"""Web archives: writing pages as WARC records, and reading archives that may be damaged.

Each record is a gzip member of its own.  The reader checks every record
(compression, lengths, payload digest).  After a failed check it searches for
the next gzip member or version line that starts a sound record, goes on from
there, and reports the bytes between as a gap.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import new_folder, stored

GZIP, VERSION = b"\x1f\x8b\x08", b"WARC/1."
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNK = 1 << 18


def location(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else f"file://{uri}")


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(name: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member; with ``refers_to`` a revisit, which leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = [("WARC-Type", "response" if refers_to is None else "revisit"),
            ("WARC-Record-ID", f"<urn:page:{'' if name is None else name}>"), ("WARC-Date", date),
            ("Content-Type", "application/http; msgtype=response"), ("WARC-Payload-Digest", f"sha1:{digest(payload)}"),
            ("Content-Length", str(len(block)))]
    if url is not None:
        head.append(("WARC-Target-URI", "".join(c if c.isprintable() else f"%{ord(c):02X}" for c in url)))
    if refers_to is not None:
        head += [("WARC-Profile", REVISIT), ("WARC-Refers-To", f"<urn:page:{refers_to}>")]
    lines = "".join(f"{k}: {v}\r\n" for k, v in head)
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", 6, mtime=0)


def write_archives(pages: DataFrame, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record for every row of ``pages`` (``page_id``, ``url``, ``html``); returns one row per ``file``.

    Of the pages with equal payloads of at least ``least_bytes`` bytes, the one
    with the largest ``page_id`` is stored whole and the others refer to it.  A
    null html is an empty payload.  A page without ``page_id`` refers to the
    stored one as well, or is stored whole if its group has no id at all.
    """
    folder = new_folder(pages.sparkSession, "archives")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId()
        files, base = location(folder)
        files.create_dir(base)
        target = f"{base}/part-{number:06d}.warc.gz"
        part = f"{target}.{uuid.uuid4().hex}"
        with files.open_output_stream(part, compression=None) as sink:
            for batch in batches:
                for name, url, html, first in zip(batch.page_id, batch.url, batch.html, batch["first"]):
                    name, first = (None if pd.isna(x) else int(x) for x in (name, first))
                    sink.write(record(name, url, html.encode(), None if first == name else first, date))
        files.move(part, target)  # a repeated task replaces the file as a whole
        yield pd.DataFrame({"file": [f"{folder}/part-{number:06d}.warc.gz"]})

    rows = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("sha", F.sha1("html"))
    firsts = (rows.where(F.octet_length("html") >= least_bytes).groupBy("sha")
              .agg(F.max("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1").drop("copies"))
    whole = rows.join(firsts, "sha", "left").select("page_id", "url", "html", F.coalesce("first", "page_id").alias("first"))
    return stored(whole.mapInPandas(run, "file string"), "archive-files")


class Archive:
    """Sound records of one file, and the gaps between them; memory holds one record."""

    def __init__(self, file):
        self.file, self.size = file, file.size()

    def _read(self, at: int, count: int) -> bytes:
        return self.file.read_at(max(0, min(count, self.size - at)), at)

    def _member(self, at: int) -> tuple[bytes, int]:
        """Unpacked bytes of the gzip member at ``at``, and where it ends."""
        unpacker, out, end = zlib.decompressobj(31), [], at
        while not unpacker.eof:
            data = self._read(end, CHUNK)
            if not data:
                raise ValueError("cut off")
            out.append(unpacker.decompress(data))
            end += len(data)
        return b"".join(out), end - len(unpacker.unused_data)

    def _plain(self, at: int) -> tuple[bytes, int]:
        """Bytes of the record without compression at ``at``, and where it ends."""
        head = self._read(at, CHUNK)
        stop = head.find(b"\r\n\r\n")
        length = stop + 4 + int(headers(head[:stop])["content-length"]) + 4
        return self._read(at, length), at + length

    def _sound(self, at: int) -> tuple[dict, bytes, int]:
        """Headers, block and end of the record at ``at``; an error if any check fails."""
        start = self._read(at, len(VERSION))
        if not start.startswith((GZIP, VERSION)):
            raise ValueError("no record")
        data, end = self._member(at) if start.startswith(GZIP) else self._plain(at)
        stop = data.find(b"\r\n\r\n")
        head = headers(data[:stop])
        block = data[stop + 4:-4]
        if not data.startswith(VERSION) or stop < 0 or len(block) != int(head["content-length"]) or data[-4:] != b"\r\n\r\n":
            raise ValueError("lengths differ")
        wanted = head.get("warc-payload-digest", "")
        if head.get("warc-type") == "response" and wanted.startswith("sha1:") and digest(payload(head, block)) != wanted[5:]:
            raise ValueError("digests differ")
        return head, block, end

    def _candidate(self, at: int) -> int:
        """The next place from ``at`` on where a record may start, or the end of the file."""
        while at < self.size:
            data = self._read(at, CHUNK)
            found = [i for i in (data.find(GZIP), data.find(VERSION)) if i >= 0]
            if found:
                return at + min(found)
            if at + len(data) >= self.size:
                break
            at += len(data) - len(VERSION) + 1
        return self.size

    def records(self) -> Iterator[tuple[int, int, dict | None, bytes, str | None]]:
        """(start, end, headers, block, None) of each record; (start, end, None, b"", reason) of each gap."""
        at, gap, reason = 0, None, ""
        while at < self.size:
            try:
                head, block, end = self._sound(at)
            except (ValueError, KeyError, zlib.error) as e:
                if gap is None:
                    gap, reason = at, str(e)
                at = self._candidate(at + 1)
                continue
            if gap is not None:
                yield gap, at, None, b"", reason
                gap = None
            yield at, end, head, block, None
            at = end
        if gap is not None:
            yield gap, self.size, None, b"", reason


def headers(data: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in data.decode("utf-8").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def payload(head: dict, block: bytes) -> bytes:
    """The block without its HTTP header, if it has one."""
    return block.partition(b"\r\n\r\n")[2] if head.get("content-type", "").startswith("application/http") else block


RECORD = ("file string, start long, end long, gap string, record_type string, record_id string, refers_to string, "
          "url string, payload_digest string, payload_bytes long, payload binary")


def read_archives(files: DataFrame, with_payload: bool = True) -> DataFrame:
    """A row for every sound record and every gap in the archives named in ``files`` (``file``).

    ``gap`` says why the bytes from ``start`` to ``end`` were left out; it is null for
    records.  Of a revisit, ``payload_bytes`` and ``payload_digest`` are those of the
    payload it refers to, and ``payload`` is null.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for uri in batch.file:
                system, path = location(uri)
                out = []
                with system.open_input_file(path) as f:
                    for start, end, head, block, gap in Archive(f).records():
                        if head is None:
                            out.append((uri, start, end, gap, *[None] * 7))
                        else:
                            revisit, body = head.get("warc-type") == "revisit", payload(head, block)
                            size = int(headers(block.partition(b"\r\n\r\n")[0]).get("content-length", 0)) if revisit else len(body)
                            out.append((uri, start, end, None, head.get("warc-type"), head.get("warc-record-id"),
                                        head.get("warc-refers-to"), head.get("warc-target-uri"),
                                        head.get("warc-payload-digest", "").removeprefix("sha1:") or digest(body), size,
                                        body if with_payload and not revisit else None))
                        if len(out) >= 500:
                            yield pd.DataFrame(out, columns=names)
                            out = []
                yield pd.DataFrame(out, columns=names)

    names = [part.split()[0] for part in RECORD.split(", ")]
    return files.select("file").repartition(max(1, files.count())).mapInPandas(run, RECORD)
