"""Web archives in seekable Zstandard bundles.

A bundle holds WARC records in independent Zstandard frames and ends with a seek table, a skippable frame that any
decompressor passes over, with each frame's compressed and plain size.  The index says in which frame, and how far
from its start, each record lies, so one record can be read without the rest of the bundle.  Pages with equal
payloads are stored once: the others are revisit records that name it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmood.llm.files import new_file, open_file
from matchmood.session import scratch_path

#: Plain bytes after which a frame is closed, and compressed bytes after which a bundle is.
FRAME_BYTES, BUNDLE_BYTES = 1 << 20, 1 << 30
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = {"page_id": pa.int64(), "path": pa.string(), "frame": pa.int32(), "frame_at": pa.int64(), "offset": pa.int64(), "length": pa.int64()}


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The footer for frames of the given compressed and plain sizes."""
    entries = np.array(frames, "<u4").tobytes()
    return (np.array([SKIPPABLE, len(entries) + 9], "<u4").tobytes() + entries
            + np.array([len(frames)], "<u4").tobytes() + b"\0" + np.array([SEEKABLE], "<u4").tobytes())


def read_seek_table(source: BinaryIO, size: int) -> np.ndarray:
    """Each frame's place in the file, compressed size and plain size."""
    source.seek(size - 9)
    foot = source.read(9)
    if np.frombuffer(foot[5:], "<u4")[0] != SEEKABLE:
        raise ValueError("no seek table at the end of the bundle")
    n = int(np.frombuffer(foot[:4], "<u4")[0])
    source.seek(size - 9 - 8 * n)
    sizes = np.frombuffer(source.read(8 * n), "<u4").reshape(-1, 2).astype(np.int64)
    return np.column_stack([np.cumsum(sizes[:, 0]) - sizes[:, 0], sizes])


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit leaves out the payload and states its size in a field of its own."""
    kind = "response" if refers_to is None else "revisit"
    uri = "".join(c for c in url or "" if c > " ")  # white space isn't allowed in a URI
    fields = [("WARC-Type", kind), ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"), ("WARC-Date", date),
              ("WARC-Target-URI", uri), ("WARC-Payload-Digest", f"sha1:{digest}"), ("X-Payload-Length", len(payload))]
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<urn:page:{refers_to}>"), ("WARC-Profile", REVISIT_PROFILE)]
    body = payload if refers_to is None else b""
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in [*fields, ("Content-Length", len(body))]) + "\r\n"
    return head.encode() + body + b"\r\n\r\n"


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields and payload of each record."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        fields = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
        at = end + 4 + int(fields["Content-Length"])
        yield fields, data[end + 4 : at]
        at += 4


def write_bundles(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html",
                  shared_from: int = 1000) -> DataFrame:
    """Write a record per page into bundles below ``folder`` and return the index: page_id, path, frame, frame_at
    (the frame's place in the file), offset and length of the record in the plain frame.

    Of pages with equal payloads of at least ``shared_from`` bytes, that with the largest id keeps the payload.  A null
    page is empty; pages without an id are always responses; each repeated row gets a record.
    """
    given = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).cast("string").alias("url"),
                         F.coalesce(F.col(html), F.lit("")).cast("binary").alias("payload"))
    digests = given.where((F.octet_length("payload") >= shared_from) & F.col("page_id").isNotNull()).select(
        "page_id", F.unhex(F.sha1("payload")).alias("digest"))
    keepers = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = digests.join(keepers, "digest").where("page_id != refers_to").groupBy("page_id").agg(F.max("refers_to").alias("refers_to"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in ("page_id", "url", "payload", "refers_to"))))
        row, bundle, packer = next(rows, None), 0, zstandard.ZstdCompressor(level=3)
        while row is not None:
            path = f"{folder}/part-{TaskContext.get().partitionId():06d}-{bundle:04d}.warc.zst"
            index: list[tuple] = []
            frames: list[tuple[int, int]] = []
            place = 0
            with new_file(path) as out:
                while row is not None and place < BUNDLE_BYTES:
                    held, size = [], 0
                    while row is not None and size < FRAME_BYTES:
                        made = record(*row[:3], hashlib.sha1(row[2]).hexdigest(), row[3], date)
                        index.append((row[0], path, len(frames), place, size, len(made)))
                        held.append(made)
                        size += len(made)
                        row = next(rows, None)
                    frame = packer.compress(b"".join(held))
                    out.write(frame)
                    frames.append((len(frame), size))
                    place += len(frame)
                out.write(seek_table(frames))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*index), INDEX.values())], names=list(INDEX))
            bundle += 1

    schema = "page_id long, path string, frame int, frame_at long, offset long, length long"
    at = f"{scratch_path(pages.sparkSession, 'bundle-index')}"
    given.join(revisits, "page_id", "left").mapInArrow(write, schema).write.parquet(at)
    return pages.sparkSession.read.schema(schema).parquet(at)


def read_bundles(index: DataFrame) -> DataFrame:
    """Read every bundle that the index names, frame by frame: page_id, url, record_type, payload_bytes and payload_digest
    of the full payload, refers_to, and payload (null for revisits)."""
    schema = {"page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "payload_bytes": pa.int64(),
              "payload_digest": pa.string(), "refers_to": pa.int64(), "payload": pa.binary()}
    number = lambda urn: int(urn[10:-1]) if len(urn or "") > 11 else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opener = zstandard.ZstdDecompressor()
        for batch in batches:
            for path in batch["path"].to_pylist():
                with open_file(path) as source:
                    for place, packed, plain in read_seek_table(source, source.size()).tolist():
                        source.seek(place)
                        rows = []
                        for f, body in parse_records(opener.decompress(source.read(packed), max_output_size=plain)):
                            stored = f["WARC-Type"] == "response"
                            rows.append((number(f["WARC-Record-ID"]), f["WARC-Target-URI"], f["WARC-Type"],
                                         len(body) if stored else int(f["X-Payload-Length"]),
                                         hashlib.sha1(body).hexdigest() if stored else f["WARC-Payload-Digest"][5:],
                                         number(f.get("WARC-Refers-To")), body if stored else None))
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.values())], names=list(schema))

    bundles = index.select("path").distinct()
    return bundles.mapInArrow(read, "page_id long, url string, record_type string, payload_bytes long, payload_digest string, "
                                    "refers_to long, payload binary")


def read_record(path: str, frame_at: int, offset: int, length: int) -> tuple[dict[str, str], bytes]:
    """One record, by its row of the index."""
    with open_file(path) as source:
        source.seek(frame_at)
        with zstandard.ZstdDecompressor().stream_reader(source, closefd=False) as plain:
            plain.read(offset) if offset else None
            return next(parse_records(plain.read(length)))
