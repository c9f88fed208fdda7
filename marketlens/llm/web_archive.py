"""Web archives as seekable Zstandard bundles.

Pages become WARC records. Records are grouped into independent Zstandard
frames, and every bundle ends with a seek table in a skippable frame, so common
tools can read it whole and this module can open one frame. An index maps
every record to its bundle, its frame and its place inside the frame.

Of pages with the same payload only one is stored in full; the others are
``revisit`` records that name it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.storage import full_address, in_small_batches, new_folder, open_folder, stored

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 64 << 20
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
EPOCH = "1970-01-01T00:00:00Z"


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str = EPOCH) -> bytes:
    """One WARC record; a revisit keeps the HTTP header, with the payload's length, and not the payload.

    A page without an id gets a random record id.
    """
    name = f"urn:uuid:{uuid.uuid4()}" if page_id is None else f"urn:page:{page_id}"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{name}>",
            f"WARC-Date: {date}"]
    if url:
        head.append("WARC-Target-URI: " + re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", url))
    head += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response"]
    if refers_to is not None:
        head += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join([*head, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def read_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC header, HTTP header and payload of one record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    warc = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(warc["Content-Length"])].partition(b"\r\n\r\n")
    return warc, dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:]), payload


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """Skippable frame that lists the compressed and plain size of every frame."""
    body = b"".join(struct.pack("<II", *frame) for frame in frames) + struct.pack("<IBI", len(frames), 0, SEEKABLE_MAGIC)
    return struct.pack("<II", SKIPPABLE_MAGIC, len(body)) + body


def read_seek_table(file: pa.NativeFile) -> list[tuple[int, int, int]]:
    """(start, compressed size, plain size) of every frame of a bundle."""
    size = file.size()
    file.seek(size - 9)
    count, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != SEEKABLE_MAGIC:
        raise ValueError("the file does not end with a seek table")
    file.seek(size - 9 - 8 * count)
    start, frames = 0, []
    for packed, plain in struct.iter_unpack("<II", file.read(8 * count)):
        frames.append((start, packed, plain))
        start += packed
    return frames


INDEX = "page_id long, bundle string, frame long, start long, length long"


def _write_bundles(folder: str):
    """Write records to new bundles; returns the index rows.

    A retried task writes bundles of its own. Only those that the index names count.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        disk, root = open_folder(folder)
        disk.create_dir(root, recursive=True)
        packer = zstandard.ZstdCompressor(level=3)
        rows: list[tuple[int, str, int, int, int]] = []
        frames: list[tuple[int, int]] = []
        out, name, frame, written = None, "", bytearray(), 0

        def end_frame() -> None:
            nonlocal written
            packed = packer.compress(bytes(frame))
            out.write(packed)
            frames.append((len(packed), len(frame)))
            written += len(packed)
            frame.clear()

        def end_bundle() -> pa.RecordBatch:
            nonlocal out, written
            if frame:
                end_frame()
            out.write(seek_table(frames))
            out.close()
            columns = [pa.array(c, k) for c, k in zip(zip(*rows), (pa.int64(), pa.string(), *[pa.int64()] * 3))]
            rows.clear(), frames.clear()
            out, written = None, 0
            return pa.RecordBatch.from_arrays(columns, names=["page_id", "bundle", "frame", "start", "length"])

        for batch in batches:
            for i in range(len(batch)):
                page_id, url, html, digest, refers_to = (column[i].as_py() for column in batch.columns)
                if out is None:
                    name = f"{uuid.uuid4().hex}.warc.zst"
                    out = disk.open_output_stream(f"{root}/{name}", compression=None)
                record = warc_record(page_id, url, (html or "").encode(), digest, refers_to)
                rows.append((page_id, name, len(frames), len(frame), len(record)))
                frame += record
                if len(frame) >= FRAME_BYTES:
                    end_frame()
                if written >= BUNDLE_BYTES:
                    yield end_bundle()
        if out is not None:
            yield end_bundle()

    return run


def write_archive(pages: DataFrame, folder: str | None = None, min_revisit_bytes: int = 0) -> tuple[str, DataFrame]:
    """Write a record for every page and return the archive's folder and its index.

    ``pages`` has ``page_id``, ``url`` and ``html``; a null html is an empty payload. Among
    equal payloads of at least ``min_revisit_bytes``, the largest page id is stored in
    full. ``folder`` must be new and in reach of all executors; without it a new folder
    under the shared checkpoint folder is used. Every row gets a record, also
    rows that share an id and rows without one.
    """
    folder = full_address(pages.sparkSession, folder) if folder else new_folder(pages.sparkSession, "archive")
    pages = in_small_batches(pages).select("page_id", "url", "html")

    @F.arrow_udf("string")
    def digest(html: pa.Array) -> pa.Array:
        return pa.array([payload_digest((page.as_py() or "").encode()) for page in html], pa.string())

    digests = pages.select("page_id", F.coalesce(F.octet_length("html"), F.lit(0)).alias("size"), digest("html").alias("digest"))
    full = digests.where(F.col("size") >= min_revisit_bytes).groupBy("digest").agg(F.max("page_id").alias("stored_id"))
    marked = pages.withColumn("digest", digest("html")).join(full, "digest", "left")
    refers_to = F.when(~F.col("stored_id").eqNullSafe(F.col("page_id")), F.col("stored_id"))
    records = marked.select("page_id", "url", "html", "digest", refers_to.alias("refers_to"))
    return folder, stored(records.mapInArrow(_write_bundles(folder), INDEX), "archive-index")


def read_archive(folder: str, index: DataFrame) -> DataFrame:
    """Read the indexed records back, frame by frame.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to``
    and ``payload`` (null for a revisit). The digest of a stored payload is computed anew.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        disk, root = open_folder(folder)
        opened, frame_at, plain, file, frames = "", None, b"", None, []
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                if row["bundle"] != opened:
                    opened, frame_at = row["bundle"], None
                    file = disk.open_input_file(f"{root}/{opened}")
                    frames = read_seek_table(file)
                if row["frame"] != frame_at:
                    frame_at = row["frame"]
                    start, packed, size = frames[frame_at]
                    file.seek(start)
                    plain = zstandard.ZstdDecompressor().decompress(file.read(packed), max_output_size=size)
                warc, http, payload = read_record(plain[row["start"]:row["start"] + row["length"]])
                whole = warc["WARC-Type"] == "response"
                rows.append({
                    "page_id": row["page_id"],
                    "payload_bytes": len(payload) if whole else int(http["Content-Length"]),
                    "payload_digest": payload_digest(payload) if whole else warc["WARC-Payload-Digest"].removeprefix("sha1:"),
                    "record_type": warc["WARC-Type"],
                    "refers_to": None if whole else int(warc["WARC-Refers-To"][10:-1]),
                    "payload": payload if whole else None,
                })
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary()),
            ]))

    ordered = index.repartition("bundle").sortWithinPartitions("bundle", "frame", "start")
    return ordered.mapInArrow(
        run, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
    )
