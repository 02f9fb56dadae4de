"""WARC archives compressed with Zstandard: one frame per record, dictionary in front.

A writer's archive starts with a skippable frame that holds the dictionary trained on its
own first records; each record then is a frame of its own, so any can be read alone.
"""

from __future__ import annotations

import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countywise.llm.common import join_salted, stored
from countywise.settings import fresh_dir

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 32 << 10
#: Records that a dictionary is trained on, and payload bytes after which an archive is closed.
TRAINING_RECORDS = 200
ARCHIVE_BYTES = 64 << 20
MIN_REVISIT_BYTES = 100


class DamagedArchive(ValueError):
    """An archive that breaks the format: bad frames, headers or lengths."""


def record_bytes(page: dict, date: str) -> bytes:
    """One WARC record: a response with its HTTP message, or a revisit without payload.

    ``page`` has ``page_id``, ``url``, ``payload``, ``digest`` and ``refers_to``. A revisit
    notes the length of the payload it leaves out in the field Payload-Length.
    """
    fields = [("WARC-Type", "response" if page["refers_to"] is None else "revisit")]
    fields.append(("WARC-Record-ID", f"<urn:page:{page['page_id']}>"))
    fields.append(("WARC-Date", date))
    if page["url"] is not None:
        fields.append(("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", page["url"])))
    fields.append(("WARC-Payload-Digest", f"sha256:{page['digest']}"))
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if page["refers_to"] is None:
        block = http + b"Content-Length: %d\r\n\r\n" % len(page["payload"]) + page["payload"]
    else:
        block = http + b"\r\n"
        fields.append(("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
        fields.append(("WARC-Refers-To", f"<urn:page:{page['refers_to']}>"))
        fields.append(("Payload-Length", str(len(page["payload"]))))
    fields += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def write_archive(out: BinaryIO, records: list[bytes]) -> None:
    """Write records as an archive; its dictionary is trained on the first of them."""
    try:
        trained = zstandard.train_dictionary(DICTIONARY_BYTES, records[:TRAINING_RECORDS])
    except zstandard.ZstdError:  # too few or too small records to learn from
        trained = None
    if trained:
        content = trained.as_bytes()
        out.write(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
    packer = zstandard.ZstdCompressor(dict_data=trained, write_checksum=True)
    for record in records:
        out.write(packer.compress(record))


def _whole_frame(packed: bytes) -> bytes:
    """The content of one compressed frame that is all of ``packed``."""
    frame = zstandard.ZstdDecompressor().decompressobj()
    try:
        content = frame.decompress(packed)
    except zstandard.ZstdError as error:
        raise DamagedArchive(f"the compressed dictionary can't be read: {error}") from error
    if not frame.eof or frame.unused_data:
        raise DamagedArchive("the compressed dictionary isn't one whole frame")
    return content


def read_archive(data: BinaryIO) -> Iterator[bytes]:
    """The records of an archive, one per frame.

    The dictionary in its leading skippable frame may itself be compressed.
    """
    head, trained = data.read(8), None
    if len(head) == 8 and struct.unpack("<II", head)[0] == DICTIONARY_FRAME:
        size = struct.unpack("<II", head)[1]
        content = data.read(size)
        if len(content) != size:
            raise DamagedArchive("the dictionary frame is cut short")
        if content.startswith(zstandard.FRAME_HEADER):
            content = _whole_frame(content)
        trained, head = zstandard.ZstdCompressionDict(content), b""
    opener, waiting = zstandard.ZstdDecompressor(dict_data=trained), head
    while True:
        frame, parts = opener.decompressobj(), []
        while not frame.eof:
            waiting = waiting or data.read(1 << 20)
            if not waiting:
                if parts:
                    raise DamagedArchive("the last frame is cut short")
                return
            try:
                parts.append(frame.decompress(waiting))
            except zstandard.ZstdError as error:
                raise DamagedArchive(str(error)) from error
            waiting = frame.unused_data if frame.eof else b""
        yield b"".join(parts)


def parse_record(record: bytes) -> dict:
    """Check a record's version, fields and lengths and take its parts."""
    head, found, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines if ": " in line)
    needed = {"WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length"}
    if not found or not version.startswith("WARC/1.") or len(fields) != len(lines) or not needed <= fields.keys():
        raise DamagedArchive(f"bad record header: {head[:100]!r}")
    size = int(fields["Content-Length"])
    if len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
        raise DamagedArchive(f"{fields['WARC-Record-ID']}: the block has {len(rest) - 4} bytes, not {size}")
    payload = rest[:size].partition(b"\r\n\r\n")[2]
    digest, revisit = fields.get("WARC-Payload-Digest", "").removeprefix("sha256:"), fields["WARC-Type"] == "revisit"
    if not revisit and hashlib.sha256(payload).hexdigest() != digest:
        raise DamagedArchive(f"{fields['WARC-Record-ID']}: the payload doesn't match its digest")
    number = re.compile(r"<urn:page:(-?\d+)>")
    refers = number.fullmatch(fields.get("WARC-Refers-To", ""))
    own = number.fullmatch(fields["WARC-Record-ID"])
    return {
        "page_id": int(own[1]) if own else None,
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "payload": None if revisit else payload,
        "payload_bytes": int(fields.get("Payload-Length", 0)) if revisit else len(payload),
        "payload_digest": digest,
        "refers_to": int(refers[1]) if refers else None,
    }


def _filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", uri))


def write_pages(pages: DataFrame, folder: str | None = None, date: datetime | None = None) -> DataFrame:
    """Archive ``pages`` (``page_id``, ``url``, ``html``) below ``folder``; returns the archives.

    Of pages with equal payloads of at least ``MIN_REVISIT_BYTES`` bytes the one with the
    smallest ``page_id`` is a response and the others revisit it. NULL payloads are empty.
    Returns ``path`` and ``records`` of every finished archive. A task that is run again
    writes new files; only those of the run that counted are returned.
    """
    folder = folder or fresh_dir(pages.sparkSession, "archives")
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    first = (
        rows.where(F.octet_length("payload") >= MIN_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min("page_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
        .where("_n > 1")
        .select("digest", "_first")
    )
    refers = F.when(F.col("_first") != F.col("page_id"), F.col("_first")).alias("refers_to")
    marked = join_salted(rows, first, "digest", "page_id").select("page_id", "url", "payload", "digest", refers)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _filesystem(folder)
        files.create_dir(root, recursive=True)

        def close(records: list[bytes]) -> pa.RecordBatch:
            name = f"{uuid.uuid4().hex}.warc.zst"
            with files.open_output_stream(f"{root}/{name}") as out:
                write_archive(out, records)
            return pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [len(records)]})

        records, size = [], 0
        for batch in batches:
            for i in range(batch.num_rows):
                records.append(record_bytes({k: batch[k][i].as_py() for k in batch.schema.names}, stamp))
                size += len(records[-1])
                if size >= ARCHIVE_BYTES:
                    yield close(records)
                    records, size = [], 0
        if records:
            yield close(records)

    return stored(marked.mapInArrow(write, "path string, records long"), "archive-list")


def read_pages(archives: DataFrame) -> DataFrame:
    """Read the records of archives given by ``path``, checking every header and length.

    Returns ``page_id``, ``url``, ``record_type``, ``payload`` (NULL for revisits),
    ``payload_bytes`` and ``payload_digest`` (of the full payload) and ``refers_to``.
    """
    schema = pa.schema(
        [
            ("page_id", pa.int64()),
            ("url", pa.string()),
            ("record_type", pa.string()),
            ("payload", pa.binary()),
            ("payload_bytes", pa.int64()),
            ("payload_digest", pa.string()),
            ("refers_to", pa.int64()),
        ]
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                files, place = _filesystem(path)
                with files.open_input_stream(place) as data:
                    rows = []
                    for record in read_archive(data):
                        rows.append(parse_record(record))
                        if len(rows) == 1000:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows = []
                    yield pa.RecordBatch.from_pylist(rows, schema)

    spread = archives.select("path").repartition(max(1, archives.count()))
    return spread.mapInArrow(
        read,
        "page_id long, url string, record_type string, payload binary, payload_bytes long, payload_digest string, refers_to long",
    )
