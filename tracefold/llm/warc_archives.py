"""Write and read web archives (WARC) compressed with Zstandard.

An archive starts with a skippable frame that holds the compression dictionary.
Every record is a frame of its own. Spark's text writer puts the frames into
files, so archives can lie in any store that Spark writes to, and a failed task
leaves nothing behind. Its line separator is an empty skippable frame, which
decoders pass over.

Of equal payloads one record holds the content (``response``); the others refer
to it (``revisit``) and keep only its digest and length.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracefold.llm import tables

FRAME, DICTIONARY = 0xFD2FB528, 0x184D2A5D  # first bytes of a frame, and of the skippable one with the dictionary
SEPARATOR = "P*M\x18\x00\x00\x00\x00"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
SAMPLE_PAGES, SAMPLE_BYTES, DICTIONARY_BYTES = 400, 8_192, 65_536
BATCH_BYTES = 8 << 20
FIELDS = "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload_bytes bigint, problem string"


def train_dictionary(pages: DataFrame, payload_col: str) -> bytes:
    """A dictionary from the start of at most ``SAMPLE_PAGES`` payloads; empty if they are too few.

    It changes only how small the archives get, not what they hold.
    """
    import zstandard

    starts = pages.select(F.substring(F.col(payload_col).cast("binary"), 1, SAMPLE_BYTES).alias("start"))
    samples = [bytes(row["start"]) for row in starts.where("length(start) > 0").limit(SAMPLE_PAGES).collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def mark_revisits(pages: DataFrame, id_col: str, payload_col: str, least_bytes: int = 0) -> DataFrame:
    """``id``, ``payload``, ``refers_to`` and the input row as ``page``.

    ``refers_to`` is the least id with the same payload, null for that page
    itself and for payloads under ``least_bytes``. A null payload is empty.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).alias("id"), payload.alias("payload"), F.struct(*(c for c in pages.columns if c != payload_col)).alias("page"))
    rows = rows.withColumn("same", F.sha1("payload"))
    shared = rows.where(F.octet_length("payload") >= least_bytes).groupBy("same").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    # Kept as a table, so that the join can split a payload that many pages share.
    shared = tables.keep(shared.where("n > 1").select("same", "first"), "shared-payloads")
    joined = rows.join(shared, "same", "left")
    return joined.select("id", "payload", F.when(F.col("first") != F.col("id"), F.col("first")).alias("refers_to"), "page")


def _clean(value: str) -> str:
    """Header text without characters that would end or break the line."""
    return "".join(c if " " < c != "\x7f" else f"%{ord(c):02X}" for c in value)


def record_bytes(record_id: str, uri: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One record. A revisit has only the HTTP header, which tells the length of the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    headers = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if uri is None else _clean(uri),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Refers-To": refers_to and f"<{refers_to}>",
        "WARC-Profile": refers_to and PROFILE,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(records: DataFrame, folder: str, dictionary: bytes, date: str) -> None:
    """Write ``record_id``, ``uri``, ``payload`` and ``refers_to`` (a record id or null), one archive for each partition."""

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        known = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(level=3, dict_data=known)
        frames = [struct.pack("<II", DICTIONARY, len(dictionary)) + dictionary] if dictionary else []
        for batch in batches:
            size = 0
            for record_id, uri, payload, refers_to in zip(*batch.columns):
                record = record_bytes(record_id.as_py(), uri.as_py(), payload.as_py(), refers_to.as_py(), date)
                frames.append(compressor.compress(record))
                size += len(frames[-1])
                if size > BATCH_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["frame"])
                    frames, size = [], 0
            if frames:
                yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["frame"])
            frames = []

    frames = records.select("record_id", "uri", "payload", "refers_to").mapInArrow(compress, "frame binary")
    frames.select(F.col("frame").cast("string")).write.option("maxRecordsPerFile", 0).text(folder, lineSep=SEPARATOR)


def frame_end(data: memoryview, at: int) -> int:
    """Where the frame at ``at`` ends, from its header and the sizes of its blocks."""
    magic, size = struct.unpack_from("<II", data, at)
    if magic & 0xFFFFFFF0 == 0x184D2A50:
        return at + 8 + size
    if magic != FRAME:
        raise ValueError(f"no frame at byte {at}")
    flags = data[at + 4]
    single = flags >> 5 & 1
    at += 5 + (1 - single) + (0, 1, 2, 4)[flags & 3] + (single, 2, 4, 8)[flags >> 6]
    last = False
    while not last:
        header = int.from_bytes(data[at : at + 3], "little")
        last = bool(header & 1)
        at += 3 + (1 if header >> 1 & 3 == 1 else header >> 3)  # a run of one byte is stored once
    return at + 4 * (flags >> 2 & 1)


def parse_record(record: bytes) -> dict[str, object]:
    """The fields of a record; ``problem`` says what is wrong with its headers or lengths."""
    head, found, rest = record.partition(b"\r\n\r\n")
    lines = head.decode("utf-8", "replace").split("\r\n")
    headers = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}
    plain = {name: value.strip("<>") for name, value in headers.items()}
    fields: dict[str, object] = {
        "record_id": plain.get("warc-record-id"), "record_type": headers.get("warc-type"), "target_uri": headers.get("warc-target-uri"),
        "refers_to": plain.get("warc-refers-to"), "payload_digest": headers.get("warc-payload-digest", "").removeprefix("sha1:") or None,
        "payload_bytes": None, "problem": None, "payload": None,
    }
    length = headers.get("content-length", "")
    missing = [name for name in ("warc-type", "warc-record-id", "warc-date", "content-length") if not headers.get(name)]
    if not found or not lines[0].startswith("WARC/1."):
        return fields | {"problem": "no WARC header"}
    if missing or not length.isdigit():
        return fields | {"problem": f"header missing or wrong: {', '.join(missing) or 'content-length'}"}
    if len(rest) != int(length) + 4 or rest[-4:] != b"\r\n\r\n":
        return fields | {"problem": f"block of {len(rest) - 4} bytes, {length} announced"}
    block, payload = rest[:-4], rest[:-4]
    if headers.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        sizes = [line.split(b":")[1].strip() for line in http.lower().split(b"\r\n") if line.startswith(b"content-length:")]
        fields["payload_bytes"] = int(sizes[0]) if sizes and sizes[0].isdigit() else None
    if fields["record_type"] == "revisit":
        return fields
    if fields["payload_bytes"] not in (None, len(payload)):
        return fields | {"problem": f"payload of {len(payload)} bytes, {fields['payload_bytes']} announced"}
    if fields["payload_digest"] not in (None, digest(payload)):
        return fields | {"problem": "payload does not match its digest"}
    return fields | {"payload_bytes": len(payload), "payload_digest": digest(payload), "payload": payload}


def records_of(archive: bytes) -> Iterator[dict[str, object]]:
    """The records of one archive, in order. A damaged frame gives a record with a ``problem`` and ends the archive."""
    import zstandard

    data, at, known = memoryview(archive), 0, None
    while at < len(data):
        try:
            end = frame_end(data, at)
            if end > len(data):
                raise ValueError(f"frame at byte {at} is cut off")
            magic = int.from_bytes(data[at : at + 4], "little")
            if at == 0 and magic == DICTIONARY:
                content = bytes(data[8:end])
                if content[:4] == struct.pack("<I", FRAME):  # the dictionary may itself be compressed
                    content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
                known = zstandard.ZstdCompressionDict(content)
            if magic == FRAME:
                yield parse_record(zstandard.ZstdDecompressor(dict_data=known).decompressobj().decompress(data[at:end]))
        except (ValueError, IndexError, struct.error, zstandard.ZstdError) as error:
            yield dict.fromkeys(("record_id", "record_type", "target_uri", "refers_to", "payload_digest", "payload_bytes", "payload")) | {"problem": str(error)}
            return
        at = end


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """One row per record under ``path``, with its headers, ``problem`` (null if it is sound) and ``payload``.

    A task holds one archive at a time, which Spark limits to 2 GB.
    """
    schema = FIELDS + (", payload binary" if with_payload else "")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = {"payload_bytes": pa.int64(), "payload": pa.binary()}
        names = [field.split()[0] for field in schema.split(", ")]

        def batch_of(rows: list[dict[str, object]]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([row[name] for row in rows], types.get(name, pa.string())) for name in names], names)

        for batch in batches:
            for archive in batch.column(0):
                rows, size = [], 0
                for row in records_of(archive.as_py()):
                    rows.append(row)
                    size += 500 + len(row["payload"] or b"") * with_payload
                    if size > BATCH_BYTES:
                        yield batch_of(rows)
                        rows, size = [], 0
                if rows:
                    yield batch_of(rows)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(decode, schema)
