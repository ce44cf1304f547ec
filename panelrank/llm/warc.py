"""WARC archives compressed record by record with a shared Zstandard dictionary.

An archive starts with a skippable frame that holds the dictionary, followed by one
Zstandard frame for each record, so that any record can be read by itself from its
offset.  ``zstd`` tools skip the first frame; readers of ``.warc.zst`` take the
dictionary from it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pandas as pd
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F

from panelrank.session import fresh_dir, materialize

DICTIONARY_FRAME = 0x184D2A5D

WRITTEN = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _dictionary(samples: list[bytes], size: int) -> zstandard.ZstdCompressionDict:
    """A trained dictionary, or the samples' own bytes where there are too few to train on."""
    try:
        return zstandard.train_dictionary(size, samples, k=512, d=8)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(samples)[-size:], dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def _store(target: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system of a folder and its path there; ``s3a`` is Hadoop's name for ``s3``."""
    return pyarrow.fs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", target))


def _record(page_id: int | None, url: str | None, digest: str, refers_to: int | None, payload: bytes, date: str) -> bytes:
    """One WARC/1.1 record; a revisit has the digest of its payload but no block."""
    revisit = refers_to is not None
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}')}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", "".join((url or "").splitlines())),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("X-Page-ID", "" if page_id is None else page_id),
        ("X-Payload-Length", len(payload)),
    ]
    if revisit:
        fields += [
            ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
            ("X-Refers-To-Page-ID", refers_to),
        ]
    block = b"" if revisit else payload
    fields += [("Content-Type", "text/html"), ("Content-Length", len(block))]
    head = "".join(f"{k}: {v}\r\n" for k, v in fields)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _compress(records: list[bytes], dictionary_size: int, sample_bytes: int) -> Iterator[bytes]:
    """The frames of one archive.  The dictionary learns from records spread over the whole archive."""
    step = max(1, -(-sum(map(len, records)) // sample_bytes))
    dictionary = _dictionary(records[::step], dictionary_size)
    held = dictionary.as_bytes()
    yield struct.pack("<II", DICTIONARY_FRAME, len(held)) + held
    writer = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_content_size=True)
    for record in records:
        yield writer.compress(record)


def write_archives(
    pages: DataFrame,
    target: str,
    archive_bytes: int = 32 << 20,
    dictionary_size: int = 64 << 10,
    sample_bytes: int = 4 << 20,
    date: datetime | None = None,
) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as WARC archives in the folder ``target``.

    The payload is the html in UTF-8, empty for null.  Of the pages with equal
    payloads, the one with the smallest page_id is a response and the larger ones are
    revisits of it; pages that repeat the smallest page_id are all responses.  A null
    page_id is stored as a response.  An archive holds about ``archive_bytes`` of
    records, which bounds a task's memory.  ``date`` is when the pages were captured,
    now if not given.

    Returns ``archive, records``: the files that belong to the collection.  A task that
    runs again writes files of other names, so only those listed here count.
    """
    captured = (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    digests = pages.select("page_id", F.sha1(payload).alias("sha1"))
    originals = digests.groupBy("sha1").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("sha1"))
    rows = rows.join(originals.drop("n"), "sha1", "left").select(
        "page_id", "url", "payload", "sha1", F.when(F.col("page_id") > F.col("first"), F.col("first")).alias("refers_to")
    )

    def archive(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = _store(target)
        records: list[bytes] = []
        held = 0

        def flush() -> pd.DataFrame:
            path = f"{root}/{uuid.uuid4().hex}.warc.zst"
            with store.open_output_stream(path, compression=None) as out:
                for frame in _compress(records, dictionary_size, sample_bytes):
                    out.write(frame)
            return pd.DataFrame({"archive": [path], "records": [len(records)]})

        for batch in batches:
            for page_id, url, payload, sha1, refers_to in zip(*(batch[c] for c in batch), strict=True):
                digest = base64.b32encode(bytes.fromhex(sha1)).decode()
                known = [None if pd.isna(x) else int(x) for x in (page_id, refers_to)]
                records.append(_record(known[0], url, digest, known[1], payload, captured))
                held += len(records[-1])
                if held >= archive_bytes:
                    yield flush()
                    records, held = [], 0
        if records:
            yield flush()

    store, root = _store(target)
    store.create_dir(root, recursive=True)
    return materialize(rows.mapInPandas(archive, "archive string, records long"), "archives")


def _frames(stream, chunk: int = 1 << 20) -> Iterator[bytes]:
    """The decompressed records of an archive, read as a stream."""
    magic, size = struct.unpack("<II", stream.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive has no dictionary frame")
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(stream.read(size)))
    rest = b""
    while rest or (rest := stream.read(chunk)):
        frame, parts = reader.decompressobj(), []
        while not frame.eof:
            if not rest and not (rest := stream.read(chunk)):
                raise ValueError("the archive ends within a record")
            parts.append(frame.decompress(rest))
            rest = frame.unused_data if frame.eof else b""
        yield b"".join(parts)


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and block of one record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[: int(fields["Content-Length"])]


def read_archives(archives: DataFrame, target: str) -> DataFrame:
    """Read back the records of ``archives`` (archive) in the folder ``target``.

    Responses are checked against their stored digest and length.  Returns
    ``page_id, payload_bytes, payload_digest, record_type, refers_to``.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, _ = _store(target)
        for batch in batches:
            for path in batch["archive"]:
                rows = []
                with store.open_input_stream(path, compression=None) as stream:
                    for record in _frames(stream):
                        fields, block = parse_record(record)
                        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                        size, kind = int(fields["X-Payload-Length"]), fields["WARC-Type"]
                        found = base64.b32encode(hashlib.sha1(block).digest()).decode()
                        if kind == "response" and (found, len(block)) != (digest, size):
                            raise ValueError(f"{path}: the payload of {fields['WARC-Record-ID']} is damaged")
                        page_id, refers_to = fields["X-Page-ID"], fields.get("X-Refers-To-Page-ID")
                        rows.append((int(page_id) if page_id else None, size, digest, kind, int(refers_to) if refers_to else None))
                frame = pd.DataFrame(rows, columns=[f.split()[0] for f in WRITTEN.split(", ")])
                yield frame.astype({"page_id": "Int64", "refers_to": "Int64"})

    # A given number of partitions stays; without it small files would be read by one task.
    spread = archives.select("archive").repartition(max(1, archives.count()), "archive")
    return spread.mapInPandas(read, WRITTEN)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every stored page in the shared folder and list what the archives hold."""
    target = fresh_dir(spark, "warc")
    return read_archives(write_archives(spark.read.parquet(f"{folder}/pages.parquet"), target), target)
