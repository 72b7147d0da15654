"""Web archives in WARC format, compressed record by record with a shared Zstandard dictionary.

The dictionary is built from a sample of the archived pages and stored in a skippable frame at the start of every
archive, as the ``.warc.zst`` convention asks, so each file can be read by itself and each record by its offset.
A page whose payload was archived already becomes a ``revisit`` record that names the original.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.llm.texts import least_hashed, read_table
from adfunnel.operators.dimensions import broadcast_if_small
from adfunnel.session import run_dir

DICTIONARY_MAGIC = 0x184D2A5D
DICTIONARY_BYTES = 112 * 1024
LEAST_REVISIT_BYTES = 1000
ARCHIVE_BYTES = 256 * 1024 * 1024
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = ("page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, "
           "archive string, record_offset long")


def page_name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_of(name: str | None) -> int | None:
    number = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, original: int | None, date: str) -> bytes:
    """One record.  ``original`` is the page that a revisit refers to, else ``None``."""
    block = HTTP_HEAD + (payload if original is None else b"")
    head = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": page_name(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": "".join(url.split()) if url else None,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "WARC-Payload-Length": len(payload),
        "WARC-Refers-To": None if original is None else page_name(original),
        "WARC-Profile": None if original is None else REVISIT_PROFILE,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items() if value is not None)
    return b"WARC/1.1\r\n" + lines.encode("utf-8", "replace") + b"\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and payload of one record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    return fields, block.partition(b"\r\n\r\n")[2]


def train_dictionary(pages: DataFrame, most_pages: int = 800, most_chars: int = 32_000) -> bytes:
    """A dictionary from at most ``most_pages`` pages of at most ``most_chars``, chosen by a hash of their text."""
    chosen = least_hashed(pages.where(f"length(html) between 1 and {most_chars}"), "html", most_pages).collect()
    samples = sorted(row.html.encode("utf-8", "replace") for row in chosen)
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=512, d=8).as_bytes()
    except zstandard.ZstdError:  # too few samples to train on: they serve as they are
        return b"".join(samples)[-DICTIONARY_BYTES:] or HTTP_HEAD


def with_originals(pages: DataFrame) -> DataFrame:
    """``pages`` with payload, digest and, for repeated payloads of at least 1000 bytes, the page that keeps it.

    Only digests are grouped; the repeated ones are joined back, broadcast where a count shows that they are few.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    hashed = (pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"))
              .withColumn("payload_digest", F.sha1("payload")))
    repeated = (hashed.where(F.octet_length("payload") >= LEAST_REVISIT_BYTES).groupBy("payload_digest")
                .agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    return hashed.join(broadcast_if_small(repeated), "payload_digest", "left")


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write every page into WARC archives under ``folder`` and return their paths as ``archive``.

    Each task writes its own pages, a new file after every 256 MB, under a temporary name that it renames when the
    file is whole; a repeated task replaces its files by equal ones.  ``folder`` is any address that pyarrow can
    open on every machine.  A missing html is an empty payload, a missing url is left out.  Of equal payloads the
    greatest ``page_id`` keeps the response; rows that repeat this id too are all responses.
    """
    dictionary = train_dictionary(pages)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        compressor = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary))
        out, names, size = None, [], 0

        def finish():
            out.close()
            store.move(f"{root}/{names[-1]}.{attempt}", f"{root}/{names[-1]}")

        attempt = uuid.uuid4().hex
        for batch in batches:
            for row in batch.itertuples():
                if out is None or size >= ARCHIVE_BYTES:
                    if out is not None:
                        finish()
                    names.append(f"pages-{row.partition:06d}-{len(names):04d}.warc.zst")
                    out = store.open_output_stream(f"{root}/{names[-1]}.{attempt}", compression=None)
                    size = out.write(struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary)
                page_id, original = (None if pd.isna(x) else int(x) for x in (row.page_id, row.original))
                record = warc_record(page_id, row.url, row.payload, row.payload_digest,
                                     None if original == page_id else original, date)
                size += out.write(compressor.compress(record))
        if out is not None:
            finish()
        yield pd.DataFrame({"archive": [f"{folder}/{name}" for name in names]}, dtype=object)

    return (with_originals(pages).withColumn("partition", F.spark_partition_id())
            .withColumns({name: F.col(name).cast("string") for name in ("page_id", "original")})
            .mapInPandas(write, "archive string"))


def archived_records(archive: str, chunk: int = 1 << 16) -> Iterator[tuple[int, bytes]]:
    """``(offset, record)`` for every record of one archive, read as a stream."""
    store, path = fs.FileSystem.from_uri(archive)
    with store.open_input_stream(path, compression=None) as file:
        magic, length = struct.unpack("<II", file.read(8))
        if magic != DICTIONARY_MAGIC:
            raise ValueError(f"{archive} does not start with a dictionary")
        known = zstandard.ZstdCompressionDict(file.read(length))
        decompressor = zstandard.ZstdDecompressor(dict_data=known)
        offset, waiting = 8 + length, file.read(chunk)
        while waiting:
            frame, parts, used = decompressor.decompressobj(), [], 0
            while True:
                parts.append(frame.decompress(waiting))
                used += len(waiting) - len(frame.unused_data)
                waiting = frame.unused_data or file.read(chunk)
                if frame.eof:
                    break
                if not waiting:
                    raise ValueError(f"{archive} ends within a record")
            yield offset, b"".join(parts)
            offset += used


def read_archives(archives: DataFrame) -> DataFrame:
    """One row per record of the archives whose paths are in the column ``archive``.

    The digest of a response is computed from the payload that was read and must equal the recorded one.
    """

    def rows(archive: str) -> Iterator[tuple]:
        for offset, record in archived_records(archive):
            fields, payload = parse_record(record)
            digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
            if fields["WARC-Type"] == "response" and hashlib.sha1(payload).hexdigest() != digest:
                raise ValueError(f"payload of {fields['WARC-Record-ID']} in {archive} is damaged")
            yield (_page_of(fields["WARC-Record-ID"]), int(fields["WARC-Payload-Length"]), digest, fields["WARC-Type"],
                   _page_of(fields.get("WARC-Refers-To")), fields.get("WARC-Target-URI"), archive, offset)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [field.split()[0] for field in RECORDS.split(", ")]

        def table(rows: list[tuple]) -> pd.DataFrame:
            return pd.DataFrame(rows, columns=names, dtype=object).astype({"page_id": "Int64", "refers_to": "Int64"})

        for batch in batches:
            for archive in batch["archive"]:
                waiting = []
                for row in rows(archive):
                    waiting.append(row)
                    if len(waiting) == 5000:
                        yield table(waiting)
                        waiting = []
                yield table(waiting)

    return archives.mapInPandas(read, RECORDS)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page of the ``pages`` table and read the records back."""
    target = run_dir(spark, "warc")
    write_archives(read_table(spark, folder, "pages"), target).write.parquet(f"{target}-list")
    archives = spark.read.parquet(f"{target}-list")
    return read_archives(archives.repartition(max(1, archives.count()), "archive"))
