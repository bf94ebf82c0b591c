"""Web archives: write pages as WARC records, one gzip member each, and read them in sequence.

An archive is a row with its file name and its bytes, so that archives can lie in any store
that Spark reaches. Files read with ``spark.read.format("binaryFile")`` have the same bytes in
``content``; ``save_files`` writes archives as files into a folder that all executors mount.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import os
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake.llm.common import exact

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
STEP = 1 << 16  # compressed bytes that the reader takes at a time


def base32_sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_id(page_id: int | None) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, str(page_id))}>"


def make_record(page_id: int | None, url: str | None, date: str, n_payload: int, digest: str,
                payload: bytes | None, refers_to: int | None) -> bytes:
    """One record as a gzip member: a response with its payload, or a revisit without it."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {n_payload}\r\n\r\n"
    block = http.encode() + (payload or b"")
    head = {"WARC-Type": "revisit" if payload is None else "response", "WARC-Record-ID": record_id(page_id),
            "WARC-Date": date}
    if page_id is not None:
        head["Page-ID"] = str(page_id)
    if url:
        head["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    if payload is None:
        head |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": record_id(refers_to),
                 "Page-Refers-To": str(refers_to)}
    head |= {"WARC-Payload-Digest": f"sha1:{digest}", "WARC-Block-Digest": f"sha1:{base32_sha1(block)}",
             "Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n") + packer.flush()


def read_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The records of an archive in sequence: header fields in lower case, and the block.

    Only one record is held unpacked. Raises ValueError for a cut or damaged archive.
    """
    at, archive = 0, memoryview(archive)
    while at < len(archive):
        member, data, fields, ends = zlib.decompressobj(31), bytearray(), None, 0
        while not member.eof:
            if at >= len(archive):
                raise ValueError("the archive ends inside a record")
            data += member.decompress(archive[at:at + STEP])
            at += STEP
            if fields is None and (head := data.find(b"\r\n\r\n")) >= 0:
                version, *lines = data[:head].decode().split("\r\n")
                if not version.startswith("WARC/"):
                    raise ValueError("a gzip member doesn't start with a WARC record")
                fields = {k.lower(): v for k, v in (x.split(": ", 1) for x in lines)}
                ends = head + 4 + int(fields["content-length"])
        at = min(at, len(archive)) - len(member.unused_data)
        if fields is None or data[ends:] != b"\r\n\r\n":
            raise ValueError("a record's length differs from its Content-Length")
        block = bytes(data[head + 4:ends])
        if fields["warc-block-digest"] != f"sha1:{base32_sha1(block)}":
            raise ValueError(f"record {fields['warc-record-id']} doesn't match its digest")
        yield fields, block


def write_archives(pages: DataFrame, revisit_from_bytes: int = 0, archive_bytes: int = 1 << 24,
                   date: dt.datetime | None = None) -> DataFrame:
    """Write a record for each row of ``pages`` (page_id, url, html): archive, content.

    The payload is ``html`` in UTF-8, empty where that is null. Of rows with equal payloads of at
    least ``revisit_from_bytes``, that with the largest page_id becomes a response and the others
    revisit it; exact repeats of that row are responses too. An archive is closed once it holds
    ``archive_bytes``. Other columns of ``pages`` aren't read.
    """
    stamp = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("sha1", F.sha1("payload"))
    # Few payloads occur more than once, so the larger side of the join meets a small one. Adaptive
    # execution splits a payload that very many pages share.
    first = (rows.where(F.octet_length("payload") >= revisit_from_bytes).groupBy("sha1")
             .agg(F.max("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"))
    revisit = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    rows = rows.join(first, "sha1", "left").select(
        "page_id", "url", "sha1", F.octet_length("payload").alias("n_payload"),
        F.when(~revisit, F.col("payload")).alias("payload"), F.when(revisit, F.col("first_id")).alias("refers_to")).withColumns(
            {c: exact(c) for c in ("page_id", "refers_to")})

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, k, held, size = TaskContext.get().partitionId(), 0, [], 0

        def archive() -> pd.DataFrame:
            return pd.DataFrame({"archive": [f"pages-{part:06d}-{k:06d}.warc.gz"], "content": [b"".join(held)]})

        for batch in batches:
            for page_id, url, sha1, n, body, refers_to in zip(*(batch[c] for c in batch.columns)):
                held.append(make_record(None if pd.isna(page_id) else int(page_id), url, stamp, int(n),
                                        base64.b32encode(bytes.fromhex(sha1)).decode(), body,
                                        None if pd.isna(refers_to) else int(refers_to)))
                size += len(held[-1])
                if size >= archive_bytes:
                    yield archive()
                    k, held, size = k + 1, [], 0
        if held:
            yield archive()

    return rows.mapInPandas(pack, "archive string, content binary")


def read_archives(archives: DataFrame) -> DataFrame:
    """Read the records in ``content`` of each archive, and check their digests.

    Returns page_id, url, payload_bytes and payload_digest (of the full payload, also for a
    revisit), record_type, refers_to (the response's page_id for revisits, else null) and payload
    (null for revisits). An empty archive has no records.
    """
    columns = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows, size = [], 0
                for fields, block in read_records(content):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    response = fields["warc-type"] == "response"
                    digest = fields["warc-payload-digest"].removeprefix("sha1:")
                    if response and digest != base32_sha1(payload):
                        raise ValueError(f"record {fields['warc-record-id']} doesn't match its payload digest")
                    n = int(re.search(rb"(?i)content-length: (\d+)", http)[1])
                    rows.append((fields.get("page-id"), fields.get("warc-target-uri"), n, digest, fields["warc-type"],
                                 fields.get("page-refers-to"), payload if response else None))
                    size += len(payload)
                    if size >= 1 << 24:
                        yield frame(rows)
                        rows, size = [], 0
                yield frame(rows)

    def frame(rows: list[tuple]) -> pd.DataFrame:
        out = pd.DataFrame(rows, columns=columns)
        return out.assign(**{c: pd.array([None if pd.isna(x) else int(x) for x in out[c]], dtype="Int64")
                             for c in ("page_id", "refers_to")})

    return archives.select("content").mapInPandas(
        unpack, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
                "refers_to long, payload binary")


def save_files(archives: DataFrame, folder: str) -> DataFrame:
    """Write each archive as a file into ``folder``, which every executor must mount: path, bytes."""
    def save(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            paths = [os.path.join(folder, name) for name in batch["archive"]]
            for path, content in zip(paths, batch["content"]):
                with open(path, "wb") as file:
                    file.write(content)
            yield pd.DataFrame({"path": paths, "bytes": batch["content"].map(len)})

    return archives.select("archive", "content").mapInPandas(save, "path string, bytes long")
