"""Normaliser for web archives that were compressed as one gzip stream.

A WARC file compressed as a whole can only be read from its start. Each such
file is inflated once, in a stream; every record is written again as a gzip
member of its own, and a sidecar index notes where each member lies, so any
record can be read alone. Files are spread over tasks, one stream per task;
memory holds one record at a time.

A task writes files under fresh names and Spark keeps the index rows of the
attempt that succeeded, so a lost executor or a repeated attempt leaves at
most a file that no index names.

Defined results: records without a payload have length 0; a revisit has the
payload facts of the record it refers to; files that are already compressed
by record, or hold several streams, are read the same way.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcarbon.llm.corpus import checkpointed, send_package

CHUNK = 1 << 20
LEVEL = 5
GZIP = 16 + zlib.MAX_WBITS
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
INDEX = ("archive string, offset bigint, length bigint, record_id string, record_type string, "
         "target_uri string, payload_digest string, refers_to string")


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    return fs.FileSystem.from_uri(path)


def record_bytes(record_type: str, record_id: str, uri: str | None, date: str, payload: bytes,
                 refers_to: str | None = None) -> bytes:
    """One WARC record. A revisit names the record that holds its payload
    and keeps only the HTTP head."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = HTTP_HEAD if record_type == "revisit" else HTTP_HEAD + payload
    fields = {
        "WARC-Type": record_type, "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date,
        "WARC-Target-URI": " ".join(uri.split()) if uri else None, "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": f"<{refers_to}>" if refers_to else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if refers_to else None,
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def inflated(stream) -> Iterator[bytes]:
    """The content of a gzip file of one or more members, in pieces."""
    inflater = zlib.decompressobj(GZIP)
    while data := stream.read(CHUNK):
        while data:
            yield inflater.decompress(data, CHUNK)
            data = inflater.unconsumed_tail
            if inflater.eof:
                data, inflater = inflater.unused_data, zlib.decompressobj(GZIP)
    yield inflater.flush()


def parse_head(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines) if v}


def records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """(fields, whole record) one after the other from a gzip stream."""
    pieces, buffer = inflated(stream), bytearray()

    def fill(size: int) -> bool:
        while len(buffer) < size:
            piece = next(pieces, None)
            if piece is None:
                return False
            buffer.extend(piece)
        return True

    while True:
        while (end := buffer.find(b"\r\n\r\n")) < 0:
            if not fill(len(buffer) + 1):
                if buffer.strip():
                    raise ValueError("the archive ends inside a record")
                return
        fields = parse_head(bytes(buffer[:end]))
        size = end + 4 + int(fields["content-length"]) + 4
        if not fill(size):
            raise ValueError("the archive ends inside a record")
        yield fields, bytes(buffer[:size])
        del buffer[:size]


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite the gzip files named in column ``path`` record by record under
    ``folder``, write the sidecar index to ``folder``/index and return it."""
    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, target = open_folder(folder)
        for path in (p for batch in batches for p in batch["path"]):
            source, place = open_folder(path)
            name = f"records-{uuid.uuid4().hex}.warc.gz"
            rows, offset = [], 0
            with source.open_input_stream(place, compression=None) as stream, \
                    system.open_output_stream(f"{target}/{name}", compression=None) as out:
                for fields, record in records(stream):
                    deflater = zlib.compressobj(LEVEL, zlib.DEFLATED, GZIP)
                    member = deflater.compress(record) + deflater.flush()
                    out.write(member)
                    rows.append((f"{folder}/{name}", offset, len(member), fields.get("warc-record-id", "").strip("<>"),
                                 fields.get("warc-type"), fields.get("warc-target-uri"), fields.get("warc-payload-digest"),
                                 fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None))
                    offset += len(member)
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in INDEX.split(", ")])

    spark = archives.sparkSession
    send_package()
    system, target = open_folder(folder)
    system.create_dir(target, recursive=True)
    archives.select("path").mapInPandas(rewrite, INDEX).write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def read_payloads(index: DataFrame) -> DataFrame:
    """``index`` with ``payload_bytes`` and ``payload_sha1`` (hex) of every
    record, read member by member at its offset. Revisits take those of the
    record they refer to."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive, rows in batch.groupby("archive"):
                facts = []
                system, place = open_folder(archive)
                with system.open_input_file(place) as file:
                    for offset, length in zip(rows["offset"], rows["length"]):
                        record = zlib.decompress(file.read_at(length, offset), GZIP)
                        payload = record[record.index(b"\r\n\r\n", record.index(b"\r\n\r\n") + 4) + 4:-4]
                        facts.append((len(payload), hashlib.sha1(payload).hexdigest()))
                yield rows.assign(payload_bytes=[n for n, _ in facts], payload_sha1=[d for _, d in facts])

    send_package()
    held = checkpointed(index.where("record_type != 'revisit'")
                        .mapInPandas(read, f"{INDEX}, payload_bytes bigint, payload_sha1 string"))
    by_id = held.groupBy(F.col("record_id").alias("refers_to")).agg(
        F.first("payload_bytes").alias("payload_bytes"), F.first("payload_sha1").alias("payload_sha1"))
    revisits = index.where("record_type = 'revisit'").join(by_id, "refers_to", "left")
    return held.unionByName(revisits)


def mark_revisits(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """``pages`` (page_id, payload, ...) with ``refers_to``: of equal payloads
    of at least ``least_bytes`` bytes the largest page_id holds the content
    and the others refer to it. Only ids and digests are grouped, so a payload
    that very many pages share moves no text."""
    digest = F.sha1("payload")
    facts = pages.where(F.length("payload") >= least_bytes).select("page_id", digest.alias("digest")).distinct()
    holders = facts.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = facts.join(holders, "digest").where("page_id != refers_to").select("page_id", "digest", "refers_to")
    return pages.withColumn("digest", digest).join(revisits, ["page_id", "digest"], "left").drop("digest")
