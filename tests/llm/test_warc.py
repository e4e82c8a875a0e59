"""Archives: exact round trip through whole-file gzip and back."""

from __future__ import annotations

import gzip
import hashlib
import os

from gridcarbon.llm import warc


def test_whole_file_gzip_round_trip(spark, scratch):
    payloads = {1: b"", 2: b"x" * 5000, 3: b"x" * 5000, 4: "é\r\n\r\nWARC/1.1\r\n".encode() * 300, 5: b"x" * 5000, 6: b"y", 7: b"y"}
    pages = spark.createDataFrame([(i, bytearray(p)) for i, p in payloads.items()], "page_id bigint, payload binary")
    refers = {r["page_id"]: r["refers_to"] for r in warc.mark_revisits(pages).collect()}
    assert refers == {1: None, 2: 5, 3: 5, 4: None, 5: None, 6: None, 7: None}
    records = [warc.record_bytes("revisit" if refers[i] else "response", f"urn:page:{i}", f"http://a.b/{i}\n", "2026-01-01T00:00:00Z", p,
                                 refers[i] and f"urn:page:{refers[i]}") for i, p in payloads.items()]
    paths = []
    for name, content in (("whole", gzip.compress(b"".join(records[:4]))), ("members", b"".join(map(gzip.compress, records[4:]))), ("empty", gzip.compress(b""))):
        paths.append((os.path.join(scratch, name),))
        with open(paths[-1][0], "wb") as out:
            out.write(content)
    index = warc.normalise_archives(spark.createDataFrame(paths, "path string"), os.path.join(scratch, "out"))
    for row in index.collect():
        with open(row["archive"], "rb") as file:
            file.seek(row["offset"])
            assert gzip.decompress(file.read(row["length"])) in records
    facts = {int(r["record_id"].split(":")[-1]): (r["payload_bytes"], r["payload_sha1"]) for r in warc.read_payloads(index).collect()}
    assert facts == {i: (len(p), hashlib.sha1(p).hexdigest()) for i, p in payloads.items()}
