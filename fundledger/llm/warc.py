"""Web pages as WARC records in ZIP-packaged archives.

Each archive is a ZIP file whose members are stored, not compressed: a WARC
file (every record its own gzip member) and an index with one line per
record. Because members are stored, a record can be read with one range read:
the ZIP's directory tells where the member starts, and the index where the
record lies in it. Nothing is extracted. The reader follows ZIP64 directories,
so archives may exceed 4 GB.

Of pages with equal content one is kept as a ``response`` record; the others
are ``revisit`` records that refer to it and carry no content.
"""

from __future__ import annotations

import base64
import hashlib
import json
import struct
import uuid
import zipfile
import zlib

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundledger.llm.files import create, open_seekable
from fundledger.session import new_work_dir
from fundledger.sources.tables import read_table

RECORDS, INDEX = "archive/pages.warc.gz", "indexes/pages.jsonl"

# Layouts and marks of the ZIP format's end records, directory and file headers.
END, END_MARK = struct.Struct("<4s4H2IH"), b"PK\x05\x06"
END64_POINTER, END64_POINTER_MARK = struct.Struct("<4sIQI"), b"PK\x06\x07"
END64, END64_MARK = struct.Struct("<4sQ2H2I4Q"), b"PK\x06\x06"
ENTRY, ENTRY_MARK = struct.Struct("<4s6H3I5H2I"), b"PK\x01\x02"
FILE_HEADER = struct.Struct("<4s5H3I2H")
IN_EXTRA_16, IN_EXTRA_32 = 0xFFFF, 0xFFFFFFFF


class StoredArchive:
    """Range reads from the stored members of a ZIP file."""

    def __init__(self, uri: str):
        self._file = open_seekable(uri)
        self.members = dict(self._directory())

    def _directory(self):
        """``(name, (header offset, size, compression))`` of each member."""
        length = self._file.size()
        tail_at = max(0, length - END.size - 0xFFFF)
        tail = self._file.read_at(length - tail_at, tail_at)
        end = tail.rfind(END_MARK)
        if end < 0:
            raise ValueError("no ZIP directory found")
        *_, size, at, _ = END.unpack_from(tail, end)
        pointer = end - END64_POINTER.size
        if pointer >= 0 and tail.startswith(END64_POINTER_MARK, pointer):
            end64_at = END64_POINTER.unpack_from(tail, pointer)[2]
            end64 = END64.unpack(self._file.read_at(END64.size, end64_at))
            if end64[0] != END64_MARK:
                raise ValueError("damaged ZIP64 directory")
            size, at = end64[-2:]
        entries, here = self._file.read_at(size, at), 0
        while entries.startswith(ENTRY_MARK, here):
            e = ENTRY.unpack_from(entries, here)
            packing, packed, full, header_at = e[4], e[8], e[9], e[16]
            name_at = here + ENTRY.size
            extra_at = name_at + e[10]
            here = extra_at + e[11] + e[12]
            wide = self._wide_fields(entries[extra_at:extra_at + e[11]])
            full = next(wide) if full == IN_EXTRA_32 else full
            packed = next(wide) if packed == IN_EXTRA_32 else packed
            header_at = next(wide) if header_at == IN_EXTRA_32 else header_at
            yield entries[name_at:extra_at].decode(), (header_at, packed, packing)

    @staticmethod
    def _wide_fields(extra: bytes):
        """The 64-bit values of a directory entry's ZIP64 field."""
        at = 0
        while at + 4 <= len(extra):
            kind, size = struct.unpack_from("<2H", extra, at)
            if kind == 1:
                yield from struct.unpack_from(f"<{size // 8}Q", extra, at + 4)
            at += 4 + size

    def start(self, name: str) -> int:
        """Where a stored member's content begins in the file."""
        header_at, _, packing = self.members[name]
        if packing != zipfile.ZIP_STORED:
            raise ValueError(f"{name} is compressed, so no range of it can be read")
        header = FILE_HEADER.unpack(self._file.read_at(FILE_HEADER.size, header_at))
        return header_at + FILE_HEADER.size + header[-2] + header[-1]

    def lines(self, name: str, block: int = 1 << 20):
        """The lines of a stored member, read block by block."""
        at, end, rest = self.start(name), self.start(name) + self.members[name][1], b""
        while at < end:
            part = self._file.read_at(min(block, end - at), at)
            at += len(part)
            *whole, rest = (rest + part).split(b"\n")
            yield from whole
        if rest:
            yield rest

    def read(self, start: int, length: int) -> bytes:
        return self._file.read_at(length, start)

    def close(self) -> None:
        self._file.close()


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(record_id: str | None) -> int | None:
    number = record_id.strip("<>").rpartition(":")[2] if record_id else ""
    return int(number) if number else None


def build_record(page_id, url, payload: bytes, sha1: str, refers_to, revisit: bool) -> bytes:
    """One WARC record as a gzip member."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if revisit else payload)
    digest = base64.b32encode(bytes.fromhex(sha1)).decode()
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
            f"WARC-Record-ID: {_record_id(page_id)}", "WARC-Date: 1970-01-01T00:00:00Z",
            f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response",
            f"Content-Length: {len(block)}"]
    if url:
        head.append("WARC-Target-URI: " + "".join(url.split()))
    if revisit:
        head += [f"WARC-Refers-To: {_record_id(refers_to)}",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    packer = zlib.compressobj(1, wbits=31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def parse_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers (names in lower case) and the content."""
    def fields(head: bytes) -> dict[str, str]:
        pairs = (line.partition(":") for line in head.decode().split("\r\n")[1:])
        return {name.lower(): value.strip() for name, _, value in pairs}

    head, _, rest = zlib.decompress(data, wbits=31).partition(b"\r\n\r\n")
    warc = fields(head)
    http, _, payload = rest[:int(warc["content-length"])].partition(b"\r\n\r\n")
    return warc, fields(http), payload


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``)
    to archives under ``folder``; returns ``(uri, records)`` per archive.

    Pages with equal content refer to the one with the largest id. Null
    content counts as empty, and empty pages are equal like any others. A
    null id is below all ids; rows that repeat the largest id are responses
    too. An empty table gives no archives; other columns are ignored.
    """
    html = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url",
                        html.alias("html"), F.sha1(html).alias("sha1"))
    kept = rows.groupBy("sha1").agg(F.max("page_id").alias("kept_id"))

    def run(batches):
        batch = next(batches, None)
        if batch is None:
            return
        uri = f"{folder}/archives/{TaskContext.get().partitionId():06}-{uuid.uuid4().hex[:12]}.zip"
        index, at = [], 0
        with create(uri) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            with package.open(RECORDS, "w", force_zip64=True) as member:
                while batch is not None:
                    for sha1, page_id, url, content, kept_id in zip(*(c for c in batch.columns)):
                        ids = page_id.as_py(), kept_id.as_py()
                        record = build_record(ids[0], url.as_py(), content.as_py(), sha1.as_py(),
                                              ids[1], ids[0] != ids[1])
                        member.write(record)
                        index.append(json.dumps({"page": ids[0], "at": at, "length": len(record)}))
                        at += len(record)
                    batch = next(batches, None)
            package.writestr(INDEX, "\n".join(index))
        yield pa.RecordBatch.from_pydict({"uri": [uri], "records": [len(index)]})

    (rows.join(kept, "sha1").select("sha1", "page_id", "url", "html", "kept_id")
     .mapInArrow(run, "uri string, records long").write.parquet(f"{folder}/archive_list"))
    return pages.sparkSession.read.parquet(f"{folder}/archive_list")


def read_archives(archives: DataFrame) -> DataFrame:
    """One row per record of the listed archives: ``page_id``,
    ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` and
    ``content`` (null for revisits). Digests of responses are computed from
    the content read; a record whose content differs from its digest is an
    error."""
    schema = ("page_id long, payload_bytes long, payload_digest string, record_type string, "
              "refers_to long, content binary")

    def record(data: bytes) -> dict:
        warc, http, payload = parse_record(data)
        digest, kind = warc["warc-payload-digest"].removeprefix("sha1:"), warc["warc-type"]
        if kind == "response":
            if base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                raise ValueError(f"damaged record {warc['warc-record-id']}")
        return {"page_id": _page_id(warc["warc-record-id"]),
                "payload_bytes": int(http["content-length"]), "payload_digest": digest,
                "record_type": kind, "refers_to": _page_id(warc.get("warc-refers-to")),
                "content": payload if kind == "response" else None}

    def run(batches):
        names = [f.split()[0] for f in schema.split(", ")]
        types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
        shape = pa.schema(list(zip(names, types)))
        for batch in batches:
            for uri in batch["uri"].to_pylist():
                archive, found, size = StoredArchive(uri), [], 0
                start = archive.start(RECORDS)
                for line in archive.lines(INDEX):
                    place = json.loads(line)
                    found.append(record(archive.read(start + place["at"], place["length"])))
                    size += len(found[-1]["content"] or b"")
                    if size > 4 << 20 or len(found) > 5000:
                        yield pa.RecordBatch.from_pylist(found, shape)
                        found, size = [], 0
                if found:
                    yield pa.RecordBatch.from_pylist(found, shape)
                archive.close()

    return (archives.select("uri").repartitionByRange(max(1, archives.count()), "uri")
            .mapInArrow(run, schema))


def warc_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages and return what the archives hold, without content."""
    archives = write_archives(read_table(spark, tables_dir, "pages"), new_work_dir(spark, "warc"))
    return read_archives(archives).drop("content")
