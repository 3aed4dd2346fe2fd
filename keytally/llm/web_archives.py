"""Web archives packed in ZIP files, written by tasks and read back by byte range.

Each ZIP holds one stored member of WARC records, each compressed on its own,
and one stored index that names every record's place.  Readers take the ZIP's
central directory (or its ZIP64 form) from the end of the file, then the index,
then single records; nothing is unpacked and no archive is read whole.
"""

from __future__ import annotations

import gzip
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.llm.columns import send_package
from keytally.session import reliable_checkpoint, scratch_path
from keytally.sources.lines import read_table

DATA_MEMBER, INDEX_MEMBER = "archive/data.warc.gz", "indexes/index.cdxj"
RANGE_BYTES = 32 << 20
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def _record(row: dict, date: str) -> bytes:
    """One WARC record; a revisit names the response that holds its payload."""
    revisit = row["record_type"] == "revisit"
    block = b"" if revisit else _HTTP + row["payload"]
    head = ["WARC/1.1", f"WARC-Type: {row['record_type']}", f"WARC-Record-ID: <urn:page:{row['page_id']}>",
            f"WARC-Date: {date}", f"WARC-Target-URI: {quote(row['url'] or '', safe=':/?#[]@!$&()*+,;=%~')}",
            f"WARC-Payload-Digest: sha1:{row['payload_digest']}", f"X-Payload-Length: {row['payload_bytes']}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if revisit:
        head += [f"WARC-Refers-To: <urn:page:{row['refers_to']}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 3, mtime=0)


def parse_record(raw: bytes) -> tuple[dict, bytes]:
    """Header fields (names lower-cased) and payload of one compressed WARC record."""
    head, _, rest = gzip.decompress(raw).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    fields = {k.lower(): v for k, v in fields.items()}
    return fields, rest[:int(fields["content-length"])].partition(b"\r\n\r\n")[2]


def with_record_types(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """Page id, URL, payload and its digest, and whether the page's record is a response or a revisit.

    Of equal payloads of ``least_bytes`` or more, the one with the largest
    ``page_id`` is the response (all of them, if several rows share that id
    or none has one).  Smaller payloads are always responses.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("payload_digest"),
                        F.octet_length(payload).cast("long").alias("payload_bytes"))
    repeated = rows.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest").agg(
        F.count("*").alias("n"), F.max("page_id").alias("keeper")).where("n > 1").drop("n")
    revisit = F.col("keeper").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("keeper"))
    return rows.join(repeated, "payload_digest", "left").select(
        "page_id", "url", "payload", "payload_digest", "payload_bytes",
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.when(revisit, F.col("keeper")).alias("refers_to"))


def write_archives(records: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``records`` (see ``with_record_types``) as ZIP archives in ``folder``, one per task.

    Returns the ``archive`` paths of the tasks that succeeded; a repeated
    attempt writes a file of its own.  ``folder`` must be shared storage.
    """
    send_package(records.sparkSession)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name = f"{uuid.uuid4().hex}.zip"
        index, at = [], 0
        with store.open_output_stream(f"{root}/{name}") as out, zipfile.ZipFile(out, "w") as archive:
            with archive.open(zipfile.ZipInfo(DATA_MEMBER), "w", force_zip64=True) as member:
                for batch in batches:
                    for row in batch.to_pylist():
                        raw = _record(row, date)
                        member.write(raw)
                        place = json.dumps({"offset": at, "length": len(raw), "filename": DATA_MEMBER})
                        index.append(f"urn:page:{row['page_id']} {date} {place}\n")
                        at += len(raw)
            archive.writestr(zipfile.ZipInfo(INDEX_MEMBER), "".join(index))
        yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"]})

    return reliable_checkpoint(records.mapInArrow(write, "archive string"))


def _stored_start(file, member: zipfile.ZipInfo) -> int:
    """Where a stored member's bytes begin: after its local header, whose last two lengths vary."""
    if member.compress_type != zipfile.ZIP_STORED:
        raise ValueError(f"{member.filename} is compressed; only stored members can be read by range")
    file.seek(member.header_offset)
    header = struct.unpack("<4s5H3I2H", file.read(30))
    return member.header_offset + 30 + header[-2] + header[-1]


def locate_records(archives: DataFrame) -> DataFrame:
    """``archive``, ``offset`` and ``length`` of every record, from each archive's directory and index."""
    send_package(archives.sparkSession)

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_file(name) as file, zipfile.ZipFile(file) as archive:
                    starts = {m.filename: _stored_start(file, m) for m in archive.infolist()}
                    places = [json.loads(line[line.index(b"{"):])
                              for line in archive.read(INDEX_MEMBER).splitlines()]
                yield pa.RecordBatch.from_pydict({
                    "archive": pa.array([path] * len(places), pa.string()),
                    "offset": pa.array([starts[p["filename"]] + p["offset"] for p in places], pa.int64()),
                    "length": pa.array([p["length"] for p in places], pa.int64())})

    return archives.select("archive").mapInArrow(locate, "archive string, offset long, length long")


def read_records(archives: DataFrame) -> DataFrame:
    """Every record of ``archives``, read by byte range.

    Returns ``page_id``, ``url``, ``payload`` (null for revisits),
    ``payload_bytes`` and ``payload_digest`` of the full payload,
    ``record_type`` and ``refers_to``.  Tasks share long archives in ranges
    of ``RANGE_BYTES``.
    """
    part = F.floor(F.col("offset") / RANGE_BYTES)
    located = reliable_checkpoint(locate_records(archives))
    # The number is given, as Spark would size tasks by the few bytes that name a record, not by what it reads.
    ranges = max(1, located.select("archive", part).distinct().count())
    places = located.repartition(ranges, "archive", part).sortWithinPartitions("archive", "offset")

    def page(urn: str | None) -> int | None:
        number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number.lstrip("-").isdigit() else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, file = None, None
        for batch in batches:
            for few in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                rows = []
                for place in few.to_pylist():
                    if place["archive"] != opened:
                        opened = place["archive"]
                        store, name = fs.FileSystem.from_uri(opened)
                        file = store.open_input_file(name)
                    fields, payload = parse_record(file.read_at(place["length"], place["offset"]))
                    revisit = fields["warc-type"] == "revisit"
                    rows.append((page(fields["warc-record-id"]), fields["warc-target-uri"],
                                 None if revisit else payload, int(fields["x-payload-length"]),
                                 fields["warc-payload-digest"].removeprefix("sha1:"), fields["warc-type"],
                                 page(fields.get("warc-refers-to"))))
                columns = list(zip(*rows, strict=True)) or [()] * 7
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names=names)

    names = ["page_id", "url", "payload", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    kinds = [pa.int64(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    return places.mapInArrow(read, "page_id long, url string, payload binary, payload_bytes long, "
                                   "payload_digest string, record_type string, refers_to long")


def archive_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to web archives, read them back, and tell how each page is recorded."""
    records = with_record_types(read_table(spark, tables_dir, "pages"))
    found = read_records(write_archives(records, scratch_path(spark, "archives")))
    # Digests and sizes of responses come from the payload that was read.
    held = F.col("payload").isNotNull()
    return found.select(
        "page_id", F.when(held, F.octet_length("payload").cast("long")).otherwise(F.col("payload_bytes"))
        .alias("payload_bytes"),
        F.when(held, F.sha1("payload")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type", "refers_to")
