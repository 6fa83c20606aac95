"""WARC archives written from and read into a chunked record table.

A payload travels as rows of record id and chunk number, so neither the writer nor
the reader holds a whole record.  Both feed an incremental SHA-1 with each chunk; the
rows read back carry the digest and the length of the payload so far, and the last
row of a record those of the whole.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow.checkpoints import checkpoint_root
from quotaflow.runtime import ship_package

CHUNK_BYTES = 1 << 20
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
DATE = "2024-01-01T00:00:00Z"
CHUNKS = "record_id long, chunk_no int, last boolean, record_type string, refers_to long, payload_bytes long, payload_digest string, data binary"


def base32_sha1(digest: hashlib._Hash) -> str:
    return base64.b32encode(digest.digest()).decode()


def with_revisits(records: DataFrame, min_bytes: int) -> DataFrame:
    """Records (``record_id``, ``url``, ``payload``) with ``digest``, ``size`` and ``refers_to``.

    Of records with equal payloads of at least ``min_bytes`` bytes the one with the
    smallest id is stored, and the others refer to it.  The first records are written out
    before the join, so that adaptive execution can split a payload with very many copies.
    """
    marked = records.withColumns({"digest": F.sha1("payload"), "size": F.octet_length("payload").cast("long")})
    sized = marked.where(F.col("size") >= min_bytes)
    first = (
        sized.groupBy("digest").agg(F.min("record_id").alias("first_id"), F.count("*").alias("n"))
        .where("n > 1").select("digest", "first_id").checkpoint()
    )
    refers = F.when((F.col("size") >= min_bytes) & (F.col("record_id") != F.col("first_id")), F.col("first_id"))
    return marked.join(first, "digest", "left").withColumn("refers_to", refers).drop("first_id")


def chunked(records: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The records as rows of at most ``chunk_bytes`` payload bytes each; revisits carry none."""
    stored = F.when(F.col("refers_to").isNull(), F.col("payload")).otherwise(F.lit(b""))
    last = F.greatest(F.ceil(F.octet_length("stored") / chunk_bytes) - 1, F.lit(0)).cast("int")
    return (
        records.withColumn("stored", stored)
        .select("record_id", "url", "digest", "size", "refers_to", "stored", F.explode(F.sequence(F.lit(0), last)).alias("chunk_no"))
        .withColumn("data", F.substring("stored", F.col("chunk_no") * chunk_bytes + 1, F.lit(chunk_bytes)))
        .drop("stored")
    )


def qualified(spark: SparkSession, folder: str) -> str:
    """The folder as a URI; without a scheme it lies on Spark's default file system."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toUri().toString()


def record_head(row: dict) -> bytes:
    """The WARC header of a record and, for a response, the HTTP header that opens its block."""
    revisit = row["refers_to"] is not None
    http = b"" if revisit else HTTP_HEAD % row["size"]
    url = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m.group()):02X}", row["url"] or "about:blank")
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:record:{row['record_id']}>",
        "WARC-Date": DATE,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(row["digest"])).decode(),
        "Payload-Length": row["size"],
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": 0 if revisit else len(http) + row["size"],
    }
    if revisit:
        fields |= {"WARC-Refers-To": f"<urn:record:{row['refers_to']}>",
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n").encode() + http


def write_archives(chunks: DataFrame, folder: str) -> DataFrame:
    """Write one ``.warc.gz`` file per partition, each record a member of its own; return the files' names.

    A record's chunks must follow each other within a partition.  Every attempt of a task
    writes a new file, and only the files named in the result belong to the archive.
    """
    ship_package()
    folder = qualified(chunks.sparkSession, folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name, records = f"{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{root}/{name}") as out:
            member = None
            for batch in batches:
                for row in batch.to_pylist():
                    if row["chunk_no"] == 0:
                        if member:
                            out.write(member.compress(b"\r\n\r\n") + member.flush())
                        member, records = zlib.compressobj(1, zlib.DEFLATED, 31), records + 1
                        out.write(member.compress(record_head(row)))
                    out.write(member.compress(row["data"]))
            if member:
                out.write(member.compress(b"\r\n\r\n") + member.flush())
        yield pa.RecordBatch.from_pydict({"file": [f"{folder}/{name}"], "records": pa.array([records], pa.int64())})

    return chunks.mapInArrow(write, "file string, records long").where("records > 0").checkpoint()


def read_records(stream, chunk_bytes: int) -> Iterator[dict]:
    """The chunk rows of one archive; raises ValueError where a payload does not match its digest."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        fields = {}
        while (line := stream.readline().strip()):
            key, _, value = line.decode().partition(": ")
            fields[key] = value
        left = int(fields["Content-Length"])
        number = {k: int(m.group(1)) for k, v in fields.items() if (m := re.fullmatch(r"<urn:record:(-?\d+)>", v))}
        told = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        row = {"record_id": number["WARC-Record-ID"], "record_type": fields["WARC-Type"], "refers_to": number.get("WARC-Refers-To")}
        if row["record_type"] == "revisit":
            yield row | {"chunk_no": 0, "last": True, "payload_bytes": int(fields["Payload-Length"]), "payload_digest": told, "data": b""}
        else:
            while (line := stream.readline()).strip():
                left -= len(line)
            left -= len(line)
            digest, size, at = hashlib.sha1(), 0, 0
            while True:
                data = stream.read(min(chunk_bytes, left))
                if len(data) < min(chunk_bytes, left):
                    raise ValueError(f"record {row['record_id']} is cut off")
                digest.update(data)
                left, size = left - len(data), size + len(data)
                if not left and base32_sha1(digest) != told:
                    raise ValueError(f"record {row['record_id']} does not match its digest")
                yield row | {"chunk_no": at, "last": not left, "payload_bytes": size, "payload_digest": base32_sha1(digest), "data": data}
                at += 1
                if not left:
                    break
        stream.read(4)


def read_archives(files: DataFrame, chunk_bytes: int = CHUNK_BYTES, with_data: bool = True) -> DataFrame:
    """The chunked record table of the archives named in ``files.file``, one archive to a task at a time."""
    ship_package()
    names = ["record_id", "chunk_no", "last", "record_type", "refers_to", "payload_bytes", "payload_digest", "data"]
    types = pa.schema(list(zip(names, [pa.int64(), pa.int32(), pa.bool_(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()])))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.column("file").to_pylist():
                store, path = fs.FileSystem.from_uri(file)
                rows, size = [], 0
                with store.open_input_stream(path) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    for row in read_records(stream, chunk_bytes):
                        rows.append(row if with_data else row | {"data": None})
                        size += len(row["data"]) if with_data else 100
                        if size > 8 * chunk_bytes:
                            yield pa.RecordBatch.from_pylist(rows, types)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, types)

    return files.select("file").mapInArrow(read, CHUNKS)


def archive_folder(spark: SparkSession) -> str:
    """A new folder in the session's shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/warc-{uuid.uuid4().hex}"


def payload(text: Column) -> Column:
    """A text as UTF-8 bytes; null is an empty payload."""
    return F.coalesce(text, F.lit("")).cast("binary")


def round_trip(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Archive every page, read the archives back, and return one row per record.

    Columns: ``page_id``, ``payload_bytes``, ``payload_digest`` (base 32), ``record_type``
    and ``refers_to``.  A null or empty page is an empty payload.  Rows that repeat the
    smallest page id of their payload are all responses.  Page ids must not be null; rows
    without one are not archived.
    """
    spark = pages.sparkSession
    folder = archive_folder(spark)
    records = pages.where("page_id IS NOT NULL").select(F.col("page_id").alias("record_id"), "url", payload(F.col("html")).alias("payload"))
    files = write_archives(chunked(with_revisits(records, min_bytes)), folder)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    read = read_archives(files.repartition(partitions), with_data=False).where("last")
    return read.select(F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")
