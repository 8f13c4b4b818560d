"""Write web pages to WARC archives and read them back, without ever holding a whole payload in Python.

Payloads travel as a chunk table: one row per record and chunk number. A digest is carried on from chunk to
chunk, records are written chunk after chunk, and the reader hashes a payload piece by piece. Of pages with
equal payloads the one with the smallest id is stored as a response; the others are revisit records that name
it and keep only the headers.

Every record has an id of its own and the time of the run that wrote it. The number of its page stands in the
field ``X-Page-ID``, that of the page it repeats in ``X-Refers-To-Page-ID``.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.llm.corpus import read_corpus, stored
from bizlens.llm.shared_files import new_file, open_file
from bizlens.session import run_dir

CHUNK_CHARS = 1 << 20
READ_BYTES = 1 << 20
FILE_RECORDS = 2000
END = b"\r\n"


def chunked(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", body_col: str = "html") -> DataFrame:
    """The chunk table: (``page_id``, ``url``, ``a``, ``b``, ``chunk``, ``last``, ``body``), a record's chunks in a row.

    The hashes ``a`` and ``b`` tell pages apart by id, address and text. A null or empty payload is one empty chunk.
    """
    text = F.coalesce(pages[body_col], F.lit(""))
    rows = pages.select(pages[id_col].cast("long").alias("page_id"), pages[url_col].cast("string").alias("url"), text.alias("text"))
    last = F.greatest(F.ceil(F.length("text") / CHUNK_CHARS) - 1, F.lit(0)).cast("int")
    return rows.select("page_id", "url", F.struct(F.xxhash64("page_id", "url").alias("a"), F.xxhash64("text").alias("b")).alias("record"),
                       last.alias("last"), "text", F.explode(F.sequence(F.lit(0), last)).alias("chunk")) \
        .select("page_id", "url", "record.a", "record.b", "chunk", "last",
                F.encode(F.expr(f"substring(text, chunk * {CHUNK_CHARS} + 1, {CHUNK_CHARS})"), "UTF-8").alias("body"))


def digests(chunks: DataFrame) -> DataFrame:
    """Length and SHA-1 digest of every record whose chunks stand in order: (``page_id``, ``url``, ``a``, ``b``, ``payload_bytes``, ``digest``)."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sha, size = hashlib.sha1(), 0
        for batch in batches:
            ends, found = [], []
            for i, (chunk, last) in enumerate(zip(batch["chunk"].to_pylist(), batch["last"].to_pylist())):
                body = batch["body"][i].as_buffer()
                sha.update(body)
                size += body.size
                if chunk == last:
                    ends.append(i)
                    found.append((size, base64.b32encode(sha.digest()).decode()))
                    sha, size = hashlib.sha1(), 0
            rows = batch.select(["page_id", "url", "a", "b"]).take(pa.array(ends, pa.int64()))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array([f[0] for f in found], pa.int64()),
                                              pa.array([f[1] for f in found], pa.string())], [*rows.schema.names, "payload_bytes", "digest"])

    return chunks.mapInArrow(add, "page_id long, url string, a long, b long, payload_bytes long, digest string")


def plan_records(found: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Which records are responses and which revisit another: ``found`` with ``copies`` of a repeated row and ``refers_to``.

    ``refers_to`` is the smallest page id with the same payload, for payloads of at least ``least_bytes``; the
    record itself is a response where that is its own id. A null id is only referred to if no other page has the payload.
    """
    rows = found.groupBy(*found.columns).agg(F.count("*").alias("copies"))
    first = rows.where(F.col("payload_bytes") >= least_bytes).groupBy("digest", "payload_bytes").agg(
        F.min(F.struct(F.col("page_id").isNull().alias("no_id"), "page_id", "a")).alias("first"))
    return rows.join(first, ["digest", "payload_bytes"], "left")


def _record_id(written: str, a: int, b: int, copy: int) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{written} {a} {b} {copy}').urn}>"


def _head(kind: str, row: dict, block_bytes: int, written: str, copy: int) -> bytes:
    """Header lines of a record; ``copy`` numbers the records of one page, the response first."""
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Date: {written}", f"WARC-Record-ID: {_record_id(written, row['a'], row['b'], copy)}",
             f"WARC-Payload-Digest: sha1:{row['digest']}", "Content-Type: application/http; msgtype=response", f"Content-Length: {block_bytes}"]
    if row["page_id"] is not None:
        lines.append(f"X-Page-ID: {row['page_id']}")
    if row["url"] is not None:
        lines.append("WARC-Target-URI: " + "".join(c if c.isprintable() else "%%%02X" % ord(c) for c in row["url"]))
    if kind == "revisit":
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", 
                  f"WARC-Refers-To: {_record_id(written, row['first_a'], row['b'], 0)}"]
        lines += [] if row["first_id"] is None else [f"X-Refers-To-Page-ID: {row['first_id']}"]
    return END.join(x.encode() for x in [*lines, "", ""])


def write_archives(chunks: DataFrame, plan: DataFrame, folder: str) -> None:
    """Write the records to gzipped archives in ``folder``, and the table ``files`` of their names beside them.

    The plan of a record travels as a row of its own, sorted before the record's chunks. Repeated rows of a page
    are one response and revisits of it; payloads too small to be looked up are stored for every row.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, record, done, copy = f"pages-{TaskContext.get().partitionId():07d}.warc.gz", {}, None, 0
        with new_file(folder, name) as out:
            def member() -> gzip.GzipFile:
                return gzip.GzipFile(fileobj=out, mode="wb", compresslevel=1, mtime=0)

            for batch in batches:
                for i, row in enumerate(batch.drop_columns(["body"]).to_pylist()):
                    place = (row["a"], row["b"], row["chunk"])
                    if row["chunk"] < 0:
                        copy, record, http = 0, row, b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n" % row["payload_bytes"]
                        for number in range(1, row["revisits"] + 1):
                            with member() as file:
                                file.write(_head("revisit", row, len(http), written, number) + http + 2 * END)
                    elif record["stored"] and (record["small"] or place != done):
                        if row["chunk"] == 0:
                            file = member()
                            file.write(_head("response", record, len(http) + record["payload_bytes"], written, copy) + http)
                            copy += 1
                        file.write(batch["body"][i].as_buffer())
                        if row["chunk"] == row["last"]:
                            file.write(2 * END)
                            file.close()
                    done = place
        yield pa.RecordBatch.from_pydict({"file": [name]})

    written = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    small = F.col("first").isNull()
    own = small | (F.col("first.page_id").eqNullSafe(F.col("page_id")) & (F.col("first.a") == F.col("a")))
    records = plan.select("a", "b", F.lit(-1).alias("chunk"), "page_id", "url", "payload_bytes", "digest", small.alias("small"), own.alias("stored"),
                          F.when(small, 0).otherwise(F.col("copies") - own.cast("int")).alias("revisits"), F.col("first.page_id").alias("first_id"),
                          F.col("first.a").alias("first_a"))
    rows = chunks.select("a", "b", "chunk", "last", "body").unionByName(records, allowMissingColumns=True)
    files = max(1, round(plan.count() / FILE_RECORDS))
    ordered = rows.repartition(files, "a", "b").sortWithinPartitions("a", "b", "chunk")
    ordered.mapInArrow(write, "file string").write.parquet(f"{folder}/files")


def read_archive(folder: str, name: str) -> Iterator[dict]:
    """Records of an archive with the headers they carry; every stored payload is checked against its digest."""
    with open_file(folder, name) as raw, gzip.GzipFile(fileobj=raw) as file:
        while line := file.readline():
            if line == END:
                continue
            head = dict(x.decode().rstrip("\r\n").split(": ", 1) for x in iter(file.readline, END))
            left, http = int(head["Content-Length"]), {}
            while (line := file.readline()) != END:
                left -= len(line)
                http.update([line.decode().rstrip("\r\n").split(": ", 1)] if b": " in line else [])
            left -= len(END)
            digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
            if head["WARC-Type"] == "response":
                sha = hashlib.sha1()
                while left:
                    part = file.read(min(left, READ_BYTES))
                    if not part:
                        raise ValueError(f"{name} ends inside {head['WARC-Record-ID']}")
                    sha.update(part)
                    left -= len(part)
                if base64.b32encode(sha.digest()).decode() != digest:
                    raise ValueError(f"{name}: the payload of {head['WARC-Record-ID']} doesn't match its digest")
            yield {"page_id": _number(head.get("X-Page-ID")), "payload_bytes": int(http["Content-Length"]), "payload_digest": digest,
                   "record_type": head["WARC-Type"], "refers_to": _number(head.get("X-Refers-To-Page-ID"))}


def _number(text: str | None) -> int | None:
    return None if text is None else int(text)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each record of the archives in ``folder``, whichever session wrote them."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch["file"].to_pylist():
                if records := list(read_archive(folder, name)):
                    yield pa.RecordBatch.from_pylist(records, schema)

    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64())])
    files = spark.read.schema("file string").parquet(f"{folder}/files")
    return files.repartitionByRange(max(1, files.count()), "file").mapInArrow(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and return the records found in the archives."""
    folder, chunks = run_dir(spark, "warc"), chunked(read_corpus(spark, data_dir, "pages"))
    plan = stored(plan_records(stored(digests(chunks), "warc-digests")), "warc-plan")
    write_archives(chunks, plan, folder)
    return read_archives(spark, folder)
