"""Web archives (WARC 1.1): a writer that stores equal payloads once, and a reader that survives damage.

The reader checks each record: its version line, headers, length, end mark and payload digest. Where a check
fails it looks for the next place that could start a record, a version line or a gzip member, goes on from the
first one that reads well, and reports the bytes between as a gap.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.tables import broadcast_if_small, read, remove_folder, settle
from starload.session import run_dir

#: Smaller payloads are always stored in full.
LEAST_REVISIT_BYTES = 100
#: Records per archive file by the largest body there, so that a file holds about 256 MB of bodies at most, or one
#: record. A task reads one file at a time into memory.
FILE_RECORDS = {1 << 16: 4_000, 1 << 20: 250, 1 << 24: 15, 1 << 31: 1}

#: Compressed bytes that are read at once.
UNZIPPED_AT_ONCE = 1 << 16

VERSION = re.compile(rb"WARC/\d\.\d\r?\n")
START = re.compile(VERSION.pattern + rb"|\x1f\x8b\x08")
SCHEMA = (
    "archive string, offset long, length long, problem string, record_id string, record_type string, target_uri string, "
    "refers_to string, payload_digest string, payload_bytes long, payload binary"
)


def write_archive(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", body_col: str = "html") -> None:
    """Writes one record per row to new WARC files under ``path``.

    Of rows with equal bodies of at least 100 bytes, that with the smallest id becomes a response and the
    others revisits that refer to it; smaller bodies, null ones counting as empty, are all responses. Rows with
    a null id are responses. Rows that repeat an id as well as the body all become responses.
    """
    crlf = "\r\n"
    rows = pages.select(F.col(id_col).cast("string").alias("id"), F.col(id_col).alias("order"), F.col(url_col).cast("string").alias("url"), F.coalesce(F.col(body_col).cast("string"), F.lit("")).alias("body"))
    rows = rows.withColumns({"size": F.octet_length("body"), "digest": F.sha2(F.col("body").cast("binary"), 256)})
    equal = rows.where((F.col("size") >= LEAST_REVISIT_BYTES) & F.col("id").isNotNull()).groupBy("digest").agg(F.min("order").alias("first"), F.count("*").alias("n")).where("n > 1")
    equal = equal.select("digest", F.col("first").cast("string").alias("first"))
    rows = rows.join(broadcast_if_small(equal), "digest", "left").withColumn("revisit", F.coalesce(F.col("first") != F.col("id"), F.lit(False)))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{crlf}Content-Type: text/html; charset=utf-8{crlf}Content-Length: "), F.col("size").cast("string"), F.lit(crlf * 2))
    block = F.when(F.col("revisit"), http).otherwise(F.concat(http, F.col("body")))
    urn = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c), F.lit("")), F.lit(">"))
    headers = {
        "WARC-Type": F.when(F.col("revisit"), "revisit").otherwise("response"),
        "WARC-Record-ID": urn("id"),
        "WARC-Date": F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        "WARC-Target-URI": F.regexp_replace("url", r"[\x00-\x20]", "%20"),
        "WARC-Refers-To": F.when(F.col("revisit"), urn("first")),
        "WARC-Profile": F.when(F.col("revisit"), "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), F.col("digest")),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(block).cast("string"),
    }
    lines = [F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(crlf)), F.lit("")) for name, value in headers.items()]
    # The writer ends each row with the line feed that completes the record's end mark.
    record = F.concat(F.lit(f"WARC/1.1{crlf}"), *lines, F.lit(crlf), block, F.lit("\r\n\r"))
    # Bodies of similar size share files, so a few large ones do not make all files short.
    limit = F.coalesce(*[F.when(F.col("size") <= size, size) for size in FILE_RECORDS])
    body_bytes = F.coalesce(F.octet_length(F.col(body_col).cast("string")), F.lit(0))
    found = {r["limit"] for r in pages.select(body_bytes.alias("size")).select(limit.alias("limit")).distinct().collect()}
    for n, size in enumerate(sorted(found or {min(FILE_RECORDS)})):
        files = rows.where(limit == size).select(record.alias("value")).write.mode("append" if n else "error")
        files.option("lineSep", "\n").option("maxRecordsPerFile", FILE_RECORDS[size]).text(path)


def _record(data: bytes, at: int) -> tuple[int, dict[str, str], bytes]:
    """(end, headers, payload) of the record at a position; ValueError says what is wrong with it."""
    version = VERSION.match(data, at)
    if not version:
        raise ValueError("no version line")
    line_end = b"\r\n" if version[0].endswith(b"\r\n") else b"\n"
    stop = data.find(line_end * 2, at)
    if stop < 0:
        raise ValueError("headers do not end")
    headers = {}
    for line in data[version.end() : stop].split(line_end):
        name, colon, value = line.decode("utf-8", "replace").partition(":")
        if not colon:
            raise ValueError("malformed header")
        headers[name.strip().lower()] = value.strip()
    if not re.fullmatch("[0-9]{1,18}", headers.get("content-length", "")):
        raise ValueError("no content length")
    begin = stop + 2 * len(line_end)
    end = begin + int(headers["content-length"])
    if data[end : end + 2 * len(line_end)] != line_end * 2:
        raise ValueError("no end mark after the content length")
    payload = data[begin:end]
    if headers.get("content-type", "").startswith("application/http"):
        payload = payload.partition(b"\r\n\r\n")[2]
    kind, _, digest = headers.get("warc-payload-digest", "").partition(":")
    if headers.get("warc-type") != "revisit" and kind == "sha256" and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError("payload digest differs")
    return end + 2 * len(line_end), headers, payload


def _unzipped(data: bytes, at: int) -> tuple[bytes, int, str | None]:
    """(content, end, problem) of the gzip member at a position, of a damaged one what precedes the damage."""
    member, parts, step = zlib.decompressobj(31), [], UNZIPPED_AT_ONCE
    while at < len(data) and not member.eof:
        before = member.copy()
        try:
            parts.append(member.decompress(data[at : at + step]))
            at = min(at + step, len(data)) - len(member.unused_data)
        except zlib.error:
            member, step = before, step // 2
            if not step:
                return b"".join(parts), at, "damaged gzip member"
    return b"".join(parts), at, None if member.eof else "gzip member does not end"


def _zipped_size(data: bytes, at: int, size: int) -> int:
    """How many bytes of the gzip member at a position hold the first bytes of its content."""
    member, begin = zlib.decompressobj(31), at
    while size > 0:
        piece = data[at : at + UNZIPPED_AT_ONCE]
        size -= len(member.decompress(piece, size))
        at += len(piece) - len(member.unconsumed_tail)
    return at - begin


def salvage(data: bytes, start: re.Pattern = START) -> Iterator[tuple[int, int, str | None, dict[str, str], bytes]]:
    """(offset, length, problem, headers, payload) for each record and, with a problem, each gap of an archive.

    What is inside a gzip member has the offset and length of the member, or of its part before damage.
    """
    at, gap, problem = 0, None, None
    while at < len(data):
        if start is START and data[at] == 0x1F:
            content, end, wrong = _unzipped(data, at)
            good, inner = 0, None
            for offset, length, trouble, headers, payload in salvage(content, VERSION):
                if trouble:
                    inner = trouble
                    continue
                if wrong and not VERSION.search(content, offset + length):
                    break  # the damage may have reached the end of this record
                if gap is not None:
                    yield gap, at - gap, problem, {}, b""
                    gap = None
                if inner:
                    yield at, end - at, inner, {}, b""
                    inner = None
                yield at, end - at, None, headers, payload
                good = offset + length
            if good and not wrong:
                if inner:
                    yield at, end - at, inner, {}, b""
                at = end
                continue
            wrong = wrong or inner or "empty gzip member"
            # Stored data is legible in the member too: records that were read must not be found again.
            at += _zipped_size(data, at, good)
        else:
            good = 0
            try:
                end, headers, payload = _record(data, at)
            except ValueError as error:
                wrong = str(error)
            else:
                if gap is not None:
                    yield gap, at - gap, problem, {}, b""
                    gap = None
                yield at, end - at, None, headers, payload
                at = end
                continue
        if gap is None:
            gap, problem = at, wrong
        following = start.search(data, at if good else at + 1)
        at = following.start() if following else len(data)
    if gap is not None:
        yield gap, at - gap, problem, {}, b""


def _read_files(payloads: bool):
    def name(value: str | None) -> str | None:
        return value.strip("<>").removeprefix("urn:page:") if value else None

    def rows(path: str, data: bytes) -> Iterator[tuple]:
        for offset, length, problem, headers, payload in salvage(data):
            if problem:
                yield path, offset, length, problem, *[None] * 7
                continue
            revisit = headers.get("warc-type") == "revisit"
            digest = headers.get("warc-payload-digest", "").rpartition(":")[2] if revisit else hashlib.sha256(payload).hexdigest()
            yield (
                path, offset, length, None, name(headers.get("warc-record-id")), headers.get("warc-type"), headers.get("warc-target-uri"),
                name(headers.get("warc-refers-to")), digest, None if revisit else len(payload), payload if payloads and not revisit else None,
            )

    types = [pa.string(), pa.int64(), pa.int64(), *[pa.string()] * 6, pa.int64(), pa.binary()]
    names = [c.split()[0] for c in SCHEMA.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1), strict=True):
                held = []
                for row in rows(path.as_py(), content.as_py()):
                    held.append(row)
                    if len(held) == 1000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held, strict=True), types, strict=True)], names)
                        held = []
                if held:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held, strict=True), types, strict=True)], names)

    return run


def read_archive(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every record that can be read from the plain or gzipped WARC files under ``path``, and every gap.

    A gap has a ``problem`` and its ``offset`` and ``length`` in the file; for records the problem is null. A gzip
    member may hold any number of records, which then share its offset. Of a damaged one, the records before the
    last that begins there are returned, and the rest is a gap. A
    revisit has the digest that its headers name, and the size and payload of the record it refers to are not
    repeated. Each file is read whole by one task, so keep files to some tens of MB.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(_read_files(payloads), SCHEMA)


def page_archive_roundtrip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes all pages to an archive, reads it back and returns what each page's record holds."""
    path = run_dir(spark, "archive")
    write_archive(read(spark, sf_dir, "pages"), path)
    records = settle(read_archive(spark, path, payloads=False).where("problem is null"))
    remove_folder(spark, path)
    stored = records.where("record_type = 'response'")
    full = stored.select(F.col("record_id").alias("refers_to"), F.col("payload_bytes").alias("full_bytes"))
    revisits = records.where("record_type = 'revisit'").join(full, "refers_to", "left").withColumn("payload_bytes", F.col("full_bytes"))
    columns = [F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long").alias("refers_to")]
    return stored.select(columns).unionByName(revisits.select(columns))
