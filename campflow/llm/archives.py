"""Web archives: write WARC records, give each its own gzip member, and read them back by offset.

Crawlers often compress a whole archive as one gzip stream, which can only be read
from its start.  ``normalise_archives`` inflates such a file once, compresses every
record by itself, and writes an index of where each record starts.  All files are
written and read by Spark, so any store it knows will do.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campflow.llm.shared import read_table
from campflow.session import new_run_dir

PAGES_PER_ARCHIVE = 5000
BREAK = "\r\n"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CRAWL_DATE = "1970-01-01T00:00:00Z"


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _base32(sha1: F.Column) -> F.Column:
    """A hexadecimal SHA-1 in base 32: ten digits are eight of the other."""
    parts = [F.lpad(F.conv(F.substring(sha1, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def plan_records(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Payload size and digest of each page, and the page that a repeated payload refers to.

    Of equal payloads of at least ``least_bytes``, the page with the largest id holds
    the content and the others refer to it.  Null html is an empty payload.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select(F.col("page_id").cast("long"), "url", "html", F.octet_length(html).cast("long").alias("payload_bytes"),
                         _base32(F.sha1(html)).alias("payload_digest"))
    first = pages.groupBy("payload_digest").agg(F.max("page_id").alias("holder"))
    refers_to = F.when((F.col("payload_bytes") >= least_bytes) & (F.col("page_id") < F.col("holder")), F.col("holder"))
    return pages.join(first, "payload_digest").select(
        "page_id", "url", "html", "payload_bytes", "payload_digest", refers_to.alias("refers_to"))


def write_archives(records: DataFrame, folder: str, pages_per_archive: int = PAGES_PER_ARCHIVE) -> None:
    """Write each partition's records as archives compressed whole, of at most ``pages_per_archive`` records.

    A record ends with two line breaks, which the text writer adds as its line separator.
    """
    def lines(*parts) -> F.Column:
        return F.concat(*[F.lit(p) if isinstance(p, str) else p for p in parts])

    revisit = F.col("refers_to").isNotNull()
    size = F.col("payload_bytes").cast("string")
    head = F.replace(F.lit(HTTP_HEAD), F.lit("{}"), size)
    body = F.when(revisit, head).otherwise(F.concat(head, F.coalesce("html", F.lit(""))))
    url = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20]+", "")
    text = lines(
        "WARC/1.1", BREAK, "WARC-Type: ", F.when(revisit, "revisit").otherwise("response"), BREAK,
        "WARC-Record-ID: <urn:page:", F.col("page_id").cast("string"), ">", BREAK, "WARC-Date: ", CRAWL_DATE, BREAK,
        "WARC-Target-URI: ", url, BREAK, "WARC-Payload-Digest: sha1:", F.col("payload_digest"), BREAK,
        F.when(revisit, lines("WARC-Profile: ", SAME_PAYLOAD, BREAK, "WARC-Refers-To: <urn:page:",
                              F.col("refers_to").cast("string"), ">", BREAK)).otherwise(""),
        "Content-Type: application/http; msgtype=response", BREAK,
        "Content-Length: ", F.octet_length("body").cast("string"), BREAK, BREAK, F.col("body"))
    (records.withColumn("body", body).select(text.alias("value")).write.option("compression", "gzip")
     .option("lineSep", 2 * BREAK).option("maxRecordsPerFile", pages_per_archive).text(folder))


def read_record(stream: io.BufferedIOBase) -> tuple[bytes, dict[str, str], bytes] | None:
    """The next record of an inflated archive: its raw bytes, headers and block; None at the end."""
    raw = [stream.readline()]
    while raw[0] in (b"\r\n", b"\n"):
        raw[0] = stream.readline()
    if not raw[0]:
        return None
    if not raw[0].startswith(b"WARC/"):
        raise ValueError(f"not a WARC record: {raw[0][:40]!r}")
    headers = {}
    while (line := stream.readline()).strip():
        raw.append(line)
        name, _, value = line.decode("utf-8", "replace").partition(":")
        headers[name.strip().lower()] = value.strip()
    block = stream.read(int(headers["content-length"]))
    if len(block) < int(headers["content-length"]):
        raise ValueError(f"record {headers.get('warc-record-id')} is cut short")
    return b"".join([*raw, b"\r\n", block, b"\r\n\r\n"]), headers, block


def _stream(content: pa.Scalar) -> io.BufferedIOBase:
    """An archive file's inflated bytes, whether it is one gzip member or many."""
    return io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content.as_buffer())))


def normalise_archives(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rewrite the archives in ``source`` with one gzip member per record; return their index.

    Each file is inflated once, as a stream, and its task writes both the archive and its
    index, so no record is shuffled.  ``target`` gets a folder ``part=archives`` and a folder
    ``part=index``, each with one folder per archive; see ``read_index`` for the columns.

    The writer ends each row with a zero byte.  A member ends with its size
    in little-endian order, so below 16 MB the member's own last byte is that zero; a
    longer member is followed by it, as padding that readers skip.
    """
    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"], strict=True):
                archive, start = hashlib.sha1(path.as_py().encode()).hexdigest(), 0
                stream = _stream(content)
                while (record := read_record(stream)) is not None:
                    member = gzip.compress(record[0], 6, mtime=0)
                    if member[-1] == 0:
                        member = member[:-1]
                    length = len(member) + 1
                    place = f"{start}\t{length}\t{record[1]['warc-record-id']}".encode()
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(["archives", "index"]), pa.array([archive] * 2), pa.array([start] * 2, pa.int64()),
                         pa.array([member, place], pa.binary())], ["part", "archive", "start", "value"])
                    start += length

    files = spark.read.format("binaryFile").load(source).select("path", "content")
    (files.mapInArrow(rewrite, "part string, archive string, start long, value binary")
     .sortWithinPartitions("part", "archive", "start").select("part", "archive", F.col("value").cast("string"))
     .write.partitionBy("part", "archive").option("lineSep", "\0").text(target))
    return read_index(spark, target)


def read_index(spark: SparkSession, target: str) -> DataFrame:
    """Where each record of normalised archives starts: ``archive, record_id, start, length``."""
    rows = spark.read.option("recursiveFileLookup", True).option("lineSep", "\0").text(target)
    path, place = F.col("_metadata.file_path"), F.split("value", "\t", 3)
    return rows.where(path.contains("/part=index/")).select(
        F.regexp_extract(path, "archive=([0-9a-f]+)", 1).alias("archive"), place[2].alias("record_id"), place[0].cast("long").alias("start"), place[1].cast("long").alias("length"))


def read_archives(spark: SparkSession, target: str) -> DataFrame:
    """Read every record of normalised archives, from start to end of each file.

    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to``.  Each
    response's size and digest come from its payload, and a revisit's from its headers.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                stream, rows = _stream(content), []
                while (record := read_record(stream)) is not None:
                    _, headers, block = record
                    head, _, payload = block.partition(b"\r\n\r\n")
                    response = headers["warc-type"] == "response"
                    said = head.lower().rpartition(b"content-length:")[2].split()[0]
                    digest = sha1_base32(payload) if response else headers["warc-payload-digest"].removeprefix("sha1:")
                    rows.append((_page(headers["warc-record-id"]), len(payload) if response else int(said), digest,
                                 headers["warc-type"], None if response else _page(headers["warc-refers-to"])))
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), found, strict=True)],
                        ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    found = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    archives = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(target)
                .where(F.col("path").contains("/part=archives/")).select("content"))
    return archives.mapInArrow(
        parse, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def _page(record_id: str) -> int:
    return int(record_id.removeprefix("<urn:page:").removesuffix(">"))


def archive_pages(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Write pages to archives, normalise them, and return what the archives then hold.

    A repeated row gives a repeated record.  An empty table gives no record.
    """
    spark = pages.sparkSession
    folder = new_run_dir(spark, "archives")
    write_archives(plan_records(pages, least_bytes), f"{folder}/whole")
    normalise_archives(spark, f"{folder}/whole", f"{folder}/members")
    return read_archives(spark, f"{folder}/members")


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to archives and read back."""
    return archive_pages(read_table(spark, data_dir, "pages"))
