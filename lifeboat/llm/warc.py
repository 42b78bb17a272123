"""Web archives (WARC 1.0, uncompressed): writing pages and reading records back.

Writing: pages with equal payloads share one ``response`` record, that of the largest id; the
others become ``revisit`` records that name it and carry no payload.

Reading: a payload may itself hold the text that opens a record. Tasks therefore search
blocks of an archive for every possible opening and emit the offset at which each candidate
would end. Following these links from the start of the file, by pointer jumping over blocks,
leaves exactly the true records, which are then read and parsed.
"""

from __future__ import annotations

import datetime
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_root, scratch_path

MAGIC = b"WARC/1.0\r\n"
END = "\r\n\r\n"
BLOCK_BYTES = 32 << 20
HEADER_BYTES = 1 << 16
BROADCAST_ROWS = 200_000  # about 100 bytes each

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 digest of a binary or string column in upper-case base32."""
    digest = F.sha1(payload)
    # 20 bits are five hexadecimal digits or four of base 32, which conv writes as 0-9A-V.
    groups = [F.lpad(F.conv(F.substring(digest, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.upper(F.concat(*groups)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)


def archive_records(pages: DataFrame, written_at: datetime.datetime, least_bytes: int = 0) -> DataFrame:
    """One archive record per row of ``pages`` (page_id, url, html), without the closing blank lines.

    A null html is an empty payload. A null url leaves out the target. Payloads shorter than
    ``least_bytes`` are never shared. Rows that repeat the largest id of a payload are all responses.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"),
                        base32_sha1(payload).alias("digest"), F.octet_length(payload).alias("size"))
    found = scratch_path(pages.sparkSession, "shared-payloads")
    (rows.where(F.col("size") >= least_bytes).groupBy("digest")
     .agg(F.max("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n").write.parquet(found))
    shared = pages.sparkSession.read.parquet(found)
    # While few payloads are shared, the pages needn't be shuffled to learn which.
    rows = rows.join(F.broadcast(shared) if shared.count() <= BROADCAST_ROWS else shared, "digest", "left")
    revisit = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    kind = F.when(revisit, "revisit").otherwise("response")
    name = lambda page: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))
    line = lambda key, value: F.concat(F.lit(f"{key}: "), value, F.lit("\r\n"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
                    line("Content-Length", F.col("size").cast("string")), F.lit("\r\n"))
    block = F.when(revisit, http).otherwise(F.concat(http, "payload"))
    # A control character or blank in a url would end the header line.
    target = F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")
    return rows.select(F.concat(
        F.lit(MAGIC.decode()), line("WARC-Type", kind), line("WARC-Record-ID", name(F.col("page_id"))),
        line("WARC-Date", F.lit(written_at.strftime("%Y-%m-%dT%H:%M:%SZ"))),
        F.coalesce(line("WARC-Target-URI", target), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(revisit, F.concat(
            line("WARC-Refers-To", name(F.col("first_id"))),
            line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")))
        ).otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        line("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"), block).alias("value"))


def write_archives(pages: DataFrame, path: str, written_at: datetime.datetime | None = None,
                   least_bytes: int = 0) -> None:
    """Write ``pages`` as archives below ``path``; Spark's text writer closes each record."""
    written_at = written_at or datetime.datetime.now(datetime.timezone.utc)
    archive_records(pages, written_at, least_bytes).write.option("lineSep", END).text(path)


def _open(uri: str):
    from pyarrow import fs

    store, name = fs.FileSystem.from_uri(uri)
    return store.open_input_file(name)


def _parse_header(data: bytes, at: int) -> tuple[dict[str, str], int] | None:
    """Header fields of a record that opens at ``at``, and where its block starts; None if it is no header."""
    end = data.find(b"\r\n\r\n", at)
    if not data.startswith(MAGIC, at) or end < 0:
        return None
    fields = {}
    for line in data[at + len(MAGIC):end].decode("utf-8", "replace").split("\r\n"):
        key, colon, value = line.partition(":")
        if colon:
            fields[key.strip().lower()] = value.strip()
    return (fields, end + 4) if fields.get("content-length", "").isdigit() else None


def _read_on(file, data: bytes, start: int, at: int) -> bytes:
    """``data``, which was read from ``start`` on, continued past the first blank line after ``at`` or to the file's end."""
    step = HEADER_BYTES
    while data.find(b"\r\n\r\n", at) < 0:
        more = file.read_at(step, start + len(data))
        if not more:
            break
        at, data, step = max(at, len(data) - 3), data + more, step * 2
    return data


def _candidates(data: bytes, size: int, start: int) -> list[tuple[int, int]]:
    """Offset of each possible record in the first ``size`` bytes, and of what follows it."""
    found, at = [], data.find(MAGIC)
    while 0 <= at < size:
        parsed = _parse_header(data, at)
        if parsed:
            found.append((start + at, start + parsed[1] + int(parsed[0]["content-length"]) + len(END)))
        at = data.find(MAGIC, at + 1)
    return found


def archive_blocks(spark: SparkSession, path: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(file, at, size) of the blocks of all files below ``path``, from their lengths alone."""
    files = spark.read.format("binaryFile").load(path).where("length > 0")
    step = F.lit(block_bytes).cast("long")
    return (files.select(F.col("path").alias("file"), "length", F.explode(
                F.sequence(F.lit(0).cast("long"), F.col("length") - 1, step)).alias("at"))
            .select("file", "at", F.least(step, F.col("length") - F.col("at")).alias("size")))


def candidate_links(blocks: DataFrame) -> DataFrame:
    """(file, at, offset, exit): where the links from each candidate first leave its block."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with _open(row["file"]) as file:
                    data = file.read_at(row["size"] + HEADER_BYTES, row["at"])
                    last = data.rfind(MAGIC, 0, row["size"] + len(MAGIC) - 1)
                    if last >= 0:
                        data = _read_on(file, data, row["at"], last)
                exits: dict[int, int] = {}
                for offset, following in reversed(_candidates(data, row["size"], row["at"])):
                    exits[offset] = exits.get(following, following)
                if row["at"] == 0 and 0 not in exits:
                    raise ValueError(f"{row['file']}: no record at 0")
                yield pa.record_batch({
                    "file": pa.array([row["file"]] * len(exits), pa.string()),
                    "at": pa.array([row["at"]] * len(exits), pa.int64()),
                    "offset": pa.array(list(exits), pa.int64()), "exit": pa.array(list(exits.values()), pa.int64())})

    # With a stated number of tasks, for planned by their own size these few rows would all go to one.
    return blocks.repartition(blocks.count() or 1, "file", "at").mapInArrow(scan, "file string, at long, offset long, exit long")


def block_entries(links: DataFrame) -> DataFrame:
    """(file, at, offset) of the first true record in each block, by pointer jumping.

    Each round doubles the number of blocks that a pointer spans, so a file of n blocks takes
    log2(n) rounds. Only candidates that another block's links lead to take part.
    """
    checkpoint_root(links.sparkSession)
    targets = links.select("file", F.col("exit").alias("offset")).distinct()
    jumps = links.join(targets, ["file", "offset"], "left_semi").select("file", "offset", "exit")
    reached = links.where("offset = 0").select("file", "at", "offset", "exit")
    most = links.groupBy("file").agg(F.count_distinct("at").alias("n")).agg(F.max("n")).first()[0] or 0
    jumps = jumps.unionByName(links.where("offset = 0").select("file", "offset", "exit"))
    seen = reached.select("file", "offset")
    for _ in range(max(most - 1, 0).bit_length()):
        onward = seen.join(jumps, ["file", "offset"]).select("file", F.col("exit").alias("offset"))
        seen = seen.unionByName(onward).distinct().checkpoint()
        further = jumps.select("file", F.col("offset").alias("exit"), F.col("exit").alias("_exit"))
        jumps = (jumps.join(further, ["file", "exit"], "left")
                 .select("file", "offset", F.coalesce("_exit", "exit").alias("exit")).checkpoint())
    return links.join(seen, ["file", "offset"], "left_semi").select("file", "at", "offset")


RECORD = ("file string, offset long, record_type string, record_id string, refers_to string, target_uri string, "
          "payload_digest string, payload_bytes long, payload binary")


def read_archives(spark: SparkSession, path: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """All records of the archives below ``path``, with the HTTP payload of each.

    ``payload_bytes`` is the length that the HTTP header states, which a revisit keeps. A
    record that ends after its file does raises an error, and so does anything else between records.
    """
    checkpoint_root(spark)
    blocks = archive_blocks(spark, path, block_bytes)
    entries = block_entries(candidate_links(blocks).checkpoint())

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with _open(row["file"]) as file:
                    yield from _records(file, row["file"], row["offset"], row["at"] + row["size"])

    return (entries.join(blocks, ["file", "at"]).select("file", "at", "size", "offset")
            .repartition(blocks.count() or 1, "file", "at").mapInArrow(parse, RECORD))


def _records(file, name: str, offset: int, end: int) -> Iterator[pa.RecordBatch]:
    """Records of a file that open from ``offset`` on and before ``end``, a few megabytes at a time."""
    rows: list[dict] = []
    held = 0

    def header(offset: int) -> tuple[dict[str, str], int]:
        parsed = _parse_header(_read_on(file, file.read_at(HEADER_BYTES, offset), offset, 0), 0)
        if not parsed:
            raise ValueError(f"{name}: no record at {offset}")
        return parsed

    length = file.size()
    while offset < end:
        fields, body = header(offset)
        size = int(fields["content-length"])
        block = file.read_at(size, offset + body)
        if len(block) < size:
            raise ValueError(f"{name}: the record at {offset} is cut off")
        head, _, payload = block.partition(b"\r\n\r\n")
        stated = [line.split(b":")[1] for line in head.split(b"\r\n") if line.lower().startswith(b"content-length:")]
        rows.append({
            "file": name, "offset": offset, "record_type": fields.get("warc-type"),
            "record_id": fields.get("warc-record-id"), "refers_to": fields.get("warc-refers-to"),
            "target_uri": fields.get("warc-target-uri"),
            "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:"),
            "payload_bytes": int(stated[0]) if stated else len(payload), "payload": payload})
        offset += body + size + len(END)
        if offset > length:
            raise ValueError(f"{name}: the file ends before its last record is closed")
        if end <= offset < length:
            header(offset)  # Another task reads on from here.
        held += size
        if held > 4 << 20 or offset >= end:
            yield pa.RecordBatch.from_pylist(rows, _ARROW)
            rows, held = [], 0


_ARROW = pa.schema([("file", pa.string()), ("offset", pa.int64()), ("record_type", pa.string()),
                    ("record_id", pa.string()), ("refers_to", pa.string()), ("target_uri", pa.string()),
                    ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])


def page_archives(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Archive every page, read the archives back, and report each page's record."""
    path = out_dir or scratch_path(spark, "archives")
    write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), path)
    page = lambda name: F.regexp_extract(name, r"<urn:page:(-?\d+)>", 1).try_cast("long")
    return read_archives(spark, path).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"), "target_uri")
