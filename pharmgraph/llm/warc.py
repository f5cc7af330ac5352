"""Web archives (WARC 1.1) written and read as plain files in parallel.

Writing keeps one response for equal payloads; the others are revisit records
that refer to it.

An archive is read in splits that know nothing of each other.  The version line
that starts a record can also stand inside a payload, so each place where it
occurs is only a candidate.  Boundaries are verified as a chain:

1. Every candidate with a readable header says where its successor must start.
2. Neighbouring candidates that follow each other this way form runs.  Between
   runs, pointers are doubled from round to round, starting at the beginning
   of the file.
3. What the chain doesn't reach lies inside a payload.  A payload that was cut
   there is joined again before its digest is taken.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pharmgraph.llm.staging import new_folder, stored

VERSION = "WARC/1.1\r\n"
END = "\r\n\r\n"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
#: Equal payloads of fewer bytes are all written.
MIN_SHARED_BYTES = 100
WRITTEN_AT = "1970-01-01T00:00:00Z"


def write_warc(
    pages: DataFrame,
    path: str,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    date: str = WRITTEN_AT,
) -> None:
    """Write a record for each page to the files of a new folder.

    A null page has an empty payload.  Of equal payloads of at least
    ``MIN_SHARED_BYTES`` the page with the smallest identifier is the response.
    Pages without identifier are revisits of another page's payload, or
    responses if no page with an identifier has it.  A null url is left out.
    """
    rows = pages.select(
        F.col(id_column).alias("id"),
        F.regexp_replace(F.col(url_column), r"[\r\n]+", "%0A").alias("url"),
        F.coalesce(F.col(html_column), F.lit("")).alias("html"),
    ).withColumns({"size": F.octet_length("html").cast("long"), "digest": F.sha2("html", 256)})
    shared = (
        rows.where(F.col("size") >= MIN_SHARED_BYTES)
        .groupBy("digest", "size")
        .agg(F.min("id").alias("first"), F.count("*").alias("n"))
        .where("n > 1 and first is not null")
        .drop("n")
    )
    rows = rows.join(stored(shared, "shared-payloads"), ["digest", "size"], "left")
    revisit = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("id"))

    def urn(name: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.url_encode(F.col(name).cast("string")), F.lit("")), F.lit(">"))

    def line(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    record = F.concat(
        F.lit(VERSION),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", urn("id")),
        line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", F.col("url")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        line("Payload-Length", F.col("size").cast("string")),
        line("WARC-Refers-To", F.when(revisit, urn("first"))),
        line("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", (F.lit(len(HTTP)) + F.when(revisit, 0).otherwise(F.col("size"))).cast("string")),
        F.lit("\r\n" + HTTP),
        F.when(revisit, "").otherwise(F.col("html")),
    )
    rows.select(record).write.option("lineSep", END).text(path)


_FIELDS = "record_type string, record_id string, target_uri string, refers_to string, payload_bytes long, payload_digest string"
_SEGMENT = f"file string, block long, nth long, size long, claimed long, {_FIELDS}"


def _payload(record: bytes, length: int) -> bytes:
    """The payload in a record's block of ``length`` bytes: what follows the HTTP header."""
    start = record.find(b"\r\n\r\n") + 4
    content = record[start : start + length]
    return content[content.find(b"\r\n\r\n") + 4 :]


def _described(segment: bytes) -> dict:
    """What a candidate record says of itself; ``claimed`` is its length, null without a readable header."""
    head, end, _ = segment.partition(b"\r\n\r\n")
    fields = {}
    for row in head.decode("utf-8", "replace").split("\r\n"):
        name, _, value = row.partition(":")
        fields[name.lower()] = value.strip()
    length = fields.get("content-length", "")
    if not (end and length.isascii() and length.isdigit() and "warc-type" in fields):
        return {}
    found = {
        "claimed": len(head) + len(END) + int(length) + len(END),
        "record_type": fields["warc-type"],
        "record_id": fields.get("warc-record-id"),
        "target_uri": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to"),
    }
    if found["record_type"] == "revisit":
        size = fields.get("payload-length", "")
        found["payload_bytes"] = int(size) if size.isascii() and size.isdigit() else None
        found["payload_digest"] = fields.get("warc-payload-digest", "").removeprefix("sha256:") or None
    elif found["claimed"] <= len(segment) + len(END):
        payload = _payload(segment, int(length))
        found |= {"payload_bytes": len(payload), "payload_digest": hashlib.sha256(payload).hexdigest()}
    return found


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, int, bytes]]:
    """File, split and place within the split of each segment between version lines."""
    split, nth = None, 0
    for batch in batches:
        for file, block, segment in zip(*(c.to_pylist() for c in batch.columns)):
            nth = nth + 1 if (file, block) == split else 0
            split = file, block
            yield file, block, nth, segment


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in _SEGMENT.split(", ")]
    schema = pa.schema([(n, pa.int64() if f" {n} long" in f" {_SEGMENT}" else pa.string()) for n in names])
    for batch in _batched(_numbered(batches)):
        rows = [{"file": f, "block": b, "nth": n, "size": len(s)} | _described(s) for f, b, n, s in batch]
        yield pa.RecordBatch.from_pylist(rows, schema=schema)


def _raw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _batched(_numbered(batches)):
        yield pa.record_batch([pa.array(c) for c in zip(*batch)], names=["file", "block", "nth", "segment"])


def _batched(rows: Iterator, size: int = 512) -> Iterator[list]:
    batch = []
    for row in rows:
        batch.append(row)
        if len(batch) == size:
            yield batch
            batch = []
    if batch:
        yield batch


def _reached(entries: DataFrame) -> DataFrame:
    """Entries ``file, start, jump, reached`` that pointers lead to from those already reached."""
    before = None
    while True:
        entries = stored(entries, "entries")
        count = entries.where("reached").count()
        if count == before:
            return entries.where("reached").select("file", "start")
        before = count
        hit = entries.where("reached").select("file", F.col("jump").alias("start")).distinct().withColumn("hit", F.lit(True))
        after = entries.select("file", F.col("start").alias("jump"), F.col("jump").alias("further"))
        entries = (
            entries.join(hit, ["file", "start"], "left")
            .join(after, ["file", "jump"], "left")
            .select("file", "start", F.col("further").alias("jump"), (F.col("reached") | F.col("hit").isNotNull()).alias("reached"))
        )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records of all archives in a folder: type, identifier, url, what it refers to, payload size and digest.

    Digests are taken from the payloads that were read; a revisit has its
    record's own.  Files may be of any size and are read in splits.
    """
    lines = (
        spark.read.option("lineSep", VERSION)
        .text(path)
        .select("_metadata.file_path", "_metadata.file_block_start", F.col("value").cast("binary"))
    )
    in_file = Window.partitionBy("file").orderBy("block", "nth")
    before = in_file.rowsBetween(Window.unboundedPreceding, -1)
    segments = (
        stored(lines.mapInArrow(_segments, _SEGMENT), "segments")
        .withColumn("start", F.coalesce(F.sum(F.col("size") + len(VERSION)).over(before), F.lit(0)))
        .withColumn("next", F.col("start") + F.col("claimed") + len(VERSION))
        .withColumn("follows", F.col("start").eqNullSafe(F.lag("next").over(in_file)))
        .withColumn("run", F.sum(F.when(F.col("follows"), 0).otherwise(1)).over(in_file))
    )
    segments = stored(segments, "candidates")

    runs = segments.groupBy("file", "run").agg(F.max_by("next", "start").alias("jump"))
    first = F.lit(len(VERSION))  # the first record starts behind the first version line
    starts = runs.select("file", F.col("jump").alias("start")).union(segments.select("file", first).distinct()).distinct()
    entries = (
        segments.join(starts, ["file", "start"])
        .join(runs, ["file", "run"])
        .select("file", "start", "jump", (F.col("start") == first).alias("reached"))
    )
    entered = (
        segments.join(_reached(entries), ["file", "start"]).groupBy("file", "run").agg(F.min("start").alias("entry"))
    )
    placed = segments.join(entered, ["file", "run"], "left").withColumn("real", F.coalesce(F.col("start") >= F.col("entry"), F.lit(False)))
    owner = F.last(F.when(F.col("real"), F.col("start")), ignorenulls=True).over(in_file)
    placed = stored(placed.withColumn("owner", owner), "records")

    records = placed.where("real")
    cut = records.where("payload_digest is null and record_type != 'revisit'")
    pieces = placed.join(cut.select("file", F.col("start").alias("owner"), F.col("claimed").alias("length")), ["file", "owner"])
    pieces = stored(pieces.select("file", "block", "nth", "owner", "start", "length"), "cut-payloads")

    def joined(group: pa.Table) -> pa.Table:
        group = group.sort_by("start")
        record = VERSION.encode().join(group["segment"].to_pylist())
        length = group["length"][0].as_py() - record.find(b"\r\n\r\n") - 2 * len(END)
        payload = _payload(record, length)
        digest = hashlib.sha256(payload).hexdigest()
        return pa.table({"file": group["file"][:1], "start": group["owner"][:1], "whole_bytes": [len(payload)], "whole_digest": [digest]})

    raw = lines.mapInArrow(_raw, "file string, block long, nth long, segment binary")
    whole = (
        raw.join(pieces, ["file", "block", "nth"])
        .groupBy("file", "owner")
        .applyInArrow(joined, "file string, start long, whole_bytes long, whole_digest string")
    )
    return records.join(whole, ["file", "start"], "left").select(
        "record_type",
        "record_id",
        "target_uri",
        "refers_to",
        F.coalesce("payload_bytes", "whole_bytes").alias("payload_bytes"),
        F.coalesce("payload_digest", "whole_digest").alias("payload_digest"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to web archives and read back: digests and which record holds the payload."""
    path = new_folder(spark, "archives")
    write_warc(spark.read.parquet(f"{data_dir}/pages.parquet"), path)

    def page(name: str) -> Column:
        return F.url_decode(F.nullif(F.regexp_extract(name, "^<urn:page:(.*)>$", 1), F.lit(""))).cast("long")

    return read_warc(spark, path).select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page("refers_to").alias("refers_to"),
    )
