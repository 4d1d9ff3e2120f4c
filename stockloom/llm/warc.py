"""Convert legacy ARC archives to WARC 1.1 with payload deduplication.

ARC has no record ids, types or digests, and uses its own date format. These fields are derived from
each record's content and location, so the conversion is deterministic.
"""

import gzip
import uuid
from collections.abc import Iterator
from functools import partial

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    isnotnull,
    isnull,
    length,
    lit,
    map_entries,
    map_filter,
    map_from_arrays,
    overlay,
    regexp_replace,
    rpad,
    sha1,
    sha2,
    struct,
    transform,
    translate,
    when,
)

from stockloom.folders import Folder
from stockloom.llm.archives import read_arc, read_warc
from stockloom.llm.batches import map_rows
from stockloom.llm.corpus import save
from stockloom.operators.skew import lookup_join, salted_join
from stockloom.runtime import OutputDir, output_folder
from stockloom.sinks.files import new_file, force_evaluation

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Fallback for records without a valid date, since WARC requires one.
DEFAULT_DATE = "1970-01-01T00:00:00Z"
# Extension header that marks records representing corrupt data in the source file.
ERROR_HEADER = "Conversion-Error"


def convert_arc(
    files: DataFrame, *, min_revisit_bytes: int = 100, precedence: Column | None = None
) -> DataFrame:
    """Convert ARC files (``path``, ``content``) to WARC records with the ``read_warc`` schema.

    Version blocks become ``warcinfo``, HTTP captures ``response``, and other captures ``resource``.
    Corrupt data becomes a ``metadata`` record that describes the problem and retains its ``error``.

    Responses with identical payloads of at least ``min_revisit_bytes`` are deduplicated: all but
    the first become ``revisit`` records that reference it and omit the payload. They are ordered by
    ``precedence``, an expression over ``read_arc`` rows (nulls last), then date, file and offset.

    Null and empty files produce no records, and extra columns are ignored. Ids are derived from
    path and offset, so a file listed twice produces duplicate records. ``files`` is read twice, so
    it must come from storage rather than be generated on the fly with nondeterministic paths.
    """
    precedence = lit(0) if precedence is None else precedence
    records = _with_warc_metadata(read_arc(files).withColumn("precedence", precedence))
    can_dedupe = (col("type") == "response") & (length("payload") >= min_revisit_bytes)
    records = records.withColumn("shared", when(can_dedupe, col("digest")))

    sort_key = struct(
        isnull("precedence"), "precedence", "date", "path", "offset", "id", "url"
    )
    originals = save(
        records.filter(can_dedupe)
        .groupBy("shared")
        .agg(F.min(sort_key).alias("first"), count("*").alias("copies"))
        .filter("copies > 1")
        .select(
            "shared", struct("first.id", "first.url", "first.date").alias("original")
        )
    )
    joined = lookup_join(records, originals, ["shared"], "id", "left")
    return _to_warc_records(
        joined.withColumn("original", expr("if(original.id != id, original, NULL)"))
    )


def write_warc(
    records: DataFrame, output_dir: OutputDir = None, *, file_bytes: int = 32 << 20
) -> DataFrame:
    """Write records as ``.warc.gz`` files of about ``file_bytes``, and return those files.

    The files are published atomically to a new ``warc`` folder under ``output_dir``. Each record is
    a separate gzip member. File names and contents are determined by the partition, so task retries
    are idempotent. All rows are written, including duplicates, and records are never split across
    files. Extra columns are ignored. Empty input produces an empty folder.
    """
    spark = records.sparkSession
    fields = transform(
        map_entries("headers"), lambda f: concat(f.key, lit(": "), f.value)
    )
    header = concat_ws("\r\n", lit("WARC/1.1"), fields, lit("\r\n")).cast("binary")
    serialized = records.sortWithinPartitions("path", "offset").select(
        concat(header, "http_headers", "payload", lit(b"\r\n\r\n")).alias("record")
    )
    folder = output_folder(spark, output_dir)
    with folder.staging() as staging:
        staging.create()
        force_evaluation(
            map_rows(
                serialized,
                partial(_write_files, staging.uri, file_bytes),
                "path string",
            )
        )
        staging.move_to(folder / "warc")
    return read_archive_files(folder / "warc")


def read_archive_files(folder: Folder) -> DataFrame:
    """Read the files in a folder as ``path`` and ``content`` columns."""
    return (
        folder.spark.read.format("binaryFile")
        .load(folder.path)
        .select("path", "content")
    )


def list_captures(files: DataFrame) -> DataFrame:
    """List the response, resource and revisit records in WARC files with payload size and digest.

    ``payload_bytes`` and ``payload_digest`` (hex SHA-256) are computed from the bytes read. A
    revisit takes both from the record it references, along with ``original_http_headers``.
    ``intact`` indicates whether the block matches its declared SHA-256.

    Nothing is dropped silently. A revisit whose original is missing gets a null size and digest and
    an ``error``. Data that is unreadable, or was during conversion, produces a ``damage`` row with
    its ``error``. A file listed twice produces duplicate rows, payloads are never truncated, extra
    columns are ignored, and empty input returns an empty DataFrame.
    """
    header = col("headers").getItem
    block_digest = _labelled_digest(concat("http_headers", "payload"))
    record_type = when(isnotnull("error"), "damage").otherwise(header("warc-type"))
    captures = save(
        read_warc(files)
        .withColumn("error", coalesce("error", header(ERROR_HEADER.lower())))
        .filter(record_type.isin("response", "resource", "revisit", "damage"))
        .select(
            header("warc-record-id").alias("record_id"),
            record_type.alias("record_type"),
            header("warc-target-uri").alias("url"),
            header("warc-date").alias("date"),
            header("warc-refers-to").alias("refers_to"),
            "http_headers",
            length("payload").cast("long").alias("payload_bytes"),
            sha2("payload", 256).alias("payload_digest"),
            (header("warc-block-digest") == block_digest).alias("intact"),
            "error",
        )
    )
    is_revisit = col("record_type") == "revisit"
    revisits = captures.filter(is_revisit).drop("payload_bytes", "payload_digest")
    non_revisits = captures.filter(~is_revisit)
    originals = non_revisits.selectExpr(
        "record_id AS refers_to",
        "payload_bytes",
        "payload_digest",
        "http_headers AS original_http_headers",
    )
    originals = save(originals.dropDuplicates(["refers_to"]))
    error = when(isnull("payload_digest"), "the original is missing")
    resolved = salted_join(revisits, originals, ["refers_to"], "record_id", "left")
    return non_revisits.unionByName(
        resolved.withColumn("error", error), allowMissingColumns=True
    )


def _with_warc_metadata(records: DataFrame) -> DataFrame:
    """Add the WARC id, date, type, URL and payload digest to ``read_arc`` rows."""
    header = col("headers").getItem
    iso_ts = regexp_replace(
        rpad(header("date"), 14, "0"),
        "(....)(..)(..)(..)(..)(..)",
        "$1-$2-$3T$4:$5:$6Z",
    )
    record_type = (
        when(isnotnull("error"), "metadata")
        .when(header("url").startswith("filedesc://"), "warcinfo")
        .when(length("http_headers") > 0, "response")
        .otherwise("resource")
    )
    location = concat_ws("#", "path", "offset")
    payload = coalesce("payload", concat_ws(" at ", "error", location).cast("binary"))
    return records.withColumns(
        {
            "id": _uuid5_record_id(location),
            "date": when(iso_ts.try_cast("timestamp").isNotNull(), iso_ts).otherwise(
                DEFAULT_DATE
            ),
            "type": record_type,
            "url": regexp_replace(header("url"), r"\s", "%20"),
            "http_headers": coalesce("http_headers", lit(b"")),
            "payload": payload,
            "digest": _labelled_digest(payload),
        }
    )


def _to_warc_records(records: DataFrame) -> DataFrame:
    header = col("headers").getItem
    record_type = col("type")
    is_revisit = isnotnull("original")
    is_capture = record_type.isin("response", "resource")
    payload = when(is_revisit, lit(b"")).otherwise(col("payload"))
    block = concat("http_headers", payload)
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise(record_type),
        "WARC-Record-ID": col("id"),
        "WARC-Date": col("date"),
        "WARC-Target-URI": when(is_capture, col("url")),
        "WARC-IP-Address": when(
            is_capture & ~header("ip").isin("-", "0.0.0.0"), header("ip")
        ),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": col("original.id"),
        "WARC-Refers-To-Target-URI": col("original.url"),
        "WARC-Refers-To-Date": col("original.date"),
        "WARC-Payload-Digest": when(is_capture, col("digest")),
        "WARC-Block-Digest": _labelled_digest(block),
        ERROR_HEADER: col("error"),
        "Content-Type": when(
            record_type == "response", "application/http;msgtype=response"
        ).otherwise(coalesce(header("content_type"), lit("text/plain"))),
        "Content-Length": length(block).cast("string"),
    }
    warc_headers = map_from_arrays(lit(list(fields)), array(*fields.values()))
    return records.select(
        "path",
        "offset",
        map_filter(warc_headers, lambda _, value: value.isNotNull()).alias("headers"),
        "http_headers",
        payload.alias("payload"),
        "error",
    )


def _uuid5_record_id(name: Column) -> Column:
    """Build a WARC record id from the version 5 UUID of ``name``."""
    digest = sha1(concat(lit(uuid.NAMESPACE_URL.bytes), name.cast("binary")))
    variant = translate(digest.substr(17, 1), "0123456789abcdef", "89ab" * 4)
    pattern = "(.{8})(.{4}).(.{3})(.{4})(.{12}).*"
    return regexp_replace(
        overlay(digest, variant, 17), pattern, "<urn:uuid:$1-$2-5$3-$4-$5>"
    )


def _labelled_digest(data: Column) -> Column:
    return concat(lit("sha256:"), sha2(data, 256))


def _write_files(
    folder_uri: str, file_bytes: int, records: Iterator[tuple]
) -> Iterator[tuple]:
    members = (gzip.compress(record, compresslevel=3, mtime=0) for (record,) in records)
    for file_idx, first_member in enumerate(members):
        filename = f"part-{TaskContext.get().partitionId():05d}-{file_idx:05d}.warc.gz"
        with new_file(folder_uri, filename) as stream:
            bytes_written = stream.write(first_member)
            while bytes_written < file_bytes and (member := next(members, None)):
                bytes_written += stream.write(member)
        yield (filename,)
