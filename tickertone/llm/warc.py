"""Deduplicated web archives: each payload is stored once, and its other captures become revisit records.

Only headers are shuffled by payload digest, with map-side aggregation, so deduplication scales to any number
of copies of a payload.
"""

from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickertone.llm.frame_files import read_files, write_frames
from tickertone.llm.staging import left_join_skewed, broadcast_if_small
from tickertone.llm.warc_records import format_record, parse_records
from tickertone.runtime import stage

_HEADER_SCHEMA = "record_id string, record_type string, page_id long, url string, payload_digest string, payload_bytes long"
_FRAME_BYTES = 1 << 20
_RECORDS_PER_BATCH = 2048


def write_archives(
    pages: DataFrame,
    path: str,
    *,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    file_megabytes: int = 32,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to ``.warc.gz`` files in a new folder.

    Payloads of at least ``min_revisit_bytes`` are deduplicated by SHA-1: the page with the largest id becomes the
    response and the others become revisits. ``html`` may be string or binary; null is written as an empty payload.
    A missing URL defaults to ``about:blank``, duplicate rows are preserved, and rows with a null id are dropped.
    """
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    captures = (
        pages.where(F.col("page_id").isNotNull())
        .select(F.col("page_id").cast("long"), "url", payload.alias("payload"))
        .withColumns(
            {"digest": F.unhex(F.sha1("payload")), "payload_bytes": F.length("payload")}
        )
    )
    headers = stage(
        captures.where(F.col("payload_bytes") >= min_revisit_bytes).drop("payload"),
        "page-headers",
    )
    original = F.max(F.struct("page_id", "url")).alias("original")
    originals = (
        headers.groupBy("digest")
        .agg(original, F.count("*").alias("rows"))
        .where(F.col("rows") > 1)
        .drop("rows")
    )
    revisits = left_join_skewed(headers, originals, "digest", "page_id").where(
        F.col("page_id") != F.col("original.page_id")
    )
    responses = captures.join(
        broadcast_if_small(revisits.select("page_id", "digest")),
        ["page_id", "digest"],
        "left_anti",
    )

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frame = bytearray()
        for page in (page for batch in batches for page in batch.to_pylist()):
            frame += format_record(page, warc_date)
            if len(frame) >= _FRAME_BYTES:
                yield pa.record_batch({"frame": [bytes(frame)]})
                frame.clear()
        if frame:
            yield pa.record_batch({"frame": [bytes(frame)]})

    records = responses.unionByName(revisits, allowMissingColumns=True)
    write_frames(
        records.mapInArrow(compress, "frame binary"),
        path,
        "pages-{:08d}.warc.gz",
        file_megabytes,
    )


def read_records(
    spark: SparkSession, path: str, *, with_payloads: bool = False
) -> DataFrame:
    """Read response and revisit records from the ``.warc`` and ``.warc.gz`` files at ``path``, written by any tool.

    Revisits have a ``payload_digest`` (base32 SHA-1 with no prefix) but null ``payload_bytes`` and ``payload``.
    Each file must fit in a task's memory, and a corrupt file fails the job.
    """
    schema = StructType.fromDDL(
        f"{_HEADER_SCHEMA}, payload binary" if with_payloads else _HEADER_SCHEMA
    )
    arrow_schema = to_arrow_schema(schema)

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        for record in (
            rec
            for batch in batches
            for file in batch["content"]
            for rec in parse_records(file.as_py())
        ):
            records.append(record)
            buffered_bytes += record["payload_bytes"] or 0
            if buffered_bytes >= _FRAME_BYTES or len(records) == _RECORDS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(records, arrow_schema)
                records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, arrow_schema)

    return read_files(spark, path, "*.{warc,warc.gz}").mapInArrow(
        parse_archives, schema
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return the record headers, with each revisit joined to its response on payload digest.

    A revisit gets the response's ``payload_bytes``, page id (``refers_to``) and record id (``refers_to_record``).
    If several responses match, the one with the largest page id is used. If none match, all three are null.
    """
    headers = stage(
        records.select(*StructType.fromDDL(_HEADER_SCHEMA).names), "record-headers"
    )
    is_revisit = F.col("record_type") == "revisit"
    original = F.max(
        F.when(~is_revisit, F.struct("page_id", "record_id", "payload_bytes"))
    )
    digests = headers.groupBy("payload_digest").agg(
        original.alias("original"), F.bool_or(is_revisit).alias("wanted")
    )
    joined = left_join_skewed(
        headers, digests.where("wanted").drop("wanted"), "payload_digest", "record_id"
    )
    return joined.withColumn(
        "payload_bytes", F.coalesce("payload_bytes", "original.payload_bytes")
    ).select(
        *headers.columns,
        F.when(is_revisit, F.col("original.page_id")).alias("refers_to"),
        F.when(is_revisit, F.col("original.record_id")).alias("refers_to_record"),
    )


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read each record's ``page_id``, ``url`` and full payload as binary ``html`` (null for unresolved revisits)."""
    records = stage(read_records(spark, path, with_payloads=True), "records")
    responses = records.where(F.col("record_type") == "response")
    payloads = responses.groupBy("payload_digest").agg(
        F.any_value("payload").alias("html")
    )
    return left_join_skewed(
        records.drop("payload"), payloads, "payload_digest", "record_id"
    ).select("page_id", "url", "html")
