"""Write pages to WARC archives and read archives back into complete payloads.

A long response is stored as a first segment and continuation records, which may span multiple files.
The reader groups them by origin id, sorts them by segment number, validates the total length and then
decodes the chunked transfer encoding. Unsegmented records are never shuffled.
"""

import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebuy.llm.batches import map_rows
from rebuy.llm.expressions import null_to_empty
from rebuy.llm.warc_format import (
    CORRUPTION_ERRORS,
    HTTP_HEAD,
    iter_archive_records,
    build_chunked_response,
    compress_record,
    payload_digest,
    extract_response_payload,
)
from rebuy.operators.joins import lookup_join
from rebuy.session import run_concurrently, pickle_modules_by_value
from rebuy.sources import folders

pickle_modules_by_value(__name__)

RESPONSE = "response"
REVISIT = "revisit"
CONTINUATION = "continuation"
MAX_SEGMENT_BYTES = 8 << 20

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")
_CAPTURE_SCHEMA = "record_id string, record_type string, page_id string, url string, refers_to_id string, stated_digest string"
_CAPTURE_COLUMNS = [column.split()[0] for column in _CAPTURE_SCHEMA.split(", ")]


def write_archives(
    pages_df: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    segment_bytes: int = 16 << 10,
    chunk_bytes: int = 4 << 10,
    archive_bytes: int = 128 << 20,
) -> None:
    """Write each page's ``html``, ``page_id`` and ``url`` to ``.warc.gz`` files in ``output_dir``, which must not exist.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the lowest page id gets the response record and the
    others get revisit records. A file holds at most ``archive_bytes`` of content blocks. Spark commits the files,
    so task retries do not produce duplicate records.

    A null html is written as an empty payload, and a null url omits its header. A page without an id is always a
    response. Duplicate rows produce duplicate records with the same record id. Other columns are ignored.
    """
    if not 0 < segment_bytes <= MAX_SEGMENT_BYTES:
        raise ValueError(f"A segment holds between 1 and {MAX_SEGMENT_BYTES} bytes.")
    captures_df = pages_df.select(
        "page_id", "url", null_to_empty("html").cast("binary").alias("payload")
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    encode_fn = partial(
        _encode_captures,
        date=date,
        segment_bytes=segment_bytes,
        chunk_bytes=chunk_bytes,
    )
    members_df = map_rows(
        _with_original_ids(captures_df, min_revisit_bytes), encode_fn, "member binary"
    )
    # The text writer appends a separator to each row. A gzip member ends with the high byte of its length,
    # which is 0 below 16 MiB, so strip that byte and let the NUL separator restore it.
    truncated_member = F.expr("substring(member, 1, length(member) - 1)").cast("string")
    writer = members_df.select(truncated_member).write.option(
        "maxRecordsPerFile", max(1, archive_bytes // segment_bytes)
    )
    writer.text(output_dir, compression="none", lineSep="\0")

    spark = pages_df.sparkSession
    part_files = [
        f"{output_dir}/{name}"
        for name in folders.list_names(spark, output_dir)
        if name.endswith(".txt")
    ]
    rename_tasks = [
        partial(folders.move, spark, path, path.removesuffix(".txt") + ".warc.gz")
        for path in part_files
    ]
    run_concurrently(spark, rename_tasks)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of plain or gzipped archives, returning one row per response or revisit record.

    The columns are ``record_id``, ``record_type``, ``page_id``, ``url``, ``refers_to_id``, ``payload``,
    ``payload_digest`` and ``problem``. Revisits have a null payload. So do responses with missing segments,
    invalid framing or a length or digest mismatch, with the reason in ``problem``. A corrupt file yields
    its records up to the corruption, plus a row with only ``problem`` set. Duplicate segments are used once,
    and their response is returned once per copy of its first segment. An empty directory yields no rows.

    Each compressed file is loaded by one task and each payload is stored in one row; Spark limits both to 2 GB.
    """
    files_df = spark.read.format("binaryFile").load(path).select("path", "content")
    schema = f"{_CAPTURE_SCHEMA}, block binary, problem string, segment_no string, total_length string"
    unsegmented_df = map_rows(
        files_df, partial(_parse_archives, segmented=False), schema, buffers=True
    )
    segments_df = map_rows(
        files_df, partial(_parse_archives, segmented=True), schema, buffers=True
    )
    blocks_df = unsegmented_df.drop("segment_no", "total_length").unionByName(
        reassemble_segments(segments_df)
    )
    decoded_df = map_rows(
        blocks_df,
        _decode_blocks,
        f"{_CAPTURE_SCHEMA}, payload binary, payload_digest string, problem string",
    )
    return decoded_df.withColumn("page_id", F.col("page_id").try_cast("long")).drop(
        "stated_digest"
    )


def reassemble_segments(segments_df: DataFrame) -> DataFrame:
    """Concatenate each origin record's segments into one ``block``, reporting validation errors in ``problem``."""
    segment_no = F.col("segment_no").try_cast("long")
    grouped_df = segments_df.groupBy("record_id").agg(
        *(
            F.min(F.when(segment_no == 1, F.col(name))).alias(name)
            for name in _CAPTURE_COLUMNS[1:]
        ),
        F.sort_array(
            F.collect_set(F.struct(segment_no.alias("number"), "block"))
        ).alias("segments"),
        F.max(F.col("total_length").try_cast("long")).alias("total_length"),
        F.greatest(F.count_if(segment_no == 1), F.lit(1)).alias("copies"),
    )
    distinct_segments = F.filter(
        "segments", lambda segment, i: ~segment.eqNullSafe(F.get("segments", i - 1))
    )
    is_contiguous = F.col("segments.number") == F.sequence(
        F.lit(1), F.size("segments")
    ).cast("array<long>")
    error = F.when(
        ~is_contiguous | F.col("total_length").isNull(),
        "segments are missing or contradict each other",
    ).when(
        F.length("block") != F.col("total_length"),
        "the segments do not add up to the total length",
    )
    return (
        grouped_df.withColumn("segments", distinct_segments)
        .withColumn(
            "block",
            F.concat_ws("", F.col("segments.block").cast("array<string>")).cast(
                "binary"
            ),
        )
        .select(
            *_CAPTURE_COLUMNS,
            "block",
            error.alias("problem"),
            F.explode(F.sequence(F.lit(1), "copies")),
        )
        .drop("col")
    )


def build_payload_index(captures_df: DataFrame) -> DataFrame:
    """Return the payload size and digest for each ``read_archives`` row, resolving revisits to their original response.

    ``refers_to`` is that response's page id. ``problem`` is set for a revisit whose response is missing or corrupt.
    """
    metadata_df = folders.materialize(
        captures_df.withColumn("payload_bytes", F.length("payload").cast("long")).drop(
            "payload"
        )
    )
    is_revisit = F.col("record_type").eqNullSafe(REVISIT)
    responses_df = (
        metadata_df.filter(F.col("payload_bytes").isNotNull())
        .join(
            metadata_df.select(F.col("refers_to_id").alias("record_id")).distinct(),
            "record_id",
            "left_semi",
        )
        .groupBy(F.col("record_id").alias("refers_to_id"))
        .agg(
            F.min(
                F.struct(
                    F.col("page_id").alias("refers_to"),
                    "payload_bytes",
                    "payload_digest",
                )
            ).alias("first")
        )
        .select("refers_to_id", "first.*")
    )
    responses_df, num_responses = folders.materialize_with_counts(responses_df)
    revisits_df = metadata_df.filter(is_revisit).drop("payload_bytes", "payload_digest")
    resolved_df = lookup_join(
        revisits_df, responses_df, ["refers_to_id"], "left", lookup_rows=num_responses
    ).withColumn(
        "problem",
        F.when(F.col("payload_bytes").isNull(), "the revisited response is missing"),
    )
    return (
        metadata_df.filter(~is_revisit)
        .unionByName(resolved_df, allowMissingColumns=True)
        .select(
            "page_id",
            "payload_bytes",
            "payload_digest",
            "record_type",
            "refers_to",
            "url",
            "problem",
        )
    )


def _with_original_ids(captures_df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add the payload hash as ``content`` and, for payloads shared by several pages, the lowest page id as ``original``."""
    hashed_df = captures_df.withColumn("content", F.sha2("payload", 256))
    duplicates_df, num_duplicates = folders.materialize_with_counts(
        hashed_df.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.min("page_id").alias("original"), F.max("page_id").alias("last"))
        .filter(F.col("original") < F.col("last"))
    )
    joined_df = lookup_join(
        hashed_df, duplicates_df, ["content"], "left", lookup_rows=num_duplicates
    )
    return joined_df.select("page_id", "url", "payload", "content", "original")


def _record_id(*parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, repr(parts))}>"


def _encode_captures(
    captures: Iterable[tuple], date: str, segment_bytes: int, chunk_bytes: int
) -> Iterator[tuple]:
    for page_id, url, payload, content_hash, original_id in captures:
        target_uri = url and _INVALID_URI_CHARS.sub(lambda match: quote(match[0]), url)
        common_headers = {"WARC-Date": date, "WARC-Target-URI": target_uri}
        first_headers = common_headers | {
            "WARC-Record-ID": _record_id(page_id, content_hash),
            "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
            "Content-Type": "application/http; msgtype=response",
            "Page-ID": page_id,
        }
        if None not in (original_id, page_id) and original_id != page_id:
            revisit_headers = {
                "WARC-Profile": _REVISIT_PROFILE,
                "WARC-Refers-To": _record_id(original_id, content_hash),
            }
            records = [
                ({"WARC-Type": REVISIT} | first_headers | revisit_headers, HTTP_HEAD)
            ]
        else:
            block = build_chunked_response(payload, chunk_bytes)
            records = _split_into_segments(
                {"WARC-Type": RESPONSE} | first_headers,
                common_headers,
                block,
                segment_bytes,
            )
        for headers, segment in records:
            member = compress_record(headers, segment)
            if member[-1]:
                raise ValueError(f"The headers of page {page_id} take more than 8 MiB.")
            yield (member,)


def _split_into_segments(
    first_headers: dict, common_headers: dict, block: bytes, segment_bytes: int
) -> Iterator[tuple[dict, bytes]]:
    origin_id = first_headers["WARC-Record-ID"]
    yield first_headers | {
        "WARC-Segment-Number": 1 if len(block) > segment_bytes else None
    }, block[:segment_bytes]
    for segment_no, start in enumerate(
        range(segment_bytes, len(block), segment_bytes), 2
    ):
        continuation_headers = {
            "WARC-Type": CONTINUATION,
            "WARC-Record-ID": _record_id(origin_id, segment_no),
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": segment_no,
            "WARC-Segment-Total-Length": (
                len(block) if start + segment_bytes >= len(block) else None
            ),
        }
        yield continuation_headers | common_headers, block[
            start : start + segment_bytes
        ]


def _parse_archives(
    files: Iterable[tuple[pa.Buffer, pa.Buffer]], segmented: bool
) -> Iterator[tuple]:
    """Yield either the segmented or the unsegmented records of each file; continuations use their origin's record id."""
    for path, content in files:
        try:
            for headers, block in iter_archive_records(pa.BufferReader(content)):
                record_type, segment_no = headers.get("warc-type"), headers.get(
                    "warc-segment-number"
                )
                if (
                    record_type in (RESPONSE, REVISIT, CONTINUATION)
                    and (segment_no is not None) == segmented
                ):
                    record_id = headers.get(
                        "warc-segment-origin-id", headers.get("warc-record-id")
                    )
                    metadata = map(
                        headers.get,
                        (
                            "page-id",
                            "warc-target-uri",
                            "warc-refers-to",
                            "warc-payload-digest",
                        ),
                    )
                    yield record_id, record_type, *metadata, block, None, segment_no, headers.get(
                        "warc-segment-total-length"
                    )
        except CORRUPTION_ERRORS as exc:
            if not segmented:
                yield *[
                    None
                ] * 7, f"{path.to_pybytes().decode()} is damaged: {exc}", None, None


def _decode_blocks(blocks: Iterable[tuple]) -> Iterator[tuple]:
    for record_id, record_type, *metadata, expected_digest, block, error in blocks:
        payload = digest = None
        if record_type == RESPONSE and not error:
            try:
                payload = extract_response_payload(block)
                digest = payload_digest(payload)
            except ValueError as exc:
                error = f"the HTTP framing is broken: {exc}"
            if (
                digest
                and re.fullmatch("sha1:[A-Z2-7]{32}", expected_digest or "")
                and expected_digest != f"sha1:{digest}"
            ):
                payload = None
                digest = None
                error = "the payload does not have its stated digest"
        yield record_id, record_type, *metadata, expected_digest, payload, digest, error
