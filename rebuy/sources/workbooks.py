"""Read invoice workbooks into a DataFrame of raw lines.

The first stage unzips and validates each file, splits its sheet into chunks and parses the first chunk, which
for most sheets is the only one. Only the remaining chunks are shuffled, so very large workbooks are parsed in
parallel. Python extracts the cell values as strings, and Spark handles type conversion.
"""

from collections import deque
from collections.abc import Iterator, Sequence
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from rebuy.functions import parsing
from rebuy.operators.joins import lookup_join
from rebuy.schemas import BINARY, HEADERS, INT, LONG, RAW_LINES, STRING, build_schema
from rebuy.session import pickle_modules_by_value
from rebuy.sources import folders, xlsx
from rebuy.sources.tables import get_parse_partitions
from rebuy.sources.xlsx import Piece, RejectedWorkbook, split_sheet, read_piece

CHUNK_BYTES = 1 << 20

_FILE_SCHEMA = build_schema(workbook_id=LONG, file_name=STRING, reason=STRING)
_SHEET_ROW_SCHEMA = build_schema(_FILE_SCHEMA, sheet_row=INT, cells=ArrayType(STRING))
_CHUNK_SCHEMA = build_schema(
    _SHEET_ROW_SCHEMA,
    rows_before=INT,
    xml=BINARY,
    shared_texts=ArrayType(STRING),
    columns=ArrayType(INT),
)
# Maps Hadoop URI schemes to their PyArrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

pickle_modules_by_value(__name__, xlsx.__name__)


def read_workbook_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the ``.xlsx`` files in a directory, using the schema of the uploads table."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.[xX][lL][sS][xX]", recursiveFileLookup=True
    )
    return reader.load(folder).select(
        F.lit(None).cast("long").alias("workbook_id"),
        F.col("path").alias("file_name"),
        "content",
    )


def to_arrow_uri(hadoop_uri: str) -> str:
    """Convert a Hadoop URI to one that PyArrow can open."""
    scheme, _, rest = hadoop_uri.partition(":")
    return f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"


def unpack_uploads(uploads: DataFrame, folder: str) -> DataFrame:
    """Write the uploads to a new directory from the executors, then read them back with their original file names.

    Each file is renamed to ``<workbook_id>.xlsx`` only once fully written, so a failed or retried task leaves no
    truncated workbook. Tasks write through PyArrow, which resolves credentials independently of Hadoop.
    """
    folder = folders.make_folder(uploads.sparkSession, folder)
    folder_uri = to_arrow_uri(folder)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(folder_uri)
        temp_path = f"{path}/_draft-{TaskContext.get().taskAttemptId()}"
        for batch in batches:
            for workbook_id, content in zip(batch["workbook_id"], batch["content"]):
                with fs.open_output_stream(temp_path) as file:
                    # Spark skips zero-byte files, so write a newline to have empty uploads read and reported.
                    file.write(content.as_py() or b"\n")
                fs.move(temp_path, f"{path}/{workbook_id}.xlsx")
            yield batch.select(["workbook_id"])

    uploads.select("workbook_id", "content").mapInArrow(
        write_files, "workbook_id bigint"
    ).count()
    workbook_id = (
        F.regexp_extract("file_name", r"([^/]+)\.xlsx$", 1)
        .cast("long")
        .alias("workbook_id")
    )
    files_df = read_workbook_folder(uploads.sparkSession, folder).select(
        workbook_id, "content"
    )
    return lookup_join(
        files_df, uploads.select("workbook_id", "file_name"), ["workbook_id"], "left"
    )


def extract_sheet_rows(
    workbooks: DataFrame, piece_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Return one row of untyped ``cells`` per sheet row, and one row with a ``reason`` per rejected workbook.

    The first stage is materialized eagerly, so each file is opened only once however often the result is read.
    """
    split_df = folders.materialize(
        _repartition_workbooks(workbooks).mapInArrow(
            partial(_cut_workbooks, piece_bytes=piece_bytes), _CHUNK_SCHEMA
        )
    )
    remaining_chunks_df = split_df.where(F.col("xml").isNotNull()).select(
        "workbook_id", "file_name", *Piece._fields
    )
    remaining_rows_df = (
        remaining_chunks_df.repartition(
            get_parse_partitions(remaining_chunks_df),
            "workbook_id",
            "file_name",
            "rows_before",
        )
        .mapInArrow(_read_pieces, _SHEET_ROW_SCHEMA)
        .withColumn("reason", F.lit(None))
    )
    return (
        split_df.where(F.col("xml").isNull())
        .select(*_SHEET_ROW_SCHEMA.names)
        .unionByName(remaining_rows_df)
    )


def validate_workbooks(workbooks: DataFrame) -> DataFrame:
    """Return each workbook with its rejection ``reason`` (null if valid), without extracting sheet rows."""
    return _repartition_workbooks(workbooks).mapInArrow(_check_workbooks, _FILE_SCHEMA)


def rejected_workbooks(results_df: DataFrame) -> DataFrame:
    """Filter extraction or validation results to workbooks rejected as empty, unreadable or missing a header."""
    return results_df.where(F.col("reason").isNotNull()).select(*_FILE_SCHEMA.names)


def parse_workbook_lines(sheet_rows_df: DataFrame) -> DataFrame:
    """Parse sheet rows into typed raw lines with ``workbook_id`` and ``sheet_row``. Unparseable values become null."""
    parsers = {
        "string": _as_text,
        "bigint": _as_integer,
        "double": _as_number,
        "timestamp_ntz": _as_time,
    }
    typed_columns = []
    for index, field in enumerate(RAW_LINES):
        cell = F.col("cells")[index]
        parse_cell = parsers[field.dataType.simpleString()]
        typed_columns.append(
            parse_cell(F.left(cell, F.lit(1)), F.substr(cell, F.lit(2))).alias(
                field.name
            )
        )
    # Use a generator instead of a projection so that pushing down the filter below does not repeat every conversion.
    lines = sheet_rows_df.where(F.col("reason").isNull()).select(
        "workbook_id", "sheet_row", F.inline(F.array(F.struct(*typed_columns)))
    )
    return lines.dropna(how="all", subset=RAW_LINES.names)


def _as_text(kind: Column, raw_value: Column) -> Column:
    return F.coalesce(
        F.when(kind == xlsx.NUMBER, parsing.parse_integer(raw_value).cast("string")),
        raw_value,
    )


def _as_integer(_kind: Column, raw_value: Column) -> Column:
    return parsing.parse_integer(raw_value)


def _as_number(_kind: Column, raw_value: Column) -> Column:
    return parsing.parse_number(raw_value)


def _as_time(kind: Column, raw_value: Column) -> Column:
    return (
        F.when(
            kind == xlsx.NUMBER,
            parsing.serial_to_timestamp(raw_value.try_cast("double")),
        )
        .when(kind == xlsx.ISO_DATE, raw_value.try_cast("timestamp_ntz"))
        .otherwise(parsing.parse_timestamp(raw_value))
    )


def _repartition_workbooks(workbooks: DataFrame) -> DataFrame:
    files_df = workbooks.select("workbook_id", "file_name", "content")
    return files_df.repartition(
        get_parse_partitions(workbooks), "workbook_id", "file_name"
    )


def _check_workbooks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = to_arrow_schema(_FILE_SCHEMA)
    for workbook_id, file_name, content in _iter_batch_rows(batches):
        reason = None
        try:
            deque(split_sheet(content, HEADERS, CHUNK_BYTES), maxlen=0)
        except RejectedWorkbook as error:
            reason = str(error)
        yield _to_record_batch([(workbook_id, file_name, reason)], schema)


def _cut_workbooks(
    batches: Iterator[pa.RecordBatch], piece_bytes: int
) -> Iterator[pa.RecordBatch]:
    schema = to_arrow_schema(_CHUNK_SCHEMA)
    null_chunk = [None] * len(Piece._fields)
    for workbook_id, file_name, content in _iter_batch_rows(batches):
        try:
            for chunk_index, chunk in enumerate(
                split_sheet(content, HEADERS, piece_bytes)
            ):
                if chunk_index:
                    yield _to_record_batch(
                        [(workbook_id, file_name, None, None, None, *chunk)], schema
                    )
                elif rows := read_piece(chunk):
                    yield _to_record_batch(
                        [(workbook_id, None, None, *row, *null_chunk) for row in rows],
                        schema,
                    )
        except RejectedWorkbook as error:
            yield _to_record_batch(
                [(workbook_id, file_name, str(error), None, None, *null_chunk)], schema
            )


def _read_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = to_arrow_schema(_SHEET_ROW_SCHEMA)
    for workbook_id, _, *chunk_fields in _iter_batch_rows(batches):
        if rows := read_piece(Piece(*chunk_fields)):
            yield _to_record_batch(
                [(workbook_id, None, None, *row) for row in rows], schema
            )


def _iter_batch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    return (
        [value.as_py() for value in row]
        for batch in batches
        for row in zip(*batch.columns)
    )


def _to_record_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(list(zip(*rows)), schema=schema)
