"""Parse point-of-sale CSV records into typed raw invoice lines.

Spark's CSV reader silently repairs malformed quotes and numbers. These records must be quarantined
instead, so their structure and values are validated with Spark's built-in regex functions.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rebuy.functions import parsing
from rebuy.schemas import CSV_RECORDS, HEADERS, RAW_LINES
from rebuy.sources.tables import get_parse_partitions

BAD_STATUSES = ("bad_shape", "bad_value")

# Matches a quoted or unquoted field. Possessive quantifiers keep matching time linear in the input length.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(RAW_LINES) - 1}}}\z"
_PARSERS = {
    "quantity": parsing.plain_integer,
    "invoice_date": parsing.short_timestamp,
    "unit_price": parsing.plain_decimal,
    "customer_id": parsing.plain_integer,
}


def read_csv_folder(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the CSV files under ``path`` as unparsed lines with the ``CSV_RECORDS`` schema."""
    lines = spark.read.text(path, pathGlobFilter="*.csv", recursiveFileLookup=True)
    return lines.select(
        F.monotonically_increasing_id(), "_metadata.file_path", "value"
    ).toDF(*CSV_RECORDS.names)


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Add a ``status`` to every record and populate the eight typed columns for those that are ``ok``.

    The status is the first of ``bad_shape``, ``header``, ``bad_value`` and ``ok`` that applies.
    """
    raw_text = F.col("raw_text")
    fields = F.col("fields")
    extracted_fields = F.regexp_extract_all(
        F.concat(raw_text, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    text_cols = {
        f"{name}_text": _unquote(F.get(fields, position))
        for position, name in enumerate(RAW_LINES.names)
    }
    parsed_cols = {
        name: _PARSERS.get(name, lambda text: text)(F.col(f"{name}_text"))
        for name in RAW_LINES.names
    }
    has_parse_error = reduce(
        or_,
        (F.col(f"{name}_text").isNotNull() & F.col(name).isNull() for name in _PARSERS),
    )
    status = (
        F.when(fields.isNull(), "bad_shape")
        .when(F.col("invoice_no") == HEADERS[0], "header")
        .when(has_parse_error, "bad_value")
        .otherwise("ok")
    )
    validated_cols = [
        F.when(F.col("status") == "ok", F.col(name)).alias(name)
        for name in RAW_LINES.names
    ]
    return (
        records.repartition(get_parse_partitions(records), "record_id")
        .withColumn("fields", F.when(raw_text.rlike(_RECORD_PATTERN), extracted_fields))
        .withColumns(text_cols)
        .withColumns(parsed_cols)
        .withColumn("status", status)
        .select(*CSV_RECORDS.names, "status", *validated_cols)
    )
