"""Text and array column expressions shared by several operators."""

from collections.abc import Callable, Sequence
from operator import add
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``; Spark would otherwise re-evaluate it inside lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def total(numbers: Column) -> Column:
    """Return the sum of an array as a double."""
    return F.aggregate(numbers, F.lit(0.0), lambda acc, x: acc + x)


def prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column] = add
) -> Column:
    """Return the inclusive prefix scan of an array of sizes or positions (a cumulative sum by default).

    Doubling the stride in each pass avoids the quadratic cost of appending element by element.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc,
            lambda value, i: combine(
                value, F.coalesce(F.get(acc, i - stride), F.lit(0))
            ),
        )

    def scan(values: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int")),
            values,
            scan_step,
        )

    return let(numbers, scan)


def pack_rows(df: DataFrame, **helper_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add helper columns alongside it, avoiding name collisions."""
    return df.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in helper_columns.items())
    )


def unpack_rows(df: DataFrame, result_columns: Sequence[str] = ()) -> DataFrame:
    """Flatten the ``row`` struct and append ``result_columns``, replacing input columns of the same name."""
    columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
    }
    return df.select(
        *(columns | {name.lower(): F.col(name) for name in result_columns}).values()
    )


def document_key() -> Column:
    """Return a 64-bit hash of ``doc_id`` and ``text``, usable as a key even when ids are null or duplicated."""
    return F.xxhash64("doc_id", "text")


def document_sort_key(*tiebreakers: str) -> Column:
    """Return a sort key that orders by ``doc_id`` (nulls last), then ``doc_key`` and any tiebreaker columns."""
    return F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", "doc_key", *tiebreakers
    )
