"""Column expressions for cleaning invoice lines and classifying them as returns or purchases."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The prefix of a return invoice, and the placeholder for a missing code.
RETURN_MARKER = "C"
MISSING_CODE = "nan"


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace, including non-breaking spaces.

    Nearly all codes start and end with a visible ASCII character, so a fast path skips the regex for them.
    """
    is_trimmed = text.between("!", "~") & F.substring(text, -1, 1).between("!", "~")
    return F.when(is_trimmed, text).otherwise(
        F.regexp_replace(text, r"(?U)\A\s++|(?<!\s)\s++\z", "")
    )


def clean_code(code: Column) -> Column:
    """Trim an invoice or product code, replacing nulls with a placeholder so distinct counts include them."""
    return F.coalesce(strip(code), F.lit(MISSING_CODE))


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null; Spark would otherwise order it above every number."""
    return F.when(~F.isnan(value), value)


def is_return_invoice(invoice_no: Column) -> Column:
    """Check whether an invoice number starts with the return marker."""
    return F.coalesce(invoice_no.startswith(RETURN_MARKER), F.lit(False))


def is_purchase() -> Column:
    """Check whether a cleaned line counts as a purchase when computing features."""
    return (F.col("quantity") > 0) & (F.col("is_return") == 0)


def is_repurchase() -> Column:
    """Check whether a cleaned line counts as a purchase when computing the label.

    This is stricter than ``is_purchase``: the return marker must not appear anywhere in the invoice number.
    """
    return (F.col("quantity") > 0) & ~F.col("invoice_no").contains(RETURN_MARKER)


def total(column: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(column), F.lit(0))
