"""Clean raw invoice lines, flag returns and split measures into sales and returns."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rebuy.functions.lines import (
    RETURN_MARKER,
    clean_code,
    is_return_invoice,
    nan_to_null,
    strip,
    total,
)
from rebuy.schemas import CLEAN_LINES, RAW_LINES


def _split_measures(sale_amount: Column, return_amount: Column) -> dict[str, Column]:
    """Split a line's amount and quantity into sales and return columns, using 0 for those that do not apply."""
    is_return = F.col("is_return") == 1
    quantity = F.col("quantity")
    return {
        "gross_spend": F.when(is_return, 0.0).otherwise(sale_amount),
        "return_amount": F.when(is_return, return_amount).otherwise(0.0),
        "gross_quantity": F.when(is_return | (quantity < 0), 0).otherwise(quantity),
        "return_quantity": F.when(is_return, F.abs(quantity)).otherwise(0),
    }


def clean_lines(raw_lines: DataFrame) -> DataFrame:
    """Keep the lines with a customer and a positive price, normalize their codes and add the measures.

    Requires no shuffle and supports both batch and streaming input. Lines are not deduplicated.
    """
    price = F.col("unit_price")
    signed_amount = F.col("quantity") * price
    amount = F.abs(signed_amount)
    return (
        raw_lines.filter(
            F.col("customer_id").isNotNull() & (price > 0) & ~F.isnan(price)
        )
        .withColumns(
            {name: clean_code(F.col(name)) for name in ("invoice_no", "stock_code")}
        )
        .withColumn("is_return", is_return_invoice(F.col("invoice_no")).cast("int"))
        .withColumns(
            {
                "total_spend": signed_amount,
                "line_amount": amount,
                **_split_measures(amount, amount),
            }
        )
        .select(*CLEAN_LINES.names)
    )


def derive_missing_measures(lines: DataFrame) -> DataFrame:
    """Add missing measure columns to lines cleaned by a legacy job, keeping the existing columns.

    Amounts come from the stored ``total_spend``. Unlike in ``clean_lines``, a negative amount on a
    sales invoice keeps its sign, and codes are not normalized.
    """

    def filter_missing(columns: dict[str, Column]) -> dict[str, Column]:
        return {
            name: expr for name, expr in columns.items() if name not in lines.columns
        }

    total_spend = F.col("total_spend")
    base_cols = {
        "is_return": is_return_invoice(F.col("invoice_no")).cast("int"),
        "abs_quantity": F.abs("quantity"),
    }
    return (
        lines.withColumn("total_spend", nan_to_null(total_spend))
        .withColumns(filter_missing(base_cols))
        .withColumns(filter_missing(_split_measures(total_spend, F.abs(total_spend))))
    )


def combine_shops(lines_by_shop: Mapping[str, DataFrame]) -> DataFrame:
    """Union the cleaned lines of several shops, so that each customer's history covers all of them.

    Invoice numbers can collide across shops, so each is suffixed with its shop's name. The name is lowercased
    so that it cannot be mistaken for the return marker.
    """

    def prepare_shop_lines(shop: str) -> DataFrame:
        invoice_no = F.concat("invoice_no", F.lit(f"@{shop.lower()}"))
        return derive_missing_measures(lines_by_shop[shop]).withColumn(
            "invoice_no", invoice_no
        )

    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        map(prepare_shop_lines, lines_by_shop),
    )


def audit_cleaning(raw_lines: DataFrame) -> DataFrame:
    """Count raw lines, duplicates and data quality flags per month and cleaning outcome."""
    price = F.col("unit_price")
    quantity = F.col("quantity")
    invoice_no = F.col("invoice_no")
    outcome = (
        F.when(F.col("customer_id").isNull(), "no_customer")
        .when(nan_to_null(price).isNull(), "no_price")
        .when(price <= 0, "price_not_positive")
        .otherwise("kept")
    )
    is_return = F.col("returned")
    quality_checks = {
        "missing_code_lines": invoice_no.isNull() | F.col("stock_code").isNull(),
        "missing_quantity_lines": quantity.isNull(),
        "return_lines": is_return,
        "wrong_sign_lines": F.when(is_return, quantity > 0).otherwise(quantity < 0),
        "inner_c_lines": ~is_return & invoice_no.contains(RETURN_MARKER),
    }
    return (
        raw_lines.groupBy(*RAW_LINES.names)
        .agg(F.count("*").alias("copies"))
        .withColumn("returned", is_return_invoice(strip(invoice_no)))
        .groupBy(
            F.trunc(F.col("invoice_date").cast("date"), "month").alias("invoice_month"),
            outcome.alias("outcome"),
        )
        .agg(
            F.sum("copies").alias("line_count"),
            F.sum(F.col("copies") - 1).alias("repeated_lines"),
            *(
                total(F.when(condition, F.col("copies"))).alias(name)
                for name, condition in quality_checks.items()
            ),
        )
        .withColumn(
            "invoice_month",
            F.coalesce(F.date_format("invoice_month", "yyyy-MM"), F.lit("undated")),
        )
    )
