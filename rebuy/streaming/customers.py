"""Streaming jobs that maintain running per-customer aggregates in Spark's state store."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rebuy.functions import clock
from rebuy.functions.clock import OBSERVATION_DAYS
from rebuy.functions.customers import round_net_amount, recency, segment
from rebuy.functions.lines import is_purchase, total
from rebuy.operators.cleaning import clean_lines
from rebuy.schemas import DOUBLE, LONG, PANEL_KEY, STRING, TIMESTAMP_NTZ, build_schema
from rebuy.session import pickle_modules_by_value
from rebuy.sources.incremental import KeyedTable
from rebuy.streaming.jobs import StreamingJob

CUSTOMER_STATE = build_schema(
    customer_id=LONG,
    line_count=LONG,
    purchase_invoices=LONG,
    first_purchase_at=TIMESTAMP_NTZ,
    last_purchase_at=TIMESTAMP_NTZ,
    gross_monetary=DOUBLE,
    return_amount=DOUBLE,
)
MONTH_END_RFM = build_schema(
    PANEL_KEY, recency=LONG, frequency=LONG, net_monetary=DOUBLE, segment=STRING
)

_SHORTEST_MONTH_DAYS = 28

pickle_modules_by_value(__name__)


def _prepare_dated_lines(raw_lines: DataFrame) -> DataFrame:
    dated_lines = clean_lines(raw_lines).filter(F.col("invoice_date").isNotNull())
    return dated_lines.withColumn(
        "purchased_at", F.when(is_purchase(), F.col("invoice_date"))
    )


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        table = pa.Table.from_batches([batch])
        yield from table.group_by(table.column_names, use_threads=False).aggregate(
            []
        ).to_batches()


def _extract_purchase_invoices(lines: DataFrame, *columns: str) -> DataFrame:
    """Select the customer, invoice and ``columns`` of purchase lines, deduplicated within each Arrow batch.

    Spark's streaming deduplication has no map-side step of its own.
    """
    invoices = lines.filter(is_purchase()).select("customer_id", "invoice_no", *columns)
    return invoices.mapInArrow(_deduplicate_within_batches, invoices.schema)


def _with_new_invoices(
    lines: DataFrame, invoices: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Union ``lines`` with a row flagged ``new_invoice`` for the first occurrence of each invoice per key.

    Seen invoices are tracked in separate state, partitioned by invoice, so per-customer state stays a fixed size.
    """
    distinct_invoices = invoices.select(*key_columns, "invoice_no").dropDuplicates()
    return lines.unionByName(
        distinct_invoices.withColumn("new_invoice", F.lit(1)), allowMissingColumns=True
    )


class _RunningAggregate(StreamingJob):
    """Upserts the updated rows of a streaming aggregate. Rows hold cumulative totals, so replays are idempotent."""

    table: KeyedTable

    def result(self) -> DataFrame:
        return self.table.read()

    def _upserting(self, aggregate_df: DataFrame) -> DataStreamWriter:
        return aggregate_df.writeStream.outputMode("update").foreachBatch(self._upsert)

    def _upsert(self, updates_df: DataFrame, _batch_id: int) -> None:
        self.table.replace(updates_df)
        self.table.compact()


class CustomerState(_RunningAggregate):
    """Maintains one row of lifetime purchase metrics per customer."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = KeyedTable(
            spark, f"{folder}/customers", CUSTOMER_STATE, ["customer_id"]
        )

    def writer(self, raw_lines: DataFrame) -> DataStreamWriter:
        lines = _prepare_dated_lines(raw_lines)
        return self._upserting(
            _with_new_invoices(
                lines, _extract_purchase_invoices(lines), ["customer_id"]
            )
            .groupBy("customer_id")
            .agg(
                F.count("invoice_date").alias("line_count"),
                F.count("new_invoice").alias("purchase_invoices"),
                F.min("purchased_at").alias("first_purchase_at"),
                F.max("purchased_at").alias("last_purchase_at"),
                total("gross_spend").alias("gross_monetary"),
                total("return_amount").alias("return_amount"),
            )
        )


class MonthEndRfm(_RunningAggregate):
    """Maintains recency, frequency, net spend and segment per customer and month-end cutoff.

    A customer has a row for every cutoff whose observation window contains any of their lines.
    """

    def __init__(
        self, spark: SparkSession, folder: str, observation_days: int = OBSERVATION_DAYS
    ):
        super().__init__(spark, folder)
        self.observation_days = observation_days
        self.table = KeyedTable(
            spark, f"{folder}/windows", MONTH_END_RFM, PANEL_KEY.names
        )

    def writer(self, raw_lines: DataFrame) -> DataStreamWriter:
        booked_at = F.col("invoice_date")
        date_columns = {
            "booking_day": booked_at.cast("date"),
            "first_day": clock.next_cutoff_day(booked_at),
        }
        lines = _prepare_dated_lines(raw_lines).withColumns(date_columns)
        invoices = _extract_purchase_invoices(lines, *date_columns)
        cutoff = clock.start_of_day(F.col("cutoff_date"))
        return self._upserting(
            _with_new_invoices(
                self._per_month_end(lines),
                self._per_month_end(invoices),
                PANEL_KEY.names,
            )
            .groupBy(*PANEL_KEY.names)
            .agg(
                recency(F.max("purchased_at"), cutoff, self.observation_days).alias(
                    "recency"
                ),
                F.count("new_invoice").alias("frequency"),
                round_net_amount(total("total_spend")).alias("net_monetary"),
            )
            .withColumn("segment", segment())
        )

    def _per_month_end(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per month-end cutoff whose observation window contains it."""
        month_offsets = F.sequence(
            F.lit(0), F.lit(self.observation_days // _SHORTEST_MONTH_DAYS)
        )
        return (
            df.withColumn("months_ahead", F.explode(month_offsets))
            .withColumn(
                "cutoff_date",
                F.last_day(F.add_months("first_day", F.col("months_ahead"))),
            )
            .filter(F.datediff("cutoff_date", "booking_day") <= self.observation_days)
        )
