"""Cutoffs, and the assignment of invoice lines to their observation and label windows.

A calendar's size depends on the data's date range, not its row count, so it is built on the driver.
Lines are matched to cutoffs with an equi-join on their time slot (see ``rebuy.functions.clock``).
"""

from bisect import bisect_left, bisect_right
from calendar import monthrange
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from rebuy.functions import clock
from rebuy.functions.clock import HORIZON_DAYS, OBSERVATION_DAYS, SLOTS_PER_DAY
from rebuy.functions.lines import total
from rebuy.operators.joins import join_literal
from rebuy.schemas import DATE, INT, LONG, build_schema
from rebuy.sources.folders import materialize

# Number of cutoffs per bitmask; the sign bit of a long is left unused.
_MASK_BITS = 63


@dataclass(frozen=True, order=True)
class Cutoff:
    """A cutoff at 00:00 on a date, with the lengths of its observation and label windows in days."""

    day: date
    observation_days: int = OBSERVATION_DAYS
    horizon_days: int = HORIZON_DAYS

    @property
    def slot(self) -> int:
        """The slot of the cutoff itself."""
        return clock.date_to_slot(self.day)

    @property
    def observed(self) -> range:
        """The slots of the observation window, inclusive of both bounds."""
        return range(self.slot - self.observation_days * SLOTS_PER_DAY, self.slot + 1)

    @property
    def future(self) -> range:
        """The slots of the label window, excluding the cutoff and including the end."""
        return range(self.slot + 1, self.slot + self.horizon_days * SLOTS_PER_DAY + 1)

    def trailing_start(self, days: int) -> int:
        """Return the first observed slot whose lines are at most ``days`` full days old."""
        return max(self.slot - (days + 1) * SLOTS_PER_DAY + 1, self.observed.start)


def month_end(day: date) -> date:
    """Return the last day of the month containing ``day``."""
    return day.replace(day=monthrange(day.year, day.month)[1])


def _line_slot() -> Column:
    return clock.slot(F.col("invoice_date"))


class Timeline:
    """The sorted slots that contain at least one invoice line, used to build calendars."""

    def __init__(self, slots: Iterable[int]):
        self.slots = sorted(slots)

    @classmethod
    def of(cls, lines: DataFrame) -> "Timeline":
        """Collect the distinct slots of ``lines`` in one scan. The result holds at most two integers per day."""
        slots = (
            lines.filter(F.col("invoice_date").isNotNull())
            .select(_line_slot())
            .distinct()
        )
        return cls(row[0] for row in slots.collect())

    def within(self, window: range) -> list[int]:
        """Return the non-empty slots in ``window``."""
        return self.slots[
            bisect_left(self.slots, window.start) : bisect_left(self.slots, window.stop)
        ]

    def month_ends(
        self, observation_days: int = OBSERVATION_DAYS, horizon_days: int = HORIZON_DAYS
    ) -> "Calendar":
        """Build a calendar of month-ends with both windows complete, plus the last day with a full label window."""
        if not self.slots:
            return Calendar(self, [])
        first_day, last_day = self._covered_days(observation_days, horizon_days)
        days = [last_day]
        day = month_end(first_day)
        while day < last_day:
            days.append(day)
            day = month_end(day + timedelta(days=1))
        return Calendar(
            self, [Cutoff(day, observation_days, horizon_days) for day in days]
        )

    def mondays(
        self, observation_days: int = OBSERVATION_DAYS, horizon_days: int = HORIZON_DAYS
    ) -> "Calendar":
        """Build a calendar of Mondays with complete observation and label windows."""
        if not self.slots:
            return Calendar(self, [])
        first_day, last_day = self._covered_days(observation_days, horizon_days)
        offsets = range(-first_day.weekday() % 7, (last_day - first_day).days + 1, 7)
        days = [first_day + timedelta(days=offset) for offset in offsets]
        return Calendar(
            self, [Cutoff(day, observation_days, horizon_days) for day in days]
        )

    def today(self, observation_days: int = OBSERVATION_DAYS) -> "Calendar":
        """Build a calendar with a single cutoff on the day after the latest invoice date."""
        days = [
            clock.slot_to_date(slot) + timedelta(days=1) for slot in self.slots[-1:]
        ]
        return Calendar(self, [Cutoff(day, observation_days) for day in days])

    def _covered_days(
        self, observation_days: int, horizon_days: int
    ) -> tuple[date, date]:
        return (
            clock.slot_to_date(self.slots[0]) + timedelta(days=observation_days),
            clock.slot_to_date(self.slots[-1]) - timedelta(days=horizon_days),
        )


class Calendar:
    """Distinct cutoffs in chronological order. A cutoff's index is the ``cutoff_no`` that operators group by."""

    def __init__(self, timeline: Timeline, cutoffs: Iterable[Cutoff]):
        self.timeline = timeline
        self.cutoffs = sorted(set(cutoffs))

    def usable(self) -> "Calendar":
        """Return a calendar of the cutoffs that have data in both their observation and label windows."""
        slots_in = self.timeline.within
        usable_cutoffs = [
            cutoff
            for cutoff in self.cutoffs
            if slots_in(cutoff.observed) and slots_in(cutoff.future)
        ]
        return Calendar(self.timeline, usable_cutoffs)

    def in_reach(self, lines: DataFrame, labelled: bool) -> DataFrame:
        """Filter lines to the date range of the observation (and, if ``labelled``, label) windows; add ``slot``."""
        stop_slots = [
            (cutoff.future if labelled else cutoff.observed).stop
            for cutoff in self.cutoffs
        ]
        start_slots = [cutoff.observed.start for cutoff in self.cutoffs]
        return _with_slots(
            lines,
            self.timeline.within(
                range(min(start_slots, default=0), max(stop_slots, default=0))
            ),
        )

    def observed(self, rows: DataFrame, **bounds: Callable[[Cutoff], int]) -> DataFrame:
        """Join each row to every observation window containing it, adding ``cutoff_no`` and the named ``bounds``."""
        entries = [
            (slot, cutoff_no, *(bound(cutoff) for bound in bounds.values()))
            for cutoff_no, cutoff in enumerate(self.cutoffs)
            for slot in self.timeline.within(cutoff.observed)
        ]
        return _join_on_slot(
            rows, entries, cutoff_no=INT, **dict.fromkeys(bounds, LONG)
        )

    def future(self, lines: DataFrame) -> DataFrame:
        """Join each line to every label window containing it, adding ``cutoff_no``."""
        entries = [
            (slot, cutoff_no)
            for cutoff_no, cutoff in enumerate(self.cutoffs)
            for slot in self.timeline.within(cutoff.future)
        ]
        return _join_on_slot(lines, entries, cutoff_no=INT)

    def following(self, lines: DataFrame) -> DataFrame:
        """Return the lines after the first cutoff, each with the ``cutoff_no`` of the latest preceding cutoff."""
        cutoff_slots = [cutoff.slot for cutoff in self.cutoffs]
        entries = [
            (slot, bisect_left(cutoff_slots, slot) - 1) for slot in self.timeline.slots
        ]
        return _join_on_slot(
            lines, [entry for entry in entries if entry[1] >= 0], cutoff_no=INT
        )

    def with_span_start(
        self, rows: DataFrame, starts: Iterable[Callable[[Cutoff], int]]
    ) -> DataFrame:
        """Add ``span_start``: the latest of any cutoff's ``starts`` at or before the row's slot."""
        bounds = sorted({start(cutoff) for start in starts for cutoff in self.cutoffs})
        positions = [(slot, bisect_right(bounds, slot)) for slot in self.timeline.slots]
        return _join_on_slot(
            rows,
            [(slot, bounds[pos - 1]) for slot, pos in positions if pos],
            span_start=LONG,
        )

    def with_masks(
        self, lines: DataFrame, **windows: Callable[[Cutoff], range]
    ) -> DataFrame:
        """Add a bitmask per named window to avoid replicating lines; bit ``b`` maps to cutoff ``first_no + b``."""
        masks = defaultdict(lambda: dict.fromkeys(windows, 0))
        for cutoff_no, cutoff in enumerate(self.cutoffs):
            bit = cutoff_no % _MASK_BITS
            for name, window in windows.items():
                for slot in self.timeline.within(window(cutoff)):
                    masks[slot, cutoff_no - bit][name] |= 1 << bit
        entries = [
            (*key, *window_masks.values()) for key, window_masks in masks.items()
        ]
        return _join_on_slot(
            lines, entries, first_no=INT, **dict.fromkeys(windows, LONG)
        )

    def per_bit(self, sql_template: str) -> Column:
        """Build an array column by substituting each bit position of the masks for ``{bit}`` in ``sql_template``."""
        bits = range(min(max(len(self.cutoffs), 1), _MASK_BITS))
        return F.expr(
            f"array({', '.join(sql_template.format(bit=bit) for bit in bits)})"
        )

    def with_distinct_count(
        self, df: DataFrame, lines: DataFrame, input_col: str, output_col: str
    ) -> DataFrame:
        """Add the exact distinct count of ``input_col`` per customer and observation window (``cutoff_no``)."""
        # Catalyst drops a constant grouping key, so with a single mask the last aggregation needs no shuffle.
        first_no = (
            F.lit(0).alias("first_no")
            if len(self.cutoffs) <= _MASK_BITS
            else F.col("first_no")
        )
        counts = (
            self.with_masks(lines, mask=lambda cutoff: cutoff.observed)
            .groupBy("customer_id", "first_no", input_col)
            .agg(F.bit_or("mask").alias("mask"))
            .groupBy("customer_id", first_no)
            .agg(self.per_bit("sum(getbit(mask, {bit}))").alias("counts"))
            .groupBy("customer_id")
            .agg(
                F.map_from_entries(
                    F.collect_list(F.struct("first_no", "counts"))
                ).alias(output_col)
            )
        )
        bit = F.col("cutoff_no") % _MASK_BITS
        count = F.coalesce(F.col(output_col)[F.col("cutoff_no") - bit][bit], F.lit(0))
        return df.join(counts, "customer_id", "left").withColumn(output_col, count)

    def with_dates(self, rows: DataFrame) -> DataFrame:
        """Add ``cutoff_date``, ``observation_days`` and ``horizon_days`` to rows with a ``cutoff_no``."""
        entries = [
            (cutoff_no, cutoff.day, cutoff.observation_days, cutoff.horizon_days)
            for cutoff_no, cutoff in enumerate(self.cutoffs)
        ]
        schema = build_schema(
            cutoff_no=INT, cutoff_date=DATE, observation_days=INT, horizon_days=INT
        )
        return join_literal(rows, entries, schema)


def _with_slots(lines: DataFrame, slots: Sequence[int]) -> DataFrame:
    """Filter lines to the date range of ``slots`` and add ``slot``. Plain date bounds allow predicate pushdown."""
    if not slots:
        return lines.limit(0).withColumn("slot", F.lit(0))
    start, last_midnight = (
        clock.start_of_day(F.lit(clock.slot_to_date(slot)))
        for slot in (min(slots), max(slots))
    )
    invoice_date = F.col("invoice_date")
    lines_in_range = lines.filter(
        (invoice_date >= start) & (invoice_date < last_midnight + clock.days(1))
    )
    # A non-nullable join key avoids an inferred null filter, which would compute the slot a second time.
    return lines_in_range.withColumn("slot", F.coalesce(_line_slot(), F.lit(0)))


def _join_on_slot(
    rows: DataFrame, entries: list[tuple], **column_types: DataType
) -> DataFrame:
    """Join ``rows`` to tuples keyed by slot, deriving the ``slot`` column first if it is missing."""
    rows_with_slot = (
        rows
        if "slot" in rows.columns
        else _with_slots(rows, [entry[0] for entry in entries])
    )
    return join_literal(rows_with_slot, entries, build_schema(slot=INT, **column_types))


def training_calendar(
    lines: DataFrame,
    observation_days: int = OBSERVATION_DAYS,
    horizon_days: int = HORIZON_DAYS,
) -> Calendar:
    """Build the training panel's calendar from the usable month-end cutoffs of the cleaned lines."""
    return Timeline.of(lines).month_ends(observation_days, horizon_days).usable()


def describe_month_ends(
    lines: DataFrame,
    observation_days: int = OBSERVATION_DAYS,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Return each candidate cutoff with its window bounds, line count per window and ``usable`` flag."""
    slot_counts = materialize(
        lines.groupBy(_line_slot().alias("slot"))
        .agg(
            F.min("invoice_date").alias("invoice_date"),
            F.count("*").alias("line_count"),
        )
        .drop("slot")
    )
    calendar = Timeline.of(slot_counts).month_ends(observation_days, horizon_days)
    observed_counts = calendar.observed(slot_counts).select(
        "cutoff_no", F.col("line_count").alias("observed_count")
    )
    future_counts = calendar.future(slot_counts).select(
        "cutoff_no", F.col("line_count").alias("future_count")
    )
    all_cutoffs = lines.sparkSession.range(len(calendar.cutoffs), numPartitions=1)
    counts = (
        all_cutoffs.select(F.col("id").cast("int").alias("cutoff_no"))
        .unionByName(observed_counts, allowMissingColumns=True)
        .unionByName(future_counts, allowMissingColumns=True)
        .groupBy("cutoff_no")
        .agg(*(total(name).alias(name) for name in ("observed_count", "future_count")))
    )
    cutoff_ts = clock.start_of_day(F.col("cutoff_date"))
    return calendar.with_dates(counts).select(
        "cutoff_date",
        (cutoff_ts - clock.days(observation_days)).alias("observation_start"),
        (cutoff_ts + clock.days(horizon_days)).alias("label_end"),
        "observed_count",
        "future_count",
        (F.least("observed_count", "future_count") > 0).alias("usable"),
    )
