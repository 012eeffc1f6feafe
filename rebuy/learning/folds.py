"""Expanding-window cross-validation: train on earlier panel cutoffs and test on a later one."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rebuy.functions.clock import HORIZON_DAYS
from rebuy.operators.calendar import month_end
from rebuy.schemas import DATE, DOUBLE, INT, LONG, build_schema
from rebuy.sources.folders import materialize
from rebuy.sources.tables import create_literal_df


def materialize_by_cutoff(panel_df: DataFrame) -> DataFrame:
    """Materialize the panel as a temporary table partitioned by cutoff, so each fold reads only its own rows."""
    return materialize(panel_df, partition_by=["cutoff_date"])


@dataclass(frozen=True)
class TrainingSet:
    """The panel rows of all cutoffs up to and including ``last_cutoff``."""

    last_cutoff: date = date.min
    cutoffs: int = 0
    rows: int = 0
    buyers: int = 0

    @property
    def has_both_classes(self) -> bool:
        """Whether both classes are present, as required to fit a classifier."""
        return 0 < self.buyers < self.rows

    def class_weight(self, target: int) -> float | None:
        """Return the row weight that gives this class half of the total weight, or None if the class is absent."""
        class_count = self.buyers if target else self.rows - self.buyers
        return self.rows / (2 * class_count) if class_count else None

    def holds_row(self) -> Column:
        """Return a predicate that selects the panel rows in this training set."""
        return F.col("cutoff_date") <= self.last_cutoff


@dataclass(frozen=True)
class Fold:
    """A training set and its test cutoff."""

    training: TrainingSet
    test_cutoff: date
    test_rows: int


class PanelSizes:
    """Row and buyer counts per cutoff, used to build training sets and folds."""

    def __init__(self, panel_df: DataFrame):
        sizes_df = panel_df.groupBy("cutoff_date").agg(
            F.count("*").alias("rows"), F.sum("target").alias("buyers")
        )
        self._sizes = sorted(sizes_df.collect())

    def whole(self) -> TrainingSet:
        """Return a training set covering the full panel."""
        return self.up_to(date.max)

    def up_to(self, end_date: date) -> TrainingSet:
        """Return a training set covering the cutoffs on or before ``end_date``."""
        sizes = [size for size in self._sizes if size.cutoff_date <= end_date]
        if not sizes:
            return TrainingSet()
        num_rows = sum(size.rows for size in sizes)
        num_buyers = sum(size.buyers for size in sizes)
        return TrainingSet(sizes[-1].cutoff_date, len(sizes), num_rows, num_buyers)

    def folds(self, embargo_days: int = 0, min_train_cutoffs: int = 1) -> list[Fold]:
        """Return one fold per cutoff that has enough training cutoffs at least ``embargo_days`` before it.

        Without an embargo, the latest training labels use purchases made after the test cutoff. An
        embargo as long as the label horizon prevents this leakage.
        """
        gap = timedelta(days=max(embargo_days, 1))
        folds = [
            Fold(self.up_to(size.cutoff_date - gap), size.cutoff_date, size.rows)
            for size in self._sizes
        ]
        return [
            fold for fold in folds if fold.training.cutoffs >= max(min_train_cutoffs, 1)
        ]

    def fittable_folds(
        self, embargo_days: int = 0, min_train_cutoffs: int = 1
    ) -> list[Fold]:
        """Return the folds whose training sets contain both classes."""
        return [
            fold
            for fold in self.folds(embargo_days, min_train_cutoffs)
            if fold.training.has_both_classes
        ]

    def holdout(self, embargo_days: int = HORIZON_DAYS) -> list[Fold]:
        """Return a list with the latest embargoed month-end fold that can be fitted, or an empty list."""
        folds = self.fittable_folds(embargo_days)
        return [
            fold for fold in folds if fold.test_cutoff == month_end(fold.test_cutoff)
        ][-1:]


_FOLD_LAYOUT_SCHEMA = build_schema(
    embargo_days=INT,
    test_cutoff=DATE,
    train_cutoffs=LONG,
    train_customers=LONG,
    train_buyers=LONG,
    test_customers=LONG,
    weight_class_0=DOUBLE,
    weight_class_1=DOUBLE,
    lookahead_rows=LONG,
)


def describe_folds(
    panel_df: DataFrame,
    embargoes: Sequence[int] = (0, HORIZON_DAYS),
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Report each fold's sizes, class weights and count of training rows whose label window passes the test cutoff."""
    sizes = PanelSizes(panel_df)
    summary_rows = []
    for embargo_days in embargoes:
        for fold in sizes.folds(embargo_days):
            training = fold.training
            leak_free = sizes.up_to(
                min(
                    training.last_cutoff,
                    fold.test_cutoff - timedelta(days=horizon_days),
                )
            )
            counts = (training.cutoffs, training.rows, training.buyers, fold.test_rows)
            weights = (training.class_weight(0), training.class_weight(1))
            summary_rows.append(
                (
                    embargo_days,
                    fold.test_cutoff,
                    *counts,
                    *weights,
                    training.rows - leak_free.rows,
                )
            )
    return create_literal_df(panel_df.sparkSession, summary_rows, _FOLD_LAYOUT_SCHEMA)
