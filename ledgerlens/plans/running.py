"""Skew-aware running sums, minima and maxima within groups of any size.

A running maximum over a struct whose first field is the row's position acts as an as-of join:
each row gets the latest preceding value.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from ledgerlens.functions.clock import MINUTE, bucket_index, ledger_order_key
from ledgerlens.plans.sizing import repartition_by_input_size
from ledgerlens.plans.skew import HeavyGroups, find_heavy_groups

SLICE_ROWS = 1 << 16

Accumulator = tuple[Callable[[Column], Column], Column]


@dataclass(frozen=True)
class Order:
    """A sort order, with a coarser key that splits rows into contiguous slices of bounded size."""

    columns: Sequence[Column]
    slice_key: Column
    descending: bool = False

    def reversed(self) -> Order:
        return replace(self, descending=not self.descending)

    def directed(self, *columns: Column) -> list[Column]:
        return [
            column.desc() if self.descending else column.asc() for column in columns
        ]


def ledger_order() -> Order:
    """Return the sort order by `tick`, then `transaction_id`.

    Each minute is one slice. Transfers exactly on a minute boundary, which includes all loaded
    transfers, are split further by ID range so that tied timestamps cannot overfill a slice.
    """
    tick = col("tick")
    transaction_id = col("transaction_id")
    is_off_minute = tick % MINUTE != 0
    slice_key = struct(
        bucket_index(tick, MINUTE).alias("minute"),
        is_off_minute.alias("off_minute"),
        when(~is_off_minute, bucket_index(transaction_id, SLICE_ROWS)).alias("ids"),
    )
    return Order([tick, transaction_id], slice_key)


def line_order() -> Order:
    """Return the sort order by `line_no`."""
    return Order([col("line_no")], bucket_index("line_no", SLICE_ROWS))


def _window_up_to(
    offset: int, keys: Sequence[str], sort_cols: Sequence[Column]
) -> WindowSpec:
    window = Window.partitionBy(*keys).orderBy(*sort_cols)
    return window.rowsBetween(Window.unboundedPreceding, offset)


def running_unsplit(
    rows: DataFrame, keys: Sequence[str], order: Order, **accumulators: Accumulator
) -> DataFrame:
    """Add running aggregates with a plain window, for input known to have no skewed groups."""
    running_window = _window_up_to(0, keys, order.directed(*order.columns))
    return rows.withColumns(
        {
            name: agg_fn(value).over(running_window)
            for name, (agg_fn, value) in accumulators.items()
        }
    )


def with_running_aggregates(
    rows: DataFrame, keys: Sequence[str], order: Order, **accumulators: Accumulator
) -> DataFrame:
    """Add running aggregates over each group's rows, up to and including the current row.

    Pass each accumulator as `name=(F.sum, column)`; `F.min` and `F.max` are also supported.
    Skewed groups are split by `order.slice_key`. Each slice is pre-aggregated to one row, and a
    running aggregate over those rows gives each slice its carry-in from the preceding slices.
    """
    return bind_heavy_groups(find_heavy_groups(rows, keys))(
        rows, keys, order, **accumulators
    )


def bind_heavy_groups(heavy: HeavyGroups | None) -> Callable[..., DataFrame]:
    """Return a `with_running_aggregates` variant that reuses already detected skewed groups."""
    return (
        partial(_running_aggregates_sliced, heavy)
        if heavy
        else _running_aggregates_unsliced
    )


def _running_aggregates_unsliced(
    rows: DataFrame, keys: Sequence[str], order: Order, **accumulators: Accumulator
) -> DataFrame:
    """Repartition before deriving the accumulator values, to avoid shuffling duplicated columns."""
    return running_unsplit(
        repartition_by_input_size(rows, keys), keys, order, **accumulators
    )


def _running_aggregates_sliced(
    heavy: HeavyGroups,
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    **accumulators: Accumulator,
) -> DataFrame:
    aggregates = {name: agg_fn(col(name)) for name, (agg_fn, _) in accumulators.items()}
    values = {name: value for name, (_, value) in accumulators.items()}
    rows = rows.withColumn("_slice", when(heavy.test, order.slice_key))
    prior_slices_window = _window_up_to(-1, keys, order.directed(col("_slice")))
    carry_df = (
        rows.filter(heavy.test)
        .withColumns(values)
        .groupBy(*keys, "_slice")
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        .withColumns(
            {name: agg.over(prior_slices_window) for name, agg in aggregates.items()}
        )
        .select(*keys, "_slice", struct(*aggregates).alias("_carried"))
    )
    carry = col("_carried")
    is_data_row = col("_carried").isNull()
    slice_window = _window_up_to(
        0, [*keys, "_slice"], [col("_is_row"), *order.directed(*order.columns)]
    )
    return (
        repartition_by_input_size(
            rows.unionByName(carry_df, allowMissingColumns=True), [*keys, "_slice"]
        )
        .withColumns(
            {
                name: when(is_data_row, v).otherwise(carry[name])
                for name, v in values.items()
            }
        )
        .withColumn("_is_row", is_data_row)
        .withColumns({name: agg.over(slice_window) for name, agg in aggregates.items()})
        .filter("_is_row")
        .drop("_slice", "_carried", "_is_row")
    )


def with_next_event(
    probes: DataFrame, events: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add `next` to each probe: the order key of the first later event with the same keys.

    This is a forward as-of join. Probes without a `transaction_id` sort first within their `tick`.
    """
    timeline_df = probes.withColumn("_is_probe", lit(True)).unionByName(
        events.select(*keys, "tick", "transaction_id"), allowMissingColumns=True
    )
    event_key = when(col("_is_probe").isNull(), ledger_order_key())
    matched_df = with_running_aggregates(
        timeline_df, keys, ledger_order().reversed(), next=(F.min, event_key)
    )
    return matched_df.filter("_is_probe").drop("_is_probe")
