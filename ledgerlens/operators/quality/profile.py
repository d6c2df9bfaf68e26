"""Exact column profiling for a ledger: nulls, skew, and case or whitespace variants."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, translate, trim, when

from ledgerlens.functions.clock import to_micros, from_micros
from ledgerlens.model import PRIMARY_KEYS, SCHEMAS, Ledger
from ledgerlens.plans.frames import explode_structs, make_struct, union_all


def profile_columns(ledger: Ledger) -> DataFrame:
    """Return one row per column with its null count, distinct count and most frequent value.

    Frequency ties go to the smallest value. `variant_count` is the number of distinct strings
    that would be merged into others by trimming spaces and lowercasing ASCII letters.
    """
    return union_all(_profile_table(name, ledger.table(name)) for name in PRIMARY_KEYS)


def _profile_table(table: str, df: DataFrame) -> DataFrame:
    """Profile all columns in one scan by unpivoting them into string or numeric values."""
    dtypes = dict(column_ddl.split() for column_ddl in SCHEMAS[table].split(", "))
    column_name, text, number, count = map(
        col, ("column_name", "text", "number", "count")
    )

    def to_value_struct(column: str, dtype: str) -> Column:
        value = to_micros(column) if dtype == "timestamp_ntz" else col(column)
        text_value, numeric_value = (
            (value, lit(None)) if dtype == "string" else (lit(None), value)
        )
        return make_struct(
            column_name=lit(column),
            text=text_value.cast("string"),
            number=numeric_value.cast("decimal(21,2)"),
            count=lit(1),
        )

    top_value_by_dtype = {
        "string": col("top.text"),
        "bigint": col("top.number").cast("bigint").cast("string"),
        "timestamp_ntz": from_micros(col("top.number").cast("bigint"))
        .cast("string")
        .substr(1, 19),
    }
    top_value_exprs = [
        when(
            column_name == column,
            top_value_by_dtype.get(dtype, col("top.number").cast("string")),
        )
        for column, dtype in dtypes.items()
    ]
    is_string_column = column_name.isin(
        [column for column, dtype in dtypes.items() if dtype == "string"]
    )
    is_not_null = text.isNotNull() | number.isNotNull()
    normalized_text = translate(trim(text), ascii_uppercase, ascii_lowercase).alias(
        "plain_text"
    )
    top_candidate = when(
        is_not_null, make_struct(rarity=-count, number=number, text=text)
    )
    placeholders = (
        make_struct(column_name=lit(column), count=lit(0)) for column in dtypes
    )
    placeholder_df = df.sparkSession.range(1, numPartitions=1).select(
        explode_structs(*placeholders)
    )
    return (
        union_all(
            [
                df.select(
                    explode_structs(*map(to_value_struct, dtypes, dtypes.values()))
                ),
                placeholder_df,
            ]
        )
        .groupBy(column_name, text, number)
        .agg(F.sum(count).alias("count"))
        .groupBy(column_name, normalized_text)
        .agg(
            F.sum(count).alias("rows"),
            F.sum(when(is_not_null, 0).otherwise(count)).alias("nulls"),
            count_if(is_not_null).alias("values"),
            F.min(top_candidate).alias("top"),
        )
        .groupBy(column_name)
        .agg(
            *(F.sum(metric).alias(metric) for metric in ("rows", "nulls", "values")),
            F.min("top").alias("top"),
            F.count("plain_text").alias("plain_values"),
        )
        .select(
            lit(table).alias("table_name"),
            column_name,
            col("rows").alias("row_count"),
            col("nulls").alias("null_count"),
            col("values").alias("distinct_count"),
            coalesce(*top_value_exprs).alias("top_value"),
            coalesce(-col("top.rarity"), lit(0)).alias("top_count"),
            when(is_string_column, col("values") - col("plain_values")).alias(
                "variant_count"
            ),
        )
    )
