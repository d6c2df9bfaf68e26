"""Parse and validate transfer lines. Invalid lines get a reject reason and never fail the job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, get, inline, size, struct, when

from ledgerlens.functions import fields
from ledgerlens.plans.numbering import number_in_file_order
from ledgerlens.plans.sizing import rebalance_for_write

# Fields of a transfer line, in order. The received amount and currency precede the sent ones.
LINE_FIELDS = (
    "txn_time",
    "source_bank",
    "source_account",
    "dest_bank",
    "dest_account",
    "amount_received",
    "currency_received",
    "amount_sent",
    "currency_sent",
    "form_of_payment",
    "is_laundering",
)

_AMOUNT_COLUMNS = ("amount_received", "amount_sent")


def _add_optimizer_barrier(df: DataFrame) -> DataFrame:
    """Pass rows unchanged through a generator expression that acts as an optimizer barrier.

    This stops predicate pushdown from inlining the parsing into every downstream filter. It also
    makes codegen emit one method per step instead of a single one too large for the JVM to compile.
    """
    return df.select(inline(array(struct(*df.columns))))


def split_lines(lines: DataFrame) -> DataFrame:
    """Split `line_text` into unquoted `LINE_FIELDS` string columns and add `has_all_fields`."""
    field_array = fields.split_fields(col("line_text"), len(LINE_FIELDS))
    string_columns = {
        name: fields.unquote(get("_fields", i)) for i, name in enumerate(LINE_FIELDS)
    }
    return (
        _add_optimizer_barrier(lines.withColumn("_fields", field_array))
        .withColumns(
            {**string_columns, "has_all_fields": size("_fields") >= len(LINE_FIELDS)}
        )
        .drop("_fields")
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Split lines, parse the timestamp, amounts and flag, and add a `reject_reason`.

    The reason is the first match among `short_row`, `bad_timestamp`, `bad_amount` and
    `bad_flag`, or null for a valid line.
    """
    typed_columns = {
        "txn_time": fields.parse_time(col("txn_time")),
        "is_laundering": fields.parse_flag(col("is_laundering")),
        **{name: fields.parse_number(col(name)) for name in _AMOUNT_COLUMNS},
    }
    is_received_valid, is_sent_valid = (
        fields.is_valid_amount(col(name)) for name in _AMOUNT_COLUMNS
    )
    reject_reason = (
        when(~col("has_all_fields"), "short_row")
        .when(col("txn_time").isNull(), "bad_timestamp")
        .when(~(is_received_valid & is_sent_valid), "bad_amount")
        .when(col("is_laundering").isNull(), "bad_flag")
    )
    amounts = {name: fields.to_amount(col(name)) for name in _AMOUNT_COLUMNS}
    parsed = _add_optimizer_barrier(split_lines(lines).withColumns(typed_columns))
    return _add_optimizer_barrier(
        parsed.withColumns({"reject_reason": reject_reason, **amounts})
    )


def parse_for_loading(lines: DataFrame) -> DataFrame:
    """Parse lines, keeping the raw text only for rejected ones, which the quarantine table needs."""
    rejected_text = when(col("reject_reason").isNotNull(), col("line_text"))
    return parse_lines(lines).withColumn("line_text", rejected_text)


def drop_headers(lines: DataFrame) -> DataFrame:
    """Drop the first line of each file, which is treated as a header regardless of content."""
    return lines.filter(col("line_no") != 1)


def is_accepted() -> Column:
    """Return a predicate that is true for parsed lines that passed validation."""
    return col("reject_reason").isNull()


def filter_accepted(parsed: DataFrame) -> DataFrame:
    """Return the parsed lines that passed validation."""
    return parsed.filter(is_accepted())


def filter_rejected(parsed: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with their raw text and reject reason."""
    rejected = parsed.filter(col("reject_reason").isNotNull())
    return rebalance_for_write(
        rejected.select("file_name", "line_no", "line_text", "reject_reason")
    )


def assign_transaction_ids(parsed: DataFrame, last_id: int = 0) -> DataFrame:
    """Return the accepted lines with consecutive `transaction_id` values starting after `last_id`."""
    return number_in_file_order(
        filter_accepted(parsed), "transaction_id", after=last_id
    )
