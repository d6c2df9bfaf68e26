"""Parse pattern files, which list the transfers of known laundering attempts, and label transfers.

An attempt is a block of transfer lines between a begin marker, which names its pattern, and an
end marker. An unterminated block ends at the next begin marker or at the end of the file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    lit,
    regexp_extract,
    substr,
    when,
)

from ledgerlens.functions.draws import DEFAULT_SEED, draw
from ledgerlens.model import NORMAL_PATTERN_ID, PATTERN_IDS, TRANSFER_VALUE_COLUMNS
from ledgerlens.operators.ingest.lines import filter_accepted, assign_transaction_ids
from ledgerlens.plans.frames import explode_structs, make_struct
from ledgerlens.plans.running import line_order, with_running_aggregates
from ledgerlens.plans.scratch import materialize
from ledgerlens.plans.skew import skew_aware_join

# Prefixes of the lines that begin and end a block.
BLOCK_BEGIN_MARKER = "BEGIN LAUNDERING ATTEMPT - "
BLOCK_END_MARKER = "END LAUNDERING ATTEMPT"


def extract_block_members(
    parsed: DataFrame,
    begin_marker: str = BLOCK_BEGIN_MARKER,
    end_marker: str = BLOCK_END_MARKER,
) -> DataFrame:
    """Extract the valid transfer lines inside blocks of a known pattern from `parse_lines` output."""
    text = col("line_text")
    text_after_marker = substr(text, lit(len(begin_marker) + 1))
    pattern_name = when(
        text.startswith(begin_marker), regexp_extract(text_after_marker, "^[A-Z-]*", 0)
    )
    marker = when(
        text.startswith(begin_marker) | text.startswith(end_marker),
        make_struct(line_no="line_no", name=pattern_name),
    )
    pattern_id_cases = [
        when(col("marker.name") == name, pattern_id)
        for name, pattern_id in PATTERN_IDS.items()
    ]
    return (
        filter_accepted(
            with_running_aggregates(
                parsed, ["file_name"], line_order(), marker=(F.max, marker)
            )
        )
        .select(
            "file_name",
            "line_no",
            col("marker.line_no").alias("begin_line_no"),
            coalesce(*pattern_id_cases).cast("bigint").alias("pattern_id"),
            col("marker.name").alias("pattern_name"),
            *TRANSFER_VALUE_COLUMNS,
        )
        .filter(col("pattern_id").isNotNull())
    )


def link_transfers(
    transfers: DataFrame, members: DataFrame, key: Sequence[str] = ("transaction_id",)
) -> DataFrame:
    """Join transfers to pattern members on all ten value columns, returning `key` and `pattern_id`."""
    distinct_members = materialize(
        members.select(*TRANSFER_VALUE_COLUMNS, "pattern_id").distinct()
    )
    matched = skew_aware_join(
        transfers.select(*key, *TRANSFER_VALUE_COLUMNS),
        distinct_members,
        TRANSFER_VALUE_COLUMNS,
    )
    return matched.select(*key, "pattern_id")


def link_lines(parsed: DataFrame, members: DataFrame) -> DataFrame:
    """Apply `link_transfers` to lines not yet loaded, using the IDs a new ledger would assign."""
    line_key = ["file_name", "line_no"]
    ids = assign_transaction_ids(parsed.select(*line_key, "reject_reason"))
    links = link_transfers(filter_accepted(parsed), members, key=line_key)
    return ids.join(materialize(links), line_key).select("transaction_id", "pattern_id")


def label_from_members(transfers: DataFrame, members: DataFrame) -> DataFrame:
    """Label each transfer with the lowest `pattern_id` among its matching members.

    An unmatched transfer is labelled normal, unless `is_laundering` is set, in which case its
    label stays null.
    """
    min_pattern_ids = members.groupBy(*TRANSFER_VALUE_COLUMNS).agg(
        F.min("pattern_id").alias("pattern_id")
    )
    default_pattern_id = when(~col("is_laundering"), NORMAL_PATTERN_ID)
    joined = skew_aware_join(
        transfers, materialize(min_pattern_ids), TRANSFER_VALUE_COLUMNS, "left"
    )
    return joined.withColumn("pattern_id", coalesce("pattern_id", default_pattern_id))


def label_at_random(transfers: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Assign each transfer a placeholder label, sampled uniformly from the laundering patterns."""
    return transfers.select(
        "*", draw("pattern_id", "transaction_id", PATTERN_IDS.values(), seed)
    )


def build_attempt_profiles(members: DataFrame, transfers: DataFrame) -> DataFrame:
    """Summarise each attempt's size, time range and number of members found in `transfers`."""
    member_values = materialize(members.select(*TRANSFER_VALUE_COLUMNS).distinct())
    transfer_values = transfers.select(*TRANSFER_VALUE_COLUMNS)
    matched = skew_aware_join(
        transfer_values, member_values, TRANSFER_VALUE_COLUMNS, "left_semi"
    ).distinct()
    confirmed = materialize(matched.withColumn("is_confirmed", lit(True)))
    legs = [
        make_struct(
            is_sent=lit(side == "source"),
            account=f"{side}_account",
            bank=f"{side}_bank",
        )
        for side in ("source", "dest")
    ]
    return (
        skew_aware_join(members, confirmed, TRANSFER_VALUE_COLUMNS, "left")
        .select("*", explode_structs(*legs))
        .groupBy("file_name", "begin_line_no", "pattern_name")
        .agg(
            count_if("is_sent").alias("member_count"),
            count_if(col("is_sent") & col("is_confirmed")).alias("matched_count"),
            count_distinct("account").alias("account_count"),
            count_distinct("bank").alias("bank_count"),
            F.min("txn_time").alias("first_time"),
            F.max("txn_time").alias("last_time"),
        )
    )
