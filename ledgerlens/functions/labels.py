"""Predicates that classify a transfer by its `pattern_id` label."""

from __future__ import annotations

from enum import Enum

from pyspark.sql import Column
from pyspark.sql.functions import col

from ledgerlens.model import FIRST_PATTERN_ID, LAST_PATTERN_ID, NORMAL_PATTERN_ID


class IllicitRule(str, Enum):
    """The three definitions of "illicit" used by the standard reports, strictest first."""

    KNOWN = "known"
    NOT_NORMAL = "not_normal"
    LABELLED = "labelled"


def is_illicit(rule: IllicitRule | str = IllicitRule.KNOWN) -> Column:
    """Check whether a transfer is illicit. Unlabelled transfers return false, never null.

    `known` matches the eight laundering patterns, `not_normal` also matches unknown codes, and
    `labelled` matches any non-null label, including the normal one.
    """
    label = col("pattern_id")
    match IllicitRule(rule):
        case IllicitRule.KNOWN:
            return label.isNotNull() & label.between(FIRST_PATTERN_ID, LAST_PATTERN_ID)
        case IllicitRule.NOT_NORMAL:
            return label.isNotNull() & (label != NORMAL_PATTERN_ID)
        case IllicitRule.LABELLED:
            return label.isNotNull()


def is_flagged() -> Column:
    """Check whether a transfer has a laundering pattern or is not yet labelled."""
    return col("pattern_id").isNull() | is_illicit()
