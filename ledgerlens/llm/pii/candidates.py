"""High-recall generation of candidate PII spans, and feature extraction for those spans."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    forall,
    left,
    length,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    when,
)

from ledgerlens.llm.corpus import let

PII_KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "secret")

_CONTEXT_CHARS = 32


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _has_valid_octets(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("double") <= 255)


def _is_card_number(value: Column) -> Column:
    """Check that the value has 13 to 19 digits and passes the Luhn check."""

    def luhn_term(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (index % 2 + 1)
        return when(product > 9, product - 9).otherwise(product)

    terms = transform(split(reverse(_extract_digits(value)), ""), luhn_term)
    passes_luhn = aggregate(terms, lit(0), lambda total, term: total + term) % 10 == 0
    return when(length(_extract_digits(value)).between(13, 19), passes_luhn).otherwise(
        False
    )


class CandidateGenerator(NamedTuple):
    """A regex for one kind of PII. Matches accepted by `is_certain` bypass the model."""

    kind: str
    pattern: str
    is_certain: Callable[[Column], Column] = lambda value: lit(False)


# Lookbehinds and possessive quantifiers keep matching at linear time and constant stack depth.
_AT_PATTERN = r"(?: ?[\[(]at[\])] ?| at | @ )"
_DOT_PATTERN = r"(?: ?[\[(]dot[\])] ?| dot )"
GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    CandidateGenerator(
        "ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _has_valid_octets
    ),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    CandidateGenerator(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(9, 15),
    ),
    CandidateGenerator(
        "email",
        rf"(?i)(?<![\w.+-])[\w.+-]++{_AT_PATTERN}[\w-]++(?:(?:{_DOT_PATTERN}|\.)[\w-]++)++",
    ),
    CandidateGenerator(
        "ip", r"(?<![\w:])\p{XDigit}{1,4}(?::{1,2}\p{XDigit}{1,4}){2,7}+(?![\w:])"
    ),
    CandidateGenerator(
        "card", r"(?<!\w)(?:\d{13,19}|\d{4}(?:[ .-]\d{4,6}){2,3})(?!\w)"
    ),
    CandidateGenerator(
        "phone",
        r"(?<![\w+])(?:\(\d{2,5}\) ?|\d{2,5}[ ./-]?)\d{2,8}(?:[ .-]\d{2,4}){0,3}\b",
    ),
    CandidateGenerator("ssn", r"(?<![\w-])\d{3}[ -]?\d{2}[ -]?\d{4}(?![\w-])"),
    CandidateGenerator(
        "iban", r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?\d{1,3})?(?!\w)"
    ),
    CandidateGenerator("secret", r"(?<![\w+-])(?=[A-Za-z_+-]*+\d)[\w+-]{20,}+"),
)

# Prefilter: every generator match contains a digit, an at sign, "at" in brackets or before a dotted
# name, or a hex group between colons. Adding a generator may require extending this pattern.
_WORTH_SEARCHING = rf"[0-9@]|(?i:[\[(]at[\])]| at [\w-]++(?:{_DOT_PATTERN}|\.)[\w-])|:\p{{XDigit}}{{1,4}}:"

# Keywords that typically precede each kind of PII, or non-PII numbers and codes ("harmless").
CONTEXT_KEYWORDS = {
    "email": ("email", "mail", "contact", "write to"),
    "ip": ("ip", "host", "server", "login from"),
    "card": ("card", "visa", "mastercard", "karte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "ssn": ("ssn", "social security", "tax id"),
    "iban": ("iban", "account", "konto", "compte", "cuenta"),
    "secret": ("token", "key", "secret", "password", "bearer"),
    "harmless": (
        *(
            "order",
            "invoice",
            "isbn",
            "tracking",
            "serial",
            "sku",
            "part",
            "ref",
            "total",
        ),
        *("version", "build", "commit", "sha", "checksum", "uuid", "timestamp", "date"),
    ),
}


def generate_candidates(docs: DataFrame) -> DataFrame:
    """Return one row per generator match, with `kind`, `start`, `end`, `is_certain` and `features`.

    Offsets are in code points and `end` is exclusive. They are computed as a running sum of match
    and gap lengths, which takes linear time in the length of the text.
    """
    text = col("text")

    def find_matches(pattern: str) -> Column:
        def with_context(values: Column) -> Column:
            def build_structs(gaps: Column) -> Column:
                return transform(
                    values,
                    lambda value, i: _build_match_struct(value, gaps[i], gaps[i + 1]),
                )

            return when(size(values) > 0, let(split(text, pattern), build_structs))

        return let(regexp_extract_all(text, lit(pattern), 0), with_context)

    matches_by_generator = array(
        *(find_matches(generator.pattern) for generator in GENERATORS)
    )
    value = col("value")
    generator_index = col("generator")
    match_window = Window.partitionBy("doc_id", "generator").orderBy("place")
    checks = [
        when(generator_index == i, generator.is_certain(value))
        for i, generator in enumerate(GENERATORS)
    ]
    return (
        docs.filter(text.rlike(_WORTH_SEARCHING))
        .select(
            "doc_id", posexplode(matches_by_generator).alias("generator", "matches")
        )
        .select("doc_id", "generator", posexplode("matches").alias("place", "match"))
        .select("doc_id", "generator", "place", "match.*")
        .withColumn("end", F.sum(col("gap") + length(value)).over(match_window))
        .select(
            "doc_id",
            lit([generator.kind for generator in GENERATORS])[generator_index].alias(
                "kind"
            ),
            (col("end") - length(value)).alias("start"),
            "end",
            coalesce(*checks, lit(False)).alias("is_certain"),
            array(*(feature.cast("double") for feature in _build_features())).alias(
                "features"
            ),
        )
    )


def _build_match_struct(value: Column, before: Column, after: Column) -> Column:
    return struct(
        value.alias("value"),
        length(before).alias("gap"),
        right(before, lit(_CONTEXT_CHARS)).alias("before"),
        left(after, lit(_CONTEXT_CHARS)).alias("after"),
    )


def _build_features() -> list[Column]:
    """Build the model features: one-hot generator index, value format and surrounding context."""
    value = col("value")
    before = col("before")
    after = col("after")

    def has_keyword(kind: str) -> Column:
        return before.rlike(
            rf"(?iu)(?<!\p{{L}})(?:{'|'.join(CONTEXT_KEYWORDS[kind])})(?!\p{{L}})"
        )

    def count_matches(pattern: str) -> Column:
        return regexp_count(value, lit(pattern))

    has_kind_keyword = array(
        *(has_keyword(generator.kind) for generator in GENERATORS)
    )[col("generator")]
    return [
        *(col("generator") == i for i in range(len(GENERATORS))),
        length(value),
        *map(
            count_matches,
            ("[0-9]", "[A-Z]", "[g-z]", "[0-9]+", "-", r"\.", " ", ":", "[()]"),
        ),
        value.rlike("^0"),
        value.rlike(r"(?:^|\D)(?:19|20)\d\d(?:\D|$)"),
        value.rlike(r"^\(?\d{3}\D{1,2}\d{3}\D\d{4}$"),
        value.rlike(r"(?i)[\[(]at|\Wdot\W"),
        _is_card_number(value),
        has_kind_keyword,
        has_keyword("harmless"),
        before.rlike("[=:] ?[\"']?$"),
        before.rlike(r"(?:^|\d)[.,/:-]$|[$€£#/]$")
        | after.rlike(r"^[.,/:-]\d|^ ?(?:€|EUR|USD)"),
    ]
