"""Test rule-based PII spans against reference regexes, and the model on unseen sentences.

All addresses, numbers and keys in this module are synthetic.
"""

import hashlib
import re
from itertools import product

from ledgerlens.llm import queries
from ledgerlens.llm.pii import candidates, examples, model, redaction
from tests.llm.corpora import (
    EMPTY,
    LARGER,
    ODD,
    with_job_result,
    create_documents_df,
    parametrize_corpora,
)


def is_valid_card_number(digits: list[int]) -> bool:
    doubled = [sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]]
    return 13 <= len(digits) <= 19 and sum(doubled + digits[::-2]) % 10 == 0


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: is_valid_card_number(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


@parametrize_corpora(queries.personal_data, LARGER, ODD, EMPTY)
def test_rule_based_spans_match_reference_regexes_and_are_always_retained(outcome):
    assert list(outcome.by_id("spans")) == list(outcome.texts)
    for row in outcome.rows:
        text, expected_spans = outcome.texts[row["doc_id"]], []
        for kind, (pattern, is_valid) in PATTERNS.items():
            matches = [
                match for match in re.finditer(pattern, text) if is_valid(match[0])
            ]
            expected_spans += [
                f"{kind}:{match.start()}:{match.end()}" for match in matches
            ]
            assert row[f"n_{kind}"] == len(matches)
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert [
            span for span in row["spans"].split(",") if span in expected_spans
        ] == expected_spans
        assert not row["spans"] or re.search("[0-9]{2}|@", text)


MASKING_CASES = {
    "😀 Mail jo@example.com or 10.1.2.3 now": "😀 Mail [EMAIL] or [IP] now",
    "Reach me: jo.doe [at] example [dot] org, thanks": "Reach me: [EMAIL], thanks",
    "Ring (202) 555-0143 after six": "Ring [PHONE] after six",
    "Ring +1 (202) 555-0143 after six": "Ring [PHONE] after six",
    "My mobile is 2025550143.": "My mobile is [PHONE].",
    "SSN 000-12-3456 on file": "SSN [SSN] on file",
    "a mistyped 4111111111111112 was declined": "a mistyped [CARD] was declined",
    "Pay to DE00 1234 5678 0000 0000 01 today": "Pay to [IBAN] today",
    'api_key = "0123456789abcdef0123456789abcdef"': 'api_key = "[SECRET]"',
    "seen from 2001:db8:85a3::8a2e:70 twice": "seen from [IP] twice",
}
NON_PII_TEXTS = [
    "Order 2025550143 shipped on 2024-05-17 at 14:30:05.",
    "Your tracking number 4111111111111112 is on its way",
    "Fixed in commit 0123456789abcdef0123456789abcdef01234567.",
    "From 1990-2010 it grew to 1 250 000, says version 2.0.",
    "Look at example.com in 2024",
    "",
    None,
]


def redact_sentences(spark):
    docs_df = create_documents_df(spark, [*MASKING_CASES, *NON_PII_TEXTS])
    trained_model = model.train(examples.generate_synthetic_examples(spark))
    return redaction.redact(docs_df, redaction.find_spans(docs_df, trained_model))


@with_job_result(redact_sentences)
def test_masks_pii_based_on_format_and_context(outcome):
    assert list(outcome.by_id("text").values()) == [
        *MASKING_CASES.values(),
        *NON_PII_TEXTS,
    ]


def test_prefilter_does_not_drop_candidates(spark, monkeypatch):
    at_variants = (" at ", " AT ", "[at]", " (At) ", " @ ")
    dot_variants = (".", " dot ", " DOT ", "[dot]", " (dot) ")
    addresses = [
        f"email: jo.doe{at}example{dot}com"
        for at, dot in product(at_variants, dot_variants)
    ]
    texts = [
        *addresses,
        "host dead:beef::cafe",
        "FE::AB::C",
        "a:b:c:d:e:f:a:b",
        *MASKING_CASES,
    ]
    docs_df = create_documents_df(
        spark, [*texts, *NON_PII_TEXTS, "We met at noon. Note: bad"]
    )
    filtered_df = candidates.generate_candidates(docs_df)
    with monkeypatch.context() as patch:
        patch.setattr(candidates, "_WORTH_SEARCHING", "")
        unfiltered_df = candidates.generate_candidates(docs_df)
    actual = sorted(filtered_df.collect())
    assert actual == sorted(unfiltered_df.collect())
    assert {row.doc_id for row in actual} >= set(range(len(texts)))


def redact_overlaps(spark):
    spans = [(0, "card", 1, 5), (0, "card", 1, 5), (0, "ip", 2, 3), (0, "phone", 4, 7)]
    spans_df = spark.createDataFrame(
        spans, "doc_id long, kind string, start long, end long"
    )
    return redaction.redact(create_documents_df(spark, ["﻿123456﻿8é"]), spans_df)


@with_job_result(redact_overlaps)
def test_overlapping_spans_are_fully_redacted(outcome):
    assert outcome.by_id("text") == {0: "﻿[CARD][PHONE]﻿8é"}


def find_untrained(spark):
    untrained_model = model.train(examples.generate_synthetic_examples(spark, 0))
    return redaction.find_spans(
        create_documents_df(spark, ["a@example.com, 000-12-3456"]), untrained_model
    )


@with_job_result(find_untrained)
def test_untrained_model_finds_only_rule_based_spans(outcome):
    assert outcome.by_id("kind", "start", "end") == {0: ("email", 0, 13)}
