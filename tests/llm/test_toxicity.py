"""Tests for the Levenshtein automaton, context weighting, and accuracy on held-out labels.

The insults in these texts are synthetic test data.
"""

import random
import zlib
from functools import cache

import pyarrow as pa
import pytest

from ledgerlens.llm import queries, toxicity
from ledgerlens.llm.abuse import AbuseScorer
from ledgerlens.llm.levenshtein import (
    NO_MATCH,
    STEM_MARKER,
    LexiconAutomaton,
    allowed_edits,
)
from tests.llm.corpora import (
    EMPTY,
    LARGER,
    ODD,
    with_job_result,
    create_documents_df,
    mutate_words,
    parametrize_corpora,
    random_words,
)


@cache
def edit_distance(a: str, b: str) -> int:
    if not a or not b:
        return len(a + b)
    substitution_cost = edit_distance(a[1:], b[1:]) + (a[0] != b[0])
    return min(
        substitution_cost, edit_distance(a[1:], b) + 1, edit_distance(a, b[1:]) + 1
    )


def test_automaton_matches_reference_edit_distance():
    rng = random.Random(1)
    words = ["".join(rng.choices("abé", k=rng.randrange(12))) for _ in range(1500)]
    terms = [word for word in words[:40] if word]

    def expected_distance(word: str) -> int:
        distances = {term: edit_distance(word, term) for term in terms}
        within_limit = [
            distance
            for term, distance in distances.items()
            if distance <= allowed_edits(term)
        ]
        return 0 if word.startswith("abéa") else min(within_limit, default=NO_MATCH)

    actual = (
        LexiconAutomaton([*terms, "abéa" + STEM_MARKER])
        .distances(pa.array(words))
        .tolist()
    )
    assert actual == [expected_distance(word) for word in words]
    assert set(actual) == {NO_MATCH, 0, 1, 2}


@pytest.mark.parametrize(
    ("text", "evidence"),
    [
        ("what an Idiot!", 1),
        ("what an 1d1ot", 1),
        ("what an idi0tt", 0.6),
        ("well,you idiot.", 2),
        ('the sign read "no idiot allowed" in red', 0.25),
        ('"Fine." Such an idiot', 1),
        ('she said "you idiot" twice', 0.1),
        ("you " + "wait " * 8 + "idiot", 1),
        ("an idiom", 0),
        ("", 0),
        (None, 0),
    ],
)
def test_evidence_is_weighted_by_spelling_and_context(text, evidence):
    scorer = AbuseScorer(["idiot"], ["idiom"], window=8)
    batch_evidence = scorer.evidence(pa.array(['you said "so', text, "you"]))
    assert batch_evidence.tolist() == pytest.approx([0, evidence, 0])
    assert scorer.evidence(pa.array([text], pa.string())).tolist() == pytest.approx(
        [evidence]
    )


# These misspellings are synthetic test data.
@pytest.mark.parametrize(
    "word", ["ydiot", "*diot", "!diot", "xidiot", "ztupid", "skum", "sc*m"]
)
def test_fuzzy_match_allows_edits_to_first_letter_and_short_terms(word):
    scorer = AbuseScorer(["idiot", "stupid", "scum"], ["sum"], window=8)
    assert scorer.evidence(
        pa.array([f"such {word}", "a sum"])
    ).tolist() == pytest.approx([0.6, 0])


@parametrize_corpora(queries.toxicity_scores, LARGER, ODD, EMPTY)
def test_every_document_gets_a_probability(outcome):
    results = outcome.by_id("held_out", "score", "predicted")
    assert list(results) == list(outcome.texts)
    for doc_id, (held_out, score, predicted) in results.items():
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= score <= 1 and predicted == (score >= 0.3)


@parametrize_corpora(queries.toxicity_scores, LARGER)
def test_held_out_precision_and_recall_with_300_labels(outcome):
    results = outcome.by_id("held_out", "predicted")
    held_out_rows = [
        row for row in outcome.table("labels") if results[row["doc_id"]][0]
    ]
    flagged_labels = [
        row["toxic"] for row in held_out_rows if results[row["doc_id"]][1]
    ]
    assert sum(flagged_labels) >= 0.9 * len(flagged_labels)
    assert sum(flagged_labels) >= 0.5 * sum(row["toxic"] for row in held_out_rows)


def learn_and_score(spark):
    rng = random.Random(2)
    clean = [random_words(rng, 30) + ["numbskill"] * (i < 5) for i in range(300)]
    abusive = [
        [*random_words(rng, 15), "numbskull", *random_words(rng, 15)] for _ in range(20)
    ]
    near_duplicates = [
        mutate_words(rng, abusive[0], 1) + ["a", "zebra", "ran"] for _ in range(20)
    ]
    docs_df = create_documents_df(
        spark, [" ".join(words) for words in clean + abusive + near_duplicates]
    )
    model = toxicity.train(
        docs_df, docs_df.selectExpr("doc_id", "int(doc_id >= 300) AS toxic")
    )
    test_texts = [
        "a numbskull",
        "you numskul numbskul",
        'he wrote "numbskull"',
        "numbskill",
        "a zebra",
    ]
    return model.score(create_documents_df(spark, test_texts))


@with_job_result(learn_and_score)
def test_learned_lexicon_flags_misspellings_but_not_quotes_lookalikes_or_cooccurring_words(
    outcome,
):
    flags = [score >= 0.3 for score in outcome.by_id("score").values()]
    assert flags == [True, True, False, False, False]
