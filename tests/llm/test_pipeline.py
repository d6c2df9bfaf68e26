"""Test the pipeline on a corpus with one injected case per stage. All texts are synthetic."""

import random
from pathlib import Path

import corpus_pipeline
from ledgerlens.llm.corpus import read_table, store
from ledgerlens.plans.frames import union_all
from tests.llm.corpora import (
    EMPTY,
    ODD,
    parametrize_corpora,
    random_words,
    write_corpus,
)

_RNG = random.Random(5)
CLEAN_TEXTS = [" ".join(random_words(_RNG, 40)) for _ in range(150)]
ABUSIVE_TEXTS = [
    " numbskull ".join(" ".join(random_words(_RNG, 9)) for _ in range(3))
    for _ in range(30)
]
QUESTION, OWN_LINE = (" ".join(random_words(_RNG, 20)) for _ in range(2))
INJECTED_DOCUMENTS = {
    200: CLEAN_TEXTS[0],
    201: f"{CLEAN_TEXTS[1]} indeed\n{OWN_LINE}",
    202: CLEAN_TEXTS[2].replace(" ", "\n", 20).replace("\n", " ", 19),
    203: f"As they say: {QUESTION}",
    204: None,
}


def every_stage(spark, folder):
    texts = {**dict(enumerate(CLEAN_TEXTS + ABUSIVE_TEXTS)), **INJECTED_DOCUMENTS}
    corpus_dir = Path(folder, "planted")
    corpus_dir.mkdir()
    folder = write_corpus(
        corpus_dir,
        documents=[
            (doc_id, text, "en", None, len(text or ""))
            for doc_id, text in texts.items()
        ],
        labels=[(doc_id, 1, int(doc_id >= 150)) for doc_id in range(175)],
        benchmark=[(1, QUESTION)],
    )
    docs_df = read_table(spark, folder, "documents")
    stage_dfs = []
    expected_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == expected_dtypes
        dirty_df = docs_df.union(docs_df).selectExpr(
            "*", "1 AS score", "2 AS n_removed", "3 AS ids"
        )
        docs_df = store(stage(spark, dirty_df, folder)).rows
        stage_dfs.append(docs_df.selectExpr("*", f"'{name}' AS stage"))
    return union_all(stage_dfs)


@parametrize_corpora(every_stage, EMPTY)
def test_each_stage_removes_only_its_injected_case(outcome):
    docs_by_stage = {name: {} for name, _ in corpus_pipeline.STAGES}
    for row in outcome.rows:
        docs_by_stage[row["stage"]][row["doc_id"]] = row["text"], row["n_chars"]
    remaining_injected_ids = [
        {200, 201, 202, 203},
        {201, 202, 203},
        {201, 203},
        {201},
        {201},
    ]
    assert [set(docs) for docs in docs_by_stage.values()] == [
        {*range(150), *ids, 204} for ids in remaining_injected_ids
    ]
    assert docs_by_stage["decontamination"][201] == (OWN_LINE, len(OWN_LINE))


@parametrize_corpora(corpus_pipeline.run, ODD, EMPTY)
def test_full_pipeline_packs_each_retained_text_once(outcome):
    texts = [outcome.texts[row["doc_id"]] for row in outcome.rows if row["start"] == 0]
    assert len(set(texts)) == len(texts) >= len(outcome.texts) // 3
    assert all(len(row["ids"]) == 4 * row["length"] for row in outcome.rows)
