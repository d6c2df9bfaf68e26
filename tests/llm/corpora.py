"""Small test corpora. All texts, addresses and numbers in them are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

SUPPLIED = "supplied"
LARGER = "larger"
ODD = "odd"
EMPTY = "empty"

_NUMBER, _TEXT = pa.int64(), pa.string()
_COLUMNS = {
    "documents": dict(
        doc_id=_NUMBER, text=_TEXT, lang=_TEXT, source=_TEXT, n_chars=_NUMBER
    ),
    "labels": dict(doc_id=_NUMBER, quality=pa.int32(), toxic=pa.int32()),
    "benchmark": dict(item_id=_NUMBER, text=_TEXT),
}
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that the operators also use for their own columns.
_CONFLICTING_COLUMNS = """score start end rank count kept spans size token words ids position offset stratum
    key step fingerprint group component_id kind value found n_words n_removed is_toxic""".split()


def ascii_lower(text: str) -> str:
    return text.translate(_ASCII_LOWERCASE_TABLE)


def split_words(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def random_words(rng: random.Random, count: int) -> list[str]:
    """Generate random words with a long-tailed frequency distribution."""
    syllables = "ka lo mi nu pe ra sö té vi 語 zu ba Do fi gu he".split()
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def mutate_words(rng: random.Random, words: list[str], num_edits: int) -> list[str]:
    edit_positions = set(rng.sample(range(len(words)), num_edits))
    return [
        random_words(rng, 1)[0] + "x" if i in edit_positions else word
        for i, word in enumerate(words)
    ]


def generate_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate nulls, blanks, repeated rows and ids, (near-)duplicates, shared passages and long texts."""
    rng = random.Random(7)

    def random_text(num_words: int) -> str:
        return " ".join(random_words(rng, num_words))

    passage = random_text(70)
    question = random_text(14)
    doc_words = random_words(rng, 220)
    line_words = random_words(rng, 20)
    texts = [
        None,
        "",
        " \t\n",
        "\n\n",
        "one",
        "Two Words",
        "two  words",
        "\x00 ÄÖ İ 😀 x\x85y",
    ]
    texts += [
        "a" * 3000,
        "ab" * 99,
        "tick tock " * 300,
        "same line\r\n\nsame line\r\nline same",
    ]
    texts += [passage] * 30 + [
        f"{random_text(n)} {passage[n:]}\n{random_text(n % 7)}"
        for n in range(0, 400, 23)
    ]
    texts += [" ".join(mutate_words(rng, doc_words, n % 4)) for n in range(40)]
    texts += [
        f"{' '.join(mutate_words(rng, line_words, n % 5))}\n{random_text(55)}"
        for n in range(70)
    ]
    texts += [
        f"{random_text(5)} {question.upper()}!",
        question.replace(" ", ", "),
        question[:40],
        "x-ray",
    ]
    texts += [
        "\n".join(random_text(100) for _ in range(300)) + passage,
        "<|endoftext|> it's 1.5,ok. J̌",
    ]
    texts += [
        "😀 a.b@example.com_c@example.org, x@y and 10.0.0.1.2.3.4.5 256.1.1.1 0001.2.3.4",
        "4111 1111 1111 1111 or 4111-1111-1111-1112, 1 4111111111111111; +1 (202) 555-0143 +12 3",
        "7 " * 20_000 + "w" * 20_000 + " u@" + "v." * 5_000 + "org",
    ]
    documents = [
        (
            3 * index - 6,
            text,
            rng.choice(["en", "en", "en", None]),
            None,
            len(text or ""),
        )
        for index, text in enumerate(texts)
    ]
    documents += [
        documents[20],
        (9, "a", "en", "web", 1),
        (None, passage, None, None, None),
    ]
    documents += [(2**62, random_text(80), "de", "web", None)]
    labels = [(row[0], 1, 0) for row in documents] + [
        (0, None, None),
        (3, 0, 1),
        (-99, 1, 1),
    ]
    benchmark = [
        (10, question),
        (9, question),
        (9, question),
        (2, "X ray"),
        (3, None),
        (4, "?!"),
    ]
    benchmark += [(None, "tock tick"), (5, "ONE")]
    return {"documents": documents, "labels": labels, "benchmark": benchmark}


def write_corpus(folder: Path, **tables: list[tuple]) -> str:
    """Write every corpus table to `folder` as Parquet; omitted tables are written empty."""
    for name, columns in _COLUMNS.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)), folder / f"{name}.parquet"
        )
    return str(folder)


def create_documents_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create documents with ids from 0, plus extra columns whose names collide with the operators'."""
    ids = pa.array(range(len(texts)), _NUMBER)
    table = pa.table({"doc_id": ids, "text": pa.array(texts, _TEXT)})
    conflicting_exprs = (f"'other' AS `{name}`" for name in _CONFLICTING_COLUMNS)
    return spark.createDataFrame(table).coalesce(2).selectExpr(*conflicting_exprs, "*")


class JobResult:
    """The collected result of a job, with access to the corpus it ran on."""

    def __init__(self, job: Callable, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self.rows: list[dict] = job(spark, folder).toArrow().to_pylist()

    def table(self, name: str) -> list[dict]:
        return pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()

    @cached_property
    def texts(self) -> dict[int, str]:
        """The canonical text for each document id, sorted by id."""
        rows_with_id = [
            row for row in self.table("documents") if row["doc_id"] is not None
        ]
        return dict(sorted((row["doc_id"], row["text"] or "") for row in rows_with_id))

    def by_id(self, *columns: str) -> dict:
        """Map each document id to the value of one column, or to a tuple of several."""
        rows_by_id = {
            row["doc_id"]: tuple(row[name] for name in columns) for row in self.rows
        }
        assert len(rows_by_id) == len(self.rows)
        return {
            doc_id: row if len(columns) > 1 else row[0]
            for doc_id, row in sorted(rows_by_id.items())
        }

    def sql(self, statement: str, **tables: pa.Table) -> list[tuple]:
        connection = duckdb.connect(config={"threads": 2})
        ids = pa.array(self.texts, _NUMBER)
        texts = pa.array(self.texts.values(), _TEXT)
        tables["documents"] = pa.table({"doc_id": ids, "text": texts})
        for name, table in tables.items():
            connection.register(name, table)
        connection.read_parquet(f"{self.folder}/benchmark.parquet").create_view(
            "benchmark"
        )
        return connection.sql(statement).fetchall()


def parametrize_corpora(job: Callable, *corpora: str):
    """Parametrize a test over corpora, passing the job's result on each as `outcome`."""
    cases = [(job, name) for name in corpora]
    return pytest.mark.parametrize("outcome", cases, ids=corpora, indirect=True)


def with_job_result(job: Callable[[SparkSession], DataFrame]):
    """Parametrize a test with the `outcome` of a job that builds its own input."""
    return parametrize_corpora(lambda spark, folder: job(spark), EMPTY)
