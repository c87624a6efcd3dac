"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, Row

SYLLABLES = "ka lo mi ren tu sha vé dor pli an ße or".split()
DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def words(rng: random.Random, num_words: int) -> list[str]:
    """Generate random words of two to four syllables."""
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    ]


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate random text with eight words per sentence."""
    return " ".join(
        word + "." * (i % 8 == 7) for i, word in enumerate(words(rng, num_words))
    )


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Replace `num_edits` randomly chosen words in the text."""
    tokens = text.split(" ")
    for index, word in zip(
        rng.sample(range(len(tokens)), num_edits), words(rng, num_edits)
    ):
        tokens[index] = word
    return " ".join(tokens)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Build rows covering null, blank and very long texts, null IDs, and duplicate IDs and rows."""
    rng = random.Random(99)
    duplicate_text = generate_text(rng, 90)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n"),
        (9004, "one"),
        (9005, "\0 \U0001f600 İstanbul 漢字 é\r\n"),
        (9006, generate_text(rng, 30_000)),
        (9007, duplicate_text),
        (9007, duplicate_text),
        (9008, generate_text(rng, 60)),
        (9008, generate_text(rng, 61)),
        (None, generate_text(rng, 70)),
        (None, None),
    ]


def make_corpus(spark, rows, *conflicting_columns: str) -> DataFrame:
    """Build a corpus from (ID, text) rows, adding `note` and columns an operator also uses."""
    docs = spark.createDataFrame(list(rows), "doc_id bigint, text string")
    extra_columns = ("note", "doc", "text_hash", "start", *conflicting_columns)
    return docs.selectExpr("*", *(f"'mine' as {name}" for name in extra_columns))


def collect_and_verify(result: DataFrame, input_rows) -> list[Row]:
    """Collect the result and assert that all input rows and passthrough columns are preserved."""
    output_rows = result.collect()
    assert sorted(map(str, (r.doc_id for r in output_rows))) == sorted(
        str(row[0]) for row in input_rows
    )
    assert len(set(result.columns)) == len(result.columns)
    assert all(
        (r.note, r.doc, r.text_hash, r.start) == ("mine",) * 4 for r in output_rows
    )
    return output_rows


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
