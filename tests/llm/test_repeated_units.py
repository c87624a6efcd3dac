import random
import re

from staymart.llm import repeated_units
from staymart.llm.repeated_units import UnitSettings, remove_repeated_units
from tests.llm.corpora import (
    collect_and_verify,
    make_corpus,
    make_edge_case_rows,
    generate_text,
    words,
)

WHOLE_LINES = UnitSettings(split_sentences=False, min_words=1)


def run_unit_dedup(spark, rows, *settings):
    result = remove_repeated_units(
        make_corpus(spark, rows, "removed", "digest"), *settings
    )
    return {row.doc_id: row for row in collect_and_verify(result, rows)}


def test_line_dedup_matches_brute_force_on_skewed_data(spark):
    rng = random.Random(7)
    pool = (
        [generate_text(rng, rng.randint(1, 9)) for _ in range(150)]
        + ["Subscribe now!"] * 70
        + ["}"] * 9
    )
    formatters = (str, str.title, "  {} ".format, lambda line: line.replace(" ", ",  "))
    lines = [
        [rng.choice(formatters)(line) for line in rng.choices(pool, k=6)]
        for _ in range(100)
    ]
    rows = list(enumerate("\n".join(text) for text in lines))
    actual = run_unit_dedup(spark, rng.sample(rows, len(rows)), WHOLE_LINES)
    seen = set()

    for doc_id, text in rows:
        expected = ""
        for line in text.splitlines(keepends=True):
            unit = tuple(re.findall(r"\w+", line.lower()))
            expected += "" if unit and unit in seen else line
            seen.add(unit)
        removed_offsets = {n for span in actual[doc_id].removed for n in range(*span)}
        assert (
            actual[doc_id].text
            == expected
            == "".join(c for n, c in enumerate(text) if n not in removed_offsets)
        )


def test_splits_paragraphs_on_blank_lines(spark):
    rows = [(1, "a b\nc\n\nd"), (2, "a b\n\nA\nB c\n \ne")]
    actual = run_unit_dedup(
        spark, rows, UnitSettings("paragraph", split_sentences=False, min_words=1)
    )
    assert [actual[1].text, actual[2].text] == ["a b\nc\n\nd", "a b\n\ne"]


def test_removes_trailing_blank_lines_with_duplicate_line(spark):
    actual = run_unit_dedup(spark, [(1, "a\n\nb\n\na\n\nc\n\n")], WHOLE_LINES)
    assert (actual[1].text, list(map(tuple, actual[1].removed))) == (
        "a\n\nb\n\nc\n\n",
        [(6, 9)],
    )


def test_removes_inline_duplicate_passages_and_keeps_stock_phrases(spark):
    rng = random.Random(8)
    passage = generate_text(rng, 64)
    stock_phrase = "Thank you for reading this far."
    unique_texts = [generate_text(rng, 20) for _ in range(6)]
    rows = [
        (None, passage),
        (1, f"{unique_texts[0]}\n{passage}\n{unique_texts[1]}\n{stock_phrase}"),
        (2, f"{unique_texts[2]} {passage} {unique_texts[3]}"),
        (3, passage.replace(". ", ".\n") + f"\n{unique_texts[4]}"),
        (4, f"{unique_texts[5]}\n{stock_phrase}"),
    ]
    actual = run_unit_dedup(spark, rows)
    assert [actual[1].text, actual[4].text] == [rows[1][1], rows[4][1]]
    assert actual[2].text == f"{unique_texts[2]} {unique_texts[3]}"
    assert [actual[3].text, actual[None].text] == [unique_texts[4], ""]


def test_removes_mid_sentence_duplicates_at_exact_word_boundaries(spark):
    rng, rows, expected = random.Random(9), [], {}
    for n, sentence_ends in enumerate([(), (30,), (18, 36), (2, 32)] * 10):
        indexed_words = enumerate(words(rng, 51 + n // 4))
        passage = " ".join(
            word + "." * (position in sentence_ends) for position, word in indexed_words
        )
        for doc_id in (n, 100 + n):
            prefix = f"{generate_text(rng, 11)} a{doc_id}"
            suffix = f"z{doc_id} {generate_text(rng, 11)}"
            rows.append((doc_id, f"{prefix} {passage} {suffix}"))
            expected[doc_id] = rows[-1][1] if doc_id == n else f"{prefix} {suffix}"
    actual = run_unit_dedup(spark, rng.sample(rows, len(rows)))
    assert {doc_id: row.text for doc_id, row in actual.items()} == expected


def test_compares_each_window_once_across_multiple_passes(spark, monkeypatch):
    window_counts = []
    original_pieces = repeated_units._pieces

    def pieces_spy(texts, segmenter, *args):
        pieces_df = original_pieces(texts, segmenter, *args)
        if segmenter.func is repeated_units._segment_windows:
            window_counts.append(pieces_df.count())
        return pieces_df

    monkeypatch.setattr(repeated_units, "_pieces", pieces_spy)
    texts = [" ".join(f"w{n}x{position}" for position in range(119)) for n in range(20)]
    actual = run_unit_dedup(spark, list(enumerate(texts * 2)))
    assert [actual[n].text for n in range(40)] == texts + [""] * 20
    assert sum(window_counts) == 40 * 100 and max(window_counts) < 0.65 * sum(
        window_counts
    )


def test_collapses_repeated_phrase_to_one_occurrence(spark):
    actual = run_unit_dedup(spark, [(n, f"a{n} b{n} " * 30) for n in range(40)])
    assert [actual[n].text for n in range(40)] == [f"a{n} b{n} " for n in range(40)]


def test_deduplicates_short_lines_shared_by_several_documents(spark):
    rng = random.Random(10)
    bodies = {
        n: f"{generate_text(rng, 30)}\n" + "See below\n" * 2 * (n in (5, 50))
        for n in range(60)
    }
    rows = [
        (n, bodies[n] + "Subscribe now!\n" + "Back to top" * (n % 25 == 0))
        for n in bodies
    ]
    actual = run_unit_dedup(spark, [*rows, rows[5]])
    assert {doc_id: row.text for doc_id, row in actual.items()} == bodies | {
        0: rows[0][1]
    }


def test_edge_case_rows_without_duplicates_are_unchanged(spark):
    rows = make_edge_case_rows()
    result = collect_and_verify(
        remove_repeated_units(make_corpus(spark, rows).repartition(3)), rows
    )
    assert sorted(str(row.text) for row in result) == sorted(
        str(text) for _, text in rows
    )


def test_result_survives_shuffle_output_loss(spark):
    rows = [(n, f"Line {n}\nLine {n // 2}") for n in range(50)]
    result = remove_repeated_units(make_corpus(spark, rows).repartition(3), WHOLE_LINES)
    before = sorted(result.collect())
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(result.collect()) == before
    assert [row.text for row in before] == [f"Line {n}\n" for n in range(50)]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_units(make_corpus(spark, [])).collect() == []
