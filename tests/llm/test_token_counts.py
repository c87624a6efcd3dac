from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from staymart.llm.token_counts import PieceCounter, count_tokens
from staymart.llm.vocabularies import read_word_pieces, tokenizer_file
from tests.llm.corpora import collect_and_verify, make_corpus, make_edge_case_rows

STRINGS = st.text("abc", min_size=1, max_size=4)


def count_greedy_tokens(word, pieces, prefix=""):
    if not word:
        return 0
    end = next(
        (n for n in range(len(word), 0, -1) if prefix + word[:n] in pieces), None
    )
    remaining_count = count_greedy_tokens(word[end:], pieces, "##") if end else None
    return None if remaining_count is None else remaining_count + 1


@settings(max_examples=300, deadline=None, database=None)
@given(
    openers=st.sets(STRINGS, max_size=12),
    followers=st.sets(STRINGS, max_size=12),
    words=st.lists(st.text("abc", max_size=10), min_size=8),
)
def test_automaton_matches_greedy_tokenization(openers, followers, words):
    pieces = openers | {f"##{piece}" for piece in followers}
    counter = PieceCounter(pieces)
    assert [counter.count(word) for word in words] == [
        count_greedy_tokens(w, pieces) for w in words
    ]


def test_failure_link_can_pop_multiple_pieces():
    counter = PieceCounter(["a", "abcdx", "##b", "##c", "##cdy", "##dz"])
    assert [counter.count(word) for word in ("abcdz", "abcdx", "abcd", "z")] == [
        4,
        1,
        None,
        None,
    ]


def test_counts_match_wordpiece_tokenizer_on_edge_case_rows(spark):
    pieces = read_word_pieces(tokenizer_file("piece_bpe_32k.model"))
    vocab = {piece: n for n, piece in enumerate(dict.fromkeys(["[UNK]", *pieces]))}
    reference_tokenizer = Tokenizer(
        models.WordPiece(vocab, max_input_chars_per_word=10**6)
    )
    reference_tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()

    rows = [
        *make_edge_case_rows(),
        (1, "Don't «quote» me—a\x1cb $5 \U00013000x " + "long" * 100),
    ]
    for row in collect_and_verify(
        count_tokens(make_corpus(spark, rows, "n_tokens"), pieces), rows
    ):
        expected = reference_tokenizer.encode(row.text or "")
        assert row.n_words == len(set(expected.word_ids))
        assert (row.n_tokens, row.n_unknown) == (
            len(expected.ids),
            expected.ids.count(0),
        )


def test_reads_vocabulary_from_text_and_tokenizer_files(tmp_path):
    (tmp_path / "vocab.txt").write_text("un\n##able\n")
    Tokenizer(models.WordPiece({"un": 0, "##able": 1})).save(
        str(tmp_path / "vocab.json")
    )
    assert read_word_pieces(tmp_path / "vocab.txt") == ["un", "##able"]
    assert read_word_pieces(tmp_path / "vocab.json") == ["un", "##able"]


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(make_corpus(spark, []), ["a"]).collect() == []
