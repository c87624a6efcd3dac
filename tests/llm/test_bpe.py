import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from staymart.llm import bpe
from staymart.llm.vocabularies import tokenizer_file
from tests.llm.corpora import (
    collect_and_verify,
    make_corpus,
    make_edge_case_rows,
    get_physical_plan,
)

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    "\x1c",
    "'s",
    "'ll",
    "'",
    "a",
    "aaaa",
    "the",
    "É",
    "42",
]
FRAGMENTS += [
    ".",
    "!!",
    "<|endoftext|>",
    "<|end",
    "漢",
    "\U0001f600",
    "꟎",
    "\0",
    "@",
    "[",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=25).map(
    "".join
)


@pytest.fixture(scope="module")
def codec():
    return bpe.BytePairCodec(tokenizer_file("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(tokenizer_file("byte_bpe_50k.json")))


@settings(max_examples=200, deadline=None, database=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=5))
def test_encode_matches_reference_tokenizer_and_round_trips(codec, library, texts):
    ids = codec.encode(pa.array([text.encode() for text in texts], pa.binary()))
    assert ids.to_pylist() == [
        library.encode(t, add_special_tokens=False).ids for t in texts
    ]
    assert codec.decode(ids).to_pylist() == texts


@settings(max_examples=100, deadline=None, database=None)
@given(ids=st.lists(st.integers(0, 300) | st.integers(0, 50_300), max_size=12))
def test_decode_matches_reference_tokenizer_for_arbitrary_ids(codec, library, ids):
    decoded = codec.decode(pa.array([ids], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids, skip_special_tokens=False)]


def test_edge_cases_round_trip_in_one_or_two_passes(spark, codec, library):
    rows = [*make_edge_case_rows(), (1, "ab" * 20_000)]
    docs = make_corpus(spark, rows, "token_ids", "decoded")
    for result in (
        bpe.encode_and_decode(docs, codec),
        bpe.decode(bpe.encode(docs, codec), codec),
    ):
        assert "Exchange" not in get_physical_plan(result)
        for row in collect_and_verify(result, rows):
            assert (
                row.token_ids
                == library.encode(row.text or "", add_special_tokens=False).ids
            )
            assert row.decoded == (row.text or "")


def test_decode_skips_null_and_unknown_ids(spark, codec):
    df = spark.createDataFrame(
        [(None,), ([None, 64, -1, 10**6],)], "token_ids array<int>"
    )
    assert [row.decoded for row in bpe.decode(df, codec).collect()] == ["", "a"]


def test_empty_input_returns_no_rows(spark, codec):
    assert bpe.encode_and_decode(make_corpus(spark, []), codec).collect() == []


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        bpe.BytePairCodec(tokenizer_file("word_bpe_49k.json"))
