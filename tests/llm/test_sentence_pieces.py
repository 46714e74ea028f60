"""Tests comparing encoding of deduplicated chunks with SentencePiece's full-text encoding."""

import hashlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from meterlake.llm import queries, sentence_pieces
from meterlake.queries.inputs import table
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_columns_preserved,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan, values

FRAGMENTS = [
    " ",
    " " * 17,
    "▁",
    "\n",
    "\t",
    "the",
    "é",
    "ﬁ",
    "<s>",
    "<0x41>",
    "7",
    "\U0001f9ff",
]


@pytest.fixture(scope="module")
def tokenizer():
    return queries.load_tokenizer()


@pytest.fixture(scope="module")
def library(tokenizer):
    return SentencePieceProcessor(model_proto=tokenizer.model)


def test_query_digests_match_sentencepiece(spark, sample_dir, library):
    def compute_digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    for doc_id, text in values(table(spark, sample_dir, "documents"), "doc_id", "text"):
        ids = library.encode(text)
        expected.append(
            (
                doc_id,
                len(ids),
                compute_digest(",".join(map(str, ids))),
                compute_digest(library.decode(ids)),
            )
        )
    result = queries.piece_round_trip(spark, sample_dir)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "bigint",
        "string",
        "string",
    ]
    assert "Exchange" not in get_physical_plan(result)
    assert_same_rows(result.collect(), expected)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
    )
)
def test_chunked_encoding_matches_full_text_encoding(tokenizer, library, texts):
    chunks = pa.array(["▁the", "▁▁", "▁é"])
    lookup_table = pa.table({"chunk": chunks, "ids": tokenizer.segment(chunks)})
    assert tokenizer.encode(
        pa.array(texts), lookup_table
    ).to_pylist() == library.encode(texts)


@pytest.mark.parametrize("table_chunks", [0, 1000])
def test_edge_case_encoding_is_independent_of_lookup_table_size(
    spark, tokenizer, library, table_chunks
):
    encoded = sentence_pieces.encode(
        create_documents_df(spark, EDGE_CASE_DOCUMENTS), tokenizer, table_chunks
    )
    expected = [
        (doc_id, library.encode(text or "")) for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    assert_same_rows(values(encoded, "doc_id", "ids"), expected)


def test_round_trip_fails_only_for_text_containing_whitespace_marker(spark, tokenizer):
    docs = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_DOCUMENTS))
    verified = sentence_pieces.encode_and_verify(docs, tokenizer)
    assert_columns_preserved(verified, replaced=["ids"])
    assert values(verified.filter("round_trips IS NOT TRUE"), "doc_id") == [(904,)]


def test_decoding_skips_nulls_and_control_ids(spark, tokenizer, library):
    hello_ids = library.encode("hello")
    df = spark.createDataFrame(
        [(None,), ([],), ([1, None, *hello_ids, 2],)], "ids array<int>"
    )
    assert values(sentence_pieces.decode(df, tokenizer), "decoded") == [
        ("",),
        ("",),
        ("hello",),
    ]


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert (
        sentence_pieces.encode_and_verify(
            create_documents_df(spark, []), tokenizer
        ).collect()
        == []
    )


def test_rejects_model_with_pieces_crossing_word_boundaries(tmp_path, tokenizer):
    # Move the whitespace marker inside one piece, preserving its byte length.
    path = tmp_path / "crossing.model"
    path.write_bytes(tokenizer.model.replace("▁because".encode(), "be▁cause".encode()))
    with pytest.raises(ValueError, match="cross"):
        sentence_pieces.Tokenizer.load(path)
