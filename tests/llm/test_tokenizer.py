import hashlib
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    sort_rows,
    documents,
    prose,
    with_conflicting_columns,
)
from voltrail.llm import queries
from voltrail.llm.piece_model import compile_model
from voltrail.llm.text import Texts
from voltrail.llm.tokenizer import PieceTokenizer, decode, encode

SPECIAL_FRAGMENTS = [" ", "  ", " " * 17, "▁", "=", "--", "\r\n", "<s>"]
FRAGMENTS = st.sampled_from(
    [*SPECIAL_FRAGMENTS, "the", "ing", "a", "aa", "é", "語", "🧿"]
)


@pytest.fixture(scope="module")
def model_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library(model_file):
    return sentencepiece.SentencePieceProcessor(model_file=str(model_file))


@pytest.fixture(scope="module")
def tables(model_file):
    return compile_model(model_file.read_bytes())


def encode_texts(texts, tables):
    return encode(Texts.of([text.encode() for text in texts]), tables).to_pylist()


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.lists(FRAGMENTS | st.text(max_size=4), max_size=30).map("".join),
        min_size=1,
        max_size=20,
    )
)
def test_encode_matches_sentencepiece_for_arbitrary_text(library, tables, texts):
    assert encode_texts(texts, tables) == library.encode(texts)


def test_encode_matches_sentencepiece_for_single_and_concatenated_pieces(
    library, tables
):
    rng = random.Random(1)
    pieces = [
        library.id_to_piece(piece_id) for piece_id in range(library.get_piece_size())
    ]
    texts = pieces + [
        "".join(rng.choices(pieces, k=8)).replace("▁", rng.choice(["", " "]))
        for _ in range(20_000)
    ]
    texts += [
        f"{char * count}{suffix}"
        for char in " -=.*a"
        for count in range(1, 90)
        for suffix in ("", "x")
    ]
    assert encode_texts(texts, tables) == library.encode(texts)


def test_decode_matches_sentencepiece_for_arbitrary_ids(library, tables):
    rng = random.Random(2)
    space_ids = library.piece_to_id(["▁", "▁▁", "▁the", "<0x20>"])
    euro_byte_ids = library.piece_to_id(["<0xE2>", "<0x82>", "<0xAC>"])
    id_pools = [
        range(3),
        range(259),
        range(32_000),
        space_ids,
        euro_byte_ids,
        euro_byte_ids,
    ]
    id_sequences = [
        [rng.choice(rng.choice(id_pools)) for _ in range(rng.randint(0, 7))]
        for _ in range(30_000)
    ]
    assert decode(pa.array(id_sequences), tables).to_pylist() == [
        library.decode(ids) for ids in id_sequences
    ]


def test_handles_edge_case_long_and_duplicate_rows(spark, library, model_file):
    rng = random.Random(3)
    texts = [*EDGE_CASE_TEXTS, prose(rng, 400_000), "ab" * 100_000, " " * 50_000]
    rows = [*enumerate(texts), (None, "twice"), (None, "twice")]
    tokenizer = PieceTokenizer(spark, model_file.as_uri())
    encoded_df = with_conflicting_columns(documents(spark, rows), "ids").withColumn(
        "ids", tokenizer.encode("text")
    )
    actual = encoded_df.select("ids", tokenizer.decode("ids")).collect()
    assert actual == [
        (ids := library.encode(text or ""), library.decode(ids)) for _, text in rows
    ]


def test_handles_null_ids_and_empty_input(spark, library):
    tokenizer = queries.load_default_tokenizer(spark)
    ids_df = spark.createDataFrame(
        [(None,), ([None, *library.encode("word")],)], "ids array<long>"
    )
    assert ids_df.select(tokenizer.decode("ids")).collect() == [("",), ("word",)]
    assert queries.with_token_digests(documents(spark, []), tokenizer).collect() == []


def test_rejects_model_with_unsupported_normalization(model_file):
    # Patch the model for this test to enable remove_extra_whitespaces.
    patched_model = model_file.read_bytes().replace(
        b"identity\x12\x00\x18\x01\x20\x00", b"identity\x12\x00\x18\x01\x20\x01"
    )
    with pytest.raises(ValueError, match="white space"):
        compile_model(patched_model)


def test_tokenized_documents_query_matches_sentencepiece(spark, library, small_corpus):
    def build_expected_row(doc):
        ids = library.encode(doc.text)
        texts = ",".join(map(str, ids)), library.decode(ids)
        return (
            doc.doc_id,
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
        )

    docs = queries.read_corpus_table(spark, small_corpus).collect()
    assert sort_rows(queries.tokenized_documents(spark, small_corpus)) == sort_rows(
        map(build_expected_row, docs)
    )
