import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, words_of
from voltrail.llm.text import Texts, Tokens, iter_text_blocks, word_count

TEXTS = st.lists(
    st.lists(st.sampled_from(["a", "b", "é", "\0", "abcdefgh", " ", " ", "\n"])).map(
        "".join
    ),
    max_size=6,
)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_ngram_hashes_match_iff_words_match(texts, n):
    tokens = Tokens(Texts.of([text.encode() for text in texts]))
    ngrams = [
        tuple(words[i : i + n])
        for words in map(words_of, texts)
        for i in range(len(words))
    ]
    hashes = tokens.ngrams(tokens.hashes(), n).tolist()
    assert len(hashes) == len(ngrams)
    assert len(set(zip(ngrams, hashes))) == len(set(ngrams)) == len(set(hashes))


def test_blocks_preserve_text_boundaries_and_order():
    texts = ["abc", None, "d" * 25, "", "efgh", "ij"]
    blocks = [
        list(block)
        for block in iter_text_blocks(pa.array(["skipped", *texts])[1:], block_bytes=8)
    ]
    assert len(blocks) > 1
    assert sum(blocks, []) == [(text or "").encode() for text in texts]


def test_word_count_splits_on_ascii_whitespace_only(spark):
    counts_df = documents(spark, enumerate(EDGE_CASE_TEXTS)).select(word_count("text"))
    assert [count for (count,) in counts_df.collect()] == [
        len(words_of(text)) for text in EDGE_CASE_TEXTS
    ]
