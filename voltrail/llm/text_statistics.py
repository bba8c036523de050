"""Text statistics covering length, symbol counts and repetition."""

import numpy as np

from voltrail.llm.text import CONTINUATION_BYTES, Texts, Tokens

# Characters that are rare in prose and common in markup, tables and spam.
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3
STATISTICS_TYPE = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def compute_text_statistics(texts: Texts, words: Tokens) -> dict[str, np.ndarray]:
    """Compute the `STATISTICS_TYPE` counts for each text. Words are delimited by ASCII whitespace.

    `word_chars` counts code points in words, `n_dup_lines` counts non-blank lines that duplicate an earlier line,
    and `n_repeat_words` counts words covered by a trigram that occurs more than once in the text.
    """
    return {
        "n_words": words.counts,
        "word_chars": words.total(words.ends - words.starts).astype(np.int64)
        - texts.count(CONTINUATION_BYTES),
        "n_symbols": texts.count(SYMBOLS),
        "n_dup_lines": np.fromiter(map(_count_duplicate_lines, texts), np.int64),
        "n_repeat_words": words.total(_in_repeated_window(words)).astype(np.int64),
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _in_repeated_window(words: Tokens) -> np.ndarray:
    ngram_hashes = words.ngrams(words.hashes(), REPEAT_WINDOW)
    repeat_starts = np.flatnonzero(
        words.repeats_in_text(ngram_hashes) & (words.remaining() >= REPEAT_WINDOW)
    )
    is_covered = np.zeros(len(ngram_hashes), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[repeat_starts + offset] = True
    return is_covered
