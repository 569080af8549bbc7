"""Quality rules for texts, above all how much of a text repeats itself.

Rolling hashes of several n-gram lengths find the words inside n-grams that a
text holds more than once; the share of characters in such words, and in
repeated lines, tells padded and generated pages from prose.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from vinylgraph.llm.batches import keep_texts, measure_texts
from vinylgraph.llm.text_arrays import (
    Texts,
    find_words,
    mixed,
    ngram_hashes,
    per_text,
    prefix_hashes,
    repeated,
    span_hashes,
    summed,
)

#: Fewest words of an acceptable text.
LEAST_WORDS = 20
#: Length of the word windows, and the largest percentage of words inside repeated ones.
WINDOW, MOST_REPEATED_PERCENT = 8, 30
#: n-gram length in words: largest share of a text's word characters inside n-grams found before.
MOST_IN_REPEATED_NGRAMS = {5: 0.20, 8: 0.17, 10: 0.15}
#: Largest share of characters in lines that repeat an earlier line.
MOST_IN_REPEATED_LINES = 0.20
#: Largest number of symbols for each word.
MOST_SYMBOLS_PER_WORD = 0.3

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True

FIELDS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    "kept boolean, repeated_chars double, repeated_line_chars double"
)


def _covered(flags: np.ndarray, n: int, size: int) -> np.ndarray:
    """Words inside any flagged window of ``n`` words."""
    change = np.zeros(size + 1, np.int32)
    change[: len(flags)] += flags
    change[n : n + len(flags)] -= flags
    return np.cumsum(change[:size]) > 0


def text_quality(texts: Texts) -> dict[str, np.ndarray]:
    """Counts and verdict for each text; see ``quality_report``."""
    data, bounds = texts.data, texts.bounds
    words = find_words(texts)
    sums = prefix_hashes(data)
    of_word = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    salt = mixed(np.arange(len(texts), dtype=np.uint64))
    hashes = span_hashes(sums, words.starts, words.ends)
    n_words = np.diff(words.bounds)

    chars = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=chars[1:])
    length = chars[words.ends] - chars[words.starts]
    word_chars = summed(length, words.bounds)

    breaks = np.flatnonzero(data == 10)
    starts = np.union1d(bounds[:-1][np.diff(bounds) > 0], breaks + 1)
    starts = starts[starts < len(data)]
    ends = np.append(starts[1:], len(data)) if len(starts) else starts
    ends = ends - np.isin(ends - 1, breaks, assume_unique=True)
    first_word = np.searchsorted(words.starts, starts)
    full = (first_word < len(words.starts)) & (words.starts[np.minimum(first_word, len(words.starts) - 1)] < ends) if len(words.starts) else np.zeros(len(starts), bool)
    starts, ends = starts[full], ends[full]
    of_line = np.searchsorted(bounds, starts, "right") - 1
    _, again = repeated(span_hashes(sums, starts, ends) ^ salt[of_line])
    line_bounds = np.searchsorted(starts, bounds)
    line_chars = summed((chars[ends] - chars[starts]) * again, line_bounds)
    all_chars = np.diff(chars[bounds])

    repeat_words = np.zeros(len(texts), np.int64)
    share = np.zeros(len(texts))
    too_much = np.zeros(len(texts), bool)
    for n in sorted({WINDOW, *MOST_IN_REPEATED_NGRAMS}):
        if len(hashes) < n:
            continue
        grams = ngram_hashes(hashes, n) ^ salt[of_word[: len(hashes) - n + 1]]
        whole = of_word[: len(grams)] == of_word[n - 1 :]
        at = np.flatnonzero(whole)
        found, later = np.zeros(len(grams), bool), np.zeros(len(grams), bool)
        found[at], later[at] = repeated(grams[at])
        if n == WINDOW:
            repeat_words = per_text(_covered(found, n, len(hashes)), words.bounds)
        if n in MOST_IN_REPEATED_NGRAMS:
            part = summed(length * _covered(later, n, len(hashes)), words.bounds) / np.maximum(word_chars, 1)
            share = np.maximum(share, part)
            too_much |= part > MOST_IN_REPEATED_NGRAMS[n]

    n_symbols = per_text(_SYMBOL[data], bounds)
    line_share = line_chars / np.maximum(all_chars, 1)
    failed = (n_words < LEAST_WORDS) | (100 * repeat_words > MOST_REPEATED_PERCENT * n_words)
    bad = too_much | (line_share > MOST_IN_REPEATED_LINES) | (n_symbols > MOST_SYMBOLS_PER_WORD * n_words)
    return {
        "n_words": n_words, "word_chars": word_chars, "n_symbols": n_symbols,
        "n_dup_lines": per_text(np.isin(np.arange(len(again)), np.flatnonzero(again)), line_bounds),
        "n_repeat_words": repeat_words, "base_failed": failed, "kept": ~failed & ~bad,
        "repeated_chars": share, "repeated_line_chars": line_share,
    }


def quality_report(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Measure every text and say whether it is fit for training.

    Returns the id and, for each row: words, characters in words, symbols
    (``#*$%&|<>``), lines equal to an earlier line, words inside 8-word
    windows found twice or more, ``base_failed`` (under 20 words, or over 30%
    of them in such windows) and ``kept``, which also needs few characters in
    n-grams and lines seen before in the text and few symbols. NULL, empty and
    blank texts have no words and are not kept; repeated rows are measured
    each. A text is looked at as a whole, however long it is.
    """
    return measure_texts(docs, id_column, text, FIELDS, lambda: text_quality)


def keep_good_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows whose text is fit for training, with all their columns."""
    return keep_texts(docs, text, lambda texts: text_quality(texts)["kept"])
