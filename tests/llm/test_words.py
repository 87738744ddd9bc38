from __future__ import annotations

from itertools import pairwise

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import WORD, ascii_lower
from tillbook.llm.words import hash_words

PIECES = ["a", "A", "é", "É", "\0", " ", "\n", "\x1c", "abcdefg", "x" * 15, "😀"]


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(PIECES), max_size=30).map("".join), max_size=6)
)
def test_hashes_match_iff_words_match_ignoring_ascii_case(texts):
    hashes, offsets = hash_words(texts)
    words_per_text = [WORD.findall(ascii_lower(text)) for text in texts]
    assert [end - start for start, end in pairwise(offsets)] == list(
        map(len, words_per_text)
    )
    word_hash_pairs = set(zip(sum(words_per_text, []), hashes.tolist(), strict=True))
    assert (
        len(word_hash_pairs) == len(dict(word_hash_pairs)) == len(set(hashes.tolist()))
    )
