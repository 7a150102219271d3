"""The fast encoder gives the ids of the tokenizers library on any text."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hubstar.llm.tokens import PieceEncoder, tokenizer_path

# Made up to hold what splits oddly: contractions, runs of white space, separators, other scripts, added tokens.
PARTS = ["word", "It's", "'", "don't", " ", "  ", "\n", "\n\n", "\t", "\x1c", "\x85", "　", "12", "3.5", "...", "(a)", "_",
         "É", "ñandú", "ß", "İ", "Σ", "é", "中文", "の", "<|endoftext|>", "<|", "|>", "😀", "—", "«", "x=1;"]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def coder(request):
    with open(tokenizer_path(request.param), encoding="utf-8") as file:
        return PieceEncoder(file.read())


def same(coder, text):
    return np.array_equal(coder.encode([text])[0], coder.tokenizer.encode(text, add_special_tokens=False).ids)


def test_ids_are_those_of_the_library(coder):
    assert coder.fast

    @settings(max_examples=500, deadline=None, derandomize=True)
    @given(st.one_of(st.lists(st.sampled_from(PARTS), max_size=12).map("".join), st.text(max_size=20)))
    def check(text):
        assert same(coder, text)

    check()


@pytest.mark.parametrize("text", ["", "a" + " " * 300_000 + "b", "\n " * 100_000 + "x", "ab" * 100_000, "!" * 100_000])
def test_long_runs(coder, text):
    assert same(coder, text)
