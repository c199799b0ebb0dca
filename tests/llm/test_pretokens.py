"""Pre-token lookup must equal the tokenizer library on every text."""

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from geomarts.llm import pretokens

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def same(library, text):
    want = library.encode(text, add_special_tokens=False).ids
    own = pretokens.encoder(PATH)
    assert own.ids(text).tolist() == want, text
    assert own.count(text) == len(want)


# Made-up texts that mix all rules of the splitter.
ODD = [
    "",
    " ",
    "  ",
    "\n\n a",
    "it's we'll 'tis x 's '' 'll'd \n's don'td'reve",
    "a  b\t\tc \n d  ",
    "x<|endoftext|>y <|endoftext|><|endoftext|>",
    "<|endoftext",
    "12 345,6%  é ñandú ß 漢字 🙂🙂  　a\x1c\x1f\x85b",
    "word " * 3000,
    "'",
    "a'",
    "a's",
    "''s",
    "1's",
    "\x00\x00a",
]


@pytest.mark.parametrize("text", ODD)
def test_odd_texts(library, text):
    same(library, text)


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet=st.one_of(st.sampled_from(list(" '\n\tstmdrevl.1é")), st.characters(exclude_categories=["Cs"])), max_size=30))
def test_random_texts(library, text):
    same(library, text)


def test_full_pool_and_reused_slots(library, monkeypatch):
    monkeypatch.setattr(pretokens, "_POOL_LIMIT", 50_400)
    own = pretokens.PretokenEncoder(PATH)
    rng = np.random.default_rng(0)
    for _ in range(60):
        text = " ".join("".join(rng.choice(list("abcdefghé"), 9)) for _ in range(40))
        assert own.ids(text).tolist() == library.encode(text, add_special_tokens=False).ids
        assert own.count(text) == len(library.encode(text, add_special_tokens=False).ids)


def test_whole_tokens_are_single(library):
    for text, i in pretokens.whole_tokens(library)[::500]:
        assert library.encode(text, add_special_tokens=False).ids == [i]
