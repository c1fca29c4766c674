import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mediaperf.llm.subwords import load_encoder

WHITESPACE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\u00a0",
    "\u2003",
    "\u3000",
    "\x85",
    "\x1c",
]
WHITESPACE_FRAGMENTS += ["a", "the", "'s", "'", "é", "語", "😀", "12"]
TEXT_STRATEGY = st.lists(
    st.sampled_from([*WHITESPACE_FRAGMENTS, "<|endoftext|>", "x" * 70]), max_size=25
).map("".join)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "byte_bpe_50k.tiktoken"])
def encoder(request):
    return load_encoder(None, request.param)


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(TEXT_STRATEGY, max_size=6))
def test_per_word_encoding_matches_full_text_encoding(encoder, tokenize, texts):
    encoded = encoder.encode(pa.array(texts, pa.string()), np.dtype("<u4"))
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded.to_pylist()] == list(
        map(tokenize, texts)
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_encoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "")
