import os

import pytest
from tokenizers import Tokenizer


@pytest.fixture(scope="session")
def tokenize():
    """Return a function that encodes a full text with the default sequence-packing tokenizer."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
