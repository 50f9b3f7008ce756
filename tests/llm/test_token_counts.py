"""Compare token counts with the tokenizers library."""

import json
import os
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from masterloom.llm import queries
from masterloom.llm.token_counts import TokenCounter

FRAGMENTS = [
    "a",
    "aa",
    "l",
    "ing",
    " ",
    "\n",
    "'S",
    "!",
    "<|endoftext|>",
    "İ",
    "́",
    "\xa0",
]
TEXTS = st.one_of(
    st.text(), st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)
)


@cache
def both(name):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    return TokenCounter(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def library_count(text, name=queries.TOKENIZER_FILE):
    return len(both(name)[1].encode(text or "", add_special_tokens=False))


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
@settings(deadline=None, database=None)
@given(texts=st.lists(TEXTS, max_size=8))
def test_counts_match_library_for_arbitrary_text(name, texts):
    counts = both(name)[0].count(pa.array(texts, pa.string()))
    assert counts.tolist() == [library_count(text, name) for text in texts]


def test_counts_match_library_for_latin_characters():
    texts = [f"{c} a{c}{c}b .{c}1'{c}" for c in map(chr, range(0x250))]
    counts = both(queries.TOKENIZER_FILE)[0].count(pa.array(texts))
    assert counts.tolist() == list(map(library_count, texts))


def test_rejects_tokenizer_with_bpe_dropout():
    tokenizer_config = json.loads(both(queries.TOKENIZER_FILE)[1].to_str())
    tokenizer_config["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="plain byte-level BPE"):
        TokenCounter(json.dumps(tokenizer_config))
