"""Compare encoding and decoding with the ``tokenizers`` library and a reference BPE merge."""

import json
import os
import random
from base64 import b64encode
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from masterloom.llm import queries
from masterloom.llm.arrays import lengths_to_bounds
from masterloom.llm.prefix_encoder import PrefixEncoder
from masterloom.llm.rank_files import settings_from_ranks
from masterloom.llm.token_ids import Decoder, Encoder

FILE = queries.LOSSLESS_TOKENIZER_FILE
MANY_LANGUAGES_FILE = "byte_bpe_multi_50k.tiktoken"

# Pre-tokenization regex that the public rank files expect.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Fragments whose boundaries trigger different pre-tokenization rules.
FRAGMENTS = [
    *"   \n\t\r\x0b\x1c\x85\xa0 　​﻿'''stmdS!.-_=0179٣½²Ⅷaé日😀́\x00",
    *("re", "ve", "ll", "the", "ing", "<|endoftext|>", "<|endof", "text|>", "=" * 30),
]


@pytest.fixture(scope="module")
def description():
    return Path(os.environ["TOKENIZER_DIR"], FILE).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def library(description):
    return Tokenizer.from_str(description)


@pytest.fixture(scope="module")
def assert_encodes_like_the_library(description, library):
    encoder = Encoder(json.loads(description))

    def assert_ids_match(texts):
        expected = [
            library.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encoder.encode(pa.array(["cut off", *texts])[1:]).to_pylist() == expected

    return assert_ids_match


def test_pretokenization_edge_cases_match_library(assert_encodes_like_the_library):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(20_000)
    ]
    assert_encodes_like_the_library(texts)


def test_encoding_matches_library_across_unicode(assert_encodes_like_the_library):
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 17),
        *range(0xE000, 0x110000, 61),
    ]
    assert_encodes_like_the_library([f"a{chr(cp)} {chr(cp)}1" for cp in code_points])


@pytest.mark.parametrize(
    "texts", [[], [""], ["<|endoftext|>"], ["it'", "s <|endof", "text|> ", "a"]]
)
def test_tokens_do_not_cross_text_boundaries(assert_encodes_like_the_library, texts):
    assert_encodes_like_the_library(texts)


def test_encodes_long_words_and_repeated_characters(assert_encodes_like_the_library):
    rng = random.Random(2)
    words = [
        "".join(rng.choices("etaoinshr", k=size)) for size in (200_000, *range(40, 140))
    ]
    assert_encodes_like_the_library([*words, *(char * 5001 for char in "-= a0\n日")])


def reference_bpe_merge(piece, merges):
    tokens = [bytes([byte]) for byte in piece]
    while matches := [
        (merges.index(p), i) for i, p in enumerate(pairwise(tokens)) if p in merges
    ]:
        _, i = min(matches)
        tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
    return tokens


@pytest.mark.parametrize("seed", range(20))
def test_random_merges_with_unreachable_tokens_match_reference(seed):
    rng = random.Random(seed)
    tokens = [b"a", b"b", b"c"]
    merges = []
    while len(merges) < 25:
        pair = tuple(
            rng.choices(tokens, [1 / len(token) ** 2 for token in tokens], k=2)
        )
        if b"".join(pair) not in tokens:
            merges.append(pair)
            tokens.append(b"".join(pair))
    pieces = [b"".join(rng.choices(tokens, k=rng.randint(1, 6))) for _ in range(200)]
    expected = [reference_bpe_merge(piece, merges) for piece in pieces]

    encoder = PrefixEncoder(merges)
    data = np.frombuffer(b"".join(pieces), np.uint8)
    token_ids, bounds = encoder.encode(
        data, lengths_to_bounds([len(piece) for piece in pieces])
    )
    for rows in (np.split(token_ids, bounds[1:-1]), map(encoder.encode_one, pieces)):
        assert [
            [encoder.tokens[token_id] for token_id in row] for row in rows
        ] == expected


def test_decoding_matches_library_for_arbitrary_ids(description, library):
    rng = random.Random(3)
    ids = [*range(300), 50_255, 50_256, 50_257, 99_999]
    sequences = [rng.choices(ids, k=rng.randrange(8)) for _ in range(3000)]
    decoded = Decoder(json.loads(description)).decode(
        pa.array([*sequences, None, [None, -1, 64]])
    )
    expected = [
        library.decode(sequence, skip_special_tokens=False) for sequence in sequences
    ]
    assert decoded.to_pylist() == [*expected, "", "a"]


@pytest.mark.parametrize(
    ("n_bytes", "longer", "complaint"),
    [(255, [], "each single byte"), (256, [b"abc", b"ab"], "two tokens of lower rank")],
)
def test_rejects_invalid_bpe_ranks(n_bytes, longer, complaint):
    tokens = [*(bytes([byte]) for byte in range(n_bytes)), *longer]
    rank_data = b"".join(
        b"%b %d\n" % (b64encode(token), n) for n, token in enumerate(tokens)
    )
    with pytest.raises(ValueError, match=complaint):
        settings_from_ranks(rank_data)
