"""Parsing for vocabularies that list only tokens and ranks, such as ``.tiktoken`` files.

These files do not store merges, so they are recovered from the ranks: applying all lower-ranked
merges to a token's bytes leaves two parts, which form that token's merge pair.
"""

from base64 import b64decode
from collections.abc import Mapping
from itertools import pairwise

from masterloom.llm.token_counts import byte_alphabet

SUFFIX = ".tiktoken"


def settings_from_ranks(contents: bytes) -> dict:
    """Convert lines of base64 tokens and their ranks to the ``tokenizers`` config format.

    A token's ID is its rank. There are no special tokens.
    """
    lines = filter(None, map(bytes.split, contents.splitlines()))
    ranks = {b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("each single byte must be a token")
    alphabet = byte_alphabet()

    def to_unicode(token: bytes) -> str:
        return token.decode("latin-1").translate(alphabet)

    merged_tokens = sorted((token for token in ranks if len(token) > 1), key=ranks.get)
    model = {
        "vocab": {to_unicode(token): rank for token, rank in ranks.items()},
        "merges": [
            list(map(to_unicode, _parts(token, ranks))) for token in merged_tokens
        ],
    }
    return {"model": model, "added_tokens": []}


def _parts(token: bytes, ranks: Mapping[bytes, int]) -> list[bytes]:
    parts = [bytes([byte]) for byte in token]
    token_rank = ranks[token]
    while len(parts) > 2:
        pair_ranks = [
            ranks.get(left + right, token_rank) for left, right in pairwise(parts)
        ]
        idx = pair_ranks.index(min(pair_ranks))
        if pair_ranks[idx] >= token_rank:
            raise ValueError(f"{token!r} is not made of two tokens of lower rank")
        parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]
    return parts
