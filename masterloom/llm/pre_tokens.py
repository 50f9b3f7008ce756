"""Vectorized pre-tokenization that splits batches of text where a byte-level tokenizer would.

A pre-token is an English contraction suffix; a run of letters, of digits or of other symbols, with
an optional leading space; or a run of whitespace, excluding its last character if more text follows.
"""

import re
from collections.abc import Collection

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

UNKNOWN, LETTER, DIGIT, MARK, SPACE = range(5)

# Suffixes that can follow the apostrophe in a contraction.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


class PreTokenizer:
    """Splits texts into pre-tokens. Special tokens are kept whole and act as hard boundaries."""

    def __init__(self, special_tokens: Collection[bytes]):
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self.special = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        self.ascii_classes = bytes(map(_get_character_class, range(128))).ljust(
            256, bytes([UNKNOWN])
        )
        self.classes = np.full(0x110000, UNKNOWN, np.uint8)

    def cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split non-null texts into pre-tokens, returned as a ragged array of byte strings."""
        texts = texts.cast(pa.large_binary())
        _, offset_buffer, data_buffer = texts.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset
        )
        raw = data_buffer[offsets[0] : offsets[-1]].to_pybytes()
        offsets = offsets - offsets[0]
        data = np.frombuffer(raw, np.uint8)
        classes = self._classes(raw)

        text_spans = zip(offsets.tolist(), offsets[1:].tolist())
        special_spans = [
            match.span()
            for span in text_spans
            for match in self.special.finditer(raw, *span)
        ]
        is_hard_boundary = np.zeros(len(data) + 1, bool)
        is_hard_boundary[offsets] = is_hard_boundary[
            np.array(special_spans, np.int64)
        ] = True
        is_boundary = is_hard_boundary.copy()
        is_boundary[1:-1] |= classes[1:] != classes[:-1]

        after_space = 1 + np.flatnonzero(
            (classes == SPACE) & is_boundary[1:] & ~is_hard_boundary[1:]
        )
        last_space = after_space - 1
        while (is_continuation_byte := data[last_space] & 0xC0 == 0x80).any():
            last_space -= is_continuation_byte
        is_boundary[last_space] = True
        is_boundary[after_space[data[last_space] == ord(" ")]] = False

        apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
        for suffix in CONTRACTIONS:
            positions = apostrophes
            for lookahead, byte in enumerate(suffix, start=1):
                positions = positions[~is_hard_boundary[positions + lookahead]]
                positions = positions[data[positions + lookahead] == byte]
            is_boundary[positions + 1], is_boundary[positions + 1 + len(suffix)] = (
                False,
                True,
            )

        for start, end in special_spans:
            is_boundary[start + 1 : end] = False
        token_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(token_offsets), pa.py_buffer(raw)]
        pre_tokens = pa.Array.from_buffers(
            pa.large_binary(), len(token_offsets) - 1, buffers
        )
        return pre_tokens, np.searchsorted(token_offsets, offsets)

    def _classes(self, raw: bytes) -> np.ndarray:
        """Return, for each byte, the class of the UTF-8 character that it belongs to."""
        classes = np.frombuffer(bytearray(raw.translate(self.ascii_classes)), np.uint8)
        non_ascii_indices = np.flatnonzero(classes == UNKNOWN)
        characters = np.frombuffer(raw, np.uint8)[non_ascii_indices].tobytes().decode()
        code_points = np.frombuffer(characters.encode("utf-32-le"), np.uint32)
        uncached = np.unique(code_points[self.classes[code_points] == UNKNOWN])
        self.classes[uncached] = [
            _get_character_class(code_point) for code_point in uncached.tolist()
        ]
        byte_widths = (
            2 + (code_points >= 0x800).astype(np.int8) + (code_points >= 0x10000)
        )
        classes[non_ascii_indices] = np.repeat(self.classes[code_points], byte_widths)
        return classes


def _get_character_class(point: int) -> int:
    """Classify a code point by probing ``tokenizers``, as classes depend on its Unicode version."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for char_class, example in ((LETTER, "a"), (DIGIT, "1"), (MARK, "!")):
        if len(pre_tokenizer.pre_tokenize_str(example + chr(point))) == 1:
            return char_class
    return SPACE
