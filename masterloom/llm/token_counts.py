"""Count byte-pair encoding (BPE) tokens without materialising them.

Each task stores a batch's distinct pre-tokens as one ragged array of symbols. Each vectorised step
merges the lowest-ranked pair of every sequence, until no merges remain. The final length of a
sequence is its token count.
"""

import json
import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from masterloom.llm.arrays import lengths_to_bounds, row_sums
from masterloom.llm.tasks import BATCH_BYTES, Batches, map_batches
from masterloom.llm.words import WHITESPACE_DELIMITED, split_words, slice_text_batches

NO_MERGE = np.iinfo(np.int32).max

# Normalisers and split pattern of tokenizers that drop whitespace and use an end-of-word suffix.
WORD_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Printable Latin characters, which are already in NFC and stable across Unicode versions.
LATIN_WORD = r"^[\x21-\x7E\xA1-\x{17F}]+$"


def count_tokens(
    docs: DataFrame, tokenizer_file: str, folder: str | None = None
) -> DataFrame:
    """Return each row's ``doc_id`` with the ``n_bytes`` and ``n_tokens`` of its full ``text``.

    ``tokenizer_file`` is a byte-level BPE tokenizer in the ``tokenizers`` JSON format. Relative
    paths resolve against ``folder`` (default ``$TOKENIZER_DIR``); only the driver reads the file.
    Counts match that library's with no special tokens added; a special token already in the text
    counts as one. Null text is treated as empty. Rows are processed independently, without a
    shuffle, and empty input returns an empty DataFrame.
    """
    path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), tokenizer_file)
    counter = TokenCounter(path.read_text(encoding="utf-8"))

    def count_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, BATCH_BYTES):
            n_bytes = pc.binary_length(batch["text"]).cast(pa.int64())
            n_tokens = counter.count(batch["text"])
            yield pa.record_batch(
                [batch["doc_id"], n_bytes, n_tokens], ["id", "bytes", "tokens"]
            )

    input_df = docs.select(
        F.col("doc_id").cast("bigint"), F.nvl("text", F.lit("")).alias("text")
    )
    return map_batches(
        input_df, count_partition, "doc_id bigint, n_bytes bigint, n_tokens bigint"
    )


class MergeTable:
    """The ranked merge rules of a byte-level BPE vocabulary."""

    def __init__(
        self, vocab: dict[str, int], merges: list[list[str]], end_of_word_suffix: str
    ):
        self.symbols = max(vocab.values()) + 1
        self.inner = np.array([vocab[c] for c in byte_alphabet()], np.int32)
        self.final = np.array(
            [vocab[c + end_of_word_suffix] for c in byte_alphabet()], np.int32
        )
        ids = [(vocab[a], vocab[b], vocab[a + b]) for a, b in merges]
        left, right, self.merged = np.array(ids, np.int32).reshape(-1, 3).T
        self.pairs = pd.Index(left.astype(np.int64) * self.symbols + right)

        # Merging all occurrences of a pair at once is only valid if no lower-ranked pair results.
        ranks = np.arange(len(merges))
        symbol_ranks = np.full(self.symbols, -1)
        symbol_ranks[self.merged] = ranks
        if (
            not self.pairs.is_unique
            or (np.maximum(symbol_ranks[left], symbol_ranks[right]) >= ranks).any()
        ):
            raise ValueError(
                "each merge must be listed once, after those that make its parts"
            )

    def count(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return the token count of each pre-token. Pre-tokens must be non-empty byte strings."""
        lengths = pc.binary_length(pre_tokens).to_numpy().astype(np.int64)
        data = np.frombuffer(
            b"".join(pre_tokens.to_numpy(zero_copy_only=False)), np.uint8
        )
        last_positions = np.cumsum(lengths) - 1
        symbols = self.inner[data]
        symbols[last_positions] = self.final[data[last_positions]]
        # The rank of the pair that starts at each symbol.
        ranks = self._rank(symbols, np.roll(symbols, -1))
        ranks[last_positions] = NO_MERGE

        counts = lengths.copy()
        active = np.arange(len(lengths))
        while len(active):
            starts = lengths_to_bounds(lengths)[:-1]
            min_ranks = np.minimum.reduceat(ranks, starts)
            can_merge = min_ranks != NO_MERGE
            keep_mask = np.repeat(can_merge, lengths)
            positions = _select_non_overlapping(
                np.flatnonzero(keep_mask & (ranks == np.repeat(min_ranks, lengths)))
            )
            symbols[positions] = self.merged[ranks[positions]]
            ranks[positions] = -1
            keep_mask[positions + 1] = False

            lengths = lengths - np.diff(
                np.searchsorted(positions, lengths_to_bounds(lengths))
            )
            counts[active] = lengths
            active = active[can_merge]
            lengths = lengths[can_merge]
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]

            # Only the pairs on either side of a merged symbol need their ranks recomputed.
            merged_positions = np.flatnonzero(ranks < 0)
            changed = np.concatenate([merged_positions - 1, merged_positions])
            ranks[changed] = self._rank(
                symbols[changed], symbols.take(changed + 1, mode="wrap")
            )
            ranks[np.cumsum(lengths) - 1] = NO_MERGE
        return counts

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self.pairs.get_indexer(left.astype(np.int64) * self.symbols + right)
        return np.where(ranks < 0, NO_MERGE, ranks).astype(np.int32)


class TokenCounter:
    """Pre-tokenizes texts according to a tokenizer config and counts their tokens.

    Normalisation and pre-tokenization depend on Unicode tables, so they are delegated to the
    ``tokenizers`` library, except for Latin-only words. `MergeTable` applies all merges.
    """

    def __init__(self, description: str):
        config = json.loads(description)
        model = config["model"]
        added_tokens = config["added_tokens"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        steps = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        unsupported_flags = ("single_word", "lstrip", "rstrip", "normalized")
        if (
            model["type"] != "BPE"
            or steps[-1].get("type") != "ByteLevel"
            or any(map(model.get, unsupported_options))
            or any(token[flag] for token in added_tokens for flag in unsupported_flags)
        ):
            raise ValueError("only plain byte-level BPE tokenizers can be counted")

        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self.merges = MergeTable(
            model["vocab"], merges, model["end_of_word_suffix"] or ""
        )
        tokenizer = Tokenizer.from_str(description)
        self.normaliser = tokenizer.normalizer
        self.cutter = tokenizer.pre_tokenizer
        self.byte_of = {ord(char): byte for byte, char in enumerate(byte_alphabet())}
        self.specials = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self.by_words = (
            (config["normalizer"] or {}).get("normalizers") == WORD_NORMALISERS
            and [step.get("pattern") for step in steps]
            == [{"Regex": WORD_PATTERN}, None]
            and (steps[0]["behavior"], steps[0]["invert"]) == ("Removed", True)
            and not (steps[1]["use_regex"] or steps[1]["add_prefix_space"])
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text. Texts must not be null."""
        if not self.by_words:
            return self._count_any(texts)
        tokens, bounds, *_ = split_words(texts, WHITESPACE_DELIMITED)
        encoded = tokens.dictionary_encode()
        words = encoded.dictionary
        is_latin = pc.match_substring_regex(words, LATIN_WORD)
        for special_token in self.specials:
            is_latin = pc.and_not(is_latin, pc.match_substring(words, special_token))
        is_latin = is_latin.to_numpy(zero_copy_only=False)

        counts = np.zeros(len(words), np.int64)
        counts[is_latin] = self._count_latin(words.filter(is_latin))
        counts[~is_latin] = self._count_any(words.filter(~is_latin))
        return row_sums(counts[encoded.indices.to_numpy()], bounds)

    def _count_latin(self, words: pa.Array) -> np.ndarray:
        """Count tokens per word, pre-tokenizing all space-terminated words in one regex call."""
        joined = " ".join([*words.to_numpy(zero_copy_only=False), ""]).lower()
        pre_tokens = pa.array(
            regex.findall(f" |{WORD_PATTERN}", joined), pa.large_binary()
        )
        is_space = pc.equal(pre_tokens, pa.scalar(b" ", pre_tokens.type))
        space_positions = np.flatnonzero(is_space.to_numpy(zero_copy_only=False))
        lengths = np.diff(space_positions, prepend=-1) - 1
        return self._add_up(pre_tokens.filter(pc.invert(is_space)), lengths)

    def _count_any(self, texts: pa.Array) -> np.ndarray:
        special_pattern = re.compile("|".join(map(re.escape, self.specials)) or "(?!)")
        pre_tokens, lengths, n_special = [], [], []
        for text in texts.to_pylist():
            parts = special_pattern.split(text)
            text_pre_tokens = [
                pre_token for part in parts if part for pre_token in self._cut(part)
            ]
            pre_tokens += text_pre_tokens
            lengths.append(len(text_pre_tokens))
            n_special.append(len(parts) - 1)
        n_regular = self._add_up(
            pa.array(pre_tokens, pa.large_binary()), np.array(lengths, np.int64)
        )
        return n_regular + np.array(n_special, np.int64)

    def _cut(self, text: str) -> list[bytes]:
        normalised = (
            self.normaliser.normalize_str(text) if self.normaliser is not None else text
        )
        pre_tokens = self.cutter.pre_tokenize_str(normalised)
        return [
            pre_token.translate(self.byte_of).encode("latin-1")
            for pre_token, _ in pre_tokens
        ]

    def _add_up(self, pre_tokens: pa.Array, lengths: np.ndarray) -> np.ndarray:
        encoded = pre_tokens.dictionary_encode()
        counts = self.merges.count(encoded.dictionary)
        return row_sums(counts[encoded.indices.to_numpy()], lengths_to_bounds(lengths))


def _select_non_overlapping(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair from the left where pairs overlap, as in a run of one symbol."""
    overlaps = np.diff(positions, prepend=-2) == 1
    run_starts = np.maximum.accumulate(np.where(overlaps, 0, positions))
    return positions[(positions - run_starts) & 1 == 0]


def byte_alphabet() -> list[str]:
    """Return each byte's character, mapping space and non-printables to code points from 256."""
    code_points = iter(range(256, 512))
    visible = (chr(byte).isprintable() and byte != 32 for byte in range(256))
    return [
        chr(byte if is_visible else next(code_points))
        for byte, is_visible in enumerate(visible)
    ]
