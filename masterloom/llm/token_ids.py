"""Encode texts to byte-level BPE token ids and decode ids back to texts."""

import json
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from masterloom.llm import rank_files
from masterloom.llm.arrays import lengths_to_bounds, find_run_bounds
from masterloom.llm.pre_tokens import PreTokenizer
from masterloom.llm.prefix_encoder import PrefixEncoder
from masterloom.llm.tasks import BATCH_BYTES, Batches, map_batches
from masterloom.llm.token_counts import byte_alphabet

# Target number of ids that a task decodes per slice.
SLICE_IDS = 1_000_000


def encode_texts(
    docs: DataFrame, tokenizer_file: str, folder: str | None = None
) -> DataFrame:
    """Replace the ``text`` column with ``ids``, an array of token ids for the full text.

    ``tokenizer_file`` is in the ``tokenizers`` JSON format. Relative paths resolve against
    ``folder`` (default ``$TOKENIZER_DIR``); only the driver reads the file. The ids match that
    library's with no special tokens added, no truncation and no padding; a special token already
    in the text is encoded as its single id.

    A ``.tiktoken`` file is read as a rank file. It defines neither special tokens nor a split
    pattern, so it must be compatible with the pre-tokenization in `pre_tokens`.

    Null text is treated as empty and produces an empty array. Other columns pass through, except
    an existing ``ids``. Rows are encoded independently, without a shuffle. Duplicates are
    preserved, and empty input returns an empty DataFrame.
    """
    encoder = Encoder(_read_settings(tokenizer_file, folder))
    text = F.make_valid_utf8(F.nvl("text", F.lit("")))
    return _convert_column(docs, text, encoder.encode_in_slices, "ids", "array<int>")


def decode_ids(
    df: DataFrame, tokenizer_file: str, folder: str | None = None
) -> DataFrame:
    """Replace the ``ids`` column with the decoded ``text``. The inverse of `encode_texts`.

    Special tokens are kept in the output. Null and unknown ids are skipped, a null array decodes to
    an empty string, and invalid UTF-8, such as a truncated character, is replaced with U+FFFD.
    """
    decoder = Decoder(_read_settings(tokenizer_file, folder))
    return _convert_column(df, F.col("ids"), decoder.decode_in_slices, "text", "string")


class Encoder:
    """Encodes Arrow arrays of text. Each distinct pre-token of an array is encoded once."""

    def __init__(self, settings: dict):
        model = settings["model"]
        to_bytes = _make_token_decoder()
        merges = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self.prefixes = PrefixEncoder([tuple(map(to_bytes, pair)) for pair in merges])
        token_to_id = {
            to_bytes(token): token_id for token, token_id in model["vocab"].items()
        }
        self.ids = np.array(
            [token_to_id[token] for token in self.prefixes.tokens], np.int32
        )

        added_tokens = {
            token["content"].encode(): [token["id"]]
            for token in settings["added_tokens"]
        }
        self.cutter = PreTokenizer(added_tokens)
        self.specials = pa.array(added_tokens, pa.large_binary())
        self.special_ids = pa.array(added_tokens.values(), pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Texts must not be null."""
        pre_tokens, bounds = self.cutter.cut(texts)
        # Prepend the special tokens so that they become the first dictionary entries.
        encoded = pa.concat_arrays([self.specials, pre_tokens])
        n_special = len(self.specials)
        encoded = encoded.dictionary_encode()
        tokens, token_bounds = self.prefixes.encode(
            *_to_bytes_and_offsets(encoded.dictionary[n_special:])
        )
        regular_ids = pa.ListArray.from_arrays(
            token_bounds.astype(np.int32), self.ids[tokens]
        )
        ids_per_pre_token = pa.concat_arrays([self.special_ids, regular_ids]).take(
            encoded.indices[n_special:]
        )
        return pa.ListArray.from_arrays(
            ids_per_pre_token.offsets.take(bounds), ids_per_pre_token.values
        )

    def encode_in_slices(self, texts: pa.Array) -> Iterator[pa.Array]:
        """Apply `encode` to slices of about ``BATCH_BYTES`` bytes of text."""
        return map(
            self.encode, _slice_by_size(texts, pc.binary_length(texts), BATCH_BYTES)
        )


class Decoder:
    """Decodes Arrow arrays of token id lists."""

    def __init__(self, settings: dict):
        to_bytes = _make_token_decoder()
        id_to_bytes = {
            token_id: to_bytes(token)
            for token, token_id in settings["model"]["vocab"].items()
        }
        id_to_bytes.update(
            {
                token["id"]: token["content"].encode()
                for token in settings["added_tokens"]
            }
        )
        self.unknown = max(id_to_bytes) + 1
        token_bytes = (
            id_to_bytes.get(token_id, b"") for token_id in range(self.unknown + 1)
        )
        self.spellings = pa.array(token_bytes, pa.large_binary())

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to a string."""
        ids = pc.fill_null(id_lists.flatten(), self.unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < self.unknown), ids, self.unknown)
        data, token_bounds = _to_bytes_and_offsets(self.spellings.take(ids))
        bounds = token_bounds[
            lengths_to_bounds(pc.fill_null(id_lists.value_lengths(), 0).to_numpy())
        ]
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
        text_bytes = pa.Array.from_buffers(pa.large_binary(), len(id_lists), buffers)
        try:
            return text_bytes.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in text_bytes.to_pylist()]
            )

    def decode_in_slices(self, id_lists: pa.Array) -> Iterator[pa.Array]:
        """Apply `decode` to slices of about ``SLICE_IDS`` ids."""
        return map(
            self.decode, _slice_by_size(id_lists, id_lists.value_lengths(), SLICE_IDS)
        )


def _read_settings(tokenizer_file: str, folder: str | None) -> dict:
    path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), tokenizer_file)
    if path.suffix == rank_files.SUFFIX:
        return rank_files.settings_from_ranks(path.read_bytes())
    settings = json.loads(path.read_bytes())
    model = settings["model"]
    pre_tokenizer = settings["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or settings["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_options))
        or any(
            token[flag]
            for token in settings["added_tokens"]
            for flag in unsupported_flags
        )
    ):
        raise ValueError(
            "only byte-level BPE tokenizers that leave a text as it is are supported"
        )
    return settings


def _make_token_decoder() -> Callable[[str], bytes]:
    """Return a function that converts a vocabulary token string to its raw bytes."""
    char_to_byte = {ord(char): byte for byte, char in enumerate(byte_alphabet())}
    return lambda token: token.translate(char_to_byte).encode("latin-1")


def _convert_column(
    df: DataFrame,
    input_col: Column,
    func: Callable[[pa.Array], Iterator[pa.Array]],
    output_name: str,
    output_type: str,
) -> DataFrame:
    """Replace the ``text`` and ``ids`` columns with the result of ``func`` on ``input_col``."""

    def convert_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offset = 0
            for results in func(batch["value"]):
                passthrough = batch.slice(offset, len(results)).drop_columns("value")
                yield passthrough.append_column("value", results)
                offset += len(results)

    passthrough_cols = df.drop("text", "ids").columns
    quoted_cols = (
        F.col(f"`{column.replace('`', '``')}`") for column in passthrough_cols
    )
    input_df = df.select(
        *(c.alias(f"c{n}") for n, c in enumerate(quoted_cols)), input_col.alias("value")
    )
    schema = input_df.withColumn("value", F.lit(None).cast(output_type)).schema
    return map_batches(input_df, convert_partition, schema).toDF(
        *passthrough_cols, output_name
    )


def _slice_by_size(values: pa.Array, sizes: pa.Array, limit: int) -> Iterator[pa.Array]:
    bounds = find_run_bounds(
        lengths_to_bounds(pc.fill_null(sizes, 0).to_numpy())[:-1] // limit
    )
    return (values[start:end] for start, end in zip(bounds, bounds[1:]))


def _to_bytes_and_offsets(
    strings: pa.LargeBinaryArray,
) -> tuple[np.ndarray, np.ndarray]:
    _, offset_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
