"""A byte-level BPE tokenizer that encodes and decodes Arrow arrays."""

import json
import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from examlake.llm.arrays import (
    from_binary_array,
    concat_lists,
    list_lengths,
    lengths_to_offsets,
    to_list_array,
)
from examlake.llm.bpe.merges import MergeTable
from examlake.llm.bpe.words import WordSplitter, split_at_spaces

# Bounds working memory when encoding a single very large text.
FRAGMENTS_PER_BATCH = 200_000


def byte_alphabet() -> list[str]:
    """Return the vocabulary character for each byte: visible Latin-1 maps to itself, the rest to U+0100 onward."""
    non_printable = [
        byte
        for byte in range(256)
        if byte <= 0x20 or 0x7F <= byte <= 0xA0 or byte == 0xAD
    ]
    return [
        chr(256 + non_printable.index(byte) if byte in non_printable else byte)
        for byte in range(256)
    ]


def _parse_special_tokens(spec: dict) -> dict[str, int]:
    added_tokens = spec.get("added_tokens", [])
    unsupported_options = ("single_word", "lstrip", "rstrip", "normalized")
    if any(
        " " in token["content"] or any(map(token.get, unsupported_options))
        for token in added_tokens
    ):
        raise ValueError("Added tokens must match literally and hold no space.")
    return {token["content"]: token["id"] for token in added_tokens}


class Codec:
    """BPE tokenizer whose token ids and decoded text match the ``tokenizers`` package for the same file.

    No special tokens are added and nothing is truncated or padded. Special tokens in the input are mapped to their
    ids and preserved when decoding. The memory footprint depends only on the vocabulary and is a few megabytes.
    """

    def __init__(self, spec: dict):
        model, alphabet = spec["model"], byte_alphabet()
        if model["type"] != "BPE" or any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ):
            raise ValueError(
                "Only deterministic BPE models without a subword prefix are supported."
            )
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
        self._specials = _parse_special_tokens(spec)
        longest_first = sorted(self._specials, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._splitter = WordSplitter(spec, char_to_byte)
        self._inner_symbols = np.array([vocab[char] for char in alphabet], np.int32)
        self._final_symbols = np.array(
            [vocab[char + suffix] for char in alphabet], np.int32
        )

        decoder = (spec.get("decoder") or {}).get("type")
        if decoder not in (None, "ByteLevel"):
            raise ValueError(f"The decoder {decoder} is not supported.")
        id_to_bytes = {
            i: bytes(map(char_to_byte.get, token)) if decoder else token.encode()
            for token, i in vocab.items()
        }
        id_to_bytes |= {i: token.encode() for token, i in self._specials.items()}
        self._spellings = pa.array(
            [id_to_bytes.get(i) for i in range(max(id_to_bytes) + 1)], pa.binary()
        )
        self._separator = b"" if decoder else b" "
        self.is_lossless = bool(decoder) and not suffix and not spec.get("normalizer")

        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = np.array(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
        )
        self.merges = MergeTable(merges, len(self._spellings))

    @classmethod
    def load(cls, file_name: str, directory: str | None = None) -> "Codec":
        """Load a ``tokenizer.json`` file from ``directory``, defaulting to the TOKENIZER_DIR environment variable."""
        return cls(
            json.loads(
                Path(directory or os.environ["TOKENIZER_DIR"], file_name).read_text(
                    encoding="utf-8"
                )
            )
        )

    @property
    def special_tokens(self) -> list[str]:
        """The strings that are encoded as a single control token wherever they appear."""
        return list(self._specials)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text to token ids, treating null as empty. Each distinct fragment and word is encoded once."""
        fragments, fragment_counts = split_at_spaces(texts.fill_null(""))
        fragments = fragments.dictionary_encode()
        starts = range(0, len(fragments.dictionary) + 1, FRAGMENTS_PER_BATCH)
        batches = (
            fragments.dictionary.slice(start, FRAGMENTS_PER_BATCH) for start in starts
        )
        encoded = pa.concat_arrays(map(self._encode_fragments, batches))
        return concat_lists(encoded.take(fragments.indices), fragment_counts)

    def _encode_fragments(self, fragments: pa.Array) -> pa.ListArray:
        if not any(
            pc.match_substring(fragments, token).true_count for token in self._specials
        ):
            return self._encode_ordinary(fragments)
        parts = pa.array(
            map(self._special_pattern.split, fragments.tolist()), pa.list_(pa.string())
        )
        special_ids = pa.array(
            [[token_id] for token_id in self._specials.values()], pa.list_(pa.int32())
        )
        matched_ids = special_ids.take(
            pc.index_in(parts.flatten(), pa.array(self.special_tokens))
        )
        return concat_lists(
            pc.coalesce(matched_ids, self._encode_ordinary(parts.flatten())),
            list_lengths(parts),
        )

    def _encode_ordinary(self, fragments: pa.Array) -> pa.ListArray:
        word_lists = self._splitter.split(fragments)
        words = word_lists.flatten().dictionary_encode()
        tokens = self.merges.encode(*self.symbols(words.dictionary))
        return concat_lists(tokens.take(words.indices), list_lengths(word_lists))

    def symbols(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Convert words to a ragged array with one token id per byte."""
        word_bytes, lengths = from_binary_array(words, np.uint8)
        symbols = self._inner_symbols[word_bytes]
        last_indices = lengths_to_offsets(lengths)[1:] - 1
        symbols[last_indices] = self._final_symbols[word_bytes[last_indices]]
        return symbols, lengths

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each list of ids to text. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        lengths = list_lengths(token_ids)
        token_bytes = self._spellings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._spellings)))
        )
        if token_bytes.null_count:
            lengths = np.diff(
                lengths_to_offsets(
                    token_bytes.is_valid().to_numpy(zero_copy_only=False)
                )[lengths_to_offsets(lengths)]
            )
            token_bytes = token_bytes.drop_null()
        joined = pc.binary_join(to_list_array(token_bytes, lengths), self._separator)
        try:
            return joined.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in joined.to_pylist()],
                pa.string(),
            )
