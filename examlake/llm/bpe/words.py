"""Text normalization and pre-tokenization into words that BPE encodes independently."""

import json
import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from examlake.llm.arrays import (
    from_binary_array,
    lengths_to_offsets,
    to_binary_array,
    to_list_array,
)

# The word pattern built into the ByteLevel pre-tokenizer.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
# Normalizer and word pattern for lowercase vocabularies that drop whitespace.
NORMALIZER_STEPS = [{"type": "NFC"}, COLLAPSE_WHITESPACE, {"type": "Lowercase"}]
SPACELESS_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
SPACELESS_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": SPACELESS_PATTERN},
    "behavior": "Removed",
    "invert": True,
}

# Below this code point, all Unicode versions agree on letters, numbers and lowercasing, and NFC is a no-op.
_LATIN_END = 0x250
# Terminates each text when Latin texts are concatenated for a single regex scan.
_END_SENTINEL = "\uffff"


def split_at_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each space that follows a visible ASCII character, which is always a word boundary.

    Returns all fragments and the fragment count per text. Duplicates are common, so few fragments need encoding.
    """
    data, lengths = from_binary_array(texts, np.uint8)
    offsets = lengths_to_offsets(lengths)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == 0x20) & (data[:-1] > 0x20) & (data[:-1] < 0x7F)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries).view(pa.string()), np.diff(
        np.searchsorted(boundaries, offsets)
    )


def _compile_latin_pattern(pattern: str) -> re.Pattern:
    """Compile a word pattern with its Unicode classes expanded for Latin text. It also matches ``_END_SENTINEL``."""
    latin = "".join(map(chr, range(_LATIN_END)))
    latin += latin.lower()
    class_pattern = r"\[[^]]*]|\\p\{\w}|\\[sS]"
    expanded = re.sub(
        class_pattern,
        lambda match: f"[{re.escape(''.join(regex.findall(match[0], latin)))}]",
        pattern,
    )
    return re.compile(f"{_END_SENTINEL}|{expanded}")


class WordSplitter:
    """Applies the normalizer and pre-tokenizer defined in a ``tokenizer.json`` file."""

    def __init__(self, spec: dict, char_to_byte: dict[str, int]):
        normalizer = spec.get("normalizer")
        pre_tokenizer = spec.get("pre_tokenizer") or {}
        *splits, last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
        is_byte_level = (
            last_step.get("type") == "ByteLevel" and not last_step["add_prefix_space"]
        )
        pipeline = (
            normalizer and normalizer.get("normalizers", [normalizer]),
            splits,
            last_step.get("use_regex", True),
        )
        if not is_byte_level or pipeline not in (
            (None, [], True),
            (NORMALIZER_STEPS, [SPACELESS_SPLIT], False),
        ):
            raise ValueError(
                "Only plain byte-level vocabularies and lower-case ones without spaces are supported."
            )
        self._lower_case = normalizer is not None
        self._pattern = _compile_latin_pattern(
            SPACELESS_PATTERN if splits else BYTE_LEVEL_PATTERN
        )
        self._byte_of = char_to_byte
        self._spec = {"normalizer": normalizer, "pre_tokenizer": pre_tokenizer}

    @cached_property
    def _unicode_steps(self) -> Tokenizer:
        """A tokenizer with an empty vocabulary, used only for its normalizer and pre-tokenizer."""
        return Tokenizer.from_str(
            json.dumps(
                self._spec | {"model": {"type": "BPE", "vocab": {}, "merges": []}}
            )
        )

    def split(self, texts: pa.Array) -> pa.ListArray:
        """Normalize each text and split it into words.

        Outside the Latin blocks, letter classes and composition rules vary between Unicode versions. Such text
        falls back to the ``tokenizers`` package, since the vocabularies are used with its Unicode tables.
        """
        is_non_latin = pc.match_substring_regex(
            texts, rf"[^\x00-\x{{{_LATIN_END - 1:x}}}]"
        )
        latin_words = self._split_latin(pc.if_else(is_non_latin, "", texts))
        if not is_non_latin.true_count:
            return latin_words
        non_latin_words = pa.array(
            map(self._split_any, texts.filter(is_non_latin).tolist()), latin_words.type
        )
        take_indices = np.arange(len(texts))
        take_indices[pc.indices_nonzero(is_non_latin)] = len(texts) + np.arange(
            len(non_latin_words)
        )
        return pa.concat_arrays([latin_words, non_latin_words]).take(take_indices)

    def _split_latin(self, texts: pa.Array) -> pa.ListArray:
        joined = (
            from_binary_array(
                pc.binary_join_element_wise(texts, "", _END_SENTINEL), np.uint8
            )[0]
            .tobytes()
            .decode()
        )
        matches = pa.array(
            self._pattern.findall(joined.lower() if self._lower_case else joined),
            pa.string(),
        )
        is_sentinel = pc.equal(matches, _END_SENTINEL).to_numpy(zero_copy_only=False)
        return to_list_array(
            matches.filter(~is_sentinel),
            np.diff(np.flatnonzero(is_sentinel), prepend=-1) - 1,
        )

    def _split_any(self, text: str) -> list[str]:
        steps = self._unicode_steps
        words = steps.pre_tokenizer.pre_tokenize_str(
            steps.normalizer.normalize_str(text) if self._lower_case else text
        )
        return [bytes(map(self._byte_of.get, word)).decode() for word, _ in words]
