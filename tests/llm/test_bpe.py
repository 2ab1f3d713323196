"""Tests that speculative BPE exactly matches the output of the tokenizers package."""

import hashlib
import json
import os
import struct
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from examlake.llm import queries
from examlake.llm.arrays import to_list_array
from examlake.llm.bpe.codec import Codec
from examlake.llm.bpe.encoding import (
    decode_documents,
    encode_documents,
    round_trip_documents,
)
from examlake.llm.bpe.merges import MergeTable
from tests.building import make_df
from tests.llm.building import (
    DOCUMENTS,
    by_id,
    make_documents_df,
    plan_uses_operator,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [
    *("the", "It's", "I'LL", "'re", "''s", "thtion", "aaaa", "2026", "½²", "...", "!?"),
    *("<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "<|", "</w>"),
    *(
        " ",
        " ",
        "  ",
        "\n",
        "\t\r\n",
        "\x00",
        "\x1c",
        "\x85",
        "\xa0",
        "\u2028",
        "\u200b",
    ),
    *(
        "é",
        "e\u0301",
        "\u0301",
        "İ",
        "ẞ",
        "ΟΔΟΣ",
        "\u212a",
        "中文",
        "한글",
        "😀",
        "\ufffd",
        "\U0010ffff",
    ),
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def vocabulary(request) -> tuple[Codec, Tokenizer]:
    return Codec.load(request.param), Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], request.param))
    )


def assert_matches_reference_tokenizer(vocabulary, texts):
    codec, reference = vocabulary
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]
    encoded = codec.encode(pa.array(texts, pa.string()))
    for text, ids, expected_ids in zip(
        texts, encoded.to_pylist(), expected, strict=True
    ):
        assert ids == expected_ids, ascii(text[:200])
    assert codec.decode(encoded).to_pylist() == reference.decode_batch(
        expected, skip_special_tokens=False
    )


def apply_merges_sequentially(
    word: list[int], merges: list[tuple[int, int, int]]
) -> list[int]:
    merge_ranks = {(left, right): rank for rank, (left, right, _) in enumerate(merges)}
    while candidates := [
        (merge_ranks[pair], i)
        for i, pair in enumerate(zip(word, word[1:]))
        if pair in merge_ranks
    ]:
        rank, i = min(candidates)
        word = [*word[:i], merges[rank][2], *word[i + 2 :]]
    return word


def test_edge_case_texts_match_reference(vocabulary):
    rng = Random(1)
    random_texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(12)))
        for _ in range(5000)
    ]
    assert_matches_reference_tokenizer(
        vocabulary, [None, "", *EDGE_CASE_FRAGMENTS, *random_texts]
    )


def test_latin_and_sampled_unicode_characters_match_reference(vocabulary):
    code_points = [
        *range(0x400),
        *range(0x400, 0xD800, 7),
        *range(0xE000, 0x110000, 61),
    ]
    assert_matches_reference_tokenizer(
        vocabulary, [f"A{chr(cp)}b {chr(cp)}{chr(cp)} 1{chr(cp)}" for cp in code_points]
    )


def test_very_long_words_match_reference(vocabulary):
    rng = Random(2)
    assert_matches_reference_tokenizer(
        vocabulary, ["a" * 30_001, "=" * 65, "".join(rng.choices("etaoinsh", k=60_000))]
    )


@pytest.mark.parametrize("seed", range(20))
def test_verification_rejects_exactly_the_incorrect_proposals(seed):
    rng = Random(seed)
    merges = []
    token_symbols = [(0,), (1,), (2,)]
    while len(merges) < 25:
        left, right = (
            rng.randrange(rng.randint(1, len(token_symbols))) for _ in range(2)
        )
        if token_symbols[left] + token_symbols[right] not in token_symbols:
            merges.append((left, right, len(token_symbols)))
            token_symbols.append(token_symbols[left] + token_symbols[right])
    merge_table = MergeTable(np.array(merges), len(token_symbols))
    words = [
        rng.choices([0, 0, 0, 1, 2], k=rng.choice([1, 2, 5, 9, 14, 70]))
        for _ in range(300)
    ]
    symbols = np.concatenate(words).astype(np.int32)
    lengths = np.array([len(word) for word in words])
    expected = [apply_merges_sequentially(word, merges) for word in words]

    proposal = merge_table.propose(symbols, lengths)
    incorrect_indices = [
        i
        for i, proposed_ids in enumerate(to_list_array(*proposal).to_pylist())
        if proposed_ids != expected[i]
    ]
    assert 0 < len(incorrect_indices) < len(words)
    assert sorted(merge_table.failing_words(*proposal)) == incorrect_indices
    assert merge_table.encode(symbols, lengths).to_pylist() == expected


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(vocabulary):
    codec, reference = vocabulary
    ids = [[127, 10**6, 65], [10**6], []]
    assert codec.decode(pa.array([*ids, None, [None, -1]])).to_pylist() == [
        *reference.decode_batch(ids, False),
        "",
        "",
    ]


@pytest.mark.parametrize(
    "change", [{"normalizer": {"type": "NFKC"}}, {"decoder": {"type": "Metaspace"}}]
)
def test_rejects_unsupported_tokenizer_config(change):
    spec = json.loads(
        Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text("utf-8")
    )
    with pytest.raises(ValueError, match="supported"):
        Codec(spec | change)


def test_edge_case_rows_round_trip_losslessly(spark):
    codec = Codec.load("byte_bpe_50k.json")
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "twice é"),
        (3, "twice é"),
        (4, "very long " * 500_000),
        (5, " "),
    ]
    docs = with_conflicting_columns(
        make_df(
            spark,
            DOCUMENTS,
            [{"doc_id": doc_id, "text": text} for doc_id, text in rows],
        ),
        "token_ids decoded",
    )
    expected = [{"doc_id": doc_id, "text": text or ""} for doc_id, text in rows]
    decoded = decode_documents(encode_documents(docs, codec), codec)
    assert by_id(decoded) == expected
    assert (
        by_id(round_trip_documents(docs, codec).selectExpr("doc_id", "decoded AS text"))
        == expected
    )
    assert not plan_uses_operator(decoded, "Exchange")
    assert round_trip_documents(make_documents_df(spark, []), codec).count() == 0


def test_sample_corpus_digests_match_reference(spark, corpus_dir, corpus):
    reference = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE))
    )
    for doc, row in zip(
        corpus, by_id(queries.token_digests(spark, corpus_dir)), strict=True
    ):
        ids = reference.encode(doc["text"], add_special_tokens=False).ids
        hash_inputs = (
            struct.pack(f"<{len(ids)}I", *ids),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        assert list(row.values()) == [
            doc["doc_id"],
            len(ids),
            *(hashlib.sha256(x).hexdigest() for x in hash_inputs),
        ]
