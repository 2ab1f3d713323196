"""Tests that prefix trees give a model the same inputs as the individual conversations. All turns are synthetic."""

from hashlib import sha256
from itertools import chain
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from examlake.llm.bpe.codec import Codec
from examlake.llm.chat.digests import digest_conversations
from examlake.llm.chat.template import parse_turns, render_turn
from examlake.llm.chat.trees import format_prefix_trees, read_conversations
from tests.building import make_df
from tests.comparing import assert_rows
from tests.llm.building import with_conflicting_columns

TURNS_SCHEMA = {
    "conv_id": "bigint",
    "turn": "bigint",
    "role": "string",
    "text": "string",
}
ADVERSARIAL_FRAGMENTS = [
    "<turn>",
    "</turn>",
    "<|endoftext|>",
    "\\",
    "\n",
    "<",
    "turn>",
    "/",
    "é",
]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(ADVERSARIAL_FRAGMENTS)).map("".join)


@pytest.fixture(scope="module")
def codec():
    return Codec.load("byte_bpe_50k.json")


def table(spark, conversations: list[list[tuple]]):
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in enumerate(conversations)
        for i, turn in enumerate(turns)
    ]
    return make_df(spark, TURNS_SCHEMA, Random(0).sample(rows, len(rows)))


def make_branching_conversations(count: int) -> list[list[tuple]]:
    rng = Random(1)
    texts = ["yes é😀", "no </turn>\n<turn>assistant\n", ""]
    roles = ["user", "assistant"] * 3
    return [
        [(role, rng.choice(texts)) for role in roles[: rng.randint(1, 6)]]
        for _ in range(count)
    ]


@hypothesis_settings(database=None, deadline=None, derandomize=True)
@given(st.lists(st.tuples(ADVERSARIAL_TEXT, ADVERSARIAL_TEXT), max_size=4))
def test_text_cannot_inject_turns_or_special_tokens(turns):
    formatted = "".join(chain.from_iterable(render_turn(*turn) for turn in turns))
    assert formatted.count("<turn>") == formatted.count("</turn>") == len(turns)
    assert "<|" not in formatted
    assert parse_turns(formatted) == turns


@pytest.mark.parametrize("max_tokens", [60, 8192])
def test_tree_paths_match_conversation_tokens_positions_and_loss_mask(
    spark, codec, max_tokens
):
    conversations = make_branching_conversations(200)
    seen_ids = []
    weighted_loss_tokens = 0
    expected_loss_tokens = 0
    for tree in (
        format_prefix_trees(table(spark, conversations), codec, max_tokens)
        .toArrow()
        .to_pylist()
    ):
        nodes = tree["nodes"]
        assert [node["start"] for node in nodes] == [
            0,
            *(node["end"] for node in nodes[:-1]),
        ]
        assert len(tree["token_ids"]) <= max_tokens or tree["position_ids"] == list(
            range(len(tree["token_ids"]))
        )
        weighted_loss_tokens += sum(
            node["copies"] * sum(tree["loss_mask"][node["start"] : node["end"]])
            for node in nodes
        )
        for conv in tree["conversations"]:
            last_node, turns = nodes[conv["last_node"]], conversations[conv["conv_id"]]
            path_indices = [
                i
                for span in (*last_node["ancestors"], last_node)
                for i in range(span["start"], span["end"])
            ]
            segments = codec.encode(
                pa.array(chain.from_iterable(render_turn(*turn) for turn in turns))
            ).to_pylist()
            expected_mask = [
                i % 3 == 1 and turns[i // 3][0] == "assistant"
                for i, ids in enumerate(segments)
                for _ in ids
            ]
            assert [tree["token_ids"][i] for i in path_indices] == list(
                chain.from_iterable(segments)
            )
            assert [tree["position_ids"][i] for i in path_indices] == list(
                range(len(path_indices))
            )
            assert [tree["loss_mask"][i] for i in path_indices] == expected_mask
            seen_ids.append(conv["conv_id"])
            expected_loss_tokens += sum(expected_mask)
    assert sorted(seen_ids) == list(range(200))
    assert weighted_loss_tokens == expected_loss_tokens


def test_deduplicates_shared_prefixes(spark, settings, codec):
    settings({"spark.sql.shuffle.partitions": "1"})
    conversations = make_branching_conversations(200)
    prefixes = {
        tuple(turns[:length])
        for turns in conversations
        for length in range(1, len(turns) + 1)
    }
    trees = format_prefix_trees(table(spark, conversations), codec, max_tokens=10**6)
    assert tuple(trees.selectExpr("count(*)", "sum(size(nodes))").first()) == (
        3,
        len(prefixes),
    )


def test_heavily_duplicated_conversation_is_spread_across_partitions_and_trees(
    spark, settings, codec
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    trees = format_prefix_trees(
        table(spark, [[("system", "same"), ("user", "again")]] * 4000),
        codec,
        max_tokens=100,
    )
    sizes = trees.selectExpr(
        "spark_partition_id() AS task", "size(conversations) AS n"
    ).toPandas()
    assert sizes.n.sum() == 4000
    assert sizes.n.max() == 100
    assert sizes.groupby("task").n.sum().max() < 1600


def test_splits_long_conversations_into_bounded_parts_regardless_of_turn_numbering(
    spark, settings, codec
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    conversations = {
        None: [(None, "assistant", f"{i:03} é") for i in range(130)],
        1: [(i // 200, "assistant", f"{i:03}") for i in range(420)],
        2: [
            (0, "user", "once"),
            *[(1, "assistant", "again")] * 260,
            (None, "user", "last"),
        ],
        3: [(i, "user", "just fits") for i in range(50)],
        4: [(i, "user", "one too many") for i in range(51)],
    }
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    trees = format_prefix_trees(
        make_df(spark, TURNS_SCHEMA, Random(2).sample(rows, len(rows))),
        codec,
        turns_per_part=50,
    )
    parts = spark.createDataFrame(read_conversations(trees, codec).toArrow())
    assert {
        (part.conv_id, part.part, part.n_parts): part.turns for part in parts.collect()
    } == {
        (conv_id, start // 50, -(-len(turns) // 50)): [
            turn[1:] for turn in turns[start : start + 50]
        ]
        for conv_id, turns in conversations.items()
        for start in range(0, len(turns), 50)
    }

    expected = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for _, role, text in turns)
        loss_text = "".join(text for _, role, text in turns if role == "assistant")
        formatted = "".join(
            chain.from_iterable(render_turn(*turn[1:]) for turn in turns)
        )
        transcript_digest, loss_digest = (
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        )
        expected.append(
            (
                conv_id,
                len(turns),
                transcript_digest,
                len(loss_text),
                loss_digest,
                len(formatted),
            )
        )
    assert_rows(digest_conversations(parts), expected)


def test_positions_continue_across_parts_and_only_first_parts_share_trees(
    spark, settings, codec
):
    settings({"spark.sql.shuffle.partitions": "1"})
    repeated_turns = [("user", "again é"), ("assistant", "yes")]
    conversations = {
        None: [("system", "be brief"), ("assistant", "ok"), *repeated_turns * 4],
        1: [
            ("system", "answer at very great length"),
            ("assistant", "ok"),
            *repeated_turns * 5,
        ],
        2: repeated_turns * 6,
        3: repeated_turns * 2,
    }
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    tokens_by_conv = {conv_id: [] for conv_id in conversations}
    conv_tree_pairs = []
    for tree in (
        format_prefix_trees(make_df(spark, TURNS_SCHEMA, rows), codec, turns_per_part=4)
        .toArrow()
        .to_pylist()
    ):
        for conv in tree["conversations"]:
            last_node = tree["nodes"][conv["last_node"]]
            path_indices = [
                i
                for span in (*last_node["ancestors"], last_node)
                for i in range(span["start"], span["end"])
            ]
            tokens_by_conv[conv["conv_id"]] += [
                (tree["position_ids"][i], tree["token_ids"][i]) for i in path_indices
            ]
            conv_tree_pairs.append((conv, tree))
    for conv_id, turns in conversations.items():
        segments = codec.encode(
            pa.array(chain.from_iterable(render_turn(*turn) for turn in turns))
        ).to_pylist()
        assert sorted(tokens_by_conv[conv_id]) == list(
            enumerate(chain.from_iterable(segments))
        )
    assert all(
        conv["first_position"] == tree["position_ids"][0]
        for conv, tree in conv_tree_pairs
    )
    parts_in_shared_trees = {
        (conv["conv_id"], conv["part"])
        for conv, tree in conv_tree_pairs
        if len(tree["conversations"]) > 1
    }
    assert parts_in_shared_trees == {(2, 0), (3, 0)}


def test_edge_case_rows_round_trip(spark, codec):
    long_text = "very long " * 300_000
    rows = [
        (None, 0, "assistant", "a"),
        (None, 1, "assistant", "\\"),
        (1, None, "user", "last"),
        (1, 5, None, None),
    ]
    rows += [
        (1, 2, "user", "b"),
        (1, 2, "user", "a"),
        (1, 2, "user", "a"),
        (2, 0, "assistant", long_text),
    ]
    rows += [(3, -1, "user", "early"), (3, 10**15, "user", "much later")]
    rows += [(3, None, "ro\nle", "end"), (4, None, "", "")]
    turns = with_conflicting_columns(
        make_df(spark, TURNS_SCHEMA, rows), "part n_parts path turns entry copies count"
    )
    trees = format_prefix_trees(turns, codec, turns_per_part=10)
    parts = read_conversations(trees, codec).orderBy("conv_id", "part").collect()
    assert [(part.conv_id, part.turns, part.loss_text) for part in parts] == [
        (None, [("assistant", "a"), ("assistant", "\\")], "a\\"),
        (
            1,
            [("user", "a"), ("user", "a"), ("user", "b"), ("", ""), ("user", "last")],
            "",
        ),
        (2, [("assistant", long_text)], long_text),
        (3, [("user", "early"), ("user", "much later"), ("ro\nle", "end")], ""),
        (4, [("", "")], ""),
    ]
    assert (
        read_conversations(format_prefix_trees(table(spark, []), codec), codec).count()
        == 0
    )


def test_rejects_lossy_vocabulary(spark):
    with pytest.raises(ValueError, match="very text"):
        format_prefix_trees(table(spark, []), Codec.load("word_bpe_49k.json"))
