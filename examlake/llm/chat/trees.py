"""Pack conversations into prefix trees.

When conversations share a prefix, such as a system prompt or a question with several answers, a training
batch needs those turns only once. A tree stores its turns in depth-first order. Position ids count from the
root along each path, and a token attends to its ancestors' intervals and to the earlier tokens of its own
turn, so a model computes exactly what it would on the separate conversations.

Sorting conversations by their turns gives a depth-first traversal of the corpus-wide prefix tree. Spark's
range partitions are balanced, so a prompt shared by every conversation does not cause skew.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    ceil,
    col,
    collect_list,
    count,
    expr,
    flatten,
    isnull,
    length,
    lit,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from examlake.llm.arrays import list_lengths, split_batch_by_weight, to_list_array
from examlake.llm.bpe.codec import Codec
from examlake.llm.chat.template import escape, parse_turns, render_turn, unescape
from examlake.llm.columns import text_or_empty
from examlake.operators.joins import lookup_join
from examlake.runtime import write_through

SLICE_CHARACTERS = 2 << 20
SLICE_TOKENS = 1 << 19

_INTERVAL_FIELDS = {"start": pa.int32(), "end": pa.int32()}
_NODE_TYPE = pa.struct(
    _INTERVAL_FIELDS
    | {
        "parent": pa.int32(),
        "copies": pa.int32(),
        "ancestors": pa.list_(pa.struct(_INTERVAL_FIELDS)),
    }
)
_PART_KEY_FIELDS = {"conv_id": pa.int64(), "part": pa.int64(), "n_parts": pa.int64()}
_PART_POSITION_FIELDS = _PART_KEY_FIELDS | {"first_position": pa.int64()}
_PART_LENGTH_SCHEMA = pa.schema(_PART_KEY_FIELDS | {"n_tokens": pa.int64()})
TREE_SCHEMA = pa.schema(
    {
        "token_ids": pa.list_(pa.int32()),
        "position_ids": pa.list_(pa.int64()),
        "loss_mask": pa.list_(pa.bool_()),
        "nodes": pa.list_(_NODE_TYPE),
        "conversations": pa.list_(
            pa.struct(_PART_POSITION_FIELDS | {"last_node": pa.int32()})
        ),
    }
)
_TURNS_TYPE = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))
DECODED_PART_SCHEMA = pa.schema(
    _PART_KEY_FIELDS
    | {"formatted": pa.string(), "turns": _TURNS_TYPE, "loss_text": pa.string()}
)


class _Turn(NamedTuple):
    role: str
    text: str
    token_ids: np.ndarray
    loss_mask: np.ndarray


class _PrefixTree:
    """A prefix tree built incrementally from conversations added in depth-first order."""

    def __init__(self):
        self.turns = []
        self.nodes = []
        self.first_positions = []
        self.conversations = []
        self.path, self.n_tokens = [], 0

    def shared_turns(self, turns: list[_Turn]) -> int:
        """Return the length of the common prefix of ``turns`` and the most recently added path."""
        matches = (
            self.turns[node][:2] == turn[:2]
            for node, turn in zip(self.path, turns, strict=False)
        )
        return sum(takewhile(bool, matches))

    def has_room(self, metadata: dict, turns: list[_Turn], max_tokens: int) -> bool:
        """Return whether a conversation shares the root and fits in this tree.

        Duplicates add no tokens, so the conversation count is also capped at ``max_tokens``.
        """
        if metadata["part"] or self.conversations[-1]["part"]:
            # A continuation part has its own preceding context, so even identical turns cannot be shared.
            return False
        n_shared = self.shared_turns(turns)
        n_tokens = self.n_tokens + sum(len(turn.token_ids) for turn in turns[n_shared:])
        return (
            n_shared > 0
            and (n_tokens <= max_tokens or n_shared == len(turns))
            and len(self.conversations) < max_tokens
        )

    def add(self, metadata: dict, turns: list[_Turn]) -> None:
        del self.path[self.shared_turns(turns) :]
        for turn in turns[len(self.path) :]:
            parent = self.path[-1] if self.path else None
            ancestors = (
                [] if parent is None else _get_visible_intervals(self.nodes[parent])
            )
            start, self.n_tokens = self.n_tokens, self.n_tokens + len(turn.token_ids)
            self.path.append(len(self.nodes))
            self.turns.append(turn)
            self.first_positions.append(
                metadata["first_position"]
                + sum(span["end"] - span["start"] for span in ancestors)
            )
            self.nodes.append(
                dict(
                    start=start,
                    end=self.n_tokens,
                    parent=parent,
                    copies=0,
                    ancestors=ancestors,
                )
            )
        for node in self.path:
            self.nodes[node]["copies"] += 1
        self.conversations.append(metadata | {"last_node": self.path[-1]})

    def as_row(self) -> dict:
        positioned_turns = zip(self.first_positions, self.turns, strict=True)
        positions = [
            np.arange(start, start + len(turn.token_ids), dtype=np.int64)
            for start, turn in positioned_turns
        ]
        return {
            "token_ids": np.concatenate([turn.token_ids for turn in self.turns]),
            "position_ids": np.concatenate(positions),
            "loss_mask": np.concatenate([turn.loss_mask for turn in self.turns]),
            "nodes": self.nodes,
            "conversations": self.conversations,
        }


def _get_visible_intervals(node: dict) -> list[dict]:
    """Return the token intervals of a node's ancestors and the node itself, merging adjacent intervals."""
    *earlier, last = node["ancestors"] or [
        {"start": node["start"], "end": node["start"]}
    ]
    if last["end"] == node["start"]:
        return [*earlier, {"start": last["start"], "end": node["end"]}]
    return [*earlier, last, {"start": node["start"], "end": node["end"]}]


def format_prefix_trees(
    turns_df: DataFrame,
    codec: Codec,
    max_tokens: int = 8192,
    turns_per_part: int = 4096,
    loss_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Pack rows of ``conv_id``, ``turn``, ``role`` and ``text`` into prefix trees, one row per tree.

    ``token_ids``, ``position_ids`` and ``loss_mask`` have one entry per token. The mask selects exactly the text of
    turns whose role is in ``loss_roles``. For each turn, ``nodes`` holds its token interval ``[start, end)``, its
    ``parent``, the intervals of its ``ancestors``, and ``copies``, the number of conversations that share it, to be
    used as its loss weight. ``conversations`` holds each conversation's ``last_node``.

    When a tree would exceed ``max_tokens``, a new tree is started that repeats the shared turns. Nothing is
    truncated: a longer conversation gets its own tree. Partitioning affects which conversations share a tree, but
    not their decoded content.

    A conversation with more than ``turns_per_part`` turns, regardless of numbering, is split into ``n_parts`` parts
    of at most that size, so an unbounded log is never collected in a single task. Each zero-based ``part`` is listed
    in ``conversations`` with its ``first_position``, the token count of the preceding parts, and position ids
    continue from that offset. Every part after the first gets its own tree. Intervals refer only to their own row.
    A token also attends to all ``first_position`` tokens of the preceding parts, so a model must process a
    conversation's parts in order.

    Null roles and texts are treated as empty strings. Null turn numbers sort last, ties are broken by role and text,
    and duplicate rows are kept as repeated turns. Rows with a null ``conv_id`` form one conversation. Empty input
    produces no trees. Other columns are ignored.
    """
    if not codec.is_lossless or any(
        token in escape(token) for token in codec.special_tokens
    ):
        raise ValueError(
            "The vocabulary must decode to the very text, and its special tokens must start with '<|'."
        )

    def build_tree_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        trees = _build_trees(_tokenize(batches, codec, loss_roles), max_tokens)
        for rows in _batch_by_weight(
            ((tree.as_row(), tree.n_tokens) for tree in trees), SLICE_TOKENS
        ):
            yield pa.RecordBatch.from_pylist(rows, TREE_SCHEMA)

    path = transform("turns", lambda turn: xxhash64(turn["role"], turn["text"]))
    # Continuation parts share no turns, so scatter them by hash to keep conversations with a common prefix adjacent.
    path = when(col("part") == 0, path).otherwise(array(xxhash64("conv_id", "part")))
    sort_keys = ["path", "conv_id", "part"]
    parts_df = (
        _build_conversation_parts(turns_df, codec, turns_per_part)
        .withColumn("path", path)
        .repartitionByRange(*sort_keys)
    )
    return (
        parts_df.sortWithinPartitions(*sort_keys)
        .drop("path")
        .mapInArrow(build_tree_batches, from_arrow_schema(TREE_SCHEMA))
    )


def read_conversations(trees_df: DataFrame, codec: Codec) -> DataFrame:
    """Decode each conversation part from the tokens on its tree path, as a model would see it.

    Returns ``conv_id``, ``part``, ``n_parts``, the ``formatted`` text, its parsed ``turns``, and ``loss_text``, the
    unescaped text selected by the loss mask.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for paths in _batch_by_weight(
            ((path, len(path[1])) for path in _iter_conversation_paths(batches)),
            SLICE_TOKENS,
        ):
            metadata_rows, *token_lists = zip(*paths, strict=True)
            list_arrays = (
                to_list_array(np.concatenate(seqs), [len(ids) for ids in seqs])
                for seqs in token_lists
            )
            decoded = (codec.decode(ids).to_pylist() for ids in list_arrays)
            rows = [
                metadata
                | {
                    "formatted": formatted,
                    "turns": parse_turns(formatted),
                    "loss_text": unescape(loss_text),
                }
                for metadata, formatted, loss_text in zip(
                    metadata_rows, *decoded, strict=True
                )
            ]
            yield pa.RecordBatch.from_pylist(rows, DECODED_PART_SCHEMA)

    projected_df = trees_df.select("token_ids", "loss_mask", "nodes", "conversations")
    return projected_df.mapInArrow(
        decode_batches, from_arrow_schema(DECODED_PART_SCHEMA)
    )


def _build_conversation_parts(
    turns_df: DataFrame, codec: Codec, turns_per_part: int
) -> DataFrame:
    """Return one row per conversation part, with its ``turns``, ``n_characters`` and ``first_position``."""
    role = text_or_empty("role").alias("role")
    text = text_or_empty().alias("text")
    entry = struct(
        isnull("turn").alias("is_last"),
        col("turn").cast("long").alias("turn"),
        role,
        text,
    )
    entries_df = turns_df.select(col("conv_id").cast("long"), entry.alias("entry"))
    multi_part_ids_df = write_through(
        entries_df.groupBy("conv_id")
        .count()
        .where(col("count") > turns_per_part)
        .drop("count")
    )

    short_conv_df = lookup_join(
        entries_df, multi_part_ids_df, ["conv_id"], "left_anti"
    ).selectExpr("*", "0L part", "1L n_parts", "1 copies")
    single_part_df = _collect_turns_by_part(short_conv_df).selectExpr(
        "*", "0L first_position"
    )
    if multi_part_ids_df.isEmpty():
        return single_part_df
    parts_df = _collect_turns_by_part(
        _split_into_parts(
            lookup_join(entries_df, multi_part_ids_df, ["conv_id"], "left_semi"),
            turns_per_part,
        )
    )
    return single_part_df.unionByName(
        lookup_join(
            parts_df, _compute_part_offsets(parts_df, codec), ["conv_id", "part"]
        )
    )


def _compute_part_offsets(parts_df: DataFrame, codec: Codec) -> DataFrame:
    """Compute each part's token offset within its conversation.

    Parts are tokenized independently, and only their token counts are shuffled to one task per conversation.
    """

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for metadata, turns in _tokenize(batches, codec, loss_roles=()):
            n_tokens = sum(len(turn.token_ids) for turn in turns)
            yield pa.RecordBatch.from_pylist(
                [metadata | {"n_tokens": n_tokens}], _PART_LENGTH_SCHEMA
            )

    lengths_df = parts_df.mapInArrow(
        count_tokens, from_arrow_schema(_PART_LENGTH_SCHEMA)
    )
    offset = F.sum("n_tokens").over(
        Window.partitionBy("conv_id").orderBy("part")
    ) - col("n_tokens")
    return write_through(
        lengths_df.select("conv_id", "part", offset.alias("first_position"))
    )


def _collect_turns_by_part(entries_df: DataFrame) -> DataFrame:
    """Aggregate entries into one row per part, with its sorted ``turns`` and their total ``n_characters``."""
    sorted_entries = sort_array(collect_list(struct("entry", "copies")))
    return entries_df.groupBy(*_PART_KEY_FIELDS).agg(
        flatten(
            transform(sorted_entries, lambda x: array_repeat(x["entry"], x["copies"]))
        ).alias("turns"),
        F.sum(length("entry.text").cast("long") * col("copies")).alias("n_characters"),
    )


def _split_into_parts(entries_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Assign each distinct ``entry`` to conversation parts, with the number of its ``copies`` in each ``part``.

    To avoid skew, turns are range-partitioned and only the per-range counts are shuffled to one task per conversation.
    """

    def sum_preceding_copies(order_col: str, *partition_cols: str) -> Column:
        return F.sum("copies").over(
            Window.partitionBy(*partition_cols).orderBy(order_col)
        ) - col("copies")

    distinct_df = entries_df.groupBy("conv_id", "entry").agg(count("*").alias("copies"))
    partitioned_df = write_through(
        distinct_df.repartitionByRange("conv_id", "entry").withColumn(
            "range", spark_partition_id()
        )
    )
    range_counts_df = partitioned_df.groupBy("conv_id", "range").agg(
        F.sum("copies").alias("copies")
    )
    n_parts = ceil(
        F.sum("copies").over(Window.partitionBy("conv_id")) / turns_per_part
    ).alias("n_parts")
    offsets_df = write_through(
        range_counts_df.select(
            "conv_id",
            "range",
            n_parts,
            sum_preceding_copies("range", "conv_id").alias("start"),
        )
    )
    return (
        lookup_join(partitioned_df, offsets_df, ["conv_id", "range"])
        .withColumn(
            "start", col("start") + sum_preceding_copies("entry", "conv_id", "range")
        )
        .withColumns(
            {"stop": col("start") + col("copies"), "width": lit(turns_per_part)}
        )
        .withColumn(
            "part", expr("explode(sequence(start div width, (stop - 1) div width))")
        )
        .selectExpr(
            *_PART_KEY_FIELDS,
            "entry",
            "int(least(stop, (part + 1) * width) - greatest(start, part * width)) AS copies"
        )
    )


def _tokenize(
    batches: Iterator[pa.RecordBatch], codec: Codec, loss_roles: Sequence[str]
) -> Iterator[tuple[dict, list[_Turn]]]:
    """Tokenize turns, encoding header, body and footer separately so that no token spans a loss mask boundary."""
    for input_batch in batches:
        for batch in split_batch_by_weight(
            input_batch, input_batch["n_characters"].to_numpy(), SLICE_CHARACTERS
        ):
            conversations = [
                [(turn["role"], turn["text"]) for turn in conv]
                for conv in batch["turns"].to_pylist()
            ]
            unique_turns = list(dict.fromkeys(chain.from_iterable(conversations)))
            segments = codec.encode(
                pa.array(
                    [
                        segment
                        for turn in unique_turns
                        for segment in render_turn(*turn)
                    ],
                    pa.string(),
                )
            )
            has_loss = [
                flag
                for role, _ in unique_turns
                for flag in (False, role in loss_roles, False)
            ]
            turn_boundaries = segments.offsets.to_numpy()[3:-1:3]
            ids = np.split(segments.flatten().to_numpy(), turn_boundaries)
            masks = np.split(
                np.repeat(has_loss, list_lengths(segments)), turn_boundaries
            )
            encoded = {
                turn: _Turn(*turn, *rest)
                for turn, *rest in zip(unique_turns, ids, masks, strict=True)
            }
            metadata_rows = batch.drop_columns(["turns", "n_characters"]).to_pylist()
            for metadata, turns in zip(metadata_rows, conversations, strict=True):
                yield metadata, [encoded[turn] for turn in turns]


def _build_trees(
    conversations: Iterable[tuple[dict, list[_Turn]]], max_tokens: int
) -> Iterator[_PrefixTree]:
    tree = _PrefixTree()
    for metadata, turns in conversations:
        if tree.nodes and not tree.has_room(metadata, turns, max_tokens):
            yield tree
            tree = _PrefixTree()
        tree.add(metadata, turns)
    if tree.nodes:
        yield tree


def _iter_conversation_paths(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, np.ndarray, np.ndarray]]:
    """Yield each conversation's metadata, the token ids on its path, and the subset selected by the loss mask."""
    for batch in batches:
        for row_idx, tree in enumerate(
            batch.select(["nodes", "conversations"]).to_pylist()
        ):
            ids = batch["token_ids"][row_idx].values.to_numpy()
            mask = batch["loss_mask"][row_idx].values.to_numpy(zero_copy_only=False)
            for metadata in tree["conversations"]:
                intervals = _get_visible_intervals(
                    tree["nodes"][metadata.pop("last_node")]
                )
                path_indices = np.concatenate(
                    [np.arange(span["start"], span["end"]) for span in intervals]
                )
                yield metadata, ids[path_indices], ids[path_indices[mask[path_indices]]]


def _batch_by_weight(
    weighted_items: Iterable[tuple], target_weight: int
) -> Iterator[list]:
    """Batch the items of (item, weight) pairs into lists with a total weight of about ``target_weight``."""
    batch, batch_weight = [], 0
    for item, weight in weighted_items:
        batch.append(item)
        batch_weight += weight
        if batch_weight >= target_weight:
            yield batch
            batch, batch_weight = [], 0
    if batch:
        yield batch
