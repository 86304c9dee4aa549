"""Tokenize chat conversations into token ids with a loss mask.

Each turn is formatted as `<turn>` role `<text>` content `</turn>`. Roles and contents are encoded
separately, with special token ids inserted between them. No token spans a segment boundary, so the
mask offsets depend only on segment lengths. Special tokens that appear in the text are escaped,
which also keeps the plain-text form of a conversation unambiguous.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterable, Sequence
from itertools import groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.arrays import to_list_array, lengths_to_offsets
from tillhouse.llm.corpus import Batches, broadcast, read_vocabulary
from tillhouse.operators.sequence import add_group_positions

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern for GPT-2-style byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MARKERS = "<turn>", "<text>", "</turn>"

# Escaping doubles each backslash and inserts one after the first character of each special token.
ESCAPE_PATTERN = re.compile(r"\\|<(?=%s)" % "|".join(marker[1:] for marker in MARKERS))
UNESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)

# Very long whitespace runs overflow the tokenizer's regex engine, so they are split first.
LONG_WHITESPACE_PATTERN = re.compile(r"(?<!\s)\s{65536,}")

MAX_PARTS_PER_BATCH = 256


class ChatTemplate:
    """A byte-level BPE tokenizer with three special tokens appended to its vocabulary."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.reserved = (
            np.arange(len(MARKERS), dtype=np.int32) + max(ranks.values()) + 1
        )
        special_tokens = dict(zip(MARKERS, self.reserved.tolist()))
        self.encoding = tiktoken.Encoding(
            "chat",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )

    def assemble(
        self, turns: Sequence[tuple[str, str]], trained_role: str, train_on_end: bool
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode (role, text) turns as concatenated token ids, a loss mask and turn offsets."""
        segments = [self._encode(escape(segment)) for turn in turns for segment in turn]
        role_lengths, text_lengths = np.reshape(list(map(len, segments)), (-1, 2)).T
        ones = np.ones_like(role_lengths)
        offsets = lengths_to_offsets(
            np.column_stack([ones, role_lengths, ones, text_lengths, ones]).ravel()
        )
        segment_starts = offsets[:-1].reshape(-1, 5)

        ids = np.full(offsets[-1], -1, np.int32)
        ids[segment_starts[:, ::2]] = self.reserved
        ids[ids < 0] = np.concatenate(segments)

        trained_starts = segment_starts[[role == trained_role for role, _ in turns]]
        mask_deltas = np.zeros(len(ids) + 1, np.int8)
        mask_deltas[trained_starts[:, 3]] += 1
        mask_deltas[trained_starts[:, 4] + train_on_end] -= 1
        return ids, np.cumsum(mask_deltas[:-1], dtype=np.int8) > 0, offsets[::5]

    def render(self, ids: np.ndarray) -> str:
        """Decode token ids to formatted text, keeping special tokens and escapes."""
        return self.encoding.decode(ids.tolist())

    def turns(self, ids: np.ndarray) -> list[tuple[str, str]]:
        """Decode token ids back into (role, text) turns."""
        spans = pairwise(np.flatnonzero(ids >= self.reserved[0]))
        segments = [
            unescape(self.render(ids[start + 1 : stop])) for start, stop in spans
        ]
        return list(zip(segments[::3], segments[1::3]))

    def trained_text(self, ids: np.ndarray, mask: np.ndarray) -> str:
        """Return the unescaped text of the tokens selected by the loss mask."""
        return unescape(self.render(ids[mask]))

    def _encode(self, segment: str) -> np.ndarray:
        matches = (
            LONG_WHITESPACE_PATTERN.finditer(segment) if len(segment) >= 2**16 else ()
        )
        bounds = [
            0,
            *(i for match in matches for i in range(*match.span(), 2**16)),
            len(segment),
        ]
        chunks = (
            self.encoding.encode_ordinary(segment[a:b]) for a, b in pairwise(bounds)
        )
        return np.concatenate([np.array(chunk, np.int32) for chunk in chunks])


def load_template(
    spark: SparkSession, vocabulary_path: str | None = None
) -> ChatTemplate:
    """Load a chat template from a tiktoken rank file, by default from $TOKENIZER_DIR."""
    fields = read_vocabulary(spark, vocabulary_path, DEFAULT_VOCABULARY).split()
    return ChatTemplate(
        dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
    )


def escape(text: str) -> str:
    return ESCAPE_PATTERN.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    return UNESCAPE_PATTERN.sub(r"\1", text)


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate,
    trained_role: str = "assistant",
    train_on_end: bool = False,
    part_chars: int = 2**20,
) -> DataFrame:
    """Tokenize turns into rows of `conv_id`, `part`, `is_whole`, `input_ids` and `loss_mask`.

    The input needs `conv_id`, `turn`, `role` and `text`. A conversation shorter than `part_chars`
    characters becomes one row with `is_whole` set. Longer ones are split into parts at turn
    boundaries, so they need not fit in memory. The loss mask selects the text of `trained_role`
    turns, plus their end-of-turn tokens if `train_on_end` is set.

    Null roles and texts are treated as empty. Null turn numbers sort last, ties are broken by role
    and then text, and duplicate rows are kept. Rows with a null `conv_id` form one conversation.
    Text is never truncated, other columns are ignored, and empty input gives empty output.
    """
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    turn_chars = F.length(role) + F.length(text) + len("".join(MARKERS))
    sized_df = turns_df.select("conv_id", "turn", role, text, turn_chars.alias("chars"))
    order_by = [F.col("turn").asc_nulls_last(), "role", "text"]
    numbered_df = add_group_positions(sized_df, order_by, ["conv_id"], running="chars")
    parts_df = numbered_df.groupBy(
        "conv_id", F.expr(f"(running - chars) div {part_chars} AS part")
    ).agg(
        (F.max("running") < part_chars).alias("is_whole"),
        F.sort_array(F.collect_list(F.struct("position", "role", "text"))).alias(
            "turns"
        ),
    )

    token_schema = StructType.fromDDL("input_ids array<int>, loss_mask array<boolean>")
    schema = StructType([*parts_df.schema[:3], *token_schema])
    arrow_schema = to_arrow_schema(schema)
    template_bc = broadcast(turns_df.sparkSession, template)

    def encode_batches(batches: Batches) -> Batches:
        for batch in _split_batches(batches):
            *key_cols, turn_lists = batch.columns
            _, roles, texts = turn_lists.flatten().flatten()
            turns = list(zip(roles.to_pylist(), texts.to_pylist()))
            ids, mask, turn_offsets = template_bc.value.assemble(
                turns, trained_role, train_on_end
            )
            offsets = turn_offsets[
                lengths_to_offsets(turn_lists.value_lengths().to_numpy())
            ]
            yield pa.record_batch(
                [*key_cols, to_list_array(ids, offsets), to_list_array(mask, offsets)],
                arrow_schema,
            )

    return parts_df.mapInArrow(encode_batches, schema)


def compute_conversation_digests(
    formatted_df: DataFrame, template: ChatTemplate
) -> DataFrame:
    """Compute checksums and counts to validate conversations against their source or another run.

    Returns one row per `conv_id` with `n_turns`, `turns_sha256` (over each newline-terminated role
    and text), `loss_chars` and `loss_sha256` (over the text selected by the loss mask),
    `formatted_chars` and `n_tokens`. Hashing is order-dependent, so the parts of a long
    conversation are sorted and hashed incrementally.
    """

    def hash_if_whole(text: Column) -> Column:
        return F.when(F.col("is_whole"), F.sha2(text, 256)).otherwise(text)

    turn_texts = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    parts_df = decode_conversations(formatted_df, template).select(
        "part",
        "is_whole",
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        hash_if_whole(F.array_join(turn_texts, "")).alias("turns_sha256"),
        F.length("trained").cast("bigint").alias("loss_chars"),
        hash_if_whole(F.col("trained")).alias("loss_sha256"),
        F.col("chars").alias("formatted_chars"),
        "n_tokens",
    )
    schema = parts_df.schema[2:]
    arrow_schema = to_arrow_schema(schema)

    def digest_batches(batches: Batches) -> Batches:
        rows = (part for batch in _split_batches(batches) for part in batch.to_pylist())
        conversations = (
            _merge_parts(parts) for _, parts in groupby(rows, itemgetter("conv_id"))
        )
        while digests := list(islice(conversations, MAX_PARTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(digests, arrow_schema)

    sorted_df = parts_df.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return sorted_df.mapInArrow(digest_batches, schema)


def decode_conversations(formatted_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Decode each conversation part into its `turns`, `trained` text, `chars` and `n_tokens`."""
    decoded_ddl = """
        turns array<struct<role: string, text: string>>, trained string,
        chars bigint, n_tokens bigint
    """
    parts_df = formatted_df.select(
        "conv_id", "part", "is_whole", "input_ids", "loss_mask"
    )
    schema = StructType([*parts_df.schema[:3], *StructType.fromDDL(decoded_ddl)])
    arrow_schema = to_arrow_schema(schema)
    template_bc = broadcast(parts_df.sparkSession, template)

    def decode_part(*list_scalars: pa.ListScalar) -> tuple:
        ids, mask = (
            scalar.values.to_numpy(zero_copy_only=False) for scalar in list_scalars
        )
        decoder = template_bc.value
        return (
            decoder.turns(ids),
            decoder.trained_text(ids, mask),
            len(decoder.render(ids)),
            len(ids),
        )

    def decode_batches(batches: Batches) -> Batches:
        for batch in _split_batches(batches):
            decoded_cols = zip(
                *map(decode_part, batch["input_ids"], batch["loss_mask"])
            )
            yield pa.record_batch([*batch.columns[:3], *decoded_cols], arrow_schema)

    return parts_df.mapInArrow(decode_batches, schema)


def _merge_parts(parts: Iterable[dict]) -> dict:
    """Sum counts and hash text across a conversation's parts. Whole ones are already hashed."""
    hashers = {name: hashlib.sha256() for name in ("turns_sha256", "loss_sha256")}
    totals = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars", "n_tokens"), 0)
    for part in parts:
        if part["is_whole"]:
            return part
        totals = {name: total + part[name] for name, total in totals.items()}
        for name, hasher in hashers.items():
            hasher.update(part[name].encode())
    return (
        part | totals | {name: hasher.hexdigest() for name, hasher in hashers.items()}
    )


def _split_batches(batches: Batches) -> Batches:
    for batch in batches:
        for start in range(0, len(batch), MAX_PARTS_PER_BATCH):
            yield batch.slice(start, MAX_PARTS_PER_BATCH)
