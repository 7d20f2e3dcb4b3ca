"""Compute checksums of formatted conversations from the rendered text, to reconcile a training set with its source."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from sunledger.llm.batches import Batches, make_arrow_udf, map_batches
from sunledger.llm.chat import INSTRUCTION_TEMPLATE, ChatTemplate

_ROWS_PER_BATCH = 10_000
_AUDIT_SCHEMA = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
_AUDIT_ARROW_TYPE = pa.struct(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)

# DuckDB query that computes the same checksums from the source rows.
CONVERSATION_DIGESTS_SQL = """
WITH turns AS (SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations),
joined AS (
    SELECT conv_id, count(*) AS n_turns,
        string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn NULLS LAST, role, text) AS spoken,
        string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn NULLS LAST, role, text) AS trained
    FROM turns GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(spoken) AS turns_sha256, length(trained) AS loss_chars, sha256(trained) AS loss_sha256
FROM joined
"""


def audit_conversations(
    formatted_df: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Parse the output of ``format_conversations`` and return one audit row per conversation.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. ``loss_chars`` and ``loss_sha256``
    cover the unescaped text selected by the loss mask. Rows marked ``whole`` are hashed map-side, so their text is
    not shuffled. Partial SHA-256 digests cannot be merged, so the parts of a split conversation are streamed in order
    through a single task, with at most one batch in memory at a time.
    """
    is_whole = col("whole")
    sort_columns = ["conv_id", "whole", "section", "part"]
    audit_udf = make_arrow_udf(
        formatted_df.sparkSession,
        partial(_audit_unsplit_conversations, template),
        _AUDIT_SCHEMA,
    )
    partial_audits_df = formatted_df.select(
        *sort_columns,
        audit_udf(when(is_whole, struct("conv_id", "text", "loss_mask"))).alias(
            "audit"
        ),
        *(when(~is_whole, col(name)).alias(name) for name in ("text", "loss_mask")),
    )
    sorted_df = partial_audits_df.repartition("conv_id").sortWithinPartitions(
        *sort_columns
    )
    return map_batches(sorted_df, partial(_audit_batches, template), _AUDIT_SCHEMA)


def _audit_unsplit_conversations(template: ChatTemplate, rows: pa.Array) -> pa.Array:
    return pa.array(
        [
            row and _audit_conversation(template, row["conv_id"], [row])
            for row in rows.to_pylist()
        ],
        _AUDIT_ARROW_TYPE,
    )


def _audit_batches(template: ChatTemplate, batches: Batches) -> Batches:
    audits = _iter_audits(
        template, (part for batch in batches for part in batch.to_pylist())
    )
    while chunk := list(islice(audits, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_struct_array(pa.array(chunk, _AUDIT_ARROW_TYPE))


def _iter_audits(template: ChatTemplate, parts: Iterable[dict]) -> Iterator[tuple]:
    for (conv_id, is_whole), conv_parts in groupby(
        parts, itemgetter("conv_id", "whole")
    ):
        if is_whole:
            yield from (tuple(row["audit"].values()) for row in conv_parts)
        else:
            yield _audit_conversation(template, conv_id, conv_parts)


def _audit_conversation(
    template: ChatTemplate, conv_id: int | None, parts: Iterable[dict]
) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        turns = template.parse(part["text"])
        if turns is None:
            raise ValueError(f"conversation {conv_id} does not follow the template")
        loss_text = "".join(
            template.unescape(part["text"][span["start"] : span["end"]])
            for span in part["loss_mask"]
        )
        turns_hash.update("".join(f"{role}\n{text}\n" for role, text in turns).encode())
        loss_hash.update(loss_text.encode())
        n_turns += len(turns)
        loss_chars += len(loss_text)
        formatted_chars += len(part["text"])
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
