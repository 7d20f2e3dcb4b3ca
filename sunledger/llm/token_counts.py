"""Per-document token counts for flat token files that have no index.

The files are split into blocks, and each block is scanned independently for the end-of-document id. A prefix sum
over the per-block counts gives each block's token and document offsets, which are used to merge documents that span
block boundaries. The scan tasks emit only separator positions, never the tokens themselves.
"""

from __future__ import annotations

import math
import posixpath
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_prepend,
    arrays_zip,
    bool_or,
    col,
    explode,
    lit,
    posexplode,
    sequence,
    size,
    transform,
)

from sunledger.errors import SunledgerError
from sunledger.llm.arrays import build_list_array
from sunledger.llm.batches import Batches, map_batches
from sunledger.llm.workspace import Workspace
from sunledger.operators.numbering import with_running_totals
from sunledger.settings import get_default_task_count
from sunledger.sources.file_tree import list_files
from sunledger.tasks.files import resolve_filesystem

_BLOCKS_PER_TASK = 8
_SCANNED_BLOCK_SCHEMA = (
    "file_path string, first_byte bigint, tokens bigint, separators array<bigint>"
)


def count_tokens(
    spark: SparkSession,
    folder: str,
    end_id: int,
    id_type: str = "<u2",
    suffix: str = ".bin",
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Return ``doc_index``, ``start``, ``n_tokens`` and ``terminated`` for each document in the files under ``folder``.

    Files ending in ``suffix`` are read in path order as one stream of token ids with NumPy dtype ``id_type``, so a
    document may span any number of blocks and files. ``doc_index`` is the zero-based document index and ``start``
    the zero-based token offset. ``n_tokens`` excludes the separator and is 0 between consecutive separators. Tokens
    after the last separator form a document with ``terminated`` set to false. Empty files are skipped, and a folder
    with no tokens returns no rows. A file truncated in the middle of an id raises ``SunledgerError``.
    """
    id_bytes = np.dtype(id_type).itemsize
    if (
        block_bytes <= 0
        or block_bytes % id_bytes
        or not 0 <= end_id <= np.iinfo(id_type).max
    ):
        raise ValueError(
            f"blocks must hold whole ids, and the end id must fit into {id_type}"
        )
    listing = list_files(spark, folder)
    files = listing.files.where(
        col("file_path").endswith(suffix) & (col("size_bytes") > 0)
    )
    if truncated_file := files.where(col("size_bytes") % id_bytes != 0).first():
        raise SunledgerError(
            f"{truncated_file.file_path} does not hold a whole number of {id_bytes}-byte ids"
        )

    block_offsets = sequence(lit(0), col("size_bytes") - 1, lit(block_bytes))
    blocks = files.select("file_path", explode(block_offsets).alias("first_byte"))
    n_partitions = max(
        get_default_task_count(spark), math.ceil(blocks.count() / _BLOCKS_PER_TASK)
    )
    scan_fn = partial(_find_separators, listing.root.uri, end_id, id_type, block_bytes)
    with Workspace(spark, "token-counts") as space:
        scanned = space.store(
            map_batches(
                blocks.repartition(n_partitions), scan_fn, _SCANNED_BLOCK_SCHEMA
            )
        )
        with_totals = with_running_totals(
            scanned,
            ["file_path", "first_byte"],
            tokens_so_far=col("tokens"),
            documents_so_far=size("separators"),
        )
    return _merge_document_fragments(with_totals)


def _find_separators(
    root_uri: str, end_id: int, id_type: str, block_bytes: int, batches: Batches
) -> Batches:
    filesystem, root = resolve_filesystem(root_uri)
    for batch in batches:
        for index, block in enumerate(batch.to_pylist()):
            with filesystem.open_input_file(
                posixpath.join(root, block["file_path"])
            ) as file:
                file.seek(block["first_byte"])
                token_ids = np.frombuffer(file.read(block_bytes), id_type)
            separators = np.flatnonzero(token_ids == end_id)
            block_row = batch.slice(index, 1).append_column(
                "tokens", pa.array([len(token_ids)])
            )
            yield block_row.append_column(
                "separators",
                build_list_array(separators, np.array([0, len(separators)])),
            )


def _merge_document_fragments(blocks: DataFrame) -> DataFrame:
    """Split each block into fragments at its separators, then aggregate the fragments by document index."""
    separators = col("separators")
    tokens = col("tokens")
    starts = array_prepend(
        transform(separators, lambda position: position + 1), lit(0).cast("long")
    )
    ends = array_append(separators, tokens)
    fragments = blocks.select(
        (col("documents_so_far") - size(separators)).alias("documents_before"),
        (col("tokens_so_far") - tokens).alias("tokens_before"),
        "tokens",
        posexplode(arrays_zip(starts.alias("start"), ends.alias("end"))).alias(
            "number", "fragment"
        ),
    )
    start = col("fragment.start")
    end = col("fragment.end")
    documents = fragments.groupBy(
        (col("documents_before") + col("number")).alias("doc_index")
    ).agg(
        F.min(col("tokens_before") + start).alias("start"),
        F.sum(end - start).alias("n_tokens"),
        bool_or(end < tokens).alias("terminated"),
    )
    return documents.where(col("terminated") | (col("n_tokens") > 0))
