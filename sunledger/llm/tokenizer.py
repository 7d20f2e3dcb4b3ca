"""Tokenize a text column with the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from sunledger.errors import MissingInputError
from sunledger.llm.batches import make_arrow_udf, cache_per_worker
from sunledger.llm.corpus import text_or_empty
from sunledger.llm.pieces import PieceEncoder, uses_standard_pretokenizer

# The library returns much more than ids for each input, so small batches limit memory use.
_INPUTS_PER_CALL = 1024


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise MissingInputError(
            f"name the folder that holds {name}, or set TOKENIZER_DIR"
        )
    return os.path.join(tokenizer_dir, name)


def token_ids(spark: SparkSession, tokenizer_file: str) -> Column:
    """Tokenize ``text`` without adding special tokens, truncating or padding. Null text yields an empty array."""
    return make_arrow_udf(
        spark, make_text_encoder(spark, tokenizer_file), "array<int>"
    )(text_or_empty())


def make_text_encoder(
    spark: SparkSession, tokenizer_file: str, special_tokens_as_text: bool = False
) -> Callable[[pa.Array], pa.Array]:
    """Return a function that encodes texts as lists of token ids on the executors.

    The tokenizer file is read on the driver. With ``special_tokens_as_text``, input never yields a special token id.
    """
    get_encoder = cache_per_worker(
        spark,
        _build_encoder,
        Path(tokenizer_file).read_text("utf-8"),
        special_tokens_as_text,
    )
    return lambda texts: get_encoder()(texts)


def _build_encoder(
    definition: str, special_tokens_as_text: bool
) -> Callable[[pa.Array], pa.Array]:
    os.environ.setdefault(
        "TOKENIZERS_PARALLELISM", "false"
    )  # Spark already runs one task per core
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = special_tokens_as_text

    def encode(texts: list[str]) -> Iterator[list[int]]:
        for start in range(0, len(texts), _INPUTS_PER_CALL):
            batch = texts[start : start + _INPUTS_PER_CALL]
            yield from (
                encoding.ids
                for encoding in tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            )

    if uses_standard_pretokenizer(json.loads(definition)):
        return PieceEncoder(
            encode,
            [token.content for token in tokenizer.get_added_tokens_decoder().values()],
        )
    return lambda texts: pa.array(encode(texts.to_pylist()), pa.list_(pa.int32()))
