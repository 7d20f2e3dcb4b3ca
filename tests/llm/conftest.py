import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from sunledger.llm.queries import TOKENIZER_FILENAME
from sunledger.llm.tokenizer import resolve_tokenizer_path


@pytest.fixture(scope="session")
def sample_corpus() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def sample_texts(sample_corpus) -> dict[int, str]:
    rows = (
        pq.read_table(f"{sample_corpus}/documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    )
    return {row["doc_id"]: row["text"] or "" for row in rows}


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return resolve_tokenizer_path(TOKENIZER_FILENAME)


@pytest.fixture(scope="session")
def library(tokenizer_file) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file)
