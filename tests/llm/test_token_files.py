"""Tests for ORC token stripes and token counting in flat binary files."""

import zlib
from itertools import accumulate

import numpy as np
import pytest
from pyarrow import orc
from tokenizers import Tokenizer

from sunledger import SunledgerError
from sunledger.llm import queries
from sunledger.llm.token_counts import count_tokens
from sunledger.llm.token_stripes import (
    read_token_stripes,
    build_token_manifest,
    write_token_stripes,
)
from sunledger.llm.tokenizer import token_ids, resolve_tokenizer_path
from tests.llm.corpora import edge_case_texts, make_corpus, random_text


def expected_manifest(documents: list[tuple]) -> list[tuple]:
    offsets = accumulate((len(ids) for _, ids in documents), initial=0)
    return [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for (doc_id, ids), start in zip(documents, offsets)
    ]


def test_sample_corpus_round_trips_in_order(
    spark, sample_corpus, sample_texts, library
):
    encodings = library.encode_batch_fast(list(sample_texts.values()))
    expected = expected_manifest(
        [
            (doc_id, [*encoding.ids, 2])
            for doc_id, encoding in zip(sample_texts, encodings)
        ]
    )
    assert (
        sorted(map(tuple, queries.token_stripes(spark, sample_corpus).collect()))
        == expected
    )


def test_edge_case_rows_are_ordered_for_external_orc_readers(
    spark, tmp_path, tokenizer_file, library, as_if_huge
):
    rows = [(-9, "twice"), (-9, "twice"), *enumerate(edge_case_texts()), (None, "last")]
    write_token_stripes(
        make_corpus(spark, rows), str(tmp_path / "out"), tokenizer_file, end_id=2
    )
    expected = [(doc_id, [*library.encode(text or "").ids, 2]) for doc_id, text in rows]
    files = sorted(tmp_path.glob("out/*.orc"))
    assert len(files) > 1
    assert [
        tuple(row.values())
        for file in files
        for row in orc.read_table(file).to_pylist()
    ] == expected
    manifest_df = build_token_manifest(spark, str(tmp_path / "out")).sort("start")
    assert list(map(tuple, manifest_df.collect())) == expected_manifest(expected)


def test_point_lookup_skips_most_rows_using_indexes_and_bloom_filters(
    spark, tmp_path, tokenizer_file
):
    output_dir = str(tmp_path / "out")
    corpus_df = make_corpus(
        spark, [(2 * n, random_text(n % 500, 8)) for n in range(12_000)]
    )
    write_token_stripes(
        corpus_df, output_dir, tokenizer_file, end_id=2, stripe_bytes=1 << 14
    )
    assert max(orc.ORCFile(file).nstripes for file in tmp_path.glob("out/*.orc")) > 1

    def count_matched_and_scanned_rows(doc_id: int) -> tuple[int, int]:
        df = read_token_stripes(spark, output_dir, [doc_id])
        matched_count = len(df.collect())
        scan_node = df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return matched_count, scan_node.metrics().apply("numOutputRows").value()

    matched_count, scanned_count = count_matched_and_scanned_rows(9000)
    assert matched_count == 1 and scanned_count <= 1000
    assert count_matched_and_scanned_rows(9001) == (0, 0)
    with pytest.raises(Exception, match="already exists"):
        write_token_stripes(corpus_df, output_dir, tokenizer_file, end_id=2)


def test_empty_corpus_produces_empty_manifest(spark, tmp_path, tokenizer_file):
    write_token_stripes(
        make_corpus(spark, []), str(tmp_path / "out"), tokenizer_file, end_id=2
    )
    assert build_token_manifest(spark, str(tmp_path / "out")).collect() == []


def test_tokenizer_with_different_pre_tokenizer_encodes_unsplit_text(spark):
    path = resolve_tokenizer_path("word_bpe_49k.json")
    text = "It's  GOOD,\nisn't it?"
    assert make_corpus(spark, [(1, text)]).select(token_ids(spark, path)).first()[
        0
    ] == (Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids)


@pytest.mark.parametrize(
    "id_type, block_bytes", [("<u2", 2), ("<u2", 64), (">u4", 4096)]
)
def test_count_tokens_handles_documents_spanning_blocks_and_files(
    spark, tmp_path, as_if_huge, id_type, block_bytes
):
    lengths = [0, 5, 0, 0, 31, 32, 700, 1, 0, 64]
    # The byte pattern of end ID 256 also appears unaligned across two consecutive 1s and must not match there.
    tokens = np.array(
        [token for length in lengths for token in [1] * length + [256]] + [1] * 9,
        id_type,
    )
    for name, ids in zip(
        ["a.bin", "b/_a.bin", "b/b.bin", "c.bin"], np.split(tokens, [41, 41, 300])
    ):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        ids.tofile(tmp_path / name)
    (tmp_path / "notes.txt").write_text("no tokens")
    offsets = accumulate((length + 1 for length in lengths), initial=0)
    expected = [
        (n, start, length, n < len(lengths))
        for n, (start, length) in enumerate(zip(offsets, [*lengths, 9]))
    ]
    counts_df = count_tokens(
        spark, str(tmp_path), 256, id_type, block_bytes=block_bytes
    )
    assert sorted(map(tuple, counts_df.collect())) == expected


def test_count_tokens_handles_empty_input_trailing_separator_and_truncated_file(
    spark, tmp_path
):
    assert count_tokens(spark, str(tmp_path), 7).collect() == []
    (tmp_path / "a.bin").write_bytes(bytes([1, 0, 7, 0]))
    assert list(map(tuple, count_tokens(spark, str(tmp_path), 7).collect())) == [
        (0, 0, 1, True)
    ]
    (tmp_path / "b.bin").write_bytes(bytes(3))
    with pytest.raises(SunledgerError, match="b.bin does not hold a whole number"):
        count_tokens(spark, str(tmp_path), 7)
