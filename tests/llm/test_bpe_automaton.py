import json
import random
from itertools import product

import pyarrow as pa
import pytest

from sunledger.llm import bpe_automaton, pieces, queries
from sunledger.llm.bpe_automaton import (
    START_STATE,
    PathFinder,
    Vocabulary,
    compile_automaton,
)
from sunledger.llm.tokenizer import resolve_tokenizer_path
from tests.llm.corpora import edge_case_texts, make_corpus, sha256


def test_sample_corpus_encoding_matches_reference_tokenizer(
    spark, sample_corpus, sample_texts, library
):
    expected = {
        (
            doc_id,
            len(encoding.ids),
            sha256(",".join(map(str, encoding.ids))),
            sha256(sample_texts[doc_id]),
        )
        for doc_id, encoding in zip(
            sample_texts, library.encode_batch_fast(list(sample_texts.values()))
        )
    }
    assert (
        set(map(tuple, queries.bpe_round_trip(spark, sample_corpus).collect()))
        == expected
    )


def test_edge_cases_match_reference_tokenizer_and_round_trip(
    spark, tokenizer_file, library
):
    texts = edge_case_texts()
    documents = make_corpus(spark, [*enumerate(texts), (None, texts[0]), (0, texts[0])])
    rows = bpe_automaton.decode(
        bpe_automaton.encode(documents, tokenizer_file), tokenizer_file
    ).collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        text = texts[row.doc_id or 0] or ""
        assert (row.ids, row.text, row.score) == (
            library.encode(text).ids,
            text,
            "score",
        )
    assert bpe_automaton.encode(make_corpus(spark, []), tokenizer_file).collect() == []


def test_decoding_arbitrary_ids_matches_reference_tokenizer(
    spark, tokenizer_file, library
):
    rng = random.Random(0)
    id_lists = [
        rng.choices([*range(90, 260), 50_256, 60_000], k=12) for _ in range(200)
    ]
    encoded_df = spark.createDataFrame(
        [(ids,) for ids in [*id_lists, None, [None, -1, 64]]], "ids array<int>"
    )
    expected = [*library.decode_batch(id_lists, skip_special_tokens=False), "", "a"]
    assert [
        row.text for row in bpe_automaton.decode(encoded_df, tokenizer_file).collect()
    ] == expected


@pytest.mark.parametrize("seed", range(10))
def test_automaton_accepts_exactly_the_canonical_bpe_tokenizations(seed):
    rng = random.Random(seed)
    labels = ["a", "b"]
    merges = []
    while len(merges) < 9:
        left, right = rng.choices(range(len(labels)), k=2)
        if labels[left] + labels[right] not in labels:
            merges.append((left, right, len(labels)))
            labels.append(labels[left] + labels[right])
    automaton = compile_automaton(Vocabulary(dict(enumerate(labels)), merges, {}))
    finder = PathFinder(dict(enumerate(labels)), automaton)

    def apply_merges(word: str) -> list[int]:
        tokens = bytes(map(labels.index, word))
        for left, right, merged in merges:
            tokens = tokens.replace(bytes([left, right]), bytes([merged]))
        return list(tokens)

    for tokens in product(range(len(labels)), repeat=3):
        word, state = "".join(labels[token] for token in tokens), START_STATE
        for token in tokens:
            state = None if state is None else automaton.step(state, token)
        assert (state is not None) == (apply_merges(word) == list(tokens))
        assert finder.tokens(word) == apply_merges(word)


def test_piece_encoder_matches_full_text_pre_tokenization_with_cache_eviction(
    library, monkeypatch
):
    monkeypatch.setattr(pieces, "REMEMBERED_PIECES", 10)

    def get_word_lengths(text: str) -> list[int]:
        return [len(word) for word, _ in library.pre_tokenizer.pre_tokenize_str(text)]

    encoder = pieces.PieceEncoder(lambda batch: map(get_word_lengths, batch), [])
    texts = edge_case_texts()
    for batch in (texts[::2], texts[1::2], [None], []):
        assert encoder(pa.array(batch, pa.string())).to_pylist() == [
            get_word_lengths(text or "") for text in batch
        ]


def test_rejects_unsupported_tokenizers(tokenizer_file, tmp_path):
    with open(tokenizer_file, encoding="utf-8") as file:
        (tmp_path / "lower.json").write_text(
            json.dumps(json.load(file) | {"normalizer": {"type": "Lowercase"}})
        )
    for path in (
        str(tmp_path / "lower.json"),
        resolve_tokenizer_path("word_bpe_49k.json"),
    ):
        with pytest.raises(ValueError, match="not a plain byte-level"):
            bpe_automaton.read_vocabulary(path)
