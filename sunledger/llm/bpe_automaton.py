"""Byte-pair encoding (BPE) and decoding with a deterministic finite automaton (DFA) over tokens.

The DFA accepts exactly the token sequences that BPE can produce (Berglund, Martens and van der Merwe,
"Constructing a BPE Tokenization DFA", 2024). Encoding finds the unique path whose labels spell a word, and
decoding concatenates the transition labels. The DFA's size is bounded by the vocabulary, so it is broadcast and
texts are processed without a shuffle.
"""

from __future__ import annotations

import json
import re
from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from tokenizers.pre_tokenizers import ByteLevel

from sunledger.llm.arrays import build_binary_array, flatten_bytes, flatten_lists
from sunledger.llm.batches import make_arrow_udf, cache_per_worker
from sunledger.llm.corpus import text_or_empty
from sunledger.llm.pieces import PieceEncoder, uses_standard_pretokenizer

START_STATE = 0
NO_TOKEN = -1


class Vocabulary(NamedTuple):
    """A byte-level BPE vocabulary. Labels represent each byte as one printable character."""

    labels: dict[int, str]
    merges: list[
        tuple[int, int, int]
    ]  # (left, right, merged) token ids, in priority order
    special_tokens: dict[str, int]


class Automaton(NamedTuple):
    """The DFA transition table, with one row per state and one column per token.

    All transitions on a given token lead to the same state, so a row only records which transitions are missing.
    Columns are ordered so that these form a few contiguous ranges, and each row stores the sorted range boundaries.
    """

    rows: list[array]
    column: dict[int, int]
    target: dict[
        int, int
    ]  # tokens that BPE never produces have no transitions and are omitted

    def step(self, state: int, token: int) -> int | None:
        """Return the next state from ``state`` on ``token``, or None if there is no such transition."""
        return (
            None
            if bisect_right(self.rows[state], self.column[token]) % 2
            else self.target.get(token)
        )


def encode(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add or replace an ``ids`` column containing the token ids of the full ``text``.

    Null or empty text produces an empty list. Special tokens in the text map to their ids, and none are added. Rows
    are independent, so null ids, duplicate rows and other columns pass through. Runtime is linear in the text length.
    """
    spark = documents.sparkSession
    encode_udf = make_arrow_udf(
        spark, _make_encode_fn(spark, read_vocabulary(tokenizer_file)), "array<int>"
    )
    return documents.withColumn("ids", encode_udf(text_or_empty()))


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add or replace a ``text`` column decoded from ``ids``.

    Special tokens decode to their strings, null and unknown ids are skipped, a null list produces empty text, and
    invalid UTF-8 is replaced with U+FFFD.
    """
    spark = encoded.sparkSession
    decode_udf = make_arrow_udf(
        spark, _make_decode_fn(spark, read_vocabulary(tokenizer_file)), "string"
    )
    return encoded.withColumn("text", decode_udf("ids"))


def encode_and_decode(spark: SparkSession, tokenizer_file: str) -> Column:
    """Return a struct column with the token ``ids`` of ``text`` and the text ``decoded`` from them.

    Equivalent to ``encode`` followed by ``decode``, but uses one Python worker per task instead of two.
    """
    vocabulary = read_vocabulary(tokenizer_file)
    encode_fn = _make_encode_fn(spark, vocabulary)
    decode_fn = _make_decode_fn(spark, vocabulary)

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = encode_fn(texts)
        return pa.StructArray.from_arrays([ids, decode_fn(ids)], ["ids", "decoded"])

    return make_arrow_udf(spark, round_trip, "ids array<int>, decoded string")(
        text_or_empty()
    )


def _make_encode_fn(
    spark: SparkSession, vocabulary: Vocabulary
) -> Callable[[pa.Array], pa.Array]:
    get_encoder = cache_per_worker(
        spark, _build_encoder, tuple(vocabulary), tuple(compile_automaton(vocabulary))
    )
    return lambda texts: get_encoder()(texts)


def _make_decode_fn(
    spark: SparkSession, vocabulary: Vocabulary
) -> Callable[[pa.Array], pa.Array]:
    get_label_bytes = cache_per_worker(spark, _build_label_bytes, tuple(vocabulary))
    return lambda ids: _decode_ids(get_label_bytes(), ids)


def read_vocabulary(tokenizer_file: str) -> Vocabulary:
    """Read a ``tokenizers`` JSON file, raising ValueError if its token ids would depend on more than its merges."""
    config = json.loads(Path(tokenizer_file).read_text("utf-8"))
    model = config["model"]
    added_tokens = config["added_tokens"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        model["type"] != "BPE"
        or not uses_standard_pretokenizer(config)
        or not set(_build_char_to_byte_map()) <= set(model["vocab"])
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError(f"{tokenizer_file} is not a plain byte-level BPE tokenizer")
    label_to_id = model["vocab"]
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    return Vocabulary(
        {token: label for label, token in label_to_id.items()},
        [
            (label_to_id[left], label_to_id[right], label_to_id[left + right])
            for left, right in pairs
        ],
        {token["content"]: token["id"] for token in added_tokens},
    )


def compile_automaton(vocabulary: Vocabulary) -> Automaton:
    """Build the DFA by starting from a single state that accepts any bytes and applying each merge in order.

    Each merge adds a transition on the merged token parallel to every left-then-right path. It then redirects the
    left token to a copy of its old target state with no transition on the right token, rejecting the unmerged pair.
    """
    alphabet = [token for token, label in vocabulary.labels.items() if len(label) == 1]
    column, widths = _compute_column_order(alphabet, vocabulary.merges)
    automaton = Automaton([array("i")], column, dict.fromkeys(alphabet, START_STATE))
    rows, _, target = automaton
    for (left, right, merged), width in zip(vocabulary.merges, widths):
        if left in target and automaton.step(target[left], right) is not None:
            target[merged] = target[right]
            rows.append(
                _remove_columns(
                    rows[target[left]], column[right], column[right] + width
                )
            )
            target[left] = len(rows) - 1
    reachable = {
        state: index
        for index, state in enumerate(sorted({START_STATE, *target.values()}))
    }
    return Automaton(
        [rows[state] for state in reachable],
        column,
        {t: reachable[s] for t, s in target.items()},
    )


def _compute_column_order(
    alphabet: list[int], merges: list[tuple[int, int, int]]
) -> tuple[dict[int, int], list[int]]:
    """Return each token's column index and, per merge, the number of columns it removes starting at its right token.

    A state with no transition on a token also has none on its descendants, the tokens that later merges build by
    extending it. Each token is therefore followed by its descendants, latest merge first.
    """
    subtree_size = dict.fromkeys(alphabet, 1)
    for left, right, merged in merges:
        if (
            left not in subtree_size
            or right not in subtree_size
            or merged in subtree_size
        ):
            raise ValueError("each merge must make a new token out of two earlier ones")
        subtree_size[merged] = 1
    offset_from_parent, widths = {}, []
    for left, right, merged in reversed(merges):
        offset_from_parent[merged] = subtree_size[left]
        subtree_size[left] += subtree_size[merged]
        widths.append(subtree_size[right])
    column, next_column = {}, 0
    for token in alphabet:
        column[token], next_column = next_column, next_column + subtree_size[token]
    for left, _, merged in merges:
        column[merged] = column[left] + offset_from_parent[merged]
    return column, widths[::-1]


def _remove_columns(row: array, start: int, end: int) -> array:
    lo = bisect_left(row, start)
    hi = bisect_right(row, end)
    boundaries = [
        boundary for boundary, index in ((start, lo), (end, hi)) if index % 2 == 0
    ]
    return row[:lo] + array("i", boundaries) + row[hi:]


class PathFinder:
    """Tokenizes a word by finding the DFA path whose labels spell it."""

    def __init__(self, labels: dict[int, str], automaton: Automaton) -> None:
        # Map every label prefix to the longest token that the prefix starts with.
        self._longest = {labels[token]: token for token in automaton.target}
        for label in list(self._longest):
            for end in range(2, len(label)):
                self._longest.setdefault(label[:end], self._longest[label[: end - 1]])
        self._start_row = automaton.rows[START_STATE]
        self._arcs = {
            token: (
                automaton.column[token],
                automaton.rows[state],
                len(labels[token]),
                self._longest.get(labels[token][:-1], NO_TOKEN),
            )
            for token, state in automaton.target.items()
        }

    def tokens(self, word: str) -> list[int]:
        """Tokenize ``word`` using greedy longest match with backtracking.

        Each prefix of the word has at most one path, so no position is reached twice.
        """
        arcs = self._arcs
        path = []
        position = 0
        row = self._start_row
        token = self._longest_at(word, 0)
        while position < len(word):
            if token == NO_TOKEN:
                _, _, length, token = arcs[path.pop()]
                position -= length
                row = arcs[path[-1]][1] if path else self._start_row
                continue
            column, next_row, length, fallback_token = arcs[token]
            if bisect_right(row, column) % 2:
                token = fallback_token
            else:
                path.append(token)
                position, row = position + length, next_row
                token = self._longest_at(word, position)
        return path

    def _longest_at(self, word: str, position: int) -> int:
        token, longest_by_prefix = NO_TOKEN, self._longest
        for end in range(position + 1, len(word) + 1):
            candidate = longest_by_prefix.get(word[position:end])
            if candidate is None:
                break
            token = candidate
        return token


def _build_encoder(vocabulary: tuple, automaton: tuple) -> PieceEncoder:
    labels, _, special_tokens = vocabulary
    finder = PathFinder(labels, Automaton(*automaton))
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    special_pattern = (
        "|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
        or "(?!)"
    )
    split_on_special = re.compile(f"({special_pattern})").split

    def encode_piece(piece: str) -> list[int]:
        ids = []
        for part in split_on_special(piece):
            if part in special_tokens:
                ids.append(special_tokens[part])
            else:
                for word, _ in pre_tokenize(part):
                    ids += finder.tokens(word)
        return ids

    return PieceEncoder(lambda pieces: map(encode_piece, pieces), special_tokens)


def _build_char_to_byte_map() -> dict[str, int]:
    """Map the byte-level alphabet to bytes. Visible Latin-1 bytes keep their code point; the rest start at U+0100."""
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = sorted(set(range(256)) - set(visible))
    return {chr(byte): byte for byte in visible} | {
        chr(256 + index): byte for index, byte in enumerate(remapped)
    }


def _build_label_bytes(vocabulary: tuple) -> pa.Array:
    labels, _, special_tokens = vocabulary
    char_to_byte = _build_char_to_byte_map()
    label_bytes = {token: text.encode() for text, token in special_tokens.items()}
    for token in labels.keys() - label_bytes.keys():
        label_bytes[token] = bytes(char_to_byte[char] for char in labels[token])
    return pa.array(
        [label_bytes.get(token) for token in range(max(label_bytes) + 1)],
        pa.large_binary(),
    )


def _decode_ids(label_bytes: pa.Array, id_lists: pa.ListArray) -> pa.Array:
    ids, offsets = flatten_lists(id_lists)
    in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(label_bytes)))
    data, label_offsets = flatten_bytes(
        label_bytes.take(pc.if_else(in_range, ids, None))
    )
    texts = build_binary_array(data, label_offsets[offsets])
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )
