"""Test BPE-dropout against SentencePiece and a naive reference implementation, and verify lossless round trips."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from adstitch.llm.batches import HASH_MULTIPLIER, mix64
from adstitch.llm.pieces import (
    DEFAULT_MODEL,
    MODEL_DIR_ENV_VAR,
    PieceModel,
    decode_pieces,
    encode_pieces,
)
from tests.llm.support import documents, generate_words, with_conflicting_columns
from tests.support import collect_tuples

TEXTS = [
    "",
    " ",
    "The quick brown fox's internationalisation,\n\tsaid  Åsa.  ",
    "日本語のテキスト 😀 𐍈 \x00 <s> <0x41>",
    "a" * 300,
    " " * 150 + "=" * 99,
    "thethe" * 40,
    " ".join(generate_words(random.Random(1), 60)),
]


@pytest.fixture(scope="module")
def model():
    return PieceModel()


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ[MODEL_DIR_ENV_VAR], DEFAULT_MODEL)
    )


def encode(model, texts: list[str], dropout: float, key: int = 7) -> list[list[int]]:
    return model.encode(
        pa.array(texts, pa.string()), np.full(len(texts), key, np.uint64), dropout
    ).to_pylist()


def test_ids_match_sentencepiece_without_dropout(model, library):
    assert encode(model, TEXTS, 0) == library.encode(TEXTS)


@pytest.mark.parametrize("dropout", [0.1, 0.5, 1.0])
def test_dropout_matches_whole_text_reference(model, library, dropout):
    def encode_reference(text: str) -> list[int]:
        symbols = list(enumerate(f" {text}".replace(" ", "▁")))
        while True:
            merge_candidates = []
            for i, ((offset, left), (_, right)) in enumerate(zip(symbols, symbols[1:])):
                piece_id = library.piece_to_id(left + right)
                hash_value = mix64(
                    np.array(
                        [(7 + offset + piece_id * int(HASH_MULTIPLIER)) % 2**64],
                        np.uint64,
                    )
                )[0]
                if (
                    not library.is_unknown(piece_id)
                    and int(hash_value) / 2**64 >= dropout
                ):
                    merge_candidates.append(
                        (-library.get_score(piece_id), i, (offset, left + right))
                    )
            if not merge_candidates:
                return [library.piece_to_id(symbol) for _, symbol in symbols]
            _, i, merged = min(merge_candidates)
            symbols[i : i + 2] = [merged]

    assert encode(model, TEXTS[4:], dropout) == [
        encode_reference(text) for text in TEXTS[4:]
    ]


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.text(st.sampled_from("the ▁\né") | st.characters(codec="utf-8")), min_size=1
    ),
    st.floats(0, 1),
)
def test_any_text_round_trips_at_any_dropout(model, texts, dropout):
    ids = pa.array(encode(model, texts, dropout), pa.list_(pa.int32()))
    assert model.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_encoding_depends_on_seed_and_key_but_not_partitioning(spark, model, library):
    df = documents(spark, [(n, TEXTS[-1]) for n in range(20)])

    def collect_piece_ids(df, seed: int) -> list[tuple]:
        return [
            tuple(row.piece_ids)
            for row in encode_pieces(df, model, seed=seed).orderBy("doc_id").collect()
        ]

    baseline = collect_piece_ids(df, seed=0)
    assert baseline == collect_piece_ids(df.repartition(7), seed=0)
    assert len({*baseline, *collect_piece_ids(df, seed=1)}) == 40
    assert set(library.decode(list(map(list, baseline)))) == {TEXTS[-1]}


def test_edge_case_rows_round_trip_through_spark(spark, model):
    texts = [*TEXTS, None, "▁ ▁", " ".join(generate_words(random.Random(2), 250_000))]
    df = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts * 2]), "n_pieces", "result"
    )
    decoded_df = decode_pieces(encode_pieces(df, model), model, "decoded")
    assert collect_tuples(decoded_df.select("decoded", "lossless", "result")) == [
        (text or "", True, "result") for text in texts * 2
    ]
    assert encode_pieces(df.limit(0), model).count() == 0


def test_decode_handles_missing_or_invalid_ids_and_invalid_utf8(spark, model, library):
    id_lists = [
        None,
        [],
        [1, None, -5, 10**6, library.piece_to_id("▁a")],
        [library.piece_to_id("<0xFF>")],
    ]
    df = spark.createDataFrame([(ids,) for ids in id_lists], "piece_ids array<int>")
    assert [row.text for row in decode_pieces(df, model).collect()] == [
        "",
        "",
        "a",
        "�",
    ]
