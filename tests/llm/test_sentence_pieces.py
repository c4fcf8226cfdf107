"""Tests for the Viterbi encoder: parity with the SentencePiece library and round-trip decoding."""

import os
import random
from itertools import product
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tests.llm.support import (
    collect_ordered,
    generate_text,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import create_df, get_physical_plan, records, collect_sorted_tuples
from tripline.llm import piece_lattice
from tripline.llm.queries import document_tokens
from tripline.llm.sentence_pieces import (
    DEFAULT_MODEL_FILE,
    decode_texts,
    encode_texts,
    load_piece_model,
)

EDGE_CASE_TEXTS = [
    *("", " ", "  two  spaces ", "\n\ttabs\r\n);\r", "\0", "<s> <0x41> </s>", "12.5%"),
    *(
        "naïve Straße",
        "привет мир",
        "日本語のテキスト𠀋",
        "😀🫠\U0010ffff",
        " " * 77 + "x",
        "a" * 333,
    ),
]


@pytest.fixture(scope="module")
def model():
    return load_piece_model()


@pytest.fixture(scope="module")
def library():
    path = Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
    return SentencePieceProcessor(model_file=str(path))


def write_synthetic_model(path, model_type, seed, **normalizer_options):
    """Write a model file with random pieces and scores and no byte fallback."""
    rng, proto = random.Random(seed), ModelProto()
    proto.trainer_spec.model_type = model_type
    proto.normalizer_spec.remove_extra_whitespaces = normalizer_options.get(
        "tidy", False
    )
    proto.normalizer_spec.add_dummy_prefix = normalizer_options.get("prefix", True)
    proto.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    multi_char_pieces = [
        "".join(chars) for n in (2, 3, 4) for chars in product("ab\u2581", repeat=n)
    ]
    for piece in [*"ab\u2581", *rng.sample(multi_char_pieces, 70)]:
        score = (
            rng.randint(1, 25)
            if model_type == TrainerSpec.BPE
            else rng.randint(1, 999) / 64
        )
        proto.pieces.add(piece=piece, score=-score)
    path.write_bytes(proto.SerializeToString())
    return path


def test_token_ids_match_sentencepiece(model, library):
    rng = random.Random(1)
    pieces = [
        library.id_to_piece(n).replace("\u2581", " ") for n in range(259, len(library))
    ]
    texts = [*EDGE_CASE_TEXTS, Path(random.__file__).read_text("utf-8")]
    texts += [
        "".join(rng.choices(pieces[:vocab_size], k=40))
        for vocab_size in (300, 3000, None) * 300
    ]
    assert [ids.tolist() for ids in model.encode(texts)] == library.encode(texts)


def test_chunking_long_texts_preserves_token_ids(model, library):
    texts = [generate_text(1, 500), "-" * 3000 + " end", *EDGE_CASE_TEXTS]
    assert [ids.tolist() for ids in model.encode(texts, 100)] == library.encode(texts)


def test_long_words_are_searched_in_bounded_windows(model, library, monkeypatch):
    original_best_paths = piece_lattice.Lattice._best_paths
    window_lengths = []

    def spy_best_paths(lattice, words):
        window_lengths.append(words.shape[1])
        return original_best_paths(lattice, words)

    monkeypatch.setattr(piece_lattice.Lattice, "_best_paths", spy_best_paths)
    dna_sequence = "".join(random.Random(1).choices("acgt", k=70_000))
    texts = [
        "a" * 200_001,
        " " * 150_000,
        "the" * 30_000,
        "x" + "=" * 5000 + " end",
        dna_sequence,
    ]
    assert [ids.tolist() for ids in model.encode(texts)] == library.encode(texts)
    assert max(window_lengths) < 1000


def test_misaligned_windows_preserve_token_ids(model, library, monkeypatch):
    monkeypatch.setattr(piece_lattice, "_LOOKAHEAD", 0)
    texts = ["a" * 3000, "".join(random.Random(1).choices("acgt", k=4000))]
    assert [ids.tolist() for ids in model.encode(texts)] == library.encode(texts)


@pytest.mark.parametrize("kind", [TrainerSpec.BPE, TrainerSpec.UNIGRAM])
@pytest.mark.parametrize("seed", range(8))
def test_random_vocabularies_match_sentencepiece(tmp_path, kind, seed):
    path = write_synthetic_model(
        tmp_path / "m.model", kind, seed, tidy=seed % 2, prefix=seed % 3 > 0
    )
    rng = random.Random(seed)
    texts = [
        "".join(rng.choices("aaaabbb  ?", k=rng.randint(0, 40))) for _ in range(300)
    ]
    texts += ["".join(rng.choices("aab", k=1500)), "ab" * 400]
    expected = SentencePieceProcessor(model_file=str(path)).encode(texts)
    assert [ids.tolist() for ids in load_piece_model(path).encode(texts)] == expected


def test_rejects_unsupported_model_type(tmp_path):
    with pytest.raises(ValueError, match="unigram and BPE"):
        load_piece_model(
            write_synthetic_model(tmp_path / "m.model", TrainerSpec.WORD, 1)
        )


def test_sample_documents_match_sentencepiece_without_shuffle(
    spark, sample_dir, library
):
    texts = collect_ordered(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "text"
    )
    tokens_df = document_tokens(spark, sample_dir)
    rows = sorted(records(tokens_df), key=lambda row: row["doc_id"])
    assert [row["token_ids"] for row in rows] == library.encode(texts)
    assert all(
        row["round_trip"] and row["n_tokens"] == len(row["token_ids"]) for row in rows
    )
    assert "Exchange" not in get_physical_plan(tokens_df)


def test_encode_decode_round_trip(spark, model):
    texts = [
        None,
        *EDGE_CASE_TEXTS,
        "a \u2581 mark",
        "twice",
        "twice",
        generate_text(1, 1000) * 800,
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, texts))
    decoded_df = decode_texts(encode_texts(docs_df, model), model)
    assert decoded_df.columns == docs_df.columns
    assert collect_ordered(decoded_df, "decoded") == [text or "" for text in texts]
    assert decode_texts(encode_texts(docs_df.limit(0), model), model).collect() == []


def test_lossy_model_fails_round_trip_verification(spark, tmp_path):
    lossy_model = load_piece_model(
        write_synthetic_model(tmp_path / "m.model", TrainerSpec.UNIGRAM, 1, tidy=True)
    )
    verified_df = encode_texts(
        create_documents_df(spark, ["a b", "a  b", "a?", None]),
        lossy_model,
        verify=True,
    )
    assert collect_ordered(verified_df, "round_trip") == [True, False, False, True]


def test_decode_handles_null_special_and_invalid_ids(spark, model, library):
    [word_id], lead_byte_id = library.encode("word"), library.piece_to_id("<0xC3>")
    id_lists = [
        None,
        [],
        [1, word_id, 2],
        [word_id, None],
        [word_id, -5],
        [word_id, 10**6],
        [word_id, lead_byte_id],
    ]
    tokens_df = create_df(
        spark, "doc_id long, token_ids array<int>", enumerate(id_lists)
    )
    actual = [
        text
        for _, text in collect_sorted_tuples(
            decode_texts(tokens_df, model), "doc_id", "decoded"
        )
    ]
    assert actual == ["", "", "word", *["word \u2047 "] * 3, "word\ufffd"]
