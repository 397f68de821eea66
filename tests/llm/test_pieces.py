import random
from itertools import count, cycle, islice
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from mailframe.llm import queries
from mailframe.llm.pieces import PieceCodec, PieceModel, encode_documents, parse_model
from mailframe.llm.segments import SegmentCache
from mailframe.llm.viterbi import PieceSearch
from mailframe.llm.words import split_words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_in_id_order,
    prose,
    run_sql,
    to_string_array,
    vocabulary_file,
)

MODEL_FILE = "piece_bpe_32k.model"


@pytest.fixture(scope="module", params=["byte pairs", "unigram"])
def codec_and_library(request):
    """Return a codec and a reference SentencePiece processor for the same model.

    The unigram model reuses the BPE vocabulary with synthetic scores that sum without rounding error.
    """
    model = ModelProto.FromString(Path(vocabulary_file(MODEL_FILE)).read_bytes())
    if request.param == "unigram":
        model.trainer_spec.model_type, rng = TrainerSpec.UNIGRAM, random.Random(0)
        for piece in model.pieces:
            piece.score = -rng.randint(20, 120) / 8
    serialized = model.SerializeToString()
    return PieceCodec(parse_model(serialized)), SentencePieceProcessor(
        model_proto=serialized
    )


def test_ids_match_sentencepiece_for_edge_case_and_long_texts(codec_and_library):
    codec, reference = codec_and_library
    texts = to_string_array(
        [*EDGE_CASE_TEXTS, prose(1, 3_000), prose(2, 3_000).replace(" ", ""), " " * 333]
    )
    assert codec.encode(texts).to_pylist() == reference.encode(texts.to_pylist())


@settings(deadline=None, max_examples=300)
@given(st.text("the ran=-.\n1é", max_size=60) | st.text(st.characters(codec="utf-8")))
def test_arbitrary_text_round_trips_and_matches_sentencepiece(codec_and_library, text):
    codec, reference = codec_and_library
    ids = codec.encode(to_string_array([text]))
    assert codec.decode(ids).to_pylist() == [text]
    assert "▁" in text or ids.to_pylist() == [reference.encode(text)]


@settings(deadline=None)
@given(
    st.dictionaries(st.text("ab", min_size=2, max_size=4), st.integers(-9, -1)),
    st.text("ab", max_size=13),
)
def test_search_finds_highest_scoring_segmentation(multi_char_scores, text):
    scores = {"a": -4, "b": -5, **multi_char_scores}

    def compute_best_score(suffix: str) -> int:
        prefixes = [piece for piece in scores if suffix.startswith(piece)]
        return max(
            (
                scores[prefix] + compute_best_score(suffix[len(prefix) :])
                for prefix in prefixes
            ),
            default=0,
        )

    pieces = list(PieceSearch(scores, scores_are_ranks=False).pieces(text))
    assert "".join(pieces) == text
    assert sum(map(scores.get, pieces)) == compute_best_score(text)


@pytest.mark.parametrize("scores_are_ranks", [False, True])
def test_search_yields_pieces_incrementally_from_unbounded_stream(scores_are_ranks):
    search = PieceSearch(
        {"a": -5, "b": -5, "c": -5, "ab": -1, "abc": -2}, scores_are_ranks
    )
    chars_read = count()
    stream = (character for character, _ in zip(cycle("abcab"), chars_read))
    pieces = list(islice(search.pieces(stream), 1_000))
    assert pieces == ["abc", "ab"] * 500
    assert next(chars_read) - len("".join(pieces)) <= 6


def test_columns_round_trip_and_invalid_ids_decode_to_placeholders(spark):
    model = PieceModel.load(spark, vocabulary_file(MODEL_FILE))
    texts = [*EDGE_CASE_TEXTS, "a▁b ▁"]
    encoded_df = encode_documents(documents(spark, texts), model)
    decoded_df = encoded_df.select(
        "*", model.decode(model.encode("text")).alias("again")
    )
    assert all(collect_in_id_order(encoded_df, "round_trip"))
    assert collect_in_id_order(decoded_df, "again") == [text or "" for text in texts]

    edge_case_ids = [(None,), ([1, 2],), ([-1, None, 99_999],), ([3 + 0xFF],)]
    rows = (
        spark.createDataFrame(edge_case_ids, "ids array<int>")
        .select(model.decode())
        .collect()
    )
    assert [row[0] for row in rows] == ["", "", "⁇  ⁇  ⁇ ", "�"]


def test_rejects_model_that_normalizes_input():
    model = ModelProto.FromString(Path(vocabulary_file(MODEL_FILE)).read_bytes())
    model.normalizer_spec.remove_extra_whitespaces = True
    with pytest.raises(ValueError, match="intact"):
        parse_model(model.SerializeToString())


def test_cache_eviction_does_not_change_results():
    cache = SegmentCache(
        lambda words: (word.upper().encode() for word in words), 10, max_length=6
    )
    for text in map(prose, range(5)):
        encoded = cache.encode(*split_words(to_string_array([text, ""])))
        assert encoded.to_pylist() == ["".join(text.upper().split()).encode(), b""]


def test_ids_match_sentencepiece_on_generated_tables(spark, data_dirs):
    texts = run_sql("SELECT text FROM documents ORDER BY doc_id", data_dirs["small"])
    reference = SentencePieceProcessor(model_file=vocabulary_file(MODEL_FILE))
    result_df = queries.piece_ids(spark, data_dirs["small"]).filter("round_trip")
    assert collect_in_id_order(result_df, "ids") == [
        reference.encode(text) for (text,) in texts
    ]
