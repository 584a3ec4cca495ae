import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from reelstar.llm import bpe, words
from reelstar.llm.queries import bpe_round_trip
from reelstar.llm.words import SPLIT_PATTERN, WHITE_SPACE
from tests.llm.plain import EDGE_CASE_TEXTS, documents, generate_text, sha256
from tests.support import get_executed_plan, make_dataframe, rows

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}


def make_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def make_local_encoder(model):
    codec = bpe._Codec(model)
    return lambda texts: pa.chunked_array(
        codec.encode([pa.array(texts, pa.binary())])
    ).to_pylist()


@pytest.fixture(scope="module")
def ranks(tokenizer_dir):
    return bpe.read_ranks(tokenizer_dir / "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def model(ranks):
    return bpe.build_sentencepiece_model(ranks)


def test_encoding_matches_tiktoken_on_arbitrary_text(ranks, model):
    encode = make_local_encoder(model)
    reference_encode = make_tiktoken_encoder(ranks)
    characters = (
        st.sampled_from(WHITE_SPACE + "\x1c")
        | st.sampled_from("  'stre1.,")
        | st.characters(codec="utf-8")
    )

    @settings(deadline=None, max_examples=400)
    @given(
        st.lists(st.lists(characters, max_size=30).map("".join), min_size=1, max_size=4)
    )
    def assert_matches_tiktoken(texts):
        assert encode(texts) == list(map(reference_encode, texts))

    assert_matches_tiktoken()


@pytest.mark.parametrize("batch_bytes", [1, 40, 1 << 20])
def test_encoding_is_independent_of_batch_size(ranks, model, monkeypatch, batch_bytes):
    monkeypatch.setattr(words, "BATCH_BYTES", batch_bytes)
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *(f"a{space} \n  b{space}\n\n" for space in WHITE_SPACE),
    ]
    assert make_local_encoder(model)(texts) == list(
        map(make_tiktoken_encoder(ranks), texts)
    )


def test_model_allows_rank_gaps_and_unreachable_tokens_but_requires_all_bytes():
    ranks = SINGLE_BYTES | {b"aa": 256, b"xyz": 300}
    text = "xyz,xyzw aaa"
    assert make_local_encoder(bpe.build_sentencepiece_model(ranks))([text]) == [
        make_tiktoken_encoder(ranks)(text)
    ]
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.build_sentencepiece_model({b"a": 0})


def test_encode_then_decode_round_trips_edge_cases(spark, ranks, model):
    records = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 80_000)]),
        (None, "x"),
        (None, "x"),
    ]
    reference_encode = make_tiktoken_encoder(ranks)
    result_df = bpe.decode(bpe.encode(documents(spark, records), model), model)
    assert rows(result_df, "doc_id", "token_ids", "decoded", "size") == [
        (doc_id, reference_encode(text or ""), (text or "").encode(), "own size")
        for doc_id, text in records
    ]
    assert rows(bpe.decode(bpe.encode(documents(spark, []), model), model)) == []


def test_fused_encode_and_decode_round_trips_edge_cases(spark, ranks, model):
    records = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 80_000)]),
        (None, "x"),
        (None, "x"),
    ]
    reference_encode = make_tiktoken_encoder(ranks)
    result_df = bpe.encode_and_decode(documents(spark, records), model, output="score")
    assert rows(result_df, "doc_id", "score.token_ids", "score.decoded", "size") == [
        (doc_id, reference_encode(text or ""), (text or "").encode(), "own size")
        for doc_id, text in records
    ]
    assert rows(bpe.encode_and_decode(documents(spark, []), model)) == []


def test_out_of_vocabulary_ids_decode_to_null(spark):
    token_ids_df = make_dataframe(
        spark,
        "n int, token_ids array<int>",
        enumerate([[104, 255], [], None, [None], [-1], [256], [999]]),
    )
    decoded_df = bpe.decode(token_ids_df, bpe.build_sentencepiece_model(SINGLE_BYTES))
    assert [value for _, value in rows(decoded_df, "n", "decoded")] == [
        b"h\xff",
        b"",
        *[None] * 5,
    ]


def test_sample_documents_are_encoded_once_without_shuffle(
    spark, sample_dir, sample, ranks
):
    result_df = bpe_round_trip(spark, sample_dir)
    reference_encode = make_tiktoken_encoder(ranks)
    encoded = [
        (doc_id, reference_encode(text), text)
        for doc_id, text in sample("documents", "doc_id", "text")
    ]
    assert rows(result_df) == [
        (n, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for n, ids, text in encoded
    ]
    plan = get_executed_plan(result_df)
    assert plan.count("bpe_round_trip(") == 1 and "Exchange" not in plan
