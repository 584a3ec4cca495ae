import zlib

import hypothesis
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelstar.llm.perfect_hash import PerfectHash
from reelstar.llm.queries import stored_tokens
from reelstar.llm.token_index import ENTRY_DTYPE, IndexPart, serialize_index
from reelstar.llm.token_store import TokenStore, write_token_store
from reelstar.llm.tokenizer_files import make_text_encoder
from reelstar.llm.words import WHITE_SPACE
from tests.llm.plain import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import make_dataframe, sort_rows, rows


def random_keys(count: int, seed: int = 0) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 2**64, (count, 2), np.uint64)


def reference_token_store(
    tokenizer_path, sorted_rows: list[tuple], end_id: int
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    offset = 0
    records = []
    for key, text in sorted_rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        records.append((key, offset, len(ids), np.array(ids, "<u4").tobytes()))
        offset += len(ids)
    return records


@pytest.mark.parametrize("count", [0, 1, 2, 33, 50_000])
def test_hash_function_is_minimal_and_perfect(count):
    keys = random_keys(count)
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert 64 * len(perfect_hash.words) <= 4 * count + 256


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="not all different"):
        PerfectHash.build(np.ones((2, 2), np.uint64))


def test_index_lookup_uses_two_small_reads_and_skips_unknown_keys():
    keys = random_keys(20_000)
    entries = np.zeros(20_000, ENTRY_DTYPE)
    read_sizes = []
    entries["start"] = np.arange(20_000)
    reader = pa.BufferReader(serialize_index(keys, entries))
    index_part = IndexPart(reader)

    class RecordingReader:
        def read_at(self, size, offset):
            read_sizes.append(size)
            return reader.read_at(size, offset)

    assert index_part.find(RecordingReader(), keys[777:778])[1]["start"].tolist() == [
        777
    ]
    assert read_sizes == [16, 24]
    assert len(index_part.find(reader, random_keys(20_000, seed=1))[0]) == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer_on_full_text(tokenizer_dir, name):
    encode = make_text_encoder((tokenizer_dir / name).read_text())
    reference_tokenizer = Tokenizer.from_file(str(tokenizer_dir / name))
    fragments = (
        st.sampled_from([*WHITE_SPACE, "\x1c"])
        | st.sampled_from([*"  'stre1.,", "<|endoftext|>"])
        | st.text()
    )

    @hypothesis.settings(deadline=None, max_examples=300)
    @hypothesis.given(st.lists(st.lists(fragments).map("".join), max_size=3))
    def assert_token_ids_match(texts):
        actual = [
            ids.as_py()
            for batch in encode(pa.array(texts, pa.binary()))
            for ids in batch
        ]
        assert actual == [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]

    assert_token_ids_match()


def test_edge_case_rows_are_stored_in_key_order_and_round_trip(
    spark, tmp_path, tokenizer_dir, settings
):
    tokenizer_path = tokenizer_dir / "byte_bpe_50k.json"
    store_dir = tmp_path / "store"
    sorted_rows = [
        (None, "no key"),
        (-5, "a"),
        (-5, "a"),
        (-5, "b"),
        *enumerate(EDGE_CASE_TEXTS),
        (2**40, generate_text(1, 80_000)),
    ]
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        store = write_token_store(
            documents(spark, sorted_rows[::-1]),
            str(store_dir),
            tokenizer_path,
            end_id=0,
            keys_per_part=1,
        )
    expected = reference_token_store(tokenizer_path, sorted_rows, 0)
    assert rows(store.fetch(documents(spark, [*sorted_rows, (999,)]))) == sort_rows(
        expected
    )

    shards = [
        np.fromfile(path, "<u2") for path in sorted((store_dir / "shards").iterdir())
    ]
    assert len(shards) > 1
    assert np.concatenate(shards).astype("<u4").tobytes() == b"".join(
        ids for *_, ids in expected
    )
    reopened_store = TokenStore(str(store_dir))
    for key in (None, -5, 2**40, 999):
        actual = [ids.astype("<u4").tobytes() for ids in reopened_store.get(key)]
        assert actual == [ids for row_key, _, _, ids in expected if row_key == key]


def test_supports_string_keys_and_token_ids_over_16_bits(
    spark, tmp_path, tokenizer_dir
):
    tokenizer_path = tokenizer_dir / "byte_bpe_50k.json"
    sorted_rows = [("", "one"), ("é", "two")]
    docs_df = make_dataframe(spark, "url string, text string", sorted_rows)
    store = write_token_store(
        docs_df,
        str(tmp_path / "store"),
        tokenizer_path,
        end_id=70_000,
        key_column="url",
    )
    assert rows(store.fetch(docs_df, "url")) == reference_token_store(
        tokenizer_path, sorted_rows, 70_000
    )
    assert store.get("é")[0][-1] == 70_000


def test_empty_store_returns_no_results(spark, tmp_path, tokenizer_dir):
    store = write_token_store(
        documents(spark, []),
        str(tmp_path / "s"),
        tokenizer_dir / "byte_bpe_50k.json",
        end_id=0,
    )
    assert (
        store.documents,
        store.get(1),
        rows(store.fetch(documents(spark, [(1,)]))),
    ) == (0, [], [])


def test_stored_tokens_matches_reference_on_sample_data(
    spark, sample_dir, sample, tokenizer_dir
):
    expected = reference_token_store(
        tokenizer_dir / "byte_bpe_50k.json",
        sorted(sample("documents", "doc_id", "text")),
        0,
    )
    assert rows(stored_tokens(spark, sample_dir)) == [
        (*index_entry, zlib.crc32(ids)) for *index_entry, ids in expected
    ]


def test_shards_by_text_size_and_encodes_literal_eos_as_plain_text(
    spark, tokenizer_dir, tmp_path
):
    docs_df = documents(
        spark, [(doc_id, "a <|endoftext|> text") for doc_id in range(60)]
    )
    options = {"end_id": 50256, "special_tokens": False, "shard_text_bytes": 200}
    store = write_token_store(
        docs_df, str(tmp_path / "store"), tokenizer_dir / "byte_bpe_50k.json", **options
    )
    assert len(list((tmp_path / "store" / "shards").glob("*.bin"))) == 6
    (ids,) = store.get(7)
    assert np.flatnonzero(ids == 50256).tolist() == [len(ids) - 1]
