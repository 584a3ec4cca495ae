import random
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from reelstar.llm.alignment import TokenizerPair, align_tokens, count_links, score_links
from reelstar.llm.intervals import coalesce
from reelstar.llm.piece_models import lasting_piece_encoder, make_piece_encoder
from reelstar.llm.queries import token_alignment
from reelstar.scratch import stage
from tests.llm.plain import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    sha256,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, make_dataframe, rows

TOKENIZER_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")


class ReferenceAligner:
    """Naive aligner that runs both tokenizers on each full text and derives groups and links by definition."""

    def __init__(self, tokenizer_dir):
        self.a = Tokenizer.from_file(str(tokenizer_dir / TOKENIZER_FILES[0]))
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(
            model_file=str(tokenizer_dir / TOKENIZER_FILES[1])
        )

    def b_bytes(self, token_id: int) -> bytes:
        piece = self.b.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if re.fullmatch("<0x..>", piece)
            else piece.replace("▁", " ").encode()
        )

    def align(
        self, text: str | None
    ) -> tuple[int, int, list[str], list[tuple[int, int]]]:
        a, b = self.a.encode(f" {text}", add_special_tokens=False), self.b.encode(
            text or ""
        )
        if not text or b"".join(map(self.b_bytes, b)) != f" {text}".encode():
            return 0, 0, [], []
        a, a_ends = a.ids, list(accumulate(map(len, a.tokens)))
        b_ends = list(accumulate(len(self.b_bytes(token_id)) for token_id in b))

        def format_span_ids(
            ids: list[int], ends: list[int], start: int, end: int
        ) -> str:
            return ",".join(
                map(str, ids[bisect_right(ends, start) : bisect_right(ends, end)])
            )

        spans = pairwise([0, *sorted(set(a_ends) & set(b_ends))])
        groups = [
            f"{format_span_ids(a, a_ends, *span)}|{format_span_ids(b, b_ends, *span)}"
            for span in spans
        ]
        links = [
            (a_id, b_id)
            for a_id, (start, end) in zip(a, pairwise([0, *a_ends]))
            for b_id in b[bisect_right(b_ends, start) : bisect_left(b_ends, end) + 1]
        ]
        return len(a), len(b), groups, links


def reference_counts(
    links_per_text: list[list[tuple]],
) -> dict[tuple, tuple[int, bool]]:
    counts = Counter(link for links in links_per_text for link in links)
    max_counts = Counter()
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    return {
        pair: (count, count == max_counts[pair[1]]) for pair, count in counts.items()
    }


def reference_scores(links: list[tuple], counts: dict) -> tuple[int, int]:
    return sum(counts[link][1] for link in links), sum(
        counts[link][0] for link in links
    )


def generate_random_texts(count: int) -> list[str]:
    fragments = [*"  \n\r\t.,a7é語🙂\xa0", "'s", "The", "ing", ");", "<0x41>"]
    return [
        "".join(random.Random(seed).choices(fragments, k=seed % 40))
        for seed in range(count)
    ]


@pytest.fixture(scope="module")
def tokenizers(tokenizer_dir):
    return TokenizerPair.read(*(tokenizer_dir / name for name in TOKENIZER_FILES))


@pytest.fixture(scope="module")
def plain(tokenizer_dir):
    return ReferenceAligner(tokenizer_dir)


@settings(deadline=None, database=None)
@given(st.sets(st.integers(1, 29)), st.sets(st.integers(1, 29)))
def test_coalesce_finds_shared_boundaries_and_all_overlaps(a_offsets, b_offsets):
    a, b = ([0, *sorted(offsets), 30] for offsets in (a_offsets, b_offsets))
    result = coalesce(np.array(a), np.array(b))
    for bounds, groups in ((a, result.a_groups), (b, result.b_groups)):
        assert groups.tolist() == [
            sum(offset <= start for offset in a_offsets & b_offsets)
            for start in bounds[:-1]
        ]
    assert list(zip(result.a_linked, result.b_linked)) == [
        (i, j)
        for i, x in enumerate(pairwise(a))
        for j, y in enumerate(pairwise(b))
        if x[0] < y[1] and y[0] < x[1]
    ]


def test_per_word_encoding_matches_sentencepiece_on_full_texts(tokenizers, plain):
    texts = generate_random_texts(3000)
    actual = pa.concat_arrays(
        make_piece_encoder(tokenizers.model)(
            pa.array([text.encode() for text in texts])
        )
    )
    assert actual.to_pylist() == plain.b.encode(texts)


def test_cached_encoder_output_is_independent_of_previous_batches(tokenizers, plain):
    texts = generate_random_texts(900)
    for batch in (texts[:600], [""], texts[300:], texts[::-1]):
        actual = lasting_piece_encoder(tokenizers.model)(pa.array(batch, pa.binary()))
        assert pa.concat_arrays(actual).to_pylist() == plain.b.encode(batch)


def test_aligns_edge_case_long_and_duplicate_texts_without_shuffle(
    spark, tokenizers, plain
):
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *generate_random_texts(200),
        generate_text(1, 60_000),
        "語🙂" * 500,
        "a</s><s>b",
        "▁",
    ]
    aligned_df = align_tokens(
        documents(spark, enumerate(texts)), tokenizers, output="score"
    )
    assert "Exchange" not in get_executed_plan(aligned_df.select("score.n_a"))
    for text, (_, actual) in zip(
        texts, rows(aligned_df, "doc_id", "score"), strict=True
    ):
        n_a, n_b, groups, links = plain.align(text)
        assert actual[:5] == (n_a, n_b, len(groups), len(links), ";".join(groups))
        assert (
            list(map(tuple, np.frombuffer(actual.links, "<u2").reshape(-1, 2))) == links
        )
        assert (n_a == 0) == (not text or "▁" in text)


@pytest.mark.parametrize("broadcast_pairs", [0, 40, 10**6])
def test_scores_are_independent_of_broadcast_limit(
    spark, tokenizers, plain, broadcast_pairs
):
    records = [
        *enumerate([*EDGE_CASE_TEXTS, *generate_random_texts(60)]),
        *[(99, generate_text(2, 30))] * 40,
        (None, "no id"),
    ]
    aligned_df = align_tokens(documents(spark, records), tokenizers).select(
        "doc_id", "alignment.links"
    )
    aligned_df = with_conflicting_columns(
        stage(
            aligned_df.union(
                make_dataframe(spark, "doc_id long, links binary", [(-1,)])
            ),
            "test",
        )
    )
    links_per_text = [plain.align(text)[3] for _, text in records]
    expected = reference_counts(links_per_text)
    counts_df = count_links(aligned_df, tokenizers)
    assert rows(counts_df) == sorted(
        (*pair, *values) for pair, values in expected.items()
    )
    scored_df = score_links(
        aligned_df, counts_df, tokenizers, broadcast_pairs=broadcast_pairs
    )
    assert scored_df.columns == aligned_df.columns
    assert rows(scored_df, "doc_id", "links") == [
        (-1, (0, 0)),
        *(
            (doc_id, reference_scores(links, expected))
            for (doc_id, _), links in zip(records, links_per_text)
        ),
    ]


@pytest.mark.parametrize("given", [[], [(1, None), (2, "")]])
def test_scoring_handles_input_without_tokens(spark, tokenizers, given):
    aligned_df = align_tokens(documents(spark, given), tokenizers).select(
        "doc_id", "alignment.links"
    )
    scored_df = score_links(aligned_df, count_links(aligned_df, tokenizers), tokenizers)
    assert rows(scored_df) == [(doc_id, (0, 0)) for doc_id, _ in given]


def test_token_alignment_matches_reference_on_sample_data(
    spark, sample_dir, sample, plain
):
    alignments = [
        (doc_id, *plain.align(text))
        for doc_id, text in sorted(sample("documents", "doc_id", "text"))
    ]
    counts = reference_counts([links for *_, links in alignments])
    assert rows(token_alignment(spark, sample_dir)) == [
        (
            doc_id,
            n_a,
            n_b,
            len(groups),
            len(links),
            *reference_scores(links, counts),
            sha256(";".join(groups)) * (n_a > 0),
        )
        for doc_id, n_a, n_b, groups, links in alignments
    ]
