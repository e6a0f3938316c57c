import hashlib
import json
from collections import Counter
from functools import cache

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeprep.llm import alignment, queries
from lakeprep.llm.token_pairs import TokenizerPair
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_words,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, connect_duckdb, data_dir

TOKENIZER_PAIR = TokenizerPair.read(*queries.ALIGNED_TOKENIZERS)
A = tokenizers.Tokenizer.from_str(TOKENIZER_PAIR.byte_level)
A.encode_special_tokens = True
B = sentencepiece.SentencePieceProcessor(model_proto=TOKENIZER_PAIR.pieces)

FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 　a1.à😀日\0",
    "  ",
    "'s",
    " the",
    "<s>",
    "<|endoftext|>",
]
SAMPLES = [
    *EDGE_CASE_TEXTS,
    "a ▁ b",
    "ends ",
    "<0x41> <unk>",
    "x" * 5000,
    *["same text"] * 2,
]
SAMPLES += [" ".join(generate_words(n, 60)) for n in range(20)]


@cache
def brute_force(text: str | None) -> tuple[list, list, list, list]:
    """Compute ids, links and cuts by encoding the full text and mapping each byte to its token."""
    a = A.encode(f" {text}", add_special_tokens=False)
    b = B.encode(text or "")
    pieces = [
        (B.is_byte(token_id), B.id_to_piece(token_id).replace("▁", " "))
        for token_id in b
    ]
    piece_bytes = [
        bytes([int(piece[1:-1], 16)]) if is_byte else piece.encode()
        for is_byte, piece in pieces
    ]
    if not text or b"".join(piece_bytes) != f" {text}".encode():
        return [], [], [], []
    byte_to_token = [
        [n for n, token in enumerate(tokens) for _ in token]
        for tokens in (a.tokens, piece_bytes)
    ]
    links = list(dict.fromkeys(zip(*byte_to_token, strict=True)))
    next_links = [*links[1:], (len(a.ids), len(b))]
    cuts = [
        curr
        for prev, curr in zip(links, next_links)
        if prev[0] != curr[0] and prev[1] != curr[1]
    ]
    return a.ids, b, links, cuts


def brute_force_scores(texts: list[str | None]) -> list[tuple]:
    aligned = list(map(brute_force, texts))
    counts = Counter((a[i], b[j]) for a, b, links, _ in aligned for i, j in links)
    max_counts = {b: count for (_, b), count in reversed(counts.most_common())}
    results = []
    for a, b, links, cuts in aligned:
        link_counts = [(counts[a[i], b[j]], max_counts[b[j]]) for i, j in links]
        groups = ";".join(
            "|".join(
                ",".join(map(str, ids[i:j])) for ids, i, j in zip((a, b), start, end)
            )
            for start, end in zip([(0, 0), *cuts], cuts)
        )
        n_best = sum(n == max_count for n, max_count in link_counts)
        count_sum = sum(n for n, _ in link_counts)
        results.append(
            (len(a), len(b), len(cuts), len(links), n_best, count_sum, groups)
        )
    return results


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1),
    st.integers(1, 9),
)
def test_batched_alignment_matches_per_text_brute_force(texts, lane_tokens):
    a, b = TOKENIZER_PAIR.encoder.encode(pa.array([text.encode() for text in texts]))
    links = alignment.compute_token_links(a, b, lane_tokens)
    expected = list(map(brute_force, texts))
    assert TOKENIZER_PAIR.encoder.by_word
    assert [list(a.ids), list(b.ids)] == [
        sum((result[n] for result in expected), []) for n in (0, 1)
    ]
    for n, (_, _, expected_links, expected_cuts) in enumerate(expected):
        doc_slice = slice(*links.edges[n : n + 2])
        actual_links = list(
            zip(
                links.a[doc_slice] - a.counts[:n].sum(),
                links.b[doc_slice] - b.counts[:n].sum(),
            )
        )
        assert actual_links == expected_links
        assert [
            (i + 1, j + 1)
            for (i, j), is_cut in zip(actual_links, links.is_cut[doc_slice])
            if is_cut
        ] == expected_cuts


def test_encodes_full_text_when_tokens_can_span_words():
    config = json.loads(TOKENIZER_PAIR.byte_level)
    config["pre_tokenizer"]["use_regex"] = False
    encoder = TokenizerPair(json.dumps(config), TOKENIZER_PAIR.pieces).encoder
    text = "one\n\ntwo it's 'so'"
    expected = tokenizers.Tokenizer.from_str(json.dumps(config)).encode(f" {text}").ids
    assert not encoder.by_word
    assert list(encoder.encode(pa.array([text.encode()]))[0].ids) == expected


def test_invalid_utf8_produces_no_tokens():
    a, b = TOKENIZER_PAIR.encoder.encode(pa.array([b"broken \xff", b"fine"]))
    assert list(a.counts) == list(b.counts) == [0, 1]


def test_links_and_cuts_match_brute_force(spark):
    docs = with_conflicting_columns(make_documents_df(spark, SAMPLES), "links")
    aligned = alignment.align(alignment.tokenize(docs, TOKENIZER_PAIR))
    expected = [
        (
            doc_id,
            a,
            b,
            *([{"a": i, "b": j} for i, j in pairs] for pairs in (links, cuts)),
        )
        for doc_id, (a, b, links, cuts) in enumerate(map(brute_force, SAMPLES))
    ]
    assert_same_rows(
        aligned.select("doc_id", "a_ids", "b_ids", "links", "cuts"), expected
    )


@pytest.mark.parametrize("head_pairs", [0, 25, alignment.HEAD_PAIRS])
def test_scores_match_brute_force_for_any_broadcast_size(spark, head_pairs):
    rows = [*enumerate(SAMPLES), (None, "no id"), (3, "One"), (3, "Another")]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "n_best", "groups", "key"
    )
    tokenized = alignment.tokenize(docs, TOKENIZER_PAIR)
    counts = alignment.count_links(tokenized)
    scored = alignment.score_alignments(tokenized, counts, head_pairs=head_pairs)
    columns = "doc_id key n_a n_b n_groups n_links n_best count_sum groups".split()
    expected = zip(rows, brute_force_scores([text for _, text in rows]))
    assert_same_rows(
        scored.select(columns),
        [(row[0], "clutter", *scores) for row, scores in expected],
    )


def test_empty_input_returns_no_rows(spark):
    tokenized = alignment.tokenize(make_documents_df(spark, []), TOKENIZER_PAIR)
    assert alignment.align(tokenized).isEmpty()
    assert alignment.score_alignments(
        tokenized, alignment.count_links(tokenized)
    ).isEmpty()


def test_job_matches_brute_force_on_sample_documents(spark):
    input_dir = data_dir("sf0.001")
    rows = (
        connect_duckdb(input_dir)
        .execute("SELECT doc_id, text FROM documents")
        .fetchall()
    )
    expected = [
        (row[0], *metrics, groups and hashlib.sha256(groups.encode()).hexdigest())
        for row, (*metrics, groups) in zip(
            rows, brute_force_scores([row[1] for row in rows])
        )
    ]
    assert_same_rows(queries.align_tokenizers(spark, input_dir), expected)
