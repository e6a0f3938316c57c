import hashlib
import os
import random
import tempfile
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeprep.llm import queries
from lakeprep.llm.collection_bwt import build_suffix_array
from lakeprep.llm.suffix_dedup import (
    PartitionConfig,
    split_into_pieces,
    remove_duplicate_spans,
    find_duplicate_runs,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_words,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, connect_duckdb, data_dir, rows_of


def brute_force_span_dedup(
    texts: list[str | None], size: int
) -> list[tuple[tuple, bytes]]:
    """Return each text's duplicate spans and remaining bytes by counting every sliding window."""
    encoded = [(text or "").encode() for text in texts]
    windows = [
        [data[n : n + size] for n in range(len(data) - size + 1)] for data in encoded
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    results = []
    for text, doc_windows in zip(encoded, windows):
        duplicate_mask = np.zeros(len(text), bool)
        for start, window in enumerate(doc_windows):
            duplicate_mask[start : start + size] |= counts[window] > 1
        boundaries = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        spans = tuple(
            {"start": start, "end": end} for start, end in boundaries.tolist()
        )
        results.append(
            (spans, np.frombuffer(text, np.uint8)[~duplicate_mask].tobytes())
        )
    return results


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 3), max_size=12), max_size=8), st.integers(1, 40)
)
def test_suffix_and_lcp_arrays_match_brute_force(sequences, block_rows):
    symbols = np.array(
        [symbol for sequence in sequences for symbol in sequence], np.int64
    )
    suffix_array = build_suffix_array(
        symbols, np.array(list(map(len, sequences)), np.int64), block_rows=block_rows
    )
    sorted_suffixes = sorted(
        (sequence[offset:], -len(sequence), sequence_id, offset)
        for sequence_id, sequence in enumerate(sequences)
        for offset in range(len(sequence) + 1)
    )
    assert list(zip(suffix_array.text, suffix_array.offset)) == [
        suffix[2:] for suffix in sorted_suffixes
    ]
    pairs = zip([([],), *sorted_suffixes], sorted_suffixes)
    assert list(suffix_array.lcp) == [
        len(os.path.commonprefix([a[0], b[0]])) for a, b in pairs
    ]


def test_disk_backed_build_matches_in_memory_and_closes_files(tmp_path):
    temp_files = []

    def open_temp_file():
        temp_files.append(tempfile.TemporaryFile(dir=tmp_path))
        return temp_files[-1]

    symbols = np.random.default_rng(0).integers(5, size=600)
    lengths = np.full(30, 20)
    on_disk = build_suffix_array(symbols, lengths, open_temp_file, block_rows=16)
    in_memory = build_suffix_array(symbols, lengths)
    assert all(
        (vars(on_disk)[name] == expected).all()
        for name, expected in vars(in_memory).items()
    )
    assert all(file.closed for file in temp_files)


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([b"\0", b"\0\0\0", b"abcde", b"\xff"]), max_size=30)
    )
)
def test_duplicate_runs_cover_exactly_the_repeated_windows(parts):
    pieces, alignments, size = [], [], 11
    for text in map(b"".join, parts):
        starts, ends, anchors = split_into_pieces(text, size, 3)
        assert (ends - starts - size + 1).sum() == max(len(text) - size + 1, 0)
        pieces += [text[start:end] for start, end in zip(starts, ends)]
        alignments += list((starts - anchors) % 8)
    positions = [
        (n, offset)
        for n, piece in enumerate(pieces)
        for offset in range(len(piece) - size + 1)
    ]
    counts = Counter(pieces[n][offset : offset + size] for n, offset in positions)
    runs = (
        find_duplicate_runs(
            pieces, np.array(alignments, int), np.ones(len(pieces)), size
        )
        if pieces
        else []
    )
    actual = [
        (n, offset)
        for n, first, last in zip(*runs)
        for offset in range(first, last + 1)
    ]
    assert actual == [
        (n, offset)
        for n, offset in positions
        if counts[pieces[n][offset : offset + size]] > 1
    ]


@pytest.mark.parametrize(
    ("size", "layout"),
    [
        (200, PartitionConfig()),
        (37, PartitionConfig(9, collection_bytes=5000, hot_pieces=4)),
    ],
)
def test_results_match_brute_force_regardless_of_partitioning(spark, size, layout):
    rng = random.Random(0)
    passage = " ".join(generate_words(0, 90)) + "é😀"
    long_text = " ".join(generate_words(1, 30_000))
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * size,
        "b" * (size + 1),
        long_text,
        long_text[65_300:65_700],
        *[passage] * 3,
    ]
    for n in range(2, 50):
        start = rng.randrange(60)
        excerpt = passage[start : start + rng.choice([size - 1, size, size + 1, 600])]
        texts.append(
            " ".join([*generate_words(n, 20), excerpt, *generate_words(-n, 20)])
        )
    texts += [
        "é" + "0123456789" * 2 + long_text[:size],
        "©" + "0123456789" * 2 + long_text[:size],
    ]
    duplicate_text, unique_text = (" ".join(generate_words(n, 80)) for n in (100, 101))
    rows = [
        *enumerate(texts),
        (900, duplicate_text),
        (900, duplicate_text),
        (900, unique_text),
        (None, passage + "!"),
    ]

    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "owner", "whole", "spans", "starts", "Kept"
    )
    result = remove_duplicate_spans(docs, size, layout=layout).select(
        "doc_id", "owner", "spans", "kept"
    )
    expected = brute_force_span_dedup([text for _, text in rows], size)
    assert_same_rows(
        result, [(row[0], "clutter", *values) for row, values in zip(rows, expected)]
    )


def test_split_multibyte_character_decodes_to_replacement_character(spark):
    result = remove_duplicate_spans(
        make_documents_df(spark, ["xé0123456789", "y©0123456789"]), 8
    )
    assert_same_rows(
        result.select("kept", "kept_text"), [(b"x\xc3", "x�"), (b"y\xc2", "y�")]
    )


def test_preserves_empty_and_short_inputs_and_validates_min_bytes(spark):
    assert remove_duplicate_spans(make_documents_df(spark, [])).isEmpty()
    result = remove_duplicate_spans(make_documents_df(spark, ["short", "short"]))
    assert rows_of(result.select("spans", "kept_text")) == [((), "short")] * 2
    with pytest.raises(ValueError, match="min_bytes"):
        remove_duplicate_spans(make_documents_df(spark, []), 7)


def test_report_matches_brute_force_on_sample_documents(spark):
    input_dir = data_dir("sf0.001")
    rows = (
        connect_duckdb(input_dir)
        .execute("SELECT doc_id, text FROM documents")
        .fetchall()
    )
    expected = []
    for (doc_id, text), (spans, kept_bytes) in zip(
        rows, brute_force_span_dedup([row[1] for row in rows], 200)
    ):
        size = len((text or "").encode())
        digest = hashlib.sha256(kept_bytes).hexdigest()
        expected.append((doc_id, size, size - len(kept_bytes), len(spans), digest))
    assert any(row[2] for row in expected)
    assert_same_rows(queries.report_repeated_passages(spark, input_dir), expected)
