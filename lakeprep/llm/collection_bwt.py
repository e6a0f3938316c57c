"""Column-wise suffix array construction for a collection of short texts.

Implements the Bauer-Cox-Rosone (BCR) algorithm with its longest common prefix (LCP) extension.
Texts are processed from the last column to the first, and each iteration inserts one symbol per
text into the collection's Burrows-Wheeler transform (BWT) and LCP array. Suffixes are never
compared directly: a new suffix's row comes from symbol ranks in the BWT, and its LCP values from
range minimum queries on the LCP array.

Both arrays are stored in files that are read and written sequentially, once per iteration. A
*segment* is the range of rows whose suffixes start with the same symbol, and only one block of
whole segments is processed at a time. Each text has a unique end marker that sorts before all
symbols, so matches never cross text boundaries.
"""

import io
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

BLOCK_ROWS = 1 << 15

_SYMBOL = _PREFIX = np.dtype(np.int32)
# A symbol and its row index are packed into one 64-bit sort key.
_ROW_BITS = 32


@dataclass(frozen=True)
class SuffixArray:
    """Sorted suffixes, empty ones first, with ties broken by descending text length, then index.

    Each entry has a ``text`` index, an ``offset`` into it, and its ``lcp`` with the previous entry.
    """

    text: np.ndarray
    offset: np.ndarray
    lcp: np.ndarray


@dataclass(frozen=True)
class _SuffixColumn:
    """The suffixes inserted in one iteration, sorted by row, and their LCPs with adjacent rows."""

    text: np.ndarray
    row: np.ndarray
    above: np.ndarray
    below: np.ndarray


def build_suffix_array(
    symbols: np.ndarray,
    lengths: np.ndarray,
    file_factory: Callable[[], BinaryIO] = io.BytesIO,
    block_rows: int = BLOCK_ROWS,
) -> SuffixArray:
    """Build a suffix array from the texts' concatenated integer ``symbols`` and their ``lengths``.

    Runtime is proportional to the total size times the longest text's length. ``file_factory``
    opens an empty read/write file. The default is in-memory, which suits collections of bounded
    size and leaves no temporary files behind if a machine fails.
    """
    alphabet, codes = np.unique(symbols, return_inverse=True)
    max_length = int(lengths.max(initial=0))
    alphabet_size = len(alphabet) + 1
    # Code 0 pads the position before each text's first symbol.
    matrix = np.zeros((len(lengths), max_length + 1), _SYMBOL)
    matrix[:, 1:][np.arange(max_length) < lengths[:, None]] = codes + 1
    # Sort by descending length so the texts active in any column form a prefix of the array.
    order = np.argsort(-lengths, kind="stable")
    lengths = lengths[order]
    preceding = np.ascontiguousarray(matrix[order].T)

    files = (file_factory(), file_factory())
    symbol_counts = np.zeros(alphabet_size, np.int64)
    column = _SuffixColumn(*[np.zeros(0, np.int64)] * 4)
    segment_ends = symbol_counts.copy()
    for offset in range(max_length, -1, -1):
        column = _add_end_markers(column, np.count_nonzero(lengths >= offset))
        boundaries = _get_block_boundaries(segment_ends + len(column.text), block_rows)
        new_symbols = preceding[offset][column.text]
        np.add.at(symbol_counts, new_symbols, 1)
        segment_ends = np.cumsum(symbol_counts)
        with files[0], files[1]:
            sources, files = files, (file_factory(), file_factory())
            blocks = _insert_suffixes(sources, files, boundaries, column, new_symbols)
            column = _extend_suffixes(
                blocks, column.text, new_symbols, symbol_counts, segment_ends
            )
    with files[0], files[1]:
        for file in files:
            file.seek(0)
        bwt = np.frombuffer(files[0].read(), _SYMBOL)
        lcp = np.frombuffer(files[1].read(), _PREFIX)
    text_ids, offsets = _locate_suffixes(bwt, lengths)
    return SuffixArray(order[text_ids], offsets, lcp)


def _add_end_markers(column: _SuffixColumn, num_active: int) -> _SuffixColumn:
    """Insert the empty suffixes of newly active texts after the existing empty suffixes."""
    new_text_ids = np.arange(len(column.text), num_active)
    zero_lcp = np.zeros(len(new_text_ids), np.int64)
    return _SuffixColumn(
        np.concatenate([new_text_ids, column.text]),
        np.concatenate([new_text_ids, column.row + num_active]),
        np.concatenate([zero_lcp, column.above]),
        np.concatenate([zero_lcp, column.below]),
    )


def _get_block_boundaries(segment_ends: np.ndarray, block_rows: int) -> np.ndarray:
    targets = np.arange(block_rows, segment_ends[-1], block_rows)
    return np.unique(
        [0, *segment_ends[np.searchsorted(segment_ends, targets)], segment_ends[-1]]
    )


def _insert_suffixes(
    sources: tuple[BinaryIO, BinaryIO],
    targets: tuple[BinaryIO, BinaryIO],
    boundaries: np.ndarray,
    column: _SuffixColumn,
    symbols: np.ndarray,
) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Merge the column into copies of the BWT and LCP files, yielding each block once written.

    Yields the block's slice of the column, that slice's block-relative rows, the BWT and the LCP.
    """
    for source in sources:
        source.seek(0)
    splits = np.searchsorted(column.row, boundaries)
    for start, end, column_start, column_end in zip(
        boundaries, boundaries[1:], splits, splits[1:]
    ):
        column_slice = slice(column_start, column_end)
        size = end - start
        rows = column.row[column_slice] - start
        num_old = size - (column_end - column_start)
        is_old = np.ones(size, bool)
        is_old[rows] = False
        # The LCP has an extra entry for the row after the block, which starts a new segment.
        bwt = np.empty(size, _SYMBOL)
        lcp = np.zeros(size + 1, _PREFIX)
        for values, source in zip((bwt, lcp[:size]), sources):
            values[is_old] = np.frombuffer(
                source.read(num_old * values.itemsize), values.dtype
            )
        bwt[rows] = symbols[column_slice]
        lcp[rows + 1] = column.below[column_slice]
        lcp[rows] = column.above[column_slice]
        for values, target in zip((bwt, lcp[:size]), targets):
            target.write(values)
        yield column_slice, rows, bwt, lcp


def _extend_suffixes(
    blocks: Iterator[tuple],
    text_ids: np.ndarray,
    symbols: np.ndarray,
    symbol_counts: np.ndarray,
    segment_ends: np.ndarray,
) -> _SuffixColumn:
    """Compute each suffix's row (excluding empty suffixes) and LCPs after prepending its symbol.

    Its new neighbours come from the nearest rows with the same BWT symbol. If such a row is in a
    different segment, the common prefix is only that symbol.
    """
    ranks, lcp_above, lcp_below = (np.zeros(len(symbols), np.int64) for _ in range(3))
    seen_counts = np.zeros(len(symbol_counts), np.int64)
    for span, rows, bwt, lcp in blocks:
        keys = np.sort(
            np.left_shift(bwt, _ROW_BITS, dtype=np.int64) | np.arange(len(bwt))
        )
        symbol_keys = np.left_shift(symbols[span], _ROW_BITS, dtype=np.int64)
        positions = np.searchsorted(keys, symbol_keys | rows)
        ranks[span] = (
            seen_counts[symbols[span]] + positions - np.searchsorted(keys, symbol_keys)
        )
        np.add.at(seen_counts, bwt, 1)

        segment = np.cumsum(lcp == 0)
        nearest = keys.take(positions[:, None] + [-1, 0, 1], mode="clip") & (
            (1 << _ROW_BITS) - 1
        )
        is_match = (bwt[nearest] == bwt[rows, None]) & (
            segment[nearest] == segment[rows, None]
        )
        nearest = np.where(is_match, nearest, rows[:, None])
        # Reverse the rows so that reduceat doesn't scan the gaps between consecutive ranges.
        min_lcp = np.minimum.reduceat(lcp, nearest[::-1].ravel() + 1).reshape(-1, 3)[
            ::-1
        ]
        lcp_above[span] = min_lcp[:, 0] * (nearest[:, 0] < rows)
        lcp_below[span] = min_lcp[:, 1] * (nearest[:, 2] > rows)
    num_following = symbol_counts[symbols] - ranks - 1
    lcp_above += ranks > 0
    lcp_below += num_following > 0
    rows = segment_ends[symbols] - num_following - 1
    order = np.argsort(rows)
    return _SuffixColumn(
        text_ids[order], rows[order], lcp_above[order], lcp_below[order]
    )


def _locate_suffixes(
    bwt: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Recover each row's text index and offset by following the LF mapping from all text ends."""
    lf_mapping = np.empty(len(bwt), np.int64)
    lf_mapping[np.argsort(bwt, kind="stable")] = np.arange(len(bwt))
    text_ids = np.empty(len(bwt), np.int64)
    offsets = np.empty(len(bwt), np.int64)
    rows = all_text_ids = np.arange(len(lengths))
    for step in range(lengths.max(initial=-1) + 1):
        rows = rows[: np.count_nonzero(lengths >= step)]
        text_ids[rows], offsets[rows] = (
            all_text_ids[: len(rows)],
            lengths[: len(rows)] - step,
        )
        rows = lf_mapping[rows]
    return text_ids, offsets
