"""Tokenize texts with both a byte-level BPE and a SentencePiece model, tracking token byte sizes.

Both tokenizers encode the text with a leading space. If neither can merge a word with the space
that follows it, texts are split at those boundaries and only uncached words are encoded. Otherwise,
texts are encoded whole, so the tokens always match those of the underlying libraries.
"""

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

PIECE_SPACE = "▁"

_WORD_CACHE_SIZE = 200_000
_MAX_CACHED_WORD_LENGTH = 32
# Byte-level BPE maps these bytes to themselves and all others to code points starting at 256.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NONPRINTABLE_BYTE_MAP = {
    256 + i: byte
    for i, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
}
# Unicode whitespace, which a byte-level BPE may merge with a following space.
_WHITE_SPACE = re.findall(r"\s", "".join(map(chr, range(0x3001))))


@dataclass(frozen=True)
class Tokens:
    """Flattened tokens for a batch of texts: ``ids``, byte ``sizes`` and per-text ``counts``."""

    ids: np.ndarray
    sizes: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class TokenCodec:
    """Serializes both tokenizations of a text as one value: the A token count, then all ids.

    Holds each vocabulary's token sizes by id, the only tokenizer data needed for alignment.
    """

    a_sizes: np.ndarray
    b_sizes: np.ndarray

    @property
    def id_count(self) -> int:
        """The size of the larger vocabulary."""
        return max(len(self.a_sizes), len(self.b_sizes))

    def pack(self, a: Tokens, b: Tokens) -> pa.Array:
        """Serialize both tokenizations into one binary value per text."""
        dtype = np.min_scalar_type(self.id_count - 1)
        id_lists = (
            np.split(tokens.ids.astype(dtype), np.cumsum(tokens.counts)[:-1])
            for tokens in (a, b)
        )
        return pa.array(
            [
                b"".join([len(a_ids).to_bytes(4), a_ids, b_ids])
                for a_ids, b_ids in zip(*id_lists)
            ],
            pa.binary(),
        )

    def unpack(self, packed: pa.Array) -> tuple[Tokens, Tokens]:
        """Deserialize one or more packed values into A and B tokens."""
        dtype = np.min_scalar_type(self.id_count - 1)
        values = packed.to_pylist()
        records = [
            (np.frombuffer(value, dtype, offset=4), int.from_bytes(value[:4]))
            for value in values
        ]

        def build_tokens(id_arrays: list[np.ndarray], sizes: np.ndarray) -> Tokens:
            ids = np.concatenate(id_arrays).astype(np.int32)
            return Tokens(ids, sizes[ids], np.fromiter(map(len, id_arrays), np.int64))

        a_ids = [ids[:count] for ids, count in records]
        b_ids = [ids[count:] for ids, count in records]
        return build_tokens(a_ids, self.a_sizes), build_tokens(b_ids, self.b_sizes)


@dataclass(frozen=True)
class TokenizerPair:
    """Serialized models for a ``tokenizers`` byte-level BPE (A) and SentencePiece (B)."""

    byte_level: str
    pieces: bytes

    @classmethod
    def read(
        cls, bpe_file: str, sentencepiece_file: str, directory: str | None = None
    ) -> "TokenizerPair":
        """Read both model files from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
        base_dir = Path(os.environ["TOKENIZER_DIR"] if directory is None else directory)
        return cls(
            (base_dir / bpe_file).read_text("utf-8"),
            (base_dir / sentencepiece_file).read_bytes(),
        )

    @cached_property
    def encoder(self) -> "PairEncoder":
        """The loaded tokenizers, cached on each worker for the lifetime of this object."""
        return PairEncoder(self)


class PairEncoder:
    """Encodes batches of texts with both tokenizers."""

    def __init__(self, pair: TokenizerPair):
        self._a = tokenizers.Tokenizer.from_str(pair.byte_level)
        self._a.encode_special_tokens = True
        self._a.no_truncation()
        self._a.no_padding()
        self._b = sentencepiece.SentencePieceProcessor(model_proto=pair.pieces)
        self._spellings = pa.array(_get_vocab_bytes(self._a)), pa.array(
            _get_piece_bytes(self._b)
        )
        self.codec = TokenCodec(
            *(pc.binary_length(vocab).to_numpy() for vocab in self._spellings)
        )
        self.by_word = (
            _preserves_word_boundaries(pair.byte_level)
            and self._pieces_keep_words_apart()
        )
        self._recent, self._earlier = {}, {}

    def encode(self, texts: pa.Array) -> tuple[Tokens, Tokens]:
        """Tokenize each text with a leading space. Texts must be non-null UTF-8 bytes.

        Empty texts and texts that don't round-trip through both tokenizers produce no tokens.
        """
        lengths = pc.binary_length(texts).to_numpy().astype(np.int64)
        joined = b"".join(b" " + text for text in texts.to_pylist() if text)
        text_offsets = np.cumsum([0, *(lengths + (lengths > 0))])
        is_boundary = (
            _find_word_ends(joined) if self.by_word else np.zeros(len(joined) + 1, bool)
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(joined)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(word_offsets) - 1, buffers
        ).dictionary_encode()
        a_ids, b_ids = self._remembered(words.dictionary.to_pylist())

        word_indices = words.indices.to_numpy()
        text_indices = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(word_offsets, text_offsets))
        )
        is_lossless = np.ones(len(texts), bool)
        is_lossless[
            text_indices[(pc.binary_length(a_ids).to_numpy() == 0)[word_indices]]
        ] = False
        valid_mask = is_lossless[text_indices]
        word_indices, text_indices = word_indices[valid_mask], text_indices[valid_mask]

        def build_tokens(ids_by_word: pa.Array, sizes: np.ndarray) -> Tokens:
            packed = ids_by_word.take(word_indices)
            tokens_per_word = pc.binary_length(packed).to_numpy() // 4
            ids = np.frombuffer(
                packed.buffers()[2] or b"", np.int32, tokens_per_word.sum()
            )
            counts = np.bincount(text_indices, tokens_per_word, len(texts)).astype(
                np.int64
            )
            return Tokens(ids, sizes[ids], counts)

        return build_tokens(a_ids, self.codec.a_sizes), build_tokens(
            b_ids, self.codec.b_sizes
        )

    def _remembered(self, words: list[bytes]) -> list[pa.Array]:
        """Look up recently seen words in the cache and call ``_encode`` for the rest."""
        results = list(map(self._recent.get, words))
        cache_misses = [i for i, ids in enumerate(results) if ids is None]
        uncached_words = [
            words[i] for i in cache_misses if words[i] not in self._earlier
        ]
        encoded = (
            dict(zip(uncached_words, self._encode(uncached_words)))
            if uncached_words
            else {}
        )
        for i in cache_misses:
            word = words[i]
            results[i] = encoded.get(word) or self._earlier[word]
            if len(word) <= _MAX_CACHED_WORD_LENGTH:
                self._recent[word] = results[i]
        if len(self._recent) > _WORD_CACHE_SIZE:
            self._recent, self._earlier = {}, self._recent
        return [
            pa.array([ids[side] for ids in results], pa.large_binary())
            for side in (0, 1)
        ]

    def _encode(self, words: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """Return packed A and B ids per space-prefixed word; both are empty if either is lossy."""
        texts = [word.decode(errors="replace") for word in words]
        a_encoding = self._a.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        a_offsets = np.searchsorted(
            a_encoding.word_ids, np.arange(len(words) + 1)
        ).astype(np.int32)
        # SentencePiece adds its own leading space, except for empty input.
        b_ids = self._b.encode([text[1:] for text in texts], num_threads=1)
        space_ids = [self._b.piece_to_id(PIECE_SPACE)]
        id_lists = (
            pa.ListArray.from_arrays(a_offsets, pa.array(a_encoding.ids, pa.int32())),
            pa.array([ids or space_ids for ids in b_ids], pa.list_(pa.int32())),
        )
        is_lossless, expected = np.ones(len(words), bool), pa.array(words)
        for ids, vocab in zip(id_lists, self._spellings):
            decoded = pa.ListArray.from_arrays(ids.offsets, vocab.take(ids.values))
            is_lossless &= np.asarray(pc.equal(pc.binary_join(decoded, b""), expected))

        def pack_ids(ids: pa.ListArray) -> pa.Array:
            buffers = [
                None,
                pa.py_buffer(ids.offsets.to_numpy() * 4),
                ids.values.buffers()[1],
            ]
            return pc.if_else(
                is_lossless, pa.Array.from_buffers(pa.binary(), len(ids), buffers), b""
            )

        return zip(*(pack_ids(ids).to_pylist() for ids in id_lists))

    def _pieces_keep_words_apart(self) -> bool:
        pieces = self._spellings[1].to_pylist()
        decoded = b"".join(pieces[token_id] for token_id in self._b.encode(" a  b "))
        return decoded == b"  a  b " and not any(
            b" " in piece.lstrip(b" ") for piece in pieces
        )


def _preserves_word_boundaries(tokenizer_json: str) -> bool:
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    has_custom_tokens = any(not token["special"] for token in config["added_tokens"])
    is_standard = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    return is_standard and not config["normalizer"] and not has_custom_tokens


def _find_word_ends(text: bytes) -> np.ndarray:
    """Return a mask of length ``len(text) + 1`` marking spaces that follow non-whitespace."""
    data = np.frombuffer(text, np.uint8)
    space_offsets = np.flatnonzero(data == 0x20)
    # Pack the three bytes before each space into an integer; the low bytes hold the last character.
    preceding_bytes = sum(
        data.take(space_offsets - 1 - i, mode="clip") * np.int32(256**i)
        for i in range(3)
    )
    is_end = np.zeros(len(text) + 1, bool)
    is_end[space_offsets] = True
    for size in (1, 2, 3):
        whitespace_codes = [
            int.from_bytes(char)
            for char in map(str.encode, _WHITE_SPACE)
            if len(char) == size
        ]
        is_end[
            space_offsets[np.isin(preceding_bytes % 256**size, whitespace_codes)]
        ] = False
    return is_end


def _get_vocab_bytes(tokenizer: tokenizers.Tokenizer) -> list[bytes]:
    tokens = (
        tokenizer.id_to_token(token_id) or ""
        for token_id in range(tokenizer.get_vocab_size())
    )
    return [
        token.translate(_NONPRINTABLE_BYTE_MAP).encode("latin-1", errors="replace")
        for token in tokens
    ]


def _get_piece_bytes(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    pieces = enumerate(model.id_to_piece(list(range(len(model)))))
    return [
        (
            bytes.fromhex(piece[3:5])
            if model.is_byte(token_id)
            else piece.replace(PIECE_SPACE, " ").encode()
        )
        for token_id, piece in pieces
    ]
