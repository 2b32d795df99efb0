"""Task-level computations for cross-tokenizer alignment.

Both tokenizers encode the same bytes: a leading space followed by the text. The union of their token boundaries splits
these bytes into segments. Each segment lies within exactly one token on each side and so forms a link between the two.
A boundary shared by both tokenizers ends an alignment group.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm.batches import (
    lengths_to_offsets,
    pack_binary,
    records,
    find_run_starts,
    unpack_binary,
)
from tallyhouse.llm.tokenizer import ChunkCache, ChunkEncoder, read_tokenizer

ALIGNMENT_SCHEMA = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, n_pairs bigint, pairs binary"

# Bytes that a byte-level vocabulary maps to themselves. The rest map to consecutive code points from U+0100.
_PRINTABLE = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# Serialized normalizer_spec { add_dummy_prefix: false }. Later protobuf fields win, so appending it overrides a model.
_NO_LEADING_SPACE = b"\x1a\x02\x18\x00"

# Sentinel that replaces the ids of a chunk that fails to round-trip through either tokenizer.
_LOSSY_MARKER = 2**31 - 1
_CACHE_BYTES = 48 * 2**20
_ID_BITS = 20


class ByteBpeTokenizer:
    """A byte-level BPE tokenizer that treats special token strings as plain text."""

    def __init__(self, definition: str):
        config = json.loads(definition) | {"added_tokens": []}
        self._encoder = ChunkEncoder(json.dumps(config))
        byte_decoder = dict(
            enumerate((byte for byte in range(256) if byte not in _PRINTABLE), 0x100)
        )
        tokens = {
            token_id: token.translate(byte_decoder)
            for token, token_id in config["model"]["vocab"].items()
        }
        self.pieces = [
            tokens.get(token_id, "").encode("latin-1", "replace")
            for token_id in range(max(tokens) + 1)
        ]

    def encode(self, chunks: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-chunk offsets."""
        return unpack_binary(pa.array(self._encoder(chunks), pa.large_binary()), "<i4")


class SentencePieceTokenizer:
    """A wrapper for a SentencePiece model that adds a leading space and preserves all whitespace."""

    def __init__(self, model: bytes):
        self._processor = SentencePieceProcessor(model_proto=model)
        self.pieces = list(map(self._spelling, range(self._processor.vocab_size())))
        if (
            b"".join(
                self.pieces[token_id] for token_id in self._processor.encode(" a  b ")
            )
            != b"  a  b "
        ):
            raise ValueError(
                "The SentencePiece model must add a leading space and keep all others"
            )
        self._processor = SentencePieceProcessor(model_proto=model + _NO_LEADING_SPACE)

    def encode(self, chunks: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-chunk offsets, without adding a leading space."""
        ids = self._processor.encode(
            [chunk.decode() for chunk in chunks], num_threads=1
        )
        return np.fromiter(chain.from_iterable(ids), np.int32), lengths_to_offsets(
            list(map(len, ids))
        )

    def _spelling(self, token_id: int) -> bytes:
        piece = self._processor.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:5])
            if self._processor.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )


def make_tokenizer_loader(
    path: str,
) -> Callable[[], ByteBpeTokenizer | SentencePieceTokenizer]:
    """Return a loader that captures a ``.model`` or ``.json`` file's contents and builds the tokenizer when called."""
    if path.endswith(".model"):
        return partial(SentencePieceTokenizer, Path(path).read_bytes())
    return partial(ByteBpeTokenizer, read_tokenizer(path))


class Aligner:
    """Converts non-empty texts to ``ALIGNMENT_SCHEMA`` records.

    Texts are encoded in chunks, as in ``tokenizer``, but are never split between two bytes that are adjacent in any
    token of either vocabulary. No token can span a chunk boundary, so the ids match those of encoding the whole text.
    """

    def __init__(
        self,
        a: ByteBpeTokenizer | SentencePieceTokenizer,
        b: ByteBpeTokenizer | SentencePieceTokenizer,
    ):
        n_ids = max(len(a.pieces), len(b.pieces))
        if n_ids > 2**_ID_BITS:
            raise ValueError(f"A vocabulary may have up to {2**_ID_BITS} entries")
        self._sides = [
            (tokenizer, pa.array(tokenizer.pieces, pa.large_binary()))
            for tokenizer in (a, b)
        ]
        self._lengths = [
            np.array(list(map(len, tokenizer.pieces)), np.int32) for tokenizer in (a, b)
        ]
        self._labels = pa.array(
            [f"{token_id}{sep}" for token_id in range(n_ids) for sep in ",|;"],
            pa.large_string(),
        )
        inseparable = np.zeros((256, 256), bool)
        for pair in {
            pair for piece in (*a.pieces, *b.pieces) for pair in pairwise(piece)
        }:
            inseparable[pair] = True
        self._chunks = ChunkCache(self._encode, inseparable, _CACHE_BYTES)

    def __call__(self, texts: pa.Array) -> pa.Array:
        (a, a_offsets), (b, b_offsets) = self._tokens(texts)
        a_ends, b_ends = (
            lengths_to_offsets(lengths[ids])
            for lengths, ids in zip(self._lengths, (a, b))
        )
        end_flags = np.zeros(a_ends[-1] + 1, np.uint8)
        end_flags[a_ends[1:]] = 1
        end_flags[b_ends[1:]] |= 2
        link_flags = end_flags[end_flags > 0]
        a_index = lengths_to_offsets(link_flags & 1)
        b_index = lengths_to_offsets(link_flags >> 1)
        group_ends = np.append(0, np.flatnonzero(link_flags == 3) + 1)
        group_offsets = np.searchsorted(a_index[group_ends], a_offsets)
        n_pairs, pairs = _encode_pair_counts(
            a[a_index[:-1]], b[b_index[:-1]], group_ends[group_offsets]
        )
        return records(
            n_a=np.diff(a_offsets),
            n_b=np.diff(b_offsets),
            n_groups=np.diff(group_offsets),
            n_links=np.diff(group_ends[group_offsets]),
            groups=self._written(
                a, b, a_index[group_ends], b_index[group_ends], a_offsets + b_offsets
            ),
            n_pairs=n_pairs,
            pairs=pairs,
        )

    def _tokens(self, texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each tokenizer's ids and per-text offsets. A text with a lossy chunk yields no ids."""
        ids, offsets = self._chunks.gather(pc.binary_replace_slice(texts, 0, 0, " "))
        is_lossless = np.ones(len(texts), bool)
        is_lossless[
            np.searchsorted(offsets, np.flatnonzero(ids == _LOSSY_MARKER), "right") - 1
        ] = False
        is_valid = np.repeat(is_lossless, np.diff(offsets))
        a_index = np.flatnonzero(is_valid & (ids >= 0))
        b_index = np.flatnonzero(is_valid & (ids < 0))
        return [
            (ids[a_index], np.searchsorted(a_index, offsets)),
            (~ids[b_index], np.searchsorted(b_index, offsets)),
        ]

    def _encode(self, chunks: list[bytes]) -> list[bytes]:
        """Encode each chunk as the first tokenizer's ids followed by the bitwise complements of the second's."""
        original = pa.array(chunks, pa.large_binary())
        encodings = []
        is_lossless = True
        for side, (tokenizer, pieces) in enumerate(self._sides):
            ids, offsets = tokenizer.encode(chunks)
            decoded, byte_offsets = unpack_binary(pieces.take(ids))
            is_lossless = pc.and_(
                is_lossless,
                pc.equal(pack_binary(decoded, byte_offsets[offsets]), original),
            )
            encodings.append(pack_binary(~ids if side else ids, offsets))
        separator, lossy = pa.array(
            [b"", np.int32(_LOSSY_MARKER).tobytes()], pa.large_binary()
        )
        return pc.if_else(
            is_lossless, pc.binary_join_element_wise(*encodings, separator), lossy
        ).to_pylist()

    def _written(
        self,
        a: np.ndarray,
        b: np.ndarray,
        a_groups: np.ndarray,
        b_groups: np.ndarray,
        bounds: np.ndarray,
    ) -> pa.Array:
        """Format each text's groups as ``a1,a2|b1;a3|b2,b3``, given the group offsets into each side's ids."""
        labels = np.empty(len(a) + len(b), np.int32)
        labels[np.arange(len(a)) + np.repeat(b_groups[:-1], np.diff(a_groups))] = 3 * a
        labels[np.arange(len(b)) + np.repeat(a_groups[1:], np.diff(b_groups))] = 3 * b
        labels[a_groups[1:] + b_groups[:-1] - 1] += 1
        labels[a_groups[1:] + b_groups[1:] - 1] += 2
        characters, offsets = unpack_binary(self._labels.take(labels))
        return pc.ascii_rtrim(
            pack_binary(characters, offsets[bounds]).cast(pa.string()), ";"
        )


def decode_pair_counts(
    n_pairs: pa.Array, pairs: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode a batch into id pairs packed as ``a << 32 | b``, their link counts in each text, and per-text offsets."""
    codec = pa.Codec("zstd")
    sizes = n_pairs.to_numpy()
    planes = [
        np.frombuffer(codec.decompress(blob, 12 * n), np.uint8)
        for blob, n in zip(pairs.to_pylist(), sizes)
    ]
    rows = np.ascontiguousarray(
        np.concatenate([block.reshape(12, -1) for block in planes], axis=1).T
    ).view("<u4")
    offsets = lengths_to_offsets(sizes)
    prefix_sums = lengths_to_offsets(rows[:, 0])
    a = prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], sizes)
    return a << 32 | rows[:, 1], rows[:, 2].astype(np.int64), offsets


def _encode_pair_counts(
    a: np.ndarray, b: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Return each text's number of distinct id pairs, and the compressed pairs with their link counts.

    The pairs dominate storage. Sorting them, delta-encoding the first id and transposing bytes gives 4x compression.
    """
    text_ids = np.arange(len(bounds))
    mask = 2**_ID_BITS - 1
    links = np.sort(
        (np.repeat(text_ids[:-1], np.diff(bounds)) << _ID_BITS | a) << _ID_BITS | b
    )
    starts = find_run_starts(links)
    pairs = links[starts]
    pair_offsets = np.searchsorted(starts, bounds)
    a = pairs >> _ID_BITS & mask
    text_starts = pair_offsets[pair_offsets < len(pairs)]
    deltas = np.diff(a, prepend=0)
    deltas[text_starts] = a[text_starts]
    rows = (
        np.stack([deltas, pairs & mask, np.diff(starts, append=len(links))], axis=1)
        .astype("<u4")
        .view(np.uint8)
    )
    compress = partial(pa.Codec("zstd").compress, asbytes=True)
    packed = [
        compress(rows[start:stop].T.tobytes())
        for start, stop in pairwise(pair_offsets.tolist())
    ]
    return np.diff(pair_offsets), pa.array(packed, pa.binary())
