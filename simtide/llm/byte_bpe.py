"""Byte-level BPE encoding and decoding of whole texts by tree reduction.

A text is halved until the parts are short; the parts are encoded on their own and
joined up the tree. A cut may split a word that the tokenizer takes as one, so a join
encodes a window around the cut again. The window grows on both sides until it ends
where a letter or digit is followed by a space or a line break. The split pattern
never matches across such a place and looks no further than one character ahead, so
the tokens outside the window are those of the whole text. Joining is associative:
any tree over the parts gives the same tokens. Decoding concatenates up the tree.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from simtide.session import read_table

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
LEAF_CHARS = 16_384


class TreeEncoder:
    """Encodes texts to token ids and back with the ranks of ``ranks_file`` (its bytes)."""

    def __init__(self, ranks_file: bytes, leaf_chars: int = LEAF_CHARS, first_window: int = 64) -> None:
        import tiktoken

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines()) if token}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.leaf_chars = leaf_chars
        self.first_window = first_window
        self.safe_cut = re.compile(r"[^\W_](?=[ \n])")

    def _cut_before(self, text: str, start: int, cut: int) -> int:
        """The last safe cut in ``text[start:cut]``, or ``start``."""
        size = self.first_window
        while True:
            low = max(start, cut - size)
            found = [m.end() for m in self.safe_cut.finditer(text, low, cut)]
            if found or low == start:
                return found[-1] if found else start
            size *= 2

    def _cut_after(self, text: str, cut: int, stop: int) -> int:
        """The first safe cut in ``text[cut:stop]``, or ``stop``."""
        found = self.safe_cut.search(text, cut, stop)
        return found.end() if found else stop

    def _tokens(self, text: str) -> np.ndarray:
        return np.asarray(self.encoding.encode_ordinary(text), np.uint32)

    def encode(self, text: str, start: int = 0, stop: int | None = None) -> np.ndarray:
        stop = len(text) if stop is None else stop
        if stop - start <= self.leaf_chars:
            return self._tokens(text[start:stop])
        cut = (start + stop) // 2
        return self.join(text, start, cut, stop, self.encode(text, start, cut), self.encode(text, cut, stop))

    def join(self, text: str, start: int, cut: int, stop: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The tokens of ``text[start:stop]`` from those of its parts before and after ``cut``."""
        low, high = self._cut_before(text, start, cut), self._cut_after(text, cut, stop)
        kept_left = len(left) - len(self._tokens(text[low:cut]))
        dropped_right = len(self._tokens(text[cut:high]))
        return np.concatenate([left[:kept_left], self._tokens(text[low:high]), right[dropped_right:]])

    def decode(self, ids: np.ndarray) -> bytes:
        if len(ids) <= self.leaf_chars:
            return self.encoding.decode_bytes(ids.tolist())
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


def encode_texts(docs: DataFrame, ranks_file: str, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """Add the token ids of ``text_col`` as the binary column ``ids_col`` and their number as ``n_tokens``.

    Ids are little-endian unsigned 32-bit integers; a null text is empty. Columns of
    these two names are replaced. ``ranks_file`` is read once here and sent along.
    """
    with open(ranks_file, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())
    docs = docs.drop(ids_col, "n_tokens")
    names = docs.columns

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TreeEncoder(ranks.value)
        for batch in batches:
            for part in _slices(batch, 256):
                texts = part.column(names.index(text_col)).to_pylist()
                ids = [encoder.encode(t or "").astype("<u4").tobytes() for t in texts]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(ids, pa.binary()), pa.array([len(x) // 4 for x in ids], pa.int64())],
                    [*names, ids_col, "n_tokens"],
                )

    return docs.mapInArrow(encode, _schema(docs, f"{ids_col} binary, n_tokens long"))


def decode_ids(docs: DataFrame, ranks_file: str, ids_col: str = "token_ids", bytes_col: str = "decoded") -> DataFrame:
    """Add the bytes that the ids in ``ids_col`` stand for as ``bytes_col``; null ids give no bytes."""
    with open(ranks_file, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())
    docs = docs.drop(bytes_col)
    names = docs.columns

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TreeEncoder(ranks.value)
        for batch in batches:
            for part in _slices(batch, 256):
                ids = part.column(names.index(ids_col)).to_pylist()
                out = [encoder.decode(np.frombuffer(x or b"", "<u4")) for x in ids]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(out, pa.binary())], [*names, bytes_col])

    return docs.mapInArrow(decode, _schema(docs, f"{bytes_col} binary"))


def _slices(batch: pa.RecordBatch, rows: int) -> Iterator[pa.RecordBatch]:
    for at in range(0, batch.num_rows, rows):
        yield batch.slice(at, rows)


def _schema(docs: DataFrame, more: str) -> str:
    return ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema), more])


def default_ranks_file() -> str:
    """The multilingual rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def token_digests(spark: SparkSession, root: str, ranks_file: str | None = None) -> DataFrame:
    """Encode every document and decode the ids again: one row per document with digests of both."""
    ranks_file = ranks_file or default_ranks_file()
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    ids = encode_texts(docs, ranks_file).select("doc_id", "n_tokens", "token_ids")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, decoded = ([hashlib.sha256(x).hexdigest() for x in batch.column(i).to_pylist()] for i in (2, 3))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(ids), pa.array(decoded)],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return decode_ids(ids, ranks_file).mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
