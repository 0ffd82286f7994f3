"""Byte-level BPE encoding and decoding.

A byte-level vocabulary spells every byte as one printable character, so a
token can end inside a multi-byte character.  ``encode`` returns token ids
with character offsets into the text; ``decode`` turns ids back into bytes
through the reversed byte table and joins characters that tokens had split.
"""

from __future__ import annotations

import hashlib
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.llm.common import append_columns, text_of

VOCABULARY_FILE = "byte_bpe_50k.json"
# How the vocabulary's texts were split before merges were learned.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Pieces whose tokens a worker remembers before it starts anew.
REMEMBERED_PIECES = 200_000


def byte_characters() -> dict[str, int]:
    """The byte that each character of the vocabulary stands for: printable
    Latin-1 characters stand for themselves, the other bytes follow from 256."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class PieceTokens(dict):
    """Packed ids by piece of text.  Pieces are encoded apart from each other,
    so the library sees each distinct one once, however often texts repeat it."""

    def __init__(self, model, to_byte: dict[str, int]):
        super().__init__()
        self.tokenize = model.tokenize
        self.characters = {b: c for c, b in to_byte.items()}

    def __missing__(self, piece: str) -> bytes:
        spelled = piece.encode().decode("latin-1").translate(self.characters)
        packed = self[piece] = b"".join(t.id.to_bytes(4, "little") for t in self.tokenize(spelled))
        return packed


class ByteBpe:
    """One vocabulary in a worker process."""

    def __init__(self, folder: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(os.path.join(folder, VOCABULARY_FILE))
        self.library.encode_special_tokens = True
        to_byte = byte_characters()
        vocabulary = self.library.get_vocab(with_added_tokens=False)
        self.bytes_of = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.bytes_of[i] = bytes(to_byte[c] for c in token) if all(c in to_byte for c in token) else token.encode()
        self.length_of = np.array([len(b) for b in self.bytes_of], dtype=np.int64)
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.to_byte = to_byte
        self.forget()

    def forget(self) -> None:
        self.known = PieceTokens(self.library.model, self.to_byte)

    def packed_ids(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        if len(self.known) > REMEMBERED_PIECES:
            self.forget()
        return b"".join(map(self.known.__getitem__, self.split(text)))

    def decode(self, packed: bytes) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(packed, dtype="<u4").tolist()))

    def character_spans(self, text: str, packed: bytes) -> tuple[np.ndarray, np.ndarray]:
        """First and end character of each token; tokens that share a
        character all cover it."""
        raw = np.frombuffer(text.encode(), dtype=np.uint8)
        character = np.cumsum((raw & 0xC0) != 0x80) - 1
        ends = np.cumsum(self.length_of[np.frombuffer(packed, dtype="<u4")])
        starts = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
        return character[starts], character[ends - 1] + 1


@lru_cache(maxsize=1)
def loaded(folder: str) -> ByteBpe:
    return ByteBpe(folder)


def vocabulary(folder: str) -> ByteBpe:
    """The vocabulary, loaded once per worker, for a new task."""
    bpe = loaded(folder)
    bpe.forget()
    return bpe


def encode(docs: DataFrame, tokenizer_dir: str, text: str = "text", offsets: bool = True, keep_text: bool = True) -> DataFrame:
    """``docs`` with ``token_ids`` and, if asked for, ``token_starts`` and
    ``token_ends`` in characters.

    A null or empty text has no tokens.  Columns of these names are replaced.
    Without ``keep_text``, texts stay in the worker.
    """
    names = ["token_ids", "token_starts", "token_ends"][:3 if offsets else 1]
    docs = docs.drop(*names)
    at = docs.columns.index(text)

    def start():
        bpe = vocabulary(tokenizer_dir)

        def compute(batch: pa.RecordBatch) -> list:
            texts = [text_of(x) for x in batch.column(at).to_pylist()]
            packed = [bpe.packed_ids(t) for t in texts]
            ends = np.cumsum([0, *(len(p) // 4 for p in packed)]).astype(np.int32)
            columns = [np.frombuffer(b"".join(packed), dtype="<i4")]
            if offsets:
                spans = [bpe.character_spans(t, p) for t, p in zip(texts, packed)]
                columns += [np.concatenate([s[i] for s in spans]) if spans else np.zeros(0) for i in (0, 1)]
            return [pa.ListArray.from_arrays(ends, pa.array(c.astype(np.int32))) for c in columns]

        return compute

    return append_columns(docs, [T.StructField(n, T.ArrayType(T.IntegerType())) for n in names], start,
                          without=() if keep_text else (text,))


def decode(tokens: DataFrame, tokenizer_dir: str, ids: str = "token_ids") -> DataFrame:
    """``tokens`` with ``decoded``, the bytes that its ids spell (null ids: none).

    Characters split over tokens are whole again, as bytes are joined before
    anything reads them as text.  A column of this name is replaced.
    """
    tokens = tokens.drop("decoded")
    at = tokens.columns.index(ids)

    def start():
        bpe = vocabulary(tokenizer_dir)
        return lambda batch: [[bpe.decode(np.array(x or [], dtype="<u4").tobytes())
                               for x in batch.column(at).to_pylist()]]

    return append_columns(tokens, [T.StructField("decoded", T.BinaryType())], start)


def round_trip(docs: DataFrame, tokenizer_dir: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encodes each text, decodes its ids and reports digests of both.

    Columns: doc_id, n_tokens, ids_sha256 (of ids as little-endian unsigned
    32-bit integers) and decoded_sha256.  Ids and bytes never leave the
    worker, which keeps the job to one pass over the texts.
    """
    def start():
        bpe = vocabulary(tokenizer_dir)

        def compute(batch: pa.RecordBatch) -> list:
            counts, ids, decoded = [], [], []
            for value in batch.column(1).to_pylist():
                packed = bpe.packed_ids(text_of(value))
                counts.append(len(packed) // 4)
                ids.append(hashlib.sha256(packed).hexdigest())
                decoded.append(hashlib.sha256(bpe.decode(packed)).hexdigest())
            return [counts, ids, decoded]

        return compute

    fields = [T.StructField("n_tokens", T.LongType()), T.StructField("ids_sha256", T.StringType()),
              T.StructField("decoded_sha256", T.StringType())]
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return append_columns(rows, fields, start, without=("text",))
