"""Byte-level BPE: texts to token ids and back, with a local rank file."""

from __future__ import annotations

import base64
import hashlib
import os
import re

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.words import add_columns, read_documents

#: How texts are split before merges apply; part of the vocabulary's definition.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Longer texts are encoded in pieces of about this many characters.
PIECE_CHARS = 100_000

# No match of the split pattern runs from a visible character into white space,
# so a text can be cut there without changing any token.
_CUT = re.compile(r"(?<=\S)[ \n]")
_loaded: dict[str, tiktoken.Encoding] = {}


class Tokenizer:
    """Ranks of one vocabulary, read on the driver (about 1 MB) and sent along with the tasks."""

    def __init__(self, path: str | None = None, pattern: str = SPLIT_PATTERN):
        """`path`: a rank file, by default the multilingual one in the folder TOKENIZER_DIR names."""
        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
            self.ranks = file.read()
        self.pattern = pattern
        self.key = hashlib.sha256(self.ranks + pattern.encode()).hexdigest()

    def encoding(self) -> tiktoken.Encoding:
        """The encoder, built once in each Python process."""
        if self.key not in _loaded:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, self.ranks.splitlines())}
            _loaded[self.key] = tiktoken.Encoding(self.key, pat_str=self.pattern, mergeable_ranks=ranks, special_tokens={})
        return _loaded[self.key]

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text as the library gives them for the whole text, long texts piece by piece."""
        encoding, cuts = self.encoding(), [0]
        while len(text) - cuts[-1] > PIECE_CHARS and (cut := _CUT.search(text, cuts[-1] + PIECE_CHARS)):
            cuts.append(cut.start())
        parts = [encoding.encode_to_numpy(text[a:b]) for a, b in zip(cuts, [*cuts[1:], len(text)])]
        return parts[0] if len(parts) == 1 else np.concatenate(parts)


def lists(arrays: list[np.ndarray], kind: type) -> pa.Array:
    """An Arrow list column of numpy arrays with elements of one kind."""
    offsets = np.zeros(len(arrays) + 1, np.int32)
    np.cumsum([len(x) for x in arrays], out=offsets[1:])
    values = np.concatenate(arrays) if arrays else np.zeros(0)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.astype(kind)))


def encode_texts(frame: DataFrame, tokenizer: Tokenizer, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Append each text's token ids (array of int); null and empty texts get an empty array."""

    def compute(texts):
        return (lists([tokenizer.encode(x or "") for x in texts.to_pylist()], np.int32),)

    return add_columns(frame, {ids: "array<int>"}, compute, [text])


def decode_ids(frame: DataFrame, tokenizer: Tokenizer, ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """Append the raw bytes that token ids stand for; cut anywhere, they need not be valid UTF-8. Null ids give no bytes."""

    def compute(rows):
        decode = tokenizer.encoding().decode_bytes
        return ([decode(x or []) for x in rows.to_pylist()],)

    return add_columns(frame, {decoded: "binary"}, compute, [ids])


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode the ids again, and give counts and digests of both."""
    tokenizer = Tokenizer()
    documents = read_documents(spark, folder).select("doc_id", "text")
    encoded = encode_texts(documents, tokenizer).drop("text")
    return decode_ids(encoded, tokenizer).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
