"""Tokens of each section of a text, though the text is encoded once as a whole."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from shoplake.llm.bpe import Tokenizer
from shoplake.llm.words import extended, read_documents


def token_starts(ids: np.ndarray, tokenizer: Tokenizer) -> np.ndarray:
    """First byte of every token within its text, and the text's length at the end."""
    sizes = np.fromiter(map(len, tokenizer.encoding().decode_tokens_bytes(ids.tolist())), np.int64, len(ids))
    return np.concatenate([[0], np.cumsum(sizes)])


def line_starts(text: bytes) -> np.ndarray:
    """First byte of every line; a final line break opens no further line."""
    breaks = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    return np.concatenate([[0], breaks[breaks < len(text)]])


def section_token_counts(
    frame: DataFrame, tokenizer: Tokenizer, keys: list[str], text: str = "text", sections: str | None = None
) -> DataFrame:
    """One row for each section of each text: `keys`, section (from 0), start_char, end_char, n_tokens, n_crossing.

    `sections` names an array<int> column with the code point at which each
    section starts, ascending; what precedes the first start belongs to it.
    Nulls among them don't count. Without it, or where it has no start, sections are the lines of the
    text, each with its line break.

    A token belongs to the section that holds its first byte, so the counts of
    a text's sections add up to its tokens. n_crossing counts those among them
    that end in a later section. A null or empty text is one empty section.
    """
    schema = extended(frame, keys, {"section": "int", "start_char": "long", "end_char": "long", "n_tokens": "long", "n_crossing": "long"})
    types = to_arrow_schema(schema)
    columns = [*keys, text] + ([sections] if sections else [])
    at = [frame.columns.index(c) for c in columns]

    def count(text: str, given: list | None) -> np.ndarray:
        data = text.encode()
        chars = np.concatenate([[0], np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)])
        given = [x for x in given or () if x is not None]
        if given:
            starts = np.searchsorted(chars[1:], np.clip(given, 0, len(text)), "right")
            starts[0] = 0
        else:
            starts = line_starts(data)
        tokens = token_starts(tokenizer.encode(text), tokenizer)
        home = np.searchsorted(starts, tokens[:-1], "right") - 1
        last = np.searchsorted(starts, tokens[1:] - 1, "right") - 1
        n = len(starts)
        bounds = chars[np.append(starts, len(data))]
        return np.stack([np.arange(n), bounds[:-1], bounds[1:], np.bincount(home, minlength=n), np.bincount(home[last > home], minlength=n)])

    def run(batches):
        for batch in batches:
            given = batch.column(at[-1]).to_pylist() if sections else [None] * len(batch)
            found = [count(x or "", g) for x, g in zip(batch.column(at[len(keys)]).to_pylist(), given)]
            if found:
                rows = pa.array(np.repeat(np.arange(len(found)), [x.shape[1] for x in found]))
                made = np.concatenate(found, axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(i).take(rows) for i in at[: len(keys)]] + [pa.array(x).cast(t.type) for x, t in zip(made, list(types)[len(keys):])],
                    names=types.names,
                )

    return frame.mapInArrow(run, schema)


def tokens_by_line(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of every document, to find the lines that cost most in training."""
    return section_token_counts(read_documents(spark, folder).select("doc_id", "text"), Tokenizer(), ["doc_id"])
