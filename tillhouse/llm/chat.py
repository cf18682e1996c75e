"""Conversations as training text, with a mask of the tokens to learn from.

A template marks where turns begin and end with control strings. Where a
text itself contains such a string, it is escaped, so the turns can be read
back exactly. The control strings are tokens of their own, hence no token
crosses the border of a text.

The whole conversation is encoded once. Tokens carry their place in the text,
and a binary search over the sorted spans of the turns tells which of them
belong to an assistant's text.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.packing import SPECIAL_TOKENS, SPLIT_PATTERN, VOCABULARY, load_ranks

TURN, TEXT, END = "<turn>", "<text>", "</turn>"
# What a text may not contain as such, and how it is written instead.
ESCAPES = {"\\": "\\\\", TURN: "\\b", TEXT: "\\t", END: "\\e", "<|endoftext|>": "\\x"}
_PLAIN = re.compile("|".join(map(re.escape, ESCAPES)))
_ESCAPED = re.compile("|".join(map(re.escape, ESCAPES.values())))
_ORIGINAL = {v: k for k, v in ESCAPES.items()}
LEARNED_ROLE = "assistant"


def escape(text: str) -> str:
    return _PLAIN.sub(lambda m: ESCAPES[m[0]], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: _ORIGINAL[m[0]], text)


def render(turns: list[tuple[str, str]]) -> tuple[str, np.ndarray]:
    """A conversation as one text, and the (start, end) of each turn's own text in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), np.array(spans, dtype=np.int64).reshape(-1, 2)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) of each turn of a rendered conversation."""
    turns = []
    for turn in formatted.split(END)[:-1]:
        role, text = turn.removeprefix(TURN).split(TEXT)
        turns.append((unescape(role), unescape(text)))
    return turns


def load_encoder(vocabulary: str) -> Callable[[str], tuple[np.ndarray, np.ndarray]]:
    """An encoder of rendered text: its token ids, and the (start, end) of each token in characters.

    The control strings are tokens of their own. A token's place follows from
    the lengths of those before it. One that is a part of a character has
    the place of the whole character.
    """
    import tiktoken

    ranks = load_ranks(vocabulary)
    first = 1 + max(*ranks.values(), *SPECIAL_TOKENS.values())
    special = SPECIAL_TOKENS | {mark: first + i for i, mark in enumerate((TURN, TEXT, END))}
    encoding = tiktoken.Encoding("chat", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
    lengths = np.zeros(first + 3, dtype=np.int64)
    for token, i in [*ranks.items(), *((mark.encode(), i) for mark, i in special.items())]:
        lengths[i] = len(token)

    def encode(text: str) -> tuple[np.ndarray, np.ndarray]:
        ids = np.array(encoding.encode(text, allowed_special="all"), dtype=np.int32)
        ends = np.cumsum(lengths[ids])
        starts = ends - lengths[ids]
        data = np.frombuffer(text.encode(), dtype=np.uint8)
        if len(data) > len(text):
            # All bytes of a character but its first have the bits 10 in front.
            character = np.cumsum(data & 0xC0 != 0x80) - 1
            starts, ends = character[starts], character[ends - 1] + 1
        return ids, np.stack([starts, ends], axis=1)

    return encode


def loss_mask(offsets: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Which tokens lie in one of the sorted, separate spans."""
    if not len(spans) or not len(offsets):
        return np.zeros(len(offsets), dtype=bool)
    at = np.searchsorted(spans[:, 0], offsets[:, 0], side="right") - 1
    return (at >= 0) & (offsets[:, 1] <= spans[at, 1]) & (offsets[:, 0] < spans[at, 1])


def masked_texts(formatted: str, starts: np.ndarray, ends: np.ndarray, mask: np.ndarray) -> str:
    """The unescaped text under the mask. A character may be made of several tokens and counts once."""
    learned = np.asarray(mask, dtype=bool)
    starts, ends = np.asarray(starts)[learned], np.asarray(ends)[learned]
    if not len(starts):
        return ""
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    spans = zip(starts[[0, *(gaps + 1)]].tolist(), ends[[*gaps, -1]].tolist())
    return "".join(unescape(formatted[a:b]) for a, b in spans)


def format_conversations(
    turns: DataFrame,
    tokenizer_dir: str | None = None,
    learned_role: str = LEARNED_ROLE,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """One row per conversation: its text, token ids, token places and loss mask.

    Turns are ordered by number; turns that repeat a number are all kept,
    ordered by role and text. Null roles and texts count as empty, null ids form
    one conversation, and an empty table gives an empty result. A conversation
    is one training example and is put together in one task. Only the named
    columns are read. ``tokenizer_dir`` defaults to the environment variable
    TOKENIZER_DIR.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    turn = F.struct(
        F.col(turn_col).alias("turn"),
        F.coalesce(role_col, F.lit("")).alias("role"),
        F.coalesce(text_col, F.lit("")).alias("text"),
    )
    whole = turns.groupBy(F.col(id_col).alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_text = load_encoder(path)

        def lists(parts: list[np.ndarray]) -> pa.ListArray:
            ends = np.cumsum([0, *map(len, parts)])
            return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(parts)))

        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                part = batch.slice(start, 64)
                texts, columns = [], []
                for conversation in part.column(1).to_pylist():
                    formatted, spans = render([(t["role"], t["text"]) for t in conversation])
                    ids, places = encode_text(formatted)
                    learned = spans[[t["role"] == learned_role for t in conversation]]
                    texts.append(formatted)
                    columns.append((ids, *places.T.astype(np.int32), loss_mask(places, learned)))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(texts, pa.string()), *map(lists, zip(*columns))],
                    ["conv_id", "formatted", "ids", "starts", "ends", "mask"],
                )

    id_type = whole.schema["conv_id"].dataType.simpleString()
    return whole.mapInArrow(
        encode, f"conv_id {id_type}, formatted string, ids array<int>, starts array<int>, ends array<int>, mask array<boolean>"
    )


def digests(formatted: Column, starts: Column, ends: Column, mask: Column) -> Column:
    """Struct of counts and SHA-256 digests that tell whether turns and learned texts came through whole."""

    @F.pandas_udf("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    def digest(texts: pd.Series, starts: pd.Series, ends: pd.Series, masks: pd.Series) -> pd.DataFrame:
        rows = []
        for text, *tokens in zip(texts, starts, ends, masks):
            turns, learned = read_turns(text), masked_texts(text, *tokens)
            said = "".join(f"{role}\n{words}\n" for role, words in turns)
            rows.append((len(turns), hashlib.sha256(said.encode()).hexdigest(), len(learned), hashlib.sha256(learned.encode()).hexdigest(), len(text)))
        return pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return digest(formatted, starts, ends, mask)
