"""Chat formatting with offset-aligned loss masks.

A conversation is rendered whole, with marks around every turn, and encoded once with offsets.
Token spans and the spans of the assistant's texts are both sorted, so binary search finds the
tokens that the loss covers. The marks are special tokens, which split a text before anything
else does, so no token reaches across the edge of a turn.

Inside roles and texts every ``<|`` that could start a mark gets a backslash after its ``<``,
and existing backslashes there get one more, so that the original can be read back exactly.
"""

from __future__ import annotations

import functools
import hashlib
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer
from tokenizers.processors import ByteLevel

from tallyspark.llm.common import bounded_batches

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
MARKED = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)
LEARNED_ROLE = "assistant"
TURNS_PER_PART = 1024
PART_CHARS = 4_000_000
# Ids travel as text, as nulls would turn whole batches of numbers into inexact ones.
FORMATTED = ("conv_id string, part bigint, n_turns bigint, formatted string, "
             "token_ids array<int>, loss_mask array<boolean>, loss_starts array<bigint>, "
             "loss_ends array<bigint>")


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(turns: Iterable[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The marked text of ``(role, text)`` turns, and the spans that the loss covers."""
    parts, at, spans = [], 0, []
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        if role == LEARNED_ROLE:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += head, body, END
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns that ``render`` was given."""
    return [(unescape(role), unescape(text)) for role, text in MARKED.findall(formatted)]


def covered(offsets: np.ndarray, spans: list[tuple[int, int]]) -> tuple[np.ndarray, list, list]:
    """The loss mask of tokens with sorted ``offsets``, and the merged spans it covers."""
    mask, starts, ends = np.zeros(len(offsets), bool), [], []
    for start, end in spans:
        first = np.searchsorted(offsets[:, 1], start, "right")
        last = np.searchsorted(offsets[:, 0], end, "left")
        if start < end and first < last:
            mask[first:last] = True
            starts.append(int(max(offsets[first, 0], start)))
            ends.append(int(min(offsets[last - 1, 1], end)))
    return mask, starts, ends


def covered_text(formatted: str, starts: Iterable[int], ends: Iterable[int]) -> str:
    """All text under the loss mask, as it was before formatting."""
    return "".join(unescape(formatted[a:b]) for a, b in zip(starts, ends))


@functools.lru_cache(maxsize=2)
def chat_tokenizer(tokenizer_json: str) -> Tokenizer:
    """The tokenizer with the marks added as special tokens and offsets of every character."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.post_processor = ByteLevel(trim_offsets=False)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.add_special_tokens([AddedToken(m, normalized=False) for m in (TURN, TEXT, END)])
    return tokenizer


def format_conversations(turns: DataFrame, tokenizer_path: str) -> DataFrame:
    """Formatted text, token ids and loss mask of each conversation.

    ``turns`` has ``conv_id, turn, role, text``. Rows are ordered by turn (null first), then
    role and text; repeated rows stay, and null roles and texts count as empty. The loss covers
    the texts of the role ``assistant``; ``loss_starts`` and ``loss_ends`` give the covered
    spans of ``formatted`` in code points.

    A conversation is one row with ``part`` 0. Only beyond 1,024 turn numbers or four million
    characters does it continue in further rows, numbered in order, so that no task or row has
    to hold a conversation of any length. Marks separate turns, so the parts' tokens are those
    of the whole.
    """
    spark = turns.sparkSession
    bounded_batches(spark)
    with open(tokenizer_path, encoding="utf-8") as file:
        sent = spark.sparkContext.broadcast(file.read())

    def formatted(conv_id, part: int, rows: list[tuple[str, str]]) -> tuple:
        text, spans = render(rows)
        encoded = chat_tokenizer(sent.value).encode(text, add_special_tokens=False)
        offsets = np.array(encoded.offsets, np.int64).reshape(-1, 2)
        mask, starts, ends = covered(offsets, spans)
        return conv_id, part, len(rows), text, encoded.ids, mask.tolist(), starts, ends

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        done, key, part, rows, size = [], None, 0, [], 0
        for batch in batches:
            for conv_id, block, role, text in zip(batch["conv_id"], batch["block"], batch["role"],
                                                  batch["text"]):
                if rows and ((conv_id, block) != key or size > PART_CHARS):
                    done.append(formatted(key[0], part, rows))
                    part = part + 1 if (conv_id, block) == key else int(block) << 32
                    rows, size = [], 0
                elif not rows:
                    part = int(block) << 32
                key = conv_id, block
                rows.append((role, text))
                size += len(text)
            if done:
                yield frame(done)
                done = []
        if rows:
            yield frame([formatted(key[0], part, rows)])

    def frame(rows: list[tuple]) -> pd.DataFrame:
        names = [c.split()[0] for c in FORMATTED.split(", ")]
        return pd.DataFrame(rows, columns=names)

    blank = F.lit("")
    block = F.greatest(F.floor(F.coalesce(F.col("turn"), F.lit(0)) / TURNS_PER_PART), F.lit(0))
    return (turns.select(F.col("conv_id").cast("string"), block.cast("long").alias("block"), "turn",
                         F.coalesce("role", blank).alias("role"),
                         F.coalesce("text", blank).alias("text"))
            .repartition("conv_id", "block")
            .sortWithinPartitions("conv_id", "block", "turn", "role", "text")
            .mapInPandas(each, FORMATTED)
            .withColumn("conv_id", F.col("conv_id").cast("long")))


DIGESTS = ("conv_id string, n_turns bigint, turns_sha256 string, loss_chars bigint, "
           "loss_sha256 string, formatted_chars bigint")


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Digests of what can be read back from ``format_conversations``, one row per conversation.

    ``turns_sha256`` covers role and text of each turn, each followed by a line feed;
    ``loss_sha256`` covers all text under the loss mask. Parts are digested one after another.
    """
    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, state, done = None, None, []
        for batch in batches:
            for conv_id, text, starts, ends in zip(batch["conv_id"], batch["formatted"], batch["loss_starts"],
                                                   batch["loss_ends"]):
                if state is None or conv_id != key:
                    if state:
                        done.append(closed(key, state))
                    key, state = conv_id, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                turns = read_turns(text)
                loss = covered_text(text, starts, ends)
                state[0] += len(turns)
                state[1].update("".join(f"{r}\n{t}\n" for r, t in turns).encode())
                state[2] += len(loss)
                state[3].update(loss.encode())
                state[4] += len(text)
            if done:
                yield frame(done)
                done = []
        if state:
            yield frame([closed(key, state)])

    def closed(key, state: list) -> tuple:
        n, turns, chars, loss, size = state
        return key, n, turns.hexdigest(), chars, loss.hexdigest(), size

    def frame(rows: list[tuple]) -> pd.DataFrame:
        names = [c.split()[0] for c in DIGESTS.split(", ")]
        return pd.DataFrame(rows, columns=names)

    return (formatted.select(F.col("conv_id").cast("string"), "part", "formatted", "loss_starts", "loss_ends")
            .repartition("conv_id").sortWithinPartitions("conv_id", "part")
            .mapInPandas(each, DIGESTS)
            .withColumn("conv_id", F.col("conv_id").cast("long")))
