"""Token counts of whole texts under a byte-level BPE tokenizer.

Splitting a text into pre-tokens is cheap and merging bytes inside a pre-token is not. Most
pre-tokens are vocabulary strings that encode to exactly one token. This is proved once for
the vocabulary by encoding each string; such pre-tokens are then counted by look-up, and only
the rest goes through the tokenizer's merges.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterable

import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyspark.llm.common import add_from_text

# The published split pattern of this byte-level BPE family.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
# Blocks whose letters and digits every Unicode version since 7.0 classes alike: Latin, Greek,
# Cyrillic, general punctuation, kana, the first CJK ideographs and Hangul. A text with any
# other character is encoded by the library as a whole.
UNSETTLED = regex.compile(
    r"[^\x00-ͷЀ-ԯḀ-ỿ -⁤←-⏳"
    r"ぁ-ゖァ-ヺ一-龥가-힣]")
REMEMBERED = 500_000


def default_tokenizer_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class TokenCounter:
    """Counts tokens of texts; one instance serves all batches of a Python worker."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.split = regex.compile(SPLIT_PATTERN)
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = regex.compile("|".join(map(regex.escape, added))) if added else None
        self.whole = whole_tokens(self.tokenizer, self.split)
        self.known = dict(self.whole)

    def count(self, texts: Iterable[str]) -> list[int]:
        counts, waiting = [], []
        for text in texts:
            if UNSETTLED.search(text):
                counts.append(len(self.tokenizer.encode(text, add_special_tokens=False).ids))
                waiting.append([])
                continue
            # A special string inside a text is one token and splits the text around it.
            specials = len(self.added.findall(text)) if self.added else 0
            parts = self.added.split(text) if specials else [text]
            counts.append(specials)
            waiting.append([p for part in parts for p in self.split.findall(part)])
        if len(self.known) > REMEMBERED:
            self.known = dict(self.whole)
        self.learn({p for pieces in waiting for p in pieces if p not in self.known})
        return [n + sum(map(self.known.__getitem__, pieces))
                for n, pieces in zip(counts, waiting)]

    def learn(self, pieces: set[str]) -> None:
        """Merge the pre-tokens that are not known yet."""
        order = sorted(pieces)
        for piece, done in zip(order, self.tokenizer.encode_batch_fast(
                order, add_special_tokens=False)):
            self.known[piece] = len(done.ids)


def whole_tokens(tokenizer: Tokenizer, split: regex.Pattern) -> dict[str, int]:
    """The vocabulary strings proved to be one pre-token and to encode alone as one token."""
    size = tokenizer.get_vocab_size(with_added_tokens=False)
    strings = [tokenizer.decode([i], skip_special_tokens=False) for i in range(size)]
    single = [s for s in strings if s and "�" not in s and split.fullmatch(s)]
    return {s: 1 for s, e in zip(single, tokenizer.encode_batch_fast(
        single, add_special_tokens=False)) if len(e.ids) == 1}


@functools.lru_cache(maxsize=2)
def counter(tokenizer_json: str) -> TokenCounter:
    return TokenCounter(tokenizer_json)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of each document's whole text.

    Returns ``doc_id, n_bytes, n_tokens, over_limit`` with one row per input row. A null text
    counts as empty: no bytes and no tokens. Repeated rows are counted again, and other
    columns are ignored. The driver reads the tokenizer file and sends its text to the tasks.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        sent = docs.sparkSession.sparkContext.broadcast(file.read())

    def start():
        tokens = counter(sent.value)
        return lambda texts: [(n, n > limit) for n in tokens.count(texts)]

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return add_from_text(docs, [F.col("doc_id").cast("long"), size.alias("n_bytes")],
                         "n_tokens bigint, over_limit boolean", start)
