"""How many byte-pair tokens each text has, without making the tokens.

A vocabulary file of the ``tokenizers`` library supplies the merge ranks and the rules that cut a text into
words.  A word starts as a linked list of its symbols; a heap holds every adjacent pair that has a rank.  The lowest
rank is merged again and again, and the word's count is its symbols less the merges made.  No token ids are looked up.
"""

from __future__ import annotations

import functools
import heapq
import json
import os
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Unicode white space.  ``str.split`` would also cut at U+001C to U+001F, which belong to words here.
SPACE = re.compile("[\t-\r \x85\xa0  -     　]+")
SEPARATORS = re.compile("[\x1c-\x1f]")
#: Words and chunks of words remembered by a Python worker, and the longest that it remembers.
REMEMBERED = 600_000
REMEMBERED_CHARS = 40


def merged_length(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """Number of symbols left after merging the lowest-ranked adjacent pair, leftmost first, until none has a rank."""
    left = len(symbols)
    after = [*range(1, left), -1]
    before = [*range(-1, left - 1)]
    heap = [(ranks[pair], i, *pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
    heapq.heapify(heap)
    while heap:
        _, i, first, second = heapq.heappop(heap)
        j = after[i]
        if j < 0 or symbols[i] != first or symbols[j] != second:
            continue  # one of the two has been merged with another neighbour
        symbols[i], symbols[j], after[i] = first + second, "", after[j]
        left -= 1
        if (k := after[i]) >= 0:
            before[k] = i
            if (pair := (symbols[i], symbols[k])) in ranks:
                heapq.heappush(heap, (ranks[pair], i, *pair))
        if (k := before[i]) >= 0 and (pair := (symbols[k], symbols[i])) in ranks:
            heapq.heappush(heap, (ranks[pair], k, *pair))
    return left


class Remembered(dict):
    """A bounded memory of a function of short strings; it starts afresh when full."""

    def __init__(self, function) -> None:
        self.function = function

    def __missing__(self, key: str) -> int:
        value = self.function(key)
        if len(key) <= REMEMBERED_CHARS:
            if len(self) >= REMEMBERED:
                self.clear()
            self[key] = value
        return value


class TokenCounter:
    """Counts the tokens of texts for a byte-pair vocabulary whose words never hold white space."""

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        content = json.loads(definition)
        model = content["model"]
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.ranks = {(a, b): rank for rank, (a, b) in enumerate(pairs)}
        self.word_end = model.get("end_of_word_suffix") or ""
        special = [t["content"] for t in content["added_tokens"]]
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self.rules = Tokenizer.from_str(definition)
        self.words = Remembered(self._word)
        self.chunks = Remembered(self._chunk)

    def _word(self, word: str) -> int:
        return merged_length([*word[:-1], word[-1] + self.word_end], self.ranks)

    def _chunk(self, chunk: str) -> int:
        count = len(self.special.findall(chunk))
        for part in self.special.split(chunk) if count else (chunk,):
            part = self.rules.normalizer.normalize_str(part)
            count += sum(self.words[word] for word, _ in self.rules.pre_tokenizer.pre_tokenize_str(part) if word)
        return count

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        chunks = filter(None, SPACE.split(text)) if SEPARATORS.search(text) else text.split()
        return sum(map(self.chunks.__getitem__, chunks))


@functools.lru_cache(maxsize=4)
def counter(definition: str) -> TokenCounter:
    """One counter per vocabulary and Python worker."""
    return TokenCounter(definition)


def token_count(spark: SparkSession, text: Column, vocabulary: str) -> Column:
    """Tokens of ``text`` (null: 0) for the vocabulary file at the path ``vocabulary``, which the driver reads."""
    with open(vocabulary, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = counter(definition.value)
        for texts in batches:
            yield pd.Series([tokens.count(text) for text in texts], dtype="int64")

    return count(text)


def count_tokens(docs: DataFrame, vocabulary: str | None = None, limit: int = 2048) -> DataFrame:
    """Size of each document: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and whether these exceed ``limit``.

    A null or empty text has 0 bytes and 0 tokens.  Special strings inside a text count as the one token they are.
    Every row gives one row, repeated ones too; other columns of ``docs`` are not used.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    text = F.coalesce("text", F.lit(""))
    counted = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
                          token_count(docs.sparkSession, text, vocabulary).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
