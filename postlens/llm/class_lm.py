"""Language-model scores from word classes.

The probability of a word given the one before it is that of its class given the class before, times that of the word
within its class.  The classes come from exchange clustering: each frequent word in turn moves to the class where it
raises the likelihood of all observed word pairs most, until the moves stop paying.  Then every further word gets the class
that suits the classes of its neighbours best.

Counts cover every training document.  Only tables of bounded size reach the driver and the tasks: the pair counts of
the ``class_words`` most frequent words, and the counts and classes of the ``known_words`` most frequent ones.  Those of words beyond
these are joined to their occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.storage import settle

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
GAP = r"[\x20\x09-\x0D]+"
#: The end of a text counts as a token; no word is empty, so this stands for it.
END = ""
#: Items 0 and 1 of the exchange, and their classes: the end, and all words that take no part in it.  In the finished model
#: the second is the class of words that don't occur in training.
END_CLASS, OTHER_CLASS = 0, 1
#: Observations that a class's own frequency is worth when the next class is predicted.
SMOOTHING = 50.0
#: Words that are compared with all classes at once.
ASSIGNED_TOGETHER = 1000


#: Rows of a table that the driver fetches at once.
FETCHED_TOGETHER = 1 << 19
#: Words that a task holds as objects at once, but for those of one text.
LINE_WORDS = 1 << 18


@dataclass(frozen=True)
class ClassSettings:
    classes: int = 64
    class_words: int = 2048
    known_words: int = 400_000
    sweeps: int = 6


def words_of(text: str) -> list[bytes]:
    """Words with A-Z in lower case."""
    return text.encode().lower().split()  # of bytes, both concern ASCII only


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and ``n`` over all texts; ``END`` has the number of documents."""
    words = F.split(F.translate("text", UPPER, LOWER), GAP)
    counted = docs.select(F.explode(words).alias("word")).where(F.col("word") != END).groupBy("word").agg(F.count("*").alias("n"))
    ends = docs.agg(F.count("*").alias("n")).where("n > 0").select(F.lit(END).alias("word"), "n")
    return counted.unionByName(ends)


def x_log_x(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1.0))


def exchange_classes(pairs: np.ndarray, classes: int, sweeps: int) -> np.ndarray:
    """Class of each item, given how often item ``j`` follows item ``i``; items 0 and 1 keep classes of their own."""
    items = len(pairs)
    of = np.concatenate([[END_CLASS, OTHER_CLASS], 2 + np.arange(items - 2) % max(classes - 2, 1)])
    classes = max(classes, 3)
    joint = np.zeros((classes, classes))
    np.add.at(joint, (of[:, None], of[None, :]), pairs)
    for _ in range(sweeps):
        moved = 0
        for item in range(2, items):
            old, own = of[item], float(pairs[item, item])
            after = np.bincount(of, pairs[item], classes)
            before = np.bincount(of, pairs[:, item], classes)
            after[old] -= own
            before[old] -= own
            joint[old] -= after
            joint[:, old] -= before
            joint[old, old] -= own
            now = x_log_x(joint)
            row, column = x_log_x(joint + after) - now, x_log_x(joint + before[:, None]) - now
            gain = row.sum(1) - row.diagonal() + column.sum(0) - column.diagonal()
            gain += x_log_x(joint.diagonal() + after + before + own) - now.diagonal()
            for total, more in ((joint.sum(1), after.sum() + own), (joint.sum(0), before.sum() + own)):
                gain -= x_log_x(total + more) - x_log_x(total)
            new = 2 + int(np.argmax(gain[2:]))
            if gain[new] <= gain[old] + 1e-9:
                new = old
            joint[new] += after
            joint[:, new] += before
            joint[new, new] += own
            of[item] = new
            moved += new != old
        if not moved:
            break
    return of


class Numbers(dict):
    """Numbers of words; ``-1`` for others, which are not remembered."""

    def __missing__(self, word: bytes) -> int:
        return -1


@dataclass
class ClassModel:
    """``words`` (a line each) with their ``counts`` and classes ``of``; occurrences (``sizes``) and different words (``kinds``) of each class."""

    words: bytes
    counts: np.ndarray
    of: np.ndarray
    sizes: np.ndarray
    kinds: np.ndarray
    ends: int
    total: int
    distinct: int
    discount: float

    @cached_property
    def numbers(self) -> Numbers:
        return Numbers((word, i) for i, word in enumerate(self.words.split(b"\n")))

    @cached_property
    def word_class(self) -> np.ndarray:
        """By number of the word; the last entry is for words without one."""
        return np.concatenate([self.of, [OTHER_CLASS]]).astype("<i2")

    @cached_property
    def plain(self) -> np.ndarray:
        """log10 of a word's probability by its count alone, without the common divisor."""
        return np.concatenate([np.log10(self.counts + 1.0), [0.0]])

    @cached_property
    def inside(self) -> np.ndarray:
        """log10 of a word's probability within its class; 0 for words without a number."""
        return np.concatenate([self.within(self.counts, self.of), [0.0]])

    @property
    def divisor(self) -> float:
        return float(np.log10(self.total + self.distinct + 1))

    def within(self, counts: np.ndarray, of: np.ndarray) -> np.ndarray:
        return np.log10((counts - self.discount) / (self.sizes - self.discount * self.kinds)[of])

    def read(self, text: str) -> tuple[int, int, float, float, bytes, list[str]]:
        """Tokens, known ones, the score by counts, that within classes, the classes in turn, and the words without a number."""
        words = words_of(text)
        ids = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
        missing = np.flatnonzero(ids < 0)
        plain = self.plain[ids].sum() + np.log10(self.ends + 1.0) - (len(words) + 1) * self.divisor
        known = len(words) - len(missing) + (self.ends > 0)
        return (len(words) + 1, known, plain, self.inside[ids].sum(), self.word_class[ids].tobytes(),
                [words[i].decode() for i in missing])

    def steps(self, joint: np.ndarray) -> np.ndarray:
        """log10 of the probability of a class after another, smoothed by the class's own.

        ``joint`` counts the steps in training.  What the discount takes from the words of each class goes to unseen words.
        """
        share = self.discount * self.kinds / np.maximum(self.sizes, 1)
        given = np.diag(1 - share)
        given[:, OTHER_CLASS] += share
        joint = given.T @ joint @ given
        own = (joint.sum(0) + 1) / (joint.sum() + len(joint))
        return np.log10((joint + SMOOTHING * own) / (joint.sum(1, keepdims=True) + SMOOTHING))


def fetched(table: DataFrame, number: str, numbers: int) -> Iterator[list[np.ndarray]]:
    """The columns of ``table`` in parts by ``number``, which is below ``numbers``, so that the driver holds little of it twice."""
    for start in range(0, numbers, FETCHED_TOGETHER):
        part = table.where((F.col(number) >= start) & (F.col(number) < start + FETCHED_TOGETHER)).toArrow()
        yield [column.to_numpy() for column in part.columns]


def pair_counts(docs: DataFrame, words: list[str]) -> np.ndarray:
    """How often each item follows another, where a text's end also stands before its first word."""
    numbers = docs.sparkSession.sparkContext.broadcast({word.encode(): i + 2 for i, word in enumerate(words)})
    items = len(words) + 2

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = numbers.value.get
        for batch in batches:
            path = [END_CLASS]
            for text in batch["text"]:
                path.extend(number(word, OTHER_CLASS) for word in words_of(text))
                path.append(END_CLASS)
            line = np.array(path, np.int64)
            pair, n = np.unique(line[:-1] * items + line[1:], return_counts=True)
            yield pd.DataFrame({"pair": pair, "n": n})

    found = settle(docs.select("text").mapInPandas(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")), "pairs")
    pairs = np.zeros(items * items, np.int64)
    for pair, n in fetched(found, "pair", items * items):
        pairs[pair] = n
    return pairs.reshape(items, items)


def lines_of(batches: Iterator[pd.DataFrame]) -> Iterator[list[bytes]]:
    """The words of whole texts between ends, about ``LINE_WORDS`` together."""
    line = [END.encode()]
    for batch in batches:
        for text in batch["text"]:
            line.extend(words_of(text))
            line.append(END.encode())
            if len(line) > LINE_WORDS:
                yield line
                line = [END.encode()]
    yield line


def further_words(docs: DataFrame, words: list[str], of: np.ndarray, joint: np.ndarray) -> DataFrame:
    """``word``, ``n`` and ``class`` of all words but the clustered ``words``, whose classes are ``of``.

    A word gets the class with which its steps from and to the classes of its neighbours raise the likelihood most.
    """
    classes = len(joint)
    clustered = docs.sparkSession.sparkContext.broadcast(
        {END.encode(): END_CLASS} | {word.encode(): int(c) for word, c in zip(words, of)})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = clustered.value.get
        for line in lines_of(batches):
            path = np.fromiter((number(word, OTHER_CLASS) for word in line), np.int64, len(line))
            at = np.flatnonzero(path == OTHER_CLASS)
            codes, different = pd.factorize(np.array([line[i].decode() for i in at], object))
            sides = np.concatenate([codes * 2 * classes + path[at - 1], (codes * 2 + 1) * classes + path[at + 1]])
            side, n = np.unique(sides, return_counts=True)
            yield pd.DataFrame({"word": different[side // (2 * classes)], "side": side % (2 * classes), "n": n})

    # by class before the word, then by class after it
    counts = np.concatenate([joint, joint.T])
    before, after = joint.sum(0), joint.sum(1)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), ASSIGNED_TOGETHER):
                part = batch.iloc[start:start + ASSIGNED_TOGETHER]
                first = np.cumsum([0, *map(len, part["sides"])])[:-1]
                side, n = np.concatenate(part["sides"].tolist()), np.concatenate(part["times"].tolist())[:, None]
                now, own = counts[side], part["n"].to_numpy(np.float64)[:, None]
                gain = np.add.reduceat(x_log_x(now + n) - x_log_x(now), first)
                for total in (before, after):
                    gain -= x_log_x(total + own) - x_log_x(total)
                yield pd.DataFrame({"word": part["word"], "n": part["n"], "class": 2 + gain[:, 2:].argmax(1)})

    sides = docs.select("text").mapInPandas(count, "word string, side long, n long").groupBy("word", "side").agg(F.sum("n").alias("n"))
    return sides.groupBy("word").agg(
        F.sum(F.when(F.col("side") < classes, F.col("n"))).alias("n"), F.collect_list(F.struct("side", "n")).alias("found")).select(
        "word", "n", F.col("found.side").alias("sides"), F.col("found.n").alias("times")).mapInPandas(
        assign, "word string, n long, class int")


def train_classes(docs: DataFrame, settings: ClassSettings) -> tuple[ClassModel, DataFrame]:
    """The model of the training texts ``docs``, and ``word``, ``n`` and ``class`` of the words that were not clustered by exchange."""
    counts = settle(count_words(docs), "words")
    once, twice = (F.coalesce(F.sum((F.col("n") == i).cast("long")), F.lit(0)) for i in (1, 2))
    total, distinct, ends, once, twice = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.coalesce(F.max(F.when(F.col("word") == END, F.col("n"))), F.lit(0)),
        once, twice).first()
    top = counts.where(F.col("word") != END).orderBy(F.desc("n"), "word").limit(settings.class_words).toPandas()
    pairs = pair_counts(docs, top["word"].tolist())
    of = exchange_classes(pairs, settings.classes, settings.sweeps)
    joint = np.zeros((max(settings.classes, 3),) * 2)
    np.add.at(joint, (of[:, None], of[None, :]), pairs)
    top["class"] = of[2:]

    further = settle(further_words(docs, top["word"].tolist(), of[2:], joint), "further")
    more = further.orderBy(F.desc("n"), "word").limit(max(settings.known_words - settings.class_words, 0)).toArrow()
    rest = further.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).toPandas()
    sizes = np.bincount(top["class"].astype(int), top["n"], len(joint)) + np.bincount(rest["class"].astype(int), rest["n"], len(joint))
    kinds = np.bincount(top["class"].astype(int), minlength=len(joint)) + np.bincount(rest["class"].astype(int), rest["kinds"], len(joint))
    # words hold no white space; one text of them takes a tenth of the memory of a list
    words = "\n".join([*top["word"], *(word for batch in more.to_batches() for word in batch["word"].to_pylist())]).encode()
    known = (np.concatenate([top[c].to_numpy(kind), more[c].to_numpy().astype(kind)]) for c, kind in (("n", np.float64), ("class", np.int64)))
    return ClassModel(words, *known, sizes, kinds, ends, total, distinct, (once + 1) / (once + 2 * twice + 2)), further


def class_path(path: bytes, places: np.ndarray | None, classes: np.ndarray | None) -> np.ndarray:
    """The classes of a text between two ends, where the words without a number at ``places`` among these have ``classes``."""
    own = np.frombuffer(path, "<i2").astype(np.int64)
    if places is not None:
        own[np.flatnonzero(own == OTHER_CLASS)[places]] = classes
    return np.concatenate([[END_CLASS], own, [END_CLASS]])


def step_counts(read: DataFrame, classes: int) -> np.ndarray:
    """How often each class follows another in the texts of ``read``."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            joint = np.zeros(classes * classes, np.int64)
            for row in zip(batch["path"], batch["places"], batch["classes"]):
                path = class_path(*row)
                joint += np.bincount(path[:-1] * classes + path[1:], minlength=classes * classes)
            step = np.flatnonzero(joint)
            yield pd.DataFrame({"step": step, "n": joint[step]})

    found = read.select("path", "places", "classes").mapInPandas(count, "step long, n long").groupBy("step").agg(
        F.sum("n").alias("n")).toPandas()
    joint = np.zeros(classes * classes)
    joint[found["step"].to_numpy(np.int64)] = found["n"]
    return joint.reshape(classes, classes)


def score_texts(docs: DataFrame, held_out: Column, settings: ClassSettings = ClassSettings()) -> DataFrame:
    """log10 probability of each text under a class model of those where ``held_out`` is false.

    One row per row of ``docs``: ``doc_id``, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (those that occur in
    training), ``train_tokens``, ``base_score`` (by single word counts plus one), ``score`` (by classes) and ``perplexity`` per token.
    All unknown words are one event, for which both models reserve a probability.  Null texts are empty and have their end only.
    Other columns are not used.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    model, further = train_classes(texts.where("not held_out"), settings)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.DataFrame([shared.value.read(text) for text in batch["text"]],
                                 columns=["n_tokens", "n_known", "base_score", "inside", "path", "others"])
            yield pd.concat([batch[["doc_id", "held_out"]].reset_index(drop=True), found], axis=1)

    kind = ("doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, inside double, path binary, "
            "others array<string>")
    paths = settle(texts.mapInPandas(read, kind).withColumn("row", F.monotonically_increasing_id()), "paths")
    # words that occur in training but have no number
    room = F.array(*(F.lit(float(x)) for x in model.sizes - model.discount * model.kinds))
    inside = F.log10((F.col("n") - model.discount) / F.get(room, F.col("class")))
    rest = paths.select("row", F.posexplode("others").alias("place", "word")).join(further, "word").groupBy("row").agg(
        F.count("*").alias("more_known"), F.sum(F.log10(F.col("n") + 1.0)).alias("more_base"), F.sum(inside).alias("more_inside"),
        F.collect_list(F.struct("place", "class")).alias("found"))

    def added(name: str, more: str) -> Column:
        return (F.col(name) + F.coalesce(more, F.lit(0))).alias(name)

    whole = settle(paths.join(rest, "row", "left").select(
        "doc_id", "held_out", "n_tokens", added("n_known", "more_known"), added("base_score", "more_base"),
        added("inside", "more_inside"), "path", F.col("found.place").alias("places"), F.col("found.class").alias("classes")), "whole")
    steps = model.steps(step_counts(whole.where("not held_out"), len(model.sizes)))

    @F.pandas_udf("double")
    def step_score(paths: pd.Series, places: pd.Series, classes: pd.Series) -> pd.Series:
        lines = (class_path(*row) for row in zip(paths, places, classes))
        return pd.Series([steps[line[:-1], line[1:]].sum() for line in lines], dtype=float)

    result = whole.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(model.total).cast("long").alias("train_tokens"), "base_score",
                          (F.col("inside") + step_score("path", "places", "classes")).alias("score"))
    return result.withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))
