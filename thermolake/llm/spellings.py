"""Spelling variants: frequent words with the rarer words that differ from them by one letter.

A word of n letters is marked with a terminator and rotated to every position. In the sorted
rotations, words that differ in one letter stand together: skip the last letter of a rotation, and
all words with another letter at that place share what is left, as does the word without it. So one
scan of the groups with a common prefix finds every replaced, inserted and deleted letter. A group
holds one word per letter of the alphabet at most, however frequent its words are.

Words are compared as they are, in code-point order. Null texts and null words count for nothing.
Without words there are no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermolake.llm.groups import stage

# Letters of the Latin-1 block, with the two signs that stand between them.
WORD_PATTERN = "[A-Za-zÀ-ÿ]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_END = "$"


def split_words(docs: DataFrame, pattern: str = WORD_PATTERN) -> DataFrame:
    """(doc_id, word): every word of every text, A-Z in lower case."""
    found = F.regexp_extract_all(F.translate("text", _UPPER, _LOWER), F.lit(pattern), F.lit(0))
    return docs.select("doc_id", F.explode(found).alias("word"))


def _rotations(counts: DataFrame) -> DataFrame:
    """(prefix, word, n, skips, first): every rotation without its last letter, and whole.

    `skips` tells whether a letter was left out, and `first` whether the letter before it differs:
    leaving out any of several equal letters in a row gives the same word, which counts once.
    """
    word, size = F.col("word"), F.length("word")

    def rotated(i: Column, skipped: int) -> Column:
        return F.concat(F.substring(word, i + 1 + skipped, size), F.lit(_END), F.substring(word, F.lit(1), i))

    def one(i: Column, skipped: int) -> Column:
        new = F.lit(False) if not skipped else (i == 0) | (F.substring(word, i, F.lit(1)) != F.substring(word, i + 1, F.lit(1)))
        return F.struct(rotated(i, skipped).alias("prefix"), F.lit(bool(skipped)).alias("skips"), new.alias("first"))

    places = F.sequence(F.lit(0), size)
    every = F.concat(F.transform(F.slice(places, F.lit(1), size), lambda i: one(i, 1)), F.transform(places, lambda i: one(i, 0)))
    return counts.select("word", "n", F.explode(every).alias("r")).select("r.*", "word", "n")


def near_words(counts: DataFrame) -> DataFrame:
    """(word, n_near, near, near_n) from distinct words with counts (word, n): for each word with near
    words, how many there are, and the most frequent of them (of equal ones the smallest)."""
    group = Window.partitionBy("prefix")
    ranked = group.orderBy(F.desc("n"), "word", "skips").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    top, second = F.first(F.struct("word", "n")).over(ranked), F.nth_value(F.struct("word", "n"), 2).over(ranked)
    others = F.sum(F.when(F.col("skips"), 1).otherwise(0)).over(group)
    firsts = F.sum(F.when(F.col("first"), 1).otherwise(0)).over(group)
    whole = F.count(F.lit(1)).over(group) - others
    n_near = F.when(F.col("skips"), others - 1 + F.when(F.col("first"), whole).otherwise(0)).otherwise(firsts)
    scanned = _rotations(counts).select(
        "word", n_near.alias("n_near"), F.when(top["word"] != F.col("word"), top).otherwise(second).alias("best")
    )
    best = F.min(F.struct((-F.col("best.n")).alias("n"), F.col("best.word").alias("word")))
    found = scanned.where("best is not null").groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    return found.select("word", "n_near", F.col("best.word").alias("near"), (-F.col("best.n")).alias("near_n"))


def _follow(forms: DataFrame) -> DataFrame:
    """(word, root) for words with a form, doubling the followed distance in every round.

    Every step at least doubles a word's count, so the chains are short and end."""
    links = stage(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        moved = stage(links.join(onward, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")), "forms")
        links = moved.drop("_moved")
        if moved.where("_moved").isEmpty():
            return links


def group_spellings(words: DataFrame, min_length: int = 5, min_count: int = 3, ratio: float = 2.0) -> DataFrame:
    """One row per distinct word, from one row (word) per occurrence.

    Columns: word, form, root, n, n_near, form_n. `form` is the word's most frequent near word if that
    is at least `ratio` times as frequent, `root` the last word that is reached from form to form.
    Shorter or rarer words than the limits are left out before any comparison. `ratio` must exceed 1.
    """
    if ratio <= 1:
        raise ValueError("ratio must exceed 1")
    counts = words.where(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)
    counts = stage(counts, "words")
    is_form = F.col("near_n") >= ratio * F.col("n")
    found = counts.join(near_words(counts), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("near")).alias("form"), F.when(is_form, F.col("near_n")).alias("form_n"),
    )
    found = stage(found, "near_words")
    roots = _follow(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
