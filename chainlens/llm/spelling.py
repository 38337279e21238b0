"""Spelling variants of a vocabulary: words one edit apart, by permuterm rotations.

A word is closed with a terminator and turned so that one place comes last.
What stands before that place is then a prefix: words that differ in the last
character only, and the word that lacks it, all share the prefix. Sorting the
rotations of all words brings each such group together, for replaced, added
and missing characters alike. A group has at most one word for each character
of the alphabet and one without, so no group is large however common its words
are, and a scan of it returns the best neighbour and a count, never its pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlens.sources.workdir import cut_lineage

TERMINATOR = "\x00"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_runs(text: Column, least: int = 1) -> Column:
    """Maximal runs of at least ``least`` letters, A-Z lower-cased; null for a null text."""
    return F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(f"[A-Za-zÀ-ÿ]{{{least},}}"), F.lit(0))


def _rotations(words: DataFrame) -> DataFrame:
    """``prefix, word, n, cut, counts``: every word turned to every place.

    ``cut`` rows have one character after the prefix, the others none. Taking
    either of two equal neighbours out of a word gives the same result, so
    only the first of them ``counts``.
    """
    word, size = F.col("word"), F.length("word")

    def turned(after: Column, before: Column) -> Column:
        return F.concat(F.substring(word, after + 1, size), F.lit(TERMINATOR), F.substring(word, F.lit(1), before))

    def at(i: Column) -> Column:
        return F.substring(word, i, F.lit(1))

    cut = F.transform(
        F.sequence(F.lit(1), size),
        lambda i: F.struct(turned(i, i - 1).alias("prefix"), F.lit(True).alias("cut"), ((i == 1) | (at(i) != at(i - 1))).alias("counts")),
    )
    whole = F.transform(
        F.sequence(F.lit(0), size), lambda i: F.struct(turned(i, i).alias("prefix"), F.lit(False).alias("cut"), F.lit(True).alias("counts"))
    )
    return words.select("word", "n", F.inline(F.concat(cut, whole)))


def neighbours(words: DataFrame) -> DataFrame:
    """``word, n_near, near, near_n`` of every word that has others one edit away.

    ``near`` is the one of largest ``n``, ties to the smallest in code-point order.
    """
    group = Window.partitionBy("prefix")
    best_first = group.orderBy(F.desc("n"), "word")
    other = F.struct("word", "n")
    near = F.when(F.row_number().over(best_first) == 1, F.lead(other).over(best_first)).otherwise(F.first(other).over(best_first.rowsBetween(Window.unboundedPreceding, 0)))
    cuts = F.count(F.when(F.col("cut"), 1)).over(group)
    counting = F.count(F.when(F.col("cut") & F.col("counts"), 1)).over(group)
    missing = F.count(F.when(~F.col("cut"), 1)).over(group)
    count = F.when(F.col("cut"), cuts - 1 + F.when(F.col("counts"), missing).otherwise(0)).otherwise(counting)
    scanned = _rotations(words).select("word", near.alias("near"), count.alias("count")).filter(F.col("near").isNotNull())
    found = scanned.groupBy("word").agg(F.sum("count").alias("n_near"), F.min(F.struct((-F.col("near.n")).alias("n"), F.col("near.word").alias("word"))).alias("best"))
    return found.select("word", "n_near", F.col("best.word").alias("near"), (-F.col("best.n")).alias("near_n"))


def spelling_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every row of ``words`` (``word, n``).

    ``form`` is the word's most frequent neighbour, if it is at least ``ratio``
    times as frequent (``ratio`` above 1), else null. ``root`` is where the
    forms lead: the form's form, and so on, or the word itself. Words are
    expected once each; null words are left out, and an empty word is a
    neighbour of all words of one character. Case and accents count.
    """
    words = words.filter(F.col("word").isNotNull()).select("word", F.col("n").cast("long").alias("n"))
    judged = words.join(neighbours(words), "word", "left")
    is_form = F.col("near_n") >= ratio * F.col("n")
    judged = cut_lineage(
        judged.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("near")).alias("form"), F.when(is_form, F.col("near_n")).alias("form_n"))
    )
    # Every round doubles how far a word sees; forms grow in frequency, so they end.
    seen = judged.filter(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    while True:
        further = seen.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = cut_lineage(seen.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        seen = moved.drop("moved")
        if moved.filter("moved").isEmpty():
            break
    return judged.join(seen, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
