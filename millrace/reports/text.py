"""Free-text reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions import tokens
from millrace.scratch import keep


def word_count(lines: DataFrame, col: str = "line") -> DataFrame:
    """``(word, n)``: occurrences of each whitespace-separated token, case and
    punctuation kept.  Hot words are combined map-side before the shuffle."""
    words = lines.select(F.explode(tokens(col)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_index(lines: DataFrame, col: str = "line") -> DataFrame:
    """``(word, file_name, n, score)``: how often each word occurs in each file,
    and how well it tells the files apart: ``n * ln(files / files with the word)``.

    A word that every file holds scores 0.  Files are counted with those that
    hold no word.  The number of files of a word is joined rather than taken by
    a window, so a word of very many files needs no task of its own.
    """
    words = lines.select("file_name", F.explode(tokens(col)).alias("word"))
    counts = keep(words.groupBy("word", "file_name").agg(F.count(F.lit(1)).alias("n")), "word-files")
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("held"))
    files = lines.select("file_name").distinct().select(F.count(F.lit(1))).scalar()
    return counts.join(spread, "word").select("word", "file_name", "n", (F.col("n") * F.log(files / F.col("held"))).alias("score"))
