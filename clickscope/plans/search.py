"""Search-line analytics: word counts per tumbling window and daily top words.

Tokens are split at every single space after trailing spaces are removed;
words compare exactly (case, accents and Unicode form matter).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.functions.text import space_tokens
from clickscope.functions.timecols import utc_day
from clickscope.operators.ranking import top_n
from clickscope.operators.windows import with_window_end
from clickscope.session import use_utc
from clickscope.sources.tables import load_table


def search_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return load_table(spark, data_dir, "search_lines")


def words(lines: DataFrame, time_col: str = "arrived_at") -> DataFrame:
    """One row per token: time_col, word."""
    return (lines.where(F.col("line").isNotNull())
            .select(time_col, F.explode(space_tokens(F.col("line"))).alias("word")))


def word_counts(tokens: DataFrame, time_col: str, size: str = "5 seconds") -> DataFrame:
    """window_end, word, word_count over tumbling windows of ``size``."""
    return (with_window_end(tokens, time_col, size)
            .groupBy("window_end", "word").agg(F.count(F.lit(1)).alias("word_count")))


def windowed_word_count(spark: SparkSession, data_dir: str, size: str = "5 seconds") -> DataFrame:
    """Word counts per 5-second window of arrival time."""
    return word_counts(words(search_lines(spark, data_dir)), "arrived_at", size)


def top_words_daily(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The n most frequent non-empty words of each UTC day."""
    toks = words(search_lines(spark, data_dir)).where(F.col("word") != "")
    counts = (toks.withColumn("day", utc_day(F.col("arrived_at")))
              .groupBy("day", "word").agg(F.count(F.lit(1)).alias("word_count")))
    ranked = top_n(counts, ["day"], [F.desc("word_count"), F.asc("word")], n)
    return ranked.select("day", "rank", "word", "word_count")
