"""Word counts over the text files in ``paths``, or the ``text_files`` table if ``paths`` is None.

Text is tokenized on single spaces only. Case, punctuation and Unicode form are preserved.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gaugebook.operators import sketches, words
from gaugebook.operators.skew import ensure_parallelism
from gaugebook.scratch import checkpoint
from gaugebook.sources.delivery import read_text_lines
from gaugebook.sources.tables import read_table
from gaugebook.sources.target import TargetLike, open_target


def word_count(
    spark: SparkSession,
    data_dir: str | None,
    target: TargetLike = None,
    paths: Sequence[str] | None = None,
) -> DataFrame:
    """Count all words, including empty tokens, and write one ``word: count`` line per word to ``word_counts``."""
    counts_df = checkpoint(words.count_words(read_text_lines(spark, data_dir, paths)))
    report_df = counts_df.selectExpr("concat(word, ': ', cnt) AS value")
    open_target(spark, target).published("word_counts", format="text").replace(
        report_df
    )
    return counts_df


def top_words_report(
    spark: SparkSession,
    data_dir: str | None,
    paths: Sequence[str] | None = None,
    top: int = 100,
) -> DataFrame:
    """Print the most frequent words and their counts. Useful when the full result is too long to display."""
    report_df = checkpoint(
        words.get_top_words(read_text_lines(spark, data_dir, paths), top)
    )
    for _, line in sorted(report_df.select("rank", "report_line").collect()):
        print(line)
    return report_df


def word_count_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute word counts and document frequencies per language from the ``documents`` table."""
    return words.count_words_by(
        ensure_parallelism(read_table(spark, data_dir, "documents"), "doc_id"),
        "lang",
        "text",
    )


def approx_frequent_words(
    spark: SparkSession,
    data_dir: str | None,
    paths: Sequence[str] | None = None,
    min_share: float = 0.001,
) -> DataFrame:
    """Find frequent words and their approximate counts in bounded memory, without counting the whole vocabulary."""
    words_df = words.words(read_text_lines(spark, data_dir, paths)).where("word != ''")
    return sketches.find_frequent_words(words_df, min_share)
