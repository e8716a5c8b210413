"""Word counts. Map-side partial aggregation means that a frequent word shuffles only one row per task."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from gaugebook.functions.text import split_lines, split_words
from gaugebook.operators.grouping import aggregate, once


def words(lines_df: DataFrame) -> DataFrame:
    """Tokenize each ``line`` into one row per ``word``, including empty tokens."""
    return lines_df.selectExpr(f"explode({split_words('line')}) AS word")


def count_words(lines_df: DataFrame) -> DataFrame:
    """Count the occurrences of each word in a batch or streaming DataFrame."""
    return aggregate(words(lines_df), ["word"], cnt="count(*)")


def get_top_words(lines_df: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` most frequent non-empty words and their share of the total, breaking ties lexicographically."""
    counts_df = count_words(lines_df).where("word != ''")
    return (
        counts_df.orderBy(desc("cnt"), "word")
        .limit(k)
        .withColumn("total", counts_df.selectExpr("sum(cnt)").scalar())
        .selectExpr(
            "row_number() OVER (ORDER BY cnt DESC, word) AS rank",
            "word",
            "cnt",
            "cnt / total AS share",
            "concat(word, ': ', cnt) AS report_line",
        )
    )


def count_words_by(documents_df: DataFrame, key_col: str, text_col: str) -> DataFrame:
    """Compute term frequency and document frequency per key and word.

    Sorting each document's words identifies the first occurrence of each, so one aggregation yields both counts.
    A distinct count of documents would instead shuffle one row per document and word.
    """
    sorted_words_expr = f"sort_array(flatten(transform({split_lines(text_col)}, line -> {split_words('line')})))"
    occurrences_df = documents_df.selectExpr(
        key_col, once(sorted_words_expr, "words")
    ).selectExpr(key_col, "words", "posexplode(words) AS (place, word)")
    return aggregate(
        occurrences_df,
        [key_col, "word"],
        cnt="count(*)",
        n_documents="count_if(NOT word <=> get(words, place - 1))",
    )
