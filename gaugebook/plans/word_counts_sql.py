"""DuckDB SQL equivalents of the exact-count jobs in ``word_counts``, using their default arguments."""

from gaugebook.plans.shared_sql import words

WORD_COUNT = f"""
    WITH {words("text_files", "file_text")}
    SELECT word, count(*) AS cnt FROM words GROUP BY word
"""

TOP_WORDS_REPORT = f"""
    SELECT (row_number() OVER (ORDER BY cnt DESC, word))::INTEGER AS rank, word, cnt,
        cnt / sum(cnt) OVER () AS share, word || ': ' || cnt AS report_line
    FROM ({WORD_COUNT}) WHERE word <> '' QUALIFY rank <= 100
"""

WORD_COUNT_BY_LANGUAGE = f"""
    WITH {words("documents", "text", "doc_id, lang,")}
    SELECT lang, word, count(*) AS cnt, count(DISTINCT doc_id) AS n_documents FROM words GROUP BY ALL
"""
