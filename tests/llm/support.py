"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from gaugebook.llm.tokenizing import resolve_vocabulary_path
from tests.support import make_df

Document = tuple[int | None, str | None]

# Column names that operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "digest",
    "rank",
    "node",
    "root",
    "score",
    "spans",
    "ids",
    "kept",
    "id_key",
    "n",
    "a.b",
)


def random_text(
    seed: int, n_words: int, syllables: str = "ka lo mi nu pe ra si to vu we xa yo"
) -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    choices = syllables.split()
    return " ".join(
        "".join(rng.choices(choices, k=rng.randint(1, 4))) for _ in range(n_words)
    )


EDGE_CASE_DOCUMENTS: list[Document] = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "word"),
    (5, "It's  two\tspaces , isn't it?\n\n  I'll wait...  "),
    (6, "Straße ΟΔΟΣ İstanbul été ́a 漢字かな 👩‍🔬 no break  em \x1c\x85 ≮"),
    (7, "before <|endoftext|> after \x00 nul"),
    (8, "12345 67.89 !!! ???"),
    (9, random_text(9, 300)),
    (9, random_text(9, 300)),
    (10, random_text(10, 80)),
    (10, random_text(11, 80)),
    (None, random_text(12, 80)),
    (None, random_text(13, 80)),
    (None, None),
    (-(2**63), random_text(14, 60)),
    (2**63 - 1, random_text(14, 60).upper()),
    (11, random_text(15, 60_000)),
    (12, " " + "a" * 30_001),
]


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Build a multi-partition DataFrame with ``doc_id``, ``text`` and the ``CONFLICTING_COLUMNS``."""
    extra_cols = (f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    return (
        make_df(spark, "doc_id bigint, text string", rows)
        .repartition(3)
        .selectExpr("*", *extra_cols)
    )


def load_sample_documents(data_dir: str) -> list[Document]:
    """Load ``(doc_id, text)`` pairs from the ``documents`` table in ``data_dir``."""
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


def reference_token_ids(
    tokenizer_name: str, rows: Iterable[Document], eos_id: int
) -> list[np.ndarray]:
    """Encode each full text directly with the tokenizer and append the EOS token id."""
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(tokenizer_name))
    tokenizer.encode_special_tokens = True
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    return [np.array([*encoding.ids, eos_id], "<u4") for encoding in encodings]
