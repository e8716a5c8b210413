"""Byte-level BPE encoding and decoding, implemented as SQL run by an in-process DuckDB in each Spark task.

The vocabulary is a rank file: each line holds a Base64-encoded token and its rank, which is also its id. Token ids
match ``tiktoken`` and are stored as a binary column of little-endian unsigned 32-bit integers. No shuffle is needed.
"""

import base64
import sys
from collections.abc import Iterator
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr
from tokenizers import Regex, normalizers

from gaugebook.llm.arrays import (
    to_binary_array,
    to_list_array,
    flatten_bytes,
    flatten_lists,
    lengths_to_offsets,
    offsets_to_segment_ids,
    slice_by_size,
    slice_by_bytes,
)
from gaugebook.llm.documents import TEXT_OR_EMPTY
from gaugebook.llm.tokenizing import BATCH_BYTES, WordCache
from gaugebook.llm.workers import PerWorker

# Pre-tokenization pattern of the common 50k byte-level vocabularies: contractions, letters, digits, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
WINDOW_BYTES = 128
_ROWS_PER_QUERY = 2**18
_IDS_PER_RUN = 2**10
_NEVER_ASSIGNED = "\uffff"

MERGE_TABLE = """
CREATE TABLE merges AS
SELECT head.id AS id, tail.id AS next_id, whole.id AS rank
FROM (SELECT id, bytes, unnest(range(1, octet_length(bytes))) AS cut FROM vocabulary) whole
JOIN vocabulary head ON head.bytes = whole.bytes[:whole.cut]
JOIN vocabulary tail ON tail.bytes = whole.bytes[whole.cut + 1:]
"""

# Each row is a token spanning bytes [start, stop), with the id of the next token. Each iteration merges the leftmost
# lowest-rank pair in every word: the left row is dropped, the right row becomes the merged token, and the preceding
# row's next_id is updated. A word with no mergeable pair has converged and exits the recursion.
CONTRACT_PAIRS = """
WITH RECURSIVE tokens AS (
    SELECT word, start, start + 1 AS stop, id, next_id, false AS settled FROM letters
    UNION ALL
    SELECT
        token.word,
        if(token.start = best.stop, best.start, token.start),
        token.stop,
        if(token.start = best.stop, best.rank, token.id),
        if(token.stop = best.start, best.rank, token.next_id),
        best.rank IS NULL
    FROM (FROM tokens WHERE NOT settled) token
    LEFT JOIN (
        SELECT word, min(rank) AS rank, arg_min(start, priority) AS start, arg_min(stop, priority) AS stop
        FROM (
            SELECT word, start, stop, rank, (rank::BIGINT << 32) + start AS priority
            FROM tokens JOIN merges USING (id, next_id)
            WHERE NOT settled
        )
        GROUP BY word
    ) best ON best.word = token.word
    WHERE token.start IS DISTINCT FROM best.start
)
SELECT start, id FROM tokens WHERE settled ORDER BY start
"""

JOIN_BYTES = """
SELECT list(bytes ORDER BY place) AS parts FROM coded JOIN vocabulary USING (id) GROUP BY run ORDER BY run
"""


class BytePairCodec:
    """Encodes and decodes columns using a BPE rank file. The file only needs to exist on the driver."""

    def __init__(
        self, spark: SparkSession, ranks_path: str, split_pattern: str = SPLIT_PATTERN
    ):
        self._engine = PerWorker(spark, MergeEngine, Path(ranks_path).read_bytes())
        self._pattern = split_pattern
        if regex.compile(split_pattern).groups:
            raise ValueError("The split pattern must not have capturing groups")

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add ``ids``, the token ids of ``text``. Each match of the split pattern is encoded independently.

        Null or empty text produces no tokens, and special token strings are treated as ordinary text. All rows are
        preserved regardless of their other columns; an existing ``ids`` column is overwritten.
        """
        engine, pattern = self._engine, self._pattern

        @arrow_udf("binary")
        def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (
                to_binary_array(*encoded)
                for encoded in _encode_batches(engine.get(), batches, pattern)
            )

        return docs.withColumn("ids", encode_texts(expr(TEXT_OR_EMPTY)))

    def decode(self, rows: DataFrame) -> DataFrame:
        """Add ``decoded``, the bytes decoded from ``ids``. Null is treated as empty; an unknown id fails the job."""
        engine = self._engine

        @arrow_udf("binary")
        def decode_ids(ids: pa.Array) -> pa.Array:
            data, offsets = flatten_bytes(ids)
            if (offsets % 4).any():
                raise ValueError("Ids must take four bytes each")
            return engine.get().decode(data.view("<i4"), offsets // 4)

        return rows.withColumn("decoded", decode_ids(expr("coalesce(ids, binary(''))")))

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Like ``decode(encode(docs))``, but with one Python worker per task instead of two."""
        engine, pattern = self._engine, self._pattern

        @arrow_udf("struct<ids: binary, decoded: binary>")
        def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for encoded in _encode_batches(engine.get(), batches, pattern):
                columns = [to_binary_array(*encoded), engine.get().decode(*encoded)]
                yield pa.StructArray.from_arrays(columns, ["ids", "decoded"])

        result = encode_and_decode(expr(TEXT_OR_EMPTY))
        return docs.withColumns({"ids": result["ids"], "decoded": result["decoded"]})


class MergeEngine:
    """BPE engine backed by an in-memory DuckDB database holding the vocabulary and the merge table."""

    def __init__(self, rank_file: bytes):
        lines = (line.split() for line in rank_file.splitlines() if line)
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._byte_ids = np.array(
            [self._ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._vocabulary = pa.table(
            {
                "bytes": list(self._ranks),
                "id": pa.array(self._ranks.values(), pa.int32()),
            }
        )
        self._memo = WordCache(self._encode_words)
        self._splitter = _PreTokenizer()
        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self._database.from_arrow(self._vocabulary).create("vocabulary")
        self._database.execute(MERGE_TABLE)

    def encode(self, texts: pa.Array, split_pattern: str) -> pa.Array:
        """Return the token ids of each text."""
        words = [
            pa.array(text_words, pa.string())
            for text_words in self._splitter.split(texts, split_pattern)
        ]
        return self._memo.encode(
            pa.concat_arrays(words),
            lengths_to_offsets([len(text_words) for text_words in words]),
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each id sequence to bytes, aggregating in small chunks to support sequences of any length."""
        chunk_offsets = np.union1d(offsets, np.arange(0, len(ids), _IDS_PER_RUN))
        data = [np.empty(0, np.uint8)]
        sizes = [np.empty(0, np.int64)]
        for batch_slice in slice_by_size(np.diff(chunk_offsets), _ROWS_PER_QUERY):
            bounds = chunk_offsets[batch_slice.start : batch_slice.stop + 1]
            batch_ids = ids[bounds[0] : bounds[-1]]
            columns = {
                "run": offsets_to_segment_ids(bounds).astype(np.int32),
                "place": np.arange(len(batch_ids), dtype=np.int32),
            }
            parts = self._query(
                JOIN_BYTES, coded=pa.table(columns | {"id": batch_ids})
            )["parts"].combine_chunks()
            decoded, token_offsets = flatten_bytes(parts.flatten())
            if len(token_offsets) - 1 != len(batch_ids):
                raise ValueError("An id to decode is not in the vocabulary")
            data.append(decoded)
            sizes.append(np.diff(token_offsets[bounds - bounds[0]]))
        return to_binary_array(
            np.concatenate(data),
            lengths_to_offsets(np.concatenate(sizes))[
                np.searchsorted(chunk_offsets, offsets)
            ],
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each distinct word. Words already in the vocabulary skip the merge step."""
        words = words.view(pa.binary())
        vocab_ids = (
            self._vocabulary["id"]
            .take(pc.index_in(words, self._vocabulary["bytes"]))
            .combine_chunks()
        )
        is_token = vocab_ids.is_valid().to_numpy(zero_copy_only=False)
        is_long = (pc.binary_length(words).to_numpy() > WINDOW_BYTES) & ~is_token
        is_short = ~is_token & ~is_long
        encoded = [
            to_list_array(vocab_ids.drop_null(), np.arange(is_token.sum() + 1)),
            self._merge(words.filter(is_short))[0],
            pa.array(
                self._merge_long(words.filter(is_long).to_pylist()),
                pa.list_(pa.int32()),
            ),
        ]
        order = np.concatenate(
            [np.flatnonzero(mask) for mask in (is_token, is_short, is_long)]
        )
        return pa.concat_arrays(encoded).take(np.argsort(order))

    def _merge(self, words: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Run the recursive merge query. Return each word's token ids and their start offsets within the word."""
        data, offsets = flatten_bytes(words)
        ids = [np.empty(0, np.int32)]
        starts = [np.empty(0, np.int32)]
        for batch_slice in slice_by_size(np.diff(offsets), _ROWS_PER_QUERY):
            bounds = offsets[batch_slice.start : batch_slice.stop + 1]
            byte_ids = self._byte_ids[data[bounds[0] : bounds[-1]]]
            next_ids = np.append(byte_ids, np.int32(-1))
            next_ids[bounds - bounds[0]] = -1
            columns = {
                "word": offsets_to_segment_ids(bounds).astype(np.int32),
                "start": np.arange(*bounds[[0, -1]], dtype=np.int32),
            }
            tokens = self._query(
                CONTRACT_PAIRS,
                letters=pa.table(columns | {"id": byte_ids, "next_id": next_ids[1:]}),
            )
            ids.append(tokens["id"].to_numpy())
            starts.append(tokens["start"].to_numpy())
        ids = np.concatenate(ids)
        starts = np.concatenate(starts)
        list_offsets = np.searchsorted(starts, offsets)
        return to_list_array(ids, list_offsets), to_list_array(
            starts - offsets[offsets_to_segment_ids(list_offsets)], list_offsets
        )

    def _merge_long(self, words: list[bytes]) -> list[list[int]]:
        """Encode long words in overlapping windows, since encoding them whole takes one iteration per merge.

        A token sequence is a word's encoding if and only if every adjacent pair is unchanged when re-encoded on its
        own. Two windows can therefore be spliced at any token they share at the same offset. If the next strided window
        shares none, as in a run of one repeated character, retry with windows starting at progressively earlier tokens.
        """
        stride, cache = 3 * WINDOW_BYTES // 4, {}

        def cache_windows(windows: set[bytes]) -> None:
            if uncached := list(windows - cache.keys()):
                ids, starts = self._merge(pa.array(uncached, pa.binary()))
                cache.update(
                    zip(
                        uncached,
                        zip(starts.to_pylist(), ids.to_pylist(), strict=True),
                        strict=True,
                    )
                )

        def try_splice(
            tokens: list[tuple[int, int]], word: bytes, start: int, stop: int
        ) -> bool:
            cache_windows({word[start:stop]})
            window = [
                (start + offset, token)
                for offset, token in zip(*cache[word[start:stop]], strict=True)
            ]
            overlap = tokens[-(stop - start) :]
            splice_point = (
                window[0]
                if start == 0
                else min(set(overlap) & set(window), default=None)
            )
            if splice_point:
                while tokens and tokens[-1][0] >= splice_point[0]:
                    tokens.pop()
                tokens += window[window.index(splice_point) :]
            return splice_point is not None

        cache_windows(
            {
                word[start : start + WINDOW_BYTES]
                for word in words
                for start in range(0, len(word), stride)
            }
        )
        encoded = []
        for word in words:
            tokens: list[tuple[int, int]] = []
            for aligned_start in range(0, len(word), stride):
                start, lookback = aligned_start, 2
                while not try_splice(tokens, word, start, aligned_start + WINDOW_BYTES):
                    start, lookback = (
                        tokens[max(0, len(tokens) - lookback)][0],
                        2 * lookback,
                    )
            encoded.append([token for _, token in tokens])
        return encoded

    def _query(self, sql: str, **inputs: pa.Table) -> pa.Table:
        for name, table in inputs.items():
            self._database.register(name, table)
        return self._database.sql(sql).to_arrow_table()


class _PreTokenizer:
    """Splits texts with the ``regex`` package while matching the Unicode tables of the tokenizer libraries.

    ``regex`` may recognise letters and digits from a newer Unicode version, which those libraries treat as unassigned.
    During matching, such characters are replaced by a code point that is unassigned in every Unicode version.
    """

    def __init__(self):
        alnum_pattern = r"[\p{L}\p{N}]+"
        all_chars = (
            np.arange(sys.maxunicode + 1, dtype="<u4")
            .tobytes()
            .decode("utf-32-le", "ignore")
        )
        alnum_chars = "".join(regex.findall(alnum_pattern, all_chars))
        newer_chars = normalizers.Replace(Regex(alnum_pattern), "").normalize_str(
            alnum_chars
        )
        self._any_newer = f"[{newer_chars}{_NEVER_ASSIGNED}]"
        self._stand_ins = dict.fromkeys(map(ord, newer_chars), _NEVER_ASSIGNED)

    def split(self, texts: pa.Array, split_pattern: str) -> Iterator[list[str]]:
        """Yield the list of pattern matches for each text."""
        pattern = regex.compile(split_pattern)
        has_newer_chars = pc.match_substring_regex(texts, self._any_newer)
        for text, needs_substitution in zip(
            texts.to_pylist(), has_newer_chars.to_pylist(), strict=True
        ):
            if needs_substitution:
                yield [
                    text[match.start() : match.end()]
                    for match in pattern.finditer(text.translate(self._stand_ins))
                ]
            else:
                yield pattern.findall(text)


def _encode_batches(
    engine: MergeEngine, batches: Iterator[pa.Array], pattern: str
) -> Iterator[tuple[np.ndarray, ...]]:
    """Encode texts in size-limited batches, yielding the flattened token ids and offsets of each batch."""
    for texts in batches:
        for batch_slice in slice_by_bytes(texts, BATCH_BYTES):
            ids, offsets = flatten_lists(engine.encode(texts[batch_slice], pattern))
            yield ids.astype("<i4", copy=False), offsets
