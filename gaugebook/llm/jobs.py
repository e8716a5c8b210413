"""Jobs that run each operator with its production settings on a full table in a data directory.

The jobs summarise operator output as counts and digests, which are small enough to store and compare between runs.
Call the operators directly to get the texts, spans, ids and files.
"""

from pyspark.sql import DataFrame, SparkSession

from gaugebook.llm.bottom_k import SimilarityConfig
from gaugebook.llm.byte_bpe import BytePairCodec
from gaugebook.llm.chat_format import (
    format_conversations,
    parse_conversations,
    wrap_text_as_parts,
)
from gaugebook.llm.exact_dedup import find_exact_duplicates
from gaugebook.llm.language_id import identify_languages, train_language_filter
from gaugebook.llm.near_dedup import find_near_duplicates
from gaugebook.llm.packing import assign_sequences, chunk_documents
from gaugebook.llm.pii import find_personal_data, train_tagger
from gaugebook.llm.pii_examples import create_labelled_examples
from gaugebook.llm.pii_patterns import PATTERN_KINDS
from gaugebook.llm.substring_dedup import remove_repeated_passages
from gaugebook.llm.token_files import read_token_files, write_token_files
from gaugebook.llm.tokenizing import resolve_vocabulary_path
from gaugebook.llm.vector_search import quantize, top_inner_products
from gaugebook.llm.workers import limit_arrow_batches
from gaugebook.operators.grouping import aggregate
from gaugebook.operators.skew import ensure_parallelism
from gaugebook.scratch import new_scratch_path
from gaugebook.sources.tables import table_path

SEQUENCE_TOKENS = 2048
PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 0
FILE_TOKENIZER = "byte_bpe_50k.json"
FILE_END_ID = 2
BYTE_PAIR_RANKS = "byte_bpe_50k.tiktoken"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all columns of the ``documents`` table, and limit the session's Arrow batch size to handle long texts."""
    limit_arrow_batches(spark)
    return ensure_parallelism(
        spark.read.parquet(table_path(data_dir, "documents")), "doc_id"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences; return each chunk's position and the CRC-32 of its token ids."""
    tokenizer = resolve_vocabulary_path(PACKING_TOKENIZER, tokenizer_dir)
    chunks = chunk_documents(
        read_documents(spark, data_dir), tokenizer, PACKING_END_ID, SEQUENCE_TOKENS
    )
    return assign_sequences(
        chunks.selectExpr("* EXCEPT (ids)", "crc32(ids) AS ids_crc32"), SEQUENCE_TOKENS
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document. A quarter, chosen by the CRC-32 of the id, is held out of training."""
    held_out = "crc32(string(doc_id)) % 4 <=> 2 AS held_out"
    docs = read_documents(spark, data_dir).selectExpr(
        "doc_id", "text", "lang", held_out
    )
    model = train_language_filter(docs.where("NOT held_out"))
    return identify_languages(docs.drop("lang"), model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every embedding whose id is divisible by 50, find its five nearest neighbours by quantized inner product."""
    vectors = quantize(spark.read.parquet(table_path(data_dir, "embeddings")))
    return top_inner_products(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: match counts by pattern, the matches' SHA-256, and all spans as ``kind:start:end``."""
    tagged_docs = find_personal_data(
        read_documents(spark, data_dir), train_tagger(create_labelled_examples(spark))
    )
    format_spans = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')".format
    return tagged_docs.selectExpr(
        "doc_id", "spans", "filter(spans, s -> NOT s.learned) AS matched"
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(matched, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in PATTERN_KINDS
        ),
        f"sha2({format_spans('matched')}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files and read them back; return each one's offset, length and token id CRC-32.

    Files are written to ``folder``, which defaults to a new path in the session's shared scratch directory.
    """
    folder = folder or new_scratch_path(spark)
    tokenizer = resolve_vocabulary_path(FILE_TOKENIZER, tokenizer_dir)
    write_token_files(read_documents(spark, data_dir), folder, tokenizer, FILE_END_ID)
    return read_token_files(spark, folder).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document; return the token count and the SHA-256 of the ids and of the decoded bytes."""
    codec = BytePairCodec(
        spark, resolve_vocabulary_path(BYTE_PAIR_RANKS, tokenizer_dir)
    )
    return codec.round_trip(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "length(ids) div 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose three-word shingles have a Jaccard similarity of 0.85 or more."""
    return find_near_duplicates(
        read_documents(spark, data_dir),
        SimilarityConfig(shingle_words=3, threshold=0.85),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents that are identical after ASCII lowercasing, keeping the largest id in each group."""
    return find_exact_duplicates(read_documents(spark, data_dir))


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated passages of 200 bytes or more; return removal counts and the remaining text's SHA-256."""
    return remove_repeated_passages(
        read_documents(spark, data_dir), length=200
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def chat_round_trip(conversations: DataFrame) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text``, parse them back, and summarise the result.

    Returns, per conversation, the turn count, the transcript's SHA-256 (role, newline, text, newline for each turn),
    the length and SHA-256 of the text in the loss spans, and the formatted length. Formatting and parsing are
    distributed by section. SHA-256 digests cannot be merged, so the final step alone needs a conversation to fit in
    one row.
    """
    sections = parse_conversations(
        format_conversations(wrap_text_as_parts(conversations))
    ).selectExpr(
        "conv_id",
        "section",
        "size(turns) AS n_turns",
        "length(text) AS n_chars",
        r"array_join(transform(turns, t -> t.role || '\n' || t.text || '\n'), '') AS transcript",
        "loss_text",
    )
    sorted_sections = "sort_array(collect_list(struct(section IS NULL, section, transcript, loss_text)))"
    merged = aggregate(
        sections,
        ["conv_id"],
        n_turns="sum(n_turns)",
        n_chars="sum(n_chars)",
        sections=sorted_sections,
    )
    return merged.selectExpr(
        "*", "array_join(sections.loss_text, '') AS loss_text"
    ).selectExpr(
        "conv_id",
        "n_turns",
        "sha2(array_join(sections.transcript, ''), 256) AS turns_sha256",
        "bigint(length(loss_text)) AS loss_chars",
        "sha2(loss_text, 256) AS loss_sha256",
        "n_chars AS formatted_chars",
    )
