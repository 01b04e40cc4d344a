"""Queries that apply each operator to a full table, as functions of ``(spark, data_dir)``.

The data directory holds ``documents``, ``labels``, ``pages`` and ``embeddings`` as Parquet. Large
outputs, such as token ids, are reported as digests so that runs are easy to compare.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length, octet_length, sha2, size

from orderlake.llm.byte_pairs import decode_ids, encode_texts
from orderlake.llm.embedding_dedup import find_similar_embeddings
from orderlake.llm.exact_dedup import find_exact_duplicates
from orderlake.llm.frames import stored, text_or_empty
from orderlake.llm.html_extraction import extract_main_text
from orderlake.llm.jaccard_join import find_near_duplicates
from orderlake.llm.packing import tokenize_and_chunk, assign_sequence_ids
from orderlake.llm.passage_dedup import remove_repeated_passages
from orderlake.llm.quality import score_quality, select_trusted_documents
from orderlake.llm.suffix_dedup import remove_repeated_bytes
from orderlake.llm.token_cache import TOKEN_DTYPE, get_tokenizer_path

PACKING_TOKENIZER = "word_bpe_49k.json"
BYTE_PAIR_RANKS = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split documents into sequences of 1, 2, 4, ... or 2048 tokens, with a checksum of the ids."""
    chunks = tokenize_and_chunk(
        _read_texts(spark, data_dir), get_tokenizer_path(PACKING_TOKENIZER)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return assign_sequence_ids(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def repeated_byte_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 200-byte substrings and summarize removed and kept bytes per document."""
    n_bytes = octet_length(text_or_empty()).cast("long")
    return remove_repeated_bytes(_read_texts(spark, data_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of its token ids and decoded text."""
    ranks_path = get_tokenizer_path(BYTE_PAIR_RANKS)
    digests = decode_ids(
        encode_texts(_read_texts(spark, data_dir), ranks_path), ranks_path
    ).select(
        "doc_id",
        (length("ids") / TOKEN_DTYPE.itemsize).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
    # stored() bounds the size of the text batches sent to Python, regardless of the session's limit.
    return stored(digests)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that also appear in an earlier document."""
    return remove_repeated_passages(_read_texts(spark, data_dir)).select(
        "doc_id", "n_removed_words", "source_id", "is_source", "removed", "text"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at a Jaccard similarity threshold of 0.75 on five-word shingles."""
    clusters = find_near_duplicates(_read_texts(spark, data_dir))
    return clusters.select("doc_id", "n_shingles", "component_id", "n_links", "kept")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing site boilerplate."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages.select("page_id", "url", "html"))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings at a cosine similarity of 0.9 or more and flag the vectors to keep."""
    clusters = find_similar_embeddings(read_table(spark, data_dir, "embeddings"))
    return clusters.select("vec_id", "n_links", "component_id", "kept")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(_read_texts(spark, data_dir)).drop("text")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score perplexity under a model trained on trusted documents and flag the documents to keep."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    trusted_ids = select_trusted_documents(read_table(spark, data_dir, "labels"))
    return score_quality(docs, trusted_ids).drop("text")
