"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``. All but the last return the retained rows with exactly
the columns of ``docs``; extra columns pass through unchanged, regardless of name. Null and
duplicate ids get no special handling, and empty input produces empty output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct, when

from orderlake.llm.exact_dedup import find_exact_duplicates
from orderlake.llm.jaccard_join import find_near_duplicates
from orderlake.llm.packing import pack_documents
from orderlake.llm.passage_dedup import remove_repeated_passages
from orderlake.llm.quality import score_quality, select_trusted_documents
from orderlake.llm.queries import PACKING_TOKENIZER, read_table
from orderlake.llm.token_cache import get_tokenizer_path
from orderlake.session import create_scratch_dir, scratch_scope


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop blank documents and those with far higher perplexity than their language's trusted set."""
    trusted_docs = select_trusted_documents(read_table(spark, sf_dir, "labels"))
    return _unwrap_rows(
        score_quality(_wrap_rows(docs, "lang"), trusted_docs).filter("kept"), docs
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then the smallest id."""
    return _unwrap_rows(find_exact_duplicates(_wrap_rows(docs)).filter("kept"), docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Blank texts never match."""
    return _unwrap_rows(find_near_duplicates(_wrap_rows(docs)).filter("kept"), docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each passage, dropping documents that this leaves blank."""
    deduplicated = remove_repeated_passages(_wrap_rows(docs))
    is_modified = col("n_removed_words") > 0
    if "n_chars" in docs.columns:
        n_chars = when(is_modified, length("text")).otherwise(col("row.n_chars"))
        deduplicated = deduplicated.withColumn(
            "row", col("row").withField("n_chars", n_chars)
        )
    return _unwrap_rows(
        deduplicated.filter(~is_modified | col("text").rlike(r"\S")), docs
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per packed training sequence, with its token ids and their checksum."""
    sequences = pack_documents(docs, get_tokenizer_path(PACKING_TOKENIZER))
    return sequences.withColumn("ids_crc32", crc32("ids"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_filter", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_duplicates),
    ("passage_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the ``documents`` table, materializing each output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = create_scratch_dir(spark, "corpus")
    for name, stage in STAGES:
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def _wrap_rows(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select an operator's inputs, nesting non-text columns in ``row`` to avoid name collisions."""
    passthrough = struct(*(f"`{name}`" for name in docs.columns if name != "text"))
    return docs.select("doc_id", "text", *input_cols, passthrough.alias("row"))


def _unwrap_rows(wrapped: DataFrame, original: DataFrame) -> DataFrame:
    return wrapped.select("row.*", "text").select(
        *(f"`{name}`" for name in original.columns)
    )
