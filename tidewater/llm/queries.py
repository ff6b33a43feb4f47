"""Jobs over the tables of a data folder, each taking (spark, data_dir)."""

from __future__ import annotations

import os
import secrets
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import (
    benchmark_overlap,
    embedding_duplicates,
    language_model,
    line_duplicates,
    main_text,
    near_duplicates,
    pseudonyms,
    quality_rules,
    secret_spans,
    source_mixing,
    storage,
    token_archive,
    whitening,
)

#: Names the folder with tokenizer files, and the file used when none is given.
TOKENIZER_DIR, TOKENIZER_FILE = "TOKENIZER_DIR", "word_bpe_49k.json"
#: Session setting with the hexadecimal key of the pseudonyms, which makes them last beyond one run.
KEY_SETTING = "spark.tidewater.pseudonymKey"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped where 85% of their three-word shingles agree."""
    return near_duplicates.group_near_duplicates(table(spark, data_dir, "documents"), words=3, percent=85)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_main_text(table(spark, data_dir, "pages"))


def archive_tokens(documents: DataFrame, order: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Writes the documents to a new token archive in the session's shared folder and reads its index."""
    spark = documents.sparkSession
    path = f"{storage.shared_folder(spark)}/token-archive-{uuid.uuid4().hex}"
    tokenizer_file = os.path.join(os.environ[TOKENIZER_DIR], TOKENIZER_FILE)
    token_archive.write_token_archive(documents, tokenizer_file, path, order)
    return token_archive.read_archive_index(spark, path)


def token_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as token ids, written to an archive and read back."""
    return archive_tokens(table(spark, data_dir, "documents"))


def mixing_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's slot in a stream that follows the sources' target weights."""
    return source_mixing.schedule_sources(table(spark, data_dir, "documents"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, also under layers of encoding."""
    return secret_spans.find_secret_spans(table(spark, data_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that an earlier one has."""
    return line_duplicates.dedup_lines(table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is to a model of the documents not held out."""
    return language_model.score_documents(table(spark, data_dir, "documents"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of benchmark items in every document."""
    return benchmark_overlap.find_benchmark_passages(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the adaptive quality rules for every document."""
    return quality_rules.rate_documents(table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal data replaced; the key is the session's, or new for this run."""
    given = spark.conf.get(KEY_SETTING, None)
    key = bytes.fromhex(given) if given else secrets.token_bytes(32)
    return pseudonyms.pseudonymise(table(spark, data_dir, "documents"), key)


def similar_embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings grouped where their cosine is 0.9 or more."""
    return embedding_duplicates.group_similar_embeddings(table(spark, data_dir, "embeddings"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight strongest components of every embedding, uncorrelated and with variance one."""
    return whitening.whiten_embeddings(table(spark, data_dir, "embeddings"))


def in_file_order(documents: DataFrame) -> tuple[DataFrame, tuple[str, ...]]:
    """The documents with columns that restore the order in which their files were written."""
    place = {
        "file_digits": F.length("_metadata.file_name"),
        "file_name": F.col("_metadata.file_name"),
        "file_row": F.col("_metadata.row_index"),
    }
    plain = documents.select("doc_id", "text", *[c.alias(n) for n, c in place.items()])
    return plain, tuple(place)
