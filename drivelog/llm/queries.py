"""Jobs that apply the training-data operators to the tables of a folder.

Each takes ``(spark, tables_dir)`` and reads ``documents.parquet``, ``pages.parquet``,
``embeddings.parquet``, ``labels.parquet`` or ``benchmark.parquet`` there.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drivelog.llm import archives, codebooks, content, decontamination, language, mixing, neighbours, packing, pseudonyms, quality, similarity, token_files
from drivelog.llm.rows import held_out
from drivelog.session import fresh_dir

#: Texts that score below are rejected.
LEAST_QUALITY = 0.3
TOKENIZER = "byte_bpe_50k.json"
#: Token that ends each document in token files.
END_ID = 2
#: Setting that holds the secret of the pseudonyms. The default is for trials: whoever knows it can undo them.
KEY_SETTING = "spark.drivelog.pseudonymKey"
TRIAL_KEY = "trial"


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as web archives that hold equal pages once, and list the records read back."""
    pages = _read(spark, tables_dir, "pages").select(F.col("page_id").alias("key"), "url", F.col("html").alias("payload"))
    path = fresh_dir(spark, "archives")
    archives.write_archives(archives.resolve_revisits(pages), path)
    number = lambda c: F.col(c).cast(pages.schema["key"].dataType)
    return archives.read_archives(spark, path, payloads=False).select(
        number("key").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        number("refers_to").alias("refers_to"),
    )


def score_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of every document under a language model learned from nine tenths of them."""
    docs, apart = _read(spark, tables_dir, "documents"), held_out("doc_id", 10, 0)
    return mixing.score_documents(docs, docs.where(~apart)).select(
        "doc_id", apart.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"
    )


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is of good quality, learned from four fifths of the labels."""
    docs, apart = _read(spark, tables_dir, "documents").select("doc_id", "text"), held_out("doc_id", 5, 0)
    model = quality.train_quality_model(docs.where(~apart).join(_read(spark, tables_dir, "labels"), "doc_id"))
    return quality.score_quality(docs, model).select(
        "doc_id", apart.alias("held_out"), "score", (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted")
    )


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings that are linked by a cosine of at least 0.9."""
    return neighbours.near_duplicates(_read(spark, tables_dir, "embeddings"), 0.9)


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each tokenised document lies in sequences of 1024 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return packing.pack_documents(_read(spark, tables_dir, "documents"), tokenizer).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def group_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 90 percent of their three-word shingles."""
    return similarity.similar_documents(_read(spark, tables_dir, "documents"), words=3, percent=90)


def pseudonymise_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with personal values replaced by pseudonyms of the same format."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymise(docs, spark.conf.get(KEY_SETTING, TRIAL_KEY))


def extract_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = _read(spark, tables_dir, "pages").select("page_id", "url", "html")
    return content.extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, also with other numbers, names or units."""
    return decontamination.find_contamination(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "benchmark"))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of those whose language is known."""
    docs, apart = _read(spark, tables_dir, "documents"), held_out("doc_id", 4, 2)
    model = language.train_language_model(docs.where(~apart))
    return language.identify_language(docs.select("doc_id", "text"), model).select(
        "doc_id", apart.alias("held_out"), "lang_pred", "score"
    )


def store_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents in compressed files, and say where each document lies in them."""
    path = fresh_dir(spark, "token_files")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    token_files.write_token_files(_read(spark, tables_dir, "documents"), path, tokenizer, END_ID)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def compress_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings as codes of 16 bytes, with the error of each and of its label, and a digest of the codebooks."""
    codes, books = codebooks.encode_vectors(_read(spark, tables_dir, "embeddings"), ("vec_id", "label"))
    digest = hashlib.sha256(",".join(map(str, books.astype(int).ravel().tolist())).encode()).hexdigest()
    totals = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(totals, F.col("label").eqNullSafe(F.col("of")), "left").select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
