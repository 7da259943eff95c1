"""Runnable jobs of the text operators over a folder of source tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    decontaminate,
    embeddings,
    html_text,
    language,
    minhash,
    packing,
    pieces,
    quality,
    search,
    sequences,
    toxicity,
    urls,
)

URL_RULES = [
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
]


def read_text_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One of the source folder's Parquet tables."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def fold(key: str, folds: int) -> Column:
    """Stable fold of a document, from the CRC-32 of its id as text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def training_rows(labels: DataFrame) -> DataFrame:
    """Labelled rows outside the held-out fifth."""
    return labels.where(fold("doc_id", 5) != 0)


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each page's url is allowed, by rules and by its host's reputation.

    A page's path holds the number of the document made from it. Pages whose
    document is labelled tell how good their host is.
    """
    pages = read_text_table(spark, source_dir, "pages").select("page_id", "url")
    host, path = urls.split_url(F.col("url"))
    document = F.regexp_extract(path, r"/(\d{1,18})(?:\.html|/)?$", 1)
    outcomes = (
        pages.select(host.alias("host"), document.try_cast("long").alias("doc_id"))
        .join(read_text_table(spark, source_dir, "labels"), "doc_id")
        .select("host", F.col("quality").alias("good"))
    )
    judged = urls.judge_urls(pages, outcomes, URL_RULES)
    return judged.select("page.page_id", "host", "path", "rule", "verdict", "good_share")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learned from the two thirds that are not held out.

    A text in none of these languages gets the nearest one with score 0.
    """
    docs = read_text_table(spark, source_dir, "documents")
    held_out = fold("doc_id", 3) == 1
    model = language.fit_languages(docs.where(~held_out))
    found = language.language_of(F.col("text"), model)
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id",
        "held_out",
        F.col("found.nearest").alias("lang_pred"),
        F.col("found.share").alias("score"),
        F.col("found.spans").alias("spans"),
    )


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    docs = read_text_table(spark, source_dir, "documents")
    labels = training_rows(read_text_table(spark, source_dir, "labels"))
    model = toxicity.fit_toxicity(docs, labels, "toxic")
    scored = docs.select(
        "doc_id",
        (fold("doc_id", 5) == 0).alias("held_out"),
        toxicity.toxicity_of(F.col("text"), model).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their three-word shingles."""
    docs = read_text_table(spark, source_dir, "documents")
    found = minhash.near_duplicates(docs, words=3, percent=85)
    return found.select(
        F.col("id").alias("doc_id"),
        F.col("n_shingles").cast("long").alias("n_shingles"),
        F.col("component").alias("component_id"),
        (F.col("id") == F.col("component")).alias("kept"),
    )


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark items found inside documents, with their places."""
    docs = read_text_table(spark, source_dir, "documents")
    return decontaminate.find_leaks(docs, read_text_table(spark, source_dir, "benchmark"))


def document_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subword ids of every document."""
    docs = read_text_table(spark, source_dir, "documents").select("doc_id", "text")
    encoded = pieces.encode(docs, pieces.read_vocabulary(spark))
    return encoded.select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids")


def near_duplicate_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of vectors of one label whose cosine is 0.98 or more."""
    found = embeddings.near_duplicate_vectors(read_text_table(spark, source_dir, "embeddings"))
    return found.select(
        F.col("id").alias("vec_id"),
        "n_links",
        F.col("component").alias("component_id"),
        (F.col("id") == F.col("component")).alias("kept"),
    )


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token ids of all documents in rows of 2,048."""
    return packing.pack_documents(read_text_table(spark, source_dir, "documents"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels."""
    docs = read_text_table(spark, source_dir, "documents").select("doc_id", "text")
    labels = training_rows(read_text_table(spark, source_dir, "labels"))
    scored = quality.with_quality(docs, quality.fit_quality(docs, labels, "quality"))
    return scored.select(
        "doc.doc_id",
        (fold("doc.doc_id", 5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page."""
    found = html_text.extract_text(read_text_table(spark, source_dir, "pages"))
    return found.select("page.page_id", "page.url", "text", F.length("text").cast("long").alias("n_chars"))


def document_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each document's token ids lie when all are packed into sequences of 2,048."""
    pieces = sequences.token_pieces(read_text_table(spark, source_dir, "documents"))
    return sequences.place_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def benchmark_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 50 documents that come closest to each benchmark item."""
    docs = read_text_table(spark, source_dir, "documents")
    return search.search_documents(docs, read_text_table(spark, source_dir, "benchmark"))
