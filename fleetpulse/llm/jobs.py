"""The operators on the tables of a folder: one function of (spark, tables_dir) per job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm import alignment, fertility, jaccard, language, maxent, mixing, ordinal, packing, pages, pieces, search
from fleetpulse.session import materialize, scratch_path


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def fertility_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return fertility.quality_rules(table(spark, tables_dir, "documents"))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document's tokens are in the stored training sequences."""
    path = scratch_path(spark, "sequences")
    packing.sequences(table(spark, tables_dir, "documents")).write.option("compression", "zstd").parquet(path)
    return packing.contents(spark.read.parquet(path))


def quality_model(spark: SparkSession, tables_dir: str) -> ordinal.OrdinalModel:
    """Fitted on rated documents: 0 poor, 1 abusive, 2 good."""
    ratings = table(spark, tables_dir, "labels").select(
        "doc_id", F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2).alias("grade"))
    return ordinal.fit_ratings(table(spark, tables_dir, "documents"), ratings, 3)


def grade_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected grade of every document, and whether it is good enough to train on."""
    return ordinal.grade(table(spark, tables_dir, "documents"), quality_model(spark, tables_dir))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of documents that share at least 85 % of their four-word shingles."""
    return jaccard.jaccard_classes(table(spark, tables_dir, "documents"), n=4, percent=85)


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely a language model of the corpus finds every document."""
    return maxent.score(table(spark, tables_dir, "documents"))


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return pages.extract(table(spark, tables_dir, "pages"))


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subword ids of every document, checked by decoding them."""
    return pieces.encode(table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth one."""
    return search.top_products(table(spark, tables_dir, "embeddings"))


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every web page, by a text model of the labelled documents and what the pages say."""
    return language.identify(table(spark, tables_dir, "pages"), language.fit_texts(table(spark, tables_dir, "documents")))


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources takes, at half as many words again in all."""
    docs = materialize(table(spark, tables_dir, "documents").select(
        "doc_id", "source", mixing.word_count(F.col("text")).alias("size")))
    return mixing.copies(docs, F.col("size"), weights=[5, 2, 1]).select(
        "row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def align_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the byte-level and the SentencePiece tokenizer agree on every document."""
    return alignment.agreement(table(spark, tables_dir, "documents"))
