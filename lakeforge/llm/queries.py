"""The corpus operators over the tables of a data folder, with their usual parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.llm import (bisectors, importance, language, lattice_dedup, licenses, mixing, ngram_join, packing, quality_votes, repeated_bytes,
                           repeated_sentences, token_files, toxicity)
from lakeforge.session import fresh_dir

#: Rows with this remainder of their id's checksum are held out of all training.
HELD_OUT = "crc32(cast(cast(doc_id as string) as binary)) % 4 = 2"
#: The mixing tree's domains, and how much each kind of source should weigh against the others.
DOMAIN = "case when source in ('src1', 'src2', 'src3', 'src4', 'src5') then 'curated' else 'web' end"
WEIGHTS = {"domain": {"curated": 1.0, "web": 3.0}, "lang": {"en": 5.0, "de": 2.0, "fr": 2.0, "es": 1.0}}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Class and number of near copies of every document."""
    return ngram_join.ngram_jaccard_join(table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by the votes of weak rules."""
    return quality_votes.quality_by_votes(table(spark, folder, "documents"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and classes of near-equal embeddings."""
    return lattice_dedup.embedding_near_duplicates(table(spark, folder, "embeddings"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents' tokens in sequences of 2,048."""
    return packing.pack_documents(table(spark, folder, "documents"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus mixed to the target weights of domains, languages and sources."""
    return mix(table(spark, folder, "documents")).select("doc_id", "epoch", "source", "lang", "n_chars")


def mix(docs: DataFrame) -> DataFrame:
    """Half as many tokens again as ``docs`` has, so that scarce sources repeat (up to four epochs) and common ones stay whole.

    Only a source with over one and a half times the tokens that its weight asks for is cut.
    """
    return mixing.mix_sources(docs, {"domain": F.expr(DOMAIN), "lang": F.col("lang"), "source": F.col("source")}, WEIGHTS, share=1.5, epochs=4)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named in every document."""
    return licenses.scan_licenses(table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    docs = table(spark, folder, "documents")
    rows = docs.select("doc_id", F.expr(f"coalesce({HELD_OUT}, false)").alias("held_out"), "text")
    return language.identify_language(rows, docs.filter(f"not ({HELD_OUT})"))


def labelled_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Texts with one toxicity label each, without those held out."""
    labels = table(spark, folder, "labels").filter("toxic is not null").filter(f"not ({HELD_OUT})").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return table(spark, folder, "documents").filter(f"not ({HELD_OUT})").select("doc_id", "text").join(labels, "doc_id")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document."""
    rows = table(spark, folder, "documents").select("doc_id", F.expr(f"coalesce({HELD_OUT}, false)").alias("held_out"), "text")
    return toxicity.score_toxicity(rows, labelled_texts(spark, folder)).drop("text")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the sentences of passages that stand earlier in the corpus."""
    return repeated_sentences.drop_repeated_sentences(table(spark, folder, "documents"))


def documents_without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without byte strings that stand elsewhere too."""
    return repeated_bytes.remove_repeated_bytes(table(spark, folder, "documents")).drop("kept_bytes")


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every embedding."""
    return bisectors.cluster_vectors(table(spark, folder, "embeddings"))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document in the corpus's token files, from reading them back."""
    path = fresh_dir(spark, "token_files")
    token_files.write_token_files(table(spark, folder, "documents"), path)
    return token_files.token_checksums(spark, path)


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The twentieth of the documents drawn by likeness to the benchmark's texts, and the scores of all."""
    return importance.resample_by_importance(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
