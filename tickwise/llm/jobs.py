"""Jobs over a folder of corpus tables: each takes the session and the folder, and returns its whole result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import (decontamination, language_id, language_model, licenses, mixing, ngram_join, quality_rules,
                          ranked_search, rule_ensemble, sanitisation, vector_search, warc)
from tickwise.sources.tables import read_table


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, which no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def line_quality(spark: SparkSession, root: str) -> DataFrame:
    """Word, symbol and repeat statistics of every document, and whether it survives line-first cleaning."""
    judged = quality_rules.clean_lines(read_table(spark, root, "documents"))
    return judged.select("doc_id", "n_words", *quality_rules.RULE_COLUMNS, "base_failed", "n_clean_words", "kept")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document stand in 13-word passages of benchmark items, and in how many items."""
    found = decontamination.benchmark_overlap(
        read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), keep=["doc_id"])
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document by a sparse rule ensemble learnt from the labelled ones."""
    docs = read_table(spark, root, "documents")
    model = rule_ensemble.fit_quality(docs, read_table(spark, root, "labels"), ~held_out(F.col("doc_id")))
    scored = rule_ensemble.with_features(docs.select("doc_id", "text")).withColumn("score", model.score())
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix takes that brings each source to its target size."""
    return mixing.mix_sources(read_table(spark, root, "documents"), keep=["doc_id"])


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """The licences that every document names, and the licence sentences found in it."""
    found = licenses.find_licenses(read_table(spark, root, "documents"))
    return found.select("doc_id", "licenses", "license_sentences")


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archives every page with each payload stored once, and returns what the archive holds of each."""
    return warc.archive_pages(spark, read_table(spark, root, "pages"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that every document belongs to, named by its smallest document id."""
    groups = ngram_join.similar_groups(read_table(spark, root, "documents"), keep=["doc_id"])
    return groups.select("doc_id", "n_shingles", "component_id")


def language_predictions(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document by context trees learnt from the documents that name theirs."""
    docs = read_table(spark, root, "documents")
    model = language_id.fit(docs.where(~held_out(F.col("doc_id"))))
    found = language_id.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """How well the rest of the corpus predicts the words of every document."""
    return language_model.backoff_scores(read_table(spark, root, "documents"), keep=["doc_id"])


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """The personal data of every document: counts by kind, all spans, and a digest of those found by pattern."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = sanitisation.personal_spans(docs)
    by_pattern = F.filter("spans", lambda s: s["kind"] < 4)

    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    counts = [count(k).alias(f"n_{name}") for k, name in enumerate(sanitisation.KINDS[:4])]
    return found.select("doc_id", *counts, F.sha2(sanitisation.span_text(by_pattern), 256).alias("base_sha256"),
                        sanitisation.span_text(F.col("spans")).alias("spans"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 vectors with the highest inner products for every twentieth vector."""
    return vector_search.top_products(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that rank highest for every benchmark item."""
    return ranked_search.search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
