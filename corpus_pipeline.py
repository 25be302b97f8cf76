"""From raw documents to a training mix: score, deduplicate, decontaminate, sanitise, mix.

``STAGES`` lists the steps in order. Each takes the documents that the step before it kept, and returns those it
keeps with the same columns; the last returns them with the number of words to take from each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from tickwise.llm import decontamination, mixing, ngram_join, rule_ensemble, sanitisation
from tickwise.llm.jobs import held_out
from tickwise.session import Workspace
from tickwise.sources.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that the rule ensemble, learnt from the labelled documents, scores below 0.7."""
    model = rule_ensemble.fit_quality(docs, read_table(spark, root, "labels"), ~held_out(F.col("doc_id")))
    # The row number keeps the filter above the features; below them, each rule would compute them anew.
    scored = rule_ensemble.with_features(docs, name="__features").withColumn("__row", F.monotonically_increasing_id())
    return scored.where((model.score("__features") >= 0.7) & (F.col("__row") >= 0)).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps the document with the smallest id of every group of near copies."""
    groups = ngram_join.similar_groups(docs, keep=["doc_id"])
    # A document without an id stays only where the group has none with one; of equal ids, the smallest text stays.
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), "text_key"))
    chosen = groups.groupBy("group_key").agg(first.alias("first")).select("first.text_key", "first.id")
    chosen = Workspace(spark).write(chosen.distinct(), "chosen")
    keyed = docs.withColumn("__key", F.sha2(F.coalesce("text", F.lit("")), 256))
    kept = keyed.join(chosen, (keyed["__key"] == chosen["text_key"]) & keyed["doc_id"].eqNullSafe(chosen["id"]))
    copy = F.row_number().over(Window.partitionBy("__key", "doc_id").orderBy(F.lit(0)))
    return kept.withColumn("__copy", copy).where("__copy = 1").select(*(keyed[c] for c in docs.columns))


def decontaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents of which a twentieth or more stands in benchmark items."""
    overlap = decontamination.benchmark_overlap(docs, read_table(spark, root, "benchmark"), keep=["doc_id"])
    bad = Workspace(spark).write(overlap.where("contaminated").select("text_key").distinct(), "contaminated")
    key = F.sha2(F.coalesce("text", F.lit("")), 256)
    return docs.join(bad, key == bad["text_key"], "left_anti")


def sanitised(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replaces personal data, and the terms that reveal it, by its kind."""
    own = {c: f"__own_{c}" for c in docs.columns if c.lower() == "spans"}  # a column of the documents, not the spans found here
    found = sanitisation.personal_spans(docs.withColumnsRenamed(own))
    clean = found.withColumn("text", sanitisation.redacted(F.col("text"), F.col("spans"))).drop("spans")
    return clean.withColumn("n_chars", F.length("text").cast("long")).withColumnsRenamed({v: k for k, v in own.items()}).select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps the documents of the mix, with how many words to take from each so that every source reaches its target.

    Columns named ``size``, ``source_size``, ``target`` or ``taken`` are replaced by those of the mix.
    """
    return mixing.mix_sources(docs, keep=docs.columns).where("taken > 0")


STAGES = [
    ("quality classifier", good_quality),
    ("n-gram Jaccard join", one_of_each),
    ("benchmark decontamination", decontaminated),
    ("personal data", sanitised),
    ("source mixing", mixed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Runs all stages over the documents of a folder of tables; each stage's result is written and read again."""
    ws = Workspace(spark)
    docs = read_table(spark, root, "documents")
    for k, (_, stage) in enumerate(STAGES):
        docs = ws.write(stage(spark, docs, root), f"stage_{k}")
    return docs
