"""A text quality score from a sparse ensemble of rules.

Shallow trees are grown on text statistics. Every path from a root is a rule, a conjunction of thresholds.
A logistic regression with lasso penalty weighs the rules and drops most of them. What is left is a sum of a
few readable conditions, compiled to a Spark column, so scoring runs in the JVM over any amount of text.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm import text_stats as ts
from tickwise.session import Workspace

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
Rule = tuple[tuple[int, bool, float], ...]
FEATURES = ("n_words", "symbols_per_word", "marks_per_word", "upper_share", "digit_share", "word_length",
            "distinct_windows", "distinct_lines")


def with_features(docs: DataFrame, text: str = "text", name: str = "features") -> DataFrame:
    """Adds the statistics that rules test, as one struct column of doubles; empty texts have all of them too."""
    body, w, g, li = F.coalesce(F.col(text), F.lit("")), "__words", "__grams", "__lines"
    out = docs.withColumns({w: ts.words(body), li: ts.lines(body)})
    out = out.withColumn(g, ts.window_hashes(F.col(w)))

    def ratio(part: Column, whole: Column) -> Column:
        return part / F.greatest(whole, F.lit(1))

    values = (F.size(w), ratio(ts.count_of(body, ts.SYMBOLS), F.size(w)), ratio(ts.count_of(body, "!?"), F.size(w)),
              ratio(ts.count_of(body, UPPER), F.length(body)), ratio(ts.count_of(body, "0123456789"), F.length(body)),
              ratio(F.length(body), F.size(w)), ratio(F.size(F.array_distinct(g)), F.size(g)),
              ratio(F.size(F.array_distinct(li)), F.size(li)))
    return out.withColumn(name, F.struct(*(
        v.cast("double").alias(n) for n, v in zip(FEATURES, values, strict=True)))).drop(w, g, li)


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; a rule is a tuple of (feature index, is at most, threshold)."""

    intercept: float
    weights: tuple[tuple[Rule, float], ...]

    def score(self, features: str = "features") -> Column:
        """The probability of label 1, between 0 and 1."""
        def holds(rule: Rule) -> Column:
            tests = [(F.col(features)[FEATURES[i]] <= v) if low else (F.col(features)[FEATURES[i]] > v)
                     for i, low, v in rule]
            return reduce(Column.__and__, tests)

        total = reduce(Column.__add__, [F.when(holds(r), F.lit(w)).otherwise(F.lit(0.0)) for r, w in self.weights],
                       F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def _paths(node, path: Rule = ()) -> list[Rule]:
    """The conjunction of every node below ``node``, a node of a fitted Spark tree."""
    if node.subtreeDepth() == 0:
        return [path] if path else []
    split = node.split()
    i, v = split.featureIndex(), split.threshold()
    return ([path] if path else []) + _paths(node.leftChild(), (*path, (i, True, v))) + _paths(
        node.rightChild(), (*path, (i, False, v)))


def fit(examples: DataFrame, label: str = "label", trees: int = 12, depth: int = 3, penalty: float = 0.002,
        seed: int = 7) -> RuleModel:
    """Fits rules to rows with a ``features`` struct and a 0/1 label.

    Rows with another label are left out. With one class only, or no rows, the score is constant: the
    share of label 1 with one row of each class added.
    """
    rows = examples.where(F.col(label).isin(0, 1)).select("features.*", F.col(label).cast("double").alias("label"))
    n, ones = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    prior = math.log((ones + 1) / (n - ones + 1))
    if not 0 < ones < n:
        return RuleModel(prior, ())
    data = VectorAssembler(inputCols=list(FEATURES), outputCol="x").transform(rows)
    forest = RandomForestClassifier(featuresCol="x", labelCol="label", numTrees=trees, maxDepth=depth, seed=seed).fit(data)
    rules = sorted({r for tree in forest.trees for r in _paths(tree._call_java("rootNode"))})
    if not rules:
        return RuleModel(prior, ())
    tested = rows.select("label", *(
        reduce(Column.__and__, [(F.col(FEATURES[i]) <= v) if low else (F.col(FEATURES[i]) > v) for i, low, v in r])
        .cast("double").alias(f"r{k}") for k, r in enumerate(rules)))
    binary = VectorAssembler(inputCols=[f"r{k}" for k in range(len(rules))], outputCol="x").transform(tested)
    lasso = LogisticRegression(featuresCol="x", labelCol="label", elasticNetParam=1.0, regParam=penalty, maxIter=60,
                               standardization=False).fit(binary)
    kept = tuple((r, float(w)) for r, w in zip(rules, lasso.coefficients.toArray(), strict=True) if w)
    return RuleModel(float(lasso.intercept), kept)


def fit_quality(docs: DataFrame, labels: DataFrame, may_learn: Column, doc_id: str = "doc_id", text: str = "text",
                label: str = "quality", max_rows: int = 12_000) -> RuleModel:
    """Fits the quality rules to labelled documents for whose id ``may_learn`` holds.

    About ``max_rows`` labelled documents are used at most, drawn by a hash of their id; this bounds the
    cost of fitting and nothing else.
    """
    ws = Workspace(docs.sparkSession)
    usable = labels.where(may_learn & F.col(label).isin(0, 1)).select(F.col(doc_id).alias("id"), F.col(label).alias("label"))
    n = usable.count()
    share = min(1.0, max_rows / max(n, 1))
    drawn = ws.write(usable.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000)).distinct(), "labels")
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(drawn, "id")
    examples = ws.write(with_features(rows).select("features", "label"), "examples")
    return fit(examples.coalesce(4))
