"""A quality classifier made of rules: paths of decision trees, weighted by a sparse logistic regression."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galley.llm.exchange import stored
from galley.llm.quality_rules import judge_texts

TREES, DEPTH, PENALTY = 12, 3, 0.0005
#: Labelled documents that the trees and weights are fitted on at most; more are sampled down.
TRAINING_ROWS = 200_000
THRESHOLD = 0.3

#: What the rules test; missing divergences of short texts count as 0.
STATISTICS = {
    "n_words": "double(n_words)",
    "word_length": "coalesce(word_chars / nullif(n_words, 0), 0D)",
    "symbols": "coalesce(n_symbols / nullif(word_chars, 0), 0D)",
    "repeated_lines": "double(n_dup_lines)",
    "repeated_words": "coalesce(n_repeat_words / nullif(n_words, 0), 0D)",
    "character_divergence": "coalesce(character_divergence, 0D)",
    "word_divergence": "coalesce(word_divergence, 0D)",
}


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the statistics of every text, for any table with ``doc_id`` and ``text``."""
    return judge_texts(docs).selectExpr("doc_id", *[f"{e} AS {name}" for name, e in STATISTICS.items()])


def tree_rules(model) -> list[str]:
    """Every path from a tree's root to a node below it as a condition on the statistics, without repeats."""
    names, rules = list(STATISTICS), {}

    def walk(node, path: tuple[str, ...]) -> None:
        if path:
            rules[" AND ".join(sorted(path))] = None
        if node.getClass().getSimpleName() == "InternalNode":
            split = node.split()
            name, limit = names[split.featureIndex()], f"{split.threshold()!r}D"
            walk(node.leftChild(), (*path, f"{name} <= {limit}"))
            walk(node.rightChild(), (*path, f"{name} > {limit}"))

    for tree in model.trees:
        walk(tree._call_java("rootNode"), ())
    return list(rules)


def fit_rules(labelled: DataFrame) -> tuple[Column, dict[str, float]]:
    """Fit the ensemble on rows with the statistics and ``label`` (0 or 1).

    Returns the probability of label 1 as one column expression, and the rules in it with their weights. With
    one label only, that label's share is the probability.
    """
    n, ones = labelled.agg(F.count("label"), F.sum("label")).first()
    if not n or ones in (0, n):
        return F.lit(float(ones / n) if n else 0.5), {}
    sample = labelled.sample(min(1.0, TRAINING_ROWS / n), seed=1) if n > TRAINING_ROWS else labelled
    vectors = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(sample)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=1).fit(vectors)
    rules = tree_rules(forest)
    columns = [f"rule_{i}" for i in range(len(rules))]
    tested = sample.select("label", *[F.expr(f"double({rule})").alias(c) for rule, c in zip(rules, columns)])
    fitted = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, standardization=False, maxIter=50).fit(
        VectorAssembler(inputCols=columns, outputCol="features").transform(tested))
    weights = {rule: float(w) for rule, w in zip(rules, fitted.coefficients) if w}
    total = F.lit(float(fitted.intercept))
    for rule, weight in weights.items():
        total += F.when(F.expr(rule), weight).otherwise(0.0)
    return 1 / (1 + F.exp(-total)), weights


def score_quality(docs: DataFrame, labels: DataFrame, held_out) -> DataFrame:
    """Learn from the labelled rows where ``held_out`` is false, and score every text.

    Takes ``doc_id`` and ``text`` (null counts as empty), and ``doc_id`` and ``quality`` (0 or 1, null ignored)
    of the labels. Returns one row per row: ``doc_id``, ``held_out``, ``score`` (probability of quality 1) and
    ``predicted`` (1 if the score is THRESHOLD or more). Without labels every score is 0.5.
    """
    measured = stored(text_statistics(docs), "text-statistics").withColumn("held_out", F.coalesce(held_out, F.lit(True)))
    taught = (measured.where("NOT held_out").join(labels.where("quality IS NOT NULL").select("doc_id", F.col("quality").cast("double").alias("label")), "doc_id"))
    score, _ = fit_rules(stored(taught, "labelled-statistics"))
    return measured.select("doc_id", "held_out", score.alias("score")).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
