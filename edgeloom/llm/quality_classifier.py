"""An interpretable rule-based quality classifier (based on Friedman and Popescu's RuleFit, 2008).

A random forest of shallow trees is trained on text statistics, and every root-to-node path becomes a
rule. A lasso logistic regression weights the rules and drops most of them; the rest are compiled into
one Spark column expression. Scores depend only on the text, and null text is scored as empty. Text is
never truncated, and empty input produces no rows.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, expr

from edgeloom.llm.batches import OutputColumns, add_columns
from edgeloom.llm.examples import MAX_EXAMPLES, sample_labelled_examples
from edgeloom.llm.steps import CorpusWorkspace
from edgeloom.llm.text_statistics import (
    CHARACTER_CLASSES,
    character_histograms,
    count_word_characters,
    word_counts,
)
from edgeloom.plans.workspace import save_with_metrics

STATISTICS = (
    "words",
    "word_length",
    "words_per_line",
    "distinct_word_share",
    "repeated_word_share",
    "stutter_share",
    "duplicate_line_share",
    *(f"{name}_share" for name in CHARACTER_CLASSES),
)

# Matches a split in a tree's debug string, which is the only way PySpark exposes tree nodes.
TREE_SPLIT_PATTERN = re.compile(
    r"^( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE
)


@dataclass(frozen=True)
class RuleEnsemble:
    """Models log-odds as an intercept plus the weights of matching rules (SQL predicates on ``statistics``)."""

    intercept: float
    rules: Mapping[str, float]

    def score(self) -> Column:
        """Return a column expression for the probability of label 1."""
        terms = [
            f"{self.intercept!r}D",
            *(f"IF({rule}, {weight!r}D, 0D)" for rule, weight in self.rules.items()),
        ]
        return expr(f"1 / (1 + exp(-{_balanced_sum(terms)}))")


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add a ``statistics`` struct column with the ``STATISTICS`` fields. Ratios with a zero denominator are 0."""
    return add_columns(
        docs,
        _compute_statistics,
        f"statistics struct<{', '.join(f'{name}: double' for name in STATISTICS)}>",
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    num_trees: int = 24,
    max_depth: int = 4,
    l1_penalty: float = 0.002,
) -> RuleEnsemble:
    """Fit a rule ensemble on a sample of at most ``max_examples`` documents labelled by ``(doc_id, label)`` rows.

    A larger ``l1_penalty`` keeps fewer rules. If no rule separates the classes, or there are no labels,
    the model predicts the smoothed prior of label 1 for every text.
    """
    with CorpusWorkspace(docs.sparkSession, "quality-rules") as workspace:
        examples = with_statistics(
            sample_labelled_examples(docs, labels, max_examples)
        ).select("statistics", "label")
        examples, label_counts = save_with_metrics(
            examples,
            workspace.store,
            good=count_if(col("label") == 1),
            bad=count_if(col("label") == 0),
        )
        # Sort the bounded sample in a single partition so that the model is reproducible on any cluster.
        examples = workspace.cache(
            examples.coalesce(1).sortWithinPartitions("statistics", "label")
        )
        rules = (
            _extract_tree_rules(examples, num_trees, max_depth)
            if label_counts["good"] and label_counts["bad"]
            else []
        )
        if not rules:
            return RuleEnsemble(
                math.log((label_counts["good"] + 1) / (label_counts["bad"] + 1)), {}
            )
        regression = LogisticRegression(
            regParam=l1_penalty, elasticNetParam=1.0, standardization=False, tol=1e-4
        )
        model = regression.fit(
            _assemble_features(examples, [f"double({rule})" for rule in rules])
        )
        rule_weights = zip(rules, model.coefficients.toArray().tolist(), strict=True)
        return RuleEnsemble(
            model.intercept, {rule: weight for rule, weight in rule_weights if weight}
        )


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add ``statistics`` and a ``score`` from 0 to 1."""
    return with_statistics(docs).drop("score").withColumn("score", model.score())


def _assemble_features(examples: DataFrame, expressions: list[str]) -> DataFrame:
    return examples.select(
        array_to_vector(expr(f"array({', '.join(expressions)})")).alias("features"),
        "label",
    )


def _extract_tree_rules(
    examples: DataFrame, num_trees: int, max_depth: int
) -> list[str]:
    """Fit a random forest and return its distinct decision paths as SQL predicates.

    A deeper split replaces an earlier one with the same feature and operator, since its bound is tighter.
    """
    forest = RandomForestClassifier(
        numTrees=num_trees,
        maxDepth=max_depth,
        maxBins=256,
        featureSubsetStrategy="0.5",
        seed=0,
    )
    model = forest.fit(
        _assemble_features(examples, [f"statistics.{name}" for name in STATISTICS])
    )
    rules, path = set(), []
    for indent, feature, comparison, threshold in TREE_SPLIT_PATTERN.findall(
        model.toDebugString
    ):
        path = [split for split in path if split[0] < len(indent)]
        path.append(
            (
                len(indent),
                f"statistics.{STATISTICS[int(feature)]} {comparison}",
                threshold,
            )
        )
        conditions = {condition: value for _, condition, value in path}
        rules.add(
            " AND ".join(
                f"{condition} {value}D"
                for condition, value in sorted(conditions.items())
            )
        )
    return sorted(rules)


def _balanced_sum(terms: list[str]) -> str:
    """Build a SQL sum as a balanced tree, so that the expression stays shallow even with many terms."""
    if len(terms) == 1:
        return f"({terms[0]})"
    return f"({_balanced_sum(terms[: len(terms) // 2])} + {_balanced_sum(terms[len(terms) // 2 :])})"


def _compute_statistics(batch: pa.RecordBatch) -> OutputColumns:
    counts = word_counts(batch["text"])
    char_histograms = character_histograms(batch["text"])
    n_words = np.maximum(counts.words, 1)
    n_lines = np.maximum(counts.lines, 1)
    values = (
        counts.words.astype(float),
        count_word_characters(char_histograms) / n_words,
        counts.words / n_lines,
        counts.distinct_words / n_words,
        counts.repeated_words / n_words,
        counts.stutters / n_words,
        counts.duplicate_lines / n_lines,
        *char_histograms.T / np.maximum(char_histograms.sum(axis=1), 1),
    )
    return [pa.StructArray.from_arrays(values, STATISTICS)]
