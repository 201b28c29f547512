"""PII detection and redaction using gradient-boosted trees over high-recall candidate spans.

The trees are trained with MLlib and compiled into a single SQL expression. Scanning is one row-wise pass of built-in
functions, with no Python on the executors and no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sigwatch.functions.expressions import get_unique_column_name
from sigwatch.llm import pii_candidates, spans
from sigwatch.llm.pii_candidates import KINDS
from sigwatch.sources.scratch import materialize

REDACTION_PLACEHOLDER = "[PII]"


@dataclass(frozen=True)
class SpanModel:
    """Span classifier with a ``margin`` SQL expression over ``proposal.features`` and a threshold per PII kind."""

    margin: str
    thresholds: Mapping[str, float]

    def accepts(self) -> str:
        """Return the SQL predicate that determines whether the candidate in ``proposal`` is redacted."""
        cases = " ".join(
            f"WHEN '{kind}' THEN {self.thresholds.get(kind, 0.0)!r}D" for kind in KINDS
        )
        return f"{self.margin} >= CASE proposal.span.kind {cases} END"


def train(
    labelled_docs: DataFrame,
    max_candidates: int = 50_000,
    min_probability: float = 0.5,
    num_trees: int = 12,
    max_depth: int = 6,
    seed: int = 0,
) -> SpanModel:
    """Train on texts and their ground-truth ``spans``. A candidate is positive if it exactly matches one of them.

    At most ``max_candidates`` candidates are sampled. Those from a quarter of the texts are held out to calibrate each
    kind's threshold to the margin at which the positive rate reaches ``min_probability``. Null spans are treated as
    empty. If there are no training candidates, the model rejects everything.
    """
    text = F.col("text")
    candidates = labelled_docs.withColumn(
        "proposed", pii_candidates.find_candidates(text)
    )
    candidates = candidates.withColumn(
        "proposal",
        F.explode_outer(pii_candidates.featurize_candidates(text, F.col("proposed"))),
    )
    examples = candidates.where("proposal IS NOT NULL").select(
        "proposal",
        F.coalesce(F.array_contains("spans", F.col("proposal.span")), F.lit(False))
        .cast("double")
        .alias("label"),
        F.xxhash64(F.lit(seed), text).alias("draw"),
    )
    examples = materialize(examples.orderBy("draw", "proposal").limit(max_candidates))
    train_examples = examples.where("pmod(draw, 4) != 0")
    if train_examples.isEmpty():
        return SpanModel("-1D", {})

    # Collapse examples with identical features and label into one weighted row. The bounded sample needs only one task.
    weighted_examples = train_examples.groupBy("proposal.features", "label").count()
    weighted_examples = weighted_examples.coalesce(1).sortWithinPartitions(
        "features", "label"
    )
    classifier = GBTClassifier(
        weightCol="count",
        maxIter=num_trees,
        maxDepth=max_depth,
        stepSize=0.5,
        seed=seed,
    )
    margin = _margin_sql(
        classifier.fit(
            weighted_examples.withColumn("features", array_to_vector("features"))
        )
    )
    scored = examples.where("pmod(draw, 4) = 0").selectExpr(
        "proposal.span.kind", f"{margin} AS margin", "label"
    )
    return SpanModel(margin, calibrate_thresholds(scored, min_probability))


def calibrate_thresholds(scored: DataFrame, min_probability: float) -> dict[str, float]:
    """Return the ``margin`` per ``kind`` at which the isotonic regression of ``label`` crosses ``min_probability``.

    This is the threshold that maximizes the sum of ``label - min_probability`` above it, placed midway between two
    observed margins. A kind whose regression never crosses is omitted and falls back to a margin of 0 (even odds).
    """
    gain_by_margin = scored.groupBy("kind", "margin").agg(
        F.sum(F.col("label") - min_probability).alias("gain")
    )
    margin_window = Window.partitionBy("kind").orderBy(F.desc("margin"))
    midpoint = (F.col("margin") + F.lead("margin").over(margin_window)) / 2
    thresholds = gain_by_margin.select(
        "kind", F.sum("gain").over(margin_window).alias("gain"), midpoint.alias("cut")
    )
    best_thresholds = (
        thresholds.where("gain > 0")
        .groupBy("kind")
        .agg(F.max(F.struct("gain", "cut"))["cut"].alias("cut"))
    )
    return dict(best_thresholds.where("cut IS NOT NULL").collect())


def scan(docs: DataFrame, model: SpanModel, text_col: str = "text") -> DataFrame:
    """Add ``base_spans`` (rule-based matches in the full text) and ``spans`` (those plus model-accepted candidates).

    Both are sorted by kind in ``KINDS`` order, then by start offset, and spans may overlap. Null and empty texts have
    no spans. Rows are scanned independently, including duplicates. Empty input produces empty output, and existing
    columns with the output names are overwritten.
    """
    return _with_spans(docs, model, text_col, "base_spans", "spans")


def redact(docs: DataFrame, model: SpanModel, text_col: str = "text") -> DataFrame:
    """Replace detected PII with ``REDACTION_PLACEHOLDER``. All rows are kept; null and PII-free texts are unchanged."""
    base_col = get_unique_column_name(docs, "_base")
    spans_col = get_unique_column_name(docs, "_found")
    scanned = _with_spans(docs, model, text_col, base_col, spans_col)
    return scanned.withColumn(
        text_col, spans.redact(F.col(text_col), F.col(spans_col), REDACTION_PLACEHOLDER)
    ).drop(base_col, spans_col)


def _with_spans(
    docs: DataFrame, model: SpanModel, text_col: str, base_col: str, spans_col: str
) -> DataFrame:
    accepted_spans = F.expr(f"filter({spans_col}, proposal -> {model.accepts()}).span")
    kinds = F.lit(list(KINDS))
    sorted_spans = spans.sort_by(
        F.concat(base_col, accepted_spans),
        lambda span: F.array(
            F.array_position(kinds, span["kind"]), span["start"], span["end"]
        ),
    )
    return (
        docs.withColumns(
            {
                base_col: pii_candidates.base_spans(F.col(text_col)),
                spans_col: pii_candidates.find_candidates(F.col(text_col)),
            }
        )
        .withColumn(
            spans_col,
            pii_candidates.featurize_candidates(F.col(text_col), F.col(spans_col)),
        )
        .withColumn(spans_col, sorted_spans)
    )


def _margin_sql(model: GBTClassificationModel) -> str:
    """Compile the weighted sum of tree predictions to SQL. PySpark exposes tree nodes only through the JVM object."""

    def node_to_sql(node, weight: float) -> str:
        if not node.subtreeDepth():
            return f"{weight * node.prediction()!r}D"
        split = node.split()
        child_exprs = (
            node_to_sql(child, weight)
            for child in (node.leftChild(), node.rightChild())
        )
        return f"if(proposal.features[{split.featureIndex()}] <= {split.threshold()!r}D, {', '.join(child_exprs)})"

    return " + ".join(
        node_to_sql(tree._java_obj.rootNode(), weight)
        for tree, weight in zip(model.trees, model.treeWeights)
    )
