"""Toxicity scoring with gradient-boosted trees over dense features and isotonic calibration.

Training has three steps. A lexicon is learned from the stems (word prefixes) that are far more
frequent in toxic examples than in clean ones. Trees are fitted on the features from
`toxicity_features`, and an isotonic regression on a held-out fold calibrates their output.

Featurising an example with a lexicon learned from that same example would leak its label. Examples
are therefore split into folds, and each is featurised with an out-of-fold lexicon.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    avg,
    broadcast,
    col,
    desc,
    expr,
    greatest,
    length,
    lit,
    log,
    pmod,
    posexplode,
    xxhash64,
)

from watchlake.llm import arrays
from watchlake.llm.columns import unnest_columns, nest_columns, null_to_empty
from watchlake.llm.toxicity_features import (
    FEATURES,
    SHORTEST_STEM,
    Featuriser,
    Lexicon,
    stem_frequencies,
)
from watchlake.operators.ranking import top_k
from watchlake.operators.rows import repartition_for_fanout
from watchlake.sources.scratch import Workspace

_FOLDS = 5
_CALIBRATION_FOLD = 0
# A stem needs a log odds ratio of at least 2 and a G statistic significant at about p = 1e-4.
_MIN_WEIGHT, _MIN_EVIDENCE = 2.0, 15.0
_MIN_TEXTS = 2
_STEM_COUNT_SCHEMA = "stem string, words long, texts long, fold long, label long"


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and a calibrated classifier, or only `base_rate` if no classifier was fitted."""

    lexicon: Lexicon
    classifier: PipelineModel | None
    base_rate: float


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    text_col: str = "text",
    key_col: str = "doc_id",
    label_col: str = "toxic",
    max_examples: int = 20_000,
    lexicon_size: int = 5_000,
    trees: int = 20,
) -> ToxicityModel:
    """Fit a toxicity model on documents labelled 0 or 1, ignoring other labels and null keys.

    At most `max_examples` labelled documents are sampled by key hash. Duplicate texts are merged
    into one example, which is toxic if at least half of its labels are. If a class has too few
    examples to fit trees, the model scores every text with the smoothed base rate.
    """
    with Workspace(documents.sparkSession) as workspace:
        texts = documents.select(
            col(key_col).alias("key"), null_to_empty(text_col).alias("text")
        )
        doc_labels = labels.select(
            col(key_col).alias("key"), col(label_col).cast("int").alias("label")
        )
        examples = workspace.save(
            _sample_training_examples(texts, doc_labels, max_examples)
        )
        class_counts = np.zeros((_FOLDS, 2), int)
        for fold, is_toxic, count in (
            examples.groupBy("fold", "label").count().collect()
        ):
            class_counts[fold, is_toxic] = count
        base_rate = float((class_counts[:, 1].sum() + 0.5) / (class_counts.sum() + 2))
        if not np.delete(class_counts, _CALIBRATION_FOLD, axis=0).sum(axis=0).all():
            return ToxicityModel({}, None, base_rate)

        *fold_lexicons, lexicon = _fit_lexicons(examples, lexicon_size, workspace)
        featurised = examples.select(
            "lot", "fold", "label", _build_feature_vector(fold_lexicons, col("fold"))
        )
        return ToxicityModel(
            lexicon, _fit_classifier(workspace.save(featurised), trees), base_rate
        )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add `score`, the probability that the whole text is toxic, and `predicted` (1 if >= 0.5).

    Null texts are scored as empty strings, and identical texts get the same score. Needs no shuffle.
    """
    nested = nest_columns(documents, text=col(text_col))
    if model.classifier is None:
        scored = nested.withColumn("score", lit(model.base_rate))
    else:
        featurised = nested.select(
            "row", _build_feature_vector([model.lexicon], lit(0))
        )
        scored = model.classifier.transform(featurised)
    return unnest_columns(scored, "score", predicted=(col("score") >= 0.5).cast("int"))


def _sample_training_examples(
    texts: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample examples as (text, label, lot, fold), broadcasting at most `max_examples` rows."""
    sampled_labels = (
        labels.filter("key IS NOT NULL AND label IN (0, 1)")
        .join(texts.select("key"), "key", "left_semi")
        .groupBy("key")
        .agg(avg("label").alias("share"))
        .orderBy(xxhash64("key"))
        .limit(max_examples)
    )
    examples = (
        texts.join(broadcast(sampled_labels), "key")
        .groupBy("text")
        .agg((avg("share") >= 0.5).cast("int").alias("label"))
        .withColumn("lot", xxhash64("text"))
        .withColumn("fold", pmod("lot", lit(_FOLDS)).cast("int"))
    )
    return repartition_for_fanout(examples, "lot")


def _fit_lexicons(
    examples: DataFrame, size: int, workspace: Workspace
) -> list[dict[str, float]]:
    """Return one out-of-fold lexicon per fold, followed by one fitted on all folds."""

    def sum_per_lexicon_sql(count_col: str, label: int) -> str:
        sums = (
            f"sum(if(fold != {fold} AND label = {label}, {count_col}, 0))"
            for fold in range(_FOLDS + 1)
        )
        return f"array({', '.join(sums)})"

    count_specs = {"toxic": ("words", 1), "clean": ("words", 0), "texts": ("texts", 1)}
    counts = workspace.save(
        examples.mapInArrow(_count_stems, _STEM_COUNT_SCHEMA)
        .groupBy("stem")
        .agg(
            *(
                expr(sum_per_lexicon_sql(*spec)).alias(name)
                for name, spec in count_specs.items()
            )
        )
    )
    stems = counts.select("stem", posexplode(arrays_zip(*count_specs))).selectExpr(
        "stem", "pos AS left_out", "col.*"
    )
    # Every word with a stem has exactly one of the shortest length, so these sum to word totals.
    totals = (
        stems.filter(length("stem") == SHORTEST_STEM)
        .groupBy("left_out")
        .agg(F.sum("toxic").alias("all_toxic"), F.sum("clean").alias("all_clean"))
    )
    log_odds_ratio = "ln((toxic + 0.5D) * (other_clean + 0.5D) / (clean + 0.5D) / (other_toxic + 0.5D))"
    significant_stems = (
        stems.filter(col("texts") >= _MIN_TEXTS)
        .join(broadcast(totals), "left_out")
        .selectExpr(
            "*", "all_toxic - toxic AS other_toxic", "all_clean - clean AS other_clean"
        )
        .withColumns({"weight": expr(log_odds_ratio), "evidence": _g_statistic()})
        .filter((col("weight") >= _MIN_WEIGHT) & (col("evidence") >= _MIN_EVIDENCE))
    )
    lexicons = [{} for _ in range(_FOLDS + 1)]
    for entry in top_k(
        significant_stems, ["left_out"], [desc("evidence"), "stem"], size
    ).collect():
        lexicons[entry.left_out][entry.stem] = entry.weight
    return lexicons


def _g_statistic() -> Column:
    """Return the G-test statistic for the contingency table of words by class and stem presence."""

    def entropy_term(*cells: str) -> Column:
        count = sum(map(col, cells))
        return count * log(greatest(count, lit(1)))

    cells = ("toxic", "clean", "other_toxic", "other_clean")
    margins = (cells[:2], cells[2:], cells[::2], cells[1::2])
    joint = sum(map(entropy_term, cells)) + entropy_term(*cells)
    return 2 * (joint - sum(entropy_term(*margin) for margin in margins))


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        folds, labels = arrays.columns_to_numpy(batch, "fold", "label")
        for fold, label in product(range(_FOLDS), (0, 1)):
            texts = batch["text"].filter((folds == fold) & (labels == label))
            for counts in stem_frequencies(texts):
                num_rows = len(counts["stem"])
                yield pa.record_batch(
                    counts
                    | {
                        "fold": np.full(num_rows, fold),
                        "label": np.full(num_rows, label),
                    }
                )


def _build_feature_vector(lexicons: list[Lexicon], lexicon_index: Column) -> Column:
    """Build the feature vector for the `text` column, using the lexicon at `lexicon_index`."""
    featurisers = [Featuriser(lexicon) for lexicon in lexicons]

    @arrow_udf("array<double>")
    def extract_features(texts: pa.Array, lexicon_indices: pa.Array) -> pa.Array:
        features = np.empty((len(texts), len(FEATURES)))
        for index in lexicon_indices.unique().to_pylist():
            mask = lexicon_indices.to_numpy() == index
            features[mask] = featurisers[index].features(texts.filter(mask))
        return arrays.to_list_array(
            features.ravel(), np.full(len(texts), len(FEATURES))
        )

    return array_to_vector(extract_features("text", lexicon_index)).alias("features")


def _fit_classifier(examples: DataFrame, trees: int) -> PipelineModel:
    # The feature table is small and bounded; one sorted partition makes training deterministic.
    examples = examples.coalesce(1).sortWithinPartitions("lot")
    is_calibration = col("fold") == _CALIBRATION_FOLD
    gbt_model = GBTClassifier(
        maxIter=trees,
        maxDepth=3,
        stepSize=0.3,
        maxBins=128,
        minInstancesPerNode=3,
        seed=0,
    ).fit(examples.filter(~is_calibration))
    # One fully confident synthetic example per class anchors the curve where real data is sparse.
    one_hot = array_to_vector(expr("array(1D - label, double(label))"))
    anchors = (
        examples.sparkSession.range(2).toDF("label").withColumn("probability", one_hot)
    )
    predictions = gbt_model.transform(examples.filter(is_calibration)).select(
        "label", "probability"
    )
    calibrator = IsotonicRegression(
        featuresCol="probability", featureIndex=1, predictionCol="score"
    )
    return PipelineModel([gbt_model, calibrator.fit(predictions.unionByName(anchors))])
