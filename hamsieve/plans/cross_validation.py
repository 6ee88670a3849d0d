"""Cross-validation without leakage: the vocabulary, scaling and model are refit for each fold.

Term counts are computed once, over the union of all fold vocabularies. Each fold's weights are
derived from those counts on demand, so the rows are stored once and all fits share each pass.
"""

import logging
import statistics
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hamsieve.concurrency import map_concurrently
from hamsieve.functions.numeric import double_array
from hamsieve.functions.sparse import map_values
from hamsieve.models.logistic import fit_logistic_per_fold
from hamsieve.models.settings import LogisticSettings
from hamsieve.models.sparse_tiles import SparseValues, sparse_tiles
from hamsieve.models.tiles import Features, Tile, Tiling
from hamsieve.models.training_set import TrainingSet, prepare_training_set_with_folds
from hamsieve.operators.featurizer import Featurizer
from hamsieve.operators.matrix import Matrix, summarize_groups
from hamsieve.operators.metrics import confusion_counts, with_binary_metrics
from hamsieve.operators.splits import DEFAULT_FOLDS, with_folds
from hamsieve.sources import storage
from hamsieve.sources.tables import write_table

logger = logging.getLogger(__name__)


class _NormalizedTfidfBlock:
    """A tile of counts that applies L2-normalized TF-IDF weighting during matrix multiplication.

    Handcrafted features are not rescaled.
    """

    __array_ufunc__ = None

    def __init__(
        self, counts: SparseValues, factors: np.ndarray, is_term: np.ndarray
    ) -> None:
        self.counts = counts
        self.idf = factors * is_term
        self.plain = factors * ~is_term
        norms = np.sqrt(counts.squared() @ self.idf**2)
        self.norms = np.where(norms > 0, norms, 1)

    def __matmul__(self, weights: np.ndarray) -> np.ndarray:
        tfidf_product = self.counts @ (self.idf * weights) / self.norms
        return tfidf_product + self.counts @ (self.plain * weights)

    def __rmatmul__(self, errors: np.ndarray) -> np.ndarray:
        tfidf_product = (errors / self.norms.T) @ self.counts * self.idf.T
        return tfidf_product + errors @ self.counts * self.plain.T


@dataclass(frozen=True, eq=False)
class _FoldWeights:
    """Converts the first `n_terms` features from counts to a fold's L2-normalized TF-IDF weights.

    `factors` holds the IDF of the fold's terms, 0 for other terms and 1 for handcrafted features.
    """

    factors: np.ndarray
    n_terms: int

    @classmethod
    def of(cls, featurizer: Featurizer, terms: list[str]) -> "_FoldWeights":
        idf = {entry.term: entry.idf for entry in featurizer.vocabulary.entries}
        factors = [idf.get(term, 0.0) for term in terms] + [1.0] * len(
            featurizer.handmade_names
        )
        return cls(np.array(factors), len(terms))

    def tiles(self, features: Features, dtype: type) -> Iterator[Tile]:
        for rows, columns, counts in sparse_tiles(features, dtype):
            factors = self.factors[columns].astype(dtype)
            is_term = columns < self.n_terms
            yield Tile(
                rows,
                columns,
                _NormalizedTfidfBlock(counts, factors[:, None], is_term[:, None]),
            )

    def view(self, training: TrainingSet) -> tuple[TrainingSet, Tiling]:
        factors = double_array(self.factors)
        features = F.col("features")
        norm = F.col("norm")

        def add_square(acc: Column, entry: Column) -> Column:
            return acc + F.when(
                entry.idx < self.n_terms, entry.val * entry.val
            ).otherwise(0)

        def normalize(idx: Column, val: Column) -> Column:
            return F.when(idx < self.n_terms, val / norm).otherwise(val)

        weighted = (
            training.rows.withColumn(
                "features", map_values(features, lambda idx, val: val * factors[idx])
            )
            .withColumn("norm", F.sqrt(F.aggregate(features, F.lit(0.0), add_square)))
            .withColumn(
                "features",
                F.when(norm > 0, map_values(features, normalize)).otherwise(features),
            )
        )
        summaries = summarize_groups(
            Matrix(weighted, training.width), ["fold", "label"]
        )
        return replace(training, rows=weighted, summaries=summaries), self.tiles


def _write_fold_report(scores: DataFrame, path: str) -> None:
    fold_metrics = with_binary_metrics(confusion_counts(scores, ["fold"])).select(
        "fold", "f1"
    )
    f1_scores = [f1 for _, f1 in sorted(fold_metrics.collect())]
    report = {
        "fold_f1": f1_scores,
        "mean": statistics.fmean(f1_scores),
        "std": statistics.pstdev(f1_scores),
    }
    logger.info(
        "Held-out F1 is %(mean).4f with deviation %(std).4f: %(fold_f1)s", report
    )
    storage.write_json(scores.sparkSession, path, report)


def cross_validate_texts(
    messages: DataFrame,
    featurizer: Featurizer,
    output_dir: str,
    settings: LogisticSettings = LogisticSettings(),
    n_folds: int = DEFAULT_FOLDS,
) -> DataFrame:
    """Compute out-of-fold scores for preprocessed, labelled messages.

    Write and return the scores, and report each fold's spam F1 in `f1.json`.
    """
    df = with_folds(messages, "label", n_folds)
    fold_featurizers = featurizer.fit_without_each_fold(df, n_folds)
    terms = sorted(
        {term for fitted in fold_featurizers for term in fitted.vocabulary.terms}
    )
    n_features = len(terms) + len(featurizer.handmade_names)
    with prepare_training_set_with_folds(
        Matrix(featurizer.count_terms(df, terms), n_features), n_folds
    ) as training:
        views = map_concurrently(
            messages.sparkSession,
            lambda fitted: _FoldWeights.of(fitted, terms).view(training),
            fold_featurizers,
        )
        models = fit_logistic_per_fold(training, settings, views)
        fold_scores = [
            models[fold]
            .transform(view.rows.where(F.col("fold") == fold))
            .select("row_id", "label", "fold", "score", "prediction")
            for fold, (view, _) in enumerate(views)
        ]
        scores = write_table(
            reduce(DataFrame.union, fold_scores), f"{output_dir}/scores"
        )
    _write_fold_report(scores, f"{output_dir}/f1.json")
    return scores
