"""Tests for engineered features, TF-IDF, the feature store and scaling."""

import numpy as np
import pytest
from hamsieve.functions.stemming import stem_word
from hamsieve.functions.tokens import split_words
from hamsieve.operators.matrix import Matrix, Scaler, summarize
from hamsieve.operators.terms import Vocabulary
from hamsieve.queries import features
from hamsieve.sources.schemas import TABLES
from hamsieve.sources.tables import read_table, create_local_table
from tests import brute_force
from tests.support import assert_same_rows, read_records, load_stop_words


@pytest.fixture(scope="module")
def engineered(tables) -> dict:
    stop_word_stems = set(map(stem_word, load_stop_words(tables, "basic")))
    return {
        row["row_id"]: brute_force.engineered_features(
            row["cleaned_text"], row["processed_text"], stop_word_stems
        )
        for row in read_records(tables, "sms_prepared")
    }


def test_engineered_features(spark, tables, engineered):
    expected = [(row_id, *values) for row_id, values in engineered.items()]
    assert_same_rows(features.engineered_features(spark, tables), expected)


def test_tfidf_weights_match_hand_computed_values(spark):
    corpus_df = create_local_table(
        spark, enumerate(["a b a", "a", "c"]), "row_id bigint, text string"
    )
    vocabulary = Vocabulary.learn(corpus_df, split_words("text"), ngram_range=(1, 1))
    expected = [(0, "a", 0.8355915), (0, "b", 0.5493512), (1, "a", 1.0), (2, "c", 1.0)]
    assert_same_rows(
        vocabulary.weights_by_term(corpus_df, split_words("text")), expected, 1e-6
    )


def test_scalers_handle_constant_and_all_zero_features(spark):
    sparse_rows = [
        [(0, 1.0), (1, 0.1), (2, -6.0)],
        [(0, 2.0), (1, 0.1)],
        [(0, 4.0), (1, 0.1)],
    ]
    rows = [(row_id, "train", 0, entries) for row_id, entries in enumerate(sparse_rows)]
    summary = summarize(
        Matrix(create_local_table(spark, rows, TABLES["feature_rows"]), 4)
    )
    scaler = Scaler.from_table(Scaler.unit_variance(summary).to_table(spark))
    assert scaler.divisors == pytest.approx(
        [np.std([1, 2, 4]), 1, np.std([-6, 0, 0]), 1]
    )
    assert Scaler.max_abs(summary).divisors == pytest.approx([4, 0.1, 6, 1])
