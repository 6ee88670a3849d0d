"""Model registry: the current model of each type and its version history."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hamsieve.operators.splits import DEFAULT_FOLDS

_VERSION_COLUMNS = ("run_id", "started_at", "best_score", "best_params")
