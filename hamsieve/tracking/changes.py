"""Parameter and metric diffs between consecutive experiment runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hamsieve.functions.json_documents import with_leaves
from hamsieve.operators.ordering import with_row_index
from hamsieve.sources.scratch import checkpoint
from hamsieve.tracking.metric_ledger import latest_values

_VALUE_FIELDS = ("type", "number", "text")


def _union_params_and_metrics(
    parsed_df: DataFrame, metric_log_df: DataFrame
) -> DataFrame:
    """Return each run's parameters and latest metrics as `kind`, `name` and a typed value."""
    params_df = parsed_df.select("run_id", F.lit("param"), F.inline("leaves"))
    metric_name = F.concat_ws("/", "model", "metric")
    metrics_df = latest_values(metric_log_df).select(
        "run_id",
        F.lit("metric"),
        metric_name,
        F.lit("number"),
        "metric_value",
        F.lit(None),
    )
    return params_df.union(metrics_df).toDF("run_id", "kind", "name", *_VALUE_FIELDS)


def _get_previous_run_ids(runs_df: DataFrame) -> DataFrame:
    """Pair each `run_id` with its `previous_run_id`, avoiding a single-partition sort."""
    sort_keys = ["started_at", "run_id"]
    indexed_df = with_row_index(runs_df.select(*sort_keys), sort_keys, "place")
    lagged_df = indexed_df.select((F.col("place") + 1).alias("place"), "run_id")
    pairs_df = indexed_df.join(
        lagged_df.withColumnRenamed("run_id", "previous_run_id"), "place"
    )
    return pairs_df.select("run_id", "previous_run_id")


def changes_between_runs(runs_df: DataFrame, metric_log_df: DataFrame) -> DataFrame:
    """Return one row per run and parameter or metric that was `added`, `removed` or `changed`.

    Runs are ordered by `started_at`, then `run_id`; runs with unparseable parameters are skipped.
    `metric_log_df` contains numeric metric entries. Numbers are compared by value, so 1 equals
    1.0, and `delta` is the new value minus the old.
    """
    parsed_df = checkpoint(
        with_leaves(runs_df, "params_json", "leaves").drop("params_json")
    )
    parsed_df = parsed_df.where(F.isnotnull("leaves"))
    pairs_df = checkpoint(_get_previous_run_ids(parsed_df))
    values_df = _union_params_and_metrics(parsed_df, metric_log_df)

    def join_run_values(prefix: str, join_key: str) -> DataFrame:
        prefixed_df = values_df.toDF(
            join_key, "kind", "name", *(f"{prefix}_{field}" for field in _VALUE_FIELDS)
        )
        return pairs_df.join(prefixed_df, join_key)

    join_keys = ["run_id", "previous_run_id", "kind", "name"]
    old, new = (
        F.struct(*(f"{prefix}_{field}" for field in _VALUE_FIELDS))
        for prefix in ("old", "new")
    )
    change_type = F.when(F.isnull("old_type"), "added").when(
        F.isnull("new_type"), "removed"
    )
    return (
        join_run_values("new", "run_id")
        .join(join_run_values("old", "previous_run_id"), join_keys, "full")
        .where(old != new)
        .select(
            *join_keys,
            change_type.otherwise("changed").alias("change"),
            *(
                f"{prefix}_{field}"
                for field in _VALUE_FIELDS
                for prefix in ("old", "new")
            ),
            (F.col("new_number") - F.col("old_number")).alias("delta"),
        )
    )
