"""Failure and latency prediction from the features available when a call starts.

Both models are linear over hashed features, so unseen models and tools need no special case and no
vocabulary is collected. Calls with the same features are pre-aggregated into one weighted row, so
the optimizer iterates over a table that does not grow with the number of calls.
"""

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callmeter.functions.measures import is_failure, is_success, zero_if_null
from callmeter.session import materialize
from callmeter.sources.files import Directory

FEATURES = ["model", "tool_name", "prompt_size", "prompt_size_squared"]
HASH_BUCKETS = 2**16

# The input token count at which `prompt_size` is 1.
LARGE_PROMPT_TOKENS = 2**16

# Latencies are capped at this value so that corrupt values cannot skew a model.
MAX_LATENCY_MS = 24 * 3600 * 1000

# Shrinkage prior: an agent's own history gets half weight at about this many expected failures.
AGENT_PRIOR_FAILURES = 5

_CONSTANT = "constant"
_FIT_PARAMS = {"weightCol": "weight", "regParam": 1e-4, "maxIter": 30, "tol": 1e-4}


def _clamp(value: Column | str, upper_bound: int) -> Column:
    return F.least(F.greatest(value, F.lit(0)), F.lit(upper_bound))


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def with_features(calls: DataFrame) -> DataFrame:
    """Add the feature columns. `prompt_size` is log-scaled, starting at -1 in steps of 1/32."""
    log_tokens = F.log(
        float(LARGE_PROMPT_TOKENS), F.greatest("input_tokens", F.lit(0)) + 1.0
    )
    prompt_size = F.round(log_tokens * 64) / 32 - 1
    return calls.withColumns(
        {
            "tool_name": F.coalesce(F.concat(F.lit("tool "), "tool"), F.lit("none")),
            "prompt_size": prompt_size,
            "prompt_size_squared": prompt_size**2,
        }
    )


def _fit_and_save(
    training_df: DataFrame, estimator: Estimator, fallback: Column, path: str
) -> None:
    """Fit and save the regression, or save the `fallback` aggregate if the labels do not vary."""
    labels_vary, constant = training_df.agg(
        F.min("label") < F.max("label"), zero_if_null(fallback)
    ).first()
    if labels_vary:
        hasher = FeatureHasher(
            inputCols=FEATURES, outputCol="features", numFeatures=HASH_BUCKETS
        )
        Pipeline(stages=[hasher, estimator]).fit(training_df).save(path)
    else:
        Directory(training_df.sparkSession, path).write_text(_CONSTANT, str(constant))


def _with_output(
    features_df: DataFrame, path: str, output_name: str, output_expr: Column
) -> DataFrame:
    model_dir = Directory(features_df.sparkSession, path)
    if model_dir.exists(_CONSTANT):
        return features_df.withColumn(
            output_name, F.lit(float(model_dir.read_text(_CONSTANT)))
        )
    predictions = PipelineModel.load(path).transform(features_df)
    return predictions.select(*features_df.columns, output_expr.alias(output_name))


def _with_log_odds(features_df: DataFrame, path: str) -> DataFrame:
    log_odds = vector_to_array("rawPrediction")[1]
    return _with_output(features_df, f"{path}/regression", "log_odds", log_odds)


def train_failure_model(calls: DataFrame, path: str) -> None:
    """Train a failure probability model on all calls and save it to a new path.

    A logistic regression covers model, tool and prompt size. Agent cardinality is unbounded, so
    agent effects are stored in a table: each is one damped Newton step on the agent's log odds.
    """
    features_df = with_features(calls)
    label = is_failure().cast("double")
    examples = features_df.groupBy(*FEATURES, label.alias("label")).agg(
        F.count("*").alias("weight")
    )
    training_df = materialize(examples)
    estimator = LogisticRegression(standardization=False, **_FIT_PARAMS)
    smoothed_log_odds = (2 * F.max("label") - 1) * F.log1p(F.sum("weight"))
    _fit_and_save(training_df, estimator, smoothed_log_odds, f"{path}/regression")

    baselines = materialize(
        _with_log_odds(training_df.select(FEATURES).distinct(), path)
    )
    expected = _sigmoid(F.col("log_odds"))
    effect = F.sum(label - expected) / (
        F.sum(expected * (1 - expected)) + AGENT_PRIOR_FAILURES
    )
    agent_effects = (
        features_df.join(baselines, FEATURES)
        .groupBy("agent_id")
        .agg(effect.alias("agent_effect"))
    )
    agent_effects.write.parquet(f"{path}/agents")


def score_failures(calls: DataFrame, path: str) -> DataFrame:
    """Add `failure_probability` to each call using the saved model."""
    reader = calls.sparkSession.read.schema("agent_id string, agent_effect double")
    probability = _sigmoid(F.col("log_odds") + zero_if_null("agent_effect"))
    return (
        _with_log_odds(with_features(calls), path)
        .join(reader.parquet(f"{path}/agents"), "agent_id", "left")
        .select(*calls.columns, probability.alias("failure_probability"))
    )


def evaluate_failure_model(predictions: DataFrame) -> DataFrame:
    """Return one row with `scored_calls` and `auc`, the area under the ROC curve.

    Scores are rounded to four decimals, so the ranking runs over at most 10,001 rows.
    """
    score_bins = predictions.groupBy(
        F.round("failure_probability", 4).alias("score")
    ).agg(
        F.count_if(is_failure()).alias("failures"),
        F.count_if(is_success()).alias("successes"),
    )
    successes_below = (
        F.sum("successes").over(Window.orderBy("score")) - F.col("successes") / 2
    )
    failures = F.sum("failures")
    successes = F.sum("successes")
    return score_bins.withColumn("wins", F.col("failures") * successes_below).agg(
        zero_if_null(failures + successes).alias("scored_calls"),
        F.try_divide(F.sum("wins"), failures.cast("double") * successes).alias("auc"),
    )


def train_latency_model(calls: DataFrame, path: str) -> None:
    """Fit a regression of log latency on successful calls and save it to a new path.

    Labels use the median latency of each feature combination, which is robust to outliers.
    """
    median = F.percentile_approx(_clamp("latency_ms", MAX_LATENCY_MS), 0.5, 1000)
    by_features = with_features(calls).groupBy(*FEATURES)
    examples = by_features.agg(
        F.log1p(median).alias("label"), F.count("*").alias("weight")
    )
    _fit_and_save(
        materialize(examples), LinearRegression(**_FIT_PARAMS), F.max("label"), path
    )


def score_latency(calls: DataFrame, path: str) -> DataFrame:
    """Add `predicted_ms` to each call using the saved model."""
    predictions = _with_output(
        with_features(calls), path, "log_latency", F.col("prediction")
    )
    predicted_ms = _clamp(F.expm1("log_latency"), MAX_LATENCY_MS)
    return predictions.select(*calls.columns, predicted_ms.alias("predicted_ms"))


def evaluate_latency_model(predictions: DataFrame) -> DataFrame:
    """Return one row with `scored_calls` and the approximate `median_error_ms`."""
    median_error = F.percentile_approx(
        F.abs(F.col("latency_ms") - F.col("predicted_ms")), 0.5
    )
    return predictions.agg(
        F.count("*").alias("scored_calls"), median_error.alias("median_error_ms")
    )
