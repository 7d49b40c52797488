"""Usage profiles: agents clustered by failure rate, tool usage and token usage."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callmeter.functions.measures import is_failure

FEATURES = ("failure_share", "tool_share", "log_input", "log_output")
NUM_PROFILES = 5

# Round features to this many decimals so that scaling does not amplify floating-point noise.
_DECIMALS = 9


def _mean_log(token_col: str) -> Column:
    return F.avg(F.log1p(F.greatest(token_col, F.lit(0))))


def compute_agent_features(events: DataFrame) -> DataFrame:
    """Return one row per agent with the four clustering features."""
    return events.groupBy("agent_id").agg(
        (F.count_if(is_failure()) / F.count("*")).alias("failure_share"),
        (F.count("tool") / F.count("*")).alias("tool_share"),
        _mean_log("input_tokens").alias("log_input"),
        _mean_log("output_tokens").alias("log_output"),
    )


def _scale_features(scales: list[float]) -> list[Column]:
    return [F.round(name, _DECIMALS) * scale for name, scale in zip(FEATURES, scales)]


def train_profiles(
    agents: DataFrame, n_profiles: int = NUM_PROFILES, seed: int = 0
) -> DataFrame:
    """Fit k-means on the agent features and return the model as one row of `scales` and `centres`.

    Each feature is scaled to unit variance; a constant feature gets a scale of 0.
    """
    stddevs = (F.stddev_pop(F.round(name, _DECIMALS)) for name in FEATURES)
    scales = [1 / stddev if stddev else 0.0 for stddev in agents.agg(*stddevs).first()]
    scaled_df = agents.select(F.array(_scale_features(scales)).alias("position"))
    # Spark's k-means fails unless its initialisation finds k distinct points.
    n_clusters = scaled_df.distinct().limit(n_profiles).count()
    centres = [[0.0] * len(FEATURES)]
    if n_clusters > 1:
        training_df = scaled_df.select(array_to_vector("position").alias("features"))
        model = KMeans(k=n_clusters, initSteps=n_clusters, seed=seed, tol=1e-2).fit(
            training_df
        )
        centres = sorted(centre.tolist() for centre in model.clusterCenters())
    single_row_df = agents.sparkSession.range(1, numPartitions=1)
    return single_row_df.select(
        F.lit(scales).alias("scales"), F.lit(centres).alias("centres")
    )


def assign_profiles(agents: DataFrame, model: DataFrame) -> DataFrame:
    """Add the `cluster_id` of the nearest centre to each agent, even if unseen in training."""
    scales, centres = model.select("scales", "centres").first()
    scaled_features = _scale_features(scales)
    distances = F.array(
        [
            sum((x - c) ** 2 for x, c in zip(scaled_features, centre))
            for centre in centres
        ]
    )
    nearest_idx = F.array_position(distances, F.array_min(distances)) - 1
    return agents.withColumn("cluster_id", nearest_idx.cast("int"))
