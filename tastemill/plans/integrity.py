"""Review bombing detection and trust-weighted movie scores."""

from pyspark.sql import DataFrame, SparkSession

from tastemill.operators.integrity import (
    find_rating_spikes,
    compute_trust_weighted_scores,
)
from tastemill.plans import inputs
from tastemill.workspace import staged


def rating_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a movie's rating volume is far above its baseline."""
    return find_rating_spikes(inputs.ratings(spark, data_dir))


def trust_weighted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute movie scores that down-weight extreme ratings from new accounts during a spike."""
    return compute_trust_weighted_scores(staged(inputs.ratings(spark, data_dir)))
