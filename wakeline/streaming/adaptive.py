"""Online learning for a forest on the live feed.

The model state is each tree's training sample, initialised from the deployed forest. When a day closes, its
vessel-days are scored first; a few of them, sampled independently per tree, then replace that tree's oldest rows. Each
day is therefore scored only against earlier data, and behaviour that has become common stops raising alerts. Sampling
is hash-based and deterministic, so all days in a batch are processed together and batch boundaries do not matter.

The threshold is updated with the trees: it is ``k`` standard deviations above the mean of all scores from the days
represented in the samples. Archive scores are included as long as any tree retains an archive row. Until the first
update, the deployed model's threshold applies.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    explode,
    expr,
    greatest,
    lit,
    map_from_arrays,
    row_number,
    sqrt,
    try_divide,
    var_pop,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from wakeline.forest.model import Forest
from wakeline.forest.scoring import score_in_shards
from wakeline.forest.training import draw_samples, train_trees
from wakeline.operators.anomalies import with_anomaly_flags
from wakeline.operators.deviation_rules import Z_SCORE_THRESHOLD
from wakeline.operators.features import feature_vectors
from wakeline.plans.layout import SCORES
from wakeline.schema import DAY_KEY, to_ddl
from wakeline.sources.publishing import append_batch_once, read_table_or_empty
from wakeline.sources.scratch import broadcast_if_small, materialise
from wakeline.sources.storage import Storage, join_path
from wakeline.streaming.running import start_foreach_batch
from wakeline.streaming.vessel_days import aggregate_closed_vessel_days

SAMPLES_DIR = "samples"
MOMENTS_DIR = "moments"
MOMENTS_SCHEMA = "learned_on date, scores bigint, mean double, variance double"
RESULT_SCHEMA = "mmsi bigint, day date, position_count bigint, score double, threshold double, is_anomaly boolean"

# Number of days of feed data it takes to replace a tree's entire sample.
RENEWAL_DAYS = 32
INITIAL_BATCH_ID = -1


class AdaptiveForest:
    """An online-learning copy of a deployed forest, stored under ``folder``. The deployed model is not modified."""

    def __init__(
        self,
        deployed: Forest,
        folder: str,
        renewal_days: int = RENEWAL_DAYS,
        k: float = Z_SCORE_THRESHOLD,
    ):
        self.deployed = deployed
        self.folder = folder
        self._k = k
        self._first_threshold = deployed.load_threshold()
        daily_sample_size = max(
            1, deployed.settings.num_samples_per_tree // renewal_days
        )
        self._daily_draw = replace(
            deployed.settings, num_samples_per_tree=daily_sample_size
        )
        self._sample_types = {
            **{
                "tree": "int",
                "draw_no": "int",
                "mmsi": "bigint",
                "day": "date",
                "learned_on": "date",
            },
            **dict.fromkeys(deployed.features, "double"),
        }

    def start_from(self, training_vectors: DataFrame) -> None:
        """Initialise the samples and score moments if they are not already stored.

        Passing the deployed forest's training data reproduces its samples.
        """
        if not self._stored_batches():
            scaled_vectors = self.deployed.scaled(training_vectors).withColumn(
                "forest", lit(self.deployed.name)
            )
            samples = draw_samples(
                scaled_vectors,
                DAY_KEY,
                lit(training_vectors.count()),
                self.deployed.settings,
            )
            self._store_samples(
                samples.withColumn("learned_on", expr("date(NULL)")), INITIAL_BATCH_ID
            )
        latest_batch_id = max(self._stored_batches())
        if not Storage(self.deployed.spark).exists(
            join_path(self.folder, MOMENTS_DIR, f"batch={latest_batch_id}")
        ):
            archive_scores = self.deployed.score(training_vectors, DAY_KEY).selectExpr(
                "date(NULL) AS learned_on", "score"
            )
            feed_scores = self.read_scores().selectExpr("day AS learned_on", "score")
            self._store_moments(
                _compute_moments(archive_scores.union(feed_scores)),
                self.current_samples(),
                latest_batch_id,
            )

    def start(
        self, feed: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        return [
            start_foreach_batch(
                aggregate_closed_vessel_days(feed), self.learn, self.folder, interval
            )
        ]

    def learn(self, closed_days: DataFrame, batch_id: int) -> None:
        """Score each closed vessel-day with the forest as of the previous day, then store the updated samples."""
        features = self.deployed.features
        settings = self.deployed.settings
        vessel_days = closed_days.withColumn("reports", col("position_count"))
        scaled_vectors = self.deployed.scaled(
            feature_vectors(vessel_days, [*DAY_KEY, "reports"], features)
        )
        batch_vectors = materialise(
            scaled_vectors.withColumn("forest", expr("string(day)"))
        )
        counts_by_day = dict(batch_vectors.groupBy("forest").count().collect())
        if not counts_by_day:
            return
        days = lit(list(counts_by_day))
        day_row_count = map_from_arrays(days, lit(list(counts_by_day.values())))[
            col("forest")
        ]
        new_samples = draw_samples(
            batch_vectors, DAY_KEY, day_row_count, self._daily_draw
        ).withColumn("learned_on", col("day"))
        candidates = materialise(
            self._samples_before(batch_id).unionByName(
                new_samples.select(*self._sample_types)
            )
        )

        prior_samples = candidates.withColumn("forest", explode(days)).filter(
            "learned_on IS NULL OR learned_on < date(forest)"
        )
        samples = materialise(self._newest(prior_samples))
        scores = materialise(
            score_in_shards(
                batch_vectors,
                DAY_KEY,
                features,
                train_trees(samples, features, settings),
            )
        )
        moments = self._moments_before(batch_id).unionByName(
            _compute_moments(scores.withColumn("learned_on", col("day")))
        )
        scores_with_threshold = scores.join(
            broadcast_if_small(self._thresholds(samples, moments)), "forest"
        )
        scores_with_threshold = scores_with_threshold.selectExpr(
            *DAY_KEY, "reports AS position_count", "score", "threshold"
        )
        results = with_anomaly_flags(scores_with_threshold, col("threshold"))
        append_batch_once(results, join_path(self.folder, SCORES), batch_id)
        retained_samples = self._newest(candidates.withColumn("forest", lit("next")))
        # The samples act as the batch's commit marker, so write them last.
        self._store_moments(moments, retained_samples, batch_id)
        self._store_samples(retained_samples, batch_id)

    def read_scores(self) -> DataFrame:
        return read_table_or_empty(
            self.deployed.spark, join_path(self.folder, SCORES), RESULT_SCHEMA
        )

    def current_samples(self) -> DataFrame:
        """Return each tree's sample as of the latest committed batch. ``learned_on`` is null for archive rows."""
        return self._samples_before(max(self._stored_batches()) + 1)

    def save_current(self, model_folder: str) -> Forest:
        """Save a snapshot of the current forest for batch scoring or serving."""
        forest = replace(self.deployed, folder=model_folder)
        samples = self.current_samples().withColumn("forest", lit(forest.name))
        forest.save(train_trees(samples, forest.features, forest.settings))
        moments = self._moments_before(max(self._stored_batches()) + 1)
        forest.save_threshold(self._thresholds(samples, moments).first().threshold)
        return forest

    def _thresholds(self, samples: DataFrame, moments: DataFrame) -> DataFrame:
        """Compute each forest's threshold from the pooled score moments of the days represented in its samples."""
        sample_days = samples.select(
            "forest", col("learned_on").alias("remembered")
        ).distinct()
        daily_moments = sample_days.join(
            moments, expr("remembered <=> learned_on"), "left"
        )
        # Shift by the minimum mean so that identical scores pool without rounding error and are not flagged.
        daily_moments = daily_moments.withColumn(
            "excess", col("mean") - F.min("mean").over(Window.partitionBy("forest"))
        )
        count = F.sum("scores")
        shifted_sum = expr("sum(scores * excess)")
        sum_of_squares = (
            expr("sum(scores * (variance + excess * excess))")
            - shifted_sum * shifted_sum / count
        )
        updated_threshold = (
            F.min("mean")
            + shifted_sum / count
            + self._k * sqrt(try_divide(sum_of_squares, count - 1))
        )
        threshold = when(F.count("remembered") > 0, updated_threshold).otherwise(
            self._first_threshold
        )
        return daily_moments.groupBy("forest").agg(threshold.alias("threshold"))

    def _newest(self, candidates: DataFrame) -> DataFrame:
        tree_window = Window.partitionBy("forest", "tree")
        recency_rank = row_number().over(
            tree_window.orderBy(desc("learned_on"), desc("day"), "draw_no")
        )
        return (
            candidates.withColumn("recency", recency_rank)
            .filter(f"recency <= {self.deployed.settings.num_samples_per_tree}")
            .withColumn(
                "draw_no",
                row_number().over(tree_window.orderBy("learned_on", "draw_no")),
            )
        )

    def _stored_batches(self) -> list[int]:
        partition_names = Storage(self.deployed.spark).names(
            join_path(self.folder, SAMPLES_DIR)
        )
        return [int(name.removeprefix("batch=")) for name in partition_names]

    def _samples_before(self, batch_id: int) -> DataFrame:
        return self._state_before(batch_id, SAMPLES_DIR, to_ddl(self._sample_types))

    def _moments_before(self, batch_id: int) -> DataFrame:
        return self._state_before(batch_id, MOMENTS_DIR, MOMENTS_SCHEMA)

    def _state_before(self, batch_id: int, state_dir: str, schema: str) -> DataFrame:
        previous_batch_id = max(
            stored_id for stored_id in self._stored_batches() if stored_id < batch_id
        )
        return read_table_or_empty(
            self.deployed.spark,
            join_path(self.folder, state_dir, f"batch={previous_batch_id}"),
            schema,
        )

    def _store_moments(
        self, moments: DataFrame, samples: DataFrame, batch_id: int
    ) -> None:
        sample_days = samples.select(col("learned_on").alias("remembered")).distinct()
        retained_moments = moments.join(
            sample_days, expr("remembered <=> learned_on"), "semi"
        )
        append_batch_once(
            retained_moments, join_path(self.folder, MOMENTS_DIR), batch_id
        )

    def _store_samples(self, samples: DataFrame, batch_id: int) -> None:
        append_batch_once(
            samples.select(*self._sample_types),
            join_path(self.folder, SAMPLES_DIR),
            batch_id,
        )


def _compute_moments(scores: DataFrame) -> DataFrame:
    """Compute the score count, mean and variance per ``learned_on``, which is null for the archive."""
    return scores.groupBy("learned_on").agg(
        F.count("score").alias("scores"),
        greatest(avg("score"), F.min("score")).alias("mean"),
        var_pop("score").alias("variance"),
    )
