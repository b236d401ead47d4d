"""Ridge regression that predicts a comment's score from its words, subreddit and year.

Weights are stored in a DataFrame with one row per feature, so there are no hash collisions and no
single process holds the full model. The normal equations are solved by preconditioned conjugate
gradients. Comments stay in their blocks; each iteration only shuffles one value per feature to and
from each block.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlex.functions.numbers import is_finite, signed_log
from forumlex.models.blocks import CommentBlocks
from forumlex.sources.scratch import materialize, with_row_ids

# L2 regularization strength: the weight of a word seen in this many comments is halved, and more
# frequent words are shrunk less.
PRIOR_COMMENTS = 50

# Stop early when an iteration's loss reduction is at most this fraction of the total so far.
_MIN_LOSS_IMPROVEMENT = 0.002


def with_log_score(comments: DataFrame) -> DataFrame:
    """Filter to comments with a finite score and add its signed logarithm as ``log_score``."""
    return comments.filter(is_finite("score")).withColumn(
        "log_score", signed_log("score")
    )


@dataclass(frozen=True)
class ScoreModel:
    """The ``mean`` log score and a ``weight`` per ``feature``; all 0 without a training signal."""

    mean: float
    weights: DataFrame

    @classmethod
    def fit(cls, comments: DataFrame, iterations: int = 20) -> "ScoreModel":
        """Fit the model on kept comments, using ``log_score`` as the target."""
        blocks = CommentBlocks.of(comments, _features(), "log_score")
        mean = blocks.comments.agg(F.avg("log_score")).first()[0] or 0.0
        totals = blocks.totals(
            uses=F.lit(1), residual=F.col("log_score") - mean
        ).selectExpr("word AS feature", f"uses + {PRIOR_COMMENTS} AS scale", "residual")
        initial_columns = {
            "weight": F.lit(0.0),
            "direction": F.col("residual") / F.col("scale"),
        }
        state = materialize(totals.withColumns(initial_columns), "weights")
        total_improvement = 0.0
        with blocks.held() as cached_blocks:
            for _ in range(iterations):
                state, improvement = _update_weights(state, cached_blocks)
                total_improvement += improvement
                if improvement <= _MIN_LOSS_IMPROVEMENT * total_improvement:
                    break
        return cls(mean, state.select("feature", "weight"))

    def predict(self, comments: DataFrame) -> DataFrame:
        """Add a ``predicted_log_score`` column."""
        with_ids = with_row_ids(comments, "_row")
        blocks = CommentBlocks.of(with_ids, _features(), "_row")
        # Use fixed-point weights (units of 1e-9) so the result is independent of summation order.
        scaled = self.weights.selectExpr(
            "feature AS word", "double(bigint(weight * 1e9)) AS part"
        )
        sums = blocks.sums(scaled).selectExpr("_row", "part / 1e9 AS _sum")
        prediction = self.mean + F.coalesce("_sum", F.lit(0.0))
        joined = with_ids.join(sums, "_row", "left").withColumn(
            "predicted_log_score", prediction
        )
        return joined.drop("_row", "_sum")


def _update_weights(state: DataFrame, blocks: CommentBlocks) -> tuple[DataFrame, float]:
    """Run one conjugate gradient step and return the new state and the loss reduction."""
    directions = state.selectExpr("feature AS word", "direction")
    gram_product = blocks.echoes(directions, lambda deltas, _: deltas).toDF(
        "feature", "echo"
    )
    response = F.col("echo") + PRIOR_COMMENTS * F.col("direction")
    joined = state.join(gram_product, "feature").select(
        *state.columns, response.alias("response")
    )
    materialized = materialize(joined, "weights")
    products = ("residual * residual", "residual * response", "response * response")
    sums = [
        *(f"sum({product} / scale)" for product in products),
        "sum(direction * response)",
    ]
    residual_sq, cross_term, response_sq, curvature = materialized.selectExpr(
        *sums
    ).first()
    if not curvature:
        return state, 0.0
    step_size = residual_sq / curvature
    new_residual_sq = (
        residual_sq - 2 * step_size * cross_term + step_size**2 * response_sq
    )
    residual = F.col("residual") - step_size * F.col("response")
    updates = {
        "weight": F.col("weight") + step_size * F.col("direction"),
        "residual": residual,
        "direction": residual / F.col("scale")
        + new_residual_sq / residual_sq * F.col("direction"),
    }
    return materialized.withColumns(updates).drop("response"), step_size * residual_sq


def _features() -> Column:
    """Return a comment's distinct words plus ``name=value`` features that no word collides with."""
    metadata = {
        "subreddit": F.col("subreddit"),
        "year": F.col("year"),
        "length": F.floor(F.log2(F.size("tokens"))),
    }
    encoded = [
        F.concat(F.lit(f"{name}="), expr.cast("string"))
        for name, expr in metadata.items()
    ]
    return F.concat(F.array_distinct("tokens"), F.array(*encoded))
