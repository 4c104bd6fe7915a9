"""A bag-of-tokens classifier shared by all prediction jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, concat, isnotnull, lit

from scanlake.functions.text import ColumnOrName, cast_to_string

NUM_FEATURES = 1 << 15

_MAX_ITERATIONS = 20


def make_feature_token(feature_name: str, value: ColumnOrName) -> Column:
    """Build the ``feature_name=value`` token for an attribute; missing values get their own token."""
    return concat(lit(f"{feature_name}="), cast_to_string(value))


def is_holdout_host() -> Column:
    """Flag a fixed 20% of IP addresses, held out from all training to measure accuracy."""
    return col("ip").endswith("0") | col("ip").endswith("5")


@dataclass(frozen=True)
class TokenClassifier:
    """A logistic regression model that predicts a label from a ``tokens`` array."""

    model: PipelineModel

    @classmethod
    def train(
        cls,
        examples_df: DataFrame,
        label_col: str,
        path: str,
        slots: int = NUM_FEATURES,
    ) -> TokenClassifier | None:
        """Train on the labelled rows that are not ``held_out``, and save the model to ``path``.

        Every token is hashed into one of ``slots`` features. More slots mean fewer collisions but
        a larger model; a few per distinct token are enough.

        Returns the model reloaded from ``path``, or None if there are no training rows.
        """
        train_df = examples_df.filter(isnotnull(label_col) & ~col("held_out"))
        label_str = col(label_col).cast("string")
        class_counts = dict(train_df.groupBy(label_str).count().collect())
        if not class_counts:
            return None
        labels = sorted(class_counts)
        # Equivalent to a standard normal prior, so regularization weakens as the training set grows.
        reg_param = 1 / sum(class_counts.values())
        stages = [
            HashingTF(inputCol="tokens", outputCol="features", numFeatures=slots),
            LogisticRegression(
                regParam=reg_param, standardization=False, maxIter=_MAX_ITERATIONS
            ),
            IndexToString(inputCol="prediction", outputCol="likeliest", labels=labels),
        ]
        train_df = train_df.select(
            "tokens", (array_position(lit(labels), label_str) - 1)
        )
        Pipeline(stages=stages).fit(train_df.toDF("tokens", "label")).save(path)
        return cls.load(path)

    @classmethod
    def load(cls, path: str) -> TokenClassifier:
        return cls(PipelineModel.load(path))

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Replace ``tokens`` with the predicted label, as a string."""
        return self._score(df, col("likeliest").alias(output_col))

    def probability(self, df: DataFrame, label: str, output_col: str) -> DataFrame:
        """Replace ``tokens`` with the probability of ``label``, or 0 if it was unseen in training."""
        labels = self.model.stages[-1].getLabels()
        probabilities = vector_to_array(col("probability"))
        label_probability = (
            probabilities[labels.index(label)] if label in labels else lit(0.0)
        )
        return self._score(df, label_probability.alias(output_col))

    def _score(self, df: DataFrame, output_expr: Column) -> DataFrame:
        return self.model.transform(df).select(*df.drop("tokens").columns, output_expr)
