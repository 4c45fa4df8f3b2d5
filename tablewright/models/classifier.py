"""A fitted classifier together with its feature encoder and decision threshold."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tablewright.functions.sql import with_pushdown_barrier
from tablewright.models.candidates import LINEAR, Candidate
from tablewright.models.ensembles import TreeModel
from tablewright.models.features import VALUES, FeatureEncoder
from tablewright.models.linear import LinearModel
from tablewright.runtime import run_concurrently
from tablewright.sources.files import read_json, write_json

Model = LinearModel | TreeModel

DEFAULT_THRESHOLD = 0.5


def decide(scored_df: DataFrame, threshold: float) -> DataFrame:
    """Add ``p0``, ``threshold`` and ``predict`` to scored rows. ``predict`` is 1 where ``p1 >= threshold``."""
    return scored_df.withColumns(
        {
            "predict": (scored_df.p1 >= threshold).cast("int"),
            "p0": 1 - scored_df.p1,
            "threshold": lit(float(threshold)),
        }
    )


@dataclass(frozen=True)
class Classifier:
    """Encodes and scores raw input rows."""

    candidate: Candidate
    encoder: FeatureEncoder
    model: Model
    threshold: float = DEFAULT_THRESHOLD

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``p1``, the probability of label 1. Rows with missing values or unseen categories are also scored."""
        probability = self.model.probability(df.sparkSession, VALUES)
        return (
            self.encoder.encode(df)
            .withColumn("p1", with_pushdown_barrier(probability))
            .drop(VALUES)
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``p1``, ``p0``, ``threshold`` and the predicted label ``predict``."""
        return decide(self.score(df), self.threshold)

    def importances(self) -> dict[str, float]:
        """Return feature importances: standardised coefficients for linear models, split gain for tree models."""
        return dict(zip(self.encoder.features, self.model.importances()))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model with its encoder and threshold."""
        run_concurrently(
            spark,
            lambda: self.model.save(spark, folder),
            lambda: self.encoder.save(f"{folder}/encoder"),
        )
        metadata = {"candidate": asdict(self.candidate), "threshold": self.threshold}
        write_json(spark, f"{folder}/classifier.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Classifier:
        """Load a classifier written by `save`."""
        metadata = read_json(spark, f"{folder}/classifier.json")
        candidate = Candidate(**metadata["candidate"])
        encoder = FeatureEncoder.load(spark, f"{folder}/encoder")
        model = (LinearModel if candidate.family == LINEAR else TreeModel).load(
            spark, folder
        )
        return cls(candidate, encoder, model, metadata["threshold"])
