"""Random forest classifiers with built-in imputation and feature scaling."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, get, lit, pmod, when, xxhash64

from ledgerloom.models.layout import repartition_deterministically
from ledgerloom.operators.scaling import Standardizer
from ledgerloom.session import run_concurrently, create_small_dataframe
from ledgerloom.sources.storage import join_path, exists

NUM_TREES = 100
MAX_DEPTH = 10
SEED = 42
# A tree of depth 10 has at most 1,024 leaves, so this allows roughly 10,000 labelled rows per leaf.
MAX_TRAINING_ROWS = 10_000_000

_SCALED_PREFIX = "_scaled_"


def with_split(
    df: DataFrame, key_col: str, test_fraction: float, seed: int = SEED
) -> DataFrame:
    """Add a ``split`` column ('train' or 'test') based on a hash of the unique ``key_col``.

    Unlike ``randomSplit``, this does not depend on row order, partitioning or task retries.
    """
    normalized_hash = pmod(xxhash64(lit(seed), key_col), 2**31) / 2**31
    return df.withColumn(
        "split", when(normalized_hash < test_fraction, "test").otherwise("train")
    )


@dataclass(frozen=True)
class TrainingSet:
    """Deterministically partitioned training rows and their feature statistics, reusable across forests."""

    rows: DataFrame
    features: Sequence[str]
    scaler: Standardizer

    @classmethod
    def of(
        cls,
        train_df: DataFrame,
        key_col: str,
        features: Sequence[str],
        max_rows: int = MAX_TRAINING_ROWS,
    ) -> "TrainingSet":
        """Fit the scaler on all rows, then sample up to about ``max_rows`` by hashing the unique ``key_col``."""
        n_rows, scaler = run_concurrently(
            train_df.sparkSession,
            train_df.count,
            lambda: Standardizer.fit(train_df, features),
        )
        if not n_rows:
            raise ValueError("There are no training rows to learn from.")
        sampled_df = train_df.where(pmod(xxhash64(key_col), lit(n_rows)) < max_rows)
        return cls(
            repartition_deterministically(sampled_df, key_col, min(n_rows, max_rows)),
            features,
            scaler,
        )


@dataclass(frozen=True)
class Forest:
    """A ``PipelineModel`` of built-in stages: imputation and scaling, vector assembly, and classification.

    The training statistics are embedded as literals in the first stage, so a saved model is self-contained and
    any Spark application can load it.
    """

    model: PipelineModel

    @classmethod
    def fit(
        cls,
        train: TrainingSet,
        label_col: str,
        classes: Sequence[int] | Sequence[str],
        *,
        balanced: bool = False,
        bins: int = 32,
    ) -> "Forest":
        """Train a forest to predict ``label_col``, whose values must be in ``classes``.

        With ``balanced``, every class has the same total weight. Features are discretized into ``bins`` quantile bins.
        """
        class_index = array_position(lit(list(classes)), col(label_col)).cast("int") - 1
        weight = lit(1.0)
        if balanced:
            class_counts = dict(train.rows.groupBy(label_col).count().collect())
            total = sum(class_counts.values())
            weight = get(
                lit(
                    [
                        total / (len(class_counts) * class_counts.get(name, total))
                        for name in classes
                    ]
                ),
                class_index,
            )

        # The z-score of the mean is 0, so filling nulls with 0 after scaling imputes the training mean.
        scaled_exprs = ", ".join(
            f"coalesce({train.scaler.sql(name)}, 0D) AS {_SCALED_PREFIX}{name}"
            for name in train.features
        )
        preprocessing_stages = [
            SQLTransformer(statement=f"SELECT *, {scaled_exprs} FROM __THIS__"),
            VectorAssembler(
                inputCols=[_SCALED_PREFIX + name for name in train.features],
                outputCol="_features",
            ),
        ]
        prepared_df = (
            PipelineModel(preprocessing_stages)
            .transform(train.rows)
            .select(
                "_features",
                class_index.alias(
                    "_class",
                    metadata={"ml_attr": {"type": "nominal", "num_vals": len(classes)}},
                ),
                weight.alias("_weight"),
            )
        )
        classifier = RandomForestClassifier(
            numTrees=NUM_TREES,
            maxDepth=MAX_DEPTH,
            maxBins=bins,
            seed=SEED,
            # Cache node ids to avoid sending trees to executors at every level. Depth 10 needs no checkpointing.
            cacheNodeIds=True,
            checkpointInterval=-1,
            featuresCol="_features",
            labelCol="_class",
            weightCol="_weight",
            rawPredictionCol="",
            predictionCol="",
            probabilityCol="_probabilities",
        )
        return cls(PipelineModel([*preprocessing_stages, classifier.fit(prepared_df)]))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Forest":
        """Load a model written by :meth:`save`."""
        if not exists(spark, join_path(path, "stages")):
            raise FileNotFoundError(
                f"No model is saved at {path}. Run the training job first."
            )
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save the model with its feature order, imputation and scaling, overwriting any existing model."""
        self.model.write().overwrite().save(path)

    def with_probabilities(
        self, df: DataFrame, output_col: str = "probabilities"
    ) -> DataFrame:
        """Add an array of probabilities in class order. Classes unseen in training have probability 0."""
        return self.model.transform(df).select(
            *df.columns, vector_to_array("_probabilities").alias(output_col)
        )

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return the features ranked by importance (normalized mean decrease in Gini impurity)."""
        _, assembler, classifier = self.model.stages
        names = [
            column.removeprefix(_SCALED_PREFIX) for column in assembler.getInputCols()
        ]
        feature_importances = zip(
            names, classifier.featureImportances.toArray().tolist(), strict=True
        )
        ranked = sorted(feature_importances, key=lambda item: (-item[1], item[0]))
        rows = [
            (name, importance, rank)
            for rank, (name, importance) in enumerate(ranked, 1)
        ]
        return create_small_dataframe(
            spark, "feature string, importance double, rank int", rows
        ).coalesce(1)
