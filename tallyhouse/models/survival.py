"""A logistic regression pipeline for passenger survival that can be saved and applied to new manifests."""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import FeatureHasher, SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.models.training import fit_linear_model, clip_probability, role
from tallyhouse.operators.quantiles import median_per_key
from tallyhouse.passengers.prepare import AGE_EDGES, FARE_EDGES

# Clipping range for each numeric input, so that a data entry error cannot dominate the model.
_RANGES = {
    "pclass": (1, 3),
    "age": (AGE_EDGES[0], AGE_EDGES[-1]),
    "sibsp": (0, 10),
    "parch": (0, 10),
    "fare": (FARE_EDGES[0], FARE_EDGES[-1]),
}

_FEATURES = {
    "female": "sex <=> 'female'",
    "sex_unknown": "NOT coalesce(sex IN ('female', 'male'), false)",
    "second_class": "pclass = 2",
    "third_class": "pclass = 3",
    "female_in_third": "sex <=> 'female' AND pclass = 3",
    "years": "age",
    "young_child": "age <= 12",
    "child": "age <= 18",
    "senior": "age > 60",
    "relatives": "sibsp + parch",
    "alone": "sibsp + parch = 0",
    "large_family": "sibsp + parch >= 4",
    "log_fare": "log1p(fare)",
}
_PORT_BUCKETS = 32


def assign_train_test_split(manifest: DataFrame) -> DataFrame:
    """Mark each passenger as train or test, or as unlabelled if the outcome is not known."""
    split = F.when(F.col("survived").isin(0, 1), role("passenger_id"))
    return manifest.withColumn("role", split.otherwise("unlabelled"))


def _fit_imputer(passengers: DataFrame) -> SQLTransformer:
    """Fit a stage that imputes numeric inputs with their medians, clips them, and normalises sex and embarked.

    The medians are embedded as SQL literals, so they are saved with the stage.
    """
    finite_values = passengers.unpivot([], list(_RANGES), "input", "value").filter(
        "abs(value) < double('inf')"
    )
    medians = dict(median_per_key(finite_values, "value", ["input"]).collect())
    impute_exprs = [
        f"least(greatest(coalesce(nanvl({name}, NULL), {medians.get(name, low)}D), {low}), {high}) AS {name}"
        for name, (low, high) in _RANGES.items()
    ]
    return SQLTransformer(statement=f"""
            SELECT * EXCEPT (sex, embarked, {", ".join(_RANGES)}), {", ".join(impute_exprs)},
                   lower(regexp_extract(sex, '[A-Za-z]+', 0)) AS sex, upper(trim(embarked)) AS embarked
            FROM __THIS__""")


def fit_survival_model(passengers: DataFrame) -> PipelineModel:
    """Fit the imputer and logistic regression on labelled passengers."""
    features_sql = ", ".join(
        f"double({expression}) AS {name}" for name, expression in _FEATURES.items()
    )
    feature_stages = [
        _fit_imputer(passengers),
        SQLTransformer(statement=f"SELECT *, {features_sql} FROM __THIS__"),
        # Feature hashing needs no vocabulary, so rows with unseen ports are kept and the vector size is fixed.
        FeatureHasher(
            inputCols=["embarked"], outputCol="port", numFeatures=_PORT_BUCKETS
        ),
        VectorAssembler(inputCols=[*_FEATURES, "port"], outputCol="features"),
    ]
    examples = PipelineModel(feature_stages).transform(passengers)
    return PipelineModel(
        [*feature_stages, fit_linear_model(examples, "survived", "binomial")]
    )


def score_passengers(
    model: PipelineModel, manifest: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Return passenger_id, `passthrough_cols` and the survival probability for every passenger."""
    probability = clip_probability("prediction").alias("probability")
    return model.transform(manifest).select(
        "passenger_id", *passthrough_cols, probability
    )
