"""Label imputation with a decision tree trained on counts of binned features rather than individual rows."""

from collections.abc import Sequence

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltrail.functions import ColumnOrName, as_column
from voltrail.models.holdout import data_split, is_training
from voltrail.settings import Settings
from voltrail.sources.workspace import materialize, stage

MISSING_LEVEL = -1_000.0


def level(value: ColumnOrName, bins_per_doubling: int = 1) -> Column:
    """Bin a numeric or boolean value on a signed logarithmic scale. Nulls get a separate bin."""
    number = as_column(value).cast("double")
    return F.coalesce(
        F.signum(number) * F.ceil(F.log2(1 + F.abs(number)) * bins_per_doubling),
        F.lit(MISSING_LEVEL),
    )


def split_by_label(
    label_col: str, classes: Sequence[str], time_col: str, settings: Settings
) -> Column:
    """Return the `data_split` column, set to 'unlabelled' for rows whose label is not in `classes`."""
    return (
        F.when(F.col(label_col).isin(*classes), data_split(time_col, settings))
        .otherwise("unlabelled")
        .alias("data_split")
    )


def with_predicted_label(
    df: DataFrame,
    label_col: str,
    classes: Sequence[str],
    output_col: str,
    max_depth: int,
) -> DataFrame:
    """Fit a decision tree on the training split and score all rows, replacing the `levels` array with `output_col`.

    Rows are counted by binned features and label in one pass, so the tree iterates over a small weighted dataset.
    The class totals at every tree split are the same as without aggregation. Predictions are null if there is no
    training data.
    """
    df = stage(df)
    class_names = F.lit(list(classes))
    class_index = (F.array_position(class_names, F.col(label_col)) - 1).cast("double")
    train_df = materialize(
        df.filter(is_training()).groupBy("levels", class_index.alias("label")).count()
    )
    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        scored = df.withColumn("prediction", F.lit(min_label))
    else:
        classifier = DecisionTreeClassifier(
            weightCol="count",
            maxDepth=max_depth,
            maxBins=128,
            seed=0,
            probabilityCol="",
            rawPredictionCol="",
        )
        features = array_to_vector(F.col("levels"))
        tree = classifier.fit(train_df.withColumn("features", features))
        scored = tree.transform(df.withColumn("features", features))
    predicted = F.get(class_names, F.col("prediction").cast("int"))
    return scored.select(*df.drop("levels").columns, predicted.alias(output_col))
