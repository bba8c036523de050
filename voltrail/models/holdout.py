"""Time-based train/test split, so that every model is evaluated on rows newer than its training data."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from voltrail.settings import Settings

TRAIN = "train"
TEST = "test"


def data_split(time_col: str, settings: Settings) -> Column:
    """Return 'train' for rows before the start of the holdout period, and 'test' otherwise."""
    return F.when(F.col(time_col) < F.lit(settings.holdout_start), TRAIN).otherwise(
        TEST
    )


def is_training() -> Column:
    """Return whether a row belongs to the training split."""
    return F.col("data_split") == TRAIN
