"""Fill location fixes from neighbouring snapshots, since many vehicles report no position while driving."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltrail.distributed.neighbours import with_neighbours
from voltrail.distributed.slices import COPIES, assign_slices, explode_copies
from voltrail.sources.schemas import SNAPSHOT_KEY, TIMESTAMP_COLUMN

PLACE_FIELDS = ["latitude", "longitude", "altitude", "city", "country"]


def fix() -> Column:
    """Return a snapshot's timestamp and location as a struct, or null if its latitude is null.

    Using one struct prevents fields from different fixes from being mixed.
    """
    return F.when(
        F.isnotnull("latitude"),
        F.struct(F.col(TIMESTAMP_COLUMN).alias("time"), *PLACE_FIELDS),
    )


def carry_location_fixes(status: DataFrame) -> DataFrame:
    """Forward-fill (`last_*`) and backward-fill (`next_*`) location fixes for every snapshot, including duplicates."""
    history = assign_slices(status).withColumn("fix", fix())
    neighbours = with_neighbours(
        history,
        before={"last": F.col("fix")},
        after={"next": F.col("fix")},
        keep_repeats=True,
    )
    filled_columns = [
        F.coalesce("fix", direction)[field].alias(f"{direction}_{field}")
        for direction in ("last", "next")
        for field in ("time", *PLACE_FIELDS)
    ]
    return explode_copies(
        neighbours.select(*SNAPSHOT_KEY, COPIES, *filled_columns)
    ).drop("copy_index")
