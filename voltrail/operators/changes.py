"""Detect changes to published trips and sessions caused by new, late-arriving or enriched snapshots."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltrail.sources.schemas import VEHICLE_ID_COLUMN

COMPARED_COLUMNS = ["trip_id", "end_time", "distance_km", "segment_count"]
PLACE_KEY = [VEHICLE_ID_COLUMN, "place_type", "item_id"]
PLACE_COLUMNS = ["city", "country", "altitude"]


def diff_trips(old_trips: DataFrame, new_trips: DataFrame) -> DataFrame:
    """Return the trips to 'insert', 'delete' or 'update', joining on vehicle and start time as IDs are not stable."""
    join_keys = [VEHICLE_ID_COLUMN, "start_time"]
    change_type = (
        F.when(F.isnull("old"), "insert")
        .when(F.isnull("new"), "delete")
        .otherwise("update")
    )
    diff_df = _diff_rows(old_trips, new_trips, join_keys, COMPARED_COLUMNS)
    return diff_df.select(
        *join_keys,
        change_type.alias("change_type"),
        *_old_and_new_columns(COMPARED_COLUMNS),
    )


def extract_places(trips: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return one place row for each trip endpoint, segment endpoint, charging stop and session."""

    def build_place(
        place_type: str, item: Column, id_field: str, side: str = ""
    ) -> Column:
        fields = {
            name: item[f"{side}_{name}" if side else name] for name in PLACE_COLUMNS
        }
        fields |= {} if side else {"altitude": F.lit(None).cast("double")}
        key_fields = F.lit(place_type).alias("place_type"), item[id_field].alias(
            "item_id"
        )
        return F.struct(
            *key_fields, *(value.alias(name) for name, value in fields.items())
        )

    def build_endpoints(kind: str, item: Column) -> Column:
        return F.array(
            *(
                build_place(f"{kind}_{side}", item, f"{kind}_id", side)
                for side in ("start", "end")
            )
        )

    trip_places = F.concat(
        build_endpoints("trip", F.struct(*trips.columns)),
        F.flatten(
            F.transform("segments", lambda segment: build_endpoints("segment", segment))
        ),
        F.transform(
            F.coalesce("charge_sessions", F.array()),
            lambda stop: build_place("trip_charge", stop, "session_id"),
        ),
    )
    session_places = sessions.select(
        VEHICLE_ID_COLUMN,
        build_place("session", F.struct(*sessions.columns), "session_id").alias(
            "place"
        ),
    )
    return trips.select(VEHICLE_ID_COLUMN, F.inline(trip_places)).union(
        session_places.select(VEHICLE_ID_COLUMN, "place.*")
    )


def diff_places(old_places: DataFrame, new_places: DataFrame) -> DataFrame:
    """Return the `extract_places` rows whose city, country or altitude changed, including from null to a value."""
    diff_df = _diff_rows(old_places, new_places, PLACE_KEY, PLACE_COLUMNS)
    return diff_df.select(*PLACE_KEY, *_old_and_new_columns(PLACE_COLUMNS))


def _diff_rows(
    old_df: DataFrame,
    new_df: DataFrame,
    join_keys: list[str],
    compared_columns: list[str],
) -> DataFrame:
    old = old_df.select(*join_keys, F.struct(*compared_columns).alias("old"))
    new = new_df.select(*join_keys, F.struct(*compared_columns).alias("new"))
    return old.join(new, join_keys, "full").filter(
        ~F.col("old").eqNullSafe(F.col("new"))
    )


def _old_and_new_columns(compared_columns: list[str]) -> list[Column]:
    return [
        F.col(side)[name].alias(f"{side}_{name}")
        for name in compared_columns
        for side in ("old", "new")
    ]
