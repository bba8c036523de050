import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import sort_rows, documents
from voltrail.llm import frames


@pytest.mark.parametrize(
    ("most_keys", "join"), [(4, "BroadcastHashJoin"), (3, "SortMergeJoin")]
)
def test_filter_by_keys_returns_same_rows_with_broadcast_or_sort_merge_join(
    spark, set_conf, monkeypatch, capsys, most_keys, join
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(frames, "MAX_BROADCAST_KEYS", most_keys)
    rows = [(1, "a"), (1, "a"), (2, "b"), (None, "c")]
    keys_df = spark.createDataFrame([(1,), (1,), (3,), (None,)], "doc_id long")

    for keep_matches, expected in ((True, rows[:2]), (False, rows[2:])):
        filtered_df = frames.filter_by_keys(
            documents(spark, rows), keys_df, {"doc_id": F.col("doc_id")}, keep_matches
        )
        filtered_df.explain()
        assert join in capsys.readouterr().out
        assert sort_rows(filtered_df) == sort_rows(expected)
