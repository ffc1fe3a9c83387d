"""Tests that CSV snapshot rows are read without being shuffled."""

import pandas as pd

from forecourt.schemas import LISTING_COLUMNS
from forecourt.sources.csv_snapshots import read_csv_snapshots
from tests.support import make_listing, values
from tests.test_physical_plans import get_explain_output


def test_latest_export_per_hour_is_selected_with_broadcast_join(spark, tmp_path):
    pd.DataFrame([make_listing(1), make_listing(2)])[LISTING_COLUMNS].to_csv(
        tmp_path / "cars_2025032512.csv"
    )
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = read_csv_snapshots(session, str(tmp_path))
    assert "BroadcastHashJoin" in get_explain_output(
        df
    ) and "SortMergeJoin" not in get_explain_output(df)
    assert values(df, "id") == [1, 2]
