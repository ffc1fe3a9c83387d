"""Tests that loads and corrections minimize shuffle volume and output size."""

import pyarrow.parquet as pq

from forecourt.operators import gate
from forecourt.operators.folding import fold_runs
from forecourt.plans import loading
from forecourt.sources.scratch import Scratch
from tests.support import make_df, make_listing, make_manifest, values, write_tables


def get_compression_codecs(paths):
    footers = (pq.read_metadata(path) for path in paths)
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def test_conflict_detection_joins_only_rows_of_candidate_ids(spark, monkeypatch):
    rows = [*(make_listing(id, 1) for id in range(200)), make_listing(7, 1, price=1)]
    original_join_back = gate.join_back
    join_input_counts = []

    def spy(df, *args):
        join_input_counts.append(df.count())
        return original_join_back(df, *args)

    monkeypatch.setattr(gate, "join_back", spy)
    with Scratch(spark) as scratch:
        folded_df = scratch.table(fold_runs(make_df(spark, "listings", rows)))
        assert set(values(gate.find_history_conflicts(folded_df, scratch), "id")) == {7}
        assert get_compression_codecs(folded_df.inputFiles()) == {"ZSTD"}
    assert join_input_counts[0] == 2


def test_state_and_history_use_zstd_compression(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, listings=[make_listing(1, 1)], crawl_runs=[make_manifest(1)]
    )
    state_df = loading.load_snapshots(spark, data_dir, state_dir=f"{tmp_path}/state")
    assert (
        get_compression_codecs(state_df.inputFiles())
        == get_compression_codecs(tmp_path.glob("state/history/*/part-*"))
        == {"ZSTD"}
    )
