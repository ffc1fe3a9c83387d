"""Tests that a retraction shuffles only the history of potentially affected ids."""

from forecourt.operators import sieve
from forecourt.plans import cycles
from tests.support import make_listing, make_manifest, values, write_tables


def test_filters_unaffected_ids_before_shuffle(spark, tmp_path, monkeypatch):
    rows = [
        make_listing(id, run)
        for id in range(50)
        for run in (1, 2)
        if (id, run) != (7, 2)
    ]
    runs = [make_manifest(run, hour=run) for run in (1, 2)]
    data_dir = write_tables(tmp_path, listings=rows, crawl_runs=runs)
    original_prefilter = sieve.sifted
    retained_ids = []

    def spy(history, keys):
        filtered_df = original_prefilter(history, keys)
        if keys.columns == ["id"]:
            retained_ids.extend(values(filtered_df, "id"))
        return filtered_df

    monkeypatch.setattr(sieve, "sifted", spy)
    assert values(cycles.retract_suspect_runs(spark, data_dir, runs=[2]), "id") == [7]
    assert set(retained_ids) == {7}
