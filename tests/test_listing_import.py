"""Tests that an initial listing import writes rows without a shuffle."""

import json

from forecourt.plans import transfer
from forecourt.sources import tables
from tests.support import make_arrow_table, assert_same_rows, make_listing


def test_initial_import_uses_small_tasks_without_shuffle(spark, tmp_path, monkeypatch):
    rows = make_arrow_table(
        "listings", (make_listing(n // 2, n % 3) for n in range(30))
    ).to_pylist()
    (input_dir := tmp_path / "delivered").mkdir()
    (input_dir / "lines.json").write_text(
        "\n".join(json.dumps(row, default=str) for row in rows)
    )
    monkeypatch.setitem(
        transfer._SHORT_FILES, "spark.sql.files.maxRecordsPerFile", "10"
    )
    original_conf = spark.conf.getAll
    assert_same_rows(
        transfer.import_listing_files(spark, str(input_dir), f"{tmp_path}/out"), rows
    )
    assert sorted(tables.list_run_partitions(spark, f"{tmp_path}/out/listings")) == [
        0,
        1,
        2,
    ]
    assert len(list(tmp_path.glob("out/listings/run_seq=0/part-*"))) == 3
    assert spark.conf.getAll == original_conf
