"""Tests that labels and metadata of held-out documents never leak into model training."""

import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from forecourt.llm.queries import document_languages, quality_scores, toxicity_scores
from tests.support import assert_same_rows, to_records


@pytest.mark.parametrize(
    "report, folds, fold",
    [(quality_scores, 5, 0), (toxicity_scores, 3, 1), (document_languages, 5, 0)],
)
def test_held_out_labels_do_not_affect_scores(
    spark, sample_dir, tmp_path, report, folds, fold
):
    def is_held_out(row):
        return zlib.crc32(str(row["doc_id"]).encode()) % folds == fold

    perturbations = {
        "documents": lambda row: {"lang": "xx", "source": "elsewhere"},
        "labels": lambda row: {
            column: 1 - row[column] for column in ("quality", "toxic")
        },
    }
    for table_name, perturb in perturbations.items():
        table = pq.read_table(f"{sample_dir}/{table_name}.parquet")
        rows = [
            row | perturb(row) if is_held_out(row) else row for row in table.to_pylist()
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), tmp_path / f"{table_name}.parquet"
        )
    baseline_scores = to_records(report(spark, sample_dir))
    assert all(row["held_out"] == is_held_out(row) for row in baseline_scores)
    assert_same_rows(report(spark, str(tmp_path)), baseline_scores)
