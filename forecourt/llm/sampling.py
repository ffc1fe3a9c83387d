"""Size-limited sampling of labelled documents for classifier training."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from forecourt.sources.scratch import Scratch


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int, scratch: Scratch
) -> DataFrame:
    """Sample whole documents with their ``label``, up to ``max_rows`` and ``max_bytes`` of text.

    ``labels`` has ``doc_id`` and ``label``. Labels other than 0 or 1 are ignored, and an id with
    both is labelled 1. Documents are sampled by a hash of their id, so the result does not depend
    on how the tables are partitioned.
    """
    label = col("label").try_cast("int")
    valid_labels = (
        labels.filter(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label).alias("label"))
    )
    matched_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )
    sample = scratch.table(
        docs.join(broadcast(sampled_labels), "doc_id").dropDuplicates(["doc_id"])
    )

    sizes = sample.select(xxhash64("doc_id"), "doc_id", octet_length("text")).collect()
    selected_ids = []
    for _, doc_id, size in sorted(sizes):
        if size <= max_bytes:
            selected_ids.append(doc_id)
            max_bytes -= size
    # Use Arrow: a Python list would start a second pool of Python workers on every executor.
    ids_df = docs.sparkSession.createDataFrame(
        pa.table({"doc_id": pa.array(selected_ids, pa.int64())})
    )
    return sample.join(broadcast(ids_df), "doc_id")
