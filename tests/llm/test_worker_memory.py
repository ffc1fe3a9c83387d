"""Tests that Python workers use little more memory than the current task needs."""

import sys
from subprocess import check_output

from pyspark.sql.functions import col, lit, repeat

from forecourt.llm import tokenizing
from forecourt.llm.packing import pack_documents
from forecourt.llm.runtime import Workspace
from forecourt.llm.sampling import sample_labelled_docs

# Frees 64 MB of heap below a live allocation, so libc does not return it to the OS on its own.
RELEASED_MB_SCRIPT = """
import mmap
from forecourt.llm.texts import text_blocks

def resident():
    return int(open("/proc/self/statm").read().split()[1]) * mmap.PAGESIZE >> 20

last = [b"x" * (1 << 16) for _ in range(1024)][-1]
before = resident()
list(text_blocks(iter([])))
print(before - resident())
"""


def make_repetitive_docs(spark, num_docs, num_words):
    text = repeat(lit("word "), num_words).alias("text")
    return spark.range(num_docs, numPartitions=1).select(
        col("id").alias("doc_id"), text
    )


def test_task_releases_memory_freed_by_earlier_tasks(pytestconfig):
    assert (
        int(
            check_output(
                [sys.executable, "-c", RELEASED_MB_SCRIPT], cwd=pytestconfig.rootpath
            )
        )
        > 32
    )


def test_sampling_does_not_start_python_workers(spark):
    docs = make_repetitive_docs(spark, 20, 2)
    labels_df = docs.select("doc_id", lit(1).alias("label"))
    with Workspace(spark) as scratch:
        sample_df = sample_labelled_docs(docs, labels_df, 10, 55, scratch)
        assert sample_df.count() == 5
        assert (
            "ExistingRDD"
            not in sample_df._jdf.queryExecution().executedPlan().toString()
        )


def test_tokenizer_reads_small_batches(spark, monkeypatch):
    original_text_blocks = tokenizing.text_blocks
    batches_read = spark.sparkContext.accumulator(0)

    def counting_text_blocks(batches, size):
        for batch in batches:
            batches_read.add(1)
            yield from original_text_blocks([batch], size)

    monkeypatch.setattr(tokenizing, "text_blocks", counting_text_blocks)
    original_conf = spark.conf.getAll
    with Workspace(spark) as results:
        assert (
            pack_documents(
                make_repetitive_docs(spark, 1600, 1000), results=results
            ).count()
            == 1600
        )
    assert batches_read.value >= 4
    assert spark.conf.getAll == original_conf
