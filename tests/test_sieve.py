"""Tests that the pre-shuffle key filter has no false negatives and few false positives."""

from forecourt.operators import sieve


def test_prefilter_has_few_false_positives(spark):
    df = spark.range(20_000).selectExpr("id DIV 20 AS id", "INT(id % 20) AS run_seq")
    keys = spark.range(1000).selectExpr("id", "id % 20 AS run_seq")
    assert 1000 <= sieve.sifted(df, keys).count() < 1010


def test_filter_by_keys_is_exact_when_prefilter_is_saturated(spark, monkeypatch):
    monkeypatch.setattr(sieve, "_WORD_BITS", 1)
    df = spark.range(-1000, 1000).selectExpr("NULLIF(id DIV 2, 0) AS id")
    keys = df.filter("id % 7 = 0 OR id IS NULL")
    expected = df.join(keys, "id", "left_semi")
    assert sorted(sieve.filter_by_keys(df, keys).collect()) == sorted(
        expected.collect()
    )
