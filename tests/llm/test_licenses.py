"""Tests that the license scan matches a brute-force comparison of all blocks and templates."""

import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from forecourt.llm import licenses
from forecourt.llm.containment import TemplateIndex
from forecourt.llm.license_templates import (
    NOTICES,
    TEMPLATES,
    Template,
    phrase_template,
)
from forecourt.llm.licenses import corpus_frequencies, scan_licenses, get_block_stride
from forecourt.llm.queries import license_labels
from forecourt.llm.queries_sql import COMMON_LICENSE_NAMES_SQL
from tests.llm.corpus import (
    run_corpus_sql,
    documents,
    make_edge_case_rows,
    random_text,
    terms,
    normalize_rows,
)
from tests.support import assert_same_rows, read_records, to_records, values

TOKENS = st.integers(0, 11)
THRESHOLDS = st.sampled_from([0.1, 0.5, 0.7, 0.8, 1.0])


def pack_set_members(sets):
    return np.array(
        sorted(n << 32 | t for n, tokens in enumerate(sets) for t in tokens), np.int64
    )


def collect_pairs(batches):
    return sorted(
        pair
        for batch in batches
        for pair in zip(*(column.tolist() for column in batch))
    )


def meets_threshold(overlap, template_tokens, threshold):
    return Fraction(len(overlap), len(template_tokens)) >= Fraction(str(threshold))


def brute_force_matches(text, templates):
    words, matches = terms(text), []
    for template_id, template in enumerate(templates):
        template_words = terms(template.text)
        if template_words and template.verbatim:
            starts = [n for n, word in enumerate(words) if word == template_words[0]]
            starts = [
                n
                for n in starts
                if words[n : n + len(template_words)] == template_words
            ]
            matches += [
                (start, template_id, start + len(template_words), 1.0)
                for start in starts
            ]
        elif template_words:
            stride = get_block_stride(len(template_words))
            for start in range(0, len(words), stride):
                block = words[start : start + 2 * stride]
                if meets_threshold(
                    overlap := set(block) & set(template_words),
                    set(template_words),
                    template.min_containment,
                ):
                    containment = len(overlap) / len(set(template_words))
                    matches.append(
                        (start, template_id, start + len(block), containment)
                    )
    fields = ("start", "template", "end", "containment")
    return [
        dict(zip(fields, match), label=templates[match[1]].label)
        for match in sorted(matches)
    ]


def assert_matches_brute_force(spark, rows, templates):
    actual = sorted(
        to_records(scan_licenses(documents(spark, rows), templates)), key=str
    )
    expected = [
        {
            "doc_id": doc_id,
            "n_words": len(terms(text)),
            "matches": brute_force_matches(text, templates),
        }
        for doc_id, text in normalize_rows(rows)
    ]
    assert sorted(actual, key=lambda row: row["doc_id"]) == expected
    return sum(len(row["matches"]) for row in actual)


@given(
    st.lists(st.sets(TOKENS), max_size=8),
    st.lists(
        st.tuples(st.sets(TOKENS, min_size=1), THRESHOLDS), min_size=1, max_size=6
    ),
)
def test_filtered_join_matches_all_pairs_comparison(sets, templates):
    template_sets, thresholds = zip(*templates)
    index = TemplateIndex.of(
        [np.array(list(tokens)) for tokens in template_sets], thresholds, 12
    )
    assert collect_pairs(index.join(pack_set_members(sets))) == [
        (n, t, len(tokens & template_tokens) / len(template_tokens))
        for n, tokens in enumerate(sets)
        for t, (template_tokens, threshold) in enumerate(templates)
        if meets_threshold(tokens & template_tokens, template_tokens, threshold)
    ]


def test_length_prefix_and_position_filters_prune_candidates():
    index = TemplateIndex.of([np.array([2, 4, 6, 8, 10])], [0.8], 12)
    fails_length = {2, 4, 6}
    fails_prefix = {1, 6, 8, 10, 11}
    fails_position = {0, 1, 3, 4, 6, 8}
    sets = [fails_length, fails_prefix, fails_position, {2, 5, 7, 9}, {4, 6, 8, 10}]
    assert collect_pairs(index.candidates(pack_set_members(sets))) == [(3, 0), (4, 0)]
    assert collect_pairs(index.join(pack_set_members(sets))) == [(4, 0, 0.8)]


def test_word_frequencies_cover_all_documents(spark):
    docs = documents(
        spark, [(1, "MIT, mit; the"), (2, None), (3, "The end of the-end")]
    )
    vocabulary = pa.array([b"the", b"mit", b"gnu"], pa.large_binary())
    assert corpus_frequencies(docs, vocabulary).tolist() == [3, 2, 0]


def test_scan_matches_brute_force_across_template_lengths(spark):
    rng = random.Random(1)
    templates = [
        Template(f"t{n}", random_text(n, length, 90), rng.choice([0.5, 0.7, 0.8, 1.0]))
        for n, length in enumerate([1, 3, 8, 9, 16, 17, 40, 70] * 2)
    ]
    templates += [
        phrase_template("twice", "w1 w1"),
        phrase_template("three", "w1 w2 w1"),
        Template("blank", "?!"),
    ]
    rows = [(n, random_text(100 + n, rng.randrange(400), 90)) for n in range(120)]
    assert assert_matches_brute_force(spark, rows, templates) > 2000


def test_finds_license_names_at_any_offset_and_handles_edge_cases(spark):
    rows = [(n, "é " * n + "GNU_General\nPublic  LICENSE; cc-by CC") for n in range(20)]
    rows += [
        (20, "by mit"),
        (21, "license mit licenses"),
        (22, "Mit license’s admit license"),
    ]
    rows += [(23, random_text(2, 200_000) + " (Apache License)")]
    assert (
        assert_matches_brute_force(spark, rows + make_edge_case_rows(), TEMPLATES) == 41
    )


def test_labels_reworded_notices_without_license_names(spark):
    # The notices are reworded for this test.
    rows = [
        (1, NOTICES[0].text.replace("person", "individual").replace(" ", "\n * ")),
        (2, NOTICES[1].text.replace("permitted", "allowed").upper()),
        (3, NOTICES[4].text.replace("GNU General Public License", "GNU GPL")),
        (
            4,
            "You are free to use this software, with or without a copy of the documentation.",
        ),
    ]
    rows = [
        (doc_id, f"{random_text(1, 45)} {text} {random_text(2, 300)}")
        for doc_id, text in rows
    ]
    actual = values(scan_licenses(documents(spark, rows)), "doc_id", "matches")
    labels = [{match["label"] for match in matches} for _, matches in actual]
    assert labels == [{"mit"}, {"bsd"}, {"gpl"}, set()]


def test_sample_labels(spark, sample_dir):
    actual = to_records(license_labels(spark, sample_dir))
    expected = run_corpus_sql(sample_dir, COMMON_LICENSE_NAMES_SQL)
    assert_same_rows(
        [{name: row[name] for name in expected[0]} for row in actual], expected
    )
    texts = {
        row["doc_id"]: row["text"] for row in read_records(sample_dir, "documents")
    }
    for row in actual:
        matches = brute_force_matches(texts[row["doc_id"]], TEMPLATES)
        assert row["labels"] == ",".join(sorted({match["label"] for match in matches}))
        assert row["score"] == max(
            (match["containment"] for match in matches), default=0
        )
    assert {"", "gpl", "cc-by,cc-by-nc", "all-rights-reserved"} <= set(
        values(actual, "labels")
    )


def test_handles_empty_inputs_and_enforces_template_size_limit(spark, monkeypatch):
    assert scan_licenses(documents(spark, [])).count() == 0
    assert values(
        scan_licenses(documents(spark, [(1, "MIT License")]), []), "matches"
    ) == [[]]
    monkeypatch.setattr(licenses, "MAX_TEMPLATE_BYTES", 10)
    with pytest.raises(ValueError, match="at a time"):
        scan_licenses(documents(spark, []))
