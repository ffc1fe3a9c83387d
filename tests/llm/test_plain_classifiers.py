"""End-to-end tests of each classifier against a slow, plain Python reference implementation."""

import math
import random
import re
import string
import unicodedata
from collections import Counter, defaultdict
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from forecourt.llm.language import fit_language_model
from forecourt.llm.quality import fit_quality_model
from forecourt.llm.toxicity import fit_toxicity
from tests.llm.corpus import documents, labels, random_text
from tests.support import to_records, values

SPARK_SEED = 42
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "a",
    "12 ?!",
    "Élan—VITAL, x",
    "go go go\nGO",
    "z" * 30,
    "y" * 70,
]


def split_mix(value):
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
        value = (value ^ value >> shift) * factor % 2**64
    return value


def word_hash(word):
    if len(word) > 64:
        return xxh64_intdigest(word)
    first, *rest = (
        int.from_bytes(word[n : n + 8], "little") for n in range(0, len(word), 8)
    )
    hashed = (split_mix(first) + len(word)) % 2**64
    for chunk in rest:
        hashed = split_mix(split_mix(hashed) ^ chunk)
    return hashed


def quality_features(text):
    """Return features by index: 14 statistics, 4,096 hashed length buckets, then hashed words."""
    data = (text or "").encode()
    words = data.split()
    n_bytes = max(len(data), 1)
    n_words = max(len(words), 1)
    buckets = Counter(word_hash(word) % 2**16 for word in words)
    char_classes = (
        string.ascii_uppercase,
        string.digits,
        ".,;:",
        "!?",
        "#$%&*+<=>@\\^_`{|}~",
        "\n",
    )
    ratios = [
        sum(chr(byte) in chars for byte in data) / n_bytes for chars in char_classes
    ] + [
        1 - max(len(buckets), 1) / n_words,
        sum(a == b for a, b in pairwise(words)) / n_words,
        sum(len(word) == 1 for word in words) / n_words,
        sum(len(word) > 20 for word in words) / n_words,
    ]
    length_stats = [math.log(n_words) / 5, math.log(n_bytes / n_words) / 2, not words]
    features = dict(
        enumerate([1, *(3 * math.sqrt(ratio) for ratio in ratios), *length_stats])
    )
    length_hash = xxh64_intdigest(b"n_chars", SPARK_SEED)
    if text is not None:
        length_hash = xxh64_intdigest(
            f"{round(math.asinh(len(text)))}.0".encode(), length_hash
        )
    features[14 + length_hash % 4096] = 1
    return features | {
        14 + 4096 + n: math.sqrt(count / n_words) for n, count in buckets.items()
    }


def reference_quality_scores(texts, train_labels):
    """Fit a dense factorization machine on the first ``len(train_labels)`` texts and score all."""
    feature_maps = [quality_features(text) for text in texts]
    feature_ids = sorted(set().union(*feature_maps))
    feature_matrix = np.array(
        [[features.get(n, 0) for n in feature_ids] for features in feature_maps], float
    )
    feature_mask = np.array(
        [[n in features for n in feature_ids] for features in feature_maps]
    )
    rng = np.random.default_rng(0)
    factors = rng.normal(0, 0.01, (14 + 4096 + 2**16, 8))[feature_ids]
    parameters = np.column_stack([np.zeros(len(feature_ids)), factors])
    weights, factors, grad_squares = (
        parameters[:, 0],
        parameters[:, 1:],
        np.full_like(parameters, 1e-4),
    )

    def predict(rows):
        interactions = np.triu(factors @ factors.T, 1)
        return 1 / (
            1 + np.exp(-rows @ weights - (rows @ interactions * rows).sum(axis=1))
        )

    for _ in range(400):
        batch_indices = rng.integers(len(train_labels), size=64)
        rows = feature_matrix[batch_indices]
        sample_grads = (
            rows.T * (predict(rows) - np.take(train_labels, batch_indices)) / 64
        )
        interaction_grads = sample_grads @ rows
        np.fill_diagonal(interaction_grads, 0)
        grad = (
            np.column_stack([sample_grads.sum(axis=1), interaction_grads @ factors])
            + 0.002 * parameters
        )
        grad[~feature_mask[batch_indices].any(axis=0)] = 0
        grad_squares += grad**2
        parameters -= 0.1 * grad / np.sqrt(grad_squares)
    return predict(feature_matrix)


def test_quality_scores_match_reference(spark):
    texts = [
        random_text(n, 10 + n, 60) + " BUY $$$ 100!" * (n % 3) for n in range(60)
    ] + EDGE_CASE_TEXTS
    train_labels = [int(n % 3 == 0 or n % 7 == 0) for n in range(40)]
    docs = documents(spark, enumerate(texts)).withColumn("n_chars", F.length("text"))
    model = fit_quality_model(docs, labels(spark, enumerate(train_labels)), ["n_chars"])
    actual = values(
        docs.select("doc_id", model.score(spark).alias("score")), "doc_id", "score"
    )
    expected = reference_quality_scores(texts, train_labels)
    assert [score for _, score in actual] == pytest.approx(expected, abs=1e-3)
    assert min(expected) < 0.2 and max(expected) > 0.8


def normalize_words(text):
    separators = r"[\x00-/:-@\[-`{-~\x85\xa0-\xbf\u2000-\u206f\u3000-\u3020]"
    return re.sub(separators, " ", (text or "").lower()).encode().split()


def byte_ngrams(word):
    padded = bytes(7) + word + b" "
    return [padded[n : n + 8] for n in range(len(word) + 1)]


def fit_reference_toxicity_model(examples):
    """Fit per-class n-gram models on labeled ``examples`` and return a scoring function.

    The function maps a text to its per-word log-likelihood ratio of toxic to non-toxic.
    """

    def group_by_context(counts):
        next_byte_counts = defaultdict(Counter)
        for gram, count in counts.items():
            next_byte_counts[gram[:-1]][gram[-1]] = count
        return next_byte_counts

    class_counts = [Counter(), Counter()]
    for text, label in examples:
        class_counts[label].update(
            gram for word in set(normalize_words(text)) for gram in byte_ngrams(word)
        )
    gram_counts, lower_orders = class_counts[0] + class_counts[1], []
    for _ in range(7):
        gram_counts = Counter(gram[1:] for gram in gram_counts)
        lower_orders.insert(0, group_by_context(gram_counts))
    non_toxic, toxic = (
        [*lower_orders, group_by_context(counts)] for counts in class_counts
    )

    def log_likelihood(word, orders):
        total = 0
        for gram in byte_ngrams(word):
            probability = 1 / 256
            for order, contexts in enumerate(orders, 1):
                next_counts = contexts[gram[-order:-1]]
                backoff_mass = sum(min(count, 2) for count in next_counts.values()) + 1
                discounted_count = max(next_counts[gram[-1]] - 2, 0)
                probability = (discounted_count + backoff_mass * probability) / (
                    next_counts.total() + 1
                )
            total += math.log(probability)
        return total

    def score_text(text):
        words = normalize_words(text)
        log_ratios = (
            log_likelihood(word, toxic) - 3 - log_likelihood(word, non_toxic)
            for word in words
        )
        return sum(max(log_ratio, 0) for log_ratio in log_ratios) / (len(words) + 30)

    return score_text


def reference_toxicity_scores(texts, train_labels):
    def get_fold(text):
        return xxh64_intdigest(text.encode(), SPARK_SEED) % 4

    def to_features(raw_scores):
        return np.array([[1, math.log1p(100 * raw_score)] for raw_score in raw_scores])

    examples = list(zip(texts, train_labels))
    fold_models = [
        fit_reference_toxicity_model([e for e in examples if get_fold(e[0]) != n])
        for n in range(4)
    ]
    out_of_fold = to_features(fold_models[get_fold(text)](text) for text, _ in examples)
    coef = np.zeros(2)
    for _ in range(20_000):
        coef += 0.01 * (
            out_of_fold.T @ (train_labels - 1 / (1 + np.exp(-out_of_fold @ coef)))
            - 0.1 * coef
        )
    return 1 / (
        1
        + np.exp(
            -to_features(map(fit_reference_toxicity_model(examples), texts)) @ coef
        )
    )


def test_toxicity_scores_match_reference(spark):
    # The insults are made up for this test.
    suffixes = ["", " Grobnak, snärfle!", "", " grobnaks grobnaks"]
    texts = [random_text(n, 20 + n, 300) + suffixes[n % 4] for n in range(80)] + [
        "grobnakky",
        *EDGE_CASE_TEXTS,
    ]
    train_labels = [int(n % 2 == 1 or n == 8) for n in range(60)]
    docs = documents(spark, enumerate(texts))
    model = fit_toxicity(docs, labels(spark, enumerate(train_labels)))
    actual = values(model.score(docs), "doc_id", "score")
    expected = reference_toxicity_scores(texts, train_labels)
    assert [score for _, score in actual] == pytest.approx(expected, abs=1e-4)
    assert min(expected) < 0.2 and max(expected) > 0.8


def char_ngram_features(word):
    """Yield a word's hashed character 1- to 5-grams, skipping any that cross a word boundary."""
    padded = (
        " " + "".join(char if char.isalpha() else " " for char in word.lower()) + " "
    )
    for length in range(1, 6):
        for start in range(len(padded) - length + 1):
            gram, hashed = padded[start : start + length], 0
            if gram.strip() and " " not in gram[1:-1]:
                for char in gram:
                    hashed = (
                        hashed * 0x9E3779B97F4A7C15 + split_mix(ord(char))
                    ) % 2**64
                yield (hashed >> 32) % 2**17


def get_unicode_scripts(text):
    return [unicodedata.name(char).split()[0] for char in text if char.isalpha()]


def reference_detect_language(text, training):
    """Return a text's language, score and span languages, given one training text per language."""
    langs = sorted(training)
    gram_counts = {
        lang: Counter(g for w in training[lang].split() for g in char_ngram_features(w))
        for lang in langs
    }
    totals = {lang: gram_counts[lang].total() for lang in langs}
    scripts = {lang: Counter(get_unicode_scripts(training[lang])) for lang in langs}

    def score_word(word):
        scores, mismatches = dict.fromkeys(langs, 0), {}
        for gram in char_ngram_features(word):
            freqs = {lang: gram_counts[lang][gram] / totals[lang] for lang in langs}
            mean = sum(freqs.values()) / len(langs)
            for lang in langs:
                scores[lang] += math.log(0.99 * freqs[lang] + 0.01 * mean + 1e-9) / 5
        for lang, counts in scripts.items():
            mismatches[lang] = sum(
                counts[script] < 0.02 * counts.total()
                for script in get_unicode_scripts(word)
            )
        return {
            lang: scores[lang] if mismatches[lang] == min(mismatches.values()) else -1e6
            for lang in langs
        }

    words = [word for word in (text or "").split() if get_unicode_scripts(word)]
    if not words:
        return "und", 0, []
    max_by_score = partial(max, key=itemgetter(0))
    word_scores, paths = list(map(score_word, words)), [(0, [])]
    for scores in word_scores:
        paths = [
            max_by_score(
                (
                    total + scores[lang] - 15 * (path[-1:] not in ([], [lang])),
                    [*path, lang],
                )
                for total, path in paths
            )
            for lang in langs
        ]
    _, path = max_by_score(paths)
    letter_counts = Counter(
        lang for word, lang in zip(words, path) for _ in get_unicode_scripts(word)
    )
    top_lang = max(langs, key=letter_counts.__getitem__)
    top_lang_scores = [
        scores for scores, lang in zip(word_scores, path) if lang == top_lang
    ]
    normalizer = sum(
        math.exp(sum(scores[lang] - scores[top_lang] for scores in top_lang_scores))
        for lang in langs
    )
    return (
        top_lang,
        letter_counts[top_lang] / letter_counts.total() / normalizer,
        [lang for lang, _ in groupby(path)],
    )


def test_language_predictions_match_reference(spark):
    rng = random.Random(0)
    alphabets = {"aa": "abcdeä", "bb": "cdefgH", "cc": "abgh'1", "dd": "абвгдЕ"}

    def make_passage(lang, n_words):
        word_lengths = (rng.randrange(1, 8) for _ in range(n_words))
        return " ".join(
            "".join(rng.choices(alphabets[lang], k=length)) for length in word_lengths
        )

    def make_mixed_text():
        langs = rng.choices(list(alphabets), k=rng.randrange(1, 4))
        return "\n".join(make_passage(lang, rng.choice([1, 2, 12])) for lang in langs)

    training = {lang: make_passage(lang, 200) for lang in alphabets}
    rows = [(1, text, lang) for lang, text in training.items()]
    model = fit_language_model(
        spark.createDataFrame(rows, "doc_id long, text string, lang string")
    )
    texts = [*(make_mixed_text() for _ in range(60)), "cde", "αβγ ab", *EDGE_CASE_TEXTS]
    actual = to_records(
        model.identify(documents(spark, enumerate(texts))).orderBy("doc_id")
    )
    for text, row in zip(texts, actual, strict=True):
        lang, score, spans = reference_detect_language(text, training)
        assert (row["lang_pred"], [span["lang"] for span in row["spans"]]) == (
            lang,
            spans,
        )
        assert row["score"] == pytest.approx(score, abs=1e-4)
    assert max(len(row["spans"]) for row in actual) == 3
