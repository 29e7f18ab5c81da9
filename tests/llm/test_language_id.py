import math
import zlib
from collections import Counter, defaultdict

import pytest
import regex

from loanloom.llm import jobs
from loanloom.llm.language_id import fit_language_identifier
from tests.llm.corpus import EDGE_CASE_DOCS, documents, table_rows

TRAINING_ROWS = [
    (1, "The weather is nothing; the other thing is THE thinking.", "en"),
    (2, "Schöne Schuhe und schöne Straßen sind in der Stadt", "de"),
    (3, "Это тёплая погода и это хорошо", "ru"),
    (4, "यह किताब अच्छी है", "hi"),
    (5, "schwatzen", None),
    (6, None, "fr"),
]


def extract_words(text):
    return regex.findall(r"\p{L}[\p{L}\p{M}]*", (text or "").lower())


def extract_ngrams(word, n):
    padded = f" {word} "
    return [padded[i : i + n] for i in range(len(padded) - n + 1)] if n else [word]


def reference_prediction(text):
    counts = defaultdict(Counter)
    for _, training_text, lang in TRAINING_ROWS[:4]:
        for n in range(5):
            for word in extract_words(training_text):
                counts[lang, n].update(extract_ngrams(word, n))
    log_scores = dict.fromkeys(sorted({lang for lang, _ in counts}), 0.0)
    for word in extract_words(text):
        for n in (0, 4, 3, 2, 1):
            features = extract_ngrams(word, n)
            known_features = [
                f
                for f in features
                if any(counts[candidate, n][f] for candidate in log_scores)
            ]
            if known_features:
                break
        for lang, lang_counts in ((lang, counts[lang, n]) for lang in log_scores):
            log_probs = [
                (
                    math.log10(lang_counts[f] / lang_counts.total())
                    if lang_counts[f]
                    else -7
                )
                for f in known_features
            ]
            log_scores[lang] += sum(log_probs) / len(log_probs)
    best_lang = max(log_scores, key=log_scores.get)
    confidence = 1 / sum(
        10 ** (log_score - log_scores[best_lang]) for log_score in log_scores.values()
    )
    return (
        (best_lang, pytest.approx(confidence, rel=1e-3))
        if extract_words(text)
        else ("und", 0)
    )


def collect_predictions(spark, identifier, rows):
    return documents(spark, rows).select("text", identifier.predict()).collect()


def test_known_words_ngram_backoff_and_edge_cases(spark, at_scale):
    texts = [
        "the",
        "thinner",
        "Schönheit",
        "погодка",
        "किताबें",
        "in is",
        "漢字",
        "is " * 900_000,
    ]
    identifier = fit_language_identifier(documents(spark, TRAINING_ROWS))
    predictions = collect_predictions(
        spark, identifier, [*enumerate(texts), *EDGE_CASE_DOCS]
    )
    assert [pred.lang for _, pred in predictions[:5]] == ["en", "en", "de", "ru", "hi"]
    assert tuple(predictions.pop(7)[1]) == ("en", 1.0)
    assert [tuple(pred) for _, pred in predictions] == [
        reference_prediction(text) for text, _ in predictions
    ]


def test_ties_are_broken_alphabetically(spark):
    identifier = fit_language_identifier(
        documents(spark, [(1, "same", "b"), (1, "same", "a")])
    )
    assert collect_predictions(spark, identifier, [(1, "same")]) == [
        ("same", ("a", 0.5))
    ]


def test_model_size_respects_max_entries(spark):
    identifier = fit_language_identifier(
        documents(spark, TRAINING_ROWS), max_entries=100
    )
    assert 0 < len(identifier.entry_gains) <= 100


def test_empty_training_and_prediction_inputs(spark):
    identifier = fit_language_identifier(documents(spark, []))
    assert collect_predictions(spark, identifier, [(1, "word")]) == [
        ("word", ("und", 0.0))
    ]
    assert collect_predictions(spark, identifier, []) == []


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    languages = dict(table_rows(sample_dir, "documents", "doc_id", "lang"))
    predictions = jobs.language_id(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(languages)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in predictions
    )
    is_correct = [
        row.lang_pred == languages[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) / len(is_correct) >= 0.97
