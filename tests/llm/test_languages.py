import unicodedata
from collections import Counter
from itertools import groupby

import pytest

from scanlake.llm.languages import identify_languages, fit_language_profiles
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import create_df, sort_rows, collect_sorted_rows

LABELLED_COLUMNS = {"lang": "string", "text": "string"}
# Synthetic test data.
TRAINING_SAMPLES = [
    (
        "en",
        "The weather was fine, and the children walked through the woods with their mother.",
    ),
    ("en", "They thought that nothing would happen when the night was over."),
    (
        "de",
        "Das Wetter war schön, und die Kinder gingen mit ihrer Mutter durch den Wald.",
    ),
    ("de", "Sie dachten, dass nichts geschehen würde, wenn die Nacht zu Ende ist."),
    ("ru", "Погода была хорошая, и дети гуляли по лесу со своей мамой."),
    ("xx", None),
    (None, "Unlabelled words teach nothing."),
]


def reference_profile(texts, size):
    counts = Counter()
    for text in texts:
        for is_word, chars in groupby(
            unicodedata.normalize("NFC", text or "").lower(), str.isalpha
        ):
            word = f" {''.join(chars)} " if is_word else ""
            counts.update(
                word[i : i + n] for n in (1, 2, 3) for i in range(len(word) - n + 1)
            )
    del counts[" "]
    ranked_ngrams = sorted(
        counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram)
    )
    return {ngram: rank for rank, ngram in enumerate(ranked_ngrams[:size])}


def test_distances_match_brute_force(spark):
    profiles = {
        lang: reference_profile(
            [text for label, text in TRAINING_SAMPLES if label == lang], 120
        )
        for lang in ("de", "en", "ru")
    }

    def predict_language(text):
        doc_ranks = reference_profile([text], 50)
        distance, lang = min(
            (
                sum(
                    abs(ranks[ngram] - doc_ranks[ngram]) if ngram in ranks else 120
                    for ngram in doc_ranks
                ),
                lang,
            )
            for lang, ranks in profiles.items()
        )
        return (
            (lang, 1 - distance / (120 * len(doc_ranks))) if doc_ranks else ("und", 0.0)
        )

    rows = [
        *enumerate(text for _, text in TRAINING_SAMPLES),
        (50, "12 ½ ² _ !"),
        (51, "ᚠᚢ"),
        *make_edge_case_rows(),
    ]
    fitted_profiles = fit_language_profiles(
        with_conflicting_columns(create_df(spark, LABELLED_COLUMNS, TRAINING_SAMPLES)),
        size=120,
    )
    predictions_df = identify_languages(
        with_conflicting_columns(create_documents_df(spark, rows)), fitted_profiles, 50
    )
    expected = sort_rows((doc_id, *predict_language(text)) for doc_id, text in rows)
    assert collect_sorted_rows(predictions_df) == [
        (*row[:2], pytest.approx(row[2])) for row in expected
    ]
    assert {(50, "und", 0), (51, "de", 0), (-7, "und", 0)} < set(expected)


def test_identifies_language_of_unseen_sentences(spark):
    rows = [
        (1, "Whether they think so"),
        (2, "Die Nachrichten sind schlecht"),
        (3, "ХОРОШО"),
    ]
    profiles = fit_language_profiles(
        create_df(spark, LABELLED_COLUMNS, TRAINING_SAMPLES)
    )
    predictions_df = identify_languages(create_documents_df(spark, rows), profiles)
    assert collect_sorted_rows(predictions_df, "doc_id", "lang_pred") == [
        (1, "en"),
        (2, "de"),
        (3, "ru"),
    ]


def test_handles_empty_inputs(spark):
    empty_profiles = fit_language_profiles(create_df(spark, LABELLED_COLUMNS, []))
    assert collect_sorted_rows(
        identify_languages(create_documents_df(spark, [(1, "word")]), empty_profiles)
    ) == [(1, "und", 0.0)]
    assert (
        identify_languages(create_documents_df(spark, []), empty_profiles).collect()
        == []
    )
