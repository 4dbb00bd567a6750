"""Test language identification against reference n-gram counts and on held-out documents."""

import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex

from playtrail.llm import language, queries
from tests.llm.samples import (
    documents,
    edge_case_rows,
    sort_rows,
    make_partitioned_df,
    values,
)

LABELLED = [
    ("en", "The weather is rather nice, and the other children think so too."),
    ("en", "They thought that there was nothing there."),
    ("de", "Die Kinder müssen schon wieder in die Schule gehen, nicht wahr?"),
    ("ru", "Дети снова идут в школу, и погода сегодня хорошая."),
    ("digits", "12 34"),
    ("blank", None),
    (None, "Unlabelled text teaches nothing at all."),
]


def build_ngram_profile(texts: list[str], size: int) -> list[str]:
    padded_words = [
        f" {word} "
        for text in texts
        for word in regex.findall(r"\p{L}+", (text or "").lower())
    ]
    counts = Counter(
        word[i : i + n]
        for word in padded_words
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    return sorted(counts.keys() - {" "}, key=lambda ngram: (-counts[ngram], ngram))[
        :size
    ]


def nearest(text: str, profiles: dict, size: int) -> tuple[str, float]:
    text_profile = build_ngram_profile([text], size)
    if not text_profile:
        return "und", 0.0
    distance, lang = min(
        (
            sum(
                abs(lang_profile.index(ngram) - rank) if ngram in lang_profile else size
                for rank, ngram in enumerate(text_profile)
            ),
            lang,
        )
        for lang, lang_profile in profiles.items()
    )
    return lang, (size * len(text_profile) - distance) / (size * len(text_profile))


def test_profiles_and_distances_match_reference(spark):
    profiles = language.fit_language_profiles(
        make_partitioned_df(spark, LABELLED, "lang string, text string"), size=60
    )
    texts_by_lang = {
        lang: [text for label, text in LABELLED if label == lang]
        for lang in ("de", "en", "ru")
    }
    assert profiles == {
        lang: build_ngram_profile(texts, 60) for lang, texts in texts_by_lang.items()
    }

    # Only the end of the long text is German, and it outweighs the beginning.
    long_text = "the other " * 30_000 + "schon wieder die Schule " * 40_000
    rows = [
        (1, "ШКОЛА и погода"),
        (2, "42 + 1 = 43!"),
        (3, long_text),
        (4, "日本語"),
        *edge_case_rows(10),
    ]
    predictions = values(
        language.identify_language(documents(spark, rows), profiles, 60),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert predictions == sort_rows(
        (doc_id, *nearest(text, profiles, 60)) for doc_id, text in rows
    )
    assert [row[1] for row in predictions if row[0] in (1, 2, 3, 4)] == [
        "ru",
        "und",
        "de",
        "de",
    ]


def test_language_is_undetermined_without_labels(spark):
    profiles = language.fit_language_profiles(
        make_partitioned_df(spark, [], "lang string, text string")
    )
    assert values(
        language.identify_language(documents(spark, [(1, "word")]), profiles),
        "lang_pred",
    ) == [("und",)]
    assert language.identify_language(documents(spark, []), {"en": ["e"]}).isEmpty()


def test_rejects_too_many_distinct_labels(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2"):
        language.fit_language_profiles(
            make_partitioned_df(spark, LABELLED, "lang string, text string")
        )


def test_accuracy_on_held_out_documents(spark, sample_dir):
    predictions_df = queries.language_id(spark, sample_dir).join(
        queries.read_table(spark, sample_dir, "documents"), "doc_id"
    )
    held_out_rows = values(
        predictions_df.filter("held_out"), "lang", "lang_pred", "score"
    )
    assert 250 < len(held_out_rows) < 420
    assert sum(lang == predicted for lang, predicted, _ in held_out_rows) >= 0.97 * len(
        held_out_rows
    )
    assert all(0 <= score <= 1 for _, _, score in held_out_rows)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out_mask = [zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in range(30)]
    rows = [
        {
            "doc_id": doc_id,
            "text": "z" if held_out else "a",
            "lang": "z" if held_out else "a",
        }
        for doc_id, held_out in enumerate(held_out_mask)
    ]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "documents.parquet")
    predictions = values(
        queries.language_id(spark, str(tmp_path)), "doc_id", "held_out", "lang_pred"
    )
    assert predictions == sort_rows(
        (doc_id, held_out, "a") for doc_id, held_out in enumerate(held_out_mask)
    )
