from obsflow.llm.language_id import identify_languages, train_language_profiles
from tests.llm.corpus import make_documents_df, edge_case_rows, generate_text
from tests.support import to_tuples

# The last language is written in two scripts.
LANGUAGE_SYLLABLES = [
    ("north", "sk or vik ing en du".split()),
    ("south", "la ción mi es ro en".split()),
    ("east", "pra vo zna ch ti".split()),
    ("east", "пра во зна ч ти".split()),
]


def make_language_samples(doc_ids):
    return [
        (
            n,
            generate_text(n, 10 + n % 30, LANGUAGE_SYLLABLES[n % 4][1]),
            LANGUAGE_SYLLABLES[n % 4][0],
        )
        for n in doc_ids
    ]


def test_classifies_held_out_texts_and_rejects_unknown_languages(spark):
    training = (
        make_language_samples(range(400))
        + edge_case_rows()
        + [(950, "12 34", "digits"), (951, None, "none")]
    )
    profiles = train_language_profiles(
        make_documents_df(spark, training), samples_per_language=50
    )
    assert (
        set(profiles.languages) == {"north", "south", "east"}
        and len(profiles.languages) > 3
    )
    held_out = make_language_samples(range(400, 600))
    rows = (
        held_out
        + edge_case_rows()
        + [(1, "γνῶθι σεαυτόν καὶ μηδὲν ἄγαν"), (2, "12 + 3 = 15 😀")]
    )
    result = to_tuples(identify_languages(make_documents_df(spark, rows), profiles))
    assert len(result) == len(rows) and all(0 <= row[2] <= 1 for row in result)
    predictions = {doc_id: prediction for doc_id, *prediction in result}
    assert all(predictions[doc_id][::2] == [lang, lang] for doc_id, _, lang in held_out)
    assert predictions[1][0] in profiles.languages and predictions[1][2] == "und"
    assert (
        predictions[2]
        == predictions[900]
        == predictions[901]
        == predictions[902]
        == ["und", 0.0, "und"]
    )


def test_language_is_undetermined_without_training_data(spark):
    empty_df = make_documents_df(spark, [])
    profiles = train_language_profiles(empty_df)
    assert identify_languages(empty_df, profiles).isEmpty()
    result = identify_languages(make_documents_df(spark, [(1, "words")]), profiles)
    assert to_tuples(result) == [(1, "und", 0.0, "und")]
