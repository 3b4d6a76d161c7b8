from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import col

from starmill.llm.language import (
    drop_unidentified,
    identify_language,
    train_language_model,
    viterbi,
)
from starmill.llm.queries import document_languages
from tests.support.compare import evaluate, collect_sorted_rows

SCHEMA = "lang string, text string"
SENTENCES = {
    "de": "Der Wächter des Leuchtturms ruderte morgens zur Insel und kam nicht vor der Dämmerung zurück",
    "en": "The keeper of the light rowed to the island in the morning and was not back until the evening",
    "hi": "प्रकाशस्तंभ का रखवाला सुबह द्वीप पर गया",
    "ja": "灯台守は朝に島へ行きました",
    "ru": "Смотритель маяка утром уплыл на остров и вернулся вечером",
}


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, "no label"), ("xx", None), ("yy", "123"), ("en", "")]
    training_df = spark.createDataFrame(
        [*SENTENCES.items(), *SENTENCES.items(), *invalid_rows], SCHEMA
    )
    return train_language_model(
        training_df.selectExpr("*", "1 AS language", "2 AS count")
    )


def predict_languages(spark, model, texts):
    return evaluate(
        spark, lambda text_col: identify_language(col(text_col), model), texts
    )


def test_viterbi_finds_highest_scoring_path():
    def score_path(scores, path):
        return scores[list(path), range(len(path))].sum() - 2 * sum(
            prev != curr for prev, curr in pairwise(path)
        )

    rng = np.random.default_rng(8)
    lengths = rng.integers(0, 7, 80)
    scores = rng.integers(-5, 1, (3, lengths.sum())).astype(np.float32)
    split_indices = np.cumsum(lengths)[:-1]
    for seq_scores, path in zip(
        np.hsplit(scores, split_indices),
        np.split(viterbi(scores, lengths, 2), split_indices),
    ):
        assert score_path(seq_scores, path) == max(
            score_path(seq_scores, candidate)
            for candidate in product(range(3), repeat=len(path))
        )


def test_splits_mixed_language_text_into_spans(spark, model):
    languages = ["en", "de", "ru", "hi", "ja", "de"]
    text = "😀 " + ". ".join(SENTENCES[lang] for lang in languages)
    mixed, one_foreign_word = predict_languages(
        spark, model, [text, SENTENCES["en"].replace("island", "Dämmerung")]
    )
    spans = [(span.lang, text[span.start : span.end]) for span in mixed.spans]
    assert spans == [(lang, SENTENCES[lang]) for lang in languages]
    assert mixed.lang == "de" and 0.4 < mixed.score < 0.6
    assert [span.lang for span in one_foreign_word.spans] == ["en"]


def test_falls_back_to_script_for_unseen_letters(spark, model):
    assert model.languages == tuple(SENTENCES)
    assert [
        prediction[:2] for prediction in predict_languages(spark, model, ["щжэ", "αβγ"])
    ] == [("ru", 1.0), ("de", 0.0)]


def test_handles_edge_case_texts(spark, model):
    long_text = f"{SENTENCES['de']} " * 1000 + f"{SENTENCES['en']} " * 3000
    *non_alpha_results, long_result = predict_languages(
        spark, model, [None, "", "12 -- 😀 ²", "́", long_text]
    )
    assert (
        list(map(tuple, non_alpha_results + predict_languages(spark, model, [None])))
        == [("und", 0.0, [])] * 5
    )
    assert long_result.lang == "en" and [span.lang for span in long_result.spans] == [
        "de",
        "en",
    ]


def test_drops_rows_with_unidentified_language(spark, model):
    rows = [
        (None, SENTENCES["en"]),
        (None, SENTENCES["en"]),
        ("en", None),
        ("en", "42"),
        ("en", "αβγ"),
    ]
    documents = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "0 AS score")
    assert (
        collect_sorted_rows(drop_unidentified(documents, model))
        == [(None, SENTENCES["en"], 0)] * 2
    )
    assert drop_unidentified(documents.limit(0), model).collect() == []


def test_model_without_training_data_predicts_undetermined(spark):
    empty_model = train_language_model(spark.createDataFrame([], SCHEMA))
    assert tuple(predict_languages(spark, empty_model, ["text"])[0]) == ("und", 0.0, [])


@pytest.mark.parametrize("filler", [SENTENCES["en"], None], ids=["copies", "nulls"])
def test_duplicate_and_null_texts_do_not_shrink_training_sample(spark, filler):
    rows = [
        (lang, text)
        for lang in ("de", "en")
        for text in {SENTENCES[lang], *SENTENCES[lang].split()}
    ]
    baseline_model, padded_model = (
        train_language_model(
            spark.createDataFrame(rows + padding, SCHEMA), texts_per_language=10
        )
        for padding in ([], [("en", filler)] * 2000)
    )
    assert padded_model.languages == baseline_model.languages == ("de", "en")
    assert np.array_equal(padded_model.weights, baseline_model.weights)


def test_held_out_accuracy_on_the_sample(spark, sample_dir, sample):
    labels = {row["doc_id"]: row["lang"] for row in sample("documents")}
    rows = document_languages(spark, sample_dir).collect()
    assert len(rows) == len(labels) and all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.95
    )
