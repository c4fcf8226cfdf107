"""Tests for language identification against a naive Bayes reference and on held-out documents."""

import re
import zlib
from collections import Counter
from math import exp, log

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    SYLLABLES_BY_LANGUAGE,
    collect_ordered,
    generate_text,
    create_documents_df,
    with_conflicting_columns,
    write_table,
)
from tests.support import create_df, records, collect_sorted_tuples
from tripline.llm.language_id import (
    MAX_MATRIX_ENTRIES,
    identify_languages,
    filter_by_language,
    train_language_model,
)
from tripline.llm.queries import document_languages

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(seed, lang=lang), lang)
        for lang in SYLLABLES_BY_LANGUAGE
        for seed in range(20)
    ]
    rows += [(None, "xx"), ("123", "yy"), (generate_text(1), None)]
    return train_language_model(
        with_conflicting_columns(create_df(spark, LABELLED_SCHEMA, rows))
    )


def count_ngrams(text):
    words = [f" {word} " for word in re.findall("[a-zé]+", text.lower())]
    ngrams = (
        w[i : i + n] for w in words for n in range(1, 5) for i in range(len(w) - n + 1)
    )
    return Counter(ngram for ngram in ngrams if ngram != " ")


def test_scores_match_unhashed_naive_bayes(spark):
    rows = [("Abba, bab!", "x"), ("ab 7 ba", "x"), ("babé a", "y")]
    counts = {"x": count_ngrams("Abba bab ab ba"), "y": count_ngrams("babé a")}
    vocabulary = counts["x"] + counts["y"]

    def predict_reference(text):
        log_joint = {
            lang: log(prior)
            + sum(
                count
                * log(
                    (counts[lang][ngram] + 0.1)
                    / (counts[lang].total() + 0.1 * len(vocabulary))
                )
                for ngram, count in count_ngrams(text).items()
                if ngram in vocabulary
            )
            for lang, prior in (("x", 2 / 3), ("y", 1 / 3))
        }
        best_lang = max(log_joint, key=log_joint.get)
        return best_lang, pytest.approx(
            exp(log_joint[best_lang]) / sum(map(exp, log_joint.values())), abs=1e-5
        )

    texts = ["a", "B", "BABÉ", "bab a", "zzz", "a-b"]
    trained_model = train_language_model(create_df(spark, LABELLED_SCHEMA, rows))
    actual = collect_sorted_tuples(
        identify_languages(create_documents_df(spark, texts), trained_model)
    )
    assert [row[2:] for row in actual] == [predict_reference(text) for text in texts]


def test_identifies_held_out_samples_accurately(spark, sample_dir):
    true_labels = dict(
        collect_sorted_tuples(
            spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "lang"
        )
    )
    rows = records(document_languages(spark, sample_dir))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1) for row in rows
    )
    is_correct = [
        row["lang_pred"] == true_labels[row["doc_id"]]
        for row in rows
        if row["held_out"]
    ]
    assert (
        len(rows) == len(true_labels) and sum(is_correct) >= 0.99 * len(is_correct) > 0
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = spark.range(30).select(F.col("id").alias("doc_id"))
    docs = docs.withColumn("lang", F.when(is_held_out, "secret").otherwise("open"))
    data_dir = write_table(
        docs.withColumn("text", F.col("lang")), tmp_path, "documents"
    )
    assert set(collect_ordered(document_languages(spark, data_dir), "lang_pred")) == {
        "open"
    }


def test_text_without_letters_is_undetermined_and_long_text_is_not_truncated(
    spark, model
):
    long_text = (
        generate_text(1, 20_000, "en")
        + " "
        + generate_text(2, 90_000, "ru").replace(" ", "")
    )
    texts = [
        None,
        "",
        "12 ½ 😀 _",
        "\u0301",
        generate_text(99, lang="de").upper(),
        long_text,
    ]
    result_df = identify_languages(
        with_conflicting_columns(create_documents_df(spark, texts)), model
    )
    assert model.languages == ["de", "en", "ru"]
    assert collect_ordered(result_df, "lang_pred") == ["und"] * 4 + ["de", "ru"]
    assert collect_ordered(result_df, "score") == pytest.approx([0, 0, 0, 0, 1, 1])


def test_ties_resolve_to_first_language_and_are_filtered_out(spark, model):
    rows = [
        ("漢字", "en"),
        (None, "en"),
        (generate_text(5, lang="ru"), None),
        *[(generate_text(5), "de")] * 2,
    ]
    docs = with_conflicting_columns(create_df(spark, LABELLED_SCHEMA, rows))
    [tied_prediction] = collect_sorted_tuples(
        identify_languages(docs.filter("text = '漢字'"), model), "lang_pred", "score"
    )
    assert tied_prediction == ("de", pytest.approx(1 / 3))
    filtered_df = filter_by_language(docs, model)
    assert filtered_df.columns == docs.columns and collect_sorted_tuples(
        filtered_df, "lang"
    ) == [("en",), ("en",), ("ru",)]
    assert collect_sorted_tuples(filter_by_language(docs, model, ["ru"]), "lang") == [
        ("ru",)
    ]


def test_handles_empty_training_and_prediction_input(spark, model):
    empty_df = create_df(spark, LABELLED_SCHEMA, [])
    result_df = identify_languages(
        create_documents_df(spark, ["word"]), train_language_model(empty_df)
    )
    assert collect_sorted_tuples(result_df, "lang_pred", "score") == [("und", 0.0)]
    assert identify_languages(empty_df, model).count() == 0


def test_matrix_size_is_bounded_with_many_languages(spark):
    rows = [(chr(0x4E00 + i) * 3, f"l{i:03}") for i in range(200)]
    docs = create_df(spark, LABELLED_SCHEMA, rows).coalesce(1)
    trained_model = train_language_model(docs)
    assert trained_model.log_probabilities.size <= MAX_MATRIX_ENTRIES
    assert (
        identify_languages(docs, trained_model).filter("lang = lang_pred").count()
        == 200
    )
