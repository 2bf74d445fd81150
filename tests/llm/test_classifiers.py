import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kerbside.cluster.skew import BROADCAST_LIMIT
from kerbside.llm.language_id import LanguageModel, identify_languages
from kerbside.llm.toxicity import ToxicityModel, drop_toxic, score_toxicity
from kerbside.sources.tables import create_small_df
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    make_random_text,
)

SENTENCES = [
    (
        "en",
        "The weather is nice and the children are playing, singing and laughing in the garden with a gift.",
    ),
    ("en", "They would rather walk through the quiet town."),
    (
        "de",
        "Die Zeitung liegt auf dem Tisch, und die Rechnung für die Wohnung ist schön.",
    ),
    ("ru", "Сегодня хорошая погода, и дети играют."),
    (None, "zzz zzz zzz"),
    ("fr", None),
]


@pytest.fixture(scope="module")
def language_model(spark):
    return LanguageModel.train(
        create_small_df(spark, SENTENCES, "lang string, text string")
    )


def test_language_id_uses_known_words_and_backs_off_for_unseen_words(language_model):
    expected = {
        "THE GARDEN": "en",
        "«ПОГОДА»": "ru",
        "schön": "de",
        "gift": "en",
        "Lieferung": "de",
        "jumping": "en",
        "ю": "ru",
        "東京": "en",
        "the " * 10 + "Zeitung " * 100_000: "de",
    }
    assert language_model.in_memory().predict(pa.array(expected))[
        "lang_pred"
    ].to_pylist() == list(expected.values())


def test_language_id_join_fallback_matches_broadcast(spark, language_model, configure):
    texts = [
        *EDGE_CASE_TEXTS,
        *(text for _, text in SENTENCES),
        "Lieferung jumping ю 東京",
        "東京",
        "\u0301",
        "die " * 50_000,
    ]
    docs = make_documents_df(spark, [*texts, *[(None, "und die und")] * 30])
    docs = docs.withColumns({"digest": F.lit(1), "SCORE": F.lit(2)})
    expected = identify_languages(docs, language_model).collect()
    configure(BROADCAST_LIMIT, 100)
    joined_df = identify_languages(docs, language_model)
    assert any("text-gains" in file for file in joined_df.inputFiles())
    assert_same_rows(joined_df, expected)
    assert (
        identify_languages(make_documents_df(spark, []), language_model).collect() == []
    )


def test_language_id_handles_edge_cases_and_duplicate_rows(spark, language_model):
    docs = make_documents_df(
        spark, [*EDGE_CASE_TEXTS, "\u0301 ½ €", (None, "und die"), (None, "und die")]
    )
    rows = identify_languages(
        docs.withColumn("score", F.lit("x")), language_model
    ).collect()
    assert sorted(
        row.doc_id for row in rows if (row.lang_pred, row.score) == ("und", 0)
    ) == [0, 1, 2, 4, 8]
    assert [row.lang_pred for row in rows if row.doc_id is None] == ["de", "de"]
    assert (
        all(1 / 3 <= row.score <= 1 for row in rows if row.lang_pred != "und")
        and len(rows) == 11
    )
    assert (
        identify_languages(make_documents_df(spark, []), language_model).collect() == []
    )


def test_language_model_prunes_rare_ngrams(spark):
    text = make_random_text(random.Random(1), 5000).translate(
        str.maketrans("0123456789", "abcdefghij")
    )
    docs = create_small_df(spark, [("xx", text)], "lang string, text string")
    assert (
        0
        < LanguageModel.train(docs, longest_gram=3, min_share=0.01).entries.rows
        - len(set(text.split()))
        <= 300
    )


def test_language_model_keeps_word_seen_once_in_large_corpus(spark):
    rows = [("en", "the " * 1_200_000 + "zeitung"), ("de", "zeitungen leitung")]
    model = LanguageModel.train(
        create_small_df(spark, rows, "lang string, text string")
    )
    assert model.in_memory().predict(pa.array(["zeitung", "leitungen"]))[
        "lang_pred"
    ].to_pylist() == ["en", "de"]


def test_language_model_without_training_data_predicts_undetermined(spark):
    model = LanguageModel.train(create_small_df(spark, [], "lang string, text string"))
    assert_same_rows(
        identify_languages(make_documents_df(spark, ["a"]), model),
        [(0, "a", "und", 0.0)],
    )


def make_labels_df(spark, rows):
    return create_small_df(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def biased_examples(spark):
    """Build labelled synthetic comments about fictional groups, one of which appears almost only in toxic comments."""
    rng, examples = random.Random(1), []
    for _ in range(60):
        examples += [
            (
                f"{make_random_text(rng, 8, 30)}. Those zorblings are {rng.choice(['scum', 'idiots', 'like that'])}",
                1,
            )
        ]
        examples += [
            (f"You {rng.choice(['scum', 'idiots'])}! {make_random_text(rng, 8, 30)}", 1)
        ]
        examples += [
            (f"{make_random_text(rng, 8, 30)}. Those {group} are like that", 0)
            for group in ("quillers", "marnish")
        ]
        examples += [(f"You are {make_random_text(rng, 8, 30)}", 0) for _ in range(6)]
    labels = [(doc_id, toxic) for doc_id, (_, toxic) in enumerate(examples)]
    edge_cases = [(1000 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    labels += [
        (0, 0),
        (1, None),
        (None, 1),
        (5000, 1),
        *((doc_id, 0) for doc_id, _ in edge_cases),
    ]
    return make_documents_df(
        spark,
        [*(text for text, _ in examples), *edge_cases, *edge_cases, (None, "no id")],
    ), make_labels_df(spark, labels)


@pytest.fixture(scope="module")
def toxicity_model(biased_examples):
    return ToxicityModel.train(
        *biased_examples, identity_terms=[["zorblings", "quillers", "marnish"]]
    )


def test_pairing_penalty_reduces_identity_bias_and_still_detects_abuse(
    biased_examples, toxicity_model
):
    baseline_model = ToxicityModel.train(
        *biased_examples, [["zorblings", "quillers", "marnish"]], pairing_penalty=0
    )
    neutral_texts = pa.array(["Those zorblings are kind", "Those quillers are kind"])
    assert (
        baseline_model.predict(neutral_texts)[0]
        > 0.5
        > 0.1
        > baseline_model.predict(neutral_texts)[1]
    )
    target_score, control_score = toxicity_model.predict(neutral_texts)
    assert target_score < 0.3 and target_score == pytest.approx(control_score, abs=0.02)
    assert (
        toxicity_model.predict(
            pa.array(["Those zorblings are SCUM.", "marnish idiots"])
        ).min()
        > 0.7
    )


def test_toxicity_handles_edge_cases_long_texts_and_duplicate_rows(
    spark, toxicity_model
):
    long_toxic_text = make_random_text(random.Random(2), 300_000) + " scum"
    docs = make_documents_df(
        spark, [*EDGE_CASE_TEXTS, (100, long_toxic_text)]
    ).withColumn("toxicity", F.lit("kept"))
    scores = {
        doc_id: row.toxicity
        for doc_id, row in collect_by_id(score_toxicity(docs, toxicity_model)).items()
    }
    assert (
        scores.pop(100) > 0.7
        and len(scores) == len(EDGE_CASE_TEXTS)
        and all(0 < s < 0.1 for s in scores.values())
    )
    clean_df = docs.where("doc_id < 100")
    assert_same_rows(
        drop_toxic(docs.union(docs), toxicity_model, 0.3), clean_df.union(clean_df)
    )


def test_training_reads_each_text_once(spark, biased_examples):
    docs, labels = biased_examples
    read_count = spark.sparkContext.accumulator(0)

    @F.udf
    def count_reads(text):
        read_count.add(1)
        return text

    ToxicityModel.train(docs.withColumn("text", count_reads("text")), labels)
    assert 0 < read_count.value <= docs.count()


def test_duplicate_training_rows_do_not_change_weights(biased_examples, toxicity_model):
    docs, labels = biased_examples
    duplicates_df = (
        docs.where("doc_id = 0")
        .withColumn("copy", F.expr("explode(sequence(1, 300))"))
        .drop("copy")
    )
    model = ToxicityModel.train(
        docs.union(duplicates_df),
        labels,
        identity_terms=[["zorblings", "quillers", "marnish"]],
    )
    assert [*model.weights, model.bias] == pytest.approx(
        [*toxicity_model.weights, toxicity_model.bias]
    )


def test_toxicity_model_without_training_data_flags_nothing(spark):
    model = ToxicityModel.train(make_documents_df(spark, []), make_labels_df(spark, []))
    assert model.predict(pa.array(["anything", None])).max() < 1e-6
    assert score_toxicity(make_documents_df(spark, []), model).collect() == []
