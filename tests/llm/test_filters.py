"""Test the quality rule cascade and the toxicity model."""

import os
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from kinfold.llm import reports
from kinfold.llm.quality import (
    RULES,
    QualityRule,
    apply_quality_rules,
    order_rules,
    run_cascade,
)
from kinfold.llm.toxicity import MARGINS, Dictionaries, ToxicityModel
from tests.llm import brute_force
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_words,
)

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Synthetic low-quality texts, keyed by the rule that should reject them.
LOW_QUALITY_TEXTS = {
    "too_short": "only a few words",
    "repeated_phrases": " ".join(random_words(0, 20) * 2),
    "repeated_lines": "\nmenu\nhome\n".join(random_words(0, 20)),
    "symbols": " ".join(f"{word}$$" for word in random_words(0, 40)),
    "shouting": " ".join(f"LOUDLY{word}" for word in random_words(0, 40)),
    "odd_word_length": " ".join(word * 9 for word in random_words(0, 40)),
    "few_letters": " ".join(word[1:] for word in random_words(0, 40)),
    "cut_off_lines": "...\n".join(random_words(0, 40)),
    None: " ".join(random_words(0, 40)),
}


def test_measures(spark, limits):
    lines = [
        "a b\n\n \na b\na b \n\na b\r\n \n",
        "a b c d e a b c d e",
        "a b c d",
        "e a b c d e",
    ]
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *LOW_QUALITY_TEXTS.values(),
                *lines,
                *(" ".join(random_words(n, 60, 3)) for n in range(20)),
            ]
        )
    )
    actual = collect_by_id(
        apply_quality_rules(make_documents(spark, texts), report=MEASURES), *MEASURES
    )
    assert actual == {
        doc_id: brute_force.quality_measures(text) for doc_id, text in texts.items()
    }


def test_each_rule_rejects_its_example_and_filtering_is_order_independent():
    texts = pa.array(LOW_QUALITY_TEXTS.values())
    assert run_cascade(texts, RULES)["rejected_by"].tolist() == list(LOW_QUALITY_TEXTS)
    assert run_cascade(texts, RULES[::-1])["kept"].tolist() == [
        name is None for name in LOW_QUALITY_TEXTS
    ]


def test_rejected_texts_skip_later_rules():
    seen = []
    spy_rule = QualityRule(
        "watcher",
        lambda measures: seen.extend(measures.texts.to_pylist())
        or measures.n_words < 0,
    )
    run_cascade(pa.array(LOW_QUALITY_TEXTS.values()), [*RULES, spy_rule])
    assert seen == [LOW_QUALITY_TEXTS[None]]


def test_rules_are_ordered_by_rejections_per_cost(spark):
    def make_rule(name, cpu_seconds, predicate):
        def evaluate_with_delay(measures):
            deadline = time.thread_time() + cpu_seconds
            while time.thread_time() < deadline:
                pass
            return predicate(measures.n_words)

        return QualityRule(name, evaluate_with_delay)

    rules = [
        make_rule("dear", 0.3, lambda n: n > 10),
        make_rule("redundant", 0.01, lambda n: n < 30),
        make_rule("modest", 0.01, lambda n: n > 80),
        make_rule("best", 0.01, lambda n: n < 60),
    ]
    docs = make_documents(spark, {n: "x " * n for n in range(100)}, partitions=1)
    assert [rule.name for rule in order_rules(docs, rules, ["n_words"], 100)] == [
        "best",
        "modest",
        "dear",
        "redundant",
    ]


def test_quality_verdicts_on_sample(spark, sample, sample_texts):
    labels = collect_by_id(
        reports.read_table(spark, sample.folder, "labels"), "quality"
    )
    label_matches = []
    for doc_id, *measures, base_failed, kept in reports.quality_verdicts(
        spark, sample.folder
    ).collect():
        assert tuple(measures) == brute_force.quality_measures(sample_texts[doc_id])
        assert base_failed == (measures[0] < 10 or 5 * measures[4] > measures[0])
        assert not (base_failed and kept)
        label_matches += (
            [kept == labels[doc_id]] if doc_id in labels and not base_failed else []
        )
    assert np.mean(label_matches) > 0.98


def test_suspected_word_has_smaller_margin_than_toxic_word():
    # The insults are made up for the test.
    dictionaries = Dictionaries.of_words(
        toxic=["grobnik"], suspected=["snerdle"], ordinary=["weather"]
    )
    toxic, suspected, unknown, ordinary = dictionaries.margins(
        [b"grobnik", b"snerdle", b"harvest", b"weather"]
    )
    assert toxic >= MARGINS[-1] > suspected >= MARGINS[0] > unknown > ordinary


@pytest.fixture(scope="module")
def rude_model(spark):
    """Fit a toxicity model on synthetic documents, where every fifth document contains two made-up insults."""
    insults = ["Grobnik!", "snerdle", "plofwart,"]
    texts = {
        n: " ".join(
            random_words(n, 60) + (insults * 2)[n % 3 : n % 3 + 2] * (n % 5 == 0)
        )
        for n in range(400)
    }
    rows = [
        *((n, int(n % 5 == 0)) for n in texts),
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
        (999, 1),
    ]
    return ToxicityModel.fit(
        make_documents(spark, texts),
        spark.createDataFrame(rows, "doc_id bigint, toxic int"),
    )


def test_toxicity_is_detected_anywhere_in_text(spark, rude_model, limits):
    long_text = " ".join(random_words(1000, 20_000))
    passage = " you SNERDLE, you grobnik" * 4
    texts = dict(enumerate([*EDGE_CASE_TEXTS, long_text])) | {
        -1: long_text + passage,
        -2: " ".join(random_words(1001, 50)) + passage,
    }
    actual = collect_by_id(
        rude_model.score(make_documents(spark, texts)), "predicted", "score"
    )
    assert {doc_id for doc_id, (predicted, _) in actual.items() if predicted} == {
        -1,
        -2,
    }
    assert actual[0] == actual[1] == (0, 0.0)


@pytest.mark.parametrize("labelled", ["false", "true"])
def test_predicts_no_toxicity_without_positive_examples(spark, labelled):
    docs = make_documents(spark, enumerate(EDGE_CASE_TEXTS))
    model = ToxicityModel.fit(
        docs, docs.filter(labelled).select("doc_id", lit(0).alias("toxic"))
    )
    assert model.score(docs).filter("predicted = 1").isEmpty()


def test_held_out_recall_and_precision(spark, sample):
    folder = os.path.join(os.path.dirname(sample.folder), "sf0.1")
    scores = reports.toxicity_scores(spark, folder).filter("held_out")
    rows = scores.join(reports.read_table(spark, folder, "labels"), "doc_id").toPandas()
    assert rows.predicted[rows.toxic == 1].mean() > 0.9
    assert rows.toxic[rows.predicted == 1].mean() > 0.95


def test_held_out_labels_do_not_leak_into_training(spark, sample, tmp_path):
    flipped = when(reports.is_held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    reports.read_table(spark, sample.folder).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels = reports.read_table(spark, sample.folder, "labels")
    labels.withColumn("toxic", flipped).write.parquet(f"{tmp_path}/labels.parquet")
    original_model, flipped_model = (
        reports.fit_toxicity(spark, folder) for folder in (sample.folder, tmp_path)
    )
    assert original_model.dictionaries == flipped_model.dictionaries
    assert original_model.weights == pytest.approx(flipped_model.weights)
