"""Quality rules, classifier and language model on made-up texts, and by held-out accuracy."""

import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kestrel.llm import quality_classifier, quality_rules
from kestrel.session import read_table


@pytest.fixture(scope="session")
def tables_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_text_counts():
    line = "a b c # a b c"
    n, chars, symbols, dup_lines, repeats, *_ = quality_rules.text_counts(f"{line}\n\n{line}\n")
    assert (n, chars, symbols, dup_lines) == (14, 14, 2, 1)
    assert repeats == 14
    assert quality_rules.text_counts(None)[:5] == quality_rules.text_counts("")[:5] == (0, 0, 0, 0, 0)


def test_binomial_bound():
    # Without errors the bound has a closed form.
    assert quality_rules.upper_bound(0, 100, 0.05) == pytest.approx(1 - 0.05**0.01, abs=1e-9)
    assert quality_rules.upper_bound(5, 5, 0.05) == 1.0


def test_rules_reject_few_good_documents(spark, tables_dir):
    labels = read_table(spark, tables_dir, "labels")
    rows = quality_rules.quality_rules(spark, tables_dir).join(labels, "doc_id").where("quality = 1 and not base_failed")
    good, kept = rows.agg(F.count(F.lit(1)), F.count_if("kept")).first()
    assert kept >= 0.98 * good


def test_rules_keep_columns_and_rows_without_labels(spark, docs):
    kept = quality_rules.keep_good(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert kept.columns == docs.columns
    # The short texts go, and the long one, which repeats itself.
    assert {r.doc_id for r in kept.collect()} == {*range(15)}


def test_rules_apply_with_few_labels(spark):
    # Made-up texts: 241 good ones, the last without a label, and one full of symbols.
    plain = [" ".join(f"w{(i * 37 + j * j) % 9973}" for j in range(60)) for i in range(241)]
    rows = spark.createDataFrame([*enumerate(plain), (241, plain[0].replace(" w", " #w"))], "doc_id long, text string").withColumn("lang", F.lit("en"))
    labels = spark.range(240).select(F.col("id").alias("doc_id"), F.lit(1).alias("quality"))
    assert {r.doc_id for r in quality_rules.keep_good(rows, labels).collect()} == {*range(241)}
    # Too few labels for a proof.
    assert quality_rules.choose_cutoffs(rows, labels.where("doc_id < 140")) == []


def test_classifier_on_held_out_labels(spark, tables_dir):
    rows = quality_classifier.document_quality(spark, tables_dir).where("held_out").join(read_table(spark, tables_dir, "labels"), "doc_id")
    rows = rows.select("score", "quality", "predicted").toPandas()
    good, bad = (rows.score[rows.quality == q].to_numpy() for q in (1, 0))
    assert (good[:, None] > bad[None, :]).mean() > 0.9
    assert (rows.predicted == rows.quality).mean() > 0.85


def test_classifier_without_labels(spark, docs):
    net = quality_classifier.train(docs, spark.createDataFrame([], "doc_id long, quality int"))
    scores = [r.score for r in quality_classifier.quality_scores(docs, net).collect()]
    assert len(scores) == docs.count() and np.allclose(scores, 0.5)


def test_trusted_texts_outlast_a_growing_corpus(spark, tables_dir):
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    # The bound on unlabelled texts leaves 200 of them, hardly any with a label; the trusted ones stay.
    few = labels.where("doc_id % 4 = 0")
    net = quality_classifier.train(docs, few, most_unlabelled=200)
    rows = quality_classifier.quality_scores(docs, net).join(labels.where("doc_id % 4 > 0"), "doc_id").select("score", "quality").toPandas()
    good, bad = (rows.score[rows.quality == q].to_numpy() for q in (1, 0))
    assert (good[:, None] > bad[None, :]).mean() > 0.9
