"""Tests for model training, persistence and inference, evaluated on held-out data."""

import math
import random

import numpy as np
import pandas as pd
import pytest

from ledgerloom.figures import COMPANY_TYPES
from ledgerloom.jobs import company_types, merges
from ledgerloom.models.forest import Forest, TrainingSet, with_split
from ledgerloom.models.sentiment import fit_sentiment, held_out_error, with_sentiment
from ledgerloom.session import create_small_dataframe
from ledgerloom.sources.tables import SCHEMAS
from tests.odd_rows import DAY, normalize_nfd, add_row_numbers
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    failing_once,
    list_data_files,
    records,
)

MIN_F1_SCORES = {"health": 0.9, "fraud": 0.7}
LABEL_COLUMNS = {"health": "is_healthy", "fraud": "is_fraud"}


def f1(pdf: pd.DataFrame) -> float:
    return 2 * (pdf.label * pdf.prediction).sum() / (pdf.label + pdf.prediction).sum()


def test_split_depends_on_seed_not_partitioning(spark):
    df = spark.range(1000)
    split = dict(with_split(df, "id", 0.2).collect())
    assert dict(with_split(df.repartition(7), "id", 0.2).collect()) == split
    assert dict(with_split(df, "id", 0.2, seed=1).collect()) != split


def test_predict_raises_without_saved_model(spark, tables, output_dir):
    with pytest.raises(FileNotFoundError, match="No model is saved"):
        company_types.predict_company_types(spark, tables(), model=output_dir)


def test_classifier_learns_new_segments_and_pipeline_resumes(
    spark, sample_dir, output_dir
):
    with failing_once(company_types, "fit_company_model"):
        company_types.segment_then_classify(spark, sample_dir, output_dir)
    completed_files = list_data_files(output_dir, "panel", "scaled", "assignments")
    result = pd.DataFrame(
        records(company_types.segment_then_classify(spark, sample_dir, output_dir))
    )
    assert (
        list_data_files(output_dir, "panel", "scaled", "assignments") == completed_files
    )
    assert len(result) == len(run_sql_definition("company_directory", sample_dir))
    assert list(result.label) == [COMPANY_TYPES[cluster] for cluster in result.cluster]
    held_out = result[result.split == "test"]
    assert (held_out.label == held_out.prediction).mean() >= (
        0.8 if len(held_out) >= 300 else 0.6
    )


def test_segmentation_returns_empty_with_too_few_companies(spark, tables):
    input_dir = tables(
        statement_lines=add_row_numbers(
            *((symbol, "Doanh thu", "2023", "1", DAY) for symbol in "ABCD")
        )
    )
    assert company_types.segment_then_classify(spark, input_dir).isEmpty()


@pytest.mark.parametrize("only_class", ["a", "c"])
def test_forest_predicts_single_class_with_null_and_constant_features(
    spark, only_class
):
    rows = [(row_id, float(row_id), 1.0, None, only_class) for row_id in range(5)]
    df = create_small_dataframe(
        spark,
        "id int, varied double, constant double, absent double, label string",
        rows,
    )
    train = TrainingSet.of(df, "id", ["varied", "constant", "absent"])
    forest = Forest.fit(train, "label", ["a", "b", "c"], balanced=True)
    assert forest.with_probabilities(df).first().probabilities == [
        name == only_class for name in "abc"
    ]
    assert_same_rows(
        forest.importances(spark),
        [("absent", 0, 1), ("constant", 0, 2), ("varied", 0, 3)],
    )


def test_empty_training_set_raises(spark):
    with pytest.raises(ValueError, match="no training rows"):
        TrainingSet.of(
            create_small_dataframe(spark, "id int, x double, label int", []),
            "id",
            ["x"],
        )


def test_training_rows_are_capped_and_partitioned_deterministically(spark):
    def get_partition_assignments(num_partitions: int) -> list:
        train = TrainingSet.of(
            spark.range(0, 9000, 1, num_partitions).selectExpr("id", "id / 1 AS x"),
            "id",
            ["x"],
            3000,
        )
        assert train.scaler.moments["x"][0] == 4499.5
        return train.rows.selectExpr("id", "spark_partition_id() AS task").collect()

    rows = get_partition_assignments(1)
    assert rows == get_partition_assignments(7)
    assert len(rows) == pytest.approx(3000, rel=0.05) and {
        row.task for row in rows
    } == {0, 1, 2}


def test_sentiment_model_learns_from_article_text(spark):
    # Synthetic articles whose score depends on whether the summary says "profit rises" or "loss rises".
    rng = random.Random(9)
    filler_words = "công ty năm quý cổ phiếu thị trường báo cáo ngân hàng".split()

    def make_article(score):
        title = " ".join(rng.choices(filler_words, k=6))
        return (
            "A",
            title,
            None,
            "lãi tăng" if score > 0 else "lỗ tăng",
            None,
            score + rng.gauss(0, 0.3),
            DAY,
        )

    unscored = [
        ("A", "lãi", None, None, None, score, DAY)
        for score in (None, math.nan, math.inf)
    ]
    news_df = create_small_dataframe(
        spark, SCHEMAS["news_articles"], [*map(make_article, [1, -1] * 300), *unscored]
    )
    model = fit_sentiment(news_df)
    metrics = held_out_error(news_df).first()
    assert metrics.texts > 50 and metrics.lexicon_rmse < 0.8 * metrics.mean_rmse
    held_out = [
        (title, summary, score)
        for _, title, _, summary, _, score, _ in map(make_article, [1, -1] * 50)
    ]
    edge_cases = [
        (None, None, 0.0),
        (normalize_nfd("LỖ TĂNG"), None, -1.0),
        ("", "báo cáo " * 20_000 + "lãi tăng", 1.0),
    ]
    articles_df = create_small_dataframe(
        spark,
        "id bigint, title string, summary string, truth double",
        add_row_numbers(*held_out, *edge_cases),
    )
    scored_pdf = pd.DataFrame(records(with_sentiment(articles_df, model, key=["id"])))
    assert len(scored_pdf) == 103
    assert np.corrcoef(scored_pdf.truth, scored_pdf.sentiment_score)[0, 1] > 0.9
    assert (scored_pdf.sentiment_score - scored_pdf.truth).abs().mean() < 0.4
    scores_by_label = scored_pdf.set_index("truth").sentiment_score
    assert (
        scores_by_label[-1.0] < -0.5 < scores_by_label[0.0] < 0.5 < scores_by_label[1.0]
    )


def test_scores_every_new_article(spark, rough_dir):
    scored_df = merges.score_new_articles(spark, rough_dir)
    assert_same_rows(
        scored_df.drop("sentiment_score"), merges.merge_news(spark, rough_dir)
    )
    assert all(math.isfinite(row.sentiment_score) for row in scored_df.collect())
