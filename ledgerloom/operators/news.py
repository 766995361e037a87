"""Statistics over scored news articles. Input rows are not deduplicated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    isnotnull,
    stddev_samp,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    when,
    xxhash64,
)

from ledgerloom.functions.dates import publication_time
from ledgerloom.functions.numbers import finite_or_null
from ledgerloom.operators.companies import with_attribute

# Sentiment with a sample standard deviation above this threshold is a fraud signal.
VOLATILE_SENTIMENT = 2

# A sketch with 2**14 entries is exact up to 16,384 articles and has a standard error of 0.8% beyond that.
_SKETCH_BITS = 14


def news_statistics(news: DataFrame) -> DataFrame:
    """Compute the mean, standard deviation and count of finite scores, and the range of valid dates, per company."""
    return (
        _cast_news(news)
        .groupBy("symbol")
        .agg(
            avg("score").alias("news_sentiment_score_mean"),
            stddev_samp("score").alias("news_sentiment_score_std"),
            count("score").alias("news_sentiment_score_count"),
            F.min("published").alias("news_date_min"),
            F.max("published").alias("news_date_max"),
        )
    )


def monthly_sentiment(news: DataFrame) -> DataFrame:
    """Aggregate article counts and sentiment by company and publication month. Supports streaming DataFrames."""
    return (
        _cast_news(news)
        .where("published IS NOT NULL")
        .groupBy("symbol", expr("trunc(date(published), 'month') AS month"))
        .agg(
            count("*").alias("articles"),
            count("score").alias("scored"),
            avg("score").alias("mean_score"),
            stddev_samp("score").alias("std_score"),
        )
        .withColumn("volatile", expr(f"(std_score > {VOLATILE_SENTIMENT}) IS TRUE"))
    )


def undated_news(news: DataFrame) -> DataFrame:
    """Return the articles whose publication time cannot be parsed."""
    return news.where(publication_time(col("date")).isNull())


def crawl_coverage(news: DataFrame, companies: DataFrame) -> DataFrame:
    """Count rows, companies and approximate distinct articles per exchange and crawl month.

    URLs are pre-aggregated into sketches, so even a high-volume company contributes one row per month to the
    join. A theta sketch retains the smallest hashes, so duplicates and row order do not affect its estimate.
    """
    url_hash = when(isnotnull("url"), xxhash64("url"))
    per_company = news.groupBy(
        "symbol", trunc("crawled_date", "month").alias("month")
    ).agg(
        count("*").alias("news_rows"),
        theta_sketch_agg(url_hash, _SKETCH_BITS).alias("addresses"),
    )
    return (
        with_attribute(per_company, companies, "exchange")
        .groupBy("exchange", "month")
        .agg(
            F.sum("news_rows").alias("news_rows"),
            theta_sketch_estimate(theta_union_agg("addresses", _SKETCH_BITS)).alias(
                "articles"
            ),
            count("*").alias("companies"),
        )
    )


def _cast_news(news: DataFrame) -> DataFrame:
    return news.select(
        "symbol",
        finite_or_null(col("sentiment_score")).alias("score"),
        publication_time(col("date")).alias("published"),
    )
