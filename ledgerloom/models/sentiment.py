"""Lexicon-based sentiment scoring for new articles, on the same scale as previously scored articles.

The lexicon is fitted in a single aggregation. Terms are unigrams and bigrams, since most Vietnamese
terms have two syllables. A term's *effect* is the average deviation from the mean score among the
articles that contain it. If the stored scores are independent of the text, effects are small and every
new article scores close to the mean.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    avg,
    col,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    regexp_extract_all,
    sqrt,
    xxhash64,
)

from ledgerloom.functions.numbers import finite_or_null, zero_if_null
from ledgerloom.functions.text import normalize_text
from ledgerloom.models.forest import with_split
from ledgerloom.operators.skew import join_lookup
from ledgerloom.sources.storage import materialize

# Additive smoothing: this pseudo-count of neutral articles shrinks the effects of rare terms toward zero.
NEUTRAL_ARTICLES = 20

_WORD = r"\p{L}++"
_WORD_PAIR = rf"(?<!\p{{L}})(?=({_WORD} {_WORD}))"


@dataclass(frozen=True)
class Lexicon:
    """A fitted sentiment model: the ``mean`` training score and a lookup table of ``term`` to ``effect``."""

    mean: float
    effects: DataFrame


def fit_sentiment(news: DataFrame) -> Lexicon:
    """Fit a lexicon on the stored articles with a finite score, deduplicated by title and summary."""
    scores = news.groupBy("title", "summary").agg(
        avg(finite_or_null(col("sentiment_score"))).alias("score")
    )
    texts = materialize(scores.where("score IS NOT NULL"), "scored-texts")
    mean = texts.select(zero_if_null(avg("score"))).first()[0]
    effect = F.sum(col("score") - mean) / (count("*") + NEUTRAL_ARTICLES)
    return Lexicon(
        mean, _extract_terms(texts, "score").groupBy("term").agg(effect.alias("effect"))
    )


def with_sentiment(
    articles: DataFrame, lexicon: Lexicon, key: Sequence[str] = ("symbol", "url")
) -> DataFrame:
    """Add ``sentiment_score``, computed from the full title and summary. ``key`` must be unique per article.

    The score is the lexicon mean plus the weighted average of the article's term effects. Each effect is
    weighted by its square, so neutral words do not dilute a strongly polarized term in a long text.
    """
    effects = join_lookup(
        _extract_terms(articles, *key), lexicon.effects, ["term"], "inner"
    )
    weighted_effect = expr(
        "try_divide(sum(pow(effect, 3)), sum(pow(effect, 2))) AS leaning"
    )
    return articles.join(
        effects.groupBy(*key).agg(weighted_effect), list(key), "left"
    ).select(
        *articles.columns,
        (zero_if_null(col("leaning")) + lexicon.mean).alias("sentiment_score"),
    )


def held_out_error(news: DataFrame, test_fraction: float = 0.2) -> DataFrame:
    """Return one row with the RMSE of the lexicon and of a mean baseline on a held-out test set."""
    texts = with_split(
        news.withColumn("text_id", xxhash64("title", "summary")),
        "text_id",
        test_fraction,
    )
    lexicon = fit_sentiment(texts.where("split = 'train'"))
    actual = avg(finite_or_null(col("sentiment_score"))).alias("actual")
    test = (
        texts.where("split = 'test'")
        .groupBy("text_id", "title", "summary")
        .agg(actual)
        .dropna(subset="actual")
    )
    return with_sentiment(test, lexicon, ["text_id"]).select(
        count("*").alias("texts"),
        sqrt(avg((col("sentiment_score") - col("actual")) ** 2)).alias("lexicon_rmse"),
        sqrt(avg((lexicon.mean - col("actual")) ** 2)).alias("mean_rmse"),
    )


def _extract_terms(articles: DataFrame, *keep_cols: str) -> DataFrame:
    """Tokenize articles into unigrams and bigrams, returning one row per article and distinct ``term``."""
    words = regexp_extract_all("text", lit(_WORD), 0)
    bigrams = regexp_extract_all("text", lit(_WORD_PAIR), 1)
    texts = articles.withColumn(
        "text", normalize_text(concat_ws("\n", "title", "summary"))
    )
    return texts.select(*keep_cols, explode(array_union(words, bigrams)).alias("term"))
