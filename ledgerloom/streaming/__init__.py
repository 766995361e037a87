"""Streaming jobs that incrementally update stored results.

Each job takes ``(spark, input_dir, output_dir)``, processes the files not yet recorded in its checkpoint,
stops, and returns the stored result. A rerun, on a schedule or after a failure, resumes from the checkpoint.
Crawls arrive months late and must still be included, so there are no watermarks; state is one small row per key.
"""

from ledgerloom.streaming.filings import raise_fraud_alerts
from ledgerloom.streaming.news import track_articles, track_monthly_sentiment
from ledgerloom.streaming.statements import track_canonical_lines, track_health_scores

__all__ = [
    "raise_fraud_alerts",
    "track_articles",
    "track_canonical_lines",
    "track_health_scores",
    "track_monthly_sentiment",
]
