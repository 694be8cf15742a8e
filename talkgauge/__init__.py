"""Sentiment, tag and summary analytics for video transcripts, on Apache Spark."""

__version__ = "0.1.0"
