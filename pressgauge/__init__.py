"""Engagement and text analytics for news articles on Apache Spark."""
