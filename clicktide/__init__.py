"""Clickstream ingestion, segmentation and dashboards on Apache Spark."""
