"""Segment model scoring, training and evaluation."""
