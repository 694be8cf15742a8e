"""Annotators, trainable models and extension points for custom models."""
