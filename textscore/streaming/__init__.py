"""Structured Streaming jobs. Each checkpoints its progress and can safely be stopped or killed at any time."""
