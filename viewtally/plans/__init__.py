"""Batch jobs that build, store and maintain contract profiles."""
