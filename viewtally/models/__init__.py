"""Segmentation, prediction and scoring models trained on viewing behaviour. Results are deterministic across reruns."""
