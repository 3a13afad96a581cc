"""Save and load trained models. They are small, so they are stored as JSON for portability."""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from viewtally import storage


def save_json(spark: SparkSession, folder: str, name: str, content: dict) -> None:
    """Write ``content`` to ``<name>.json`` in ``folder``. An existing model is never overwritten."""
    storage.write_text(
        spark, folder, f"{name}.json", json.dumps(content, indent=2, ensure_ascii=False)
    )


def load_json(spark: SparkSession, folder: str, name: str) -> dict:
    return json.loads(storage.read_text(spark, storage.join(folder, f"{name}.json")))
