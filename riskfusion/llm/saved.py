"""Saves and loads fitted corpus models so they can be applied to other corpora, labelled or not."""

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession

from riskfusion.session import create_local_dataframe
from riskfusion.storage import WRITE_OPTIONS, is_committed


def has_model(spark: SparkSession, folder: str | None) -> bool:
    """Return whether ``folder`` is set and contains a fully written model."""
    return folder is not None and is_committed(spark, f"{folder}/description")


def save_model_metadata(
    spark: SparkSession, folder: str, kind: str, **fields: object
) -> None:
    """Overwrite a model's metadata. Call this after writing any other artifacts, as it marks the model complete."""
    metadata_df = create_local_dataframe(
        spark, [(json.dumps({"kind": kind, **fields}),)], "value string"
    )
    metadata_df.write.options(**WRITE_OPTIONS).mode("overwrite").text(
        f"{folder}/description"
    )


def load_model_metadata(spark: SparkSession, folder: str, kind: str) -> dict:
    """Load the metadata of the model in ``folder``, which must be complete and of the given ``kind``."""
    if not has_model(spark, folder):
        raise FileNotFoundError(f"no saved model in {folder}")
    fields = json.loads(spark.read.text(f"{folder}/description").first().value)
    if (saved_kind := fields.pop("kind")) != kind:
        raise ValueError(
            f"{folder} holds a model of the kind '{saved_kind}', not '{kind}'"
        )
    return fields


def load_or_fit(
    spark: SparkSession, folder: str | None, kind: str, fit: Callable[[], Any]
) -> Any:
    """Load a small JSON-serializable model from ``folder``. If there is none, fit it and save it if a folder is set."""
    if has_model(spark, folder):
        return load_model_metadata(spark, folder, kind)["model"]
    model = fit()
    if folder is not None:
        save_model_metadata(spark, folder, kind, model=model)
    return model
