"""Save and load fitted models, so a model trained in one application can be reused by others.

Each model directory stores arrays as a Parquet table and metadata as JSON. Nothing is pickled, so loading runs no code.
"""

import io
import json

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from plaudit.runtime import files

METADATA_FILE = "model.json"

Arrays = dict[str, np.ndarray]


def save_model(
    spark: SparkSession,
    model_dir: str,
    kind: str,
    fields: dict,
    arrays: Arrays,
    **tables: DataFrame,
) -> None:
    """Save a model to a new directory, writing each of `tables` to a subdirectory of the same name.

    The metadata file is written last and acts as the commit marker.
    """
    if files.glob_paths(spark, model_dir):
        raise FileExistsError(model_dir)
    serialised = pa.array(
        [_serialise_arrays(values) for values in arrays.values()], pa.binary()
    )
    arrays_df = spark.createDataFrame(
        pa.table({"name": pa.array(list(arrays), pa.string()), "npy": serialised})
    )
    for name, table in {"arrays": arrays_df.coalesce(1), **tables}.items():
        table.write.parquet(f"{model_dir}/{name}")
    files.write_text(
        spark,
        f"{model_dir}/{METADATA_FILE}",
        json.dumps({"kind": kind, "fields": fields}),
    )


def load_model(spark: SparkSession, model_dir: str, kind: str) -> tuple[dict, Arrays]:
    """Load a saved model's fields and arrays. Raise if the model is incomplete or does not match `kind`."""
    [metadata_path] = files.require_paths(
        spark, f"{model_dir}/{METADATA_FILE}", "saved model"
    )
    metadata = json.loads(files.read_text(spark, metadata_path))
    if metadata.get("kind") != kind:
        raise ValueError(f"{model_dir} holds no {kind}")
    array_rows = spark.read.parquet(f"{model_dir}/arrays").collect()
    return metadata["fields"], {
        name: np.load(io.BytesIO(content)) for name, content in array_rows
    }


def _serialise_arrays(values: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, values, allow_pickle=False)
    return buffer.getvalue()
