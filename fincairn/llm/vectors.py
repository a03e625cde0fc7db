"""Integer vectors from a table of embeddings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def integer_vectors(table: DataFrame, scale: int, column: str = "embedding") -> DataFrame:
    """The table with ``vector``, each component of ``column`` times ``scale`` and rounded down, in place of it.

    Rows whose vector is null or holds a null, infinite or undefined component go.
    """
    finite = f"forall(`{column}`, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    vector = f"transform(`{column}`, x -> floor({scale} * double(x)))"
    return table.where(f"`{column}` is not null and {finite}").select(*(F.col(f"`{x}`") for x in table.columns if x not in (column, "vector")), F.expr(vector).alias("vector"))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as the rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return pc.list_flatten(column).to_numpy(zero_copy_only=False).reshape(len(column), -1)
