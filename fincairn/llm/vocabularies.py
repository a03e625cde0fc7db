"""Vocabulary files of public tokenizers, read once and sent to the executors.

A file's size is fixed (one to two megabytes), whatever the corpus holds, so
its content travels as a broadcast variable and executors need no copy.
"""

from __future__ import annotations

import os

from pyspark import Broadcast
from pyspark.sql import SparkSession


def vocabulary(spark: SparkSession, name: str, folder: str | None = None) -> Broadcast:
    """Bytes of vocabulary file ``name`` in ``folder`` (default: the folder that TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return spark.sparkContext.broadcast(file.read())
