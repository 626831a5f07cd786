"""Save and load a fitted classifier as a single file, for scoring other corpora later."""

from __future__ import annotations

import io
from dataclasses import fields
from typing import Self

import numpy as np
from pyspark.sql import SparkSession

from tallygate.filesystem import read_file, write_file


class SerializableMixin:
    """Adds `save` and `load` to a dataclass of arrays and tuples.

    The file contains only data, with no executable code.
    """

    def save(self, spark: SparkSession, path: str) -> None:
        buffer = io.BytesIO()
        np.savez_compressed(buffer, **vars(self))
        write_file(spark, path, buffer.getvalue())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        state = dict(np.load(io.BytesIO(read_file(spark, path))))
        tuple_fields = (
            field.name for field in fields(cls) if field.type.startswith("tuple")
        )
        return cls(
            **state | {name: tuple(state[name].tolist()) for name in tuple_fields}
        )
