"""Carrying columns of any name through a job that needs columns of its own."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def number_columns(frame: DataFrame, **computed: Column) -> tuple[DataFrame, list[str]]:
    """``computed`` columns, then all of the frame's under numbered names, and those names.

    Select the numbered names at the end of the job and rename them with ``toDF``.
    """
    own = [f"_{i}" for i in range(len(frame.columns))]
    named = [column.alias(name) for name, column in computed.items()]
    return frame.select(*named, "*").toDF(*computed, *own), own
