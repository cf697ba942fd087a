"""Small helpers the text operators share."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder."""
    return spark.read.parquet(f"{base}/{name}.parquet")


def set_aside(docs: DataFrame, used: Sequence[str]) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """``docs`` with all columns but ``used`` named by number, and a function that gives a result their names back.

    So no column that an operator makes meanwhile can clash with one of its caller.  Of two columns
    with one name in the end, the operator's stays."""
    numbered = {c: f"column {i}" for i, c in enumerate(docs.columns) if c not in used}
    names = {n: c for c, n in numbered.items()}

    def restored(result: DataFrame) -> DataFrame:
        return result.select(*(F.col(f"`{c}`").alias(names.get(c, c)) for c in result.columns if names.get(c) not in result.columns))

    return docs.withColumnsRenamed(numbered), restored


def literal_rows(spark: SparkSession, rows: Sequence[Sequence], names: Sequence[str]) -> DataFrame:
    """A fixed table as a constant of the plan, so that no Python runs to produce it."""
    structs = [F.struct(*(F.lit(v).alias(n) for n, v in zip(names, row))) for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))


def hash_with_later(left: Column, right: Column, shift: int) -> Column:
    """Hashes of each element of ``left`` with the one ``shift`` places on in ``right``."""
    n = F.greatest(F.size(right) - shift, F.lit(0))
    return F.zip_with(F.slice(left, F.lit(1), n), F.slice(right, F.lit(1 + shift), n), lambda a, b: F.xxhash64(a, b))


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """The bytes of a vocabulary file; ``folder`` defaults to the TOKENIZER_DIR variable.

    The session's own process reads the file and tasks receive its bytes, so
    executors need no copy of it."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()
