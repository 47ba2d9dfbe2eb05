"""Performance helpers for Spark code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def force_codegen_split(value: Column) -> Column:
    """Return an equivalent expression that Spark compiles into a separate method.

    Repeating the expression in a projection triggers subexpression elimination, which moves it to
    its own method. Inlining many long expressions instead produces a single method over 8,000
    bytes, which the JVM won't JIT-compile, so it runs several times slower.
    """
    return F.greatest(value, value)
