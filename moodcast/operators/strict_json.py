"""Strict JSON parsing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodcast.operators.once import with_columns_once


def with_json(df: DataFrame, name: str, text: Column) -> DataFrame:
    """``df`` with column ``name``: ``text`` as a variant, null unless it is one JSON value.

    The parser stops after the first complete value and ignores what follows.
    So the text is read as the only element of a list, which text after the
    value breaks unless it closes the list itself. A text with a closing
    bracket is therefore read as the only member of an object as well. An
    object that repeats a key is valid and keeps the last value, for which
    the session's parser has to be told so.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    read = with_columns_once(df, df.columns, {
        "__listed": F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))),
        "__member": F.when(text.contains("]"), F.try_parse_json(F.concat(F.lit('{"k":'), text, F.lit("}"))).isNotNull()).otherwise(F.lit(True))})
    alone = F.try_variant_get("__listed", "$[1]", "variant").isNull() & F.col("__member")
    return read.select(*df.columns, F.when(alone, F.try_variant_get("__listed", "$[0]", "variant")).alias(name))
