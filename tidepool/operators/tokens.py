"""Lines to tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tidepool.functions.text import split_whitespace


def explode_tokens(df: DataFrame, line_col: str = "line", keep: list[str] | None = None,
                   with_pos: bool = False, token_col: str = "word") -> DataFrame:
    """One row per token of ``line_col``; a null line gives no rows.

    ``keep`` lists columns carried to every token row.  ``with_pos`` adds the
    token's 0-based position in its line as ``pos``.
    """
    keep = keep or []
    toks = split_whitespace(F.col(line_col))
    if with_pos:
        return df.select(*keep, F.posexplode(toks).alias("pos", token_col)).withColumn("pos", F.col("pos").cast("int"))
    return df.select(*keep, F.explode(toks).alias(token_col))
