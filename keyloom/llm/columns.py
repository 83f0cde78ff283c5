"""Pass a caller's columns through an operator without name collisions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _passthrough_alias(position: int) -> str:
    return f"carried_{position}"


def alias_passthrough_columns(df: DataFrame, *input_cols: str) -> DataFrame:
    """Alias all columns except ``input_cols`` so they cannot collide with an operator's intermediate columns."""
    return df.toDF(
        *(
            name.lower() if name.lower() in input_cols else _passthrough_alias(i)
            for i, name in enumerate(df.columns)
        )
    )


def restore_passthrough_columns(
    result_df: DataFrame, original_df: DataFrame, *added_cols: str
) -> DataFrame:
    """Undo :func:`alias_passthrough_columns` and append ``added_cols``, replacing original columns of the same name."""
    result_cols = set(result_df.columns)
    restored_cols = [
        F.col(
            _passthrough_alias(i) if _passthrough_alias(i) in result_cols else name
        ).alias(name)
        for i, name in enumerate(original_df.columns)
        if name.lower() not in added_cols
    ]
    return result_df.select(*restored_cols, *added_cols)
