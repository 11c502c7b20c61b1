"""Features shared by several models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxstrata.functions.series import clip
from fxstrata.operators.gold import daily_changes

# Pairs with a shorter history are not modelled.
MIN_OBSERVATIONS = 20

# In percent. Without clipping, one misplaced decimal point would outweigh years of real changes.
CHANGE_LIMIT = 5.0


def clipped_change() -> Column:
    """Clip `rate_change_pct` to plus or minus `CHANGE_LIMIT`."""
    return clip(F.col("rate_change_pct"), CHANGE_LIMIT)


def clipped_changes(silver: DataFrame) -> DataFrame:
    """Return rates with their clipped daily `change`, excluding each pair's first row."""
    return daily_changes(silver).withColumn("change", clipped_change())
