"""Column expressions shared by the plans.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from emporia.functions.keys import float_id_to_long, text_id_to_long
from emporia.functions.money import line_revenue, percent_of, percent_of_exact
from emporia.functions.time import (
    EPOCH_NTZ,
    day_of_month_label,
    daypart,
    epoch_millis_to_timestamp,
    month_label,
    weekday_number,
)

__all__ = [
    "EPOCH_NTZ",
    "day_of_month_label",
    "daypart",
    "epoch_millis_to_timestamp",
    "float_id_to_long",
    "line_revenue",
    "month_label",
    "percent_of",
    "percent_of_exact",
    "text_id_to_long",
    "weekday_number",
]
