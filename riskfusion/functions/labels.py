"""Label encoding and decoding with a fixed, data-independent label order."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskfusion.presets import RISK_LEVELS


def encode_label(column: str, labels: Sequence[str] = RISK_LEVELS) -> Column:
    """Return the zero-based index of the column's value in ``labels``, or null for an unknown label."""
    label = F.col(column)
    return F.coalesce(
        *(F.when(label == name, index) for index, name in enumerate(labels))
    )


def decode_label(index: Column | str, labels: Sequence[str] = RISK_LEVELS) -> Column:
    """Return the label at ``index``, or null if it is out of range."""
    return F.get(F.lit(list(labels)), index)
