"""Strict text-to-number parsing.

``try_cast`` accepts forms such as ``'1d'``, ``'Infinity'`` or ``' 1 '``; the
station formats only allow plain decimals, so the text is checked first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal: optional sign, digits, optional point and digits.
PLAIN_DECIMAL = r"^[-+]?[0-9]+(\.[0-9]*)?$"
# A number inside free text, as the header heuristics read it.
NUM = r"[-+]?\d+\.?\d*"


def parse_plain_decimal(text: Column) -> Column:
    """The double of ``text`` when it is a plain decimal, else NULL."""
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("double"))
