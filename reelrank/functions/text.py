"""Text folding for tag texts typed by users.

Spark has no built-in Unicode normalisation, so NFC composition is a small Arrow-batched pandas
UDF. Callers apply it to distinct texts only, never to every row.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf


@pandas_udf("string")
def nfc(texts: pd.Series) -> pd.Series:
    """Unicode NFC form of each text (composed accents); NULL stays NULL."""
    return texts.map(lambda t: unicodedata.normalize("NFC", t) if isinstance(t, str) else t)


def fold_text(c) -> Column:
    """NFC form, lower case, no leading or trailing space, inner white space runs as one space."""
    text = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(F.regexp_replace(nfc(text), r"\s+", " ")))
