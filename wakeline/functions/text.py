"""Tokenizers for full-text search."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wakeline.functions.columns import ColumnOrName

# A token is a maximal run of letters, marks, numbers and underscores.
TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}_]+"


def tokens(text: ColumnOrName) -> Column:
    """Split text into lowercase tokens, in order, without normalization or stemming.

    Null input returns an empty array.
    """
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN_PATTERN), 0
    )
