"""Keys of documents, of which some have no id."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def document_key() -> Column:
    """``doc_id``, or for a row without one a fingerprint of its text from 2**62 up, so that real ids come first."""
    text = F.xxhash64(F.col("text").cast("string"))
    return F.coalesce(F.col("doc_id").cast("bigint"), text.bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62)))
