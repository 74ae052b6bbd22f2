"""Query ids and default candidate pages.

A query text maps to the MD5 digest of its UTF-8 bytes, read as an unsigned 128-bit
big-endian integer, modulo the id space (10,000 by default). Spark has no 128-bit
integers, so the digest is split into four 32-bit words w0..w3 and the remainder is
taken of ``w0*2^96 + w1*2^64 + w2*2^32 + w3`` with each power reduced first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

QUERY_ID_SPACE = 10_000
PAGE_SIZE = 10


def _word(digest: Column, i: int) -> Column:
    return F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint")


def query_id(text: Column, space: int = QUERY_ID_SPACE) -> Column:
    """MD5 of the text modulo `space`; null text gives null."""
    digest = F.md5(F.encode(text, "UTF-8"))
    weights = [pow(2, 96, space), pow(2, 64, space), pow(2, 32, space), 1]
    total = None
    for i, w in enumerate(weights):
        term = F.pmod(_word(digest, i), F.lit(space)) * F.lit(w)
        total = term if total is None else total + term
    return F.pmod(total, F.lit(space)).cast("bigint")


def candidate_page(query: Column, size: int = PAGE_SIZE) -> Column:
    """The default candidates of a query id: `size` consecutive ids starting at it."""
    return F.sequence(query, query + F.lit(size - 1))
