"""A compact, collision-resistant identity for a log record."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from accesslake.schema import RECORD_KEY


def record_digest(columns: list[str] = RECORD_KEY) -> Column:
    """SHA-256 of the record's seven parts, each prefixed by its length so that
    no two different records share the encoded text. 32 bytes per record, which
    keeps de-duplication state small however long URLs and agents are."""
    encoded = F.concat(*[F.concat(F.length(F.col(c)).cast("string"), F.lit(":"), F.col(c))
                         for c in columns])
    return F.unhex(F.sha2(encoded, 256))
