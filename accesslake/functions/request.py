"""Parts of the request line, paths and referring hosts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def request_tokens(request: Column) -> list[Column]:
    """method, endpoint and protocol: tokens 0, 1 and 2 of the request split on
    single spaces. A missing token is NULL, a doubled space gives an empty token,
    tokens after the third are dropped."""
    tokens = F.split(request, " ", -1)
    return [
        F.get(tokens, 0).alias("method"),
        F.get(tokens, 1).alias("endpoint"),
        F.get(tokens, 2).alias("protocol"),
    ]


def path_of(endpoint: Column) -> Column:
    """The endpoint up to, not including, its first '?'; NULL stays NULL."""
    return F.substring_index(endpoint, "?", 1)


def referrer_host(referrer: Column) -> Column:
    """Lower-cased text after the first '://' up to the next '/', '?' or the end;
    NULL when the referrer holds no '://'."""
    return F.when(
        F.instr(referrer, "://") > 0,
        F.lower(F.regexp_extract(referrer, r"://([^/?]*)", 1)),
    )
