"""Device classes from user agents, by fixed ordered rules.

The rules are one ordered list of SQL conditions over an agent `ua`. The same
list builds the DataFrame column and the session SQL function, so both always
agree. The first rule that applies wins; NULL and anything no rule covers is NA.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

FALLBACK_DEVICE = "NA"

# An iPad, or an Android agent that does not say Mobi.
_TABLET = "(contains({ua}, 'iPad') OR (contains({ua}, 'Android') AND NOT contains({ua}, 'Mobi')))"

# (label, condition) in precedence order. Substrings match with case, except the
# Bot words, which match in any letter case.
DEVICE_RULES = (
    ("Mobile", "(contains({ua}, 'iPhone') OR contains({ua}, 'iPod') OR contains({ua}, 'Mobi'))"
               " AND NOT " + _TABLET),
    ("Tablet", _TABLET),
    ("PC", "contains({ua}, 'Windows NT') OR contains({ua}, 'Macintosh')"
           " OR contains({ua}, 'X11') OR contains({ua}, 'CrOS')"),
    ("Bot", "contains(lower({ua}), 'bot') OR contains(lower({ua}), 'crawl')"
            " OR contains(lower({ua}), 'spider')"),
    ("EmailClient", "contains({ua}, 'Thunderbird') OR contains({ua}, 'Outlook')"),
)

DEVICE_LABELS = tuple(label for label, _ in DEVICE_RULES) + (FALLBACK_DEVICE,)

DEFAULT_SQL_FUNCTION = "device_class"


def device_case_sql(ua: str) -> str:
    """The rules as one SQL CASE expression over the agent expression `ua`."""
    whens = " ".join(
        f"WHEN {cond.format(ua=ua)} THEN '{label}'" for label, cond in DEVICE_RULES
    )
    return f"CASE WHEN {ua} IS NULL THEN '{FALLBACK_DEVICE}' {whens} ELSE '{FALLBACK_DEVICE}' END"


def classify_device(useragent: str = "useragent") -> Column:
    """The device class of the agent column named `useragent`, as a built-in
    (codegen) expression rather than a Python UDF."""
    return F.expr(device_case_sql(f"`{useragent}`"))


def register_device_function(spark: SparkSession, name: str = DEFAULT_SQL_FUNCTION) -> str:
    """Register `name(agent STRING) RETURNS STRING` as a session SQL function
    built from the same rules, and return its name."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(ua STRING) RETURNS STRING "
        f"RETURN {device_case_sql('ua')}"
    )
    return name
