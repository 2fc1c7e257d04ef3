"""The Combined Log Format line grammar as Spark column expressions.

A line matches when a prefix of it fits

    ^(\\S+) \\S+ \\S+ \\[(.*?)\\] "(.*?)" (\\d{3}) (\\S+) "([^"]*)" "([^"]*)"

with Python's `re` meaning: `\\S` is any character outside Python's white-space
set, `\\d` an ASCII digit, `.` any character but a newline, and the two reluctant
groups take the shortest text that lets the rest match. Anything may follow the
match. The seven groups are ip, datetime, request, status, size, referrer and
useragent; ident and user are discarded.

Spark evaluates the pattern with java.util.regex, whose `\\s`, `\\d` and `.` differ
from Python's, so the classes are spelled out below.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslake.schema import PARSED_FIELDS

# The characters Python's `re` treats as white space in `\s` (str patterns):
# tab, newline, vertical tab, form feed, carriage return, the four information
# separators U+001C-U+001F, space, U+0085, U+00A0, U+1680, U+2000-U+200A,
# U+2028, U+2029, U+202F, U+205F and U+3000. That is exactly Java's
# Character.isWhitespace plus U+0085, U+00A0, U+2007 and U+202F, and the
# built-in property is the cheaper test. Written as a Java regex class body.
WHITESPACE_CLASS = r"\p{javaWhitespace}\x85\xA0\u2007\u202F"

# A token never gives characters back: the character after it (a space or a
# quote) is one the token cannot hold, so backtracking into it could never lead
# to a match. Possessive quantifiers skip that futile work.
_TOKEN = "[^" + WHITESPACE_CLASS + "]++"
_ANY_BUT_NEWLINE = r"[^\n]"

# Java regex for the grammar, anchored at the start of the line only.
LINE_PATTERN = (
    "^(" + _TOKEN + ") " + _TOKEN + " " + _TOKEN
    + r" \[(" + _ANY_BUT_NEWLINE + r"*?)\]"
    + ' "(' + _ANY_BUT_NEWLINE + '*?)"'
    + " ([0-9]{3})"
    + " (" + _TOKEN + ")"
    + ' "([^"]*+)"'
    + ' "([^"]*+)"'
)

# The same pattern followed by the rest of the line, so that one replacement
# rewrites a whole matching line into a NUL mark and its seven groups, each
# preceded by NUL. A line holding no NUL of its own therefore matched exactly
# when the rewritten text starts with NUL, and one regex pass both tests and
# splits it. Lines that hold a NUL fall back to a test and one extraction per group.
_WHOLE_LINE_PATTERN = LINE_PATTERN + r"([\s\S]*)"
_NUL = "\u0000"
_MARKED_GROUPS = "".join(f"{_NUL}${i}" for i in range(1, len(PARSED_FIELDS) + 1))
_MARKED_GROUPS_AND_REST = _MARKED_GROUPS + f"{_NUL}${len(PARSED_FIELDS) + 1}"


def line_matches(value: Column) -> Column:
    """True when the line fits the grammar, False when not, NULL for a NULL line."""
    return value.rlike(LINE_PATTERN)


def rewrite_line(value: Column, with_rest: bool = False) -> Column:
    """The line rewritten into NUL-marked groups when it matches, else unchanged;
    with_rest adds the text after the agent as one more group."""
    marked = _MARKED_GROUPS_AND_REST if with_rest else _MARKED_GROUPS
    return F.regexp_replace(value, F.lit(_WHOLE_LINE_PATTERN), F.lit(marked))


# A response time as some servers write it right after the agent: a space, then
# digits with an optional fraction, then white space or the end of the line.
_RESPONSE_TIME = r"^ ([0-9]+(?:\.[0-9]+)?)(?:[" + WHITESPACE_CLASS + r"]|\z)"


def response_seconds(rest: Column) -> Column:
    """The response time in seconds at the start of the text that follows a
    line's agent (the `rest` group of parse_lines); NULL when there is none."""
    text = F.regexp_extract(rest, _RESPONSE_TIME, 1)
    return F.when(text != "", text.cast("double"))


def parse_lines(lines: DataFrame, keep: list[str], with_rest: bool = False,
                with_rejected: bool = False) -> DataFrame:
    """The kept columns and the seven parsed parts of every matching line, plus
    `rest`, the text after the agent, when with_rest is set. with_rejected also gives
    every other line, with NULL parts.

    Each line yields an array of zero or one part-arrays, which is exploded, so
    non-matching lines vanish and the rewrite runs once per line: a plain filter
    would be moved below the projection and repeat the regex work.
    """
    value = F.col("value")
    groups = len(PARSED_FIELDS) + (1 if with_rest else 0)
    names = PARSED_FIELDS + (["rest"] if with_rest else [])
    has_nul = F.instr(value, _NUL) > 0
    explode = F.explode_outer if with_rejected else F.explode
    exact = F.array(*[F.regexp_extract(value, _WHOLE_LINE_PATTERN, i) for i in range(1, groups + 1)])
    slow = F.filter(F.array(exact), lambda _: line_matches(value))
    fast = F.transform(
        F.filter(F.array(rewrite_line(value, with_rest)), lambda r: r.startswith(_NUL)),
        lambda r: F.slice(F.split(r, _NUL, -1), 2, groups),
    )
    parts = lines.select(*keep, explode(F.when(has_nul, slow).otherwise(fast)).alias("_parts"))
    return parts.select(*keep, *[F.get(F.col("_parts"), i).alias(name)
                                 for i, name in enumerate(names)])


# The same grammar in RE2 syntax (DuckDB), for SQL that states expected results.
WHITESPACE_CLASS_RE2 = (
    r"\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
_TOKEN_RE2 = "[^" + WHITESPACE_CLASS_RE2 + "]+"
LINE_PATTERN_RE2 = (
    "^(" + _TOKEN_RE2 + ") " + _TOKEN_RE2 + " " + _TOKEN_RE2
    + r" \[([^\n]*?)\]" + ' "([^\\n]*?)"' + " ([0-9]{3}) (" + _TOKEN_RE2 + ")"
    + ' "([^"]*)" "([^"]*)"'
)
