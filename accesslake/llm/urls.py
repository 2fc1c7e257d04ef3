"""URL filters: the longest matching rule of an allow and block list decides.

Rules are kept in a trie over host labels from the right (com, example, www) and then
path segments, so one walk along a URL passes every rule that fits it, shortest first.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslake.session import ensure_checkpoint_dir

# Rules that a broadcast trie may hold, about 100 MB in each Python worker. Longer
# lists are applied in blocks, one after the other.
MAX_RULES = 200_000


# A rule that fits, the longest being the greatest.
_MATCH = "struct<size:struct<host:int,path:int>,rule:string,verdict:string>"


@dataclass(frozen=True)
class Rule:
    """A host with all its subdomains, and the start of the paths it covers."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass
class _Node:
    labels: dict[str, _Node] = field(default_factory=dict)
    segments: dict[str, _Node] = field(default_factory=dict)
    # Rules that end here, by the start of the next segment that they ask for.
    rules: dict[str, Rule] = field(default_factory=dict)


class RuleTrie:
    def __init__(self, rules: Iterable[Rule]):
        self.root = _Node()
        for rule in rules:
            node = self.root
            for label in reversed(rule.host.split(".")):
                node = node.labels.setdefault(label, _Node())
            *whole, start = rule.path.split("/")
            for segment in whole:
                node = node.segments.setdefault(segment, _Node())
            node.rules[start] = rule

    def longest(self, host: str, path: str) -> Rule | None:
        """The rule with the longest host that fits, and of those the longest path."""
        found, node = None, self.root
        segments = path.split("/")
        for label in reversed(host.split(".")):
            node = node.labels.get(label)
            if node is None:
                break
            found = self._longest_path(node, segments) or found
        return found

    @staticmethod
    def _longest_path(node: _Node, segments: list[str]) -> Rule | None:
        found = None
        for segment in segments:
            for length in range(len(segment) + 1 if node.rules else 0):
                found = node.rules.get(segment[:length], found)
            node = node.segments.get(segment)
            if node is None:
                break
        return found


def host_of(url: Column) -> Column:
    """What follows the first `://` up to a slash, question mark or hash, with A to Z in
    lower case; empty for NULL or without `://`."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark or hash; empty like host_of."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _longest_rule(pages: DataFrame, rules: list[Rule]):
    """A function of host and path columns: the longest of `rules` that fits."""
    shared = pages.sparkSession.sparkContext.broadcast(RuleTrie(rules))
    kind = pa.struct([("size", pa.struct([("host", pa.int32()), ("path", pa.int32())])), ("rule", pa.string()), ("verdict", pa.string())])

    @F.arrow_udf(_MATCH)
    def match(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        found = map(shared.value.longest, hosts.to_pylist(), paths.to_pylist())
        return pa.array([r and {"size": {"host": len(r.host), "path": len(r.path)}, "rule": r.name, "verdict": r.verdict}
                         for r in found], kind)

    return match


def judge_urls(pages: DataFrame, rules: list[Rule], default: str = "allow", max_rules: int = MAX_RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of (page_id, url): the longest
    rule that fits, or NULL and the `default` verdict.

    NULL urls, and urls without a host, fit no rule. Of two rules for the same host and
    path the later one holds. Other columns are ignored.
    """
    spark = pages.sparkSession
    judged = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    judged = judged.withColumn("best", F.lit(None).cast(_MATCH))
    for i in range(0, len(rules), max_rules):
        if i:
            # What the blocks before found is written, so that workers hold one block at a time.
            ensure_checkpoint_dir(spark)
            judged = judged.checkpoint()
        match = _longest_rule(pages, rules[i : i + max_rules])("host", "path")
        judged = judged.withColumn("best", F.greatest("best", match))
    return judged.select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
