"""Allow and block rules for URLs, in a trie over reversed host labels and path segments.

A rule is a host and a path. It fits URLs of that host and its subdomains whose path starts
with the rule's path, also inside a segment. The longest fitting rule decides, counted in
characters of host and path; at equal length the longer host, then block, wins. URLs that no
rule fits are allowed. Null URLs and those without ``://`` have an empty host and path.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

#: The most rules that are sent to every executor.
MAX_RULES = 1_000_000

RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/")]

_PARTS = re.compile(r"://([^/?#]*)([^?#]*)")
_LOWER = {c: c + 32 for c in range(65, 91)}


@dataclass
class Node:
    """Host nodes lead to longer hosts and to the paths of their own; path nodes to longer paths."""

    below: dict[str, Node] = field(default_factory=dict)
    paths: Node | None = None
    ends: list[tuple[str, str, str]] = field(default_factory=list)


def split_url(url: str | None) -> tuple[str, str]:
    found = _PARTS.search(url or "")
    return (found[1].translate(_LOWER), found[2]) if found else ("", "")


def build_trie(rules: Iterable[tuple[str, str]]) -> Node:
    """A trie of (verdict, host and path) rules; a rule's last segment is matched as a prefix."""
    root = Node()
    for count, (verdict, rule) in enumerate(rules):
        if count >= MAX_RULES:
            raise ValueError(f"over {MAX_RULES} rules")
        host, slash, path = rule.partition("/")
        node = root
        for label in reversed(host.translate(_LOWER).split(".")):
            node = node.below.setdefault(label, Node())
        node.paths = node = node.paths or Node()
        *whole, last = (slash + path).split("/")
        for segment in whole:
            node = node.below.setdefault(segment, Node())
        node.ends.append((last, rule, verdict))
    return root


def judge(trie: Node, host: str, path: str) -> tuple[str | None, str]:
    """The deciding rule, or null, and the verdict."""
    best: tuple = ()
    segments, node = path.split("/"), trie
    for depth, label in enumerate(reversed(host.split(".")), 1):
        node = node.below.get(label)
        if node is None:
            break
        paths = node.paths
        for segment in segments:
            if paths is None:
                break
            for last, rule, verdict in paths.ends:
                if segment.startswith(last):
                    best = max(best, (len(rule), depth, verdict, rule))
            paths = paths.below.get(segment)
    return (best[3], best[2]) if best else (None, "allow")


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]] = RULES, url: str = "url") -> DataFrame:
    """``pages`` with host, path, rule and verdict; columns of those names are replaced."""
    added = ["host", "path", "rule", "verdict"]
    rest = pages.drop(*(c for c in added if c != url))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema), *(f"{c} string" for c in added)])
    shared = pages.sparkSession.sparkContext.broadcast(build_trie(rules))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [split_url(u.as_py()) for u in batch.column(url)]
            rows = [(*p, *judge(shared.value, *p)) for p in parts]
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array([r[k] for r in rows], pa.string()) for k in range(4))], names=[*batch.schema.names, *added])

    return rest.mapInArrow(look_up, schema)


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    return judge_urls(spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url")).drop("url")
