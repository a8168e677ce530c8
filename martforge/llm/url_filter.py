"""Allowing and blocking urls by rules on host and path.

The rules form a trie: first the labels of the host from the last to the first,
then the segments of the path. A url walks down the trie once, whatever the
number of rules, and the deepest rule that it meets decides.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_RULES = 2_000_000
HOST_AND_PATH = r"^(?s:.*?)://(?P<host>[^/?#]*)(?P<path>[^?#]*)"


def build_trie(rules: Mapping[str, str]) -> dict:
    """A trie of rules such as {"example.org/news/": "block"}.

    A node maps a label or a segment to the next node. Under "" a host's node
    has the root of its paths. A path's node has under None the ends of rules:
    pairs of the text that the next segment starts with, longest first, and the rule.
    """
    trie: dict = {}
    for rule, verdict in rules.items():
        host, slash, path = rule.partition("/")
        if not slash or verdict not in ("allow", "block"):
            raise ValueError(f"not a rule: {rule!r}: {verdict!r}")
        node = trie
        for label in reversed(host.lower().split(".")) if host else ():
            node = node.setdefault(label, {})
        node = node.setdefault("", {})
        *segments, last = path.split("/")
        for segment in segments:
            node = node.setdefault(segment, {})
        node.setdefault(None, []).append((last, rule, verdict))
        node[None].sort(key=lambda end: -len(end[0]))
    return trie


def match(trie: dict, host: str, path: str) -> tuple[str, str] | None:
    """The rule of the longest host, and then of the longest path, that fits, and its verdict."""
    found = None
    roots = [trie.get("")]
    node = trie
    for label in reversed(host.split(".")):
        node = node.get(label) if label else None
        if node is None:
            break
        roots.append(node.get(""))
    if not path.startswith("/"):
        return None
    segments = path[1:].split("/")
    for node in filter(None, reversed(roots)):
        for segment in segments:
            found = next((end[1:] for end in node.get(None, ()) if segment.startswith(end[0])), found)
            node = node.get(segment)
            if node is None:
                break
        if found:
            return found
    return None


def judge_urls(pages: DataFrame, rules: Mapping[str, str], id_col: str = "page_id", url_col: str = "url", otherwise: str = "allow") -> DataFrame:
    """One row per page: (id_col, host, path, rule, verdict).

    The host is lower-cased. A null url, or one without "://", has an empty host
    and path and meets no rule. Urls that meet none get the verdict `otherwise`.
    """
    if len(rules) > MOST_RULES:
        raise ValueError(f"more than {MOST_RULES} rules would not fit every task")
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = pc.extract_regex(batch.column("url"), HOST_AND_PATH)
            hosts = pc.ascii_lower(pc.fill_null(pc.struct_field(parts, "host"), ""))
            paths = pc.fill_null(pc.struct_field(parts, "path"), "")
            found = [match(trie.value, h, p) or (None, otherwise) for h, p in zip(hosts.to_pylist(), paths.to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), hosts, paths, pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.string())],
                ["id", "host", "path", "rule", "verdict"],
            )

    urls = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"))
    kind = urls.schema["id"].dataType.simpleString()
    return urls.mapInArrow(judge, f"id {kind}, host string, path string, rule string, verdict string").withColumnRenamed("id", id_col)
