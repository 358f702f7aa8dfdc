"""URL filters: allow and block rules in a trie over reversed host labels and path segments."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.llm.textarrays import with_fields

#: Rules travel to every executor; longer lists are refused.
MOST_RULES = 1_000_000


class Rule(NamedTuple):
    """Applies to a host and its subdomains, where the URL's path starts with ``path``."""

    verdict: str
    host: str
    path: str


#: Keep .com sites, but not the English pages of one host family except on its main site, nor two .net sections.
SITE_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


class RuleTrie:
    """Finds the longest rule that fits a host and path: the most host labels first, then the longest path.

    A node's children are the next host label to the left.  Each host with rules has a second trie of whole path
    segments; what follows a rule path's last slash is kept at its node and compared as a prefix.
    """

    def __init__(self, rules: Iterable[Rule]):
        self.hosts: dict = {}
        for count, rule in enumerate(rules):
            if count >= MOST_RULES:
                raise ValueError(f"more than {MOST_RULES} rules")
            if rule.verdict not in ("allow", "block"):
                raise ValueError(f"unknown verdict {rule.verdict!r}")
            node = self.hosts
            for label in reversed(rule.host.split(".")):
                node = node.setdefault(("host", label), {})
            node = node.setdefault("paths", {})
            *segments, rest = rule.path.split("/")
            for segment in segments:
                node = node.setdefault(("path", segment), {})
            node.setdefault("rules", {}).setdefault(rest, rule)

    @staticmethod
    def _in_path(node: dict, path: str) -> Rule | None:
        best, at = None, 0
        while True:
            rules = node.get("rules")
            if rules:
                fitting = [rest for rest in rules if path.startswith(rest, at)]
                if fitting:
                    best = rules[max(fitting, key=len)]
            slash = path.find("/", at)
            if slash < 0 or (node := node.get(("path", path[at:slash]))) is None:
                return best
            at = slash + 1

    def find(self, host: str, path: str) -> Rule | None:
        """The rule that decides on a URL, or None."""
        best, node = None, self.hosts
        for label in reversed(host.split(".")):
            node = node.get(("host", label))
            if node is None:
                break
            if "paths" in node:
                best = self._in_path(node["paths"], path) or best
        return best


def judge_urls(pages: DataFrame, rules: Iterable[Rule] = SITE_RULES, otherwise: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to rows with a ``url``; earlier columns of these names are replaced.

    The host is what follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lowered; the path runs on
    up to ``?``, ``#`` or the end.  Both are empty for null URLs and those without ``://``.  Where no rule fits, ``rule``
    is null and the verdict is ``otherwise``.  Of equal rules the first counts.
    """
    trie = pages.sparkSession.sparkContext.broadcast(RuleTrie(rules))
    after = F.when(F.instr("url", "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise(F.lit(""))
    split = pages.drop("host", "path", "rule", "verdict").withColumns(
        {
            "host": F.translate(
                F.regexp_extract(after, "^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
            ),
            "path": F.regexp_extract(after, "^[^/?#]*([^?#]*)", 1),
        }
    )
    n = len(split.columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts, paths = (batch.column(k).to_pylist() for k in (n - 2, n - 1))
            found = [trie.value.find(host, path) for host, path in zip(hosts, paths, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns,
                    pa.array([rule and rule.host + rule.path for rule in found], pa.string()),
                    pa.array([rule.verdict if rule else otherwise for rule in found], pa.string()),
                ],
                [*batch.schema.names, "rule", "verdict"],
            )

    return split.mapInArrow(run, with_fields(split, rule=T.StringType(), verdict=T.StringType()))


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block every stored page by its URL."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict")
