"""Allow and block rules for URLs.

A rule names a host, which stands for its subdomains too, and the start of a
path. Rules are indexed by the rarest of the literal tokens (host labels and
whole path segments) that a fitting URL must have, as counted over all URLs. The
tokens of a URL fetch its few candidate rules, and only those run their pattern,
which a worker compiles when it first needs it.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: The index goes to every worker, so a rule list may not grow beyond this.
MOST_RULES = 1_000_000


@dataclass(frozen=True)
class Rule:
    """``site`` is a host and the start of a path, such as ``example.net/en/``; ``verdict`` is allow or block."""

    site: str
    verdict: str

    def tokens(self) -> list[str]:
        """Literal tokens of every URL that the rule fits; a last path segment without a slash may go on, so it isn't one."""
        host, _, path = self.site.partition("/")
        return [t for t in host.split(".") + path.split("/")[:-1] if t]

    def pattern(self) -> re.Pattern:
        return re.compile(r"(?:[^/]*\.)?" + re.escape(self.site) + ".*", re.DOTALL)


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


@lru_cache(maxsize=1 << 16)
def _pattern(rule: Rule) -> re.Pattern:
    return rule.pattern()


def index_rules(urls: DataFrame, rules: list[Rule]) -> dict[str, list[Rule]]:
    """Rules by their rarest token in columns ``host`` and ``path``; rules without a token are under ``""``."""
    wanted = urls.sparkSession.createDataFrame([(t,) for t in sorted({t for rule in rules for t in rule.tokens()})], "token string")
    tokens = urls.select(F.explode(F.array_distinct(F.concat(F.split("host", r"\."), F.split("path", "/")))).alias("token"))
    counts = {r["token"]: r["count"] for r in tokens.join(F.broadcast(wanted), "token").groupBy("token").count().collect()}
    index = defaultdict(list)
    for rule in rules:
        index[min(rule.tokens(), key=lambda t: (counts.get(t, 0), t), default="")].append(rule)
    return dict(index)


def judge_urls(pages: DataFrame, rules: list[Rule], url: str = "url", otherwise: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``; columns of these names are replaced.

    Of several fitting rules the longest decides, then the first in order of
    its text. Where none fits, ``rule`` is null and the verdict is ``otherwise``.
    A null URL has an empty host and path, which no rule fits.
    """
    if len(rules) > MOST_RULES:
        raise ValueError(f"{len(rules)} rules; at most {MOST_RULES} are held in memory")
    parsed = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    shared = pages.sparkSession.sparkContext.broadcast(index_rules(parsed.select("host", "path"), rules))

    @F.arrow_udf("struct<rule string, verdict string>")
    def judge(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        index, found = shared.value, []
        for host, path in zip(hosts.to_pylist(), paths.to_pylist()):
            candidates = [c for t in {"", *host.split("."), *path.split("/")} if t in index for c in index[t]]
            fitting = [rule for rule in candidates if _pattern(rule).fullmatch(host + path)]
            found.append(min(fitting, key=lambda r: (-len(r.site), r.site), default=Rule(None, otherwise)))
        return pa.StructArray.from_arrays(
            [pa.array([r.site for r in found], pa.string()), pa.array([r.verdict for r in found], pa.string())], ["rule", "verdict"])

    judged = parsed.withColumn("_judged", judge("host", "path"))
    return judged.withColumns({"rule": F.col("_judged.rule"), "verdict": F.col("_judged.verdict")}).drop("_judged")
