"""Allow and block rules for URLs, looked up in a trie of host labels and path segments."""

from __future__ import annotations

import re
import string
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_url(url: str | None) -> tuple[str, str]:
    """Host, with A-Z in lower case, and path of a URL; both are empty if it is null or has no ``://``."""
    rest = (url or "").partition("://")[2]
    host = re.match(r"[^/?#]*", rest)[0]
    return host.translate(_LOWER), re.match(r"[^?#]*", rest[len(host) :])[0]


class RuleTrie:
    """Rules ``(verdict, host, path)`` under their host labels, last label first, then their path segments.

    A rule fits its host and all subdomains if the URL's path starts with the
    rule's. The longest fitting rule wins; of equally long ones, block.
    """

    def __init__(self, rules: Iterable[tuple[str, str, str]]):
        self.hosts: dict = {}
        for verdict, host, path in rules:
            if verdict not in ("allow", "block"):
                raise ValueError(f"a rule must allow or block, not {verdict!r}")
            node = self.hosts
            for label in reversed(host.translate(_LOWER).split(".")):
                node = node.setdefault(label, {})
            node = node.setdefault(None, {})  # no label is None: the paths of this host
            *segments, last = path.split("/")
            for segment in segments:
                node = node.setdefault(segment, {})
            ends = node.setdefault(None, {}).setdefault(len(last), {})  # beginnings of the next segment, by length
            if ends.get(last, ("", ""))[1] != "block":
                ends[last] = (host + path, verdict)

    def find(self, host: str, path: str) -> tuple[str | None, str]:
        """The winning rule's text and verdict; ``(None, "allow")`` if no rule fits."""
        fitting = []
        node = self.hosts
        for label in reversed(host.split(".")):
            node = node.get(label)
            if node is None:
                break
            paths = node.get(None)
            for segment in path.split("/"):
                if paths is None:
                    break
                fitting += [ends[segment[:n]] for n, ends in paths.get(None, {}).items() if segment[:n] in ends]
                paths = paths.get(segment)
        return max(fitting, key=lambda rule: (len(rule[0]), rule[1] == "block"), default=(None, "allow"))


def judge_urls(urls: DataFrame, rules: list[tuple[str, str, str]], url_col: str = "url", max_rules: int = 1_000_000) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``urls``.

    ``rules`` are ``(verdict, host, path)``. The trie is broadcast, so a list
    longer than ``max_rules`` is refused; split it by top-level domain then.
    Null URLs and those without ``://`` have an empty host and path, fit no
    rule and are allowed. Columns of these four names are replaced.
    """
    if len(rules) > max_rules:
        raise ValueError(f"{len(rules)} rules are more than the {max_rules} that may be broadcast")
    sent = urls.sparkSession.sparkContext.broadcast(RuleTrie(rules))

    @F.pandas_udf("host string, path string, rule string, verdict string")
    def judge(column: pd.Series) -> pd.DataFrame:
        parts = [split_url(url) for url in column]
        return pd.DataFrame([(*part, *sent.value.find(*part)) for part in parts], columns=["host", "path", "rule", "verdict"])

    judged: Column = judge(F.col(url_col))
    others = [F.col(f"`{c}`") for c in urls.columns if c not in ("host", "path", "rule", "verdict")]
    return urls.select(*others, judged.alias("_judged")).select(*others, "_judged.*")
