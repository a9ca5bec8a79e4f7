"""URL filter: host and path rules first, then a weighted vocabulary of terms.

Terms are found in one pass over the URL with an Aho-Corasick automaton. A term
counts only where it is not part of a longer word or number. One strict term or
several different soft terms reject the URL.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from urllib.parse import unquote_plus

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Terms that reject a URL alone.
STRICT_TERMS = ("porn", "porno", "xxx", "hentai", "escort", "escorts", "milf", "camgirls", "viagra", "cialis")
#: Terms that reject a URL only together.
SOFT_TERMS = (
    "adult", "bet", "betting", "bonus", "casino", "cheap", "crack", "dating", "download", "free", "girls", "hot",
    "jackpot", "keygen", "loan", "nude", "pharmacy", "pills", "poker", "replica", "serial", "sex", "sexy", "slots",
    "teen", "torrent", "warez", "webcam",
)
SOFT_LIMIT = 2

ALLOW, BLOCK = "allow", "block"
#: Rules (host and path, verdict) of the standard page filter.
PAGE_RULES = (
    ("com/", ALLOW),
    ("example.com/en/", BLOCK),
    ("www.example.com/en/", ALLOW),
    ("net/es/", BLOCK),
    ("net/fr/", BLOCK),
)


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to a slash, question mark or hash; A to Z in lower case. Else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to a question mark or hash. Else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


class UrlRules:
    """Rules by host; each covers the host, its subdomains and every path that begins with its own."""

    def __init__(self, rules: Iterable[tuple[str, str]]):
        self.by_host: dict[str, list[tuple[str, str, str]]] = {}
        for rule, verdict in rules:
            host, slash, path = rule.partition("/")
            self.by_host.setdefault(host, []).append((slash + path, rule, verdict))

    def match(self, host: str, path: str) -> tuple[str, str] | None:
        """The longest rule that fits, and its verdict; among equally long ones that of the longer host."""
        best = None
        while True:
            for start, rule, verdict in self.by_host.get(host, ()):
                if path.startswith(start) and (best is None or len(rule) > len(best[0])):
                    best = rule, verdict
            _, dot, host = host.partition(".")
            if not dot:
                return best


class UrlVocabulary:
    """Strict and soft terms in one automaton."""

    def __init__(self, strict: Iterable[str], soft: Iterable[str], soft_limit: int):
        import ahocorasick

        self.soft_limit = soft_limit
        self.terms = ahocorasick.Automaton()
        for is_strict, terms in ((False, soft), (True, strict)):
            for term in terms:
                self.terms.add_word(term.lower(), (term.lower(), is_strict))
        if len(self.terms):
            self.terms.make_automaton()

    def rejects(self, url: str) -> bool:
        url, soft = unquote_plus(url).lower(), set()  # a term may stand between escaped characters, or hold some
        for last, (term, strict) in self.terms.iter(url) if len(self.terms) else ():
            first = last + 1 - len(term)
            if url[first - 1 : first].isalnum() or url[last + 1 : last + 2].isalnum():
                continue
            if strict:
                return True
            soft.add(term)
        return len(soft) >= self.soft_limit


def judge_urls(
    pages: DataFrame,
    rules: Sequence[tuple[str, str]] = (),
    strict: Sequence[str] = STRICT_TERMS,
    soft: Sequence[str] = SOFT_TERMS,
    soft_limit: int = SOFT_LIMIT,
    url: str = "url",
) -> DataFrame:
    """``pages`` with columns host, path, rule and verdict; columns of these names are replaced.

    ``rule`` is the rule that decided, or null where the vocabulary did. A null
    URL, or one without ``://``, has an empty host and path; no rule with a host
    fits it, and the vocabulary judges its text.
    """

    @F.arrow_udf("rule string, verdict string")
    def judge(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        by_rule, vocabulary = UrlRules(rules), UrlVocabulary(strict, soft, soft_limit)
        kind = pa.struct([("rule", pa.string()), ("verdict", pa.string())])
        for urls, hosts, paths in batches:
            found = []
            for text, host, path in zip(urls.to_pylist(), hosts.to_pylist(), paths.to_pylist()):
                rule, verdict = by_rule.match(host, path) or (None, None)
                if rule is None:
                    verdict = BLOCK if text and vocabulary.rejects(text) else ALLOW
                found.append({"rule": rule, "verdict": verdict})
            yield pa.array(found, kind)

    link, own = F.col(url), ("host", "path", "rule", "verdict")
    found = F.struct(url_host(link).alias("host"), url_path(link).alias("path"), judge(link, url_host(link), url_path(link)).alias("by"))
    kept = [c for c in pages.columns if c not in own]
    return pages.select(*kept, found.alias("_found")).select(*kept, "_found.host", "_found.path", "_found.by.rule", "_found.by.verdict")


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the URL of every page by the standard rules and terms. Columns: page_id, host, path, rule, verdict."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, PAGE_RULES).drop("url")
