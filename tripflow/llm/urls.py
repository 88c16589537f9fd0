"""Allowing and blocking pages by their URL.

Host rules decide first. A URL that no rule fits is judged by its words: an
Aho-Corasick automaton finds every vocabulary term in one pass, and a hit
counts only if it stands between characters that are neither letters nor
digits. One strict term blocks a URL. Some terms are strict only in the host
name: ``ads.example.com`` serves adverts, but ``/small-ads`` is a page like any
other. Soft terms block a URL only together, by the sum of their weights.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_table

#: Rule (host and start of the path) to verdict.
HOST_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}

STRICT = 9
STRICT_IN_HOST = 8

#: Words of URLs by weight. Those of weight 2 name a trade that many unwanted sites
#: are in; those of weight 1 are common on clean sites too.
URL_WORDS = {
    STRICT: (
        "blackjack camgirls camsex casino cialis cumshot escorts gangbang hardcore-sex hentai jackpot keygen "
        "levitra milf porn porno pornos pornstar sexcam slot-machines sportsbook viagra warez webcam-sex x-rated xxx"
    ),
    STRICT_IN_HOST: "ads adserver adservice adverts clickbait malware phishing popads popunder spam spyware tracker tracking",
    2: (
        "baccarat bet bets betting bingo bookmaker crack cracked dating erotic erotica escort fetish gambling jackpots lottery "
        "nude nudes payday-loans pharmacy pills poker replica roulette serials sex sexy slots steroids torrent torrents"
    ),
    1: (
        "adult adults bonus cash cheap cheapest coins coupon coupons credit deal deals discount download easy fast free girls hot "
        "instant loan loans meds money online-store prescription promo singles tablets unlimited win winner"
    ),
}
URL_TERMS = {word: weight for weight, words in URL_WORDS.items() for word in words.split()}

#: Summed weight of the distinct soft words that block a URL: two at least.
SOFT_LIMIT = 3

_HOST = re.compile(r"://([^/?#]*)([^?#]*)", re.DOTALL)
_UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split_url(url: str | None) -> tuple[str, str]:
    """Lower-case host and path of a URL; both empty without ``://``."""
    found = _HOST.search(url or "")
    return (found[1].translate(_UPPER), found[2]) if found else ("", "")


class UrlJudge:
    """Host rules and word automaton, built once per Python worker."""

    def __init__(self, rules: Mapping[str, str], terms: Mapping[str, int], soft_limit: int):
        self.rules: dict[str, list[tuple[str, str]]] = {}
        for rule in sorted(rules, key=len, reverse=True):
            host, slash, path = rule.partition("/")
            self.rules.setdefault(host, []).append((slash + path, rule))
        self.verdicts, self.terms, self.soft_limit = rules, terms, soft_limit
        self.automaton = ahocorasick.Automaton()
        for term in terms:
            self.automaton.add_word(term, term)
        if terms:
            self.automaton.make_automaton()

    def rule(self, host: str, path: str) -> str | None:
        """The longest rule of the host or a parent domain that starts the path."""
        labels, best = host.split("."), None
        for k in range(len(labels)):
            for start, rule in self.rules.get(".".join(labels[k:]), ()):
                if path.startswith(start) and (best is None or len(rule) > len(best)):
                    best = rule
        return best

    def blocked_by_words(self, url: str) -> bool:
        url, soft = url.translate(_UPPER), set()
        if not self.terms:
            return False
        host = _HOST.search(url)
        host_end = host.end(1) if host else 0
        for end, term in self.automaton.iter(url):
            start = end - len(term)
            if (start >= 0 and url[start].isalnum()) or url[end + 1 : end + 2].isalnum():
                continue
            weight = self.terms[term]
            if weight == STRICT or (weight == STRICT_IN_HOST and end < host_end):
                return True
            if weight < STRICT_IN_HOST:
                soft.add(term)
        return sum(self.terms[term] for term in soft) >= self.soft_limit


def judge_urls(
    pages: DataFrame,
    rules: Mapping[str, str] = HOST_RULES,
    terms: Mapping[str, int] = URL_TERMS,
    soft_limit: int = SOFT_LIMIT,
) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every page.

    ``rule`` is null where the words decided. A null or empty URL, or one
    without ``://``, has an empty host and path and is allowed unless its words
    block it. Rows stay one to one, repeated or null ids included; other
    columns are not read.
    """
    rules, terms = dict(rules), dict(terms)

    @F.pandas_udf("host string, path string, rule string, verdict string")
    def judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        judge = UrlJudge(rules, terms, soft_limit)
        for urls in batches:
            out = []
            for url in urls:
                host, path = split_url(url)
                rule = judge.rule(host, path)
                verdict = rules[rule] if rule else "block" if judge.blocked_by_words(url or "") else "allow"
                out.append((host, path, rule, verdict))
            yield pd.DataFrame(out, columns=["host", "path", "rule", "verdict"])

    return pages.select("page_id", judged("url").alias("judged")).select("page_id", "judged.*")


def filter_page_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    """The verdict on every page's URL."""
    return judge_urls(read_table(spark, source_dir, "pages"))
