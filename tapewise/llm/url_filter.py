"""URL filter: a weighted vocabulary found with an Aho-Corasick automaton, under a list of host rules."""

from __future__ import annotations

import functools
import re
from collections.abc import Mapping, Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Terms that condemn an address alone.
STRICT_TERMS = ("porn", "porno", "xxx", "hentai", "milf", "camgirls", "escorts", "onlyfans", "warez", "keygen", "phishing")
#: Terms that condemn an address only together.
SOFT_TERMS = ("adult", "ads", "bet", "bonus", "casino", "cheap", "click", "crack", "dating", "free", "jackpot", "loan", "nude",
              "pills", "poker", "promo", "sex", "slots", "torrent", "track", "tracker", "viagra", "webcam", "win")
#: Different soft terms that condemn an address.
SOFT_LIMIT = 2
#: Weight of each term; an address is rejected when its different terms weigh SOFT_LIMIT or more.
VOCABULARY = {**dict.fromkeys(SOFT_TERMS, 1), **dict.fromkeys(STRICT_TERMS, SOFT_LIMIT)}

#: The longest rule that fits decides. A rule is a host, with all its subdomains, and the start of a path.
HOST_RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/"))

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@functools.cache
def _automaton(terms: tuple[tuple[str, int], ...]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for term, weight in terms:
        found.add_word(term, (term, weight))
    found.make_automaton()
    return found


def term_weight(url: str | None, terms: tuple[tuple[str, int], ...]) -> int:
    """Summed weight of the different terms in an address that no letter or digit touches on either side."""
    url = (url or "").lower()
    hits = {}
    if terms:
        for last, (term, weight) in _automaton(terms).iter(url):
            first = last - len(term) + 1
            if not url[first - 1:first].isalnum() and not url[last + 1:last + 2].isalnum():
                hits[term] = weight
    return sum(hits.values())


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A to Z lower-cased, and path. Both are empty for a null and for text without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit("")), F.coalesce(path, F.lit(""))


def judge_urls(pages: DataFrame, url_col: str = "url", rules: Sequence[tuple[str, str]] = HOST_RULES,
               vocabulary: Mapping[str, int] = VOCABULARY, limit: int = SOFT_LIMIT) -> DataFrame:
    """The same rows with host, path, rule, term_weight and verdict (``allow`` or ``block``).

    The longest host rule that fits decides; where none fits, the address is blocked when the terms in it
    weigh ``limit`` or more. A null or empty address has no host and no terms, and is allowed. Rows are
    judged alone, so repeated rows get the same verdict. Columns of those names in the input are replaced.
    """
    terms = tuple(sorted(vocabulary.items()))

    @F.arrow_udf("int")
    def weigh(urls: pa.Array) -> pa.Array:
        return pa.array([term_weight(u, terms) for u in urls.to_pylist()], pa.int32())

    host, path = url_parts(F.col(url_col))
    out = pages.withColumns({"host": host, "path": path, "term_weight": weigh(F.col(url_col))})
    rule = action = F.lit(None).cast("string")
    for verdict, text in sorted(rules, key=lambda r: len(r[1])):
        name, start = re.match(r"([^/]*)(.*)", text, re.S).groups()
        fits = ((F.col("host") == name) | F.col("host").endswith("." + name)) & F.col("path").startswith(start)
        rule, action = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(verdict)).otherwise(action)
    own = F.when(F.col("term_weight") >= limit, "block").otherwise("allow")
    return out.withColumns({"rule": rule, "verdict": F.coalesce(action, own)})


def judge_urls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's address."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict", "term_weight")
