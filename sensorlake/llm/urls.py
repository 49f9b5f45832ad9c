"""URL filters: host rules and a weighted vocabulary.

The vocabulary has strict terms, of which one is enough to reject a URL, and soft terms, of which
several different ones of the same subject are needed. One Aho-Corasick automaton finds all terms in a single pass
over the whole URL, query and fragment included, with its percent escapes resolved; a term counts
only where no letter or digit touches it. Rules for hosts and their
subdomains, with an optional path, come first: the longest one that fits decides."""

from __future__ import annotations

import functools
import re
from collections import Counter
from collections.abc import Iterator
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.url_terms import SOFT_TERMS, STRICT_TERMS

MIN_SOFT = 2
HOST_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

_URL = re.compile(r"://([^/?#]*)([^?#]*)", re.S)
_UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z in lower case) and path of a URL; both empty without `://`."""
    found = _URL.search(url or "")
    return (found[1].translate(_UPPER), found[2]) if found else ("", "")


def matching_rule(host: str, path: str, rules: dict[str, str]) -> str | None:
    """The longest rule whose host is `host` or a parent domain and whose path starts `path`."""
    labels = host.split(".")
    parents = {".".join(labels[i:]) for i in range(len(labels))}
    fits = (r for r in rules if r.partition("/")[0] in parents and path.startswith(r[len(r.partition("/")[0]):]))
    return max(fits, key=lambda r: (len(r), r), default=None)


@functools.lru_cache(maxsize=8)
def _automaton(strict: tuple[str, ...], soft: tuple[tuple[str, tuple[str, ...]], ...]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for subject, terms in (*soft, (None, strict)):
        for term in terms:
            automaton.add_word(term, (term, subject))
    automaton.make_automaton()
    return automaton


def count_terms(address: str, strict: tuple[str, ...] = STRICT_TERMS, soft: dict[str, tuple[str, ...]] = SOFT_TERMS) -> tuple[int, int]:
    """How many different strict terms stand in `address` as whole words, and how many soft ones of
    the subject that has most."""
    if not strict and not any(soft.values()):
        return 0, 0
    text, found = address.translate(_UPPER), set()
    for end, (term, subject) in _automaton(strict, tuple(soft.items())).iter(text):
        before, after = text[end - len(term) : end - len(term) + 1] if end >= len(term) else "", text[end + 1 : end + 2]
        if not before.isalnum() and not after.isalnum():
            found.add((term, subject))
    counts = Counter(subject for _, subject in found)
    return counts.pop(None, 0), max(counts.values(), default=0)


def is_unwanted(url: str | None, *, min_soft: int = MIN_SOFT) -> bool:
    """Whether the vocabulary rejects a URL."""
    n_strict, n_soft = count_terms(unquote(url or ""))
    return n_strict > 0 or n_soft >= min_soft


def judge_urls(pages: DataFrame, *, rules: dict[str, str] = HOST_RULES, strict: tuple[str, ...] = STRICT_TERMS,
               soft: dict[str, tuple[str, ...]] = SOFT_TERMS, min_soft: int = MIN_SOFT) -> DataFrame:
    """Per row of `pages`: page_id, host, path, rule (or null), verdict (allow or block) and the
    numbers of different terms anywhere in the URL: strict ones, and soft ones of the subject with most.

    Without a fitting rule a URL is blocked for one strict term or `min_soft` different soft
    terms of one subject. A URL without `://` has an empty host and path, but its terms count; null is allowed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for url in batch.column(1).to_pylist():
                host, path = split_url(url)
                rule = matching_rule(host, path, rules)
                n_strict, n_soft = count_terms(unquote(url or ""), strict, soft)
                own = "block" if n_strict or n_soft >= min_soft else "allow"
                rows.append((host, path, rule, rules[rule] if rule else own, n_strict, n_soft))
            columns = list(zip(*rows)) if rows else [()] * 6
            types = [pa.string()] * 4 + [pa.int32()] * 2
            names = ["page_id", "host", "path", "rule", "verdict", "strict_terms", "soft_terms"]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns, types)], names)

    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"))
    schema = "page_id long, host string, path string, rule string, verdict string, strict_terms int, soft_terms int"
    return pages.mapInArrow(run, schema)
