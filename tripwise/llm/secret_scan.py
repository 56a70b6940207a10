"""Find credentials in texts: keywords first, expressions only where one was hit, checksums last.

An Aho-Corasick automaton passes over a text once and reports every keyword of every rule. Only
there is the rule's expression tried, anchored at the keyword. Tokens that embed a checksum are
reported only if it is right. Bare hexadecimal keys have no keyword; their rule looks for long
runs of digits itself.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.llm.common import kind_counts, span_texts

BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def embedded_checksum(token: re.Match) -> bool:
    """Whether the last six characters are the CRC-32 of those after the prefix, in base 62."""
    body, check = token[1][:-6], token[1][-6:]
    number = 0
    for c in check:
        number = 62 * number + BASE62.index(c)
    return number == zlib.crc32(body.encode())


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret. ``keywords`` are in lower case; ``accept`` judges a whole match."""

    kind: str
    keywords: tuple[str, ...]
    expression: re.Pattern
    accept: Callable[[re.Match], bool]


SECRET_RULES = (
    SecretRule(
        "assign", ("password", "passwd", "secret", "token", "api_key", "apikey"),
        re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
        lambda m: len(m[1]) >= 6),
    SecretRule("access", ("akia",), re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
    SecretRule("hex", (), re.compile("[0-9a-f]{24,}"), lambda m: True),
    SecretRule("github", ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"), re.compile(r"gh[pousr]_([A-Za-z0-9]{36})(?![A-Za-z0-9])"),
               embedded_checksum),
    SecretRule("npm", ("npm_",), re.compile(r"npm_([A-Za-z0-9]{36})(?![A-Za-z0-9])"), embedded_checksum),
)


def keyword_automaton(rules: tuple[SecretRule, ...]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for number, rule in enumerate(rules):
        for keyword in rule.keywords:
            automaton.add_word(keyword, (number, len(keyword)))
    automaton.make_automaton()
    return automaton


def find_secrets(text: str | None, rules: tuple[SecretRule, ...], automaton: ahocorasick.Automaton) -> list[tuple]:
    """``(start, rule number, end)`` of every secret, sorted; matches of one rule do not overlap."""
    if not text:
        return []
    found = [(m.start(), n, m.end()) for n, rule in enumerate(rules) if not rule.keywords
             for m in rule.expression.finditer(text) if rule.accept(m)]
    # Only ASCII letters change case, so positions stay the same.
    lower = text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")
    passed = [0] * len(rules)
    for start, number in sorted((end + 1 - length, n) for end, (n, length) in automaton.iter(lower)):
        if start >= passed[number] and (m := rules[number].expression.match(text, start)):
            passed[number] = m.end()
            if rules[number].accept(m):
                found.append((start, number, m.end()))
    return sorted(found)


def scan_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = SECRET_RULES) -> DataFrame:
    """``doc_id`` and ``secrets`` (array of ``kind, start, end`` in code points) per row of ``docs``.

    Null and empty texts have none; texts are scanned whole, whatever their length. Rows are
    independent, so repeated ones and null ids need no care; an empty table gives an empty result.
    """
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = keyword_automaton(rules)
        for batch in batches:
            found = [[{"kind": rules[n].kind, "start": i, "end": j} for i, n, j in find_secrets(t.as_py(), rules, automaton)]
                     for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, spans)], names=["doc_id", "secrets"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind}, secrets array<struct<kind:string,start:long,end:long>>")


def secret_digests(docs: DataFrame, base: tuple[str, ...] = ("assign", "access", "hex")) -> DataFrame:
    """Counts per ``base`` kind, all spans as text, and a digest of the base spans to compare scans by."""
    found = scan_secrets(docs)
    return found.select("doc_id", *kind_counts("secrets", base), *span_texts("secrets", base))
