"""Secret scan: fixed patterns, plus literals that reach sensitive names through assignments.

Three patterns find the plain cases: `assign` (a sensitive name followed by a value),
`access` (access key ids) and `hex` (long hexadecimal runs). A small lexer then reads
`name = literal`, `name: literal` and similar forms of source and configuration text,
follows constants from name to name and through concatenations, and adds the literals
that end up in a sensitive name and look like keys, as kind `literal`. Names that can only
mean a secret also report passwords of plain letters or digits and passphrases.

Null texts count as empty. Every input row gives one output row, repeated rows too.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType

from thermolake.llm.flat_text import rows, text_blocks

KINDS = ("assign", "access", "hex", "literal")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")

# name, closing quote or bracket, operator, then one or more terms joined by +
_TERM = r"""(?:"(?:[^"\\\n]|\\.)*+"|'(?:[^'\\\n]|\\.)*+'|[^\s"',;(){}\[\]+][^\s"',;(){}\[\]]*+)"""
_STATEMENT = re.compile(rf"""(?<![\w.-])([A-Za-z_][\w.-]*+)["'\]]*+[ \t]*+(?::=|=>|=(?!=)|:(?![:/]))[ \t]*+({_TERM}(?:[ \t]*\+[ \t]*{_TERM})*+)""", re.A)
_TERMS = re.compile(_TERM)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|\d+", re.A)

# How strongly a part of a name says that its value is secret; pairs stand for two parts in a row.
NAME_WEIGHTS = {
    "password": 1.0,
    "passwd": 1.0,
    "passphrase": 1.0,
    "pwd": 1.0,
    "secret": 1.0,
    "token": 0.9,
    "apikey": 1.0,
    "api key": 1.0,
    "access key": 1.0,
    "private key": 1.0,
    "signing key": 1.0,
    "encryption key": 1.0,
    "credential": 0.9,
    "credentials": 0.9,
    "bearer": 0.8,
    "auth": 0.7,
}


def name_weight(name: str) -> float:
    """How sensitive a target name is, from 0 to 1."""
    parts = [p.lower() for p in _NAME_PARTS.findall(name)]
    pairs = [f"{a} {b}" for a, b in zip(parts, parts[1:])]
    return max((NAME_WEIGHTS.get(p, 0.0) for p in parts + pairs), default=0.0)


def literal_weight(literal: str, chosen: bool = False) -> float:
    """How much a literal looks like a generated key: long, varied, of several kinds of characters.

    With `chosen`, it may also be one that people make up: of one kind, or of several words.
    """
    if len(literal) < 8 or not chosen and re.search(r"\s", literal):
        return 0.0
    kinds = sum(bool(re.search(p, literal)) for p in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]"))
    n = len(literal)
    entropy = -sum(c / n * math.log2(c / n) for c in Counter(literal).values())
    return min(1.0, entropy / 3) * (0.3 if kinds < 2 and not chosen else 1.0)


class _Value:
    """What a constant holds: literals of its own, and the values of other constants it was made of."""

    __slots__ = ("literals", "parts", "weight")

    def __init__(self) -> None:
        self.literals: list[tuple[int, int]] = []
        self.parts: list[_Value] = []
        self.weight = 0.0

    def reached_by(self, weight: float) -> Iterator[tuple[int, int]]:
        """Literals that a name of this weight reaches and no name as sensitive has reached before.

        Values are shared, not copied, so a constant that grows statement by statement costs one visit a statement.
        """
        todo = [self]
        while todo:
            value = todo.pop()
            if value.weight < weight:
                value.weight = weight
                yield from value.literals
                todo += value.parts


def _literals(text: str, threshold: float) -> Iterator[tuple[int, int]]:
    """Spans of literals whose value reaches a sensitive name."""
    constants: dict[str, _Value] = {}
    for m in _STATEMENT.finditer(text):
        held = _Value()
        for t in _TERMS.finditer(text, m.start(2), m.end(2)):
            quoted = t[0][0] in "\"'"
            if not quoted and t[0] in constants:
                held.parts.append(constants[t[0]])
            else:
                held.literals.append((t.start() + quoted, t.end() - quoted))
        constants[m[1]] = held
        if weight := name_weight(m[1]):
            for start, end in held.reached_by(weight):
                # A bare word may be the name of something else, a quoted one or a number is a value.
                value = text[start - 1 : start] in ("'", '"') or text[start:end].isdigit()
                if weight * literal_weight(text[start:end], chosen=value and weight == 1) >= threshold:
                    yield start, end


def find_secrets(text: str, threshold: float = 0.6) -> list[tuple[int, int, int]]:
    """(start, index of kind, end) of all findings, in order, in characters."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 8]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    if "=" in text or ":" in text:
        base = sorted((s, e) for s, _, e in found)
        starts, furthest = [s for s, _ in base], list(accumulate((e for _, e in base), max))

        def is_known(start: int, end: int) -> bool:
            before = bisect_left(starts, end)
            return before > 0 and furthest[before - 1] > start

        found += [(s, 3, e) for s, e in set(_literals(text, threshold)) if not is_known(s, e)]
    return sorted(found)


def scan_secrets(docs: DataFrame, threshold: float = 0.6) -> DataFrame:
    """One row per document: findings per kind, a digest of the pattern findings, and all spans.

    `spans` lists kind:start:end by start and then kind, joined by commas, counted in code
    points with the end exclusive; `base_sha256` is the SHA-256 of that list without kind
    `literal`.
    """
    counts = [StructField(f"n_{k}", LongType()) for k in KINDS]
    schema = StructType([docs.schema["doc_id"], *counts[:3], StructField("base_sha256", StringType()), StructField("spans", StringType()), counts[3]])
    arrow = to_arrow_schema(schema)

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, _, _ in text_blocks(batches):
            out = []
            for text in block.column("text").to_pylist():
                found = find_secrets(text or "", threshold)
                n = Counter(k for _, k, _ in found)
                told = [(k, f"{KINDS[k]}:{s}:{e}") for s, k, e in found]
                base = ",".join(t for k, t in told if k < 3)
                out.append((n[0], n[1], n[2], hashlib.sha256(base.encode()).hexdigest(), ",".join(t for _, t in told), n[3]))
            yield rows(arrow, block.column("doc_id"), *zip(*out))

    return docs.select("doc_id", "text").mapInArrow(scan, schema)
