"""Find credentials in text through a trigram index.

Each rule is a regular expression. From its parse tree comes a Boolean query
over the three-letter strings that every match must hold. A task indexes the
documents of a batch by those trigrams, intersects and unites their postings as
the query says, and runs the expression only over the candidates. A rule
without mandatory trigrams, such as a run of hexadecimal digits, reads all.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from re import _constants as sre  # the parse tree that ``re`` itself works on
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tidewake.llm.tasks import map_batches

#: Alternatives that one stretch of an expression may unfold to.
MOST_STRINGS = 64

Query = tuple  # ("all", queries) | ("any", queries) | ("has", trigram)
EVERYTHING: Query = ("all", ())


def trigram_query(pattern: str) -> Query:
    """Boolean query that holds for the lower-cased text around every match."""
    strings, query = _unfold(_parser.parse(pattern))
    return _all([query, _holds(strings)])


def _all(queries: Iterable[Query]) -> Query:
    return ("all", tuple(dict.fromkeys(q for q in queries if q != EVERYTHING)))


def _holds(strings: set[str] | None) -> Query:
    """One of these strings occurs."""
    if not strings or any(len(s) < 3 for s in strings):
        return EVERYTHING
    return ("any", tuple(_all(("has", s[i : i + 3]) for i in range(len(s) - 2)) for s in sorted(strings)))


def _unfold(tree: Iterable) -> tuple[set[str] | None, Query]:
    """Strings that the end of ``tree`` can match exactly (None: unknown), and the query of what came before."""
    current: set[str] | None = {""}
    before: list[Query] = []
    for op, value in tree:
        found, inner = _strings(op, value)
        before.append(inner)
        joined = None if found is None or current is None else {a + b for a in current for b in found}
        if joined is None or len(joined) > MOST_STRINGS:
            before.append(_holds(current))
            joined = found
        current = joined
    return current, _all(before)


def _strings(op: object, value: object) -> tuple[set[str] | None, Query]:
    if op is sre.LITERAL:
        return {chr(value).lower()}, EVERYTHING
    if op is sre.AT:
        return {""}, EVERYTHING
    if op is sre.IN and all(o is sre.LITERAL for o, _ in value):
        return {chr(v).lower() for _, v in value}, EVERYTHING
    if op is sre.SUBPATTERN:
        return _unfold(value[-1])
    if op is sre.BRANCH:
        branches = [_unfold(b) for b in value[1]]
        if all(s is not None and q == EVERYTHING for s, q in branches):
            return set().union(*(s for s, _ in branches)), EVERYTHING
        either = [_all([q, _holds(s)]) for s, q in branches]
        return None, EVERYTHING if EVERYTHING in either else ("any", tuple(either))
    if op in (sre.MAX_REPEAT, sre.MIN_REPEAT):
        least, most, inner = value
        strings, query = _unfold(inner)
        if most == 1 and least == 0 and strings is not None and query == EVERYTHING:
            return strings | {""}, EVERYTHING
        return None, _all([query, _holds(strings)]) if least else EVERYTHING
    return None, EVERYTHING


@dataclass(frozen=True)
class Rule:
    """A kind of secret: an expression, and the least length of one of its groups."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0

    @cached_property
    def query(self) -> Query:
        return trigram_query(self.pattern)

    def spans(self, text: str, compiled: re.Pattern) -> list[tuple[int, int, str]]:
        return [
            (m.start(), m.end(), self.kind)
            for m in compiled.finditer(text)
            if m.end(self.group) - m.start(self.group) >= self.least
        ]


#: Assigned passwords and tokens, cloud access keys, and long hexadecimal strings.
BASE_RULES = (
    Rule("assign", r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]{24,}", 24),
)
#: Keys that carry the mark of the service that issues them.
MARKED_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 20),
    Rule("code_host", r"gh[opsu]_[A-Za-z0-9]{36,}", 40),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}", 15),
    Rule("payment", r"[rs]k_live_[A-Za-z0-9]{16,}", 24),
)
RULES = BASE_RULES + MARKED_RULES

SPANS = T.ArrayType(
    T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])
)
_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32


def _trigrams(query: Query) -> set[str]:
    return {query[1]} if query[0] == "has" else set().union(*map(_trigrams, query[1]))


def _code(trigram: str) -> int:
    return int.from_bytes(trigram.encode("ascii"), "big")


class TrigramIndex:
    """Postings of the trigrams that some rules ask for, over the texts of one batch."""

    def __init__(self, texts: pa.Array, trigrams: set[str]) -> None:
        self.n = len(texts)
        data = texts.buffers()[2]
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + self.n + 1].astype(np.int64)
        wanted = np.zeros(1 << 24, bool)
        wanted[[_code(t) for t in trigrams]] = True
        self.postings: dict[int, np.ndarray] = {}
        found, where = [], []
        for start in range(int(offsets[0]), int(offsets[-1]) - 2, 1 << 22) if data else ():
            stop = min(start + (1 << 22) + 2, int(offsets[-1]))
            b = _LOWER[np.frombuffer(data, np.uint8)[start:stop]]
            codes = b[:-2] << 16 | b[1:-1] << 8 | b[2:]
            at = np.flatnonzero(wanted[codes])
            found.append(codes[at])
            where.append(at + start)
        if found:
            codes, at = np.concatenate(found), np.concatenate(where)
            doc = np.searchsorted(offsets, at, side="right") - 1
            inside = at + 3 <= offsets[doc + 1]
            pairs = np.unique(codes[inside].astype(np.int64) << 32 | doc[inside])
            codes, docs = pairs >> 32, pairs & 0xFFFFFFFF
            firsts = np.flatnonzero(np.diff(codes, prepend=-1))
            self.postings = {int(codes[i]): part for i, part in zip(firsts, np.split(docs, firsts[1:]), strict=True)} if len(codes) else {}

    def candidates(self, query: Query) -> np.ndarray:
        """Rows that can hold a match, in ascending order."""
        kind, inner = query
        if kind == "has":
            return self.postings.get(_code(inner), np.empty(0, np.int64))
        parts = [self.candidates(q) for q in inner]
        if kind == "any":
            return np.unique(np.concatenate(parts))
        rows = np.arange(self.n) if not parts else parts[0]
        for part in parts[1:]:
            rows = np.intersect1d(rows, part, assume_unique=True)
        return rows


def redacted(text: str, spans: list[tuple[int, int, str]]) -> str:
    """The text with every span replaced by the kind of secret it held."""
    out, at = [], 0
    for start, end, kind in spans:
        if start >= at:
            out += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def scan_secrets(
    docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text", clean: bool = False
) -> DataFrame:
    """Add the column ``spans``: every match of every rule in the whole text.

    Spans count characters, the end exclusive, and are ordered by start, then
    by the order of the rules. With ``clean`` the text itself is returned
    with each span replaced by its kind in brackets. Null and empty texts have
    no spans, and null texts stay null. Repeated rows are kept; a ``spans``
    column that the input already has is replaced.
    """
    keep = [c for c in docs.columns if c not in ("spans", text)]
    source = docs.select(*keep, docs[text])
    schema = T.StructType([*(docs.schema[c] for c in keep), *([docs.schema[text]] if clean else []), T.StructField("spans", SPANS)])
    order = {r.kind: i for i, r in enumerate(rules)}

    def work(batch: pa.RecordBatch) -> dict[str, object]:
        texts = batch.column(len(keep)).cast(pa.string())
        index = TrigramIndex(texts, set().union(*(_trigrams(r.query) for r in rules)))
        spans: dict[int, list[tuple[int, int, str]]] = {}
        for rule in rules:
            compiled = re.compile(rule.pattern)
            for row in index.candidates(rule.query).tolist():
                if found := rule.spans(texts[row].as_py() or "", compiled):
                    spans.setdefault(row, []).extend(found)
        for found in spans.values():
            found.sort(key=lambda s: (s[0], order[s[2]]))
        out: dict[str, object] = {c: batch.column(i) for i, c in enumerate(keep)}
        if clean:
            out[text] = [redacted(t.as_py(), spans[i]) if i in spans else t.as_py() for i, t in enumerate(texts)]
        return out | {"spans": [[{"kind": k, "start": a, "end": b} for a, b, k in spans.get(i, ())] for i in range(batch.num_rows)]}

    return map_batches(source, schema, work)
