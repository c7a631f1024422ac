"""Secrets in documents, found through a trigram index.

Each rule's regular expression is turned into a Boolean query over trigrams: any
of some alternatives, each a set of trigrams that every match must contain.  A
block of texts gets an inverted index of the trigrams that the rules ask for;
intersected postings name the texts worth checking, and only these are matched
against the expression.  A rule without mandatory trigrams checks every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from re import _parser as regex_tree

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeloom.llm.words import _LOWER, runs, text_bytes

SPANS = "array<struct<kind:string, start:int, end:int>>"


@dataclass(frozen=True)
class Rule:
    """A kind of secret; a match counts if its ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


ASSIGN = Rule("assign", r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6)
ACCESS = Rule("access", r"AKIA[A-Z0-9]+", 0, 20)
HEX = Rule("hex", r"[0-9a-f]{24,}")
BASE_RULES = (ASSIGN, ACCESS, HEX)
#: The rest of a private key after its first line: up to the last line, or, with header lines or cut off, as far as it looks like one.
_KEY_BODY = r"(?:[^-]*-----END [A-Z ]*PRIVATE KEY-----|(?:\s*[A-Za-z-]+: [^\r\n]*+)*+(?:\s*[A-Za-z0-9+/]{16,}+=*+)*+(?:(?:\s*[A-Za-z0-9+/]++=*+)?\s*-----END [A-Z ]*PRIVATE KEY-----)?)"
#: Credentials with a form of their own.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----" + _KEY_BODY),
    Rule("github", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
RULES = BASE_RULES + FORMAT_RULES


def trigram_query(pattern: str, most: int = 64) -> list[set[bytes]]:
    """Alternatives of lower-case trigrams, one of which every match contains whole; empty if there is none.

    Literal runs are followed through groups, alternations and optional parts;
    anything else ends a run.  ``\\0`` marks the end of a run.
    """

    def follow(tree, before: list[str]) -> list[str]:
        for kind, value in tree:
            name = str(kind)
            if name == "LITERAL":
                options = [chr(value)]
            elif name == "IN" and len(value) <= 8 and all(str(item) == "LITERAL" for item, _ in value):
                options = [chr(code) for _, code in value]
            elif name == "SUBPATTERN":
                options = follow(value[3], [""])
            elif name == "BRANCH":
                options = [x for branch in value[1] for x in follow(branch, [""])]
            elif name == "MAX_REPEAT" and value[:2] == (0, 1):
                options = ["", *follow(value[2], [""])]
            elif name in ("MAX_REPEAT", "MIN_REPEAT") and value[0] > 0:
                options = [f"{x}\0{x}" for x in follow(value[2], [""])]
            elif name == "AT":
                continue
            else:
                options = ["\0"]
            if len(before) * len(options) > most:
                options = ["\0"]
            before = [x + y for x in before for y in options]
        return before

    queries = []
    for runs_ in follow(regex_tree.parse(pattern), [""]):
        parts = [part.encode().lower() for part in runs_.split("\0")]  # ASCII letters only, as in the index
        queries.append({part[i : i + 3] for part in parts for i in range(len(part) - 2)})
    return queries if all(queries) else []


class TrigramIndex:
    """Finds the texts of a block in which each rule may match."""

    def __init__(self, rules: tuple[Rule, ...]) -> None:
        self.queries = [trigram_query(rule.pattern) for rule in rules]
        grams = sorted({gram for query in self.queries for part in query for gram in part})
        self.number = {gram: n for n, gram in enumerate(grams, 1)}
        self.table = np.zeros(1 << 24, np.uint16)
        for gram, n in self.number.items():
            self.table[int.from_bytes(gram, "big")] = n

    def candidates(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """For each rule, a flag for each text."""
        low = _LOWER[data].astype(np.uint32)
        numbers = self.table[(low[:-2] << 16) | (low[1:-1] << 8) | low[2:]] if len(low) > 2 else np.zeros(0, np.uint16)
        at = np.flatnonzero(numbers)
        postings = np.zeros((len(self.number) + 1, len(offsets) - 1), bool)
        postings[numbers[at], np.searchsorted(offsets, at, side="right") - 1] = True
        every = np.ones(len(offsets) - 1, bool)
        return [
            np.any([np.all([postings[self.number[gram]] for gram in part], axis=0) for part in query], axis=0) if query else every
            for query in self.queries
        ]


def secret_spans(text: str | Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The secrets of a text column: (kind, start, end) in characters, by start and then in the order of ``rules``.

    Matches of one kind do not overlap; those of different kinds may.  Null and
    empty texts have none.
    """

    @F.arrow_udf(SPANS)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index, patterns = TrigramIndex(rules), [re.compile(rule.pattern) for rule in rules]
        for texts in batches:
            found: list[list[dict]] = []
            data, offsets = text_bytes(texts)
            for i, j in runs(offsets):
                at = offsets[i : j + 1] - offsets[i]
                block = index.candidates(data[offsets[i] : offsets[j]], at)
                spans: list[list[tuple[int, int, int]]] = [[] for _ in range(j - i)]
                for text in np.flatnonzero(np.any(block, axis=0)).tolist():
                    value = texts[i + text].as_py() or ""
                    for n, rule in enumerate(rules):
                        if block[n][text]:
                            spans[text] += [(m.start(), n, m.end()) for m in patterns[n].finditer(value) if len(m[rule.group]) >= rule.least]
                found += [[{"kind": rules[n].kind, "start": a, "end": b} for a, n, b in sorted(x)] for x in spans]
            yield pa.array(found, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))

    return scan(text)


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with each span, and spans that overlap it, replaced by its kind in angle brackets."""
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def step(so_far: Column, span: Column) -> Column:
        between = F.substring(text, so_far["at"] + 1, span["start"] - so_far["at"])
        fresh = F.concat(so_far["done"], between, F.lit("<"), span["kind"], F.lit(">"))
        return F.struct(
            F.when(span["start"] >= so_far["at"], fresh).otherwise(so_far["done"]).alias("done"),
            F.greatest(so_far["at"], span["end"]).alias("at"),
        )

    end = lambda x: F.concat(x["done"], F.substring(text, x["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, end)).otherwise(text)
