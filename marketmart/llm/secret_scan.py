"""Find credentials in texts with all rules compiled into one automaton.

One pass over a text's bytes tells where a match of any rule is complete.  From there the
rule's backward automaton gives the match's first byte and its forward automaton the last.
Matches of a rule don't overlap: the leftmost goes first and is as long as it can be.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from operator import length_hint

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmart.llm.automaton import Automaton, compile_patterns


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches count if ``group`` of the pattern has at least ``minimum`` characters."""

    kind: str
    pattern: str
    minimum: int
    group: int = 0
    ignore_case: bool = False


#: Values assigned to a telling name, cloud access keys, and long hexadecimal strings.
BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2, True),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]{24,}", 24),
)
#: A key's block up to its END line.  Without that line: header lines, long base64 lines, and the shorter one behind them.
_GAP = r"""[\x09-\x0D\x20"'>\x5C]"""
_PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
    r"(([^-]|-[^-])*-----END [A-Z ]*PRIVATE KEY-----"
    rf"|({_GAP}*(Proc-Type|DEK-Info):[^\x0A]*\x0A)*({_GAP}*[A-Za-z0-9+/]{{16,}}=*)+({_GAP}+[A-Za-z0-9+/]+=*)?)?"
)
#: Formats that name their issuer: keys in PEM blocks, code hosts, chat services, signed web tokens.
ISSUER_RULES = (
    Rule("private_key", _PRIVATE_KEY, 27),
    Rule("host_token", r"gh[opsru]_[A-Za-z0-9]+", 40),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]+", 15),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
)
RULES = BASE_RULES + ISSUER_RULES


@dataclass(frozen=True)
class Complete:
    """Stands in a row of transitions for a state in which matches of the rules in ``mask`` are complete."""

    mask: int
    row: list


def linked(automaton: Automaton) -> list:
    """The start state's row of transitions: each item is the next state's row itself, or a ``Complete``."""
    rows: list[list] = [[] for _ in automaton.ends]
    targets = [Complete(mask, row) if mask else row for mask, row in zip(automaton.ends, rows)]
    for k, row in enumerate(rows):
        row += [targets[state >> 8] for state in automaton.table[k << 8 : (k + 1) << 8]]
    return targets[automaton.start >> 8]


class Scanner:
    """The compiled rules."""

    def __init__(self, rules: tuple[Rule, ...] = RULES) -> None:
        self.rules = rules
        folded = [r.ignore_case for r in rules]
        self.first = linked(compile_patterns([r.pattern for r in rules], True, folded))
        self.back = [self._one(r, True) for r in rules]
        self.forth = [self._one(r, False) for r in rules]
        self.exact = [re.compile(r.pattern.encode(), re.I if r.ignore_case else 0) for r in rules]

    @staticmethod
    def _one(rule: Rule, backwards: bool) -> Automaton:
        return compile_patterns([rule.pattern], False, [rule.ignore_case], backwards)

    def spans(self, data: bytes) -> list[tuple[int, int, int]]:
        """(begin, rule number, end) of each secret, in bytes, in order."""
        row, size, found, free = self.first, len(data), [], [0] * len(self.rules)
        unread = iter(data)
        while True:
            try:
                for byte in unread:
                    row = row[byte]
            except TypeError:  # the byte before completed a match: a Complete has no items
                self._resolve(data, size - length_hint(unread) - 1, row.mask, free, found)
                row = row.row[byte]
            else:
                if isinstance(row, Complete):
                    self._resolve(data, size, row.mask, free, found)
                return sorted(found)

    def _resolve(self, data: bytes, at: int, mask: int, free: list[int], found: list[tuple[int, int, int]]) -> None:
        """Add the matches that are complete at ``at``, if they begin behind the rule's last match."""
        for k, after in enumerate(free):
            if mask >> k & 1 and at > after:
                begin = self.back[k].farthest(data, at, after, -1)
                if begin >= 0:
                    free[k] = end = self.forth[k].farthest(data, begin, len(data))
                    parts = self.exact[k].fullmatch(data, begin, end)
                    if len(parts[self.rules[k].group]) >= self.rules[k].minimum:
                        found.append((begin, k, end))

    def find(self, text: str) -> list[tuple[str, int, int]]:
        """(kind, begin, end) of each secret in code points, by begin and then by rule."""
        data = text.encode()
        spans = self.spans(data)
        if spans and len(data) != len(text):
            before = np.concatenate([[0], np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)])
            spans = [(int(before[b]), k, int(before[e])) for b, k, e in spans]
        return [(self.rules[k].kind, b, e) for b, k, e in spans]


def listed(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{begin}:{end}" for kind, begin, end in spans)


def scan(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Per document: how many secrets of each base kind, a digest of those spans, and all spans.

    A null text counts as empty, and repeated rows each get their result.  Spans are in code
    points, their end is exclusive.
    """
    kinds = [r.kind for r in BASE_RULES]
    schema = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scanner = Scanner(rules)
        for batch in batches:
            found = [scanner.find(x or "") for x in batch["text"]]
            base = [[s for s in spans if s[0] in kinds] for spans in found]
            out = {"doc_id": batch["doc_id"]}
            out |= {f"n_{kind}": [sum(s[0] == kind for s in spans) for spans in base] for kind in kinds}
            out["base_sha256"] = [hashlib.sha256(listed(spans).encode()).hexdigest() for spans in base]
            out["spans"] = [listed(spans) for spans in found]
            yield pd.DataFrame(out)

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInPandas(search, schema)


def redact(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The same rows with each secret replaced by its kind in square brackets.

    Where secrets overlap, the whole stretch is replaced once, by the kind that begins first.
    Texts without a secret, and nulls, stay as they are.
    """

    def clean(scanner: Scanner, body: str | None) -> str | None:
        out, at = [], 0
        for kind, begin, end in scanner.find(body or ""):
            if begin >= at:
                out += [body[at:begin], f"[{kind}]"]
            at = max(at, end)
        return "".join([*out, body[at:]]) if out else body

    def replace(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scanner = Scanner(rules)
        for batch in batches:
            batch[text] = [clean(scanner, x) for x in batch[text]]
            yield batch

    return docs.mapInPandas(replace, docs.schema)
