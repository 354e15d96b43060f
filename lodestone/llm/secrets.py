"""Secret scans with one deterministic automaton for all rules.

All rules are compiled into a single transition table.  Texts are read byte by byte,
in pieces of ``PIECE_BYTES`` side by side.  A piece inside a text is first read as if
a text began there; where the piece before it ends in another state, it is read again
from that state, until both readings agree, which is mostly after a few bytes.  Where the table reports the end of a
match, the stretch since it last stood at its start state holds the match whole;
anchored tables of the same rules then give its exact bounds there.

Matches of a rule are leftmost and do not overlap.  A rule may ask for a least
length of its value; a match that falls short is dropped, and the search goes on
behind it.

Defined results: null and empty texts hold no spans; invalid ids are returned as
they are; repeated rows are scanned each time; an empty table gives no rows.
Columns besides id and text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.llm.automaton import Automaton, compile_patterns
from lodestone.llm.batches import slices
from lodestone.session import configure

SLICE_CHARS, PIECE_BYTES = 4_000_000, 4096


@dataclass(frozen=True)
class Rule:
    """``head`` then ``body``; the part that ``body`` matches needs ``least`` bytes.

    ``least_in_scan`` demands the length while scanning, which suits rules whose
    short matches are everywhere and can't hide a longer one; each such rule
    multiplies the states of the table.
    """

    kind: str
    head: str
    body: str
    least: int
    ignore_case_of_head: bool = False
    least_in_scan: bool = False


# Assigned passwords and tokens, cloud access keys, long hexadecimal strings; then
# the published formats of repository tokens and the first line of private keys.
RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
         r"[A-Za-z0-9+/_.=\-]", 8, True),
    Rule("access", "AKIA", "[A-Z0-9]", 12),
    Rule("hex", "", "[0-9a-f]", 32, least_in_scan=True),
    Rule("repository", "gh[pousr]_", "[A-Za-z0-9]", 36),
    Rule("private_key", "-----BEGIN ([A-Z]+ )*PRIVATE KEY", "-", 5),
)
SPANS = "doc_id long, spans array<struct<kind:string,start:long,stop:long>>"


class Scanner:
    """The compiled rules."""

    def __init__(self, rules: tuple[Rule, ...]) -> None:
        self.rules = rules
        scanned = [(r.head + r.body + (f"{{{r.least},}}" if r.least_in_scan else "+"), r.ignore_case_of_head) for r in rules]
        self.all = compile_patterns(scanned, anchored=False)
        self.heads = [compile_patterns([(r.head, r.ignore_case_of_head)], anchored=True) for r in rules]
        self.whole = [compile_patterns([(r.head + r.body + "+", r.ignore_case_of_head)], anchored=True) for r in rules]

    def states(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The table's state after each byte of all texts, and where each text begins."""
        begins = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
        kinds = self.all.class_of[np.frombuffer(b"".join(texts), np.uint8)]
        table, width = self.all.table * self.all.n_classes, self.all.n_classes
        out = np.zeros(begins[-1], np.int32)
        pieces = -(-np.diff(begins) // PIECE_BYTES)
        text = np.repeat(np.arange(len(texts)), pieces)
        number = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        first = begins[text] + number * PIECE_BYTES
        stop = np.minimum(first + PIECE_BYTES, begins[text + 1])

        order = np.argsort(first - stop, kind="stable")
        at, lengths = first[order], (stop - first)[order]
        active = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)), "left")
        state = np.zeros(len(order), np.int32)
        for n in active.tolist():
            here = at[:n]
            now = table[state[:n] + kinds[here]]
            out[here] = now
            state[:n] = now
            here += 1

        entered = np.zeros(len(first), np.int32)  # the state that each piece was read from
        inner = np.flatnonzero(number > 0)
        while len(again := inner[out[first[inner] - 1] != entered[inner]]):
            entered[again] = state = out[first[again] - 1]
            at, end = first[again], stop[again]
            while len(at):
                state = table[state + kinds[at]]
                differs = state != out[at]
                out[at] = state
                going_on = differs & (at + 1 < end)
                at, end, state = at[going_on] + 1, end[going_on], state[going_on]
        return out // width, begins

    def scan(self, texts: list[bytes]) -> list[list[tuple[int, int, int]]]:
        """Spans ``(start, stop, rule)`` of each text in bytes, in order."""
        states, begins = self.states(texts)
        spans: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        hits = np.flatnonzero(self.all.accepts[states])
        idle = np.flatnonzero(states == 0)
        after = np.searchsorted(idle, hits)
        stretches = np.unique(np.stack([
            np.maximum(np.where(after > 0, idle[after - 1] + 1, 0) if len(idle) else np.zeros(len(hits), np.int64),
                       begins[np.searchsorted(begins, hits, "right") - 1]),
            np.minimum(np.append(idle, len(states))[after], begins[np.searchsorted(begins, hits, "right")])]), axis=1)
        for start, stop in stretches.T.tolist():
            doc = int(np.searchsorted(begins, start, "right")) - 1
            first = start - int(begins[doc])
            text = texts[doc][first:stop - int(begins[doc])]
            mask = int(np.bitwise_or.reduce(self.all.accepts[states[start:stop]]))
            for i in range(len(self.rules)):
                if mask >> i & 1:
                    spans[doc] += [(first + a, first + b, i) for a, b in self._matches(text, i)]
        return [sorted(s, key=lambda x: (x[0], x[2])) for s in spans]

    def _matches(self, text: bytes, rule: int) -> Iterator[tuple[int, int]]:
        start = 0
        while start < len(text):
            stop = longest(self.whole[rule], text, start)
            if stop < 0:
                start += 1
                continue
            if stop - longest(self.heads[rule], text, start) >= self.rules[rule].least:
                yield start, stop
            start = stop


def longest(automaton: Automaton, text: bytes, start: int) -> int:
    """End of the longest match that begins at ``start``, or -1."""
    state, best = 0, start if automaton.accepts[0] else -1
    for at in range(start, len(text)):
        state = automaton.table[state * automaton.n_classes + automaton.class_of[text[at]]]
        if state == automaton.dead:
            break
        if automaton.accepts[state]:
            best = at + 1
    return best


def in_code_points(text: bytes, places: set[int]) -> dict[int, int]:
    """The same places of a text, counted in code points instead of bytes."""
    counted, last, points = {}, 0, 0
    for at in sorted(places):
        points += len(text[last:at].decode())
        counted[at], last = points, at
    return counted


@lru_cache(maxsize=4)
def scanner(rules: tuple[Rule, ...]) -> Scanner:
    return Scanner(rules)


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """All spans of each ``doc_id, text`` row, in code points, by start and then rule."""
    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        compiled = scanner(rules)
        for frame in frames:
            texts = frame["text"].fillna("").tolist()
            for part in slices(texts, SLICE_CHARS):
                raw = [t.encode() for t in texts[part]]
                rows = []
                for text, found in zip(raw, compiled.scan(raw), strict=True):
                    point = in_code_points(text, {at for a, b, _ in found for at in (a, b)})
                    rows.append([{"kind": rules[i].kind, "start": point[a], "stop": point[b]} for a, b, i in found])
                yield pd.DataFrame({"doc_id": frame["doc_id"].array[part], "spans": rows})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(scan, SPANS)


def secret_digests(documents: DataFrame) -> DataFrame:
    """Counts and a digest of the three basic kinds, and all spans as text."""
    base = ("assign", "access", "hex")
    joined = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return find_secrets(documents).select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in base),
        F.sha2(joined(F.filter("spans", lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"))


def scan_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document."""
    configure(spark)
    return secret_digests(spark.read.parquet(f"{tables_dir}/documents.parquet"))
