"""Secrets in texts: fixed patterns, and credential formats inferred from what the patterns find.

Three patterns find assigned passwords and tokens, access keys and long hex
strings.  The credentials they find, labelled by pattern, train one probabilistic
automaton per kind: their prefix tree is built over character classes, and states
whose futures are statistically alike are merged, so that loops and fixed parts of
a format emerge.  Every other token with a digit and a letter is then scored by the
likelihood of its characters under each automaton, and reported if it fits the format
as well as nearly all credentials learned did.  In NAME=value the value is scored
alone, too.

Positions count code points.  A null text counts as empty.  Rows are kept one to one.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hapstats.llm.words import as_bytes, ascii_lower, blocks

KINDS = ("assign", "access", "hex")
LIKELY = "likely"
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]+")
KEYWORDS = (b"passw", b"secret", b"token", b"api_key", b"apikey")
#: Shortest credential, access key and hex string that the patterns take.
SHORTEST = {"assign": 6, "access": 20, "hex": 24}
#: A token of this length can fit any format; a shorter one must be as long as a learned credential.
ALWAYS_SCORED = 20
SAMPLE_PER_KIND = 500
LEARNED_CHARS = 128
FLOOR = math.log(1e-4)


def _bytes_in(pattern: str) -> np.ndarray:
    """Flag per byte value: is it an ASCII character that the pattern matches?"""
    return np.array([bool(re.fullmatch(pattern, chr(b))) for b in range(128)] + [False] * 128)


TOKEN_CHARS, DIGITS, LETTERS = _bytes_in(CANDIDATE.pattern), _bytes_in("[0-9]"), _bytes_in("[A-Za-z]")


def base_spans(text: str) -> list[tuple[int, int, str, str]]:
    """Start, end, kind and credential of every match of the three patterns, in order."""
    found = [(m.start(), m.end(), "assign", m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= SHORTEST["assign"]]
    for kind, pattern in (("access", ACCESS), ("hex", HEX)):
        found += [(m.start(), m.end(), kind, m[0]) for m in pattern.finditer(text) if m.end() - m.start() >= SHORTEST[kind]]
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2])))


def suspects(texts: pa.Array, shortest: int = SHORTEST["access"]) -> list[int]:
    """Numbers of the texts that can hold a secret: they have a keyword, a long run of token characters,
    or one of at least ``shortest`` with a digit and a letter."""
    data, offsets = as_bytes(texts)
    inside = np.concatenate([[False], TOKEN_CHARS[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    begin, end = edges[0::2], edges[1::2]
    digits, letters = (np.append(0, np.cumsum(is_kind[data])) for is_kind in (DIGITS, LETTERS))
    mixed = (digits[end] > digits[begin]) & (letters[end] > letters[begin]) & (end - begin >= shortest)
    run = mixed | (end - begin >= SHORTEST["access"])
    # A run over a border of two texts may belong to any text it touches.
    touched = np.zeros(len(texts) + 1, np.int64)
    np.add.at(touched, np.searchsorted(offsets, begin[run], side="right") - 1, 1)
    np.add.at(touched, np.searchsorted(offsets, end[run], side="left"), -1)
    hit = np.cumsum(touched[:-1]) > 0
    lower = ascii_lower()[data].tobytes()
    for word in KEYWORDS:
        at = lower.find(word)
        while at >= 0:
            row = int(np.searchsorted(offsets, at, side="right")) - 1
            hit[row] = True
            at = lower.find(word, max(at + 1, int(offsets[row + 1]) - len(word) + 1))
    return np.flatnonzero(hit).tolist()


def char_class(char: str) -> str:
    """Symbol of a character: digits, a-f, other small and capital letters; the rest stand for themselves."""
    if char.isdigit():
        return "0"
    return ("a" if char <= "f" else "g") if char.islower() else "A" if char.isupper() else char


@dataclass
class Automaton:
    """Probabilistic automaton: visits, ends, and per symbol the next state and its count."""

    visits: list[int] = field(default_factory=lambda: [0])
    ends: list[int] = field(default_factory=lambda: [0])
    next: list[dict[str, list[int]]] = field(default_factory=lambda: [{}])
    lowest: float = 0.0
    shortest: int = 1

    def add(self, symbols: str) -> None:
        at = 0
        self.visits[0] += 1
        for s in symbols:
            if s not in self.next[at]:
                self.next[at][s] = [len(self.visits), 0]
                self.visits.append(0)
                self.ends.append(0)
                self.next.append({})
            step = self.next[at][s]
            step[1] += 1
            at = step[0]
            self.visits[at] += 1
        self.ends[at] += 1

    def alike(self, a: int, b: int, alpha: float) -> bool:
        """Do two states agree in how often they end and continue, and so do all states after them?"""
        stack = [(a, b)]
        while stack:
            a, b = stack.pop()
            n, m = self.visits[a], self.visits[b]
            if not n or not m:
                continue
            bound = math.sqrt(0.5 * math.log(2 / alpha)) * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if abs(self.ends[a] / n - self.ends[b] / m) > bound:
                return False
            for s in self.next[a].keys() | self.next[b].keys():
                x, y = self.next[a].get(s), self.next[b].get(s)
                if abs((x[1] if x else 0) / n - (y[1] if y else 0) / m) > bound:
                    return False
                if x and y:
                    stack.append((x[0], y[0]))
        return True

    def fold(self, into: int, tree: int) -> None:
        """Add the counts of a subtree to a state and the states after it."""
        stack = [(into, tree)]
        while stack:
            a, b = stack.pop()
            self.visits[a] += self.visits[b]
            self.ends[a] += self.ends[b]
            for s, (to, n) in self.next[b].items():
                if s in self.next[a]:
                    self.next[a][s][1] += n
                    stack.append((self.next[a][s][0], to))
                else:
                    self.next[a][s] = [to, n]

    def merge_states(self, alpha: float = 0.05) -> None:
        """Merge each new state into the first settled one that is alike, or settle it."""
        settled = [0]
        while True:
            waiting = [(-self.visits[to], a, s, to) for a in settled for s, (to, _) in self.next[a].items() if to not in settled]
            if not waiting:
                return
            _, parent, symbol, state = min(waiting)
            same = next((a for a in settled if self.alike(a, state, alpha)), None)
            if same is None:
                settled.append(state)
            else:
                self.next[parent][symbol][0] = same
                self.fold(same, state)

    def likelihood(self, text: str) -> float:
        """Mean log-probability per character; an unknown step costs the floor."""
        at, total = 0, 0.0
        for s in map(char_class, text):
            step = self.next[at].get(s)
            total += math.log(step[1] / self.visits[at]) if step else FLOOR
            at = step[0] if step else at
        return total / max(1, len(text))

    def fits(self, text: str) -> bool:
        """Is the text long enough, and as likely as nearly all credentials learned?"""
        return len(text) >= self.shortest and self.likelihood(text) >= self.lowest


def infer(credentials: list[str]) -> Automaton:
    """The automaton of one kind of credential, with the least length and the likelihood that 95 % of them reach."""
    grammar = Automaton(shortest=min(ALWAYS_SCORED, *map(len, credentials)))
    for c in credentials:
        grammar.add("".join(map(char_class, c)))
    grammar.merge_states()
    grammar.lowest = float(np.quantile([grammar.likelihood(c) for c in credentials], 0.05))
    return grammar


def likely_start(token: str, grammars: dict[str, Automaton]) -> int | None:
    """Where in a token the credential starts: at its beginning, or after an inner equals sign, as in NAME=value."""
    for at in (0, *(m.end() for m in re.finditer("=(?!=|$)", token))):
        part = token[at:]
        if re.search("[0-9]", part) and re.search("[A-Za-z]", part) and any(g.fits(part) for g in grammars.values()):
            return at
    return None


def all_spans(text: str, grammars: dict[str, Automaton]) -> list[tuple[int, int, str]]:
    """Base spans, and further tokens that fit an inferred format."""
    base = [(a, b, kind) for a, b, kind, _ in base_spans(text)]
    more, covered, passed = [], 0, 0
    for m in CANDIDATE.finditer(text):
        a, b = m.span()
        # Both lists are in order: ``covered`` is where the base spans before this token's end reach.
        while passed < len(base) and base[passed][0] < b:
            covered = max(covered, base[passed][1])
            passed += 1
        start = likely_start(m[0], grammars) if covered <= a else None
        if start is not None:
            more.append((a + start, b, LIKELY))
    return sorted(base + more, key=lambda x: (x[0], (*KINDS, LIKELY).index(x[2])))


def train(docs: DataFrame, per_kind: int = SAMPLE_PER_KIND) -> dict[str, Automaton]:
    """Automata fitted on at most ``per_kind`` distinct credentials of each kind, those that hash lowest.

    Credentials of more than ``LEARNED_CHARS`` characters are no part of this sample; they
    are found like all others.
    """
    @F.arrow_udf("array<struct<kind:string,credential:string>>")
    def labelled(texts: pa.Array) -> pa.Array:
        out: list[list[dict]] = [[] for _ in range(len(texts))]
        for a, b in blocks(texts):
            for i in suspects(texts.slice(a, b - a)):
                out[a + i] = [{"kind": k, "credential": c} for _, _, k, c in base_spans(texts[a + i].as_py() or "") if len(c) <= LEARNED_CHARS]
        return pa.array(out, pa.list_(pa.struct([("kind", pa.string()), ("credential", pa.string())])))

    found = docs.select(F.explode(labelled.asNondeterministic()("text")).alias("c")).select("c.*").distinct()
    found = found.withColumn("order", F.xxhash64("credential"))
    parts = [found.filter(F.col("kind") == kind).orderBy("order", "credential").limit(per_kind) for kind in KINDS]
    rows = parts[0].union(parts[1]).union(parts[2]).toPandas()
    return {kind: infer(sorted(own["credential"])) for kind, own in rows.groupby("kind")}


def find_secrets(docs: DataFrame, grammars: dict[str, Automaton], text: str = "text") -> DataFrame:
    """Every document with all its columns in ``row``, and its ``secrets``: start, end and kind of each span."""
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
    shortest = min((g.shortest for g in grammars.values()), default=SHORTEST["access"])

    @F.arrow_udf("array<struct<start:bigint,end:bigint,kind:string>>")
    def scan(texts: pa.Array) -> pa.Array:
        out: list[list[dict]] = [[] for _ in range(len(texts))]
        for a, b in blocks(texts):
            for i in suspects(texts.slice(a, b - a), shortest):
                out[a + i] = [{"start": x, "end": y, "kind": k} for x, y, k in all_spans(texts[a + i].as_py() or "", grammars)]
        return pa.array(out, kind)

    return docs.select(F.struct("*").alias("row"), scan.asNondeterministic()(F.col(text)).alias("secrets"))
