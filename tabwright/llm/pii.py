"""Personal data in whole texts: fixed patterns, and a semi-Markov conditional random field beside them.

The patterns find e-mail addresses, IP addresses, card and phone numbers in
their usual forms. The random field scores whole candidate spans, not single
tokens, and a dynamic program over spans of bounded length chooses boundaries
and kinds together. It learns from a bounded sample of what the patterns find
in all documents, with a share for each kind, from the same phone numbers
without their country sign, and from a few numbers of other kinds, and adds
spans where no pattern matched.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.llm.rows import documents
from tabwright.session import saved

KINDS = ("email", "ip", "card", "phone")
PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+"),
    "card": re.compile(r"[0-9](?:[\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
#: Characters that the match of a kind can begin with, and go on with until something else decides.
RUNS = {"email": "A-Za-z0-9._%+-", "ip": "0-9"}
RUN_STARTS = {kind: re.compile(f"(?<![{run}]){PATTERNS[kind].pattern}") for kind, run in RUNS.items()}
SAMPLE_REGIONS = 250
SAMPLE_WIDEST = 80
SEED = b"stretches"
LONGEST = 14
PIECE = 1000
UNIT = re.compile(r"[A-Za-z]+|[0-9]+|\s+|.", re.S)
#: Numbers that are no personal data: a date, times, an amount, a version, a book number, years, a fraction, a key.
OTHERS = ("2024-01-05 08:10:00", "10:45-11:30", "12,500.00", "v1.2.3", "978-3-16-148410-0", "1994-2003 2005-2011", "3.14159265",
          "1eb9c654e721b4f8", "100 200 300 400", "5551234567890123", "300.1.2.999", "@home 24")
Span = tuple[int, int, int]


def luhn(digits: str) -> bool:
    """The check that card numbers pass: every second digit from the right counts double."""
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def _holds(kind: str, found: str) -> bool:
    digits = re.sub(r"[^0-9]", "", found) if kind in ("card", "phone") else ""
    if kind == "ip":
        return all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in found.split("."))
    return kind == "email" or (9 <= len(digits) <= 15 if kind == "phone" else 13 <= len(digits) <= 19 and luhn(digits))


def matches(kind: str, text: str) -> Iterator[re.Match]:
    """The leftmost matches of a kind that don't overlap.

    If any start in a run of characters leads to a match, the first one does. So only that is tried, and the time
    grows with the length of a run, not with its square.
    """
    if kind not in RUNS:
        yield from PATTERNS[kind].finditer(text)
        return
    at = 0
    while found := PATTERNS[kind].match(text, at) or RUN_STARTS[kind].search(text, at):
        yield found
        at = found.end()


def pattern_spans(text: str) -> list[Span]:
    """``(kind, start, end)`` of every match that holds, kinds as numbers in the order of ``KINDS``."""
    found = []
    for k, kind in enumerate(KINDS):
        if kind == "email" and "@" not in text or kind == "phone" and "+" not in text:
            continue
        found += [(k, m.start(), m.end()) for m in matches(kind, text) if _holds(kind, m[0])]
    return found


def regions(text: str) -> Iterator[tuple[int, str]]:
    """Stretches of neighbouring words with a digit or an @ sign in each; spans can only lie there."""
    start = end = None
    for m in re.finditer(r"\S+", text):
        if re.search(r"[0-9@]", m[0]):
            if start is None:
                start = m.start()
            end = m.end()
        elif start is not None:
            yield start, text[start:end]
            start = None
    if start is not None:
        yield start, text[start:end]


def borders(region: str) -> list[int]:
    """Where the units of a stretch begin, and its end."""
    return [m.start() for m in UNIT.finditer(region)] + [len(region)]


def features(region: str, a: int, b: int) -> list[float]:
    """What the whole span ``region[a:b]`` looks like, and what touches it."""
    span, left, right = region[a:b], region[a - 1:a], region[b:b + 1]
    digits = re.sub(r"[^0-9]", "", span)
    n, plain = len(digits), re.fullmatch(r"[0-9 ().+-]+", span) is not None
    parts = span.split(".")
    return [1.0, span.count("@") == 1 and re.fullmatch(r"\S+@[\w-]+(\.[\w-]+)+", span) is not None, "@" in span,
            len(parts) == 4 and all(p.isdigit() and len(p) < 4 and int(p) < 256 for p in parts),
            plain and 13 <= n <= 19 and luhn(digits), plain and 9 <= n <= 15, plain and span[0] == "+",
            plain and re.search(r"\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}$", span) is not None, n < 7, n > 15, not plain,
            left.isalnum(), right.isalnum(), left != "" and left in "+.-(@_%", right != "" and right in ".-@)", len(span) / 20]


class SpanField:
    """The random field: weights for span features by kind, and for the label before."""

    def __init__(self) -> None:
        labels = len(KINDS) + 1  # 0: outside
        self.weights = np.zeros((len(features("0", 0, 1)), labels))
        self.after = np.zeros((labels, labels))

    def lattice(self, region: str, edges: list[int], first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
        """Features of the spans that begin in the units from ``first`` to before ``last``, by length, and which labels they may have."""
        n, size = len(edges) - 1, last - first
        found, allowed = np.zeros((size, LONGEST, len(self.weights))), np.full((size, LONGEST, len(self.after)), -np.inf)
        allowed[:, 0, 0] = 0
        for i in range(first, last):
            for j in range(i + 1, min(n, i + LONGEST) + 1):
                span = region[edges[i]:edges[j]]
                if not span[0].isspace() and not span[-1].isspace() and len(span) > 5:
                    found[i - first, j - i - 1], allowed[i - first, j - i - 1, 1:] = features(region, edges[i], edges[j]), 0
        return found, allowed

    def scores(self, found: np.ndarray, allowed: np.ndarray) -> np.ndarray:
        return found @ self.weights * (np.arange(len(self.after)) > 0) + allowed

    def gradient(self, found: np.ndarray, allowed: np.ndarray, gold: list[Span]) -> tuple[np.ndarray, np.ndarray]:
        """Observed minus expected features; ``gold`` has label, first unit and length of each true segment."""
        e, n, labels = self.scores(found, allowed), len(found), len(self.after)
        ahead, back = np.full((n + 1, labels), -np.inf), np.full((n + 1, labels), -np.inf)
        ahead[0, 0], back[n] = 0, 0
        for j in range(1, n + 1):
            size = np.arange(1, min(LONGEST, j) + 1)
            ways = ahead[j - size][:, :, None] + self.after + e[j - size, size - 1][:, None, :]
            ahead[j] = np.logaddexp.reduce(ways.reshape(-1, labels), 0)
        total = np.logaddexp.reduce(ahead[n])
        weights, after = np.zeros_like(self.weights), np.zeros_like(self.after)
        for i in reversed(range(n)):
            size = np.arange(1, min(LONGEST, n - i) + 1)
            ways = self.after + (e[i, size - 1] + back[i + size])[:, None, :]
            back[i] = np.logaddexp.reduce(ways.transpose(0, 2, 1).reshape(-1, labels), 0)
            chance = np.exp(ahead[i][None, :, None] + ways - total)
            after -= chance.sum(0)
            weights -= found[i, size - 1].T @ chance.sum(1)
        before = 0
        for label, i, size in gold:
            weights[:, label] += found[i, size - 1]
            after[before, label] += 1
            before = label
        return weights, after

    def fit(self, examples: list[tuple[str, list[Span]]], rounds: int = 25) -> SpanField:
        """Gradient ascent on the likelihood of ``(region, [(kind, start, end)])``."""
        ready = []
        for region, spans in examples:
            edges = borders(region)
            found, allowed = self.lattice(region, edges, 0, len(edges) - 1)
            starts, gold, i = {a: (k, b) for k, a, b in spans}, [], 0
            while i < len(edges) - 1:
                k, b = starts.get(edges[i], (-1, edges[i + 1]))
                size = edges.index(b) - i if b in edges else 0
                if not 0 < size <= LONGEST:
                    break
                gold.append((k + 1, i, size))
                i += size
            else:
                ready.append((found, allowed, gold))
        squares = [np.full_like(self.weights, 1e-6), np.full_like(self.after, 1e-6)]
        for _ in range(rounds if ready else 0):
            steps = [self.gradient(*r) for r in ready]
            for own, square, step in zip((self.weights, self.after), squares, (sum(s) for s in zip(*steps))):
                step = step - 0.05 * own
                square += step**2
                own += 0.7 * step / np.sqrt(square)
        return self

    def best(self, region: str, piece: int = PIECE) -> list[Span]:
        """The spans of the most likely segmentation.

        Features are made for ``piece`` units at a time, which bounds their memory in long tables of numbers; the
        search goes on from piece to piece, so the result is that of the whole stretch.
        """
        edges, labels = borders(region), len(self.after)
        n = len(edges) - 1
        top, back = np.full((n + 1, labels), -np.inf), np.zeros((n + 1, labels, 2), np.int8)
        top[0, 0] = 0
        e = np.empty((0, LONGEST, labels))
        for first in range(0, n, piece):
            last = min(n, first + piece)
            e = np.concatenate([e[-LONGEST:], self.scores(*self.lattice(region, edges, first, last))])
            skipped = last - len(e)
            for j in range(first + 1, last + 1):
                size = np.arange(1, min(LONGEST, j) + 1)
                ways = top[j - size][:, :, None] + self.after + e[j - size - skipped, size - 1][:, None, :]
                for label in range(labels):
                    s, before = np.unravel_index(ways[:, :, label].argmax(), ways.shape[:2])
                    top[j, label], back[j, label] = ways[s, before, label], (size[s], before)
        spans, j, label = [], n, int(top[n].argmax())
        while j:
            size, before = map(int, back[j, label])
            i = j - size
            if label:
                spans.append((label - 1, edges[i], edges[j]))
            j, label = i, before
        return spans[::-1]


def sample_stretches(docs: DataFrame, share: int) -> list[str]:
    """Short stretches of all documents: up to ``share`` different ones with each kind that the patterns find, and without any.

    Those with the smallest seeded hashes are taken, so neither the order of the documents nor copies matter.
    """
    def least(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept: list[dict[str, int]] = [{} for _ in range(len(KINDS) + 1)]
        for batch in batches:
            for text in batch["text"]:
                for _, region in regions(text):
                    if len(region) <= SAMPLE_WIDEST:
                        draw = int.from_bytes(hashlib.blake2b(region.encode(), digest_size=7, key=SEED).digest())
                        for k in {s[0] for s in pattern_spans(region)} or {len(KINDS)}:
                            kept[k][region] = draw
            kept = [dict(sorted(of.items(), key=lambda x: x[1])[:share]) for of in kept]
        yield pd.DataFrame([(k, draw, region) for k, of in enumerate(kept) for region, draw in of.items()], columns=["kind", "draw", "region"])

    texts = docs.where(F.col("text").rlike("[0-9@]")).select("text")
    drawn = saved(texts.mapInPandas(least, "kind int, draw long, region string"), "stretches")
    taken = [drawn.where(F.col("kind") == k).distinct().orderBy("draw", "region").limit(share) for k in range(len(KINDS) + 1)]
    return list(dict.fromkeys(r.region for r in reduce(DataFrame.union, taken).collect()))


def learn_field(docs: DataFrame, sample_regions: int = SAMPLE_REGIONS) -> SpanField:
    """A field fitted to at most ``sample_regions`` stretches of the documents, in equal shares for each kind and for none."""
    examples = [(o, []) for o in OTHERS]
    for region in sample_stretches(docs, sample_regions // (len(KINDS) + 1)):
        spans, last = [], 0
        for k, a, b in sorted(pattern_spans(region), key=lambda s: s[1]):
            if a >= last:
                spans.append((k, a, b))
                last = b
        examples.append((region, spans))
        if len(spans) == 1 and KINDS[spans[0][0]] == "phone" and " " in region:
            k, a, b = spans[0]
            local = re.sub(r"^\+[0-9]+ ", "", region[a:b])
            examples.append((region[:a] + local + region[b:], [(k, a, a + len(local))]))
    return SpanField().fit(examples)


def listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in sorted(spans))


def find_spans(text: str | None, field: SpanField) -> tuple[list[Span], list[Span]]:
    """Spans of the patterns, and all spans: these and those of the field that overlap none of them."""
    if not text or not re.search(r"[0-9@]", text):
        return [], []
    base = pattern_spans(text)
    more = [(k, start + a, start + b) for start, region in regions(text) for k, a, b in field.best(region)]
    return base, base + [s for s in more if all(s[2] <= a or b <= s[1] for _, a, b in base)]


def personal_data(text: str, field: SpanField) -> Column:
    """A struct of pattern counts by kind, the hash of the pattern spans and the list of all spans."""
    fields = ", ".join(f"n_{k} long" for k in KINDS) + ", base_sha256 string, spans string"

    @F.pandas_udf(fields)
    def found(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            rows = []
            for t in batch:
                base, spans = find_spans(t, field)
                counts = [sum(s[0] == k for s in base) for k in range(len(KINDS))]
                rows.append((*counts, hashlib.sha256(listed(base).encode()).hexdigest(), listed(spans)))
            yield pd.DataFrame(rows, columns=[*(f"n_{k}" for k in KINDS), "base_sha256", "spans"])

    return found(text)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: ``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans``.

    Counts and hash cover the patterns' spans. Positions are code points, ends exclusive.
    """
    docs = documents(spark, folder, "doc_id", "text")
    return docs.select("doc_id", personal_data("text", learn_field(docs)).alias("m")).select("doc_id", "m.*")
