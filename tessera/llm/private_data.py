"""Personal data in texts: exact patterns, and a skip-chain conditional random field over what they leave.

Patterns find mail and network addresses, card and phone numbers. A pattern takes the longest match, so it
misses a number that runs into the next one, or an address in another script. The field then labels the
tokens with digits or an at-sign that no pattern claimed, by their parts, the words beside them and the labels
around them. Tokens that follow each other are linked, and so are distant ones that repeat or resemble each
other, such as a phone number written once in full and once without its country code. Loopy message passing
over these links makes the labels of an entity consistent across the document. Pattern matches are fixed
evidence: the field adds spans and never removes one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import bounded_sample

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_LETTERS = re.compile(r"[^\W0-9_]+")
_TOKEN = re.compile(r"\S+")
_EDGES = ".,;:!?#$%&|\"'()[]<>="

# Labels of the field: none, then the first and the further tokens of each kind.
LABELS = 1 + 2 * len(KINDS)
SAME_KIND = np.equal.outer((np.arange(LABELS) + 1) // 2, (np.arange(LABELS) + 1) // 2).astype(float)
# Log-odds with which like tokens are taken to agree before any evidence.
AGREE = 2.0

Span = tuple[str, int, int]


def _emails(text: str) -> Iterator[Span]:
    """Found from their at-signs, so that long words cost nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            yield "email", start, free
        at = text.find("@", free)


def _luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """``(kind, start, end)`` in code points, by kind and then start; matches of one kind do not overlap."""
    out = list(_emails(text))
    if not _DIGIT.search(text):
        return out
    out += (("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _luhn(digits):
            out.append(("card", *m.span()))
    out += (("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_DIGIT.findall(m[0])) <= 15)
    return out


def _shape(token: str) -> str:
    """Coarse form of a token: how many digits, and which signs."""
    n = len(_DIGIT.findall(token))
    signs = "".join(sorted(set(token) & set("@.+-()")))
    return f"{min(n, 20)}{'a' if any(c.isalpha() for c in token) else ''}{signs}"


def _check(token: str) -> str:
    """What the number in a token could be by its own rules: a card by its check digit, an address by its parts."""
    digits = token.replace("-", "")
    if digits.isascii() and digits.isdigit():
        return "card" if 13 <= len(digits) <= 19 and _luhn(digits) else "number"
    return "ip" if _IP.fullmatch(token) and all(len(p) <= 3 and int(p) <= 255 for p in token.split(".")) else "other"


def _features(token: str, before: str, after: str) -> tuple[str, ...]:
    """What the field knows of a token: its parts, and the words beside it."""
    form = _LETTERS.sub("a", _DIGIT.sub("9", token))
    word = lambda w: _DIGIT.sub("9", w.strip(_EDGES)).casefold()
    return f"shape {_shape(token)}", f"form {form}", f"check {_check(token)}", f"before {word(before)}", f"after {word(after)}"


def _likeness(token: str) -> str | None:
    """Key that tokens of one entity share: the last seven digits, or a mail address's local part."""
    if "@" not in token and not any(c.isalpha() for c in token):
        digits = "".join(_DIGIT.findall(token))
        return digits[-7:] if len(digits) >= 7 else None
    local = token.split("@")[0].casefold().strip(".")
    return local if len(local) >= 5 else None


@dataclass(frozen=True)
class TokenGraph:
    """Tokens with digits or an at-sign, their labels by the patterns, and the links between them.

    ``chain`` joins tokens that follow each other without a word between, ``skip`` each token with the last one like it.
    """

    places: list[tuple[int, int]]
    labels: np.ndarray
    features: list[tuple[str, ...]]
    chain: np.ndarray
    skip: np.ndarray


def token_graph(text: str, found: list[Span]) -> TokenGraph | None:
    """The graph of a text whose pattern matches are ``found``; None if it has no such token."""
    if "@" not in text and not _DIGIT.search(text):
        return None  # most texts
    matches = sorted((start, end, KINDS.index(kind)) for kind, start, end in found)
    places, labels, features, chain, skip = [], [], [], [], []
    last: dict[str, int] = {}
    before, at, near = "", 0, False
    for m in _TOKEN.finditer(text):
        token = m[0].strip(_EDGES)
        chosen = bool(token) and ("@" in token or _DIGIT.search(token) is not None)
        if chosen:
            start = m.start() + m[0].index(token)
            end = start + len(token)
            while at < len(matches) and matches[at][1] <= start:
                at += 1
            label = 0
            if at < len(matches) and matches[at][0] < end:
                label = 2 * matches[at][2] + (1 if matches[at][0] >= start else 2)
            here, after = len(places), _TOKEN.search(text, m.end())
            if near:
                chain.append((here - 1, here))
            key = _likeness(token)
            if key is not None:
                if key in last:
                    skip.append((last[key], here))
                last[key] = here
            places.append((start, end))
            labels.append(label)
            features.append(_features(token, before, after[0] if after else ""))
        before, near = m[0], chosen
    pairs = lambda links: np.array(links, np.int64).reshape(-1, 2)
    return TokenGraph(places, np.array(labels, np.int64), features, pairs(chain), pairs(skip)) if places else None


def _softmax(x: np.ndarray) -> np.ndarray:
    y = np.exp(x - x.max(axis=1, keepdims=True))
    return y / y.sum(axis=1, keepdims=True)


@dataclass
class Messages:
    """Sum-product messages along both directions of all links at once; they can go on when potentials change."""

    chain: np.ndarray
    skip: np.ndarray

    def __post_init__(self):
        a, b = np.concatenate((self.chain, self.skip)).T
        self.source, self.target = np.concatenate((a, b)), np.concatenate((b, a))
        self.back = np.roll(np.arange(2 * len(a)), len(a))
        self.values = np.zeros((2 * len(a), LABELS))
        self.sent = np.full((2 * len(a), LABELS), 1 / LABELS)

    def beliefs(self, own: np.ndarray, follow: np.ndarray, alike: np.ndarray, rounds: int) -> np.ndarray:
        """Label probabilities after ``rounds`` rounds, or fewer if the messages settle."""
        n, cut = len(self.chain) + len(self.skip), len(self.chain)
        factors = ((0, cut, follow), (cut, n, alike), (n, n + cut, follow.T), (n + cut, 2 * n, alike.T))
        total = self._total(own)
        for _ in range(rounds if n else 0):
            self.sent = _softmax(total[self.source] - self.values[self.back])
            new = np.concatenate([self.sent[a:b] @ np.exp(factor) for a, b, factor in factors])
            new = np.log(new / new.sum(axis=1, keepdims=True))
            moved = np.abs(new - self.values).max()
            self.values = new
            total = self._total(own)
            if moved < 1e-6:
                break
        return _softmax(total)

    def _total(self, own: np.ndarray) -> np.ndarray:
        total = own.copy()
        np.add.at(total, self.target, self.values)
        return total

    def expected_pairs(self, skip: bool, potential: np.ndarray) -> np.ndarray:
        """How often each pair of labels is expected on the links of one kind."""
        n, cut = len(self.chain) + len(self.skip), len(self.chain)
        part = slice(cut, n) if skip else slice(0, cut)
        a, b, factor = self.sent[:n][part], self.sent[n:][part], np.exp(potential)
        weight = ((a @ factor) * b).sum(axis=1, keepdims=True)
        return factor * ((a / weight).T @ b)


@dataclass(frozen=True)
class EntityField:
    """Log-potentials: of labels given a token's features, of labels that follow each other, and of like tokens that agree."""

    names: dict[str, int]
    weights: np.ndarray
    follow: np.ndarray
    agree: float

    def added_spans(self, text: str, found: list[Span], rounds: int = 30, least: float = 0.9) -> list[Span]:
        """Spans that the field labels with a probability of ``least``; pattern matches in the text are not needed."""
        graph = token_graph(text, found)
        if graph is None or graph.labels.all():
            return []
        own = self.weights[_numbered(graph.features, self.names)].sum(axis=1)
        fixed = np.flatnonzero(graph.labels)
        own[fixed] = np.where(np.arange(LABELS) == graph.labels[fixed, None], 0.0, -30.0)
        belief = Messages(graph.chain, graph.skip).beliefs(own, self.follow, self.agree * SAME_KIND, rounds)
        kinds = np.stack([belief[:, 0], *(belief[:, k] + belief[:, k + 1] for k in range(1, LABELS, 2))], axis=1)
        best = kinds.argmax(axis=1)
        sure = (graph.labels == 0) & (best > 0) & (kinds.max(axis=1) >= least)
        inside = belief[np.arange(len(best)), 2 * best] > belief[np.arange(len(best)), 2 * best - 1]
        follows = set(graph.chain[:, 1].tolist())
        out: list[Span] = []
        for i in np.flatnonzero(sure).tolist():
            start, end = graph.places[i]
            if inside[i] and i in follows and sure[i - 1] and best[i - 1] == best[i]:
                start = out.pop()[1]
            out.append((KINDS[best[i] - 1], start, end))
        return out


def _numbered(features: list[tuple[str, ...]], names: dict[str, int]) -> np.ndarray:
    """Features as numbers; those that the field does not know are 0."""
    return np.array([[names.get(f, 0) for f in token] for token in features], np.int64)


def _decided(text: str, graph: TokenGraph) -> np.ndarray:
    """Which tokens the patterns label: not those that a pattern took together with others and then dropped as a whole."""
    decided = np.ones(len(graph.places), bool)
    begin, end = np.array(graph.places).T
    for pattern in (_CARD, _PHONE):
        runs = np.array([m.span() for m in pattern.finditer(text) if " " in m[0]], np.int64).reshape(-1, 2)
        if len(runs):
            at = np.searchsorted(runs[:, 0], end) - 1
            decided &= (graph.labels > 0) | (at < 0) | (runs[at, 1] <= begin)
    return decided


def fit_field(texts: list[str], steps: int = 200, rate: float = 0.1, prior: float = 0.1) -> EntityField:
    """Fit the potentials by likelihood to texts in which the patterns label the tokens.

    The gradient is the difference between what the labels show and what message passing expects. A normal
    prior keeps the weights small; before any evidence, like tokens are taken to agree. Features seen
    less than three times are left out.
    """
    graphs = [(g, _decided(text, g)) for text in texts if (g := token_graph(text, pattern_spans(text)))]
    seen = Counter(f for g, decided in graphs for token, known in zip(g.features, decided, strict=True) if known for f in token)
    names = {f: i for i, f in enumerate(sorted(f for f, n in seen.items() if n >= 3), 1)}
    weights, follow, agree = np.zeros((len(names) + 1, LABELS)), np.zeros((LABELS, LABELS)), np.full((1, 1), AGREE)
    if not graphs:
        return EntityField(names, weights, follow, AGREE)
    first = np.cumsum([0, *(len(g.labels) for g, _ in graphs)])
    labels, features = np.concatenate([g.labels for g, _ in graphs]), np.concatenate([_numbered(g.features, names) for g, _ in graphs])
    known = np.concatenate([decided for _, decided in graphs])
    chain, skip = (np.concatenate([getattr(g, kind) + n for (g, _), n in zip(graphs, first, strict=False)]) for kind in ("chain", "skip"))
    chain, skip = (links[known[links].all(axis=1)] for links in (chain, skip))
    shown = np.zeros((LABELS, LABELS))
    np.add.at(shown, (labels[chain[:, 0]], labels[chain[:, 1]]), 1)
    agreeing = SAME_KIND[labels[skip[:, 0]], labels[skip[:, 1]]].sum()
    messages, one_hot = Messages(chain, skip), np.eye(LABELS)[labels]
    parts, means, squares = (weights, follow, agree), [0.0] * 3, [0.0] * 3
    for step in range(1, steps + 1):
        belief = messages.beliefs(weights[features].sum(axis=1), follow, agree * SAME_KIND, 2)
        slope = np.zeros_like(weights)
        np.add.at(slope, features.ravel(), np.repeat((one_hot - belief) * known[:, None], features.shape[1], axis=0))
        slope[0] = 0.0  # unknown features say nothing
        slopes = (
            slope - prior * weights,
            shown - messages.expected_pairs(False, follow) - prior * follow,
            agreeing - (messages.expected_pairs(True, agree * SAME_KIND) * SAME_KIND).sum() - prior * (agree - AGREE),
        )
        for i, (part, g) in enumerate(zip(parts, slopes, strict=True)):  # steps of even size for rare and common features
            means[i], squares[i] = 0.9 * means[i] + 0.1 * g, 0.99 * squares[i] + 0.01 * g**2
            part += rate * (means[i] / (1 - 0.9**step)) / (np.sqrt(squares[i] / (1 - 0.99**step)) + 1e-8)
    return EntityField(names, weights, follow, float(agree[0, 0]))


def train_field(docs: DataFrame, sample_rows: int = 1000, id_col: str = "doc_id", text_col: str = "text") -> EntityField:
    """``fit_field`` on at most ``sample_rows`` texts with digits, those with the smallest hash of the id."""
    marked = docs.where(F.col(text_col).rlike("[0-9]")).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return fit_field(sorted(r.text for r in bounded_sample(marked, "id", sample_rows).collect()))


def joined_spans(spans: list[Span]) -> str:
    """``kind:start:end`` by kind and start, joined by commas."""
    return ",".join(f"{k}:{s}:{e}" for k, s, e in sorted(spans, key=lambda x: (KINDS.index(x[0]), x[1], x[2])))


SPAN_ARRAY = "array<struct<kind:string,start:int,end:int>>"


def find_private_data(docs: DataFrame, field: EntityField, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(<id_col>, base, spans)`` for every row: pattern matches, and these with the field's additions.

    Both are arrays of ``(kind, start, end)`` in code points, end exclusive, by kind and start. Null texts
    have none; repeated rows are searched each. Other columns are ignored.
    """
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = lambda spans: [dict(zip(("kind", "start", "end"), s, strict=True)) for s in sorted(spans, key=lambda x: (KINDS.index(x[0]), *x[1:]))]
        for batch in batches:
            base, full = [], []
            for text in batch.column("text"):
                found = pattern_spans(text.as_py() or "")
                base.append(order(found))
                full.append(order(found + field.added_spans(text.as_py() or "", found)))
            yield pa.record_batch([batch.column("key"), pa.array(base, span), pa.array(full, span)], names=["key", "base", "spans"])

    rows = docs.select(F.col(id_col).alias("key"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(find, f"key {kind}, base {SPAN_ARRAY}, spans {SPAN_ARRAY}").withColumnRenamed("key", id_col)


def mask_private_data(docs: DataFrame, field: EntityField, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with each found span replaced by its kind in angle brackets.

    All other columns stay as they are; where spans of different kinds overlap, one mark covers both.
    """
    place = docs.columns.index(text_col)

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if t is None else masked(t, field) for t in batch.column(place).to_pylist()]
            yield batch.set_column(place, batch.schema.field(place), pa.array(texts, batch.schema.field(place).type))

    return docs.mapInArrow(mask, docs.schema)


def masked(text: str, field: EntityField) -> str:
    """The text with its personal data replaced."""
    found = pattern_spans(text)
    out, at = [], 0
    for kind, start, end in sorted(found + field.added_spans(text, found), key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*out, text[at:]])
