"""Toxicity scores from a weighted lexicon.

Texts are folded first: case, accents, look-alike letters of other scripts and digits that stand for
letters. One Aho-Corasick pass then finds all terms and exception phrases at word starts. A term adds its
weight, an exception phrase takes the weight of the term inside it back, and the sum is normalised by the
text's length. A logistic curve turns that into a score from 0 to 1.

Terms, exceptions, weights and the curve are learned from labelled texts, so any language works.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import bounded_sample

# Letters of other scripts, and digits and signs, that stand in for Latin letters.
LOOKALIKES = dict(zip("аеорсухіјѕԁһкмтвнαοερτυικνβ", "aeopcyxijsdhkmtbhaoeptuiknb", strict=True))
SUBSTITUTES = dict(zip("0134578@$|", "oieastbasi", strict=True))


class _Folding(dict):
    """Translation table that works out each character once."""

    def __missing__(self, code: int) -> str:
        char = chr(code).lower()
        plain = "".join(c for c in unicodedata.normalize("NFKD", char) if not unicodedata.combining(c))
        out = "".join(LOOKALIKES.get(c, SUBSTITUTES.get(c, c)) for c in plain)
        self[code] = out = "" if unicodedata.category(chr(code)) == "Cf" else "".join(c if c.isalnum() else " " for c in out)
        return out


_FOLDING = _Folding()


def fold(text: str) -> str:
    """Lower case without accents, look-alikes, digit substitutions and invisible characters; spaces for punctuation."""
    return text.translate(_FOLDING)


@dataclass(frozen=True)
class ToxicityModel:
    """Terms and exception phrases with their weights, and the logistic curve over the normalised sum."""

    terms: tuple[tuple[str, float], ...] = ()
    exceptions: tuple[tuple[str, float], ...] = ()
    slope: float = 1.0
    offset: float = -4.0
    smoothing: float = field(default=25.0)

    def density(self, text: str) -> float:
        """Summed weights per word; short texts count as a little longer."""
        words = fold(text).split()
        folded = f" {' '.join(words)} "
        total = sum(weight for _, weight in _automaton(self).iter(folded)) if self.terms else 0.0
        return max(total, 0.0) / (len(words) + self.smoothing)

    def score(self, text: str) -> float:
        """From 0 to 1; higher is more toxic."""
        x = self.slope * math.log(self.density(text) + 1e-3) + self.offset
        return 1 / (1 + math.exp(-max(min(x, 500.0), -500.0)))


@lru_cache(maxsize=4)
def _automaton(model: ToxicityModel):
    import ahocorasick

    found = ahocorasick.Automaton()
    for phrase, weight in (*model.terms, *model.exceptions):
        found.add_word(phrase, weight)
    found.make_automaton()
    return found


def _stem_counts(texts: list[set[str]], among: Counter | None = None) -> Counter:
    """How often each word and each word beginning of 4 to 9 letters occurs, a word counted once per text."""
    words: Counter = Counter()
    for text in texts:
        words.update(text)
    stems: Counter = Counter()
    for w, n in words.items():
        for s in (*(f" {w[:k]}" for k in range(4, min(len(w), 9) + 1)), f" {w} "):
            if among is None or s in among:
                stems[s] += n
    return stems


def _followed_terms(texts: list[str], terms: dict[str, float]) -> Counter:
    """In how many texts each word that a term matches is followed by each next word, as ``(term, phrase)``."""
    found: Counter = Counter()
    for text in texts:
        words = fold(text).split()
        pairs = {f" {a} {b} " for a, b in zip(words, words[1:])}
        found.update((term, pair) for pair in pairs for k in range(5, pair.index(" ", 1) + 2) if (term := pair[:k]) in terms)
    return found


def fit_toxicity(texts: list[str], labels: list[int], most_terms: int = 400, lift: float = 12.0) -> ToxicityModel:
    """Learn a lexicon from labelled texts.

    A term is a word or word beginning that is at least ``lift`` times as frequent in toxic texts as in the
    others and occurs in enough of them. An exception is a word that begins with a term, or such a word and the
    one after it, that is common in the other texts. Without both kinds of label the model scores every text low.
    """
    by_text = dict(zip(texts, labels, strict=True))  # copies teach nothing new
    words = {t: set(re.findall(r"\w+", fold(t))) for t in by_text}
    toxic, clean = ([words[t] for t, y in by_text.items() if bool(y) == kind] for kind in (True, False))
    if not toxic or not clean:
        return ToxicityModel()
    in_toxic = _stem_counts(toxic)
    least = max(3, len(toxic) // 100)
    in_toxic = Counter({s: n for s, n in in_toxic.items() if n >= least})
    in_clean = _stem_counts(clean, in_toxic)
    all_toxic, all_clean = sum(map(len, toxic)) + 1, sum(map(len, clean)) + 1
    odds = {s: n / all_toxic / ((in_clean[s] + 0.5) / all_clean) for s, n in in_toxic.items()}
    # Rank by how much a term explains; other forms of a chosen term add nothing.
    chosen: dict[str, float] = {}
    for s in sorted((s for s in odds if odds[s] >= lift), key=lambda s: (-in_toxic[s] * math.log(odds[s]), -len(s), s)):
        if len(chosen) < most_terms and not any(s.startswith(t.rstrip()) or t.startswith(s.rstrip()) for t in chosen):
            chosen[s] = math.log(odds[s])
    exceptions = {
        s: -chosen[t] for s in odds for t in chosen if s.endswith(" ") and s != t and s.startswith(t) and in_clean[s] >= 3 and odds[s] < 2
    }
    clean_pairs, toxic_pairs = (_followed_terms([t for t, y in by_text.items() if bool(y) == kind], chosen) for kind in (False, True))
    for (term, phrase), n in clean_pairs.items():
        alone = any(phrase.startswith(e) for e in exceptions)
        if n >= 3 and not alone and toxic_pairs[term, phrase] / all_toxic < 2 * n / all_clean:
            exceptions[phrase] = -chosen[term]
    model = ToxicityModel(tuple(sorted(chosen.items())), tuple(sorted(exceptions.items())))
    x = np.log(np.array([model.density(t) for t in texts]) + 1e-3)
    slope, offset = _logistic(x, np.array(labels, float))
    return ToxicityModel(model.terms, model.exceptions, slope, offset)


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2) -> tuple[float, float]:
    """Slope and intercept by Newton steps, with a small penalty on the slope."""
    design, w = np.stack((x - x.mean(), np.ones_like(x)), axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        penalty = np.diag([ridge, 1e-9]) * len(x) * 0.01
        step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + penalty + 1e-9 * np.eye(2), design.T @ (y - p) - penalty @ w)
        w = w + np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return float(w[0]), float(w[1] - w[0] * x.mean())


def train_toxicity(
    docs: DataFrame, labels: DataFrame, sample_rows: int = 6000, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic"
) -> ToxicityModel:
    """Fit a model on at most ``sample_rows`` labelled texts, those with the smallest hash of the id.

    The driver gets that bounded sample only. Rows without text or label are left out.
    """
    marked = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    chosen = bounded_sample(marked, "id", sample_rows)
    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sample = sorted(texts.join(F.broadcast(chosen), "id").select("id", "label", "text").collect())
    return fit_toxicity([r.text for r in sample], [r.label for r in sample])


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(<id_col>, score)`` for every row; null and empty texts score lowest. Other columns are ignored."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(t.as_py() or "") for t in batch.column("text")]
            yield pa.record_batch([batch.column("key"), pa.array(scores, pa.float64())], names=["key", "score"])

    rows = docs.select(F.col(id_col).alias("key"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(score, f"key {kind}, score double").withColumnRenamed("key", id_col)


def drop_toxic(docs: DataFrame, model: ToxicityModel, limit: float = 0.7, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores below ``limit``."""
    schema = docs.schema

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mask = pa.array([model.score(t.as_py() or "") < limit for t in batch.column(text_col)], pa.bool_())
            yield batch.filter(mask)

    return docs.mapInArrow(keep, schema)
