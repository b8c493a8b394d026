"""Tell a text's language by character models with interpolated Kneser-Ney smoothing.

Each language has one model; the one with the lowest cross-entropy per character
wins. Texts that even the winner finds too surprising are rejected.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faregrid.llm.frames import add_columns
from faregrid.llm.text_arrays import BASE, code_points, mix

ORDER = 4
DISCOUNT = 0.75
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point: its lower case if it is a letter, else a blank."""
    table = np.full(0x110000, 32, np.uint32)
    for c in range(0x110000):
        if chr(c).isalpha():
            table[c] = ord(chr(c).lower()[0])
    return table


def letter_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The letters of some texts with one blank between words, and each text's start.

    Every text opens with a blank, so grams never need letters of another text.
    """
    codes, starts = code_points(texts)
    folded = np.insert(_letters()[codes], starts[:-1], 32)
    starts = starts + np.arange(len(starts))
    kept = np.ones(len(folded), bool)
    kept[1:] = (folded[1:] != 32) | (folded[:-1] != 32)
    kept[starts[:-1]] = True
    before = np.concatenate([[0], np.cumsum(kept)])
    return folded[kept], before[starts]


def grams(codes: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    """Hashes of the 1 to ORDER characters that end at each place.

    Before a text's first character stand blanks.
    """
    place = np.arange(len(codes)) - np.repeat(starts[:-1], np.diff(starts))
    out, value = [], np.zeros(len(codes), np.uint64)
    for k in range(ORDER):
        shifted = np.full(len(codes), 32, np.uint64)
        shifted[k:] = codes[:len(codes) - k]
        shifted[place < k] = 32
        value = mix(value * BASE + shifted + np.uint64(1))
        out.append(value.copy())
    return out


@dataclass
class Models:
    """Sorted gram hashes of each order with their log-probabilities by language.

    ``escapes`` holds, for each context, the log weight that it leaves to the
    next shorter one. ``limits`` is the highest cross-entropy that each language
    accepts, with the spread of one character.
    """

    languages: list[str]
    keys: list[np.ndarray]
    logs: list[np.ndarray]
    contexts: list[np.ndarray]
    escapes: list[np.ndarray]
    means: np.ndarray
    spreads: np.ndarray

    def surprises(self, codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Minus the log-probability of each character, a column for each language."""
        hashes = grams(codes, starts)
        before = contexts(codes, starts)
        total = np.zeros((len(codes), len(self.languages)), np.float32)
        rest = np.arange(len(codes))
        for k in range(ORDER - 1, -1, -1):
            at, hit = find(self.keys[k], hashes[k][rest])
            total[rest[hit]] += self.logs[k][at[hit]]
            rest = rest[~hit]
            if k and len(rest):
                at, hit = find(self.contexts[k], before[k][rest])
                total[rest[hit]] += self.escapes[k][at[hit]]
        total[rest] += np.float32(np.log(1e-6))
        return -total


def find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
    return at, keys[at] == wanted if len(keys) else np.zeros(len(wanted), bool)


def contexts(codes: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    """Hashes of the 0 to ORDER - 1 characters before each place."""
    place = np.arange(len(codes)) - np.repeat(starts[:-1], np.diff(starts))
    shorter = grams(codes, starts)
    blanks = grams(np.full(1, 32, np.uint32), np.array([0, 1]))
    out = [np.zeros(len(codes), np.uint64)]
    for k in range(1, ORDER):
        value = np.empty(len(codes), np.uint64)
        value[1:] = shorter[k - 1][:-1]
        value[place == 0] = blanks[k - 1][0]
        out.append(value)
    return out


def fit(samples: dict[str, list[str]]) -> Models:
    """Learn the models; every fifth text of a language sets its limit instead."""
    languages = sorted(samples)
    size = len(languages)
    training, checks = [], []
    for language in languages:
        texts = samples[language]
        checks.append(texts[::5])
        training.append([t for i, t in enumerate(texts) if i % 5] or texts)
    seen = []
    for texts in training:
        codes, starts = letter_runs(pa.array(texts, pa.string()))
        seen.append((grams(codes, starts), contexts(codes, starts)))
    keys, logs, context_keys, escapes = [], [], [], []
    for k in range(ORDER):
        # Union of the languages' grams, each with its context and next shorter gram.
        every = np.concatenate([g[k] for g, _ in seen]) if size else np.zeros(0, np.uint64)
        grams_k, first = np.unique(every, return_index=True)
        context_of = np.concatenate([c[k] for _, c in seen])[first] if size else every
        shorter = np.concatenate([g[k - 1] for g, _ in seen])[first] if size and k else None
        known, context_at = np.unique(context_of, return_inverse=True)
        log_k = np.zeros((len(grams_k), size))
        escape_k = np.zeros((len(known), size))
        for i, (g, _) in enumerate(seen):
            if k == ORDER - 1:
                counts = np.bincount(np.searchsorted(grams_k, g[k]), minlength=len(grams_k))
            else:  # in how many longer grams it ends
                _, one = np.unique(g[k + 1], return_index=True)
                counts = np.bincount(np.searchsorted(grams_k, g[k][one]), minlength=len(grams_k))
            totals = np.bincount(context_at, counts, len(known))
            kinds = np.bincount(context_at, counts > 0, len(known))
            left = np.where(totals > 0, DISCOUNT * kinds / np.maximum(totals, 1), 1.0)
            lower = (np.exp(logs[k - 1][np.searchsorted(keys[k - 1], shorter), i]) if k
                     else 1.0 / max(2 * len(grams_k), 1))
            own = np.maximum(counts - DISCOUNT, 0) / np.maximum(totals, 1)[context_at]
            log_k[:, i] = np.log(own + left[context_at] * lower)
            escape_k[:, i] = np.log(left)
        keys.append(grams_k)
        logs.append(log_k.astype(np.float32))
        context_keys.append(known)
        escapes.append(escape_k.astype(np.float32))
    models = Models(languages, keys, logs, context_keys, escapes, np.zeros(size), np.zeros(size))
    for i, texts in enumerate(checks):
        own = models.surprises(*letter_runs(pa.array(texts, pa.string())))[:, i]
        models.means[i], models.spreads[i] = own.mean(), own.std()
    return models


def learn(labelled: DataFrame, text: str = "text", language: str = "lang",
          per_language: int = 300, max_chars: int = 20_000) -> Models:
    """Fit the models on a bounded sample of labelled texts.

    The sample holds ``per_language`` distinct texts of each language, chosen by hash among
    those of 1 to ``max_chars`` code points. Rows with a null text or language don't count.
    """
    rows = (labelled.select(F.col(text).alias("t"), F.col(language).alias("l"),
                            F.xxhash64(text).alias("h"))
            .filter(F.col("l").isNotNull() & F.col("t").rlike(r"\p{L}")
                    & (F.length("t") <= max_chars)))
    # Only hashes are made distinct and ranked; the texts of the chosen ones are fetched afterwards.
    order = Window.partitionBy("l").orderBy("h")
    chosen = (rows.select("l", "h").distinct().withColumn("n", F.row_number().over(order))
              .filter(F.col("n") <= per_language))
    sample = rows.join(F.broadcast(chosen), ["l", "h"]).groupBy("l", "n").agg(F.min("t").alias("t"))
    texts: dict[str, list[str]] = {}
    for row in sample.orderBy("l", "n").collect():
        texts.setdefault(row.l, []).append(row.t)
    return fit(texts)


def identify(df: DataFrame, models: Models, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``accepted`` to every row.

    A text that is null or has no letter is ``und`` with score 0. The score falls as
    another language comes close or the text grows more surprising than the
    language's own; texts far beyond those that set the limit aren't accepted.
    Columns that had these names give way.
    """
    shared = df.sparkSession.sparkContext.broadcast(models)

    def compute(texts: pa.Array) -> list:
        known = shared.value
        codes, starts = letter_runs(texts)
        sizes = np.diff(starts)
        letters = np.diff(np.concatenate([[0], np.cumsum(codes != 32)])[starts])
        if not len(codes) or not known.languages:
            n = len(texts)
            return [[UNKNOWN] * n, [0.0] * n, [False] * n]
        sums = np.add.reduceat(known.surprises(codes, starts), starts[:-1], axis=0, dtype=np.float64)
        entropy = sums / sizes[:, None]
        best = entropy.argmin(axis=1)
        lowest = entropy[np.arange(len(best)), best]
        weights = np.exp((lowest[:, None] - entropy) * np.minimum(sizes, 50)[:, None])
        limit = known.means[best] + 1 + 6 * known.spreads[best] / np.sqrt(sizes)
        fits = 1 / (1 + np.exp(np.clip(4 * (lowest - limit), -50, 50)))
        real = letters > 0
        names = [known.languages[b] if r else UNKNOWN for b, r in zip(best, real)]
        return [names, np.where(real, fits / weights.sum(axis=1), 0.0), real & (lowest <= limit)]

    return add_columns(df, text, "lang_pred string, score double, accepted boolean", compute)
