"""Plain versions of the text operators, to compare results with."""

import hashlib
import math
import re
from collections import Counter

KINDS = [
    ("assign", re.compile(r"""((?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|"""
                          r"""[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy]))"""
                          r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
     lambda m: len(m[2]) >= 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
    ("hex", re.compile(r"[0-9a-f]+"), lambda m: len(m[0]) >= 24),
]


def sha(value):
    return hashlib.sha256(value if isinstance(value, bytes) else value.encode()).hexdigest()


def secrets(text):
    found = [(m.start(), k, name, m.end()) for k, (name, pattern, good) in enumerate(KINDS)
             for m in pattern.finditer(text or "") if good(m)]
    return ",".join(f"{name}:{a}:{b}" for a, _, name, b in sorted(found))


def lines_kept(texts, least=10):
    """Each text without the lines that ``least`` texts share."""
    key = lambda line: line.strip(" \t\n\v\f\r").translate({c: c + 32 for c in range(65, 91)})
    counts = Counter(k for t in texts for k in {key(x) for x in (t or "").split("\n")} if k)
    return ["\n".join(x for x in (t or "").split("\n") if counts[key(x)] < least) for t in texts]


def passages_kept(texts, length=200):
    """The bytes of each text that no repeated string covers, and the number of runs cut."""
    bodies = [(t or "").encode() for t in texts]
    counts = Counter(hash(b[i:i + length]) for b in bodies for i in range(len(b) - length + 1))
    out = []
    for b in bodies:
        gone, until, spans = bytearray(len(b)), 0, 0
        for i in range(len(b) - length + 1):
            if counts[hash(b[i:i + length])] > 1:
                spans += i > until or until == 0
                until = i + length
                gone[i:until] = b"\1" * length
        out.append((bytes(x for x, g in zip(b, gone) if not g), spans))
    return out


def word_runs(text, size=5):
    words = re.findall(r"[^\W_]+", text.lower())
    return {tuple(words[i:i + size]) for i in range(max(len(words) - size, 0) + 1)}


def model_scores(texts, order=3, min_count=2, factor=0.4):
    """The mean log score of each text's words by counts of word tuples; None without words."""
    split = [tuple("".join(c.lower()[0] if c.isalnum() else " " for c in t or "").split()) for t in texts]
    counts = Counter(w[i:i + n] for w in split for n in range(1, order + 1) for i in range(len(w) - n + 1))
    n_words = sum(map(len, split))

    def score(run):
        if len(run) == 1:
            return math.log(counts[run] / n_words)
        if counts[run] >= min_count:
            return math.log(counts[run] / counts[run[:-1]])
        return math.log(factor) + score(run[1:])

    def word(words, end):
        run = words[max(0, end - order):end]
        return score(run) + (order - len(run)) * math.log(factor)

    return [sum(word(w, i + 1) for i in range(len(w))) / len(w) if w else None for w in split]
