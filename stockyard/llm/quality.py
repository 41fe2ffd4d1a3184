"""Quality rules: boosted trees over statistics of a document.

Every text is reduced to a few counts and shares. Two fixed rules reject texts that are
too short or repeat themselves; gradient-boosted trees trained on labelled documents
judge the rest. Where more of something can only make a text worse, the trees are
constrained to agree.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.llm.text import labelled, table

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SHARES = {
    "chars_per_word": 0,
    "symbols_per_word": -1,
    "dup_line_share": -1,
    "repeat_word_share": -1,
    "distinct_word_share": 0,
    "upper_share": -1,
    "digit_share": 0,
    "mark_share": 0,
    "words_per_line": 0,
    "log_words": 0,
}
"""What the trees see, and whether quality may only fall (-1) or rise (1) with it."""

_STATISTICS = ", ".join([f"{c} long" for c in COUNTS] + [f"{c} double" for c in SHARES])
_SPACES = b" \t\n\r\x0b\x0c"
_INSIDE = bytes(range(0x80, 0xC0))
_UPPER, _DIGITS, _MARKS = bytes(range(65, 91)), b"0123456789", b".,;:!?'\"()-"


def _measure(text: str | None) -> tuple:
    data = (text or "").encode()
    words = data.split()
    n = len(words)
    symbols = len(data) - len(data.translate(None, b"#*$%&|<>"))
    chars = len(data.translate(None, _SPACES + _INSIDE))
    lines = [x for x in data.split(b"\n") if x.strip()]
    dup_lines = len(lines) - len(set(lines))
    repeated = 0
    windows = Counter(zip(words, words[1:], words[2:]))
    if len(windows) < n - 2:
        covered = -1
        for i, window in enumerate(zip(words, words[1:], words[2:])):
            if windows[window] > 1:
                repeated += i + 2 - max(covered, i - 1)
                covered = i + 2
    part = lambda kind: (len(data) - len(data.translate(None, kind))) / max(chars, 1)
    return (
        n, chars, symbols, dup_lines, repeated,
        chars / max(n, 1), symbols / max(n, 1), dup_lines / max(len(lines), 1), repeated / max(n, 1),
        len(set(words)) / max(n, 1), part(_UPPER), part(_DIGITS), part(_MARKS), n / max(len(lines), 1), float(np.log1p(n)),
    )


def statistics_of(text: Column) -> Column:
    """Struct of the counts and shares of a text; words are runs without ASCII white space.

    ``word_chars`` counts code points in words, ``n_symbols`` the characters
    ``#*$%&|<>``, ``n_dup_lines`` the lines with a word that equal an earlier line and
    ``n_repeat_words`` the words that lie in a window of three words found at least
    twice. A null text counts as empty.
    """

    @F.pandas_udf(_STATISTICS)
    def measured(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_measure(t) for t in texts], columns=[*COUNTS, *SHARES])

    return measured(text)


@dataclass(frozen=True)
class Forest:
    """Boosted trees as arrays: one row per tree, node i has the children 2i+1 and 2i+2."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of the label 1 for each row of ``x``."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        depth = (self.feature.shape[1] + 1).bit_length() - 2
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(x), np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node]
        return 1 / (1 + np.exp(-total))


def boost(
    x: np.ndarray, y: np.ndarray, monotone: list[int], *, trees: int = 80, depth: int = 3, rate: float = 0.15,
    bins: int = 48, least: float = 1.0, ridge: float = 1.0,
) -> Forest:
    """Fit boosted trees to labels 0 and 1 by second-order steps of the logistic loss.

    ``monotone`` says for each column whether the score may only rise (1) or fall (-1)
    with it, or is free (0). A split that breaks this is not taken, and the values
    below a constrained split stay on their side of its middle.
    """
    nodes = 2 ** (depth + 1) - 1
    feature, threshold, value = np.zeros((trees, nodes), np.int64), np.full((trees, nodes), np.inf), np.zeros((trees, nodes))
    share = (y.sum() + 0.5) / (len(y) + 1)
    base = float(np.log(share / (1 - share)))
    if not len(y):
        return Forest(feature[:0], threshold[:0], value[:0], base)
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
    binned = [np.searchsorted(c, v) for c, v in zip(cuts, x.T, strict=True)]
    total = np.full(len(y), base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        g, h = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        bounds = {0: (-np.inf, np.inf)}
        for k in range(nodes):
            lo, hi = bounds[k]
            rows = np.flatnonzero(node == k)
            gk, hk = g[rows], h[rows]
            value[t, k] = np.clip(gk.sum() / (hk.sum() + ridge), lo, hi)
            if 2 * k + 2 >= nodes:
                continue
            best = (1e-6, 0, np.inf, 0.0)
            for j, b in enumerate(binned):
                gl = np.bincount(b[rows], gk, len(cuts[j]) + 1).cumsum()
                hl = np.bincount(b[rows], hk, len(cuts[j]) + 1).cumsum()
                gl, gr, hl, hr = gl[:-1], gl[-1] - gl[:-1], hl[:-1], hl[-1] - hl[:-1]
                left, right = gl / (hl + ridge), gr / (hr + ridge)
                gain = gl * left + gr * right - gk.sum() ** 2 / (hk.sum() + ridge)
                gain[(hl < least) | (hr < least) | (monotone[j] * (right - left) < 0)] = 0
                if len(gain) and gain.max() > best[0]:
                    i = int(gain.argmax())
                    best = (gain[i], j, cuts[j][i], (np.clip(left[i], lo, hi) + np.clip(right[i], lo, hi)) / 2)
            _, j, cut, middle = best
            feature[t, k], threshold[t, k] = j, cut
            kind = monotone[j] if np.isfinite(cut) else 0
            bounds[2 * k + 1] = (lo, middle) if kind > 0 else (middle, hi) if kind < 0 else (lo, hi)
            bounds[2 * k + 2] = (middle, hi) if kind > 0 else (lo, middle) if kind < 0 else (lo, hi)
            node[rows] = 2 * k + 1 + (x[rows, j] > cut)
        value[t] *= rate
        total += value[t, node]
    return Forest(feature, threshold, value, base)


def fit(examples: DataFrame, *, max_examples: int = 50_000, **options: float) -> Forest:
    """Train on ``examples`` (``doc_id``, ``text``, ``label`` 0 or 1).

    The statistics of at most ``max_examples`` rows, chosen by a hash of their id, come
    to one place for training. Rows without a label are ignored.
    """
    rows = examples.where("label IS NOT NULL")
    order = F.xxhash64("doc_id")
    last = rows.select(order.alias("at")).orderBy("at").limit(max_examples).agg(F.max("at")).first()[0]
    sample = rows.where(order <= F.lit(last)).select(order.alias("at"), "label", statistics_of(F.col("text")).alias("s"))
    data = sample.select("at", "label", *[f"s.{c}" for c in SHARES]).toPandas().sort_values("at", kind="stable")
    return boost(data[[*SHARES]].to_numpy(float), data["label"].to_numpy(float), [*SHARES.values()], **options)


def quality_of(statistics: Column, model: Forest) -> Column:
    """The probability from 0 to 1 that a document with these statistics is a good one."""

    @F.pandas_udf("double")
    def scored(rows: pd.DataFrame) -> pd.Series:
        return pd.Series(model.score(rows[[*SHARES]].to_numpy(float)))

    return scored(statistics)


def judge(docs: DataFrame, model: Forest, *, threshold: float = 0.5) -> DataFrame:
    """``doc_id``, the counts, ``base_failed``, ``kept`` and ``quality`` of every document.

    ``base_failed`` holds for fewer than 50 words and where more than half of the words
    repeat; such documents are not kept, the others are if their quality reaches
    ``threshold``.
    """
    measured = docs.select("doc_id", statistics_of(F.col("text")).alias("s"))
    scored = measured.select("doc_id", *[f"s.{c}" for c in COUNTS], quality_of(F.col("s"), model).alias("quality"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return scored.select("doc_id", *COUNTS, failed.alias("base_failed"), (~failed & (F.col("quality") >= threshold)).alias("kept"), "quality")


def document_quality(spark: SparkSession, folder: str, max_examples: int = 50_000) -> DataFrame:
    """The verdict on every document, learned from up to ``max_examples`` labelled ones."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    return judge(docs, fit(labelled(docs, labels, max_examples)))
