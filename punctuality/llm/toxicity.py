"""Toxicity by compression distance.

One zstandard dictionary is trained on toxic text and one on ordinary text, in the
same way: from whole texts, keeping the words and phrases that recur most.  Words
enter them as codes of 16 bytes, so that a whole word matches or nothing does,
however short it is or however its letters recur in other words.  A text is cut
into windows, and each is compressed twice: with the ordinary dictionary and with
the toxic one, which stands alone or before the ordinary one.  Together they show
words that recur in toxic text only, apart they show phrases made of ordinary
words.  What the toxic side saves in a window counts as far as it exceeds a
threshold.  Documents that the dictionaries have not seen decide between the two
ways, the threshold and the score's curve.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

#: Words in a window.
WINDOW = 16
#: Ordinary text has many more different words that recur.
ORDINARY_BYTES = 512 << 10
TOXIC_BYTES = 64 << 10
#: Bytes of the pieces that dictionaries are made of: single words where both stand together, else phrases of four.
WORD_PIECE, PHRASE_PIECE = 16, 64
#: Saved bytes in a window from which it may count.
THRESHOLDS = tuple(range(0, 16, 2))
#: Share of ordinary documents that may score 0.7 or more.
FALSE_ALARMS = 0.02
FOLDS = 3
LEVEL = 9

_WORD = re.compile(r"[^\W\d_]+")


def _words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def _coded(words: list[str]) -> bytes:
    return b"".join(map(xxhash.xxh3_128_digest, words))


def _windows(words: list[str]) -> list[bytes]:
    coded = _coded(words)
    return [coded[at : at + 16 * WINDOW] for at in range(0, len(coded), 16 * WINDOW)]


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters.from_level(
        LEVEL, format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=False, write_dict_id=False, write_checksum=False
    )
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings)


class Evidence:
    """What the toxic side saves in a text beyond each threshold, weighed against the text's length."""

    def __init__(self, ordinary: bytes, toxic: bytes, thresholds: tuple[int, ...] = THRESHOLDS):
        self.thresholds = np.array(thresholds)
        self.both = (_compressor(ordinary).compress, _compressor(toxic).compress) if ordinary and toxic else None

    def __call__(self, windows: list[bytes]) -> np.ndarray:
        if not self.both or not windows:
            return np.zeros(len(self.thresholds))
        plain, toxic = self.both
        saved = np.array([len(plain(x)) - len(toxic(x)) for x in windows])
        return np.maximum(saved[:, None] - self.thresholds, 0).sum(0) / np.sqrt(len(windows) + 4)


@dataclass
class ToxicityModel:
    ordinary: bytes
    toxic: bytes
    threshold: int
    weights: np.ndarray
    measure: Evidence | None = None

    def scores(self, texts: Iterable[str | None]) -> np.ndarray:
        """From 0 to 1; 0.7 and more is toxic."""
        if self.measure is None:  # built where it is used: compressors do not travel
            self.measure = Evidence(self.ordinary, self.toxic, (self.threshold,))
        evidence = np.array([self.measure(_windows(_words(t)))[0] for t in texts], float)
        return _curve(_features(evidence) @ self.weights)


def _curve(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _features(evidence: np.ndarray) -> np.ndarray:
    """The evidence and a constant."""
    return np.stack([evidence, np.ones(len(evidence))], 1)


def dictionary(texts: list[list[bytes]], size: int, piece: int) -> bytes:
    """What recurs most in the windows of ``texts``, by zstandard's trainer; empty without any words."""
    windows = [w for text in texts for w in text]
    random.Random(0).shuffle(windows)
    try:
        found = zstandard.train_dictionary(size, windows, k=piece, d=8, f=20, split_point=1.0, accel=1).as_bytes()
    except zstandard.ZstdError:  # too few samples to train on
        found = b""
    # Where little recurs, or few words do all the time, whole windows fill the rest.
    return b"".join(windows)[: max(0, size - len(found))] + found


def _sides(texts: list[list[bytes]], toxic: list[int], together: bool) -> tuple[bytes, bytes]:
    """The contents that a window is compressed with: the ordinary side and the toxic one."""
    ordinary, other = (
        dictionary([t for t, y in zip(texts, toxic, strict=True) if y == label], size, WORD_PIECE if together else PHRASE_PIECE)
        for label, size in ((0, ORDINARY_BYTES if together else TOXIC_BYTES), (1, TOXIC_BYTES))
    )
    return ordinary, other + ordinary if together and other else other


def fit(texts: list[str], toxic: list[int]) -> ToxicityModel:
    """Dictionaries from all texts; the rest from each part of them under the other part's dictionaries."""
    texts = [_windows(_words(t)) for t in texts]
    y = np.array(toxic, float)
    part = np.where(y > 0, np.cumsum(y), np.cumsum(1 - y)) % FOLDS  # each has its share of both
    fits = []
    for together in (True, False):
        evidence = np.zeros((len(texts), len(THRESHOLDS)))
        for fold in range(FOLDS):
            others = np.flatnonzero(part != fold).tolist()
            measure = Evidence(*_sides([texts[i] for i in others], [toxic[i] for i in others], together))
            for i in np.flatnonzero(part == fold).tolist():
                evidence[i] = measure(texts[i])
        for threshold, column in zip(THRESHOLDS, evidence.T, strict=True):
            weights = _logistic(_features(column), y)
            misfit = -np.log(np.abs(_curve(_features(column) @ weights) - (1 - y))).sum()
            fits.append((weights[0] < 0, misfit, together, threshold, weights, column))
    _, _, together, threshold, weights, column = min(fits, key=lambda f: f[:2])
    if weights[0] > 0 and (y == 0).any():
        # The curve keeps its slope and moves to where few ordinary documents pass.
        weights = np.array([weights[0], np.log(0.7 / 0.3) - weights[0] * (np.quantile(column[y == 0], 1 - FALSE_ALARMS) + 1e-6)])
    return ToxicityModel(*_sides(texts, toxic, together), threshold, weights)


def _logistic(rows: np.ndarray, y: np.ndarray, ridge: float = 0.01) -> np.ndarray:
    """Weights of a logistic regression by Newton's method."""
    if not 0 < y.sum() < len(y):
        return np.array([0.0, 5.0 if y.any() else -5.0])
    found = np.zeros(rows.shape[1])
    for _ in range(100):
        p = _curve(rows @ found)
        slope = rows.T @ (y - p) - ridge * found
        curve = (rows * (p * (1 - p))[:, None]).T @ rows + ridge * np.eye(len(found))
        found = found + np.clip(np.linalg.solve(curve, slope), -1, 1)
    return found


def train(labelled: DataFrame, *, toxic_rows: int = 3000, ordinary_rows: int = 6000) -> ToxicityModel:
    """Fit on ``text`` and ``toxic`` (0 or 1) of at most so many rows of each label.

    The rows are those whose hashed ``doc_id`` is smallest, so reruns agree.
    Rows without text or label are left out.
    """
    usable = labelled.where("text is not null and toxic in (0, 1)")
    by_hash = F.xxhash64("doc_id"), F.col("doc_id")
    first = [
        usable.where(F.col("toxic") == label).select("doc_id").orderBy(*by_hash).limit(rows)
        for label, rows in ((1, toxic_rows), (0, ordinary_rows))
    ]
    chosen = first[0].union(first[1]).distinct()
    rows = usable.join(F.broadcast(chosen), "doc_id", "left_semi").select(F.xxhash64("doc_id"), "text", "toxic").collect()
    rows.sort()
    return fit([r[1] for r in rows], [r[2] for r in rows])


def toxicity_of(text: Column | str, model: ToxicityModel) -> Column:
    """A score from 0 to 1 from the whole text; null and empty texts score like text without evidence."""

    @arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(model.scores(t.as_py() for t in batch), pa.float64())

    return scored(text)
