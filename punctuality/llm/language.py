"""Language identification with a string kernel.

Two texts are alike by the n-grams of one to three UTF-8 bytes that occur in
both: the kernel counts them and divides by the geometric mean of their
numbers.  Nyström landmarks turn the kernel into a few hundred features, and
kernel ridge regression fits one output per language against the rest.  The
fitted model folds into one weight per n-gram and language, so texts are
scored as a product of matrices, one batch at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

UNKNOWN = "und"
#: Letters, and a few numbers such as ½ that are neither digits nor letters.
_MAYBE_LETTER = re.compile(r"[^\W\d_]")
_SPACES = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))
#: Texts scored by one matrix product, and the bytes of a text looked up at once.
BATCH = 128
CHUNK = 1 << 20


def has_letter(text: str | None) -> bool:
    return any(found[0].isalpha() for found in _MAYBE_LETTER.finditer(text or ""))


def _codes(text: str) -> Iterator[np.ndarray]:
    """A number per n-gram occurrence; numbers of different lengths never meet."""
    letters = b" " + b" ".join(text.lower().encode("utf-8", "surrogatepass").translate(_SPACES).split()) + b" "
    whole = np.frombuffer(letters, np.uint8)
    for at in range(0, len(whole), CHUNK):
        one = whole[at : at + CHUNK + 2].astype(np.int32)
        two = (one[:-1] << 8) | one[1:]
        yield one
        yield two
        yield (two[:-1] << 8) | one[2:]


@dataclass
class LanguageModel:
    languages: list[str]
    grams: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def lookup(self) -> np.ndarray:
        """The place of each possible n-gram in ``grams``; the last place stands for all others."""
        table = np.full(1 << 24, len(self.grams), np.uint16 if len(self.grams) < 1 << 16 else np.int32)
        table[self.grams] = np.arange(len(self.grams))
        return table

    def predict(self, texts: list[str | None], table: np.ndarray) -> tuple[list[str], np.ndarray]:
        """The language and a score from 0 to 1 of each text."""
        names, scores = [], np.zeros(len(texts))
        for at in range(0, len(texts), BATCH):
            batch = texts[at : at + BATCH]
            present = _presence(batch, table, len(self.grams))
            root = np.sqrt(np.maximum(present.sum(1, keepdims=True), 1))
            found = (present / root) @ self.weights + self.bias
            for i, text in enumerate(batch):
                if self.languages and has_letter(text):
                    best = int(found[i].argmax())
                    names.append(self.languages[best])
                    scores[at + i] = np.clip((found[i, best] + 1) / 2, 0, 1)
                else:
                    names.append(UNKNOWN)
        return names, scores


def _presence(texts: list[str | None], table: np.ndarray, grams: int) -> np.ndarray:
    present = np.zeros((len(texts), grams + 1), np.float32)
    for row, text in zip(present, texts, strict=True):
        for codes in _codes(text or ""):
            row[table[codes]] = 1
    return present[:, :-1]


def fit(texts: list[str], languages: list[str], landmarks: int = 256, ridge: float = 0.1) -> LanguageModel:
    """A model from labelled texts; ``landmarks`` of them, spread evenly, span the features."""
    names = sorted(set(languages))
    if not names:
        return LanguageModel([], np.empty(0, np.int64), np.empty((0, 0), np.float32), np.empty(0, np.float32))
    grams = np.unique(np.concatenate([np.unique(c) for t in texts for c in _codes(t)]))
    model = LanguageModel(names, grams, np.empty(0), np.empty(0))
    seen = _presence(texts, model.lookup(), len(grams))
    seen /= np.sqrt(np.maximum(seen.sum(1, keepdims=True), 1))
    chosen = seen[np.unique(np.linspace(0, len(texts) - 1, min(landmarks, len(texts))).astype(int))]
    values, vectors = np.linalg.eigh((chosen @ chosen.T).astype(float))
    kept = values > 1e-6 * values.max()
    to_features = vectors[:, kept] / np.sqrt(values[kept])
    features = (seen @ chosen.T) @ to_features
    targets = np.where(np.array(languages)[:, None] == np.array(names), 1.0, -1.0)
    means = features.mean(0), targets.mean(0)
    centred = features - means[0]
    solved = np.linalg.solve(centred.T @ centred + ridge * np.eye(kept.sum()), centred.T @ (targets - means[1]))
    weights = chosen.T @ (to_features @ solved)
    return LanguageModel(names, grams, weights.astype(np.float32), (means[1] - means[0] @ solved).astype(np.float32))


def train(labelled: DataFrame, *, per_language: int = 400) -> LanguageModel:
    """Fit on ``text`` and ``lang`` of at most ``per_language`` rows of each language.

    The rows are those whose hashed ``doc_id`` is smallest, so reruns agree.
    Rows without text or language are left out; without any row the model
    knows no language and answers ``und``.
    """
    usable = labelled.where("text is not null and lang is not null").select("doc_id", "lang")
    # A few times as many rows as needed, by hash, so that no task ranks all rows of a large language.
    share = F.least(F.lit(1.0), 4.0 * per_language / F.col("count"))
    ranked = (
        usable.join(F.broadcast(usable.groupBy("lang").count()), "lang")  # a row per language, as the model has
        .where(F.xxhash64("doc_id") <= share * 2.0**64 - 2.0**63)
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")))
        .where(F.col("rank") <= per_language)
    )
    ids = [r[0] for r in ranked.select("doc_id").distinct().collect()]  # per_language for each language
    rows = labelled.where(F.col("doc_id").isin(ids)).where("text is not null and lang is not null") if ids else None
    found = sorted((r["lang"], r["text"]) for r in rows.select("lang", "text").collect()) if ids else []
    return fit([t for _, t in found], [name for name, _ in found])


def language_of(text: Column | str, model: LanguageModel) -> Column:
    """A struct of ``lang`` and ``score`` from the whole text; ``und`` and 0 for null or letterless text."""

    @arrow_udf("lang string, score double")
    def predicted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = model.lookup()
        for batch in batches:
            # Only a part of the texts is held a second time, as Python strings.
            parts = [model.predict(batch.slice(at, BATCH).to_pylist(), table) for at in range(0, len(batch), BATCH)]
            names, scores = [n for names, _ in parts for n in names], np.concatenate([np.empty(0), *(s for _, s in parts)])
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], ["lang", "score"])

    return predicted(text)
