"""Language identification with a string kernel.

Two texts are alike if they have many character n-grams (one to three
characters) in common; how often an n-gram occurs doesn't count. The kernel is
approximated through a few landmark texts (Nyström), and one ridge regression
per language is fitted in that space. Kernel, landmarks and regressions are
linear in a text's n-gram bits, so scoring is one matrix product per batch.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: N-grams are hashed into this many bits.
BITS = 1 << 14
BATCH_TEXTS = 256
#: Characters whose n-grams are hashed at once, at some thirty bytes each; longer texts take several turns.
BLOCK_CHARS = 1 << 20
UNKNOWN = "und"


def presence(texts: list[str]) -> np.ndarray:
    """One row of n-gram bits per text, scaled to length 1; zero for an empty text."""
    seen, block, size = np.zeros((len(texts), BITS), bool), [], 0
    for row, text in enumerate(map(str.lower, texts)):
        for start in range(0, len(text), BLOCK_CHARS):
            block.append((row, text[start : start + BLOCK_CHARS + 2]))  # two more, for the n-grams across the cut
            size += len(block[-1][1])
            if size >= BLOCK_CHARS:
                _mark(seen, block)
                block, size = [], 0
    _mark(seen, block)
    rows = seen.astype(np.float32)
    return rows / np.sqrt(np.maximum(rows.sum(1, keepdims=True), 1))


def _mark(seen: np.ndarray, block: list[tuple[int, str]]) -> None:
    """Sets the bits of all n-grams in a block of pieces of text, each with the row it belongs to."""
    points = np.frombuffer("".join(piece for _, piece in block).encode("utf-32-le"), "<u4")
    lengths = np.fromiter((len(piece) for _, piece in block), np.int64, len(block))
    row, ends = np.repeat(np.array([row for row, _ in block], np.int32) * BITS, lengths), np.cumsum(lengths)
    flat, gram = seen.reshape(-1), points * np.uint32(0x9E3779B1)
    for n in (1, 2, 3):
        if n > 1:  # n-grams of the pieces laid end to end; those that cross into the next piece are left out
            gram = (gram[:-1] ^ (gram[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA6B) + points[n - 1 :] * np.uint32(0xC2B2AE35)
        if not len(gram):
            break
        inside = np.ones(len(gram), bool)
        for k in range(1, n):
            crossing = ends - k
            inside[crossing[(crossing >= 0) & (crossing < len(gram))]] = False
        flat[(row[: len(gram)] + (gram >> np.uint32(18)).astype(np.int32))[inside]] = True


@dataclass(frozen=True)
class LanguageModel:
    """The languages and, for each, one weight per n-gram bit."""

    languages: tuple[str, ...]
    weights: np.ndarray

    def predict(self, text: Column) -> Column:
        """A struct of ``lang`` and ``score`` (0 to 1) for the whole text.

        Texts that are null or have no letter are ``und`` with score 0, and so
        is every text if the model has learned no language.
        """
        languages, weights = np.array(self.languages, object), self.weights

        @F.arrow_udf("struct<lang string, score double>")
        def predict(texts: pa.Array) -> pa.Array:
            lang, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            for first in range(0, len(texts) if len(languages) else 0, BATCH_TEXTS):
                rows = dict(enumerate(texts.slice(first, BATCH_TEXTS).to_pylist(), first))
                some = [i for i, t in rows.items() if t and any(map(str.isalpha, t))]
                if not some:
                    continue
                margins = presence([rows[i] for i in some]) @ weights
                lang[some] = languages[margins.argmax(1)]
                score[some] = np.clip((margins.max(1) + 1) / 2, 0, 1)
            return pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score)], ["lang", "score"])

        return predict(text)


def fit_language(sample: list[tuple[str, str]], landmarks: int = 256, ridge: float = 1e-2) -> LanguageModel:
    """A model from (text, language) pairs; the first texts of the sample serve as landmarks."""
    sample = [(t, lang) for t, lang in sample if t]
    languages = tuple(sorted({lang for _, lang in sample}))
    if not sample:
        return LanguageModel((), np.zeros((BITS, 0), np.float32))
    marks = presence([t for t, _ in sample[:landmarks]])
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    kept = values > 1e-6 * values[-1]
    to_space = (marks.T @ (vectors[:, kept] / np.sqrt(values[kept]))).astype(np.float32)
    size = to_space.shape[1]
    gram, target = ridge * len(sample) / 100 * np.eye(size), np.zeros((size, len(languages)))
    for first in range(0, len(sample), BATCH_TEXTS):
        some = sample[first : first + BATCH_TEXTS]
        x = (presence([t for t, _ in some]) @ to_space).astype(np.float64)
        y = np.where(np.array([[lang == own for lang in languages] for _, own in some]), 1.0, -1.0)
        gram, target = gram + x.T @ x, target + x.T @ y
    return LanguageModel(languages, (to_space @ np.linalg.solve(gram, target)).astype(np.float32))
