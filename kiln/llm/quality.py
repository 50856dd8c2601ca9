"""Text quality from compression.

Two zstandard dictionaries are built, one from texts labelled good and one from
texts labelled bad. A text that resembles good ones compresses better with the
good dictionary. The difference of the two compressed sizes, per byte of text,
goes through a logistic curve fitted on labelled texts that neither dictionary has seen.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Texts are compressed in pieces of this many bytes, so that the dictionary matters throughout a long text.
PIECE_BYTES = 1024
DICTIONARY_BYTES = 256 << 10


def _pieces(text: bytes) -> list[bytes]:
    return [text[i : i + PIECE_BYTES] for i in range(0, len(text), PIECE_BYTES)]


@lru_cache(maxsize=8)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    known = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_AUTO)
    known.precompute_compress(level=3)
    return zstandard.ZstdCompressor(level=3, dict_data=known, write_content_size=False, write_dict_id=False)


def _dictionary(texts: list[bytes]) -> bytes:
    samples = [piece for text in texts for piece in _pieces(text)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, level=3).as_bytes()
    except zstandard.ZstdError:  # too few texts to train on: they are the dictionary themselves
        return b"".join(samples)[-DICTIONARY_BYTES:] or b"        "


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries and the curve from size difference to probability."""

    good: bytes
    bad: bytes
    slope: float
    intercept: float

    def difference(self, text: str | None) -> float:
        """Bytes that the good dictionary saves against the bad one, per byte of text; 0 without text."""
        data = (text or "").encode()
        if not data:
            return 0.0
        good, bad = (_compressor(d).compress for d in (self.good, self.bad))
        return sum(len(bad(p)) - len(good(p)) for p in _pieces(data)) / len(data)

    def score(self, text: Column) -> Column:
        """Probability (0 to 1) that the whole text would be labelled good."""

        @F.arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            raw = [self.slope * self.difference(t) + self.intercept for t in texts.to_pylist()]
            return pa.array(1 / (1 + np.exp(-np.clip(raw, -50, 50))), pa.float64())

        return score(text)


def fit_quality(sample: list[tuple[str, int]], good_share: float | None = None) -> QualityModel:
    """A model from (text, label) pairs, label 1 for good.

    A sample may hold as many bad texts as good ones, which makes for better
    dictionaries; ``good_share`` then tells how many are good among all texts.

    Two thirds of the pairs build the dictionaries and the rest fit the curve.
    With one class only, or no pairs at all, the score is the share of good
    labels, smoothed, for every text.
    """
    built, held = [p for i, p in enumerate(sample) if i % 3], sample[::3]
    texts = {k: [t.encode() for t, label in built if label == k and t] for k in (0, 1)}
    share = (sum(label for _, label in held) + 1) / (len(held) + 2)
    odds = lambda p: math.log(p / (1 - p))
    shift = odds(min(max(good_share, 1e-3), 1 - 1e-3)) - odds(share) if good_share is not None else 0.0
    model = QualityModel(_dictionary(texts[1]), _dictionary(texts[0]), 0.0, odds(share) + shift)
    if not texts[0] or not texts[1] or len({label for _, label in held}) < 2:
        return model
    x = np.array([model.difference(t) for t, _ in held])
    y = np.array([label for _, label in held], float)
    scale = x.std() or 1.0
    design, weights = np.stack([x / scale, np.ones(len(x))], 1), np.array([0.0, odds(share)])
    for _ in range(50):  # Newton steps on the lightly penalised logistic loss
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -50, 50)))
        pull = np.array([1e-2, 0.0])
        hessian = design.T @ (design * (p * (1 - p))[:, None]) + np.diag(pull + 1e-9)
        step = np.linalg.solve(hessian, design.T @ (y - p) - pull * weights)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return QualityModel(model.good, model.bad, float(weights[0] / scale), float(weights[1]) + shift)
