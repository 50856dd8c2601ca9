"""Token counts of whole texts, without encoding most of their words.

Many words are one token each. Which strings of a vocabulary are, is proved once
by encoding every one of them alone. A text is then cut into words as its
tokenizer cuts it; words known to be one token are looked up, and only the
rest are merged.

Nulls are counted like empty texts: no tokens.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kiln.llm.bpe import slices

#: Merged words that a worker remembers; beyond that it starts afresh.
CACHE_WORDS = 1 << 19
#: Longer texts are counted in parts that end at white space, where no word is cut.
PART_CHARS = 1 << 20
#: Printable bytes stand for themselves in a byte-level vocabulary, the others for the characters from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_CHARS = dict(zip([*_PRINTABLE, *(b for b in range(256) if b not in _PRINTABLE)], [*_PRINTABLE, *range(256, 324)]))
CHAR_BYTES = {char: byte for byte, char in BYTE_CHARS.items()}


class WordSplitter:
    """Cuts texts into words as a tokenizer file does that lower-cases, drops white space and splits by a pattern.

    The tokenizer's own functions are exact but slow. They are left for texts
    with ``unlike`` characters, those that Python's functions treat otherwise.
    """

    def __init__(self, tokenizer: Tokenizer, pattern: str, unlike: np.ndarray | None = None):
        self.tokenizer, self.pattern = tokenizer, regex.compile(pattern)
        self.unlike = self.find_unlike() if unlike is None else unlike

    def quick(self, text: str) -> list[str]:
        return self.pattern.findall(text.lower() if text.isascii() else unicodedata.normalize("NFC", text).lower())

    def exact(self, text: str) -> list[str]:
        text = self.tokenizer.normalizer.normalize_str(text)
        return [text[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def find_unlike(self) -> np.ndarray:
        """For every code point, whether the two ways differ on it. Characters unknown to Python are taken as different."""
        unlike = np.zeros(0x110000, bool)
        unlike[ord("Σ")] = True  # its small form depends on its neighbours
        known = []
        for point in range(0x110000):
            if (kind := unicodedata.category(chr(point))) == "Cn":
                unlike[point] = True
            elif kind != "Cs":
                known.append(chr(point))
        for i in range(0, len(known), 256):
            some = known[i : i + 256]
            if self.quick(joined := "a".join(some)) != self.exact(joined):
                unlike[[ord(c) for c in some if self.quick(f"a{c}a") != self.exact(f"a{c}a")]] = True
        return unlike

    def words(self, text: str) -> list[str]:
        if text.isascii() or not self.unlike[np.frombuffer(text.encode("utf-32-le"), "<u4")].any():
            return self.quick(text)
        return self.exact(text)


def whole_words(tokenizer: Tokenizer, splitter: WordSplitter, ending: str) -> list[str]:
    """Words of the vocabulary that are one token when they stand alone."""
    words = []
    for token in tokenizer.get_vocab(with_added_tokens=False):
        try:
            words.append(bytes(CHAR_BYTES[ord(c)] for c in token.removesuffix(ending)).decode() if token.endswith(ending) else "")
        except UnicodeDecodeError:  # part of a character
            continue
    words = [w for w in words if w and splitter.words(w) == [w]]
    return [w for w, e in zip(words, tokenizer.encode_batch(words, add_special_tokens=False)) if len(e.ids) == 1]


class Counts(dict):
    """Tokens of each word. Words known to be one token are there from the start, others are merged when first met."""

    def __init__(self, model, whole: list[str]):
        super().__init__(dict.fromkeys(whole, 1))
        self.model, self.whole = model, whole

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHE_WORDS + len(self.whole):
            self.clear()
            self.update(dict.fromkeys(self.whole, 1))
        self[word] = count = len(self.model.tokenize(word.encode().decode("latin-1").translate(BYTE_CHARS)))
        return count


class TokenCounter:
    """Counts tokens by a ``.json`` file of the tokenizers library: byte-level BPE whose words carry an ending.

    Its special strings are one token wherever they occur in a text; none are added at its ends.
    """

    def __init__(self, tokenizer_file: str, unlike: np.ndarray | None = None, whole: list[str] | None = None):
        spec = json.loads(tokenizer_file)
        split = next((p for p in (spec["pre_tokenizer"] or {}).get("pretokenizers", []) if p["type"] == "Split"), {})
        ending = spec["model"].get("end_of_word_suffix")
        if not ending or not split.get("invert") or "Lowercase" not in json.dumps(spec["normalizer"]):
            raise ValueError("only tokenizers that lower-case, drop white space and mark the ends of words are supported")
        tokenizer = Tokenizer.from_str(tokenizer_file)
        special = [regex.escape(t["content"]) for t in spec["added_tokens"]]
        self.special = regex.compile("|".join(special) or r"(?!)")
        self.splitter = WordSplitter(tokenizer, split["pattern"]["Regex"], unlike)
        self.whole = whole_words(tokenizer, self.splitter, ending) if whole is None else whole
        self.counts = Counts(tokenizer.model, self.whole)

    def count(self, text: str | None) -> int:
        ordinary = self.special.split(text or "")
        total = len(ordinary) - 1
        for part in ordinary:
            start = 0
            while start < len(part):
                blank = regex.search(r"\s", part, pos=start + PART_CHARS) if len(part) - start > PART_CHARS else None
                stop = blank.start() if blank else len(part)
                total += sum(map(self.counts.__getitem__, self.splitter.words(part[start:stop])))
                start = stop
        return total


_made: dict[str, TokenCounter] = {}


def token_counter(spark: SparkSession, tokenizer_path: str) -> Callable[[Column], Column]:
    """A column function: the number of tokens of a text column, as ``long``.

    The file is read and its whole words are proved on the driver; both are
    broadcast. Their size is that of the vocabulary, whatever the data.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_file = file.read()
    counter = TokenCounter(tokenizer_file)
    key = hashlib.sha256(tokenizer_file.encode()).hexdigest()
    shared = spark.sparkContext.broadcast((key, tokenizer_file, counter.splitter.unlike, counter.whole))

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        key, *parts = shared.value
        if key not in _made:
            _made[key] = TokenCounter(*parts)
        for batch in batches:
            for (texts,) in slices(batch):
                yield pa.array(map(_made[key].count, texts.to_pylist()), pa.int64())

    return count
