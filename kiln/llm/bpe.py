"""Byte-level BPE encoding and decoding of whole text columns.

Texts are split into pieces (words with their leading space, numbers, runs of
punctuation, white space, English contractions) and each piece is merged by
rank into token ids. The split is found without regular expressions: every
character's class selects a transition function of a small automaton, the
functions are composed by an associative scan over the whole batch, and the
state before each character tells whether a piece starts there. Equal pieces of
a batch are merged once, and merged pieces stay cached in the Python worker.

Nulls are encoded like empty texts: no tokens.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ENCODED = "struct<n_tokens long, token_ids binary, token_ends binary>"
#: Bytes of a column worked on and returned at a time (more if one value is longer), so that memory doesn't follow Spark's batches.
SLICE_BYTES = 1 << 20
#: Pieces that a worker remembers; beyond that it starts afresh.
CACHE_PIECES = 1 << 18
#: Pieces up to this many bytes are merged together, a matrix row each; longer ones singly.
ROW_BYTES = 40

OTHER, LETTER, NUMBER, SPACE, BLANK = range(5)
# Input symbols: a character's class, told apart by what follows it. BLANK_INSIDE is
# white space before more white space or the end; CONTRACTION_n starts one of n characters.
S_LETTER, S_NUMBER, S_OTHER, S_BLANK_INSIDE, S_SPACE_LAST, S_BLANK_LAST, S_CONTRACTION_2, S_CONTRACTION_3 = range(8)
# States: what the open piece ends with. After CLOSED any character starts a piece,
# after JOINING (one space) any but white space joins it.
CLOSED, IN_LETTERS, IN_NUMBERS, IN_OTHERS, JOINING, IN_BLANKS, ONE_MORE, TWO_MORE = range(8)


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """The next state, and whether a piece starts at the symbol."""
    if symbol == S_LETTER:
        if state in (ONE_MORE, TWO_MORE):
            return (CLOSED if state == ONE_MORE else ONE_MORE), False
        return IN_LETTERS, state not in (IN_LETTERS, JOINING)
    if symbol == S_NUMBER:
        return IN_NUMBERS, state not in (IN_NUMBERS, JOINING)
    if symbol == S_BLANK_INSIDE:
        return IN_BLANKS, state != IN_BLANKS
    if symbol in (S_SPACE_LAST, S_BLANK_LAST):
        return (JOINING if symbol == S_SPACE_LAST else CLOSED), True
    if state in (IN_OTHERS, JOINING):
        return IN_OTHERS, False
    return {S_OTHER: IN_OTHERS, S_CONTRACTION_2: ONE_MORE, S_CONTRACTION_3: TWO_MORE}[symbol], True


def _transitions() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Function of each symbol, what functions do to states, their composition, and where pieces start.

    Symbols 8 to 15 are the same eight at the first character of a text, whose
    functions forget the state before. The composition table closes the set of functions.
    """
    maps = [tuple(_step(q, s)[0] for q in range(8)) for s in range(8)]
    maps += [(_step(CLOSED, s)[0],) * 8 for s in range(8)]
    functions = list(dict.fromkeys([tuple(range(8)), *maps]))
    for f in functions:  # grows while new compositions appear
        for g in maps:
            if (h := tuple(g[q] for q in f)) not in functions:
                functions.append(h)
    number = {f: i for i, f in enumerate(functions)}
    then = np.array([[number[tuple(g[q] for q in f)] for g in functions] for f in functions], np.uint8)
    starts = np.array([[_step(q, s)[1] for q in range(8)] for s in range(8)] + [[True] * 8] * 8)
    return np.array([number[m] for m in maps], np.uint8), np.array(functions, np.uint8), then, starts


FUNCTION_OF, APPLY, THEN, STARTS = _transitions()


def character_classes() -> np.ndarray:
    """The class of every code point, by the Unicode tables that the tokenizer library itself uses."""
    classes = np.zeros(0x110000, np.uint8)
    points = np.r_[0:0xD800, 0xE000:0x110000].astype("<u4").tobytes().decode("utf-32-le")
    single_bytes = {bytes([i]): i for i in range(256)}
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (r"\s+", BLANK)):
        only = tiktoken.Encoding("class", pat_str=pattern, mergeable_ranks=single_bytes, special_tokens={})
        found = only.decode(only.encode_ordinary(points))
        classes[np.frombuffer(found.encode("utf-32-le"), "<u4")] = kind
    classes[ord(" ")] = SPACE
    return classes


def piece_starts(points: np.ndarray, texts: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Positions where pieces start in texts laid end to end; ``texts`` holds where each (non-empty) text starts."""
    n = len(points)
    kind = classes[points]
    blank = kind >= SPACE
    last = blank.copy()
    last[:-1] &= ~blank[1:]
    last[np.append(texts[1:], n) - 1] = False
    symbol = np.array([S_OTHER, S_LETTER, S_NUMBER, S_BLANK_INSIDE, S_BLANK_INSIDE], np.uint8)[kind]
    symbol[last] = np.where(kind[last] == SPACE, S_SPACE_LAST, S_BLANK_LAST)
    quotes = np.flatnonzero(points == ord("'"))
    if len(quotes):
        end = np.append(texts[1:], n)[np.searchsorted(texts, quotes, "right") - 1]
        one, two = (np.where(quotes + k < end, points[np.minimum(quotes + k, n - 1)], 0) for k in (1, 2))
        symbol[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = S_CONTRACTION_2
        three = [(one == ord(a)) & (two == ord(b)) for a, b in ("re", "ve", "ll")]
        symbol[quotes[np.logical_or.reduce(three)]] = S_CONTRACTION_3
    symbol[texts] += 8

    # Blocks of the batch are scanned side by side: row j holds the j-th character of every block.
    width = max(1, int(n**0.5))
    blocks = -(-n // width)
    scan = np.zeros(blocks * width, np.uint8)  # function 0 changes nothing
    scan[:n] = FUNCTION_OF[symbol]
    scan = np.ascontiguousarray(scan.reshape(blocks, width).T)
    flat, size = THEN.ravel(), len(THEN)
    for j in range(1, width):
        scan[j] = flat[scan[j - 1].astype(np.uint16) * size + scan[j]]
    state, at_start = CLOSED, np.empty(blocks, np.uint8)
    for b, f in enumerate(scan[-1].tolist()):
        at_start[b] = state
        state = APPLY[f, state]
    before = np.empty((width, blocks), np.uint8)
    before[0] = at_start
    before[1:] = APPLY.ravel()[scan[:-1].astype(np.uint16) * 8 + at_start]
    return np.flatnonzero(STARTS.ravel()[symbol.astype(np.uint8) * 8 + before.T.ravel()[:n]])


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """The piece's tokens: adjacent parts merge, lowest rank first and leftmost among equals.

    The open pairs are in a heap, so that time stays near the piece's length.
    """
    if piece in ranks:
        return [piece]
    n, parts = len(piece), [piece[i : i + 1] for i in range(len(piece))]
    before, after = list(range(-1, n - 1)), list(range(1, n + 1))
    heap = [(ranks[p], i, p) for i in range(n - 1) if (p := parts[i] + parts[i + 1]) in ranks]
    heapq.heapify(heap)
    while heap:
        _, i, merged = heapq.heappop(heap)
        j = after[i]
        if not parts[i] or j >= n or parts[i] + parts[j] != merged:
            continue  # one of the two has merged meanwhile
        parts[i], parts[j] = merged, b""
        after[i] = after[j]
        if after[i] < n:
            before[after[i]] = i
        for a, b in ((before[i], i), (i, after[i])):
            if a >= 0 and b < n and (p := parts[a] + parts[b]) in ranks:
                heapq.heappush(heap, (ranks[p], a, p))
    return [p for p in parts if p]


def slices(*columns: pa.Array) -> Iterator[tuple[pa.Array, ...]]:
    """The columns in slices of equal rows, by the bytes of the first."""
    sizes = pc.fill_null(pc.binary_length(columns[0]), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(sizes)]
    for a, b in zip(cuts, cuts[1:]):
        yield tuple(c.slice(a, b - a) for c in columns)


class PairMerger:
    """The merges of :func:`merge_piece` for many short pieces at once."""

    def __init__(self, ranks: dict[bytes, int]):
        self.none = np.int32(2**31 - 1)
        self.size = max(ranks.values()) + 1
        self.byte = np.array([ranks[bytes([i])] for i in range(256)], np.int32)
        pairs = {}
        for token, rank in ranks.items():
            for i in range(1, len(token)):
                if (a := ranks.get(token[:i])) is not None and (b := ranks.get(token[i:])) is not None:
                    pairs[a * self.size + b] = rank
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[p] for p in self.pairs.tolist()], np.int32)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that two tokens merge into; ``none`` if they don't, or if one is missing (-1)."""
        pair = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pair) & (right >= 0) & (left >= 0), self.merged[at], self.none)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Packed ids of each piece; no piece may be longer than ``ROW_BYTES``."""
        done: list[bytes] = [b""] * len(pieces)
        width = max(map(len, pieces)) + 1  # the last column stays empty
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        ids = np.full((len(pieces), width), -1, np.int32)
        ids[np.arange(width) < lengths[:, None]] = self.byte[np.frombuffer(b"".join(pieces), np.uint8)]
        cost = np.full(ids.shape, self.none)
        cost[:, :-1] = self._rank(ids[:, :-1], ids[:, 1:])
        row, column = np.arange(len(pieces)), np.arange(width - 1)
        while len(row):
            at = cost.argmin(1)
            token = cost[np.arange(len(row)), at]
            open_ = token < self.none
            if not open_.all():
                for r, kept in zip(row[~open_].tolist(), ids[~open_]):
                    done[r] = kept[: lengths[r]].tobytes()
                row, at, token, ids, cost = row[open_], at[open_], token[open_], ids[open_], cost[open_]
            lengths[row] -= 1
            each = np.arange(len(row))
            for x in (ids, cost):  # the right part's column goes
                x[:, :-1] = np.where(column > at[:, None], x[:, 1:], x[:, :-1])
            ids[each, at] = token
            cost[each, at] = self._rank(token, ids[each, np.minimum(at + 1, width - 1)])
            left = np.maximum(at - 1, 0)
            cost[each, left] = np.where(at > 0, self._rank(ids[each, left], token), cost[each, left])
        return done


def _spans(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets (from 0) and bytes of a binary column without nulls."""
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1]
    return at - at[0], np.frombuffer(data or b"", np.uint8)[at[0] : at[-1]]


def _binary(offsets: np.ndarray, data) -> pa.Array:
    return pa.BinaryArray.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    )


def read_ranks(ranks_file: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in ranks_file.splitlines() if line)}


def token_table(ranks: dict[bytes, int]) -> list[bytes]:
    """Tokens by id; empty where an id is free."""
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tokens


class Encoder:
    """Encodes Arrow columns by one vocabulary."""

    def __init__(self, ranks_file: bytes, classes: np.ndarray):
        self.ranks = read_ranks(ranks_file)
        self.classes = classes
        self.packed = {token: rank.to_bytes(4, "little") for token, rank in self.ranks.items()}
        self.lengths = np.array([len(t) for t in token_table(self.ranks)], np.int64)
        self.merger = PairMerger(self.ranks)
        self.cache: dict[bytes, bytes] = {}

    def _learn(self, pieces: list[bytes]) -> None:
        """Adds the packed ids of new pieces to the cache."""
        self.cache.update((p, self.packed[p]) for p in pieces if p in self.packed)
        rest = [p for p in pieces if p not in self.packed]
        for p in rest:
            if len(p) > ROW_BYTES:
                self.cache[p] = b"".join([self.packed[t] for t in merge_piece(p, self.ranks)])
        short = sorted((p for p in rest if len(p) <= ROW_BYTES), key=len)  # rows of like length go together
        for i in range(0, len(short), 4096):
            self.cache.update(zip(short[i : i + 4096], self.merger.merge(short[i : i + 4096])))

    def encode(self, texts: pa.Array) -> pa.Array:
        return self._encode([t or "" for t in texts.to_pylist()])

    def _encode(self, rows: list[str]) -> pa.Array:
        joined = "".join(rows)
        points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        ends = np.cumsum(np.fromiter(map(len, rows), np.int64, len(rows)))
        begins = np.append(0, ends)
        starts = piece_starts(points, np.unique(begins[:-1][begins[:-1] < ends]), self.classes) if joined else ends[:0]
        data = joined.encode()
        to_byte = np.append(np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80), len(data))
        pieces = _binary(np.append(to_byte[starts], len(data)), data).dictionary_encode()
        at, data = _spans(pieces.dictionary)
        at, data = at.tolist(), data.tobytes()
        distinct = [data[a:b] for a, b in zip(at, at[1:])]
        new = [p for p in distinct if p not in self.cache]
        if len(self.cache) + len(new) > CACHE_PIECES:
            self.cache.clear()
            new = distinct
        self._learn(new)
        ids = [self.cache[p] for p in distinct]
        at, data = _spans(pa.array(ids, pa.binary()).take(pieces.indices))
        of_text = at[np.searchsorted(starts, begins)]  # pieces never cross texts
        token_ids = data.view("<u4")
        counts = np.diff(of_text) // 4
        token_ends = np.cumsum(self.lengths[token_ids]) - np.repeat(to_byte[begins[:-1]], counts)
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), _binary(of_text, data), _binary(of_text, token_ends.astype("<u4"))],
            ["n_tokens", "token_ids", "token_ends"],
        )


class Decoder:
    """Decodes Arrow columns by one vocabulary."""

    def __init__(self, ranks_file: bytes, classes: np.ndarray):
        self.tokens = pa.array(token_table(read_ranks(ranks_file)), pa.binary())

    def decode(self, token_ids: pa.Array, token_ends: pa.Array) -> pa.Array:
        at, data = _spans(token_ids.fill_null(b""))
        _, ends = _spans(token_ends.fill_null(b""))
        filled = at[1:] > at[:-1]
        sizes = np.zeros(len(token_ids), np.int64)
        sizes[filled] = ends.view("<u4")[at[1:][filled] // 4 - 1]
        _, text = _spans(self.tokens.take(pa.array(data.view("<u4"))))
        return _binary(np.append(0, np.cumsum(sizes)), text)


_made: dict[tuple[type, str], Encoder | Decoder] = {}


def _of_worker(kind: type, shared: tuple[str, bytes, np.ndarray]) -> Encoder | Decoder:
    """The Python worker's encoder or decoder for a vocabulary, made on first use."""
    key, ranks_file, classes = shared
    if (kind, key) not in _made:
        _made[kind, key] = kind(ranks_file, classes)
    return _made[kind, key]


class Tokenizer:
    """A rank file (lines of base64 token and rank) as column functions.

    The file is read once on the driver and broadcast with the character
    classes: the size of the vocabulary plus a megabyte, whatever the data.
    """

    def __init__(self, spark, ranks_path: str):
        with open(ranks_path, "rb") as file:
            ranks_file = file.read()
        self.shared = spark.sparkContext.broadcast((hashlib.sha256(ranks_file).hexdigest(), ranks_file, character_classes()))

    def encode(self, text: Column) -> Column:
        """A struct of ``n_tokens``, ``token_ids`` and ``token_ends``.

        Ids are packed as little-endian unsigned 32-bit integers, ready to be
        appended to a training file; ``numpy.frombuffer(ids, "<u4")`` unpacks
        them. ``token_ends`` holds, packed alike, the byte of the text where each token ends.
        """
        shared = self.shared

        @F.arrow_udf(ENCODED)
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = _of_worker(Encoder, shared.value)
            for batch in batches:
                for (texts,) in slices(batch):
                    yield encoder.encode(texts)

        return encode(text)

    def decode(self, token_ids: Column, token_ends: Column) -> Column:
        """The UTF-8 bytes of encoded texts; the retained offsets say how many belong to each."""
        shared = self.shared

        @F.arrow_udf("binary")
        def decode(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
            decoder = _of_worker(Decoder, shared.value)
            for batch in batches:
                for ids, ends in slices(*batch):
                    yield decoder.decode(ids, ends)

        return decode(token_ids, token_ends)


def encode_texts(docs: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens``, ``token_ids`` and ``token_ends`` of its texts; columns of these names are replaced."""
    tokens = Tokenizer(docs.sparkSession, ranks_path).encode(F.col(text))
    names = ("n_tokens", "token_ids", "token_ends")
    return docs.withColumn("_tokens", tokens).withColumns({n: F.col(f"_tokens.{n}") for n in names}).drop("_tokens")


def decode_tokens(encoded: DataFrame, ranks_path: str, out: str = "decoded") -> DataFrame:
    """``encoded`` with the bytes that its ``token_ids`` stand for as column ``out``."""
    tokenizer = Tokenizer(encoded.sparkSession, ranks_path)
    return encoded.withColumn(out, tokenizer.decode(F.col("token_ids"), F.col("token_ends")))
