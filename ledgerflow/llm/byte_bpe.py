"""Byte-level BPE encoding and decoding of whole texts.

Texts are cut into pieces (contractions, words, numbers, symbols and white
space, each word with the blank before it) and every piece is merged by the
vocabulary's ranks on its own. Piece borders are found without regular
expressions: each character is a transition function of a small automaton,
functions compose associatively, and a blocked prefix scan over the composed
functions gives the automaton's state at every character.

Edge cases: null and empty texts have no tokens and decode to empty bytes;
rows repeat in the output as they do in the input; texts of any length are
scanned in one go, in memory proportional to the longest text.
"""

from __future__ import annotations

import base64
import heapq
import unicodedata
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# character symbols, as the automaton reads them
END, LETTER, NUMBER, OTHER, WHITE, LAST_BLANK, LAST_WHITE, SHORT_FORM, LONG_FORM = range(9)
# automaton states: nothing open, open piece of one kind, blank that joins the
# next piece, contraction with one or two letters to come
START, IN_LETTERS, IN_NUMBERS, IN_OTHER, IN_WHITE, AFTER_BLANK, ONE_LEFT, TWO_LEFT = range(8)

APOSTROPHE = ord("'")
# code points with the Unicode property White_Space
WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
TERMINATOR = 0x110000
CHUNK_CHARS = 1 << 19
BLOCK = 128
CACHED_PIECES = 300_000
SHORT_PIECE = 64
NO_PAIR = 1 << 30


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """Next state, and whether a piece starts at this character."""
    if state == TWO_LEFT:
        return ONE_LEFT, False
    if state == ONE_LEFT:
        return START, False
    if symbol == END:
        return START, True
    if symbol == LAST_BLANK:
        return AFTER_BLANK, True
    if symbol == LAST_WHITE:
        return START, True
    if symbol == WHITE:
        return IN_WHITE, state != IN_WHITE
    if symbol in (SHORT_FORM, LONG_FORM) and state not in (IN_OTHER, AFTER_BLANK):
        return (ONE_LEFT if symbol == SHORT_FORM else TWO_LEFT), True
    kind = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS}.get(symbol, IN_OTHER)
    return kind, state not in (kind, AFTER_BLANK)


@lru_cache(maxsize=1)
def _automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int]:
    """Function id of each symbol, composition table, state reached from START, piece starts, identity id."""
    functions = [tuple(range(8))] + [tuple(_step(s, c)[0] for s in range(8)) for c in range(9)]
    known = list(dict.fromkeys(functions))
    ids = {f: i for i, f in enumerate(known)}
    for f in known:  # the list grows until it is closed under composition with every symbol
        for g in functions:
            h = tuple(g[s] for s in f)
            if h not in ids:
                ids[h] = len(known)
                known.append(h)
    size = len(known)
    compose = np.array([[ids[tuple(g[s] for s in f)] for g in known] for f in known], np.uint8 if size < 256 else np.uint16)
    symbol = np.array([ids[functions[c + 1]] for c in range(9)], compose.dtype)
    starts = np.array([[_step(s, c)[1] for c in range(9)] for s in range(8)])
    return symbol, compose, np.array([f[START] for f in known], np.uint8), starts, ids[functions[0]]


def _scan(functions: np.ndarray) -> np.ndarray:
    """Inclusive prefix compositions: every block is scanned side by side, then the blocks' totals."""
    _, compose, _, _, identity = _automaton()
    size, flat = len(compose), compose.ravel()
    n = len(functions)
    rows = -(-n // BLOCK)
    steps = np.full(rows * BLOCK, identity, compose.dtype)
    steps[:n] = functions
    steps = np.ascontiguousarray(steps.reshape(rows, BLOCK).T)
    for j in range(1, BLOCK):
        steps[j] = flat[steps[j - 1].astype(np.intp) * size + steps[j]]
    if rows > 1:
        before = np.concatenate([[identity], _scan(steps[-1])[:-1]]).astype(np.intp)
        steps = flat[before[None, :] * size + steps]
    return steps.T.ravel()[:n]


@lru_cache(maxsize=1)
def _symbols() -> np.ndarray:
    """Plain symbol of every code point: letter, number, white space or other."""
    category = unicodedata.category
    table = np.full(TERMINATOR + 1, OTHER, np.uint8)
    kinds = "".join(category(chr(c))[0] for c in range(TERMINATOR))
    major = np.frombuffer(kinds.encode("ascii"), np.uint8)
    table[:TERMINATOR][major == ord("L")] = LETTER
    table[:TERMINATOR][major == ord("N")] = NUMBER
    table[WHITE_SPACE] = WHITE
    table[TERMINATOR] = END
    return table


def piece_starts(points: np.ndarray) -> np.ndarray:
    """Positions where pieces start in code points, and those of the TERMINATOR that follows each text."""
    symbol_function, _, reached, starts, _ = _automaton()
    symbols = _symbols()[points]
    after = np.append(symbols[1:], END)
    last = (symbols == WHITE) & (after != WHITE) & (after != END)
    blank = points == 32
    symbols[last & blank] = LAST_BLANK
    symbols[last & ~blank] = LAST_WHITE
    quotes = np.flatnonzero(points == APOSTROPHE)
    if len(quotes):
        padded = np.append(points, [TERMINATOR, TERMINATOR])
        one, two = padded[quotes + 1], padded[quotes + 2]
        symbols[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT_FORM
        long_form = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
        symbols[quotes[long_form]] = LONG_FORM
    states = reached[_scan(symbol_function[symbols])]
    before = np.concatenate([[START], states[:-1]])
    return np.flatnonzero(starts[before, symbols])


class Vocabulary(dict):
    """Ranks of byte sequences; as a mapping it caches each piece's token ids (little-endian uint32)."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.first = np.cumsum(self.lengths) - self.lengths
        self.flat = np.frombuffer(b"".join(tokens), np.uint8)
        self.single = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)

    @cached_property
    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Every pair of tokens that joins to a third, as one sorted number, and the rank of the third."""
        rank, size = self.ranks.get, len(self.lengths)
        joins = {
            a * size + b: whole
            for token, whole in self.ranks.items()
            for cut in range(1, len(token))
            if (a := rank(token[:cut])) is not None and (b := rank(token[cut:])) is not None
        }
        keys = np.array(sorted(joins), np.int64)
        return keys, np.array([joins[k] for k in keys.tolist()], np.int64)

    def __missing__(self, piece: str) -> bytes:
        """Long pieces are merged one by one and not kept."""
        return np.array(self.merge(piece.encode()), "<u4").tobytes()

    def merge(self, piece: bytes) -> list[int]:
        """Joins the neighbouring pair of lowest rank, leftmost first, until no pair is in the vocabulary."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        n = len(piece)
        end = list(range(1, n + 1))  # where the part that starts here ends; 0 once it is merged away
        back = list(range(-1, n - 1))
        rank = self.ranks.get
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := rank(piece[i : i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, stop = heapq.heappop(heap)
            middle = end[i]
            if not middle or middle >= n or end[middle] != stop:
                continue  # one of the two parts has changed since
            end[i], end[middle] = stop, 0
            if stop < n:
                back[stop] = i
                if (r := rank(piece[i : end[stop]])) is not None:
                    heapq.heappush(heap, (r, i, end[stop]))
            if (j := back[i]) >= 0 and (r := rank(piece[j:stop])) is not None:
                heapq.heappush(heap, (r, j, stop))
        out, i = [], 0
        while i < n:
            out.append(self.ranks[piece[i : end[i]]])
            i = end[i]
        return out

    def learn(self, pieces: list[str]) -> None:
        """Merges many short pieces side by side, one pair of each piece per step, and caches them."""
        encoded = [p.encode() for p in pieces]
        sizes = np.array([len(p) for p in encoded])
        parts = self.single[np.frombuffer(b"".join(encoded), np.uint8)]
        owner = np.repeat(np.arange(len(pieces)), sizes)
        left, right = parts[:-1], parts[1:]
        pairs = np.append(np.where(owner[:-1] == owner[1:], self.pair_ranks(left, right), NO_PAIR), NO_PAIR)
        while len(parts):
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            best = np.minimum.reduceat(pairs << 32 | np.arange(len(parts)), first)
            open_ = best >> 32 < NO_PAIR
            if not open_.all():  # pieces without a pair left are done
                stops = np.append(first[1:], len(parts))
                packed = parts.astype("<u4")
                for k, a, b in zip(owner[first[~open_]].tolist(), first[~open_].tolist(), stops[~open_].tolist()):
                    self[pieces[k]] = packed[a:b].tobytes()
            at = best[open_] & 0xFFFFFFFF
            parts[at] = best[open_] >> 32
            keep = np.repeat(open_, np.diff(first, append=len(parts)))
            keep[at + 1] = False
            moved = np.cumsum(keep)[at] - 1
            parts, owner, pairs = parts[keep], owner[keep], pairs[keep]
            for i in (moved, moved[moved > 0] - 1):
                j = np.minimum(i + 1, len(parts) - 1)
                joined = (owner[i] == owner[j]) & (i != j)
                pairs[i] = np.where(joined, self.pair_ranks(parts[i], parts[j]), NO_PAIR)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that two neighbouring tokens join to, or NO_PAIR."""
        known, ranks = self.pairs
        keys = left * len(self.lengths) + right
        at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
        return np.where(known[at] == keys, ranks[at], NO_PAIR)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text."""
        joined = "\0".join(texts) + "\0"
        points = np.frombuffer(joined.encode("utf-32-le"), "<u4").copy()
        stops = np.cumsum([len(t) + 1 for t in texts]) - 1
        points[stops] = TERMINATOR
        starts = piece_starts(points)
        inside = points[starts] != TERMINATOR
        starts, ends = starts[inside], np.append(starts[1:], len(points))[inside]
        bounds = np.searchsorted(starts, stops)
        if len(self) > CACHED_PIECES:
            self.clear()
        pieces = [joined[a:b] for a, b in zip(starts.tolist(), ends.tolist())]
        if new := [p for p in set(pieces).difference(self) if len(p) <= SHORT_PIECE]:
            self.learn(new)
        low, out = 0, []
        for high in bounds.tolist():
            out.append(b"".join(map(self.__getitem__, pieces[low:high])))
            low = high
        return out

    def offsets(self, ids: bytes) -> bytes:
        """Byte offset at which each token starts in its text (little-endian uint32)."""
        lengths = self.lengths[np.frombuffer(ids, "<u4")]
        return (np.cumsum(lengths) - lengths).astype("<u4").tobytes()

    def decode(self, ids: bytes, offsets: bytes) -> bytes:
        """Bytes of the tokens, each copied to its offset."""
        tokens, at = np.frombuffer(ids, "<u4"), np.frombuffer(offsets, "<u4").astype(np.int64)
        if not len(tokens):
            return b""
        lengths = self.lengths[tokens]
        source = np.repeat(self.first[tokens] - at, lengths)
        source += np.arange(len(source))
        return self.flat[source].tobytes()


@lru_cache(maxsize=2)
def _vocabulary(name: str) -> Vocabulary:
    return Vocabulary(SparkFiles.get(name))


def _share(df: DataFrame, ranks_path: str) -> str:
    """Ships the rank file to every executor once; returns the name it has there."""
    df.sparkSession.sparkContext.addFile(ranks_path)
    return ranks_path.rstrip("/").rpartition("/")[2]


def _chunks(texts: list[str]) -> Iterator[list[str]]:
    chunk, chars = [], 0
    for text in texts:
        if chunk and chars + len(text) > CHUNK_CHARS:
            yield chunk
            chunk, chars = [], 0
        chunk.append(text)
        chars += len(text)
    if chunk:
        yield chunk


def encode(df: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """Replaces the text column by ``token_ids`` and ``token_offsets``.

    Both are packed little-endian arrays (uint32 ids and byte offsets in the
    text), so that a corpus of tokens stays compact. Other columns stay;
    columns of the input named like the new ones are replaced.
    """
    name = _share(df, ranks_path)
    kept = [c for c in df.columns if c not in (text, "token_ids", "token_offsets")]
    source = df.select(*kept, df[text].alias("token_ids"))
    schema = T.StructType([*source.select(*kept).schema.fields, T.StructField("token_ids", T.BinaryType()), T.StructField("token_offsets", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(name)
        for batch in batches:
            done = 0
            for chunk in _chunks([t or "" for t in batch.column(len(kept)).to_pylist()]):
                ids = vocabulary.encode(chunk)
                rows = batch.slice(done, len(chunk))
                columns = [*rows.columns[: len(kept)], pa.array(ids, pa.binary()), pa.array([vocabulary.offsets(i) for i in ids], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=[*kept, "token_ids", "token_offsets"])
                done += len(chunk)

    return source.mapInArrow(run, schema)


def decode(df: DataFrame, ranks_path: str) -> DataFrame:
    """Adds ``decoded``, the UTF-8 bytes that ``token_ids`` stand for; drops ``token_offsets``."""
    name = _share(df, ranks_path)
    kept = [c for c in df.columns if c not in ("token_offsets", "decoded")]
    source = df.select(*kept, "token_offsets")
    schema = T.StructType([*source.select(*kept).schema.fields, T.StructField("decoded", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, at = _vocabulary(name), kept.index("token_ids")
        for batch in batches:
            pairs = zip(batch.column(at), batch.column(len(kept)))
            decoded = [vocabulary.decode(i.as_py() or b"", o.as_py() or b"") for i, o in pairs]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], pa.array(decoded, pa.binary())], names=[*kept, "decoded"])

    return source.mapInArrow(run, schema)
