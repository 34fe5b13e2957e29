"""Encoding whole texts into the pieces of a sentence-piece vocabulary, and back.

A text is first normalised: at every place the longest entry of the
vocabulary's compiled character map is replaced, and each byte of the result
remembers the byte of the source it came from. Blanks become visible marks,
neighbouring pieces are joined in the order of their scores, and characters
that no piece holds are spelled in bytes. The remembered places then give
every piece its span in the original text.

No piece of a vocabulary reaches over the start of a blank-led word, so words
are joined on their own and kept; many new words are joined side by side.

Edge cases: null and empty texts have only the begin and end pieces and decode
to an empty text; rows repeat in the output as they do in the input; texts of
any length are encoded in one go, in memory proportional to the longest text.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import types as T

BLANK_MARK = "▁"
MARK_BYTES = BLANK_MARK.encode()
CHUNK_CHARS = 1 << 19
CACHED_WORDS = 400_000
SHORT_WORD = 64
NO_PAIR = 1 << 30
# kinds of pieces in a model file
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6


class CharacterMap:
    """The compiled character map: a double-array trie over UTF-8 bytes whose leaves name their replacements."""

    def __init__(self, blob: bytes):
        size = int.from_bytes(blob[:4], "little")
        self.units = np.frombuffer(blob[4 : 4 + size], "<u4").tolist()
        self.replacements = blob[4 + size :]
        self.first_bytes = {b for b in range(256) if self.units and self._step(self._offset(0), b) is not None}

    def _offset(self, node: int) -> int:
        unit = self.units[node]
        return node ^ ((unit >> 10) << ((unit & 0x200) >> 6))

    def _step(self, base: int, byte: int) -> int | None:
        node = base ^ byte
        return node if self.units[node] & 0x800000FF == byte else None

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest entry that starts at this byte."""
        found = None
        if text[at] not in self.first_bytes:
            return None
        base = self._offset(0)
        for i in range(at, len(text)):
            node = self._step(base, text[i])
            if node is None:
                break
            base = self._offset(node)
            if self.units[node] >> 8 & 1:
                start = self.units[base] & 0x7FFFFFFF
                found = i + 1 - at, self.replacements[start : self.replacements.index(b"\0", start)]
        return found


class Pieces(dict):
    """A vocabulary; as a mapping it caches the piece ids (little-endian uint32) of each word."""

    def __init__(self, model: bytes):
        from sentencepiece.sentencepiece_model_pb2 import ModelProto

        super().__init__()
        proto = ModelProto.FromString(model)
        kinds = [p.type for p in proto.pieces]
        if proto.trainer_spec.model_type != 2 or set(kinds) - {NORMAL, UNKNOWN, CONTROL, BYTE} or not proto.trainer_spec.byte_fallback:
            raise ValueError("the vocabulary must join pairs, spell unknown characters in bytes and have no pieces of its users")
        spec = proto.normalizer_spec
        self.rules = CharacterMap(spec.precompiled_charsmap) if spec.precompiled_charsmap else None
        self.dummy_prefix, self.trim = spec.add_dummy_prefix, spec.remove_extra_whitespaces
        self.bos, self.eos = proto.trainer_spec.bos_id, proto.trainer_spec.eos_id
        texts = [p.piece for p in proto.pieces]
        self.ids = {t: i for i, (t, k) in enumerate(zip(texts, kinds)) if k == NORMAL}
        _, order = np.unique([-p.score for p in proto.pieces], return_inverse=True)
        self.order = order.tolist()
        self.bytes_at = np.zeros(256, np.int64)
        surfaces = []
        for i, (text, kind) in enumerate(zip(texts, kinds)):
            if kind == BYTE:
                self.bytes_at[int(text[1:-1], 16)] = i
                surfaces.append(bytes([int(text[1:-1], 16)]))
            else:
                surfaces.append({NORMAL: text, UNKNOWN: proto.trainer_spec.unk_surface, CONTROL: ""}[kind].encode())
        # what each piece covers of the normalised text, and what it decodes to
        self.covers = np.array([len(s) for s in surfaces], np.int64)
        surfaces = [s.replace(MARK_BYTES, b" ") for s in surfaces]
        self.lengths = np.array([len(s) for s in surfaces], np.int64)
        self.first = np.cumsum(self.lengths) - self.lengths
        self.flat = np.frombuffer(b"".join(surfaces), np.uint8)
        self.leads = np.array([k == NORMAL and t.startswith(BLANK_MARK) for t, k in zip(texts, kinds)])
        self.single = np.full(0x110000, -1, np.int64)
        for text, i in self.ids.items():
            if len(text) == 1:
                self.single[ord(text)] = i
        pairs = {
            self.ids[a] * len(texts) + self.ids[b]: whole
            for text, whole in self.ids.items()
            for cut in range(1, len(text))
            if (a := text[:cut]) in self.ids and (b := text[cut:]) in self.ids
        }
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_pieces = np.array([pairs[k] for k in self.pair_keys.tolist()], np.int64)
        self.pair_order = order[self.pair_pieces]
        self.words = re.compile(self._word_pattern([t for t in self.ids if len(t) > 1])).findall

    @staticmethod
    def _word_pattern(joined: list[str]) -> str:
        """Cuts a text only where no piece reaches over: before blanks, around characters that always stand alone, between letters and signs."""
        if any(BLANK_MARK in text.lstrip(BLANK_MARK) for text in joined):
            raise ValueError("no piece may reach over the start of a word")
        known = set().union(*joined)
        alone = re.escape("".join(chr(c) for c in range(128) if chr(c) not in known))
        signs = {c for c in known if not c.isalpha() and c != BLANK_MARK}
        pairs = {pair for text in joined for pair in zip(text, text[1:]) if BLANK_MARK not in pair}
        while mixed := {c for pair in pairs if (pair[0] in signs) != (pair[1] in signs) for c in signs.intersection(pair)}:
            signs -= mixed
        signs = re.escape("".join(sorted(signs)))
        kinds = [f"[^{BLANK_MARK}{alone}{signs}]+"] + [f"[{signs}]+"] * bool(signs)
        return "|".join([f"[{alone}]"] * bool(alone) + [f"{BLANK_MARK}*(?:{'|'.join(kinds)})", f"{BLANK_MARK}+"])

    # ------------------------------------------------------------ normalising

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The text with visible blanks, and for each of its UTF-8 bytes (and its end) the source byte it came from."""
        data = text.encode()
        if not data:
            return "", np.zeros(1, np.int64)
        if self.rules is None and not self.trim:
            plain = (BLANK_MARK if self.dummy_prefix else "") + text.replace(" ", BLANK_MARK)
            widths = np.where(np.frombuffer(data, np.uint8) == 32, 3, 1)
            source = np.repeat(np.arange(len(data)), widths)
            return plain, np.concatenate([np.zeros(3 * self.dummy_prefix, np.int64), source, [len(data)]])
        out, source, at, after_blank = bytearray(), [], 0, self.trim
        while at < len(data):
            rule = self.rules.longest(data, at) if self.rules else None
            width = 1 if data[at] < 0x80 else 2 if data[at] < 0xE0 else 3 if data[at] < 0xF0 else 4
            size, new = rule or (width, data[at : at + width])
            if self.trim and after_blank:
                new = new.lstrip(b" ")
            if new:
                if not out and self.dummy_prefix:
                    out += MARK_BYTES
                    source += [at] * 3
                shown = new.replace(b" ", MARK_BYTES)
                out += shown
                source += [at] * len(shown)
                after_blank = new.endswith(b" ")
            at += size
        while self.trim and out.endswith(MARK_BYTES):
            at = source[-1]
            del out[-3:], source[-3:]
        return out.decode(), np.array([*source, at], np.int64)

    # ------------------------------------------------------------ joining

    def __missing__(self, word: str) -> bytes:
        """Long words are joined one by one and not kept."""
        return np.array(self.join(word), "<u4").tobytes()

    def spelled(self, char: str) -> list[int]:
        return self.bytes_at[np.frombuffer(char.encode(), np.uint8)].tolist()

    def join(self, word: str) -> list[int]:
        """Joins the neighbouring pair with the best score, leftmost first, until no pair is in the vocabulary."""
        n = len(word)
        end = list(range(1, n + 1))  # where the part that starts here ends; 0 once it is joined to the one before
        back = list(range(-1, n - 1))
        ids, order = self.ids.get, self.order
        heap = [(order[p], i, i + 2) for i in range(n - 1) if (p := ids(word[i : i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, stop = heapq.heappop(heap)
            middle = end[i]
            if not middle or middle >= n or end[middle] != stop:
                continue  # one of the two parts has changed since
            end[i], end[middle] = stop, 0
            if stop < n:
                back[stop] = i
                if (p := ids(word[i : end[stop]])) is not None:
                    heapq.heappush(heap, (order[p], i, end[stop]))
            if (j := back[i]) >= 0 and (p := ids(word[j:stop])) is not None:
                heapq.heappush(heap, (order[p], j, stop))
        out, i = [], 0
        while i < n:
            part = word[i : end[i]]
            out += [self.ids[part]] if part in self.ids else self.spelled(part)
            i = end[i]
        return out

    def pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Order of joining two neighbouring pieces (NO_PAIR where they don't join), and the piece they join to."""
        keys = left * len(self.order) + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        known = (self.pair_keys[at] == keys) & (left >= 0) & (right >= 0)
        return np.where(known, self.pair_order[at], NO_PAIR), self.pair_pieces[at]

    def learn(self, words: list[str]) -> None:
        """Joins many short words side by side, one pair of each word per step, and caches them."""
        points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.int64)
        owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
        parts = self.single[points]
        parts = np.where(parts < 0, -1 - points, parts)  # a character without a piece is kept as a negative number
        order, whole = self.pairs(parts[:-1], parts[1:])
        order = np.append(np.where(owner[:-1] == owner[1:], order, NO_PAIR), NO_PAIR)
        whole = np.append(whole, 0)
        while len(parts):
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            best = np.minimum.reduceat(order << 32 | np.arange(len(parts)), first)
            open_ = best >> 32 < NO_PAIR
            if not open_.all():
                stops = np.append(first[1:], len(parts))
                self._keep(words, owner[first[~open_]], parts, first[~open_], stops[~open_])
            at = best[open_] & 0xFFFFFFFF
            parts[at] = whole[at]
            keep = np.repeat(open_, np.diff(first, append=len(parts)))
            keep[at + 1] = False
            moved = np.cumsum(keep)[at] - 1
            parts, owner, order, whole = parts[keep], owner[keep], order[keep], whole[keep]
            for i in (moved, moved[moved > 0] - 1):
                j = np.minimum(i + 1, len(parts) - 1)
                new_order, new_whole = self.pairs(parts[i], parts[j])
                order[i] = np.where((owner[i] == owner[j]) & (i != j), new_order, NO_PAIR)
                whole[i] = new_whole

    def _keep(self, words: list[str], done: np.ndarray, parts: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> None:
        packed, odd = parts.astype("<u4"), np.append(0, np.cumsum(parts < 0))
        strange = odd[stops] > odd[starts]
        for k, a, b, s in zip(done.tolist(), starts.tolist(), stops.tolist(), strange.tolist()):
            if s:
                ids = [i for p in parts[a:b].tolist() for i in ([p] if p >= 0 else self.spelled(chr(-1 - p)))]
                self[words[k]] = np.array(ids, "<u4").tobytes()
            else:
                self[words[k]] = packed[a:b].tobytes()

    # ------------------------------------------------------------ whole texts

    def encode(self, texts: list[str]) -> Iterator[tuple[bytes, bytes]]:
        """Piece ids of each text, and the source byte at which each piece starts, followed by the end of the last."""
        if len(self) > CACHED_WORDS:
            self.clear()
        normal = [self.normalise(t) for t in texts]
        words = [self.words(t) for t, _ in normal]
        if new := [w for w in set().union(*words).difference(self) if len(w) <= SHORT_WORD]:
            self.learn(new)
        for own, (_, source) in zip(words, normal):
            ids = b"".join(map(self.__getitem__, own))
            reach = np.cumsum(self.covers[np.frombuffer(ids, "<u4")])
            yield ids, source[np.append(0, reach)].astype("<u4").tobytes()

    def decode(self, ids: bytes) -> str:
        """The text that the pieces stand for; the blank put before the first word is taken away again."""
        pieces = np.frombuffer(ids, "<u4")
        pieces = pieces[self.lengths[pieces] > 0]
        if not len(pieces):
            return ""
        lengths = self.lengths[pieces]
        places = np.repeat(self.first[pieces] - np.cumsum(lengths) + lengths, lengths)
        places += np.arange(len(places))
        added = int((self.dummy_prefix or self.trim) and self.leads[pieces[0]])
        return self.flat[places].tobytes()[added:].decode(errors="replace")


@lru_cache(maxsize=2)
def _pieces(name: str) -> Pieces:
    with open(SparkFiles.get(name), "rb") as model:
        return Pieces(model.read())


def _share(df: DataFrame, model_path: str) -> str:
    """Ships the vocabulary to every executor once; returns the name it has there."""
    df.sparkSession.sparkContext.addFile(model_path)
    return model_path.rstrip("/").rpartition("/")[2]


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


def encode(df: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """Replaces the text column by ``piece_ids`` and ``piece_starts``.

    Both are packed little-endian uint32 arrays. The ids begin and end with
    the vocabulary's begin and end pieces. Piece k covers the bytes from
    ``piece_starts[k]`` to ``piece_starts[k + 1]`` of the original text, where
    the pieces of a character or blank that the map changed start together.
    Other columns stay; columns of the input named like the new ones are
    replaced.
    """
    name = _share(df, model_path)
    kept = [c for c in df.columns if c not in (text, "piece_ids", "piece_starts")]
    source = df.select(*kept, df[text].alias("piece_ids"))
    schema = T.StructType([*source.select(*kept).schema.fields, T.StructField("piece_ids", T.BinaryType()), T.StructField("piece_starts", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(name)
        begin, end = (np.array([i], "<u4").tobytes() for i in (pieces.bos, pieces.eos))
        for batch in batches:
            done = 0
            for chunk in _chunks([t or "" for t in batch.column(len(kept)).to_pylist()]):
                ids, starts = zip(*pieces.encode(chunk))
                rows = batch.slice(done, len(chunk))
                columns = [pa.array([begin + i + end for i in ids], pa.binary()), pa.array([s[:4] + s + s[-4:] for s in starts], pa.binary())]
                yield pa.RecordBatch.from_arrays([*rows.columns[: len(kept)], *columns], names=[*kept, "piece_ids", "piece_starts"])
                done += len(chunk)

    return source.mapInArrow(run, schema)


def decode(df: DataFrame, model_path: str) -> DataFrame:
    """Adds ``decoded``, the text that ``piece_ids`` stand for; a column of that name is replaced."""
    name = _share(df, model_path)
    source = df.select(*[c for c in df.columns if c != "decoded"])
    at = source.columns.index("piece_ids")
    schema = T.StructType([*source.schema.fields, T.StructField("decoded", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(name)
        for batch in batches:
            decoded = [pieces.decode(i or b"") for i in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.string())], names=schema.names)

    return source.mapInArrow(run, schema)
