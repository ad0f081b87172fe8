"""SentencePiece encoding and decoding with merge-type (BPE) vocabularies.

A run of text is encoded by an agenda of its adjacent symbol pairs: the pair whose piece has the
best score is merged first, the leftmost among equals, until no pair forms a piece. Short parts of
runs keep their agendas side by side in arrays and take one merge each per round; a run with a long
part has a heap of its own. Characters outside the vocabulary fall back to their bytes. Runs are memorised, and each
batch's new runs are checked against the sentencepiece library before they are used.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from viewpulse.llm.texts import text_slices

SPACE = "▁"  # stands for a space inside pieces
RUNS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
LATIN_LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
LETTERS = re.compile(f"[{LATIN_LETTERS}]")
LATIN = "\u0300"  # characters below are Latin letters, digits, punctuation and controls
CHARACTERS = 0x10000  # those below are encoded in arrays
SHORT_PART = 40  # characters
# Runs remembered by one Python worker, as their characters and RUN_COST for each; when the memory is full,
# only the runs of the texts at hand are kept.
REMEMBERED_CHARACTERS = 4_000_000
RUN_COST = 12
RUNS_AT_ONCE = 30_000


class PieceCodec:
    def __init__(self, model: bytes):
        self.library = sp = SentencePieceProcessor(model_proto=model)
        ids = range(sp.get_piece_size())
        plain = [i for i in ids if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i))]
        names = {i: sp.id_to_piece(i) for i in ids}
        self.ids = {names[i]: i for i in plain}
        self.cost = {names[i]: -sp.get_score(i) for i in plain}
        self.byte_ids = {int(names[i][3:5], 16): i for i in ids if sp.is_byte(i)}
        self.begin, self.end, self.unknown = (i.to_bytes(4, "little") if i >= 0 else b"" for i in (sp.bos_id(), sp.eos_id(), sp.unk_id()))
        pairs = {pair for name in self.ids for pair in zip(name, name[1:])}
        # No piece has a space after another character, so runs that start with spaces never merge
        # with each other. Latin pieces may also keep letters apart from all other characters.
        if any(b == SPACE != a for a, b in pairs):
            raise ValueError("the vocabulary has pieces that cross word boundaries")
        self.letters_apart = not any(max(a, b) < LATIN and bool(LETTERS.match(a)) != bool(LETTERS.match(b)) for a, b in pairs if a != SPACE)
        # The same merges by id, for short parts: pairs of ids in order, with the piece each forms.
        merges = sorted((self.ids[a] << 32 | self.ids[b], self.cost[name], i) for name, i in self.ids.items()
                        for a, b in ((name[:k], name[k:]) for k in range(1, len(name))) if a in self.ids and b in self.ids)
        self.pairs, self.pair_cost, self.pair_id = (np.array(x) for x in zip(*merges, strict=True))
        # By character: its id, or -1, and whether it is a letter. The last place stands for all characters beyond.
        self.character_ids = np.full(CHARACTERS + 1, -1)
        for name, i in self.ids.items():
            if len(name) == 1 and ord(name) < CHARACTERS:
                self.character_ids[ord(name)] = i
        for byte, i in self.byte_ids.items():
            if byte < 0x80 and self.character_ids[byte] < 0:  # its byte merges with nothing
                self.character_ids[byte] = i
        self.letters = np.zeros(CHARACTERS + 1, bool)
        self.letters[[c for c in range(ord(LATIN)) if LETTERS.match(chr(c))]] = True
        self.runs: dict[str, bytes] = {}
        self.remembered = 0

    def merge(self, run: str) -> bytes:
        """Ids of a run, four little-endian bytes each, by merging the best pair first."""
        symbols, cost = list(run), self.cost
        following, previous = [*range(1, len(run) + 1)], [*range(-1, len(run) - 1)]
        agenda = [(cost[pair], i, pair) for i, pair in enumerate(map(str.__add__, symbols, symbols[1:])) if pair in cost]
        heapify(agenda)
        while agenda:
            _, left, piece = heappop(agenda)
            right = following[left]
            if not symbols[left] or right >= len(symbols) or symbols[left] + symbols[right] != piece:
                continue  # one of the two has been merged with another symbol meanwhile
            symbols[left], symbols[right] = piece, ""
            after, before = following[right], previous[left]
            following[left] = after
            if after < len(symbols):
                previous[after] = left
                if (pair := piece + symbols[after]) in cost:
                    heappush(agenda, (cost[pair], left, pair))
            if before >= 0 and (pair := symbols[before] + piece) in cost:
                heappush(agenda, (cost[pair], before, pair))
        return b"".join([self.symbol(s) for s in symbols if s])

    def symbol(self, symbol: str) -> bytes:
        if (i := self.ids.get(symbol)) is not None:
            return i.to_bytes(4, "little")
        if not self.byte_ids:
            return self.unknown
        return b"".join([self.byte_ids[b].to_bytes(4, "little") for b in symbol.encode()])

    def agenda(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cost and piece of each pair of ids; the cost is infinite where they form no piece."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.pair_cost[at], np.inf), self.pair_id[at]

    def merge_short(self, symbols: np.ndarray) -> None:
        """Merge many parts of equal length at once, one merge in each per round. Each row of ids is a
        part; symbols that were merged into the one before them become -1."""
        rows, width = symbols.shape
        # Flat arrays, in which each row ends with a place that takes what has no neighbour.
        symbol = np.pad(symbols, ((0, 0), (0, 1)), constant_values=-1).ravel()
        places = np.arange(len(symbol))
        following, previous = places + 1, places - 1
        following[width :: width + 1] = places[width :: width + 1]
        previous[:: width + 1] = places[width :: width + 1]
        cost, piece = self.agenda(symbol, symbol[following])
        first = places[:: width + 1]
        while True:
            open_costs = cost.reshape(rows, width + 1)[first // (width + 1)]
            at = open_costs.argmin(1)  # the leftmost of the best
            more = open_costs[np.arange(len(at)), at] < np.inf
            first = first[more]
            if not len(first):
                break
            left = first + at[more]
            right, before = following[left], previous[left]
            after = following[right]
            symbol[left], symbol[right], cost[right] = piece[left], -1, np.inf
            following[left], previous[after] = after, left
            changed = np.concatenate([left, before])
            cost[changed], piece[changed] = self.agenda(symbol[changed], symbol[np.concatenate([after, left])])
        symbols[:] = symbol.reshape(rows, width + 1)[:, :width]

    def merged(self, runs: list[str]) -> list[bytes]:
        """Ids of each run, which starts with a space that is not written."""
        sizes = np.fromiter(map(len, runs), np.int64, len(runs)) + 1
        starts = np.cumsum(sizes) - sizes
        codes = np.minimum(np.frombuffer((SPACE + SPACE.join(runs)).encode("utf-32-le"), "<u4"), CHARACTERS)
        symbols = self.character_ids[codes]
        border = np.zeros(len(codes), bool)
        border[starts] = True
        if self.letters_apart:
            letter, latin = self.letters[codes], codes < ord(LATIN)
            border[1:] |= (letter[1:] != letter[:-1]) & latin[1:] & latin[:-1]
        parts = np.flatnonzero(border)
        lengths = np.diff(parts, append=len(codes))
        first = np.searchsorted(parts, starts)
        short = (np.maximum.reduceat(lengths, first) <= SHORT_PART) & (np.minimum.reduceat(symbols, starts) >= 0)
        chosen = np.repeat(short, np.diff(first, append=len(parts)))
        parts, lengths = parts[chosen], lengths[chosen]
        for length in np.unique(lengths[lengths > 1]).tolist():
            same = parts[lengths == length]
            for i in range(0, len(same), 10_000):
                places = same[i : i + 10_000, None] + np.arange(length)
                some = symbols[places]
                self.merge_short(some)
                symbols[places] = some
        kept = symbols >= 0
        ends = 4 * np.cumsum(np.add.reduceat(kept, starts, dtype=np.int64))
        ids = symbols[kept].astype("<u4").tobytes()
        found = [ids[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())]
        for i in np.flatnonzero(~short).tolist():
            found[i] = self.merge(SPACE + runs[i])
        return found

    def learn(self, new: list[str]) -> None:
        """Encode new runs, each without the space it starts with, and check them all in one call."""
        found = self.merged(new)
        expected = self.library.encode([r.replace(SPACE, " ") for r in new], num_threads=1)
        if "" in new:  # alone, the library drops it
            expected[new.index("")] = array("I", found[new.index("")]).tolist()
        same_sizes = [len(x) for x in found] == [4 * len(x) for x in expected]
        if not same_sizes or b"".join(found) != array("I", chain.from_iterable(expected)).tobytes():
            run = next(r for r, own, ids in zip(new, found, expected, strict=True) if own != array("I", ids).tobytes())
            raise ValueError(f"the library encodes {run!r} otherwise: is this a merge-type vocabulary?")
        self.runs.update(zip(new, found, strict=True))
        self.remembered += sum(map(len, new)) + RUN_COST * len(new)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text between the begin and end ids; null counts as empty."""
        split = []
        for text in texts:
            text = (text or "").replace(SPACE, " ")
            if "  " in text or text[:1] == " " or text[-1:] == " ":
                split.append([run[1:] for run in RUNS.findall(SPACE + text.replace(" ", SPACE))])
            else:
                split.append(text.split(" ") if text else [])
        words = set().union(*split)
        if self.remembered > REMEMBERED_CHARACTERS:
            self.runs = {run: self.runs[run] for run in words.intersection(self.runs)}
            self.remembered = sum(map(len, self.runs)) + RUN_COST * len(self.runs)
        new = list(words.difference(self.runs))
        for start in range(0, len(new), RUNS_AT_ONCE):
            self.learn(new[start : start + RUNS_AT_ONCE])
        return [b"".join([self.begin, *map(self.runs.__getitem__, runs), self.end]) for runs in split]


@lru_cache(maxsize=2)
def piece_texts(model: bytes) -> list[bytes]:
    """What each id stands for in a decoded text."""
    sp = SentencePieceProcessor(model_proto=model)

    def text(i: int) -> bytes:
        if sp.is_byte(i):
            return bytes([int(sp.id_to_piece(i)[3:5], 16)])
        return b"" if sp.is_control(i) else " ⁇ ".encode() if sp.is_unknown(i) else sp.id_to_piece(i).replace(SPACE, " ").encode()

    return [text(i) for i in range(sp.get_piece_size())]


def decoded(ids: bytes | None, texts: list[bytes]) -> str:
    """The text of ids; the space that encoding puts before a text is taken off again."""
    text = b"".join(map(texts.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))
    return text.removeprefix(b" ").decode(errors="replace")


@lru_cache(maxsize=2)
def piece_codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def encode_pieces(text: Column, model_file: str) -> Column:
    """Encode texts: a binary column of ids, each an unsigned 32-bit little-endian integer.

    Ids are those of the sentencepiece library with begin and end ids and no sampling. Null and
    empty texts have these two alone. The model file is read by the Spark driver only.
    """
    model = Path(model_file).read_bytes()

    @F.arrow_udf("binary")
    def encode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = piece_codec(model)
        for column in columns:
            for texts in text_slices(column):
                yield pa.array(codec.encode(texts), pa.binary())

    return encode(text)


def decode_pieces(ids: Column, model_file: str) -> Column:
    """Decode ids made by :func:`encode_pieces`; null gives an empty text."""
    model = Path(model_file).read_bytes()

    @F.arrow_udf("string")
    def decode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        texts = piece_texts(model)
        for column in columns:
            for start in range(0, len(column), 256):
                yield pa.array([decoded(x, texts) for x in column.slice(start, 256).to_pylist()], pa.string())

    return decode(ids)
