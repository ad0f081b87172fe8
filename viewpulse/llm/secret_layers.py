"""Secret scans that look through nested encodings.

A text is a worklist of layers: the text itself, then whatever its URL escapes, Unicode escapes,
base64 runs and compressed payloads decode to, and so on until nothing new decodes. Every layer is
scanned for secrets, and what is found there is reported at the characters of the original text
that it came from.
"""

from __future__ import annotations

import base64
import binascii
import bz2
import codecs
import lzma
import re
import zlib
from collections.abc import Callable, Iterator
from hashlib import blake2b
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewpulse.llm.texts import text_slices

KINDS = ("assign", "access", "hex")  # the order of findings that start together
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")  # a maximal run, since the match is greedy

# A run of visible ASCII characters that holds an escape, and the escapes themselves.
URL_RUN = re.compile(r"(?<![!-~])[!-~]*?%[0-9A-Fa-f]{2}[!-~]*")
URL_ESCAPES = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
UNICODE_RUN = re.compile(r"(?<![!-~])[!-~]*?\\(?:u[0-9A-Fa-f]{4}|x[0-9A-Fa-f]{2})[!-~]*")
UNICODE_ESCAPES = re.compile(r"(?:\\u[0-9A-Fa-f]{4})+|(?:\\x[0-9A-Fa-f]{2})+")
BASE64_RUN = re.compile(r"[A-Za-z0-9+/_-]{16,}")
# Lines of such characters one below the other, and the lines.
BASE64_LINES = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+(?:\r?\n[ \t]*+[A-Za-z0-9+/_-]++)+")
BASE64_LINE = re.compile(r"[A-Za-z0-9+/_-]+")
TO_STANDARD = str.maketrans("-_", "+/")
COMPRESSED = {b"\x1f\x8b": lambda: zlib.decompressobj(31), b"x\x01": zlib.decompressobj, b"x^": zlib.decompressobj, b"x\x9c": zlib.decompressobj, b"x\xda": zlib.decompressobj, b"BZh": bz2.BZ2Decompressor, b"\xfd7zXZ\x00": lzma.LZMADecompressor}
CONTROL = re.compile(r"[\x00-\x08\x0e-\x1f\x7f]")
CHUNK = 1 << 20  # bytes unpacked at a time
PIECE = 8_000_000  # characters of a payload scanned at a time
OVERLAP = 100_000  # characters that neighbouring pieces share
# What a payload unpacks to beyond this is reported as kind "oversize" and not scanned: archives of a few
# bytes can unpack to more than any cluster could read.
MAX_PAYLOAD = 4 << 30

Finding = tuple[int, int, str]  # start, end (exclusive), kind
Layer = str | Iterator[str | None]  # a text, or the pieces of one that is unpacked while it is read


class Places:
    """Where each character of a layer starts and ends in the original text. A single pair holds for all."""

    def __init__(self, starts: np.ndarray, ends: np.ndarray):
        self.starts, self.ends = starts, ends

    def span(self, start: int, end: int) -> tuple[int, int]:
        return int(self.starts[min(start, len(self.starts) - 1)]), int(self.ends[min(end, len(self.ends)) - 1])

    def of(self, inner: Places) -> Places:
        """The places of an inner layer, whose own are given within this one."""
        last = len(self.starts) - 1
        return Places(self.starts[np.minimum(inner.starts, last)], self.ends[np.minimum(inner.ends - 1, last)]) if last else self


def one_place(start: int, end: int) -> Places:
    return Places(np.array([start], "i4"), np.array([end], "i4"))


def plain_findings(text: str) -> list[Finding]:
    """Secrets written openly, leftmost and not overlapping within each kind."""
    found = []
    if ":" in text or "=" in text:
        found += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    return found + [(*m.span(), "hex") for m in HEX.finditer(text)]


def unescaped(text: str, start: int, escapes: re.Pattern[str], decode: Callable[[str], str]) -> tuple[str, Places]:
    """A run with its escapes decoded; ``start`` is where it begins in its layer."""
    out, bounds, at = [], [], 0
    for m in escapes.finditer(text):
        decoded = decode(m[0])
        out += [text[at : m.start()], decoded]
        # Spread the decoded characters evenly over the escapes that made them.
        bounds += [np.arange(at, m.start()), m.start() + np.arange(len(decoded)) * len(m[0]) // len(decoded)]
        at = m.end()
    bounds = np.concatenate([*bounds, np.arange(at, len(text) + 1)]) + start
    return "".join([*out, text[at:]]), Places(bounds[:-1].astype("i4"), bounds[1:].astype("i4"))


def from_url(escapes: str) -> str:
    return bytes.fromhex(escapes.replace("%", "")).decode(errors="replace")


def from_unicode(escapes: str) -> str:
    if escapes[1] == "x":
        return bytes.fromhex(escapes.replace("\\x", "")).decode(errors="replace")
    return bytes.fromhex(escapes.replace("\\u", "")).decode("utf-16-be", "replace")


def readable(data: bytes) -> str | None:
    """The text of data that is UTF-8 with no control characters but white space."""
    try:
        text = data.decode()
    except UnicodeDecodeError:
        return None
    return text if text and not CONTROL.search(text) else None


def tool_for(data: bytes) -> Callable | None:
    return next((tool for magic, tool in COMPRESSED.items() if data.startswith(magic)), None)


def members(source: Iterator[bytes]) -> Iterator[bytes]:
    """What archives written one after the other unpack to, in chunks. Other bytes may follow them; a
    damaged archive ends where the damage is."""
    data = b""
    while True:
        while len(data) < 6 and (more := next(source, b"")):
            data = (data + more).lstrip(b"\0")
        if not (tool := tool_for(data)):
            return
        reader = tool()
        while not reader.eof:
            try:
                out = reader.decompress(data, CHUNK)
            except (zlib.error, OSError, lzma.LZMAError, EOFError, ValueError):
                return
            data = getattr(reader, "unconsumed_tail", b"")
            if out:
                yield out
            if not data and len(out) < CHUNK and getattr(reader, "needs_input", True) and not reader.eof:
                if not (data := next(source, b"")):
                    return
        data = reader.unused_data.lstrip(b"\0")


def unpacked(data: bytes) -> Iterator[bytes]:
    """The content of a compressed payload, however often it is compressed, in chunks."""
    chunks, seen, streams = iter([data]), set(), 0
    while True:
        first = b""
        while len(first) < CHUNK and (more := next(chunks, b"")):
            first += more
        if not tool_for(first):
            return chain([first], chunks) if seen else iter(())
        digest = blake2b(first, digest_size=16).digest()
        if digest in seen:  # an archive that contains itself
            return iter(())
        seen.add(digest)
        # Small contents are held as a whole, and so is one of a hundred large ones: readers that feed
        # each other stay few.
        if (more := next(chunks, b"")) and (streams := streams + 1) % 100 == 0:
            more = b"".join([more, *chunks])
        chunks = members(chain([first, more], chunks) if more else iter([first]))


def payload_texts(data: bytes) -> Iterator[str | None]:
    """The text that a compressed payload unpacks to, in overlapping pieces, as far as it is text. None
    ends one that is too large."""
    decoder, piece, size, new = codecs.getincrementaldecoder("utf-8")(), "", 0, 0
    try:
        for chunk in unpacked(data):
            text = decoder.decode(chunk)
            if CONTROL.search(text):
                break
            piece, size, new = piece + text, size + len(chunk), new + len(text)
            if new >= PIECE:
                yield piece
                piece, new = piece[-OVERLAP:], 0
            if size > MAX_PAYLOAD:
                yield None
                return
        else:
            decoder.decode(b"", final=True)
    except UnicodeDecodeError:
        pass
    if new:
        yield piece


def wrapped_runs(lines: list[tuple[int, int]]) -> Iterator[tuple[list[tuple[int, int]], list[tuple[int, int]]]]:
    """Neighbouring lines of one length, 16 or more, each time with the shorter line below, if any."""
    width = lambda line: line[1] - line[0]
    at = 0
    while at < len(lines):
        end = at + 1
        while end < len(lines) and width(lines[end]) == width(lines[at]):
            end += 1
        if width(lines[at]) >= 16:
            yield lines[at:end], [line for line in lines[end : end + 1] if width(line) < width(lines[at])]
        at = end


def from_base64(lines: list[tuple[int, int]], text: str) -> tuple[Layer, Places] | None:
    """What a run decodes to, if anything; all its lines but the last have one length."""
    run = "".join([text[a:b] for a, b in lines]).translate(TO_STANDARD)
    try:
        data = base64.b64decode(run[: len(run) - (len(run) % 4 == 1)] + "=" * (-len(run) % 4 % 3))
    except binascii.Error:
        return None
    whole = one_place(lines[0][0], lines[-1][1])
    if tool_for(data):
        return payload_texts(data), whole
    if (plain := readable(data)) is None:
        return None
    if not plain.isascii():
        return plain, whole
    width, line_starts = lines[0][1] - lines[0][0], np.array([a for a, _ in lines])
    place = lambda k: (line_starts[k // width] + k % width).astype("i4")
    k = np.arange(len(plain))
    return plain, Places(place(np.minimum(k * 4 // 3, len(run) - 1)), place(np.minimum(len(run), -(-(k + 1) * 4 // 3)) - 1) + 1)


def inner_layers(text: str) -> Iterator[tuple[Layer, Places]]:
    """What parts of a layer decode to, with the places they came from."""
    if "%" in text:
        for m in URL_RUN.finditer(text):
            yield unescaped(m[0], m.start(), URL_ESCAPES, from_url)
    if "\\" in text:
        for m in UNICODE_RUN.finditer(text):
            yield unescaped(m[0], m.start(), UNICODE_ESCAPES, from_unicode)
    for m in BASE64_RUN.finditer(text):
        if layer := from_base64([m.span()], text):
            yield layer
    for block in BASE64_LINES.finditer(text):
        for lines, last in wrapped_runs([m.span() for m in BASE64_LINE.finditer(text, *block.span())]):
            # The shorter line below may also be a word that does not belong to the run.
            tries = [lines + last] * bool(last) + [lines] * (len(lines) > 1)
            yield from filter(None, (from_base64(t, text) for t in tries))


def findings(text: str | None) -> tuple[list[Finding], list[Finding]]:
    """Secrets written openly, and those that only decoding shows; each in order, without repeats."""
    if not text:
        return [], []
    key = lambda f: (f[0], (*KINDS, "oversize").index(f[2]), f[1])
    open_ones = sorted(plain_findings(text), key=key)
    hidden: set[Finding] = set()
    seen: set[tuple[bytes, tuple[int, int]]] = set()
    work: list[tuple[Layer, Places]] = list(inner_layers(text))
    while work:
        layer, places = work.pop()
        if not isinstance(layer, str):
            # A payload: its next piece is searched to the end before another one is unpacked.
            pieces, layer = layer, next(layer, "")
            if layer:
                work.append((pieces, places))
        if not layer:
            hidden.update([(*places.span(0, 1), "oversize")] if layer is None else [])
            continue
        mark = blake2b(layer.encode(errors="replace"), digest_size=16).digest(), places.span(0, len(layer))
        if mark not in seen:
            seen.add(mark)
            hidden.update((*places.span(a, b), kind) for a, b, kind in plain_findings(layer))
            work += [(inner, places.of(within)) for inner, within in inner_layers(layer)]
    return open_ones, sorted(hidden.difference(open_ones), key=key)


FINDINGS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))


def find_secrets(text: Column) -> Column:
    """A struct of two arrays of (start, end, kind): ``plain`` findings of the text as it stands and
    ``decoded`` ones from its inner layers. Positions count characters; null and empty texts have none."""

    @F.arrow_udf("struct<plain: array<struct<start: int, end: int, kind: string>>, decoded: array<struct<start: int, end: int, kind: string>>>")
    def find(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            for texts in text_slices(column):
                found = [findings(t) for t in texts]
                arrays = [pa.array([[dict(zip(("start", "end", "kind"), f)) for f in pair[k]] for pair in found], FINDINGS) for k in (0, 1)]
                yield pa.StructArray.from_arrays(arrays, names=["plain", "decoded"])

    return find(text)


def redact(text: str | None, replacement: str) -> str | None:
    spans = sorted((a, b) for part in findings(text) for a, b, _ in part)
    if not spans:
        return text
    out, at = [], 0
    for start, end in spans:
        if start >= at:
            out += [text[at:start], replacement]
        at = max(at, end)
    return "".join([*out, text[at:]])


def redact_secrets(documents: DataFrame, text: str = "text", replacement: str = "[secret]") -> DataFrame:
    """The documents with every secret replaced in ``text``; other columns and null texts stay."""

    @F.arrow_udf("string")
    def redacted(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            for texts in text_slices(column):
                yield pa.array([redact(t, replacement) for t in texts], pa.string())

    return documents.withColumn(text, redacted(F.col(text)))
