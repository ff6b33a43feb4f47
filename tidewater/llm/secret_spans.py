"""Find secrets in documents, also under layers of encoding.

The plain text is scanned first. Every encoded layer found in it (percent-encoding, Unicode escapes,
base64, and compressed bytes inside either) is then unwrapped and put on a worklist; each layer is
scanned and unwrapped in turn until nothing new appears. A layer seen before at the same place is not opened
again, so data that decodes to itself ends. Compressed data is unpacked and scanned piece by piece, so memory
does not grow with what it unpacks to. Every layer remembers which characters of the original text its own
characters came from, so each secret found is reported as a span of the original.

Defined results: a null or empty text has no secrets; equal spans found on several ways count once;
compressed data that holds itself, or lies deeper than MOST_NESTED compressed layers, is left closed and counted
in `n_unopened`. Within compressed data, an encoded run of more than RUN_BYTES without a break is decoded in parts.
Only the named columns are read, so further columns never clash.
"""

from __future__ import annotations

import base64
import bz2
import hashlib
import lzma
import re
import zlib
from collections.abc import Callable, Generator, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame

from tidewater.llm.rows import map_rows

#: Kinds in the order in which spans starting at one place are listed.
KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
#: Greedy runs of at least the least length: the same matches as any run with short ones dropped.
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")

PERCENT = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
ESCAPES = re.compile(r"(?:\\u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8}|\\x[0-9A-Fa-f]{2})+")
#: One run, or lines wrapped at 40 characters or more with what follows them.
BASE64 = re.compile(r"(?:(?:[A-Za-z0-9+/_-]{40,}\r?\n[ \t]*)+[A-Za-z0-9+/_-]+|[A-Za-z0-9+/_-]{16,})={0,2}")

#: Text within bytes, as UTF-8 or as ASCII characters in UTF-16. No secret is shorter than 14 characters.
STRETCHES = {
    "utf-8": re.compile(
        rb"(?:[\t-\r\x20-\x7e]|[\xc2-\xdf][\x80-\xbf]|\xe0[\xa0-\xbf][\x80-\xbf]|\xed[\x80-\x9f][\x80-\xbf]"
        rb"|[\xe1-\xec\xee\xef][\x80-\xbf]{2}|\xf0[\x90-\xbf][\x80-\xbf]{2}|[\xf1-\xf3][\x80-\xbf]{3}"
        rb"|\xf4[\x80-\x8f][\x80-\xbf]{2}){14,}"
    ),
    "utf-16-le": re.compile(rb"(?:[\t-\r\x20-\x7e]\x00){14,}"),
    "utf-16-be": re.compile(rb"(?:\x00[\t-\r\x20-\x7e]){14,}"),
}
#: How gzip, bzip2, xz and zlib data begin.
PACKED = re.compile(rb"\x1f\x8b\x08|BZh[1-9]|\xfd7zXZ\x00|\x78[\x01\x5e\x9c\xda]")

SIGN_BYTES = 6
#: What goes on inside an encoded run, so that no piece should end there.
RUN_CHARS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=%\\-\r\n"

PIECE_BYTES = 2**20
#: How much of a piece is read again with the next one, for secrets that lie across their border.
OVERLAP_BYTES = 4096
RUN_BYTES = 16 * 2**20
MOST_NESTED = 50

Span = tuple[str, int, int]


class Layer(NamedTuple):
    """A text, and for each of its characters the original's characters it stands for."""

    text: str
    starts: list[int] | range
    ends: list[int] | range


def scan(text: str) -> Iterator[Span]:
    """Secrets in one text, as kind, start and end."""
    for m in ASSIGN.finditer(text):
        if len(m[2]) >= 8:
            yield "assign", m.start(), m.end()
    for m in ACCESS.finditer(text):
        yield "access", m.start(), m.end()
    for m in HEX.finditer(text):
        yield "hex", m.start(), m.end()


class Content:
    """Texts in unpacked bytes that arrive piece by piece, and in whatever is packed in them."""

    def __init__(self, closed: Callable[[], None], outer: tuple[bytes, ...] = ()) -> None:
        self.closed = closed
        self.outer = outer  # how each packed part around this one begins
        self.held = b""  # not scanned yet, after some overlap
        self.overlap = 0
        self.sign = b""  # may begin a packed part
        self.part: PackedPart | None = None

    def feed(self, piece: bytes) -> Iterator[str]:
        yield from self.texts(piece)
        yield from self.packed_texts(piece)

    def finish(self) -> Iterator[str]:
        yield from self.texts(b"", last=True)
        if self.part:
            yield from self.part.content.finish()

    def texts(self, piece: bytes, last: bool = False) -> Iterator[str]:
        data = self.held + piece
        cut = len(data) if last else len(data.rstrip(RUN_CHARS))
        if len(data) - cut > RUN_BYTES:
            cut = len(data)
        if cut <= self.overlap:
            self.held = data
            return
        self.overlap = min(cut, OVERLAP_BYTES)
        self.held = data[cut - self.overlap :]
        for encoding, pattern in STRETCHES.items():
            for m in pattern.finditer(data, 0, cut):
                yield m[0].decode(encoding)

    def packed_texts(self, piece: bytes) -> Iterator[str]:
        data = self.sign + piece
        self.sign = b""
        while data:
            if not self.part:
                m = PACKED.search(data)
                if not m:
                    self.sign = data[1 - SIGN_BYTES :]
                    return
                data = data[m.start() :]
                begins = data[:1024]
                if begins in self.outer or len(self.outer) == MOST_NESTED:
                    self.closed()
                    data = data[1:]
                    continue
                self.part = PackedPart(Content(self.closed, (*self.outer, begins)))
            rest = yield from self.part.feed(data)
            if rest is None:
                return
            self.part, data = None, rest


class PackedPart:
    """Unpacks gzip, zlib, bzip2 or xz members that follow each other, as their bytes arrive."""

    def __init__(self, content: Content) -> None:
        self.content = content
        self.tool = None
        self.sign = b""

    def feed(self, data: bytes) -> Generator[str, None, bytes | None]:
        """Yields texts; returns the bytes behind the last member, or None if it may go on."""
        data, self.sign = self.sign + data, b""
        while True:
            if not self.tool:
                m = PACKED.match(data)
                if not m:
                    if len(data) < SIGN_BYTES:
                        self.sign = data
                        return None
                    yield from self.content.finish()
                    return data
                self.tool = unpacker(m[0])
            try:
                for piece in unpacked(self.tool, data):
                    yield from self.content.feed(piece)
            except (zlib.error, OSError, EOFError, lzma.LZMAError):
                yield from self.content.finish()
                return data[1:]
            if not self.tool.eof:
                return None
            data, self.tool = self.tool.unused_data, None


def unpacker(sign: bytes):
    """What unpacks data that begins with this sign."""
    if sign[:1] == b"B":
        return bz2.BZ2Decompressor()
    if sign[:1] == b"\xfd":
        return lzma.LZMADecompressor()
    return zlib.decompressobj(31 if sign[:1] == b"\x1f" else 15)


def unpacked(tool, data: bytes) -> Iterator[bytes]:
    """What the data unpacks to, in pieces; stops where more data is needed or the member ends."""
    while True:
        piece = tool.decompress(data, PIECE_BYTES)
        if piece:
            yield piece
        data = getattr(tool, "unconsumed_tail", b"")
        if tool.eof or (not data and len(piece) < PIECE_BYTES and getattr(tool, "needs_input", True)):
            return


def packed_texts(data: bytes, closed: Callable[[], None]) -> Iterator[str]:
    """Texts in everything that is packed in the data."""
    content = Content(closed)
    for at in range(0, len(data), PIECE_BYTES):
        yield from content.packed_texts(data[at : at + PIECE_BYTES])
    if content.part:
        yield from content.part.content.finish()


def unescaped(run: str) -> str:
    """The characters that a run of backslash escapes stands for; surrogate pairs are joined."""
    codes = [int(x, 16) for x in re.split(r"\\[uUx]", run)[1:]]
    if any(c > 0x10FFFF for c in codes):
        return run
    return "".join(map(chr, codes)).encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def replaced(layer: Layer, pattern: re.Pattern, decode) -> Layer | None:
    """The layer with every match decoded in place; None if nothing changes."""
    parts: list[str] = []
    starts: list[int] = []
    ends: list[int] = []
    at, changed = 0, False
    for m in pattern.finditer(layer.text):
        new = decode(m[0])
        if new is None or new == m[0]:
            continue
        a, b = m.span()
        parts += layer.text[at:a], new
        starts += layer.starts[at:a]
        ends += layer.ends[at:a]
        width, size = b - a, len(new)  # the decoded characters share the run's characters evenly
        starts += [layer.starts[a + i * width // size] for i in range(size)]
        ends += [layer.ends[a + max(i * width // size, -(-(i + 1) * width // size) - 1)] for i in range(size)]
        at, changed = b, True
    if not changed:
        return None
    parts.append(layer.text[at:])
    starts += layer.starts[at:]
    ends += layer.ends[at:]
    return Layer("".join(parts), starts, ends)


def unwrap(layer: Layer, closed: set[int]) -> Iterator[Layer]:
    """Every layer directly under this one; `closed` gets the starts of those left closed."""

    def from_packed(data: bytes, a: int, b: int) -> Iterator[Layer]:
        start, end = layer.starts[a], layer.ends[b - 1]
        for text in packed_texts(data, lambda: closed.add(start)):  # it has no characters of its own in the original
            yield Layer(text, [start] * len(text), [end] * len(text))

    if "%" in layer.text:
        for m in PERCENT.finditer(layer.text):
            yield from from_packed(bytes.fromhex(m[0].replace("%", "")), *m.span())
        if new := replaced(layer, PERCENT, lambda run: bytes.fromhex(run.replace("%", "")).decode(errors="replace")):
            yield new
    if "\\" in layer.text and (new := replaced(layer, ESCAPES, unescaped)):
        yield new
    for m in BASE64.finditer(layer.text):
        a, b = m.span()
        places = [i for i in range(a, b) if not layer.text[i].isspace()]
        run = "".join(m[0].split()).rstrip("=").replace("-", "+").replace("_", "/")
        plain: set[str] = set()  # packed data that could not be made smaller shows its texts as they are
        for skip in range(4):  # the data may begin after other characters of the run
            part = run[skip:]
            part = part[: len(part) - (len(part) % 4 == 1)]
            data = base64.b64decode(part + "=" * (-len(part) % 4))
            for encoding, pattern in STRETCHES.items():
                for found in pattern.finditer(data):
                    byte, starts, ends = found.start(), [], []
                    text = found[0].decode(encoding)
                    for c in text:
                        size = len(c.encode(encoding))
                        starts.append(layer.starts[places[skip + byte * 4 // 3]])
                        ends.append(layer.ends[places[min(len(places) - 1, skip + (byte + size) * 4 // 3)]])
                        byte += size
                    plain.add(text)
                    yield Layer(text, starts, ends)
            yield from (inner for inner in from_packed(data, a, b) if inner.text not in plain)


def find_secrets(text: str) -> tuple[list[Span], list[Span], int, int]:
    """Secrets of the plain text, of all layers together, texts unwrapped, and packed parts left closed."""
    base = sorted(scan(text), key=order)
    found = set(base)
    closed: set[int] = set()
    seen: set[tuple[bytes, int, int]] = set()
    work = [unwrap(Layer(text, range(len(text)), range(1, len(text) + 1)), closed)]
    while work:  # one layer of each depth is open at a time
        inner = next(work[-1], None)
        if inner is None:
            work.pop()
            continue
        content = hashlib.blake2b(inner.text.encode(errors="surrogatepass"), digest_size=16).digest()
        if (known := (content, inner.starts[0], inner.ends[-1])) in seen:
            continue
        seen.add(known)
        work.append(unwrap(inner, closed))
        for kind, a, b in scan(inner.text):
            found.add((kind, min(inner.starts[a:b]), max(inner.ends[a:b])))
    return base, sorted(found, key=order), len(seen), len(closed)


def order(span: Span) -> tuple[int, int, int]:
    kind, start, end = span
    return start, KINDS.index(kind), end


def listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def describe(row: dict) -> dict:
    base, found, layers, closed = find_secrets(row["text"] or "")
    counts = {f"n_{kind}": sum(s[0] == kind for s in base) for kind in KINDS}
    return {
        "doc_id": row["doc_id"], **counts,
        "base_sha256": hashlib.sha256(listed(base).encode()).hexdigest(),
        "spans": listed(found), "n_layers": layers, "n_unopened": closed,
    }


def find_secret_spans(documents: DataFrame) -> DataFrame:
    """One row per document: secrets in its plain text by kind, and all spans over every layer."""
    schema = (
        "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, "
        "spans string, n_layers bigint, n_unopened bigint"
    )
    return map_rows(documents.select("doc_id", "text"), describe, schema)
