"""Secrets in documents, also under layers of encoding.

A worklist starts with the text itself.  Each layer is searched for secrets and
for encoded parts: URL escapes, Unicode escapes, base64 and compressed data.
What they decode to joins the worklist until nothing new appears; a layer seen
before is skipped, so text that decodes to itself ends.  Every character of a
layer remembers the span of the original text it came from, and findings are
reported there.
"""

from __future__ import annotations

import binascii
import bz2
import hashlib
import lzma
import re
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# What a secret looks like, with the least length of its telling part.
KINDS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.ASCII | re.IGNORECASE), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
}
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")

# Possessive, and only from the start of a run, so that long texts without blanks are read once.
ESCAPED_URL = re.compile(r"(?<![^\s%])[^\s%]*+(?:%[0-9A-Fa-f]{2}[^\s%]*+)+")
# Escapes with the text around them; blanks belong to it where a secret may have them, next to a colon or an equals sign.
SIGN = r"[:=]|\\u003[AaDd]|\\x3[AaDd]"
BLANK = rf"\x20+(?={SIGN})|(?:(?<=[:=])|(?<=\\u003[AaDd])|(?<=\\x3[AaDd]))\x20+(?=\S)"
ESCAPED_UNICODE = re.compile(rf"\S+(?:(?:{BLANK})\S+)*")
# Code may go on over several lines.
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}(?:[ \t]*\r?\n[ \t]*[A-Za-z0-9+/_-]+)*={0,2}")
ONE_ESCAPE = re.compile(r"\\u([0-9A-Fa-f]{4})|\\x([0-9A-Fa-f]{2})")
# No secret and no further layer has fewer plain characters in a row.
TELLING = re.compile(rb"[ -~]{16}")
WIDE = re.compile(rb"\0(?:[^\0]\0){15,}[^\0]|(?:[^\0]\0){16,}")
NO_TEXT = re.compile("[\udc80-\udcff]")
PACKED = re.compile(rb"\x1f\x8b\x08|\x78[\x01\x5e\x9c\xda]|BZh[1-9]|\xfd7zXZ\0")
PIECE = 1 << 22
OVERLAP = 4096
LONGEST_OVERLAP = PIECE // 4

Span = tuple[int, int]


def find_secrets(text: str) -> Iterator[tuple[int, int, str]]:
    """``start, end, kind`` of the secrets in plain sight, kind by kind."""
    for kind, (pattern, group, least) in KINDS.items():
        if kind == "assign":
            lower = text.lower()
            if not any(word in lower for word in KEYWORDS):
                continue
        for match in pattern.finditer(text):
            if len(match[group]) >= least:
                yield match.start(), match.end(), kind


def _inflated(data: memoryview) -> Iterator[tuple[bytes, int]]:
    """Decompressed data in overlapping pieces of bounded size, each with the
    number of compressed bytes that are left behind the end, once it is known.
    A run without blanks is not cut if it is shorter than ``LONGEST_OVERLAP``."""
    if data[:1] in (b"\x1f", b"\x78"):
        unpack, feed = zlib.decompressobj(47), True
    elif data[:1] == b"B":
        unpack, feed = bz2.BZ2Decompressor(), False
    else:
        unpack, feed = lzma.LZMADecompressor(), False
    tail = b""
    try:
        while True:
            piece = unpack.decompress(data, PIECE)
            data = unpack.unconsumed_tail if feed else b""
            if piece:
                piece = tail + piece
                yield piece, len(unpack.unused_data)
                blank = max(piece.rfind(sign, -LONGEST_OVERLAP, -OVERLAP) for sign in (b" ", b"\n"))
                tail = piece[max(blank, 0) - len(piece):][-LONGEST_OVERLAP:]
            if unpack.eof or not (piece or data):
                return
    except (zlib.error, OSError, lzma.LZMAError, EOFError):
        return


def _texts(data: bytes, place: Callable[[int, int], Span]) -> Iterator[tuple[str, list[Span]]]:
    """``data`` as text, and its runs of two-byte characters as texts of their
    own.  A byte that is no text becomes a replacement character; ``place``
    gives the span of the bytes from one position up to another."""
    if TELLING.search(data):
        text, places, at = data.decode(errors="surrogateescape"), [], 0
        for char in text:
            width = 1 if "\udc80" <= char <= "\udcff" else len(char.encode())
            places.append(place(at, at + width))
            at += width
        yield NO_TEXT.sub("\ufffd", text), places
    for match in WIDE.finditer(data):
        first, last = match.start() + (data[match.start()] == 0), match.end()
        yield data[first:last:2].decode("latin-1"), [place(i, min(i + 2, last)) for i in range(first, last, 2)]


def _unpacked(data: bytes, place: Callable[[int, int], Span]) -> Iterator[tuple[str, list[Span], str]]:
    """The texts in ``data``'s compressed parts, and in those compressed again
    inside them.  Data seen before is skipped, as some unpacks to itself."""
    work, seen = [(data, place, "compressed")], set()
    while work:
        data, place, name = work.pop()
        for packed in PACKED.finditer(data):
            for piece, left in _inflated(memoryview(data)[packed.start():]):
                key = hashlib.blake2b(piece, digest_size=16).digest()
                if key in seen:
                    break
                seen.add(key)
                whole = (place(packed.start(), packed.end())[0], place(packed.start(), len(data) - left)[1])
                for text, places in _texts(piece, lambda first, last: whole):
                    yield text, places, name
                work.append((piece, lambda first, last, whole=whole: whole, f"{name}.compressed"))


def _decoded_url(part: str, spans: list[Span]) -> Iterator[tuple[str, list[Span], str]]:
    data, origin, at = bytearray(), [], 0
    while at < len(part):
        escaped = part[at] == "%" and re.fullmatch(r"[0-9A-Fa-f]{2}", part[at + 1:at + 3])
        width = 3 if escaped else 1
        own = bytes([int(part[at + 1:at + 3], 16)]) if escaped else part[at].encode(errors="replace")
        data += own
        origin += [(spans[at][0], spans[at + width - 1][1])] * len(own)
        at += width
    for text, places in _texts(bytes(data), lambda first, last: (origin[first][0], origin[last - 1][1])):
        yield text, places, "url"


def _decoded_unicode(part: str, spans: list[Span]) -> Iterator[tuple[str, list[Span], str]]:
    text, places, at = [], [], 0
    for match in ONE_ESCAPE.finditer(part):
        code = int(match[1] or match[2], 16)
        text += [part[at:match.start()], "\ufffd" if 0xD800 <= code < 0xE000 else chr(code)]
        places += [*spans[at:match.start()], (spans[match.start()][0], spans[match.end() - 1][1])]
        at = match.end()
    yield "".join(text) + part[at:], places + spans[at:], "unicode"


def _decoded_base64(part: str, spans: list[Span]) -> Iterator[tuple[str, list[Span], str]]:
    """Code can start anywhere in ``part``, behind a path or a word, so it is
    read from each of the four places that group its characters differently."""
    body = part.rstrip("=")
    if "\n" in body:
        spans = [span for char, span in zip(body, spans) if not char.isspace()] + spans[len(body):]
        body = "".join(body.split())
    body = body.replace("-", "+").replace("_", "/")
    for skipped in range(4):
        own = body[skipped:len(body) - ((len(body) - skipped) % 4 == 1)]
        data = binascii.a2b_base64(own + "=" * (-len(own) % 4))

        def place(first: int, last: int) -> Span:
            return spans[skipped + first * 4 // 3][0], spans[skipped + (last * 4 + 2) // 3 - 1][1]

        for text, places in _texts(data, place):
            yield text, places, "base64"
        yield from _unpacked(data, place)


DECODERS = ((ESCAPED_URL, _decoded_url), (ESCAPED_UNICODE, _decoded_unicode), (BASE64, _decoded_base64))


def scan_layers(text: str) -> list[tuple[int, int, str]]:
    """All findings as ``start, end, kind`` in the original text; a finding
    under encoding has the layers it was unwrapped from before its kind."""
    found = list(find_secrets(text))
    seen: set[bytes] = set()
    work: list[tuple[str, list[Span] | None, str]] = [(text, None, "")]
    while work:
        layer, places, path = work.pop()
        for pattern, decode in DECODERS:
            if (pattern is ESCAPED_URL and "%" not in layer) or (pattern is ESCAPED_UNICODE and "\\" not in layer):
                continue
            for match in pattern.finditer(layer):
                if pattern is ESCAPED_UNICODE and not ONE_ESCAPE.search(match[0]):
                    continue
                first, last = match.span()
                spans = places[first:last] if places else [(i, i + 1) for i in range(first, last)]
                for inner, origin, name in decode(match[0], spans):
                    key = hashlib.blake2b(f"{origin[0] if origin else ''}{inner}".encode(errors="replace"),
                                          digest_size=16).digest()
                    if not inner or key in seen or inner == match[0]:
                        continue
                    seen.add(key)
                    label = f"{path}{name}."
                    found += [(origin[s][0], origin[e - 1][1], label + kind) for s, e, kind in find_secrets(inner)]
                    work.append((inner, origin, label))
    return found


def _joined(spans: list[tuple[int, int, str]]) -> str:
    order = list(KINDS)
    ranked = sorted(set(spans), key=lambda s: (s[0], order.index(s[2].rpartition(".")[2]), s[2].count("."), s))
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in ranked)


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Search every text, one result row per input row.

    ``n_assign``, ``n_access`` and ``n_hex`` count the findings in plain sight,
    ``plain_spans`` lists them and ``spans`` adds those under encoding, each as
    kind:start:end in code points, end exclusive.  An absent text has none.
    """
    names = ["doc_id", "n_assign", "n_access", "n_hex", "plain_spans", "spans"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                found = scan_layers(text.as_py())
                plain = [f for f in found if f[2] in KINDS]
                rows.append((*(sum(f[2] == kind for f in plain) for kind in KINDS), _joined(plain), _joined(found)))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 3 + [pa.string()] * 2)]
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names)

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
                .mapInArrow(scan, "doc_id long, n_assign long, n_access long, n_hex long, plain_spans string, spans string"))
