"""Decoders for encodings that can obscure a secret, each mapping decoded offsets back to the source text.

Decoded bytes are stored as Latin-1 characters (U+0000 to U+00FF), so every decoding layer is a string.
"""

import base64
import bz2
import html
import lzma
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

Span = tuple[int, int]


class Decoded(NamedTuple):
    """Decoded `text`, with a `source` function that maps any of its spans back to the encoded text.

    `reread` is the number of encoded characters consumed that may be read again for another result.
    """

    text: str
    source: Callable[[int, int], Span]
    reread: int = 0


class Encoding(NamedTuple):
    """A supported encoding. `decode` takes text matched by `pattern` and a limit on the decompressed size."""

    name: str
    pattern: re.Pattern
    decode: Callable[[str, int], Iterator[Decoded]]


_PERCENT_ESCAPE = re.compile("%[0-9A-Fa-f]{2}")
# Backslash escapes, HTML entities, full-width forms and invisible characters.
_UNICODE_ESCAPE = re.compile(
    r"""\\(?:u[0-9A-Fa-f]{4}|U000[0-9A-Fa-f]{5}|x[0-9A-Fa-f]{2}|["'/\\nrt])"""
    r"|&(?:#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|amp|quot|apos|equals|colon);"
    "|[\uff01-\uff5e\u00ad\u200b-\u200d\u2060\ufeff]"
)
_BASE64_RUN = re.compile(
    r"(?:[A-Za-z0-9+/]{60,}\r?\n)+[A-Za-z0-9+/]+={0,2}|[A-Za-z0-9+/_-]{19,}={0,2}"
)
_LINE_BREAK = re.compile(r"\r?\n")
# Two-byte zlib headers: deflate, any window size, no preset dictionary, and a value divisible by 31.
_ZLIB_HEADERS = [
    rf"\x{method:02x}\x{flags:02x}"
    for method in range(0x08, 0x80, 0x10)
    for flags in range(256)
    if not flags & 0x20 and (method << 8 | flags) % 31 == 0
]
# Magic bytes of gzip, bzip2, xz and zlib streams.
_STREAM_HEADER = re.compile(
    "|".join([r"\x1f\x8b\x08", "BZh[1-9]", r"\xfd7zXZ\x00", *_ZLIB_HEADERS])
)
_COMPRESSED = re.compile(f"(?s:(?:{_STREAM_HEADER.pattern}).*)")
_CONTROL_BYTE = re.compile(rb"[\x00-\x08\x0e-\x1f\x7f-\x9f]")
_INFLATE_STEP = 1024
# Allows the highest xz preset but rejects headers that request gigabytes of memory.
_XZ_MEMORY_LIMIT = 1 << 27


def _compile_line_pattern(escape: re.Pattern) -> re.Pattern:
    """Build a pattern for whole lines containing `escape`, since a secret's name may precede its escaped value."""
    return re.compile(f"(?m:^.*?(?:{escape.pattern}).*)")


def _replace_matches(
    text: str, pattern: re.Pattern, replace: Callable[[str], str]
) -> Decoded:
    """Replace each match with at most one character, tracking source offsets."""
    parts = []
    decoded_offsets = [-1]
    source_spans = [(-1, 0)]
    decoded_len = 0
    cursor = 0
    for match in pattern.finditer(text):
        parts += [text[cursor : match.start()], replace(match.group())]
        decoded_len = decoded_len + len(parts[-2]) + len(parts[-1])
        cursor = match.end()
        decoded_offsets.append(decoded_len - 1 if parts[-1] else decoded_len)
        source_spans.append(match.span() if parts[-1] else (cursor, cursor + 1))

    def to_source_span(offset: int) -> Span:
        match_idx = bisect_right(decoded_offsets, offset) - 1
        (start, end), delta = (
            source_spans[match_idx],
            offset - decoded_offsets[match_idx],
        )
        return (end + delta - 1, end + delta) if delta else (start, end)

    return Decoded(
        "".join(parts) + text[cursor:],
        lambda start, end: (to_source_span(start)[0], to_source_span(end - 1)[1]),
    )


def _decode_percent_escapes(line: str, _limit: int) -> Iterator[Decoded]:
    yield _replace_matches(
        line, _PERCENT_ESCAPE, lambda escape: chr(int(escape[1:], 16))
    )


def _decode_unicode_escapes(line: str, _limit: int) -> Iterator[Decoded]:
    def unescape(escape: str) -> str:
        if escape[0] == "&":
            return html.unescape(escape)
        if len(escape) == 1:
            return chr(ord(escape) - 0xFEE0) if escape >= "\uff01" else ""
        if len(escape) == 2:
            return {"n": "\n", "r": "\r", "t": "\t"}.get(escape[1], escape[1])
        return chr(int(escape[2:], 16))

    yield _replace_matches(line, _UNICODE_ESCAPE, unescape)


def _decode_base64(run: str, _limit: int) -> Iterator[Decoded]:
    """Decode `run` at all four alignments, since it may start with characters that are not part of the payload."""
    encoded, source, _ = _replace_matches(run.rstrip("="), _LINE_BREAK, lambda _: "")

    def decode_from(offset: int) -> Decoded:
        usable_end = len(encoded) - ((len(encoded) - offset) % 4 == 1)
        data = base64.urlsafe_b64decode(encoded[offset:usable_end] + "==")

        def to_source_span(start: int, end: int) -> Span:
            return source(offset + start * 4 // 3, offset + (end * 4 + 2) // 3)

        return Decoded(data.decode("latin-1"), to_source_span)

    return map(decode_from, range(4))


def _decompress_streams(stretch: str, limit: int) -> Iterator[Decoded]:
    """Decompress each stream in `stretch` as far as possible. Every decoded span maps to its entire stream.

    A header match may be a false positive, so nested headers are skipped only inside a complete stream.
    Plain text such as "x^2" can also look like a header, in which case the partial output is discarded.
    """
    data, offset = memoryview(stretch.encode("latin-1", "replace")), 0
    while header := _STREAM_HEADER.search(stretch, offset):
        start = header.start()
        content, bytes_read, is_complete = _read_stream(data[start:], limit, len(data))
        if is_complete:
            offset = start + bytes_read
            yield Decoded(content, lambda _start, _end, span=(start, offset): span)
        else:
            offset, text = start + 1, (
                content if _CONTROL_BYTE.search(data, start, start + bytes_read) else ""
            )
            yield Decoded(
                text, lambda _start, _end, span=(start, len(data)): span, bytes_read
            )


def _read_stream(
    stream: memoryview, limit: int, valid_prefix_len: int
) -> tuple[str, int, bool]:
    """Decompress a stream and return its content, the number of bytes read and whether it is complete.

    After `valid_prefix_len` bytes, input is read byte by byte to recover everything before any corruption.
    """
    factories = {
        ord("B"): bz2.BZ2Decompressor,
        0xFD: partial(lzma.LZMADecompressor, memlimit=_XZ_MEMORY_LIMIT),
    }
    decompressor = (
        factories[stream[0]]()
        if stream[0] in factories
        else zlib.decompressobj(zlib.MAX_WBITS | 32)
    )
    content, bytes_read = bytearray(), 0
    try:
        while (
            bytes_read < len(stream) and not decompressor.eof and len(content) <= limit
        ):
            chunk = stream[
                bytes_read : bytes_read
                + (_INFLATE_STEP if bytes_read < valid_prefix_len else 1)
            ]
            content += decompressor.decompress(chunk, limit + 1 - len(content))
            bytes_read += len(chunk)
            while (
                not decompressor.eof
                and len(content) <= limit
                and (buffered := decompressor.decompress(b"", _INFLATE_STEP))
            ):
                content += buffered
    except (zlib.error, lzma.LZMAError, OSError):
        if valid_prefix_len >= len(stream):
            return _read_stream(stream, limit, max(0, bytes_read - _INFLATE_STEP))
    return (
        content.decode("latin-1"),
        bytes_read - len(decompressor.unused_data),
        decompressor.eof,
    )


ENCODINGS = (
    Encoding("url", _compile_line_pattern(_PERCENT_ESCAPE), _decode_percent_escapes),
    Encoding(
        "unicode", _compile_line_pattern(_UNICODE_ESCAPE), _decode_unicode_escapes
    ),
    Encoding("base64", _BASE64_RUN, _decode_base64),
    Encoding("compressed", _COMPRESSED, _decompress_streams),
)
