"""Secret scanning through nested encodings.

The raw text is scanned first, and every segment that looks encoded is added to a worklist. Each
segment is decoded, scanned and searched for nested encoded segments until no new layers are found.
A layer already seen at the same location, as in a self-containing archive, is not decoded again.
Findings are mapped back through the layers to character offsets in the original document.

The scan is a single pass over the documents with no shuffle. A combined regex of all patterns acts
as a prefilter, skipping texts with nothing to detect or decode.
"""

import re
from collections import deque
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from quotelake.llm.documents import wrap_with_key, unwrap_with_text
from quotelake.llm.encodings import ENCODINGS, Decoded, Encoding, Span

_SECRET_NAMES = "password|passwd|secret|token|api_?key"
_BASE64_LINES = r"[A-Za-z0-9+/=]+(?:\r?\n[A-Za-z0-9+/=]+)*"

# Maps each kind of secret to (pattern, minimum secret length). The first capture group is the secret.
DETECTORS = {
    "assign": (
        re.compile(
            f"""(?i:{_SECRET_NAMES})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", re.A
        ),
        8,
    ),
    "access": (re.compile("(AKIA[A-Z0-9]+)"), 16),
    "hex": (re.compile("([0-9a-f]{32,})"), 32),
    "private_key": (
        re.compile(
            rf"-----BEGIN [A-Z ]{{0,20}}PRIVATE KEY-----\s*({_BASE64_LINES})", re.A
        ),
        32,
    ),
    "url_password": (re.compile(r"://[\w.%+-]+:([\w.%+~!$&*=-]+)@", re.A), 4),
    "bearer": (re.compile("Bearer +([A-Za-z0-9._~+/=-]+)"), 20),
}
# Kind reported for an encoded segment that exceeds the decoding budget.
OPAQUE = "opaque"
# Decoding budget per segment, in characters: a fixed allowance plus a multiple of the segment's length.
MAX_DECODED, _MAX_GROWTH = 1 << 24, 32

_KINDS = [*DETECTORS, OPAQUE]
_WORTH_A_LOOK = "|".join(
    [pattern.pattern for pattern, _ in DETECTORS.values()]
    + [encoding.pattern.pattern for encoding in ENCODINGS]
)
_FINDINGS = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "layers": pa.list_(pa.string()),
        }
    )
)


class Finding(NamedTuple):
    """A detected secret: its kind, its span in the document and its encoding layers, outermost first."""

    kind: str
    start: int
    end: int
    layers: tuple[str, ...] = ()


def scan_secrets(
    docs: DataFrame, max_decoded: int = MAX_DECODED, whole_matches: bool = False
) -> DataFrame:
    """Return (doc_id, findings), listing the secrets in each row as (kind, start, end, layers).

    Spans are in code points, end exclusive. They cover only the secret or, with `whole_matches`, the
    full regex match, including a prefix such as "token = ". Findings are sorted by start, then by kind
    in `DETECTORS` order. Findings of the same kind in the same layer never overlap, but others may.
    `layers` is empty for a plaintext secret. A segment that decodes to more than `max_decoded`
    characters, such as a decompression bomb, is not treated as clean: the entire segment is reported
    with the kind `OPAQUE`.

    Each row is scanned independently and in full, so ids may be null or duplicated. Null or empty
    text has no findings. Other columns are ignored.
    """
    findings = _apply_to_candidate_texts(
        lambda text: find_secrets(text, max_decoded, whole_matches),
        [],
        _FINDINGS,
        "text",
    )
    return docs.select("doc_id", findings.alias("findings"))


def redact_secrets(
    docs: DataFrame, mask: str = "[REDACTED]", max_decoded: int = MAX_DECODED
) -> DataFrame:
    """Replace the spans found by `scan_secrets` with `mask`, preserving all rows and columns.

    Overlapping or adjacent spans are merged into one mask. Null text and text without secrets are unchanged.
    """

    def redact(text: str) -> str | None:
        clean_parts, last_end = [], None
        for finding in find_secrets(text, max_decoded):
            if last_end is None or finding.start > last_end:
                clean_parts.append(text[last_end : finding.start])
            last_end = max(last_end or 0, finding.end)
        return mask.join([*clean_parts, text[last_end:]]) if clean_parts else None

    df = wrap_with_key(docs).select(
        "row",
        _apply_to_candidate_texts(redact, None, pa.string(), "row.text").alias(
            "redacted"
        ),
    )
    return unwrap_with_text(df, F.col("redacted"))


def find_secrets(
    text: str, max_decoded: int = MAX_DECODED, whole_matches: bool = False
) -> list[Finding]:
    """Find the secrets in one text. Among duplicate findings, keep the one with the fewest layers."""
    findings = [
        Finding(kind, *span) for kind, span in _find_secrets(text, whole_matches)
    ]
    for segment in _find_encoded_segments(text, None):
        findings += _decode_and_scan(
            segment, max_decoded + _MAX_GROWTH * len(segment.text), whole_matches
        )
    distinct = {
        finding[:3]: finding
        for finding in sorted(findings, key=lambda finding: -len(finding.layers))
    }
    return sorted(
        distinct.values(),
        key=lambda finding: (finding.start, _KINDS.index(finding.kind), finding.end),
    )


class _EncodedSegment(NamedTuple):
    """Encoded `text` at an `offset` in the document, or in the decoded text of an `outer` segment."""

    encoding: Encoding
    text: str
    offset: int
    outer: "tuple[_Stretch, Decoded] | None"

    def finding(self, kind: str, start: int, end: int) -> Finding:
        """Convert a span within this segment to a finding with document offsets."""
        segment, layers = self, [self.encoding.name]
        while segment.outer:
            offset, (segment, decoded) = segment.offset, segment.outer
            start, end = decoded.source(offset + start, offset + end)
            layers.append(segment.encoding.name)
        return Finding(
            kind, segment.offset + start, segment.offset + end, tuple(reversed(layers))
        )


def _decode_and_scan(
    root_segment: _EncodedSegment, budget: int, whole_matches: bool
) -> Iterator[Finding]:
    """Decode a segment until no new layers are found, scanning each layer for secrets."""
    worklist, seen = deque([root_segment]), set()
    while worklist:
        segment = worklist.popleft()
        location = segment.finding(segment.encoding.name, 0, len(segment.text))
        if (location[:3], segment.text) in seen:
            continue
        seen.add((location[:3], segment.text))
        for decoded in segment.encoding.decode(segment.text, budget):
            budget -= len(decoded.text) + decoded.reread + len(location.layers)
            if budget < 0:
                yield root_segment.finding(OPAQUE, 0, len(root_segment.text))
                return
            for kind, span in _find_secrets(decoded.text, whole_matches):
                yield segment.finding(kind, *decoded.source(*span))
            worklist += _find_encoded_segments(decoded.text, (segment, decoded))


def _find_secrets(text: str, whole_matches: bool) -> Iterator[tuple[str, Span]]:
    group = 0 if whole_matches else 1
    for kind, (pattern, min_length) in DETECTORS.items():
        yield from (
            (kind, match.span(group))
            for match in pattern.finditer(text)
            if len(match.group(1)) >= min_length
        )


def _find_encoded_segments(
    text: str, outer: tuple[_EncodedSegment, Decoded] | None
) -> Iterator[_EncodedSegment]:
    for encoding in ENCODINGS:
        for match in encoding.pattern.finditer(text):
            yield _EncodedSegment(encoding, match.group(), match.start(), outer)


def _apply_to_candidate_texts(
    func: Callable[[str], object],
    default: object,
    result_type: pa.DataType,
    column: str,
) -> Column:
    @F.arrow_udf(from_arrow_type(result_type))
    def process_batch(texts: pa.Array) -> pa.Array:
        flagged_texts = zip(
            texts,
            pc.match_substring_regex(texts, _WORTH_A_LOOK).to_pylist(),
            strict=True,
        )
        results = [
            func(text.as_py()) if is_candidate else default
            for text, is_candidate in flagged_texts
        ]
        return pa.array(results, result_type)

    return process_batch.asNondeterministic()(F.make_valid_utf8(column))
