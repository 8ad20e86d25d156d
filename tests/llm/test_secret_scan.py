"""Tests for secret scanning and redaction. All credentials in this file are fake."""

import base64
import bz2
import gzip
import hashlib
import lzma
import re
import zlib
from functools import partial
from itertools import product
from urllib.parse import quote

import pytest

from quotelake.llm import queries, secret_scan
from quotelake.llm.encodings import Decoded, Encoding
from quotelake.llm.secret_scan import (
    OPAQUE,
    Finding,
    find_secrets,
    redact_secrets,
    scan_secrets,
)
from tests.building import values
from tests.llm.corpus import (
    LONG_TEXT,
    assert_columns_preserved,
    documents,
    make_edge_case_documents,
)

FAKE_AWS_KEY = "AKIA" + "MADEUP" * 3


def encode_base64(data):
    return base64.b64encode(data).decode()


ENCODERS = {
    "url": lambda text: "".join(f"%{ord(char):02X}" for char in text),
    "unicode": lambda text: "".join(f"\\u{ord(char):04x}" for char in text),
    "entities": lambda text: "".join(f"&#{ord(char)};" for char in text),
    "base64": lambda text: encode_base64(text.encode()),
    "wrapped base64": lambda text: base64.encodebytes(f"{'. ' * 25}{text}".encode())
    .decode()
    .strip(),
    "gzip": lambda text: encode_base64(gzip.compress(text.encode(), mtime=0)),
    "zlib": lambda text: base64.urlsafe_b64encode(
        zlib.compress(text.encode())
    ).decode(),
    "bzip2": lambda text: encode_base64(bz2.compress(text.encode())),
    "xz": lambda text: encode_base64(lzma.compress(text.encode(), preset=0)),
}


def find_reference_spans(text, group=0):
    assignment_pattern = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 8),
        ("access", "(AKIA[A-Z0-9]+)", 16),
        ("hex", "([0-9a-f]+)", 32),
    ]
    matches = [
        (
            match.start(group),
            rule_index,
            f"{kind}:{match.start(group)}:{match.end(group)}",
        )
        for rule_index, (kind, pattern, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match.group(1)) >= min_length
    ]
    return ",".join(span for _, _, span in sorted(matches))


@pytest.mark.parametrize("outermost", ENCODERS)
def test_detects_key_under_any_three_encoding_layers(outermost):
    for inner, middle in product(ENCODERS.values(), repeat=2):
        encoded = ENCODERS[outermost](middle(inner(f"id {FAKE_AWS_KEY}.")))
        findings = [
            finding
            for finding in find_secrets(f"😀 see {encoded} there")
            if finding.kind == "access"
        ]
        assert findings
        assert all(
            6 <= finding.start < finding.end <= 6 + len(encoded) and finding.layers
            for finding in findings
        )


def test_spans_map_back_to_exact_encoded_secret():
    def extract_matches(text):
        return [
            (text[finding.start : finding.end], finding.layers)
            for finding in find_secrets(text)
        ]

    assert extract_matches("é?q=" + quote(quote('token = "made/up/value" x'))) == [
        ("made/up/value", ("url", "url"))
    ]
    obfuscated = "\\u006dade\u200b-up-\uff11"
    assert extract_matches(f'\u200b\u200bpass\u200bword: \\"{obfuscated}\u200b\\"') == [
        (obfuscated, ("unicode",))
    ]
    misaligned = "xy" + encode_base64(f"key = {FAKE_AWS_KEY}00 and more".encode())
    assert extract_matches(misaligned) == [
        (encode_base64(f"{FAKE_AWS_KEY}00".encode()), ("base64",))
    ]
    assert extract_matches(f"100%25 sure: {FAKE_AWS_KEY}") == [(FAKE_AWS_KEY, ())]


@pytest.mark.parametrize(
    "wrap", [str, ENCODERS["url"], ENCODERS["unicode"], ENCODERS["base64"]]
)
def test_whole_match_starts_at_secret_name(wrap):
    assignment = wrap("token = made-up-value")
    findings = find_secrets(f"😀 {assignment} there", whole_matches=True)
    assert [finding[:3] for finding in findings] == [("assign", 2, 2 + len(assignment))]


def test_decoding_has_no_depth_limit():
    findings = find_secrets("token%" + "25" * 300 + "3Dmade-up-value")
    assert [finding.layers for finding in findings if finding.kind == "assign"] == [
        ("url",) * 301
    ]


def test_cyclic_encoding_is_decoded_once(monkeypatch):
    decode_calls = []

    def decode_identity(text, _limit):
        decode_calls.append(text)
        yield Decoded(text, lambda start, end: (start, end))

    monkeypatch.setattr(
        secret_scan,
        "ENCODINGS",
        [Encoding("loop", re.compile("<.*>"), decode_identity)],
    )
    assert (find_secrets(f"<{FAKE_AWS_KEY}>"), decode_calls) == (
        [Finding("access", 1, 23)],
        [f"<{FAKE_AWS_KEY}>"],
    )


def test_reports_decompression_bomb_and_tolerates_corrupt_streams():
    bomb = ENCODERS["bzip2"](" " * 10**6)
    stream = gzip.compress(f"{FAKE_AWS_KEY} {LONG_TEXT[:5000]}".encode())
    assert find_secrets(bomb, max_decoded=1000) == [
        Finding(OPAQUE, 0, len(bomb), ("base64",))
    ]
    truncated = stream[:500]
    bad_checksum = stream[:-8] + b"\0" * 8
    multi_member = gzip.compress(b"first") + stream
    for data in (truncated, bad_checksum, multi_member):
        assert [finding.kind for finding in find_secrets(encode_base64(data))] == [
            "access"
        ]
    assert find_secrets(encode_base64(stream[:10] + b"\xff" * 40)) == []


@pytest.mark.parametrize(
    "compress",
    [
        gzip.compress,
        zlib.compress,
        partial(zlib.compress, wbits=9),
        bz2.compress,
        lzma.compress,
    ],
)
def test_detects_compressed_payload_in_url_path(compress):
    payload = (
        base64.urlsafe_b64encode(compress(f"id {FAKE_AWS_KEY}.".encode()))
        .decode()
        .rstrip("=")
    )
    for path in ("b", "bl", "blo", "blob"):
        prefix = f"https://example.com/{path}/"
        findings = [
            finding
            for finding in find_secrets(f"{prefix}{payload}/raw")
            if finding.kind == "access"
        ]
        assert findings == [
            Finding(
                "access", len(prefix), len(prefix + payload), ("base64", "compressed")
            )
        ]


def test_spurious_headers_cause_no_false_negatives_or_positives():
    # The spurious compression headers and corrupt checksum are synthetic.
    stream = gzip.compress(f"id {FAKE_AWS_KEY}.".encode(), mtime=0)
    for data in (
        b"x\x9c BZh9 \x1f\x8b\x08\x08" + stream,
        b"name" + stream[:-8] + b"\0" * 2000,
    ):
        assert [finding.kind for finding in find_secrets(encode_base64(data))] == [
            "access"
        ]
    assert find_secrets(" ".join(f"x^{i} (S{i} HK{i}" for i in range(3000))) == []


def test_reports_unterminated_headers_instead_of_rescanning():
    # Synthetic gzip headers with an unterminated filename field.
    payload = encode_base64(b"\x1f\x8b\x08\x08" * 5000)
    assert find_secrets(payload, max_decoded=1000) == [
        Finding(OPAQUE, 0, len(payload), ("base64",))
    ]


def test_prefilter_has_no_false_negatives_and_all_secrets_are_redacted(spark):
    texts = [
        f"é first line\nsee {encode(f'id {FAKE_AWS_KEY}.')} there"
        for encode in ENCODERS.values()
    ]
    texts += [
        f"token={'ab' * 20}",
        f"{LONG_TEXT} ftp://me:made-up@host",
        "ｔｏｋｅｎ＝made-up-value",
        f"Bearer {'x.' * 12}",
    ]
    texts += [f"https://example.com/blob/{ENCODERS['gzip'](f'id {FAKE_AWS_KEY}.')}"]
    docs = documents(spark, texts)
    actual = [
        [(*finding[:3], tuple(finding.layers)) for finding in findings]
        for _, findings in values(scan_secrets(docs))
    ]
    assert all(actual)
    assert actual == list(map(find_secrets, texts))
    redacted_df = redact_secrets(docs)
    assert values(redacted_df)[len(ENCODERS)][1] == "token=[REDACTED]"
    assert values(scan_secrets(redacted_df), "findings") == [[]] * len(texts)


def test_edge_case_rows_are_unchanged(spark):
    docs = make_edge_case_documents(spark)
    assert values(scan_secrets(docs), "findings") == [[]] * docs.count()
    assert values(redact_secrets(docs), "doc_id", "text") == values(
        docs, "doc_id", "text"
    )
    assert_columns_preserved(redact_secrets(docs), docs)
    assert redact_secrets(documents(spark, [])).isEmpty()


def test_job_reports_and_hashes_plaintext_spans(spark, small_data, tmp_path):
    texts = values(spark.read.parquet(f"{small_data}/documents.parquet"), "text")
    texts += [None, "token=token=1234", "to\u212aen=made-up-value"]
    texts += [
        f"😀 API_KEY' : '{FAKE_AWS_KEY} secret=short Token={'0f' * 16} {'a' * 31}"
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    for text, (_, *counts, digest, spans) in zip(
        texts, values(queries.secret_scan(spark, str(tmp_path))), strict=True
    ):
        expected = find_reference_spans(text)
        assert counts == [expected.count(kind) for kind in ("assign", "access", "hex")]
        assert (digest, spans) == (
            hashlib.sha256(expected.encode()).hexdigest(),
            expected,
        )
        value_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end, _ in find_secrets(text or "")
        )
        assert value_spans == find_reference_spans(text, group=1)
