"""Tests for secret detection and redaction. All keys, tokens and passwords are fake test data."""

import base64
import hashlib
import json
import random
import re

import pytest

from policylens.llm.queries import secret_scan
from policylens.llm.secrets import (
    PATTERN_KINDS,
    find_secrets,
    redact_secrets,
    scan_secrets,
)
from tests.compare import index_by_key
from tests.llm import corpora
from tests.llm.corpora import frame, to_sorted_tuples

random_bytes = random.Random(0).randbytes


def encode_der(tag, *children):
    body = b"".join(children)
    length = bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2)
    return bytes([tag]) + length + body


def encode_ssh_strings(*values):
    return b"".join(len(value).to_bytes(4) + value for value in values)


def b64(data):
    return base64.b64encode(data).decode()


def url64(data):
    return base64.urlsafe_b64encode(data).decode().rstrip("=")


def wrapped(data):
    return base64.encodebytes(data).decode().strip().replace("\n", "\r\n    ")


def hex_dump(data):
    return data.hex("\n", -30)


def armoured(data, label="PRIVATE KEY", headers="", checksum=""):
    body = base64.encodebytes(data).decode()
    return f"-----BEGIN {label}-----\n{headers}{body}{checksum}-----END {label}-----"


def token(header, signature_bytes):
    parts = (
        json.dumps(header).encode(),
        b'{"sub": "nobody"}',
        random_bytes(signature_bytes),
    )
    return ".".join(map(url64, parts))


CIPHER_HEADERS = "Proc-Type: 4,ENCRYPTED\nDEK-Info: DES-CBC,A1A1A1A1A1A1A1A1\n\n"
VERSION = encode_der(2, b"\0")
OID = encode_der(6, random_bytes(9))
RSA_KEY_DER = encode_der(
    0x30, VERSION, *(encode_der(2, random_bytes(64)) for _ in range(8))
)
PGP_PACKETS = [
    b"\x95\x01\x00\x04" + random_bytes(4) + b"\x01" + random_bytes(250),
    b"\xcd\x06nobody",
    b"\xc2\xc0\x08" + random_bytes(200),
    b"\xc7\xff" + (90).to_bytes(4) + random_bytes(90),
]
KEYS = {
    "rsa_key": RSA_KEY_DER,
    "dsa_key": encode_der(
        0x30, VERSION, *(encode_der(2, random_bytes(40)) for _ in range(5))
    ),
    "ec_key": encode_der(
        0x30,
        VERSION,
        encode_der(4, random_bytes(32)),
        encode_der(0xA0, OID),
        encode_der(0xA1, encode_der(3, random_bytes(66))),
    ),
    "pkcs8_key": encode_der(
        0x30, VERSION, encode_der(0x30, OID, encode_der(5)), encode_der(4, RSA_KEY_DER)
    ),
    "encrypted_key": encode_der(
        0x30,
        encode_der(0x30, OID, encode_der(0x30, encode_der(4, random_bytes(8)))),
        encode_der(4, random_bytes(160)),
    ),
    "openssh_key": b"openssh-key-v1\0"
    + encode_ssh_strings(b"none", b"none", b"")
    + (1).to_bytes(4)
    + encode_ssh_strings(random_bytes(51), random_bytes(144)),
    "openpgp_key": b"".join(PGP_PACKETS),
}


def find_secrets_by_regex(text):
    assignment = (
        r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    )
    rules = [
        (f"(?ai){assignment}", 2, 6),
        ("AKIA[A-Z0-9]+", 0, 20),
        ("[0-9a-f]+", 0, 24),
    ]
    findings = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in zip(PATTERN_KINDS, rules)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(
        findings, key=lambda finding: (finding[1], PATTERN_KINDS.index(finding[0]))
    )


def find_validated_secrets(secret):
    text = f"é😀 {secret} and so on"
    return [
        (kind, text[start:end])
        for kind, start, end in find_secrets(text)
        if kind not in PATTERN_KINDS
    ]


def test_pattern_findings_match_reference_regex():
    fragments = "token API_key apiKey paſſwd to\u212aen secret = : ' \" é - . "
    fragments += "AKIA ABCDEFGH12 0123456789ab"
    rng = random.Random(1)
    for _ in range(5000):
        text = "".join(rng.choices([*fragments.split(), " ", "\n"], k=14))
        assert [
            f for f in find_secrets(text) if f[0] in PATTERN_KINDS
        ] == find_secrets_by_regex(text)


def test_reports_full_assignment_and_redacts_only_value(spark, tmp_path):
    docs = frame(spark, [(1, f"😀 API_key = '{'ab12' * 6}', token: short")])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spans = "assign:2:37,hex:13:37"
    digest = hashlib.sha256(spans.encode()).hexdigest()
    assert secret_scan(spark, str(tmp_path)).collect() == [(1, 1, 0, 1, digest, spans)]
    assert (
        redact_secrets(docs).first()["text"]
        == "😀 API_key = '[REDACTED]', token: short"
    )


@pytest.mark.parametrize("spell", [armoured, b64, url64, wrapped, bytes.hex, hex_dump])
@pytest.mark.parametrize("kind", KEYS)
def test_detects_key_only_when_length_fields_are_consistent(kind, spell):
    assert find_validated_secrets(spell(KEYS[kind])) == [(kind, spell(KEYS[kind]))]
    assert (
        find_validated_secrets(spell(KEYS[kind][:-3]))
        == find_validated_secrets(spell(KEYS[kind] + b"abc"))
        == []
    )


@pytest.mark.parametrize(
    ("kind", "secret"),
    [
        ("signed_token", token({"alg": "HS256", "typ": "JWT"}, 32)),
        ("signed_token", token({"alg": "RS256"}, 256)),
        ("rsa_key", armoured(RSA_KEY_DER).replace("\n", r"\n")),
        ("rsa_key", armoured(RSA_KEY_DER).replace("\n", '\\n" +\n    "')),
        ("rsa_key", armoured(RSA_KEY_DER).replace("\n", "\n> ")),
        ("rsa_key", armoured(RSA_KEY_DER).replace("\n", "\n  // ")),
        (
            "openpgp_key",
            armoured(b"".join(PGP_PACKETS), "PGP KEY", "Version: 2.1\n\n", "=a1+B\n"),
        ),
        ("encoded_secret", wrapped(armoured(RSA_KEY_DER).encode())),
        ("encoded_secret", b64(token({"alg": "HS256", "typ": "JWT"}, 32).encode())),
        ("encoded_secret", b64(b64(RSA_KEY_DER).encode()).encode().hex()),
        ("encoded_secret", b64(b"user: nobody, password: made-up-word")),
        ("encoded_secret", b64(armoured(RSA_KEY_DER).encode())),
        ("encrypted_key", armoured(random_bytes(96), headers=CIPHER_HEADERS)),
    ],
)
def test_detects_secrets_in_other_encodings(kind, secret):
    assert find_validated_secrets(secret) == [(kind, secret)]


@pytest.mark.parametrize("size", [100, 101, 102, 107, 108, 120])
def test_wrapped_key_span_excludes_next_line(size):
    key = wrapped(encode_der(0x30, VERSION, encode_der(4, random_bytes(size))))
    assert find_validated_secrets(f"key: |\n{key}\nregards") == [("ec_key", key)]


def test_scan_continues_after_deeply_nested_encoding():
    data = b"Nothing but an ordinary sentence. " * 3
    for _ in range(25):
        data = base64.encodebytes(data)
    assert find_validated_secrets(f"{data.decode()}, {b64(RSA_KEY_DER)}") == [
        ("rsa_key", b64(RSA_KEY_DER))
    ]


def test_detects_basic_auth_credentials():
    assert find_validated_secrets("Basic " + b64(b"nobody:made-up")) == [
        ("basic_auth", b64(b"nobody:made-up"))
    ]


@pytest.mark.parametrize(
    "harmless",
    [
        b64(random_bytes(300)),
        b64(b"Nothing but an ordinary sentence."),
        armoured(random_bytes(300)),
        wrapped(random_bytes(300)),
        armoured(b"\x99" + b"".join(PGP_PACKETS[:3])[1:], "PGP PUBLIC KEY BLOCK"),
        armoured(
            encode_der(
                0x30,
                encode_der(0x30, OID, encode_der(5)),
                encode_der(3, random_bytes(140)),
            ),
            "PUBLIC KEY",
        ),
        b64(RSA_KEY_DER[:8] + b"\x41" + RSA_KEY_DER[9:]),
        token({"alg": "HS256"}, 31),
        token({"alg": ["HS256"]}, 32),
        "Basic training",
    ],
)
def test_secret_like_text_yields_no_false_positives(harmless):
    assert find_validated_secrets(harmless) == []


def test_report_contains_finding_counts_spans_and_hash(spark, medium_dir):
    report = index_by_key(secret_scan(spark, medium_dir), "doc_id")
    assert any(row["n_assign"] for row in report.values())
    for doc_id, text in corpora.read_sample_rows(medium_dir):
        spans = ",".join(
            "{}:{}:{}".format(*finding) for finding in find_secrets_by_regex(text)
        )
        assert report.pop(doc_id) == {
            "doc_id": doc_id,
            **{f"n_{kind}": spans.count(kind) for kind in PATTERN_KINDS},
            "base_sha256": hashlib.sha256(spans.encode()).hexdigest(),
            "spans": spans,
        }
    assert not report


def test_edge_case_rows_are_scanned_and_redacted_independently(spark):
    secret_rows = [(None, f"é token = '{'ab12' * 8}' or {b64(RSA_KEY_DER)}!")] * 2
    docs = corpora.with_conflicting_columns(
        frame(spark, corpora.make_edge_case_rows() + secret_rows)
    )
    counts = scan_secrets(docs).selectExpr("doc_id", "size(secrets)")
    zero_counts = [(doc_id, 0) for doc_id, _ in corpora.make_edge_case_rows()]
    assert to_sorted_tuples(counts) == to_sorted_tuples(zero_counts + [(None, 3)] * 2)

    redacted = (
        corpora.make_edge_case_rows()
        + [(None, "é token = '[REDACTED]' or [REDACTED]!")] * 2
    )
    expected = [(*row, *corpora.CONFLICTING_COLUMNS) for row in redacted]
    assert to_sorted_tuples(redact_secrets(docs)) == to_sorted_tuples(expected)
    assert scan_secrets(frame(spark, [])).collect() == []
