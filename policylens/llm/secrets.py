"""Detect and redact credentials.

Three regex patterns flag likely secrets. Encoded text is too common to flag by pattern alone, so a
base64 or hex candidate is reported only if decoding and parsing confirm that it is a secret.
"""

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from policylens.llm.corpus import doc_id, clean_text
from policylens.llm.key_formats import (
    decode_base64,
    is_signed_token,
    detect_private_key_kind,
)
from policylens.llm.tasks import map_text_chunks

Finding = tuple[str, int, int]

PATTERN_KINDS = ("assign", "access", "hex")
REDACTED = "[REDACTED]"

# Maximum number of nested encodings to decode. Each level can multiply the work on crafted input.
MAX_DECODE_DEPTH = 3

_ASSIGNMENT_RE = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_ASSIGNMENT_STEMS = ("passw", "secret", "token", "key")
_MIN_VALUE_LENGTH = 6
_ACCESS_KEY_RE = re.compile(r"AKIA[A-Z0-9]{16,}")
_LOWER_HEX_RE = re.compile(r"[0-9a-f]{24,}")

_BASE64_RE = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
_MULTILINE_BASE64_RE = re.compile(
    r"(?<![\w+/])([\w+/]{40,}+(?:\r?\n[ \t]*+[\w+/]{40,}+)*+)(?:\r?\n[ \t]*+[\w+/]++)?={0,2}",
    re.ASCII,
)
_HEX_BYTES_RE = re.compile(r"(?:0x)?([0-9A-Fa-f]+)=*")
_JWT_RE = re.compile(r"(?<![\w-])(e[wy][\w-]{16,}+)\.[\w-]*+\.([\w-]++)", re.ASCII)
_BASIC_AUTH_RE = re.compile(r"Basic ([A-Za-z0-9+/]{8,}={0,2})")
_USER_PASSWORD_RE = re.compile(rb"[!-9;-~]+:[!-~]+")
_ARMOURED_BLOCK_RE = re.compile(
    r"-----BEGIN ([A-Z0-9 ]+)-----((?:[^-]++|-(?!----))*+)-----END \1-----"
)
# Separators between the lines of a key embedded in source code, a comment or a quoted email.
_ARMOUR_SEPARATOR_RE = re.compile(
    r"""["'][\s+,.\\]*+["']|\\[nr]|(?<=\s)//(?= )|[\s>#*]+"""
)
# The header lines and the trailing checksum of OpenPGP ASCII armour.
_ARMOUR_METADATA_RE = re.compile(
    r"(?:Version|Comment|Charset|Hash): [^\n\\]*|=[A-Za-z0-9+/]{4}"
)
# Legacy OpenSSL encryption hides the key structure, but its headers give the block cipher and IV.
_CIPHER_HEADERS_RE = re.compile(
    r"Proc-Type: 4,ENCRYPTED\s+DEK-Info: [A-Z0-9-]+,[0-9A-F]{16,32}\s"
)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and `secrets`, a list of `kind`, `start` and `end`, for each input row.

    Offsets are in code points with exclusive ends. The list is ordered by start, and on ties the
    pattern kinds come first: `assign` (a password, secret, token or API key, from name to value),
    `access` (a cloud access key id) and `hex`. Validated kinds are `rsa_key`, `dsa_key`, `ec_key`,
    `pkcs8_key`, `encrypted_key`, `openssh_key`, `openpgp_key`, `signed_token`, `basic_auth` and
    `encoded_secret` (a credential or any of these under up to `MAX_DECODE_DEPTH` layers of base64
    or hex). A key may span multiple lines, with or without ASCII armour.

    A null or empty text gives an empty list. Each row is scanned independently and in full,
    regardless of its doc_id, and other columns are ignored.
    """
    findings = map_text_chunks(
        lambda texts: list(map(find_secrets, texts)),
        "array<struct<kind string, start long, end long>>",
        clean_text(),
    )
    return docs.select(doc_id(), findings.alias("secrets"))


def redact_secrets(docs: DataFrame, marker: str = REDACTED) -> DataFrame:
    """Replace each secret in `text` with `marker`, preserving all rows and columns.

    An assignment keeps its name. Overlapping secrets get one marker, and a null text stays null.
    """
    redacted = map_text_chunks(
        lambda texts: [_redact(t, marker) for t in texts], "string", clean_text()
    )
    return docs.withColumn("text", when(col("text").isNotNull(), redacted))


def find_secrets(text: str, values_only: bool = False) -> list[Finding]:
    """Return findings sorted by start. With `values_only`, assignment spans exclude the name."""
    encoded_matches = list(_BASE64_RE.finditer(text))
    findings = list(_find_credentials(text, values_only))
    for candidate in encoded_matches:
        findings += [
            ("hex", *match.span())
            for match in _LOWER_HEX_RE.finditer(text, *candidate.span())
        ]
    findings += _find_validated_secrets(text, encoded_matches, MAX_DECODE_DEPTH)
    return sorted(findings, key=lambda finding: finding[1])


def _find_credentials(text: str, values_only: bool = False) -> Iterator[Finding]:
    lowered = text.lower()
    if any(stem in lowered for stem in _ASSIGNMENT_STEMS):
        for match in _ASSIGNMENT_RE.finditer(text):
            if len(match[2]) >= _MIN_VALUE_LENGTH:
                yield "assign", *match.span(2 if values_only else 0)
    for match in _ACCESS_KEY_RE.finditer(text):
        yield "access", *match.span()


def _find_validated_secrets(
    text: str, encoded_matches: list[re.Match], max_depth: int
) -> Iterator[Finding]:
    """Yield the candidates that parse as secrets, skipping any contained in another finding."""
    findings = list(_find_armoured_keys(text))
    for match in _JWT_RE.finditer(text) if encoded_matches else ():
        if is_signed_token(*match.groups()):
            findings.append(("signed_token", *match.span()))
    for match in _BASIC_AUTH_RE.finditer(text):
        if len(match[1]) % 4 == 0 and _USER_PASSWORD_RE.fullmatch(
            decode_base64(match[1])
        ):
            findings.append(("basic_auth", *match.span(1)))
    findings += [
        (kind, *candidate.span())
        for candidate in encoded_matches
        if (kind := _classify_encoded_secret(candidate[0], max_depth))
    ]
    findings += _find_multiline_secrets(text, max_depth) if encoded_matches else ()
    max_end = 0
    for kind, start, end in sorted(
        findings, key=lambda finding: (finding[1], -finding[2])
    ):
        if end > max_end:
            max_end = end
            yield kind, start, end


def _find_armoured_keys(text: str) -> Iterator[Finding]:
    for match in _ARMOURED_BLOCK_RE.finditer(text):
        *headers, body = _CIPHER_HEADERS_RE.split(match[2], maxsplit=1)
        data = decode_base64(
            _ARMOUR_SEPARATOR_RE.sub("", _ARMOUR_METADATA_RE.sub("", body))
        )
        is_encrypted = headers and data and len(data) % 8 == 0
        if kind := "encrypted_key" if is_encrypted else detect_private_key_kind(data):
            yield kind, *match.span()


def _find_multiline_secrets(text: str, max_depth: int) -> Iterator[Finding]:
    """Yield multiline encoded secrets. A short last line may be encoded data or the next word."""
    for match in _MULTILINE_BASE64_RE.finditer(text):
        for group in (0, 1):
            lines = match[group].split()
            if len(lines) > 1 and (
                kind := _classify_encoded_secret("".join(lines), max_depth)
            ):
                yield kind, *match.span(group)
                break


def _classify_encoded_secret(encoded: str, max_depth: int) -> str | None:
    """Decode a base64 or hex string and return its key kind, `encoded_secret` or None."""
    hex_match = _HEX_BYTES_RE.fullmatch(encoded)
    data = (
        bytes.fromhex(hex_match[1])
        if hex_match and len(hex_match[1]) % 2 == 0
        else decode_base64(encoded)
    )
    if kind := detect_private_key_kind(data):
        return kind
    try:
        decoded = data.decode()
    except UnicodeDecodeError:
        return None
    nested = _find_validated_secrets(
        decoded,
        list(_BASE64_RE.finditer(decoded)) if max_depth > 1 else [],
        max_depth - 1,
    )
    return "encoded_secret" if any(_find_credentials(decoded)) or any(nested) else None


def _redact(text: str, marker: str) -> str:
    parts, offset = [], 0
    for _, start, end in find_secrets(text, values_only=True):
        if start >= offset:
            parts += [text[offset:start], marker]
        offset = max(offset, end)
    return "".join(parts) + text[offset:]
