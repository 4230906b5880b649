"""Detect private keys and signed tokens by validating their structure.

Every length field must fit its parent exactly, which almost never happens with random bytes. Public
keys and certificates are well formed but not secret, so they are not reported.
"""

import base64
import json
import re

# Maps DER tags (X.690) to the symbols used in the layout patterns below.
_DER_TAG_SYMBOLS = {
    0x02: "I",
    0x04: "O",
    0x06: "D",
    0x30: "S",
    0xA0: "0",
    0xA1: "1",
    0x81: "1",
}
_DER_CONSTRUCTED_BIT = 0x20
_MAX_DER_DEPTH = 12

# The DER structure of each private key encoding: RFC 8017, OpenSSL's DSA, RFC 5915 and RFC 5958.
_KEY_LAYOUTS = {
    "rsa_key": re.compile(r"S\(I{9}(S\(.*\))?\)"),
    "dsa_key": re.compile(r"S\(I{6}\)"),
    "ec_key": re.compile(r"S\(IO([01]\(.*\))?\)"),
    "pkcs8_key": re.compile(r"S\(IS\(D.*\)O([01].*)?\)"),
    "encrypted_key": re.compile(r"S\(S\(DS\(.*\)\)O\)"),
}

_OPENSSH_MAGIC = b"openssh-key-v1\0"

# An OpenPGP secret key packet (RFC 9580): tag and length in the old or new format, followed by
# the version, creation time and public key algorithm.
_OPENPGP_HEADER_RE = re.compile(
    rb"(?:\x94.|\x95..|\x96.{4}|\xc5(?:[\x00-\xbf]|[\xc0-\xdf].|\xff.{4}))"
    rb"[\x04-\x06].{4}[\x01-\x03\x10-\x13\x16\x19-\x1c]",
    re.DOTALL,
)

# Valid signature lengths in bytes for each JSON Web Signature algorithm.
_SIGNATURE_BYTES = {
    "HS256": [32],
    "HS384": [48],
    "HS512": [64],
    "ES256": [64],
    "ES256K": [64],
    "ES384": [96],
    "ES512": [132],
    "EdDSA": [64, 114],
} | {
    f"{prefix}{bits}": range(64, 2049)
    for prefix in ("RS", "PS")
    for bits in (256, 384, 512)
}


def decode_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64, padded or not. Return empty bytes for invalid input."""
    unpadded = text.rstrip("=")
    try:
        return base64.b64decode(
            unpadded + "=" * (-len(unpadded) % 4), b"-_", validate=True
        )
    except ValueError:
        return b""


def detect_private_key_kind(data: bytes) -> str | None:
    """Return the kind of private key encoded by the whole of `data`, or None if there is none."""
    try:
        if data.startswith(_OPENSSH_MAGIC):
            return "openssh_key" if _is_openssh_key(data) else None
        if _OPENPGP_HEADER_RE.match(data):
            return "openpgp_key" if _is_openpgp_packet_sequence(data) else None
        layout = (
            _parse_der_layout(memoryview(data), _MAX_DER_DEPTH)
            if data[:1] == b"\x30"
            else ""
        )
    except ValueError:
        return None
    return next(
        (kind for kind, pattern in _KEY_LAYOUTS.items() if pattern.fullmatch(layout)),
        None,
    )


def is_signed_token(header: str, signature: str) -> bool:
    """Return whether the signature length is valid for the algorithm in the token's header."""
    try:
        fields = json.loads(decode_base64(header))
    except (ValueError, RecursionError):
        return False
    algorithm = str(fields.get("alg")) if isinstance(fields, dict) else None
    return len(decode_base64(signature)) in _SIGNATURE_BYTES.get(algorithm, ())


def _parse_der_layout(data: memoryview, max_depth: int) -> str:
    """Return the DER structure as a string such as `S(IO)`. Raise ValueError on invalid lengths."""
    layout = []
    while data:
        if len(data) < 2 or data[1] == 0x80 or not max_depth:
            raise ValueError("not a key in DER")
        header_length = 2 + (data[1] - 0x80 if data[1] > 0x80 else 0)
        end = header_length + (
            int.from_bytes(data[2:header_length]) if header_length > 2 else data[1]
        )
        if end > len(data):
            raise ValueError("an element is longer than its parent")
        layout.append(_DER_TAG_SYMBOLS.get(data[0], "x"))
        if data[0] & _DER_CONSTRUCTED_BIT:
            layout.append(
                f"({_parse_der_layout(data[header_length:end], max_depth - 1)})"
            )
        data = data[end:]
    return "".join(layout)


def _is_openssh_key(data: bytes) -> bool:
    """Check for a cipher, KDF, KDF options, a key count of 1, then public and private sections."""

    def skip_strings(offset: int, count: int) -> int:
        for _ in range(count):
            offset += 4 + int.from_bytes(data[offset : offset + 4])
        return offset

    offset = skip_strings(len(_OPENSSH_MAGIC), 3)
    # Authenticated ciphers append a 16-byte tag.
    has_valid_length = len(data) - skip_strings(offset + 4, 2) in (0, 16)
    return int.from_bytes(data[offset : offset + 4]) == 1 and has_valid_length


def _is_openpgp_packet_sequence(data: bytes) -> bool:
    """Return whether `data` consists entirely of OpenPGP packets with explicit lengths."""
    offset = 0
    while offset + 2 < len(data) and data[offset] & 0x80:
        tag, first_octet, second_octet = data[offset : offset + 3]
        if not tag & 0x40:
            body_start = offset + 1 + 2 ** (tag & 3)
            offset = body_start + int.from_bytes(data[offset + 1 : body_start])
        elif first_octet < 192:
            offset += 2 + first_octet
        elif first_octet < 224:
            offset += 3 + (first_octet - 192) * 256 + second_octet + 192
        elif first_octet == 255:
            offset += 6 + int.from_bytes(data[offset + 2 : offset + 6])
        else:
            return False
    return offset == len(data)
