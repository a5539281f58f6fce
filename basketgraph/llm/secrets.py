"""Find secrets in texts: suspicious assignments and identifiers, and keys that prove to be keys.

Plain patterns find values that are assigned to names like ``password``, cloud
access ids and long hexadecimal strings. Keys and signed tokens have a structure
of their own. Whatever looks like base64 or hexadecimal text is decoded, and is
reported only if its content parses to the last byte as one of these:

* a private key in DER: nested lengths that fill each other exactly, around the
  fields of an RSA, elliptic curve or PKCS #8 key;
* an OpenSSH private key: its magic words, then length-prefixed fields;
* a signed web token: a JSON header that names an algorithm, a JSON object as its
  content, and a signature of the length that this algorithm gives.

So random text of the right alphabet is left alone, and keys are found without
the marker lines around them.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketgraph.llm.words import text_blocks

#: Kinds of findings; those at one place are listed in this order.
KINDS = ("assign", "access", "hex", "private_key", "signed_token")

ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
#: Characters that an assigned value has at least.
ASSIGNED_LENGTH = 12
ACCESS_ID = re.compile(r"AKIA[A-Z0-9]{14,}")
HEXADECIMAL = re.compile(r"[0-9a-f]{16,}")

#: Encoded keys: lines of at least 32 characters, then what may be a shorter last line.
ENCODED = re.compile(r"(?<![A-Za-z0-9+/])((?:[A-Za-z0-9+/]{32,}+(?:\r?\n|\\n)?+)++)([A-Za-z0-9+/]*+={0,2})")
ENCODED_HEX = re.compile(r"(?<![0-9A-Fa-f])(?:[0-9A-Fa-f]{2}){32,}+(?![0-9A-Fa-f])")
TOKEN = re.compile(r"(?<![A-Za-z0-9_-])([A-Za-z0-9_-]{18,}+)\.([A-Za-z0-9_-]{2,}+)\.([A-Za-z0-9_-]{40,}+)")
#: Bytes of a signature by the end of the algorithm's name; RSA signatures are as long as their key.
SIGNATURES = {"HS256": 32, "HS384": 48, "HS512": 64, "ES256": 64, "ES384": 96, "ES512": 132, "EdDSA": 64}
RSA_SIGNATURES = {"RS256", "RS384", "RS512", "PS256", "PS384", "PS512"}

INTEGER, OCTETS, OBJECT_ID, SEQUENCE = 0x02, 0x04, 0x06, 0x30
OPENSSH = b"openssh-key-v1\0"


def _decoded(text: str) -> bytes | None:
    """The bytes of base64 text in either alphabet, with or without padding and line breaks."""
    text = re.sub(r"\\n|\s|=", "", text).replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except binascii.Error:
        return None


def _fields(data: bytes) -> list[tuple[int, bytes]] | None:
    """The tagged fields which fill ``data`` exactly, or None if their lengths do not add up."""
    fields, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, length, at = data[at], data[at + 1], at + 2
        if length >= 0x80:
            size = length & 0x7F
            if not 1 <= size <= 4 or at + size > len(data):
                return None
            length, at = int.from_bytes(data[at : at + size]), at + size
        if at + length > len(data):
            return None
        fields.append((tag, data[at : at + length]))
        at += length
    return fields


def is_der_private_key(data: bytes) -> bool:
    """Whether ``data`` is one DER sequence with the fields of a private key."""
    outer = _fields(data) if data[:1] == bytes([SEQUENCE]) else None
    inner = _fields(outer[0][1]) if outer and len(outer) == 1 else None
    if not inner or len(inner) < 3 or inner[0][0] != INTEGER or len(inner[0][1]) != 1:
        return False
    tags, version = [tag for tag, _ in inner], inner[0][1][0]
    if tags[1:3] == [SEQUENCE, OCTETS]:  # PKCS #8: the algorithm, then the key
        algorithm = _fields(inner[1][1])
        return version <= 1 and bool(algorithm) and algorithm[0][0] == OBJECT_ID and len(inner[2][1]) >= 32
    if tags[1] == OCTETS:  # an elliptic curve key, with its curve or public key
        return version == 1 and len(inner[1][1]) >= 24 and all(tag in (0xA0, 0xA1) for tag in tags[2:])
    # RSA: modulus, two exponents, two primes and three numbers made from them
    return version <= 1 and len(tags) >= 9 and set(tags[:9]) == {INTEGER} and len(inner[1][1]) >= 64


def is_openssh_private_key(data: bytes) -> bool:
    """Whether ``data`` has OpenSSH's magic words and length-prefixed fields up to its end."""
    if not data.startswith(OPENSSH):
        return False
    at, fields = len(OPENSSH), []
    while at + 4 <= len(data):
        if len(fields) == 3:  # the number of keys stands between the third field and the next
            at += 4
        length = int.from_bytes(data[at : at + 4])
        fields.append(length)
        at += 4 + length
    return at == len(data) and len(fields) == 5 and fields[4] > 0


def is_private_key(data: bytes | None) -> bool:
    """Whether decoded text is a private key in one of the known encodings."""
    return bool(data) and (is_der_private_key(data) or is_openssh_private_key(data))


def is_signed_token(header: str, content: str, signature: str) -> bool:
    """Whether the parts of a web token decode, and the signature fits the algorithm of the header."""
    parts = [_decoded(part) for part in (header, content, signature)]
    if None in parts or parts[0][:1] != b"{" or parts[1][:1] != b"{":
        return False
    try:
        head, body = json.loads(parts[0]), json.loads(parts[1])
    except (ValueError, RecursionError):
        return False
    name, length = head.get("alg"), len(parts[2])
    if not isinstance(name, str) or not isinstance(body, dict):
        return False
    return length == SIGNATURES.get(name) or (name in RSA_SIGNATURES and length >= 128 and length % 64 == 0)


def _encoded_keys(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of every private key in base64 or hexadecimal digits."""
    for m in ENCODED.finditer(text):
        # Where the lines decode only without what follows them, that is a word after the key.
        for encoded in (m[0], m[1]):
            if is_private_key(_decoded(encoded)):
                yield m.start(), m.start() + len(re.sub(r"(\r?\n|\\n)$", "", encoded))
                break
    for m in ENCODED_HEX.finditer(text):
        if is_private_key(bytes.fromhex(m[0])):
            yield m.span()


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of every secret in ``text``, by start, then in the order of ``KINDS``.

    Places count characters; the end is exclusive. Findings of one kind never
    overlap, those of different kinds may.
    """
    found = [(*m.span(), "assign") for m in ASSIGNED.finditer(text) if len(m[2]) >= ASSIGNED_LENGTH]
    found += [(*m.span(), "access") for m in ACCESS_ID.finditer(text)]
    found += [(*m.span(), "hex") for m in HEXADECIMAL.finditer(text)]
    found += [(*span, "private_key") for span in _encoded_keys(text)]
    found += [(*m.span(), "signed_token") for m in TOKEN.finditer(text) if is_signed_token(*m.groups())]
    return sorted(found, key=lambda f: (f[0], KINDS.index(f[2]), f[1]))


def scan_secrets(docs: DataFrame, text_col: str = "text", into: str = "secrets") -> DataFrame:
    """Add a column with the secrets of each text: an array of ``start``, ``end`` and ``kind``.

    A null or empty text has none. All rows and other columns stay as they are;
    a column that is already called ``into`` is replaced. Each row is read on its
    own, in time that grows with its length, and nothing is shuffled.
    """
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, _ in text_blocks(batches, text_col):
            texts = rows.column(rows.schema.get_field_index(text_col))
            found = [
                [dict(zip(("start", "end", "kind"), f)) for f in find_secrets(text.as_py() or "")] for text in texts
            ]
            yield rows.append_column(into, pa.array(found, pa.list_(span)))

    docs = docs.drop(into)
    schema = docs.limit(0).withColumn(into, F.lit(None).cast("array<struct<start: long, end: long, kind: string>>"))
    return docs.mapInArrow(scan, schema.schema)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where ``documents`` hold secrets: counts and places, with a digest of those found by plain patterns."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    plain = ("assign", "access", "hex")

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    return scan_secrets(docs).select(
        "doc_id",
        *[count(kind) for kind in KINDS],
        F.sha2(listed(F.filter("secrets", lambda s: s.kind.isin(*plain))), 256).alias("base_sha256"),
        listed("secrets").alias("spans"),
    )
