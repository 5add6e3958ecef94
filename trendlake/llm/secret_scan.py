"""Secrets in texts: spans that look like one, and encoded keys and tokens confirmed by their structure.

Plain patterns report assigned passwords, access key ids and long hexadecimal strings as they
stand. Base64 and hexadecimal runs are only candidates: a span is added when its decoded bytes
parse as a private key, with every nested length fitting the one around it, or when a dotted run
has the JSON header of a signed token. An encoded picture or checksum therefore adds nothing.
"""

from __future__ import annotations

import base64
import json
import re
import struct
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlake.sources.lake import read_table

#: Kinds of spans. Spans with one start are listed in this order.
KINDS = ("assign", "access", "hex", "signed_token", "private_key")
PATTERN_KINDS = KINDS[:3]

# ``(?ai:`` ignores the case of ASCII letters only, so that "ſecret" is not a keyword.
_ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
MIN_ASSIGNED = 6

# The first bits of "{" in base64, and three dotted parts.
_DOTTED = re.compile(r"(?<![A-Za-z0-9_-])(e[w-z0-9_-][A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)\.[A-Za-z0-9_-]+")

# Where an encoded DER sequence or an OpenSSH key can begin, and the shortest key worth decoding.
_BASE64_KEY = re.compile(r"(?<![A-Za-z0-9+/])(?:M[A-P]|b3BlbnNzaC1rZXktdjEA)(?=[A-Za-z0-9+/]{38})")
_HEX_KEY = re.compile(r"(?<![0-9A-Fa-f])30(?=[0-9A-Fa-f]{60})")
# Encoded keys are often wrapped, with real line ends or with escaped ones inside a quoted string.
_BASE64_LINE = re.compile(r"([A-Za-z0-9+/]+)((?:\\r)?\\n|\r?\n[ \t]*)?")
_PADDING = re.compile("={0,2}")
_HEX_RUN = re.compile(r"[0-9A-Fa-f]+")
_OPENSSH = b"openssh-key-v1\0"

# DER tags inside the outer sequence of a private key: version and numbers (RSA, DSA), version,
# algorithm and key (PKCS #8), or version and key (elliptic curves), the last two with optional parts.
_KEY_TAGS = re.compile(rb"\x02{6,}|\x02\x30\x04[\xa0\x81\xa1]*|\x02\x04[\xa0\xa1]*")


def _der_item(data: bytes, at: int) -> tuple[int, int] | None:
    """Start and end of the content of the DER item at ``at``, by its length bytes."""
    if at + 2 > len(data):
        return None
    size, at = data[at + 1], at + 2
    if size & 0x80:
        n = size & 0x7F
        if not 1 <= n <= 4 or at + n > len(data):
            return None
        size, at = int.from_bytes(data[at : at + n], "big"), at + n
    return at, at + size


def _der_key_size(data: bytes) -> int | None:
    """Number of bytes that a DER private key at the start of ``data`` claims to have."""
    found = _der_item(data, 0)
    return found[1] if found and data[0] == 0x30 and data[found[0] : found[0] + 2] == b"\x02\x01" else None


def _is_der_key(data: bytes) -> bool:
    """Whether ``data`` is exactly one DER private key whose parts fill it."""
    at, end = _der_item(data, 0)
    tags = bytearray()
    while at < end:
        part = _der_item(data, at)
        if part is None or part[1] > end:
            return False
        tags.append(data[at])
        at = part[1]
    return at == end == len(data) and _KEY_TAGS.fullmatch(tags) is not None


def _openssh_key_size(data: bytes) -> int | None:
    """Bytes of an OpenSSH private key, or None if its nested lengths can't be followed.

    After the magic come cipher, key derivation and its options, the number of keys, a public
    part for each, and the private part, each with its length before it.
    """
    at = len(_OPENSSH)
    try:
        for _ in range(3):
            at += 4 + struct.unpack_from(">I", data, at)[0]
        keys = struct.unpack_from(">I", data, at)[0]
        at += 4
        if not 1 <= keys <= 16:
            return None
        for _ in range(keys + 1):
            at += 4 + struct.unpack_from(">I", data, at)[0]
    except struct.error:
        return None
    return at


def _base64_lines(text: str, start: int) -> Iterator[tuple[int, str]]:
    """Place and characters of each line of wrapped base64, without padding."""
    line = _BASE64_LINE.match(text, start)
    while line:
        yield line.start(), line[1]
        line = _BASE64_LINE.match(text, line.end()) if line[2] else None


def _base64_key_end(text: str, start: int) -> int | None:
    """Where the wrapped base64 of a private key that begins at ``start`` ends, or None."""
    head = base64.b64decode(text[start : start + 20])
    ssh = head == _OPENSSH
    size = None if ssh else _der_key_size(head)
    if size is None and not ssh:
        return None
    lines, n = [], 0
    for place, chars in _base64_lines(text, start):
        lines.append((place, chars))
        n += len(chars)
        if size and 3 * n >= 4 * size:
            break
    joined = "".join(chars for _, chars in lines)[: n - (n % 4 == 1)]
    data = base64.b64decode(joined + "=" * (-len(joined) % 4))
    if ssh:
        size = _openssh_key_size(data)
    if size is None or size > len(data) or not (ssh or _is_der_key(data[:size])):
        return None
    left = -(-4 * size // 3)  # characters that carry the key
    for place, chars in lines:
        if left <= len(chars):
            return _PADDING.match(text, place + left).end()
        left -= len(chars)
    return None


def _hex_key_end(text: str, start: int) -> int | None:
    """Where the hexadecimal form of a private key that begins at ``start`` ends, or None."""
    size = _der_key_size(bytes.fromhex(text[start : start + 20]))
    if size is None or _HEX_RUN.match(text, start).end() < start + 2 * size:
        return None
    return start + 2 * size if _is_der_key(bytes.fromhex(text[start : start + 2 * size])) else None


def _decoded_json(part: str) -> object:
    try:
        return json.loads(base64.urlsafe_b64decode(part + "=" * (-len(part) % 4)))
    except (ValueError, RecursionError):
        return None


def _is_signed_token(match: re.Match) -> bool:
    """Whether the first part decodes to a JSON header that names a signing algorithm."""
    header = _decoded_json(match[1])
    return isinstance(header, dict) and isinstance(header.get("alg"), str) and len(match[2]) % 4 != 1


def _encoded_keys(text: str) -> Iterator[tuple[int, int]]:
    for starts, end_of in ((_BASE64_KEY, _base64_key_end), (_HEX_KEY, _hex_key_end)):
        done = 0
        for m in starts.finditer(text):
            end = end_of(text, m.start()) if m.start() >= done else None
            if end is not None:
                done = end
                yield m.start(), end


def find_spans(text: str | None) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of every secret in a text, by start and then in the order of ``KINDS``.

    Positions count code points and ends are exclusive. Spans of different kinds may overlap.
    """
    if not text:
        return []
    spans = [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[1]) >= MIN_ASSIGNED]
    spans += [(*m.span(), "access") for m in _ACCESS.finditer(text)]
    spans += [(*m.span(), "hex") for m in _HEX.finditer(text)]
    spans += [(*m.span(), "signed_token") for m in _DOTTED.finditer(text) if _is_signed_token(m)]
    spans += [(start, end, "private_key") for start, end in _encoded_keys(text)]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


SPANS = T.ArrayType(T.StructType().add("start", "integer").add("end", "integer").add("kind", "string"))


@F.pandas_udf(SPANS)
def _spans(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: [{"start": a, "end": b, "kind": k} for a, b, k in find_spans(t)])


def scan(documents: DataFrame, text: str = "text", into: str = "secrets") -> DataFrame:
    """Add an array column ``into`` with ``start``, ``end`` and ``kind`` of each secret in a text.

    All rows and columns are kept; a column already named ``into`` is replaced. Null and empty
    texts have no secrets. Texts are read whole, and each row is judged alone, so repeated rows
    and ids get equal results and an empty table gives an empty one.
    """
    return documents.withColumn(into, _spans(F.col(text)))


def of_kinds(spans: str | Column, kinds: Sequence[str]) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def listed(spans: str | Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    one = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
    return F.array_join(one, ",")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of the secrets in every stored document."""
    found = scan(read_table(spark, root, "documents").select("doc_id", "text"))
    counts = [F.size(of_kinds("secrets", [k])).cast("long").alias(f"n_{k}") for k in KINDS]
    plain = listed(of_kinds("secrets", PATTERN_KINDS))
    return found.select("doc_id", *counts, F.sha2(plain, 256).alias("base_sha256"), listed("secrets").alias("spans"))
