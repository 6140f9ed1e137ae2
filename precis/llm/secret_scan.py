"""Find secrets in texts and confirm encoded keys by their structure.

Three patterns find the plain cases: a secret assigned to a telling name,
access key ids, and long runs of hex digits.  Longer runs of base64 or hex
are then decoded and reported only if what they hold parses:

* ``key``: a private key in DER (PKCS#1, PKCS#8 or SEC1), where every nested
  length must fit, or an OpenSSH private key, written as one run or as the
  lines between BEGIN and END markers, also with the line breaks escaped as in
  JSON, or with the whole key file encoded once more;
* ``jwt``: a signed token, whose header must be a JSON object naming its
  algorithm and whose payload must be a JSON object.

Spans count code points, and their end is exclusive.
"""

from __future__ import annotations

import base64
import binascii
import hashlib
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from precis.functions.shipping import ship_by_value
from precis.llm.frames import ids_and_text, read_rows, slices

ship_by_value(__name__)

KINDS = ("assign", "access", "hex", "key", "jwt")
ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
BLOCK = re.compile(r"-----BEGIN ([A-Z ]*PRIVATE KEY)-----([A-Za-z0-9+/=\s\\]+)-----END \1-----")
ESCAPED = re.compile(r"\\+[nrt]|\\+(?=/)|\s+")
#: A key or certificate file in base64, in one run or in lines.
FILE = re.compile(r"LS0tLS1CRUdJTi(?:[A-Za-z0-9+/]|\s|\\+[nr])+")
RUN_END = re.compile(r"[A-Za-z0-9+/]*={0,2}")
BASE64 = re.compile(r"[A-Za-z0-9+/]{40,}={0,2}")
HEX_KEY = re.compile(r"30[0-9a-fA-F]{62,}")
TOKEN = re.compile(r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
OPENSSH = b"openssh-key-v1\x00"
SEQUENCE, INTEGER, OCTETS = 0x30, 0x02, 0x04


def der_items(data: bytes, at: int, end: int) -> list[tuple[int, int, int]] | None:
    """(tag, start, end) of the values between ``at`` and ``end``; None unless they fill it exactly."""
    items = []
    while at < end:
        if at + 2 > end:
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size & 0x80:
            n = size & 0x7F
            if not 1 <= n <= 4 or at + n > end:
                return None
            size, at = int.from_bytes(data[at:at + n], "big"), at + n
        if at + size > end:
            return None
        items.append((tag, at, at + size))
        at += size
    return items


def is_private_key(data: bytes) -> bool:
    """Whether ``data`` is a whole private key in DER or in OpenSSH's format."""
    if data.startswith(OPENSSH):
        at = len(OPENSSH)
        for _ in range(3):  # cipher, key derivation and its options, each with its length in front
            at += 4 + int.from_bytes(data[at:at + 4], "big")
        return at + 4 <= len(data) and 1 <= int.from_bytes(data[at:at + 4], "big") <= 16
    top = der_items(data, 0, len(data))
    if not top or len(top) != 1 or top[0][0] != SEQUENCE:
        return False
    parts = der_items(data, *top[0][1:])
    if not parts or len(parts) < 2 or parts[0][0] != INTEGER or parts[0][2] - parts[0][1] != 1:
        return False
    kinds = [tag for tag, _, _ in parts]
    if kinds[1] == SEQUENCE:  # PKCS#8: version, algorithm, wrapped key
        return len(kinds) > 2 and kinds[2] == OCTETS and bool(der_items(data, *parts[1][1:]))
    if kinds[1] == OCTETS:  # SEC1: version, secret, curve
        return data[parts[0][1]] == 1
    return len(kinds) >= 9 and set(kinds[:9]) == {INTEGER}  # PKCS#1: version and eight numbers


def decoded(text: str) -> bytes:
    """Base64 in either alphabet, padded or not; empty when it doesn't decode."""
    try:
        plain = text.rstrip("=").translate({45: 43, 95: 47})
        return base64.b64decode(plain + "=" * (-len(plain) % 4), validate=True)
    except (binascii.Error, ValueError):
        return b""


def is_token(text: str) -> bool:
    """Whether the parts of ``text`` are a header that names its algorithm, a payload and a signature."""
    try:
        header, payload = (json.loads(decoded(part)) for part in text.split(".")[:2])
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str) and isinstance(payload, dict)


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the three patterns."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 12]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return spans


def is_key_block(block: re.Match) -> bool:
    return is_private_key(decoded(ESCAPED.sub("", block[2])))


def encoded_files(text: str) -> Iterator[tuple[int, int]]:
    """(start, end) of key files in base64 that hold a private key."""
    for m in FILE.finditer(text):
        # Words after the file can look like more of it, so the end follows from where its last key ends.
        digits = [i for part in re.finditer(r"\\+[nr]|\s+|([A-Za-z0-9+/]+)", m[0]) if part[1] for i in range(*part.span())]
        digits = digits[:len(digits) - (len(digits) % 4 == 1)]
        data = decoded("".join([m[0][i] for i in digits])).decode("latin-1")
        if ends := [block.end() for block in BLOCK.finditer(data) if is_key_block(block)]:
            upto = ends[-1] + (data[ends[-1]:ends[-1] + 1] == "\n")
            last = m.start() + digits[-(-upto * 4 // 3) - 1]
            yield m.start(), RUN_END.match(text, last).end()


def confirmed_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of runs whose decoded content parses."""
    spans = []
    if "PRIVATE KEY" in text:
        spans += [(m.start(), 3, m.end()) for m in BLOCK.finditer(text) if is_key_block(m)]
    if "LS0tLS1CRUdJTi" in text:
        spans += [(start, 3, end) for start, end in encoded_files(text)]
    inside = [(a, b) for a, _, b in spans]
    free = lambda m: not any(a <= m.start() < b for a, b in inside)
    # DER starts with byte 0x30, so its base64 with M; OpenSSH's marker with b3BlbnNzaC
    spans += [(m.start(), 3, m.end()) for m in BASE64.finditer(text)
              if m[0].startswith(("M", "b3BlbnNzaC")) and free(m) and is_private_key(decoded(m[0]))]
    spans += [(m.start(), 3, m.end()) for m in HEX_KEY.finditer(text)
              if len(m[0]) % 2 == 0 and free(m) and is_private_key(bytes.fromhex(m[0]))]
    if "eyJ" in text:
        spans += [(m.start(), 4, m.end()) for m in TOKEN.finditer(text) if is_token(m[0])]
    return spans


def written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        columns: list[list] = [[] for _ in range(len(KINDS) + 2)]
        for text in batch.column("text").to_pylist():
            plain = plain_spans(text)
            spans = plain + confirmed_spans(text)
            for kind in range(len(KINDS)):
                columns[kind].append(sum(k == kind for _, k, _ in spans))
            columns[-2].append(hashlib.sha256(written(plain).encode()).hexdigest())
            columns[-1].append(written(spans))
        yield pa.record_batch([batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns[:-2]),
                               *(pa.array(c, pa.string()) for c in columns[-2:])],
                              ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])


def secrets(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text).

    ``n_*`` count the spans of a kind, ``spans`` lists all as kind:start:end
    by start and kind, and ``base_sha256`` is the digest of that list for the
    three plain kinds alone.  A null text reads as empty and holds nothing.
    Other columns are not read, and repeated rows are scanned alike.
    """
    counts = ", ".join(f"n_{k} long" for k in KINDS)
    found = ids_and_text(docs).mapInArrow(scan, f"doc_id long, {counts}, base_sha256 string, spans string")
    return found.select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_key", "n_jwt")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document below ``root``."""
    return secrets(read_rows(spark, root, "documents"))
