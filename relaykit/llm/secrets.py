"""Secrets in texts: plain patterns, and structures that only real keys and tokens have.

Patterns find assignments, access key ids and long hex strings.  Beyond them, runs of base64
or hex are decoded and reported only if what comes out is built like a secret: a private
key whose nested lengths add up, or a signed token with a header that names its algorithm.
"""

from __future__ import annotations

import base64
import binascii
import hashlib
import json
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from relaykit.llm.tables import corpus
from relaykit.llm.words import slices

KEYWORDS = ("passw", "secret", "token", "api")  # one of them is in every assignment
ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
BASE = ("assign", "access", "hex")

ARMOR = re.compile(r"-----BEGIN ([A-Z ]*PRIVATE KEY)-----([^-]+)-----END \1-----")
#: Looks for the first part's start only in runs that two dotted parts follow, so no run is read again and again.
SIGNED = re.compile(
    r"(?<![A-Za-z0-9_-])(?=[A-Za-z0-9_-]++\.[A-Za-z0-9_-]++\.)[A-Za-z0-9_-]*?(eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*)")
ENCODED = re.compile(r"[A-Za-z0-9+/_-]{40,}={0,2}")
#: What separates the lines of a key: blanks, line breaks written as escapes, ends of joined string literals.
BREAK = r"""(?:\\+[rn]|\s|["'][\s+,.]*["'])+"""
BREAKS = re.compile(BREAK + r"|\\+(?=/)")  # JSON may escape slashes too
NEXT_LINE = re.compile(BREAK + r"([A-Za-z0-9+/_-]+)(={0,2})")
KEY_HEAD = re.compile(rb"\x30(?:[\0-\x7f]|\x81.|\x82..|\x83...|\x84....)\x02\x01[\0\1]|openssh-key-v1\0", re.DOTALL)
ANY_HEX = re.compile(r"[0-9A-Fa-f]{40,}")
SSH_MAGIC = b"openssh-key-v1\0"
INTEGER, OCTETS, OBJECT_ID, SEQUENCE = 0x02, 0x04, 0x06, 0x30


def unbase64(text: str) -> bytes:
    """Standard or URL-safe base64, padded or not; empty if it is neither."""
    bare = BREAKS.sub("", text).rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(bare + "=" * (-len(bare) % 4), validate=True)
    except (binascii.Error, ValueError):
        return b""


def der_items(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tags and contents of DER values that fill ``data`` exactly, or None."""
    items, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size >= 0x80:
            n = size & 0x7F
            if not 1 <= n <= 4 or at + n > len(data):
                return None
            size, at = int.from_bytes(data[at : at + n]), at + n
        if at + size > len(data):
            return None
        items.append((tag, data[at : at + size]))
        at += size
    return items


def is_der_key(data: bytes) -> bool:
    """A private key: RSA's list of integers, an elliptic curve's secret, or either one wrapped
    with the id of its algorithm."""
    outer = der_items(data) if data[:1] == bytes([SEQUENCE]) else None
    inner = der_items(outer[0][1]) if outer and len(outer) == 1 else None
    if not inner or inner[0][0] != INTEGER:
        return False
    tags = [tag for tag, _ in inner]
    if len(tags) >= 9 and set(tags[:9]) == {INTEGER}:
        return True
    if tags[1:2] == [OCTETS]:
        return inner[0][1] == b"\1" and len(inner[1][1]) >= 16
    if tags[1:3] == [SEQUENCE, OCTETS]:
        algorithm = der_items(inner[1][1])
        return bool(algorithm) and algorithm[0][0] == OBJECT_ID and bool(der_items(inner[2][1]))
    return False


def is_ssh_key(data: bytes) -> bool:
    """OpenSSH's own format: cipher, key derivation and its options, a count, then that many
    public keys and the private part, each behind its length."""
    if not data.startswith(SSH_MAGIC):
        return False
    at, left = len(SSH_MAGIC), 3
    keys = None
    while left:
        size = int.from_bytes(data[at : at + 4])
        if at + 4 + size > len(data):
            return False
        at, left = at + 4 + size, left - 1
        if not left and keys is None:
            keys = int.from_bytes(data[at : at + 4])
            if not 1 <= keys <= 16:
                return False
            at, left = at + 4, keys + 1
    return at == len(data)


def is_signed_token(text: str) -> bool:
    """Header and claims are JSON objects, and the header names an algorithm."""
    head, claims, _ = text.split(".", 2)
    try:
        head, claims = json.loads(unbase64(head)), json.loads(unbase64(claims))
    except (ValueError, RecursionError):
        return False
    return isinstance(head, dict) and isinstance(claims, dict) and isinstance(head.get("alg"), str)


def plain_spans(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of the plain patterns."""
    folded = text.lower()
    found = []
    if any(word in folded for word in KEYWORDS):
        found += [(m.start(), "assign", m.end()) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6]
    found += [(m.start(), "access", m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    return found + [(m.start(), "hex", m.end()) for m in HEX.finditer(text)]


def wrapped_key_end(text: str, start: int, end: int) -> int | None:
    """Where a key ends whose first line is ``text[start:end]``.  Its lines are equally long, except
    for the first, which may follow a name, and the last."""
    if not KEY_HEAD.match(unbase64(text[start : start + 40])):
        return None
    ends, width = [end], 0
    while text[ends[-1] - 1] != "=" and (m := NEXT_LINE.match(text, ends[-1])):
        width = width or len(m[1])
        if len(m[1]) > width:
            break
        ends.append(m.end())
        if len(m[1]) < width:
            break
    # A word below the key can look like its last line; a short second line is the last one.
    for stop in dict.fromkeys((*ends[:-3:-1], *ends[1:2])):
        data = unbase64(text[start:stop])
        if is_der_key(data) or is_ssh_key(data):
            return stop
    return None


def confirmed_spans(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of runs that decode to a key or a signed token."""
    found = []
    if "PRIVATE KEY-----" in text:
        for m in ARMOR.finditer(text):
            data = unbase64(m[2])
            if is_der_key(data) or is_ssh_key(data):
                found.append((m.start(), "armor", m.end()))
    found += [(m.start(1), "signed", m.end(1)) for m in SIGNED.finditer(text) if is_signed_token(m[1])]
    armored = [(start, end) for start, kind, end in found if kind == "armor"]
    done = 0
    for m in ENCODED.finditer(text):
        start = m.start() + (m[0][0] in "rn" and text[max(0, m.start() - 1)] == "\\")  # the end of an escaped line break
        if start < done or any(a <= start < b for a, b in armored):
            continue
        data = unbase64(text[start : m.end()])
        if is_der_key(data) or is_ssh_key(data):
            found.append((start, "key", m.end()))
        elif end := wrapped_key_end(text, start, m.end()):
            found.append((start, "key", end))
            done = end
        elif ANY_HEX.fullmatch(m[0]) and len(m[0]) % 2 == 0 and is_der_key(bytes.fromhex(m[0])):
            found.append((m.start(), "key", m.end()))
    return found


def _listed(spans: list[tuple[int, str, int]]) -> str:
    order = {kind: i for i, kind in enumerate(BASE)}
    return ",".join(f"{kind}:{start}:{end}" for start, kind, end in sorted(spans, key=lambda s: (s[0], order.get(s[1], 9), s)))


def secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``n_assign``, ``n_access``, ``n_hex``, a digest of these
    plain finds, ``n_confirmed`` (decoded keys and tokens) and ``spans``, all finds as
    ``kind:start:end`` in code points.  Null texts count as empty.  Other columns are ignored."""
    key = docs.schema[id_col].dataType.simpleString()

    def rows(batches):
        for batch in batches:
            for part in slices(batch, text_col):
                out = []
                for text in part[text_col].fill_null("").to_pylist():
                    plain, more = plain_spans(text), confirmed_spans(text)
                    kinds = [kind for _, kind, _ in plain]
                    out.append((*map(kinds.count, BASE), hashlib.sha256(_listed(plain).encode()).hexdigest(), len(more), _listed(plain + more)))
                columns = [pa.array(x) for x in zip(*out)]
                yield pa.RecordBatch.from_arrays(
                    [part[id_col], *columns], [id_col, "n_assign", "n_access", "n_hex", "base_sha256", "n_confirmed", "spans"])

    return docs.select(id_col, text_col).mapInArrow(
        rows, f"`{id_col}` {key}, n_assign long, n_access long, n_hex long, base_sha256 string, n_confirmed long, spans string")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every text of ``documents``."""
    return secrets(corpus(spark, root, "documents"))
