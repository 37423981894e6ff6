"""Finding credentials in texts, confirmed by their structure.

Patterns give candidates: assignments to names such as ``password``, access key ids, and
long hexadecimal runs. Longer encoded strings are only reported once they are decoded and
their content parses: as a signed token whose header names an algorithm, or as a key in
DER encoding whose nested lengths fit.
"""

from __future__ import annotations

import base64
import json
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, functions as F

from custpulse.sources.tables import read_table
from llm.common import map_rows

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "jwt", "key")
_ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_SIGNED = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)\.([A-Za-z0-9_-]*)")
_UPPER_HEX = re.compile(r"(?<![0-9A-Fa-f])30[0-9A-F]{62,}(?![0-9A-Fa-f])")
# Lines may be indented, as in YAML, or their ends written out as \n, as in JSON.
_LINE_END = r"(?:\r?\n[\x20\t]*|(?:\\r)?\\n)"
# A DER sequence begins with the byte 30: M and a letter up to P in base64.
_BASE64 = re.compile(rf"M(?:(?<![A-Za-z0-9+/]M)|(?<=\\nM))[A-P][A-Za-z0-9+/]{{6,}}(?:{_LINE_END}[A-Za-z0-9+/]+)*")
_LINE = re.compile(rf"{_LINE_END}?([A-Za-z0-9+/]+)")
_FIRST_LINE = re.compile(r"M[A-P][A-Za-z0-9+/]{6}")
#: Object identifiers of RSA, elliptic-curve and Ed25519 keys.
_KEY_IDS = (bytes.fromhex("2a864886f70d010101"), bytes.fromhex("2a8648ce3d0201"), bytes.fromhex("2b6570"))


def _der(data: bytes, at: int, end: int) -> Iterator[tuple[int, int, int]]:
    """(tag, start, end) of the values in data[at:end]; ValueError if lengths don't fit."""
    while at < end:
        if at + 2 > end:
            raise ValueError("cut off")
        tag, size, at = data[at], data[at + 1], at + 2
        if size >= 0x80:
            n = size & 0x7F
            if not 1 <= n <= 4 or at + n > end:
                raise ValueError("length of length")
            size, at = int.from_bytes(data[at:at + n], "big"), at + n
        if at + size > end:
            raise ValueError("too long")
        yield tag, at, at + size
        at += size


def is_der_key(data: bytes) -> bool:
    """Whether ``data`` is one DER sequence that holds a private key: a version and the eight
    numbers of an RSA key, an elliptic-curve key, or a version, an algorithm's identifier and
    key bytes. Public keys, which have no version, are no secrets."""
    try:
        (tag, start, end), = _der(data, 0, len(data))
        if tag != 0x30:
            return False
        parts = list(_der(data, start, end))
        tags = [t for t, _, _ in parts]
        if len(tags) >= 2 and set(tags) == {0x02} and parts[-1][2] - parts[-1][1] > 0:
            return len(tags) == 9 and max(b - a for _, a, b in parts) >= 32
        if tags[:2] == [0x02, 0x04]:
            return parts[0][2] - parts[0][1] == 1 and parts[1][2] - parts[1][1] in (28, 32, 48, 66)
        if tags[:3] == [0x02, 0x30, 0x04]:
            _, a, b = parts[1]
            return any(u == 0x06 and data[x:y] in _KEY_IDS for u, x, y in _der(data, a, b))
    except ValueError:
        pass
    return False


def _sequence_size(head: bytes) -> int:
    """Bytes of the DER sequence that begins with these six, 0 if its length is none."""
    n = head[1] & 0x7F if head[1] >= 0x80 else 0
    if n > 4 or head[1] == 0x80:
        return 0
    return 2 + n + (int.from_bytes(head[2:2 + n], "big") if n else head[1])


def encoded_keys(text: str) -> Iterator[tuple[int, int]]:
    """(start, end) of the keys in base64, on one line or several. The sequence's own length
    says where a key ends, so letters that follow don't matter."""
    for block in _BASE64.finditer(text):
        lines = [(m.start(1), m[1]) for m in _LINE.finditer(text, block.start(), block.end())]
        letters = "".join(line for _, line in lines)
        begins = [0, *accumulate(len(line) for _, line in lines)]
        done = 0
        for (at, line), begin in zip(lines, begins):
            if begin < done or not _FIRST_LINE.match(line):
                continue
            size = _sequence_size(base64.b64decode(letters[begin:begin + 8]))
            end = begin - (-4 * size // 3)
            if not size or end > len(letters):
                continue
            padding = "=" * (-(end - begin) % 4)
            if is_der_key(base64.b64decode(letters[begin:end] + padding)[:size]):
                last = bisect_left(begins, end) - 1
                stop = lines[last][0] + end - begins[last]
                yield at, stop + len(padding) * text.startswith(padding, stop)
                done = end


def _from_base64(text: str, altchars: bytes | None = None) -> bytes:
    text = "".join(text.split()).rstrip("=")
    return base64.b64decode(text + "=" * (-len(text) % 4), altchars, validate=True)


def is_signed_token(header: str, payload: str) -> bool:
    """Whether two base64url parts decode to a JSON header that names its algorithm and to
    a JSON payload."""
    try:
        head, body = (json.loads(_from_base64(x, b"-_")) for x in (header, payload))
        return isinstance(head, dict) and isinstance(head.get("alg"), str) and isinstance(body, dict)
    except (ValueError, RecursionError):
        return False


def find_secrets(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) in code points, ordered by start and then by KINDS."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 8]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)] if "AKIA" in text else []
    for m in _HEX.finditer(text):
        found.append((m.start(), 2, m.end()))
        if m[0].startswith("30") and len(m[0]) % 2 == 0 and is_der_key(bytes.fromhex(m[0])):
            found.append((m.start(), 4, m.end()))
    found += [(m.start(), 4, m.end()) for m in _UPPER_HEX.finditer(text)
              if not m[0].isdigit() and len(m[0]) % 2 == 0 and is_der_key(bytes.fromhex(m[0]))]
    if "eyJ" in text:
        found += [(m.start(), 3, m.end()) for m in _SIGNED.finditer(text) if is_signed_token(m[1], m[2])]
    found += [(a, 4, b) for a, b in encoded_keys(text)]
    return [(a, KINDS[k], b) for a, k, b in sorted(found)]


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, spans): an array of (kind, start, end) for each row of ``docs``, ends
    exclusive, in code points. Null and empty texts have no spans; other columns are
    ignored, and repeated rows are scanned each for itself."""
    kind = docs.schema[id_col].dataType.simpleString()

    def scan(rows: dict) -> dict:
        return {"doc_id": rows["doc_id"],
                "spans": [[{"kind": k, "start": a, "end": b} for a, k, b in find_secrets(t or "")]
                          for t in rows["text"]]}

    return map_rows(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")),
                    f"doc_id {kind}, spans array<struct<kind: string, start: long, end: long>>", scan)


def secrets_per_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of the credentials in every document, those found by pattern alone
    also as one hash."""
    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def of(*kinds):
        return F.filter("spans", lambda s: s.kind.isin(*kinds))

    patterns = KINDS[:3]
    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id", *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in patterns],
        F.sha2(listed(of(*patterns)), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
