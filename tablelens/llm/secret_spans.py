"""Credentials in text: known formats, and strings that a primed compressor finds new.

Each string near a word like "password" is reported when Zstandard, primed
with common identifiers and given the text around it, still needs many bytes
for it. Names, paths and repeated placeholders compress well; keys do not.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds of fixed format in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex")
ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX_STRING = re.compile(r"[0-9a-f]{16,}")
#: The shortest value that an assignment must give.
LEAST_ASSIGNED = 12

#: Words that announce a credential.
SENSITIVE = re.compile(r"passw(?:or)?d|passphrase|pwd|secret|token|credential|bearer|authorization|private[_ -]?key|access[_ -]?key|api[_-]?key", re.I | re.A)
#: What may be a key: an unbroken string, with the padding of base 64.
STRING = re.compile(r"[A-Za-z0-9+/_-]{10,}={0,2}")
LEAST_STRING = 12
#: Characters between a string and a sensitive word, on either side and across lines, up to which it is measured.
NEAR = 128
#: One of these stands in each text that the two patterns for words match.
ASSIGNED_PARTS = ("passw", "secret", "token", "api")
SENSITIVE_PARTS = (*ASSIGNED_PARTS, "passphrase", "pwd", "credential", "bearer", "authorization", "key")

#: Identifiers and snippets that are ordinary near a credential's name.
IDENTIFIERS = b"""import os from environ get getenv config settings application properties username password passwd
secret secret_key token access_token refresh_token api_key apikey client_id client_secret authorization bearer
credentials private_key public_key certificate localhost database connection string production development example
changeme placeholder your_api_key_here your-token-here your_secret_key xxxxxxxxxxxxxxxx 0123456789 1234567890
abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ aws_access_key_id aws_secret_access_key return self function
const let var public static final String null None true false undefined process.env request response headers"""
#: Characters around a candidate that prime the compressor.
SURROUNDING = 256
#: Compressed bytes for each character from which a string counts as new; random base-64 text takes 0.75.
NOVEL = 0.6

_compressor = zstandard.ZstdCompressor(
    level=3,
    dict_data=zstandard.ZstdCompressionDict(IDENTIFIERS, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
    write_content_size=False,
    write_checksum=False,
)


def novelty(candidate: str, before: str, after: str) -> float:
    """The bytes that ``candidate`` adds to its compressed surroundings, for each of its bytes."""
    around = (before + "\n" + after + "\n").encode(errors="replace")
    own = candidate.encode(errors="replace")
    return (len(_compressor.compress(around + own)) - len(_compressor.compress(around))) / max(1, len(own))


def novel_spans(text: str, fixed: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """New strings near sensitive words, and near other new strings, as a long key goes on over many lines."""
    near = [m.span() for m in SENSITIVE.finditer(text)]
    strings = [m.span() for m in STRING.finditer(text) if len(m[0]) >= LEAST_STRING] if near else []
    ends, measured, novel = [end for _, end in strings], set(), []
    taken = bytearray(len(text))
    for start, end, _ in fixed:
        taken[start:end] = b"\1" * (end - start)
    while near:
        first, last = near.pop()
        for i in range(bisect_left(ends, first - NEAR), bisect_right(strings, (last + NEAR, len(text)))):
            if i in measured:
                continue
            measured.add(i)
            start, end = strings[i]
            if 1 not in taken[start:end] and novelty(text[start:end], text[max(0, start - SURROUNDING) : start], text[end : end + SURROUNDING]) >= NOVEL:
                novel.append((start, end, "novel"))
                near.append((start, end))
    return sorted(novel)


def secret_spans(text: str) -> tuple[list[tuple[int, int, str]], list[tuple[int, int, str]]]:
    """(spans of fixed format, novel spans), each (start, end, kind) in code points, the end exclusive."""
    lower = text.lower()
    fixed = [(*m.span(), "assign") for m in ASSIGNED.finditer(text) if len(m[2]) >= LEAST_ASSIGNED] if any(p in lower for p in ASSIGNED_PARTS) else []
    fixed += [(*m.span(), "access") for m in ACCESS_KEY.finditer(text)] if "AKIA" in text else []
    fixed += [(*m.span(), "hex") for m in HEX_STRING.finditer(text)]
    novel = novel_spans(text, fixed) if any(p in lower for p in SENSITIVE_PARTS) else []
    return fixed, novel


def joined(spans: list[tuple[int, int, str]]) -> str:
    order = (*KINDS, "novel")
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in sorted(spans, key=lambda s: (s[0], order.index(s[2]), s[1])))


def find_secrets(docs: DataFrame) -> DataFrame:
    """The credentials in each text of ``docs`` (doc_id, text), read whole.

    One row for each row of ``docs``; null and empty texts have no spans. Other
    columns are ignored. Spans of different kinds may overlap.

    Returns doc_id, n_assign, n_access, n_hex, n_novel, base_sha256 (of the
    joined spans of fixed format) and spans (all, as kind:start:end).
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                fixed, novel = secret_spans(text.as_py() or "")
                kinds = [s[2] for s in fixed]
                rows.append((*(kinds.count(k) for k in KINDS), len(novel), hashlib.sha256(joined(fixed).encode()).hexdigest(), joined(fixed + novel)))
            counts = [pa.array([r[i] for r in rows], pa.int64()) for i in range(4)]
            strings = [pa.array([r[i] for r in rows], pa.string()) for i in (4, 5)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *counts, *strings], ["doc_id", "n_assign", "n_access", "n_hex", "n_novel", "base_sha256", "spans"])

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        scan, f"doc_id {kind}, n_assign long, n_access long, n_hex long, n_novel long, base_sha256 string, spans string"
    )
