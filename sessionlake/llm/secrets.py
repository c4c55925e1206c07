"""Find credentials in texts: known shapes, and values in credential context that are hard to guess."""

from __future__ import annotations

import re
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlake.llm import guess_cost
from sessionlake.sources.tables import read_table

for _module in (guess_cost, sys.modules[__name__]):
    cloudpickle.register_pickle_by_value(_module)

#: Decimal logarithm of the guesses from which a value in a wider context counts as a secret.
HARD_TO_GUESS = 10.0

_ASSIGN = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
                     re.ASCII | re.IGNORECASE)
_ACCESS = re.compile("AKIA[A-Z0-9]+")
_HEX = re.compile("[0-9a-f]{32,}")
#: Names that announce a credential, also at the end of a longer identifier, and a password inside an address.
#: A comma, semicolon or ampersand ends a bare value only before a space or another ``name=``.
_CONTEXT = re.compile(
    r"(?=[abcpst:])(?:(?:passw(?:or)?d|passphrase|(?<!by)(?<!com)(?<!sur)(?<!tres)pass|pwd|secret|token|credentials?|auth|bearer"
    r"|(?:api|private|access|client|secret)[_-]?key)(?:[_-]?(?:key|base|[0-9]))*+[\"']?\x20*[:=]\x20*|\bbearer\x20)"
    r"(?:\"([^\"\n]{8,})\"|'([^'\n]{8,})'"
    r"|[\"']?((?:[^\s\"',;&]|[\"'](?=\w)|[,;&](?!\s|\Z|[\w.\x20-]{1,40}[=:])){8,}))"
    r"|://[^\s:/@]{1,64}:([^\s\"'@,;]{8,})", re.ASCII | re.IGNORECASE)
KINDS = ("assign", "access", "hex", "guess")


def secret_spans(text: str) -> list[tuple[str, int, int, float]]:
    """Kind, start, end and guess cost of each secret, by start, then kind.

    ``assign``, ``access`` and ``hex`` are known by their shape alone.  ``guess``
    is the value after a credential name, if it costs enough guesses and is not
    wholly part of an ``assign``.
    The cost of ``assign`` is that of its value, to tell placeholders from secrets.
    """
    cost = guess_cost.guesses
    found, known = [], {}
    if ":" in text or "=" in text:
        for m in _ASSIGN.finditer(text):
            if len(m[2]) >= 8:
                found.append((0, m.start(), m.end(), cost(m[2])))
                known[m.start(2)] = m.end()
    found += [(1, m.start(), m.end(), cost(m[0])) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(2, m.start(), m.end(), cost(m[0])) for m in _HEX.finditer(text)]
    if ":" in text or "=" in text or "earer" in text:
        found += [(3, *m.span(m.lastindex), c) for m in _CONTEXT.finditer(text)
                  if known.get(m.start(m.lastindex), 0) < m.end() - (m.lastindex < 3)
                  and (c := cost(m[m.lastindex])) >= HARD_TO_GUESS]
    return [(KINDS[k], start, end, c) for k, start, end, c in sorted(found, key=lambda s: (s[1], s[0], s[2]))]


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``spans`` of every row; a null or empty text has an empty list.

    A span has ``kind``, ``start`` and ``end`` (code points, end exclusive) and
    ``cost``, the decimal logarithm of the guesses for the value.
    """
    chosen = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("cost", pa.float64())]))
    names = ("kind", "start", "end", "cost")
    scan = secret_spans

    def run(batches):
        for batch in batches:
            for begin in range(0, batch.num_rows, 500):
                part = batch.slice(begin, 500)
                rows = [[dict(zip(names, s)) for s in scan(t)] if t else [] for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(rows, span)], ["doc_id", "spans"])

    kind = chosen.schema["doc_id"].dataType.simpleString()
    return chosen.mapInArrow(run, f"doc_id {kind}, spans array<struct<kind:string,start:bigint,end:bigint,cost:double>>")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _of(kind: str):
    return lambda span: span["kind"] == kind


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in ``documents``: counts of the known shapes, a digest of their places, and all spans."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id", *[F.size(F.filter("spans", _of(k))).cast("long").alias(f"n_{k}") for k in KINDS[:3]],
        F.sha2(_listed(F.filter("spans", lambda s: s["kind"] != "guess")), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"))
