"""Near-duplicate documents: SimHash fingerprints linked by multi-index hashing.

Fingerprints are cut into three segments.  If two fingerprints differ in at
most four bits, then they differ in at most one bit of the first or of the
second segment, or not at all in the third.  So each fingerprint looks up the
segment values at most one bit from its own in an index of all fingerprints,
and the full distance decides.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlake.llm import simhash, text
from sessionlake.llm.components import components
from sessionlake.runtime import cut_lineage, scratch
from sessionlake.sources.tables import read_table

#: First bit and length of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Index entries of one segment value above which links are found through shared neighbours.
CROWDED = 4096

for _module in (text, simhash):
    cloudpickle.register_pickle_by_value(_module)


def fingerprint_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          shingle_words: int = 4) -> DataFrame:
    """``doc_id`` and 64-bit ``fingerprint`` (as a signed long) of every whole text; null texts count as empty."""
    passes, fingerprints = text.text_passes, simhash.fingerprints

    def run(batches):
        for batch, texts in passes(batches):
            prints = fingerprints(texts, shingle_words)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    chosen = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    kind = chosen.schema["doc_id"].dataType.simpleString()
    return chosen.mapInArrow(run, f"doc_id {kind}, fingerprint bigint")


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _balls(max_bits: int) -> list[list[int]]:
    """Per segment, the masks that turn a fingerprint into the ones to look up."""
    allowed, left = [], max_bits
    for k in range(len(SEGMENTS)):
        allowed.append(left // (len(SEGMENTS) - k))
        left -= allowed[-1] + 1
    return [[_signed(sum(1 << b for b in bits)) for r in range(radius + 1)
             for bits in combinations(range(lo, lo + n), r)]
            for (lo, n), radius in zip(SEGMENTS, allowed)]


def _segment(column, k: int):
    lo, n = SEGMENTS[k]
    return F.shiftrightunsigned(column, lo).bitwiseAND((1 << n) - 1)


def _longs(values: list[int]):
    return F.expr("array(" + ",".join(f"{v}L" if v != -(1 << 63) else "shiftleft(1L, 63)" for v in values) + ")")


def link_fingerprints(prints: DataFrame, max_bits: int = 4, crowded: int = CROWDED) -> DataFrame:
    """Links between distinct fingerprints that differ in ``max_bits`` or fewer bits.

    ``prints`` has distinct ``fingerprint`` values with a ``node`` each.  Returns
    pairs of nodes whose components equal those of all such pairs.  Where more
    than ``crowded`` fingerprints share a segment value, its pairs aren't
    listed: each fingerprint there, or looking there, is written once for every
    value up to half of ``max_bits`` away, and those that meet in a value are
    linked to the smallest of them.  Two fingerprints meet exactly if they are
    near enough, and few can meet in one value, so the work stays linear.
    """
    if not 0 <= max_bits <= 5 or max_bits % 2:
        raise ValueError("max_bits must be 0, 2 or 4")
    fp = F.col("fingerprint")
    index = prints.select("node", "fingerprint", F.explode(F.array(*[
        F.struct(F.lit(k).alias("segment"), _segment(fp, k).alias("value")) for k in range(len(SEGMENTS))
    ])).alias("key")).select("node", "fingerprint", "key.*")
    probes = None
    for k, masks in enumerate(_balls(max_bits)):
        part = prints.select(F.col("node").alias("other"), F.col("fingerprint").alias("near"),
                             F.explode(_longs(masks)).alias("mask")) \
            .select("other", "near", F.lit(k).alias("segment"),
                    _segment(F.col("near").bitwiseXOR(F.col("mask")), k).alias("value"))
        probes = part if probes is None else probes.unionByName(part)
    key = ["segment", "value"]
    full = cut_lineage(index.groupBy(*key).count().where(F.col("count") > crowded).select(*key), "crowded")
    near = F.bit_count(fp.bitwiseXOR(F.col("near"))) <= max_bits
    if full.isEmpty():
        return index.join(probes, key).where(near & (fp < F.col("near"))).select("node", "other").distinct()
    pairs = index.join(full, key, "left_anti").join(probes, key).where(near & (fp < F.col("near")))
    inside = index.join(full, key, "left_semi").select("node", "fingerprint") \
        .union(probes.join(full, key, "left_semi").select("other", "near")).distinct()
    ball = [_signed(sum(1 << b for b in bits)) for r in range(max_bits // 2 + 1) for bits in combinations(range(64), r)]
    points = inside.select("node", F.explode(_longs(ball)).alias("mask"), "fingerprint") \
        .select("node", fp.bitwiseXOR(F.col("mask")).alias("point"))
    met = points.groupBy("point").agg(F.min("node").alias("other"), F.count("*").alias("n")).where("n > 1")
    shared = points.join(met, "point").where("node <> other").select("node", "other")
    return pairs.select("node", "other").union(shared).distinct()


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = 4, max_bits: int = 4, crowded: int = CROWDED) -> DataFrame:
    """Give every document the smallest id of the near-duplicate group that it belongs to.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (long) and
    ``component_id``.  Groups are closed under links, and a document without a
    near copy is its own group.  Null and empty texts have fingerprint zero and
    link like any other; rows with a null id join a group only through their
    text, and have a null group if no other row has their fingerprint.
    """
    with scratch(docs.sparkSession):
        prints = cut_lineage(fingerprint_documents(docs, id_column, text_column, shingle_words), "fingerprints")
        nodes = cut_lineage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "fingerprint-nodes")
        labels = components(link_fingerprints(nodes.where("node IS NOT NULL"), max_bits, crowded))
        groups = nodes.join(labels, "node", "left") \
            .select("fingerprint", F.coalesce("component", "node").alias("component_id"))
        found = prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")
        return cut_lineage(found, "near-duplicates", keep=True)


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of ``documents``: four-word shingles, four bits or fewer apart."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=4, max_bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
