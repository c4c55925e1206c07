"""Corpus operators against brute force and exact round trips, on small rows with odd cases among them."""

import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from sessionlake.llm import language, mixing, neighbours, personal_data, secrets, token_files
from sessionlake.llm.block_labels import train_block_labels
from sessionlake.llm.decontaminate import find_leaks
from sessionlake.llm.main_text import extract_main_text
from sessionlake.llm.near_duplicates import near_duplicates
from sessionlake.llm.page_samples import labelled_pages
from tests.conftest import data_root

WORD = r"[^\x20\x09-\x0D]+"
# personal data and credentials below are made up for the tests
ODD = [
    None, "", " \t\n", "one", "one", "Ünïcode 😀 text one two three", "x" * 50_000, "1 2" * 3000,
    "a@b.com_x@y.com and 10.0.0.1 or 300.1.1.1, card 4111 1111 1111 1111, call +1 (212) 555-0100",
    "IBAN GB82 WEST 1234 5698 7654 32", 'api_key = "abcd1234efgh" TOKEN:short secret=aaaaaaaaaa',
    "AKIA" + "Z9" * 8 + " " + "0123456789abcdef" * 3 + " pwd=xK9$mQ2vLp7!",
]


def _docs(spark, texts):
    rows = [(i, t, "s" if i % 3 else None, i, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size long, spans string")


@pytest.fixture(scope="module")
def prose():
    rng = random.Random(4)
    vocabulary = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 7))) for _ in range(300)]
    return [" ".join(rng.choices(vocabulary, k=rng.randint(5, 90))) for _ in range(120)]


def test_near_duplicates_equal_brute_force(spark, prose):
    texts = ODD + prose + [p + " End" for p in prose[:20]] + prose[:5]

    def fingerprint(text):
        words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        new = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 4) for p in prints]
        if new == group:
            break
        group = new
    for crowded in (2, 4096):  # both ways of finding links
        got = {r.doc_id: r for r in near_duplicates(_docs(spark, texts), crowded=crowded).collect()}
        assert [got[i].fingerprint % 2**64 for i in range(len(texts))] == prints
        assert [got[i].component_id for i in range(len(texts))] == group
    assert near_duplicates(_docs(spark, texts).limit(0)).count() == 0


def test_token_files_round_trip(spark, prose, tmp_path):
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
    if not os.path.exists(path):
        pytest.skip("TOKENIZER_DIR holds no tokenizer")
    texts = ODD + prose
    files = token_files.write_token_files(_docs(spark, texts), str(tmp_path), path, 2, sequence_length=16, batch_rows=3)
    got = sorted(token_files.read_token_files(files, str(tmp_path)).collect())
    tokenizer, start, expected, stream = Tokenizer.from_file(path), 0, [], []
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        expected.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
        stream += ids
    assert [tuple(r) for r in got] == expected
    read = []
    for name in [r.file for r in files.orderBy("part").collect()]:
        table = token_files.open_sequences(f"{tmp_path}/{name}")
        for ids, mask in zip(table["ids"].to_pylist(), table["mask"].to_pylist()):
            assert len(ids) == len(mask) == 16
            read += [i for i, real in zip(ids, mask) if real]
    assert read == stream


def test_token_files_are_read_by_several_tasks(spark, prose, tmp_path):
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
    if not os.path.exists(path):
        pytest.skip("TOKENIZER_DIR holds no tokenizer")
    merged = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merged, "false")
    files = token_files.write_token_files(_docs(spark, ["a few words"] * 40), str(tmp_path), path, 2)
    spark.conf.unset(merged)
    read = token_files.read_token_files(files, str(tmp_path))
    assert read.count() == 40
    assert read.select(F.spark_partition_id()).distinct().count() > files.count() // 2 > 1


def test_mix_meets_targets(spark, prose):
    mixed = mixing.mix_sources(_docs(spark, ODD + prose * 3)).collect()
    again = mixing.mix_sources(_docs(spark, ODD + prose * 3)).collect()
    assert sorted(mixed, key=str) == sorted(again, key=str)
    for source in ("s", None):
        rows = [r for r in mixed if r.source == source]
        taken = sum(r.size for r in rows if r.position is not None)
        assert abs(taken - rows[0].target) <= max(r.size for r in rows) / 2 + 1
        assert all(0 <= r.position <= 1 for r in rows if r.position is not None)
    assert mixing.mix_sources(_docs(spark, ODD).limit(0)).count() == 0


def test_personal_data_equals_the_plain_patterns(spark):
    def luhn(digits):
        return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0

    def digits(m):
        return re.sub("[^0-9]", "", m)

    kinds = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)]
    found = personal_data.find_personal_data(_docs(spark, ODD))
    assert found.columns == ["doc_id", "text", "source", "size", "spans"]
    for row in found.collect():
        plain = [(s.kind, s.start, s.end) for s in row.spans if s.kind in dict((k[0], 0) for k in kinds)]
        assert plain == [(k, m.start(), m.end()) for k, p, ok in kinds for m in re.finditer(p, row.text or "") if ok(m[0])]
    assert any(s.kind == "iban" for r in found.collect() for s in r.spans)


def test_secrets(spark):
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in secrets.find_secrets(_docs(spark, ODD)).collect()}
    assert got[10] == [("assign", 0, 23), ("assign", 37, 54)]
    assert [k for k, _, _ in got[11]] == ["access", "hex", "guess"]
    assert all(not got[i] for i in range(10))


def test_edited_benchmark_copies_are_found(spark, prose):
    items = [p for p in prose if 20 <= len(p.split()) <= 60][:12]
    rng, texts = random.Random(1), list(ODD)
    for item in items:
        words = item.split()
        for place in rng.sample(range(len(words)), len(words) // 5):
            words[place] = "changed"
        texts.append("Before it. " + " ".join(words).upper() + " after, it")
    benchmark = spark.createDataFrame([*enumerate(items), (98, None), (99, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_leaks(_docs(spark, texts), benchmark).collect()}
    assert found == {(len(ODD) + i, i) for i in range(len(items))}
    assert find_leaks(_docs(spark, texts), benchmark.limit(0)).count() == 0


def test_neighbours_recall(spark):
    data = np.random.default_rng(0).standard_normal((900, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0")).collect()
    hits = 0
    for q in range(0, 900, 20):
        mine = sorted((r for r in got if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in mine] == list(range(1, 21))
        scores = data @ data[q]
        scores[q] = -np.inf
        hits += len({r.vec_id for r in mine} & set(np.argsort(-scores)[:20].tolist()))
        assert all(r.score == pytest.approx(scores[r.vec_id]) for r in mine)
    assert hits >= 0.9 * len(got)


def test_languages_on_held_out_documents(spark):
    docs = spark.read.parquet(os.path.join(data_root(), "sf0.01", "documents.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.train_languages(docs.where(~held_out))
    right = language.identify_languages(docs.where(held_out), model).join(docs, "doc_id").where("lang IS NOT NULL")
    assert right.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    odd = {r.doc_id: r for r in language.identify_languages(_docs(spark, ODD), model).collect()}
    assert [odd[i].lang_pred for i in range(3)] == ["und"] * 3 and all(0 <= r.score <= 1 for r in odd.values())


def test_main_text(spark):
    pages = [
        (1, "u", "<nav><a href='/'>Home</a></nav><article><h1>A &amp; B</h1><p>One\n two.<p>Three<br>four, five.</article>"
                 "<div class='comments'><p>Nice post.</p></div><footer>&copy; x</footer>"),
        (2, None, None), (3, "u", ""), (4, "u", "<script>var a = '<p>no</p>'")]
    got = extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string"),
                            train_block_labels(labelled_pages()))
    assert {r.page_id: r.text for r in got.collect()} == {1: "A & B\n\nOne two.\n\nThree four, five.", 2: "", 3: "", 4: ""}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory, prose):
    """Made-up documents of two languages, a third of them without a language, an id or a source."""
    folder = str(tmp_path_factory.mktemp("tables"))
    french = ["le chat noir dort sous la vieille maison " + p[:20] for p in prose[:40]]
    texts = [*prose, *french, None, "", "1 2 3"]
    rows = [(i if i != 7 else None, t, None if i % 3 == 0 else "fr" if t in french else "xx", "ab"[i % 2])
            for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, prose[3])], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_language_stage_names_languages(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    kept = corpus_pipeline.keep_known_languages(spark, docs, tables)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 3
    assert kept.where("lang IS NULL").count() == 0 and kept.where("doc_id IS NULL").count() == 1
    assert {r.lang for r in kept.where("text LIKE 'le chat%'").collect()} == {"fr"}
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.keep_known_languages(spark, unlabelled, tables).count() == docs.count() - 3


def test_token_files_follow_the_order_of_the_mix(spark, tables, tmp_path):
    if not os.path.exists(os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")):
        pytest.skip("TOKENIZER_DIR holds no tokenizer")
    docs = spark.read.parquet(f"{tables}/documents.parquet").where("text IS NOT NULL")
    corpus_pipeline.mix_to_weights(spark, docs, tables).write.parquet(f"{tmp_path}/mixed")
    mixed = mixing.mix_sources(docs).where("position IS NOT NULL").orderBy("position", "doc_id").collect()
    written = corpus_pipeline.write_tokens(spark, spark.read.parquet(f"{tmp_path}/mixed"), tables).orderBy("start").collect()
    assert [r.doc_id for r in written] == [r.doc_id for r in mixed] and None in {r.doc_id for r in written}


def test_pipeline_stages_keep_clean_documents(spark):
    tables = os.path.join(data_root(), "odd")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, tables)
        assert after.columns == docs.columns
        docs = after
    assert 0.5 * 1000 < docs.select("doc_id").distinct().count() < 1000
