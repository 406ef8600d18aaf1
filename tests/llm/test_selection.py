"""Sampling towards a target, filter interactions and source mixing against plain versions."""

import math
import re
from collections import Counter
from hashlib import sha256
from itertools import accumulate, permutations
from zlib import crc32

import pytest

from trayline.llm import filter_audit, importance_sampling, jobs, mixing

DOCUMENTS = "doc_id long, text string, source string, n_words int, id string, n int"
LONG = "Many words stand in this text and each one differs " + " ".join(f"w{i}é" for i in range(60))


def made_up_rows():
    """Invented documents: copies, odd white space, no words, no text, no source, clashing columns."""
    texts = [LONG, LONG, LONG + " $", "same " * 70, LONG.upper(), "", None, "\n\t ", "Naïve café & co", LONG + "　x\x1fy",
             "a-b a_b A1 a1", " ".join(f"t{i}" for i in range(49)), "x" * 70_000]
    rows = [(100 - i, text, (None, "b", "a", "")[i % 4], 1, "x", 2) for i, text in enumerate(texts)]
    return rows + [(i, " ".join(f"t{i * j % 97}" for j in range(i)), "c" if i % 3 else "a", 0, None, 0) for i in range(1, 60)]


@pytest.fixture()
def tables(spark, tmp_path):
    """A folder of small tables, the documents in four files."""
    path = str(tmp_path / "tables")
    spark.createDataFrame(made_up_rows(), DOCUMENTS).repartition(4).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, "t1 t2 t3 t1"), (2, None), (3, LONG), (3, LONG)], "item_id long, text string").write.parquet(
        f"{path}/benchmark.parquet")
    spark.createDataFrame([(i, i % 2, i % 5 // 4) for i in range(0, 101, 2)] + [(99, 1, None), (98, None, 1)],
                          "doc_id long, quality int, toxic int").dropDuplicates(["doc_id"]).write.parquet(f"{path}/labels.parquet")
    return path


def plain_sample(rows, target, percent, min_words):
    def words(text):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered)

    def buckets(text):
        return [crc32(w.encode()) % 10_000 for w in words(text)]

    corpus = Counter(b for r in rows for b in buckets(r[1]))
    wanted = Counter(b for t in target for b in buckets(t))
    size, of_target = corpus.total(), wanted.total()
    found = []
    for doc_id, text, *_ in rows:
        own = buckets(text)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * (size + 10_000) / ((corpus[b] + 1) * (of_target + 10_000)))) for b in own]
        h = int(sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gains) // len(own) if own else 0
        found.append((doc_id, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    eligible = sorted((f for f in found if f[1] >= min_words), key=lambda f: (-f[3], f[0]))
    ranks = {f[0]: i for i, f in enumerate(eligible[:percent * len(eligible) // 100], 1)}
    return sorted((*f, ranks.get(f[0])) for f in found)


def test_sample_equals_a_plain_version(spark, tables):
    got = jobs.benchmark_like_sample(spark, tables)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    want = plain_sample(made_up_rows(), ["t1 t2 t3 t1", None, LONG, LONG], 10, 20)
    assert sorted(map(tuple, got.collect())) == want
    drawn = importance_sampling.drawn_documents(spark.read.parquet(f"{tables}/documents.parquet"), got)
    assert sorted(r.doc_id for r in drawn.collect()) == sorted(w[0] for w in want if w[4])


def test_crcs_of_word_runs():
    texts = [b"One two-three  FOUR", b"", b"...", "é one".encode(), b"x" * 5000 + b" y"]
    counts, crcs, owners = importance_sampling.feature_crcs(texts, 3)
    split = [t.translate(importance_sampling.WORD_BYTES).split() for t in texts]
    assert counts.tolist() == [4, 0, 0, 2, 2]
    for more in range(3):
        want = [(i, crc32(b" ".join(w[at:at + more + 1]))) for i, w in enumerate(split) for at in range(len(w) - more)]
        assert list(zip(owners[more].tolist(), crcs[more].tolist())) == want


def test_sample_without_rows(spark):
    documents = spark.createDataFrame([], DOCUMENTS)
    assert importance_sampling.importance_sample(documents, documents).collect() == []
    one = spark.createDataFrame([(1, "one two", "a", 1, "x", 2)], DOCUMENTS)
    (row,) = importance_sampling.importance_sample(one, documents, percent=100, min_words=1, max_words=2).collect()
    assert (row.n_features, row["rank"]) == (3, 1)


def plain_audit(rows, labels):
    first = {}
    for doc_id, text, *_ in rows:
        first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    failing = []
    for doc_id, text, source, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search("[#$%&*|]", text)),
                 "E": first[text] < doc_id}
        failing.append((source or "", {f for f in fails if fails[f]}, *labels.get(doc_id, (0, 0))))
    result, shapley = {}, Counter()
    for order in map("".join, permutations("ABCDE")):
        for step, own in enumerate(order, 1):
            before = set(order[:step - 1])
            for part in {f[0] for f in failing}:
                left = [f for f in failing if f[0] == part and not f[1] & before]
                removed = [f for f in left if own in f[1]]
                fail = [f for f in failing if f[0] == part and own in f[1]]
                result[part, order, step] = (len(left) - len(removed), len(removed), len(fail) - len(removed),
                                             sum(f[1] == {own} for f in fail), sum(f[2] == 1 for f in removed),
                                             sum(f[3] == 1 for f in removed))
                shapley[part, own] += len(removed)
    return sorted((*k, *v, shapley[k[0], k[1][k[2] - 1]]) for k, v in result.items())


def test_filter_effects_equal_a_plain_version(spark, tables):
    labels = {r.doc_id: (r.quality, r.toxic) for r in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    got = jobs.filter_interactions(spark, tables)
    assert got.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost",
                           "toxic_lost", "shapley"]
    assert sorted(map(tuple, got.collect())) == plain_audit(made_up_rows(), labels)


def test_late_files_take_back_earlier_counts(spark, tmp_path):
    """Copies of one text come file by file with ever smaller ids, and some of them twice."""
    source, out = str(tmp_path / "documents"), str(tmp_path / "audit")
    labels = spark.createDataFrame([(5, 1, 0)], "doc_id long, quality int, toxic int")
    rows = []
    for ids in ([9, 8], [7, 12], [5], [6, 30]):
        new = [(i, LONG, "ab"[i % 2], 0, "", 0) for i in ids]
        rows += new
        spark.createDataFrame(new, DOCUMENTS).coalesce(1).write.mode("append").parquet(source)
        counts = filter_audit.count_failures(spark, source, labels, out)
        got = filter_audit.filter_effects(counts)
        assert sorted(map(tuple, got.collect())) == plain_audit(rows, {5: (1, 0)})


def test_audit_without_rows(spark, tmp_path):
    spark.createDataFrame([], DOCUMENTS).write.parquet(str(tmp_path / "documents"))
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(spark, str(tmp_path / "documents"), labels).collect() == []


def test_shares_are_dealt_again_where_a_source_is_full():
    sizes = {"a": 10, "b": 1000, "c": 1000, None: 0}
    targets = mixing.shared_out(sizes, {"a": 3, "b": 1, "c": 2, None: 3}, 1.5 * 2010, 2)
    assert targets == pytest.approx({"a": 20, "b": 2995 / 3, "c": 2 * 2995 / 3, None: 0})


def test_sources_reach_their_targets(spark, tables):
    rows = {r[0]: r for r in made_up_rows()}
    mix = jobs.source_mix(spark, tables)
    got = {r.doc_id: r for r in mix.collect()}
    assert set(got) == set(rows)
    sizes = {i: len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for i, r in rows.items()}
    for source in {r[2] for r in rows.values()}:
        members = [i for i in rows if rows[i][2] == source]
        total, target = sum(sizes[i] for i in members), got[members[0]].target
        assert {(got[i].source_size, got[i].target) for i in members} == {(total, target)}
        assert all(got[i].size == sizes[i] and 0 <= got[i].taken <= 2 * sizes[i] for i in members)
        assert abs(sum(got[i].taken for i in members) - target) <= max(sizes[i] for i in members)
    assert {i: tuple(r) for i, r in got.items()} == {r.doc_id: tuple(r) for r in jobs.source_mix(spark, tables).collect()}
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    copies = Counter(r.doc_id for r in mixing.mixed_documents(documents, mix).collect())
    assert copies == {i: r.copies for i, r in got.items() if r.copies}


def test_mix_without_rows(spark):
    assert mixing.mix_sources(spark.createDataFrame([], DOCUMENTS), {"a": 1}).collect() == []
    assert mixing.mix_sources(spark.createDataFrame([(1, None, "a", 0, "", 0)], DOCUMENTS), {"a": 1}).first().taken == 0
