"""Jobs over corpus tables against plain Python versions of what they return, and the stages of the pipeline."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from conftest import data_dir
from tickwise.llm import jobs, sanitisation
from tickwise.sources.tables import read_table

WORD = re.compile(r"[^ \t-\r]+")
CLASHING = {"size": "long", "source_size": "string", "target": "string", "taken": "string", "spans": "string"}


def table(spark, sf, name="documents"):
    return spark.read.parquet(f"{data_dir(sf)}/{name}.parquet").collect()


def held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 4 == 2


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_spans(text):
    found = [("email", m) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", m) for m in re.finditer(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", text) if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([ -]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        found += [("card", m)] if 12 <= len(digits) <= 19 and luhn(digits) else []
    found += [("phone", m) for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return sorted(((k, m.start(), m.end()) for k, m in found), key=lambda s: (s[1], sanitisation.KINDS.index(s[0])))


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_personal_data_of_every_document(spark, sf):
    want = Counter()
    for r in table(spark, sf):
        spans = plain_spans(r["text"] or "")
        kinds = Counter(k for k, _, _ in spans)
        written = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        want[r["doc_id"], *(kinds[k] for k in sanitisation.KINDS[:4]), hashlib.sha256(written.encode()).hexdigest()] += 1
    found = jobs.personal_data(spark, data_dir(sf)).collect()
    assert Counter(tuple(r)[:6] for r in found) == want and len({w[5] for w in want}) > 2
    assert all(r["spans"].count(":") >= 2 * sum(tuple(r)[1:5]) for r in found)


def test_only_whole_words_surround_personal_data(spark):
    # Invented people and numbers. The longer name is cut after 60 characters; its rest is another name.
    gap = "x" * 48 + " to "
    said = [f"Cassandra {gap}{k}+1 (555) 010-9999 again {k}" for k in range(6)] + ["Sandra came home"] + [f"Day {k} went by" for k in range(60)]
    found = sanitisation.personal_spans(spark.createDataFrame([(t,) for t in said], "text string"))
    assert found.where("text LIKE 'Sandra%' AND size(spans) > 0").isEmpty()
    for near in range(70):
        left, right = sanitisation.surrounding("one Cassandra 123 Cassandra two", 14, 17, near)
        assert set(WORD.findall(left + right)) <= {"one", "Cassandra", "two"}


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_source_targets_equal_sharing_by_hand(spark, sf):
    docs = table(spark, sf)
    size = defaultdict(int)
    for r in docs:
        size[r["source"]] += len(WORD.findall(r["text"] or ""))
    sources = sorted(size, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sources)}
    target, left, free = {}, Fraction(3, 2) * sum(size.values()), set(sources)
    while free:  # whoever would get more than twice its size gets just that, and the others share again
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if level * weight[s] > 2 * size[s]}
        for s in full or free:
            target[s] = 2 * size[s] if full else level * weight[s]
        left -= sum(target[s] for s in full)
        free = free - full if full else set()
    source = {r["doc_id"]: (r["source"], len(WORD.findall(r["text"] or ""))) for r in docs}
    found, taken = jobs.source_mix(spark, data_dir(sf)).collect(), defaultdict(int)
    assert Counter(r["doc_id"] for r in found) == Counter(r["doc_id"] for r in docs)
    repeated = {i for i, n in Counter(r["doc_id"] for r in docs).items() if n > 1}
    for r in found:
        assert 0 <= r["taken"] <= 2 * r["size"]
        if r["doc_id"] not in repeated:
            of, words = source[r["doc_id"]]
            taken[of] += r["taken"]
            assert (r["size"], r["source_size"], r["target"]) == (words, size[of], pytest.approx(float(target[of])))
    if not repeated:
        assert all(abs(taken[s] - target[s]) <= max(0.05 * target[s], 200) for s in sources)


def test_held_out_quality_and_language(spark):
    root = data_dir("sf0.01")
    docs = {r["doc_id"]: r for r in table(spark, "sf0.01")}
    quality = {r["doc_id"]: r["quality"] for r in table(spark, "sf0.01", "labels")}
    scores, languages = jobs.quality_scores(spark, root).collect(), jobs.language_predictions(spark, root).collect()
    for found in (scores, languages):
        assert {r["doc_id"] for r in found} == docs.keys() and len(found) == len(docs)
        assert all(r["held_out"] == held_out(r["doc_id"]) and 0 <= r["score"] <= 1 for r in found)
    assert all(r["predicted"] == (r["score"] >= 0.7) for r in scores)
    judged = [r["predicted"] == quality[r["doc_id"]] for r in scores if r["held_out"] and quality.get(r["doc_id"]) is not None]
    named = [r["lang_pred"] == docs[r["doc_id"]]["lang"] for r in languages
             if r["held_out"] and docs[r["doc_id"]]["lang"] and any(c.isalpha() for c in docs[r["doc_id"]]["text"] or "")]
    assert len(judged) > 50 and sum(judged) >= 0.95 * len(judged)
    assert len(named) > 50 and sum(named) >= 0.95 * len(named)


def test_every_stage_of_the_pipeline(spark, tmp_path):
    root = str(tmp_path)
    for name in ("documents", "labels", "benchmark"):
        read = spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet")
        if name == "documents":  # further columns with the names that stages use for their own
            read = read.withColumns({c: F.col("doc_id").cast(t) for c, t in CLASHING.items()})
        read.write.parquet(f"{root}/{name}.parquet")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    quality = {r["doc_id"]: r["quality"] for r in read_table(spark, root, "labels").collect()}
    rows = {}
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
        before = {r["doc_id"]: r for r in docs.collect()}
        stage(spark, docs, root).write.parquet(f"{root}/after_{k}")
        after = spark.read.parquet(f"{root}/after_{k}")
        rows = {r["doc_id"]: r for r in after.collect()}
        assert rows and rows.keys() <= before.keys() and after.count() == len(rows)
        if stage is not corpus_pipeline.mixed:
            assert after.columns == docs.columns
            assert all(rows[i][c] == before[i][c] for i in rows for c in [*CLASHING, "source", "lang"])
        if stage is corpus_pipeline.good_quality:
            known = [i for i in before if quality.get(i) is not None]
            assert sum((i in rows) == (quality[i] == 1) for i in known) >= 0.95 * len(known)
        elif stage is corpus_pipeline.sanitised:
            assert rows.keys() == before.keys() and any(rows[i]["text"] != before[i]["text"] for i in rows)
            assert not any(plain_spans(r["text"] or "") for r in rows.values())
        elif stage is corpus_pipeline.mixed:
            assert all(r["size"] == len(WORD.findall(r["text"])) and 0 < r["taken"] <= 2 * r["size"] for r in rows.values())
        docs = after
    assert {(r["doc_id"], r["taken"]) for r in corpus_pipeline.run(spark, root).collect()} == {(i, r["taken"]) for i, r in rows.items()}


def test_contaminated_documents_leave_the_pipeline(spark, tmp_path):
    passage = " ".join(f"item{i}" for i in range(20))
    spark.createDataFrame([("q", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = " ".join(f"word{i}" for i in range(400))
    docs = spark.createDataFrame([(1, f"see {passage} there"), (2, clean), (3, f"{clean} {passage}"), (4, None), (None, passage)],
                                 "doc_id long, text string")
    # A twentieth of the words is the limit; the third document has 20 of 420.
    kept = corpus_pipeline.decontaminated(spark, docs, str(tmp_path))
    assert {r["doc_id"] for r in kept.collect()} == {2, 3, 4}
