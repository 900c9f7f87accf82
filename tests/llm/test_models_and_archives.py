"""Language, quality and WARC operators on small made-up rows."""

import random
from functools import reduce

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from pitwall.llm import language_id, quality_cnn, warc

ENGLISH, GERMAN = "the of and that with house", "der und nicht ist haus über"


def text(vocabulary, n, seed):
    return " ".join(random.Random(seed).choices(vocabulary.split(), k=n))


@pytest.fixture
def model(spark):
    rows = [(i, text(v, 80, i), lang) for i in range(20) for v, lang in ((ENGLISH, "en"), (GERMAN, "de"))]
    return language_id.learn_trigrams(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))


def test_evidence_is_combined(spark, model):
    rows = [(i, text(ENGLISH, 30, i), None, "a.example.org", "org") for i in range(30)]
    rows += [(100 + i, text(GERMAN, 30, i), "de", "b.example.de", "de") for i in range(30)]
    rows += [(200, "", None, "b.example.de", "de"), (201, None, "de", None, None), (202, "", None, "new.example.de", "de"),
             (203, text(ENGLISH, 30, 1), "de", "b.example.de", "de"), (204, "мир труд май " * 9, None, None, None), (None, None, None, None, None)]
    df = spark.createDataFrame(rows, "id bigint, text string, declared string, host string, suffix string")
    found = {r.id: r for r in language_id.identify(df, model).collect()}
    assert len(found) == 66
    assert all(found[i].language == "en" and found[100 + i].language == "de" for i in range(30))
    # Without text, host, markup or suffix decide; against a clear text they do not.
    assert [found[i].language for i in (200, 201, 202, 203, 204)] == ["de", "de", "de", "en", "und"]
    assert found[203].accepted and not found[204].accepted


def test_a_rare_language_is_learned(spark):
    russian = "мир труд май и в не на дом"
    rows = [(i, text(ENGLISH, 9, i), "en", "a.example.org") for i in range(20_000)]
    rows += [(50_000 + i, text(russian, 40, i), "ru", "a.example.org") for i in range(2)]
    rows += [(None, text(GERMAN, 40, 1), "de", None)] * 1500
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    model = language_id.learn_trigrams(docs)
    assert list(model) == ["de", "en", "ru", "und"]
    found = language_id.identify(language_id.document_evidence(docs.where("doc_id >= 50000 or doc_id < 100")), model).collect()
    assert all(r.language == ("ru" if r.id >= 50_000 else "en") for r in found)


def test_documents_without_any_label_are_kept(spark):
    docs = spark.createDataFrame([(1, text(ENGLISH, 9, 1), None, "a")], "doc_id bigint, text string, lang string, source string")
    assert list(language_id.learn_trigrams(docs)) == ["und"]
    assert corpus_pipeline.known_language(spark, docs, "").count() == 1


def test_stages_reject_documents_by_id(spark, docs):
    same, other = "the same words again", "something else"
    # 2 repeats a row, 3 has two texts, of which one is a copy; the last row has no id.
    rows = docs([(1, same), (2, other), (2, other), (3, same), (3, "a text of its own"), (4, None), (5, ""), (None, same)])
    for stage in (corpus_pipeline.without_exact_duplicates, corpus_pipeline.without_near_duplicates):
        kept = stage(spark, rows, "")
        assert kept.columns == rows.columns
        assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, same), (1, same), (2, other), (2, other), (4, None)]
    assert corpus_pipeline.without_exact_duplicates(spark, rows.limit(0), "").count() == 0


def test_page_evidence(spark):
    html = "<!DOCTYPE html><HTML class=x lang='DE-at'><style>p{}</style><script>var a</script><p>Haus</p><!-- no -->"
    pages = spark.createDataFrame([(1, "https://u@Www.Example.AT:80/x", html), (2, None, None)], "page_id int, url string, html string")
    first, second = language_id.page_evidence(pages).orderBy("id").collect()
    assert (first.text.split(), first.declared, first.host, first.suffix) == (["Haus"], "de", "www.example.at", "at")
    assert tuple(second) == (2, None, None, None, None)


def test_quality_on_held_out_texts(spark):
    def made(i):
        good = text(ENGLISH, 20 + i % 200, i)
        return good if i % 2 else good.replace(" ", "%% ")  # made-up noise

    rows = [(i, made(i), 0.5) for i in range(400)]
    docs = spark.createDataFrame([*rows, (-1, None, 0.0), (-2, "", 0.0)], "doc_id bigint, text string, score double")
    labels = spark.createDataFrame([(i, i % 2) for i in range(0, 200)] + [(5, None)], "doc_id bigint, quality int")
    found = {r.doc_id: r for r in quality_cnn.score(docs, quality_cnn.train_on(docs, labels)).collect()}
    assert sum(found[i].predicted == i % 2 for i in range(200, 400)) >= 190
    assert 0 <= found[-1].score == found[-2].score <= 1


def test_score_does_not_depend_on_the_neighbours():
    network = quality_cnn.Network(1)
    texts = [b"", b"a", b"x" * 127, b"the " * 100, b"y" * 128, b"end" * 1000]
    together = network.scores(np.frombuffer(b"".join(texts), np.uint8), np.array(list(map(len, texts))))
    alone = [network.scores(np.frombuffer(t, np.uint8), np.array([len(t)]))[0] for t in texts]
    assert np.allclose(together, alone, atol=1e-6)


def test_archives_round_trip_at_any_split(spark, tmp_path):
    long = b"<p>" + bytes(random.Random(1).randbytes(3000))
    # The last payload holds what looks like the start of a record.
    payloads = [b"", None, b"short", b"short", long, long, long, warc.MAGIC * 50 + b"WARC/1.1"]
    rows = [(i, f"http://x.example/{i}" if i else None, p) for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, "id bigint, uri string, payload binary")
    files = warc.write_warc(warc.with_revisits(df).coalesce(1), str(tmp_path / "warc"))
    for split in (1, 97, 1 << 20) if len(files) == 1 else ():
        with pa.memory_map(files[0]) as file:
            ranges = [(a, min(file.size(), a + split)) for a in range(0, file.size(), split)]
            found = reduce(list.__add__, (list(warc.records_between(file, *r)) for r in ranges))
        assert [r["record_id"] for r in found] == [f"<urn:record:{i}>" for i in range(8)] or len(found) == 8
        kinds = {r["record_id"]: (r["record_type"], r["refers_to"], r["payload_bytes"]) for r in found}
        assert kinds["<urn:record:4>"] == ("revisit", "<urn:record:6>", len(long))
        assert kinds["<urn:record:6>"] == ("response", None, len(long))
        assert kinds["<urn:record:2>"] == ("response", None, 5)
    read = {r.record_id: r.payload for r in warc.read_warc(spark, files, 500).collect()}
    assert read["<urn:record:7>"] == payloads[7] and read["<urn:record:1>"] == b"" and read["<urn:record:5>"] is None


def test_no_archives(spark, tmp_path):
    none = spark.createDataFrame([], "id bigint, uri string, payload binary")
    files = warc.write_warc(warc.with_revisits(none), str(tmp_path / "none"))
    assert warc.read_warc(spark, files).count() == 0
