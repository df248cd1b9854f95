"""Every corpus job and the whole pipeline on small made-up tables, with odd rows and without rows."""

import random
import zlib

import pytest

import corpus_pipeline
from barsmith.llm import jobs

#: The key of each job's result; it has one row for each document, page or vector component.
JOBS = {
    jobs.nearest_vectors: ["query_id", "rank"], jobs.source_mix: ["doc_id"], jobs.repeated_passages: ["doc_id"],
    jobs.near_duplicate_groups: ["doc_id"], jobs.target_likeness: ["doc_id"], jobs.repeated_lines: ["doc_id"],
    jobs.page_verdicts: ["page_id"], jobs.token_files: ["doc_id"], jobs.benchmark_leaks: ["doc_id"],
    jobs.quality_scores: ["doc_id"], jobs.token_alignment: ["doc_id"], jobs.whitened_vectors: ["vec_id", "component"],
}
ITEM = "which of these seven rivers reaches the northern sea before the first snow of a long winter"
BAD = range(0, 300, 3)


@pytest.fixture(scope="module")
def tables_dir(spark, tmp_path_factory):
    rng = random.Random(6)
    words = ["".join(rng.choice("aeiourtnslm") for _ in range(rng.randrange(3, 9))) for _ in range(900)]
    def text(i):
        own = [rng.choice(words) for _ in range(rng.randrange(30, 90))]
        return " ".join(w.upper() + "!!" for w in own) if i in BAD else " ".join(own)
    texts = {i: text(i) for i in range(300)}
    texts[100] = texts[1]  # an exact copy
    texts[200] = f"{texts[200]} {ITEM} {texts[200][:80]}"
    texts |= {300: None, 301: "", 302: " \n "}
    return _write(spark, tmp_path_factory.mktemp("tables"), {
        "documents": [(i, None if i % 7 == 0 else f"s{i % 3}", t, "en") for i, t in texts.items()],
        "labels": [(i, int(i not in BAD)) for i in range(250)] + [(290, None), (9999, 1)],
        "benchmark": [(1, ITEM), (2, None), (3, "")],
        "pages": [(1, "https://a.example.org/es/x"), (2, None), (3, "no address"), (4, "http://b.com/fr/")],
        "embeddings": [(i, [rng.gauss(0, 1) for _ in range(8)]) for i in range(250)] + [(250, None), (300, [0.0] * 8)],
    })


def _write(spark, folder, tables):
    schemas = {"documents": "doc_id long, source string, text string, lang string", "labels": "doc_id long, quality int",
               "benchmark": "item_id long, text string", "pages": "page_id long, url string", "embeddings": "vec_id long, embedding array<float>"}
    for name, schema in schemas.items():
        spark.createDataFrame(tables.get(name, []), schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_returns_each_key_once(spark, tables_dir, job):
    got = job(spark, tables_dir)
    rows = got.select(*JOBS[job]).collect()
    assert len(rows) == len(set(rows)) > 0
    if JOBS[job] == ["doc_id"] and job is not jobs.benchmark_leaks:
        assert {r.doc_id for r in rows} == set(range(303))


def test_quality_holds_out_a_fifth_and_finds_bad_texts(spark, tables_dir):
    rows = [r for r in jobs.quality_scores(spark, tables_dir).collect() if r.doc_id < 300]
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and r.predicted == int(r.score >= jobs.GOOD) for r in rows)
    unseen = [r for r in rows if r.held_out]
    assert sum(r.predicted == int(r.doc_id not in BAD) for r in unseen) >= 0.9 * len(unseen)


def test_pipeline_drops_bad_copied_and_leaked_documents(spark, tables_dir):
    kept = {r.doc_id for r in corpus_pipeline.run(spark, tables_dir).collect()}
    good = set(range(300)) - set(BAD)
    assert not kept & {100, 200} and 1 in kept and len(kept & set(BAD)) <= 2
    assert len(good - kept) <= 0.05 * len(good)


def test_tables_without_rows(spark, tmp_path):
    empty = _write(spark, tmp_path, {})
    assert [job(spark, empty).count() for job in JOBS] == [0] * len(JOBS)
    assert corpus_pipeline.run(spark, empty).count() == 0
