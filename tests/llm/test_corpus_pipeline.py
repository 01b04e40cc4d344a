from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

import corpus_pipeline
from orderlake.llm import quality
from orderlake.llm.queries import read_table
from tests.llm.corpora import (
    make_copies_with_seed_collisions,
    create_documents_df,
    make_single_run_copies,
    generate_text,
)


def collect_stage_results(spark, docs, data_dir: str, output_dir) -> dict[str, list]:
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, data_dir).write.parquet(str(output_dir / name))
        output_df = spark.read.parquet(str(output_dir / name))
        assert name == "packing" or output_df.dtypes == docs.dtypes
        docs, results[name] = output_df, output_df.collect()
    return results


def test_each_stage_removes_expected_content(spark, sample_dir, tmp_path):
    docs = read_table(spark, sample_dir, "documents")
    high_quality_df = docs.join(
        read_table(spark, sample_dir, "labels").filter("quality = 1"), "doc_id"
    )
    english_rows = high_quality_df.filter("lang = 'en'").orderBy("doc_id").collect()
    words = " ".join(row.text for row in english_rows).split()
    # Build synthetic documents from the words of high-quality ones, each in a unique order.
    text_a, text_b, text_c = (" ".join(words[start::53][:300]) for start in range(3))
    synthetic_docs = [
        (5000, text_a),
        (5000, text_a),
        (5001, text_a.upper().replace(" ", "!! ")),
        (5002, text_a),
        (5003, text_a.rpartition(" ")[0]),
        (5004, f"{text_b} {' '.join(text_a.split()[100:170])}"),
        (5005, None),
        (None, text_c),
    ]
    rows = [
        (doc_id, text, "en", None, len(text or "")) for doc_id, text in synthetic_docs
    ]
    conflicting_cols = {
        name: lit("own") for name in ("kept", "row", "key", "n_removed_words")
    }
    docs = docs.union(spark.createDataFrame(rows, docs.schema)).withColumns(
        conflicting_cols
    )
    results = collect_stage_results(spark, docs, sample_dir, tmp_path)

    def get_remaining_ids(stage_name: str) -> list[int]:
        ids = (
            9999 if row.doc_id is None else row.doc_id for row in results[stage_name]
        )
        return sorted(doc_id for doc_id in ids if doc_id >= 5000)

    assert get_remaining_ids("quality_filter") == [5000, 5000, 5002, 5003, 5004, 9999]
    assert get_remaining_ids("exact_dedup") == [5000, 5003, 5004, 9999]
    assert (
        get_remaining_ids("near_dedup")
        == get_remaining_ids("passage_dedup")
        == [5000, 5004, 9999]
    )
    final_docs = {row.doc_id: row for row in results["passage_dedup"]}
    assert (final_docs[5000].text, final_docs[5004].text) == (text_a, f"{text_b} ")
    assert all(row.n_chars == len(row.text) for row in final_docs.values())
    assert {row[name] for row in final_docs.values() for name in conflicting_cols} == {
        "own"
    }
    assert {row.doc_id for row in results["packing"]} == set(final_docs)


def test_quality_stage_partitions_model_shards_evenly(spark, tmp_path, monkeypatch):
    shards_per_task = []
    score_texts = quality.score_texts

    def spy_score_texts(texts, model):
        shards = model.table.select("shard").distinct()
        shards_per_task.extend(
            n for _, n in shards.groupBy(partition_id).count().collect()
        )
        return score_texts(texts, model)

    partition_id = pmod(F.hash("shard"), lit(spark.sparkContext.defaultParallelism))
    monkeypatch.setattr(quality, "score_texts", spy_score_texts)
    docs = create_documents_df(
        spark, [(n, generate_text(n, 40)) for n in range(30)], lang="xx"
    )
    labels = docs.selectExpr("doc_id", "1 AS quality", "0 AS toxic")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.drop_low_quality(spark, docs, str(tmp_path)).count() == 30
    assert shards_per_task == [1] * spark.sparkContext.defaultParallelism


def test_run_on_an_empty_corpus(spark, sample_dir, tmp_path):
    for name in ("documents", "labels"):
        read_table(spark, sample_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_removes_near_duplicate_passages_despite_seed_collisions(spark):
    texts, near_duplicates = make_copies_with_seed_collisions(20)
    deduped_df = corpus_pipeline.cut_repeated_passages(
        spark, create_documents_df(spark, texts.items()), ""
    )
    expected_texts = {
        n: " ".join(texts[n].split()[:20] + texts[n].split()[-20:])
        for n in near_duplicates
    }
    assert dict(deduped_df.collect()) == texts | expected_texts


def test_removes_near_duplicate_passage_with_seeds_only_in_boilerplate(spark):
    texts, expected_texts = make_single_run_copies(42)
    deduped_df = corpus_pipeline.cut_repeated_passages(
        spark, create_documents_df(spark, texts.items()), ""
    )
    assert dict(deduped_df.collect()) == texts | expected_texts


def test_passage_removal_udf_runs_once_despite_downstream_filter(spark, capsys):
    docs = create_documents_df(
        spark, [(1, generate_text(1, 60)), (2, generate_text(1, 60)), (3, None)]
    )
    deduped_df = corpus_pipeline.cut_repeated_passages(spark, docs, "")
    deduped_df.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert sorted(deduped_df.collect()) == [(1, generate_text(1, 60)), (3, None)]
