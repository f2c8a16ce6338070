import random
from collections import Counter

import corpus_pipeline
from telemill.llm.corpus import store
from telemill.llm.token_store import read_token_store
from tests.llm import samples

DOCUMENT_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)


def write_inputs(spark, input_dir, doc_rows, benchmark_rows):
    samples.with_clashing_columns(
        spark.createDataFrame(doc_rows, DOCUMENT_SCHEMA)
    ).write.parquet(f"{input_dir}/documents.parquet")
    spark.createDataFrame(benchmark_rows, "item_id BIGINT, text STRING").write.parquet(
        f"{input_dir}/benchmark.parquet"
    )


def test_each_stage_processes_previous_stage_output(spark, out):
    rng = random.Random(1)
    texts = [samples.random_text(rng, 100) for _ in range(30)]
    benchmark_text = samples.random_text(rng, 30)
    clean = [
        (i, text, "xx", f"source {i % 3}", len(text)) for i, text in enumerate(texts)
    ]
    clean += [
        (None, samples.random_text(rng, 50), None, None, None),
        (30, samples.random_text(rng, 50_000), "xx", "long", 0),
    ]
    no_language = [
        (40 + i, text, "xx", "source 0", 0)
        for i, text in enumerate((None, "", "1 2 3"))
    ]
    duplicates = [
        clean[0],
        (50, texts[1], "xx", None, 0),
        (51, f"{texts[2]} more", "xx", "source 1", 0),
    ]
    contaminated = [
        (60, f"{samples.random_text(rng, 80)} {benchmark_text}", "xx", "source 2", 0)
    ]
    write_inputs(
        spark,
        out,
        clean + no_language + duplicates + contaminated,
        [(1, benchmark_text)],
    )

    docs_df = spark.read.parquet(f"{out}/documents.parquet")
    stage_results = []
    for _, stage in corpus_pipeline.STAGES:
        docs_df = store(stage(spark, docs_df, out))
        stage_results.append(docs_df.collect())
    *filter_results, mixed_rows, written_rows = stage_results
    for result, expected in zip(
        filter_results,
        (clean + duplicates + contaminated, clean + contaminated, clean),
        strict=True,
    ):
        assert Counter(row[:5] for row in result) == Counter(expected)
    sampled_counts = Counter(row[:5] for row in mixed_rows)
    assert set(sampled_counts) <= set(clean) and max(sampled_counts.values()) == 2
    samples.assert_columns_preserved(mixed_rows)
    assert Counter(row.doc_id for row in written_rows) == Counter(
        row.doc_id for row in mixed_rows
    )
    assert Counter(
        row[:4] for row in corpus_pipeline.run(spark, out).collect()
    ) == Counter(row[:4] for row in written_rows)


def test_empty_corpus_writes_empty_token_store(spark, out):
    write_inputs(spark, out, [], [])
    assert corpus_pipeline.run(spark, out, f"{out}/result").collect() == []
    assert read_token_store(spark, f"{out}/result/token_store").collect() == []
