import corpus_pipeline
from tests.llm.corpus import (
    collect_by_id,
    documents,
    random_text,
    with_conflicting_columns,
)


def write(spark, dataset_dir, docs, labels: list, benchmark_items: list) -> str:
    tables = {
        "documents": docs,
        "labels": spark.createDataFrame(labels, "doc_id long, quality int"),
        "benchmark": spark.createDataFrame(
            benchmark_items, "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{dataset_dir}/{name}.parquet")
    return str(dataset_dir)


def test_applies_every_stage_and_keeps_clean_documents(spark, tmp_path):
    clean = [(i, random_text(i, 60 + 10 * i)) for i in range(40)]
    low_quality = [
        (i, random_text(i, 10 * i - 340).replace(" ", "!!! ")) for i in range(40, 70)
    ]
    benchmark_text = random_text(100, 30)
    long_text = random_text(101, 100_000)
    edge_cases = [
        (70, clean[3][1]),
        (71, f"{clean[4][1]} and more"),
        (72, f"{random_text(72, 80)} {benchmark_text}"),
        # The password is synthetic test data.
        (73, f"{random_text(73, 300)} password=hunter22 ends"),
        (74, None),
        (75, ""),
        (76, long_text),
        clean[5],
    ]
    labels = [(i, int(i < 40)) for i in range(5, 65)]
    docs = with_conflicting_columns(documents(spark, clean + low_quality + edge_cases))
    result = corpus_pipeline.run(
        spark, write(spark, tmp_path, docs, labels, [(1, benchmark_text)])
    )

    expected = [*clean, (73, f"{random_text(73, 300)} [SECRET] ends"), (76, long_text)]
    assert collect_by_id(result.select("doc_id", "text")) == expected
    assert result.filter("n_tokens = 0 OR n_tokens != size(token_ids)").isEmpty()


def test_filter_stages_preserve_schema_of_empty_corpus(spark, tmp_path):
    docs = documents(spark, [])
    dataset_dir = write(spark, tmp_path, docs, [], [])
    *filter_stages, (_, final_stage) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        result = stage(spark, docs, dataset_dir)
        assert (result.dtypes, result.count()) == (docs.dtypes, 0)
    assert final_stage(spark, docs, dataset_dir).count() == 0
