import random
from collections import Counter
from itertools import accumulate

import corpus_pipeline
from tests.llm.corpora import generate_text, table
from tickertone.runtime import stage

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"


def make_data_dir(spark, directory, rows, benchmark_text):
    table(spark, rows, DOCUMENT_SCHEMA).write.parquet(f"{directory}/documents.parquet")
    table(spark, [(1, benchmark_text)], "item_id long, text string").write.parquet(
        f"{directory}/benchmark.parquet"
    )
    return str(directory)


def test_applies_every_stage_and_filters_retain_clean_documents(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(20)
    clean_texts = [generate_text(rng, 300) for _ in range(60)]
    benchmark_text = generate_text(rng, 15)
    dirty_texts = [
        None,
        "12 34 !!",
        clean_texts[3],
        clean_texts[4].upper(),
        f"{generate_text(rng, 50)} {benchmark_text}",
    ]
    rows = [
        (n, text, "aa" if n % 7 else None, ["a", "b", None][n % 3])
        for n, text in enumerate(clean_texts + dirty_texts)
    ]
    stage_outputs = {}
    monkeypatch.setattr(
        corpus_pipeline,
        "stage",
        lambda docs, name: stage_outputs.setdefault(name, stage(docs, name)),
    )
    token_rows = sorted(
        corpus_pipeline.run(
            spark, make_data_dir(spark, tmp_path, rows, benchmark_text)
        ).collect()
    )

    ids_by_stage = {
        name: sorted(row.doc_id for row in docs.collect())
        for name, docs in stage_outputs.items()
    }
    assert ids_by_stage["language_id"] == [*range(60), 62, 63, 64]
    assert ids_by_stage["simhash_near_dedup"] == [*range(60), 64]
    assert ids_by_stage["decontamination"] == [*range(60)]
    assert (
        ids_by_stage["source_mix"] == ids_by_stage["token_files"]
        and len(token_rows) == 90
    )
    assert set(Counter(ids_by_stage["source_mix"]).values()) == {1, 2}
    assert all(
        docs.columns == table(spark, [], DOCUMENT_SCHEMA).columns
        for docs in list(stage_outputs.values())[:-1]
    )
    assert [row.start for row in token_rows] == list(
        accumulate((row.n_tokens for row in token_rows[:-1]), initial=0)
    )


def test_empty_input(spark, tmp_path):
    tokens_df = corpus_pipeline.run(
        spark, make_data_dir(spark, tmp_path, [], "a question")
    )
    assert (
        tokens_df.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and tokens_df.count() == 0
    )
