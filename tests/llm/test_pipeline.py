import struct

import tokenizers
from pyspark.sql.functions import col

import corpus_pipeline
from slotcast.llm.queries import SCHEMAS, word_vocabulary_path
from slotcast.session import materialize, create_small_dataframe
from tests.llm import corpus
from tests.support import bag


def test_each_stage_filters_or_transforms_previous_stage_output(spark, tmp_path):
    item = corpus.make_random_words(30, 1)
    original = corpus.make_random_words(200, 2)
    create_small_dataframe(
        spark, [(1, " ".join(item))], SCHEMAS["benchmark"]
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    # The password is a fake test value.
    texts = {
        1: original,
        2: corpus.apply_random_edits(original, 2, 0),
        3: [word + "###" for word in corpus.make_random_words(50, 3)],
        4: corpus.make_random_words(50, 4) + corpus.apply_random_edits(item, 2, 0),
        5: [*corpus.make_random_words(20, 5), "password=madeup-madeup-1"],
    }
    rows = [
        (doc_id, " ".join(words)) for doc_id, words in texts.items()
    ] + corpus.make_edge_case_documents()
    docs_df = corpus.documents(
        spark, [(*row, None, None, None) for row in rows], SCHEMAS["documents"]
    )

    dropped_ids_by_stage = {}
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        output_df = materialize(stage(spark, docs_df, str(tmp_path)), name)
        assert output_df.dtypes[: len(docs_df.columns)] == docs_df.dtypes
        assert output_df.columns == docs_df.columns or name == "bpe_encoding"
        dropped_ids_by_stage[name], docs_df = {
            doc_id
            for (doc_id,) in bag(docs_df.select("doc_id"))
            - bag(output_df.select("doc_id"))
        }, output_df

    assert dropped_ids_by_stage == {
        "quality_rules": {3, 9000, 9001, 9002, 9003, 9004, 9006, 9007, 9009, None},
        "near_duplicates": {2, 9010, None, 2**63 - 1},
        "decontamination": {4},
        "secret_scan": set(),
        "bpe_encoding": set(),
    }
    (redacted,) = corpus.records(docs_df.filter(col("n_chars").isNotNull()))
    assert redacted["text"].endswith(" password=[REDACTED]") and redacted[
        "n_chars"
    ] == len(redacted["text"])
    ids = (
        tokenizers.Tokenizer.from_file(word_vocabulary_path())
        .encode(redacted["text"], add_special_tokens=False)
        .ids
    )
    assert redacted["token_ids"] == struct.pack(f"<{redacted['n_tokens']}I", *ids)
    assert corpus.extra_columns_preserved([redacted])


def test_pipeline_handles_empty_input(spark, tmp_path):
    for name in ("documents", "benchmark"):
        create_small_dataframe(spark, [], SCHEMAS[name]).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result_df.columns[-2:] == ["token_ids", "n_tokens"] and result_df.count() == 0
    )
