"""End-to-end pipeline tests on a synthetic corpus that exercises all five stages."""

import corpus_pipeline
from hamsieve.sources.tables import create_local_table, table_path
from tests.llm import brute_force
from tests.llm.support import make_documents, generate_text
from tests.support import assert_same_rows

FOOTER = "subscribe to our newsletter"
BENCHMARK_ITEM = generate_text(500, 40)


def run_pipeline(spark, data_dir, rows):
    make_documents(spark, rows).write.parquet(table_path(data_dir, "documents"))
    benchmark_df = create_local_table(
        spark, [(0, BENCHMARK_ITEM)], "item_id long, text string"
    )
    benchmark_df.write.parquet(table_path(data_dir, "benchmark"))
    return corpus_pipeline.run(spark, data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path, monkeypatch):
    clean_texts = {i: generate_text(i, 2500 if i == 0 else 200) for i in range(30)}
    rejected_texts = [
        *(None, "", "too short", generate_text(600, 200).replace(" ", " ### ")),
        # Becomes a duplicate only after the footer is removed from the original.
        clean_texts[1].capitalize(),
        f"{clean_texts[0]} more",
        f"{generate_text(601, 90)} {BENCHMARK_ITEM.replace(' ', ' extra ', 3)}",
    ]
    rows = [
        *(
            (i, f"{text}\n{FOOTER}", "en", f"site {i}")
            for i, text in clean_texts.items()
        ),
        *((100 + i, text, None, None) for i, text in enumerate(rejected_texts)),
        *[(None, generate_text(700, 50), "en", "site 0")] * 2,
    ]
    monkeypatch.setattr(corpus_pipeline, "scratch_folder", lambda *_: str(tmp_path))
    packed_df = run_pipeline(spark, str(tmp_path), rows)

    expected_docs = [*clean_texts.items(), (None, generate_text(700, 50))]
    expected_pieces = [
        piece for row in expected_docs for piece in brute_force.pieces(*row)
    ]
    assert_same_rows(packed_df.drop("ids", "sequence_id", "offset"), expected_pieces)
    assert packed_df.where("crc32(ids) = ids_crc32").count() == len(expected_pieces)
    decontaminated_df = spark.read.parquet(f"{tmp_path}/decontamination")
    assert decontaminated_df.dtypes == make_documents(spark, []).dtypes
    assert decontaminated_df.where("n_chars = length(text)").count() == len(
        expected_docs
    )


def test_empty_corpus_produces_no_pieces(spark, tmp_path):
    assert run_pipeline(spark, str(tmp_path), []).collect() == []
