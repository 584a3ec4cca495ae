from collections import Counter

from corpus_pipeline import STAGES, run
from reelstar.folders import StoragePath
from reelstar.scratch import get_shared_root
from tests.llm.plain import documents, generate_text, sha256
from tests.support import make_dataframe, rows

# Synthetic word that marks a document as toxic.
INSULT = "zyxwq"


def write_tables(spark, data_dir, docs, labels) -> str:
    documents(spark, docs).write.parquet(f"{data_dir}/documents.parquet")
    make_dataframe(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    texts = {
        n: f"{generate_text(n, 60)} {INSULT * (n % 5 == 0)} end" for n in range(150)
    }
    texts |= {
        200: texts[1],
        201: texts[2] + " more",
        202: f"unlabelled {INSULT} text",
        203: None,
        204: "",
    }
    texts |= {205: generate_text(-999, 50_000), None: "no id"}
    records = [(n, text, None, "rare" if n == 3 else None) for n, text in texts.items()]
    data_dir = write_tables(
        spark,
        tmp_path,
        [*records, records[4]],
        [(n, int(n % 5 == 0)) for n in range(150)],
    )

    docs_df, id_counts = spark.read.parquet(f"{data_dir}/documents.parquet"), {}
    input_dtypes = docs_df.dtypes
    for stage_name, stage_fn in STAGES:
        assert docs_df.dtypes == input_dtypes
        stage_fn(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{stage_name}")
        docs_df = spark.read.parquet(f"{data_dir}/{stage_name}")
        id_counts[stage_name] = Counter(n for (n,) in rows(docs_df, "doc_id"))

    assert texts.keys() - id_counts["toxicity"].keys() == {*range(0, 150, 5), 202}
    assert id_counts["toxicity"] - id_counts["exact_dedup"] == Counter([1, 4, 203])
    assert id_counts["exact_dedup"] - id_counts["near_dedup"] == Counter([201])
    assert (
        id_counts["mixing"][3] == 3
        and id_counts["mixing"].keys() <= id_counts["near_dedup"].keys()
    )
    assert id_counts["byte_bpe"] == id_counts["mixing"]
    assert all(
        digest == sha256(texts[n])
        for n, digest in rows(docs_df, "doc_id", "decoded_sha256")
    )


def test_pipeline_handles_empty_input_and_cleans_up_intermediate_output(
    spark, tmp_path
):
    scratch_root = StoragePath(spark, get_shared_root(spark))
    existing_dirs = set(scratch_root.folder_names())
    result_df = run(spark, write_tables(spark, tmp_path, [], []))
    assert result_df.columns == [
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
        "token_ids",
    ]
    assert rows(result_df) == []
    (output_dir,) = set(scratch_root.folder_names()) - existing_dirs
    assert output_dir.startswith("byte_bpe")
