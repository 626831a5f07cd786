"""Pipeline that turns raw documents into a sharded training mix.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the output of the previous stage and
`sf_dir` is the directory with the `documents`, `labels` and `benchmark` tables. All stages except
the last preserve the columns of `docs`. See `tallygate.llm` for the handling of null and empty
texts, null and duplicate ids, and empty tables.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from tallygate.llm.decontamination import drop_contaminated
from tallygate.llm.mixing import mix_sources
from tallygate.llm.plans import MIX_CONFIG, SHARD_TREE, read_table, train_toxicity_model
from tallygate.llm.sharding import assign_shards, write_shards
from tallygate.llm.simhash import drop_near_duplicates
from tallygate.session import build_session
from tallygate.workspace import materialize, create_scratch_folder, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in `sf_dir`. Keep empty texts."""
    return train_toxicity_model(spark, sf_dir).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate cluster. Empty texts form one cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram of a benchmark item, or all of a shorter item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents so each source has its target share of words."""
    return mix_sources(docs, MIX_CONFIG, details=())


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the `shard` and `slot` columns, overwriting them if they already exist."""
    return assign_shards(docs, SHARD_TREE)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, materializing each result to Parquet for the next stage.

    Files are written under `spark.checkpoint.dir`. Only the last stage's output is retained.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = create_scratch_folder(spark, name)
        with scratch_scope():
            docs = materialize(stage(spark, docs, sf_dir), stage_dir)
        if previous_dir:
            previous_dir.remove()
        previous_dir = stage_dir
    return docs


def main() -> None:
    parser = ArgumentParser(
        description="Turn raw documents into the files of a sharded mix."
    )
    parser.add_argument(
        "data_dir", help="folder of the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new folder for the shards")
    args = parser.parse_args()
    with scratch_scope():
        write_shards(run(build_session("tallygate-corpus"), args.data_dir), args.output)


if __name__ == "__main__":
    main()
