"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
All stages except the last preserve the input columns. Null and empty texts pass the filters but are dropped
during mixing, which samples by word count. Empty input produces empty output.

Duplicate rows are kept or dropped together by both filters, and collapse to one row during deduplication. If
duplicates reach the last two stages, each is sampled independently and assigned its own position.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.corpus import releasing_shuffles
from tillbook.llm.decontamination import drop_contaminated
from tillbook.llm.mixing import Mixture
from tillbook.llm.near_duplicates import drop_near_duplicates
from tillbook.llm.queries import (
    MIXTURE_CONFIG,
    cycling_weights,
    read_table,
    create_slot_map,
)
from tillbook.llm.sharding import with_sizes
from tillbook.llm.toxicity import ToxicityModel
from tillbook.sources.scratch import create_scratch_folder, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in `sf_dir`."""
    model = ToxicityModel.train(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return model.drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the earliest document in each cluster of exact and near duplicates, and deduplicate identical rows."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in `sf_dir`."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, truncate or drop documents so that each source meets its target word count."""
    mixed_df = Mixture.of(docs, cycling_weights, MIXTURE_CONFIG).documents()
    if "n_chars" not in docs.columns:
        return mixed_df
    return mixed_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite the `size`, `text_hash`, `virtual_slot`, `shard` and `position` columns."""
    sized_df = with_sizes(docs)
    return create_slot_map(sized_df).arrange(sized_df)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each output to shared storage for the next stage."""
    scratch_dir = create_scratch_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope():
            result_df = stage(spark, docs, sf_dir)
            with releasing_shuffles(spark):
                result_df.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{scratch_dir}/{name}")
    return docs
