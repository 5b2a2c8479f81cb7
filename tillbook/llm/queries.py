"""Queries that run each corpus operator with production settings on the full tables in a given folder."""

import os
from collections.abc import Sequence
from itertools import cycle, islice
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.alignment import Alignment
from tillbook.llm.corpus import staged
from tillbook.llm.decontamination import flag_contaminated
from tillbook.llm.divergence import TermProfiles
from tillbook.llm.extraction import extract_main_text
from tillbook.llm.jaccard import JaccardJoin
from tillbook.llm.katz import KatzModel
from tillbook.llm.lines import remove_repeated_lines
from tillbook.llm.mixing import Mixture, MixtureConfig
from tillbook.llm.near_duplicates import group_near_duplicates
from tillbook.llm.neighbours import quantise, top_inner_products
from tillbook.llm.passages import remove_repeated_passages
from tillbook.llm.sharding import SlotMap, with_sizes
from tillbook.llm.subwords import TokenizerFiles
from tillbook.llm.toxicity import THRESHOLD, ToxicityModel
from tillbook.sources.scratch import create_scratch_folder

SHARDS = 8
NGRAM_ORDER = 3
SOURCE_WEIGHTS = (3, 1, 2)
MIXTURE_CONFIG = MixtureConfig(volume=1.5, max_epochs=2)
TOKENIZER_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_tokenizers(folder: str | None = None) -> TokenizerFiles:
    """Read `TOKENIZER_FILES` from `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return TokenizerFiles.read(
        *(Path(folder or os.environ["TOKENIZER_DIR"], name) for name in TOKENIZER_FILES)
    )


def cycling_weights(sources: Sequence[str | None]) -> list[int]:
    """Return one weight per source by cycling through `SOURCE_WEIGHTS`."""
    return list(islice(cycle(SOURCE_WEIGHTS), len(sources)))


def create_slot_map(records: DataFrame) -> SlotMap:
    """Build a slot map for `SHARDS` shards, write it to a new scratch folder, and read it back."""
    spark = records.sparkSession
    folder = create_scratch_folder(spark, "slot-map")
    SlotMap.plan(records, SHARDS).store(spark, folder)
    return SlotMap.read(spark, folder)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding, quantising vectors to steps of 1/64."""
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", quantise(F.col("embedding"), 64).alias("vector")
    )
    return top_inner_products(vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20)


def shard_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard (balanced by bytes), position within it (`slot`) and text checksum.

    Null text is treated as empty, with size 1 and checksum 0.
    """
    docs = with_sizes(read_table(spark, folder, "documents"))
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")
    records = staged(docs.select("doc_id", "size", "text_hash", checksum), "records")
    slot_map = create_slot_map(records)
    return slot_map.arrange(records).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        F.lit(slot_map.version).alias("map_version"),
    )


def line_deduplication(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line from each document."""
    return remove_repeated_lines(read_table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log10 probability under a trigram backoff model trained on 6/7 of the corpus."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(2, of=7)
    model_folder = create_scratch_folder(spark, "language-model")
    vocabulary = KatzModel.count_words(docs.filter(~held_out), model_folder)
    encoded = vocabulary.encode(docs)
    model = KatzModel.fit(
        vocabulary, encoded.filter(~held_out), model_folder, NGRAM_ORDER
    )
    return model.score_encoded(encoded).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.summary.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained on two thirds of the labels."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(1, of=3)
    model = ToxicityModel.train(
        docs, read_table(spark, folder, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different numbers, names and units."""
    return flag_contaminated(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents, linking those that share at least 75% of their five-word shingles."""
    return group_near_duplicates(read_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    return extract_main_text(read_table(spark, folder, "pages"))


def passage_deduplication(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus from each document."""
    return remove_repeated_passages(read_table(spark, folder, "documents"))


def mixture_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words each document contributes to a source-weighted mixture 1.5 times the size of the corpus."""
    usage = Mixture.of(
        read_table(spark, folder, "documents"), cycling_weights, MIXTURE_CONFIG
    ).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise source divergences and each source's 200 most distinctive terms, per language."""
    profiles = TermProfiles.of(read_table(spark, folder, "documents"), min_documents=3)
    parts = {
        "pair": profiles.divergences(),
        "term": profiles.distinctive_terms(top=200),
    }
    pairs, terms = (
        df.toDF("lang", "source", "item", "value", "rank").withColumn(
            "part", F.lit(part)
        )
        for part, df in parts.items()
    )
    return pairs.unionByName(terms).select(
        "lang", "source", "part", "item", "value", "rank"
    )


def tokenizer_alignment(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Align each document's byte-level BPE and SentencePiece tokens, and report how common those alignments are."""
    aligned = Alignment.of(
        read_table(spark, folder, "documents"), read_tokenizers(tokenizer_folder)
    ).documents()
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return aligned.withColumn("groups_sha256", digest).drop("groups")


def jaccard_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find each document's connected component using an exact Jaccard join on four-word shingles (85% threshold)."""
    return JaccardJoin.of(
        read_table(spark, folder, "documents"), percent=85, shingle_words=4
    ).components()


def _in_fold(fold: int, of: int) -> Column:
    """Test fold membership using the CRC32 of `doc_id`. Rows with a null ID belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )
