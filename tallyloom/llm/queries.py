"""The operators applied to whole tables: each function takes (spark, tables_dir) and returns its full result."""

from __future__ import annotations

import os
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.line_overlap import remove_shared_lines
from tallyloom.llm.mixing import mix_sources
from tallyloom.llm.near_duplicates import Signatures, near_duplicates
from tallyloom.llm.neighbours import nearest
from tallyloom.llm.ngram_join import join_on_ngrams
from tallyloom.llm.packing import pack
from tallyloom.llm.quality import COUNTS, judge, measure
from tallyloom.llm.repeats import remove_repeats
from tallyloom.llm.surrogates import replace_personal_data
from tallyloom.llm.token_files import read_token_files, write_token_files
from tallyloom.llm.toxicity import score, train
from tallyloom.sources.storage import fresh_path, materialize
from tallyloom.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents linked by 80 % of their two-word shingles, with the one to keep of each group."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), 80, Signatures(words=2))


def documents_joined_on_ngrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents linked by 90 % of their three-word n-grams, with the group of each."""
    return join_on_ngrams(read_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents packed with related ones into sequences of 2048 tokens: a row per piece, with a checksum of its ids."""
    pieces = pack(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=1)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighted 5, 2, 1 in turn, takes of each document."""
    mix = mix_sources(read_table(spark, tables_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"), "source", "times")


def token_file_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and read them back: where each starts, its length and a checksum of its ids."""
    path = fresh_path(spark, "tokens")
    write_token_files(read_table(spark, tables_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"), end_id=2)

    def checksums(batches):
        for batch in batches:
            ids = batch["ids"]
            ends = ids.offsets.to_numpy()
            values = memoryview(ids.values.to_numpy()).cast("B")
            sums = [zlib.crc32(values[4 * a : 4 * b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["start"], batch["n_tokens"], pa.array(sums, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"])

    return read_token_files(spark, path).mapInArrow(checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of every document and whether it passes the thresholds of its language and source."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source")
    judged = judge(materialize(measure(docs).drop("text")))
    return judged.select("doc_id", *[f"measures.{c}" for c in COUNTS], "base_failed", "kept")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones outside a held-out fifth."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels")
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    scored = score(docs, train(docs, labels.where(fold != 0)))
    return scored.select("doc_id", (fold == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def documents_with_surrogates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with personal data replaced; the key comes from the setting ``spark.tallyloom.surrogateKey``."""
    key = spark.conf.get("spark.tallyloom.surrogateKey", "not a secret")
    return replace_personal_data(read_table(spark, tables_dir, "documents"), key)


def documents_without_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the passages that an earlier document holds."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_shared_lines(docs)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without strings of 400 bytes that occur elsewhere too: sizes, a checksum and the text.

    A character that a removed string cuts shows as U+FFFD in the text.
    """
    left = remove_repeats(read_table(spark, tables_dir, "documents"), length=400)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
                       F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))
