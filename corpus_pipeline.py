"""From raw documents to packed training sequences: filter, deduplicate, then pack.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

The corpus folder contains `documents.parquet` and `labels.parquet`, which are used to train the two
classifiers. Each stage reads the previous stage's output, and empty input produces empty output.
All stages but the last preserve the input columns, regardless of their names. Null text is treated
as empty: it has no language, so it is dropped by the second stage at the latest. The third stage
removes duplicate rows. Very long documents are never truncated, and are packed as multiple chunks.
"""

from __future__ import annotations

import argparse
from itertools import chain, count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.bpe import Tokenizer
from tallyhouse.llm.jaccard import drop_near_duplicates
from tallyhouse.llm.languages import identify_languages, train_language_dictionaries
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.quality import score_quality, train_quality_rules
from tallyhouse.llm.queries import BYTE_TOKENIZER, read_table
from tallyhouse.llm.suffix_arrays import remove_repeated_bytes
from tallyhouse.session import build_session, create_scratch_folder
from tallyhouse.sinks.folders import Folder

_ORIGIN_METADATA_FILE = "_origin.json"
"""Marks a stage as complete and records its lineage."""


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules. If there are no labels, all are dropped."""
    model = train_quality_rules(
        read_table(spark, sf_dir), read_table(spark, sf_dir, "labels")
    )
    return _restore_columns(
        score_quality(_nest_extra_columns(docs), model).filter("predicted = 1"), docs
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match no known language by a clear margin."""
    dictionaries = train_language_dictionaries(read_table(spark, sf_dir))
    classified_df = identify_languages(_nest_extra_columns(docs), dictionaries)
    return _restore_columns(classified_df.filter("NOT rejected"), docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of exact or near duplicates; drop rows with no ID."""
    return drop_near_duplicates(docs)


def cut_repeated_strings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove whole-word spans seen in earlier documents, and drop documents this leaves blank."""
    keep_condition = r"size(removed) = 0 OR kept_text RLIKE r'\S'"
    deduplicated_df = remove_repeated_bytes(_nest_extra_columns(docs)).filter(
        keep_condition
    )
    kept_text = F.col("kept_text")
    return _restore_columns(
        deduplicated_df, docs, text=kept_text, n_chars=F.length(kept_text).cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack the chunks of token IDs into sequences of 1,024 tokens."""
    chunks_df = pack_documents(docs, Tokenizer.load(BYTE_TOKENIZER))
    return chunks_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_per_group),
    ("repeated_strings", cut_repeated_strings),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the packed chunks.

    Each stage is written to its own subfolder of `output`, which defaults to a scratch folder.
    Rerunning with the same `output` resumes after the last completed stage. An interrupted stage's
    folder is left untouched and the retry writes to a new one, e.g. `packing-2` after `packing`.
    Raises ValueError if a completed stage was built from different input files or upstream stages.
    """
    output = output or create_scratch_folder(spark, "corpus")
    docs = read_table(spark, sf_dir)
    lineage = {
        "files": _input_digest(spark, sf_dir),
        "tokenizer": BYTE_TOKENIZER,
        "stages": [],
    }
    for name, stage in STAGES:
        lineage["stages"].append(name)
        folder = _resolve_stage_folder(spark, f"{output}/{name}")
        if not folder.has(_ORIGIN_METADATA_FILE):
            stage(spark, docs, sf_dir).write.parquet(folder.path)
            folder.write_note(_ORIGIN_METADATA_FILE, lineage)
        elif folder.read_note(_ORIGIN_METADATA_FILE) != lineage:
            raise ValueError(
                f"{folder.path} comes from another input; choose a new output folder"
            )
        docs = spark.read.parquet(folder.path)
    return docs


def _input_digest(spark: SparkSession, corpus: str) -> int:
    """Hash the path, size and modification time of every input file without opening it."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = reader.load(
        [f"{corpus}/{table}.parquet" for table in ("documents", "labels")]
    )
    return files_df.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()[0]


def _resolve_stage_folder(spark: SparkSession, path: str) -> Folder:
    """Return the folder of the stage's completed attempt, or else the first unused folder."""
    attempts = (
        Folder(spark, p) for p in chain([path], (f"{path}-{n}" for n in count(2)))
    )
    return next(
        folder
        for folder in attempts
        if folder.has(_ORIGIN_METADATA_FILE) or not folder.has(".")
    )


def _nest_extra_columns(docs: DataFrame) -> DataFrame:
    """Nest all columns except `text` in a `rest` struct so operators cannot overwrite them."""
    return docs.selectExpr("doc_id", "text", "struct(* EXCEPT (text)) AS rest")


def _restore_columns(rows: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """Flatten `rows` back to the columns of `docs`, applying the overrides in `changed`."""
    overrides = {"text": F.col("text"), **changed}
    return rows.select(
        *(overrides.get(name, F.col("rest")[name]).alias(name) for name in docs.columns)
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="the folder that gets one subfolder per stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus, arguments.output)
