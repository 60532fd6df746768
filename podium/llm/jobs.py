"""Jobs over a folder of tables: each takes (spark, folder) and returns its result.

The folder holds ``documents.parquet`` (doc_id, text, lang, source),
``labels.parquet`` (doc_id, quality, toxic) and ``benchmark.parquet``
(item_id, text).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from podium.llm import (attention_lm, bpe, collocations as phrases, decontaminate, exact_dedup, language, periodic_runs,
                        quality, repeated_passages, shuffled_shards, simhash, token_files, toxicity)
from podium.llm.sampling import fold, labelled_texts
from podium.session import fresh_work_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def vocabulary_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def bpe_round_trip(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Encode and decode every document; digests of ids and text."""
    return bpe.round_trip_digests(table(spark, folder, "documents"), tokenizer_file or vocabulary_file())


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal documents, and which one stays."""
    return exact_dedup.exact_copies(table(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are near."""
    return simhash.near_duplicate_groups(table(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, folder: str, folds: int = 3, held_fold: int = 1) -> DataFrame:
    """The language of every document, learned from all folds but one."""
    docs = table(spark, folder, "documents")
    model = language.train_language_model(docs.filter(fold("doc_id", folds) != held_fold))
    return language.identify_languages(docs, model).select(
        "doc_id", (fold("doc_id", folds) == held_fold).alias("held_out"), "lang_pred", "score")


GOOD_CHANCE = 0.5


def quality_model(spark: SparkSession, folder: str) -> quality.OrdinalModel | None:
    """The quality model fitted on the rated documents of a folder."""
    ratings = table(spark, folder, "labels").select("doc_id", F.col("quality").alias("grade"))
    return quality.train_quality_model(
        labelled_texts(table(spark, folder, "documents"), ratings, "grade", quality.SAMPLE_PER_GRADE))


def good_documents(spark: SparkSession, docs: DataFrame, folder: str, grade: float = 1,
                   good_chance: float = GOOD_CHANCE) -> DataFrame:
    """The rows of ``docs`` likely to be of ``grade`` or better, by the folder's ratings, all columns as they are."""
    aside = {c: f"{c} (input)" for c in docs.columns if c in ("expected_grade", "good_chance")}
    scored = quality.score_quality(docs.withColumnsRenamed(aside), quality_model(spark, folder), grade)
    kept = scored.filter(F.col("good_chance") >= good_chance).drop("expected_grade", "good_chance")
    return kept.withColumnsRenamed({now: name for name, now in aside.items()})


def document_quality(spark: SparkSession, folder: str, grade: float = 1, good_chance: float = GOOD_CHANCE) -> DataFrame:
    """Expected grade of every document, its chance of ``grade`` or better, and whether it is kept."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return quality.score_quality(docs, quality_model(spark, folder), grade).select(
        "doc_id", "expected_grade", "good_chance", (F.col("good_chance") >= good_chance).alias("kept"))


def document_toxicity(spark: SparkSession, folder: str, folds: int = 4, held_fold: int = 2,
                      threshold: float = 0.3, per_label: int = 20_000) -> DataFrame:
    """How likely every document is toxic, learned from about ``per_label`` documents of each label in all folds but one."""
    docs = table(spark, folder, "documents")
    labels = table(spark, folder, "labels").filter(fold("doc_id", folds) != held_fold).select("doc_id", "toxic")
    model = toxicity.train_toxicity_model(labelled_texts(docs, labels, "toxic", per_label))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", (fold("doc_id", folds) == held_fold).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document holds, small edits allowed."""
    return decontaminate.benchmark_matches(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def token_file_round_trip(spark: SparkSession, folder: str, tokenizer_file: str | None = None,
                          target: str | None = None) -> DataFrame:
    """Write all token ids to compressed files (below ``target``, or a new work folder) and read them back."""
    target = target or fresh_work_dir(spark, "token-files")
    token_files.write_token_files(table(spark, folder, "documents"), tokenizer_file or vocabulary_file(), target)
    return token_files.read_token_files(spark, target, with_ids=False)


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of earlier ones."""
    return repeated_passages.remove_repeated_passages(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def text_likelihoods(spark: SparkSession, folder: str, folds: int = 7, held_fold: int = 2,
                     tokenizer_file: str | None = None) -> DataFrame:
    """Language-model and word-count scores of every document, learned from all folds but one."""
    docs = table(spark, folder, "documents").select("doc_id", "text", (fold("doc_id", folds) != held_fold).alias("learn"))
    return attention_lm.score_texts(docs, tokenizer_file or vocabulary_file()).select(
        "doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def shuffled_training_shards(spark: SparkSession, folder: str, shards: int = 8, target: str | None = None) -> DataFrame:
    """Write all documents to shards in random order (below ``target``, or a new work folder); where each one went."""
    dealt = shuffled_shards.write_shards(table(spark, folder, "documents"), target or fresh_work_dir(spark, "shards"), shards)
    return dealt.select(
        "doc_id", shuffled_shards.text_bytes("text").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together."""
    return phrases.collocations(table(spark, folder, "documents"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: its number of runs, the longest one, and digests of all runs and of the text without repetitions."""
    lines = "array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')"
    return periodic_runs.periodic_runs(docs).selectExpr(
        "*", "array_max(transform(runs, r -> struct(r.length, -r.start, -r.period))) as longest").selectExpr(
        "doc_id", "cast(size(runs) as long) as n_runs", "-longest.col2 as start", "longest.length", "-longest.col3 as period",
        "1000 * longest.length div -longest.col3 as exponent_milli",
        f"sha2(cast({lines} as binary), 256) as runs_sha256", "sha2(cast(collapsed_text as binary), 256) as collapsed_sha256")
