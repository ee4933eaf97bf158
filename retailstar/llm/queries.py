"""Jobs over a folder of tables: each reads whole tables and applies one operator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.llm import chat, decontamination, exact_dedup, language, language_model, near_dedup, packing, phrases, toxicity, url_filter, vector_search, whitening
from retailstar.llm.sequences import crc_remainder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For each document: the equal document that stays, and how many are equal."""
    return exact_dedup.duplicate_groups(_table(spark, folder, "documents"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """For each document: how many of its words repeat ten successive words of a benchmark item, and of which items."""
    found = decontamination.find_matches(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        "longest_match", "longest_at", "longest_item",
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each tokenised document lies in training sequences of 2048 tokens."""
    pieces = packing.token_pieces(_table(spark, folder, "documents"))
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For each document: the smallest document it is linked with, by 85% of equal three-word shingles."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents"), shingle=3, percent=85)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document; a fifth of them is held out from fitting."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang", (crc_remainder("doc_id", 5) == 0).alias("held_out"))
    found = language.languages(docs, language.fit_documents(docs.filter("not held_out")))
    return found.select("doc_id", (crc_remainder("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, by rules and, where none fits, by what the rules' URLs look like."""
    rules = [
        url_filter.Rule("allow", "org", "/"), url_filter.Rule("block", "example.org", "/es/"), url_filter.Rule("block", "example.org", "/en/1"),
        url_filter.Rule("allow", "com", "/fr/"), url_filter.Rule("block", "com", "/de/"),
    ]
    return url_filter.judge(_table(spark, folder, "pages"), rules)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and read them back: digests of the turns and of the text that a model is trained to say."""
    rows = chat.format_conversations(turns)
    said = F.array_join(F.transform("loss_spans", lambda s: chat.unescaped(F.substring(F.col("formatted"), s.start + 1, s.length))), "")
    rows = rows.select("conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"), said.alias("said"))
    written = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return rows.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(written.cast("binary"), 256).alias("turns_sha256"),
        F.length("said").cast("long").alias("loss_chars"), F.sha2(F.col("said").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """The log-likelihood of each document; a fifth of them is held out from learning."""
    docs, held_out = _table(spark, folder, "documents"), crc_remainder("doc_id", 5) == 1
    scored = language_model.score_documents(docs, docs.filter(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is; a third of them is held out from learning."""
    docs, held_out = _table(spark, folder, "documents"), crc_remainder("doc_id", 3) == 1
    labelled = docs.join(_table(spark, folder, "labels").select("doc_id", "toxic"), "doc_id").filter(~held_out)
    scored = toxicity.toxicity(docs, toxicity.fit_documents(labelled))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The four leading components of each embedding, uncorrelated and of unit variance."""
    found = whitening.whiten(_table(spark, folder, "embeddings"))
    return found.select("vec_id", "component", "n", F.col("deviation").try_cast("long").alias("deviation"), "whitened", "explained", "identity_error")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth embedding: the five others with the highest inner products."""
    return vector_search.search(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.collocations(_table(spark, folder, "documents"))
