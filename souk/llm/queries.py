"""The operators applied to the tables of a folder, with production parameters.

Each function takes (spark, root) and reads whole tables; it derives compact
columns (digests, counts, identifiers) from its operator's full output.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.functions.lineage import checkpoint_folder, stored
from souk.llm.content_sort import exact_copies
from souk.llm.curriculum_mix import curriculum_mix, cycled_plan, training_order
from souk.llm.fill_in_middle import fill_in_middle, restored
from souk.llm.filter_audit import filter_audit, repeats_of_earlier
from souk.llm.hilbert_shards import hilbert_shards
from souk.llm.license_scan import license_scan
from souk.llm.merge_dropout import encode_documents, read_model
from souk.llm.posting_search import nearest_vectors
from souk.llm.quality_vote import SAMPLE, Voters, fit_voters, quality_score
from souk.llm.reply_examples import reply_examples, transcript_digests
from souk.llm.shingle_join import similar_documents
from souk.llm.toxicity import fit_machine, toxicity_score
from souk.llm.warc import read_archives, write_archives
from souk.llm.words import SPACED_WORD

#: Documents with at least this quality score stay.
KEPT_SCORE = 0.7
#: Documents with at least this toxicity score count as toxic.
TOXIC_SCORE = 0.7
#: The most labelled documents that the toxicity scores are fitted on.
TOXIC_SAMPLE = 32_768
#: Mean weight and ramp of the sources in turn: the heaviest fade out, the lightest come in late.
SOURCE_CYCLE = [(5.0, -0.5), (2.0, 0.0), (1.0, 0.5)]


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def word_count(text: str = "text") -> Column:
    """Number of words between ASCII white space; null for a null text."""
    return F.regexp_count(F.col(text), F.lit(SPACED_WORD)).cast("long")


def held_out(parts: int = 4, part: int = 2) -> Column:
    """Documents whose labels are kept for measuring, never for fitting: one of so many parts."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts)) == part, F.lit(False))


def quality_voters(spark: SparkSession, root: str) -> Voters:
    """The quality model, fitted on a bounded sample of labels outside the held-out quarter."""
    labels = table(spark, root, "labels").where(~held_out() & F.col("quality").isin(0, 1)).select("doc_id", "quality")
    # SAMPLE rows of two numbers
    sample = F.broadcast(labels.orderBy(F.xxhash64("doc_id", "quality")).limit(SAMPLE))
    texts = table(spark, root, "documents").select("doc_id", "text")
    return fit_voters(texts.join(sample, "doc_id"), label="quality")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every whole text, and whether the document would stay."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    score = quality_score(docs, quality_voters(spark, root))
    return docs.select("doc_id", held_out().alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= KEPT_SCORE).cast("int")
    )


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding, searched among all."""
    return nearest_vectors(table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Documents in 24 shards of equal row counts along a curve through language, source and length."""
    whole = F.coalesce(F.col("text"), F.lit(""))
    docs = table(spark, root, "documents").select(
        "doc_id",
        "lang",
        "source",
        (F.octet_length(whole) + 8).cast("long").alias("size"),
        F.crc32(whole).alias("text_crc32"),
    )
    return hilbert_shards(docs, ["lang", "source", "size"], 24, ties=["text_crc32", "doc_id"]).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve",
    )


def exact_document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the document that stays for its text."""
    return exact_copies(table(spark, root, "documents").select("doc_id", "text"), F.col("text"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words a training run of 1.5 times all words takes from each document, and when.

    The run is written with its whole texts in training order; what it took is read back from it.
    """
    docs = table(spark, root, "documents").select("doc_id", "source", "text")
    mixed = curriculum_mix(docs, cycled_plan(docs, SOURCE_CYCLE), word_count())
    run = stored(training_order(mixed, keep=["size", "position"]), compression="zstd")
    # rows that agree in these three columns are taken at the same positions
    key = ["doc_id", "source", "size"]
    met = run.groupBy(*[F.col(c).alias(f"_{c}") for c in key]).agg(F.array_sort(F.collect_set("position")).alias("_met"))
    asked = mixed.select("doc.doc_id", "doc.source", "size", "source_size", "target")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key]
    positions = F.coalesce("_met", F.array().cast("array<double>"))
    return asked.join(met, same, "left").select(
        "doc_id", "size", "source_size", "target", (F.size(positions) * F.col("size")).alias("taken"), positions.alias("positions")
    )


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices of every document: places, labels and likeness to the usual wording."""
    scanned = license_scan(table(spark, root, "documents").select("doc_id", "text"))
    found = F.col("license_scan")
    return scanned.select(
        "doc_id",
        found["n_words"].alias("n_words"),
        found["n_base"].alias("n_base"),
        found["first_word"].alias("first_word"),
        found["last_word"].alias("last_word"),
        F.array_join(found["base_labels"], ",").alias("base_labels"),
        F.array_join(found["labels"], ",").alias("labels"),
        found["score"].alias("score"),
    )


def similar_text_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its group of near copies."""
    return similar_documents(table(spark, root, "documents").select("doc_id", "text"))


def varied_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of every whole text under merge-dropout, and whether they decode to it."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return encode_documents(docs, read_model()).select("doc_id", F.size("token_ids").alias("n_tokens"), "token_ids", "restored")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """One row per conversation, read back from its training examples."""
    return transcript_digests(reply_examples(turns)).withColumnRenamed("conversation", "conv_id")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page as it comes back from web archives written for it."""
    path = f"{checkpoint_folder(spark)}/archives/{uuid.uuid4().hex}"
    write_archives(table(spark, root, "pages").select("page_id", "url", "html"), path)
    page = lambda name: F.regexp_extract(name, r"^urn:page:(-?\d*):", 1).try_cast("long")
    return read_archives(spark, path).select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page("refers_to").alias("refers_to"),
        "complete",
    )


def middle_filled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document cut at line ends into a fill-in-the-middle example, and read back from it."""
    made = fill_in_middle(table(spark, root, "documents").select("doc_id", "text"))
    fim = F.col("fim")
    return made.select(
        "doc_id",
        fim["units"].alias("n"),
        fim["form"].alias("form"),
        fim["prefix_chars"].alias("prefix_chars"),
        fim["middle_chars"].alias("middle_chars"),
        F.sha2(fim["output"], 256).alias("output_sha256"),
        F.sha2(restored(fim), 256).alias("restored_sha256"),
    )


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five text filters remove from each language, in every order they could run in.

    A: short texts; B: few distinct words; C: many capitals; D: symbols of markup
    and code; E: texts that an earlier document has too.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.regexp_extract_all(text, F.lit(SPACED_WORD), F.lit(0))
    docs = table(spark, root, "documents").select(
        "doc_id",
        "lang",
        F.unhex(F.sha2(text, 256)).alias("digest"),
        (F.size(words) < 200).alias("short"),
        (100 * F.size(F.array_distinct(words)) < 50 * F.size(words)).alias("repetitive"),
        (100 * F.regexp_count(text, F.lit("[A-Z]")) > 3 * F.char_length(text)).alias("shouting"),
        F.regexp_like(text, F.lit("[#$%&*|]")).alias("symbols"),
    )
    labels = table(spark, root, "labels").groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    judged = repeats_of_earlier(stored(docs), "digest").join(labels, "doc_id", "left")
    filters = {"A": "short", "B": "repetitive", "C": "shouting", "D": "symbols", "E": "repeated"}
    measures = {"good": (F.col("quality") == 1).cast("int"), "toxic": (F.col("toxic") == 1).cast("int")}
    return filter_audit(judged, {name: F.col(c) for name, c in filters.items()}, measures, part=F.col("lang"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every whole text, and whether it counts as toxic."""
    docs, held = table(spark, root, "documents").select("doc_id", "text"), held_out(3, 1)
    labels = table(spark, root, "labels").where(~held & F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    # TOXIC_SAMPLE rows of two numbers, so that no text is shuffled
    sample = F.broadcast(labels.orderBy(F.xxhash64("doc_id", "toxic")).limit(TOXIC_SAMPLE))
    score = toxicity_score(docs, fit_machine(docs.join(sample, "doc_id"), label="toxic"))
    return docs.select("doc_id", held.alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= TOXIC_SCORE).cast("int")
    )
