"""From raw documents to training tokens, in five stages.

Each stage takes (spark, docs, root) and returns a DataFrame, which is written
as Parquet and read again before the next stage. All but the last return the
columns of the documents table; `root` is the folder of source tables, from
which the quality model takes its labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.functions.lineage import stored
from souk.llm.content_sort import exact_copies
from souk.llm.curriculum_mix import curriculum_mix, cycled_plan, training_order, training_position
from souk.llm.merge_dropout import encode_documents, read_model
from souk.llm.quality_vote import quality_score
from souk.llm.queries import KEPT_SCORE, SOURCE_CYCLE, quality_voters, table, word_count
from souk.llm.shingle_join import similar_documents


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that their labelled neighbours vote for."""
    return docs.where(quality_score(docs, quality_voters(spark, root)) >= KEPT_SCORE)


def keep_one_of_equal_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of documents with the same text, the one with the largest doc_id."""
    return exact_copies(docs, F.col("text"), carry=True).where("kept").select("doc.*")


def keep_one_of_similar_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of each group of near copies, the document with the smallest doc_id.

    A row goes only if every row of its doc_id belongs to a smaller document's
    group; rows without a doc_id stay.
    """
    groups = similar_documents(docs)
    gone = groups.groupBy("doc_id").agg(F.max(F.col("component_id") == F.col("doc_id")).alias("stays"))
    return docs.join(stored(gone.where("not stays").select("doc_id")), "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents of a run of 1.5 times all words, repeated and ordered by their training positions."""
    return training_order(curriculum_mix(docs, cycled_plan(docs, SOURCE_CYCLE), word_count()))


def encode_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every training document, with its position in the training run."""
    placed = training_position(docs).select("doc_id", "source", "position", "text")
    return encode_documents(placed, read_model(), key=["doc_id", "position"]).drop("text")


STAGES = [
    ("quality", keep_good_documents),
    ("exact copies", keep_one_of_equal_texts),
    ("near copies", keep_one_of_similar_texts),
    ("mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages, one after the other, over the documents table in `root`."""
    docs = table(spark, root, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root))
    return STAGES[-1][1](spark, docs, root)
