"""From raw documents to packed training sequences, one stage after the other.

Each stage takes what the one before it kept. All but the last return documents with
the columns they came with. From the first stage on, rows are told apart by a number of their own (ROW), as ids
may be missing or repeated: each row is one document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.llm import language, line_index, minhash, packing, repeats
from lakemart.llm.queries import tokenizer_file
from lakemart.sources.tables import join_path, read_source
from lakemart.sources.workspace import new_run_dir


#: Column with each row's number, in the order in which the table is read. One of that name in the input is replaced.
ROW = "_row"


def numbered(docs: DataFrame) -> DataFrame:
    """The documents with a unique ROW each, which holds once it is written out. No text moves."""
    return docs.drop(ROW).withColumn(ROW, F.monotonically_increasing_id())


def _like(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """The columns of ``docs``, with ``n_chars`` brought up to date."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(*[F.col(f"`{x}`") for x in docs.columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in no language of the labelled ones; number the others.

    The shorter a text, the less it takes to stay. Without any label there is nothing to judge by, and all stay.
    """
    model = language.fit(docs)
    if not model.languages:
        return numbered(docs)
    judged = language.with_language(numbered(docs), model, prefix="_judged_")
    return judged.where("not _judged_rejected").select(*[F.col(f"`{x}`") for x in docs.columns if x != ROW], ROW)


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave lines that three documents or more share in the last of them only; drop documents left without words."""
    common = line_index.common_lines(line_index.references(docs, key=ROW))
    own = {x: f"_own_{x}" for x in ("n_lines", "n_dropped") if x in docs.columns}  # the operator adds columns of these names
    changed = line_index.drop_common_lines(docs.withColumnsRenamed(own), common, key=ROW).drop("n_lines", "n_dropped")
    return _like(docs, changed.withColumnsRenamed({kept: x for x, kept in own.items()})).where(F.col("text").rlike(r"\S"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    groups = minhash.near_duplicates(docs, key=ROW)
    first = groups.where(F.col(ROW) == F.col("component_id")).select(ROW)
    return docs.join(first, ROW, "left_semi").select(*[F.col(f"`{x}`") for x in docs.columns])


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave long passages in the first document that holds them; drop documents left without words."""
    return _like(docs, repeats.drop_repeats(docs, repeats.repeated_passages(docs, key=ROW), key=ROW)).where(F.col("text").rlike(r"\S"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every remaining token in a training sequence; ROW tells apart documents that share an id."""
    packed = packing.pack(docs, tokenizer_file("word_bpe_49k.json"), key=ROW)
    return docs.select("doc_id", ROW).join(packed, ROW)


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_common_lines),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each stage's result is kept as Parquet in a new shared folder."""
    docs = read_source(spark, sf_dir, "documents")
    folder = new_run_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = join_path(folder, f"{number}-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
