"""From raw documents to a tokenised training corpus, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps, with
their columns; the last one returns the list of documents in the token files.
``run`` writes every stage's result to the shared folder and reads it for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysight.llm import jobs
from paysight.llm.decontamination import contaminated_documents
from paysight.llm.mixing import mix
from paysight.llm.quality import quality_scores
from paysight.llm.similar_documents import similar_documents
from paysight.llm.token_files import read_token_files, write_token_files
from paysight.session import materialize, run_dir, staged
from paysight.sources.tables import table_path


#: The column that tells rows apart inside a stage; ids may be null or repeat.
ROW = "__row_key"
#: Rows of a file, at most; files are numbered above that.
FILE_ROWS = 1 << 40


def _with_keys(docs: DataFrame) -> DataFrame:
    """The documents with a key of each row's own, the same whenever they are read.

    A row is known by its file and its place in it, so nothing is written.  Only documents
    that do not come from files are written first.
    """
    if not docs.inputFiles():
        docs = staged(docs, "documents")
    placed = docs.select("*", F.col("_metadata.file_path").alias("__file"), F.col("_metadata.row_index").alias("__place"))
    files = placed.select("__file").distinct()
    files = materialize(files.select("__file", F.row_number().over(Window.orderBy("__file")).cast("long").alias("__number")))
    # The scan's own list of these files is in the driver's memory already.
    numbered = placed.join(F.broadcast(files), "__file")
    return numbered.withColumn(ROW, F.col("__number") * FILE_ROWS + F.col("__place")).drop("__file", "__place", "__number")


def _rows(keyed: DataFrame, found: DataFrame, stay: bool) -> DataFrame:
    """The documents whose row is among ``found``, or with ``stay`` false those whose row is not.

    The rows found are written first, as one bit each in words of 64 neighbouring rows.  They
    stay small beside the texts, so that Spark sends them to the documents and moves no text.
    """
    place = F.col(ROW).bitwiseAND(63).cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place)
    marks = found.groupBy(F.shiftright(ROW, 6).alias("__word")).agg(F.bit_or(bit).alias("__bits"))
    marked = keyed.join(staged(marks, "row-marks"), F.shiftright(ROW, 6) == F.col("__word"), "left")
    return marked.where(F.coalesce(F.getbit("__bits", place), F.lit(0)) == int(stay)).drop(ROW, "__word", "__bits")


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; without labels of any document all stay.

    Null and empty texts are scored like others.
    """
    keyed = _with_keys(docs)
    labels = keyed.select(ROW, "doc_id").join(jobs.read_labels(spark, tables_dir), "doc_id").select(ROW, "quality")
    if labels.where("quality is not null").isEmpty():
        return docs
    scores = quality_scores(keyed, labels, id_col=ROW)
    return _rows(keyed, scores.where("predicted = 0"), stay=False)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of every group of similar documents: the one with the smallest id, nulls last.

    Null and empty texts are similar to none, so all of them stay.
    """
    keyed = _with_keys(docs)
    groups = similar_documents(keyed, words=5, percent=80, id_col=ROW).join(keyed.select(ROW, "doc_id"), ROW)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW))
    return _rows(keyed, groups.groupBy("component_id").agg(first.alias("first")).select(f"first.{ROW}"), stay=True)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items; null and empty texts hold none."""
    benchmark = spark.read.parquet(table_path(tables_dir, "benchmark"))
    keyed = _with_keys(docs)
    return _rows(keyed, contaminated_documents(keyed, benchmark, id_col=ROW), stay=False)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Read every source as often as its target asks for.

    A null source is a source of its own; null and empty texts have no words and stay once.
    """
    return mix(docs, weights=(3, 1, 2), share=1.5, most=2.0)


def tokenized(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the token files and list their documents; a null or empty text is the end id alone."""
    path = run_dir(spark, "token-files")
    write_token_files(docs, path, jobs.tokenizer_file("word_bpe_49k.json"), jobs.END_OF_DOCUMENT)
    return read_token_files(spark, path)


STAGES = [
    ("quality classifier", good_documents),
    ("similar documents", one_of_each_group),
    ("benchmark decontamination", without_benchmark),
    ("source mix", mixed_sources),
    ("token files", tokenized),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``tables_dir``; an empty table gives an empty list."""
    docs, folder = jobs.read_documents(spark, tables_dir), run_dir(spark, "corpus")
    for place, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{place}"
        result = stage(spark, docs, tables_dir)
        result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
