"""From raw documents to token ids: filter by language, deduplicate, decontaminate and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. All but the last
return exactly the columns of ``documents``. Every stage accepts an empty table, and texts are
never truncated on input, whatever their length.

Run it with ``spark-submit corpus_pipeline.py DATA_DIR OUT_PATH``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from skygauge.llm.decontamination import flag_contamination
from skygauge.llm.languages import identify_languages, learn_languages
from skygauge.llm.near_duplicates import drop_near_duplicates
from skygauge.llm.passages import remove_repeated_passages
from skygauge.llm.pieces import encode_pieces, load_piece_model
from skygauge.llm.tables import PIECE_MODEL_FILE, read_table, stage, tokenizer_path
from skygauge.session import build_session

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the ``lang`` labels and drop texts that match no language.

    Null texts and texts without letters are also dropped. Scoring uses leave-one-out counts, so a
    row's own ``lang`` label, even if null or wrong, does not decide whether it is kept.
    """
    identified = identify_languages(docs.select(COLUMNS), learn_languages(docs))
    return identified.filter(~col("rejected")).select(COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group: the smallest id, with exact duplicates removed."""
    return drop_near_duplicates(docs.select(COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages of 50+ words, keeping each in the document with the smallest id.

    Documents that lose all their words are dropped, and ``n_chars`` is recomputed for modified
    texts. Other rows, including null texts, are unchanged.
    """
    cleaned = remove_repeated_passages(docs.select(COLUMNS))
    is_modified = col("n_removed") > 0
    n_chars = when(is_modified, length("text")).otherwise(col("n_chars"))
    remaining = cleaned.filter(~is_modified | (col("n_removed") < col("n_words")))
    return remaining.withColumn("n_chars", n_chars).select(COLUMNS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null texts are kept."""
    flagged = flag_contamination(
        docs.select(COLUMNS), read_table(spark, sf_dir, "benchmark")
    )
    return flagged.filter(~col("contaminated")).select(COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as SentencePiece ids (none for null) and check the decoding round trip."""
    model = load_piece_model(tokenizer_path(PIECE_MODEL_FILE))
    return encode_pieces(docs.select("doc_id", "lang", "source", "text"), model)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out_path", help="a new Parquet table for the token ids")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.out_path)
