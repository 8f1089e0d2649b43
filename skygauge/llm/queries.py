"""Queries that apply each operator to a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
)

from skygauge.llm.decontamination import flag_contamination
from skygauge.llm.languages import identify_languages, learn_languages
from skygauge.llm.license_templates import NAMES, NOTICES
from skygauge.llm.licenses import scan_licenses
from skygauge.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from skygauge.llm.neighbours import build_index, nearest_neighbours
from skygauge.llm.ngram_scores import learn_ngrams, score_documents
from skygauge.llm.passages import remove_repeated_passages
from skygauge.llm.pieces import encode_pieces, load_piece_model
from skygauge.llm.tables import (
    BYTE_TOKENIZER_FILE,
    PIECE_MODEL_FILE,
    read_table,
    tokenizer_path,
)
from skygauge.llm.token_files import read_token_files, write_token_files
from skygauge.llm.toxicity import classify, train_chain
from skygauge.workspace import new_scratch_path


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _in_fold(fold: int, n_folds: int) -> Column:
    """Check if the id string's CRC-32 modulo ``n_folds`` equals ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing a benchmark item, even with different numbers, names or units."""
    benchmark_df = read_table(spark, data_dir, "benchmark")
    return flag_contamination(_read_texts(spark, data_dir), benchmark_df).drop("text")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows seen in earlier documents; return word counts and a text digest."""
    cleaned_df = remove_repeated_passages(_read_texts(spark, data_dir), window_words=13)
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    return cleaned_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language, with one of five folds ``held_out`` from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(0, 5)
    )
    models = learn_languages(docs.filter(~col("held_out")))
    return identify_languages(docs.select("doc_id", "held_out", "text"), models).drop(
        "text"
    )


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate mentions of four common licences in each document and list all detected licences."""
    scanned_df = scan_licenses(_read_texts(spark, data_dir), NAMES + NOTICES)
    mentions_df = scanned_df.withColumn(
        "base", F.filter("licenses", lambda m: m["template"] < len(NAMES))
    )

    def format_labels(matches_col: str) -> Column:
        return array_join(sort_array(array_distinct(f"{matches_col}.label")), ",")

    return mentions_df.select(
        "doc_id",
        "n_words",
        size("base").cast("bigint").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("licenses").alias("labels"),
        coalesce(array_max("licenses.score"), lit(0.0)).alias("score"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using 4-word shingles and a similarity threshold of 0.8."""
    return group_near_duplicates(
        _read_texts(spark, data_dir), SimilarityConfig(shingle_words=4)
    ).drop("text")


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they decode to the original text."""
    return encode_pieces(
        _read_texts(spark, data_dir), load_piece_model(tokenizer_path(PIECE_MODEL_FILE))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a classifier chain that predicts quality first."""
    docs = _read_texts(spark, data_dir)
    labels_df = read_table(spark, data_dir, "labels").withColumn(
        "low_quality", col("quality") == 0
    )
    return classify(docs, train_chain(docs, labels_df, ["low_quality", "toxic"])).drop(
        "text"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 other vectors by inner product for each ``vec_id`` divisible by 20."""
    vectors_df = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        build_index(vectors_df), vectors_df.filter(col("vec_id") % 20 == 0), k=20
    )


def token_file_digests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files and read back each document's offset, length and checksum."""
    path = out_dir or new_scratch_path(spark, "token-files")
    write_token_files(
        _read_texts(spark, data_dir),
        path,
        tokenizer_path(BYTE_TOKENIZER_FILE),
        end_id=2,
    )
    tokens_df = read_token_files(spark, path, packed=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents under an n-gram model, with one of seven folds ``held_out`` from training."""
    docs = _read_texts(spark, data_dir).withColumn("held_out", _in_fold(2, 7))
    return score_documents(docs, learn_ngrams(docs.filter(~col("held_out")))).drop(
        "text"
    )
