"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the Parquet tables, and fits any model
or index it needs on its input documents. All stages except the last preserve the input columns, including extra
columns of any name. Every stage processes texts without truncation and returns an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.decontamination import decontaminate
from riskframe.llm.language import fit_language_model, filter_known_languages
from riskframe.llm.line_dedup import without_repeated_lines
from riskframe.llm.line_index import build_line_index
from riskframe.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from riskframe.llm.queries import END_OF_DOCUMENT, SEQUENCE_TOKENS, default_tokenizer
from riskframe.llm.simhash import drop_near_duplicates
from riskframe.session import build_session
from riskframe.sources.scratch import working_tables
from riskframe.sources.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or are not confidently classified as one of the ``lang`` labels.

    Classification uses only the text, so a null ``lang`` or id has no effect and duplicate rows get the same result.
    If no row has a language label, only texts without letters are dropped.
    """
    return filter_known_languages(docs, fit_language_model(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines of at least 40 characters that occur in at least five rows, and recompute ``n_chars``.

    Each such line is kept only in the rows with the largest id, including ties; null ids sort lowest. No rows are
    dropped, and null texts become empty strings.
    """
    deduped_df = without_repeated_lines(
        docs, build_line_index(docs, min_chars=40), min_docs=5
    )
    return deduped_df.withColumn("n_chars", F.length("text").cast("bigint"))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping one row with the smallest id per SimHash cluster, even if that row is duplicated.

    Null texts and texts without words form one cluster. A null id is kept only if its cluster has no non-null id.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains a ``benchmark`` item, regardless of id. Null and empty texts are kept."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its token ids, checksum and sequence position.

    A null or empty text produces one piece containing only the end-of-document token.
    """
    pieces_df = tokenize_and_split(
        docs, default_tokenizer(), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    packed_df = pack_pieces(pieces_df, SEQUENCE_TOKENS).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return packed_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("simhash_dedup", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared scratch directory."""
    *cleaning_stages, (_, packing_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with working_tables(spark) as store:
        for _, stage in cleaning_stages:
            docs = store(stage(spark, docs, sf_dir))
        # Packing materializes its pieces, so its result stays valid after these scratch tables are deleted.
        return packing_stage(spark, docs, sf_dir)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences, as Parquet")
    args = parser.parse_args()
    assemble_sequences(
        run(build_session("corpus pipeline"), args.data_dir)
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
