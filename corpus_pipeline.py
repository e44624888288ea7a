"""Pipeline that converts raw documents to tokens in training order.

``python corpus_pipeline.py DATA_DIR OUTPUT`` reads ``DATA_DIR/documents.parquet`` and writes the
result as Parquet. Each stage consumes the output of the previous stage, and all but the last
preserve the input columns.
"""

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length

from prepwright.llm import bpe
from prepwright.llm.boilerplate import remove_boilerplate
from prepwright.llm.columns import pack_row, unpack_row
from prepwright.llm.language import fit_language_model, identify_languages
from prepwright.llm.mixing import (
    assign_schedules_round_robin,
    build_training_mix,
    plan_mix,
    with_storage_order,
)
from prepwright.llm.near_duplicates import drop_near_duplicates
from prepwright.llm.queries import CURRICULUM, load_tokenizer, read_table
from prepwright.session import build_session
from prepwright.sinks.exports import export_parquet, require_writable
from prepwright.sources.files import require_disjoint_paths, require_input
from prepwright.workspace import freeing_working_files, release, materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Set ``lang`` to the language predicted by a model fitted on the labelled documents.

    Documents are dropped if their text is null, contains no letters, or scores below chance for
    every language. If no document has a language label, all documents are dropped.
    """
    model = fit_language_model(docs)
    predictions = identify_languages(pack_row(docs, text=col("text")), model)
    return _update_packed_columns(
        predictions.filter(col("score") >= model.chance_score), lang=col("lang_pred")
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated across many pages of a source, and update ``n_chars``.

    No documents are dropped. Null and boilerplate-only texts are left unchanged; the next stage
    deduplicates the latter.
    """
    pages = pack_row(docs, text=col("text"), source=col("source"))
    cleaned = remove_boilerplate(pages, site="source", spare_whole_pages=True)
    return _update_packed_columns(
        cleaned, text=col("text"), n_chars=length("text").cast("bigint")
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the smallest id per group.

    Near duplicates have a Jaccard similarity of at least 0.8 over five-word shingles. Documents
    with no words or no id are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the training mix in curriculum order, sampling each document 0 to 3 times.

    Documents with no words are dropped. Those with no source are grouped as the last source.
    """
    packed = pack_row(
        docs, **{name: col(name) for name in ("doc_id", "source", "text")}
    )
    return unpack_row(
        build_training_mix(
            plan_mix(packed, assign_schedules_round_robin(docs, CURRICULUM))
        )
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and the round-tripped ``decoded`` text.

    Null text produces no tokens. ``sequence`` numbers all rows, including repeats, in the storage
    order of the training mix.
    """
    return bpe.encode_and_decode(with_storage_order(docs), load_tokenizer()).drop(
        "text"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", keep_one_of_each),
    ("source_mix", mix_sources),
    ("bpe_tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs


def _update_packed_columns(packed: DataFrame, **updates: Column) -> DataFrame:
    """Unpack the rows and apply ``updates``, skipping columns absent from the original schema."""
    columns = packed.schema["row"].dataType.names
    return unpack_row(
        packed, **{name: value for name, value in updates.items() if name in columns}
    )


def main() -> None:
    """Run the pipeline with the input and output paths given on the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir")
    parser.add_argument("output")
    parser.add_argument("--overwrite", action="store_true")
    args = parser.parse_args()
    spark = build_session("prepwright corpus pipeline")
    require_input(spark, args.data_dir)
    require_disjoint_paths(spark, args.output, args.data_dir)
    require_writable(spark, args.output, args.overwrite)
    with freeing_working_files(spark):
        export_parquet(run(spark, args.data_dir), args.output, args.overwrite)


if __name__ == "__main__":
    main()
