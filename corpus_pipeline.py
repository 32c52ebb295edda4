"""Clean and tokenize raw documents: ``python corpus_pipeline.py WAREHOUSE OUTPUT``.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the warehouse directory, and
processes the previous stage's full output. All stages except the last preserve the input schema.
See each operator for its handling of nulls, empty or long texts, duplicate rows and extra columns.
Empty input produces empty output.
"""

import argparse
import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.jobs.stages import Stage, run_stages
from cohortwise.llm import bpe, decontamination, language, lines, simhash
from cohortwise.llm.batches import unique_column_name
from cohortwise.llm.tables import read_documents, read_table
from cohortwise.session import get_session
from cohortwise.sources.files import read_parquet, materialize_parquet
from cohortwise.storage import join_path, materialize, require_no_input_overlap

log = logging.getLogger("cohortwise.corpus_pipeline")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train on the language labels, then drop texts with no letters or no confident match."""
    return language.filter_by_language(docs, language.train_language_model(docs))


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long lines shared by five or more documents, updating ``n_chars`` for changed texts.

    Every document is retained, even if all of its lines are removed.
    """
    struct_name = unique_column_name(docs, "row")
    cleaned = lines.drop_common_lines(
        docs.select("doc_id", "text", F.struct("*").alias(struct_name))
    )
    row = F.col(struct_name)
    is_modified = F.col("n_dropped") > 0
    for name, value in ("text", F.col("text")), ("n_chars", F.length("text")):
        row = row.withField(
            name, F.when(is_modified, value).otherwise(F.col(struct_name)[name])
        )
    return cleaned.select(row.alias(struct_name)).select(f"{struct_name}.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ``doc_id`` in each cluster linked by SimHash Hamming distance <= 3."""
    return simhash.drop_near_duplicates(
        docs, simhash.SimHash(shingle_words=3, max_distance=3)
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the warehouse's ``benchmark`` table."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token IDs and whether they decode to its text (``round_trip``)."""
    encoded = bpe.encode(docs, bpe.load_vocabulary(), with_decoded=True)
    round_trip = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return encoded.select(
        "doc_id",
        "lang",
        "source",
        "n_tokens",
        "token_ids",
        round_trip.alias("round_trip"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_common_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def write_stages(
    spark: SparkSession,
    warehouse: str,
    output: str,
    only_stage: str | None = None,
    resume: bool = False,
) -> list[str]:
    """Write each stage's result to ``output/NAME`` and return the names of the stages that ran.

    ``resume`` continues after the last completed stage of an interrupted run. ``only_stage`` runs
    one stage on its predecessor's saved output. The last stage's directory contains the token IDs.
    """
    require_no_input_overlap(spark, output, [warehouse])

    def run_stage(
        stage: Callable[..., DataFrame], source: str | None, target: str
    ) -> None:
        docs = (
            read_parquet(spark, source) if source else read_documents(spark, warehouse)
        )
        result = materialize_parquet(stage(spark, docs, warehouse), target)
        log.info("%d document(s) in %s", result.count(), target)

    stages, source = [], None
    for name, stage in STAGES:
        target = join_path(output, name)
        stages.append(Stage(name, target, partial(run_stage, stage, source, target)))
        source = target
    return run_stages(spark, output, stages, only_stage, resume)


def main() -> None:
    """Run the pipeline on a warehouse, overwriting the stage output tables."""
    parser = argparse.ArgumentParser(
        description="Clean and tokenize a warehouse's documents."
    )
    parser.add_argument(
        "warehouse", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="folder for each stage's Parquet table")
    parser.add_argument("--stage", choices=dict(STAGES), help="run this stage alone")
    parser.add_argument(
        "--resume", action="store_true", help="go on after a stopped run"
    )
    args = parser.parse_args()
    logging.basicConfig(format="%(message)s")
    logging.getLogger("cohortwise").setLevel(logging.INFO)
    spark = get_session("corpus-pipeline")
    write_stages(spark, args.warehouse, args.output, args.stage, args.resume)


if __name__ == "__main__":
    main()
