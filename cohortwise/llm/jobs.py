"""Jobs that run each operator on Parquet input tables and overwrite a Parquet output table."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.errors import InvalidInputError
from cohortwise.llm import (
    bpe,
    chat,
    decontamination,
    language,
    lines,
    quality,
    simhash,
    urls,
)
from cohortwise.llm.models import load_model, save_model
from cohortwise.llm.sharding import HashRing, write_shards
from cohortwise.llm.webpages.extraction import extract_main_text, train_extractor
from cohortwise.llm.webpages.tree_model import TreeModel
from cohortwise.sources.files import read_csv, read_parquet, write_parquet
from cohortwise.storage import require_no_input_overlap


def _read_inputs(spark: SparkSession, output: str, *inputs: str) -> list[DataFrame]:
    require_no_input_overlap(spark, output, inputs)
    return [read_parquet(spark, path) for path in inputs]


def _run_operator(
    spark: SparkSession, operator: Callable[..., DataFrame], *paths: str
) -> None:
    """Apply ``operator`` and write its result. The last path is the output; the rest are inputs."""
    *inputs, output = paths
    write_parquet(operator(*_read_inputs(spark, output, *inputs)), output)


def _require_one_path(**paths: str | None) -> str:
    """Validate that exactly one of the optional paths is set, and return it."""
    provided = [path for path in paths.values() if path]
    if len(provided) != 1:
        raise InvalidInputError(f"give either {' or '.join(paths)}")
    return provided[0]


def format_chats(
    spark: SparkSession, turns: str, output: str, chatml: bool = False
) -> None:
    """Format rows of conv_id, turn, role and text as training texts with a loss mask."""
    template = chat.CHATML if chatml else chat.TAGGED
    _run_operator(
        spark, lambda df: chat.format_conversations(df, template), turns, output
    )


def filter_urls(spark: SparkSession, pages: str, rules: str, output: str) -> None:
    """Filter pages by URL, using a CSV of rules with action and pattern columns."""
    rules_df = read_csv(
        spark, rules, "action string, pattern string", description="URL rules"
    )
    require_no_input_overlap(spark, output, [rules])

    def filter_allowed(df: DataFrame) -> DataFrame:
        return urls.apply_url_rules(df, rules_df).filter(F.col("verdict") == urls.ALLOW)

    _run_operator(spark, filter_allowed, pages, output)


def save_extractor(spark: SparkSession, pages: str, output: str) -> None:
    """Train a main-text extraction model on the pages and save it."""
    save_model(spark, train_extractor(*_read_inputs(spark, output, pages)), output)


def extract_text(
    spark: SparkSession, pages: str, output: str, model: str | None = None
) -> None:
    """Replace each page's HTML with its main text, using a saved model or training on the pages."""
    pages_df, _ = _read_inputs(spark, output, pages, model or pages)
    extractor = (
        load_model(spark, TreeModel, model) if model else train_extractor(pages_df)
    )
    write_parquet(extract_main_text(pages_df, extractor).drop("html"), output)


def save_language_model(spark: SparkSession, examples: str, output: str) -> None:
    """Train a language identification model on examples with text and lang columns and save it."""
    save_model(
        spark,
        language.train_language_model(*_read_inputs(spark, output, examples)),
        output,
    )


def identify_languages(
    spark: SparkSession,
    documents: str,
    output: str,
    examples: str | None = None,
    model: str | None = None,
) -> None:
    """Add each document's languages, using a saved model or training on (text, lang) examples."""
    docs, source_df = _read_inputs(
        spark, output, documents, _require_one_path(examples=examples, model=model)
    )
    if model:
        language_model = load_model(spark, language.LanguageModel, model)
    else:
        language_model = language.train_language_model(source_df)
    write_parquet(language.identify_languages(docs, language_model), output)


def save_quality_model(
    spark: SparkSession, documents: str, labels: str, output: str
) -> None:
    """Train a calibrated quality classifier on labeled documents and save it."""
    quality_model = quality.train_quality_model(
        *_read_inputs(spark, output, documents, labels)
    )
    save_model(spark, quality_model, output)


def filter_quality(
    spark: SparkSession,
    documents: str,
    output: str,
    labels: str | None = None,
    model: str | None = None,
    threshold: float = quality.THRESHOLD,
) -> None:
    """Keep documents that pass the base rules and a saved or newly trained classifier."""
    docs, source_df = _read_inputs(
        spark, output, documents, _require_one_path(labels=labels, model=model)
    )
    if model:
        quality_model = load_model(spark, quality.QualityModel, model)
    else:
        quality_model = quality.train_quality_model(docs, source_df)
    write_parquet(
        quality.score_quality(docs, quality_model, threshold).filter("kept"), output
    )


def drop_common_lines(
    spark: SparkSession,
    documents: str,
    output: str,
    min_chars: int = lines.MIN_CHARS,
    min_docs: int = lines.MIN_DOCS,
) -> None:
    """Deduplicate long lines shared by many documents, keeping each line in only one document."""
    deduplicate_lines = partial(
        lines.drop_common_lines, min_chars=min_chars, min_docs=min_docs
    )
    _run_operator(spark, deduplicate_lines, documents, output)


def drop_near_duplicates(
    spark: SparkSession,
    documents: str,
    output: str,
    max_distance: int = simhash.DEFAULT_SIMHASH.max_distance,
) -> None:
    """Keep one document from each cluster of near duplicates."""
    settings = simhash.SimHash(max_distance=max_distance)
    _run_operator(
        spark,
        lambda docs: simhash.drop_near_duplicates(docs, settings),
        documents,
        output,
    )


def decontaminate(
    spark: SparkSession, documents: str, benchmark: str, output: str
) -> None:
    """Drop documents that contain a benchmark item."""
    _run_operator(
        spark, decontamination.drop_contaminated, documents, benchmark, output
    )


def tokenize(
    spark: SparkSession, documents: str, output: str, ranks: str | None = None
) -> None:
    """Replace each document's text with token IDs, using a .tiktoken rank file."""
    vocabulary = bpe.load_vocabulary(ranks)
    _run_operator(
        spark, lambda docs: bpe.encode(docs, vocabulary).drop("text"), documents, output
    )


def shard(
    spark: SparkSession, documents: str, output: str, shards: int, slack: float = 0
) -> None:
    """Partition documents by doc_id into balanced shard directories."""
    write_shards(read_parquet(spark, documents), HashRing(shards, slack=slack), output)


JOBS = {
    "format-chats": format_chats,
    "filter-urls": filter_urls,
    "train-extractor": save_extractor,
    "extract-text": extract_text,
    "train-language-model": save_language_model,
    "identify-languages": identify_languages,
    "train-quality-model": save_quality_model,
    "filter-quality": filter_quality,
    "drop-common-lines": drop_common_lines,
    "drop-near-duplicates": drop_near_duplicates,
    "decontaminate": decontaminate,
    "tokenize": tokenize,
    "shard": shard,
}
