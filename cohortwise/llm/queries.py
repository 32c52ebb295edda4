"""Queries that run each operator on a full warehouse table, replacing large outputs with hashes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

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
from cohortwise.llm.batches import text_or_empty
from cohortwise.llm.sharding import HashRing, assign_shards
from cohortwise.llm.tables import read_documents, read_table
from cohortwise.llm.webpages.extraction import extract_main_text, train_extractor
from cohortwise.storage import materialize

SITE_RULES = (
    (urls.BLOCK, "net/"),
    (urls.ALLOW, "example.net/en/"),
    (urls.BLOCK, "example.com/de/"),
    (urls.ALLOW, "org/fr/"),
)
N_SHARDS = 8


def _sha256(column: Column | str) -> Column:
    return F.sha2(column, 256)


def _parse_formatted_parts(df: DataFrame, template: chat.ChatTemplate) -> DataFrame:
    """Format each part, then parse its turns back out and extract the text in its loss spans."""
    formatted = F.col("formatted")
    turns = template.parse(formatted)
    turn_texts = F.transform(
        turns, lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    return chat.format_parts(df, template).select(
        "conv_id",
        "part",
        turn_texts.alias("turns"),
        chat.extract_masked_texts(formatted, F.col("loss_spans"), template).alias(
            "loss"
        ),
        F.length(formatted).cast("long").alias("formatted_chars"),
        "round_trip",
    )


def _merge_parts(parts: DataFrame) -> DataFrame:
    sorted_parts = F.sort_array(
        F.collect_list(F.struct(F.isnull("part"), "part", "turns", "loss"))
    )
    return parts.groupBy("conv_id").agg(
        *[F.flatten(sorted_parts[name]).alias(name) for name in ("turns", "loss")],
        F.sum("formatted_chars").alias("formatted_chars"),
        F.bool_and("round_trip").alias("round_trip"),
    )


def conversation_digests(
    df: DataFrame, template: chat.ChatTemplate = chat.TAGGED
) -> DataFrame:
    """Format conversations, then hash the turns and loss-span text recovered from the output.

    SHA-256 digests cannot be combined, so the few multi-part conversations are merged first.
    """
    df = chat.with_bounded_parts(df)
    later_parts = df.filter(~chat.part_number().eqNullSafe(0))
    multi_part_ids = materialize(
        later_parts.select("conv_id").distinct(), "long-conversations"
    )
    multi_part_turns, single_part_turns = chat.split_by_conversation(df, multi_part_ids)
    single_part_df = _parse_formatted_parts(single_part_turns, template).drop("part")
    multi_part_df = _merge_parts(_parse_formatted_parts(multi_part_turns, template))
    loss_text = F.array_join("loss", "")
    return single_part_df.unionByName(multi_part_df).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        _sha256(F.array_join("turns", "")).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        _sha256(loss_text).alias("loss_sha256"),
        "formatted_chars",
        "round_trip",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by its site ``rule``, then by ``spam_pattern``, defaulting to allow."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    classified = urls.apply_url_rules(
        pages, urls.create_rule_table(spark, SITE_RULES + urls.SPAM_RULES)
    )
    is_literal = F.col("is_literal")
    return classified.select(
        "page_id",
        "host",
        "path",
        F.when(is_literal, F.col("rule")).alias("rule"),
        "verdict",
        F.when(~is_literal, F.col("rule")).alias("spam_pattern"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contaminated (document, benchmark item) pair, with evidence of the match."""
    docs = read_documents(spark, data_dir)
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(docs, benchmark)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of dropped common lines and a hash of the remaining text."""
    cleaned = lines.drop_common_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", _sha256("text").alias("kept_sha256")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, train_extractor(pages))
    return extracted.select("page_id", "url", "text", "n_chars")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on ``labels`` and return each document's counts and filter result."""
    docs = read_documents(spark, data_dir)
    model = quality.train_quality_model(docs, read_table(spark, data_dir, "labels"))
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    scored = quality.score_quality(docs, model)
    return scored.select("doc_id", *count_cols, "base_failed", "kept", "probability")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with hashes of its token ids and decoded text."""
    docs = read_documents(spark, data_dir)
    return bpe.encode(docs, bpe.load_vocabulary(), with_decoded=True).select(
        "doc_id",
        "n_tokens",
        _sha256(F.array_join(F.col("token_ids").cast("array<string>"), ",")).alias(
            "ids_sha256"
        ),
        _sha256("decoded").alias("decoded_sha256"),
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, with its size and checksum for verifying a copy.

    ``law`` is the balancing criterion: shard row counts differ by at most one. A document's shard
    therefore depends on the other documents, not just on its id, so ``grown_shard`` is always null.
    """
    text = text_or_empty()
    manifest = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    sharded = assign_shards(materialize(manifest, "manifest"), HashRing(N_SHARDS))
    return sharded.withColumn("grown_shard", F.lit(None).cast("int"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% ``held_out`` split from training."""
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_documents(spark, data_dir).withColumn("held_out", is_held_out)
    model = language.train_language_model(docs.filter(~is_held_out))
    predictions = language.identify_languages(docs, model)
    return predictions.select(
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
        F.size("languages").alias("n_languages"),
    )
