"""Compute increments to per-user totals from micro-batches of displays and clicks.

A click counts no matter how long before or after its display it arrives, so no watermark could
evict the state of a stream-stream join. Instead, the history is stored in Parquet as pre-aggregated
counts. These are cheap to store, and duplicates multiply the counts rather than fan out the join.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.operators.attribution import filter_clicked
from cohortwise.operators.joins import skew_aware_join
from cohortwise.sources.sorted import (
    key_ranges,
    read_key_ranges,
    read_sorted,
    write_sorted,
)
from cohortwise.storage import OwnedFolders, join_path, retained_versions

# Rows with a uuid count that user's display events; rows with a null uuid count a display's clicks.
_LEDGER_SCHEMA = "display_id bigint, uuid string, rows bigint"
INCREMENTS_SCHEMA = "uuid string, total_ads_seen bigint, total_clicks bigint"

# Tiered compaction factor: this many batches are merged into one sorted directory, this many of
# those into a larger one, and so on. Even years of history then take only a few dozen directories.
FOLD = 16


def activity_events(displays: DataFrame, clicks: DataFrame) -> DataFrame:
    """Union both logs into one ``(display_id, uuid)`` stream, with a null ``uuid`` for clicks."""
    display_events = displays.filter(F.col("uuid").isNotNull()).select(
        "display_id", "uuid"
    )
    click_events = (
        filter_clicked(clicks)
        .filter(F.col("display_id").isNotNull())
        .select("display_id")
    )
    return display_events.unionByName(click_events, allowMissingColumns=True)


def compacted_spans_before(batch_id: int) -> Iterator[range]:
    """Yield the largest compacted spans that cover every batch before ``batch_id`` exactly once."""
    end, size = batch_id, 1
    while end:
        while end % (size * FOLD) == 0:
            size *= FOLD
        yield range(end - size, end)
        end -= size


def _display_counts(entries: DataFrame) -> DataFrame:
    display_entries = entries.filter(F.col("uuid").isNotNull())
    return display_entries.select("display_id", "uuid", F.col("rows").alias("shown"))


def _click_counts(entries: DataFrame) -> DataFrame:
    return entries.filter(F.isnull("uuid")).select(
        "display_id", F.col("rows").alias("clicks")
    )


class Ledger:
    """Event counts for all recorded batches, stored in ``batches-FIRST-to-LAST`` directories."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path
        self._own = OwnedFolders(spark)

    def record(self, events: DataFrame, batch_id: int) -> None:
        """Store a batch of ``activity_events`` as counts, overwriting any previous attempt."""
        end, size = batch_id + 1, FOLD
        retained_ids = range(max(0, batch_id - retained_versions(self._spark)), end)
        self._own.remove_all_but(
            self._folder(span)
            for n in retained_ids
            for span in compacted_spans_before(n)
        )
        counts = events.groupBy("display_id", "uuid").agg(F.count("*").alias("rows"))
        self._write(counts, range(batch_id, end))
        while end % size == 0:
            merged_span, step = range(end - size, end), size // FOLD
            self._write(
                self._read(*[range(n, n + step) for n in merged_span[::step]]),
                merged_span,
            )
            size *= FOLD

    def user_increments(self, batch_id: int) -> DataFrame:
        """Return a recorded batch's per-user increments to ``total_ads_seen`` and ``total_clicks``.

        New displays are joined with all clicks so far, and historical displays with the new
        clicks. Only history within the batch's display id ranges is read.
        """
        batch_df = self._read(range(batch_id, batch_id + 1))
        history_paths = [
            self._folder(span) for span in compacted_spans_before(batch_id)
        ]
        ranges = key_ranges(batch_df, "display_id") if history_paths else []
        history_df = read_key_ranges(
            self._spark, history_paths, _LEDGER_SCHEMA, "display_id", ranges
        )

        new_display_matches = skew_aware_join(
            _click_counts(history_df.unionByName(batch_df)),
            _display_counts(batch_df),
            "display_id",
        )
        prior_display_matches = skew_aware_join(
            _display_counts(history_df), _click_counts(batch_df), "display_id"
        )
        click_increments = new_display_matches.unionByName(
            prior_display_matches
        ).select(
            "uuid",
            F.lit(0).alias("shown"),
            (F.col("shown") * F.col("clicks")).alias("clicks"),
        )
        display_increments = _display_counts(batch_df).select(
            "uuid", "shown", F.lit(0).alias("clicks")
        )
        return (
            display_increments.unionByName(click_increments)
            .groupBy("uuid")
            .agg(
                F.sum("shown").alias("total_ads_seen"),
                F.sum("clicks").alias("total_clicks"),
            )
        )

    def _folder(self, batch_ids: range) -> str:
        return join_path(self._path, f"batches-{batch_ids[0]}-to-{batch_ids[-1]}")

    def _read(self, *spans: range) -> DataFrame:
        return read_sorted(
            self._spark, [self._folder(span) for span in spans], _LEDGER_SCHEMA
        )

    def _write(self, counts: DataFrame, batch_ids: range) -> None:
        write_sorted(
            counts, "display_id", self._folder(batch_ids), banded=len(batch_ids) > 1
        )
        self._own.add(self._folder(batch_ids))
