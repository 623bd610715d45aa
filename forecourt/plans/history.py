"""Track the history of each advert's asking price and status, which the stored tables do not retain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators import history
from forecourt.runtime import checkpoint, new_scratch_path
from forecourt.sources import schemas
from forecourt.sources.changes import MergeOnReadTable
from forecourt.sources.ledgers import BatchLog
from forecourt.sources.tables import read_table


def advert_history(
    spark: SparkSession,
    data_dir: str,
    history_dir: str | None = None,
    pages_dir: str | None = None,
) -> DataFrame:
    """Merge the stored cars and a crawl into the history in ``history_dir``, and return one row per advert version.

    The crawl is read from ``pages_dir``, which defaults to ``data_dir``. All observations are logged alongside
    the history, because a late-arriving page can split a version. Only adverts with new observations are
    recomputed, so runs can happen in any order, and a run with no new observations writes nothing.
    """
    base_dir = history_dir or new_scratch_path(spark)
    batch_log = BatchLog(spark, f"{base_dir}/sightings", ["list_id"])
    table = MergeOnReadTable(
        spark, f"{base_dir}/history", schemas.ADVERT_HISTORY, ["list_id"], batch_log.key
    )

    def apply_batch(batch_id: int) -> None:
        tag = f"batch-{batch_id}"
        if table.has_change(tag):
            return
        affected_keys, write = (
            (batch_log.keys_of(batch_log.batch(batch_id)), table.upsert)
            if batch_id
            else (None, table.append)
        )
        write(
            history.versions(
                batch_log.read(batch_id, affected_keys).select("list_id", "sighting.*")
            ),
            tag=tag,
        )

    batch_id = batch_log.n_batches()
    if batch_id:
        # The previous run may have been interrupted after logging its batch but before updating the history.
        apply_batch(batch_id - 1)
    observations = history.sightings(
        read_table(spark, data_dir, "cars"),
        read_table(spark, pages_dir or data_dir, "raw_pages"),
    )
    log_records = observations.select(
        "list_id", F.struct(*observations.drop("list_id").columns).alias("sighting")
    )
    new_records = checkpoint(
        batch_log.unseen(log_records, log_records.columns, batch_id)
    )
    if not new_records.isEmpty():
        batch_log.record(batch_id, lambda: new_records)
        apply_batch(batch_id)
    return table.scan()
