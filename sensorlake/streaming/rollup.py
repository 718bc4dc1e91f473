"""An hourly summary per device, kept up to date from the message stream.

Each micro-batch is reduced to partial sums per device and hour, which land
in a batch store: a replayed batch replaces its own sums, so no message is
lost or counted twice.  Reading the summary adds the partial sums up, so a
message counts in the hour of its event time however late it arrives.  No
state is held in memory, and the stored rows grow with devices and hours, not
with messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorlake.functions.wire import nan_to_null
from sensorlake.schema import FLAGS, MEASURES
from sensorlake.sources.store import BatchStore
from sensorlake.streaming.ingest import decoded_stream, start_ingest, stored_by

HOUR_MICROS = 3_600_000_000


def hourly_sums(readings: DataFrame) -> DataFrame:
    """Partial sums ``(device, hour, n_readings, n_<flag>, <measure>__n, <measure>__sum)``.

    Readings without a time or device are left out.  Hours are full UTC
    hours whatever the session's time zone; NaN counts as missing.
    """
    micros = F.unix_micros("ts")
    hour = F.timestamp_micros(micros - F.pmod(micros, F.lit(HOUR_MICROS)))
    sums = [F.count(F.lit(1)).alias("n_readings"), *[F.count_if(F.col(f)).alias(f"n_{f}") for f in FLAGS]]
    for m in MEASURES:
        sums += [F.count(nan_to_null(m)).alias(f"{m}__n"), F.sum(nan_to_null(m)).alias(f"{m}__sum")]
    return readings.where("ts IS NOT NULL AND device IS NOT NULL").groupBy("device", hour.alias("hour")).agg(*sums)


def start_hourly_rollup(records: DataFrame, store: BatchStore, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Stream records into the partial sums of ``store``; read them with :func:`hourly_rollup`."""
    write = stored_by(store, checkpoint)
    return start_ingest(decoded_stream(records, with_coordinates=False),
                        lambda batch, batch_id: write(hourly_sums(batch), batch_id), checkpoint, trigger)


def hourly_rollup(spark: SparkSession, store: BatchStore) -> DataFrame:
    """``(device, hour, n_readings, n_light, n_motion, *measures)`` with the mean of each measure, NULL without values."""
    counts = ["n_readings", *[f"n_{f}" for f in FLAGS]]
    return store.read(spark).groupBy("device", "hour").agg(
        *[F.sum(c).alias(c) for c in counts],
        *[(F.sum(f"{m}__sum") / F.nullif(F.sum(f"{m}__n"), F.lit(0))).alias(m) for m in MEASURES],
    )
